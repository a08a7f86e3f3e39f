"""License detection using a set-similarity join between text blocks and license templates.

The join is exact and follows PPJoin (Xiao et al., 2008). Only built-in Spark functions are used.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_union,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardledger.llm.corpus import select_texts_with_id
from wardledger.sources.workspace import materialize

# Maps license names, matched as consecutive words, to their labels.
LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, sentence) pairs. Each sentence comes from the license text or its standard notice.
LICENSE_TEMPLATES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("gpl", "under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("agpl", "under the GNU Affero General Public License"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by", "Licensed under CC BY"),
    ("cc-by", "licensed under Creative Commons Attribution"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under Creative Commons Attribution-ShareAlike"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "licensed under Creative Commons Attribution-NoDerivatives"),
    ("proprietary", "All rights reserved"),
)

# Matches digits, letters and all non-ASCII characters. Excluded characters are listed individually
# because Java's regex engine uses a lookup table for those but tests ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# The Kelvin sign and the dotted I would lowercase to ASCII letters, so they are replaced first.
_LOWER_TO_ASCII = "\u212a\u0130"
_OTHER_LETTER = "\ufffd"

# Blocks end at a blank line or a line break after a sentence. Wrapped sentences stay in one block.
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"


def scan_licenses(
    documents: DataFrame,
    *,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Detect each document's licenses by phrase matching and template similarity.

    Returns ``doc_id``, ``n_words``, ``mentions`` (the zero-based ``word`` position and ``label`` of
    each phrase match), the sorted ``labels`` from both methods, and ``score`` (the highest
    containment from ``find_template_matches``, or 0). A template's label is suppressed if another
    matches a strict superset of its words in the same block, as CC BY-NC does for CC BY.

    Null text is treated as empty, rows with a null id are dropped, and other columns are ignored.
    Duplicate rows each produce an output row. Empty input gives an empty result.
    """
    texts = select_texts_with_id(documents)
    block_matches = (
        find_template_matches(texts, templates, threshold)
        .groupBy("doc_id", "block")
        .agg(collect_list(struct("label", "containment", "common")).alias("matches"))
    )

    def is_maximal(match: Column) -> Column:
        def is_strict_superset(other: Column) -> Column:
            contains_all = size(array_except(match["common"], other["common"])) == 0
            return contains_all & (size(other["common"]) > size(match["common"]))

        return ~exists("matches", is_strict_superset)

    doc_matches = (
        block_matches.select(
            "doc_id", inline(F.filter("matches", is_maximal)), "matches"
        )
        .groupBy("doc_id")
        .agg(
            collect_set("label").alias("matched"),
            F.max(array_max("matches.containment")).alias("score"),
        )
    )
    labels = array_union("mentions.label", coalesce("matched", array()))
    return (
        _find_phrase_mentions(texts, phrases)
        .join(doc_matches, "doc_id", "left")
        .withColumns(
            {"labels": sort_array(labels), "score": coalesce("score", lit(0.0))}
        )
        .select("doc_id", "n_words", "mentions", "labels", "score")
    )


def find_template_matches(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Find text blocks containing at least a ``threshold`` fraction of a template's distinct words.

    Returns ``doc_id``, zero-based ``block`` and ``template`` indices, ``label``, ``containment``
    and ``common`` (the ranks of the shared words). Templates without words never match.

    Words are ranked by ascending block frequency across the corpus. A pair is verified only if it
    passes the length, prefix and positional filters. Templates are embedded in the query plan as
    literals, so their size does not depend on the data.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_containment = Fraction(threshold).limit_denominator(1_000_000)
    word_sets = {
        index: words
        for index, (_, text) in enumerate(templates)
        if (words := set(_tokenize_string(text)))
    }
    if not word_sets:
        raise ValueError("no template has any words")
    required_overlap = {
        index: math.ceil(min_containment * len(words))
        for index, words in word_sets.items()
    }
    vocabulary = set().union(*word_sets.values())
    min_overlap = min(required_overlap.values())

    blocks = _tokenize_blocks(select_texts_with_id(documents), vocabulary)
    block_frequencies = dict(
        blocks.select(explode("words")).groupBy("col").count().collect()
    )
    ranked_words = sorted(
        vocabulary, key=lambda word: (block_frequencies.get(word, 0), word)
    )

    def build_template_struct(index: int) -> Column:
        fields = {
            "template": index,
            "label": templates[index][0],
            "needed": required_overlap[index],
            "wanted": sorted(ranked_words.index(word) + 1 for word in word_sets[index]),
        }
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    template_prefixes = (
        documents.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*map(build_template_struct, word_sets))))
        .select(
            "*", _explode_prefix("wanted", col("needed")).alias("wanted_at", "rank")
        )
    )
    prefix_words = {
        word
        for index, words in word_sets.items()
        for word in sorted(words, key=ranked_words.index)[
            : len(words) - required_overlap[index] + 1
        ]
    }
    word_order = split(lit(" ".join(ranked_words)), " ")
    ranks = transform(
        "words", lambda word: array_position(word_order, word).cast("int")
    )
    block_prefixes = (
        blocks.filter(size("words") >= min_overlap)
        # A block with no word from any template prefix cannot match, so drop it before ranking.
        .filter(arrays_overlap("words", lit(sorted(prefix_words))))
        .select("doc_id", "block", sort_array(ranks).alias("held"))
        .select("*", _explode_prefix("held", lit(min_overlap)).alias("held_at", "rank"))
    )
    return (
        block_prefixes.join(broadcast(template_prefixes), "rank")
        .filter("size(held) >= needed")
        .filter("least(size(held) - held_at, size(wanted) - wanted_at) >= needed")
        .withColumn("common", array_intersect("wanted", "held"))
        # Deduplicate pairs by keeping only the row for their first shared prefix word.
        .filter("size(common) >= needed AND array_min(common) = rank")
        .withColumn("containment", size("common") / size("wanted"))
        .select("doc_id", "block", "template", "label", "containment", "common")
    )


def _tokenize_blocks(texts: DataFrame, vocabulary: set[str]) -> DataFrame:
    """Return each block's distinct in-vocabulary words. Other words cannot add to an overlap."""
    vocab_sql = ", ".join(f"'{word}'" for word in sorted(vocabulary))
    blocks = (
        texts.select(
            "doc_id",
            posexplode(split("text", _BLOCK_END_PATTERN)).alias("block", "text"),
        )
        .withColumn("words", _tokenize_column(col("text")))
        .withColumn(
            "words",
            expr(f"array_distinct(filter(words, word -> word IN ({vocab_sql})))"),
        )
    )
    return materialize(blocks.drop("text"))


def _explode_prefix(ranks_column: str, min_overlap: Column) -> Column:
    return posexplode(
        F.slice(ranks_column, 1, greatest(size(ranks_column) - min_overlap + 1, lit(0)))
    )


def _find_phrase_mentions(texts: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Compute ``n_words`` and ``mentions``, searching only texts that contain a phrase's last word."""
    tokenized_phrases = [
        (words, label)
        for phrase, label in phrases.items()
        if (words := _tokenize_string(phrase))
    ]

    def find_mentions(phrase: list[str], label: str) -> Column:
        def match_at(first_word: Column, position: Column) -> Column:
            rest_conditions = (
                get("words", position + n) == word for n, word in enumerate(phrase) if n
            )
            mention = struct(
                position.cast("long").alias("word"), lit(label).alias("label")
            )
            return when(reduce(and_, rest_conditions, first_word == phrase[0]), mention)

        return array_compact(transform("words", match_at))

    prefilter_pattern = "(?i)" + "|".join(
        sorted({words[-1] for words, _ in tokenized_phrases})
    )
    empty_mentions = array().cast("ARRAY<STRUCT<word: BIGINT, label: STRING>>")
    mentions = concat(
        empty_mentions, *(find_mentions(*phrase) for phrase in tokenized_phrases)
    )
    return texts.select(
        "doc_id",
        regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words"),
        when(col("text").rlike(prefilter_pattern), _tokenize_column(col("text"))).alias(
            "words"
        ),
    ).select(
        "doc_id",
        "n_words",
        coalesce(sort_array(mentions), empty_mentions).alias("mentions"),
    )


def _tokenize_column(text: Column) -> Column:
    for letter in _LOWER_TO_ASCII:
        text = replace(text, lit(letter), lit(_OTHER_LETTER))
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(
        _WORD_PATTERN, re.sub(f"[{_LOWER_TO_ASCII}]", _OTHER_LETTER, text).lower()
    )
