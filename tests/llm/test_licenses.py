"""Tests for license scanning, checked against brute-force matching of blocks to templates."""

import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    corpus,
    generate_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, get_physical_plan, unordered
from wardledger.llm.licenses import (
    _WORD_PATTERN,
    LICENSE_PHRASES,
    scan_licenses,
    find_template_matches,
)
from wardledger.llm.queries import license_findings


def test_finds_expected_licenses_with_edge_cases(spark, as_if_large):
    wrapped_text = (
        "Redistribution and use in source and binary forms, with or\nwithout modification, are"
        " allowed provided that the\nfollowing conditions are met."
    )
    rows = [
        (1, "Released under the MIT License."),
        (2, "x mit_LICENSE, Apache\nlicense; general public license mit license"),
        (3, "Intro.\nLicensed under CC BY-NC 4.0.\nAll rights reserved."),
        (4, wrapped_text),
        (5, "All of it.\nRights are reserved."),
        (6, "MİT license, émit license, mit licenses"),
        (7, None),
        (8, ""),
        (8, ""),
        (9, generate_text(1, 100_000) + " Apache License"),
        (None, "MIT License"),
    ]
    result = license_findings(
        spark, {"documents": with_conflicting_columns(corpus(spark, rows))}
    )
    assert_scalable_plan(result)
    assert unordered(result) == [
        (1, 5, 1, 3, 3, "mit", "mit", 1.0),
        (2, 10, 4, 1, 8, "apache,gpl,mit", "apache,gpl,mit", 0.0),
        (3, 11, 0, None, None, "", "cc-by-nc,proprietary", 1.0),
        (4, 21, 0, None, None, "", "bsd", 18 / 19),
        (5, 6, 0, None, None, "", "", 0.0),
        (6, 6, 0, None, None, "", "", 0.0),
        (7, 0, 0, None, None, "", "", 0.0),
        (8, 0, 0, None, None, "", "", 0.0),
        (8, 0, 0, None, None, "", "", 0.0),
        (9, 100_002, 1, 100_000, 100_000, "apache", "apache", 0.0),
    ]


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def generate_words(count):
        return [f"w{int(rng.expovariate(0.15))}" for _ in range(count)]

    templates = [set(generate_words(rng.randrange(1, 12))) for _ in range(15)]
    blocks = {
        n: [generate_words(rng.randrange(1, 45)) for _ in range(4)] for n in range(60)
    }
    texts = {n: ".\n".join(map(" ".join, lines)) for n, lines in blocks.items()}
    matches_df = find_template_matches(
        corpus(spark, texts),
        [("label", " ".join(template)) for template in templates],
        percent / 100,
    )
    assert unordered(
        matches_df.select("doc_id", "block", "template", "containment")
    ) == [
        (
            doc_id,
            block_index,
            template_index,
            len(template & set(block_words)) / len(template),
        )
        for doc_id, lines in blocks.items()
        for block_index, block_words in enumerate(lines)
        for template_index, template in enumerate(templates)
        if 100 * len(template & set(block_words)) >= percent * len(template)
    ]


def test_prefilters_blocks_by_rare_template_words(spark):
    texts = {1: "all rights", 2: "rights of all", 3: "All rights reserved"}
    matches_df = find_template_matches(
        corpus(spark, texts), [("proprietary", "All rights reserved")]
    )
    assert re.search(
        r"Filter .*arrays_overlap\(words#\d+, \[reserved\]\)",
        get_physical_plan(matches_df),
    )
    assert unordered(matches_df.select("doc_id", "containment")) == [(3, 1.0)]


def test_findings_match_reference_on_sample_data(spark, medium):
    expected = []
    for doc_id, text in read_texts(medium).items():
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        matches = {
            position: label
            for phrase, label in LICENSE_PHRASES.items()
            for position in range(len(words))
            if " ".join(words[position : position + phrase.count(" ") + 1]) == phrase
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(words), len(matches), *match_bounds, labels))
    rows = unordered(license_findings(spark, medium))
    assert [row[:6] for row in rows] == expected
    assert {"mit", "apache", "gpl", "cc-by-nc", "proprietary"} <= {
        row[6] for row in rows
    }


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(0x180)), "\u2028", "\u212a", "\U0001f600"]
    texts = {n: f"mit{char}license" for n, char in enumerate(chars)}
    result = scan_licenses(corpus(spark, texts)).select("doc_id", "n_words", "labels")
    delimiters = set(chars[:128]) - set(string.ascii_letters + string.digits)
    assert unordered(result) == [
        (n, 2, ["mit"]) if char in delimiters else (n, 1, [])
        for n, char in enumerate(chars)
    ]


def test_word_pattern_avoids_sequential_range_checks():
    assert "-" not in _WORD_PATTERN


def test_duplicate_ids_share_template_matches_but_not_word_counts(spark, as_if_large):
    rows = [
        (1, "All rights reserved.\n\n\nMIT\n\nLicense"),
        (1, "a b"),
        (1, None),
        (2, ".\n"),
    ]
    assert unordered(license_findings(spark, {"documents": corpus(spark, rows)})) == [
        (1, 0, 0, None, None, "", "proprietary", 1.0),
        (1, 2, 0, None, None, "", "proprietary", 1.0),
        (1, 5, 1, 3, 3, "mit", "mit,proprietary", 1.0),
        (2, 0, 0, None, None, "", "", 0.0),
    ]


def test_treats_invalid_utf8_bytes_as_letters(spark):
    # Synthetic input: a lead byte without continuation bytes, and a byte never valid in UTF-8.
    text = lit(b"\xf0 a\xffb.\nReleased under the MIT License").cast("string")
    documents = corpus(spark, {1: ""}).withColumn("text", text)
    result = license_findings(spark, {"documents": documents})
    assert unordered(result) == [(1, 7, 1, 5, 5, "mit", "mit", 1.0)]


def test_empty_input(spark):
    assert license_findings(spark, {"documents": corpus(spark, [])}).collect() == []
