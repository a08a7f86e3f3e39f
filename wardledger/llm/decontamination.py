"""Benchmark decontamination by approximate matching of benchmark items against documents.

To allow k word edits, an item is split into k + 1 disjoint n-grams. By the pigeonhole principle,
every occurrence contains at least one of them unchanged. N-grams are looked up by hash, and the
words around each hit are verified with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    expr,
    floor,
    inline_outer,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from wardledger.llm import arrays
from wardledger.llm.corpus import (
    replace_invalid_utf8,
    select_texts_with_id,
    text_or_empty,
)
from wardledger.operators.joins import lookup_join, prefilter_by_keys
from wardledger.sources.workspace import materialize, materialize_with_metrics

BROADCAST_BYTES = 16 << 20

_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))
_WORD_BYTE_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPT_CHAR = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_FILTER_BITS = 20
_ITEM_OVERHEAD = 64

# The join path broadcasts a 16 MB prefilter bitmap and groups each text's items into 256 KB bundles.
_BITMAP_WORDS = 1 << 21
_BUNDLE_BYTES = 1 << 18


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and the minimum ``edits`` for each item found in a document.

    An item of n words matches if some span of the text is within floor(n * ``error_rate``) word
    insertions, deletions or substitutions. Case, punctuation and whitespace are ignored, and in
    scripts without spaces each character counts as a word.

    The benchmark's size is estimated first. Up to ``broadcast_bytes`` it is broadcast, and the
    documents are scanned once without a shuffle. A larger benchmark is joined on n-gram hashes,
    which scans the documents twice and gives the same result.

    Null or empty texts and items without words never match. Invalid UTF-8 separates words like
    punctuation. Documents and items with a null id are dropped, duplicates count once, and other
    columns are ignored.
    """
    texts = select_texts_with_id(documents)
    items = _prepare_benchmark_items(benchmark)
    rate = _rate_to_fraction(error_rate)
    if _estimate_total_bytes(items) <= broadcast_bytes:
        matches = texts.select(
            "doc_id", inline_outer(_match_broadcast_items(items, rate))
        ).dropna()
    else:
        matches = _find_leaks_by_join(texts, items, rate)
    return matches.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.2,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_leaks`` match, unchanged. Each row is checked independently."""
    items = _prepare_benchmark_items(benchmark)
    rate = _rate_to_fraction(error_rate)
    if _estimate_total_bytes(items) <= broadcast_bytes:
        return documents.filter(F.size(_match_broadcast_items(items, rate)) == 0)
    row_key = xxhash64(documents["doc_id"], documents["text"])
    texts = documents.select(row_key.alias("doc_id"), text_or_empty().alias("text"))
    contaminated_keys = materialize(
        _find_leaks_by_join(texts, items, rate).select("doc_id").distinct()
    )
    return documents.join(
        contaminated_keys, row_key == contaminated_keys["doc_id"], "anti"
    )


def fewest_edits(pattern: Sequence[int], text: Iterable[int]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative
    vertical deltas (Myers, 1999). Python's arbitrary-precision integers allow any pattern length.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


def _rate_to_fraction(error_rate: float) -> Fraction:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    return Fraction(error_rate).limit_denominator(1_000_000)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return replace_invalid_utf8(
        benchmark.select(col("item_id").cast("long"), "text").dropna()
    )


def _item_bytes() -> Column:
    return octet_length("text") + _ITEM_OVERHEAD


def _estimate_total_bytes(items: DataFrame) -> int:
    return items.agg(F.sum(_item_bytes())).first()[0] or 0


def _match_broadcast_items(items: DataFrame, rate: Fraction) -> Column:
    """Broadcast a small benchmark and return an array column of the items found in ``text``."""
    broadcast_items = items.sparkSession.sparkContext.broadcast(
        items.distinct().toArrow()
    )

    @arrow_udf("ARRAY<STRUCT<item_id: BIGINT, edits: INT>>")
    def match_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = _NgramIndex(broadcast_items.value, rate)
        for texts in batches:
            matches = [
                row
                for chunk in arrays.chunks(texts)
                for row in index.leaks(texts[chunk])
            ]
            yield pa.array(matches, _LEAKS_ARROW_TYPE)

    return match_items(make_valid_utf8(text_or_empty()))


def _find_leaks_by_join(
    texts: DataFrame, items: DataFrame, rate: Fraction
) -> DataFrame:
    """Find leaks for a benchmark of any size, verifying only text-item pairs that share an n-gram."""
    texts = replace_invalid_utf8(texts)
    items = materialize(items.distinct())
    candidates = _find_candidate_pairs(texts, items, rate)
    cumulative_bytes = F.sum(_item_bytes()).over(
        Window.partitionBy("doc_id").orderBy("item_id")
    )
    bundles = (
        lookup_join(candidates, items, "item_id", row_id="doc_id", how="inner")
        .withColumn("bundle", floor(cumulative_bytes / _BUNDLE_BYTES))
        .groupBy("doc_id", "bundle")
        .agg(collect_list(struct("item_id", "text")).alias("items"))
    )
    # Force a sort-merge join: Spark's size estimate ignores repeated items, so a broadcast is unsafe.
    joined = prefilter_by_keys(texts, candidates, "doc_id").join(
        bundles.hint("merge"), "doc_id"
    )
    return joined.mapInArrow(
        partial(_verify_candidates, rate=rate),
        "doc_id BIGINT, item_id BIGINT, edits INT",
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, rate: Fraction
) -> DataFrame:
    """Materialize the ``(doc_id, item_id)`` pairs where the text contains one of the item's n-grams.

    Each item n-gram sets one bit in a bitmap that filters out most text n-grams before the join.
    Its size is fixed, so a larger benchmark gives more false positives, but never false negatives.
    """
    item_ngrams, metrics = materialize_with_metrics(
        items.mapInArrow(
            partial(_hash_item_ngrams, rate=rate),
            "piece BIGINT, item_id BIGINT, words BIGINT",
        ),
        lengths=collect_set("words"),
    )
    bitmap_entries = (
        item_ngrams.groupBy(pmod(shiftright("piece", 6), _BITMAP_WORDS).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(piece & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[bitmap_entries["word"].to_numpy()] = bitmap_entries["bits"].to_numpy()
    broadcast_bitmap = texts.sparkSession.sparkContext.broadcast(bitmap)
    lengths = metrics["lengths"]
    text_ngrams = texts.mapInArrow(
        lambda batches: _filter_candidate_ngrams(
            batches, lengths, broadcast_bitmap.value
        ),
        "doc_id BIGINT, piece BIGINT",
    )
    hits = lookup_join(
        materialize(text_ngrams), item_ngrams, "piece", row_id="doc_id", how="inner"
    )
    return materialize(hits.select("doc_id", "item_id").distinct())


def _hash_item_ngrams(
    batches: Iterator[pa.RecordBatch], rate: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the hash, item id and word count of each item n-gram."""
    for items in (
        batch[chunk] for batch in batches for chunk in arrays.chunks(batch["text"])
    ):
        for length, (hashes, item_indices, _) in _NgramIndex(
            pa.table(items), rate
        ).by_length.items():
            columns = {
                "piece": hashes.view(np.int64),
                "item_id": items["item_id"].take(item_indices),
            }
            yield pa.record_batch(columns | {"words": np.full(len(hashes), length)})


def _filter_candidate_ngrams(
    batches: Iterator[pa.RecordBatch], lengths: list[int], bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct n-grams of the given lengths that pass the bitmap filter."""
    for texts in (
        batch[chunk] for batch in batches for chunk in arrays.chunks(batch["text"])
    ):
        word_hashes, offsets = _hash_words(texts["text"])
        for length in lengths:
            ngrams = arrays.hash_ngrams(word_hashes, length).view(np.int64)
            positions = np.flatnonzero(
                bitmap[(ngrams >> 6) % len(bitmap)] >> (ngrams & 63) & 1
            )
            doc_ids = texts["doc_id"].take(
                np.searchsorted(offsets, positions, "right") - 1
            )
            candidates = pa.table({"doc_id": doc_ids, "piece": ngrams[positions]})
            yield from _drop_duplicates(candidates).to_batches()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], rate: Fraction
) -> Iterator[pa.RecordBatch]:
    """Verify texts against their candidate ``items`` and yield the confirmed leaks."""
    for texts in (
        batch[chunk] for batch in batches for chunk in arrays.chunks(batch["text"])
    ):
        items = _drop_duplicates(pa.Table.from_struct_array(texts["items"].flatten()))
        leaks = pa.array(
            _NgramIndex(items, rate).leaks(texts["text"]), _LEAKS_ARROW_TYPE
        )
        doc_ids = texts["doc_id"].take(leaks.value_parent_indices())
        yield pa.RecordBatch.from_struct_array(leaks.flatten()).add_column(
            0, "doc_id", doc_ids
        )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.schema.names, use_threads=False).aggregate([])


class _NgramIndex:
    """An index of benchmark item n-grams, grouped by length and sorted by hash."""

    def __init__(self, items: pa.Table, rate: Fraction):
        self.item_ids = items["item_id"].to_pylist()
        self.words, self.bounds = _hash_words(items["text"].combine_chunks())
        sizes = np.diff(self.bounds)
        self.budgets = sizes * rate.numerator // rate.denominator
        counts = np.where(sizes > 0, self.budgets + 1, 0)
        item_indices = np.repeat(np.arange(len(sizes)), counts)
        ngram_indices = arrays.positions_within_groups(counts)
        starts, ends = (
            (ngram_indices + n) * sizes[item_indices] // counts[item_indices]
            for n in (0, 1)
        )

        self.by_length = {}
        self.might_hit = np.zeros(1 << _FILTER_BITS, bool)
        for length in np.unique(ends - starts).tolist():
            selected = np.flatnonzero(ends - starts == length)
            positions = self.bounds[item_indices[selected]] + starts[selected]
            hashes = arrays.hash_ngrams(self.words, length)[positions]
            order = np.argsort(hashes)
            self.by_length[length] = (
                hashes[order],
                item_indices[selected[order]],
                starts[selected[order]],
            )
            self.might_hit[_bitmap_positions(hashes)] = True

    def leaks(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        word_hashes, offsets = _hash_words(texts)
        matches: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        for (row, item), starts in self._hits(word_hashes, offsets).items():
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            max_edits, text = (
                self.budgets[item],
                word_hashes[offsets[row] : offsets[row + 1]],
            )
            edits = min(
                fewest_edits(pattern, text[max(start, 0) : end].tolist())
                for start, end in _merge_search_windows(starts, len(pattern), max_edits)
            )
            if edits <= max_edits:
                matches[row].append((self.item_ids[item], edits))
        return matches

    def _hits(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each (text, item) index pair to the item start positions implied by its n-gram hits."""
        hits = defaultdict(set)
        for length, (hashes, item_indices, starts) in self.by_length.items():
            ngrams = arrays.hash_ngrams(word_hashes, length)
            positions = np.flatnonzero(self.might_hit[_bitmap_positions(ngrams)])
            matched_indices, first_entries = arrays.lookup_sorted(
                hashes, ngrams[positions]
            )
            counts = (
                np.searchsorted(hashes, hashes[first_entries], "right") - first_entries
            )
            positions = np.repeat(positions[matched_indices], counts)
            entries = np.repeat(first_entries, counts) + arrays.positions_within_groups(
                counts
            )
            rows = np.searchsorted(offsets, positions, "right") - 1
            item_starts = positions - offsets[rows] - starts[entries]
            for row, item, start in zip(
                rows.tolist(), item_indices[entries].tolist(), item_starts.tolist()
            ):
                hits[row, item].add(start)
        return hits


def _merge_search_windows(
    starts: set[int], size: int, max_edits: int
) -> Iterator[tuple[int, int]]:
    """Yield the search windows around candidate starts, merging those that overlap or touch."""
    sorted_starts = sorted(starts)
    first_start = sorted_starts[0]
    for start, next_start in pairwise([*sorted_starts, math.inf]):
        if next_start - start > size + 2 * max_edits:
            yield first_start - max_edits, start + size + max_edits
            first_start = next_start


def _bitmap_positions(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words and each text's offset into them."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    if pc.any(
        pc.match_substring_regex(
            texts, f"{_NON_ASCII_SEPARATOR}|{_UNSPACED_SCRIPT_CHAR}"
        )
    ).as_py():
        texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
        texts = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_CHAR, r" \0 ")
    data, text_offsets = arrays.concat_text_bytes(texts)
    starts, ends, word_offsets = arrays.find_word_spans(
        data, text_offsets, _WORD_BYTE_MASK
    )
    return arrays.hash_spans(data, starts, ends), word_offsets
