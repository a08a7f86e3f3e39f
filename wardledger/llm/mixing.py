"""Source mixing to target weights using weighted sampling without replacement.

Each document gets an exponentially distributed sampling key, divided by its quality weight
(Efraimidis and Spirakis, 2006). Each source contributes as many full epochs as fit its target. The
remainder is filled in key order, using a prefix sum of document sizes. Only built-in Spark
functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardledger.llm.corpus import text_or_empty
from wardledger.operators.joins import lookup_join
from wardledger.operators.running import RunningSum, with_running_values
from wardledger.settings import DEFAULT_SEED
from wardledger.sources.workspace import materialize, materialize_with_metrics

SourceWeights = Sequence[float] | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[!#$%&*+<=>@^|~]+"
_MIN_QUALITY = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: SourceWeights,
    *,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    quality: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``budget`` times the corpus word count.

    ``weights`` is either a mapping by source, where missing sources get 0, or a sequence assigned
    round-robin to sources in code point order, nulls last. The budget is allocated by weight. Each
    source is capped at ``max_epochs`` times its size, and the excess is redistributed by weight.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``,
    ``copies`` and ``taken`` (total words across copies). Each source is within half a document of
    its target. ``quality`` is the sampling weight for the final, partial epoch; by default it
    decreases with the symbol-to-word ratio. Ties are broken by id, and results are deterministic.

    Null text has size 0, a null source counts as its own source, and documents with null or
    non-positive quality are sampled last. Rows with a null id are dropped, rows sharing an id count
    as one document, and other columns are ignored. Empty input gives an empty result.
    """
    doc_stats = _compute_document_stats(documents, quality)
    sources = _allocate_word_budget(
        _compute_source_weights(doc_stats, weights), budget, max_epochs
    )
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / 2**52
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("named")
    keyed_docs = doc_stats.select(
        "*", join_key, (-log(uniform) / col("quality")).alias("key")
    )
    keyed_docs = lookup_join(
        keyed_docs,
        sources.select(join_key, *sources.columns[1:]),
        "named",
        row_id="doc_id",
    )

    full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remaining_words = col("target") - full_epochs * col("source_size")
    copies = full_epochs + (col("ahead") + col("size") / 2 < remaining_words).cast(
        "long"
    )
    return _with_preceding_word_count(keyed_docs).select(
        *("doc_id", "source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
    )


def mix_sources(documents: DataFrame, weights: SourceWeights, **options) -> DataFrame:
    """Return one row per document copy in ``plan_mix``, numbered by a zero-based ``epoch`` column.

    An existing ``epoch`` column is overwritten, and input rows are deduplicated by ``doc_id``.
    """
    copies = (
        plan_mix(documents, weights, **options)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return (
        rows.join(copies, "doc_id")
        .dropDuplicates(["doc_id"])
        .select("row", explode(sequence(lit(0), col("copies") - 1)).alias("epoch"))
        .select(col("row").withField("epoch", col("epoch")).alias("row"))
        .select("row.*")
    )


def _with_preceding_word_count(keyed_docs: DataFrame) -> DataFrame:
    """Add ``ahead``, the total word count of the source's documents with a smaller sampling key.

    The prefix sum is computed in buckets. The density of the log keys is at most 1/e for any
    quality weights, so a source of n documents splits into buckets of about sqrt(n). No task sorts
    more than one bucket or the bucket totals.
    """
    bucketed = keyed_docs.withColumn(
        "band", floor(log("key") * sqrt("source_documents") / math.e)
    )
    source_window = Window.partitionBy("named").orderBy("band")
    offsets = (
        bucketed.groupBy("named", "band")
        .agg(F.sum("size").alias("size"))
        .select(
            "named",
            "band",
            (F.sum("size").over(source_window) - col("size")).alias("offset"),
        )
    )
    bucket_window = Window.partitionBy("named", "band").orderBy("key", "doc_id")
    preceding_words = col("offset") + F.sum("size").over(bucket_window) - col("size")
    return bucketed.join(offsets, ["named", "band"]).withColumn(
        "ahead", preceding_words
    )


def _compute_document_stats(documents: DataFrame, quality: Column | None) -> DataFrame:
    """Materialize one row per document with its id, source, size and a positive quality weight."""
    text = text_or_empty()
    quality_signal = (
        regexp_count(text, lit(_SYMBOL_PATTERN)) if quality is None else quality
    )
    row_stats = documents.filter(isnotnull("doc_id")).select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        regexp_count(text, lit(_WORD_PATTERN)).cast("long").alias("size"),
        quality_signal.cast("double").alias("evidence"),
    )
    doc_stats = row_stats.groupBy("doc_id").agg(
        *(F.max(c).alias(c) for c in row_stats.columns[1:])
    )
    default_quality = expr("1 / (1 + 10 * evidence / greatest(size, 1))")
    weight = default_quality if quality is None else col("evidence")
    clamped_weight = greatest(nanvl(weight, lit(0.0)), lit(_MIN_QUALITY))
    return materialize(
        doc_stats.select("doc_id", "source", "size", clamped_weight.alias("quality"))
    )


def _compute_source_weights(doc_stats: DataFrame, weights: SourceWeights) -> DataFrame:
    """Compute word count, document count and ``weight`` per source, for any number of sources."""
    sources = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_documents")
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    sortable_sources = materialize(
        sources.withColumns({"one": lit(1), "last": isnull("source")})
    )
    ranked_sources = with_running_values(
        sortable_sources, "one", ["last", "source"], place=RunningSum("one")
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return ranked_sources.select(*sources.columns, weight.alias("weight"))


def _allocate_word_budget(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source hits its cap."""
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    cap = col("source_size") * float(max_epochs)
    weight = greatest("weight", lit(0.0))
    words_per_weight = 0.0
    previous_capped_count = None
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == previous_capped_count or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = max(
            words_per_weight,
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight,
        )
        previous_capped_count = capped_count
