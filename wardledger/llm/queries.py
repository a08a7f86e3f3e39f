"""Queries that run the corpus operators on a source's full tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from wardledger.llm import credentials, personal_data
from wardledger.llm.corpus import select_texts_with_id
from wardledger.llm.decontamination import find_leaks
from wardledger.llm.licenses import scan_licenses
from wardledger.llm.mixing import plan_mix
from wardledger.llm.near_duplicates import find_near_duplicate_groups
from wardledger.llm.quality import QualityModel, train_quality_model
from wardledger.llm.repeats import deduplicate_substrings
from wardledger.llm.search import quantize_vector, find_top_k_matches
from wardledger.sources.tables import Location, read_table, read_tables

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3

# Source weights (assigned round-robin), budget relative to corpus size, and max epochs per source.
MIX_OPTIONS = {"weights": (5, 2, 1), "budget": 1.5, "max_epochs": 2}

# Fixed span kinds that are counted and hashed, so runs stay comparable as rules are added.
_BASE_SECRET_KINDS = ("assign", "access", "hex")
_BASE_PERSONAL_DATA_KINDS = ("email", "ip", "card", "phone")


def repeated_passages(spark: SparkSession, source: Location) -> DataFrame:
    """Return per-document statistics after removing all previously seen 100-byte substrings.

    ``n_spans`` counts the maximal removed spans, and ``kept_sha256`` hashes the remaining bytes.
    """
    deduplicated = deduplicate_substrings(
        read_table(spark, source, "documents"), min_length=100
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_contamination(spark: SparkSession, source: Location) -> DataFrame:
    """Flag documents that contain a benchmark item with up to 20% of its words edited.

    ``n_items`` counts the matched items. ``fewest_edits`` is the minimum edit distance, or null if
    nothing matches.
    """
    documents, benchmark = read_tables(spark, source, "documents", "benchmark")
    leaks = (
        find_leaks(documents, benchmark)
        .groupBy("doc_id")
        .agg(count("*").alias("items"), F.min("edits").alias("fewest_edits"))
    )
    return (
        documents.select("doc_id")
        .join(leaks, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "items IS NOT NULL AS contaminated",
            "coalesce(items, 0) AS n_items",
            "fewest_edits",
        )
    )


def license_findings(spark: SparkSession, source: Location) -> DataFrame:
    """Return the licenses detected in each document.

    The ``base`` columns, ``first_word`` and ``last_word`` cover phrase matches only. ``labels``
    also includes template matches, and ``score`` is the highest template containment.
    """
    return scan_licenses(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def quality_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's probability of being high quality, and ``predicted`` (1 if >= 0.3).

    Labels for 20% of the ids are excluded from training and flagged ``held_out`` for evaluation.
    """
    documents, labels = read_tables(spark, source, "documents", "labels")
    score = fit_on_training_split(documents, labels).score(col("text"))
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Count the words sampled per document, including repeats, for a mix of 150% of the corpus.

    Sources are assigned weights 5, 2 and 1 round-robin, and each is capped at two epochs.
    """
    mix = plan_mix(read_table(spark, source, "documents"), **MIX_OPTIONS)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def secret_findings(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, ordered by start, then kind.

    ``spans`` lists all findings, and ``base_sha256`` hashes those of the three base kinds.
    ``n_live`` counts likely real credentials, and ``n_examples`` counts example values shared by
    many sources.
    """
    documents = read_table(spark, source, "documents")
    kinds = lit([rule.kind for rule in credentials.SECRET_RULES])
    span = struct("start", array_position(kinds, col("kind")), "kind", "end", "verdict")
    findings = credentials.find_secrets(documents).groupBy("doc_id")
    findings = findings.agg(sort_array(collect_set(span)).alias("spans"))
    spans = coalesce("spans", array())
    return (
        select_texts_with_id(documents)
        .join(findings, "doc_id", "left")
        .select(
            "doc_id",
            *_summarize_spans(spans, _BASE_SECRET_KINDS),
            _count_occurrences(spans["verdict"], credentials.LIVE).alias("n_live"),
            _count_occurrences(spans["verdict"], credentials.EXAMPLE).alias(
                "n_examples"
            ),
        )
    )


def near_duplicate_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicate_groups(
        read_table(spark, source, "documents"), width=4, threshold=0.85
    )


def nearest_embeddings(spark: SparkSession, source: Location) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th id.

    Vectors are quantized in steps of 1/256.
    """
    vectors = read_table(spark, source, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize_vector(col("embedding")).alias("vector")
    )
    return find_top_k_matches(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def personal_data_findings(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's personal data as ``kind:start:end``, ordered by kind, then start.

    ``spans`` lists all findings, ``base_sha256`` hashes those of the four base kinds, and ``score``
    is the highest span score, or 0 if there are none.
    """
    spans = personal_data.find_personal_data_spans(col("text"))
    findings = read_table(spark, source, "documents").select(
        "doc_id", spans.alias("found")
    )
    return findings.select(
        "doc_id",
        *_summarize_spans(col("found"), _BASE_PERSONAL_DATA_KINDS),
        coalesce(array_max("found.score"), lit(0.0)).alias("score"),
    )


def fit_on_training_split(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality model on the labels that are not held out."""
    return train_quality_model(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _summarize_spans(spans: Column, base_kinds: tuple[str, ...]) -> list[Column]:
    def format_spans(span_array: Column) -> Column:
        parts = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_spans = F.filter(spans, lambda span: span["kind"].isin(*base_kinds))
    return [
        *(
            _count_occurrences(spans["kind"], kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target)).cast("long")
