"""Five-stage pipeline that builds a training mix from raw documents.

Each stage consumes the full output of the previous one. That output is written as Parquet to the
shared directory and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardledger.llm.corpus import shuffles_released
from wardledger.llm.credentials import redact_secrets
from wardledger.llm.decontamination import drop_contaminated
from wardledger.llm.mixing import mix_sources
from wardledger.llm.near_duplicates import drop_near_duplicates
from wardledger.llm.queries import MIX_OPTIONS, QUALITY_THRESHOLD, fit_on_training_split
from wardledger.sources.tables import read_table, read_tables
from wardledger.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop rows scoring below 0.3.

    Null text is scored as an empty string. If ``sf_dir`` has no labels, all rows are kept.
    """
    model = fit_on_training_split(*read_tables(spark, sf_dir, "documents", "labels"))
    return docs.filter(model.score(col("text")) >= QUALITY_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingles, Jaccard >= 0.8).

    Documents with no words are kept. Identical rows are deduplicated and null IDs are dropped.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact likely live credentials, keeping all rows and updating ``n_chars`` on changed ones."""
    return redact_secrets(docs, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix, with one row per document for each ``epoch`` that uses it.

    A null source is treated as a separate source, and null text counts as zero words.
    """
    return mix_sources(docs, **MIX_OPTIONS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_live_secrets),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        result = stage(spark, docs, sf_dir)
        with shuffles_released(spark):
            docs = materialize(result)
    return docs
