"""Tests for the quality classifier, evaluated on held-out labels."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import corpus, generate_text, with_conflicting_columns
from tests.support import tuples, unordered
from wardledger.llm.quality import (
    NUM_FEATURES,
    FtrlOptimizer,
    QualityModel,
    extract_hashed_features,
    train_quality_model,
)
from wardledger.llm.queries import quality_scores
from wardledger.sources.tables import read_tables


def test_predicts_held_out_labels_without_leakage(spark, medium):
    documents_df, labels_df = read_tables(spark, medium, "documents", "labels")
    scores = unordered(quality_scores(spark, medium))
    true_labels = dict(tuples(labels_df.select("doc_id", "quality")))
    assert len(scores) == documents_df.count()
    for doc_id, held_out, score, predicted in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        predictions = [
            row[3] for row in scores if row[1] and true_labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0

    is_held_out = col("doc_id").isin([row[0] for row in scores if row[1]])
    flipped_labels_df = labels_df.withColumn(
        "quality", F.abs(col("quality") - is_held_out.cast("int"))
    )
    modified_source = {
        "documents": documents_df.select("doc_id", "text").repartition(5),
        "labels": flipped_labels_df,
    }
    assert unordered(quality_scores(spark, modified_source)) == scores


def test_ftrl_updates_match_published_algorithm():
    ftrl = FtrlOptimizer(epochs=2)
    texts = pa.array(["a b a", "B!! B!!", "b a"])
    labels = [1, 0, 1]
    features, values, offsets = extract_hashed_features(texts)
    z = np.zeros(NUM_FEATURES)
    n = np.zeros(NUM_FEATURES)

    def compute_weight(i):
        if abs(z[i]) <= ftrl.l1:
            return 0.0
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return -(z[i] - math.copysign(ftrl.l1, z[i])) / denominator

    for row in [0, 1, 2] * 2:
        row_slice = slice(offsets[row], offsets[row + 1])
        example = dict(zip(features[row_slice].tolist(), values[row_slice].tolist()))
        probability = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in example.items()))
        )
        for i, x in example.items():
            g = (probability - labels[row]) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / ftrl.alpha * compute_weight(i)
            n[i] += g * g
    assert np.allclose(ftrl.learn(np.zeros((2, NUM_FEATURES)), texts, labels), [z, n])


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["so so", "so", None, "", "so it is.\nSo!"]
    features, values, offsets = extract_hashed_features(pa.array(texts))
    for row, text in enumerate(texts):
        expected = extract_hashed_features(pa.array([text], pa.string()))
        row_slice = slice(offsets[row], offsets[row + 1])
        assert np.array_equal(features[row_slice], expected[0]) and np.array_equal(
            values[row_slice], expected[1]
        )


def test_sharded_training_handles_edge_case_rows_and_model_round_trips(spark, tmp_path):
    texts = {n: generate_text(n, 40) if n % 2 else f"W{n}!! " * 40 for n in range(120)}
    rows = [*texts.items(), (1, texts[1]), (200, None), (None, "text")]
    labels_df = spark.range(-5, 201).selectExpr(
        "id AS doc_id", "if(id = 7, NULL, id % 2) AS quality"
    )
    documents_df = with_conflicting_columns(corpus(spark, rows))
    model = train_quality_model(
        documents_df, labels_df.union(labels_df), shard_size=30, max_examples=110
    )
    model.save(spark, str(tmp_path / "model"))
    loaded_model = QualityModel.load(spark, str(tmp_path / "model"))

    spam_text = generate_text(2, 1000) + " W7777!!" * 100_000
    unseen_df = corpus(
        spark, {0: generate_text(-1, 100_000), 1: spam_text, 2: None, 3: ""}
    )
    clean_score, spam_score, null_score, empty_score = dict(
        tuples(unseen_df.select("doc_id", loaded_model.score("text")))
    ).values()
    assert clean_score > 0.9 and spam_score < 0.1 and 0 < null_score == empty_score < 1


@pytest.mark.parametrize("texts", [{}, {1: "text"}])
def test_scores_are_neutral_without_labels(spark, texts):
    labels_df = spark.range(0).selectExpr("id AS doc_id", "1 AS quality")
    scores_df = quality_scores(
        spark, {"documents": corpus(spark, texts), "labels": labels_df}
    )
    assert tuples(scores_df.select("score")) == [(0.5,)] * len(texts)
