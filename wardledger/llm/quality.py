"""A quality classifier: logistic regression on hashed word n-grams.

Training uses FTRL-Proximal (McMahan et al., 2013). Shards are trained in parallel and their
optimizer states are averaged after each pass. Scoring is a single sparse dot product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from wardledger.llm import arrays
from wardledger.llm.corpus import select_texts_with_id
from wardledger.llm.packing import group_by_shard
from wardledger.sources.workspace import materialize_with_metrics

FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

_BIAS_INDEX = 0
_SHARD_BYTES = 16 << 20
# Shards emit fixed-point integer deltas, so their sum does not depend on aggregation order.
_FIXED_POINT_SCALE = 1 << 32
_SPACE, _WORD, _MARK, _LINE_END = range(4)
_WORD_WIDTHS, _SHAPE_WIDTHS = (1, 2), (1, 2, 3)


def _byte_class(byte: int) -> int:
    if byte > 127 or chr(byte).isalnum():
        return _WORD
    return _LINE_END if chr(byte) == "\n" else _SPACE if chr(byte).isspace() else _MARK


def _byte_shape(byte: int) -> int:
    if byte > 127 or chr(byte).islower():
        return ord("a")
    return (
        ord("A") if chr(byte).isupper() else ord("0") if chr(byte).isdigit() else byte
    )


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))
_BYTE_SHAPES = bytes(map(_byte_shape, range(256)))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal optimizer. Its state array has rows ``z`` and ``n``, indexed by feature."""

    alpha: float = 3.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, texts: pa.Array, labels: list[int]
    ) -> np.ndarray:
        """Train on the examples in order, ``epochs`` times, and return the updated state."""
        examples = []
        for chunk in arrays.chunks(texts):
            features, values, offsets = extract_hashed_features(texts[chunk])
            examples += [
                (features[start:end], values[start:end])
                for start, end in pairwise(offsets)
            ]
        state = state.copy()
        all_z, all_n = state
        for (features, values), label in list(zip(examples, labels)) * self.epochs:
            z, n = all_z[features], all_n[features]
            weights = self.weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            all_n[features] = new_n = n + gradient**2
            all_z[features] = (
                z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
            )
        return state


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with ``NUM_FEATURES`` weights (2 MB for any training set)."""

    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Predict the probability of label 1 from the full text alone. Null is treated as empty."""
        broadcast_weights = SparkSession.active().sparkContext.broadcast(self.weights)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for chunk in arrays.chunks(texts):
                features, values, offsets = extract_hashed_features(texts[chunk])
                margins[chunk] = np.add.reduceat(
                    broadcast_weights.value[features] * values, offsets[:-1]
                )
            return pa.array(_sigmoid(margins))

        return quality(text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nonzero weights to a new Parquet table."""
        features = np.flatnonzero(self.weights)
        table = pa.table({"feature": features, "weight": self.weights[features]})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        table = spark.read.parquet(path).toArrow()
        weights = np.zeros(NUM_FEATURES)
        weights[table["feature"].to_numpy()] = table["weight"].to_numpy()
        return cls(weights)


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 20_000,
    shard_size: int = 2_000,
    passes: int = 3,
    ftrl: FtrlOptimizer = FtrlOptimizer(),
) -> QualityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` labels are sampled by a hash of id and label, which bounds the
    broadcast size. The result does not depend on input partitioning. Null labels and labels without
    a document are skipped, and duplicate labels count once. Without examples, all scores are 0.5.
    """
    sampled_labels = (
        labels.filter(col(label).isin(0, 1))
        .select(col("doc_id").cast("long"), col(label).cast("int").alias("label"))
        .distinct()
        .withColumn("draw", xxhash64("doc_id", "label"))
        .orderBy("draw")
        .limit(max_examples)
    )
    examples, metrics = materialize_with_metrics(
        select_texts_with_id(documents).join(broadcast(sampled_labels), "doc_id"),
        shards=greatest(
            count("*") / shard_size, F.sum(octet_length("text")) / _SHARD_BYTES
        ),
    )
    state = np.zeros((2, NUM_FEATURES))
    if shards := math.ceil(metrics["shards"]):
        for _ in range(passes):
            state = _train_and_average_shards(examples, shards, state, ftrl)
    return QualityModel(ftrl.weights(*state))


def extract_hashed_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors in CSR form: feature indices, values and per-text offsets.

    Runs of punctuation and newlines count as words. N-grams are built from both words and word
    shapes. Shapes encode case, punctuation and whether a word repeats one of the previous two, so
    they generalize to unseen words. Each value is the square root of the n-gram's relative
    frequency, which normalizes for text length.
    """
    content, text_offsets = arrays.concat_text_bytes(texts)
    starts, ends, word_offsets = arrays.find_word_spans(
        content, text_offsets, _BYTE_CLASSES
    )
    word_hashes = arrays.hash_spans(content, starts, ends)
    key_type = np.min_scalar_type(len(texts) << FEATURE_BITS)
    doc_keys = np.arange(len(texts) + 1, dtype=key_type) << FEATURE_BITS
    word_doc_keys = np.repeat(doc_keys[:-1], np.diff(word_offsets))

    byte_shapes = np.frombuffer(content.translate(_BYTE_SHAPES), np.uint8)
    word_shapes = (
        byte_shapes[starts].astype(np.uint64) << 9
        | byte_shapes[ends - 1].astype(np.uint64) << 1
    )
    for lag in (1, 2):
        word_shapes[lag:] |= (word_hashes[lag:] == word_hashes[:-lag]) & (
            word_doc_keys[lag:] == word_doc_keys[:-lag]
        )

    keys = [doc_keys[:-1] + _BIAS_INDEX]
    for tokens, widths in (
        (word_hashes, _WORD_WIDTHS),
        (arrays.mix_bits(word_shapes), _SHAPE_WIDTHS),
    ):
        for width in widths:
            ngrams = arrays.hash_ngrams(tokens, width) >> np.uint64(64 - FEATURE_BITS)
            ngram_doc_keys = word_doc_keys[: len(ngrams)]
            feature_keys = ngram_doc_keys | np.maximum(
                ngrams.astype(key_type), _BIAS_INDEX + 1
            )
            keys.append(feature_keys[ngram_doc_keys == word_doc_keys[width - 1 :]])
    keys = np.sort(np.concatenate(keys))
    run_boundaries = arrays.find_run_boundaries(keys)
    keys = keys[run_boundaries[:-1]]
    offsets = np.searchsorted(keys, doc_keys)
    totals = np.repeat(np.diff(run_boundaries[offsets]), np.diff(offsets))
    values = np.sqrt(np.diff(run_boundaries) / totals, dtype=np.float32)
    values[offsets[:-1]] = 1
    return (keys & (NUM_FEATURES - 1)).astype(np.int32), values, offsets


def _train_and_average_shards(
    examples: DataFrame, shards: int, state: np.ndarray, ftrl: FtrlOptimizer
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the average of the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def compute_state_delta(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_pylist()
        delta = ftrl.learn(broadcast_state.value, texts, labels) - broadcast_state.value
        z, n = np.rint(delta * _FIXED_POINT_SCALE).astype(np.int64)
        updated = np.flatnonzero(z | n)
        return pa.table({"feature": updated, "z": z[updated], "n": n[updated]})

    delta_sums = (
        group_by_shard(
            examples.withColumn("shard", pmod("draw", lit(shards)).cast("int")), shards
        )
        .applyInArrow(compute_state_delta, "feature BIGINT, z BIGINT, n BIGINT")
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    mean_state = state.copy()
    scaled_deltas = np.array([delta_sums["z"], delta_sums["n"]])
    mean_state[:, delta_sums["feature"].to_numpy()] += (
        scaled_deltas / _FIXED_POINT_SCALE / shards
    )
    return mean_state


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
