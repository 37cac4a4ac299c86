"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL (McMahan et al., 2013).

Features are unigrams and bigrams of both words and word shapes. Shapes capture capitalisation, digits, trailing
punctuation and consecutive repeated words, which lets the model generalise to out-of-vocabulary words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, lit, pmod, xxhash64

from ordermill.llm.arrays import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    get_bytes_and_offsets,
    hash_strings,
    mix64,
    iter_batch_slices,
    find_run_offsets,
    split_words,
)
from ordermill.llm.frames import bounded_sample, store, select_texts
from ordermill.llm.tasks import TextFunction, prepare_tasks, make_text_udf
from ordermill.operators.materialize import release

FEATURE_BITS = 18
BIAS_INDEX = 1 << FEATURE_BITS
BYTES_PER_BATCH = 1 << 18

_SHAPES = np.arange(256)
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[0x80:] = ord("a")
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier on at most ``max_rows`` labelled documents.

    In each epoch, all shards start from the same broadcast state and their resulting states are averaged.
    """

    max_rows: int = 20_000
    shards: int = 6
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from the accumulated adjusted gradients ``z`` and squared gradients ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def train_classifier(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Fit weights to the ``label`` (0 or 1) in ``labels``, joined on ``doc_id``, independently of input partitioning.

    Other label values, null ids and labels without a document are ignored. Multiple labels for a document are
    averaged, duplicate rows count once, and null text is treated as empty. With no labelled documents, all weights
    are 0.
    """
    spark = documents.sparkSession
    prepare_tasks(spark)
    targets_df = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    labelled_df = select_texts(documents).join(
        broadcast(bounded_sample(targets_df, training.max_rows)), "doc_id"
    )
    examples_df = store(labelled_df.distinct())

    state = np.zeros((2, BIAS_INDEX + 1))
    for epoch in range(training.epochs):
        row_hash = xxhash64("doc_id", "text", lit(epoch))
        keyed_df = examples_df.withColumns(
            {
                "turn": row_hash,
                "shard": pmod(row_hash, lit(training.shards)).cast("int"),
            }
        )
        state_bc = spark.sparkContext.broadcast(state)
        shards = keyed_df.repartitionById(training.shards, "shard").groupBy("shard")
        states = shards.applyInArrow(
            _make_shard_trainer(training, state_bc), "shard int, state binary"
        ).collect()
        state_bc.destroy()
        if states:
            state = np.mean(
                [
                    np.frombuffer(raw_state, np.float32).reshape(2, -1)
                    for _, raw_state in sorted(states)
                ],
                0,
            )
    release(examples_df)
    return training.weights(*state)


def make_quality_scorer(spark: SparkSession, weights: np.ndarray) -> TextFunction:
    """Create a UDF that returns a text's probability of label 1. Null or blank text is scored by the bias alone."""
    weights_bc = spark.sparkContext.broadcast(weights)

    def score_texts(texts: pa.Array) -> np.ndarray:
        margins = [
            np.add.reduceat(weights_bc.value[features] * values, offsets[:-1])
            for features, values, offsets in _vectorize_texts(texts)
        ]
        return _sigmoid(np.concatenate(margins))

    return make_text_udf(spark, score_texts, "double")


def _make_shard_trainer(training: TrainingConfig, state_bc: Broadcast):
    def train_shard(shard: pa.Table) -> pa.Table:
        state = state_bc.value.astype(np.float64)
        shard = shard.sort_by("turn")
        labels = iter(shard["label"].to_numpy())
        for features, values, offsets in _vectorize_texts(
            shard["text"].combine_chunks()
        ):
            for start, end in pairwise(offsets.tolist()):
                z, n = state[:, features[start:end]]
                weights = training.weights(z, n)
                gradient = (
                    _sigmoid(weights @ values[start:end]) - next(labels)
                ) * values[start:end]
                sigma = (np.sqrt(n + gradient**2) - np.sqrt(n)) / training.alpha
                state[:, features[start:end]] = (
                    z + gradient - sigma * weights,
                    n + gradient**2,
                )
        return pa.table(
            {"shard": shard["shard"][:1], "state": [state.astype(np.float32).tobytes()]}
        )

    return train_shard


def _vectorize_texts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield sparse vectors for each batch of texts in CSR format: feature indices, values and row offsets.

    Each value is the square root of the feature count divided by the word count, which normalises for text length.
    """
    for batch_slice in iter_batch_slices(
        get_bytes_and_offsets(texts)[1], BYTES_PER_BATCH
    ):
        vocabulary, word_ids, counts = split_words(texts[batch_slice])
        row_ids = np.repeat(np.arange(len(counts)) << FEATURE_BITS + 1, counts)
        is_same_row = row_ids[1:] == row_ids[:-1]
        word_hashes = hash_strings(vocabulary)[word_ids]
        shape_hashes = _hash_word_shapes(vocabulary)[word_ids]
        shape_hashes[1:][is_same_row & (word_ids[1:] == word_ids[:-1])] = GOLDEN_GAMMA

        keys = [np.arange(len(counts)) << FEATURE_BITS + 1 | BIAS_INDEX]
        for tokens in (word_hashes, shape_hashes):
            bigrams = (tokens[:-1] * GOLDEN_GAMMA + tokens[1:]) * MIX_MULTIPLIERS[0]
            keys += [
                row_ids | _hash_to_feature_index(tokens),
                (row_ids[1:] | _hash_to_feature_index(bigrams))[is_same_row],
            ]
        keys = np.sort(np.concatenate(keys))
        offsets = find_run_offsets(keys)
        row_ids = keys[offsets[:-1]] >> FEATURE_BITS + 1
        features = keys[offsets[:-1]] & 2 * BIAS_INDEX - 1
        values = np.where(
            features == BIAS_INDEX,
            1.0,
            np.sqrt(np.diff(offsets) / np.maximum(counts, 1)[row_ids]),
        )
        yield features, values, find_run_offsets(row_ids)


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first, middle and last bytes."""
    data, offsets = get_bytes_and_offsets(words)
    char_classes = np.append(_SHAPES[data], 0)
    first_idx = offsets[:-1]
    last_idx = offsets[1:] - 1
    return mix64(
        char_classes[first_idx] << 16
        | char_classes[(first_idx + last_idx + 1) // 2] << 8
        | char_classes[last_idx]
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
