"""A text classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

The optimizer follows McMahan et al. (2013). Training is distributed by iterative parameter mixing: in each
epoch every shard of examples starts from the shared state, and Spark averages the shards' states.
Scoring is a sparse dot product with the broadcast weights and needs no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    mix_hash64,
    ngram_hashes,
    slice_by_bytes,
)
from rainledger.llm.words import Words, text_hashes

# Feature zero is the intercept. The number of features bounds the model size regardless of the corpus.
_FEATURE_HASH_BITS = 20
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS

# State deltas are shuffled as one row per block of features, at ten bytes per feature.
_FEATURES_PER_BLOCK = 1 << 12
_STATE_DELTA_SCHEMA = "block long, place array<short>, z array<float>, n array<float>"

# A word shape keeps punctuation and collapses each run of these character classes to one character.
_WORD_SHAPE_PATTERNS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}
_SHAPE_SALT = np.uint64(1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a classifier.

    At most ``max_examples`` labelled ids are sampled by hash; their ids and labels are broadcast.
    ``alpha`` and ``beta`` set the per-feature learning rates, and ``l1`` and ``l2`` the regularisation.
    """

    max_examples: int = 50_000
    shard_examples: int = 5_000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.001
    l2: float = 0.001


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash each word's shape. A word that repeats the previous word gets a reserved shape."""
    shapes = words.vocabulary
    for pattern, replacement in _WORD_SHAPE_PATTERNS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    hashes = text_hashes(shapes.dictionary)[shapes.indices.to_numpy()][words.ids]
    bigram_ends = words.window_starts(2) + 1
    hashes[bigram_ends[words.ids[bigram_ends] == words.ids[bigram_ends - 1]]] = 0
    return mix_hash64(hashes + _SHAPE_SALT)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed unigram and bigram features of words and word shapes as CSR offsets, indices and values.

    Shapes generalise to out-of-vocabulary words. Each value is the square root of the n-gram's relative
    frequency, so a row's n-gram features have unit L2 norm regardless of text length.
    """
    words = Words.of(texts)
    word_row_keys = np.repeat(np.arange(len(texts)) << _FEATURE_HASH_BITS, words.counts)
    bigram_starts = words.window_starts(2)
    entries = [np.arange(len(texts)) << _FEATURE_HASH_BITS]
    for hashes in (words.hashes(), _shape_hashes(words)):
        for rows, ngrams in (
            (word_row_keys, hashes),
            (word_row_keys[bigram_starts], ngram_hashes(hashes, 2)[bigram_starts]),
        ):
            entries.append(
                rows | np.maximum(ngrams.view(np.int64) & (_NUM_FEATURES - 1), 1)
            )
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    rows = entries >> _FEATURE_HASH_BITS
    indices = (entries & (_NUM_FEATURES - 1)).astype(np.int32)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    values = np.sqrt(
        counts / np.maximum(segment_sums(counts, offsets) - 1, 1)[rows]
    ).astype(np.float32)
    values[offsets[:-1]] = 1
    return offsets, indices, values


def _featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        offsets, indices, values = features(rows["text"])
        columns = [
            rows["label"],
            to_list_array(offsets, indices),
            to_list_array(offsets, values),
        ]
        yield pa.record_batch(columns, ["label", "slots", "values"])


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute the weights that minimise the regularised loss so far, from accumulated gradients and their squares."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - config.l1, 0)
    return -thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _train_partition(
    batches: Iterator[pa.RecordBatch], state: np.ndarray, config: TrainingConfig
) -> Iterator[pa.RecordBatch]:
    """Apply one FTRL update per example and yield the state deltas, weighted by the number of examples."""
    (z, n), num_examples = state.copy(), 0
    for batch in batches:
        num_examples += len(batch)
        for label, indices, values in zip(
            batch["label"].to_numpy(), batch["slots"], batch["values"]
        ):
            indices = indices.values.to_numpy()
            values = values.values.to_numpy()
            prev_z, prev_n = z[indices], n[indices]
            weights = _compute_ftrl_weights(prev_z, prev_n, config)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[indices] = new_n = prev_n + gradient**2
            z[indices] = (
                prev_z
                + gradient
                - (np.sqrt(new_n) - np.sqrt(prev_n)) / config.alpha * weights
            )
    changed = np.flatnonzero(z != state[0])
    deltas = (num_examples * (np.stack([z, n]) - state)[:, changed]).astype(np.float32)
    blocks, sizes = np.unique(changed // _FEATURES_PER_BLOCK, return_counts=True)
    packed = (
        to_list_array(lengths_to_offsets(sizes), column)
        for column in ((changed % _FEATURES_PER_BLOCK).astype(np.int16), *deltas)
    )
    yield pa.record_batch([blocks, *packed], ["block", "place", "z", "n"])


def _run_epoch(
    shards: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Run one epoch on every shard and sum their state deltas."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)
    packed = shards.mapInArrow(
        lambda batches: _train_partition(batches, broadcast_state.value, config),
        _STATE_DELTA_SCHEMA,
    ).repartition("block")
    deltas = packed.select("block", F.inline(F.arrays_zip("place", "z", "n")))
    summed_deltas = deltas.groupBy("block", "place").sum("z", "n").toArrow()
    broadcast_state.destroy()
    blocks, block_offsets, *sums = (
        column.to_numpy() for column in summed_deltas.columns
    )
    total_delta = np.zeros_like(state)
    total_delta[:, blocks * _FEATURES_PER_BLOCK + block_offsets] = sums
    return total_delta


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the distinct ``text`` and ``label`` rows of each sampled id, with a ``lot`` hash for random ordering."""
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    mean_labels = valid_labels.groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    ).agg(F.avg("label").alias("label"))
    sampled_labels = mean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        config.max_examples
    )
    labelled_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select(
        F.xxhash64("doc_id", "text").alias("lot"), "label", "text"
    ).distinct()


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Fit the weights on the documents whose ids have a ``label`` of 0 or 1 in ``labels``.

    Other labels and null ids are ignored, and an id with several labels gets their mean. Duplicate rows
    count as one example. With no examples, all weights are zero and every text scores 0.5.
    """
    examples = _select_training_examples(docs, labels, config)
    num_examples = examples.select("lot").distinct().count()
    state = np.zeros((2, _NUM_FEATURES))
    partitioned = examples.repartition(
        max(math.ceil(num_examples / config.shard_examples), 1), "lot"
    ).sortWithinPartitions("lot")
    # Caching preserves lineage, so the shards of a lost executor are recomputed.
    shards = partitioned.mapInArrow(
        _featurize, "label double, slots array<int>, values array<float>"
    ).persist()
    for _ in range(config.epochs):
        state += _run_epoch(shards, state, config) / max(num_examples, 1)
    shards.unpersist()
    return _compute_ftrl_weights(*state, config)


def score(weights: Broadcast, text: Column) -> Column:
    """Return the probability of label 1 under broadcast weights. Null or empty text is scored by the intercept alone."""

    def predict_proba(texts: pa.Array) -> np.ndarray:
        offsets, indices, values = features(texts)
        return _sigmoid(segment_sums(weights.value[indices] * values, offsets))

    @F.arrow_udf("double")
    def classifier_score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [predict_proba(texts[chunk]) for chunk in slice_by_bytes(texts)]
            )
        )

    return classifier_score(text.cast("string"))
