"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted from counts.

A byte is encoded as eight binary decisions. Each decision, identified by the preceding bits, has a tree of
contexts: the last byte, the last two bytes, and so on. Every node keeps a Krichevsky-Trofimov (KT) estimate
and weights it against its children by how well each would have encoded the training data.

The weights depend only on counts, so the trees can be built in any order. An *n-gram* is a byte with its
context, packed into an integer with that byte least significant. N-grams are partitioned by their two most
recent context bytes, which gives each task complete subtrees. Only the two levels above those, at most
65,536 nodes regardless of the corpus, are weighted on the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.session import shuffle_partitions

_SPLIT_DEPTH = 2
_TOP_LEVEL_KEYS = 256**_SPLIT_DEPTH
_NGRAMS_PER_SHARD = 250_000


@dataclass(frozen=True)
class _TreeLevel:
    """The nodes at one depth. A key holds the decision in its lowest byte and the context in the higher bytes."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray

    def estimate(self) -> np.ndarray:
        """Return each node's KT estimate of the probability that the next bit is a one."""
        return (self.ones + 0.5) / (self.zeros + self.ones + 1)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        inverse
    ]


def _kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log probability that a KT estimator assigns to a sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _weight_ancestors(
    level: _TreeLevel, depths: range
) -> tuple[np.ndarray, np.ndarray, _TreeLevel]:
    """Compute the mixture weights of a level's ancestors at the given depths, deepest first.

    Returns ``offset`` and ``scale`` for each node, and the highest level reached. If a node predicts ``p``,
    its highest ancestor predicts ``offset + scale * p``.
    """
    offset = np.zeros(len(level.key))
    scale = np.ones(len(level.key))
    ancestor = np.arange(len(level.key))
    for depth in depths:
        keys, parent = np.unique(level.key % 256 ** (depth + 1), return_inverse=True)
        zeros, ones, log_children = (
            np.bincount(parent, values)
            for values in (level.zeros, level.ones, level.log_weighted)
        )
        log_kt = _kt_log_probability(zeros, ones)
        log_total = np.logaddexp(log_kt, log_children)
        level, ancestor = (
            _TreeLevel(keys, zeros, ones, log_total - math.log(2)),
            parent[ancestor],
        )
        kt_weight = np.exp(log_kt - log_total)[ancestor]
        offset = kt_weight * level.estimate()[ancestor] + (1 - kt_weight) * offset
        scale = (1 - kt_weight) * scale
    return offset, scale, level


def _iter_bit_decisions(
    ngrams: pa.Table, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, _TreeLevel]]:
    """For each bit position, yield the leaf keys, bit values, subtree probabilities of a one, and subtree roots."""
    keys = ngrams["key"].to_numpy()
    counts = ngrams["trained"].to_numpy()
    for bit_index in range(8):
        node_keys = (keys & ~0xFF) | (keys & 0xFF | 0x100) >> (8 - bit_index)
        bits = keys >> (7 - bit_index) & 1
        leaf_keys, leaf_index = np.unique(node_keys, return_inverse=True)
        zeros = np.bincount(leaf_index, counts * (1 - bits))
        ones = np.bincount(leaf_index, counts * bits)
        leaves = _TreeLevel(leaf_keys, zeros, ones, _kt_log_probability(zeros, ones))
        offset, scale, roots = _weight_ancestors(
            leaves, range(depth - 1, _SPLIT_DEPTH - 1, -1)
        )
        yield node_keys, bits, (offset + scale * leaves.estimate())[leaf_index], roots


def _compute_subtree_roots(ngrams: pa.Table, depth: int) -> pa.Table:
    return pa.concat_tables(
        pa.table(vars(roots)) for *_, roots in _iter_bit_decisions(ngrams, depth)
    )


def _weight_top_levels(roots: DataFrame) -> np.ndarray:
    """Return ``offset`` and ``scale`` for the levels above the subtrees, indexed by decision and last context byte."""
    sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
    root_totals = (
        roots.groupBy((F.col("key") % _TOP_LEVEL_KEYS).alias("key"))
        .agg(*sums)
        .toArrow()
    )
    level = _TreeLevel(*(column.to_numpy() for column in root_totals.columns))
    top_weights = np.zeros((2, _TOP_LEVEL_KEYS))
    top_weights[:, level.key] = _weight_ancestors(
        level, range(_SPLIT_DEPTH - 1, -1, -1)
    )[:2]
    return top_weights


def _compute_shard_code_lengths(
    ngrams: pa.Table, depth: int, top_weights: np.ndarray
) -> pa.Table:
    code_lengths = np.zeros(ngrams.num_rows)
    for node_keys, bits, subtree_prob, _ in _iter_bit_decisions(ngrams, depth):
        offset, scale = top_weights[:, node_keys % _TOP_LEVEL_KEYS]
        prob_one = offset + scale * subtree_prob
        code_lengths -= np.log2(np.where(bits, prob_one, 1 - prob_one))
    return ngrams.select(["key", "seen"]).append_column("value", pa.array(code_lengths))


def compute_code_lengths(ngrams: DataFrame, depth: int) -> DataFrame:
    """Return, as ``value``, the code length in bits of each n-gram's last byte under the fitted trees.

    ``ngrams`` is a materialized table with one row per ``key``, its training count ``trained`` and its
    occurrence count ``seen``. An n-gram with a training count of zero affects no weight but is still scored.
    """
    if not _SPLIT_DEPTH <= depth <= 6:
        raise ValueError(f"The context must have {_SPLIT_DEPTH} to 6 bytes.")
    num_shards = max(
        math.ceil(ngrams.count() / _NGRAMS_PER_SHARD),
        shuffle_partitions(ngrams.sparkSession),
    )
    subtree_key = F.shiftright("key", 8) % _TOP_LEVEL_KEYS
    subtrees = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(subtree_key), num_shards)
    ).groupBy("shard")
    roots = subtrees.applyInArrow(
        lambda shard: _compute_subtree_roots(shard, depth),
        "key long, zeros double, ones double, log_weighted double",
    )
    top_weights = _weight_top_levels(roots)
    return subtrees.applyInArrow(
        lambda shard: _compute_shard_code_lengths(shard, depth, top_weights),
        "key long, seen long, value double",
    )
