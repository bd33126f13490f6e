"""A word-level suffix array over one shard of documents, built and searched within a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from rainledger.llm.arrays import lookup_indices, concat_ranges, run_start_mask
from rainledger.llm.words import Words


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order, using prefix doubling (Larsson and Sadakane, 2007).

    The last symbol must be unique. Each pass sorts only the suffixes that are still tied.
    """
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    prefix_length = 1
    while len(tied):
        is_group_start = run_start_mask(keys)
        ranks[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = order[tied]
        keys = ranks[starts] * len(symbols) + ranks[starts + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            starts[key_order],
            keys[key_order],
            2 * prefix_length,
        )
    return order


@dataclass(frozen=True)
class SuffixMatches:
    """Query suffixes whose first ``length`` words match, sorted by their suffix array range ``[low, high)``."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The sorted suffixes of a shard. Each text ends with a unique sentinel, so matches never span texts."""

    def __init__(self, words: Words):
        sentinels = len(words.vocabulary) + np.arange(len(words.counts))
        self.vocabulary = words.vocabulary
        self.symbols = np.insert(words.ids, words.offsets[1:], sentinels)
        self.end_places = words.offsets[1:] + np.arange(len(sentinels))
        self.order = build_suffix_array(self.symbols)

    def positions(self, indices: np.ndarray) -> np.ndarray:
        """Map suffix array indices to word positions in the shard, not counting sentinels."""
        return self.order[indices] - np.searchsorted(
            self.end_places, self.order[indices]
        )

    def _narrow(
        self, matches: SuffixMatches, next_symbols: np.ndarray
    ) -> SuffixMatches:
        """Extend each match by its next symbol and keep those that still match.

        Ranges for the same match length are equal or disjoint, and each is sorted by its next symbol. They
        concatenate into one sorted array, so all the binary searches can be vectorized.
        """
        alphabet_size = len(self.vocabulary) + len(self.end_places)
        query_keys = np.where(
            next_symbols < 0, -1, matches.low * alphabet_size + next_symbols
        )
        is_new_range = run_start_mask(matches.low)
        low = matches.low[is_new_range]
        high = matches.high[is_new_range]
        indices = concat_ranges(low, high)
        keys = (
            np.repeat(low * alphabet_size, high - low)
            + self.symbols[self.order[indices] + matches.length]
        )
        key_order = np.argsort(query_keys)
        left, right = (
            np.searchsorted(keys, query_keys[key_order], side)
            for side in ("left", "right")
        )
        hit = left < right
        return SuffixMatches(
            matches.length + 1,
            matches.starts[key_order[hit]],
            indices[left[hit]],
            indices[right[hit] - 1] + 1,
        )

    def search(self, queries: Words) -> Iterator[SuffixMatches]:
        """Binary-search every query suffix, yielding the matches at each successive length until none remain."""
        symbols = lookup_indices(queries.vocabulary, self.vocabulary)[queries.ids]
        starts = np.arange(len(symbols))
        ends = np.repeat(queries.offsets[1:], queries.counts)
        matches = SuffixMatches(
            0, starts, np.zeros_like(starts), np.full_like(starts, len(self.order))
        )
        while len(matches.starts):
            matches = self._narrow(matches, symbols[matches.starts + matches.length])
            yield matches
            has_next = matches.starts + matches.length < ends[matches.starts]
            matches = SuffixMatches(
                matches.length,
                matches.starts[has_next],
                matches.low[has_next],
                matches.high[has_next],
            )
