"""Relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, 2010) within a single task."""

import bisect
from collections.abc import Iterator

import numpy as np

from rainledger.llm.arrays import lookup_indices, run_start_mask, ngram_hashes
from rainledger.llm.words import Words


class ReferenceIndex:
    """Reference blocks, indexed by the hash of every word window they contain.

    Hashes only identify candidate positions. Matches are verified by comparing the words themselves.
    """

    def __init__(
        self, blocks: Words, block_doc_ids: np.ndarray, target: Words, window: int
    ):
        starts = blocks.window_starts(window)
        seed_hashes = ngram_hashes(blocks.hashes(), window)[starts]
        rows = blocks.rows_at(starts)
        order = np.lexsort((block_doc_ids[rows], seed_hashes))
        group_starts = np.flatnonzero(run_start_mask(seed_hashes[order]))
        self.window = window
        self.ids = lookup_indices(blocks.vocabulary, target.vocabulary)[blocks.ids]
        self.starts = starts[order]
        self.room = (blocks.offsets[rows + 1] - starts)[order]
        self.owners = block_doc_ids[rows][order]
        self.seeds = seed_hashes[order][group_starts]
        self.earliest_owners = self.owners[group_starts]
        self.bounds = [*group_starts.tolist(), len(starts)]

    def longest_match(self, seed_index: int, lookahead: np.ndarray, doc_id: int) -> int:
        """Return the longest prefix match length of ``lookahead`` among the seed's occurrences in earlier documents."""
        group_start = self.bounds[seed_index]
        candidates = slice(
            group_start,
            bisect.bisect_left(
                self.owners, doc_id, group_start, self.bounds[seed_index + 1]
            ),
        )
        max_lengths = self.room[candidates]
        lookahead = lookahead[: max_lengths.max()]
        matches = (
            self.ids.take(
                self.starts[candidates, None] + np.arange(len(lookahead)), mode="clip"
            )
            == lookahead
        )
        return int(
            np.minimum(
                np.logical_and.accumulate(matches, axis=1).sum(axis=1), max_lengths
            ).max()
        )


def find_long_factors(
    words: Words, doc_ids: np.ndarray, index: ReferenceIndex
) -> Iterator[tuple[int, int]]:
    """Greedily factorize each text against the index, and yield the ranges of factors at least one window long.

    A greedy parse resumes where a factor ends, so it would miss a repeated window that starts inside
    one factor and ends beyond it. Each boundary is therefore checked, and the furthest such window is
    also yielded. The ranges then cover exactly the windows that occur in a block of an earlier document.
    """
    window = index.window
    positions = words.window_starts(window)
    seed_indices = lookup_indices(
        ngram_hashes(words.hashes(), window)[positions], index.seeds
    )
    positions, seed_indices = (
        positions[seed_indices >= 0],
        seed_indices[seed_indices >= 0],
    )
    rows = words.rows_at(positions)
    in_earlier_doc = index.earliest_owners[seed_indices] < doc_ids[rows]
    starts, seed_indices, rows = (
        positions[in_earlier_doc].tolist(),
        seed_indices[in_earlier_doc],
        rows[in_earlier_doc],
    )

    def match_length_at(i: int) -> int:
        row = rows[i]
        return index.longest_match(
            seed_indices[i], words.ids[starts[i] : words.offsets[row + 1]], doc_ids[row]
        )

    i = 0
    while i < len(starts):
        length = match_length_at(i)
        if length < window:
            i += 1
            continue
        end = starts[i] + length
        yield starts[i], end
        next_index = bisect.bisect_left(starts, end, i)
        for overlap_index in reversed(
            range(bisect.bisect_right(starts, end - window, i), next_index)
        ):
            if match_length_at(overlap_index) >= window:
                yield starts[overlap_index], starts[overlap_index] + window
                break
        i = next_index
