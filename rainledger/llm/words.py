"""Word tokenization. A word is a run of characters delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from rainledger.llm.arrays import (
    SPANS_TYPE,
    to_list_array,
    lengths_to_offsets,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split text into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def text_hashes(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text, stable across processes."""
    encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts, for use within a task.

    The words of text ``i`` are ``vocabulary[ids[offsets[i]:offsets[i + 1]]]``.
    """

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        return cls(
            lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of the word at each position. It depends only on the word itself."""
        return text_hashes(self.vocabulary)[self.ids]

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the positions that have at least ``length`` words left in their text."""
        ends = np.repeat(self.offsets[1:], self.counts)
        return np.flatnonzero(np.arange(length, len(ends) + length) <= ends)

    def joined(self, offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode word ids into space-separated texts, split at ``offsets``."""
        return pc.binary_join(to_list_array(offsets, self.vocabulary.take(ids)), " ")

    def without(self, mask: np.ndarray) -> pa.Array:
        """Return each text with its masked words removed and the rest joined by single spaces."""
        return self.joined(
            lengths_to_offsets(segment_sums(~mask, self.offsets)), self.ids[~mask]
        )

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal runs of masked words as half-open ranges of word indices."""
        continues_run = np.concatenate([[False], mask]) & np.concatenate(
            [mask, [False]]
        )
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        text_offsets = self.offsets[self.rows_at(starts)]
        bounds = [
            pa.array(bound - text_offsets, pa.int32()) for bound in (starts, ends)
        ]
        return to_list_array(
            np.searchsorted(starts, self.offsets),
            pa.StructArray.from_arrays(bounds, type=SPANS_TYPE.value_type),
        )
