"""Score texts with a byte-level context-tree model and a unigram baseline."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.arrays import lengths_to_offsets
from rainledger.llm.context_tree import compute_code_lengths
from rainledger.llm.lookups import EncodedKeys, count_keys, sum_lookup_values
from rainledger.llm.words import Words, text_hashes
from rainledger.session import materialize

# Neither byte occurs in UTF-8: one pads the context before a text, and the other is the end-of-text marker.
_BEFORE, _END = b"\xfe", b"\xff"


def _lowercase_words(words: Words) -> Words:
    return Words(words.offsets, words.ids, pc.ascii_lower(words.vocabulary))


def _token_keys(words: Words) -> EncodedKeys:
    """Return the hashes of each text's words and its end-of-text marker, which is hashed as the empty string."""
    vocab_hashes = text_hashes(
        pa.concat_arrays([_lowercase_words(words).vocabulary, pa.array([""])])
    ).view(np.int64)
    return EncodedKeys(
        lengths_to_offsets(words.counts + 1),
        np.insert(words.ids, words.offsets[1:], len(vocab_hashes) - 1),
        vocab_hashes,
    )


def _byte_ngram_keys(words: Words, depth: int) -> EncodedKeys:
    """Return a key per byte and end-of-text marker, with the preceding ``depth`` bytes packed into the higher bits."""
    texts = (
        _lowercase_words(words)
        .joined(words.offsets, words.ids)
        .cast(pa.binary())
        .to_pylist()
    )
    stream = bytes(7) + b"".join(_BEFORE * depth + text + _END for text in texts)
    byte_windows = np.ndarray(len(stream) - 7, ">i8", stream, strides=1)
    non_padding = np.frombuffer(stream, np.uint8, offset=7) != _BEFORE[0]
    ngrams = pa.array(
        (byte_windows & (256 ** (depth + 1) - 1))[non_padding]
    ).dictionary_encode()
    return EncodedKeys(
        lengths_to_offsets([len(text) + 1 for text in texts]),
        ngrams.indices.to_numpy(),
        ngrams.dictionary.to_numpy(),
    )


def score_texts(
    docs: DataFrame, trains: Column, depth: int = 4, broadcast_keys: int = 1_500_000
) -> DataFrame:
    """Fit both models on the rows where ``trains`` is true, and score every row with them.

    Both models split a text into words, lowercase ASCII letters and append an end-of-text marker, so an empty
    text also has a probability. Duplicate rows are not deduplicated. A null ``trains`` is treated as false, and
    with no training rows each byte costs eight bits. In addition to ``doc_id`` and ``trains``, the result has:

    * ``n_bytes``, ``bits_per_byte`` and ``score``, the log10 probability, from context-tree weighting
      with ``depth`` bytes of context. Noise and foreign-language text cost many bits, and boilerplate few.
    * ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``, the log10 probability under a unigram
      model with add-one smoothing. Words are identified by 64-bit hashes.

    Neither model is pruned. ``broadcast_keys`` limits how many entries of each are broadcast
    rather than joined, and does not affect the result.
    """
    input_df = docs.select(
        "doc_id",
        F.col("text").cast("string"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    extractors = {
        "tokens": _token_keys,
        "grams": lambda words: _byte_ngram_keys(words, depth),
    }
    counts = count_keys(input_df, extractors)
    vocab_df = counts["tokens"].filter("trained > 0")
    train_tokens, vocab_size = vocab_df.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count("*")
    ).first()
    lookup_tables = {
        "tokens": vocab_df.withColumn("value", F.log10(F.col("trained") + 1)),
        "grams": materialize(compute_code_lengths(counts["grams"], depth)),
    }
    return sum_lookup_values(
        input_df, extractors, lookup_tables, broadcast_keys
    ).select(
        "doc_id",
        "trains",
        F.col("grams.keys").alias("n_bytes"),
        (F.col("grams.total") / F.col("grams.keys")).alias("bits_per_byte"),
        (F.col("grams.total") * -math.log10(2)).alias("score"),
        F.col("tokens.keys").alias("n_tokens"),
        F.col("tokens.found").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("tokens.total")
            - F.col("tokens.keys") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
