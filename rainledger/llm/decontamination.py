"""Detect and remove training documents that overlap verbatim with a benchmark.

Each task builds suffix arrays over its documents, one bounded shard at a time, and searches them for every
suffix of every benchmark item. The benchmark is broadcast in chunks of bounded size, and each chunk takes one
pass over the documents without shuffling them. Only matches are materialized between passes, never documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased, so differences in
case and punctuation do not prevent a match.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rainledger.llm.arrays import (
    SPANS_TYPE,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    slice_by_bytes,
)
from rainledger.llm.rows import (
    broadcast_if_small,
    select_id_and_text,
    unique_column_name,
)
from rainledger.llm.suffix_array import SuffixArray
from rainledger.llm.words import Words
from rainledger.operators.frames import union_by_name
from rainledger.session import materialize

BENCHMARK_CHUNK_BYTES = 4 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_MATCH_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("longest_match", pa.int64()),
        ("spans", SPANS_TYPE),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return Words.of(
        pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in raw_texts], pa.binary()
        ).view(pa.string())
    )


def _broadcast_benchmark_chunks(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[Broadcast]:
    """Yield the distinct benchmark items as broadcasts of about ``part_bytes`` each."""
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 0
    )
    num_chunks = max(math.ceil(total_bytes / part_bytes), 1)
    for chunk_index in range(num_chunks):
        chunk_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_chunks) == chunk_index
        )
        yield benchmark.sparkSession.sparkContext.broadcast(chunk_items.toArrow())


def _match_positions(
    suffix_array: SuffixArray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return the word positions in suffix array ranges of one match length. Such ranges are equal or disjoint."""
    low, first_indices = np.unique(low, return_index=True)
    return suffix_array.positions(concat_ranges(low, high[first_indices]))


def _search_shard(
    words: Words, items: Words, item_ids: pa.Array, window: int
) -> pa.StructArray:
    suffix_array = SuffixArray(words)
    word_to_item = np.repeat(np.arange(len(item_ids)), items.counts)
    min_lengths = np.minimum(items.counts, window)[word_to_item]
    match_lengths = np.zeros(len(words.ids), np.int64)
    row_item_pairs = [np.zeros(0, np.int64)]
    for matches in suffix_array.search(items):
        is_long_enough = min_lengths[matches.starts] <= matches.length
        match_lengths[
            _match_positions(
                suffix_array, matches.low[is_long_enough], matches.high[is_long_enough]
            )
        ] = matches.length
        min_length_matches = np.flatnonzero(
            min_lengths[matches.starts] == matches.length
        )
        for item_matches in np.split(
            min_length_matches,
            np.flatnonzero(
                run_start_mask(word_to_item[matches.starts[min_length_matches]])
            ),
        )[1:]:
            rows = np.unique(
                words.rows_at(
                    _match_positions(
                        suffix_array,
                        matches.low[item_matches],
                        matches.high[item_matches],
                    )
                )
            )
            row_item_pairs.append(
                rows << 32 | word_to_item[matches.starts[item_matches[0]]]
            )

    starts = np.flatnonzero(match_lengths)
    row_item_pairs = np.sort(np.concatenate(row_item_pairs))
    longest_match = np.zeros(len(words.counts), np.int64)
    np.maximum.at(longest_match, words.rows_at(starts), match_lengths[starts])
    spans = words.spans(
        coverage_mask(starts, starts + match_lengths[starts], len(match_lengths))
    )
    matched_ids = to_list_array(
        lengths_to_offsets(
            np.bincount(row_item_pairs >> 32, minlength=len(longest_match))
        ),
        item_ids.take(row_item_pairs & 0xFFFFFFFF),
    )
    return pa.StructArray.from_arrays(
        [words.counts, longest_match, spans, matched_ids], type=_MATCH_RESULT_TYPE
    )


def _search_benchmark_chunk(part: Broadcast, window: int) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def benchmark_matches(texts: pa.Array) -> pa.Array:
        item_ids = part.value["item_id"].combine_chunks()
        items = _normalize_and_tokenize(part.value["text"].combine_chunks())
        shards = (
            _normalize_and_tokenize(texts[shard]) for shard in slice_by_bytes(texts)
        )
        return pa.concat_arrays(
            _search_shard(words, items, item_ids.cast(pa.string()), window)
            for words in shards
        )

    return benchmark_matches(F.col("text").cast("string"))


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.col("text").cast("string"), 256))


def _materialize_matches(docs: DataFrame, part: Broadcast, window: int) -> DataFrame:
    """Materialize the ``digest`` and ``found`` result of each distinct text matching a chunk, then destroy the broadcast."""
    non_empty_results = F.filter(
        F.array(_search_benchmark_chunk(part, window)),
        lambda found: found["longest_match"] > 0,
    )
    matches = docs.select("text", F.explode(non_empty_results).alias("found")).select(
        _text_digest().alias("digest"), "found"
    )
    materialized = materialize(matches.dropDuplicates(["digest"]))
    part.destroy()
    return materialized


def _with_matches(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int, part_bytes: int
) -> DataFrame:
    """Add an array column with the search results for the first benchmark chunk and any other chunk that matched."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    chunks = _broadcast_benchmark_chunks(benchmark, part_bytes)
    first_result = F.array(_search_benchmark_chunk(next(chunks), window))
    other_matches = [_materialize_matches(docs, chunk, window) for chunk in chunks]
    if not other_matches:
        return docs.withColumn(name, first_result)
    matches_by_digest = (
        union_by_name(other_matches)
        .groupBy("digest")
        .agg(F.collect_list("found").alias("found"))
    )
    match_lookup = materialize(
        matches_by_digest.select(F.struct("digest", "found").alias(name))
    )
    joined = docs.join(
        broadcast_if_small(match_lookup),
        _text_digest() == F.col(name)["digest"],
        "left",
    )
    return joined.withColumn(
        name, F.concat(first_result, F.coalesce(F.col(name)["found"], F.array()))
    )


def _count_matched_words(found: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - F.greatest(acc["reach"], span["start"])
        return F.struct(max_end.alias("reach"), total.alias("total"))

    initial = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(F.sort_array(F.flatten(found["spans"])), initial, merge_span)[
        "total"
    ]


def _is_contaminated(found: Column, min_percent: int) -> Column:
    return 100 * _count_matched_words(found) >= F.greatest(
        min_percent * found[0]["n_words"], F.lit(1)
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Report each row's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A verbatim match qualifies if it has at least ``window`` words, or all the words of a shorter item. The
    result has ``doc_id``, ``n_words``, the qualifying ``longest_match``, the ``spans`` of all such matches as
    half-open ranges of word indices, their word count ``n_hit``, and the ``item_ids``, sorted as strings. A row
    is ``contaminated`` if it has matches and they cover at least ``min_percent`` of its words.

    Texts and items without words match nothing. Items that share an id count as one. Matches against an item
    with a null id count, but the item is omitted from ``item_ids``.
    """
    found = F.col("found")
    return _with_matches(
        select_id_and_text(docs), benchmark, "found", window, part_bytes
    ).select(
        "doc_id",
        found[0]["n_words"].alias("n_words"),
        F.array_max(found["longest_match"]).alias("longest_match"),
        F.sort_array(F.flatten(found["spans"])).alias("spans"),
        _count_matched_words(found).alias("n_hit"),
        F.sort_array(
            F.array_distinct(F.array_compact(F.flatten(found["item_ids"])))
        ).alias("item_ids"),
        _is_contaminated(found, min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags as contaminated."""
    matches_column = unique_column_name(docs, "found")
    docs_with_matches = _with_matches(
        docs, benchmark, matches_column, window, part_bytes
    )
    return docs_with_matches.where(
        ~_is_contaminated(F.col(matches_column), min_percent)
    ).drop(matches_column)
