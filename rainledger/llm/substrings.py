"""Substring deduplication: remove passages that already occur in an earlier document.

Each document is split into short reference blocks and factorized against the blocks of earlier
documents. A block can only produce a long factor if it shares a full window of words with the
document, so a distributed index first determines which blocks each batch of documents needs:

1. Each window has an *anchor* (a minimizer): the shorter n-gram inside it with the lowest hash. Adjacent
   windows usually share an anchor, so anchors take about one byte per word. A window whose anchor
   occurs once in the corpus is unique.
2. The remaining windows are indexed by their 64-bit hash, or *seed*, which maps to the earliest block containing it.
3. Those blocks are sent to the batches that requested them, where factorization compares the actual words.

The text is shuffled once, into batches. Anchors and seeds are deduplicated within a batch before they
are emitted, so a passage that occurs in a third of the corpus costs one entry per batch.
"""

import functools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rainledger.llm.arrays import (
    SPANS_TYPE,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    run_start_mask,
    mix_hash64,
    ngram_hashes,
    slice_by_bytes,
)
from rainledger.llm.lempel_ziv import ReferenceIndex, find_long_factors
from rainledger.llm.rows import select_id_and_text, replicate_rows
from rainledger.llm.words import Words
from rainledger.session import shuffle_partitions

_WINDOWS_PER_BLOCK = 64
_RUNS_PER_WINDOW = 6
_ROW_OVERHEAD_BYTES = 64
_BATCHES_PER_TASK = 4

_ROUTING_FIELDS = [("shard", pa.int32()), ("batch", pa.int32())]
_ANCHOR_SCHEMA = pa.schema([*_ROUTING_FIELDS, ("anchor", pa.list_(pa.int32()))])
_SEED_SCHEMA = pa.schema(
    [
        *_ROUTING_FIELDS,
        ("seed", pa.list_(pa.int64())),
        ("owner", pa.list_(pa.int64())),
        ("block", pa.list_(pa.int64())),
        ("recurs", pa.list_(pa.bool_())),
    ]
)
_REQUEST_SCHEMA = pa.schema(
    [("batch", pa.int32()), ("home", pa.int32()), ("block", pa.int64())]
)
_BLOCK_SCHEMA = pa.schema(
    [
        ("home", pa.int32()),
        ("block", pa.int64()),
        ("owner", pa.int64()),
        ("words", pa.string()),
    ]
)
_RESULT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("spans", SPANS_TYPE),
        ("text", pa.string()),
        ("copies", pa.int64()),
    ]
)


def _sort_by_doc_id(docs: pa.Table) -> pa.Table:
    """Sort a batch by id (nulls last) and then text, so that every pass sees the same row order."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _tokenize_docs_with_id(docs: pa.Table) -> Words:
    return Words.of(docs.filter(docs["doc_id"].is_valid())["text"].combine_chunks())


def _compute_anchors(hashes: np.ndarray, window: int, num_shards: int) -> np.ndarray:
    """Return the anchor of the window at each position: its shard in the high 32 bits and its hash in the low 32."""
    ngrams_per_window = min(_RUNS_PER_WINDOW, window)
    inner_hashes = ngram_hashes(hashes, window - ngrams_per_window + 1)
    num_windows = max(len(hashes) - window + 1, 0)
    min_hashes = functools.reduce(
        np.minimum,
        (inner_hashes[i : i + num_windows] for i in range(ngrams_per_window)),
    )
    return (mix_hash64(min_hashes) % np.uint64(num_shards << 32)).view(np.int64)


def _pack_by_shard(
    schema: pa.Schema, batch_id: pa.Scalar, shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.Table:
    """Pack a batch's entries into list columns, with one row per non-empty shard."""
    order = np.argsort(shard_ids, kind="stable")
    target_shards, sizes = np.unique(shard_ids, return_counts=True)
    list_columns = (
        to_list_array(lengths_to_offsets(sizes), column[order]) for column in columns
    )
    return pa.table(
        [target_shards, pa.repeat(batch_id, len(target_shards)), *list_columns], schema
    )


def _unpack_column(packed: pa.Table, name: str) -> np.ndarray:
    """Flatten a column of a packed table to one value per entry, repeating scalar values."""
    if pa.types.is_list(packed[name].type):
        return pc.list_flatten(packed[name]).to_numpy()
    return np.repeat(
        packed[name].to_numpy(), pc.list_value_length(packed.columns[-1]).to_numpy()
    )


def _emit_anchors(docs: pa.Table, window: int, num_shards: int) -> pa.Table:
    """Emit each distinct anchor in a batch once, or twice if it repeats within the batch."""
    words = _tokenize_docs_with_id(docs)
    starts = words.window_starts(window)
    anchors = _compute_anchors(words.hashes(), window, num_shards)[starts]
    is_doc_start = run_start_mask(starts - np.arange(len(starts)))
    anchors, counts = np.unique(
        anchors[run_start_mask(anchors) | is_doc_start], return_counts=True
    )
    anchors = np.repeat(anchors, np.minimum(counts, 2))
    return _pack_by_shard(
        _ANCHOR_SCHEMA, docs["batch"][0], anchors >> 32, anchors.astype(np.int32)
    )


def _filter_shared_anchors(listed: pa.Table) -> pa.Table:
    """Filter a shard's packed rows to the anchors that occur more than once."""
    anchors = _unpack_column(listed, "anchor")
    sorted_anchors = np.sort(anchors)
    is_shared = (
        lookup_indices(anchors, sorted_anchors[~run_start_mask(sorted_anchors)]) >= 0
    )
    offsets = lengths_to_offsets(is_shared)[
        lengths_to_offsets(pc.list_value_length(listed["anchor"]).to_numpy())
    ]
    filtered = pa.table(
        [listed["shard"], listed["batch"], to_list_array(offsets, anchors[is_shared])],
        _ANCHOR_SCHEMA,
    )
    return filtered.filter(np.diff(offsets) > 0)


def _emit_seeds(
    docs: pa.Table, shared_anchors: pa.Table, window: int, num_shards: int
) -> pa.Table:
    """Emit a seed for each distinct window with a shared anchor.

    Each entry has the window's first block in this batch and whether it recurs in a later document of the batch.
    """
    docs = _sort_by_doc_id(docs)
    words = _tokenize_docs_with_id(docs)
    hashes = words.hashes()
    starts = words.window_starts(window)
    anchor_keys = _unpack_column(shared_anchors, "shard").astype(
        np.int64
    ) << 32 | _unpack_column(shared_anchors, "anchor").view(np.uint32)
    starts = starts[
        lookup_indices(
            _compute_anchors(hashes, window, num_shards)[starts], anchor_keys
        )
        >= 0
    ]
    seeds = ngram_hashes(hashes, window)[starts]
    rows = words.rows_at(starts)
    doc_ids = docs["doc_id"].drop_null().to_numpy()[rows]
    block_ids = rows << 32 | (starts - words.offsets[rows]) // _WINDOWS_PER_BLOCK

    _, first_indices, group_ids = np.unique(
        seeds, return_index=True, return_inverse=True
    )
    recurs = np.zeros(len(seeds), bool)
    recurs[first_indices[group_ids[doc_ids > doc_ids[first_indices][group_ids]]]] = True
    first_indices.sort()
    entries = (
        column[first_indices]
        for column in (seeds.view(np.int64), doc_ids, block_ids, recurs)
    )
    return _pack_by_shard(
        _SEED_SCHEMA,
        docs["batch"][0],
        seeds[first_indices] % np.uint64(num_shards),
        *entries
    )


def _request_blocks(listed: pa.Table) -> pa.Table:
    """Request each seed's earliest block for every batch that has a later occurrence of the seed."""
    entries = pa.table(
        {
            name: _unpack_column(listed, name)
            for name in ("seed", "owner", "batch", "block", "recurs")
        }
    )
    entries = entries.sort_by(
        [("seed", "ascending"), ("owner", "ascending"), ("batch", "ascending")]
    )
    seeds, doc_ids, batch_ids, block_ids, recurs = (
        column.to_numpy() for column in entries.columns
    )
    is_first = run_start_mask(seeds)
    first_indices = np.flatnonzero(is_first)[np.cumsum(is_first) - 1]
    requests = pa.table(
        [batch_ids, batch_ids[first_indices], block_ids[first_indices]], _REQUEST_SCHEMA
    )
    required = requests.filter(recurs | (doc_ids > doc_ids[first_indices]))
    return required.group_by(_REQUEST_SCHEMA.names, use_threads=False).aggregate([])


def _extract_blocks(docs: pa.Table, requests: pa.Table, window: int) -> pa.Table:
    """Extract the words of the requested blocks. Blocks overlap so that each contains its windows in full."""
    block_ids = requests["block"].to_numpy()
    source_rows, rows = np.unique(block_ids >> 32, return_inverse=True)
    docs = _sort_by_doc_id(docs).take(source_rows)
    words = Words.of(docs["text"].combine_chunks())
    starts = words.offsets[rows] + (block_ids & 0xFFFFFFFF) * _WINDOWS_PER_BLOCK
    ends = np.minimum(starts + _WINDOWS_PER_BLOCK + window - 1, words.offsets[rows + 1])
    texts = words.joined(
        lengths_to_offsets(ends - starts), words.ids[concat_ranges(starts, ends)]
    )
    return pa.table(
        [requests["home"], block_ids, docs["doc_id"].take(rows), texts], _BLOCK_SCHEMA
    )


def _factorize_batch(
    docs: pa.Table, blocks: pa.Table, window: int, batch_bytes: int
) -> pa.Table:
    """Factorize a batch against its reference blocks, indexing them in chunks of bounded size."""
    words = Words.of(docs["text"].combine_chunks())
    doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    block_texts = blocks["words"].combine_chunks()
    block_doc_ids = blocks["owner"].to_numpy()
    is_removed = np.zeros(len(words.ids), bool)
    for chunk in slice_by_bytes(block_texts, batch_bytes):
        index = ReferenceIndex(
            Words.of(block_texts[chunk]), block_doc_ids[chunk], words, window
        )
        starts, ends = np.fromiter(
            find_long_factors(words, doc_ids, index), (np.int64, 2)
        ).T
        is_removed |= coverage_mask(starts, ends, len(is_removed))
    columns = [
        docs["doc_id"],
        words.counts,
        words.spans(is_removed),
        words.without(is_removed),
        docs["copies"],
    ]
    return pa.table(columns, _RESULT_SCHEMA)


def _group_into_batches(docs: DataFrame, batch_bytes: int) -> tuple[GroupedData, int]:
    """Hash-partition documents into batches of similar size, collapsing duplicate rows into a ``copies`` count."""
    texts_df = select_id_and_text(docs).withColumn("copies", F.lit(1))
    copies = F.sum("copies").alias("copies")
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_OVERHEAD_BYTES
    sizes_df = texts_df.groupBy("doc_id", F.xxhash64("text")).agg(
        F.max(row_bytes).alias("one"), F.sum(row_bytes).alias("all")
    )
    distinct_bytes, max_duplicate_bytes = sizes_df.selectExpr(
        "nvl(sum(one), 0)", "nvl(max(`all` - one), 0)"
    ).first()
    if max_duplicate_bytes > batch_bytes:
        # One row's duplicates would skew its batch, so an extra shuffle to combine them map-side is worth the cost.
        texts_df = texts_df.groupBy("doc_id", "text").agg(copies)
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_batches = max(math.ceil(distinct_bytes / batch_bytes), num_partitions)
    batched_df = texts_df.withColumn(
        "batch", F.pmod(F.xxhash64("doc_id", "text"), num_batches).cast("int")
    )
    batched_df = batched_df.repartition(
        max(num_batches // _BATCHES_PER_TASK, num_partitions), "batch"
    )
    return (
        batched_df.groupBy("batch", "doc_id", "text").agg(copies).groupBy("batch"),
        num_batches,
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, the removed ``spans`` as half-open ranges of word indices, and ``text``,
    the remaining words joined by single spaces. Matching runs against the original input, so a passage is
    kept only in its earliest document. Repeats within a document, or between rows with the same id, are
    kept. Rows with a null id are excluded from matching: they lose no words and cause no removals.

    ``batch_bytes`` is the amount of text that a task processes at once. It does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    batches, num_shards = _group_into_batches(docs, batch_bytes)
    anchors_df = batches.applyInArrow(
        lambda batch: _emit_anchors(batch, window, num_shards),
        from_arrow_schema(_ANCHOR_SCHEMA),
    )
    shared_anchors_df = anchors_df.groupBy("shard").applyInArrow(
        _filter_shared_anchors, from_arrow_schema(_ANCHOR_SCHEMA)
    )
    seeds_df = batches.cogroup(shared_anchors_df.groupBy("batch")).applyInArrow(
        lambda batch, anchors: _emit_seeds(batch, anchors, window, num_shards),
        from_arrow_schema(_SEED_SCHEMA),
    )
    requests_df = (
        seeds_df.groupBy("shard")
        .applyInArrow(_request_blocks, from_arrow_schema(_REQUEST_SCHEMA))
        .distinct()
    )
    blocks_df = batches.cogroup(
        requests_df.select("home", "block").distinct().groupBy("home")
    ).applyInArrow(
        lambda batch, requests: _extract_blocks(batch, requests, window),
        from_arrow_schema(_BLOCK_SCHEMA),
    )
    references_df = requests_df.join(blocks_df, ["home", "block"]).select(
        "batch", "owner", "words"
    )
    deduped_df = batches.cogroup(references_df.groupBy("batch")).applyInArrow(
        lambda batch, references: _factorize_batch(
            batch, references, window, batch_bytes
        ),
        from_arrow_schema(_RESULT_SCHEMA),
    )
    return replicate_rows(deduped_df, "copies")
