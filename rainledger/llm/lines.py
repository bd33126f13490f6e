"""Line deduplication: drop lines that occur in many documents, such as menus and licence notices.

The corpus's distinct line hashes are partitioned into shards. Each shard is a minimal perfect hash over three
arrays: fingerprints, document counts and the id of the document that keeps each line. Lines that occur in only
one document are not indexed, because a probe with no matching fingerprint already implies the line is unique.

Line text is never joined. If the index is small enough to broadcast, documents probe it map-side. Otherwise,
only line hashes are shuffled to their shards, and the line numbers to drop are joined back to the documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from rainledger.llm.perfect_hash import PerfectHash
from rainledger.llm.rows import (
    BROADCAST_THRESHOLD_BYTES,
    bind_once,
    broadcast_if_small,
    select_id_and_text,
    row_key,
    unique_column_name,
)
from rainledger.session import materialize

_WHITE_SPACE = " \t\n\v\f\r"
_BYTES_PER_LINE = 25
_INDEX_ARRAY_COLUMNS = ("level_words", "bits", "fingerprints", "doc_counts", "keepers")


@dataclass(frozen=True)
class LineDedupConfig:
    """Thresholds that define a duplicate line, and size settings that affect only the execution plan.

    A line's key is the line with whitespace trimmed and ASCII letters lowercased. A key of at least ``min_length``
    code points that occurs under at least ``min_docs`` distinct ids is kept only in the document with the largest id.
    """

    min_length: int = 20
    min_docs: int = 3
    shard_lines: int = 250_000
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    def __post_init__(self):
        if self.min_docs < 2:
            raise ValueError("It takes at least two documents to share a line.")


@dataclass(frozen=True)
class _Shard:
    function: PerfectHash
    fingerprints: np.ndarray
    doc_counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def of(cls, shard_table: pa.Table, row: int) -> "_Shard":
        level_words, bits, *slot_arrays = (
            shard_table[name][row].values.to_numpy() for name in _INDEX_ARRAY_COLUMNS
        )
        return cls(PerfectHash(level_words, bits), *slot_arrays)

    def drops(self, lines: pa.Table, min_docs: int) -> np.ndarray:
        """Return a mask of the duplicate lines that occur outside the document that keeps them."""
        low = lines["low"].to_numpy()
        slots = self.function.slots(lines["high"].to_numpy(), low)
        in_other_doc = (
            pc.not_equal(lines["doc_id"], self.keepers[slots])
            .fill_null(True)
            .to_numpy()
        )
        return (
            (slots >= 0)
            & (self.fingerprints[slots] == low)
            & (self.doc_counts[slots] >= min_docs)
            & in_other_doc
        )


def _hash_lines(rows: pa.Table, min_length: int) -> pa.Table:
    """Explode ``text`` into one row per long enough line, with its ``number`` and ``high`` and ``low`` hash halves."""
    lines = pc.split_pattern(rows["text"].combine_chunks().fill_null(""), "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), _WHITE_SPACE))
    length_mask = pc.utf8_length(keys).to_numpy() >= min_length
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            keys.filter(length_mask).cast(pa.large_binary()).to_pylist(),
        )
    )
    high, low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    line_numbers = concat_ranges(np.zeros_like(line_counts), line_counts)[
        length_mask
    ].astype(np.int32)
    parent_rows = rows.drop_columns("text").take(
        pc.list_parent_indices(lines).filter(length_mask)
    )
    return pa.table(
        [*parent_rows.columns, line_numbers, high, low],
        [*parent_rows.column_names, "number", "high", "low"],
    )


def _compute_line_hashes(df: DataFrame, min_length: int) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield from _hash_lines(pa.table(batch[chunk]), min_length).to_batches()

    hash_schema = StructType.fromDDL("number int, high long, low long")
    return df.mapInArrow(
        hash_batches, StructType([*df.drop("text").schema, *hash_schema])
    )


def _build_index_shard(lines: pa.Table) -> pa.Table:
    high = lines["high"].to_numpy()
    low = lines["low"].to_numpy()
    perfect_hash = PerfectHash.of(high, low)
    by_slot = lines.select(["low", "docs", "keeper"]).take(
        np.argsort(perfect_hash.slots(high, low))
    )
    arrays = [
        perfect_hash.level_words,
        perfect_hash.bits,
        *(column.to_numpy() for column in by_slot.columns),
    ]
    return pa.table(
        [
            lines["shard"][:1],
            *(to_list_array([0, len(array)], array) for array in arrays),
        ],
        ["shard", *_INDEX_ARRAY_COLUMNS],
    )


@dataclass(frozen=True)
class _Index:
    """A sharded index of duplicate lines, partitioned by the upper half of the line hash."""

    shards: DataFrame
    shard_count: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame, config: LineDedupConfig) -> "_Index":
        grouped_lines = _compute_line_hashes(
            select_id_and_text(docs), config.min_length
        ).groupBy("high", "low")
        counts_df = grouped_lines.agg(
            F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper")
        )
        duplicates_df = materialize(counts_df.filter("docs > 1"))
        size = duplicates_df.count()
        shard_count = max(math.ceil(size / config.shard_lines), 1)
        schema = ", ".join(
            ["shard long", *(f"{name} array<long>" for name in _INDEX_ARRAY_COLUMNS)]
        )
        shards = duplicates_df.withColumn("shard", F.pmod("high", shard_count)).groupBy(
            "shard"
        )
        return cls(shards.applyInArrow(_build_index_shard, schema), shard_count, size)


def _probe_broadcast_index(index: _Index, config: LineDedupConfig) -> Column:
    """Return the line numbers to drop from each row, using a broadcast of all shards."""
    broadcast_shards = index.shards.sparkSession.sparkContext.broadcast(
        index.shards.toArrow()
    )
    shard_count = index.shard_count

    def probe(rows: pa.Table) -> pa.Array:
        lines = _hash_lines(
            rows.append_column("row", [np.arange(len(rows))]), config.min_length
        )
        shard_ids = lines["high"].to_numpy() % shard_count
        drop_mask = np.zeros(len(lines), bool)
        for row, shard in enumerate(broadcast_shards.value["shard"].to_numpy()):
            drop_mask[shard_ids == shard] = _Shard.of(
                broadcast_shards.value, row
            ).drops(lines.filter(shard_ids == shard), config.min_docs)
        drop_counts = np.bincount(
            lines["row"].to_numpy()[drop_mask], minlength=len(rows)
        )
        return to_list_array(
            lengths_to_offsets(drop_counts), lines["number"].to_numpy()[drop_mask]
        )

    @F.arrow_udf("array<int>")
    def dropped_lines_udf(doc_ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = pa.table({"doc_id": doc_ids, "text": texts})
        return pa.concat_arrays(probe(rows[chunk]) for chunk in slice_by_bytes(texts))

    return dropped_lines_udf(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _probe_partitioned_index(
    docs: DataFrame, index: _Index, config: LineDedupConfig
) -> DataFrame:
    """Return the ``key`` and dropped line ``numbers`` of each row that has lines to drop.

    To avoid skew, probes are salted (``lane``) and shards replicated per salt, spreading a hot line over many tasks.
    """
    keyed_df = docs.select(
        row_key(docs).alias("key"), F.col("text").cast("string")
    ).select("key.*", "text")
    probes = _compute_line_hashes(keyed_df, config.min_length).distinct()
    probes = materialize(probes.withColumn("shard", F.pmod("high", index.shard_count)))
    salt_counts = materialize(
        probes.groupBy("shard").agg(
            F.ceil(F.count("*") / (4 * config.shard_lines)).alias("lanes")
        )
    )
    salted_probes = probes.join(broadcast_if_small(salt_counts), "shard")
    salted_probes = salted_probes.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "digest", "number"), "lanes")
    ).drop("lanes")
    shard_replicas = index.shards.join(salt_counts, "shard").selectExpr(
        "shard", *_INDEX_ARRAY_COLUMNS, "explode(sequence(0, lanes - 1)) AS lane"
    )

    def probe(lines: pa.Table, shard_table: pa.Table) -> pa.Table:
        drop_mask = (
            _Shard.of(shard_table, 0).drops(lines, config.min_docs)
            if len(shard_table)
            else np.zeros(len(lines), bool)
        )
        return lines.filter(drop_mask).select(["doc_id", "digest", "number"])

    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        shard_replicas.groupBy("shard", "lane")
    )
    dropped_df = cogrouped.applyInArrow(probe, "doc_id long, digest long, number int")
    return dropped_df.groupBy(F.struct("doc_id", "digest").alias("key")).agg(
        F.collect_list("number").alias("numbers")
    )


def _with_dropped_lines(
    docs: DataFrame, output_col: str, config: LineDedupConfig
) -> DataFrame:
    """Add a column with the line numbers to drop from each row."""
    index = _Index.of(docs, config)
    if index.size * _BYTES_PER_LINE <= config.broadcast_bytes:
        return docs.withColumn(output_col, _probe_broadcast_index(index, config))
    dropped_df = materialize(_probe_partitioned_index(docs, index, config)).select(
        F.struct("key", "numbers").alias(output_col)
    )
    joined_df = docs.join(dropped_df, row_key(docs) == F.col(output_col)["key"], "left")
    return joined_df.withColumn(
        output_col,
        F.coalesce(F.col(output_col)["numbers"], F.array().cast("array<int>")),
    )


def _remaining_text(dropped_numbers: Column) -> Column:
    def concat_remaining(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_numbers
        )
        return F.concat_ws(
            "\n", F.transform(remaining_numbers, lambda number: F.get(lines, number))
        )

    return F.when(
        F.size(dropped_numbers) > 0, bind_once(F.split("text", "\n"), concat_remaining)
    ).otherwise(F.col("text"))


def duplicate_line_report(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_lines``, ``n_dropped`` and its ``text`` after :func:`drop_duplicate_lines`."""
    return _with_dropped_lines(select_id_and_text(docs), "dropped", config).select(
        "doc_id",
        F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
        .cast("long")
        .alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        _remaining_text(F.col("dropped")).alias("text"),
    )


def drop_duplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text``.

    A null text stays null, and a text whose lines are all dropped becomes empty. Rows with the same id count as
    one document. A row with a null id is not counted and never keeps a duplicate line.
    """
    dropped_col = unique_column_name(docs, "dropped")
    return (
        _with_dropped_lines(docs, dropped_col, config)
        .withColumn("text", _remaining_text(F.col(dropped_col)))
        .drop(dropped_col)
    )
