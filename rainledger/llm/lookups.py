"""Count keys extracted from a corpus, and sum lookup table values over the keys of each text.

Keys such as words are heavily skewed. Frequent keys that most tasks will see are broadcast, up to a limit,
and summed map-side. Only occurrences of the remaining keys are joined. None of those is a hot key, and
because the cutoff is a relative frequency, the join scales linearly with the corpus.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from rainledger.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    segment_sums,
    slice_by_bytes,
)
from rainledger.llm.words import Words
from rainledger.session import materialize

# A task processes about ten million keys, so most tasks would never use a rarer key if it were broadcast.
_MIN_KEY_FREQUENCY = 1e-7

_LOOKUP_SUMS_TYPE = pa.struct(
    {
        "keys": pa.int64(),
        "found": pa.int64(),
        "total": pa.float64(),
        "rest": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class EncodedKeys:
    """Dictionary-encoded 64-bit keys for a batch. Text ``i`` has keys ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    offsets: np.ndarray
    ids: np.ndarray
    distinct: np.ndarray


KeyExtractors = Mapping[str, Callable[[Words], EncodedKeys]]


def count_keys(docs: DataFrame, extractors: KeyExtractors) -> dict[str, DataFrame]:
    """For each extractor, count every ``key`` in all texts (``seen``) and where ``trains`` is true (``trained``)."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            words, train_mask = Words.of(rows["text"]), rows["trains"].to_numpy(
                zero_copy_only=False
            )
            for extractor_id, keys in enumerate(
                extract_keys(words) for extract_keys in extractors.values()
            ):
                n_distinct = len(keys.distinct)
                train_counts = np.bincount(
                    keys.ids[np.repeat(train_mask, np.diff(keys.offsets))],
                    minlength=n_distinct,
                )
                columns = [
                    np.full(n_distinct, extractor_id, np.int8),
                    keys.distinct,
                    np.bincount(keys.ids, minlength=n_distinct),
                    train_counts,
                ]
                yield pa.record_batch(columns, ["kind", "key", "seen", "trained"])

    partial_counts = docs.select("text", "trains").mapInArrow(
        count_batches, "kind byte, key long, seen long, trained long"
    )
    totals = materialize(
        partial_counts.groupBy("kind", "key").agg(
            *(F.sum(name).alias(name) for name in ("seen", "trained"))
        )
    )
    return {
        name: totals.where(F.col("kind") == extractor_id).drop("kind")
        for extractor_id, name in enumerate(extractors)
    }


def _collect_frequent_keys(
    lookup_df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted keys and their values from as many of the top frequency buckets as fit within the limit."""
    bucket = F.floor(4 * F.log2("seen"))
    histogram = sorted(
        lookup_df.groupBy(bucket).agg(F.count("*"), F.sum("seen")).collect(),
        reverse=True,
    )
    bucket_ids, key_counts, occurrences = np.array(histogram, np.int64).reshape(-1, 3).T
    top_buckets = bucket_ids[
        (np.cumsum(key_counts) <= limit)
        & (
            occurrences
            >= key_counts * occurrences.sum(dtype=float) * _MIN_KEY_FREQUENCY
        )
    ].tolist()
    frequent_entries = (
        lookup_df.where(bucket.isin(top_buckets))
        .select("key", "value")
        .toArrow()
        .sort_by("key")
    )
    return frequent_entries["key"].to_numpy(), frequent_entries["value"].to_numpy()


def _sum_frequent_keys(
    keys: EncodedKeys, frequent_keys: np.ndarray, frequent_values: np.ndarray
) -> pa.StructArray:
    order = np.argsort(keys.distinct)
    left, right = (
        np.searchsorted(frequent_keys, keys.distinct[order], side)
        for side in ("left", "right")
    )
    hits = left < right
    values = np.zeros(len(order))
    is_missing = np.ones(len(order), bool)
    values[order[hits]], is_missing[order[hits]] = frequent_values[left[hits]], False
    is_missing = is_missing[keys.ids]
    key_counts = np.diff(keys.offsets)
    miss_counts = segment_sums(is_missing, keys.offsets)
    unmatched_keys = to_list_array(
        lengths_to_offsets(miss_counts), keys.distinct[keys.ids[is_missing]]
    )
    totals = segment_sums(values[keys.ids], keys.offsets)
    return pa.StructArray.from_arrays(
        [key_counts, key_counts - miss_counts, totals, unmatched_keys],
        type=_LOOKUP_SUMS_TYPE,
    )


def sum_lookup_values(
    docs: DataFrame,
    extractors: KeyExtractors,
    lookup_tables: Mapping[str, DataFrame],
    broadcast_keys: int,
) -> DataFrame:
    """Replace ``text`` with a struct per extractor: the number of ``keys``, the number ``found``, and their ``total``.

    Each lookup table should be materialized and contain every ``key`` with its ``value`` and count (``seen``).
    """
    sc = docs.sparkSession.sparkContext
    broadcast_lookups = sc.broadcast(
        {
            name: _collect_frequent_keys(lookup_tables[name], broadcast_keys)
            for name in extractors
        }
    )

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
        ):
            words = Words.of(rows["text"])
            rows = rows.drop_columns("text")
            for name, extract_keys in extractors.items():
                rows = rows.append_column(
                    name,
                    _sum_frequent_keys(
                        extract_keys(words), *broadcast_lookups.value[name]
                    ),
                )
            yield rows

    schema = StructType(
        [
            *docs.drop("text").schema,
            *(
                StructField(name, from_arrow_type(_LOOKUP_SUMS_TYPE))
                for name in extractors
            ),
        ]
    )
    partial_sums = materialize(
        docs.mapInArrow(look_up_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    result_df = partial_sums.withColumns(
        {name: F.col(name).dropFields("rest") for name in extractors}
    )
    for name in extractors:
        rare_matches = partial_sums.select(
            "row", F.explode(F.col(name)["rest"]).alias("key")
        ).join(lookup_tables[name], "key")
        rare_sums = rare_matches.groupBy("row").agg(
            F.count("*").alias("found"), F.sum("value").alias("total")
        )
        merged_fields = (
            (F.col(name)[field] + F.coalesce(field, F.lit(0))).alias(field)
            for field in ("found", "total")
        )
        result_df = result_df.join(rare_sums, "row", "left").withColumn(
            name, F.struct(F.col(f"{name}.keys"), *merged_fields)
        )
        result_df = result_df.drop("found", "total")
    return result_df.drop("row")
