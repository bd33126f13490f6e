"""Sessionize each daily feed's loads so that missed runs appear as gaps between sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import MICROS_PER_HOUR, utc_date
from rainledger.functions.feeds import is_daily_source
from rainledger.operators.frames import null_safe_join, union_by_name, semi_join
from rainledger.schema import LOAD_KEY
from rainledger.session import materialize
from rainledger.sources.stored import CommitMetadata
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming.live import StreamingTable

SESSION_GAP_HOURS = 36

_SESSION_AGGREGATES = {
    "first_loaded_at": F.min,
    "last_loaded_at": F.max,
    "loads": F.sum,
    "row_count": F.sum,
}


def merge_sessions(sessions_df: DataFrame) -> DataFrame:
    """Merge each ``_source``'s sessions that are less than the session gap apart. A single load is also a session."""
    aggregates = [
        agg_func(name).alias(name) for name, agg_func in _SESSION_AGGREGATES.items()
    ]
    # The session gap exceeds a day, so pre-aggregate to one row per feed and day to limit the window's input.
    daily_df = sessions_df.groupBy("_source", utc_date(F.col("first_loaded_at"))).agg(
        *aggregates
    )
    feed_window = Window.partitionBy("_source").orderBy("first_loaded_at")
    previous_end = F.max("last_loaded_at").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_loaded_at") - F.unix_micros(previous_end)
    return (
        daily_df.withColumn(
            "after_break", gap_micros >= SESSION_GAP_HOURS * MICROS_PER_HOUR
        )
        .withColumn("session", F.count_if("after_break").over(feed_window))
        .groupBy("_source", "session")
        .agg(*aggregates)
        .drop("session")
    )


class FeedSessions(StreamingTable):
    """Load sessions for all daily feeds. Each batch is merged in, and a late-arriving load may bridge two sessions.

    The streaming query is stateless. A state table of known loads distinguishes new loads from additional
    rows of earlier ones. Only the state partitions relevant to the batch are read.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            warehouse.table("audit", "feed_sessions").bucketed(
                ["_source"], warehouse.buckets
            ),
        )
        loads_table = warehouse.state(
            "feed_loads", F.year(utc_date(F.col("_loaded_at"))).cast("string")
        )
        self._loads = loads_table.bucketed(["_source"], warehouse.buckets)

    def changes(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.filter(is_daily_source(F.col("_source")))

    def apply(self, changes_df: DataFrame, marks: CommitMetadata) -> None:
        batch_key = str(sorted(marks.items()))
        self._loads.create_if_absent(
            "_source string, _loaded_at timestamp, first_batch string"
        )
        loads_df = materialize(
            changes_df.groupBy(*LOAD_KEY).agg(F.count("*").alias("row_count"))
        )
        loads_df = null_safe_join(
            loads_df, self._loads.read(self._loads.parts_of(loads_df)), LOAD_KEY, "left"
        )
        self._loads.append(
            loads_df.filter("first_batch IS NULL").select(
                *LOAD_KEY, F.lit(batch_key).alias("first_batch")
            )
        )

        # A replayed batch finds its own loads in the state table and must still count them as new.
        is_new = F.coalesce("first_batch", F.lit(batch_key)) == batch_key
        session_bounds = (
            F.col("_loaded_at").alias(name)
            for name in ("first_loaded_at", "last_loaded_at")
        )
        sessions_df = loads_df.select(
            "_source",
            *session_bounds,
            is_new.cast("bigint").alias("loads"),
            "row_count"
        )
        if self.table.exists:
            existing_df = self.table.read(self.table.parts_of(loads_df))
            sessions_df = union_by_name(
                [sessions_df, semi_join(existing_df, loads_df, ["_source"])]
            )
        self.table.upsert(
            merge_sessions(sessions_df), ["_source"], marks, scope=loads_df
        )
