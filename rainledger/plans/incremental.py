"""Incremental tables that merge new and late-arriving loads without a full rebuild.

Each table is partitioned by time and bucketed by site or label. An update rewrites only the affected
partitions, in a single commit.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import month_key, quarter_key
from rainledger.functions.water import DEFAULT_THRESHOLDS, WaterThresholds
from rainledger.operators.daily import (
    DAILY_COLUMNS,
    day_totals,
    merge_totals,
    with_figures,
)
from rainledger.operators.frames import (
    null_safe_join,
    union_by_name,
    deduplicate_skewed_groups,
    semi_join,
    anti_join,
)
from rainledger.operators.labels import Labels
from rainledger.operators.monthly import summarise_months, water_report
from rainledger.operators.readings import usable_readings, latest_first_order
from rainledger.schema import (
    MEASURE_NAMES,
    POINT_DAY_KEY,
    POINT_MONTH_KEY,
    SITE_KEY,
    SITE_HOUR_KEY,
)
from rainledger.session import materialize
from rainledger.sources.stored import PARTITION_COLUMN, CommitMetadata, StoredTable
from rainledger.sources.warehouse import Warehouse

# Commit metadata keys: the last input version a table processed, and its own version at its last rebuild.
_INPUT_VERSION_KEY = "input_version"
_REBUILT_VERSION_KEY = "rebuilt_version"


class HourlyTable:
    """``silver.latest_hourly``: the latest reading for each site and hour."""

    def __init__(self, warehouse: Warehouse):
        partitioned_table = warehouse.table(
            "silver", "latest_hourly", month_key("medido_em")
        )
        self.table = partitioned_table.bucketed(SITE_KEY, warehouse.buckets)

    def merge(self, bronze_rows: DataFrame) -> None:
        """Upsert readings by site and hour.

        An existing row is replaced only by a higher-ranked one, so batches can arrive in any order and
        merging the same batch again changes no rows.
        """
        readings = usable_readings(bronze_rows)
        incoming = deduplicate_skewed_groups(
            readings,
            [*SITE_KEY, F.col("medido_em").cast("date")],
            SITE_HOUR_KEY,
            latest_first_order(readings),
        )
        candidates = incoming.selectExpr(
            "*", "string(NULL) AS _change", "int(NULL) AS _merge_no"
        )
        partitions = []
        if self.table.exists:
            candidates = materialize(candidates)
            partitions = self.table.parts_of(candidates)
            candidates = self.table.read(partitions).unionByName(candidates)

        # Only existing rows have a merge number. Ties keep the existing row and its change history.
        rank_window = Window.partitionBy(PARTITION_COLUMN, *SITE_HOUR_KEY).orderBy(
            *latest_first_order(candidates), F.desc_nulls_last("_merge_no")
        )
        unbounded_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        values = F.struct(*MEASURE_NAMES)
        old_values = F.col("old")
        existing_values = F.first(
            F.when(F.col("_merge_no").isNotNull(), values), ignorenulls=True
        )
        ranked = self.table.arrange(candidates, SITE_HOUR_KEY).withColumns(
            {
                "place": F.row_number().over(rank_window),
                "old": existing_values.over(unbounded_window),
            }
        )
        change = (
            F.when(old_values.isNull(), "inserted")
            .when(old_values != values, "updated")
            .otherwise("reloaded")
        )
        audit_columns = {"_change": change, "_merge_no": F.lit(self.table.version + 1)}
        merged = ranked.filter("place = 1").withColumns(
            {name: F.coalesce(name, value) for name, value in audit_columns.items()}
        )
        self.table.replace_parts(merged.drop("place", "old"), partitions, arranged=True)

    def read(self, changes_after_version: int = 0) -> DataFrame:
        """Return the readings, each with its last ``change`` after the given table version, or ``untouched``."""
        change = F.when(
            F.col("_merge_no") > changes_after_version, F.col("_change")
        ).otherwise("untouched")
        return self.table.read().select(
            *SITE_HOUR_KEY, *MEASURE_NAMES, "_loaded_at", change.alias("change")
        )


class DailyTable:
    """``gold.daily_climate_live``: daily metrics, plus the exact totals needed to update a day incrementally."""

    def __init__(self, warehouse: Warehouse, locations: DataFrame):
        partitioned_table = warehouse.table(
            "gold", "daily_climate_live", quarter_key("data_medicao")
        )
        self.table = partitioned_table.bucketed(SITE_KEY, warehouse.buckets)
        self._labels = Labels.index(locations)

    def refresh(self, bronze: StoredTable) -> None:
        """Merge all rows appended to bronze since the last refresh, regardless of their load time.

        If bronze rows were deleted or replaced since then, the table is rebuilt. The ``loaded_through``
        commit metadata gives readers the latest load time in the table.
        """
        if self.table.parts and _INPUT_VERSION_KEY not in self.table.marks:
            raise RuntimeError(
                "This table was filled batch by batch; a refresh would count those rows again."
            )
        processed_version = self.table.marks.get(_INPUT_VERSION_KEY, 0)
        current_version = bronze.version
        if processed_version == current_version > 0:
            return
        appended = (
            bronze.appended(processed_version, current_version)
            if processed_version
            else None
        )
        totals = materialize(
            day_totals(
                bronze.read(version=current_version) if appended is None else appended,
                self._labels,
            )
        )
        latest_load_micros = totals.agg(
            F.zeroifnull(F.unix_micros(F.max("_last_loaded_at")))
        ).first()[0]
        if appended is None:
            metadata = {
                _INPUT_VERSION_KEY: current_version,
                _REBUILT_VERSION_KEY: self.table.version + 1,
                "loaded_through": latest_load_micros,
            }
            self.table.replace_parts(self._stamped(totals), self.table.parts, metadata)
        else:
            self._merge(
                totals,
                {
                    _INPUT_VERSION_KEY: current_version,
                    "loaded_through": max(
                        latest_load_micros, self.table.marks["loaded_through"]
                    ),
                },
            )

    def add(
        self, bronze_rows: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Aggregate previously unprocessed rows into the table, and return the affected point and day keys."""
        totals = materialize(day_totals(bronze_rows, self._labels))
        self._merge(totals, metadata)
        return totals.select(*POINT_DAY_KEY)

    def read(self) -> DataFrame:
        """Return the published daily columns."""
        return self.table.read().select(*DAILY_COLUMNS)

    def changes_since(self, cutoff: datetime.datetime) -> DataFrame:
        """Return the published columns and each day's ``change`` from loads at or after ``cutoff``."""
        change = (
            F.when(F.col("_first_loaded_at") >= cutoff, "inserted")
            .when(F.col("_last_loaded_at") >= cutoff, "updated")
            .otherwise("untouched")
        )
        return self.table.read().select(*DAILY_COLUMNS, change.alias("change"))

    def _stamped(self, totals: DataFrame) -> DataFrame:
        return with_figures(totals).withColumn(
            "_merge_no", F.lit(self.table.version + 1)
        )

    def _merge(self, totals: DataFrame, metadata: CommitMetadata | None) -> None:
        if not self.table.exists:
            self.table.append(self._stamped(totals), metadata)
            return
        partitions = self.table.parts_of(totals)
        existing = self.table.read(partitions)
        updated = self._stamped(
            merge_totals(
                union_by_name([semi_join(existing, totals, POINT_DAY_KEY), totals])
            )
        )
        self.table.replace_parts(
            anti_join(existing, totals, POINT_DAY_KEY).unionByName(updated),
            partitions,
            metadata,
        )


def _non_key_struct(report: DataFrame) -> Column:
    return F.struct(*(name for name in report.columns if name not in POINT_MONTH_KEY))


class MonthlyReport:
    """``gold.monthly_water_live``: the water report, restated when late rows arrive."""

    def __init__(
        self,
        warehouse: Warehouse,
        locations: DataFrame,
        thresholds: WaterThresholds = DEFAULT_THRESHOLDS,
    ):
        self.days = DailyTable(warehouse, locations)
        partitioned_table = warehouse.table(
            "gold", "monthly_water_live", F.year("mes").cast("string")
        )
        self.table = partitioned_table.bucketed(["nome_localidade"], warehouse.buckets)
        self._needs = thresholds

    def rebuild(self) -> None:
        """Recompute the full report from the daily table."""
        report = water_report(summarise_months(self.days.read()), self._needs)
        self.table.replace_parts(
            report, self.table.parts, {_INPUT_VERSION_KEY: self.days.table.version}
        )

    def refresh(self, bronze: StoredTable) -> DataFrame:
        """Process new bronze rows and return the restated report rows. A full rebuild returns no rows.

        The report keeps its own checkpoint, so the next refresh recovers from a crash between the two table commits.
        """
        self.days.refresh(bronze)
        daily_table = self.days.table
        if (
            self.table.marks.get(_INPUT_VERSION_KEY, 0)
            < daily_table.marks[_REBUILT_VERSION_KEY]
        ):
            self.rebuild()
        changed_days = daily_table.read().filter(
            F.col("_merge_no") > self.table.marks[_INPUT_VERSION_KEY]
        )
        return self.restate(changed_days, {_INPUT_VERSION_KEY: daily_table.version})

    def restate(
        self, changed_days: DataFrame, metadata: CommitMetadata | None = None
    ) -> DataFrame:
        """Recompute the labels in ``changed_days``, then upsert and return the rows that differ.

        Each label is recomputed in full, because late data for one month affects the rolling windows of later months.
        """
        labels = changed_days.select("nome_localidade").distinct()
        recomputed = water_report(
            summarise_months(semi_join(self.days.read(), labels, labels.columns)),
            self._needs,
        )
        existing = semi_join(self.table.read(), labels, labels.columns)
        joined = null_safe_join(
            recomputed,
            existing.select(*POINT_MONTH_KEY, _non_key_struct(recomputed).alias("old")),
            POINT_MONTH_KEY,
            "left",
        )
        restated = materialize(
            joined.filter(~F.col("old").eqNullSafe(_non_key_struct(recomputed))).select(
                *recomputed.columns,
                F.when(F.col("old").isNull(), "inserted")
                .otherwise("updated")
                .alias("change"),
                F.col("old.chuva_total_mm").alias("old_chuva_total_mm"),
                F.col("old.status_hidrico").alias("old_status_hidrico"),
            )
        )
        self.table.upsert(
            restated.select(*recomputed.columns), POINT_MONTH_KEY, metadata
        )
        return restated
