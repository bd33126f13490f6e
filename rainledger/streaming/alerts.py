"""Streaming rainfall alerts that are raised and retracted as new and revised readings arrive."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.functions.clock import (
    from_hour_number,
    hour_number,
    month_start,
    quarter_key,
)
from rainledger.functions.water import (
    DEFAULT_THRESHOLDS,
    DECIMAL_HUNDREDTHS,
    WaterThresholds,
)
from rainledger.operators.frames import union_by_name, semi_join
from rainledger.operators.readings import (
    MIN_MONTH_COVERAGE_HOURS,
    HOURS_PER_DAY,
    precedence_key,
    usable_readings,
)
from rainledger.schema import SITE_KEY
from rainledger.session import materialize
from rainledger.sources.stored import PARTITION_COLUMN, CommitMetadata
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming.live import StreamingTable

HEAVY_RAIN_MM = 50

# Rainfall is stored in six-hour slots, which align with both calendar months and heavy-rain windows.
_SLOT_HOURS = 6
_SLOTS_PER_WINDOW = HOURS_PER_DAY // _SLOT_HOURS
_SLOT_KEY = (*SITE_KEY, "slot_start")
_HOUR_COLUMNS = tuple(f"hour_{offset}" for offset in range(_SLOT_HOURS))


def _aggregate_into_slots(readings_df: DataFrame) -> DataFrame:
    """Pivot readings into one row per site and slot, keeping the highest-precedence reading for each hour."""
    hourly_df = readings_df.select(
        *SITE_KEY,
        hour_number("medido_em").alias("hour"),
        precedence_key(readings_df).alias("reading"),
    )
    with_offset_df = hourly_df.withColumn("place", F.pmod("hour", F.lit(_SLOT_HOURS)))
    hour_aggregates = (
        F.expr(f"max(reading) FILTER (WHERE place = {offset}) AS {name}")
        for offset, name in enumerate(_HOUR_COLUMNS)
    )
    return with_offset_df.groupBy(
        *SITE_KEY, from_hour_number(F.expr("hour - place")).alias("slot_start")
    ).agg(*hour_aggregates)


def _slot_starts(slot_offsets: range) -> Column:
    return F.array(
        *(
            F.timestamp_add("HOUR", F.lit(offset * _SLOT_HOURS), "slot_start")
            for offset in slot_offsets
        )
    )


class _RainAlerts(StreamingTable):
    """Base class that stores deduplicated hourly rainfall by site and slot, and re-evaluates affected periods.

    The streaming query is stateless. Each batch is merged into a state table of the highest-precedence
    readings. The merge is idempotent, so batches can be replayed. Duplicates are combined before the shuffle.
    """

    def __init__(self, warehouse: Warehouse, name: str, period: str):
        alerts_table = warehouse.table("gold", name, F.year(period).cast("string"))
        super().__init__(warehouse, alerts_table.bucketed(SITE_KEY, warehouse.buckets))
        self._slots = warehouse.state(
            f"{name}_slots", quarter_key("slot_start")
        ).bucketed(SITE_KEY, warehouse.buckets)
        self._period = period

    @abstractmethod
    def _periods(self) -> Column:
        """Return an array of the periods that a slot contributes to."""

    @abstractmethod
    def _related_slots(self) -> Column:
        """Return an array of timestamps covering every state partition needed to recompute a slot's periods."""

    @abstractmethod
    def _alerts(self, totals_df: DataFrame) -> DataFrame:
        """Select the periods that trigger an alert, given their ``rain_mm``, ``rain_hours`` and ``peak_mm``."""

    def changes(self, bronze_df: DataFrame) -> DataFrame:
        return usable_readings(bronze_df, "chuva_mm")

    def apply(self, changes_df: DataFrame, marks: CommitMetadata) -> None:
        batch_slots_df = materialize(_aggregate_into_slots(changes_df))
        partitions = self._slots.parts_of(batch_slots_df) if self._slots.exists else []
        combined_df = self._slots.arrange(
            (
                union_by_name([self._slots.read(partitions), batch_slots_df])
                if partitions
                else batch_slots_df
            ),
            _SLOT_KEY,
        )
        deduplicated_df = combined_df.groupBy(PARTITION_COLUMN, *_SLOT_KEY).agg(
            *(F.max(name).alias(name) for name in _HOUR_COLUMNS)
        )
        self._slots.replace_parts(deduplicated_df, partitions, arranged=True)

        alert_key = [*SITE_KEY, self._period]
        periods = F.explode(self._periods())
        affected_keys_df = materialize(
            batch_slots_df.withColumn(self._period, periods)
            .select(*alert_key)
            .distinct()
        )
        related_partitions = self._slots.parts_of(
            batch_slots_df.withColumn("slot_start", F.explode(self._related_slots()))
        )
        # Slots are pre-aggregated map-side. Only the few periods that trigger an alert reach the join.
        slots_df = self._slots.read(related_partitions).withColumn(
            self._period, periods
        )
        rain_columns = [F.col(f"{name}.chuva_mm") for name in _HOUR_COLUMNS]
        totals_df = slots_df.groupBy(*alert_key).agg(
            F.sum(sum(map(F.zeroifnull, rain_columns)))
            .cast(DECIMAL_HUNDREDTHS)
            .alias("rain_mm"),
            F.sum(sum(rain.isNotNull().cast("int") for rain in rain_columns)).alias(
                "rain_hours"
            ),
            F.max(F.greatest(*rain_columns)).alias("peak_mm"),
        )
        self.table.upsert(
            semi_join(self._alerts(totals_df), affected_keys_df, alert_key),
            alert_key,
            marks,
            scope=affected_keys_df,
        )


class DroughtAlerts(_RainAlerts):
    """Alerts for site-months with sufficient data coverage and rainfall below the water demand."""

    def __init__(
        self, warehouse: Warehouse, thresholds: WaterThresholds = DEFAULT_THRESHOLDS
    ):
        super().__init__(warehouse, "drought_alerts", period="mes")
        self._needs = thresholds

    def _periods(self) -> Column:
        return F.array(month_start("slot_start"))

    def _related_slots(self) -> Column:
        return F.array("slot_start")

    def _alerts(self, totals_df: DataFrame) -> DataFrame:
        rain = F.col("rain_mm")
        below_demand_df = totals_df.filter(
            (F.col("rain_hours") >= MIN_MONTH_COVERAGE_HOURS)
            & (rain < self._needs.demand_mm)
        )
        return below_demand_df.drop("peak_mm").withColumn(
            "status_hidrico", self._needs.status(rain)
        )


class HeavyRainAlerts(_RainAlerts):
    """Alerts for 24-hour windows, sliding every six hours, in which a site had at least ``threshold_mm`` of rain."""

    def __init__(self, warehouse: Warehouse, threshold_mm: int = HEAVY_RAIN_MM):
        super().__init__(warehouse, "heavy_rain_alerts", period="window_start")
        self._threshold_mm = threshold_mm

    def _periods(self) -> Column:
        return _slot_starts(range(1 - _SLOTS_PER_WINDOW, 1))

    def _related_slots(self) -> Column:
        return _slot_starts(range(1 - _SLOTS_PER_WINDOW, _SLOTS_PER_WINDOW))

    def _alerts(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.filter(F.col("rain_mm") >= self._threshold_mm)
