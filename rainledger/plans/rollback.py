"""Roll back invalid loads from bronze and repair the downstream gold tables.

A rollback first archives its rows in ``audit.withdrawn_rows``, which also records that it is in progress.
Bronze and the report each track the last rollback applied to them, so a rerun completes an interrupted one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.clock import month_start, try_local_time_sql
from rainledger.functions.decimals import decimal_sql
from rainledger.operators.frames import conform_to_schema, null_safe_join, semi_join
from rainledger.plans.layers import Layers
from rainledger.quality.screening import VALIDATION_RULES
from rainledger.schema import LATITUDE, LOAD_KEY, LONGITUDE, POINT_KEY, POINT_MONTH_KEY
from rainledger.session import materialize
from rainledger.sources.stored import PARTITION_COLUMN

_ROLLBACK_KEY = "withdrawal"

# Load keys are broadcast only if their estimated size is within this limit.
_BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_LOAD = 128


def find_invalid_loads(bronze: DataFrame) -> DataFrame:
    """Return the keys of loads that contain an invalid measure value."""
    invalid_predicate = " OR ".join(
        f"({condition})"
        for name, condition in VALIDATION_RULES.items()
        if name not in ("time", "site")
    )
    return bronze.filter(invalid_predicate).select(*LOAD_KEY).distinct()


def _distinct_loads(loads: DataFrame) -> DataFrame:
    """Return the distinct load keys, broadcast when small enough to avoid shuffling bronze in the join."""
    load_keys = materialize(loads.select(*LOAD_KEY).distinct())
    size_bytes = load_keys.agg(
        F.sum(F.zeroifnull(F.octet_length("_source")) + _BYTES_PER_LOAD)
    ).first()[0]
    return (
        F.broadcast(load_keys)
        if (size_bytes or 0) <= _BROADCAST_LIMIT_BYTES
        else load_keys
    )


def _affected_site_days(rows: DataFrame) -> DataFrame:
    """Return the sites and days the rows may affect. Parsing is lenient, as the rows may be too malformed for silver."""
    site_exprs = (
        f"{decimal_sql(axis, strict=False)} AS {axis.name}"
        for axis in (LATITUDE, LONGITUDE)
    )
    return rows.selectExpr(
        *site_exprs, f"CAST({try_local_time_sql('`time`')} AS date) AS data_medicao"
    ).distinct()


class Rollback:
    """Rolls back loads from the warehouse that backs the given layers."""

    def __init__(self, layers: Layers):
        self.withdrawn = layers.warehouse.table("audit", "withdrawn_rows")
        self._layers = layers
        self._bronze = layers.warehouse.bronze

    def withdraw(self, loads: DataFrame) -> None:
        """Roll back the loads identified by ``_source`` and ``_loaded_at``. Loads not in bronze are ignored."""
        self._finish()
        matched_rows = materialize(
            semi_join(self._bronze.read(), _distinct_loads(loads), LOAD_KEY)
        )
        if not self.withdrawn.exists or not matched_rows.isEmpty():
            self._set_aside(
                matched_rows, self.withdrawn.marks.get(_ROLLBACK_KEY, 0) + 1
            )
            self._finish()

    def changes(self, old_report: DataFrame) -> DataFrame:
        """Return the current values for each month in ``old_report``, with ``change`` and total ``rows_withdrawn``."""
        metrics = F.struct(
            *(name for name in old_report.columns if name not in POINT_MONTH_KEY)
        )
        withdrawn_by_month = self._layers.summarise(self.withdrawn.read()).groupBy(
            *POINT_KEY, month_start("data_medicao").alias("mes")
        )
        comparison = old_report.select(*POINT_MONTH_KEY, metrics.alias("old"))
        for right_df in (
            self._layers.read("monthly").select(*POINT_MONTH_KEY, metrics.alias("new")),
            withdrawn_by_month.agg(F.sum("horas_com_dados").alias("rows")),
        ):
            comparison = null_safe_join(comparison, right_df, POINT_MONTH_KEY, "left")
        return comparison.selectExpr(
            *POINT_MONTH_KEY,
            "new.*",
            "CASE WHEN new IS NULL THEN 'deleted' WHEN new = old THEN 'untouched' ELSE 'updated' END AS change",
            "coalesce(`rows`, 0) AS rows_withdrawn",
            "old.status_hidrico AS old_status_hidrico",
        )

    def _set_aside(self, rows: DataFrame, rollback_id: int) -> None:
        metadata = {_ROLLBACK_KEY: rollback_id, "bronze_version": self._bronze.version}
        self.withdrawn.append(
            rows.withColumn(PARTITION_COLUMN, F.lit(str(rollback_id))),
            metadata,
            widen=True,
        )

    def _finish(self) -> None:
        rollback_id = self.withdrawn.marks.get(_ROLLBACK_KEY, 0)
        if self._bronze.marks.get(_ROLLBACK_KEY, 0) < rollback_id:
            archived_rows = self.withdrawn.read([str(rollback_id)])
            loads = _distinct_loads(archived_rows)
            if self.withdrawn.marks["bronze_version"] != self._bronze.version:
                # More rows from the same loads may have arrived since the rollback was interrupted.
                current_rows = semi_join(self._bronze.read(), loads, LOAD_KEY)
                self._set_aside(
                    current_rows.exceptAll(
                        conform_to_schema(archived_rows, current_rows.schema)
                    ),
                    rollback_id,
                )
            self._bronze.delete(loads, LOAD_KEY, {_ROLLBACK_KEY: rollback_id})
        if (
            self._layers.monthly.exists
            and self._layers.monthly.marks.get(_ROLLBACK_KEY, 0) < rollback_id
        ):
            self._layers.repair(
                materialize(
                    _affected_site_days(self.withdrawn.read([str(rollback_id)]))
                ),
                {_ROLLBACK_KEY: rollback_id},
            )
