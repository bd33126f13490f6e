"""Data profiling for the bronze table: column statistics, row previews, and load and site audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructField

from rainledger.functions.names import (
    get_dynamic_columns,
    quote_identifier,
    quote_literal,
)
from rainledger.operators.frames import null_safe_join
from rainledger.operators.labels import match_sites
from rainledger.operators.series import running_totals
from rainledger.schema import SITE_KEY, HOURLY_VARIABLES
from rainledger.session import materialize


def _profile_sql(field: StructField, position: int) -> str:
    value_sql = quote_identifier(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        value_sql = f"nanvl({value_sql}, NULL)"
    numeric_sql = (
        f"double({value_sql if isinstance(field.dataType, NumericType) else 'NULL'})"
    )
    return f"""struct(
        {quote_literal(field.name)} AS column_name, {position} AS column_no,
        {quote_literal(field.dataType.simpleString())} AS data_type, count(*) AS row_count,
        count({value_sql}) AS non_null, min({numeric_sql}) AS min_value, max({numeric_sql}) AS max_value)"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the data type, non-null count and numeric range of each column. NaN is treated as null."""
    profiles_sql = ", ".join(
        _profile_sql(field, position) for position, field in enumerate(df.schema, 1)
    )
    return df.agg(F.expr(f"array({profiles_sql})").alias("profiles")).select(
        F.inline("profiles")
    )


def profile_variables(bronze_df: DataFrame) -> DataFrame:
    """Return counts, value range and time range per ``_source`` and hourly variable, including ``added`` ones."""

    def build_stats_sql(variable: str, column: str) -> str:
        value_sql = f"nanvl({quote_identifier(column)}, NULL)"
        return f"""struct(
            {quote_literal(variable)} AS variable, {variable not in HOURLY_VARIABLES} AS added, count(*) AS row_count,
            count({value_sql}) AS non_null, min({value_sql}) AS min_value, max({value_sql}) AS max_value,
            min(nvl2({value_sql}, `time`, NULL)) AS first_time, max(nvl2({value_sql}, `time`, NULL)) AS last_time)"""

    columns = {name: name for name in HOURLY_VARIABLES} | get_dynamic_columns(
        bronze_df.schema
    )
    stats = F.expr(
        f"array({', '.join(build_stats_sql(*item) for item in columns.items())})"
    ).alias("variables")
    return (
        bronze_df.groupBy("_source").agg(stats).select("_source", F.inline("variables"))
    )


def preview(
    df: DataFrame, first_by: Sequence[str] = (), num_rows: int = 5
) -> DataFrame:
    """Return the first rows, sorted by ``first_by`` and then all other columns for a deterministic result."""
    sort_columns = dict.fromkeys([*first_by, *df.columns])
    return df.orderBy(
        *(F.asc_nulls_last(quote_identifier(name)) for name in sort_columns)
    ).limit(num_rows)


def audit_loads(bronze_df: DataFrame) -> DataFrame:
    """Return each load's row count, min and max ``time`` strings, and the table's cumulative row count."""
    loads_df = materialize(
        bronze_df.groupBy("_loaded_at", "_source").agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(F.isnull("time")).alias("null_times"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    ).withColumn("position", F.unix_micros("_loaded_at"))
    totals_df = running_totals(
        loads_df.groupBy("position").agg(F.sum("rows_loaded").alias("amount"))
    )
    return null_safe_join(loads_df, totals_df, ["position"]).select(
        "_source",
        "_loaded_at",
        "rows_loaded",
        "null_times",
        "first_time",
        "last_time",
        F.col("total").alias("table_total"),
    )


def audit_labels(bronze_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return each reported site with its number of matching locations and the location used as its label."""
    sites_df = materialize(
        bronze_df.groupBy(*SITE_KEY).agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_source").alias("sources"),
        )
    )
    matched_df = match_sites(sites_df, locations_df)
    return matched_df.select(
        *SITE_KEY, "matches", "location_id", "nome_localidade", "row_count", "sources"
    )
