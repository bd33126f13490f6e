"""Evapotranspiration and soil water balances, which are more detailed than the report's fixed monthly demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import month_start
from rainledger.functions.statistics import exact_mean
from rainledger.functions.water import DECIMAL_HUNDREDTHS
from rainledger.operators.readings import HOURS_PER_DAY
from rainledger.schema import SITE_KEY

# Hargreaves' radiation formula: coefficient, temperature offset in degrees Celsius, MJ per Wh, and MJ per kg evaporated.
_HARGREAVES_COEFFICIENT = 0.0135
_TEMPERATURE_OFFSET = 17.8
_MJ_PER_WH = 0.0036
_LATENT_HEAT = 2.45

SOIL_CAPACITY_MM = 100
DAILY_DEMAND_MM = 4


def estimate_water_demand(readings: DataFrame) -> DataFrame:
    """Compare monthly rain with estimated evapotranspiration, using days with complete temperature, radiation and rain."""
    temperature = exact_mean("temperatura_c")
    radiation = F.sum("radiacao_wm2").cast("double")
    demand = (
        _HARGREAVES_COEFFICIENT
        * (temperature + _TEMPERATURE_OFFSET)
        * radiation
        * _MJ_PER_WH
        / _LATENT_HEAT
    )
    daily = (
        readings.dropna(subset=["temperatura_c", "radiacao_wm2", "chuva_mm"])
        .groupBy(*SITE_KEY, F.col("medido_em").cast("date").alias("day"))
        .agg(
            F.count("*").alias("hours"),
            F.sum("chuva_mm").alias("rain"),
            F.greatest(demand, F.lit(0.0)).alias("demand"),
        )
        .filter(F.col("hours") == HOURS_PER_DAY)
    )
    monthly = daily.groupBy(*SITE_KEY, month_start("day").alias("mes")).agg(
        F.count("*").cast("int").alias("days"),
        F.sum("rain").cast(DECIMAL_HUNDREDTHS).alias("rain_mm"),
        F.sum("demand").alias("demand_mm"),
        F.count_if(F.col("rain") < F.col("demand")).cast("int").alias("deficit_days"),
    )
    return monthly.withColumn("rain_to_demand", F.try_divide("rain_mm", "demand_mm"))


def compute_soil_water_balance(
    complete_days: DataFrame,
    capacity_mm: int = SOIL_CAPACITY_MM,
    demand_mm: int = DAILY_DEMAND_MM,
) -> DataFrame:
    """Compute each site's daily soil water storage, surplus and deficit, starting at full capacity.

    Any sequence of clamped additions composes into a single one: add the sum, then clamp between the
    results of starting empty and starting full. Each month therefore reduces to three numbers, its
    opening storage is a fold over earlier months, and daily values only need a fold within their month.
    """
    zero = F.lit(0).cast(DECIMAL_HUNDREDTHS)
    capacity = F.lit(capacity_mm).cast(DECIMAL_HUNDREDTHS)

    def add_clamped(
        storage: Column, amount: Column, lower: Column = zero, upper: Column = capacity
    ) -> Column:
        return F.least(F.greatest(storage + amount, lower), upper).cast(
            DECIMAL_HUNDREDTHS
        )

    def fold_days(storage: Column, days: Column) -> Column:
        return F.aggregate(days, storage, lambda acc, day: add_clamped(acc, day["net"]))

    days, level = F.col("days"), F.col("level")
    monthly = (
        complete_days.withColumn("net", F.col("rain_mm") - demand_mm)
        .repartition(*SITE_KEY)
        .groupBy(*SITE_KEY, month_start("data_medicao").alias("mes"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("data_medicao", "rain_mm", "net"))
            ).alias("days"),
            F.sum("net").alias("net"),
        )
    )
    month_summary = F.struct(
        "net",
        fold_days(zero, days).alias("low"),
        fold_days(capacity, days).alias("high"),
    )
    prior_months_window = (
        Window.partitionBy(*SITE_KEY)
        .orderBy("mes")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_storage = F.aggregate(
        "earlier",
        capacity,
        lambda acc, month: add_clamped(acc, month["net"], month["low"], month["high"]),
    )
    return (
        monthly.withColumn(
            "earlier", F.collect_list(month_summary).over(prior_months_window)
        )
        .withColumn("opening", opening_storage)
        .select(*SITE_KEY, "opening", days, F.posexplode(days).alias("index", "day"))
        .withColumn(
            "level",
            fold_days(F.col("opening"), F.slice(days, 1, "index")) + F.col("day.net"),
        )
        .select(
            *SITE_KEY,
            "day.data_medicao",
            "day.rain_mm",
            add_clamped(zero, level).alias("storage_mm"),
            F.greatest(level - capacity, zero)
            .cast(DECIMAL_HUNDREDTHS)
            .alias("surplus_mm"),
            F.greatest(-level, zero).cast(DECIMAL_HUNDREDTHS).alias("deficit_mm"),
        )
    )
