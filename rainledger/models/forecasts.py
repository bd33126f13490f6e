"""Forecasts of next-day rain, next-day hourly temperature and monthly water deficit.

To avoid data leakage, features use only readings that were available at forecast time.
"""

import datetime
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.clock import month_number, month_start
from rainledger.functions.statistics import clamp
from rainledger.functions.water import DEFAULT_THRESHOLDS
from rainledger.models.linear import LinearModel
from rainledger.operators.readings import MIN_MONTH_COVERAGE_HOURS, complete_days
from rainledger.schema import SITE_KEY, SITE_DAY_KEY, SITE_HOUR_KEY, SITE_MONTH_KEY
from rainledger.session import materialize

log = logging.getLogger(__name__)

OUTLOOK_DAY = 10

# Larger day-to-day temperature changes are more often sensor faults than real weather.
_TYPICAL_TEMPERATURE_CHANGE_C = 5.0

_SEASONAL_FEATURES = (
    "season_sin",
    "season_cos",
    "north_season_sin",
    "north_season_cos",
)


def _seasonal_features(date_col: str) -> list[Column]:
    """Encode the day of year as sine and cosine, plus hemisphere-signed copies since seasons flip at the equator."""
    angle = F.dayofyear(date_col) * (2 * math.pi / 365.25)
    hemisphere = F.tanh(F.col("latitude").cast("double"))
    features = (
        F.sin(angle),
        F.cos(angle),
        hemisphere * F.sin(angle),
        hemisphere * F.cos(angle),
    )
    return [feature.alias(name) for feature, name in zip(features, _SEASONAL_FEATURES)]


def rain_examples(readings: DataFrame) -> DataFrame:
    """Build the ``rained`` label and lagged rain features for each complete day that follows a complete day."""
    daily_df = complete_days(readings).withColumns(
        {"day": F.unix_date("data_medicao"), "rained": F.col("rain_mm") > 0}
    )
    site_window = Window.partitionBy(*SITE_KEY).orderBy("day")
    rain_indicator = F.col("rained").cast("double")
    examples_df = daily_df.select(
        *SITE_DAY_KEY,
        "rained",
        (F.lag("day").over(site_window) == F.col("day") - 1).alias("follows"),
        F.lag(rain_indicator).over(site_window).alias("wet_yesterday"),
        F.log1p(F.greatest(F.lag("rain_mm").over(site_window), F.lit(0))).alias(
            "rain_yesterday"
        ),
        F.avg(rain_indicator).over(site_window.rangeBetween(-7, -1)).alias("wet_week"),
        F.avg(rain_indicator)
        .over(site_window.rangeBetween(-30, -1))
        .alias("wet_month"),
        *_seasonal_features("data_medicao"),
    )
    return examples_df.filter("follows").drop("follows")


def temperature_examples(readings: DataFrame) -> DataFrame:
    """Build an example for each temperature reading that has a reading exactly one day earlier.

    The features are the differences between trailing same-hour averages and that earlier reading.
    """
    hourly_df = readings.filter("temperatura_c IS NOT NULL").withColumns(
        {
            "hora": F.hour("medido_em"),
            "day": F.unix_date(F.col("medido_em").cast("date")),
        }
    )
    hour_window = Window.partitionBy(*SITE_KEY, "hora").orderBy("day")
    temperature = F.col("temperatura_c")
    has_previous_day = F.lag("day").over(hour_window) == F.col("day") - 1
    lagged_df = hourly_df.select(
        *SITE_HOUR_KEY,
        temperature.alias("actual_c"),
        F.when(has_previous_day, F.lag(temperature).over(hour_window)).alias(
            "yesterday_c"
        ),
        F.avg(temperature.cast("double"))
        .over(hour_window.rangeBetween(-3, -2))
        .alias("recent"),
        F.avg(temperature.cast("double"))
        .over(hour_window.rangeBetween(-15, -2))
        .alias("usual"),
    )
    recent_delta, usual_delta = (
        F.zeroifnull(F.col(name) - F.col("yesterday_c")) for name in ("recent", "usual")
    )
    return lagged_df.filter("yesterday_c IS NOT NULL").select(
        *SITE_HOUR_KEY,
        "actual_c",
        "yesterday_c",
        clamp(
            recent_delta, -_TYPICAL_TEMPERATURE_CHANGE_C, _TYPICAL_TEMPERATURE_CHANGE_C
        ).alias("to_recent"),
        clamp(
            usual_delta, -_TYPICAL_TEMPERATURE_CHANGE_C, _TYPICAL_TEMPERATURE_CHANGE_C
        ).alias("to_usual"),
        (
            usual_delta
            - clamp(
                usual_delta,
                -_TYPICAL_TEMPERATURE_CHANGE_C,
                _TYPICAL_TEMPERATURE_CHANGE_C,
            )
        ).alias("beyond_usual"),
    )


def deficit_examples(readings: DataFrame) -> DataFrame:
    """Build the ``in_deficit`` label and features as of the tenth day for each month with sufficient coverage."""
    rain = F.col("chuva_mm")
    demand_mm = DEFAULT_THRESHOLDS.demand_mm
    monthly_df = readings.groupBy(*SITE_KEY, month_start("medido_em").alias("mes")).agg(
        F.count(rain).alias("hours"),
        F.sum(rain).alias("rain_mm"),
        F.sum(F.when(F.day("medido_em") <= OUTLOOK_DAY, rain)).alias("early_rain_mm"),
    )

    def scale_by_demand(rain_mm: Column) -> Column:
        return F.sqrt(clamp(rain_mm.cast("double") / demand_mm, 0.0, 4.0))

    previous_month_window = (
        Window.partitionBy(*SITE_KEY).orderBy(month_number("mes")).rangeBetween(-1, -1)
    )
    return monthly_df.filter(F.col("hours") >= MIN_MONTH_COVERAGE_HOURS).select(
        *SITE_MONTH_KEY,
        "early_rain_mm",
        (F.col("rain_mm") < demand_mm).alias("in_deficit"),
        scale_by_demand(F.zeroifnull("early_rain_mm")).alias("early_supply"),
        F.coalesce(
            scale_by_demand(F.max("rain_mm").over(previous_month_window)), F.lit(1.0)
        ).alias("previous_supply"),
        *_seasonal_features("mes"),
    )


class Evaluation(NamedTuple):
    """Mean test-set error of the model and of a naive baseline. Both are None if the test set is empty."""

    examples: int
    error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class ProbabilityForecast:
    """Predicts the ``probability`` of a boolean ``outcome``, evaluated by Brier score against a base-rate baseline."""

    examples: Callable[[DataFrame], DataFrame]
    time: str
    features: tuple[str, ...]
    outcome: str

    def fit(self, examples_df: DataFrame) -> LinearModel:
        return LinearModel.fit(
            examples_df, self.features, F.col(self.outcome), logistic=True
        )

    def score(self, examples_df: DataFrame, model: LinearModel) -> DataFrame:
        return examples_df.withColumn("probability", model.predict()).drop(
            *self.features
        )

    def evaluate(self, scored_df: DataFrame, model: LinearModel) -> Evaluation:
        predictions = (
            F.col("probability"),
            F.lit(0.5 if model.training_mean is None else model.training_mean),
        )
        errors = (
            F.avg((prediction - F.col(self.outcome).cast("double")) ** 2)
            for prediction in predictions
        )
        return Evaluation(*scored_df.agg(F.count("*"), *errors).first())


@dataclass(frozen=True)
class TemperatureForecast:
    """Predicts ``forecast_c`` as a change from yesterday, evaluated by MAE against a persistence baseline."""

    examples: Callable[[DataFrame], DataFrame]
    time: str
    features: tuple[str, ...]

    def fit(self, examples_df: DataFrame) -> LinearModel:
        return LinearModel.fit(
            examples_df,
            self.features,
            F.col("actual_c") - F.col("yesterday_c"),
            logistic=False,
        )

    def score(self, examples_df: DataFrame, model: LinearModel) -> DataFrame:
        return examples_df.withColumn(
            "forecast_c", F.col("yesterday_c") + model.predict()
        ).drop(*self.features)

    def evaluate(self, scored_df: DataFrame, model: LinearModel) -> Evaluation:
        predictions = (F.col("forecast_c"), F.col("yesterday_c").cast("double"))
        errors = (
            F.avg(F.abs(prediction - F.col("actual_c"))) for prediction in predictions
        )
        return Evaluation(*scored_df.agg(F.count("*"), *errors).first())


RAIN_TOMORROW = ProbabilityForecast(
    rain_examples,
    "data_medicao",
    ("wet_yesterday", "rain_yesterday", "wet_week", "wet_month", *_SEASONAL_FEATURES),
    "rained",
)
MONTH_IN_DEFICIT = ProbabilityForecast(
    deficit_examples,
    "mes",
    ("early_supply", "previous_supply", *_SEASONAL_FEATURES),
    "in_deficit",
)
TEMPERATURE_TOMORROW = TemperatureForecast(
    temperature_examples, "medido_em", ("to_recent", "to_usual", "beyond_usual")
)


def backtest(
    forecast: ProbabilityForecast | TemperatureForecast,
    readings: DataFrame,
    test_from: datetime.date,
    model_path: str,
) -> tuple[DataFrame, Evaluation]:
    """Train on the examples before ``test_from``, save the model, then score and evaluate the remaining examples."""
    examples_df = materialize(forecast.examples(readings))
    is_train = F.col(forecast.time).cast("date") < test_from
    model = forecast.fit(examples_df.filter(is_train))
    model.save(readings.sparkSession, model_path)
    scored_df = forecast.score(examples_df.filter(~is_train), model)
    evaluation = forecast.evaluate(scored_df, model)
    log.info(
        "Saved %s; on %d held-out examples its error is %s, the baseline's %s",
        model_path,
        *evaluation,
    )
    return scored_df, evaluation
