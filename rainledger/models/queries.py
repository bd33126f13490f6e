"""Queries that fit models to a directory of input tables. Models are saved to the shared directory and their paths logged."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession

from rainledger.models import distributions, unusual
from rainledger.models.forecasts import (
    MONTH_IN_DEFICIT,
    RAIN_TOMORROW,
    TEMPERATURE_TOMORROW,
    backtest,
)
from rainledger.models.zones import ZoneModel, build_climate_features
from rainledger.operators.readings import complete_days, covered_months
from rainledger.session import materialize, new_scratch_path
from rainledger.sources.dataset import read_latest, read_rain

log = logging.getLogger(__name__)

# Default train/test split: forecasts are trained on data before this date and scored on the rest.
TEST_FROM = datetime.date(2024, 1, 1)


def _model_path(spark: SparkSession, name: str) -> str:
    return f"{new_scratch_path(spark, 'model')}/{name}.json"


def rain_tomorrow_model(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Return the predicted probability of rain and the actual outcome for each day in the test set."""
    readings = read_rain(spark, data_dir)
    scored_df, _ = backtest(
        RAIN_TOMORROW, readings, test_from, _model_path(spark, "rain")
    )
    return scored_df


def temperature_forecast_model(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Return the day-ahead forecast, actual and previous-day temperature for each hour in the test set."""
    readings = read_latest(spark, data_dir, "temperatura_c")
    scored_df, _ = backtest(
        TEMPERATURE_TOMORROW, readings, test_from, _model_path(spark, "temperature")
    )
    return scored_df


def drought_outlook_model(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Return the probability, as of its tenth day, that each month in the test set ends in water deficit."""
    readings = read_latest(spark, data_dir, "chuva_mm")
    scored_df, _ = backtest(
        MONTH_IN_DEFICIT, readings, test_from, _model_path(spark, "deficit")
    )
    return scored_df


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into five climate zones and return each site's climate averages and zone."""
    sites_df = materialize(
        build_climate_features(
            read_latest(spark, data_dir, "temperatura_c", "chuva_mm", "umidade_pct")
        )
    )
    model = ZoneModel.fit(sites_df)
    path = _model_path(spark, "zones")
    model.save(spark, path)
    log.info("Saved %s", path)
    return model.assign(sites_df)


def standardized_rain_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Standardized Precipitation Index (-3 to 3) for each site-month with sufficient coverage."""
    return distributions.standardized_precipitation_index(
        covered_months(read_rain(spark, data_dir))
    )


def rain_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's 1-, 5- and 10-year return levels of daily rainfall."""
    return distributions.estimate_return_levels(
        complete_days(read_rain(spark, data_dir))
    )


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's days by a multivariate anomaly score over all ten measures."""
    return unusual.rank_daily_anomalies(read_latest(spark, data_dir))
