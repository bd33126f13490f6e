"""Multivariate anomaly detection: rank each site's days using all ten measures jointly.

A day can be anomalous even if each measure is normal on its own, such as heavy rain under full sun. The score
is the Mahalanobis distance from the site's own distribution, after removing annual seasonality. Every site uses
the same model, with statistics pooled over all sites as a prior whose influence decreases as the site gains
data. Spark aggregates hourly readings to days and computes the pooled statistics. Each site is then fitted
in memory with NumPy, which is safe because a site has at most one row per calendar day.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions.statistics import exact_mean
from rainledger.operators.readings import HOURS_PER_DAY
from rainledger.schema import (
    MEASURE_NAMES,
    RAIN,
    SITE_KEY,
    SITE_DAY_KEY,
    WIND_DIRECTION,
)
from rainledger.session import materialize, register_pickle_by_value

# The 99.9th percentile of the Mahalanobis distance for ten normally distributed features.
ANOMALY_THRESHOLD = 5.44

# Prior strengths, in equivalent days of site data, for the pooled mean, zero seasonality and the pooled covariance.
_LEVEL_PRIOR_DAYS = 0.1
_SEASONAL_PRIOR_DAYS = 2.0
_COVARIANCE_PRIOR_DAYS = 10.0

_INLIER_FRACTION = 0.95
_REFIT_ITERATIONS = 3
_SHRINKAGE = 0.05
_MIN_STDDEV = 0.02

_SCORED_SCHEMA = "latitude decimal(10,6), longitude decimal(10,6), data_medicao date, score double, main_measure string"


@dataclass(frozen=True)
class _PooledStats:
    """Feature means over all sites and the pooled within-site covariance."""

    means: np.ndarray
    covariance: np.ndarray


def build_daily_features(readings: DataFrame) -> DataFrame:
    """Return the ten measures' means (``features``) and non-null counts (``hours``) for each site-day with any data."""
    bearing = F.radians(WIND_DIRECTION.name)
    means = {name: exact_mean(name) for name in MEASURE_NAMES}
    means[RAIN.name] = F.log1p(
        HOURS_PER_DAY * F.when(means[RAIN.name] < 0, 0.0).otherwise(means[RAIN.name])
    )
    means[WIND_DIRECTION.name] = F.atan2(F.sum(F.sin(bearing)), F.sum(F.cos(bearing)))
    days = readings.groupBy(
        *SITE_KEY, F.col("medido_em").cast("date").alias("data_medicao")
    ).agg(
        F.array(*map(F.count, MEASURE_NAMES)).alias("hours"),
        *(mean.alias(name) for name, mean in means.items())
    )
    # Express wind direction relative to the site's prevailing wind, so that 359 and 1 degrees are close.
    site_window = Window.partitionBy(*SITE_KEY)
    bearing = F.col(WIND_DIRECTION.name)
    offset = bearing - F.atan2(
        F.sum(F.sin(bearing)).over(site_window), F.sum(F.cos(bearing)).over(site_window)
    )
    centred_df = days.filter(F.array_max("hours") > 0).withColumn(
        WIND_DIRECTION.name, F.atan2(F.sin(offset), F.cos(offset))
    )
    return centred_df.select(
        *SITE_DAY_KEY, "hours", F.array(*MEASURE_NAMES).alias("features")
    )


def _features_and_weights(days: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return features and weights. A mean of few hours is unreliable, so the weight is the squared daily coverage."""
    features, hours = (
        np.stack(days[name].to_numpy()) for name in ("features", "hours")
    )
    return np.nan_to_num(features), (hours / HOURS_PER_DAY) ** 2


def _site_moments(days: pa.Table) -> pa.Table:
    features, weights = _features_and_weights(days)
    total_weights = (weights**2).sum(axis=0)
    weighted_sums = (weights**2 * features).sum(axis=0)
    centred = weights * (
        features - weighted_sums / np.where(total_weights > 0, total_weights, 1)
    )
    moments = np.vstack([total_weights, weighted_sums, centred.T @ centred]).ravel()
    return pa.table({"place": np.arange(len(moments)), "moment": moments})


def _compute_pooled_stats(days: DataFrame) -> _PooledStats:
    num_features = len(MEASURE_NAMES)
    moments = np.zeros((num_features + 2, num_features))
    site_moments_df = days.groupBy(*SITE_KEY).applyInArrow(
        _site_moments, "place long, moment double"
    )
    for index, moment in site_moments_df.groupBy("place").sum("moment").collect():
        moments.flat[index] = moment
    total_weights = np.where(moments[0] > 0, moments[0], 1)
    return _PooledStats(
        moments[1] / total_weights,
        moments[2:] / np.sqrt(np.outer(total_weights, total_weights)),
    )


def _residuals(
    offsets: np.ndarray,
    weights: np.ndarray,
    epoch_days: np.ndarray,
    is_inlier: np.ndarray,
) -> np.ndarray:
    """Ridge-fit a level and annual seasonality to the offsets from the pooled means and return the weighted residuals."""
    angle = 2 * np.pi * epoch_days / 365.25
    design_matrix = np.column_stack([np.ones_like(angle), np.sin(angle), np.cos(angle)])
    prior = np.diag([_LEVEL_PRIOR_DAYS, _SEASONAL_PRIOR_DAYS, _SEASONAL_PRIOR_DAYS])
    fitted = np.empty_like(offsets)
    for column, values in enumerate(offsets.T):
        weighted = design_matrix.T * (is_inlier * weights[:, column] ** 2)
        fitted[:, column] = design_matrix @ np.linalg.solve(
            weighted @ design_matrix + prior, weighted @ values
        )
    return weights * (offsets - fitted)


def _feature_contributions(
    residuals: np.ndarray,
    weights: np.ndarray,
    is_inlier: np.ndarray,
    pooled: _PooledStats,
) -> np.ndarray:
    """Return each feature's contribution to each day's squared Mahalanobis distance, ignoring missing features."""
    total_weights = (weights[is_inlier] ** 2).sum(axis=0) + _COVARIANCE_PRIOR_DAYS
    scatter = (
        residuals[is_inlier].T @ residuals[is_inlier]
        + _COVARIANCE_PRIOR_DAYS * pooled.covariance
    )
    covariance = scatter / np.sqrt(np.outer(total_weights, total_weights))
    covariance = (1 - _SHRINKAGE) * covariance + np.diag(
        _SHRINKAGE * np.diag(covariance) + _MIN_STDDEV**2
    )
    contributions = np.zeros_like(residuals)
    is_observed = weights > 0
    for mask in np.unique(is_observed, axis=0):
        indices = np.ix_((is_observed == mask).all(axis=1), mask)
        contributions[indices] = residuals[indices] * (
            residuals[indices] @ np.linalg.inv(covariance[np.ix_(mask, mask)])
        )
    return contributions


def _score_site(days: pa.Table, pooled: _PooledStats) -> pa.Table:
    days = days.sort_by("data_medicao")
    features, weights = _features_and_weights(days)
    epoch_days = days["data_medicao"].cast(pa.int32()).to_numpy()
    is_inlier = np.ones(len(days), dtype=bool)
    # Refit on inliers only, so that outliers cannot mask themselves by inflating the covariance.
    for _ in range(_REFIT_ITERATIONS):
        contributions = _feature_contributions(
            _residuals(features - pooled.means, weights, epoch_days, is_inlier),
            weights,
            is_inlier,
            pooled,
        )
        squared_distances = contributions.sum(axis=1)
        is_inlier = squared_distances <= np.quantile(
            squared_distances, _INLIER_FRACTION
        )
    scored = days.select(SITE_DAY_KEY).append_column(
        "score", pa.array(np.sqrt(np.maximum(squared_distances, 0.0)))
    )
    return scored.append_column(
        "main_measure", pa.array(MEASURE_NAMES).take(contributions.argmax(axis=1))
    )


def rank_daily_anomalies(readings: DataFrame) -> DataFrame:
    """Return each day's anomaly ``score``, top contributing measure and rank within its site (``place``).

    ``unusual`` flags scores above the anomaly threshold, and ``site_days`` is the site's number of days with data.
    """
    days = materialize(build_daily_features(readings))
    pooled = _compute_pooled_stats(days)
    site_window = Window.partitionBy(*SITE_KEY)
    scored_df = days.groupBy(*SITE_KEY).applyInArrow(
        lambda site_days: _score_site(site_days, pooled), _SCORED_SCHEMA
    )
    return scored_df.withColumns(
        {
            "place": F.row_number().over(
                site_window.orderBy(F.desc("score"), "data_medicao")
            ),
            "unusual": F.col("score") > ANOMALY_THRESHOLD,
            "site_days": F.count("*").over(site_window),
        }
    )


register_pickle_by_value(__name__)
