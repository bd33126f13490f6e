"""Validate sketches, samples and models against exact results or held-out data."""

import bisect
import datetime
import math
import random
from collections import defaultdict
from decimal import Decimal
from statistics import NormalDist, fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainledger.crosscheck import load_statement
from rainledger.models import forecasts, queries, unusual
from rainledger.models.distributions import standardized_precipitation_index
from rainledger.models.linear import LinearModel
from rainledger.models.zones import FEATURES, ZoneModel
from rainledger.operators.readings import latest_readings, usable_readings
from rainledger.quality import queries as quality
from rainledger.quality.summaries import monthly_percentiles, sample_site_months
from rainledger.schema import HOURLY_VARIABLES
from rainledger.sources.dataset import read_bronze, read_latest
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    day,
    to_decimals,
    make_df,
    make_hourly_bronze_rows,
    run_sql,
    collect_tuples,
)


def query_exact_result(name, data_dir, query="SELECT * FROM result"):
    return collect_tuples(
        run_sql(f"WITH result AS ({load_statement(name)}) {query}", data_dir)
    )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, dirty_tables):
    unpivot_sql = "UNPIVOT (SELECT date_trunc('month', medido_em)::DATE AS mes, measures.* FROM result) ON * EXCLUDE mes"
    sorted_values_sql = f"SELECT mes, name, list(value::DOUBLE ORDER BY value) FROM ({unpivot_sql}) GROUP BY ALL"
    values_by_group = {
        (month, name): values
        for month, name, values in query_exact_result(
            "usable_readings", dirty_tables, sorted_values_sql
        )
    }
    estimates = defaultdict(dict)
    for month, measure, percent, count, estimate in collect_tuples(
        quality.approx_measure_quantiles(spark, dirty_tables)
    ):
        group_values = values_by_group[month, measure]
        lower_rank = bisect.bisect_left(group_values, estimate)
        upper_rank = bisect.bisect_right(group_values, estimate)
        assert count == len(group_values) and lower_rank < upper_rank
        assert (
            lower_rank <= (percent + 0.5) / 100 * count
            and upper_rank >= (percent - 0.5) / 100 * count
        )
        estimates[month, measure][percent] = estimate
    assert estimates.keys() == values_by_group.keys()
    for percentiles in estimates.values():
        assert [
            percentiles[percent] for percent in (1, 5, 25, 50, 75, 95, 99)
        ] == sorted(percentiles.values())


def test_percentiles_omit_all_null_measures(spark):
    rows = make_hourly_bronze_rows(
        "2024-01-01",
        [{"precipitation": rain} for rain in (1.005, None, math.nan, 3.0, 3.0)],
    )
    percentiles_df = monthly_percentiles(
        usable_readings(make_bronze_df(spark, rows)), percents=[1, 50]
    )
    assert collect_tuples(percentiles_df) == [
        (day("2024-01-01"), "chuva_mm", 1, 3, 1.01),
        (day("2024-01-01"), "chuva_mm", 50, 3, 3.0),
    ]


def test_approx_distinct_counts_are_within_five_percent(spark, dirty_tables):
    counts_sql = """
        SELECT period, count(*), count(DISTINCT (latitude, longitude)), count(DISTINCT (latitude, longitude, medido_em))
        FROM (SELECT *, unnest([strftime(medido_em, '%Y-%m'), strftime(medido_em, '%Y'), 'all']) AS period FROM result)
        GROUP BY period ORDER BY period
    """
    actual = sorted(collect_tuples(quality.approx_distinct_hours(spark, dirty_tables)))
    for estimated, exact in zip(
        actual,
        query_exact_result("usable_readings", dirty_tables, counts_sql),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_audit_sample_is_uniform_complete_and_deterministic(spark, dirty_tables):
    strata = defaultdict(set)
    readings_sql = (
        "SELECT latitude, longitude, medido_em, temperatura_c, chuva_mm FROM result"
    )
    for latitude, longitude, *reading in query_exact_result(
        "latest_hourly", dirty_tables, readings_sql
    ):
        strata[latitude, longitude, reading[0].date().replace(day=1)].add(
            tuple(reading)
        )
    sample_df = quality.audit_sample(spark, dirty_tables)
    samples_by_stratum = defaultdict(dict)
    for row in collect_tuples(sample_df):
        assert row[4] == len(strata[row[:3]]) and row[5:] in strata[row[:3]]
        samples_by_stratum[row[:3]][row[5]] = row[3]
    for key, readings in strata.items():
        assert sorted(samples_by_stratum[key].values()) == list(
            range(1, min(24, len(readings)) + 1)
        )
    for is_early in (lambda ts: ts.hour < 12, lambda ts: ts.day <= 15):
        early_fractions = [
            fmean(is_early(reading[0]) for reading in strata[key]) for key in strata
        ]
        expected = fmean(
            early_fractions, weights=[len(samples_by_stratum[key]) for key in strata]
        )
        assert fmean(
            is_early(ts) for samples in samples_by_stratum.values() for ts in samples
        ) == pytest.approx(expected, abs=0.03)
    repartitioned_df = read_bronze(spark, dirty_tables).repartition(5)
    assert_same_rows(
        sample_site_months(
            latest_readings(repartitioned_df, "temperatura_c", "chuva_mm")
        ),
        sample_df,
    )


def regularized_lower_gamma(shape, x):
    """Compute the regularized lower incomplete gamma function using its power series."""
    terms = (
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(3000)
    )
    return sum(terms) if x > 0 else 0


def test_rain_index_matches_gamma_fit_per_pool(spark, dirty_tables):
    def get_pool_key(row):
        return math.floor(row[0]), math.floor(row[1]), row[2].month

    months = sorted(query_exact_result("covered_months", dirty_tables))
    pools = defaultdict(list)
    for month in months:
        pools[get_pool_key(month)].append(float(month[3]))
    actual = sorted(
        collect_tuples(queries.standardized_rain_index(spark, dirty_tables))
    )
    assert [row[:4] for row in actual] == [month[:4] for month in months]
    assert {row[-1] is None for row in actual} == {True, False}
    for row in actual:
        pool, expected_fit = pools[get_pool_key(row)], [None] * 4
        wet_totals = [rain for rain in pool if rain > 0]
        if len(set(wet_totals)) >= 5:
            log_mean_diff = math.log(fmean(wet_totals)) - fmean(
                map(math.log, wet_totals)
            )
            shape = (1 + math.sqrt(1 + 4 * log_mean_diff / 3)) / (4 * log_mean_diff)
            scale = fmean(wet_totals) / shape
            wet_fraction = len(wet_totals) / len(pool)
            probability = (
                1
                - wet_fraction
                + wet_fraction * regularized_lower_gamma(shape, float(row[3]) / scale)
            )
            expected_fit = [
                shape,
                scale,
                probability,
                max(-3, min(3, NormalDist().inv_cdf(probability))),
            ]
        assert list(row[4:]) == pytest.approx([len(pool), *expected_fit])


def test_dry_months_tie_for_lowest_rain_index(spark):
    rain_by_year = enumerate(
        to_decimals("-0.1", "0", "10", "20", "30", "40", "50", "50"), 2001
    )
    rows = [
        (Decimal("-0.3"), Decimal(0), day(f"{year}-01-01"), rain)
        for year, rain in rain_by_year
    ]
    months_df = make_df(
        spark,
        rows,
        "latitude decimal(10,6), longitude decimal(10,6), mes date, rain_mm decimal(18,2)",
    )
    dry_months_df = (
        standardized_precipitation_index(months_df)
        .filter("rain_mm <= 0")
        .select("pool_size", "probability", "rain_index")
    )
    assert (
        collect_tuples(dry_months_df)
        == [pytest.approx((8, 0.25, NormalDist().inv_cdf(0.25)))] * 2
    )
    assert (
        standardized_precipitation_index(months_df.filter("rain_mm != 10"))
        .filter("probability IS NOT NULL")
        .isEmpty()
    )


def assert_beats_base_rate(scored_df, examples, max_error_ratio):
    """Assert that the Brier score is below ``max_error_ratio`` times that of the training base rate.

    ``examples`` are rows of (site, date, ..., outcome); ``scored_df`` holds the 2024 rows with a probability appended.
    """
    base_rate = fmean(row[-1] for row in examples if row[2] < queries.TEST_FROM)
    scored_rows = sorted(collect_tuples(scored_df))
    assert [row[:-1] for row in scored_rows] == sorted(
        row for row in examples if row[2] >= queries.TEST_FROM
    )
    assert all(0 <= row[-1] <= 1 for row in scored_rows)
    outcomes, probabilities = np.array([row[-2:] for row in scored_rows], dtype=float).T
    assert ((probabilities - outcomes) ** 2).mean() < max_error_ratio * (
        (base_rate - outcomes) ** 2
    ).mean()


def test_rain_forecast_beats_base_rate(spark, dirty_tables):
    examples_sql = """
        SELECT latitude, longitude, data_medicao, rain_mm > 0 FROM result
        SEMI JOIN (SELECT latitude, longitude, data_medicao + 1 AS data_medicao FROM result)
        USING (latitude, longitude, data_medicao)
    """
    scored_df = queries.rain_tomorrow_model(spark, dirty_tables)
    assert_beats_base_rate(
        scored_df, query_exact_result("complete_days", dirty_tables, examples_sql), 1
    )


def test_drought_outlook_beats_base_rate(spark, dirty_tables):
    examples_sql = """
        SELECT latitude, longitude, date_trunc('month', medido_em)::DATE,
               sum(chuva_mm) FILTER (day(medido_em) <= 10), sum(chuva_mm) < 120
        FROM result GROUP BY ALL HAVING count(chuva_mm) >= 480
    """
    scored_df = queries.drought_outlook_model(spark, dirty_tables)
    assert_beats_base_rate(
        scored_df, query_exact_result("latest_hourly", dirty_tables, examples_sql), 0.9
    )


def test_temperature_forecast_beats_persistence_baseline(spark, data_dir):
    examples_sql = """
        SELECT latitude, longitude, medido_em, temperatura_c, earlier FROM result
        JOIN (SELECT latitude, longitude, medido_em + INTERVAL 1 DAY AS medido_em, temperatura_c AS earlier FROM result)
        USING (latitude, longitude, medido_em)
        WHERE medido_em >= '2024-01-01' AND temperatura_c + earlier IS NOT NULL ORDER BY ALL
    """
    scored_rows = sorted(
        collect_tuples(queries.temperature_forecast_model(spark, data_dir))
    )
    assert [row[:-1] for row in scored_rows] == query_exact_result(
        "latest_hourly", data_dir, examples_sql
    )
    actual, yesterday, forecast = np.array(
        [row[3:] for row in scored_rows], dtype=float
    ).T
    assert np.abs(forecast - actual).mean() <= 0.95 * np.abs(yesterday - actual).mean()


@pytest.mark.parametrize(
    ("forecast", "unknown_from", "examples"),
    [
        (forecasts.RAIN_TOMORROW, "2024-02-15", "data_medicao = '2024-02-15'"),
        (forecasts.MONTH_IN_DEFICIT, "2024-01-11", "mes = '2024-01-01'"),
        (
            forecasts.TEMPERATURE_TOMORROW,
            "2024-02-14 13:00",
            "medido_em = '2024-02-15 12:00'",
        ),
    ],
    ids=["rain", "deficit", "temperature"],
)
def test_features_do_not_leak_future_data(
    spark, data_dir, forecast, unknown_from, examples
):
    readings = read_latest(spark, data_dir, "temperatura_c", "chuva_mm")
    offset = F.expr(f"IF(medido_em >= '{unknown_from}', 7, 0)")
    perturbed_readings = readings.withColumns(
        {name: F.col(name) + offset for name in ("temperatura_c", "chuva_mm")}
    )
    features, perturbed_features = (
        forecast.examples(df).filter(examples).select(*forecast.features)
        for df in (readings, perturbed_readings)
    )
    expected = features.toArrow()
    assert expected.num_rows > 0
    assert_same_rows(perturbed_features, expected)


def test_untrained_temperature_forecast_falls_back_to_persistence(spark, tmp_path):
    temperatures = [20.0, None, 22.0, *[math.nan] * 21, 25.0, 26.0, None]
    readings = latest_readings(
        make_bronze_df(
            spark,
            make_hourly_bronze_rows(
                "2024-01-01", [{"temperature_2m": temp} for temp in temperatures]
            ),
        )
    )
    path = str(tmp_path / "model.json")
    scored_df, evaluation = forecasts.backtest(
        forecasts.TEMPERATURE_TOMORROW, readings, queries.TEST_FROM, path
    )
    assert collect_tuples(
        scored_df.select("actual_c", "yesterday_c", "forecast_c")
    ) == [(25, 20, 20.0)]
    assert evaluation == (1, 5.0, 5.0)


def test_logistic_model_handles_empty_and_single_class_training_data(spark, tmp_path):
    train_df = make_df(spark, [(1.0, True), (2.0, True)], "x double, y boolean")
    untrained_model = LinearModel.fit(
        train_df.filter("x > 5"), ["x"], F.col("y"), logistic=True
    )
    single_class_model = LinearModel.fit(train_df, ["x"], F.col("y"), logistic=True)
    assert train_df.select(
        untrained_model.predict(), single_class_model.predict()
    ).first() == pytest.approx((0.5, 0.75))
    single_class_model.save(spark, str(tmp_path / "model.json"))
    assert LinearModel.load(spark, str(tmp_path / "model.json")) == single_class_model


def test_zones_have_low_inertia_and_assign_sites_to_nearest_centroid(spark, data_dir):
    means_sql = """
        SELECT latitude, longitude, avg(temperatura_c), avg(umidade_pct), 24 * avg(chuva_mm) FROM result GROUP BY ALL
    """
    actual = np.array(
        sorted(collect_tuples(queries.climate_zones(spark, data_dir))), dtype=float
    )
    assert actual[:, :5] == pytest.approx(
        np.array(
            sorted(query_exact_result("latest_hourly", data_dir, means_sql)),
            dtype=float,
        )
    )
    features = actual[:, 2:5]
    zones = actual[:, 5].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    squared_distances = np.array(
        [
            ((scaled - scaled[zones == zone].mean(axis=0)) ** 2).sum(axis=1)
            for zone in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == zones).all()
    assert squared_distances.min(axis=0).sum() <= (scaled**2).sum() / 2


def test_saved_zone_model_assigns_new_sites_despite_constant_features(spark, tmp_path):
    schema = ", ".join(f"{name} double" for name in FEATURES)
    path = str(tmp_path / "zones.json")
    sites = make_df(spark, [(20.0, 80.0, 0.1)] * 3 + [(30.0, 80.0, 0.1)], schema)
    ZoneModel.fit(sites).save(spark, path)
    assigned_df = ZoneModel.load(spark, path).assign(
        make_df(spark, [(21.0, 10.0, 9.0), (29.0, 10.0, 9.0)], schema)
    )
    assert collect_tuples(assigned_df.select("zone")) == [(0,), (1,)]
    assert collect_tuples(
        ZoneModel.fit(sites.limit(1)).assign(sites).select("zone").distinct()
    ) == [(0,)]


def test_multivariate_outlier_day_ranks_first(spark):
    rng, rows = random.Random(2), []
    for day_index in range(200):
        temp_offset = rng.gauss(0, 1)
        values = {name: 50 + rng.gauss(0, 1) for name in HOURLY_VARIABLES}
        values |= {
            "temperature_2m": 25 + temp_offset,
            "apparent_temperature": 27 + temp_offset,
            "pressure_msl": 1000.0,
        }
        if day_index == 70:
            # Each value is in its normal range, but together they break this site's otherwise perfect correlation.
            values |= {"temperature_2m": 26.5, "apparent_temperature": 25.5}
        if day_index == 71:
            values["precipitation"] = None
        rows += make_hourly_bronze_rows(
            str(day("2023-01-01") + datetime.timedelta(days=day_index)), [values] * 24
        )
    # Add a new site with five complete days (one anomalous) and a single hour of a sixth day.
    new_site_record = [
        {"temperature_2m": 32.0 if hour // 24 == 2 else 20.0} for hour in range(121)
    ]
    rows += make_hourly_bronze_rows("2023-01-01", new_site_record, latitude=9.0)
    ranked = (
        unusual.rank_daily_anomalies(latest_readings(make_bronze_df(spark, rows)))
        .orderBy("place", "latitude")
        .collect()
    )
    top_anomaly, new_site_record = ranked[:2]
    assert len(ranked) == 206 and all(row.score >= 0 for row in ranked)
    assert (
        new_site_record.data_medicao,
        new_site_record.site_days,
        new_site_record.unusual,
    ) == (day("2023-01-03"), 6, True)
    assert (top_anomaly.data_medicao, top_anomaly.unusual) == (day("2023-03-12"), True)
    assert (
        top_anomaly.main_measure.startswith("temperatura")
        and sum(row.unusual for row in ranked) <= 3
    )
