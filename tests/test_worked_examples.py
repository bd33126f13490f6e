"""Tests for query thresholds, tie-breaking and invariants, using synthetic data small enough to verify by hand."""

import datetime
import json
import math
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rainledger.cli import named_queries
from rainledger.quality.screening import VALIDATION_RULES, quarantine
from rainledger.sources.dataset import SCHEMAS, table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_bronze_df,
    day,
    instant,
    make_hourly_bronze_rows,
    make_bronze_row,
    collect_tuples,
)

LATER_TIMESTAMP = instant("2024-02-02T06:00")


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Provide a function that runs a named query and returns the selected columns as sorted, normalized tuples."""

    def normalize_value(value):
        if isinstance(value, Decimal | float):
            return round(float(value), 4)
        return (
            str(value).removesuffix(":00:00")
            if isinstance(value, datetime.date)
            else value
        )

    def run_query(query_name, columns, raw_hourly=(), **tables):
        data_dir = tmp_path_factory.mktemp("tables")
        for name, schema in SCHEMAS.items():
            rows = raw_hourly if name == "raw_hourly" else tables.get(name, [])
            pq.write_table(make_arrow_table(rows, schema), table_path(data_dir, name))
        result_df = named_queries()[query_name](spark, str(data_dir)).select(
            columns.split()
        )
        rows = [tuple(map(normalize_value, row)) for row in collect_tuples(result_df)]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def series(start, variable, values, **common_fields):
    return make_hourly_bronze_rows(
        start, [{variable: value} for value in values], **common_fields
    )


def month(start, total_mm, hours=480, **common_fields):
    """Build rows for the first `hours` hours of a month, with all rainfall in the first hour."""
    return series(
        f"{start}-01",
        "precipitation",
        [float(total_mm), *[0.0] * (hours - 1)],
        **common_fields,
    )


def days(start, daily_totals, **common_fields):
    """Build 24 hourly rows per daily rainfall total. A total of None gives that day one null reading."""
    return series(
        start,
        "precipitation",
        [value for total in daily_totals for value in (total, *[0.0] * 23)],
        **common_fields,
    )


def test_calendar_windows_include_missing_months(ask):
    rows = [
        *month("2023-10", 79.94, 1),
        *month("2023-11", 79.95, 1),
        *month("2024-01", 120, 1),
    ]
    assert ask(
        "monthly_calendar_report",
        "mes chuva_acum_3m_mm chuva_delta_mm status_hidrico months_12m",
        rows,
    ) == [
        ("2023-10-01", 79.9, None, "CRÍTICO", 1),
        ("2023-11-01", 159.9, 0.1, "ATENÇÃO", 2),
        ("2023-12-01", 159.9, None, "NORMAL", 2),
        ("2024-01-01", 200, None, "NORMAL", 3),
    ]


def test_drought_episode_ends_at_120_mm_or_incomplete_month(ask):
    rows = [
        *month("2023-12", 79.99),
        *month("2024-01", 80),
        *month("2024-02", 120),
        *month("2024-03", 119.99),
    ]
    rows += month("2024-04", 0, hours=479)
    assert ask(
        "drought_episodes",
        "first_month months deficit_mm critical_months recovered",
        rows,
    ) == [
        ("2023-12-01", 2, 80.01, 1, True),
        ("2024-03-01", 1, 0.01, 0, False),
    ]


def test_driest_sites_breaks_ties_by_coordinates(ask):
    rows = [
        row
        for site in range(11)
        for row in month("2024-01", 1 if site == 10 else 5, latitude=float(site))
    ]
    expected = [(rank, site, 11) for rank, site in enumerate([10, *range(9)], 1)]
    assert ask("driest_sites", "place latitude sites_ranked", rows) == expected


def test_regional_rollup_floors_coordinates_and_counts_distinct_sites(ask):
    rows = [
        *month("2023-01", 79, latitude=-0.3),
        *month("2024-01", 80, latitude=-0.3),
        *month("2024-01", 120),
    ]
    actual = ask(
        "regional_rollup",
        "level cell_latitude sites mean_rain_mm critical_months attention_months",
        rows,
    )
    assert actual[:3] == [
        ("all", None, 2, 93, 1, 1),
        ("cell", -3, 1, 120, 0, 0),
        ("cell", -1, 1, 79.5, 1, 1),
    ]


def test_anomalies_and_trend_compare_same_month_across_years(ask):
    rows = [
        *month("2021-01", 10),
        *month("2022-01", 10),
        *month("2024-01", 40),
        *month("2024-02", 99),
    ]
    assert ask(
        "monthly_anomalies",
        "rain_mm normal_mm anomaly_mm percent_of_normal drier_years",
        rows,
    ) == [
        *[(10, 25, -15, 40, 0)] * 2,
        (40, 10, 30, 400, 2),
        (99, None, None, None, 0),
    ]
    assert ask("rain_trend", "months pairs trend_score slope_mm_per_year", rows) == [
        (4, 3, 2, 10)
    ]


def test_dry_spells_end_on_incomplete_day_and_break_ties_by_earliest_start(ask):
    actual = ask(
        "dry_spells",
        "start_date days next_rain_mm longest",
        days("2023-12-31", [0, 0, None, 0, -1, 0.01]),
    )
    assert actual == [("2023-12-31", 2, None, True), ("2024-01-03", 2, 0.01, False)]


def test_rain_events_split_when_rainy_hours_are_over_six_hours_apart(ask):
    rows = [
        make_bronze_row(f"2024-01-01T{hour:02}:00", precipitation=2.0)
        for hour in (0, 6, 13)
    ]
    actual = ask("rain_events", "rainy_hours total_mm peak_hour", rows)
    assert actual == [(1, 2, "2024-01-01 13"), (2, 4, "2024-01-01 00")]


def test_intensity_windows_are_time_based_and_cross_year_boundary(ask):
    rows = [
        make_bronze_row("2023-12-31T22:00", precipitation=5.0),
        make_bronze_row("2024-01-01T01:00", precipitation=1.0),
    ]
    actual = ask(
        "rain_intensity_maxima", "year duration_hours max_rain_mm hours_present", rows
    )
    assert actual[5:8] == [(2024, 1, 1, 1), (2024, 3, 1, 1), (2024, 6, 6, 2)]


def test_evapotranspiration_uses_temperature_and_radiation_and_is_non_negative(ask):
    hourly_values = [
        {"temperature_2m": temperature}
        for temperature in (22.2, -30.0)
        for _ in range(24)
    ]
    rows = make_hourly_bronze_rows(
        "2024-01-01", hourly_values, shortwave_radiation=245.0, precipitation=0.1
    )
    assert ask(
        "evapotranspiration_balance", "days rain_mm demand_mm deficit_days", rows
    ) == [(2, 4.8, 4.6656, 1)]


def test_soil_water_balance_clamps_storage_and_skips_incomplete_days(ask):
    rows = days("2024-01-01", [10, None, *[0] * 25, 1, 9])
    actual = ask(
        "soil_water_balance", "data_medicao storage_mm surplus_mm deficit_mm", rows
    )
    assert [row[1:] for row in (*actual[:2], *actual[-3:])] == [
        (100, 6, 0),
        (96, 0, 0),
        (0, 0, 0),
        (0, 0, 3),
        (5, 0, 0),
    ]


def test_diurnal_profile_aggregates_across_years_and_ignores_nulls(ask):
    readings_by_year = {
        2020: (10.0, 0.0),
        2021: (20.0, 1.0),
        2022: (21.0, None),
        2023: (29.0, None),
        2024: (None, None),
    }
    rows = [
        make_bronze_row(f"{year}-03-01T05:00", temperature_2m=t, precipitation=rain)
        for year, (t, rain) in readings_by_year.items()
    ]
    columns = "month hora readings mean_temperature_c median_temperature_c rain_share"
    assert ask("diurnal_profile", columns, rows) == [(3, 5, 5, 20, 20.5, 0.5)]


def test_wind_rose_wraps_north_sector_and_excludes_calm_hours(ask):
    rows = series(
        "2024-01-01",
        "winddirection_10m",
        [348.7, 348.8, 360.0, 11.2, 11.3, 360.1],
        windspeed_10m=2.0,
    )
    rows.append(
        make_bronze_row("2024-02-01T00:00", winddirection_10m=90.0, windspeed_10m=0.0)
    )
    assert ask("wind_rose", "sector hours share", rows) == [
        (0, 3, 0.6),
        (1, 1, 0.2),
        (15, 1, 0.2),
    ]


def test_heat_wave_requires_three_days_strictly_above_threshold(ask):
    daily_highs = [*[20.0] * 43, 30.0, 31.0, 33.0, 32.0, 20.0, 35.0, 35.0]
    rows = series(
        "2024-01-01",
        "temperature_2m",
        [high for high in daily_highs for _ in range(24)],
    )
    assert ask("heat_waves", "start_date days threshold_c peak_c excess_c", rows) == [
        ("2024-02-14", 3, 30, 33, 6)
    ]


def test_neighbour_correlation_requires_ten_shared_days_within_50_km(ask):
    increasing_totals = list(range(10))
    rain_by_latitude = {
        0.0: increasing_totals,
        0.449: increasing_totals[::-1],
        -0.45: increasing_totals,
        0.1: [*increasing_totals[:9], None],
        -0.8: [1] * 10,
    }
    rows = [
        row
        for latitude, daily_totals in rain_by_latitude.items()
        for row in days("2024-01-27", daily_totals, latitude=latitude)
    ]
    actual = ask(
        "neighbour_rain_correlation",
        "latitude other_latitude days both_rainy correlation",
        rows,
    )
    assert actual == [(-0.8, -0.45, 10, 9, None), (0, 0.449, 10, 8, -1)]


def test_neighbour_fill_weights_donors_by_inverse_squared_distance(ask):
    rain_by_latitude = {0.0: [None, None], 0.1: [10], -0.2: [20], 0.5: [99, 99]}
    rows = [
        row
        for latitude, daily_totals in rain_by_latitude.items()
        for row in days("2024-01-31", daily_totals, latitude=latitude)
    ]
    actual = ask(
        "neighbour_rain_fill", "data_medicao rain_hours donors estimate_mm", rows
    )
    assert actual == [("2024-01-31", 23, 2, 12), ("2024-02-01", 23, 0, None)]


def test_rain_grid_interpolates_across_antimeridian(ask):
    rows = [
        *month("2024-01", 10, latitude=0.0, longitude=179.9),
        *month("2024-01", 20, latitude=0.0, longitude=-179.8),
    ]
    actual = ask("rain_grid", "node_latitude node_longitude sites rain_mm", rows)
    assert (0, -180, 2, 12) in actual and all(
        10 <= rain <= 20 and longitude < 180 for _, longitude, _, rain in actual
    )


def test_return_levels_require_six_months_with_twenty_complete_days(ask):
    rows = [
        row
        for month_number in range(1, 7)
        for row in month(f"2024-{month_number:02}", 10 * month_number)
    ]
    rows += [
        row
        for month_number in range(1, 7)
        for row in month(
            f"2024-{month_number:02}", 10, hours=480 - (month_number == 6), latitude=9.0
        )
    ]
    scale = math.sqrt(350 * 6) / math.pi
    expected_level = (
        35 - 0.5772156649 * scale - scale * math.log(-math.log(1 - 1 / 120))
    )
    actual = ask("rain_return_levels", "return_years months level_mm", rows)
    assert actual[-2:] == [(10, 5, None), (10, 6, round(expected_level, 4))]


def test_coverage_gaps_are_bounded_by_hours_with_data(ask):
    rows = series("2024-01-01", "precipitation", [None, 0.0, None])
    rows += series("2024-01-01T05:00", "pressure_msl", [1000.0, None])
    assert ask("coverage_gaps", "first_hour hours empty_readings", rows) == [
        ("2024-01-01 02", 3, 1)
    ]


def test_gap_fill_interpolates_only_gaps_up_to_six_hours(ask):
    rows = [
        make_bronze_row(f"2024-01-01T{hour:02}:00", temperature_2m=2.0 * hour)
        for hour in (0, 7, 15)
    ]
    expected = [(2 * hour, 0 < hour < 7) for hour in (*range(8), 15)]
    assert ask("hourly_gap_fill", "temperatura_c interpolated", rows) == expected


LOCATIONS = [
    (location_id, name, name, 0.0, 0.0) for location_id, name in enumerate("abc", 1)
]


def test_freshness_uses_utc_days_and_ignores_backfills(ask):
    loaded_at_by_source = {
        "meteo_a": "2024-02-01T23:59",
        "meteo_b": "2024-02-02T00:00",
        "meteo_c_backfill": "2024-02-02T23:00",
    }
    rows = [
        make_bronze_row(_source=source, _loaded_at=instant(loaded_at))
        for source, loaded_at in loaded_at_by_source.items()
    ]
    actual = ask(
        "location_freshness",
        "location_id loads days_behind state",
        rows * 2,
        locations=LOCATIONS,
    )
    assert actual == [(1, 1, 1, "stale"), (2, 1, 0, "fresh"), (3, 0, None, "never")]


def test_refetch_ranges_split_at_complete_days_and_month_boundaries(ask):
    actual = ask(
        "gap_refetch_plan",
        "start_date days",
        days("2024-01-10", [0, None]),
        locations=LOCATIONS[:1],
    )
    assert actual[:2] + actual[-2:] == [
        ("2022-01-31", 1),
        ("2022-02-01", 28),
        ("2024-01-01", 9),
        ("2024-01-11", 21),
    ]


def test_loads_with_same_timestamp_share_running_total(ask):
    rows = [
        make_bronze_row(),
        make_bronze_row(None),
        make_bronze_row(_source="meteo_b"),
        make_bronze_row(_loaded_at=LATER_TIMESTAMP),
    ]
    actual = ask("load_audit", "table_total _source rows_loaded null_times", rows)
    assert actual == [(3, "meteo_a", 2, 1), (3, "meteo_b", 1, 0), (4, "meteo_a", 1, 0)]


def test_quarantine_accepts_boundary_values_and_preserves_all_rows(spark, warehouse):
    valid_rows = [
        make_bronze_row(temperature_2m=60.0, dewpoint_2m=60.0, latitude=90.0),
        make_bronze_row(relativehumidity_2m=math.nan),
    ]
    invalid_rows = [
        make_bronze_row(temperature_2m=60.01),
        *[make_bronze_row(None, precipitation=-0.001)] * 2,
    ]
    accepted_table = warehouse.state("accepted")
    quarantine_table = warehouse.state("quarantined")
    violation_counts = quarantine(
        make_bronze_df(spark, valid_rows + invalid_rows),
        accepted_table,
        quarantine_table,
    )
    assert violation_counts == dict.fromkeys(VALIDATION_RULES, 0) | {
        "temperature": 1,
        "time": 2,
        "rain": 2,
    }
    assert_same_rows(accepted_table.read(), make_bronze_df(spark, valid_rows))
    assert_same_rows(
        quarantine_table.read().drop("reasons"), make_bronze_df(spark, invalid_rows)
    )


def test_suspect_readings_flag_six_constant_hours_or_spikes_over_five_degrees(ask):
    rows = series(
        "2024-01-01",
        "temperature_2m",
        [*[20.0] * 5, 25.0, *[20.0] * 6, 14.9, 20.0, 40.0, None, 20.0],
    )
    assert ask("suspect_readings", "kind hours temperatura_c", rows) == [
        ("spike", 1, 14.9),
        ("stuck", 6, 20),
    ]


RELOADED_ROWS = [
    make_bronze_row(precipitation=70.0, temperature_2m=30.0, pressure_msl=1000.0),
    make_bronze_row(
        "2024-01-01 00:00:00", precipitation=99.0, _loaded_at=LATER_TIMESTAMP
    ),
    make_bronze_row(
        precipitation=79.95,
        temperature_2m=-5.0,
        dewpoint_2m=1.0,
        _loaded_at=LATER_TIMESTAMP,
    ),
    make_bronze_row("2024-01-01T00:30", precipitation=500.0),
]


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_nulls_last(ask):
    assert ask(
        "latest_hourly", "temperatura_c chuva_mm pressao_mb copies", RELOADED_ROWS
    ) == [(-5, 79.95, None, 3)]


def test_revision_sizes_distinguish_revised_filled_and_lost_values(ask):
    actual = ask(
        "revision_sizes", "measure revised filled lost max_abs_change", RELOADED_ROWS
    )
    assert {
        ("chuva_mm", 1, 0, 0, 9.95),
        ("orvalho_c", 0, 1, 0, None),
        ("pressao_mb", 0, 0, 1, None),
    } <= set(actual)


def test_status_history_uses_rounded_rainfall_as_of_each_day(ask):
    assert ask(
        "status_history",
        "known_on chuva_total_mm status_hidrico previous_status",
        RELOADED_ROWS,
    ) == [
        ("2024-02-01", 70, "CRÍTICO", None),
        ("2024-02-02", 80, "ATENÇÃO", "CRÍTICO"),
    ]


def test_double_counted_reloads_can_mask_water_stress(ask):
    columns = "rows_all rain_all_mm status_all rain_once_mm status_once status_differs"
    assert ask("double_count_impact", columns, RELOADED_ROWS) == [
        (3, 249, "NORMAL", 80, "ATENÇÃO", True)
    ]


def make_response_row(hourly, status=200, **extra_fields):
    return {
        "response_id": 1,
        "status": status,
        "fetched_at": LATER_TIMESTAMP,
        "body": json.dumps({"hourly": hourly, **extra_fields}),
    }


def test_schema_drift_counts_payloads_per_variable_and_unit(ask):
    hourly_payload = {"precipitation": []}
    responses = [
        make_response_row(hourly_payload, hourly_units={"precipitation": unit})
        for unit in ("mm", "mm", "inch")
    ]
    responses += [
        make_response_row({"sky": None}),
        make_response_row({}),
        make_response_row(hourly_payload, status=203),
        make_response_row(None),
    ]
    assert ask(
        "payload_schema_drift",
        "variable unit payloads feed_payloads in_bronze",
        adhoc_responses=responses,
    ) == [
        ("precipitation", "inch", 1, 5, True),
        ("precipitation", "mm", 2, 5, True),
        ("sky", "", 1, 5, False),
    ]


def test_document_profile_counts_records_without_leaf_fields(ask):
    documents = [
        (1, LATER_TIMESTAMP, '[{"a": 1}, {"a": "1"}, {"a": null, "b": null}, {}, 7]'),
        (2, LATER_TIMESTAMP, "{"),
    ]
    actual = ask(
        "document_profile",
        "path records present non_null kinds",
        weather_documents=documents,
    )
    assert actual == [("a", 4, 3, 2, "number,string"), ("b", 4, 1, 0, "")]


def test_backfill_dry_run_resolves_defaults_and_plans_no_requests_for_reversed_range(
    ask,
):
    runs = [
        (1, day("2024-03-01"), None, "", None),
        (2, day("2024-03-01"), "2024-02-02", "2024-02-01", "a, a,z"),
    ]
    actual = ask(
        "backfill_dry_run",
        "first_day locations chunks requests",
        backfill_runs=runs,
        locations=LOCATIONS,
    )
    assert actual == [("2022-02-28", 3, 25, 75), ("2024-02-02", 1, 0, 0)]


def test_bronze_replace_removes_all_existing_rows(ask):
    responses = [make_response_row({"time": [None]})] * 2
    actual = ask(
        "bronze_replace",
        "_source rows_before rows_after",
        [make_bronze_row()],
        adhoc_responses=responses,
    )
    assert actual == [("meteo", 0, 2), ("meteo_a", 1, 0)]
