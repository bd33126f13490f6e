"""Test column expressions against plain Python reference implementations."""

import calendar
import datetime
import json
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from statistics import NormalDist
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import functions as F

from rainledger.functions import clock, json_text
from rainledger.functions.decimals import (
    decimal_sql,
    rounded_quotient_sql,
    unscaled_value_sql,
)
from rainledger.functions.statistics import gamma_cdf, normal_quantile
from rainledger.functions.urls import Endpoint, redact_url
from rainledger.functions.water import percent_of
from rainledger.schema import LATITUDE, RAIN, TEMPERATURE, HOURLY_VARIABLES
from tests import awkward
from tests.support import day, to_decimals, make_df, instant, collect_tuples


def evaluate(spark, values, schema, column):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        result
        for (result,) in collect_tuples(make_df(spark, rows, schema).select(column))
    ]


@pytest.mark.parametrize(
    "number", [TEMPERATURE, RAIN, LATITUDE], ids=lambda number: number.name
)
def test_doubles_round_half_up_from_shortest_repr(spark, number):
    rng = random.Random(1)
    unit = Decimal(1).scaleb(-number.scale)
    max_unscaled = 10**number.precision - 2
    unscaled_values = [
        *range(-1500, 1500),
        *(rng.randint(-max_unscaled, max_unscaled) for _ in range(1500)),
    ]
    boundaries = [
        float((unscaled + offset) * unit)
        for unscaled in unscaled_values
        for offset in (0, Decimal("0.5"))
    ]
    values = [
        math.nextafter(value, direction)
        for value in boundaries
        for direction in (-math.inf, value, math.inf)
    ]
    expected = [Decimal(repr(value)).quantize(unit, ROUND_HALF_UP) for value in values]
    assert (
        evaluate(spark, values, f"{number.raw} double", F.expr(decimal_sql(number)))
        == expected
    )
    assert evaluate(
        spark, values, f"{number.raw} double", F.expr(unscaled_value_sql(number))
    ) == [x / unit for x in expected]


def test_nan_becomes_null_and_overflow_raises_only_in_strict_mode(spark):
    schema = "temperature_2m double"
    strict_expr = F.expr(decimal_sql(TEMPERATURE))
    assert evaluate(
        spark, [None, math.nan, 99999.94], schema, strict_expr
    ) == to_decimals(None, None, "99999.9")
    for value in (99999.95, -math.inf):
        assert evaluate(
            spark, [value], schema, F.expr(decimal_sql(TEMPERATURE, strict=False))
        ) == [None]
        with pytest.raises(Exception, match="temperature_2m overflows"):
            evaluate(spark, [value], schema, strict_expr)


def test_quotients_round_half_away_from_zero(spark):
    pairs = [(5, 2), (-5, 2), (7, 5), (-8, 5), (0, 3), (None, 0)]
    quotient = F.expr(rounded_quotient_sql("a", "b"))
    assert evaluate(spark, pairs, "a bigint, b bigint", quotient) == [
        3,
        -3,
        1,
        -2,
        0,
        None,
    ]


def test_percentages_are_rounded_only_once(spark):
    pairs = [
        tuple(to_decimals(*pair))
        for pair in [("-0.5", "1000.1"), ("-0.5", "1000"), ("1", "0"), ("1", "-1")]
    ]
    actual = evaluate(
        spark,
        pairs,
        "a decimal(19,1), b decimal(18,1)",
        percent_of(F.col("a"), F.col("b")),
    )
    assert actual == to_decimals("0.0", "-0.1", None, None)


def test_parses_only_documented_timestamp_formats(spark):
    valid = ["2024-03-10T02:00", "2024-03-10 02:00", "2024-03-10T02:00:00"]
    invalid = [
        None,
        "",
        "2024-03-10",
        "2024-3-10T02:00",
        "2024-02-30T02:00",
        "2024-03-10T02:00:00Z",
        " 2024-03-10T02:00",
    ]
    actual = evaluate(
        spark, valid + invalid, "text string", F.expr(clock.try_local_time_sql("text"))
    )
    assert actual == [datetime.datetime(2024, 3, 10, 2)] * len(valid) + [None] * len(
        invalid
    )


def test_hour_numbers_ignore_daylight_saving(spark):
    times = [datetime.datetime(2024, 3, 10, hour) for hour in range(4)] + [
        datetime.datetime(1969, 12, 31, 23)
    ]
    expected = [
        (time - datetime.datetime(1970, 1, 1)) // datetime.timedelta(hours=1)
        for time in times
    ]
    assert (
        evaluate(spark, times, "at timestamp_ntz", clock.hour_number("at")) == expected
    )
    assert (
        evaluate(spark, expected, "n bigint", clock.from_hour_number(F.col("n")))
        == times
    )


def test_utc_dates_ignore_session_timezone(spark):
    timestamps = [
        instant(text)
        for text in (
            "2024-01-01T00:00",
            "2024-01-01T23:59:59.999999",
            "1969-12-31T23:59:59",
        )
    ]
    assert evaluate(spark, timestamps, "at timestamp", clock.utc_date(F.col("at"))) == [
        ts.date() for ts in timestamps
    ]


def test_monthly_chunks_cover_range_and_carry_forward_clamped_start_day(spark):
    start_dates = [
        day("2022-12-25") + datetime.timedelta(days=offset) for offset in range(440)
    ]
    ranges = [
        (first, first + datetime.timedelta(days=length))
        for first in start_dates
        for length in (0, 30, 900)
    ]
    chunks_expr = clock.monthly_chunks(F.col("first"), F.col("last"))
    for (first, last), chunks in zip(
        ranges, evaluate(spark, ranges, "first date, last date", chunks_expr)
    ):
        assert (chunks[0]["start_date"], chunks[-1]["end_date"]) == (first, last)
        assert 0 <= (last - chunks[-1]["start_date"]).days < 31
        for prev_chunk, chunk in zip(chunks, chunks[1:]):
            prev_start = prev_chunk["start_date"]
            start = chunk["start_date"]
            assert (start - prev_chunk["end_date"]).days == 1
            assert (
                start.year - prev_start.year
            ) * 12 + start.month - prev_start.month == 1
            assert start.day == min(
                prev_start.day, calendar.monthrange(start.year, start.month)[1]
            )
    assert evaluate(
        spark,
        [(day("2024-06-02"), day("2024-06-01"))],
        "first date, last date",
        chunks_expr,
    ) == [None]


def test_json_is_parsed_strictly(spark):
    # Synthetic malformed JSON.
    invalid = [
        *awkward.MALFORMED_JSON_BODIES,
        "NaN",
        '{"a": Infinity}',
        "[1,]",
        "01",
        "1 2",
        '1,"x"]}',
        '"a\tb"',
        "{} // note",
    ]
    valid = [
        *awkward.VALID_BODIES,
        *awkward.EMPTY_BODIES,
        *awkward.INVALID_BODIES,
        '{"a": 1, "a": 2}',
        "0.1",
        '" "',
    ]
    text = F.col("text")
    assert not any(evaluate(spark, invalid, "text string", json_text.is_json(text)))
    assert all(evaluate(spark, valid, "text string", json_text.is_json(text)))
    assert evaluate(spark, valid, "text string", json_text.is_falsy_json(text)) == [
        not json.loads(body) for body in valid
    ]


def test_request_url_includes_coordinates_date_range_and_units(spark):
    request = (-0.0007, -48.15, day("2024-01-31"), day("2024-02-28"))
    schema = "latitude double, longitude double, start_date date, end_date date"
    endpoint = Endpoint("https://weather.example/v1", timezone="Etc/GMT+3")
    [url] = evaluate(spark, [request], schema, endpoint.request_url())
    assert url.startswith("https://weather.example/v1?")
    assert {name: value for name, [value] in parse_qs(urlsplit(url).query).items()} == {
        "latitude": "-0.0007",
        "longitude": "-48.15",
        "start_date": "2024-01-31",
        "end_date": "2024-02-28",
        "hourly": ",".join(HOURLY_VARIABLES),
        "timezone": "Etc/GMT+3",
        "wind_speed_unit": "ms",
    }


def test_secrets_are_redacted_from_urls(spark):
    # Dummy credentials.
    urls = [
        "https://me:pw@weather.example/a?key=1",
        "https://weather.example/a#key",
        "https://weather.example/a",
    ]
    assert set(evaluate(spark, urls, "url string", redact_url(F.col("url")))) == {
        "https://weather.example/a"
    }


def test_distribution_functions_match_closed_forms(spark):
    amounts = [0.0, 0.1, 3.0, 40.0]
    actual = evaluate(
        spark, [*amounts, None], "x double", gamma_cdf(F.col("x"), F.lit(2), F.lit(3))
    )
    assert actual == pytest.approx(
        [*(1 - math.exp(-x / 3) * (1 + x / 3) for x in amounts), None]
    )
    probabilities = [0.001, 0.5, 0.975]
    actual = evaluate(
        spark, [*probabilities, 0.0], "p double", normal_quantile(F.col("p"))
    )
    assert actual == pytest.approx(
        [*map(NormalDist().inv_cdf, probabilities), -math.inf]
    )
