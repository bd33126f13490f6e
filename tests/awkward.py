"""Edge-case rows to append to the input tables. All are synthetic, including the malformed response bodies."""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rainledger.schema import HOURLY_VARIABLES
from rainledger.sources.dataset import SCHEMAS, table_path
from tests.support import (
    make_arrow_table,
    day,
    instant,
    make_hourly_bronze_rows,
    make_bronze_row,
)

NAN, INFINITY = float("nan"), float("inf")

# Pairs of neighbouring sites across the antimeridian and across the North Pole.
REMOTE_SITES = [(10.1, 179.9), (10.05, -179.95), (89.8, 10.0), (89.9, -170.0)]

EDGE_CASE_VALUES = [
    None,
    NAN,
    0.0,
    -0.0,
    0.004,
    0.005,
    0.15,
    -0.25,
    1.005,
    2.675,
    1.1499999999999997,
    360.0,
    348.75,
]

VALID_BODIES = [
    '{"hourly":{"time":["2024-03-10T02:00",null],"precipitation":[1,2.5e0]},"latitude":10.1,"longitude":179.9}',
    '\n{\n  "timezone": null,\n  "hourly": {"temperature_2m": [null, 20.05], "precipitation": null}\n}\n',
    '{"hourly": {"sky": ["fog", 3, {"a": 1}, true, [1]]}, "hourly_units": {"sky": 7}, "_more": [1]}',
    '{"hourly": {"Time": [1], "a.b": [2]}, "hourly_units": {"a.b": "µg/m³"}}',
    '{"hourly": {"time": []}, "hourly_units": "none"}',
    '{"hourly": null}',
    '{"hourly": {}}',
]
EMPTY_BODIES = ["{}", " [ ] ", '""', "null", "false", "0", "-0.0e5"]
INVALID_BODIES = [
    '{"hourly": {"time": ["2024-01-01T00:00"], "precipitation": ["1.5"]}}',
    '{"hourly": {"time": ["2024-01-01T00:00"], "precipitation": [true]}}',
    '{"hourly": {"time": ["2024-01-01T00:00"], "other": [1, 2]}}',
    '{"hourly": {"time": ["2024-01-01T00:00"], "other": "x"}}',
    '{"hourly": {"time": [20240101], "precipitation": [1]}}',
    '{"hourly": []}',
    '{"latitude": "1.5"}',
    '{"timezone": 3}',
    '[{"hourly": {}}, {}]',
    '"{}"',
    "true",
]
MALFORMED_JSON_BODIES = [
    None,
    "",
    "<html>",
    '{"hourly": {}} x',
    "{}{}",
    "{},{}",
    "{'hourly': {}}",
    '{"hourly": {"time": [',
]
BODIES = VALID_BODIES + EMPTY_BODIES + INVALID_BODIES + MALFORMED_JSON_BODIES

DOCUMENTS = [
    '{"a": 1, "a": {"b": 2}, "a.b": null, "A": "x", "": {"": true}, "e": {}, "record_no": 5}',
    '[1, {}, [{"hidden": 1}], {"n": "25.1", "l": [{"x": 1}, []], "big": 1e3}, null]',
    json.dumps(
        {"1": {"2": {"3": {"4": {"5": {"6": {"7": {"back`tick": "é\n\U0001f327"}}}}}}}}
    ),
    '{"a": 1} trailing',
    "7",
    None,
]


def _raw_hourly(unreadable: bool) -> list[dict]:
    rng = random.Random(7)
    rows = []
    for site_index, (latitude, longitude) in enumerate(REMOTE_SITES):
        for start_date, num_days in (
            ("2021-01-01", 21),
            ("2022-01-05", 50),
            ("2023-01-01", 31),
        ):
            hourly_values = [
                dict.fromkeys(HOURLY_VARIABLES, round(rng.uniform(0, 30), 2))
                | {
                    "precipitation": (
                        0.0
                        if site_index == 3
                        else rng.choice([0.0] * 30 + [0.115, 3.0])
                    )
                }
                for _ in range(24 * num_days)
            ]
            rows += make_hourly_bronze_rows(
                start_date,
                hourly_values,
                latitude=latitude,
                longitude=longitude,
                _source="meteo_far_backfill",
            )

    sites = [
        (0.0, 0.0),
        (-0.0, 4e-7),
        (5.0000005, 5.0),
        (5.000001, 5.0),
        (NAN, 0.0),
        (None, 0.0),
    ]
    event_times = [
        "2023-03-12T02:00",
        "2023-03-12 02:00:00",
        "2023-03-12T03:00",
        "2023-03-12T03:30",
        "2023-12-31T23:00",
    ]
    load_times = [
        "1969-12-31T23:59:59.5",
        "2024-01-01T00:00",
        "2024-01-02T12:00",
        "2024-01-03T23:59:59",
        "2024-02-15T00:00",
    ]
    for _ in range(600):
        latitude, longitude = rng.choice(sites)
        row = make_bronze_row(
            rng.choice([*event_times, None]),
            **{
                name: rng.choice(
                    EDGE_CASE_VALUES[: rng.choice([2, 3, len(EDGE_CASE_VALUES)])]
                )
                for name in HOURLY_VARIABLES
            },
            latitude=latitude,
            longitude=longitude,
            elevation=rng.choice([None, NAN, 1.25, 1.3]),
            timezone=rng.choice([None, "", "GMT"]),
            _loaded_at=instant(rng.choice(load_times)),
            _source=rng.choice(
                ["meteo_zero", "meteo_Zero", "meteo_", "meteo_backfill", "other"]
            ),
        )
        rows += [row] * rng.choice([1, 1, 3])

    if unreadable:
        invalid_times = [
            "",
            "soon",
            "2023-02-30T00:00",
            "2023-01-01",
            "2023-01-01T24:00",
            "2023-01-01T05:00:00Z",
        ]
        invalid_times += ["2023-13", "2023-01-01T05:00\n"]
        rows += [
            make_bronze_row(time, precipitation=1.0, _source="meteo_zero")
            for time in invalid_times
        ]
        rows += [
            make_bronze_row(temperature_2m=value)
            for value in (99999.94, 99999.95, -INFINITY)
        ]
        rows += [
            make_bronze_row(temperature_2m=99999.9, shortwave_radiation=1e6),
            make_bronze_row(latitude=1e4),
        ]
    return rows


def _responses() -> dict[str, list[tuple]]:
    fetched_at = instant("2024-03-11T06:00:00.000123")
    daily, backfill, adhoc = [], [], []
    for i, body in enumerate(BODIES):
        response_id = 900_000 + i
        run_date = day("2024-04-01") + datetime.timedelta(days=i)
        daily.append((response_id, run_date, 9001, 1, fetched_at, 200, body))
        backfill.append(
            (
                response_id,
                9100 + i,
                9001,
                day("2024-01-01"),
                day("2024-01-01"),
                fetched_at,
                203,
                body,
            )
        )
        adhoc.append(
            (
                response_id,
                "https://weather.example/a?key=made-up",
                fetched_at,
                200,
                body,
            )
        )
    daily += [
        (910_000, day("2024-03-10"), 9001, 4, fetched_at, 200, VALID_BODIES[0]),
        (910_001, day("2024-03-11"), 9001, 2, fetched_at, 200, VALID_BODIES[0]),
        (910_002, day("2024-03-11"), 9001, 2, fetched_at, 200, VALID_BODIES[1]),
        (910_003, day("2024-03-11"), 9001, 0, fetched_at, 200, INVALID_BODIES[0]),
        (910_004, day("2024-03-12"), -1, 1, fetched_at, 200, VALID_BODIES[0]),
    ]
    return {
        "daily_responses": daily,
        "backfill_responses": backfill,
        "adhoc_responses": adhoc,
    }


def write_edge_case_tables(base_dir: str, output_dir: Path, unreadable: bool) -> str:
    """Copy the input tables and append edge-case rows; ``unreadable`` also adds rows that the silver layer rejects."""
    extra_rows = {
        "raw_hourly": _raw_hourly(unreadable),
        "locations": [
            (9001, "far", "Far \U0001f327 ", 10.1, 179.93),
            (9002, "far_backfill", "far", 10.06, -179.99),
            (9003, "pole", "Desconhecido", 90.0, 0.0),
            (9005, "zero", "It's {zero}", 0.0, 0.0),
            (9004, "zero", "", -0.0, 0.0),
            (9006, "", "edge", 0.1, 0.05),
        ],
        "backfill_runs": [
            (9001, day("2024-03-01"), None, None, "far,\tpole ,far,,Far"),
            (9002, day("2024-03-01"), "2019-10-31", "2024-03-30", "pole"),
            (9003, day("2024-03-01"), "2024-02-30", None, " "),
            (9004, day("2024-03-01"), " 2024-01-01", "2024-01-02", "pole"),
            *(
                (9100 + i, day("2024-03-01"), "2024-01-01", "2024-01-01", "far")
                for i in range(len(BODIES))
            ),
        ],
        "weather_documents": [
            (900_000 + i, instant("2024-01-01T00:00"), body)
            for i, body in enumerate(DOCUMENTS)
        ],
        **_responses(),
    }
    for name, schema in SCHEMAS.items():
        extra_table = make_arrow_table(extra_rows[name], schema)
        base_table = pq.read_table(table_path(base_dir, name)).cast(extra_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), table_path(output_dir, name)
        )
    return str(output_dir)
