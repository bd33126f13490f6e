"""Tests for flattening, loading and unpacking JSON. The documents are synthetic."""

import json

import pandas as pd
import pytest

from rainledger.documents import flatten, queries
from rainledger.documents.loading import DocumentLoad
from rainledger.documents.observations import (
    compute_agreement_metrics,
    extract_station_observations,
)
from rainledger.documents.records import split_records
from rainledger.documents.variables import unpack_variables, summarize_variable_drift
from rainledger.operators.readings import usable_readings
from rainledger.quality.profiles import preview, profile_columns
from rainledger.session import materialize
from rainledger.sources.dataset import SCHEMAS
from tests.support import (
    make_bronze_df,
    to_decimals,
    make_df,
    instant,
    make_bronze_row,
    run_sql,
    collect_tuples,
)

JSON_BODIES = [
    '{"id": 1, "info": {"kind": "A", "tags": ["é", {"b": 1}]}, "ok": true}',
    '[{"id": 2, "info": {"kind": 7}, "ID": "other", "": 0}, 3, {}]',
    '{"id": NaN}',
    None,
    '{"id": 3, "ok": false, "half": "\\ud83c"}',
]


def make_records_df(spark, *bodies):
    return materialize(
        split_records(
            make_df(spark, enumerate(bodies), "document_id bigint, body string")
        )
    )


def test_wide_table_has_one_typed_column_per_json_path(spark):
    wide_df = flatten.to_wide_table(make_records_df(spark, *JSON_BODIES))
    assert wide_df.columns == [
        "document_id",
        "record_no",
        "#2",
        "ID",
        "half",
        "id#2",
        "info.kind",
        "info.tags",
        "ok",
    ]
    assert collect_tuples(preview(wide_df)) == [
        (0, 1, None, None, None, 1, "A", '["é", {"b": 1}]', True),
        (1, 1, 0, "other", None, 2, "7", None, None),
        (1, 3, None, None, None, None, None, None, None),
        (4, 1, None, None, "?", 3, None, None, False),
    ]
    assert ("info.kind", 7, "string", 4, 2, None, None) in collect_tuples(
        profile_columns(wide_df)
    )


def test_wide_table_infers_types_for_large_number_of_paths(spark):
    wide_df = flatten.to_wide_table(
        make_records_df(spark, json.dumps({f"p{i:04}": i for i in range(1200)}))
    )
    assert [dtype for _, dtype in wide_df.dtypes[2:]] == ["bigint"] * 1200
    assert collect_tuples(wide_df) == [(0, 1, *range(1200))]


def test_flattening_preserves_numeric_precision(spark):
    huge_integer = "9" * 4400
    precise_decimal = "0.1000000000000000000001"
    first_body = f'{{"a": 9007199254740993, "b": 9007199254740993, "c": 2.50, "d": {huge_integer}, "e": [{precise_decimal}], "f": 1e-999}}'
    wide_df = flatten.to_wide_table(
        make_records_df(spark, first_body, '{"b": 0.5, "c": 1e3}')
    ).orderBy("document_id")
    assert collect_tuples(wide_df) == [
        (
            0,
            1,
            9007199254740993,
            "9007199254740993",
            2.5,
            huge_integer,
            f"[{precise_decimal}]",
            "1e-999",
        ),
        (1, 1, None, "0.5", 1000.0, None, None, None),
    ]


def test_colliding_paths_are_reported_with_all_their_values(spark):
    records = make_records_df(
        spark, '{"a.b": 1, "a": {"b": 2}}', '{"a.b": 3, "a": {"b": null}}'
    )
    assert sorted(collect_tuples(flatten.to_wide_table(records))) == [
        (0, 1, 2),
        (1, 1, 3),
    ]
    assert sorted(collect_tuples(flatten.colliding_paths(records).select("texts"))) == [
        (["1", "2"],),
        (["3", None],),
    ]


def test_malformed_documents_are_reported_with_their_reason(spark):
    malformed_df = flatten.malformed_documents(
        make_records_df(spark, *JSON_BODIES, "[" * 10**6 + "]" * 10**6)
    )
    assert sorted(collect_tuples(malformed_df)) == [
        (2, "not JSON"),
        (3, "no body"),
        (5, "nested too deeply"),
    ]


def test_appending_batches_evolves_bronze_schema_and_records_lineage(spark, warehouse):
    loader = DocumentLoad(warehouse)
    loaded_at = instant("2024-01-01T12:00")
    batches = [
        '{"info": {"tipo": 7}}',
        '[{"info": {"tipo": "7", "TIPO": []}, "_source": ""}, {}]',
    ]
    for document_id, body in enumerate(batches):
        loader.append(
            make_df(
                spark, [(document_id, loaded_at, body)], SCHEMAS["weather_documents"]
            ),
            source="stations",
        )
    bronze_df = spark.table(loader.table.entry.identifier).orderBy(
        "document_id", "record_no"
    )
    assert bronze_df.columns[2:] == [
        "_loaded_at",
        "_source",
        "_kinds",
        "info.tipo",
        "_source#2",
        "info.TIPO#2",
    ]
    assert collect_tuples(bronze_df) == [
        (0, 1, loaded_at, "stations", [("info.tipo", "number")], "7", None, None),
        (1, 1, loaded_at, "stations", [("info.TIPO", "array")], "7", "", "[]"),
        (1, 2, loaded_at, "stations", [], None, None, None),
    ]
    filled_paths_df = loader.filled_paths().select("filled", "filled_paths")
    assert sorted(collect_tuples(filled_paths_df)) == [
        (0, ""),
        (1, "info.tipo"),
        (3, "_source,info.TIPO,info.tipo"),
    ]


def test_observations_join_to_latest_reading_of_nearest_site(spark):
    def make_observation_json(temp, lat=-2.42, time="2024-01-01T00:00"):
        station = {"code": "S", "position": {"lat": lat, "lon": -48.15}}
        return json.dumps(
            {
                "station": station,
                "observed": time,
                "air": {"temp": temp},
                "wind.speed": 1,
            }
        )

    unmatched_bodies = [
        make_observation_json(0, lat=91),
        make_observation_json(0, time="noon"),
        make_observation_json("20.0"),
        make_observation_json(1e9),
    ]
    observations = extract_station_observations(
        make_records_df(
            spark,
            make_observation_json(19.85),
            make_observation_json(20.2),
            make_observation_json(20),
            *unmatched_bodies,
        )
    )
    other_candidates = [
        make_bronze_row(temperature_2m=5.0, latitude=-2.43),
        make_bronze_row(_loaded_at=instant("2024-01-02")),
    ]
    readings = usable_readings(
        make_bronze_df(spark, [make_bronze_row(temperature_2m=20.0), *other_candidates])
    )
    expected = ("S", "temperatura_c", 5, 3, *to_decimals("-0.0333", "0.1", "0.2"))
    assert collect_tuples(compute_agreement_metrics(observations, readings)) == [
        expected
    ]


def test_wide_documents_match_pandas_json_normalize(spark, data_dir):
    bodies = run_sql(
        "SELECT body FROM weather_documents WHERE json_valid(body) ORDER BY document_id",
        data_dir,
    )
    documents = [json.loads(body) for (body,) in collect_tuples(bodies)]
    elements = [
        element
        for doc in documents
        for element in (doc if isinstance(doc, list) else [doc])
    ]
    expected = pd.json_normalize(
        [element for element in elements if isinstance(element, dict)]
    )
    actual = (
        queries.wide_documents(spark, data_dir)
        .orderBy("document_id", "record_no")
        .toArrow()
        .to_pandas()
    )
    assert list(actual.columns[2:]) == sorted(expected.columns)
    assert actual[expected.columns].isna().equals(expected.isna())
    expected_numeric = expected.select_dtypes("number").astype(float)
    assert actual[expected_numeric.columns].astype(float).equals(expected_numeric)


@pytest.mark.parametrize(
    ("hourly", "units", "expected"),
    [
        (
            '{"a": 1, "a": [1, 2], "a": [3]}',
            '{"a": "x", "a": "y"}',
            [("a", 1, None, 3.0, "y")],
        ),
        (
            '{"time": ["t"], "a": [{"b": 1, "b": 2}]}',
            '{"a": 7}',
            [("a", 1, "t", None, None)],
        ),
        (
            '{"time": null, "a": ["2.5"], "b": null}',
            "null",
            [("a", 1, None, None, None), ("b", 1, None, None, None)],
        ),
        (
            '{"time": [1], "\\"": [-2e1]}',
            '{"\\"": "\\u00b0"}',
            [('"', 1, None, -20.0, "°")],
        ),
        ('{"time": null, "a": null}', "{}", []),
        ('{"a": [1], "b": "[1]"}', "{}", []),
    ],
)
def test_unpack_variables_handles_duplicate_keys_and_null_values(
    spark, hourly, units, expected
):
    body = f'{{"hourly": {hourly}, "hourly_units": {units}}}'
    responses = make_df(
        spark, [{"status": 200, "body": body}], SCHEMAS["adhoc_responses"]
    )
    assert (
        sorted(collect_tuples(unpack_variables(responses).drop("response_id")))
        == expected
    )
    assert {
        row.variable for row in summarize_variable_drift({"adhoc": responses}).collect()
    } == set(json.loads(hourly))
