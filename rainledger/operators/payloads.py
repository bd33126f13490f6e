"""Parse API payloads, which hold one array per variable, into bronze rows.

A payload is valid if it is a JSON object whose ``hourly`` field, unless missing or null, is an object of
equal-length arrays, with strings for ``time`` and ``timezone`` and numbers for the measures and
coordinates. Any field may be missing and any value may be null. Other fields are ignored, unless the
load sets ``keep_new_variables``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainledger.functions.json_text import (
    is_json,
    deduplicate_members,
    starts_with_object,
    parse_object,
    parse_tagged_array,
    tagged_number,
    parse_tagged_objects,
)
from rainledger.functions.names import ORIGINAL_NAME, column_names, quote_literal
from rainledger.schema import (
    BRONZE_COLUMNS,
    BRONZE_SCHEMA,
    ENVELOPE_COLUMNS,
    HOURLY_VARIABLES,
)
from rainledger.sources.stored import CommitMetadata, StoredTable

# Text fields are declared as variant, because a string field would silently accept numbers and objects too.
_VARIABLE_ARRAY_FIELDS = ", ".join(
    f"{name}: array<double>" for name in HOURLY_VARIABLES
)
PAYLOAD_FIELDS = (
    "latitude: double, longitude: double, elevation: double, timezone: variant, "
    f"hourly: struct<time: variant, {_VARIABLE_ARRAY_FIELDS}>"
)


def _array_lengths(body: Column) -> Column:
    """Return the distinct lengths of all non-null ``hourly`` fields, known or not, or null if any is not an array."""

    def distinct_lengths(parsed: Column) -> Column:
        arrays = F.array_compact(deduplicate_members(parsed["hourly"])["value"])
        return F.when(
            parsed["_corrupt_record"].isNull(),
            F.array_distinct(F.transform(arrays, lambda array: F.size(array))),
        )

    schema = "hourly map<string, array<string>>, _corrupt_record string"
    return F.transform(
        F.array(
            F.from_json(body, schema, {"columnNameOfCorruptRecord": "_corrupt_record"})
        ),
        distinct_lengths,
    )[0]


def _extra_variables(body: Column) -> Column:
    """Return the ``hourly`` fields outside the base bronze schema as numeric arrays. Non-numeric elements become null."""
    extra_fields = F.map_filter(
        parse_tagged_objects(body, "hourly")[0]["hourly"],
        lambda name, _: ~name.isin(*BRONZE_COLUMNS),
    )
    return F.transform_values(
        extra_fields,
        lambda _, value: F.transform(parse_tagged_array(value), tagged_number),
    )


def _has_unexpected_type(value: Column, *expected_types: str) -> Column:
    return ~F.schema_of_variant(value).isin("VOID", *expected_types)


def parse_payloads(exchanges: DataFrame, keep_new_variables: bool = False) -> DataFrame:
    """Parse and validate each row's ``body`` without failing on malformed input. Adds three columns:

    - ``defect``: the validation error, or null if the body is valid;
    - ``hours``: the length of a valid body's arrays, otherwise 0;
    - ``payload``: a valid body's envelope and arrays, for :func:`explode_payloads`.

    ``keep_new_variables`` also adds ``others``, the remaining hourly fields, for :func:`append_payloads`.
    """
    body = F.col("body")
    typed_payload = F.col("_typed")
    lengths = F.col("_lengths")
    # Use a generator expression to stop the optimizer from duplicating the parse in every downstream filter.
    parse_results = F.struct(
        parse_object(body, PAYLOAD_FIELDS).alias("_typed"),
        _array_lengths(body).alias("_lengths"),
    )
    parsed_df = exchanges.select("*", F.inline(F.array(parse_results)))
    if keep_new_variables:
        parsed_df = parsed_df.withColumn("others", _extra_variables(body))

    parse_error = (
        F.when(body.isNull(), "no body")
        .when(~is_json(body), "not JSON")
        .when(~starts_with_object(body), "not an object")
        .otherwise("wrong type")
    )
    has_wrong_type = (
        _has_unexpected_type(typed_payload["timezone"], "STRING")
        | _has_unexpected_type(
            typed_payload["hourly"]["time"], "ARRAY<STRING>", "ARRAY<VOID>"
        )
        | (lengths.isNull() & typed_payload["hourly"].isNotNull())
    )
    validation_error = (
        F.when(typed_payload.isNull(), parse_error)
        .when(has_wrong_type, "wrong type")
        .when(F.size(lengths) > 1, "ragged arrays")
    )
    field_exprs = (
        "CAST(_typed.hourly.time AS array<string>) AS time",
        *(f"_typed.hourly.{name} AS {name}" for name in HOURLY_VARIABLES),
        *(
            f"CAST(_typed.{name} AS {data_type}) AS {name}"
            for name, data_type in ENVELOPE_COLUMNS.items()
        ),
    )
    return parsed_df.withColumn("defect", validation_error).selectExpr(
        "* EXCEPT (_typed, _lengths)",
        "IF(defect IS NULL, coalesce(get(_lengths, 0), 0), 0) AS hours",
        f"IF(defect IS NULL, struct({', '.join(field_exprs)}), NULL) AS payload",
    )


def require_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    """Pass parsed payloads through, failing the job on the first invalid one."""
    failure = F.raise_error(F.concat(F.lit("Unsound payload: "), "defect"))
    return parsed_df.withColumn(
        "hours", F.when(F.col("defect").isNull(), F.col("hours")).otherwise(failure)
    )


def explode_payloads(
    parsed_df: DataFrame,
    source: Column,
    loaded_at: Column,
    *extra_columns: Column,
    others: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode each valid payload into one bronze row per array index, with envelope and lineage columns.

    ``others`` maps each additional variable to keep to its output column name.
    """
    others = others or {}
    field_exprs = [
        *(f"payload.{name}" for name in ("time", *HOURLY_VARIABLES)),
        *(f"others[{quote_literal(variable)}]" for variable in others),
    ]
    # arrays_zip returns null if any input is null, so replace missing arrays with arrays of nulls.
    arrays_sql = ", ".join(
        f"coalesce({field_expr}, array_repeat(NULL, hours))"
        for field_expr in field_exprs
    )
    temp_names = {variable: f"_other_{index}" for index, variable in enumerate(others)}
    exploded_df = parsed_df.filter("hours > 0").select(
        F.inline(F.expr(f"arrays_zip({arrays_sql})")).alias(
            "time", *HOURLY_VARIABLES, *temp_names.values()
        ),
        *(f"payload.{name}" for name in ENVELOPE_COLUMNS),
        loaded_at.alias("_loaded_at"),
        source.alias("_source"),
        *extra_columns,
    )
    renamed_columns = (
        F.col(temp_name).alias(others[variable], metadata={ORIGINAL_NAME: variable})
        for variable, temp_name in temp_names.items()
    )
    return exploded_df.select(
        *(name for name in exploded_df.columns if name not in temp_names.values()),
        *renamed_columns,
    )


def append_payloads(
    bronze: StoredTable,
    parsed_df: DataFrame,
    source: Column,
    *extra_columns: Column,
    marks: CommitMetadata | None = None,
) -> None:
    """Append persisted, parsed payloads to bronze with ``fetched_at`` as the load time.

    The bronze schema evolves to include any new variables kept during parsing.
    """
    others = {}
    if "others" in parsed_df.columns:
        variable_rows = (
            parsed_df.filter("hours > 0")
            .select(F.explode(F.map_keys("others")))
            .distinct()
            .collect()
        )
        others = column_names(
            sorted(name for (name,) in variable_rows),
            bronze.schema or StructType.fromDDL(BRONZE_SCHEMA),
        )
    bronze.append(
        explode_payloads(
            parsed_df, source, F.col("fetched_at"), *extra_columns, others=others
        ),
        marks,
        widen=bool(others),
    )
