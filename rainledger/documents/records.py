"""Split JSON documents into records and flatten them to leaf values keyed by dotted path.

This runs in Python because Spark's JSON functions can neither traverse arbitrarily deep nesting in one
pass nor keep the last value of a duplicate key. Each document is parsed once, in the task that scans it.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rainledger.session import register_pickle_by_value

_LEAF_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("depth", pa.int32()),
        ("text", pa.string()),
        ("number_value", pa.float64()),
        ("array_length", pa.int32()),
        ("fits_bigint", pa.bool_()),
        ("fits_double", pa.bool_()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [
        ("record_no", pa.int32()),
        ("leaves", pa.map_(pa.string(), pa.list_(_LEAF_TYPE))),
        ("problem", pa.string()),
    ]
)
_RECORDS_PER_BATCH = 5_000
_SHORT_INTEGER = re.compile(r"-?\d{1,19}")
_ZERO = re.compile(r"-?[0.]+([eE].*)?")


class _RawJson(str):
    """Verbatim JSON text. Numbers are kept in this form to avoid precision loss at any magnitude."""


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode("utf-8")


def _serialize_json(value: object) -> str:
    tokens, stack = [], [value]
    while stack:
        match value := stack.pop():
            case _RawJson():
                tokens.append(value)
            case list() | dict():
                is_list = isinstance(value, list)
                tokens.append("[" if is_list else "{")
                stack.append(_RawJson("]" if is_list else "}"))
                for index, item in reversed(list(enumerate(value))):
                    key_prefix = (
                        "" if is_list else f"{json.dumps(item, ensure_ascii=False)}: "
                    )
                    stack += [
                        item if is_list else value[item],
                        _RawJson(", " * bool(index) + key_prefix),
                    ]
            case _:
                tokens.append(json.dumps(value, ensure_ascii=False))
    return "".join(tokens)


def _parse_number(text: str) -> dict:
    value = float(text)
    fits_double = (
        math.isfinite(value) and Decimal(repr(value)) == Decimal(text)
        if value
        else bool(_ZERO.fullmatch(text))
    )
    fits_bigint = bool(_SHORT_INTEGER.fullmatch(text)) and -(2**63) <= int(text) < 2**63
    return {
        "kind": "number",
        "text": text,
        "number_value": value,
        "fits_bigint": fits_bigint,
        "fits_double": fits_double,
    }


def _build_leaf(value: object) -> dict:
    match value:
        case None:
            return {"kind": "null"}
        case bool():
            return {"kind": "boolean", "text": "true" if value else "false"}
        case _RawJson():
            return _parse_number(value)
        case str():
            return {"kind": "string", "text": _sanitize_surrogates(value)}
        case _:
            return {
                "kind": "array",
                "text": _sanitize_surrogates(_serialize_json(value)),
                "array_length": len(value),
            }


def _flatten_record(record: dict) -> list[tuple[str, list[dict]]]:
    leaves_by_path = defaultdict(list)
    stack = [("", 1, record)]
    while stack:
        prefix, depth, fields = stack.pop()
        for name, value in fields.items():
            if isinstance(value, dict):
                stack.append((f"{prefix}{name}.", depth + 1, value))
            else:
                leaves_by_path[_sanitize_surrogates(prefix + name)].append(
                    {"depth": depth, **_build_leaf(value)}
                )
    return list(leaves_by_path.items())


def _parse_records(body: str | None) -> Iterator[tuple]:
    try:
        document = json.loads(
            body or "",
            parse_int=_RawJson,
            parse_float=_RawJson,
            parse_constant=_reject_constant,
        )
    except ValueError:
        yield None, None, "not JSON" if body else "no body"
    except RecursionError:
        yield None, None, "nested too deeply"
    else:
        for record_no, element in enumerate(
            document if isinstance(document, list) else [document], 1
        ):
            if isinstance(element, dict):
                yield record_no, _flatten_record(element), None


def _split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, records = [], []
        for row_index, body in enumerate(batch["body"]):
            records.extend(_parse_records(body.as_py()))
            row_indices += [row_index] * (len(records) - len(row_indices))
            if len(records) >= _RECORDS_PER_BATCH or (
                records and row_index == len(batch) - 1
            ):
                passthrough = batch.drop_columns("body").take(row_indices)
                parsed = pa.array(records, pa.struct(_RECORD_SCHEMA))
                yield pa.record_batch(
                    [*passthrough.columns, *parsed.flatten()],
                    [*passthrough.column_names, *_RECORD_SCHEMA.names],
                )
                row_indices, records = [], []


def split_records(documents: DataFrame) -> DataFrame:
    """Explode each ``body`` into one row per record: the top-level object, or each object in a top-level array.

    ``leaves`` maps the dotted path of every non-object field to its values. A path has multiple values
    only when a key containing dots collides with a nested path. A leaf's ``text`` is its exact value,
    and its ``depth`` is the number of keys in its path. A document that cannot be parsed produces one
    row with the error in ``problem`` and a null ``record_no``.
    """
    schema = StructType(
        [*documents.drop("body").schema, *from_arrow_schema(_RECORD_SCHEMA)]
    )
    return documents.mapInArrow(_split_partition, schema)


register_pickle_by_value(__name__)
