"""Strict JSON parsing and validation.

Spark's parser stops after the first value and accepts single quotes and bare NaN, so a response such as
``{...}<html>`` would be treated as a valid payload. These functions reject such input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING_TAG = "s"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_FALSY_JSON_PATTERN = (
    r'^\s*+(?:\{\s*+\}|\[\s*+\]|""|null|false|-?0(?:\.0++)?(?:[eE][-+]?\d++)?)\s*+\z'
)


def _end_sentinel(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _parse_with_sentinel(
    text: Column, value_type: str, sentinel_json: Column
) -> Column:
    # Wrap the text in an array, followed by a sentinel containing its hash. The sentinel is the second
    # element only if the text is exactly one value, and the input cannot feasibly embed its own hash.
    wrapped = F.concat(
        F.lit('{"items":['), text, F.lit(","), sentinel_json, F.lit("]}")
    )
    return F.from_json(
        wrapped, f"items array<{value_type}>, unread string", _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(parsed: Column) -> Column:
    return parsed["unread"].isNull() & (F.size(parsed["items"]) == 2)


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one JSON value. Returns false for null."""
    sentinel = _end_sentinel(text)
    parsed = F.array(_parse_with_sentinel(text, "string", sentinel))
    return F.exists(
        parsed, lambda x: _is_fully_parsed(x) & (F.get(x["items"], 1) == sentinel)
    ).eqNullSafe(True)


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the fields declared as ``name: type, ...``.

    Returns null unless the text is exactly one object whose declared fields, where present, match their types.
    """
    sentinel = _end_sentinel(text)
    sentinel_json = F.concat(F.lit('{"_end":"'), sentinel, F.lit('"}'))
    parsed = F.array(
        _parse_with_sentinel(text, f"struct<{fields_ddl}, _end: string>", sentinel_json)
    )
    valid = F.filter(
        parsed,
        lambda x: _is_fully_parsed(x) & (F.get(x["items"], 1)["_end"] == sentinel),
    )
    return F.get(F.get(valid, 0)["items"], 0)


def is_falsy_json(json: Column) -> Column:
    """Check whether valid JSON is an empty object, array or string, null, false or zero."""
    return json.rlike(_FALSY_JSON_PATTERN)


def starts_with_object(text: Column) -> Column:
    """Check whether the first non-whitespace character opens a JSON object."""
    return text.rlike(r"^\s*+\{")


def record_count(json: Column) -> Column:
    """Return the length of a JSON array, or 1 for any other value."""
    return F.coalesce(F.json_array_length(json), F.lit(1))


def tag_strings(json: Column) -> Column:
    """Prefix every string in JSON text, including keys, with a type tag.

    When Spark parses values as strings, ``"25.1"`` and ``25.1`` are indistinguishable. Its variant type
    preserves the difference but rejects duplicate keys. The ``parse_tagged_*`` functions and
    :func:`tagged_number` use this tagged form instead.
    """
    return F.regexp_replace(json, r'"((?:[^"\\]++|\\.)*+)"', f'"{STRING_TAG}$1"')


def deduplicate_members(members: Column) -> Column:
    """Return a parsed object's entries, keeping only the last value of each duplicate key."""

    def keep_first_per_key(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, index: F.array_position(entries["key"], entry["key"])
            == index + 1,
        )

    return F.transform(F.array(F.reverse(F.map_entries(members))), keep_first_per_key)[
        0
    ]


def _parse_tagged_members(value: Column) -> Column:
    """Parse a tagged object into a map of untagged keys to tagged values; null for any other value."""
    entries = deduplicate_members(
        F.from_json(F.when(value.startswith("{"), value), "map<string, string>")
    )
    return F.map_from_entries(
        F.transform(
            entries,
            lambda entry: F.struct(parse_tagged_string(entry["key"]), entry["value"]),
        )
    )


def parse_tagged_objects(json: Column, *names: str) -> Column:
    """Parse the named fields into a one-element array of structs, each field a map of tagged values or null."""
    parsed = parse_object(
        tag_strings(json), ", ".join(f"{STRING_TAG}{name}: string" for name in names)
    )
    return F.transform(
        F.array(parsed),
        lambda x: F.struct(
            *(_parse_tagged_members(x[STRING_TAG + name]).alias(name) for name in names)
        ),
    )


def parse_tagged_array(value: Column) -> Column:
    """Parse a tagged array into its elements; null for any other value."""
    return F.from_json(F.when(value.startswith("["), value), "array<string>")


def parse_tagged_string(value: Column) -> Column:
    """Strip the tag from a tagged JSON string; null for any other value."""
    return F.when(value.startswith(STRING_TAG), F.substr(value, F.lit(2)))


def tagged_number(value: Column) -> Column:
    """Cast a tagged JSON number to double; null for any other value, including ``"25.1"`` and ``true``."""
    return value.try_cast("double")
