"""Helpers for naming columns and quoting SQL identifiers and literals."""

from collections.abc import Iterable

from pyspark.sql.types import StructType

# Metadata key that stores the exact source name of a column whose name is derived from the data.
ORIGINAL_NAME = "original_name"

# Column names reserved by Spark or by stored tables.
_RESERVED_NAMES = ("", "_metadata", "month_key", "table_part", "table_write")


def quote_identifier(identifier: str) -> str:
    """Quote a SQL identifier, which may contain dots or backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping quotes and backslashes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_dynamic_columns(schema: StructType) -> dict[str, str]:
    """Map original names to column names for columns whose names are derived from the data."""
    return {
        column.metadata[ORIGINAL_NAME]: column.name
        for column in schema
        if ORIGINAL_NAME in column.metadata
    }


def column_names(original_names: Iterable[str], schema: StructType) -> dict[str, str]:
    """Map each original name to its existing column in the schema, or to a new unique column name.

    Spark column names are case-insensitive, so collisions are resolved with a suffix: ``#2``, ``#3`` and so on.
    """
    existing = get_dynamic_columns(schema)
    used_names = {name.lower() for name in (*schema.names, *_RESERVED_NAMES)}
    mapping = {}
    for original in original_names:
        name, suffix = original, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{original}#{suffix}"
        mapping[original] = existing.get(original, name)
        used_names.add(mapping[original].lower())
    return mapping
