"""Append raw JSON documents with arbitrary schemas to a bronze table with one column per dotted path."""

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.documents import flatten
from rainledger.documents.records import split_records
from rainledger.functions.feeds import ADHOC_SOURCE
from rainledger.functions.names import (
    get_dynamic_columns,
    quote_identifier,
    quote_literal,
)
from rainledger.session import materialize
from rainledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def write_document_audit(warehouse: Warehouse, records: DataFrame) -> None:
    """Append data quality issues to ``audit.malformed_documents`` and ``audit.colliding_paths``."""
    for table_name, issues_df in [
        ("malformed_documents", flatten.malformed_documents(records)),
        ("colliding_paths", flatten.colliding_paths(records)),
    ]:
        if count := issues_df.count():
            table = warehouse.table("audit", table_name)
            table.append(issues_df)
            log.warning("%d new entries in %s", count, table.entry.identifier)


class DocumentLoad:
    """Loader for ``bronze.documents``: one row per record, with lineage columns and a column per known path.

    A path's JSON type can change between batches, so values are stored as strings: numbers keep their
    original text and arrays are serialized as JSON. ``_kinds`` records the JSON type of each non-string value.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = warehouse.table("bronze", "documents")

    def append(self, documents: DataFrame, source: str = ADHOC_SOURCE) -> None:
        """Append a batch of ``document_id``, ``saved_at`` and ``body``. New columns are null for existing rows."""
        records = materialize(split_records(documents))
        kinds = F.transform_values(
            flatten.resolve_path_collisions(), lambda _, leaf: leaf["kind"]
        )
        metadata_columns = [
            *flatten.RECORD_KEY,
            F.col("saved_at").alias("_loaded_at"),
            F.lit(source).alias("_source"),
            F.map_filter(kinds, lambda _, kind: kind != "string").alias("_kinds"),
        ]
        path_types = dict.fromkeys(flatten.infer_path_types(records), pa.string())
        write_document_audit(self.warehouse, records)
        self.table.append(
            flatten.pivot_paths(
                records, metadata_columns, path_types, self.table.schema
            ),
            widen=True,
        )

    def filled_paths(self) -> DataFrame:
        """Return the lineage columns and non-null paths of each stored record."""
        columns = sorted(get_dynamic_columns(self.table.schema).items())
        path_exprs = [
            "string(NULL)",
            *(
                f"nvl2({quote_identifier(name)}, {quote_literal(path)}, NULL)"
                for path, name in columns
            ),
        ]
        non_null_paths = F.array_compact(
            F.expr(f"array({', '.join(path_exprs)})")
        ).alias("paths")
        records = self.table.read().select(
            *flatten.RECORD_KEY, "_loaded_at", "_source", non_null_paths
        )
        return records.withColumns(
            {"filled": F.size("paths"), "filled_paths": F.concat_ws(",", "paths")}
        ).drop("paths")
