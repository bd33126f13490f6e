"""Append payloads to the bronze table as their files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.feeds import daily_source
from rainledger.operators.payloads import explode_payloads, parse_payloads
from rainledger.plans.compaction import compact_if_needed
from rainledger.session import materialize
from rainledger.sources.service import HTTP_OK
from rainledger.sources.stored import CommitMetadata
from rainledger.sources.warehouse import Warehouse
from rainledger.streaming.live import StreamingTable


class BronzeIngestion(StreamingTable):
    """Ingests each daily response independently, quarantining invalid ones in ``audit.rejected_responses``."""

    def __init__(self, warehouse: Warehouse, locations: DataFrame):
        super().__init__(warehouse, warehouse.bronze)
        self.quarantine = warehouse.table("audit", "rejected_responses")
        self._names = locations.select("location_id", "nome")

    def apply(self, batch_df: DataFrame, commit_metadata: CommitMetadata) -> None:
        compact_if_needed(self.table)
        status = F.col("status")
        rejection_reason = (
            F.when(status.isNull(), "no answer")
            .when(status != HTTP_OK, F.concat(F.lit("HTTP "), status.cast("string")))
            .when(F.col("nome").isNull(), "unknown location")
            .otherwise(F.col("defect"))
        )
        is_rejected = F.col("reason").isNotNull()
        parsed_df = parse_payloads(
            batch_df.join(self._names, "location_id", "left")
        ).withColumn("reason", rejection_reason)
        parsed_df = materialize(
            parsed_df.withColumn("body", F.when(is_rejected, F.col("body")))
        )
        if not commit_metadata.items() <= self.quarantine.marks.items():
            self.quarantine.append(
                parsed_df.filter(is_rejected).select(*batch_df.columns, "reason"),
                commit_metadata,
            )
        self.table.append(
            explode_payloads(
                parsed_df.filter(~is_rejected),
                daily_source(F.col("nome")),
                F.col("fetched_at"),
            ),
            commit_metadata,
        )
