"""Ad hoc ingestion of payloads from manually built URLs that need an API key, and from saved JSON files."""

import dataclasses
import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.functions.feeds import ADHOC_SOURCE
from rainledger.functions.json_text import is_falsy_json
from rainledger.functions.urls import redact_url
from rainledger.operators.payloads import (
    append_payloads,
    explode_payloads,
    parse_payloads,
    require_valid_payloads,
)
from rainledger.plans.report import LoadReport, build_load_report
from rainledger.session import materialize
from rainledger.sources.http import HttpService
from rainledger.sources.json_files import read_documents
from rainledger.sources.service import ADHOC_POLICY, HTTP_OK
from rainledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class AdhocIngestion:
    """Loads independent API calls into bronze and records failed calls in ``audit.adhoc_failures``.

    Query strings are redacted from stored URLs, and error response bodies are never stored.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        access_key: str | None,
        keep_new_variables: bool = False,
    ):
        if not access_key:
            raise ValueError("An access key is required.")
        self.warehouse = warehouse
        self.failures = warehouse.table("audit", "adhoc_failures")
        self._access_key = access_key
        self._keep_new_variables = keep_new_variables

    def run(self, urls: DataFrame, service: HttpService | None = None) -> LoadReport:
        """Fetch each ``url``, substituting the access key for ``{api_key}``, and load the responses."""
        authenticated_service = dataclasses.replace(
            service or HttpService(ADHOC_POLICY), access_key=self._access_key
        )
        return self.load(authenticated_service(urls))

    def load(self, responses: DataFrame) -> LoadReport:
        """Write non-empty responses to the landing zone as JSON, read them back and append the valid ones to bronze."""
        metadata_cols = ["response_id", "url", "fetched_at", "status"]
        redacted = materialize(
            responses.withColumn("url", redact_url(F.col("url"))).select(
                *metadata_cols, "body"
            )
        )
        landing = self.warehouse.landing(f"adhoc/{uuid.uuid4().hex}")
        landing.replace(redacted.filter(~is_falsy_json(F.col("body"))))

        payloads = materialize(
            parse_payloads(landing.read(), self._keep_new_variables).drop("body")
        )
        append_payloads(self.warehouse.bronze, payloads, F.lit(ADHOC_SOURCE))

        status = F.col("status")
        failure_reason = (
            F.when(status.isNull(), "timeout")
            .when(status == HTTP_OK, "not JSON")
            .otherwise("HTTP status")
        )
        failed_requests = redacted.filter("body IS NULL").select(
            *metadata_cols, failure_reason.alias("reason"), F.lit(0).alias("hours")
        )
        outcomes = failed_requests.union(
            payloads.select(*metadata_cols, "defect", "hours")
        )
        self.failures.append(outcomes.filter("reason IS NOT NULL").drop("hours"))
        rows_loaded, failed_count = outcomes.agg(
            F.zeroifnull(F.sum("hours")), F.count("reason")
        ).first()
        if failed_count:
            log.warning(
                "%d calls failed; %s has their HTTP statuses",
                failed_count,
                self.failures.entry.identifier,
            )
        return build_load_report("Ad hoc", self.warehouse, rows_loaded, failed_count)


def load_files(
    warehouse: Warehouse, path: str, source: str = ADHOC_SOURCE, mode: str = "append"
) -> LoadReport:
    """Load saved payloads, one per file. A missing path or an invalid file fails the entire load."""
    payloads = materialize(
        require_valid_payloads(
            parse_payloads(read_documents(warehouse.spark, path))
        ).drop("body")
    )
    warehouse.bronze.write(
        explode_payloads(payloads, F.lit(source), F.current_timestamp()), mode
    )
    return build_load_report(
        "File",
        warehouse,
        payloads.agg(F.zeroifnull(F.sum("hours"))).first()[0],
        failed=0,
    )
