"""Summary metrics for a bronze load."""

import logging
from typing import NamedTuple

from rainledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Counts of rows loaded, ``failed`` runs or requests, and total bronze rows after the load."""

    rows_loaded: int
    failed: int
    bronze_total: int


def build_load_report(
    feed: str, warehouse: Warehouse, rows_loaded: int, failed: int
) -> LoadReport:
    """Count the rows in bronze, then log and return the load report."""
    report = LoadReport(rows_loaded, failed, warehouse.bronze.read().count())
    log.info("%s load: %d new rows, %d failed; bronze holds %d rows", feed, *report)
    return report
