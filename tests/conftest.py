import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rainledger.session import build_session
from rainledger.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Path to the medium-sized input tables (scale factor 0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def readable_tables(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to the input tables plus edge-case rows that the silver layer can parse."""
    return awkward.write_edge_case_tables(
        data_dir, tmp_path_factory.mktemp("readable"), unreadable=False
    )


@pytest.fixture(scope="session")
def dirty_tables(
    spark: SparkSession, data_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Path to the input tables plus edge-case rows, including unparseable timestamps and numeric overflows."""
    return awkward.write_edge_case_tables(
        data_dir, tmp_path_factory.mktemp("dirty"), unreadable=True
    )


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)
