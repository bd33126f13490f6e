"""Compare queries expressible in SQL with their reference SQL on the stored tables, which have unique IDs."""

import pytest

from rainledger.crosscheck import load_statement
from rainledger.llm import queries
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "query",
    [queries.substring_dedup, queries.line_dedup, queries.benchmark_contamination],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_sql(load_statement(query.__name__), data_dir)
    )
