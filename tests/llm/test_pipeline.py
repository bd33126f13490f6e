"""End-to-end tests for the pipeline stages and queries. All documents are synthetic."""

import hashlib
import inspect
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rainledger.llm import queries
from rainledger.session import overridden
from rainledger.sources.dataset import table_path
from tests.llm.corpus import edge_case_docs, generate_prose
from tests.support import make_arrow_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_TABLE_SCHEMAS = {
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
}
QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}

# Names the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "key Key_ digest copy copies dropped found size rate target kept score label words plan a.b".split()

ITEM = generate_prose(100, 30)
NOTICE = "All rights are reserved by nobody."


def write_tables(data_dir, documents, extra_columns=(), **rows):
    for name, schema in {"documents": DOCUMENTS_SCHEMA, **OTHER_TABLE_SCHEMAS}.items():
        table = make_arrow_table(
            documents if name == "documents" else rows.get(name, []), schema
        )
        for column in extra_columns:
            table = table.append_column(
                column, make_arrow_table([("mine",)] * len(table), "own string")["own"]
            )
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join_plan(request, spark, monkeypatch):
    """Run a test with default joins, then with shuffle joins, as if estimates, rates and decisions were too large to broadcast."""
    spark_conf = {}
    if request.param == "shuffled":
        spark_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
        for module in ("rows", "covariance"):
            monkeypatch.setattr(
                f"rainledger.llm.{module}.fits_broadcast", lambda *_: False
            )
    with overridden(spark, spark_conf):
        yield


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, tmp_path, either_join_plan
):
    clean_texts = {doc_id: generate_prose(doc_id, 120) for doc_id in range(30)}
    dirty_texts = {
        30: "too short",
        31: clean_texts[0].replace(" ", " ### "),
        32: clean_texts[1].replace("a", "A", 3).replace(" ", "  "),
        33: f"{generate_prose(33, 60)} {ITEM}",
        **{
            doc_id: f"{NOTICE}\n{generate_prose(doc_id, 120)}"
            for doc_id in (34, 35, 36)
        },
    }
    rows = [
        (doc_id, text, "en", "only", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, benchmark=[(1, ITEM)])
    )
    expected_texts = clean_texts | {
        34: generate_prose(34, 120),
        35: generate_prose(35, 120),
        36: dirty_texts[36],
    }
    assert sorted(result.collect()) == [
        (doc_id, text, "en", "only", len(text), 0)
        for doc_id, text in expected_texts.items()
    ]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    documents = [
        (*doc, [None, "en"][i % 2], [None, "a"][i // 2 % 2], None)
        for i, doc in enumerate(edge_case_docs())
    ]
    other_tables = {
        "benchmark": [(None, None), (1, ITEM)],
        "labels": [(5, 1, None), (9, 0, 0), (None, None, None)],
    }
    pages = [(doc_id, None, text) for doc_id, text in edge_case_docs()]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        documents * 2,
        CONFLICTING_COLUMN_NAMES,
        pages=pages * 2,
        **other_tables,
    )


def test_pipeline_preserves_columns_with_conflicting_names(spark, odd_tables):
    result = corpus_pipeline.run(spark, odd_tables)
    assert result.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMN_NAMES,
        "copy_",
    ]
    rows = result.collect()
    assert len(rows) == len(set(rows)) and {
        value for row in rows for value in row[5:-1]
    } == {"mine"}


def count_rows_per_query(spark, query_fns, data_dir):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(
                    lambda query_fn: len(query_fn(spark, data_dir).collect()),
                    query_fns.values(),
                ),
            )
        )


def test_every_query_preserves_row_count_on_edge_cases(spark, odd_tables):
    assert count_rows_per_query(spark, QUERIES, odd_tables) == dict.fromkeys(
        QUERIES, 2 * len(edge_case_docs())
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    query_fns = {"pipeline": corpus_pipeline.run, **QUERIES}
    assert count_rows_per_query(
        spark, query_fns, write_tables(tmp_path, [])
    ) == dict.fromkeys(query_fns, 0)
