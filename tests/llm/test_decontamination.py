import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rainledger.llm import decontamination
from rainledger.llm.decontamination import contamination_report, drop_contaminated
from rainledger.llm.suffix_array import build_suffix_array
from rainledger.session import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    as_multiset,
    create_docs_df,
    generate_prose,
    read_table_rows,
)
from tests.support import get_executed_plan, make_df, collect_tuples

ITEMS_SCHEMA = "item_id long, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_is_sorted(symbols):
    symbols = [*symbols, 3]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize("part_bytes", [4_000, 1 << 20])
def test_matches_brute_force_on_dataset_and_edge_cases(
    spark, data_dir, corpus, part_bytes
):
    edge_case_items = [
        (None, generate_prose(4, 20)),
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (3, "echo " * 50),
        (3, generate_prose(1, 14)),
    ]
    items = [
        *read_table_rows(data_dir, "benchmark", "item_id", "text"),
        *edge_case_items,
        *edge_case_items,
    ]
    report_df = contamination_report(
        create_docs_df(spark, corpus),
        make_df(spark, items, ITEMS_SCHEMA),
        part_bytes=part_bytes,
    )
    assert as_multiset(report_df.select(*RESULT_COLUMNS)) == as_multiset(
        brute_force.contamination(corpus, items)
    )


def test_matches_brute_force_with_heavily_overlapping_matches(spark):
    rng = random.Random(0)
    docs, items = (
        [(i, " ".join(rng.choices("ab", k=rng.randint(7, 40)))) for i in range(n)]
        for n in (200, 30)
    )
    report_df = contamination_report(
        create_docs_df(spark, docs), make_df(spark, items, ITEMS_SCHEMA)
    )
    assert as_multiset(report_df.select(*RESULT_COLUMNS)) == as_multiset(
        brute_force.contamination(docs, items)
    )


def test_finds_longest_matches_ignoring_case_and_punctuation(spark):
    item_tokens = [f"w{i}" for i in range(30)]
    text = f"x y {'-'.join(item_tokens[2:20]).upper()}! z {' '.join(item_tokens[10:23])} z {' '.join(item_tokens[:12])}"
    report_df = contamination_report(
        create_docs_df(spark, [(1, text)]),
        make_df(spark, [(7, " ".join(item_tokens))], ITEMS_SCHEMA),
    )
    expected_spans = [{"start": 2, "end": 20}, {"start": 21, "end": 34}]
    assert collect_tuples(report_df.select("longest_match", "spans", "item_ids")) == [
        (18, expected_spans, ["7"])
    ]


def test_sharded_benchmark_materializes_only_matches(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(i, generate_prose(i, 20)) for i in range(12)]
    contaminated_text = " ".join(text for _, text in items)
    clean_rows = [
        (100 + i, generate_prose(100 + i, 30), "a", "b") for i in range(20)
    ] + [(None, None, None, None)]
    rows = [*clean_rows, *((i, contaminated_text, "a", "b") for i in range(30))]
    docs_df = make_df(
        spark, rows, "doc_id long, text string, digest string, found string"
    )
    assert as_multiset(
        drop_contaminated(docs_df, make_df(spark, items, ITEMS_SCHEMA), part_bytes=700)
    ) == as_multiset(clean_rows)
    assert {df.count() for df in materialized_dfs} == {1}
    assert not any("text" in df.columns for df in materialized_dfs)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs_df = make_df(
        spark,
        [(1, "q " + "x " * 19), (2, "q " + "x " * 20), (3, None)],
        "doc_id long, text string",
    )
    clean_df = drop_contaminated(docs_df, make_df(spark, [(1, "q")], ITEMS_SCHEMA))
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]
    assert get_executed_plan(clean_df).count("benchmark_matches(") == 1
    assert drop_contaminated(docs_df, make_df(spark, [], ITEMS_SCHEMA)).count() == 3
