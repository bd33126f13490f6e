from collections import Counter

import pytest

from rainledger.llm.mixing import (
    compute_cyclic_rates,
    mix,
    build_mixing_plan,
    compute_sampling_rates,
    with_cyclic_weights,
)
from tests.llm.corpus import as_multiset, edge_case_docs, words
from tests.support import get_executed_plan, make_df, collect_tuples

DOCS_SCHEMA = "doc_id long, text string, source string"


def get_targets_by_source(spark, sources: list[tuple], **kwargs) -> dict:
    rates = compute_sampling_rates(
        make_df(spark, sources, "source string, source_size long, weight double"),
        **kwargs,
    )
    return dict(rates.select("source", "target").collect())


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "￮", "😀", None]
    weighted_df = with_cyclic_weights(
        make_df(spark, [(name,) for name in reversed(names)], "source string"),
        (5, 2, 1),
    )
    assert dict(weighted_df.collect()) == dict(zip(names, [5, 2, 1, 5, 2, 1, 5, 2]))


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sources = [
        ("a", 10, 5.0),
        ("b", 100, 2.0),
        ("c", 445, 1.0),
        ("d", 445, 3.0),
        (None, 0, 5.0),
    ]
    assert get_targets_by_source(spark, sources) == pytest.approx(
        {"a": 30, "b": 300, "c": 167.5, "d": 502.5, None: 0}
    )


def test_budget_exceeding_all_caps_is_left_unallocated(spark):
    assert get_targets_by_source(
        spark, [("a", 10, 1.0), ("b", 20, None), ("c", 5, -1.0)], budget=9
    ) == {"a": 30, "b": 0, "c": 0}


def test_copy_counts_round_rate_up_or_down_and_meet_target_size(spark):
    rows = [
        (i, "w " * (5 + i % 7), "abbbcccccccccccccccc"[i % 20]) for i in range(20_000)
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    plan = build_mixing_plan(docs, compute_cyclic_rates(docs, (5, 1, 2))).collect()
    sampled_size_by_target = Counter()
    for row in plan:
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
        sampled_size_by_target[row.target] += row.size * row.copies
    assert list(sampled_size_by_target.values()) == pytest.approx(
        list(sampled_size_by_target), rel=0.02
    )


def test_mix_emits_planned_copies_regardless_of_partitioning(spark):
    rows = [
        (doc_id, text, ["a", "b", None][i % 3])
        for i, (doc_id, text) in enumerate(edge_case_docs())
    ]
    docs = make_df(spark, rows, DOCS_SCHEMA)
    rates = compute_cyclic_rates(docs, (5, 2, 1))
    plan = build_mixing_plan(docs, rates)
    assert as_multiset(plan.select("doc_id", "size")) == as_multiset(
        (doc_id, len(words(text))) for doc_id, text, _ in rows
    )
    expected = [
        (doc_id, copy)
        for doc_id, copies in collect_tuples(plan.select("doc_id", "copies"))
        for copy in range(copies)
    ]
    mixed_df = mix(docs.repartition(5), rates)
    assert as_multiset(mixed_df.select("doc_id", "copy")) == as_multiset(expected)
    assert "Python" not in get_executed_plan(mixed_df)
