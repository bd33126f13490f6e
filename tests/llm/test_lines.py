import numpy as np
import pytest

from rainledger.llm.lines import (
    LineDedupConfig,
    drop_duplicate_lines,
    duplicate_line_report,
)
from rainledger.llm.perfect_hash import PerfectHash
from tests.llm import brute_force
from tests.llm.corpus import as_multiset, create_docs_df
from tests.support import get_executed_plan

PARAMETRIZE_JOIN_STRATEGIES = pytest.mark.parametrize(
    "rule",
    [LineDedupConfig(shard_lines=7), LineDedupConfig(shard_lines=7, broadcast_bytes=0)],
)


@pytest.mark.parametrize("size", [0, 1, 64, 50_000])
def test_hash_is_minimal_and_perfect_when_keys_share_high_bits(size):
    high = np.zeros(size, np.int64)
    low = np.arange(size) - size // 2
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.slots(high, low)) == list(range(size))
    assert 64 * len(perfect_hash.bits) <= 4 * size + 512


@PARAMETRIZE_JOIN_STRATEGIES
def test_matches_brute_force_on_dataset_and_edge_cases(spark, corpus, rule):
    assert as_multiset(
        duplicate_line_report(create_docs_df(spark, corpus), rule)
    ) == as_multiset(brute_force.shared_lines(corpus))


@PARAMETRIZE_JOIN_STRATEGIES
def test_deduplication_requires_twenty_code_points_and_three_doc_ids(spark, rule):
    long_line = "a" * 19 + "😀"
    short_line = "é" * 19
    rare_line = "b" * 30
    docs = [
        (
            1,
            f"\t{long_line.upper()} \r\n{short_line}\n{rare_line}\n{rare_line}\n{long_line}",
        ),
        (2, f"{long_line}\n{short_line}\n{rare_line}"),
        (3, f"{long_line}\n{short_line}\n{long_line}"),
        (None, long_line),
    ]
    deduplicated = dict(
        drop_duplicate_lines(create_docs_df(spark, docs), rule).collect()
    )
    assert deduplicated == {
        1: f"{short_line}\n{rare_line}\n{rare_line}",
        2: f"{short_line}\n{rare_line}",
        3: docs[2][1],
        None: "",
    }


def test_small_index_is_probed_once_without_join_or_shuffle(spark, data_dir):
    plan = get_executed_plan(
        duplicate_line_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert (
        "Join" not in plan
        and "Exchange" not in plan
        and plan.count("dropped_lines(") == 1
    )
