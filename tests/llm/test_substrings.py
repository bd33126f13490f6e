import random

import numpy as np
import pyarrow as pa
import pytest

from rainledger.llm.lempel_ziv import ReferenceIndex, find_long_factors
from rainledger.llm.substrings import remove_repeated_passages
from rainledger.llm.words import Words
from tests.llm import brute_force
from tests.llm.corpus import as_multiset, create_docs_df, generate_prose
from tests.support import get_executed_plan


def factors(
    text: str, reference_blocks: dict[int, str], window: int
) -> list[tuple[int, int]]:
    target = Words.of(pa.array([text]))
    index = ReferenceIndex(
        Words.of(pa.array(reference_blocks.values())),
        np.array(list(reference_blocks)),
        target,
        window,
    )
    return list(find_long_factors(target, np.array([50]), index))


def test_factorization_uses_longest_match_and_ignores_later_documents():
    assert factors(
        "a b c d e f", {1: "a b c x", 2: "y a b c d e", 50: "a b c d e f"}, 3
    ) == [(0, 5)]


def test_finds_window_spanning_factor_boundary():
    assert factors("a b c d e z", {1: "a b c d", 2: "c d e"}, 3) == [(0, 4), (2, 5)]


def test_matches_brute_force_on_stored_and_edge_case_rows(spark, corpus):
    result = remove_repeated_passages(
        create_docs_df(spark, corpus), batch_bytes=100_000
    )
    assert as_multiset(result) == as_multiset(brute_force.repeated_passages(corpus))


@pytest.mark.parametrize("window", [1, 5, 13])
def test_matches_brute_force_on_heavily_overlapping_passages(spark, window):
    rng = random.Random(window)
    docs = [
        (rng.randrange(90), " ".join(rng.choices("ab", k=rng.randrange(200))))
        for _ in range(100)
    ]
    result = remove_repeated_passages(
        create_docs_df(spark, docs), window, batch_bytes=2_000
    )
    assert as_multiset(result) == as_multiset(
        brute_force.repeated_passages(docs, window)
    )


def test_removes_repeated_passages_of_thirteen_words_but_not_twelve(spark):
    passage = generate_prose(1, 13).split()
    docs = [
        (1, " ".join(passage)),
        (2, " ".join(["x", *passage[:12], "y"])),
        (3, "\n".join(["z", *passage, "y"])),
    ]
    result = remove_repeated_passages(create_docs_df(spark, docs))
    assert dict(result.select("doc_id", "text").collect()) == {
        1: docs[0][1],
        2: docs[1][1],
        3: "z y",
    }


def test_duplicate_rows_exceeding_batch_size_are_preserved(spark):
    docs = [(1, generate_prose(1, 20)), *[(2, generate_prose(1, 30))] * 500]
    result = remove_repeated_passages(create_docs_df(spark, docs), batch_bytes=1_000)
    assert as_multiset(result) == as_multiset(brute_force.repeated_passages(docs))


def test_executed_plan_has_single_file_scan(spark, data_dir):
    plan = get_executed_plan(
        remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1
