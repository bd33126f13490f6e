import random

import pytest
from pyspark.sql import functions as F

from rainledger.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpus import as_multiset, create_docs_df, generate_prose
from tests.support import make_df, collect_tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_matches_brute_force_on_stored_and_edge_case_rows(spark, corpus):
    expected = [
        (doc_id, to_signed_int64(fingerprint), group)
        for doc_id, fingerprint, group in brute_force.near_duplicate_groups(corpus)
    ]
    assert as_multiset(
        find_near_duplicate_groups(create_docs_df(spark, corpus))
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_size"),
    [(2, 4, 128), (2, 8, 2), (3, 16, 500), (0, 4, 128)],
)
def test_clustering_matches_brute_force_on_chains_and_dense_clusters(
    spark, distance, segment_bits, cell_size
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    for _ in range(300):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints_df = make_df(
        spark,
        [
            (doc_id, to_signed_int64(fingerprint))
            for doc_id, fingerprint in enumerate(fingerprints)
        ],
        "doc_id long, fingerprint long",
    )
    clustered_df = cluster_fingerprints(
        fingerprints_df.withColumn("key", F.struct("doc_id")),
        distance,
        segment_bits,
        cell_size,
    )
    components = brute_force.simhash_components(set(fingerprints), distance)
    expected = [
        (doc_id, min(map(fingerprints.index, components[fingerprint])))
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert as_multiset(clustered_df.select("doc_id", "leader.doc_id")) == as_multiset(
        expected
    )


def test_keeps_exactly_one_row_per_near_duplicate_group(spark):
    first, second, third = (generate_prose(seed, 50) for seed in range(3))
    docs = [
        (2, first),
        (2, first),
        (3, first),
        (None, first),
        (4, second),
        (4, f" {second}"),
        (None, third),
    ]
    deduplicated_rows = collect_tuples(
        drop_near_duplicates(
            create_docs_df(spark, [*docs, (None, third), (9, ""), (8, None)])
        )
    )
    assert as_multiset(
        (doc_id, text and text.strip()) for doc_id, text in deduplicated_rows
    ) == as_multiset([(2, first), (4, second), (None, third), (8, None)])
