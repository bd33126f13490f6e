import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rainledger.llm import queries
from rainledger.llm.classifier import TrainingConfig, features, score, train_classifier
from tests.llm.corpus import (
    create_docs_df,
    edge_case_docs,
    generate_prose,
    read_table_rows,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id long, label int"


def test_predicts_held_out_labels(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in queries.quality_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= 0.9
        )


def test_single_example_weights_match_ftrl_update(spark):
    config = TrainingConfig(epochs=1, alpha=0.5, beta=1.0, l1=0.2, l2=0.1)
    weights = train_classifier(
        create_docs_df(spark, [(1, "a b")]),
        make_df(spark, [(1, 1)], LABELS_SCHEMA),
        config,
    )
    _, indices, values = features(pa.array(["a b"]))
    expected = [
        max(value / 2 - 0.2, 0) / ((1 + value / 2) / 0.5 + 0.1) for value in values
    ]
    assert weights[indices].tolist() == pytest.approx(expected, abs=1e-6)
    assert np.count_nonzero(weights) <= len(indices)


def test_features_are_independent_of_other_texts_in_batch():
    offsets, indices, values = features(pa.array(["b a", "a c", None, "c d"]))
    _, expected_indices, expected_values = features(pa.array(["a c"]))
    assert np.array_equal(indices[offsets[1] : offsets[2]], expected_indices)
    assert np.array_equal(values[offsets[1] : offsets[2]], expected_values)


def test_sharded_training_is_accurate_and_independent_of_partitioning(spark):
    docs_df = create_docs_df(
        spark, [(i, generate_prose(i, 30) + " spam" * (i % 2) * 3) for i in range(300)]
    )
    labels_df = make_df(spark, [(i, i % 2) for i in range(200)], LABELS_SCHEMA)
    weights, coalesced_weights = (
        train_classifier(df, labels_df, TrainingConfig(shard_examples=50))
        for df in (docs_df, docs_df.coalesce(1))
    )
    assert np.allclose(weights, coalesced_weights)
    scores_df = docs_df.filter("doc_id >= 200").select(
        "doc_id", score(spark.sparkContext.broadcast(weights), F.col("text"))
    )
    assert all(round(value) == doc_id % 2 for doc_id, value in scores_df.collect())


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1), (5, 0), (None, 1), (1, 0), (2, None), (7, 1), (9, 7), (404, 1)]],
)
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, labels):
    docs_df = create_docs_df(spark, edge_case_docs())
    weights = spark.sparkContext.broadcast(
        train_classifier(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    scores = [
        value for (value,) in docs_df.select(score(weights, F.col("text"))).collect()
    ]
    assert len(scores) == len(edge_case_docs())
    assert all(
        0 <= value <= 1 if labels else math.isclose(value, 0.5) for value in scores
    )
