import numpy as np
import pytest

from rainledger.llm import queries
from rainledger.llm.covariance import compute_robust_distances
from rainledger.llm.quality_rules import drop_low_quality, evaluate_quality
from tests.llm import brute_force
from tests.llm.corpus import as_multiset, generate_prose, read_table_rows
from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force_on_stored_edge_case_and_boundary_rows(
    spark, corpus
):
    repeated_text = f"{generate_prose(1, 15)} | {generate_prose(1, 15)}"
    boundary_texts = [
        generate_prose(1, 19),
        generate_prose(1, 20),
        f"{repeated_text} {generate_prose(2, 69)}",
        f"{repeated_text} {generate_prose(2, 68)}",
        "a " * 8,
        "a " * 9,
    ]
    docs = [*corpus, *enumerate([*boundary_texts, "a\na\n \n \na \n\n\na"])]
    evaluated_df = evaluate_quality(
        make_df(spark, [(*doc, None, None) for doc in docs], DOCS_SCHEMA)
    )
    assert as_multiset(evaluated_df.select("doc_id", *COUNT_COLUMNS)) == as_multiset(
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text in docs
    )
    assert evaluated_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_distances_are_robust_to_twenty_percent_outliers(spark):
    rng, rows, true_distances = np.random.default_rng(0), [], []
    for group, centre, mixing_matrix in [
        ("a", [0, 0], [[1, 0], [0.9, 0.3]]),
        (None, [4, -3], [[2, 0], [-1, 1]]),
    ]:
        whitened = np.concatenate(
            [rng.normal(size=(8_000, 2)), rng.normal([0, 9], 0.3, size=(2_000, 2))]
        )
        rows += [
            (group, vector.tolist())
            for vector in whitened @ np.transpose(mixing_matrix) + centre
        ]
        true_distances += np.linalg.norm(whitened, axis=1).tolist()
    vectors_df = make_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "at int, group string, vector array<double>",
    )
    actual = (
        compute_robust_distances(vectors_df, ["group"], [0.01, 0.01], prior_rows=1)
        .orderBy("at")
        .collect()
    )
    assert [row.distance for row in actual] == pytest.approx(
        true_distances, rel=0.25, abs=0.15
    )


def test_quality_is_evaluated_per_language_and_source(spark):
    def make_tabular_text(seed: int) -> str:
        return generate_prose(seed, 80).replace(" ", " | ")

    rows = [(doc_id, generate_prose(doc_id, 80), "en", "news") for doc_id in range(300)]
    rows += [
        (doc_id, make_tabular_text(doc_id), "en", "tables")
        for doc_id in range(300, 500)
    ]
    filtered_df = drop_low_quality(
        make_df(spark, [*rows, (-1, make_tabular_text(-1), "en", "news")], DOCS_SCHEMA)
    )
    assert as_multiset(filtered_df) == as_multiset(rows)


def test_duplicate_heavy_source_keeps_its_unique_documents(spark):
    rows = [
        (doc_id, generate_prose(doc_id if doc_id < 50 else 0, 200), "en", "news")
        for doc_id in range(500)
    ]
    assert drop_low_quality(make_df(spark, rows, DOCS_SCHEMA)).count() == len(rows)


def make_symbol_heavy_text(seed: int, num_words: int) -> str:
    # Synthetic text, deliberately corrupted.
    return " ".join(
        word + "#" * (i % 3 == 0)
        for i, word in enumerate(generate_prose(seed, num_words).split())
    )


@pytest.mark.parametrize("copies", [105, 1_890], ids=["a third", "nine tenths"])
def test_low_quality_duplicates_are_rejected_without_affecting_distances(spark, copies):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 80 + doc_id), "en", "news")
        for doc_id in range(200)
    ]
    low_quality_rows = [
        (doc_id, make_symbol_heavy_text(doc_id, doc_id), "en", "news")
        for doc_id in range(200, 210)
    ]
    duplicate_rows = [(1_000 + i, *low_quality_rows[0][1:]) for i in range(copies)]
    baseline_distances = {
        row.doc_id: row.distance
        for row in evaluate_quality(
            make_df(spark, clean_rows + low_quality_rows, DOCS_SCHEMA)
        ).collect()
    }
    evaluated_rows = evaluate_quality(
        make_df(spark, clean_rows + low_quality_rows + duplicate_rows, DOCS_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in evaluated_rows if row.kept) == list(range(200))
    expected = baseline_distances | {
        doc_id: baseline_distances[200] for doc_id, *_ in duplicate_rows
    }
    assert {row.doc_id: row.distance for row in evaluated_rows} == pytest.approx(
        expected
    )


def test_low_quality_near_duplicates_are_rejected_when_one_third_of_source(spark):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 80 + doc_id), "en", "news")
        for doc_id in range(200)
    ]
    low_quality_rows = [
        (doc_id, make_symbol_heavy_text(0, doc_id), "en", "news")
        for doc_id in range(200, 300)
    ]
    assert as_multiset(
        drop_low_quality(make_df(spark, clean_rows + low_quality_rows, DOCS_SCHEMA))
    ) == as_multiset(clean_rows)


def test_quality_verdicts_agree_with_held_out_labels(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_verdicts(spark, data_dir).filter("NOT base_failed").collect()
    pass_rates = {
        label: np.mean([row.kept for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    }
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
