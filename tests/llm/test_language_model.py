import functools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rainledger.llm.language_model import score_texts
from tests.llm.corpus import (
    create_docs_df,
    ascii_lower,
    edge_case_docs,
    generate_prose,
    words,
)


def bits_with_context(text: str | None, depth: int):
    """Yield (preceding bits of the byte, previous ``depth`` bytes in reverse order, bit) for each bit of a text."""
    data = b"\xfe" * depth + " ".join(words(ascii_lower(text))).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        yield from (
            (bits[:bit_index], data[pos - depth : pos][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


def reference_ctw_scorer(texts: list[str | None], depth: int):
    """Build a textbook context tree weighting (CTW) scorer.

    A bit's probability is the ratio of the root's weighted probability after and before observing it.
    """
    counts = defaultdict(lambda: [0, 0])
    kt_log_probs = Counter()
    children = defaultdict(set)
    for prefix, context, bit in (
        decision for text in texts for decision in bits_with_context(text, depth)
    ):
        for order in range(depth + 1):
            node = prefix, context[:order]
            kt_log_probs[node] += math.log(
                (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
            )
            counts[node][bit] += 1
            children[node].add(context[: order + 1])

    def log_mean_exp(a: float, b: float) -> float:
        return max(a, b) + math.log((1 + math.exp(-abs(a - b))) / 2)

    @functools.cache
    def weighted_log_prob(
        prefix: str, context: bytes, observation: tuple[bytes, int] | None = None
    ) -> float:
        node = prefix, context
        node_log_prob = kt_log_probs[node] + (
            math.log((counts[node][observation[1]] + 0.5) / (sum(counts[node]) + 1))
            if observation
            else 0
        )
        if len(context) == depth:
            return node_log_prob
        path = {observation[0][: len(context) + 1]} if observation else set()
        return log_mean_exp(
            node_log_prob,
            sum(
                weighted_log_prob(prefix, child, observation if child in path else None)
                for child in children[node] | path
            ),
        )

    def score(text: str | None) -> float:
        decisions = bits_with_context(text, depth)
        return sum(
            weighted_log_prob(prefix, b"", (context, bit))
            - weighted_log_prob(prefix, b"")
            for prefix, context, bit in decisions
        )

    return lambda text: score(text) / math.log(10)


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 100), (6, 10**6)])
def test_scores_match_reference_ctw(spark, depth, broadcast_keys):
    docs = list(
        enumerate(
            [
                None,
                "",
                "A\x00 \t😀",
                *(generate_prose(seed, 30) for seed in range(9)),
                "unseen Bytes!",
                "",
            ]
        )
    )
    scored_df = score_texts(
        create_docs_df(spark, docs), F.col("doc_id") < 10, depth, broadcast_keys
    )
    reference_score = reference_ctw_scorer([text for _, text in docs[:10]], depth)
    assert dict(scored_df.select("doc_id", "score").collect()) == pytest.approx(
        {doc_id: reference_score(text) for doc_id, text in docs}
    )


def test_unigram_baseline_matches_brute_force_on_dataset_and_edge_cases(spark, corpus):
    tokenized_docs = [[*words(ascii_lower(text)), None] for _, text in corpus]
    training_docs = (
        tokens
        for (doc_id, _), tokens in zip(corpus, tokenized_docs)
        if doc_id is not None and doc_id % 3 != 0
    )
    counts = Counter(token for tokens in training_docs for token in tokens)
    total = counts.total()
    expected = [
        (
            (str(doc_id), len(tokens), sum(token in counts for token in tokens), total),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, _), tokens in zip(corpus, tokenized_docs)
    ]
    rows = score_texts(
        create_docs_df(spark, corpus), F.col("doc_id") % 3 != 0, broadcast_keys=5_000
    ).collect()
    actual = [
        ((str(row.doc_id), row.n_tokens, row.n_known, row.train_tokens), row.base_score)
        for row in rows
    ]
    assert sorted(actual) == [
        (stats, pytest.approx(score)) for stats, score in sorted(expected)
    ]


def test_held_out_prose_has_lower_bits_per_byte_than_shuffled_text(spark):
    held_out = generate_prose(999, 200)
    # Synthetic text, deliberately corrupted by shuffling its characters.
    shuffled = "".join(random.Random(0).sample(held_out, len(held_out)))
    docs = [
        *((seed, generate_prose(seed, 200)) for seed in range(50)),
        (-1, held_out),
        (-2, shuffled),
    ]
    bits_per_byte = dict(
        score_texts(create_docs_df(spark, docs), F.col("doc_id") >= 0)
        .select("doc_id", "bits_per_byte")
        .collect()
    )
    assert bits_per_byte[-1] < 2.2 and bits_per_byte[-2] > 6


def test_untrained_model_scores_eight_bits_per_byte(spark):
    rows = score_texts(create_docs_df(spark, edge_case_docs()), F.lit(False)).collect()
    assert [(row.bits_per_byte, row.base_score) for row in rows] == [
        pytest.approx((8, 0))
    ] * len(edge_case_docs())
