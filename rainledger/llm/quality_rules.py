"""Reject documents by fixed rules and as robust outliers among their language and source.

Only built-in functions are used. The text is read once, and all later steps work on a few numbers per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.covariance import compute_robust_distances
from rainledger.llm.rows import (
    bind_once,
    broadcast_if_small,
    row_key,
    unique_column_name,
)
from rainledger.llm.words import WORD_PATTERN, split_words
from rainledger.session import materialize

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Transforms that make the statistics independent of a text's length and roughly symmetric, each with the
# spread below which a difference says nothing about quality.
_FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.08,
    "ln(n_distinct_words + 2) / ln(n_words + 2)": 0.025,
    "sqrt(n_symbols / (word_chars + 1))": 0.04,
    "sqrt(n_capitals / (word_chars + 1))": 0.06,
    "n_dup_lines / (n_lines + 1)": 0.1,
    "n_repeat_words / (n_words + 1)": 0.1,
}


def _count_repeated_words_exact(words: Column, starts: Column) -> Column:
    """Sort the windows so that equal ones are neighbours, then add up what the repeated ones cover."""

    def window_at(start: Column) -> Column:
        return F.struct(
            F.array_join(F.slice(words, start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return window["words"].isin(
                F.get(windows, at - 1)["words"], F.get(windows, at + 1)["words"]
            )

        return F.sort_array(F.filter(windows, has_twin)["start"])

    def coverage(found: Column) -> Column:
        steps = F.transform(
            found,
            lambda start, at: F.least(
                F.get(found, at + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return bind_once(
        bind_once(F.sort_array(F.transform(starts, window_at)), repeated_starts),
        coverage,
    )


def _count_repeated_words(words: Column) -> Column:
    """Words in windows that the text has twice. Hashes clear most texts; the others are compared exactly."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(1))
    )
    hashes = bind_once(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashed: F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashed, start, REPEAT_WINDOW))
        ),
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(starts),
        _count_repeated_words_exact(words, starts),
    ).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of counts that describe a text. All are zero for a null or empty one."""
    text = F.coalesce(text, F.lit(""))

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    worded_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(worded_lines, lambda lines: counted(words, lines)),
    )


def evaluate_quality(docs: DataFrame, max_distance: float = 6.0) -> DataFrame:
    """Each row's ``doc_id``, ``key`` and statistics, and whether it is ``kept``.

    A text has ``base_failed`` if it is too short or too repetitive, which covers null and empty ones. The
    others, copies counted once, shape an estimate for each ``lang`` and ``source`` (null is a value), and
    are kept within ``max_distance`` of it. The ``distance`` of a failed text is null. The default is far
    beyond the usual chi-square cut, because the statistics of good text have long tails.
    """
    counts = text_statistics(F.col("text")).alias("counts")
    described = materialize(
        docs.select(row_key(docs).alias("key"), "lang", "source", counts)
    )
    described = described.select("key.doc_id", "key", "lang", "source", "counts.*")
    failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    passed = described.filter(~failed).withColumn(
        "vector", F.array(*map(F.expr, _FEATURES))
    )
    measured = compute_robust_distances(
        passed, ["lang", "source"], list(_FEATURES.values())
    ).drop("vector")
    judged = measured.unionByName(described.filter(failed), allowMissingColumns=True)
    return judged.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("distance") <= max_distance)}
    )


def drop_low_quality(docs: DataFrame, max_distance: float = 6.0) -> DataFrame:
    """The rows that :func:`judge_quality` keeps."""
    key = unique_column_name(docs, "key")
    rejected = materialize(
        evaluate_quality(docs, max_distance)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key))
    )
    return (
        docs.withColumn(key, row_key(docs))
        .join(broadcast_if_small(rejected), key, "left_anti")
        .drop(key)
    )
