"""Mix sources to target weights by upsampling or downsampling their documents, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.rows import broadcast_if_small, unique_column_name
from rainledger.llm.words import split_words
from rainledger.operators.series import with_running_sums
from rainledger.session import materialize

_RANDOM_BITS = 53


def _word_count() -> Column:
    return F.size(split_words(F.col("text"))).cast("long")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the word count (``source_size``) of each ``source``. Documents with a null source form their own group."""
    return materialize(
        docs.groupBy("source").agg(F.sum(_word_count()).alias("source_size"))
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, with nulls last.

    Source cardinality can be high (e.g. web domains), so each range partition is numbered in its own task.
    """
    sortable_df = sources.withColumns(
        {"unnamed": F.col("source").isNull(), "place": F.lit(1)}
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
        "weight"
    )
    return with_running_sums(sortable_df, [], ["unnamed", "source"], ["place"]).select(
        *sources.columns, weight
    )


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute each ``source``'s ``target`` word count and sampling ``rate`` from its ``source_size`` and ``weight``.

    ``budget`` times the total size is allocated by weight. Each target is capped at ``max_rate`` times its
    source's size, and the excess is redistributed by weight until no source exceeds its cap. A source with
    no words or no positive weight gets a zero target. Any budget beyond the sum of the caps is left unused.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_rate)
    sources = materialize(
        sources.select(
            "source", "source_size", F.greatest(weight, F.lit(0.0)).alias("weight")
        )
    )

    # Water-filling: raising the words per unit of weight caps more sources, which raises it again, until convergence.
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * words_per_weight
        totals = sources.agg(
            F.count_if(is_capped).alias("filled"),
            (
                F.sum("source_size") * float(budget)
                - F.sum(F.when(is_capped, cap).otherwise(0.0))
            ).alias("words"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if totals.filled == n_capped or not totals.weight:
            break
        words_per_weight = max(words_per_weight, totals.words / totals.weight)
        n_capped = totals.filled

    rate = F.when(
        F.col("source_size") > 0,
        F.least(
            weight * words_per_weight / F.col("source_size"), F.lit(float(max_rate))
        ),
    )
    target = F.least(weight * words_per_weight, cap)
    return sources.select(
        "source",
        "source_size",
        target.alias("target"),
        rate.otherwise(0.0).alias("rate"),
    )


def compute_cyclic_rates(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Compute sampling rates that preserve the corpus size, with weights assigned to sources round-robin."""
    return compute_sampling_rates(
        with_cyclic_weights(compute_source_sizes(docs), weights)
    )


def _with_sampling_plan(
    docs: DataFrame, rates: DataFrame, plan_col: str, seed: int
) -> DataFrame:
    """Add a struct column with the document's source statistics and its number of ``copies``."""
    source_stats = broadcast_if_small(
        rates.select(
            F.struct("source", "source_size", "target", "rate").alias(plan_col)
        )
    )
    joined_df = docs.join(
        source_stats, F.col("source").eqNullSafe(F.col(plan_col)["source"]), "left"
    )
    rate = F.coalesce(F.col(plan_col)["rate"], F.lit(0.0))
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _RANDOM_BITS
    ) / float(1 << _RANDOM_BITS)
    copies = F.floor(rate) + (uniform_draw < rate - F.floor(rate)).cast("long")
    return joined_df.withColumn(
        plan_col, F.struct(F.col(plan_col).alias("source"), copies.alias("copies"))
    )


def build_mixing_plan(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``source_size``, ``target`` and the ``copies`` that :func:`mix` emits."""
    plan_df = _with_sampling_plan(
        docs.select("doc_id", "text", "source"), rates, "plan", seed
    )
    plan_fields = ("plan.source.source_size", "plan.source.target", "plan.copies")
    return plan_df.select("doc_id", _word_count().alias("size"), *plan_fields)


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row floor(rate) times, plus once more with probability equal to the rate's fractional part.

    Sampling uses a hash of the seed, id and text, so it is deterministic across reruns, task retries and
    duplicate rows. Rows whose source has no rate are dropped. An appended column holds the zero-based copy index.
    It is named ``copy``, with underscores appended if the input already has a column of that name.
    """
    copy_col = unique_column_name(docs, "copy")
    plan_df = _with_sampling_plan(docs, rates, copy_col, seed)
    copies = F.col(copy_col)["copies"].cast("int")
    return plan_df.withColumn(
        copy_col, F.explode(F.when(copies > 0, F.sequence(F.lit(0), copies - 1)))
    )
