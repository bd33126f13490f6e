"""Minimum covariance determinant estimates for every group of a table, in built-in functions only.

The estimate is the mean and covariance of the most concentrated share of a group's rows, found by the
concentration steps of Rousseeuw and Van Driessen (1999): measure every row against the current estimate,
refit on the nearest share, and repeat while the determinant moves. All groups step together.

A step sorts nothing. Rows are summed by group and narrow band of distance before the shuffle, and the
band on the edge of the share counts in part. A group of any size therefore shrinks to a few hundred rows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainledger.llm.rows import fits_broadcast
from rainledger.operators.frames import null_safe_join
from rainledger.session import materialize

_BINS_PER_DOUBLING = 16
_NORMAL_QUARTILE = 0.6745


def _chi_square_cdf(value: float, degrees: int) -> float:
    shape, half = degrees / 2, value / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(200)
    )


def _consistency_factor(support: float, size: int) -> float:
    """How much wider a normal distribution is, in variance, than its innermost share."""
    low, high = 0.0, 100.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high) if _chi_square_cdf(middle, size) < support else (low, middle)
        )
    return support / _chi_square_cdf(high, size + 2)


def _lower_triangle(size: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(size) for j in range(i + 1)]


def _cholesky_exprs(size: int) -> list[str]:
    """Expressions for the lower factor ``l`` of the matrix ``cov``; each refers to those before it."""
    factor = []
    for i, j in _lower_triangle(size):
        rest = " - ".join([f"cov{i}_{j}", *(f"l{i}_{k} * l{j}_{k}" for k in range(j))])
        factor.append(
            f"sqrt({rest}) AS l{i}_{j}"
            if i == j
            else f"({rest}) / l{j}_{j} AS l{i}_{j}"
        )
    return factor


def _with_mahalanobis_distance(
    rows: DataFrame, estimates: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Add the Mahalanobis ``distance``, by forward substitution through the group's Cholesky factor."""
    whitened = [
        f"({' - '.join([f'vector[{i}]', f'mean{i}', *(f'l{i}_{k} * z{k}' for k in range(i))])}) / l{i}_{i} AS z{i}"
        for i in range(size)
    ]
    distance = F.expr(f"sqrt({' + '.join(f'z{i} * z{i}' for i in range(size))})").alias(
        "distance"
    )
    return (
        null_safe_join(rows, estimates, keys)
        .selectExpr("*", *whitened)
        .select(*rows.columns, distance)
    )


def _compute_support_moments(
    measured: DataFrame, keys: Sequence[str], size: int, support: float
) -> DataFrame:
    """The number ``n``, sums ``s`` and sums of products ``p`` of each group's nearest share of rows."""
    terms = {"n": "1D", **{f"s{i}": f"vector[{i}]" for i in range(size)}}
    terms |= {
        f"p{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in _lower_triangle(size)
    }
    band = F.floor(_BINS_PER_DOUBLING * F.log2(F.col("distance") + 0.01)).alias("band")
    bands = measured.groupBy(*keys, band).agg(
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
    )
    group = Window.partitionBy(*keys)
    beyond = F.sum("n").over(group.orderBy("band")) - support * F.sum("n").over(group)
    shares = bands.withColumn(
        "share", F.greatest(F.lit(0.0), F.least(F.lit(1.0), 1 - beyond / F.col("n")))
    )
    return shares.groupBy(*keys).agg(
        *(F.expr(f"sum(share * {name}) AS {name}") for name in terms)
    )


def _estimate_pooled_prior(
    rows: DataFrame, size: int
) -> tuple[list[float], list[float]]:
    """Each coordinate's median, and its variance as judged by the nearer quartile, over all rows."""
    rounded = (F.round(F.col("vector")[i], 3) for i in range(size))
    quartiles = rows.agg(
        *(F.percentile(values, [0.25, 0.5, 0.75]) for values in rounded)
    ).first()
    quartiles = [found or (0.0, 0.0, 0.0) for found in quartiles]
    spreads = (
        min(median - low, high - median) / _NORMAL_QUARTILE
        for low, median, high in quartiles
    )
    return [median for _, median, _ in quartiles], [spread**2 for spread in spreads]


def compute_robust_distances(
    rows: DataFrame,
    keys: Sequence[str],
    least_spreads: Sequence[float],
    support: float = 0.5,
    prior_rows: float = 20.0,
    tolerance: float = 0.02,
    max_steps: int = 20,
) -> DataFrame:
    """Add the ``distance`` of each row's ``vector`` from the concentrated ``support`` share of its group.

    Every row is measured, but equal vectors count once in an estimate, so no number of copies can pull it
    their way. A support of one half withstands the largest share of outliers that differ from each other.

    ``rows`` should be stored, since it is read twice. Null keys form groups like any other. The
    estimate is regularised in two ways (Boudt et al., 2020), so that it exists for any group:

    * ``least_spreads`` are standard deviations added to the coordinates, so one that is constant within a
      group, or a group full of copies, cannot make every small difference look huge.
    * ``prior_rows`` rows' worth of the whole table's medians and spreads join each group. A small group
      leans on them, and a large one does not notice.

    Steps end once no group's log determinant moves by more than ``tolerance``, or after ``max_steps``.
    """
    size = len(least_spreads)
    pairs = _lower_triangle(size)
    points = materialize(rows.select(*keys, "vector").distinct())
    centre, variances = _estimate_pooled_prior(points.select("vector").distinct(), size)
    widening = _consistency_factor(support, size)

    def estimated(moments: DataFrame) -> DataFrame:
        means = [
            f"(s{i} + {prior_rows * centre[i]}D) / (n + {prior_rows}D) AS mean{i}"
            for i in range(size)
        ]
        covariances = [
            f"{widening}D * ((p{i}_{j} + {prior_rows * (centre[i] * centre[j] + (i == j) * variances[i])}D)"
            f" / (n + {prior_rows}D) - mean{i} * mean{j}) + {(i == j) * least_spreads[i] ** 2}D AS cov{i}_{j}"
            for i, j in pairs
        ]
        log_determinant = f"2 * ({' + '.join(f'ln(l{i}_{i})' for i in range(size))}) AS log_determinant"
        fitted = moments.selectExpr(
            *keys, *means, *covariances, *_cholesky_exprs(size), log_determinant
        )
        return materialize(fitted.drop(*(f"cov{i}_{j}" for i, j in pairs)))

    sums = ["n", *(f"s{i}" for i in range(size)), *(f"p{i}_{j}" for i, j in pairs)]
    estimates = estimated(
        points.select(*keys)
        .distinct()
        .selectExpr("*", *(f"0D AS {name}" for name in sums))
    )
    share_out = F.broadcast if fits_broadcast(estimates) else lambda frame: frame
    for _ in range(max_steps):
        before = estimates.select(*keys, F.col("log_determinant").alias("before"))
        measured = _with_mahalanobis_distance(points, share_out(estimates), keys, size)
        estimates = estimated(_compute_support_moments(measured, keys, size, support))
        moves = null_safe_join(estimates, share_out(before), keys).selectExpr(
            "max(abs(log_determinant - before))"
        )
        if (moves.first()[0] or 0) <= tolerance:
            break
    return _with_mahalanobis_distance(rows, share_out(estimates), keys, size)
