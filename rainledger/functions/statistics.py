"""Means and distribution functions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commons Math ships with Spark, so its special functions can be called without leaving the JVM.
_SPECIAL_FUNCTIONS_PACKAGE = "org.apache.commons.math3.special"


def exact_mean(column: str) -> Column:
    """Return the mean of a decimal column as a double. The sum is exact, so the result is independent of row order."""
    return F.try_divide(F.sum(column).cast("double"), F.count(column))


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    all_non_null = F.forall(F.array(*double_args), lambda value: value.isNotNull())
    return F.when(
        all_non_null,
        F.reflect(
            F.lit(f"{_SPECIAL_FUNCTIONS_PACKAGE}.{class_name}"),
            F.lit(method),
            *double_args,
        ).cast("double"),
    )


def gamma_cdf(value: Column, shape: Column, scale: Column) -> Column:
    """Evaluate the gamma cumulative distribution function at ``value``, which must be non-negative."""
    return _call_special_function("Gamma", "regularizedGammaP", shape, value / scale)


def normal_quantile(probability: Column) -> Column:
    """Evaluate the inverse CDF of the standard normal distribution; infinite at 0 and 1."""
    return math.sqrt(2) * _call_special_function("Erf", "erfInv", 2 * probability - 1)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
