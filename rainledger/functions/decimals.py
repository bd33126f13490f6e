"""Exact fixed-point arithmetic, built as SQL strings so that views and DataFrames share one definition.

Numbers are rounded half away from zero from their shortest decimal representation, so 1.005 becomes 1.01.
A cast to decimal does this by formatting and re-parsing each double, which dominates the cost of a bronze scan.
These expressions produce the same values with a few floating-point operations.
"""

from decimal import Decimal

from rainledger.schema import DecimalField


def _quantum(scale: int) -> Decimal:
    return Decimal(1).scaleb(-scale)


def _overflow_limit(field: DecimalField) -> str:
    return f"{10 ** (field.precision - field.scale) - _quantum(field.scale) / 2}D"


def fits_sql(field: DecimalField) -> str:
    """Return a SQL predicate that is true if the value fits the decimal type; never true for null or NaN."""
    return f"abs({field.raw}) < {_overflow_limit(field)}"


def overflows_sql(field: DecimalField) -> str:
    """Return a SQL predicate that is true if the value overflows the decimal type; false for null and NaN."""
    return f"(abs(nanvl({field.raw}, 0D)) >= {_overflow_limit(field)}) IS TRUE"


def _round_to_unscaled_sql(field: DecimalField) -> str:
    # Round to the nearest half unit. An even number of half units gives the result directly. An odd number
    # is a midpoint, and dividing it back yields exactly the double that its decimal representation parses to.
    # Round toward the side of that midpoint the value lies on, or away from zero if the two are equal.
    value = field.raw
    half_unit_factor = 2 * 10**field.scale
    half_units = f"rint({value} * {half_unit_factor}D)"
    residual_sign = f"signum({value} - {half_units} / {half_unit_factor}D)"
    return f"floor(({half_units} + 1D + {residual_sign} * 0.5D + signum({value}) * 0.25D) * 0.5D)"


def _guard_overflow_sql(field: DecimalField, result_sql: str, strict: bool) -> str:
    error_clause = f"WHEN {overflows_sql(field)} THEN raise_error('{field.raw} overflows {field.sql_type}')"
    case_sql = f"CASE WHEN {fits_sql(field)} THEN {result_sql} {error_clause if strict else ''} END"
    # Repeating the expression makes Spark's codegen extract it into a separate method. Inlining a dozen of
    # these produces a method too large for the JVM to JIT-compile, and the scan runs ten times slower.
    return f"greatest({case_sql}, {case_sql})"


def unscaled_value_sql(field: DecimalField) -> str:
    """Return SQL for the rounded value as an unscaled bigint. NaN becomes null; overflow raises an error."""
    return _guard_overflow_sql(field, _round_to_unscaled_sql(field), strict=True)


def decimal_sql(field: DecimalField, strict: bool = True) -> str:
    """Return SQL for the rounded decimal. NaN becomes null; overflow raises if ``strict`` and is null otherwise."""
    # An interval in seconds is the only type that Spark casts to a scaled decimal without a BigDecimal.
    interval_sql = (
        f"{_round_to_unscaled_sql(field)} * INTERVAL '{_quantum(field.scale):f}' SECOND"
    )
    return _guard_overflow_sql(
        field, f"CAST({interval_sql} AS {field.sql_type})", strict
    )


def rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Return SQL for integer division by a positive divisor, rounded half away from zero. Null for a zero divisor."""
    return f"(2 * {dividend} + IF({dividend} < 0, -1, 1) * {divisor}) DIV nullif(2 * {divisor}, 0)"


def from_unscaled_sql(unscaled: str, precision: int, scale: int) -> str:
    """Return SQL that converts an unscaled integer to a decimal with the given precision and scale."""
    return f"CAST(({unscaled}) * {_quantum(scale):f}BD AS decimal({precision},{scale}))"
