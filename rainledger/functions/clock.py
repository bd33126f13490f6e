"""Date and wall-clock time expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts also accept bare years, zone suffixes and padding, so the format is validated first.
_DATE_PATTERN = r"^\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d(?::\d\d)?\z"
_WHOLE_HOUR_PATTERN = _DATE_PATTERN + r"[T ]\d\d:00(?::00)?\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000


def try_local_time_sql(column: str) -> str:
    """Return SQL parsing ``YYYY-MM-DDTHH:MM`` as ``timestamp_ntz``, or null. Allows seconds and a space for T."""
    return f"CASE WHEN {column} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({column} AS timestamp_ntz) END"


def local_time_sql(column: str) -> str:
    """Like :func:`try_local_time_sql`, but unparseable input fails the job."""
    return f"coalesce({try_local_time_sql(column)}, raise_error(concat('Unreadable time: ', {column})))"


def is_whole_hour(column: str) -> Column:
    """Check whether a string column holds a valid timestamp that falls on the hour."""
    return F.expr(
        f"{column} RLIKE r'{_WHOLE_HOUR_PATTERN}' AND try_cast({column} AS timestamp_ntz) IS NOT NULL"
    )


def try_iso_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date, returning null for other formats and invalid dates."""
    return F.when(
        text.rlike(_DATE_PATTERN + r"\z") & ~text.startswith("0000"),
        text.try_cast("date"),
    )


def hour_number(time_col: str) -> Column:
    """Return wall-clock hours since 1970, so that consecutive hours map to consecutive integers."""
    # timestampdiff would convert through the session time zone and lose the hour skipped by daylight saving.
    return F.expr(f"unix_date(CAST({time_col} AS date)) * 24L + hour({time_col})")


def from_hour_number(hours: Column) -> Column:
    """Convert the result of :func:`hour_number` back to a timestamp."""
    return F.timestamp_add("HOUR", hours, F.expr(_EPOCH))


def month_start(time_col: str) -> Column:
    """Truncate a date or wall-clock timestamp column to the first day of the month."""
    return F.trunc(F.col(time_col).cast("date"), "month")


def month_number(date_col: str) -> Column:
    """Return months since year zero, so that consecutive months map to consecutive integers."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_key(time_col: str) -> Column:
    """Format a date or wall-clock timestamp column as ``YYYY-MM``."""
    return F.substring(F.col(time_col).cast("date").cast("string"), 1, 7)


def quarter_key(time_col: str) -> Column:
    """Format a date or wall-clock timestamp column as ``YYYY-Qn``."""
    date = F.col(time_col).cast("date")
    return F.concat(
        F.year(date).cast("string"), F.lit("-Q"), F.quarter(date).cast("string")
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(24 * MICROS_PER_HOUR)
    return F.date_from_unix_date(
        F.call_function(
            "div", micros - F.pmod(micros, micros_per_day), micros_per_day
        ).cast("int")
    )


def monthly_chunks(start_date: Column, end_date: Column) -> Column:
    """Split an inclusive date range into an array of month-long ``(start_date, end_date)`` chunks.

    Each chunk starts one month after the previous one, clamped to the end of the month. The clamped day
    carries over to later chunks: 31 January, 29 February, 29 March. Returns null for a reversed range.
    """

    def chunk_start(month_offset: Column) -> Column:
        # Any 24 months include a 28-day February, after which the day cannot be clamped any lower.
        offsets = F.sequence(F.lit(0), F.least(month_offset, F.lit(24)))
        clamped_day = F.array_min(
            F.transform(offsets, lambda offset: F.day(F.add_months(start_date, offset)))
        )
        return F.date_add(
            F.add_months(F.trunc(start_date, "month"), month_offset), clamped_day - 1
        )

    def build_chunk(month_offset: Column) -> Column:
        chunk_end = F.least(F.date_sub(chunk_start(month_offset + 1), 1), end_date)
        return F.struct(
            chunk_start(month_offset).alias("start_date"), chunk_end.alias("end_date")
        )

    month_diff = (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )
    chunks = F.transform(F.sequence(F.lit(0), month_diff), build_chunk)
    return F.when(
        start_date <= end_date,
        F.filter(chunks, lambda chunk: chunk["start_date"] <= end_date),
    )
