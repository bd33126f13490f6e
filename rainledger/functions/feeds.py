"""The ``_source`` tags that identify which feed loaded a bronze row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADHOC_SOURCE = "meteo"
_PREFIX = f"{ADHOC_SOURCE}_"
_BACKFILL_SUFFIX = "_backfill"


def daily_source(location_name: Column) -> Column:
    """Build the source tag for a location's daily loads."""
    return F.concat(F.lit(_PREFIX), location_name)


def backfill_source(location_name: Column) -> Column:
    """Build the source tag for a location's backfill loads."""
    return F.concat(daily_source(location_name), F.lit(_BACKFILL_SUFFIX))


def is_daily_source(source: Column) -> Column:
    """Check whether a source tag matches the daily feed naming pattern."""
    return source.startswith(_PREFIX) & ~source.endswith(_BACKFILL_SUFFIX)
