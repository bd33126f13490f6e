"""Water-stress indicators derived from monthly rainfall."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TENTHS = "decimal(18,1)"
DECIMAL_HUNDREDTHS = "decimal(18,2)"

# The published drought statuses, from worst to best.
CRITICAL = "CRÍTICO"
ATTENTION = "ATENÇÃO"
NORMAL = "NORMAL"


@dataclass(frozen=True)
class WaterThresholds:
    """Monthly rainfall thresholds in mm: a crop's evapotranspiration demand and its critical minimum."""

    demand_mm: int = 120
    critical_mm: int = 80

    def status(self, rain_mm: Column) -> Column:
        """Classify a month's drought status by rainfall. Null rainfall is classified as normal."""
        return (
            F.when(rain_mm < self.critical_mm, CRITICAL)
            .when(rain_mm < self.demand_mm, ATTENTION)
            .otherwise(NORMAL)
        )

    def balance(self, rain_mm: Column) -> Column:
        """Return monthly rainfall minus demand; a negative value indicates a deficit."""
        return rain_mm - self.demand_mm


DEFAULT_THRESHOLDS = WaterThresholds()


def percent_of(amount: Column, base: Column) -> Column:
    """Return ``amount`` as a percentage of ``base`` to one decimal place, or null unless ``base`` is positive.

    Both must be decimals with a precision of at most 19. With wider types, Spark's 38-digit precision
    limit reduces the quotient's scale too far, causing double rounding.
    """
    return F.when(base > 0, amount * 100 / base).cast(DECIMAL_TENTHS)
