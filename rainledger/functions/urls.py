"""Request URLs for the weather service."""

import os
from dataclasses import dataclass
from urllib.parse import urlencode

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainledger.schema import HOURLY_VARIABLES


def _format_plain_decimal(column: str) -> Column:
    # A cast would use scientific notation, e.g. 7.0E-4 at 80 m from the equator. Adding zero normalizes -0.0 to 0.0.
    return F.regexp_replace(
        F.format_string("%.20f", F.col(column) + 0.0), r"(\.\d+?)0*\z", "$1"
    )


@dataclass(frozen=True)
class Endpoint:
    """Base URL and query parameters for the weather service. The default URL is a placeholder."""

    base_url: str = "https://archive.weather.example/v1/archive"
    variables: tuple[str, ...] = HOURLY_VARIABLES
    timezone: str = "America/Belem"
    wind_speed_unit: str = "ms"

    @classmethod
    def from_environment(cls) -> "Endpoint":
        """Create an endpoint from WEATHER_URL, adding the comma-separated WEATHER_VARIABLES to the defaults."""
        if not os.environ.get("WEATHER_URL"):
            raise OSError("Set WEATHER_URL to the address of the weather service.")
        extra_variables = filter(
            None, map(str.strip, os.environ.get("WEATHER_VARIABLES", "").split(","))
        )
        return cls(
            os.environ["WEATHER_URL"],
            tuple(dict.fromkeys([*HOURLY_VARIABLES, *extra_variables])),
        )

    def request_url(self) -> Column:
        """Build the request URL from a row's ``latitude``, ``longitude``, ``start_date`` and ``end_date``."""
        common_params = {
            "hourly": ",".join(self.variables),
            "timezone": self.timezone,
            "wind_speed_unit": self.wind_speed_unit,
        }
        return F.format_string(
            "%s?latitude=%s&longitude=%s&start_date=%s&end_date=%s&%s",
            F.lit(self.base_url),
            _format_plain_decimal("latitude"),
            _format_plain_decimal("longitude"),
            F.col("start_date").cast("string"),
            F.col("end_date").cast("string"),
            F.lit(urlencode(common_params, safe=",/")),
        )


DEFAULT_ENDPOINT = Endpoint()


def redact_url(url: Column) -> Column:
    """Strip the query string, fragment and user info from a URL, since any of them may contain credentials."""
    return F.regexp_replace(
        F.regexp_extract(url, r"^[^?#]*", 0), r"^([^/]*//)[^/]*@", "$1"
    )
