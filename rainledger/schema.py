"""Column names, types and keys shared by every layer.

Cleaned columns have Portuguese names, which downstream reports depend on.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class DecimalField:
    """Mapping from a bronze double column to its cleaned decimal column."""

    raw: str
    name: str
    precision: int
    scale: int

    @property
    def sql_type(self) -> str:
        return f"decimal({self.precision},{self.scale})"


# Bronze name, cleaned name, precision and scale of each numeric column.
LATITUDE = DecimalField("latitude", "latitude", 10, 6)
LONGITUDE = DecimalField("longitude", "longitude", 10, 6)
ELEVATION = DecimalField("elevation", "elevacao_m", 8, 1)
TEMPERATURE = DecimalField("temperature_2m", "temperatura_c", 6, 1)
FEELS_LIKE = DecimalField("apparent_temperature", "temperatura_sensacao_c", 6, 1)
RAIN = DecimalField("precipitation", "chuva_mm", 8, 2)
HUMIDITY = DecimalField("relativehumidity_2m", "umidade_pct", 5, 1)
DEW_POINT = DecimalField("dewpoint_2m", "orvalho_c", 6, 1)
WIND_SPEED = DecimalField("windspeed_10m", "vento_velocidade_ms", 6, 1)
WIND_GUST = DecimalField("windgusts_10m", "vento_rajada_ms", 6, 1)
WIND_DIRECTION = DecimalField("winddirection_10m", "vento_direcao_graus", 5, 1)
PRESSURE = DecimalField("pressure_msl", "pressao_mb", 8, 2)
RADIATION = DecimalField("shortwave_radiation", "radiacao_wm2", 8, 2)

# The ten measures in the column order of the cleaned tables, which is also the tie-breaking order.
MEASURES = (
    TEMPERATURE,
    FEELS_LIKE,
    RAIN,
    HUMIDITY,
    DEW_POINT,
    WIND_SPEED,
    WIND_GUST,
    WIND_DIRECTION,
    PRESSURE,
    RADIATION,
)
MEASURE_NAMES = tuple(measure.name for measure in MEASURES)

# The weather API's names for the same measures, in the order they are requested and stored in bronze.
HOURLY_VARIABLES = (
    "temperature_2m",
    "apparent_temperature",
    "relativehumidity_2m",
    "dewpoint_2m",
    "precipitation",
    "windspeed_10m",
    "windgusts_10m",
    "winddirection_10m",
    "pressure_msl",
    "shortwave_radiation",
)

# Top-level payload fields that describe the grid cell; bronze repeats them on every row.
ENVELOPE_COLUMNS = {
    "latitude": "double",
    "longitude": "double",
    "elevation": "double",
    "timezone": "string",
}

BRONZE_COLUMNS = {
    "time": "string",
    **dict.fromkeys(HOURLY_VARIABLES, "double"),
    **ENVELOPE_COLUMNS,
    "_loaded_at": "timestamp",
    "_source": "string",
}
BRONZE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in BRONZE_COLUMNS.items()
)

# A site is a coordinate pair as reported by the weather API. A point is the key of the gold tables.
SITE_KEY = ("latitude", "longitude")
SITE_HOUR_KEY = (*SITE_KEY, "medido_em")
SITE_DAY_KEY = (*SITE_KEY, "data_medicao")
SITE_MONTH_KEY = (*SITE_KEY, "mes")
POINT_KEY = ("nome_localidade", *SITE_KEY, "elevacao_m", "fuso_horario")
POINT_DAY_KEY = (*POINT_KEY, "data_medicao")
POINT_MONTH_KEY = (*POINT_KEY, "mes")

# A load is a batch of rows ingested together.
LOAD_KEY = ("_source", "_loaded_at")
