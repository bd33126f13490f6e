"""Label each reported site with the name of its configured location.

The API returns the coordinates of its own grid cell, not the requested point. A site gets the label
of the location with the lowest ``location_id`` within a square bounding box around it.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.operators.proximity import POINTS_PER_CELL, PointGrid, Space
from rainledger.schema import SITE_KEY

# Writes a DataFrame to a table with the given name and returns the table's SQL identifier.
TableWriter = Callable[[str, DataFrame], str]

UNKNOWN_LABEL = "Desconhecido"
MATCH_TOLERANCE_DEGREES = 0.05

# Locations are broadcast only if their estimated size and their largest cell are within these limits.
BROADCAST_LIMIT_BYTES = 64 * 2**20
_MAX_PLACES_PER_CELL = 32
_BYTES_PER_PLACE = 128

# Cells are wider than the bounding box, so a location maps to at most four. The margin allows for rounding error.
_CELLS_PER_DEGREE = 8
_SEARCH_RADIUS_DEGREES = MATCH_TOLERANCE_DEGREES * 1.01

_CELL_JOIN_CONDITION = " AND ".join(
    f"floor(site.{axis} * {_CELLS_PER_DEGREE}) = place.{axis}_cell" for axis in SITE_KEY
)


def _within_tolerance_sql(place_alias: str) -> str:
    return " AND ".join(
        f"abs(site.{axis} - {place_alias}.{axis}) < {MATCH_TOLERANCE_DEGREES}D"
        for axis in SITE_KEY
    )


def _group_places_by_cell(places_df: DataFrame) -> DataFrame:
    for axis in SITE_KEY:
        min_cell, max_cell = (
            f"floor(({axis} {sign} {_SEARCH_RADIUS_DEGREES}D) * {_CELLS_PER_DEGREE})"
            for sign in "-+"
        )
        places_df = places_df.selectExpr(
            "*", f"explode(sequence({min_cell}, {max_cell})) AS {axis}_cell"
        )
    return places_df


def distinct_places(locations_df: DataFrame) -> DataFrame:
    """Return each distinct coordinate pair with its location count as ``weight`` and lowest location id as ``rank``."""
    return locations_df.groupBy(*SITE_KEY).agg(
        F.count("*").alias("weight"), F.min("location_id").alias("rank")
    )


def _first_location_per_place(locations_df: DataFrame) -> DataFrame:
    first_location = F.min(F.struct("location_id", "label"))
    return (
        locations_df.groupBy(*SITE_KEY)
        .agg(first_location.alias("first"))
        .select(*SITE_KEY, "first.*")
    )


def match_sites(
    df: DataFrame, locations_df: DataFrame, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Add the number of matching locations (``matches``) and the first match's id and ``nome_localidade`` to each row."""
    grid = PointGrid(
        distinct_places(locations_df),
        Space.squares(SITE_KEY, MATCH_TOLERANCE_DEGREES),
        points_per_cell=points_per_cell,
    )
    matches_df = grid.near_totals(df.select(*SITE_KEY).distinct()).select(
        *SITE_KEY,
        F.col("near_weight").alias("matches"),
        F.col("near_rank").alias("location_id"),
    )
    labelled_df = matches_df.join(
        locations_df.select("location_id", F.col("label").alias("nome_localidade")),
        "location_id",
    )
    return df.join(labelled_df, list(SITE_KEY), "left").fillna(
        {"matches": 0, "nome_localidade": UNKNOWN_LABEL}
    )


class Labels(ABC):
    """A location index for labelling rows by their raw ``latitude`` and ``longitude``."""

    @staticmethod
    def index(
        locations_df: DataFrame, broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES
    ) -> "Labels":
        """Choose a broadcast or shuffle join strategy based on the size and density of the locations."""
        # Only the first location at each coordinate pair can be chosen, so retry with duplicates removed.
        for places_df in (locations_df, _first_location_per_place(locations_df)):
            grouped_by_cell = _group_places_by_cell(places_df).groupBy(
                "latitude_cell", "longitude_cell"
            )
            cell_sizes_df = grouped_by_cell.agg(
                F.count("*").alias("places"),
                F.sum(F.octet_length("label") + _BYTES_PER_PLACE).alias("bytes"),
            )
            max_places, total_bytes = cell_sizes_df.agg(
                F.max("places"), F.sum("bytes")
            ).first()
            if (max_places or 0) <= _MAX_PLACES_PER_CELL and (
                total_bytes or 0
            ) <= broadcast_limit_bytes:
                sorted_locations = F.sort_array(
                    F.collect_list(F.struct("location_id", *SITE_KEY, "label"))
                )
                return BroadcastLabeler(
                    grouped_by_cell.agg(sorted_locations.alias("nearby"))
                )
        return ShuffleJoinLabeler(locations_df)

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Add the ``nome_localidade`` column without adding or dropping rows."""

    @abstractmethod
    def view_sql(self, table: str, write_table: TableWriter) -> str:
        """Return SQL equivalent to :meth:`apply` for a table or subquery. It also labels rows appended later."""


@dataclass(frozen=True)
class BroadcastLabeler(Labels):
    """Broadcasts one row per grid cell to avoid a shuffle. Used when the locations are few and sparse."""

    cells: DataFrame

    _SQL = f"""
        SELECT /*+ BROADCAST(place) */ site.*,
               coalesce(get(filter(place.nearby, near -> {_within_tolerance_sql("near")}), 0).label, '{UNKNOWN_LABEL}')
                   AS nome_localidade
        FROM {{rows}} AS site
        LEFT JOIN {{cells}} AS place ON {_CELL_JOIN_CONDITION}
    """

    def apply(self, df: DataFrame) -> DataFrame:
        return df.sparkSession.sql(self._SQL, rows=df, cells=self.cells)

    def view_sql(self, table: str, write_table: TableWriter) -> str:
        # Snapshot the cells for the view, so the broadcast side cannot grow beyond the size that was checked.
        return self._SQL.format(
            rows=table, cells=write_table("label_cells", self.cells)
        )


@dataclass(frozen=True)
class ShuffleJoinLabeler(Labels):
    """Matches the distinct sites, then joins them back to the rows. Handles any number and density of locations."""

    locations: DataFrame

    def apply(self, df: DataFrame) -> DataFrame:
        return match_sites(df, self.locations).select(*df.columns, "nome_localidade")

    def view_sql(self, table: str, write_table: TableWriter) -> str:
        # A view cannot split dense cells at query time, so labels are precomputed for the existing sites.
        # Only sites added before the view is next published are joined to the locations in their cell.
        sites_df = self.locations.sparkSession.sql(
            f"SELECT DISTINCT latitude, longitude FROM {table}"
        )
        site_labels_table = write_table("site_labels", self.apply(sites_df))
        places_table = write_table(
            "label_places",
            _group_places_by_cell(_first_location_per_place(self.locations)),
        )
        return f"""
            SELECT site.*, coalesce(found.label, '{UNKNOWN_LABEL}') AS nome_localidade
            FROM {table} AS site
            LEFT JOIN (
                SELECT latitude, longitude, min_by(label, location_id) AS label
                FROM (
                    SELECT latitude, longitude, nome_localidade AS label, 0L AS location_id FROM {site_labels_table}
                    UNION ALL
                    SELECT site.latitude, site.longitude, place.label, place.location_id
                    FROM (SELECT DISTINCT latitude, longitude FROM {table}
                          EXCEPT SELECT latitude, longitude FROM {site_labels_table}) AS site
                    JOIN {places_table} AS place ON {_CELL_JOIN_CONDITION} AND {_within_tolerance_sql("place")}
                )
                GROUP BY latitude, longitude
            ) AS found ON site.latitude = found.latitude AND site.longitude = found.longitude
        """
