"""Exact spatial proximity searches, implemented as equi-joins on grid cells.

In sparse regions, a query point is compared directly with the points in the few cells within its radius.
In dense regions that would approach a cross join, so :class:`PointGrid` subdivides the cells
recursively and accepts or prunes whole cells by their bounding boxes.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainledger.functions import geo
from rainledger.operators.components import connected_components
from rainledger.operators.frames import null_safe_join, union_by_name, anti_join
from rainledger.session import materialize, shuffle_partitions

# Level-0 cells are 2.25 radii wide, so a query overlaps at most two per axis. Each level is four
# times finer, and from level 1 on all points in a cell are within the radius of each other.
_CELL_SIZE_IN_RADII = 2.25
_SPLIT_FACTOR = 4
_MAX_DEPTH = 10

POINTS_PER_CELL = 256


@dataclass(frozen=True)
class Space:
    """A metric space defined by coordinate columns, a distance norm and a search radius (``reach``)."""

    axes: tuple[str, ...]
    norm: Callable[..., Column]
    compare: Callable[[Column, float], Column]
    reach: float

    @classmethod
    def globe(cls, radius_km: float) -> "Space":
        """Match :func:`geo.position` rows at most ``radius_km`` apart on the surface. Distances are chord lengths."""
        return cls(geo.AXES, geo.length, operator.le, geo.chord_km(radius_km))

    @classmethod
    def squares(cls, axes: tuple[str, str], half_side: float) -> "Space":
        """Match points strictly less than ``half_side`` apart on both axes (Chebyshev distance)."""
        return cls(axes, F.greatest, operator.lt, half_side)

    def distance(self, difference_sql: str) -> Column:
        """Apply the norm to a per-axis SQL template, where ``{0}`` is the axis name."""
        return self.norm(*(F.expr(difference_sql.format(axis)) for axis in self.axes))

    def is_near(self, distance_col: str) -> Column:
        return self.compare(F.col(distance_col), self.reach)

    def is_placed(self) -> Column:
        """Check whether a row has finite coordinates. Rows without them never match."""
        return F.expr(
            " AND ".join(f"abs({axis}) < double('Infinity')" for axis in self.axes)
        )

    def cell(self, level: int) -> Column:
        return F.struct(
            *(self._index(F.col(axis), level).alias(axis) for axis in self.axes)
        )

    def in_reachable_cells(self, query_points: DataFrame) -> DataFrame:
        """Explode each query point into one row per level-0 ``_cell`` that may contain a neighbour."""
        margin = self.reach * 1.001
        for axis in self.axes:
            low = self._index(F.col(axis) - margin, 0)
            high = self._index(F.col(axis) + margin, 0)
            query_points = query_points.withColumn(
                f"_{axis}", F.explode(F.sequence(low, high))
            )
        cell = F.struct(*(F.col(f"_{axis}").alias(axis) for axis in self.axes))
        return query_points.withColumn("_cell", cell).drop(
            *(f"_{axis}" for axis in self.axes)
        )

    def _index(self, coordinate: Column, level: int) -> Column:
        return F.floor(
            coordinate / (self.reach * _CELL_SIZE_IN_RADII) * _SPLIT_FACTOR**level
        )


def _join_points_by_cell(
    queries: DataFrame,
    points: DataFrame,
    space: Space,
    group_cols: Sequence[str],
    level: int,
) -> DataFrame:
    indexed_points = points.select(
        *group_cols,
        space.cell(level).alias("_cell"),
        F.struct(*points.columns).alias("other"),
    )
    pairs = queries.join(indexed_points, [*group_cols, "_cell"]).withColumn(
        "distance", space.distance("abs({0} - other.{0})")
    )
    return pairs.filter(space.is_near("distance")).drop("_cell")


def find_pairs_within_radius(
    query_points: DataFrame,
    points: DataFrame,
    space: Space,
    points_per_cell: int = POINTS_PER_CELL,
) -> DataFrame:
    """Pair each query point with every point within the radius, adding the ``other`` struct and its ``distance``.

    Use this when every individual pair is needed; otherwise use :class:`PointGrid`. To limit skew, dense
    cells are salted into buckets of about ``points_per_cell`` points, which are spread across tasks.
    """
    indexed_points = points.withColumn("_cell", space.cell(0))
    salt_counts = indexed_points.groupBy("_cell").agg(
        F.ceil(F.count("*") / points_per_cell).alias("_shares")
    )
    salted_points = null_safe_join(indexed_points, salt_counts, ["_cell"]).withColumn(
        "_share", F.pmod(F.xxhash64(*space.axes), "_shares")
    )
    queries = null_safe_join(
        space.in_reachable_cells(query_points), salt_counts, ["_cell"]
    )
    queries = queries.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), F.col("_shares") - 1))
    )
    # Fix the partition count because Spark would size partitions by the small inputs, not the large output.
    queries = queries.repartition(
        shuffle_partitions(query_points.sparkSession), "_share", "_cell"
    ).hint("merge")
    return _join_points_by_cell(
        queries, salted_points.drop("_cell", "_shares"), space, ["_share"], level=0
    ).drop("_share", "_shares")


class PointGrid:
    """A hierarchical grid index of distinct positions, subdivided until no cell exceeds ``points_per_cell``.

    A point may have a ``weight`` (the number of rows it represents) and an integer ``rank``. Points can
    only be neighbours if they have the same values in ``group_cols``.
    """

    def __init__(
        self,
        points: DataFrame,
        space: Space,
        group_cols: Sequence[str] = (),
        points_per_cell: int = POINTS_PER_CELL,
    ):
        self._space, self._by = space, list(group_cols)
        defaults = {
            name: F.lit(1) for name in ("weight", "rank") if name not in points.columns
        }
        clique = F.struct(*group_cols, space.cell(1).alias("cell"))
        # Filter after materializing so Spark cannot push the predicate and its trigonometry down to the hourly scan.
        self._points = materialize(
            points.withColumns({**defaults, "_clique": clique})
        ).filter(space.is_placed())
        self._depth = self._levels_needed(points_per_cell)

    def nearest_candidates(
        self, query_points: DataFrame, k: int, slack: float = 0.0
    ) -> DataFrame:
        """Return k-nearest-neighbour candidates in the format of :func:`find_pairs_within_radius`.

        Points more than ``slack`` beyond the ``k`` nearest may be pruned. Query positions must also be distinct.
        """
        query_window = Window.partitionBy(*self._by, *self._space.axes).orderBy(
            "_farthest"
        )
        has_k_neighbours = F.sum("_weight").over(query_window) >= k
        full_window = query_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        queries = self._space.in_reachable_cells(
            query_points.filter(self._space.is_placed())
        )
        for level in range(1, self._depth + 1):
            boxes = self._meet_boxes(queries, level).withColumn(
                "_bound", F.when(has_k_neighbours, F.col("_farthest"))
            )
            bounded = boxes.withColumn("_bound", F.min("_bound").over(full_window))
            candidates = bounded.filter(
                F.col("_bound").isNull()
                | (F.col("_nearest") <= F.col("_bound") + slack)
            )
            queries = materialize(candidates.select(*queries.columns))
        return _join_points_by_cell(
            queries, self._points, self._space, self._by, self._depth
        )

    def near_totals(self, query_points: DataFrame) -> DataFrame:
        """Return total ``near_weight`` and minimum ``near_rank`` for each distinct query point with neighbours."""
        queries = self._space.in_reachable_cells(
            query_points.filter(self._space.is_placed())
        )
        contained_boxes = []
        for level in range(1, self._depth + 1):
            boxes = materialize(self._meet_boxes(queries, level))
            is_contained = self._space.is_near("_farthest")
            contained_boxes.append(boxes.filter(is_contained))
            queries = boxes.filter(~is_contained).select(*queries.columns)
        point_pairs = _join_points_by_cell(
            queries, self._points, self._space, self._by, self._depth
        )
        return (
            union_by_name(
                [
                    *contained_boxes,
                    point_pairs.selectExpr(
                        "*", "other.weight AS _weight", "other.rank AS _rank"
                    ),
                ]
            )
            .groupBy(*query_points.columns)
            .agg(
                F.sum("_weight").alias("near_weight"), F.min("_rank").alias("near_rank")
            )
        )

    def clusters(self) -> DataFrame:
        """Label each point with its ``cluster``, its connected component in the neighbour graph.

        Each level-1 cell is a clique, so the graph only needs cells as nodes, and the search between
        two cells stops at the first edge found.
        """
        queries = self._space.in_reachable_cells(self._points)
        edge_cols = ["_clique", "_reached"]
        box_edges = []
        for level in range(1, self._depth + 1):
            boxes = materialize(self._meet_boxes(queries, level))
            box_edges.append(
                boxes.filter(self._space.is_near("_farthest"))
                .select(*edge_cols)
                .distinct()
            )
            queries = anti_join(boxes, box_edges[-1], edge_cols).select(
                *queries.columns
            )
        point_pairs = _join_points_by_cell(
            queries, self._points, self._space, self._by, self._depth
        )
        edges = union_by_name(
            [
                *box_edges,
                point_pairs.selectExpr(
                    "_clique", "other._clique AS _reached"
                ).distinct(),
            ]
        )
        components = connected_components(
            edges.toDF("node", "neighbour")
        ).withColumnRenamed("node", "_clique")
        labelled = self._points.join(components, "_clique", "left")
        return labelled.withColumn("cluster", F.coalesce("component", "_clique")).drop(
            "_clique", "component"
        )

    def _meet_boxes(self, queries: DataFrame, level: int) -> DataFrame:
        """Join each query to the non-empty child cells at ``level`` whose bounding boxes overlap its radius."""
        space = self._space
        cell_cols = [
            space.cell(level - 1).alias("_cell"),
            space.cell(level).alias("_child"),
        ]
        boxes = self._points.groupBy(
            *self._by, *cell_cols, F.col("_clique").alias("_reached")
        ).agg(
            F.sum("weight").alias("_weight"),
            F.min("rank").alias("_rank"),
            F.struct(*(F.min(axis).alias(axis) for axis in space.axes)).alias("_low"),
            F.struct(*(F.max(axis).alias(axis) for axis in space.axes)).alias("_high"),
        )
        joined = queries.join(boxes, [*self._by, "_cell"]).withColumns(
            {
                "_cell": F.col("_child"),
                "_nearest": space.distance(
                    "greatest(_low.{0} - {0}, {0} - _high.{0}, 0D)"
                ),
                "_farthest": space.distance(
                    "greatest({0} - _low.{0}, _high.{0} - {0})"
                ),
            }
        )
        return joined.filter(space.is_near("_nearest")).drop("_child", "_low", "_high")

    def _levels_needed(self, points_per_cell: int) -> int:
        for level in range(_MAX_DEPTH):
            cell_counts = self._points.groupBy(
                *self._by, self._space.cell(level)
            ).count()
            if cell_counts.filter(F.col("count") > points_per_cell).isEmpty():
                return level
        return _MAX_DEPTH
