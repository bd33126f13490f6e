"""Connected components of a graph, by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.session import materialize

_JOINS_PER_PLAN = 6


def _random_priority(node_col: str, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(seed), node_col).alias("lot"), F.col(node_col).alias("node")
    )


def _replace_with_representatives(
    df: DataFrame, column: str, representatives_df: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative. Nodes without one are left unchanged."""
    mapping_df = representatives_df.select(
        F.col("node").alias(column), F.col("component").alias("_leader")
    )
    return (
        df.join(mapping_df, column, "left")
        .withColumn(column, F.coalesce("_leader", column))
        .drop("_leader")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by an arbitrary member node.

    ``edges_df`` has the columns ``node`` and ``neighbour``. Nodes with only self-loops are omitted.
    Each iteration merges every node into the lowest-hashed of itself and its neighbours. This removes a
    constant fraction of the nodes, so even a long chain converges in O(log n) iterations.
    """
    pairs_df = edges_df.select("node", "neighbour")
    remaining_df = materialize(
        pairs_df.union(pairs_df.select("neighbour", "node"))
        .filter("node != neighbour")
        .distinct()
    )
    contractions = []
    while not remaining_df.isEmpty():
        seed = len(contractions)
        min_priority = F.min(
            F.least(_random_priority("node", seed), _random_priority("neighbour", seed))
        )
        mapping_df = remaining_df.groupBy("node").agg(
            min_priority["node"].alias("component")
        )
        contractions.append(mapping_df)
        contracted_df = _replace_with_representatives(
            _replace_with_representatives(remaining_df, "node", mapping_df),
            "neighbour",
            mapping_df,
        )
        remaining_df = materialize(contracted_df.filter("node != neighbour").distinct())

    components_df = (
        contractions.pop()
        if contractions
        else remaining_df.select("node", F.col("neighbour").alias("component"))
    )
    for join_count, mapping_df in enumerate(reversed(contractions), 1):
        components_df = _replace_with_representatives(
            mapping_df, "component", components_df
        )
        if join_count % _JOINS_PER_PLAN == 0:
            components_df = materialize(components_df)
    return components_df.select("node", "component")
