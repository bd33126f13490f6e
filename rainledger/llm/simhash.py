"""Near-duplicate detection with SimHash (Charikar, 2002) and a grid index over segment bit counts.

Each fingerprint is split into segments, and the number of set bits in each is one coordinate of a point.
Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. Each point is assigned to every grid cell
within half the maximum distance, so any two points in range share at least one cell. Candidates in a
cell are then verified by comparing their fingerprints.

Only distinct fingerprints are indexed. Members of an oversized cell are reassigned to a grid with half
the segment length; with one-bit segments, a cell holds only the fingerprints in its immediate neighbourhood.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainledger.llm.rows import (
    broadcast_if_small,
    replicate_rows,
    row_key,
    unique_column_name,
)
from rainledger.llm.words import split_words
from rainledger.operators.components import connected_components
from rainledger.operators.frames import null_safe_join, union_by_name
from rainledger.session import materialize

_FINGERPRINT_BITS = 64


def fingerprints(docs: DataFrame, shingle_size: int = 3) -> DataFrame:
    """Return the ``key``, SimHash ``fingerprint`` and number of ``copies`` of each distinct row.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Only ASCII letters
    are lowercased. A text with too few words forms a single shingle, and one without words has fingerprint zero.
    """
    lower_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words_df = docs.select(
        row_key(docs).alias("key"), split_words(lower_text).alias("words")
    ).select("key.*", "words")
    last_start = F.greatest(F.size("words") - shingle_size, F.lit(0))
    shingles_df = words_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start))
    )
    shingle = F.concat_ws(
        " ",
        *(F.get("words", F.col("start") + offset) for offset in range(shingle_size)),
    )
    hashed_df = shingles_df.withColumn(
        "hash", F.when(F.size("words") > 0, F.xxhash64(shingle)).otherwise(0)
    )
    bit_sums = (
        F.expr(f"sum(shiftrightunsigned(hash, {bit}) & 1) AS ones{bit}")
        for bit in range(_FINGERPRINT_BITS)
    )
    bit_counts_df = hashed_df.groupBy("doc_id", "digest").agg(
        F.count("*").alias("voters"),
        F.count_if(F.col("start") == 0).alias("copies"),
        *bit_sums,
    )
    majority_sql = " | ".join(
        f"shiftleft(IF(2 * ones{bit} > voters, 1L, 0L), {bit})"
        for bit in range(_FINGERPRINT_BITS)
    )
    return bit_counts_df.selectExpr(
        "struct(doc_id, digest) AS key", f"{majority_sql} AS fingerprint", "copies"
    )


def _assign_grid_cells(
    fingerprints_df: DataFrame, segment_bits: int, radius: int
) -> DataFrame:
    """Pair each ``fingerprint`` with every ``cell`` within ``radius``. A cell id packs each count into its segment's bits."""
    shifts = range(0, _FINGERPRINT_BITS, segment_bits)
    mask = (1 << segment_bits) - 1
    point_sql = " | ".join(
        f"shiftleft(bigint(bit_count(shiftrightunsigned(fingerprint, {shift}) & {mask})), {shift})"
        for shift in shifts
    )
    count_sql = f"(shiftrightunsigned(cell, shift) & {mask})"
    steps_sql = ", ".join(
        f"({shift} AS shift, {step} AS step)" for shift in shifts for step in (-1, 1)
    )
    cells_df = fingerprints_df.selectExpr("fingerprint", f"{point_sql} AS cell")
    for hop in range(radius):
        expanded_df = cells_df.selectExpr(
            "*", f"inline(array((0 AS shift, 0 AS step), {steps_sql}))"
        )
        in_bounds_df = expanded_df.filter(
            f"{count_sql} + step BETWEEN 0 AND {segment_bits}"
        )
        cells_df = in_bounds_df.selectExpr(
            "fingerprint",
            f"cell ^ shiftleft({count_sql} ^ ({count_sql} + step), shift) AS cell",
        )
        if hop:
            cells_df = cells_df.distinct()
    return cells_df


def _build_verified_edges(members_df: DataFrame, max_distance: int) -> DataFrame:
    """Build edges with the same connected components as the pairs within ``max_distance`` in each cell.

    Each fingerprint links to the minimum neighbour of each of its neighbours, itself included, so a clique
    produces a star instead of all pairwise edges.
    """

    def neighbour_labels(fingerprint: Column, labels_col: str) -> Column:
        def label_if_neighbour(other: Column, label: Column) -> Column:
            return F.when(
                F.bit_count(fingerprint.bitwiseXOR(other)) <= max_distance, label
            )

        return F.zip_with("prints", labels_col, label_if_neighbour)

    cells_df = members_df.groupBy("cell").agg(
        F.collect_list("fingerprint").alias("prints")
    )
    cells_df = cells_df.withColumn(
        "lowest",
        F.transform("prints", lambda x: F.array_min(neighbour_labels(x, "prints"))),
    )
    nodes_df = cells_df.withColumn("node", F.explode("prints"))
    edges_df = nodes_df.select(
        "node",
        F.explode(F.array_distinct(neighbour_labels(F.col("node"), "lowest"))).alias(
            "neighbour"
        ),
    )
    return edges_df.filter("node != neighbour")


def _build_similarity_edges(
    fingerprints_df: DataFrame, max_distance: int, segment_bits: int, max_cell_size: int
) -> DataFrame:
    edge_dfs = []
    while True:
        cells_df = _assign_grid_cells(
            fingerprints_df, segment_bits, math.ceil(max_distance / 2)
        )
        candidates_df = materialize(
            null_safe_join(
                cells_df, cells_df.groupBy("cell").count().filter("count > 1"), ["cell"]
            )
        )
        is_oversized = (F.col("count") > max_cell_size) & F.lit(segment_bits > 1)
        edge_dfs.append(
            _build_verified_edges(candidates_df.filter(~is_oversized), max_distance)
        )
        if candidates_df.filter(is_oversized).isEmpty():
            return materialize(union_by_name(edge_dfs))
        fingerprints_df = (
            candidates_df.filter(is_oversized).select("fingerprint").distinct()
        )
        segment_bits = segment_bits // 2


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = 2,
    segment_bits: int = 4,
    max_cell_size: int = 128,
) -> DataFrame:
    """Add ``leader``, the minimum ``key`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Keys with a null
    ``doc_id`` sort last. ``segment_bits`` sets the initial grid, and cells with more than ``max_cell_size``
    fingerprints are refined; neither affects the result. Above a billion fingerprints most four-bit cells
    are oversized, so starting with two bits saves a pass.
    """
    if segment_bits not in (1, 2, 4, 8, 16, 32):
        raise ValueError("Segments must have a power of two of at most 32 bits.")
    fingerprints_df = materialize(fingerprints_df)
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("rank"))
    )
    edges_df = _build_similarity_edges(
        distinct_df.select("fingerprint"), max_distance, segment_bits, max_cell_size
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    labeled_df = distinct_df.join(components_df, "fingerprint", "left")
    labeled_df = materialize(
        labeled_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    leaders_df = labeled_df.groupBy("component").agg(
        F.min("rank")["key"].alias("leader")
    )
    return fingerprints_df.join(
        null_safe_join(labeled_df, leaders_df, ["component"]).select(
            "fingerprint", "leader"
        ),
        "fingerprint",
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its group.

    Texts without words all have fingerprint zero and so form one group. Rows with a null id are grouped
    like any other; a group containing only such rows has a null ``component_id``.
    """
    clusters_df = cluster_fingerprints(fingerprints(docs, shingle_size), max_distance)
    groups_df = clusters_df.select(
        "key.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "copies",
    )
    return replicate_rows(groups_df, "copies")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, with deterministic tie-breaking."""
    clusters_df = cluster_fingerprints(fingerprints(docs, shingle_size), max_distance)
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, row_key(docs))
    duplicates_df = clusters_df.filter("key != leader OR copies > 1")
    duplicates_df = materialize(
        duplicates_df.selectExpr(f"key AS {key_col}", "key = leader AS leads")
    )
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select(key_col)), key_col, "left_anti"
    )
    dup_leaders_df = duplicates_df.filter("leads").select(key_col)
    if not dup_leaders_df.isEmpty():
        deduped_df = deduped_df.union(
            keyed_df.join(
                broadcast_if_small(dup_leaders_df), key_col, "left_semi"
            ).dropDuplicates([key_col])
        )
    return deduped_df.drop(key_col)
