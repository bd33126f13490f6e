"""Test the hot-key and dense-cell code paths against brute-force results, and check critical query plans."""

import datetime
import itertools
import math
import random
import re
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from rainledger.climate import queries as climate
from rainledger.functions import geo
from rainledger.history.versions import build_versions
from rainledger.operators.components import connected_components
from rainledger.operators.frames import null_safe_join
from rainledger.operators.labels import Labels, match_sites
from rainledger.operators.proximity import Space, find_pairs_within_radius
from rainledger.operators.readings import latest_readings
from rainledger.operators.series import (
    running_totals,
    with_running_sums,
    with_trailing_window,
)
from rainledger.session import overridden
from rainledger.sources.dataset import read_bronze, read_locations
from rainledger.spatial.neighbours import find_nearest_sites
from rainledger.spatial.queries import neighbour_rain_correlation
from rainledger.spatial.regions import find_drought_regions, group_overlapping_locations
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    day,
    get_executed_plan,
    make_df,
    instant,
    make_locations_df,
    make_bronze_row,
    collect_tuples,
)

SITES_SCHEMA = "latitude decimal(10,6), longitude decimal(10,6)"

# Scale the thresholds down so that a few thousand rows trigger the same plans as on a large cluster.
LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


def haversine_km(point_a, point_b):
    lat_a, lon_a, lat_b, lon_b = (
        math.radians(degrees) for degrees in (*point_a, *point_b)
    )
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_b - lat_a) / 2) ** 2 + lon_term))
    )


def find_connected_components(nodes, has_edge):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in itertools.combinations(nodes, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def make_clustered_locations(seed, points_per_cluster):
    """Generate clusters of widely varying spread at the equator, plus points near the antimeridian and North Pole."""
    rng = random.Random(seed)
    points = [
        (rng.gauss(0, stddev), rng.gauss(0, stddev))
        for stddev in (0.002, 0.1, 1.5)
        for _ in range(points_per_cluster)
    ]
    points += [
        (rng.uniform(9, 11), rng.choice([-1, 1]) * rng.uniform(179.6, 180))
        for _ in range(15)
    ]
    points += [(rng.uniform(89.3, 90), rng.uniform(-180, 180)) for _ in range(15)]
    return sorted(
        {(Decimal(f"{lat:.4f}") + 0, Decimal(f"{lon:.4f}") + 0) for lat, lon in points}
    )


def test_blockwise_trailing_window_matches_single_window(spark):
    rng = random.Random(3)
    blocks = [
        block
        for block in range(60)
        for _ in range(rng.choice([0, 1, 3, 4, 5, 8, 9, 40]))
    ]
    rows = [
        (rng.choice("aaab"), block, position, rng.choice([None, position]))
        for position, block in enumerate(blocks)
    ]
    df = make_df(spark, rows, "series string, block int, at int, value int")

    def build_window_columns(window):
        return {
            "sum": F.sum("value").over(window.rowsBetween(-4, 0)),
            "previous": F.lag("value").over(window),
        }

    actual_df = with_trailing_window(
        df, ["series"], [F.col("at")], F.col("block"), 5, build_window_columns
    )
    assert_same_rows(
        actual_df,
        df.withColumns(
            build_window_columns(Window.partitionBy("series").orderBy("at"))
        ),
    )


def test_running_totals_support_full_bigint_position_range(spark):
    rng = random.Random(4)
    positions = sorted(
        {rng.randrange(-(2**bits), 2**bits) for bits in range(64) for _ in range(5)}
    )
    amounts = [rng.randrange(100) for _ in positions]
    totals_df = running_totals(
        make_df(spark, zip(positions, amounts), "position bigint, amount bigint")
    )
    assert dict(collect_tuples(totals_df.select("position", "total"))) == dict(
        zip(positions, itertools.accumulate(amounts))
    )


def test_splitting_hot_site_into_blocks_preserves_versions(spark):
    rng = random.Random(5)
    rows = [
        make_bronze_row(
            rng.choice(["2024-01-01T00:00", "2024-01-01T01:00"]),
            latitude=rng.choice([1.0] * 50 + [1.0000001, 2.0]),
            precipitation=rng.choice([None, 1.0, *[2.0] * 6]),
            _loaded_at=instant("2024-01-02T00:00")
            + datetime.timedelta(seconds=rng.randrange(5000)),
        )
        for _ in range(4000)
    ]
    bronze_df = make_bronze_df(spark, rows)
    assert_same_rows(
        build_versions(bronze_df, busy_site_loads=500), build_versions(bronze_df)
    )


def test_connected_components_handle_long_paths(spark):
    edges = [(node, node + 1) for node in range(300) if node != 99] + [(500, 500)]
    components_df = connected_components(
        make_df(spark, edges, "node int, neighbour int")
    )
    summary_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert sorted(collect_tuples(summary_df)) == [(0, 99, 100), (100, 300, 201)]


def test_nearest_sites_match_brute_force_in_dense_clusters(spark):
    sites = make_clustered_locations(6, 60)
    points = make_clustered_locations(7, 20) * 2
    locations_df = make_locations_df(
        spark,
        [
            (location_id, "", "", *map(float, point))
            for location_id, point in enumerate(points)
        ],
    )
    expected = []
    for location_id, point in enumerate(points):
        nearest = sorted(
            (round(1000 * haversine_km(point, site)), site) for site in sites
        )[:3]
        expected += [
            (location_id, rank, *site, distance_m)
            for rank, (distance_m, site) in enumerate(nearest, 1)
            if distance_m <= 50000
        ]
    assert (
        sorted(
            collect_tuples(
                find_nearest_sites(
                    locations_df, make_df(spark, sites, SITES_SCHEMA), points_per_cell=8
                )
            )
        )
        == expected
    )


def test_splitting_dense_cell_preserves_all_pairs(spark):
    points = make_clustered_locations(8, 30)
    sites_df = make_df(spark, points, SITES_SCHEMA).withColumns(geo.position())
    pairs_df = find_pairs_within_radius(
        sites_df, sites_df, Space.globe(50), points_per_cell=8
    )
    expected = [
        (*left, *right)
        for left in points
        for right in points
        if haversine_km(left, right) <= 50
    ]
    assert (
        sorted(
            collect_tuples(
                pairs_df.select(
                    "latitude", "longitude", "other.latitude", "other.longitude"
                )
            )
        )
        == expected
    )


def test_neighbour_join_runs_once_rather_than_per_date(spark, data_dir):
    plan = get_executed_plan(neighbour_rain_correlation(spark, data_dir))
    spatial_joins = [
        line for line in plan.splitlines() if "Join" in line and "_share#" in line
    ]
    assert (
        len(spatial_joins) == 1
        and "mes" not in spatial_joins[0]
        and "data_medicao" not in plan
    )


def test_range_partitioned_running_sums_match_single_window(spark):
    df = spark.range(3_000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 7) AS series", "-id AS place", "id % 5 AS amount"
    )
    expected_df = df.withColumn(
        "amount", F.sum("amount").over(Window.partitionBy("series").orderBy("place"))
    )
    with overridden(
        spark,
        {
            **LOW_THRESHOLD_CONF,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_same_rows(
            with_running_sums(df, ["series"], ["place"], ["amount"]), expected_df
        )


def test_drought_regions_match_brute_force_in_dense_clusters(spark):
    sites = make_clustered_locations(8, 60)
    month = day("2024-01-01")
    monthly_df = make_df(
        spark,
        [(*site, month, Decimal(20)) for site in sites],
        f"{SITES_SCHEMA}, mes date, rain_mm decimal(18,2)",
    )
    regions = find_connected_components(
        sites, lambda left, right: haversine_km(left, right) <= 50
    )
    expected = [
        (
            month,
            *site,
            *min(regions[site]),
            len(regions[site]),
            100 * len(regions[site]),
        )
        for site in sites
    ]
    assert (
        sorted(collect_tuples(find_drought_regions(monthly_df, points_per_cell=16)))
        == expected
    )


def test_overlapping_locations_match_brute_force_in_dense_clusters(spark):
    points = [
        (round(float(lat), 2), round(float(lon), 2))
        for lat, lon in make_clustered_locations(9, 100)
    ]
    points += [(math.nan, 0.0), (math.nan, 0.0), (math.inf, 0.0)]

    def overlaps(left_id, right_id):
        return left_id != right_id and all(
            abs(a - b) < 0.1 for a, b in zip(points[left_id], points[right_id])
        )

    ids = range(len(points))
    groups = find_connected_components(ids, overlaps)
    expected = [
        (i, min(groups[i]), len(groups[i]), sum(overlaps(i, j) for j in ids))
        for i in ids
    ]
    locations_df = make_locations_df(
        spark, [(location_id, "", "", *points[location_id]) for location_id in ids]
    )
    assert (
        sorted(
            collect_tuples(group_overlapping_locations(locations_df, points_per_cell=3))
        )
        == expected
    )


def test_labels_match_brute_force_with_dense_sites_and_locations(spark):
    sites, points = (
        [
            (float(lat), round(float(lon), 2))
            for lat, lon in make_clustered_locations(seed, 100)
        ]
        for seed in (1, 2)
    )
    expected = []
    for site in sites:
        matched_ids = [
            location_id
            for location_id, point in enumerate(points)
            if all(abs(a - b) < 0.05 for a, b in zip(site, point))
        ]
        expected.append(
            (
                *site,
                len(matched_ids),
                str(matched_ids[0]) if matched_ids else "Desconhecido",
            )
        )
    locations_df = make_locations_df(
        spark,
        [
            (location_id, "", str(location_id), *point)
            for location_id, point in enumerate(points)
        ],
    )
    actual_df = match_sites(
        make_df(spark, sites, "latitude double, longitude double"),
        locations_df,
        points_per_cell=8,
    )
    assert sorted(
        collect_tuples(
            actual_df.select("latitude", "longitude", "matches", "nome_localidade")
        )
    ) == sorted(expected)


def test_joining_aggregate_back_on_hot_key_uses_skew_join(spark):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS filler"
    )
    with overridden(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(
            null_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        )


def test_labelling_hot_site_without_broadcast_uses_skew_join(spark, data_dir):
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) / 30000 AS latitude",
        "-63D AS longitude",
        "md5(string(id)) AS filler",
    )
    labels = Labels.index(read_locations(spark, data_dir), broadcast_limit_bytes=0)
    with overridden(spark, LOW_THRESHOLD_CONF):
        assert "skew=true" in get_executed_plan(labels.apply(skewed_df))


def test_latest_readings_deduplicates_before_single_shuffle(spark, data_dir):
    plan = get_executed_plan(
        latest_readings(read_bronze(spark, data_dir), "chuva_mm").filter(
            "chuva_mm > 20"
        )
    )
    assert plan.count("Exchange") == 1
    pre_shuffle_plan = plan.partition("Exchange")[2]
    assert (
        "WindowGroupLimit" in pre_shuffle_plan and "umidade_pct" not in pre_shuffle_plan
    )


def test_rain_queries_shuffle_by_site_day_then_once_by_site(spark, data_dir):
    for query in (climate.dry_spells, climate.monthly_calendar_report):
        shuffles = re.findall(
            r"Exchange hashpartitioning\((.*?)\)",
            get_executed_plan(query(spark, data_dir)),
        )
        assert [len(keys.split(", ")) - 1 for keys in shuffles] == [
            2,
            3,
        ] and "data_medicao" in shuffles[1]


def test_daily_max_temperature_reuses_deduplication_shuffle(spark, data_dir):
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?)\)",
        get_executed_plan(climate.heat_waves(spark, data_dir)),
    )
    assert len(shuffles) == 2 and "data_medicao" in shuffles[1]
