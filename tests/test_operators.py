"""Compare operators with brute-force results on both the small-input and large-input code paths."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import INFINITY, day, make_df
from tripstrata.operators.asof import History
from tripstrata.operators.components import connected_components
from tripstrata.operators.dedup import (
    MAX_BROADCAST_HASHES,
    first_sightings,
    find_duplicate_candidates,
)
from tripstrata.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    join_salted,
)
from tripstrata.operators.proximity import TILE_WIDTH_IN_RADII, cluster_by_proximity
from tripstrata.operators.quantiles import MAX_SORTED_VALUES, exact_quantiles
from tripstrata.quality.deliveries import repeated_files


def find_roots_by_flood_fill(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize("row_count", [5, MAX_BROADCAST_HASHES + 1])
def test_dedup_skips_existing_keys_and_keeps_min_row_per_new_key(spark, row_count):
    rows = [(1, 1, None), (None, 2, 5), (2, None, 7), (2, None, 6), (3, 3, None)]
    existing_df = make_df(spark, [(1, 1), (None, 2), (9, 9)], "a int, b int")
    new_df = first_sightings(
        make_df(spark, rows, "a int, b int, v int"),
        existing_df,
        ["a", "b"],
        ["v"],
        row_count,
    )
    assert_same_rows(new_df, [(2, None, 6), (3, 3, None)])


def test_duplicate_candidates_include_all_duplicates_and_exclude_unique_keys(spark):
    duplicates = [(1, 1, "a"), (1, 1, "b"), (None, 2, "c"), (None, 2, "c")]
    df = make_df(
        spark, [*duplicates, (1, 2, "d"), (None, None, "e")], "a int, b int, v string"
    )
    assert_same_rows(find_duplicate_candidates(df, ["a", "b"]), duplicates)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join_and_distributes_skewed_key(
    spark, configure, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000).selectExpr("if(id % 3 > 0, 0, nullif(id, 3)) AS key", "id")
    lookup = spark.range(0, 9000, 2).selectExpr("id AS key", "-id AS value")
    counts = df.groupBy("key").count()
    joined = join_salted(df, lookup, "key", counts.toDF("key", "copies"), "id", how)
    assert_same_rows(joined, df.join(lookup, "key", how))
    assert (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 8000
    )


def test_string_length_counts_toward_broadcast_limit(spark):
    short_df, long_df = (
        make_df(spark, [(text,), (None,)], "name string") for text in ("a", "a" * 2000)
    )
    assert broadcast_if_small(short_df, max_bytes=1000) is not short_df
    assert broadcast_if_small(long_df, max_bytes=1000) is long_df


@pytest.mark.parametrize(
    ("depth", "max_bytes", "is_broadcast"),
    [
        (4, MAX_BROADCAST_BYTES, True),
        (400, MAX_BROADCAST_BYTES, True),
        (4, 0, False),
        (400, 0, False),
    ],
)
def test_asof_join_matches_version_valid_at_event_time(
    spark, depth, max_bytes, is_broadcast
):
    rng = random.Random(5)
    versions = []
    for key, count in {1: depth, 2: 1, 3: 3}.items():
        starts = [
            day(day_number) for day_number in sorted(rng.sample(range(10, 600), count))
        ]
        for start, end in zip(starts, [*starts[1:], None], strict=True):
            versions.append((key, rng.choice(["a", "b", "c", None]), start, end))
    times = [None, *[day(i / 2) for i in range(1300)]]
    events = [
        (rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice(times)) for _ in range(2000)
    ]

    def get_name_as_of(key, time):
        matches = (
            v
            for v in versions
            if time and v[0] == key and v[2] <= time and (not v[3] or time < v[3])
        )
        return next((version[1] for version in matches), None)

    versions_df = make_df(
        spark,
        versions,
        "id int, name string, __start_at timestamp_ntz, __end_at timestamp_ntz",
    )
    joined = History(versions_df, "id", max_bytes).attach(
        make_df(spark, events, "place int, moment timestamp_ntz"),
        "place",
        "moment",
        {"label": "name"},
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert_same_rows(joined, [(*event, get_name_as_of(*event)) for event in events])


@pytest.mark.parametrize("max_sorted_values", [MAX_SORTED_VALUES, 20])
def test_exact_quantiles_match_nearest_rank(spark, max_sorted_values):
    rng = random.Random(2)
    groups = {
        "hot": [rng.uniform(20, 21) for _ in range(3000)],
        "tied": [float(rng.randrange(3)) for _ in range(50)],
        "signed": [rng.uniform(-1e6, 10) for _ in range(30)],
        "odd": [0.0, -0.0, 1e-300, INFINITY],
        "ten": [float(i) for i in range(10)],
        "single": [4.0],
    }
    quantiles = {"p50": Fraction(1, 2), "p90": Fraction(9, 10), "top": Fraction(1)}
    df = make_df(
        spark,
        [(name, v) for name, values in groups.items() for v in values],
        "g string, v double",
    )
    expected = []
    for name, values in groups.items():
        quantile_values = [
            sorted(values)[math.ceil(q * len(values)) - 1] for q in quantiles.values()
        ]
        expected.append(
            (name, len(values), *quantile_values, sum(values) / len(values))
        )
    assert_same_rows(
        exact_quantiles(df, ["g"], "v", quantiles, {"mean": "v"}, max_sorted_values),
        expected,
    )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(8)
    chain = rng.sample(range(150), 150)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(299, leaf) for leaf in range(200, 299)],
        (7, 7),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    roots = find_roots_by_flood_fill({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a int, b int")), expected
    )


def test_proximity_clusters_match_all_pairs_comparison(spark):
    rng, radius = random.Random(4), 10
    centres = {0: 0, 1: TILE_WIDTH_IN_RADII * radius, 2: 5000, 3: -7000}
    points = {
        (group, centre + rng.randrange(-90, 90), centre + rng.randrange(-90, 90))
        for group, centre in centres.items()
        for _ in range(160)
    }
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if a[0] == b[0] and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= radius
    ]
    roots = find_roots_by_flood_fill(points, edges)
    sizes = Counter(roots.values())
    clusters = cluster_by_proximity(
        make_df(spark, list(points), "g int, x bigint, y bigint"), ["g"], radius
    )
    assert_same_rows(
        clusters.selectExpr(
            "g", "x", "y", "root.x AS root_x", "root.y AS root_y", "cluster_size"
        ),
        [
            (*point, *root[1:], sizes[root])
            for point, root in roots.items()
            if sizes[root] > 1
        ],
    )


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_duplicate_file_detection_is_exact_despite_hash_collisions(spark, hash_bits):
    files = {
        "first": [(1, None), (1, None), (2, 2)],
        "reordered": [(2, 2), (1, None), (1, None)],
        "other counts": [(1, None), (2, 2), (2, 2)],
        "null moved": [(None, 1), (None, 1), (2, 2)],
    }
    rows = [
        (*row, name, day(i))
        for i, (name, content) in enumerate(files.items())
        for row in content
    ]
    raw_df = make_df(
        spark, rows, "a int, b int, source_file string, landed_at timestamp_ntz"
    )
    assert_same_rows(repeated_files(raw_df, hash_bits), [("reordered", "first", 3)])
