import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from tallydeck.operators import keyed
from tallydeck.operators.components import connected_components
from tallydeck.operators.proximity import with_cluster
from tallydeck.operators.running import range_partition_into_blocks, running_totals
from tallydeck.sources.tables import records_to_df
from tests.compare import assert_rows
from tests.samples import at

GRAPHS = {
    "ordered chain": [(node, node + 1) for node in range(400)],
    "hub with a tail": [(7, node) for node in range(300)] + [(299, 300), (300, 301)],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3), (4, None)],
    "sparse random": [
        tuple(random.Random(edge).sample(range(500), 2)) for edge in range(300)
    ],
    "no edges": [],
}


def table(spark, schema, rows):
    column_names = [column.split()[0] for column in schema.split(",")]
    return records_to_df(
        spark, [dict(zip(column_names, row, strict=True)) for row in rows], schema
    )


def group_by_label(member_labels):
    groups = defaultdict(set)
    for member, label in member_labels:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def brute_force_groups(edges):
    component_by_node = {}
    for a, b in edges:
        if component_by_node.get(a, a) is not component_by_node.get(b):
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def compute_clusters(spark, points, **options):
    points_df = table(
        spark,
        "id int, x double, y double, z double",
        [(id_, *point) for id_, point in enumerate(points)],
    )
    return group_by_label(
        with_cluster(points_df, 1.0, **options).select("id", "cluster").collect()
    )


@pytest.mark.parametrize("graph", GRAPHS)
def test_connected_components_match_brute_force(spark, graph):
    actual = connected_components(table(spark, "a int, b int", GRAPHS[graph])).collect()
    assert group_by_label(actual) == brute_force_groups(
        (a, b) for a, b in GRAPHS[graph] if b is not None and a != b
    )
    assert len(actual) == len({row.node for row in actual})


@pytest.mark.parametrize("direct_pairs", [1, 1024])
def test_clusters_match_brute_force_with_box_splitting_or_direct_comparison(
    spark, direct_pairs
):
    rng = random.Random(3)
    centres = [[rng.uniform(-4, 4) for _ in range(3)] for _ in range(70)]
    points = [
        [value + rng.gauss(0, 0.15) for value in rng.choice(centres)]
        for _ in range(700)
    ]
    points += points[:20]
    neighbour_pairs = [
        (a, b)
        for a, b in combinations(range(len(points)), 2)
        if math.dist(points[a], points[b]) <= 1
    ]
    expected = brute_force_groups(
        [*neighbour_pairs, *[(node, node) for node in range(len(points))]]
    )
    assert 5 < len(expected) < 60
    assert compute_clusters(spark, points, direct_pairs=direct_pairs) == expected


@pytest.mark.parametrize(
    ("bridge", "clusters"),
    [([], 2), ([(0.25 + 0.999 / 2**0.5, 0.25 - 0.999 / 2**0.5, 0.0)], 1)],
)
def test_dense_lines_just_outside_radius_merge_only_with_bridge_point(
    spark, bridge, clusters
):
    offset = 1.002 / 2**0.5
    positions = [step / 20_000 for step in range(10_000)]
    points = [(pos, pos, 0.0) for pos in positions] + [
        (pos + offset, pos - offset, 0.0) for pos in positions
    ]
    assert len(compute_clusters(spark, points + bridge)) == clusters


@pytest.mark.parametrize("partitions", [30], indirect=True)
def test_range_partitioning_splits_hot_key_into_balanced_blocks(spark, partitions):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 500, id % 1000) AS visitor", "id % 3 AS at", "id"
    )
    blocks = [
        row.block
        for row in sorted(
            range_partition_into_blocks(df.union(df), "visitor", "at", "id").collect()
        )
    ]
    assert len(blocks) == 30_000 and blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < 2 * len(blocks) / partitions


@pytest.mark.parametrize("n_rows", [10_000, 30_000])
def test_window_over_blocks_bounds_rows_per_task_as_input_grows(
    spark, monkeypatch, n_rows
):
    monkeypatch.setattr(
        "tallydeck.operators.running.ROWS_PER_BLOCK", 1_000, raising=False
    )
    blocks_df = range_partition_into_blocks(
        spark.range(n_rows).selectExpr("id % 700 AS visitor", "id"), "visitor", "id"
    )
    ranked_df = blocks_df.selectExpr(
        "row_number() OVER (PARTITION BY block, visitor ORDER BY id) AS position"
    )
    rows_per_task = Counter(
        row.task
        for row in ranked_df.selectExpr(
            "position", "spark_partition_id() AS task"
        ).collect()
    )
    assert rows_per_task.total() == n_rows and max(rows_per_task.values()) < 2_000


@pytest.mark.parametrize("restart_daily", [False, True])
def test_running_totals_match_brute_force(spark, restart_daily):
    rng = random.Random(9)
    start = at("2025-03-01 23:58")
    times = [
        start + timedelta(days=rng.choice([0, 1, 5]), seconds=rng.randrange(240))
        for _ in range(400)
    ]
    events = [(time, rng.randint(-3, 9)) for time in times]

    def compute_expected_total(window_end):
        window_start = (
            window_end.replace(hour=0, minute=0, second=0)
            if restart_daily
            else min(times)
        )
        return sum(
            amount for time, amount in events if window_start <= time <= window_end
        )

    actual_df = running_totals(
        table(spark, "at timestamp_ntz, n bigint", events), ["n"], restart_daily
    )
    assert_rows(
        actual_df.select("at", "total_n"),
        [(time, compute_expected_total(time)) for time in set(times)],
    )


def test_diff_round_trip_and_upsert_handle_null_keys(spark):
    old_df = table(
        spark, "k int, v int", [(None, 1), (1, None), (2, 2), (3, None), (5, None)]
    )
    new_df = table(
        spark, "k int, v int", [(None, 9), (1, None), (2, None), (4, None), (5, 5)]
    )
    changes_df = keyed.diff_by_key(old_df, new_df, ["k"])
    expected = {None: "update", 2: "update", 3: "delete", 4: "insert", 5: "update"}
    assert_rows(changes_df.select("k", "change"), list(expected.items()))
    assert_rows(keyed.apply_changes(old_df, changes_df, ["k"]), new_df)
    assert_rows(keyed.upsert(old_df, new_df, ["k"]), [*new_df.collect(), (3, None)])


def test_duplicate_key_raises_even_when_action_reads_no_columns(spark):
    df = table(spark, "k string, v int", [("a", 1), ("b", 2), ("a", 3)])
    assert keyed.require_unique(df, ["k", "v"], "things").count() == 3
    with pytest.raises(PySparkException, match='duplicate key in things: {"k":"a"}'):
        keyed.require_unique(df, ["k"], "things").count()
