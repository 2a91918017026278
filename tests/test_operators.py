"""Test the distributed operators against brute-force reference implementations on adversarial inputs."""

import random
from collections import Counter, deque
from itertools import accumulate
from unittest import mock

import pytest
from pyspark.sql import functions as F

from cuadra.functions.columns import desc_nulls_first
from cuadra.operators import graphs, hierarchy, joins, ordering, sketches, skew
from tests.support import (
    NO_COALESCE_SETTINGS,
    to_multiset,
    create_df,
    get_executed_plan,
    collect_rows,
    settings,
)

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(params=["few", "many"])
def row_count(request, monkeypatch):
    """Run a test with the default row threshold, then with a threshold of zero so that hot keys are salted."""
    if request.param == "many":
        monkeypatch.setattr(skew, "FEW_ROWS", 0)


@pytest.fixture(autouse=True)
def several_partitions(spark):
    """Stop Spark from coalescing these small tables into one partition, which would hide partition boundary bugs."""
    with settings(spark, NO_COALESCE_SETTINGS):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame of 90,000 rows, a third of which have key 0."""
    return spark.range(90_000, numPartitions=30).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )


def test_row_numbers_do_not_depend_on_partitioning(spark):
    rows = [(random.Random(n).choice([None, *range(20)]), n) for n in range(500)]
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, -(row[0] or 0), row[1])
    )
    for num_partitions in (1, 7):
        df = create_df(spark, "a bigint, b bigint", rows).repartition(num_partitions)
        numbered_df = ordering.number_rows(df, [desc_nulls_first("a"), "b"], "n")
        assert collect_rows(numbered_df) == [
            (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
        ]


def test_duplicate_rows_are_numbered_across_multiple_partitions(hot_rows):
    numbered_df = ordering.number_rows(
        hot_rows.select("key"), ["key"], "n", has_copies=True
    )
    assert collect_rows(
        numbered_df.agg(F.count_distinct("n"), F.min("n"), F.max("n"))
    ) == [(90_000, 1, 90_000)]
    assert (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 20_000
    )


def test_running_total_carries_across_range_partitions(spark):
    rng = random.Random(0)
    rows = [
        (0 if n % 2 else rng.randrange(9), n, rng.randint(-9, 9)) for n in range(2000)
    ]
    expected = []
    for group in range(9):
        group_rows = [row for row in rows if row[0] == group]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    df = create_df(spark, "g bigint, n bigint, v bigint", rows)
    assert to_multiset(
        ordering.with_running_total(df, ["g"], ["n"], "v", "total")
    ) == to_multiset(expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = create_df(
        spark,
        "a bigint, b string",
        [(1, "x"), (1, "x"), (1, None), (None, None), (0, ""), (2, "y")],
    )
    lookup_df = create_df(
        spark,
        "a bigint, b string, v int",
        [(1, "x", 1), (1, None, 2), (None, None, 3), (0, "", 4)],
    )
    assert to_multiset(
        joins.lookup_join(df, lookup_df, ["a", "b"], how)
    ) == to_multiset(df.join(lookup_df, ["a", "b"], how))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partition_when_lookup_is_aggregated(
    spark, hot_rows, how
):
    lookup_df = hot_rows.groupBy("key").count()
    with settings(spark, LARGE_DATA_SETTINGS):
        assert "skew=true" not in get_executed_plan(
            hot_rows.join(lookup_df, "key", how)
        )
        assert "skew=true" in get_executed_plan(
            joins.lookup_join(hot_rows, lookup_df, "key", how)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_balanced_partitions(spark, hot_rows, how):
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        salted_df = joins.salted_join(
            hot_rows,
            lookup_df,
            "key",
            sketches.find_frequent_values(hot_rows, "key"),
            how,
        )
        assert to_multiset(salted_df) == to_multiset(
            hot_rows.join(lookup_df, "key", how)
        )
        assert (
            salted_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < 9_000
        )


def test_skew_aware_join_scans_for_hot_keys_only_above_row_threshold(
    spark, hot_rows, monkeypatch
):
    lookup_df = spark.range(0, 90_000, 2).selectExpr("id AS key", "-id AS value")

    def get_max_partition_size(row_threshold: int) -> int:
        monkeypatch.setattr(skew, "FEW_ROWS", row_threshold)
        joined_df = skew.skew_aware_join(hot_rows, lookup_df, "key", size=90_000)
        return (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        },
    ):
        assert (
            get_max_partition_size(row_threshold=89_999)
            < 9_000
            < 30_000
            <= get_max_partition_size(row_threshold=90_000)
        )


def test_aggregation_runs_before_anti_join(spark, hot_rows):
    right_df = create_df(spark, "key bigint", [(1,), (1,), (None,)])
    unmatched_df = joins.anti_join_aggregated(
        hot_rows.filter("key < 3").groupBy("key").count(), right_df, "key"
    )
    assert to_multiset(unmatched_df) == to_multiset([(0, 30_000), (2, 1)])
    plan = unmatched_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("Aggregate")


def test_set_difference_matches_subtract(spark):
    left_df = create_df(
        spark,
        "a bigint, b string",
        [(1, "x"), (1, "x"), (1, None), (None, None), (2, "y"), (2, "y")],
    )
    right_df = create_df(
        spark, "a bigint, b string", [(1, "x"), (None, None), (3, "z")]
    )
    assert (
        to_multiset(joins.set_difference(left_df, right_df))
        == to_multiset(left_df.subtract(right_df))
        == to_multiset([(1, None), (2, "y")])
    )


def test_finds_hot_keys_among_many_rare_keys(hot_rows):
    df = hot_rows.withColumn(
        "key", F.when(F.col("id") % 90 == 1, -1).otherwise(F.col("key"))
    )
    assert to_multiset(sketches.find_hot_keys(df, "key", 0.01)) == to_multiset(
        [(0, 30_000, 90_000), (-1, 1_000, 90_000)]
    )


def make_edge_case_parent_map() -> dict[int, int | None]:
    """Build a node-to-parent map of edge cases.

    Includes a long chain, a long cycle with a tail, a star, a missing parent, short cycles and a random subgraph.
    """
    rng = random.Random(0)
    parents = {n: n - 1 if n else None for n in range(300)}
    parents |= {1000 + n: 1000 + (n + 1) % 67 for n in range(67)} | {
        1067 + n: 1066 + n for n in range(130)
    }
    parents |= {2000 + n: 150 for n in range(200)} | {
        3000: 9999,
        3001: 3000,
        3002: 3002,
        3003: 3004,
        3004: 3003,
    }
    return parents | {
        4000 + n: rng.choice([None, *range(4000, 4150)]) for n in range(150)
    }


def get_ancestor_chain(node: int, parents: dict[int, int | None]) -> list[int]:
    chain = {}
    while node in parents and node not in chain:
        chain[node], node = True, parents[node]
    return list(chain)


def test_finds_roots_and_cycle_nodes(spark, row_count):
    parents = make_edge_case_parent_map()
    roots_df = hierarchy.find_roots(
        create_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert roots_df.count() == len(parents)
    for row in roots_df.collect():
        chain = get_ancestor_chain(row.node, parents)
        assert row.endless == (parents[chain[-1]] in parents)
        assert row.endless or (row.top, row.depth, row.beyond) == (
            chain[-1],
            len(chain) - 1,
            parents[chain[-1]],
        )
    cycle_nodes = [
        (node,)
        for node in parents
        if parents[get_ancestor_chain(node, parents)[-1]] == node
    ]
    assert to_multiset(hierarchy.find_cycle_nodes(roots_df)) == to_multiset(cycle_nodes)


def test_sum_descendants_counts_each_descendant_once(spark, row_count):
    parents = make_edge_case_parent_map()
    expected = Counter(dict.fromkeys(parents, 0))
    for node in parents:
        expected.update(dict.fromkeys(get_ancestor_chain(node, parents)[1:], node))
    edges_df = create_df(
        spark,
        "node bigint, parent bigint, pay bigint",
        [(*edge, edge[0]) for edge in parents.items()],
    )
    assert to_multiset(hierarchy.sum_descendants(edges_df, ["pay"])) == to_multiset(
        list(expected.items())
    )


def compute_shortest_distances(
    source: int, edges: list[tuple[int, int]]
) -> dict[int, int]:
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for target in {
            target for start, target in edges if start == node
        } - distances.keys():
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def test_connected_components_on_permuted_path_star_and_random_graph(spark, row_count):
    rng = random.Random(0)
    path = rng.sample(range(150), 150)
    edges = (
        list(zip(path, path[1:])) + [(500, n) for n in range(450, 500)] + [(900, 900)]
    )
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    undirected_edges = [pair for a, b in edges if a != b for pair in ((a, b), (b, a))]
    expected = [
        (node, min(compute_shortest_distances(node, undirected_edges)))
        for node in {a for a, _ in undirected_edges}
    ]
    assert to_multiset(
        graphs.connected_components(
            create_df(spark, "a bigint, b bigint", [*edges, (901, None)])
        )
    ) == to_multiset(expected)


def test_shortest_path_lengths_on_cycle_with_shortcuts(spark):
    edges = [(n, (n + 1) % 40) for n in range(40)] + [
        (3, 20),
        (25, 7),
        (5, 5),
        (0, 1),
        (50, 0),
    ]
    expected = [
        (source, *node_distance)
        for source in (50, 21, 99)
        for node_distance in compute_shortest_distances(source, edges).items()
    ]
    sources_df = create_df(spark, "node bigint", [(50,), (21,), (21,), (99,)])
    assert to_multiset(
        graphs.shortest_path_lengths(
            create_df(spark, "a bigint, b bigint", edges), sources_df
        )
    ) == to_multiset(expected)


def test_single_source_shortest_paths_on_chain_write_one_row_per_edge(spark):
    with mock.patch.object(
        graphs, "measured_snapshot", wraps=graphs.measured_snapshot
    ) as snapshot_spy:
        graphs.shortest_path_lengths(
            spark.range(14).selectExpr("id", "id + 1"), spark.range(1)
        )
    assert sum(call.args[0].count() for call in snapshot_spy.call_args_list) == 14
