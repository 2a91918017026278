"""Connected components and reachability, implemented with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.operators.joins import lookup_join, union_by_name
from cuadra.operators.lineage import measured_snapshot, snapshot
from cuadra.operators.skew import skew_aware_join

_HOPS_PER_PASS = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` linked to another in a two-column edge list with its `component` (minimum node id).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star centred on its minimum node. The edge
    count never grows, and a node's neighbours are only aggregated, never collected into a list. The
    centres of large components are salted to mitigate skew.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    star_edges, num_edges = measured_snapshot(
        oriented_edges.filter("high > low").distinct(), F.count("*")
    )
    while not _is_star_forest(star_edges):
        star_edges, num_edges = measured_snapshot(
            _small_star(_large_star(star_edges, num_edges), num_edges, star_edges),
            F.count("*"),
        )
    return star_edges.toDF("node", "component").union(
        star_edges.select("low", "low").distinct()
    )


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `hops` along directed edges from each `source` to every reachable `target` (0 to itself).

    Uses breadth-first search: each pass expands only the frontier of the previous pass. Only pairs that belong
    in the result are generated, and the number of passes grows with the longest distance.
    """
    adjacency_df = snapshot(
        edges.toDF("target", "next").filter("target != next").distinct()
    )
    frontier = snapshot(
        sources.toDF("source")
        .distinct()
        .selectExpr("source", "source AS target", "0 AS hops")
    )
    visited_dfs = [frontier]
    depth = 0
    frontier_size = True
    while frontier_size:
        level_dfs = []
        for depth in range(depth + 1, depth + _HOPS_PER_PASS + 1):
            neighbours_df = lookup_join(
                frontier, adjacency_df, "target", "inner"
            ).selectExpr("source", "next AS target")
            level_dfs.append(
                frontier := neighbours_df.distinct().withColumn("hops", F.lit(depth))
            )
        min_hops_df = (
            union_by_name(visited_dfs + level_dfs)
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        new_pairs_df = min_hops_df.filter(F.col("hops") > depth - _HOPS_PER_PASS)
        new_pairs_df, frontier_size = measured_snapshot(
            new_pairs_df, F.count_if(F.col("hops") == depth)
        )
        visited_dfs.append(new_pairs_df)
        frontier = new_pairs_df.filter(F.col("hops") == depth)
    return union_by_name(visited_dfs)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours.

    Edges that become duplicates still differ in `via`, so salting can distribute them across partitions.
    """
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = skew_aware_join(edges, min_neighbours_df, "low", size=size)
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low", "low AS via")


def _small_star(edges: DataFrame, size: int, source: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum. `source` has the same `high` values as `edges`."""
    joined_df = skew_aware_join(
        edges, _min_neighbours(edges), "high", size=size, source=source
    )
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lower)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.bool_or("has_lower").alias("has_lower"), F.count("*").alias("degree")
    )
    return degrees_df.filter("has_lower AND degree > 1").isEmpty()
