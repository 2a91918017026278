"""Traversal of parent-child hierarchies of any depth, using pointer jumping.

The input has one row per `node`, with its `parent` or null. A parent may be missing from the
table, and the hierarchy may contain cycles. Every iteration at least doubles the distance covered, so a
path of length d takes at most about log2(d) iterations, each over one row per node. Paths converge on
a few nodes near the root, so for large tables the hot keys are detected and salted in every iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.numbers import zero_if_null
from cuadra.operators.graphs import connected_components
from cuadra.operators.joins import lookup_join, semi_join, union_by_name
from cuadra.operators.lineage import measured_snapshot
from cuadra.operators.skew import skew_aware_join, is_small

# Three jumps quadruple the path length with as many shuffles as two doublings, and half the snapshots.
_JUMPS_PER_PASS = 3


def find_roots(edges: DataFrame) -> DataFrame:
    """Find the root of each node by following its parent references.

    Returns `node`, `endless` (whether the path runs into a cycle), and for paths that terminate: `top`
    (the last ancestor in the table), `depth` (the distance to it) and `beyond` (the missing parent that
    `top` references, if any). For a path that runs into a cycle, `beyond` is a node further along it.
    """
    paths = edges.select(
        "node",
        F.col("node").alias("top"),
        F.lit(0).cast("bigint").alias("depth"),
        F.col("parent").alias("beyond"),
        F.isnotnull("parent").alias("endless"),
    )
    resolved_dfs, previous_count = [], None
    while True:
        extended = _extend_paths(
            paths,
            union_by_name([*resolved_dfs, paths]),
            previous_count or edges.count(),
        )
        paths, unresolved_count = measured_snapshot(extended, F.count_if("endless"))
        # Each iteration resolves at least the shortest acyclic path, so no progress means only cyclic ones remain.
        if unresolved_count in (0, previous_count):
            return union_by_name([*resolved_dfs, paths])
        resolved_dfs.append(paths.filter("NOT endless"))
        paths = paths.filter("endless")
        previous_count = unresolved_count


def find_cycle_nodes(paths: DataFrame) -> DataFrame:
    """Return the `node`s that lie on a cycle, given the result of `find_roots`.

    Repeatedly drops the nodes that no unresolved path references, until all remaining nodes are referenced.
    """
    edges = paths.filter("endless").select("node", F.col("beyond").alias("parent"))
    previous_count = None
    while True:
        referenced = semi_join(
            edges, edges.select(F.col("parent").alias("node")), "node"
        )
        edges, remaining_count = measured_snapshot(
            _with_grandparents(referenced, edges, previous_count), F.count("*")
        )
        if remaining_count in (0, previous_count):
            return edges.select("node")
        previous_count = remaining_count


def sum_descendants(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over all descendants of each `node`, excluding the node itself.

    The measures must not be null, and should be high-precision decimals: intermediate sums on a cycle
    exceed the table's total before they are corrected. Ancestor-descendant pairs are never
    materialized, since their number is quadratic in the path length.
    """
    subtree_sums = _sum_subtrees(edges, measures)
    cycle_edges = edges.join(subtree_sums.filter("reached"), "node", "left_semi")
    totals = subtree_sums.filter(~F.col("reached")).select("node", *measures)
    totals = totals.unionByName(_sum_cycles(edges, cycle_edges, totals, measures))
    negated_values = edges.select(
        "node", *(F.negative(measure).alias(measure) for measure in measures)
    )
    return _sum_by_key(totals.unionByName(negated_values), "node", measures)


def _extend_paths(paths: DataFrame, known_paths: DataFrame, size: int) -> DataFrame:
    """Extend each unresolved path with the entry in `known_paths` for its `beyond` node.

    `size` is the number of paths. Small inputs jump several times. Large inputs jump once, since the
    hot keys of the next jump can only be detected in the result.
    """
    lookup_df = known_paths.selectExpr(
        "node AS next", "struct(top, depth, beyond, endless) AS rest"
    )
    for _ in range(_JUMPS_PER_PASS if is_small(size) else 1):
        # Resolved paths join on their own node, which distributes them evenly and leaves them unchanged.
        joined = skew_aware_join(
            paths.selectExpr("*", "if(endless, beyond, node) AS next"),
            lookup_df,
            "next",
            size=size,
        )
        paths = joined.selectExpr(
            "*", "endless AND rest IS NOT NULL AS goes_on"
        ).selectExpr(
            "node",
            "if(goes_on, rest.top, top) AS top",
            "if(goes_on, depth + 1 + rest.depth, depth) AS depth",
            "if(goes_on, rest.beyond, beyond) AS beyond",
            "goes_on AND rest.endless AS endless",
        )
    return paths


def _with_grandparents(df: DataFrame, edges: DataFrame, size: int | None) -> DataFrame:
    """Replace each row's `parent` with its grandparent in `edges`. `size` is an upper bound on the rows, if known."""
    lookup_df = edges.select(
        F.col("node").alias("parent"), F.col("parent").alias("grandparent")
    )
    # Avoid skew on null keys: a node without a parent joins on itself, which still yields a null parent.
    keyed = df.withColumn("parent", F.coalesce("parent", "node"))
    return (
        skew_aware_join(keyed, lookup_df, "parent", size=size)
        .drop("parent")
        .withColumnRenamed("grandparent", "parent")
    )


def _sum_subtrees(edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum the measures over each node and its descendants. Sums are invalid where `reached` flags a cycle.

    Before iteration k, a node holds the sum of the 2^k levels from itself downward and points to the
    ancestor 2^k levels up. Its sum is then added to that ancestor's. Once the set of receiving nodes
    stops shrinking, it contains only the nodes on cycles.
    """
    sums = edges.select("node", "parent", *measures)
    size, previous_count = edges.count(), None
    while True:
        sums_by_parent = _sum_by_key(sums.dropna(subset=["parent"]), "parent", measures)
        received = sums_by_parent.select(
            F.col("parent").alias("node"), F.struct(*measures).alias("received")
        )
        updated_sums = (
            _with_grandparents(sums, sums, size)
            .join(received, "node", "left")
            .select(
                "node",
                "parent",
                *(
                    (F.col(measure) + zero_if_null(f"received.{measure}")).alias(
                        measure
                    )
                    for measure in measures
                ),
                F.isnotnull("received").alias("reached"),
            )
        )
        sums, receiver_count = measured_snapshot(updated_sums, F.count_if("reached"))
        if receiver_count in (0, previous_count):
            return sums
        previous_count = receiver_count


def _sum_cycles(
    edges: DataFrame, cycle_edges: DataFrame, totals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """For each node on a cycle, sum the measures over the whole cycle and all subtrees attached to it."""
    components = connected_components(cycle_edges.select("node", "parent"))
    cycles = cycle_edges.join(components, "node", "left").select(
        "node", F.coalesce("component", "node").alias("cycle")
    )
    subtrees = totals.join(edges.select("node", "parent"), "node")
    candidates = cycle_edges.select("node", "parent", *measures).unionByName(subtrees)
    attached = lookup_join(
        candidates, cycles.withColumnRenamed("node", "parent"), "parent", "inner"
    )
    return lookup_join(cycles, _sum_by_key(attached, "cycle", measures), "cycle").drop(
        "cycle"
    )


def _sum_by_key(df: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(measure).alias(measure) for measure in measures))
