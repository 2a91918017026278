"""Clusters of people who share contact details. Each must be resolved as a whole before enforcing uniqueness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.text import ascii_lower
from cuadra.operators.checks import find_duplicate_values
from cuadra.operators.graphs import connected_components
from cuadra.operators.lineage import measured_snapshot
from cuadra.operators.skew import skew_aware_join
from cuadra.sources.extracts import read_extract


def find_contact_clusters(people: DataFrame) -> DataFrame:
    """Return the cluster id and size for everyone linked to another person by a shared phone or e-mail address.

    Each shared value is represented by the smallest `numrun` that uses it, so even a placeholder used by
    a third of all people collapses to one node. Only people with both a shared phone and a shared e-mail
    address create edges, so the iterative connected components step runs on a small graph.
    """
    contacts = people.select(
        "numrun", "telefono", ascii_lower(F.trim("email")).alias("email")
    )
    linked = contacts
    for column in ("telefono", "email"):
        duplicate_values = find_duplicate_values(
            contacts, [column], F.min("numrun").alias(f"by_{column}")
        ).drop("row_count")
        linked = skew_aware_join(linked, duplicate_values, column, source=contacts)
    matched = linked.select("numrun", "by_telefono", "by_email").filter(
        _min_linked_id().isNotNull()
    )
    linked, row_count = measured_snapshot(matched, F.count("*"))

    components = connected_components(linked.select("by_telefono", "by_email"))
    members = skew_aware_join(
        linked.select("numrun", _min_linked_id().alias("node")),
        components,
        "node",
        size=row_count,
    ).select("numrun", F.coalesce("component", "node").alias("cluster_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return skew_aware_join(members, cluster_sizes, "cluster_id", size=row_count).select(
        "numrun", "cluster_id", "cluster_size"
    )


def _min_linked_id() -> Column:
    return F.least("by_telefono", "by_email")


def run_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of people linked by shared e-mail addresses or phone numbers."""
    return find_contact_clusters(read_extract(spark, data_dir, "persona"))
