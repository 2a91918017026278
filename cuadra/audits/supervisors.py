"""Resolve each employee's supervisor chain to the root of the hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.hierarchy import find_roots, find_cycle_nodes
from cuadra.operators.joins import with_match_flag
from cuadra.sources.extracts import read_extract


def resolve_supervisor_chains(employees: DataFrame) -> DataFrame:
    """Return each employee's top-level manager, depth and chain status.

    `status` is `rooted` if the chain ends at an employee with no supervisor, `orphaned` if it ends at
    a missing supervisor, `in_cycle` if the employee is in a cycle, and `under_cycle` if it leads to one.
    """
    chains = find_roots(
        employees.select("rut", "rut_supervisor").toDF("node", "parent")
    )
    is_acyclic = ~F.col("endless")
    status = (
        F.when(F.col("on_cycle"), "in_cycle")
        .when(~is_acyclic, "under_cycle")
        .when(F.isnull("beyond"), "rooted")
        .otherwise("orphaned")
    )
    return with_match_flag(chains, find_cycle_nodes(chains), "node", "on_cycle").select(
        F.col("node").alias("rut"),
        status.alias("status"),
        F.when(is_acyclic, F.col("top")).alias("top_rut"),
        F.when(is_acyclic, F.col("depth")).cast("int").alias("depth"),
        F.when(is_acyclic, F.col("beyond")).alias("missing_supervisor"),
    )


def run_supervisor_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each employee's depth and top-level manager, flagging missing supervisors and cycles."""
    return resolve_supervisor_chains(read_extract(spark, data_dir, "empleado"))
