"""Access audits over a table of grant statements.

A grant gives its grantee (`beneficiario`) a role, a privilege or both. Any name that is granted as a role
is treated as a role; every other grantee is a user. Names are normalized to upper case before comparison.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions.columns import is_true
from cuadra.functions.text import empty_as_null
from cuadra.operators.graphs import shortest_path_lengths
from cuadra.operators.joins import salted_join, union_by_name, with_match_flag
from cuadra.operators.lineage import snapshot
from cuadra.operators.sketches import find_frequent_values
from cuadra.sources.extracts import read_extract

_PRIVILEGE_KEY = ("privilegio", "objeto")


def resolve_effective_privileges(statements: DataFrame) -> DataFrame:
    """Return each privilege that a user holds directly or through a directly granted role.

    A privilege is grantable only if it was granted directly to the user with the grant option.
    """
    user_grants, role_grants = _split_grants_by_grantee_type(statements)
    direct_privileges = user_grants.dropna(subset=["privilegio"]).select(
        "user_name", *_PRIVILEGE_KEY, "with_option"
    )
    role_privileges = (
        role_grants.dropna(subset=["privilegio"])
        .select(F.col("holder").alias("role_name"), *_PRIVILEGE_KEY)
        .distinct()
    )
    inherited_privileges = _join_role_members(user_grants, role_privileges)
    return (
        union_by_name([direct_privileges, inherited_privileges])
        .groupBy("user_name", *_PRIVILEGE_KEY)
        .agg(
            F.bool_or(F.isnull("role_name")).alias("is_direct"),
            F.count("role_name").alias("role_count"),
            F.bool_or(is_true("with_option")).alias("grantable"),
        )
    )


def resolve_nested_roles(statements: DataFrame) -> DataFrame:
    """Return every role that a user holds directly or transitively, with the length of the shortest grant chain.

    Shortest paths are computed on the role graph, starting from roles granted directly to users. Users
    far outnumber roles, so they are joined only once, at the end.
    """
    user_grants, role_grants = _split_grants_by_grantee_type(statements)
    role_distances = shortest_path_lengths(
        role_grants.select("holder", "role_name"),
        user_grants.select("role_name").dropna(),
    )
    user_roles = _join_role_members(
        user_grants, role_distances.withColumnRenamed("source", "role_name")
    )
    return user_roles.groupBy("user_name", F.col("target").alias("role_name")).agg(
        (F.min("hops") + 1).alias("hops")
    )


def _split_grants_by_grantee_type(statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upper-case and deduplicate the grants, classify them once, and return `(user_grants, role_grants)`."""
    column_aliases = {
        "beneficiario": "holder",
        "rol": "role_name",
        "privilegio": "privilegio",
        "objeto": "objeto",
    }
    normalized_cols = (
        F.upper(empty_as_null(column)).alias(alias)
        for column, alias in column_aliases.items()
    )
    grants = statements.select(
        *normalized_cols, F.col("con_opcion").alias("with_option")
    ).dropna(subset=["holder"])
    roles = grants.select(F.col("role_name").alias("holder"))
    classified = snapshot(
        with_match_flag(grants.distinct(), roles, "holder", "is_role")
    )
    return classified.filter("NOT is_role").withColumnRenamed(
        "holder", "user_name"
    ), classified.filter("is_role")


def _join_role_members(user_grants: DataFrame, role_rows: DataFrame) -> DataFrame:
    """Join each role's rows to its members. The join fans out, so roles with many members are salted."""
    memberships = user_grants.select("user_name", "role_name").dropna().distinct()
    return salted_join(
        memberships,
        role_rows,
        "role_name",
        find_frequent_values(user_grants, "role_name"),
    )


def run_effective_privileges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's privileges per object, held directly or through a role, and whether they are grantable."""
    return resolve_effective_privileges(read_extract(spark, data_dir, "permiso"))


def run_nested_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every role that each user holds, including those inherited through nested roles."""
    return resolve_nested_roles(read_extract(spark, data_dir, "permiso"))
