"""Test each audit against its reference SQL."""

import pytest

from cuadra.audits import (
    access,
    contacts,
    instalments,
    integrity,
    profiles,
    supervisors,
)
from cuadra.audits import duckdb_sql as sql
from cuadra.operators import skew
from tests.support import assert_matches_sql, connect_duckdb, job_name

AUDITS = [
    (integrity.run_missing_values, sql.MISSING_VALUES),
    (integrity.run_instalment_key_problems, sql.INSTALMENT_KEY_PROBLEMS),
    (integrity.run_shared_contacts, sql.SHARED_CONTACTS),
    (integrity.run_missing_parents, sql.MISSING_PARENTS),
    (integrity.run_orphan_service_lines, sql.ORPHAN_SERVICE_LINES),
    (integrity.run_unknown_supervisors, sql.UNKNOWN_SUPERVISORS),
    (integrity.run_unlisted_values, sql.UNLISTED_VALUES),
    (integrity.run_amounts_out_of_range, sql.AMOUNTS_OUT_OF_RANGE),
    (instalments.run_unreconciled_purchases, sql.UNRECONCILED_PURCHASES),
    (instalments.run_misdated_instalments, sql.MISDATED_INSTALMENTS),
    (access.run_effective_privileges, sql.EFFECTIVE_PRIVILEGES),
    (access.run_nested_roles, sql.NESTED_ROLES),
    (supervisors.run_supervisor_chains, sql.SUPERVISOR_CHAINS),
    (contacts.run_contact_clusters, sql.CONTACT_CLUSTERS),
    (profiles.run_heavy_join_keys, sql.HEAVY_JOIN_KEYS),
]


@pytest.mark.parametrize(("job", "expected"), AUDITS, ids=job_name)
def test_audit_matches_sql(compare_on_all_extracts, job, expected):
    compare_on_all_extracts(job, expected)


def test_contact_clusters_match_sql_when_skewed_keys_are_salted(
    spark, hostile_dir, monkeypatch
):
    monkeypatch.setattr(skew, "FEW_ROWS", 0)
    assert_matches_sql(
        contacts.run_contact_clusters(spark, hostile_dir),
        sql.CONTACT_CLUSTERS,
        hostile_dir,
    )


def test_column_profile_is_close_to_exact_counts(spark, data_dir):
    profile = profiles.run_column_profile(spark, data_dir).collect()
    connection = connect_duckdb(data_dir)
    columns = [
        (table, column)
        for table in profiles.CARD_TABLES
        for column in connection.sql(f"FROM {table}").columns
    ]
    assert sorted((row.source_table, row.column_name) for row in profile) == sorted(
        columns
    )
    for row in profile:
        value_expr = f"nullif({row.column_name}::VARCHAR, '')"
        counts_sql = f"SELECT count(*), count({value_expr}), count(DISTINCT {value_expr}) FROM {row.source_table}"
        [(total, non_empty, distinct)] = connection.sql(counts_sql).fetchall()
        assert (row.row_count, row.missing) == (total, total - non_empty)
        assert 0 <= row.distinct_values <= non_empty
        assert abs(row.distinct_values - distinct) <= max(2, 0.05 * distinct)
