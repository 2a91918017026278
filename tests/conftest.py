"""Shared fixtures: a local Spark session, per-test warehouses, and input extract directories."""

from unittest import mock

import pytest

from cuadra.policy import RUN_DATE_VARIABLE
from cuadra.session import build_session, run_concurrently
from cuadra.sources.warehouse import Warehouse
from tests.hostile import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_scalable,
    get_data_dir,
    write_extracts,
)


@pytest.fixture(autouse=True)
def run_date(monkeypatch):
    """Pin the run date to that of the sample extracts, which the reference SQL assumes."""
    monkeypatch.setenv(RUN_DATE_VARIABLE, "2025-09-15")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with DST transitions at midnight to verify that results are time zone independent.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.maxMetadataStringLength": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("hostile"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def compare_on_all_extracts(spark, sample_dir, hostile_dir, empty_dir):
    """Return a function that compares a job with its reference SQL on all three datasets concurrently.

    Each dataset has its own session and database. Every DataFrame the job writes or returns must have a scalable plan.
    """
    sessions = {
        extract_dir: spark.newSession()
        for extract_dir in (sample_dir, hostile_dir, empty_dir)
    }
    for session in sessions.values():
        session.catalog.setCurrentDatabase(Warehouse(session).database())

    def compare(job, sql):
        def compare_on_dataset(extract_dir):
            assert_matches_sql(
                assert_scalable(job(sessions[extract_dir], extract_dir)),
                sql,
                extract_dir,
            )

        original_write = type(spark.range(0)).write.fget
        with mock.patch.object(
            type(spark.range(0)),
            "write",
            property(lambda df: original_write(assert_scalable(df))),
        ):
            run_concurrently(spark, compare_on_dataset, sessions)

    return compare
