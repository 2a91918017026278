"""Test the LLM jobs against brute-force and SQL references on sample data with edge cases, and on empty tables."""

import math
from unittest import mock

import pytest

from cuadra.jobs import find_jobs
from cuadra.llm import duckdb_sql
from cuadra.session import run_concurrently
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, sample, write_corpus
from tests.support import assert_matches_sql, to_multiset

JOBS = find_jobs(["llm"])
NATIVE_JOBS = ["line_dedup", "contamination", "license_scan"]


@pytest.fixture(scope="module")
def tables():
    edge_case_vectors = [
        None,
        [None] * 64,
        [math.nan] * 64,
        [math.inf] * 64,
        [0.0] * 64,
    ]
    vector_rows = [
        {"vec_id": -100 * n, "embedding": vector}
        for n, vector in enumerate(edge_case_vectors, start=1)
    ]
    return {
        "documents": sample("documents", "sf0.001")
        + [{"doc_id": -n, "text": t} for n, t in enumerate(EDGE_CASE_TEXTS, 1)],
        "embeddings": sample("embeddings") + vector_rows,
        "benchmark": sample("benchmark")
        + [{"item_id": 100, "text": "one"}, {"item_id": 99, "text": "One!"}],
    }


@pytest.fixture(scope="module")
def folder(tables, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        *NATIVE_JOBS,
        "near_duplicates",
        "nearest_vectors",
        "token_files",
        "bpe_round_trip",
    ],
)
def test_job_matches_brute_force_and_sql(spark, tables, folder, name):
    texts = {row["doc_id"]: row["text"] for row in tables["documents"]}
    vectors = {row["vec_id"]: row["embedding"] for row in tables["embeddings"]}
    benchmark_items = [(row["item_id"], row["text"]) for row in tables["benchmark"]]
    expected = {
        "near_duplicates": lambda: brute_force.near_duplicates(texts, 2),
        "nearest_vectors": lambda: brute_force.nearest_vectors(vectors),
        "line_dedup": lambda: brute_force.line_dedup(texts),
        "token_files": lambda: brute_force.token_files(texts),
        "contamination": lambda: brute_force.contamination(texts, benchmark_items),
        "bpe_round_trip": lambda: brute_force.bpe_round_trip(texts),
        "license_scan": lambda: brute_force.find_license_mentions(texts),
    }[name]()
    result_df = JOBS[name](spark, folder)
    assert to_multiset(
        result_df.select(result_df.columns[: len(expected[0])])
    ) == to_multiset(expected)
    if sql := getattr(duckdb_sql, name.upper(), None):
        assert_matches_sql(result_df, sql, folder)


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_corpus_dir = write_corpus(tmp_path)
    assert (
        run_concurrently(
            spark, lambda job: job(spark, empty_corpus_dir).collect(), JOBS.values()
        )
        == [[]] * 10
    )


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_native_job_runs_without_python_workers(spark, folder, name):
    with mock.patch.object(spark.sparkContext, "pythonExec", "no-such-python"):
        assert JOBS[name](spark, folder).collect()
