"""Tests that lookup joins return the same rows under every join strategy and shuffle few unmatched documents."""

import pytest
from pyspark.sql import functions as F

from cuadra.llm import lookups, sieve
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import to_multiset, create_df, settings, count_shuffled_rows


@pytest.fixture(params=["broadcast", "sifted", "shuffled"])
def route(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    if request.param == "shuffled":
        monkeypatch.setattr(sieve, "MOST_KEYS_PER_WORD", 0)


@pytest.mark.parametrize(
    ("most_words", "strays"), [(sieve.MOST_WORDS, 0.02), (64, 0.55)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, most_words, strays
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    df = spark.range(-50_000, 50_000).selectExpr("CAST(id AS int) AS id")
    candidates_df, unmatched_df = sieve.split_by_candidate_keys(
        df, spark.range(-50_000, 50_000, 50), "id"
    )
    n_candidates, n_true_positives = candidates_df.agg(
        F.count("*"), F.count_if(F.col("id") % 50 == 0)
    ).first()
    assert n_true_positives == 2_000
    assert n_candidates + unmatched_df.count() == 100_000
    assert n_candidates - n_true_positives < strays * 98_000


def test_empty_bloom_filter_matches_no_rows(spark):
    df = create_df(spark, "id long", [(1,), (None,)])
    candidates_df, unmatched_df = sieve.split_by_candidate_keys(
        df, spark.range(0), "id"
    )
    assert candidates_df.isEmpty()
    assert to_multiset(unmatched_df) == to_multiset(df)


def test_join_findings_handles_null_and_duplicate_ids(spark, route):
    texts = [
        (1, "bad"),
        (1, "bad"),
        (1, "good"),
        (None, "bad"),
        (None, "good"),
        (2, None),
        (3, "good"),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "_word", "_bits")
    findings_df = (
        docs_df.filter("text <=> 'bad' OR text IS NULL")
        .select("doc_id", lookups.text_hash())
        .distinct()
    )
    joined_df, findings_col = lookups.join_findings(docs_df, findings_df)
    assert joined_df.columns == [*docs_df.columns, findings_col]
    assert to_multiset(
        joined_df.select("doc_id", "text", F.isnull(findings_col))
    ) == to_multiset([(*row, row[1] == "good") for row in texts])


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sparse_lookup_matches_plain_join(spark, route, how):
    df = spark.range(600).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 700, 7).selectExpr("id AS key", "-id AS value")
    assert to_multiset(
        lookups.join_lookup(df, lookup_df, "key", how, sparse=True)
    ) == to_multiset(df.join(lookup_df, "key", how))


def test_unmatched_documents_skip_shuffle_when_findings_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    docs_df = spark.range(50_000).selectExpr(
        "id AS doc_id", "concat('text ', id) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered_df = lookups.exclude_documents(
            docs_df,
            docs_df.filter("doc_id % 100 = 0").select("doc_id", lookups.text_hash()),
        )
        assert count_shuffled_rows(filtered_df) < 3_000
    assert filtered_df.count() == 49_500
