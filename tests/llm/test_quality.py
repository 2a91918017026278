"""Tests for the factorization machine and for quality scoring on held-out documents."""

from itertools import combinations

import numpy as np
import pytest

from cuadra.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from cuadra.llm.quality import fit_quality_model, score_quality
from cuadra.llm.queries import run_quality_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, get_data_dir, create_df


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=9), rng.normal(size=(3, 9))
    )
    row = {1: 0.5, 4: -2.0, 5: 1.0, 8: 3.0}
    interaction_term = sum(
        model.factors[:, a] @ model.factors[:, b] * row[a] * row[b]
        for a, b in combinations(row, 2)
    )
    linear_term = sum(model.weights[feature] * value for feature, value in row.items())
    sparse_rows = SparseRows(
        np.array(list(row)), np.array(list(row.values())), np.array([0, 4])
    )
    assert model.logits(sparse_rows) == pytest.approx(
        model.bias + linear_term + interaction_term
    )


def test_feature_interactions_learn_xor():
    xor_inputs = SparseRows(
        np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8), np.arange(5) * 2
    )
    model = fit_factorization_machine(
        xor_inputs, np.array([0, 1, 1, 0]), features=4, rank=4, steps=600
    )
    assert model.probabilities(xor_inputs) == pytest.approx([0, 1, 1, 0], abs=0.1)


def test_classifies_held_out_documents_accurately(spark):
    scores = {
        row.doc_id: row
        for row in run_quality_scores(spark, get_data_dir("sf0.01")).collect()
    }
    for quality in (0, 1):
        class_rows = [
            scores[label["doc_id"]]
            for label in sample("labels")
            if label["quality"] == quality
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.9
        )


def test_scores_are_independent_of_held_out_labels_language_and_source(spark, tmp_path):
    scores = run_quality_scores(spark, get_data_dir("sf0.001")).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out_ids)}
        for row in sample("labels", "sf0.001")
    ]
    masked_docs = [
        row | {"lang": None, "source": "other"}
        for row in sample("documents", "sf0.001")
    ]
    assert to_multiset(
        run_quality_scores(
            spark, write_corpus(tmp_path, documents=masked_docs, labels=flipped_labels)
        )
    ) == to_multiset(scores)


def test_uses_metadata_features_and_scores_edge_case_rows(spark):
    rows = (
        [(n, "the same text") for n in range(100)]
        + [(100, text) for text in EDGE_CASE_TEXTS]
        + [(None, generate_text(1, 50_000))]
    )
    corpus_df = with_conflicting_columns(
        documents(spark, rows), "label", "score"
    ).selectExpr("*", "if(doc_id % 2 = 0, 'journal', NULL) AS metadata")
    label_rows = [(n, 1 - n % 2) for n in range(90)] * 2 + [(100, None), (None, 1)]
    labels_df = create_df(spark, "doc_id long, quality int", label_rows)
    scores = score_quality(
        corpus_df, fit_quality_model(corpus_df, labels_df, ["metadata"], sample_size=50)
    ).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        (row.score > 0.5) == (row.doc_id % 2 == 0)
        for row in scores
        if row.doc_id in range(100)
    )
