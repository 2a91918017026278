"""Tests for SuperMinHash similarity estimates, and for near-duplicate groups against the brute-force reference."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from cuadra.llm import lookups, near_duplicates
from cuadra.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from cuadra.llm.superminhash import (
    SimilarityConfig,
    compute_band_keys,
    compute_signatures,
)
from cuadra.llm.words import splitmix64, build_shingle_sets
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def make_overlapping_set_pairs(n_pairs, shared, own):
    """Return (elements, offsets) where sets 2n and 2n + 1 have `shared` common elements and `own` unique ones each."""
    size = shared + own
    starts = np.arange(2 * n_pairs) // 2 * 2 * size + np.arange(2 * n_pairs) % 2 * own
    return (
        splitmix64((starts[:, None] + np.arange(size)).astype(np.uint64).ravel()),
        np.arange(2 * n_pairs + 1) * size,
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_brute_force(width):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a b",
        "a b c d e",
        generate_text(0, 300),
    ]
    sizes = np.diff(build_shingle_sets(pa.array(texts), width)[1])
    assert sizes.tolist() == [len(brute_force.shingles(text, width)) for text in texts]


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    signatures = compute_signatures(
        *make_overlapping_set_pairs(2000, shared=20, own=10), 128
    )
    estimates = (signatures[0::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.25 / 128


def test_early_termination_matches_minimum_over_all_elements():
    elements = splitmix64(np.arange(500, dtype=np.uint64))
    singleton_signatures = compute_signatures(elements, np.arange(501), 64)
    assert (
        compute_signatures(elements, np.array([0, 500]), 64)[0]
        == singleton_signatures.min(axis=0)
    ).all()


@pytest.mark.parametrize("own", [1, 20])
def test_pairs_at_similarity_threshold_share_an_lsh_band(own):
    band_keys = compute_band_keys(
        *make_overlapping_set_pairs(3000, shared=8 * own, own=own), SimilarityConfig()
    )
    assert (band_keys[0::2] == band_keys[1::2]).any(axis=1).all()


def test_groups_match_brute_force_across_blocks_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(near_duplicates, "CROWDED_BUCKET", 8)
    rng = random.Random(0)
    base_words = generate_text(1, 120).split()
    chain_words = generate_text(2, 400).split()

    def make_variant(n_edits):
        words = list(base_words)
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = str(rng.random())
        return " ".join(words)

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[" ".join(base_words)] * 30,
        *(make_variant(rng.randint(3, 9)) for _ in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{generate_text(3, 60)} {generate_text(seed, 15)}"
            for seed in range(100, 140)
        ),
        *("a b c d e", "a b c d e f", "p q r s", "p q r s t"),
        *(
            generate_text(4, 60_000),
            generate_text(4, 60_000) + " more",
            generate_text(4, 30_000) + " " + generate_text(5, 30_000),
        ),
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(2), block_shingles=5_000
    )
    assert to_multiset(groups_df.drop("n_rows", "text_hash")) == to_multiset(
        brute_force.near_duplicates(texts, 2)
    )


def test_pages_sharing_only_a_template_are_not_replicated_across_blocks(spark):
    texts = {
        n: f"{generate_text(0, 90)} {' '.join(f'{n}.{word}' for word in range(15))}"
        for n in range(600)
    }
    with mock.patch.object(
        near_duplicates, "_visiting_seats", wraps=near_duplicates._visiting_seats
    ) as replication_spy:
        groups_df = find_near_duplicate_groups(
            documents(spark, texts), SimilarityConfig(2), block_shingles=20_000
        )
    assert groups_df.filter("NOT kept").isEmpty()
    assert replication_spy.call_args.args[0].filter("is_crowded").isEmpty()


def test_keeps_one_row_per_group_and_preserves_input_columns(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (1, text),
        (1, text),
        (2, text + " end"),
        (3, other_text),
        (3, "short"),
        (None, text),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept", "row", "component")
    )
    expected = [(1, text), (3, other_text), (None, text), (4, None), (5, None)]
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "text_hash",
        "a.b",
        "kept",
        "row",
        "component",
    ]
    assert to_multiset(deduped_df) == to_multiset(
        [(*row, *["mine"] * 5) for row in expected]
    )


def test_threshold_must_be_a_fraction():
    assert SimilarityConfig(threshold=1).bands == 1
    with pytest.raises(ValueError, match="not a usable similarity"):
        SimilarityConfig(threshold=80)
