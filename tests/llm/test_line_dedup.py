"""Tests for line deduplication against the brute-force reference, and for its keep bitmaps."""

from cuadra.llm import lookups
from cuadra.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import NO_COALESCE_SETTINGS, to_multiset, collect_rows, settings


def test_dedup_matches_brute_force_with_skew_and_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    lines = [
        "Ten points",
        " \tTEN POINTS\r",
        "nine only",
        "😀" * 9,
        "😀" * 10,
        "ÉÉÉÉÉÉÉÉÉÉ",
        "éééééééééé",
        "",
        " " * 10,
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(lines[start:] * 2) for start in range(len(lines))),
        *(f"the line that all pages share\nline of page {n}\n" for n in range(1500)),
        *(
            "\n".join(f"numbered line {n}" for n in range(0, 20_000, step))
            for step in (7, 1)
        ),
    ]
    texts = dict(enumerate(texts, start=-5))
    with settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual = drop_repeated_lines(documents(spark, texts).repartition(3)).collect()
    expected = brute_force.kept_lines(texts)
    assert {row.doc_id: row.text or "" for row in actual} == {
        i: "\n".join(kept_lines) for i, kept_lines in expected.items()
    }
    assert all(
        row.n_lines - row.n_dropped == len(expected[row.doc_id]) for row in actual
    )


def test_bitmap_stores_only_masks_with_dropped_lines(spark):
    lines = [f"numbered line {n}" for n in range(200)]
    bitmaps_df = build_keep_bitmaps(
        documents(spark, {1: f"{lines[1]}\n{lines[191]}", 2: "\n".join(lines)})
    )
    assert collect_rows(bitmaps_df.drop("text_hash")) == [
        (2, {0: ~0b10, 2: 2**63 - 1}, 2)
    ]


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    line = "a line long enough"
    rows = [
        (None, line),
        (1, line),
        (1, line),
        (2, f"{line}\nx"),
        (2, f"{line}\nx"),
        (2, f"y\n{line}"),
        (3, None),
    ]
    deduped_df = drop_repeated_lines(
        with_conflicting_columns(
            documents(spark, rows), "line", "keep_bitmap", "n_dropped"
        )
    )
    expected = [
        (None, line, 0),
        (1, line, 0),
        (1, line, 0),
        (2, "x", 1),
        (2, "x", 1),
        (2, "y", 1),
        (3, None, 0),
    ]
    assert to_multiset(
        deduped_df.select("doc_id", "text", "n_dropped", "keep_bitmap")
    ) == to_multiset([(*row, "mine") for row in expected])
