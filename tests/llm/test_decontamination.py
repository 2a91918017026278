"""Tests for detecting benchmark contamination and removing contaminated spans and documents."""

from cuadra.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, collect_rows


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def test_contamination_matches_brute_force_across_multiple_scans(spark):
    words = generate_text(1, 40).split()
    items = [
        (9, " ".join(words)),
        (10, " ".join(words[5:20])),
        (11, "One"),
        (12, "ñandú, İstanbul"),
        (13, None),
    ]
    items += [(14, " ... "), (None, "trailing run"), (11, "one"), (15, "la " * 12)]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(words[:9]),
        "; ".join(words[:10]).upper(),
        f"{generate_text(2, 50_000)} {' '.join(words[3:25])}",
        "la " * 9,
        "la " * 3000,
    ]
    texts = dict(enumerate(texts))
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), table_bytes=3000
    )
    expected = [row[:4] for row in brute_force.contamination(texts, items)]
    assert to_multiset(
        result_df.selectExpr("doc_id", "n_words", "n_hit", "size(items)")
    ) == to_multiset(expected)


def test_spans_are_merged_and_removed_from_original_text(spark):
    benchmark_df = benchmark(spark, [(1, "b c d"), (2, "G, h")])
    docs_df = documents(
        spark,
        {1: "¿ (A) B, c-d! E\nF g h", 2: "Clean, untouched.", 3: None, 4: "...g h..."},
    )
    spans_df = (
        find_contamination(docs_df, benchmark_df, window=2)
        .filter("doc_id = 1")
        .selectExpr("inline(spans)")
    )
    assert collect_rows(spans_df) == [(2, 4), (7, 8)]
    cleaned_df = remove_contaminated_spans(
        with_conflicting_columns(docs_df, "gaps"), benchmark_df, window=2
    ).select("doc_id", "text")
    assert dict(collect_rows(cleaned_df)) == {
        1: "¿ (A) E\nF ",
        2: "Clean, untouched.",
        3: None,
        4: "...",
    }


def test_drops_rows_by_text_with_duplicate_and_null_ids(spark):
    rows = [(1, "the answer"), (2, None)] * 2 + [
        (1, "clean"),
        (None, "The answer."),
        (None, "clean"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "words", "key", "n_hit")
    result_df = drop_contaminated(docs_df, benchmark(spark, [(1, "the answer")]))
    assert result_df.columns == docs_df.columns
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        [(1, "clean"), (None, "clean"), (2, None), (2, None)]
    )
