"""Tests for language identification on held-out texts, and for URL and markup signals on ambiguous text."""

import pytest

from cuadra.llm import lookups
from cuadra.llm.language import (
    detect_document_languages,
    detect_page_languages,
    filter_by_language,
)
from cuadra.llm.language_model import fit_language_model
from cuadra.llm.tables import read_table
from tests.llm.corpus import SYLLABLES, generate_text, with_conflicting_columns
from tests.support import to_multiset, get_data_dir, create_df, collect_rows

# This word is about equally frequent in all three synthetic languages.
AMBIGUOUS_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (f"{generate_text(n, 90, code)[:400]} {AMBIGUOUS_TEXT}", f"{code.upper()}-xx")
        for code in SYLLABLES
        for n in range(30)
    ]
    texts += [
        (None, "en"),
        ("12345", "fr"),
        ("unlabelled", None),
        ("mislabelled", "no language"),
    ]
    return fit_language_model(
        create_df(
            spark,
            "doc_id long, text string, lang string",
            [(n, *t) for n, t in enumerate(texts)],
        )
    )


def test_model_ignores_invalid_labels_and_texts_without_letters(model):
    assert model.languages == ("de", "en", "es", "und")


def test_detects_language_of_held_out_documents(spark):
    corpus_df = read_table(spark, get_data_dir("sf0.01"), "documents")
    model = fit_language_model(corpus_df.filter("doc_id % 2 = 0"))
    held_out_df = corpus_df.filter("doc_id % 2 = 1")
    predictions = dict(
        collect_rows(
            detect_document_languages(held_out_df, model).select("doc_id", "lang")
        )
    )
    expected = collect_rows(held_out_df.select("doc_id", "lang"))
    assert sum(predictions[doc_id] == lang for doc_id, lang in expected) >= 0.99 * len(
        expected
    )


def test_host_domain_tld_and_markup_resolve_ambiguous_text(spark, model, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", -1)
    unambiguous_cases = [
        (f"https://a.{code}-site.example/{n}", generate_text(n, 30, code), code)
        for code in SYLLABLES
        for n in range(40)
    ]
    ambiguous_cases = [
        ("https://user@WWW.A.DE-SITE.example:8080/", AMBIGUOUS_TEXT, "de"),
        ("https://new.es-site.example/", AMBIGUOUS_TEXT, "es"),
        ("https://example.cl/", AMBIGUOUS_TEXT, "es"),
        ("https://example.co.uk/", AMBIGUOUS_TEXT, "en"),
        (None, f"<html lang='es-MX'><p>{AMBIGUOUS_TEXT}", "es"),
        (
            "not an address",
            f"<meta content=en http-equiv=Content-Language><p>{AMBIGUOUS_TEXT}",
            "en",
        ),
        (
            "https://a.de-site.example/",
            f"<html lang=de><nav>{generate_text(1, 500, 'de')}</nav>{generate_text(1, 50, 'es')}",
            "es",
        ),
        (
            "https://a.de-site.example/",
            "<html lang=de><p>Совершенно другой язык и другая письменность",
            "und",
        ),
        ("https://a.de-site.example/", None, "und"),
    ]
    cases = dict(enumerate(ambiguous_cases + unambiguous_cases))
    pages_df = create_df(
        spark,
        "page_id long, url string, html string",
        [(n, *case[:2]) for n, case in cases.items()],
    )
    predictions = detect_page_languages(pages_df, model).collect()
    assert {row.page_id: row.lang for row in predictions} == {
        n: case[2] for n, case in cases.items()
    }
    assert all(0.6 < row.confidence <= 1 for row in predictions if row.lang != "und")


def test_filters_rows_by_text_and_preserves_input_columns(spark, model):
    german = generate_text(1, 30, "de")
    long_spanish = generate_text(2, 50_000, "es")
    matching_rows = [
        (1, german, "a"),
        (1, german, "a"),
        (None, german, None),
        (2, long_spanish, "a"),
    ]
    excluded_rows = [
        (1, generate_text(3, 30), "a"),
        (None, None, None),
        (3, "", "a"),
        (4, "1 2 3 ?!", "a"),
        (4, "1 2 3 ?!", "a"),
    ]
    docs_df = create_df(
        spark, "doc_id long, text string, source string", matching_rows + excluded_rows
    )
    filtered_df = filter_by_language(
        with_conflicting_columns(docs_df, "lang", "host", "votes"), model, ["de", "es"]
    )
    assert to_multiset(filtered_df) == to_multiset(
        [(*row, *["mine"] * 5) for row in matching_rows]
    )
