"""End-to-end pipeline tests on a corpus with a test case for each stage."""

import corpus_pipeline
from cuadra.llm.tables import read_table
from cuadra.operators.lineage import snapshot
from tests.llm.brute_force import rank_tokenizer
from tests.llm.corpus import generate_text, with_conflicting_columns, write_corpus
from tests.support import to_multiset

FOOTER = generate_text(100, 8)
QUESTION = generate_text(101, 12)
CLEAN_DOCS = {n: generate_text(n, 20_000 if n == 9 else 100) for n in range(10)}
DIRTY_DOCS = {
    10: "0101 0011 !!! ???",
    11: "Текст на языке, которого нет в корпусе",
    12: None,
    13: f"{generate_text(13, 50)}\n{FOOTER}",
    14: f"{FOOTER}\n{generate_text(14, 50)}",
    15: CLEAN_DOCS[0],
    16: f"{CLEAN_DOCS[1]} thing",
    17: f"{generate_text(17, 50)} {QUESTION}",
}
EXPECTED_DOCS = CLEAN_DOCS | {13: DIRTY_DOCS[13], 14: generate_text(14, 50)}


def corpus(folder, more=()):
    texts = [*CLEAN_DOCS.items(), *DIRTY_DOCS.items(), *more]
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en" if doc_id in CLEAN_DOCS else None,
            "n_chars": text and len(text),
        }
        for doc_id, text in texts
    ]
    return write_corpus(
        folder, documents=rows, benchmark=[{"item_id": 1, "text": QUESTION}]
    )


def test_removes_dirty_content_and_tokenizes_remaining_documents(spark, tmp_path):
    encoded = {
        doc_id: rank_tokenizer().encode_ordinary(text)
        for doc_id, text in EXPECTED_DOCS.items()
    }
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded.items()]
    assert to_multiset(corpus_pipeline.run(spark, corpus(tmp_path))) == to_multiset(
        expected
    )


def test_stages_preserve_schema_with_duplicate_rows_and_null_ids(spark, tmp_path):
    corpus_dir = corpus(tmp_path, more=[(2, CLEAN_DOCS[2]), (None, CLEAN_DOCS[3])])
    docs_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "rest", "n_dropped", "kept", "n_hit"
    )
    input_dtypes = docs_df.dtypes
    for _name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = snapshot(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_dtypes
    expected = [
        (doc_id, text, len(text), "mine")
        for doc_id, text in [*EXPECTED_DOCS.items(), (None, CLEAN_DOCS[3])]
    ]
    assert to_multiset(
        docs_df.select("doc_id", "text", "n_chars", "n_dropped")
    ) == to_multiset(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
