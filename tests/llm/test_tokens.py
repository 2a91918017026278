"""Test byte-level BPE against the reference tokenizer libraries, and the binary layout of token files."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cuadra.llm import byte_bpe
from cuadra.llm.batches import as_lists
from cuadra.llm.byte_bpe import ArrowBpeCodec, decode_ids, encode_texts
from cuadra.llm.tables import (
    ENGLISH_VOCABULARY,
    MULTILINGUAL_VOCABULARY,
    read_vocabulary,
)
from cuadra.llm.token_files import read_token_files, write_token_files
from tests import support
from tests.llm.brute_force import library_tokenizer, rank_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import NO_COALESCE_SETTINGS, to_multiset, create_df, collect_rows

# Characters that exercise the boundary cases of the pre-tokenization regex.
EDGE_CASE_TEXT_STRATEGY = st.text(
    "  \n\n\t\r'stlLdv1²é×.@[`{\x00\x1c\x85  　語😀", max_size=25
)


def library_ids(text):
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def codecs():
    return [
        (ArrowBpeCodec(read_vocabulary(ENGLISH_VOCABULARY)), library_ids),
        (
            ArrowBpeCodec(read_vocabulary(MULTILINGUAL_VOCABULARY)),
            rank_tokenizer().encode_ordinary,
        ),
    ]


def assert_round_trip(codec, reference_encode, texts):
    ids, offsets = codec.encode(pa.array(texts, pa.string()))
    assert as_lists(ids, offsets).to_pylist() == [
        reference_encode(text) for text in texts
    ]
    assert codec.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(codecs, texts):
    for codec, reference_encode in codecs:
        assert_round_trip(codec, reference_encode, texts)


def test_unicode_round_trips_when_word_cache_overflows(codecs, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED_WORDS", 100)
    characters = [
        chr(code_point)
        for code_point in range(0, sys.maxunicode, 17)
        if chr(code_point).isprintable()
    ]
    for codec, reference_encode in codecs * 2:
        assert_round_trip(
            codec,
            reference_encode,
            [f"a{character} {character}1" for character in characters],
        )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ArrowBpeCodec(read_vocabulary("word_bpe_49k.json"))


def test_ids_and_offsets_match_library_and_decode_to_original_text(spark):
    vocabulary = read_vocabulary(ENGLISH_VOCABULARY)
    rows = [*enumerate(EDGE_CASE_TEXTS), (1, ""), (None, generate_text(1, 50_000))]
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, rows), "ids").coalesce(1),
        vocabulary,
        offsets=True,
    )
    expected = [
        (doc_id, library_tokenizer().encode(text or "", add_special_tokens=False))
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, row.ids, list(zip(row.starts, row.ends)))
        for row in encoded_df.collect()
    ]
    assert actual == [
        (doc_id, encoding.ids, encoding.offsets) for doc_id, encoding in expected
    ]
    assert to_multiset(
        decode_ids(encoded_df, vocabulary).drop("decoded")
    ) == to_multiset([(doc_id, text or "") for doc_id, text in rows])


def test_decode_handles_truncated_characters_and_unknown_ids(spark):
    emoji_ids = library_ids("😀")
    df = create_df(
        spark,
        "doc_id long, ids array<int>",
        [(1, emoji_ids[:-1]), (2, None), (3, [None, -7, 10**6])],
    ).coalesce(1)
    truncated, empty, unknown = decode_ids(
        df, read_vocabulary(ENGLISH_VOCABULARY)
    ).collect()
    assert "😀".encode().startswith(truncated.decoded) and truncated.decoded
    assert (truncated.text, empty.text, unknown.text) == ("�", "", "�" * 3)


@pytest.mark.parametrize(("end_id", "width"), [(2, 2), (70_000, 4)])
def test_token_files_are_flat_ordered_and_round_trip(spark, tmp_path, end_id, width):
    output_dir = tmp_path / "token files"
    vocabulary = read_vocabulary(ENGLISH_VOCABULARY)
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        *[(50, "twice")] * 2,
        (60, generate_text(1, 50_000)),
    ]
    with support.settings(
        spark, NO_COALESCE_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        write_token_files(
            documents(spark, rows[::-1]), str(output_dir), vocabulary, end_id
        )
    ids = [[*library_ids(text), end_id] for _, text in rows]
    starts = np.cumsum([0, *map(len, ids)]).tolist()

    shards = pq.read_table(output_dir / "manifest.parquet").sort_by("shard").to_pylist()
    stored_tokens = [
        np.memmap(output_dir / f"{shard['name']}.tokens", f"<u{width}", "r")
        for shard in shards
    ]
    offsets = [
        np.memmap(output_dir / f"{shard['name']}.offsets", "<u8", "r")[:-1]
        + shard["base"]
        for shard in shards
    ]
    assert len(shards) == 3
    assert np.concatenate(stored_tokens).tolist() == [
        token for doc_tokens in ids for token in doc_tokens
    ]
    assert np.concatenate(offsets).tolist() == starts[:-1]

    (output_dir / "0000000001-of-a-lost-attempt.tokens").write_bytes(b"\x01")
    expected = [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(rows, starts, ids)
    ]
    assert (
        sorted(
            collect_rows(read_token_files(spark, str(output_dir))),
            key=lambda row: row[1],
        )
        == expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), vocabulary, end_id)
