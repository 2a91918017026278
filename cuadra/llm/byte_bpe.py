"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library. Requires no shuffle."""

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Encoding, Regex, Tokenizer, decoders, models, pre_tokenizers

from cuadra.llm.batches import (
    as_binaries,
    as_lists,
    sizes_to_offsets,
    split_ranges_by_size,
    flatten_bytes,
    map_texts,
    prepare_workers,
)

# GPT-2's pre-tokenization pattern. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits for each worker's cache of word token ids: the number of entries and the word length in bytes.
REMEMBERED_WORDS = 250_000
REMEMBERED_LENGTH = 32
# Texts are encoded in slices large enough to amortise the cache lookup.
ENCODING_BYTES = 2 << 20
WORDS_PER_CALL = 500

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to U+0100 and up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHARACTER_OF_BYTE = {byte: byte for byte in _PRINTABLE} | {
    byte: 0x100 + n
    for n, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)))
}
_BYTE_OF_CHARACTER = {character: byte for byte, character in _CHARACTER_OF_BYTE.items()}

# False for every byte that can start a whitespace character in UTF-8.
_BEGINS_WORD = ~np.isin(np.arange(0x100), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_ID = np.dtype("<i4")


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizers JSON file, or of a tiktoken rank file together with its split `pattern`."""

    content: bytes = field(repr=False)
    pattern: str | None = None

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a vocabulary file on the driver. Its content is shipped to the executors in the task closure."""
        return cls(Path(path).read_bytes(), None if path.endswith(".json") else pattern)


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, offsets: bool = False
) -> DataFrame:
    """Tokenize each row's text, returning `doc_id` and `ids`. A null or empty text yields no ids.

    No special tokens are added, and any that appear in a text are encoded as ordinary text. With
    `offsets`, each token's code point range is also returned as `starts` and `ends`. When a character
    is split across tokens, each of their ranges includes it.
    """

    def encode_batch(texts: pa.Array) -> list:
        codec = codec_of(vocabulary)
        ids, bounds = codec.encode(texts)
        return [
            as_lists(values, bounds)
            for values in (ids, *(codec.offsets(texts, ids, bounds) if offsets else ()))
        ]

    added_schema = (
        "ids array<int>, starts array<int>, ends array<int>"
        if offsets
        else "ids array<int>"
    )
    return map_texts(documents, ["doc_id"], encode_batch, added_schema, ENCODING_BYTES)


def decode_ids(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id`, the exact `decoded` bytes and their `text`.

    Bytes are concatenated before UTF-8 decoding, which restores characters split across tokens. A
    partial character left by truncated ids appears as U+FFFD in `text`, as does a null or
    out-of-vocabulary id. Null `ids` decode to an empty text.
    """
    prepare_workers(encoded_df.sparkSession)
    source_df = encoded_df.select("doc_id", "ids")
    schema = (
        StructType([source_df.schema[0]]).add("decoded", "binary").add("text", "string")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["ids"]).fill_null(0).to_numpy()
            for start, end in split_ranges_by_size(sizes):
                ids = batch["ids"][start:end].flatten().fill_null(-1).to_numpy()
                decoded = codec_of(vocabulary).decode(
                    ids, sizes_to_offsets(sizes[start:end])
                )
                texts = [
                    content.decode(errors="replace") for content in decoded.to_pylist()
                ]
                yield pa.record_batch(
                    [batch["doc_id"][start:end], decoded, texts], schema.names
                )

    return source_df.mapInArrow(decode_batches, schema)


def round_trip(
    documents: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Encode and decode in one pass, returning `doc_id`, `n_tokens`, `ids`, `decoded` bytes and `lossless`.

    With `packed`, the ids are returned as one binary of little-endian 32-bit integers instead of an array.
    """

    def round_trip_batch(texts: pa.Array) -> list:
        codec = codec_of(vocabulary)
        ids, bounds = codec.encode(texts)
        decoded = codec.decode(ids, bounds)
        lossless = pc.equal(decoded, texts.cast(pa.binary()))
        return [
            np.diff(bounds),
            (as_binaries if packed else as_lists)(ids, bounds),
            decoded,
            lossless,
        ]

    added_schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}, decoded binary, lossless boolean"
    return map_texts(
        documents, ["doc_id"], round_trip_batch, added_schema, ENCODING_BYTES
    )


class ArrowBpeCodec:
    """A byte-level BPE tokenizer that operates on whole Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Each task has one core, so stop the library from starting a thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if vocabulary.pattern:
            self._tokenizer = _build_tokenizer_from_ranks(
                vocabulary.content, vocabulary.pattern
            )
            self._splits_at_words = vocabulary.pattern == SPLIT_PATTERN
        else:
            self._tokenizer = Tokenizer.from_buffer(vocabulary.content)
            self._splits_at_words = _uses_default_pre_tokenizer(self._tokenizer)
        if not isinstance(self._tokenizer.decoder, decoders.ByteLevel):
            raise ValueError("the vocabulary isn't a byte-level one")
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = self._tokenizer.get_vocab_size()
        self._token_bytes = pa.array(
            [*_token_bytes(self._tokenizer), "\ufffd".encode()], pa.large_binary()
        )
        self._token_sizes = pc.binary_length(self._token_bytes).to_numpy()
        self._known_words = self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text.

        With `SPLIT_PATTERN`, texts are split into words first, so that BPE runs once per distinct
        word instead of once per occurrence.
        """
        if not self._splits_at_words:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return _flatten_token_ids(encodings), sizes_to_offsets(
                np.array([len(encoding) for encoding in encodings])
            )
        data, text_bounds = flatten_bytes(texts)
        split_points = _find_word_boundaries(data, text_bounds)
        n_cached = len(self._known_words)
        words = pa.concat_arrays(
            [self._known_words, as_binaries(data, split_points)]
        ).dictionary_encode()
        word_ids = pa.concat_arrays(
            [self._known_ids, self._encode_words(words.dictionary[n_cached:])]
        )
        self._remember(words.dictionary, word_ids, words.indices[n_cached:].to_numpy())
        packed, word_bounds = flatten_bytes(word_ids.take(words.indices[n_cached:]))
        return (
            packed.view(_ID),
            word_bounds[np.searchsorted(split_points, text_bounds)] // _ID.itemsize,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each range of ids to bytes."""
        data, token_bounds = flatten_bytes(
            self._token_bytes.take(
                np.where((ids < 0) | (ids > self.size), self.size, ids)
            )
        )
        return as_binaries(data, token_bounds[bounds])

    def offsets(
        self, texts: pa.Array, ids: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each token, relative to its own text."""
        data, text_bounds = flatten_bytes(texts)
        token_bounds = sizes_to_offsets(self._token_sizes[ids])
        if token_bounds[-1] != len(data):
            raise ValueError("offsets need a vocabulary that leaves texts unchanged")
        char_offsets = sizes_to_offsets(data & 0xC0 != 0x80)
        text_starts = np.repeat(char_offsets[text_bounds[:-1]], np.diff(bounds))
        starts = char_offsets[token_bounds[:-1] + 1] - 1 - text_starts
        ends = char_offsets[token_bounds[1:]] - text_starts
        return starts.astype(np.int32), ends.astype(np.int32)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as a binary. Words are encoded in bulk, then separated again by byte length."""
        strings = words.cast(pa.string()).to_numpy(zero_copy_only=False)
        chunks = (
            [strings[i : i + WORDS_PER_CALL].tolist()]
            for i in range(0, len(words), WORDS_PER_CALL)
        )
        encode = partial(
            self._tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = _flatten_token_ids(encode(chunk)[0] for chunk in chunks)
        return as_binaries(
            ids,
            np.searchsorted(
                sizes_to_offsets(self._token_sizes[ids]), flatten_bytes(words)[1]
            ),
        )

    def _remember(
        self, words: pa.Array, word_ids: pa.Array, occurrences: np.ndarray
    ) -> None:
        """Cache the short words that were most frequent in this batch, breaking ties in favour of older entries."""
        counts = (
            np.bincount(occurrences, minlength=len(words)).clip(max=100).astype(np.int8)
        )
        short_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= REMEMBERED_LENGTH
        )
        cached_indices = short_indices[
            np.argsort(-counts[short_indices], kind="stable")[:REMEMBERED_WORDS]
        ]
        self._known_words, self._known_ids = words.take(cached_indices), word_ids.take(
            cached_indices
        )


@lru_cache(maxsize=1)
def codec_of(vocabulary: Vocabulary) -> ArrowBpeCodec:
    """Return the codec for a vocabulary, cached in the worker across tasks."""
    return ArrowBpeCodec(vocabulary)


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return byte positions that are boundaries between `SPLIT_PATTERN` matches regardless of context.

    These fall before a space that precedes a word, on both sides of a line feed that precedes a word,
    and between an ASCII letter and a following ASCII non-letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    precedes_word = _BEGINS_WORD.take(data[1:])
    newline_before_word = (data[:-1] == ord("\n")) & precedes_word
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = newline_before_word | ((data[:-1] == ord(" ")) & precedes_word)
    is_boundary[text_bounds[1:] - 1] = False
    is_boundary[1:-1] |= newline_before_word | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _flatten_token_ids(encodings: Iterable[Encoding]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(encoding.ids for encoding in encodings), _ID)


def _build_tokenizer_from_ranks(content: bytes, pattern: str) -> Tokenizer:
    """Build a tokenizer with tiktoken's merge order: the pair whose concatenation has the lowest rank merges first."""
    lines = (line.split() for line in content.splitlines() if line)
    ranks = {
        base64.b64decode(token)
        .decode("latin-1")
        .translate(_CHARACTER_OF_BYTE): int(rank)
        for token, rank in lines
    }
    candidate_pairs = (
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
    )
    merges = [
        (left, right)
        for left, right in candidate_pairs
        if left in ranks and right in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(pattern), "isolated"), byte_level]
    )
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


def _uses_default_pre_tokenizer(tokenizer: Tokenizer) -> bool:
    """Return whether splitting on `SPLIT_PATTERN` is the only preprocessing before the BPE merges."""
    pre_tokenizer = tokenizer.pre_tokenizer
    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    is_default = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    return is_default and only_special and tokenizer.normalizer is None


def _token_bytes(tokenizer: Tokenizer) -> Iterator[bytes]:
    added_tokens = tokenizer.get_added_tokens_decoder()
    for token_id in range(tokenizer.get_vocab_size()):
        token = tokenizer.id_to_token(token_id)
        yield (
            token.encode()
            if token_id in added_tokens
            else token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
        )
