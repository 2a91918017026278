"""Words and shingles, as column expressions and as hashes inside a task."""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from cuadra.llm.batches import sizes_to_offsets

WHITESPACE = " \t\n\x0b\x0c\r"
# Every ASCII character that is neither a letter nor a digit, as the inside of a character class.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def text_or_empty() -> Column:
    """The `text` column, with null read as empty."""
    return F.coalesce("text", F.lit(""))


def evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`. Written directly into a lambda, the value would be computed again for every element."""
    return F.transform(F.array(value), use)[0]


def ascii_lower(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed. `lower` is far faster, where it is safe."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column) -> Column:
    """The runs of letters, digits and non-ASCII characters in a text, with A-Z in lower case."""
    return F.filter(
        F.split(ascii_lower(text), f"[{SEPARATORS}]+"), lambda word: word != ""
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of each word between white space, with A-Z in lower case, and the text it is in."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten().cast(pa.large_binary())
    filled = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return (
        hashes[coded.indices.to_numpy()[filled]],
        pc.list_parent_indices(lists).to_numpy()[filled],
    )


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of each text's distinct runs of `width` words, end to end, and their offsets.

    A text with fewer words has one shingle, made of all of them, and a text without words has none.
    """
    return build_shingle_sets_from_words(*hash_words(texts), len(texts), width)


def build_shingle_sets_from_words(
    words: np.ndarray, owners: np.ndarray, n_texts: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """The `shingle_sets` of texts whose `hashed_words` are at hand."""
    word_bounds = sizes_to_offsets(np.bincount(owners, minlength=n_texts))
    positions = np.arange(len(words))
    words_left = word_bounds[owners + 1] - positions
    shingles = splitmix64(words)
    for step in range(1, width):
        longer = splitmix64(shingles[:-step] + words[step:])
        np.copyto(shingles[:-step], longer, where=words_left[:-step] > step)
    whole = (words_left >= width) | (positions == word_bounds[owners])
    shingles, owners = shingles[whole], owners[whole]

    for own in np.split(shingles, np.flatnonzero(np.diff(owners)) + 1):
        own.sort()
    first = np.ones(len(shingles), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[first], sizes_to_offsets(
        np.bincount(owners[first], minlength=n_texts)
    )
