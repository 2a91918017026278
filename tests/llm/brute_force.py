"""Brute-force Python reference implementations of the exact operators."""

import base64
import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from cuadra.llm.byte_bpe import SPLIT_PATTERN

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def shingles(text, width):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicates(texts, width):
    """Group texts connected by a Jaccard similarity of at least 0.8.

    Prefix filtering compares only texts that share one of their rarest 20% of shingles, as every matching pair must.
    """
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    doc_freq = Counter(
        shingle for doc_shingles in shingle_sets.values() for shingle in doc_shingles
    )
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for doc_id, doc_shingles in shingle_sets.items():
        prefix = sorted(doc_shingles, key=lambda shingle: (doc_freq[shingle], shingle))[
            : len(doc_shingles) // 5 + 1
        ]
        for other_id in {
            other_id for shingle in prefix for other_id in inverted_index[shingle]
        }:
            if other_id not in groups[doc_id] and 100 * len(
                doc_shingles & shingle_sets[other_id]
            ) >= 80 * len(doc_shingles | shingle_sets[other_id]):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in prefix:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in groups.items()
    ]


def top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        scored = [
            (-sum(a * b for a, b in zip(vectors[query_id], v)), i)
            for i, v in vectors.items()
            if i != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return rows


def nearest_vectors(embeddings):
    valid_embeddings = {
        i: v
        for i, v in embeddings.items()
        if v is not None and None not in v and all(map(math.isfinite, v))
    }
    vectors = {
        vec_id: [math.floor(1024 * value) for value in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    return top_k(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10)


def kept_lines(texts):
    first_doc_by_key, lines_by_doc = {}, {}
    for doc_id in sorted(texts):
        keyed_lines = [
            (line, line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_MAP))
            for line in (texts[doc_id] or "").split("\n")
        ]
        lines_by_doc[doc_id] = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_by_key.setdefault(key, doc_id) == doc_id
        ]
    return lines_by_doc


def line_dedup(texts):
    line_counts = {
        doc_id: (text or "").count("\n") + 1 for doc_id, text in texts.items()
    }
    return [
        (i, line_counts[i], line_counts[i] - len(lines), sha256("\n".join(lines)))
        for i, lines in kept_lines(texts).items()
    ]


def contamination(texts, items):
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            items_by_ngram[tuple(words[start : start + 10])].add(item_id)
    rows = []
    ngram_lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in items_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= items_by_ngram[ngram] - {None}
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                sha256(",".join(sorted(map(str, matched_ids)))),
                bool(hit_positions),
            )
        )
    return rows


def find_license_mentions(texts):
    rows = []
    for doc_id, text in texts.items():
        words = tokenize_words(text)
        matches = [
            (start, label)
            for phrase, label in (
                (name.split(), label) for name, label in LICENSE_FAMILIES.items()
            )
            if phrase[0] in words
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        rows.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )
    return rows


@cache
def library_tokenizer():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def rank_tokenizer():
    with open(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb"
    ) as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def token_files(texts):
    rows, offset = [], 0
    encoded = library_tokenizer().encode_batch(
        [texts[i] or "" for i in sorted(texts)], add_special_tokens=False
    )
    for doc_id, encoding in zip(sorted(texts), encoded):
        rows.append(
            (
                doc_id,
                offset,
                len(encoding) + 1,
                zlib.crc32(pack_token_ids([*encoding.ids, 2])),
            )
        )
        offset += len(encoding) + 1
    return rows


def bpe_round_trip(texts):
    encoded = {
        doc_id: rank_tokenizer().encode_ordinary(text or "")
        for doc_id, text in texts.items()
    }
    decode = rank_tokenizer().decode_bytes
    return [
        (doc_id, len(ids), sha256(pack_token_ids(ids)), sha256(decode(ids)))
        for doc_id, ids in encoded.items()
    ]
