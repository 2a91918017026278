"""Verify near-duplicate candidates within one block of documents and merge them with union-find."""

import numpy as np
import pyarrow as pa

from cuadra.llm.batches import sizes_to_offsets, gather_ranges, slice_text_batches
from cuadra.llm.superminhash import SimilarityConfig, compute_band_keys
from cuadra.llm.words import build_shingle_sets


def find_links_in_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare each new row with its preceding candidates and return one link per merged component.

    Each row has a `doc_id`, a `text`, its current `component` and `is_new`. Rows that aren't new have
    already been compared with each other.
    """
    block = block.sort_by([("is_new", "ascending"), ("doc_id", "ascending")])
    shingle_sets = _BlockShingleSets(block, similarity)
    components, nodes = np.unique(block["component"].to_numpy(), return_inverse=True)
    union_find = _UnionFind(len(components))
    for row in np.flatnonzero(block["is_new"].to_numpy()):
        # One verified link merges a whole component, so check the likeliest candidates first, in growing batches.
        candidates = shingle_sets.candidates(row)
        batch_size = 2
        while len(
            candidates := candidates[
                union_find.find(nodes[candidates]) != union_find.find(nodes[[row]])
            ]
        ):
            union_find.unite(
                nodes[
                    np.append(shingle_sets.confirmed(row, candidates[:batch_size]), row)
                ]
            )
            candidates = candidates[batch_size:]
            batch_size = batch_size * 8
    roots = components[union_find.find(np.arange(len(components)))]
    is_merged = roots != components
    return pa.table({"doc_id": components[is_merged], "component": roots[is_merged]})


class _UnionFind:
    """Disjoint sets over 0..n-1, each represented by its smallest member."""

    def __init__(self, size: int) -> None:
        self._parent = np.arange(size)

    def find(self, members: np.ndarray) -> np.ndarray:
        roots = self._parent[members]
        while ((parents := self._parent[roots]) != roots).any():
            roots = parents
        self._parent[members] = roots
        return roots

    def unite(self, members: np.ndarray) -> None:
        roots = self.find(members)
        self._parent[roots] = roots.min()


class _BlockShingleSets:
    """The full shingle sets and LSH band keys of the texts in one block."""

    def __init__(self, block: pa.Table, similarity: SimilarityConfig) -> None:
        shingle_sets = [
            build_shingle_sets(batch["text"], similarity.shingle_words)
            for batch in slice_text_batches(block.to_batches())
        ]
        self._keys = np.concatenate(
            [
                compute_band_keys(shingles, bounds, similarity)
                for shingles, bounds in shingle_sets
            ]
        )
        self._sizes = np.concatenate([np.diff(bounds) for _, bounds in shingle_sets])
        self._bounds = sizes_to_offsets(self._sizes)
        encoded = pa.array(
            np.concatenate([shingles for shingles, _ in shingle_sets])
        ).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        is_shared = np.bincount(self._codes)[self._codes] > 1
        self._shared_sizes = np.add.reduceat(
            is_shared, self._bounds[:-1], dtype=np.int64
        )
        self._numerator, self._denominator = similarity.ratio

    def candidates(self, row: int) -> np.ndarray:
        """Return the earlier rows that share a band with `row`, those with the most matching bands first.

        A pair is pruned if the shingles unique to one text in the block already put it below the threshold.
        """
        earlier_rows = np.arange(row)
        earlier_rows = earlier_rows[
            self._suffices(
                self._shared_sizes[:row].clip(max=self._shared_sizes[row]),
                row,
                earlier_rows,
            )
        ]
        band_matches = np.count_nonzero(
            self._keys[earlier_rows] == self._keys[row], axis=1
        )
        return earlier_rows[
            np.argsort(-band_matches, kind="stable")[: np.count_nonzero(band_matches)]
        ]

    def confirmed(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with `row` meets the threshold."""
        row_codes = self._codes[self._bounds[row] : self._bounds[row + 1]]
        positions, bounds = gather_ranges(self._bounds, candidates)
        self._marks[row_codes] = True
        overlap = np.add.reduceat(
            self._marks[self._codes[positions]], bounds[:-1], dtype=np.int64
        )
        self._marks[row_codes] = False
        return candidates[self._suffices(overlap, row, candidates)]

    def _suffices(
        self, overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return self._denominator * overlap >= self._numerator * (
            self._sizes[row] + self._sizes[candidates] - overlap
        )
