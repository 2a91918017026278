"""SuperMinHash signatures (Ertl, 2017) and LSH band keys for batches of shingle sets."""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from cuadra.llm.words import splitmix64

_EMPTY_SLOT = np.iinfo(np.uint64).max
# A signature value is a fixed-point number: the rank, followed by this many random bits.
_FRACTION_BITS = 44


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of `shingle_words`-word shingles
    is at least `threshold`. The number of bands is chosen so that a pair exactly at the threshold has a
    false negative rate of about `miss_rate`. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_width: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and min(self.shingle_words, self.band_width) > 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        band_miss_rate = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), for comparisons without rounding error."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of `size` values for each shingle set.

    Two signatures match in a slot with probability equal to the Jaccard similarity of their sets.

    Each element has its own permutation of the slots. Its value for the slot at rank j is j plus a random
    fraction, and each slot keeps the minimum. Since an element has rank 0 in only one slot, the slots are
    negatively correlated, which gives lower variance than independent MinHashes. A set exits early once
    all its slots are filled, because later ranks cannot produce a smaller value. The permutation is defined
    by a random start and a random stride coprime to `size`. Unlike a random shuffle, this needs no
    per-element table, so the update can be vectorised across all elements.
    """
    signatures = np.full((len(offsets) - 1, size), _EMPTY_SLOT)
    coprime_strides = np.flatnonzero(np.gcd(np.arange(size), size) == 1)
    slot = (shingles >> 32).astype(np.int64) * size >> 32
    stride = coprime_strides[
        (shingles & 0xFFFFFFFF).astype(np.int64) * len(coprime_strides) >> 32
    ]
    set_sizes = np.diff(offsets)
    active_sets = np.flatnonzero(set_sizes)
    row_start = np.repeat(active_sets * size, set_sizes[active_sets])
    hashes = shingles
    for rank in range(size):
        hashes = splitmix64(hashes + 1)
        np.minimum.at(
            signatures.reshape(-1),
            row_start + slot,
            (hashes >> (64 - _FRACTION_BITS)) | (rank << _FRACTION_BITS),
        )
        has_empty_slot = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slot.any():
            break
        if not has_empty_slot.all():
            is_active = np.repeat(has_empty_slot, set_sizes[active_sets])
            row_start = row_start[is_active]
            slot = slot[is_active]
            stride = stride[is_active]
            hashes = hashes[is_active]
            active_sets = active_sets[has_empty_slot]
        slot += stride
        slot -= size * (slot >= size)
    return signatures


def compute_band_keys(
    shingles: np.ndarray, offsets: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Hash each band of each set's signature to a 64-bit key, seeded by band index so that keys differ across bands."""
    n_bands = similarity.bands
    band_width = similarity.band_width
    signatures = compute_signatures(shingles, offsets, n_bands * band_width).reshape(
        -1, n_bands, band_width
    )
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for column in range(band_width):
        keys = splitmix64(keys + signatures[:, :, column])
    return keys.view(np.int64)
