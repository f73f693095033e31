"""Shingle sets, and the fixed-size sketches used to filter candidate pairs before exact verification.

A sketch consists of an 8-bit MinHash signature (Li and Koenig, 2010), a parity bitmap and the set size. The Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo,
2020). This prunes most candidate pairs below the similarity threshold, with no false negatives.
"""

from __future__ import annotations

from math import sqrt

import numpy as np

from govlake.llm.arrays import hash_ngrams, mix_hashes, sorted_unique, hash_words

_PARITY_BITS = 1024
_SHINGLES_PER_BATCH = 2048
# A true match's signature distance exceeds its mean by this many standard deviations with probability below 1e-7.
_MAX_STD_DEVIATIONS = 6


def build_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's word shingles.

    A text with fewer than `shingle_size` words is treated as a single shingle.
    """
    word_hashes = hash_words(text.lower().split())
    return sorted_unique(
        hash_ngrams(word_hashes, min(shingle_size, len(word_hashes)) or 1)
    )


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold_percent: int
) -> bool:
    union_size = len(sorted_unique(np.concatenate([left, right])))
    return 100 * (len(left) + len(right) - union_size) >= threshold_percent * union_size


class Sketcher:
    """Builds and compares sketches whose first `num_hashes` bytes are the MinHash signature."""

    def __init__(self, num_hashes: int, threshold_percent: int):
        self.percent = threshold_percent
        self.layout = np.dtype(
            [
                ("signature", "u1", num_hashes),
                ("parity", "<u8", _PARITY_BITS // 64),
                ("size", "<i8"),
            ]
        )
        self._multipliers = (
            mix_hashes(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        p_mismatch = 1 - threshold_percent / 100
        self.plausible_distance = num_hashes * p_mismatch + _MAX_STD_DEVIATIONS * sqrt(
            num_hashes * p_mismatch * (1 - p_mismatch)
        )

    def sketch(self, shingles: np.ndarray) -> bytes:
        hashes32 = (shingles >> 32).astype(np.uint32)
        minhashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            np.minimum(
                minhashes,
                (self._multipliers * hashes32[start : start + _SHINGLES_PER_BATCH]).min(
                    axis=1
                ),
                out=minhashes,
            )
        counts = np.bincount(
            shingles.view(np.int64) & (_PARITY_BITS - 1), minlength=_PARITY_BITS
        )
        signature = mix_hashes(minhashes.astype(np.uint64)).astype(np.uint8)
        parity = np.packbits(counts.astype(np.uint8) & 1)
        return (
            signature.tobytes() + parity.tobytes() + len(shingles).to_bytes(8, "little")
        )

    def may_be_similar(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the `(left, right)` sketch pairs that pass both the size and bitmap filters."""
        sizes = sketches["size"]
        parities = sketches["parity"]
        max_distances = (
            (100 - self.percent) * (sizes[left] + sizes[right]) // (100 + self.percent)
        )
        indices = np.flatnonzero(np.abs(sizes[left] - sizes[right]) <= max_distances)
        distances = np.bitwise_count(
            parities[left[indices]] ^ parities[right[indices]]
        ).sum(axis=1, dtype=np.int64)
        return indices[distances <= max_distances[indices]]
