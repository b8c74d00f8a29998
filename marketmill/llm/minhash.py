"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per coordinate. C-MinHash uses two: the first randomizes the
set over the 32-bit integers, and coordinate k is the minimum of the second, shifted circularly by k.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash

from marketmill.llm.words import encode_ngrams, encode_words, iter_words

# Shingles per block, sized so that their coordinate matrix fits in the CPU cache.
_BLOCK_SHINGLES = 128
# Odd multipliers, which make multiplication modulo a power of two a permutation.
_INITIAL_PERMUTATION_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_CIRCULANT_PERMUTATION_MULTIPLIERS = (np.uint32(0x7FEB352D), np.uint32(0x846CA68B))
_BAND_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _permute(
    values: np.ndarray, multipliers: tuple[np.uint32, np.uint32]
) -> np.ndarray:
    """Apply a permutation of the 32-bit integers in place."""
    values *= multipliers[0]
    values ^= values >> np.uint32(15)
    values *= multipliers[1]
    return values


def compute_circulant_signature(hashes: np.ndarray, n_coordinates: int) -> np.ndarray:
    """Compute a non-empty set's signature. Signature agreement estimates Jaccard similarity."""
    permuted = _permute(hashes.astype(np.uint32), _INITIAL_PERMUTATION_MULTIPLIERS)
    shifts = np.arange(1, n_coordinates + 1, dtype=np.uint32)
    signature = np.full(n_coordinates, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(permuted), _BLOCK_SHINGLES):
        shifted = permuted[start : start + _BLOCK_SHINGLES, None] - shifts
        np.minimum(
            signature,
            _permute(shifted, _CIRCULANT_PERMUTATION_MULTIPLIERS).min(axis=0),
            out=signature,
        )
    return signature


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``min_percent``. A pair with similarity s shares none of the ``n_bands``
    buckets with probability about (1 - s ** band_rows) ** n_bands. By default, this false negative
    rate is one in 80 million at the threshold and far lower above it.
    """

    shingle_words: int = 5
    min_percent: int = 75
    n_bands: int = 48
    band_rows: int = 4

    def __post_init__(self):
        if min(self.shingle_words, self.n_bands, self.band_rows) < 1:
            raise ValueError("shingles, signatures and bands cannot be empty")
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles.

        ASCII letters are lowercased. A text shorter than ``shingle_words`` forms a single shingle.
        """
        words = iter_words(text.lower())
        head = list(itertools.islice(words, self.shingle_words))
        iterators = itertools.tee(itertools.chain(head, words), len(head))
        shingles = zip(
            *(itertools.islice(it, start, None) for start, it in enumerate(iterators))
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64
        )
        return _sorted_unique(hashes.view(np.int64))

    def sketch(self, text: bytes) -> tuple[int, bytes | None, np.ndarray | None]:
        """Return the shingle set's size, plus its 128-bit digest and LSH buckets if non-empty."""
        hashes = self.shingle_hashes(text)
        if not len(hashes):
            return 0, None, None
        signature = compute_circulant_signature(hashes, self.n_bands * self.band_rows)
        buckets = np.arange(self.n_bands, dtype=np.uint64) << np.uint64(32)
        for row in signature.reshape(self.band_rows, self.n_bands):
            buckets = (buckets ^ row) * _BAND_MULTIPLIER
            buckets ^= buckets >> np.uint64(29)
        return (
            len(hashes),
            xxhash.xxh3_128_digest(hashes.tobytes()),
            buckets.view(np.int64),
        )

    def are_linked(self, left_text: bytes, right_text: bytes) -> bool:
        """Check whether two texts meet the Jaccard threshold, using exact, unhashed shingles."""
        left, right = encode_words(left_text.lower(), right_text.lower())
        if min(len(left), len(right)) < self.shingle_words:
            return len(left) > 0 and np.array_equal(left, right)
        shingles = encode_ngrams(np.concatenate([left, right]), self.shingle_words)
        n_left = len(left) - self.shingle_words + 1
        combined = np.concatenate(
            [_sorted_unique(shingles[:n_left]), _sorted_unique(shingles[len(left) :])]
        )
        union_size = len(_sorted_unique(combined))
        return 100 * (len(combined) - union_size) >= self.min_percent * union_size


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. A plain sort is much faster here than ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
