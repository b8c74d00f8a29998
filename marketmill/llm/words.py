"""Encode words and n-grams as integer ids, avoiding a Python object per word in long texts."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np

PIECE_BYTES = 2**18

_SPACE_OR_END = re.compile(rb"\s|\Z")


def iter_words(text: bytes) -> Iterator[bytes]:
    """Iterate over words split on ASCII whitespace, one chunk at a time to limit memory use."""
    return itertools.chain.from_iterable(map(bytes.split, _iter_chunks(text)))


def _iter_chunks(text: bytes) -> Iterator[bytes]:
    end = 0
    while (start := end) < len(text):
        end = _SPACE_OR_END.search(text, start + PIECE_BYTES).end()
        yield text[start:end]


def encode_words(*texts: bytes) -> list[np.ndarray]:
    """Encode each text's words as integer ids, which are equal if and only if the words are."""
    word_to_id, positions = {}, itertools.count()
    encoded_texts = (
        map(word_to_id.setdefault, iter_words(text), positions) for text in texts
    )
    return [np.fromiter(ids, np.int64) for ids in encoded_texts]


def encode_ngrams(ids: np.ndarray, width: int) -> np.ndarray:
    """Encode n-grams of ``width`` ids as integers, which are equal if and only if the n-grams are.

    Longer n-grams are built from pairs of shorter ones. Ids are replaced by their ranks whenever
    combining a pair could overflow.
    """
    ngram_size = 1
    n_values = int(ids.max(initial=0)) + 1
    while ngram_size < width:
        if n_values >= 2**31:
            ids, n_values = np.sort(ids).searchsorted(ids), len(ids)
        step = min(ngram_size, width - ngram_size)
        ids = ids[:-step] * n_values + ids[step:]
        n_values = n_values**2
        ngram_size = ngram_size + step
    return ids
