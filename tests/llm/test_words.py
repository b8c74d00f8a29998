import tracemalloc

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.llm import words
from marketmill.llm.minhash import MinHashConfig
from marketmill.llm.quality import text_statistics
from tests.llm.corpus import generate_text


@given(st.lists(st.sampled_from([0, 1, 2**40]), max_size=40), st.integers(1, 9))
def test_ngram_codes_are_equal_iff_ngrams_are_equal(ids, width):
    ngrams = [ids[start : start + width] for start in range(len(ids) - width + 1)]
    codes = words.encode_ngrams(np.array(ids, np.int64), width).tolist()
    assert list(map(codes.index, codes)) == list(map(ngrams.index, ngrams))


def test_chunk_boundaries_do_not_split_words(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 5)
    text = f"  {generate_text(0, 200)}\x0b\x1c é\r".encode()
    assert list(words.iter_words(text)) == text.split()


@pytest.mark.parametrize("work", [text_statistics, MinHashConfig().sketch])
def test_peak_memory_for_long_text_is_small_multiple_of_input_size(work):
    text = generate_text(0, 400_000).encode()
    tracemalloc.start()
    work(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 12 * len(text)
