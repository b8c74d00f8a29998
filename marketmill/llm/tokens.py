"""Encode texts to token ids with a byte-level BPE tokenizer and a segment cache.

Byte-level BPE encodes each word independently, and most words in a corpus are repeats. Texts are
therefore split at boundaries where the tokenizer is guaranteed to split, and each distinct segment
is tokenized once per worker. The ids are identical to those from encoding each full text.
"""

from __future__ import annotations

import codecs
import json
import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
MAX_CACHED_SEGMENTS = 500_000
MAX_CACHED_SEGMENT_BYTES = 32

# Latin or Cyrillic letters with an optional leading space, which the pre-tokenizer never splits.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+")
# A byte-level vocabulary maps visible bytes to themselves and the rest to characters from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


def pack_token_ids(ids: list[int]) -> bytes:
    """Pack token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def splits_at_word_boundaries(definition: str) -> bool:
    """Return whether a tokenizer (as JSON) splits wherever :func:`_find_segment_boundaries` does."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens_intact = (
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and set(token["content"]).isdisjoint(" \n.,")
        and token["content"][0] in string.punctuation
        for token in config.get("added_tokens", ())
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and all(added_tokens_intact)
    )


def _find_segment_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and guaranteed split points in concatenated texts.

    The pre-tokenizer always splits before a space or newline that follows a visible character or
    precedes a word, between a newline and a word, and before a full stop or comma after a letter.
    """
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    # U+00C0 to U+07FF take two bytes in UTF-8, and none of them is whitespace.
    is_two_byte_lead = (data >= 0xC3) & (data <= 0xDF)
    ends_visible_char = ((data > 0x20) & (data < 0x7F)) | np.roll(is_two_byte_lead, 1)
    starts_word = is_letter | is_two_byte_lead
    starts_word[text_offsets[text_offsets < len(data)]] = False
    is_newline = data == ord("\n")
    is_whitespace = is_newline | (data == ord(" "))
    is_punctuation = (data == ord(".")) | (data == ord(","))

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_whitespace[:-1] & starts_word[1:]
    is_boundary[1:-1] |= ends_visible_char[:-1] & is_whitespace[1:]
    is_boundary[1:-1] |= is_newline[:-1] & starts_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes texts without adding special tokens, truncating or padding.

    Tokenizers other than byte-level BPE fall back to encoding full texts, which is slower.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._splits_at_words = splits_at_word_boundaries(definition)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the token ids of each UTF-8 text, packed by :func:`pack_token_ids`."""
        if not self._splits_at_words:
            return [self._encode_whole(text.decode(errors="replace")) for text in texts]
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        boundaries = _find_segment_boundaries(
            np.frombuffer(data, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )

        dict_encoded = segments.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(distinct), pa.large_binary()).take(
            dict_encoded.indices
        )
        ids_per_text = pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets), ids
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        cached_ids = map(self._known.get, segments)
        return [
            ids or self._encode_new(segment)
            for segment, ids in zip(segments, cached_ids)
        ]

    def _encode_new(self, segment: bytes) -> bytes:
        text = segment.decode(errors="replace")
        if _PLAIN_WORD.fullmatch(text):
            # A plain word needs no pre-tokenization, so pass it directly to the BPE model.
            symbols, _ = codecs.charmap_decode(segment, "strict", _BYTE_LEVEL_ALPHABET)
            ids = pack_token_ids([token.id for token in self._model.tokenize(symbols)])
        else:
            ids = self._encode_whole(text)
        # Frequent words appear early, so keep the cache when it fills up instead of clearing it.
        if (
            len(self._known) < MAX_CACHED_SEGMENTS
            and len(segment) <= MAX_CACHED_SEGMENT_BYTES
        ):
            self._known[segment] = ids
        return ids

    def _encode_whole(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )
