"""Select candidate suffixes for duplicate substring detection using minimizers (anchors).

A window is any substring of the minimum duplicate length. Its anchor is the position, among its
leading bytes, whose 8-byte word has the smallest hash. This depends only on the window's content,
so identical windows have the same anchor offset and the same bytes from the anchor onward, called
the core. Adjacent windows usually share an anchor, so only about one suffix in thirty is selected.

An anchor with a unique core cannot belong to a duplicate window. Filtering these anchors out by
fingerprint, before any text is shuffled, leaves only the suffixes that need to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from marketmill.llm.batches import split_batches_by_bytes

WORD_BYTES = 8

ANCHOR_DTYPE = np.dtype(
    [
        ("route", ">u4"),
        ("is_shared", "?"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("least_lead", "<i2"),
        ("most_lead", "<i2"),
    ]
)
"""An anchor's windows start between ``least_lead`` and ``most_lead`` bytes before its position.

``route`` is the partition key, initially the fingerprint of the core. ``is_shared`` marks a core
that is known to be duplicated.
"""

_SCAN_BYTES = 64 * 2**10
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(2**24 - 1)


def to_byte_matrix(records: np.ndarray) -> np.ndarray:
    """View a structured array as a byte matrix with one row per record."""
    return records.view(np.uint8).reshape(len(records), records.dtype.itemsize)


def _sliding_uint64(data: bytes) -> np.ndarray:
    """View ``data`` as overlapping little-endian uint64 words, one per byte offset."""
    return np.ndarray(max(len(data) - WORD_BYTES + 1, 0), "<u8", data, strides=1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _HASH_MULTIPLIER


def compute_fingerprints(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``length`` bytes at each start offset."""
    words = _sliding_uint64(data)
    hashes = np.full(len(starts), length, np.uint64)
    for offset in [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]:
        hashes = _mix_bits(hashes ^ words[starts + offset])
    return _mix_bits(hashes) >> np.uint64(32)


def compute_scatter_routes(records: np.ndarray) -> np.ndarray:
    """Hash document ID and position into partition keys for records that need no co-location."""
    hashes = _mix_bits(records["doc_id"].astype(np.uint64)) + records[
        "position"
    ].astype(np.uint64)
    return _mix_bits(_mix_bits(hashes)) >> np.uint64(32)


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes."""

    length: int

    @property
    def core(self) -> int:
        """Number of bytes, starting at an anchor, that all of its windows contain."""
        return max(2 * self.length // 5, WORD_BYTES)

    @property
    def max_lead(self) -> int:
        """Maximum byte offset of an anchor from the start of its window."""
        return self.length - self.core

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield anchors as byte matrices from batches of ``doc_id`` and binary ``text``."""
        for batch in split_batches_by_bytes(batches, "text", _SCAN_BYTES):
            texts = batch["text"].to_pylist()
            data = b"".join(texts)
            doc_offsets = np.cumsum([0, *map(len, texts)])
            for start in range(0, len(data) - self.length + 1, 2 * _SCAN_BYTES):
                chunk = data[start : start + 2 * _SCAN_BYTES + self.length - 1]
                yield to_byte_matrix(
                    self._anchors_in(
                        chunk, doc_offsets - start, batch["doc_id"].to_numpy()
                    )
                )

    def _anchors_in(
        self, data: bytes, doc_offsets: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Find the anchors in ``data``, which must contain at least one window.

        ``doc_offsets`` gives the document boundaries relative to the start of ``data``.
        """
        n_windows = len(data) - self.length + 1
        hashes = (
            _sliding_uint64(data)[: n_windows + self.max_lead] + _HASH_MULTIPLIER
        ) * _HASH_MULTIPLIER
        hashes &= ~_POSITION_MASK
        hashes |= np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width <= self.max_lead:
            step = min(width, self.max_lead + 1 - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width = width + step
        # Windows that cross a document boundary get no anchor.
        for boundary in doc_offsets[
            (doc_offsets > 0) & (doc_offsets < len(data))
        ].tolist():
            hashes[max(boundary - self.length + 1, 0) : boundary] = _POSITION_MASK

        change_points = np.flatnonzero(hashes[1:] != hashes[:-1]) + 1
        run_starts, run_ends = (
            np.append(0, change_points),
            np.append(change_points, n_windows) - 1,
        )
        positions = (hashes[run_starts] & _POSITION_MASK).astype(np.int64)
        run_starts, run_ends, positions = (
            x[positions != _POSITION_MASK] for x in (run_starts, run_ends, positions)
        )
        doc_indexes = np.searchsorted(doc_offsets, positions, side="right") - 1

        anchors = np.zeros(len(positions), ANCHOR_DTYPE)
        anchors["route"] = compute_fingerprints(data, positions, self.core)
        anchors["doc_id"], anchors["position"] = (
            doc_ids[doc_indexes],
            positions - doc_offsets[doc_indexes],
        )
        anchors["least_lead"], anchors["most_lead"] = (
            positions - run_ends,
            positions - run_starts,
        )
        return anchors


def sort_by_route(keys: np.ndarray) -> np.ndarray:
    """Stable-sort a byte matrix of anchors by ``route``."""
    routes = keys.view(ANCHOR_DTYPE)["route"].ravel().astype(np.uint64)
    indexed_routes = np.sort(
        routes << np.uint64(32) | np.arange(len(keys), dtype=np.uint64)
    )
    return keys.take(indexed_routes.astype(np.uint32), axis=0)


def without_crowds(keys: np.ndarray) -> np.ndarray:
    """Redistribute all but two anchors per fingerprint, marking them shared, and sort by ``route``.

    Two are enough to detect the duplicate core downstream, so hot keys cause no partition skew.
    """
    keys = sort_by_route(keys)
    anchors = keys.view(ANCHOR_DTYPE).ravel()
    excess_indexes = np.flatnonzero(anchors["route"][2:] == anchors["route"][:-2]) + 2
    anchors["is_shared"][excess_indexes] = True
    anchors["route"][excess_indexes] = compute_scatter_routes(anchors[excess_indexes])
    return sort_by_route(keys)


def pack(keys: np.ndarray) -> bytes:
    """Compress anchors in column-major order, since most byte columns have low entropy."""
    return zstandard.compress(keys.T.tobytes(), 1)


def unpack(packets: list[bytes]) -> np.ndarray:
    """Decompress packets and sort their anchors by ``route``, deterministically across retries."""
    columns = [
        np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(
            ANCHOR_DTYPE.itemsize, -1
        )
        for packet in sorted(packets)
    ]
    return sort_by_route(np.ascontiguousarray(np.hstack(columns).T))


def shared_anchors(packets: pa.Table) -> pa.Table:
    """Return ``doc_id`` and packed ``anchor`` for a bucket's anchors with duplicate fingerprints."""
    keys = unpack(packets["run"].to_pylist())
    anchors = keys.view(ANCHOR_DTYPE).ravel()
    matches_next = anchors["route"][1:] == anchors["route"][:-1]
    is_duplicate = (
        anchors["is_shared"]
        | np.append(matches_next, False)
        | np.append(False, matches_next)
    )
    anchors = keys[is_duplicate].view(ANCHOR_DTYPE).ravel()
    position, min_lead, max_lead = (
        anchors[name].astype(np.int64) for name in ANCHOR_DTYPE.names[-3:]
    )
    doc_ids = np.ascontiguousarray(anchors["doc_id"])
    return pa.table(
        {"doc_id": doc_ids, "anchor": position << 32 | min_lead << 16 | max_lead}
    )


def unpack_anchors(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack anchors from :func:`shared_anchors` into position, minimum lead and maximum lead."""
    return packed >> 32, packed >> 16 & 0xFFFF, packed & 0xFFFF
