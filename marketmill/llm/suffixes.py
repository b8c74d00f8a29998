"""Sort keys for a sparse suffix array, and duplicate detection over the sorted keys.

A key contains the suffix starting at an anchor, truncated to the window length, followed by the
anchor's left context (the preceding bytes, reversed). The windows starting j bytes before two
anchors are equal if the suffixes match on the first ``length - j`` bytes and the left contexts
match on the first j. Bytes outside an anchor's own windows are zeroed and never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from marketmill.llm.anchors import (
    ByteWindows,
    unpack_anchors,
    to_byte_matrix,
    compute_fingerprints,
    compute_scatter_routes,
)
from marketmill.llm.batches import rebatch_arrays, split_batches_by_bytes
from marketmill.llm.sorted_runs import (
    ROUTE_BYTES,
    common_prefix_lengths,
    merged,
    argsort_keys,
)

_TEXT_BYTES_PER_BATCH = 2**19
_KEYS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SuffixKeys:
    """Builds suffix keys for ``windows`` and sorts them in batches of ``run_keys``.

    Keys with the same core are routed to the same task. Cores whose fingerprint is in
    ``hot_routes`` would cause skew, so they are expanded into one key per window, routed by the
    fingerprint of the full window.
    """

    windows: ByteWindows
    run_keys: int
    hot_routes: np.ndarray

    @cached_property
    def layout(self) -> np.dtype:
        """The structured key dtype. ``is_settled`` means all its windows are known duplicates."""
        return np.dtype(
            [
                ("route", ">u4"),
                ("suffix", "u1", (self.windows.length,)),
                ("before", "u1", (self.windows.max_lead + 1,)),
                ("least_lead", ">i2"),
                ("most_lead", ">i2"),
                ("is_settled", "?"),
                ("doc_id", ">i8"),
                ("position", ">i4"),
            ]
        )

    def sorted_keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield sorted key matrices from ``doc_id``, binary ``text`` and packed ``anchors``."""
        for keys in rebatch_arrays(self._keys(batches), self.run_keys):
            keys = self._sorted_with_copies_settled(keys)
            records = self._records(keys)
            is_hot = np.isin(records["route"], self.hot_routes) & ~records["is_settled"]
            if not is_hot.all():
                yield keys[~is_hot]
            for window_keys in rebatch_arrays(
                self._key_per_window(keys[is_hot]), self.run_keys
            ):
                yield self._sorted_with_copies_settled(window_keys)

    def merge(self, encoded_runs: list[bytes]) -> np.ndarray:
        """Merge runs into sorted keys, redistributing duplicates to avoid bucket skew."""
        return self._with_copies_settled(*merged(encoded_runs, self.layout.itemsize))

    def repeats(self, runs: pa.Table) -> pa.Table:
        """Merge a bucket's runs and return duplicate spans as ``doc_id``, ``start`` and ``end``.

        Every window of an anchor contains its core, so its duplicate windows form a single span.
        """
        keys, lcps = merged(runs["run"].to_pylist(), self.layout.itemsize)
        records = self._records(keys)
        min_leads, max_leads = (
            records[name].astype(np.int32) for name in ("least_lead", "most_lead")
        )
        is_duplicate = records["is_settled"] | self._is_later_copy(keys, lcps)
        min_dup_leads = np.where(is_duplicate, min_leads, self.windows.length)
        max_dup_leads = np.where(is_duplicate, max_leads, -1)

        corpus_order = np.lexsort((records["position"], records["doc_id"]))
        core_ids = np.cumsum(lcps < ROUTE_BYTES + self.windows.core)
        has_shared_core = np.bincount(core_ids, ~is_duplicate)[core_ids] > 1
        candidates = corpus_order[(has_shared_core & ~is_duplicate)[corpus_order]]
        left_context = records["before"][candidates]
        context_order = argsort_keys(left_context)
        context_lcps = common_prefix_lengths(left_context[context_order])
        context_ranks = np.argsort(context_order)
        for lead in range(self.windows.max_lead + 1):
            suffix_ids = np.cumsum(lcps < ROUTE_BYTES + self.windows.length - lead)
            context_ids = np.cumsum(context_lcps < lead)[context_ranks]
            has_window = (min_leads[candidates] <= lead) & (
                lead <= max_leads[candidates]
            )
            window_ids = suffix_ids[candidates] * (len(candidates) + 1) + context_ids
            _, first_indices = np.unique(window_ids[has_window], return_index=True)
            dups = np.delete(candidates[has_window], first_indices)
            min_dup_leads[dups], max_dup_leads[dups] = (
                np.minimum(min_dup_leads[dups], lead),
                lead,
            )

        has_span = max_dup_leads >= 0
        positions = records["position"][has_span].astype(np.int32)
        return pa.table(
            {
                "doc_id": records["doc_id"][has_span].astype(np.int64),
                "start": positions - max_dup_leads[has_span],
                "end": positions - min_dup_leads[has_span] + self.windows.length,
            }
        )

    def _records(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(self.layout).ravel()

    def _keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        length = self.windows.length
        context_length = self.windows.max_lead + 1
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            texts = batch["text"].to_pylist()
            data = b"".join([bytes(context_length), *texts, bytes(length)])
            text_starts = np.cumsum([context_length, *map(len, texts)])
            sliding_view = sliding_window_view(
                np.frombuffer(data, np.uint8), context_length + length
            )
            packed = pc.list_flatten(batch["anchors"]).to_numpy()
            anchor_counts = pc.list_value_length(batch["anchors"]).to_numpy()
            row_indices = np.arange(len(batch)).repeat(anchor_counts)
            for start in range(0, len(packed), _KEYS_PER_BATCH):
                chunk = slice(start, start + _KEYS_PER_BATCH)
                positions, min_leads, max_leads = unpack_anchors(packed[chunk])
                offsets = text_starts[row_indices[chunk]] + positions
                segments = sliding_view[offsets - context_length]

                keys = np.zeros(len(offsets), self.layout)
                keys["route"] = compute_fingerprints(data, offsets, self.windows.core)
                keys["suffix"] = _mask_trailing_bytes(
                    segments[:, context_length:], length - min_leads
                )
                keys["before"] = _mask_trailing_bytes(
                    segments[:, context_length - 1 :: -1], max_leads
                )
                keys["least_lead"], keys["most_lead"], keys["position"] = (
                    min_leads,
                    max_leads,
                    positions,
                )
                keys["doc_id"] = batch["doc_id"].to_numpy()[row_indices[chunk]]
                yield to_byte_matrix(keys)

    def _key_per_window(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        length = self.windows.length
        records = self._records(keys)
        for lead in range(self.windows.max_lead + 1):
            has_window = (records["least_lead"] <= lead) & (
                lead <= records["most_lead"]
            )
            selected = self._records(keys[has_window])
            left_context = selected["before"][:, :lead]
            suffix = selected["suffix"][:, : length - lead]
            window = np.hstack([left_context[:, ::-1], suffix])
            window_keys = np.zeros(len(selected), self.layout)
            window_keys["route"] = compute_fingerprints(
                window.tobytes(), np.arange(len(selected)) * length, length
            )
            window_keys["suffix"] = window
            window_keys["doc_id"], window_keys["position"] = (
                selected["doc_id"],
                selected["position"] - lead,
            )
            yield to_byte_matrix(window_keys)

    def _is_later_copy(self, keys: np.ndarray, lcps: np.ndarray) -> np.ndarray:
        """Flag sorted keys whose windows are identical to those of a key earlier in the corpus."""
        records = self._records(keys)
        is_group_start = lcps < self.layout.fields["doc_id"][1]
        occurrence_order = np.lexsort(
            (records["position"], records["doc_id"], np.cumsum(is_group_start))
        )
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[occurrence_order[is_group_start]] = False
        return is_duplicate

    def _sorted_with_copies_settled(self, keys: np.ndarray) -> np.ndarray:
        keys = keys[argsort_keys(keys)]
        return self._with_copies_settled(keys, common_prefix_lengths(keys))

    def _with_copies_settled(self, keys: np.ndarray, lcps: np.ndarray) -> np.ndarray:
        """Mark duplicates among sorted keys, zero their text bytes and spread them across buckets.

        Known duplicates need no further comparison, so they do not have to be co-located.
        """
        records = self._records(keys)
        is_duplicate = self._is_later_copy(keys, lcps)
        records["suffix"][is_duplicate] = records["before"][is_duplicate] = 0
        records["is_settled"][is_duplicate] = True
        records["route"][is_duplicate] = compute_scatter_routes(
            self._records(keys[is_duplicate])
        )
        return keys[argsort_keys(keys)]


def _mask_trailing_bytes(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the rows with all bytes beyond each row's length set to zero."""
    return rows * (
        np.arange(rows.shape[1], dtype=np.int16) < lengths.astype(np.int16)[:, None]
    )
