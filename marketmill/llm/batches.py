"""Batching helpers that bound task memory when processing Arrow batches of long texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``target_bytes`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_bytes
        _, starts, lengths = np.unique(slice_ids, return_index=True, return_counts=True)
        yield from map(batch.slice, starts, lengths)


def rebatch_arrays(
    arrays: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays until they reach ``target_rows``. No batch is empty."""
    buffer, n_buffered = [], 0
    for array in arrays:
        buffer.append(array)
        n_buffered += len(array)
        if n_buffered >= target_rows:
            batch = np.concatenate(buffer)
            buffer = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.concatenate(buffer)
