"""A distributed merge sort for byte strings that share long prefixes.

Each task sorts its keys, range-partitions them and shuffles each range as a front-coded run: a key
is stored as the length of its longest common prefix (LCP) with the previous key, plus the remaining
bytes. The receiver merges its runs with an LCP-aware loser tree, which skips bytes already known to
be equal and produces the merged LCP array at no extra cost. See Bingmann, Sanders and Schimek,
"Communication-Efficient String Sorting" (2020).

Keys are the rows of a byte matrix. Their first four bytes must be uniformly distributed (e.g. a
hash), because partitioning uses equal-width ranges instead of sampled splitters.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

ROUTE_BYTES = 4

SortedRun = Iterator[tuple[int, bytes]]
"""Sorted ``(lcp, key)`` pairs. ``lcp`` is relative to the previous key, and 0 for the first."""

_RUN_SCHEMA = pa.schema({"bucket": pa.int64(), "run": pa.binary()})
_HEADER_BYTES = 4


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix."""
    return np.argsort(np.ascontiguousarray(keys).view(f"S{keys.shape[1]}").ravel())


def common_prefix_lengths(keys: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each key shares with the previous key."""
    mismatches = np.ones((len(keys), keys.shape[1] + 1), bool)
    np.not_equal(keys[1:], keys[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def front_coded(keys: np.ndarray) -> bytes:
    """Front-code and compress sorted keys as a key count, an LCP array and the remaining bytes."""
    lcps = common_prefix_lengths(keys).astype("<u2")
    remainders = keys[np.arange(keys.shape[1], dtype=np.uint16) >= lcps[:, None]]
    header = len(keys).to_bytes(_HEADER_BYTES, "little")
    return zstandard.compress(header + lcps.tobytes() + remainders.tobytes(), 1)


def decode_run(encoded: bytes, width: int) -> SortedRun:
    """Decode a run of ``width``-byte keys produced by :func:`front_coded`."""
    data = zstandard.decompress(encoded)
    n_keys = int.from_bytes(data[:_HEADER_BYTES], "little")
    key, offset = b"", _HEADER_BYTES + 2 * n_keys
    for lcp in np.frombuffer(data, "<u2", n_keys, _HEADER_BYTES).tolist():
        key = key[:lcp] + data[offset : (offset := offset + width - lcp)]
        yield lcp, key


def merge_runs(runs: Sequence[SortedRun], width: int) -> SortedRun:
    """Perform a k-way merge of sorted runs using an LCP-aware loser tree.

    Each node stores the loser of its comparison and its LCP with the winner. Along the path of the
    last emitted key, all stored LCPs are relative to that key, as is the LCP of the next key in its
    run. The key with the longer LCP is therefore the smaller one, with no byte comparison needed.
    Keys are only compared when their LCPs tie, starting at that offset.
    """
    n_runs, sentinel = len(runs), (-1, b"")
    losers: list[tuple[int, bytes, int] | None] = [None] * n_runs
    pending_runs = iter(range(n_runs))
    run_index = next(pending_runs, None)
    while run_index is not None:
        lcp, key = next(runs[run_index], sentinel)
        node = (n_runs + run_index) // 2
        while node and (loser := losers[node]):
            if loser[0] > lcp:
                losers[node] = lcp, key, run_index
                lcp, key, run_index = loser
            elif loser[0] == lcp >= 0:
                key_tail = int.from_bytes(key[lcp:])
                loser_tail = int.from_bytes(loser[1][lcp:])
                pair_lcp = width - ((key_tail ^ loser_tail).bit_length() + 7) // 8
                if loser_tail < key_tail:
                    losers[node] = pair_lcp, key, run_index
                    _, key, run_index = loser
                else:
                    losers[node] = pair_lcp, loser[1], loser[2]
            node //= 2
        if node:
            # During initialization, store the first key to reach a node until a second arrives.
            losers[node] = lcp, key, run_index
            run_index = next(pending_runs)
        elif lcp < 0:
            return
        else:
            yield lcp, key


def merged(encoded_runs: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs and return the sorted keys and their LCP array."""
    keys, lcps = bytearray(), []
    for lcp, key in merge_runs(
        [decode_run(encoded, width) for encoded in encoded_runs], width
    ):
        keys += key
        lcps.append(lcp)
    return np.frombuffer(keys, np.uint8).reshape(-1, width), np.array(lcps, np.int32)


def extract_routes(keys: np.ndarray) -> np.ndarray:
    """Return each key's four-byte routing prefix as an integer."""
    return (
        np.ascontiguousarray(keys[:, :ROUTE_BYTES]).view(">u4").ravel().astype(np.int64)
    )


@dataclass(frozen=True)
class Exchange:
    """A multi-round shuffle that partitions keys into ``n_buckets`` equal-width ranges.

    Runs are serialized by ``encode`` and read back by ``merge``. A task splits its keys into at
    most ``fan_out`` runs, since short runs would have no common prefixes to compress. More buckets
    require additional rounds. In each round, the runs of a range are merged by as many tasks as
    the range has buckets, then split into narrower ranges.
    """

    n_buckets: int
    fan_out: int
    encode: Callable[[np.ndarray], bytes]
    merge: Callable[[list[bytes]], np.ndarray]

    def runs(
        self,
        df: DataFrame,
        sort_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    ) -> DataFrame:
        """Return ``bucket`` and ``run`` rows for the keys ``sort_fn`` yields for each partition."""
        n_ranges = min(self.n_buckets, self.fan_out)
        runs_df = df.mapInArrow(
            self._first_round(sort_fn, n_ranges), "bucket long, run binary"
        )
        while n_ranges < self.n_buckets:
            salt = pmod(xxhash64("run"), lit(math.ceil(self.n_buckets / n_ranges)))
            n_ranges = min(self.n_buckets, n_ranges * self.fan_out)
            salted_groups = runs_df.withColumn("lane", salt).groupBy("bucket", "lane")
            runs_df = salted_groups.applyInArrow(
                self._further_round(n_ranges), runs_df.schema
            )
        return runs_df

    def _first_round(self, sort_fn: Callable, n_ranges: int) -> Callable:
        return lambda batches: (self._cut(keys, n_ranges) for keys in sort_fn(batches))

    def _further_round(self, n_ranges: int) -> Callable:
        return lambda runs: pa.table(
            self._cut(self.merge(runs["run"].to_pylist()), n_ranges)
        )

    def _cut(self, keys: np.ndarray, n_ranges: int) -> pa.RecordBatch:
        range_ids, starts = np.unique(
            extract_routes(keys) * n_ranges >> 8 * ROUTE_BYTES, return_index=True
        )
        runs = [self.encode(range_keys) for range_keys in np.split(keys, starts[1:])]
        return pa.record_batch([range_ids, runs], _RUN_SCHEMA)
