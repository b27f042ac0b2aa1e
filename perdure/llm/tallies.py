"""Corpus-wide counts for keys that are too numerous to fit in one task or to shuffle as one row each.

Each corpus chunk holds its distinct keys as a sorted array of 64-bit hashes, with a row of counts per key. Keys are
range-partitioned into buckets and shuffled as binary packets, one per chunk and bucket. Each bucket sums its packets
and returns the totals for each packet in that packet's key order. A chunk sends each key once, so even a key that makes
up a third of the corpus causes no skew.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from perdure.llm.batches import (
    buffers_to_binary_array,
    factorize_keys,
    encode_varints,
    strings_to_buffers,
    decode_varints,
)

PACKETS_SCHEMA = "chunk long, bucket long, keys binary, counts binary"


@dataclass(frozen=True)
class BucketSubset:
    """A range (`wanted`) out of `buckets` hash buckets. Counting one subset per pass limits shuffle space."""

    buckets: int
    wanted: range

    @classmethod
    def all_of(cls, num_buckets: int, num_passes: int) -> list[BucketSubset]:
        bounds = sorted({num_buckets * i // num_passes for i in range(num_passes + 1)})
        return [cls(num_buckets, range(start, end)) for start, end in pairwise(bounds)]

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return (keys >= self.wanted.start * self._width) & (
            keys < self.wanted.stop * self._width
        )

    def packets(self, chunk: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack a chunk's sorted keys in this subset, and their counts, into one packet per bucket."""
        bucket_ids = (keys // 2 // (self._width // 2)).astype(np.int64)
        bounds = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=-2))
        data, offsets = encode_varints(counts.ravel())
        return pa.table(
            {
                "chunk": np.full(len(bounds) - 1, chunk),
                "bucket": bucket_ids[bounds[:-1]],
                "keys": buffers_to_binary_array(
                    keys.view(np.uint8), bounds * keys.itemsize
                ),
                "counts": buffers_to_binary_array(
                    data, offsets[bounds * counts.shape[1]]
                ),
            }
        )

    @property
    def _width(self) -> int:
        """The number of hash values per bucket. It is even because only half of it is guaranteed to fit in 64 bits."""
        return 2 * -(-(1 << 63) // self.buckets)


def aggregate_counts(packets: DataFrame) -> DataFrame:
    """Sum counts by key, returning each packet's `chunk`, `bucket` and packed `totals` (see `unpack_totals`)."""
    return packets.groupBy("bucket").applyInArrow(
        _aggregate_bucket, "chunk long, bucket long, totals binary"
    )


def unpack_totals(aggregated: pa.Table, num_keys: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode all of a chunk's aggregated rows into per-key totals and a mask of the keys it is the sole owner of."""
    totals = _unpack_matrix(aggregated.sort_by("bucket")["totals"], num_keys)
    is_owned = totals[:, 0] & 1 == 1
    totals[:, 0] >>= 1
    return totals, is_owned


def _aggregate_bucket(packets: pa.Table) -> pa.Table:
    data, offsets = strings_to_buffers(packets["keys"].combine_chunks())
    keys = data.view(np.uint64)
    counts, (first_indices, key_codes) = _unpack_matrix(
        packets["counts"], len(keys)
    ), factorize_keys(keys)
    for column in counts.T:
        column[:] = np.bincount(key_codes, column)[key_codes]
    counts[:, 0] <<= 1
    counts[first_indices, 0] |= 1
    packed, bounds = encode_varints(counts.ravel())
    totals = buffers_to_binary_array(
        packed, bounds[offsets // keys.itemsize * counts.shape[1]]
    )
    return packets.select(["chunk", "bucket"]).append_column("totals", totals)


def _unpack_matrix(packed: pa.ChunkedArray, num_rows: int) -> np.ndarray:
    return decode_varints(strings_to_buffers(packed.combine_chunks())[0]).reshape(
        num_rows, -1
    )
