"""Substring deduplication: remove every passage that occurs more than once in a corpus, using prefix doubling.

A window can only be a duplicate if both of its halves are. All windows are therefore compared at one short length
only, and each later level compares just the windows whose halves were duplicates at the previous level. A duplicate
window carries a 64-bit hash, from which the next level's hashes are computed without rereading the text.

Documents are stored in chunks of bounded size, and a window is identified by its position within its chunk. Windows
are shuffled as binary packets, one per chunk and hash bucket, so a single Spark row holds thousands of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, octet_length, zeroifnull
from pyspark.sql.types import StructType

from perdure.functions.validation import validate_count
from perdure.llm.batches import (
    EncodedWords,
    range_coverage_mask,
    buffers_to_binary_array,
    build_list_array,
    strings_to_buffers,
    segment_sums,
    splitmix64,
    slice_batches,
    spread,
)
from perdure.llm.documents import text_or_empty
from perdure.sources.storage import (
    materialize,
    new_scratch_path,
    scratch_scope,
    shuffle_cleanup_scope,
    write_table,
)

REMOVALS_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"

# A packed window: hash (`name`) and position (`place`). Full-length windows add their second half's hash, for 128 bits.
_WINDOW_DTYPE = np.dtype([("name", "<u8"), ("place", "<u4")])
_FULL_WINDOW_DTYPE = np.dtype([("name", "<u8"), ("half", "<u8"), ("place", "<u4")])
_PACKETS_SCHEMA = "bucket long, chunk long, windows binary"
_CANDIDATES_SCHEMA = "chunk long, windows binary"
# Padding positions after each document. They separate documents and bound the number of rows in a chunk.
_MARGIN = 32


def drop_repeated_passages(
    documents: DataFrame,
    *,
    window: int = 35,
    first_length: int = 8,
    passes: int = 2,
    chunk_places: int = 1 << 21,
    bucket_windows: int = 1 << 21,
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs elsewhere in the corpus.

    All occurrences are removed, including the first, and duplicates are detected on the original input. Level lengths
    come from repeatedly halving `window`, rounding up, while at least `first_length` words remain. Each level runs
    `passes` scans, each over a subset of the hashes, to limit shuffle space. These settings and the chunk and bucket
    sizes do not affect the result. A chunk sends each distinct window to its bucket once, so even a passage that makes
    up a third of the corpus causes no skew.

    Returns the documents with `text` set to the remaining words joined by single spaces, plus `n_words` (before
    removal), `n_removed` and `removed` (word ranges, end exclusive), which overwrite existing columns of those names.
    Null or blank text becomes empty, and text shorter than the window keeps all its words. A very long text enlarges
    its chunk accordingly. Ids are ignored, so duplicate rows count as repeats of each other. Empty input returns no
    rows.
    """
    for name, count in (
        ("window", window),
        ("first_length", first_length),
        ("passes", passes),
    ):
        validate_count(name, count)
    lengths = [math.ceil(window / 2), window]
    while lengths[0] > 1 and math.ceil(lengths[0] / 2) >= first_length:
        lengths.insert(0, math.ceil(lengths[0] / 2))

    removals_schema = StructType.fromDDL(REMOVALS_SCHEMA)
    input_df = documents.drop(*removals_schema.names[1:])
    passthrough_cols = [f"_own_{i}" for i in range(len(input_df.columns) - 1)]
    texts = input_df.select(expr("* EXCEPT (text)"), text_or_empty()).toDF(
        *passthrough_cols, "text"
    )
    chunks, num_positions = _store_in_chunks(texts, chunk_places)
    with shuffle_cleanup_scope(documents.sparkSession):
        starts, _ = _find_repeated_windows(
            chunks, lengths, _FULL_WINDOW_DTYPE, passes, num_positions, bucket_windows
        )
    schema = StructType([*chunks.select(passthrough_cols).schema, *removals_schema])
    cogrouped = chunks.groupBy("chunk").cogroup(starts.groupBy("chunk"))
    return cogrouped.applyInArrow(
        lambda rows, duplicates: _remove_windows(rows, duplicates, window), schema
    ).toDF(*input_df.drop("text").columns, *removals_schema.names)


def _store_in_chunks(texts: DataFrame, chunk_places: int) -> tuple[DataFrame, int]:
    """Assign each text a `chunk` and a start position (`place`). Also return the number of positions allocated.

    Positions depend on row order, which is nondeterministic, so they are materialized before anything uses them.
    """

    @arrow_udf("struct<chunk: long, place: long>")
    def assign_positions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_chunk = TaskContext.get().partitionId() << 32
        allocated = 0
        for batch in batches:
            sizes = batch.to_numpy()
            chunk, position = np.divmod(
                allocated + np.cumsum(sizes) - sizes, chunk_places
            )
            allocated += int(sizes.sum())
            yield pa.StructArray.from_arrays(
                [first_chunk + chunk, position], ["chunk", "place"]
            )

    max_words = expr(f"octet_length(text) DIV 2 + {_MARGIN}")
    positioned = texts.withColumn(
        "_allotted", assign_positions.asNondeterministic()(max_words)
    ).select(*texts.columns, "_allotted.*")
    observation = Observation()
    chunks = materialize(
        positioned.observe(observation, zeroifnull(F.sum(max_words)).alias("places")),
        "zstd",
    )
    return chunks, observation.get["places"]


def _find_repeated_windows(
    chunks: DataFrame,
    lengths: list[int],
    layout: np.dtype,
    passes: int,
    num_positions: int,
    bucket_size: int,
) -> tuple[DataFrame, int]:
    """Return packets of the duplicate windows of length `lengths[-1]` and their count, freeing the previous level."""
    spark = chunks.sparkSession
    paths = [new_scratch_path(spark) for _ in range(passes)]
    with scratch_scope(spark):
        if len(lengths) == 1:
            source, count, build_windows = (
                chunks.select("chunk", "place", "text"),
                num_positions,
                partial(_build_initial_windows, length=lengths[0]),
            )
        else:
            halves, count = _find_repeated_windows(
                chunks, lengths[:-1], _WINDOW_DTYPE, passes, num_positions, bucket_size
            )
            source = _partition_and_sort(
                halves, "chunk", math.ceil(count / bucket_size)
            )
            build_windows = partial(
                _extend_windows, step=lengths[-1] - lengths[-2], layout=layout
            )
        if not count:
            return spark.createDataFrame([], _CANDIDATES_SCHEMA), 0
        num_partitions = math.ceil(count / (passes * bucket_size))
        # A level with few windows still needs many buckets, or they would all go to a single task.
        buckets = max(
            num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        def build_packets(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            for chunk, slices in _runs_of(batches, "chunk"):
                windows = build_windows(pa.concat_batches(list(slices)))
                yield _route_to_buckets(
                    chunk,
                    windows.compress(windows["name"] % passes == pass_index),
                    buckets,
                )

        packets_by_path = {
            path: source.mapInArrow(partial(build_packets, pass_index), _PACKETS_SCHEMA)
            for pass_index, path in enumerate(paths)
        }
        duplicate_dfs, counts = zip(
            *(
                _store_duplicate_windows(
                    packets, layout, num_partitions, bucket_size, path
                )
                for path, packets in packets_by_path.items()
            )
        )
    return reduce(DataFrame.union, duplicate_dfs), sum(counts)


def _partition_and_sort(packets: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Repartition by `key` into at least `num_partitions` partitions and sort each partition by `key`."""
    num_partitions = max(
        num_partitions, packets.sparkSession.sparkContext.defaultParallelism
    )
    return packets.repartition(num_partitions, key).sortWithinPartitions(key)


def _store_duplicate_windows(
    packets: DataFrame,
    layout: np.dtype,
    num_partitions: int,
    bucket_size: int,
    path: str,
) -> tuple[DataFrame, int]:
    """Write and count the windows that have a duplicate in their bucket. Full-length windows keep only positions."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in _runs_of(batches, "bucket"):
            for chunks, windows in _iter_bucket_duplicates(
                bucket_batches, layout, bucket_size
            ):
                yield _pack_windows(
                    "chunk",
                    chunks,
                    windows["place"] if layout == _FULL_WINDOW_DTYPE else windows,
                )

    duplicates = _partition_and_sort(packets, "bucket", num_partitions).mapInArrow(
        find_duplicates, _CANDIDATES_SCHEMA
    )
    total_bytes = zeroifnull(F.sum(octet_length("windows")))
    stored, metrics = write_table(duplicates, path, size=total_bytes)
    return stored, metrics["size"] // _WINDOW_DTYPE.itemsize


def _build_initial_windows(rows: pa.RecordBatch, length: int) -> np.ndarray:
    """Build every window of `length` words for a batch of texts from one chunk."""
    words = EncodedWords.split(rows["text"])
    hashed_length = 1
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_numpy(False)), np.uint64
    )[words.codes]
    while step := min(hashed_length, length - hashed_length):
        hashes = _combine_hashes(hashes[:-step], hashes[step:])
        hashed_length = hashed_length + step
    counts = np.maximum(words.counts - length + 1, 0)
    windows = np.empty(counts.sum(), _WINDOW_DTYPE)
    windows["name"] = hashes[spread(words.offsets[:-1], counts)]
    windows["place"] = spread(rows["place"].to_numpy(), counts)
    return windows


def _extend_windows(
    survivors: pa.RecordBatch, step: int, layout: np.dtype
) -> np.ndarray:
    """Build a chunk's next-level windows from pairs of duplicate windows that start `step` words apart."""
    halves = _unpack_windows(survivors["windows"], _WINDOW_DTYPE)
    positions, unique_indices = np.unique(halves["place"], return_index=True)
    hashes = halves["name"][unique_indices]
    second_halves = np.searchsorted(positions, positions + step) % len(positions)
    paired = np.flatnonzero(positions[second_halves] == positions + step)
    windows = np.empty(len(paired), layout)
    windows["name"], windows["place"] = (
        _combine_hashes(hashes[paired], hashes[second_halves[paired]]),
        positions[paired],
    )
    if layout == _FULL_WINDOW_DTYPE:
        windows["half"] = hashes[second_halves[paired]]
    return windows


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(first) + second)


def _route_to_buckets(chunk: int, windows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Route each distinct window to its hash bucket, and duplicates within the chunk to a chunk-specific bucket."""
    unique_indices, duplicate_indices = _find_unique_and_duplicate_indices(windows)
    hash_buckets = (
        (windows["name"][unique_indices] >> np.uint64(16)) % buckets
    ).astype(np.int64)
    bucket_ids = np.concatenate(
        [hash_buckets, np.full(len(duplicate_indices), -1 - chunk)]
    )
    packets = _pack_windows(
        "bucket",
        bucket_ids,
        windows.take(np.concatenate([unique_indices, duplicate_indices])),
    )
    return packets.add_column(1, "chunk", pa.repeat(chunk, len(packets)))


def _iter_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], layout: np.dtype, flush_threshold: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the chunk ids and windows of a bucket's duplicates. A window may be yielded more than once.

    Only one window per hash is retained after each flush, so memory use does not depend on how often a hash occurs.
    """
    chunks, windows, num_buffered = [], [], 0
    for batch in slice_batches(batches, "windows"):
        if num_buffered >= flush_threshold:
            yield _extract_duplicates(chunks, windows)
            num_buffered = 0
        windows.append(_unpack_windows(batch["windows"], layout))
        chunks.append(
            np.repeat(
                batch["chunk"].to_numpy(),
                np.diff(strings_to_buffers(batch["windows"])[1]) // layout.itemsize,
            )
        )
        num_buffered += len(windows[-1])
    yield _extract_duplicates(chunks, windows)


def _extract_duplicates(
    chunks: list[np.ndarray], windows: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicates in two parallel lists, and deduplicate the lists in place to one window per hash."""
    all_chunks = np.concatenate(chunks)
    all_windows = np.concatenate(windows)
    unique_indices, duplicate_indices = _find_unique_and_duplicate_indices(all_windows)
    chunks[:], windows[:] = [all_chunks[unique_indices]], [
        all_windows.take(unique_indices)
    ]
    return all_chunks[duplicate_indices], all_windows.take(duplicate_indices)


def _find_unique_and_duplicate_indices(
    windows: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of one window per distinct hash, and the indices of all windows that have a duplicate."""
    keys = [
        np.ascontiguousarray(windows[field])
        for field in windows.dtype.names
        if field != "place"
    ]
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys)
    equals_previous = np.zeros(len(windows) + 1, bool)
    equals_previous[1:-1] = np.all([np.diff(key[order]) == 0 for key in keys], axis=0)
    return order[~equals_previous[:-1]], np.sort(
        order[equals_previous[:-1] | equals_previous[1:]]
    )


def _pack_windows(
    key: str, key_values: np.ndarray, windows: np.ndarray
) -> pa.RecordBatch:
    """Return one row per distinct key value, with its windows packed into a binary column."""
    order = np.argsort(key_values, kind="stable")
    key_values = key_values[order]
    group_starts = np.flatnonzero(np.diff(key_values, prepend=key_values[:1] - 1))
    packed = buffers_to_binary_array(
        windows.take(order).view(np.uint8),
        np.append(group_starts, len(key_values)) * windows.itemsize,
    )
    return pa.record_batch({key: key_values[group_starts], "windows": packed})


def _unpack_windows(packets: pa.Array, layout: np.dtype) -> np.ndarray:
    return strings_to_buffers(packets)[0].view(layout)


def _runs_of(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `key`, yielding each key value with the batch slices that contain its rows."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1)), len(batch)]
            ):
                yield batch.slice(start, end - start)

    return groupby(iter_slices(), lambda batch_slice: batch_slice[key][0].as_py())


def _remove_windows(rows: pa.Table, duplicates: pa.Table, window: int) -> pa.Table:
    """Remove from a chunk's documents the words of every window that starts at a position in `duplicates`."""
    rows = rows.sort_by("place")
    words = EncodedWords.split(rows["text"].combine_chunks())
    doc_positions = rows["place"].to_numpy()
    positions = _unpack_windows(
        duplicates["windows"].combine_chunks(), _WINDOW_DTYPE["place"]
    ).astype(np.int64)
    window_rows = np.searchsorted(doc_positions, positions, side="right") - 1
    starts = positions - doc_positions[window_rows] + words.offsets[window_rows]
    is_removed = range_coverage_mask(starts, starts + window, len(words.codes))
    word_rows = words.owners
    continues_range = np.concatenate(
        [
            [False],
            is_removed[:-1] & is_removed[1:] & (word_rows[:-1] == word_rows[1:]),
            [False],
        ]
    )
    first_words, last_words = (
        np.flatnonzero(is_removed & ~mask[: len(word_rows)])
        for mask in (continues_range, continues_range[1:])
    )
    doc_offsets = words.offsets[word_rows[first_words]]
    ranges = pa.StructArray.from_arrays(
        [first_words - doc_offsets, last_words + 1 - doc_offsets], ["start", "end"]
    )
    return (
        rows.drop_columns(["chunk", "place"])
        .set_column(
            rows.schema.get_field_index("text"), "text", words.joined(~is_removed)
        )
        .append_column("n_words", pa.array(words.counts))
        .append_column("n_removed", pa.array(segment_sums(is_removed, words.offsets)))
        .append_column(
            "removed",
            build_list_array(ranges, np.searchsorted(first_words, words.offsets)),
        )
    )
