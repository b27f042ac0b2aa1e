"""Arrow and NumPy helpers for vectorized text processing inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_SIZE = 4 << 20
WORD_CACHE_BYTES = 48 << 20

_SPARK_HASH_SEED = 42


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `size` bytes (or list elements) of `column`."""
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(batch[column].type)
            else pc.binary_length
        )
        row_sizes = length_fn(batch[column]).fill_null(0).to_numpy()
        _, starts = np.unique(
            lengths_to_offsets(row_sizes)[:-1] // size, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def map_column(
    df: DataFrame,
    column: str,
    output_schema: str,
    compute: Callable[[pa.RecordBatch], dict],
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Replace `column` with the columns in `output_schema`, produced by calling `compute` on each batch slice."""
    fields = StructType.fromDDL(output_schema).fields
    names = [field.name for field in fields]
    df = df.drop(*(name for name in names if name != column))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, size):
            computed = compute(batch)
            retained = batch.drop_columns([column])
            yield pa.record_batch(
                [*retained.columns, *map(computed.get, names)],
                [*retained.schema.names, *names],
            )

    # `mapInArrow` parses column names as expressions, so temporarily alias any that are not valid identifiers.
    aliased = df.toDF(
        *(
            name if name.isidentifier() else f"column {i}"
            for i, name in enumerate(df.columns)
        )
    )
    mapped = aliased.mapInArrow(
        map_batches, StructType([*aliased.drop(column).schema, *fields])
    )
    return mapped.toDF(*df.drop(column).columns, *names)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the indices covered by any range. Ranges may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of `values`. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative integers in ascending order, returning the sorted keys and their original indices.

    NumPy's `sort` is several times faster than `argsort`, so the indices are packed into the low bits of the keys. If
    packing truncates the keys, a second sort over the nearly sorted result corrects the order.
    """
    index_bits = len(keys).bit_length()
    free_bits = 64 - int(keys.max(initial=1)).bit_length()
    packed = keys.astype(np.uint64)
    packed >>= max(index_bits - free_bits, 0)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    order = packed.view(np.int64) & (1 << index_bits) - 1
    sorted_keys = (
        np.right_shift(packed, index_bits, out=packed)
        if free_bits >= index_bits
        else keys[order]
    )
    if np.any(sorted_keys[1:] < sorted_keys[:-1]):
        corrected_order = np.argsort(sorted_keys, kind="stable")
        return sorted_keys[corrected_order], order[corrected_order]
    return sorted_keys, order


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, sorted by key, and each key's code (its zero-based dense rank)."""
    if (size := int(keys.max(initial=0)) + 1) <= 2 * len(keys):
        first_indices = np.full(size, -1, np.int32)
        first_indices[keys[::-1]] = np.arange(len(keys) - 1, -1, -1, dtype=np.int32)
        return (
            first_indices[first_indices >= 0],
            (np.cumsum(first_indices >= 0, dtype=np.int32) - 1)[keys],
        )
    (sorted_keys, order), is_new, codes = (
        sort_with_indices(keys),
        np.ones(len(keys), bool),
        np.empty(len(keys), np.int32),
    )
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_new[1:])
    codes[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return order.compress(is_new), codes


def encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints (one byte for small values), returning the bytes and offsets."""
    sizes = np.ones(len(values), np.uint8)
    pending = np.flatnonzero(values > 127)
    while len(pending):
        sizes[pending] += 1
        pending = pending[values[pending] >> 7 * sizes[pending] > 0]
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions], pending = values.astype(np.uint8), np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return data, offsets


def decode_varints(data: np.ndarray) -> np.ndarray:
    """Decode LEB128 varints. Inverse of `encode_varints`."""
    end_indices = np.flatnonzero(data < 128)
    last_bytes = data.take(end_indices)
    prev_bytes = np.roll(data, 1).take(end_indices)
    is_multibyte = prev_bytes >> 7
    values = (
        last_bytes.astype(np.uint16) << 7 * is_multibyte
        | prev_bytes & 127 * is_multibyte
    ).astype(np.int64)
    pending = np.flatnonzero(prev_bytes & np.roll(data, 2).take(end_indices) > 127)
    lookback = 2
    while len(pending):
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - lookback] & 127
        )
        lookback += 1
        pending = pending[data[end_indices[pending] - lookback] > 127]
    return values


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets of the strings in that buffer."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of `strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the offsets of its lists."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array from flat values and offsets. Inverse of `flatten_list_array`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts. Text i consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts into words on ASCII whitespace."""
        trimmed = pc.ascii_trim_whitespace(texts)
        # Convert empty texts to null: an empty string would split into one empty word, whereas null yields none.
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), pa.scalar(None, trimmed.type), trimmed)
        )
        return cls.of(words.values, words.offsets.to_numpy().astype(np.int64))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct word, matching Spark's `xxhash64`."""
        hashes = map(
            xxhash.xxh64_intdigest,
            self.distinct.to_numpy(zero_copy_only=False),
            repeat(_SPARK_HASH_SEED),
        )
        return np.fromiter(hashes, np.uint64, len(self.distinct)).view(np.int64)

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each distinct word in `vocabulary`, or -1 if it is out of vocabulary."""
        # Build the hash table on the words and probe it with the vocabulary, so the table fits in the CPU cache.
        word_indices = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        vocab_indices = np.full(len(self.distinct), -1)
        vocab_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        return vocab_indices

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one value per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words of each text that `mask` selects, separated by single spaces."""
        selected = build_list_array(
            self.distinct.take(self.codes[mask]), lengths_to_offsets(mask)[self.offsets]
        )
        return pc.binary_join(selected, pa.scalar(" ", self.distinct.type))

    def concatenate(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Concatenate `word_lists`, which has one list per distinct word, over the words of each text."""
        gathered = word_lists.take(self.codes)
        return build_list_array(
            gathered.values, gathered.offsets.to_numpy()[self.offsets]
        )


class WordCache:
    """Tokenizes texts word by word, caching the token ids of as many words as fit in `capacity` bytes."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        capacity: int = WORD_CACHE_BYTES,
    ):
        self._encode_words = encode_words
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: EncodedWords) -> pa.ListArray:
        indices = words.places_in(self._words)
        ids = self._ids
        if len(cache_misses := np.flatnonzero(indices < 0)):
            indices[cache_misses] = len(ids) + np.arange(len(cache_misses))
            new_words = words.distinct.take(cache_misses)
            ids = pa.concat_arrays([ids, self._encode_words(new_words)])
            if self._words.nbytes + new_words.nbytes + ids.nbytes <= self._capacity:
                self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return words.concatenate(ids.take(indices))
