"""SentencePiece encoding via suffix-array matching, and decoding.

Each task concatenates a batch's uncached words, sorts the suffixes of that text, and binary-searches for the range
that holds all occurrences of each piece. The occurrences form the edges of a lattice. They are sorted by position and
relaxed from left to right, and the path is recovered by backtracking.

For a BPE model, the highest-scoring path is not necessarily the encoding. A sequence of pieces is the encoding if and
only if every adjacent pair is the encoding of its own characters (Berglund and van der Merwe, 2023). An edge is
therefore relaxed only if it is compatible with the edge that reached its start, which holds for one edge per position.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from perdure.llm.batches import (
    WordCache,
    EncodedWords,
    buffers_to_binary_array,
    map_column,
    build_list_array,
    lengths_to_offsets,
    strings_to_buffers,
    spread,
    flatten_list_array,
)
from perdure.llm.documents import text_or_empty
from perdure.llm.piece_model import SPACE_MARKER, PieceModel

_LETTERS_PER_INDEX = 1 << 18
_PAIR_CACHE_SIZE = 1_048_573
_NO_PIECE = -1


def encode_pieces(
    documents: DataFrame, model: PieceModel, *, with_decoded: bool = False
) -> DataFrame:
    """Replace `text` with token `ids` that match the SentencePiece library's output. Other columns are preserved.

    `with_decoded` adds the round-tripped text as `decoded`, which is much cheaper than calling `decode_pieces` later.

    Null and empty texts have no ids. Rows are encoded independently, without truncation or a shuffle, so duplicate
    rows and null ids need no special handling. Existing columns with the output names are overwritten, and empty input
    produces empty output.
    """
    cache = WordCache(_LatticeEncoder(model).encode)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        ids = cache.encode(_words(batch["text"]))
        return {
            "ids": ids,
            "decoded": _decode_id_lists(ids, model) if with_decoded else None,
        }

    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_column(
        documents.withColumn("text", text_or_empty()),
        "text",
        output_schema,
        encode_batch,
        size=2 << 20,
    )


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace `ids` with `text`. Inverts `encode_pieces`, except that the space marker U+2581 decodes to a space.

    A null list decodes to an empty string, control pieces are skipped, and invalid UTF-8 bytes become U+FFFD.
    An out-of-vocabulary id raises an error.
    """
    return map_column(
        encoded_df,
        "ids",
        "text string",
        lambda batch: {"text": _decode_id_lists(batch["ids"], model)},
        size=1 << 20,
    )


def _decode_id_lists(id_lists: pa.Array, model: PieceModel) -> pa.Array:
    ids, offsets = flatten_list_array(id_lists)
    data, byte_offsets = strings_to_buffers(model.surfaces.take(ids))
    texts = []
    for start, end in pairwise(byte_offsets[offsets].tolist()):
        has_prefix_space = (
            start < end
            and model.begins_word[ids[byte_offsets.searchsorted(start, "right") - 1]]
        )
        texts.append(str(data[start + has_prefix_space : end], "utf-8", "replace"))
    return pa.array(texts, pa.string())


def _words(texts: pa.Array) -> EncodedWords:
    """Prepend a space to each non-empty text and split before each run of spaces. No piece crosses these boundaries."""
    data, offsets = strings_to_buffers(pc.replace_substring(texts, SPACE_MARKER, " "))
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_space = data == ord(" ")
    is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])[
        : len(data) + 1
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return EncodedWords.of(
        buffers_to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )


class _LatticeEncoder:
    """Word encoder that caches the compatibility of piece pairs in a fixed-size table."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._verdicts: np.ndarray | None = None

    def encode(self, words: pa.Array) -> pa.ListArray:
        byte_starts = lengths_to_offsets(pc.binary_length(words).to_numpy())[:-1]
        _, chunk_starts = np.unique(
            byte_starts // _LETTERS_PER_INDEX, return_index=True
        )
        return pa.concat_arrays(
            [
                self._encode(words[start:end])
                for start, end in pairwise([*chunk_starts, len(words)])
            ]
        )

    def _encode(self, words: pa.Array) -> pa.ListArray:
        model = self._model
        data, _ = strings_to_buffers(words)
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_ids = model.letters.take(code_points, mode="clip")
        word_lengths = pc.utf8_length(words).to_numpy()
        word_offsets = lengths_to_offsets(word_lengths)

        starts, pieces = occurrences(char_ids, model)
        is_within_word = (
            starts + model.lengths[pieces]
            <= np.repeat(word_offsets[1:], word_lengths)[starts]
        )
        path = self._path(starts[is_within_word], pieces[is_within_word], len(char_ids))

        # Byte fallback: encode out-of-vocabulary characters as their UTF-8 bytes.
        unknown = np.flatnonzero(char_ids == 0)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        counts = (path != _NO_PIECE).astype(np.int64)
        counts[unknown] = np.diff(byte_offsets)[unknown]
        ids = np.repeat(path, counts)
        id_offsets = lengths_to_offsets(counts)
        ids[ids == _NO_PIECE] = model.byte_ids[
            data[spread(byte_offsets[unknown], counts[unknown])]
        ]
        return build_list_array(ids, id_offsets[word_offsets])

    def _path(
        self, starts: np.ndarray, pieces: np.ndarray, num_chars: int
    ) -> np.ndarray:
        """Return the id of the encoding's piece that starts at each position, or `_NO_PIECE` if there is none.

        Segments between positions that no edge crosses are independent, so they are all processed in lockstep.
        """
        lengths = self._model.lengths
        ends = starts + lengths[pieces]
        positions = np.arange(num_chars + 1)
        max_ends = positions.copy()
        np.maximum.at(max_ends, starts + 1, ends)
        is_boundary = np.maximum.accumulate(max_ends) == positions
        depths = ends - np.maximum.accumulate(positions * is_boundary)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        starts = starts[order]
        ends = ends[order]
        pieces = pieces[order]
        is_segment_start = is_boundary[starts]

        backpointers = np.zeros(num_chars + 1, np.int32)
        for level_start, level_end in pairwise(np.cumsum(np.bincount(depths)).tolist()):
            level = slice(level_start, level_end)
            is_compatible = is_segment_start[level] | self._fit(
                backpointers[starts[level]] * ~is_segment_start[level], pieces[level]
            )
            backpointers[ends[level][is_compatible]] = pieces[level][is_compatible]

        path = np.full(num_chars, _NO_PIECE, np.int32)
        cursors = np.unique(ends[is_boundary[ends]])
        while len(cursors):
            piece = backpointers[cursors]
            cursors = cursors - lengths[piece]
            path[cursors] = piece
            cursors = cursors[~is_boundary[cursors]]
        return path

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Evaluate `stay_apart` through a direct-mapped cache. Each entry packs a pair's key and a result bit."""
        if self._verdicts is None:
            self._verdicts = np.full(_PAIR_CACHE_SIZE, -1)
        vocab_size = len(self._model.lengths)
        keys = left.astype(np.int64) * vocab_size + right
        entries = self._verdicts[keys % _PAIR_CACHE_SIZE]
        if len(misses := np.flatnonzero(entries >> 1 != keys)):
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            new_entries = new_keys << 1 | self._model.stay_apart(
                *np.divmod(new_keys, vocab_size)
            )
            self._verdicts[new_keys % _PAIR_CACHE_SIZE], entries[misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1


def occurrences(
    char_ids: np.ndarray, model: PieceModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and id of every occurrence of every piece in a text.

    Suffixes are sorted by as many characters as fit in one integer key, and each piece's range is found by binary
    search. Only the ranges that match longer pieces are then sorted and searched by their next characters.
    """
    bits_per_char = int(model.letters.max()).bit_length()
    key_length = (63 - len(model.lengths).bit_length()) // bits_per_char
    place_values = 1 << bits_per_char * np.arange(key_length)[::-1]
    padded = np.concatenate(
        [char_ids, np.zeros(model.spellings.shape[1] + key_length, np.int64)]
    )
    prefix_keys = sum(
        padded[offset : len(padded) - key_length + offset] * place_values[offset]
        for offset in range(key_length)
    )

    pieces = np.flatnonzero(model.lengths).astype(np.int32)
    suffixes = np.arange(len(char_ids))
    suffix_ranges = 0
    piece_ranges = 0
    starts, ids, depth = [], [], 0
    while len(pieces):
        keys = (
            suffix_ranges << bits_per_char * key_length | prefix_keys[suffixes + depth]
        )
        order = np.argsort(keys)
        keys, suffixes = keys[order], suffixes[order]

        piece_chars = model.spellings[pieces, depth : depth + key_length]
        lower_bounds = (
            piece_ranges << bits_per_char * key_length
            | piece_chars @ place_values[: piece_chars.shape[1]]
        )
        unused_slots = depth + key_length - model.lengths[pieces].astype(np.int64)
        range_starts = np.searchsorted(keys, lower_bounds)
        counts = (
            np.searchsorted(
                keys, lower_bounds + (1 << bits_per_char * np.maximum(unused_slots, 0))
            )
            - range_starts
        )

        is_complete = unused_slots >= 0
        starts.append(suffixes[spread(range_starts[is_complete], counts[is_complete])])
        ids.append(np.repeat(pieces[is_complete], counts[is_complete]))
        is_active = ~is_complete & (counts > 0)
        range_starts, first_indices, piece_ranges = np.unique(
            range_starts[is_active], return_index=True, return_inverse=True
        )
        counts = counts[is_active][first_indices]
        suffixes = suffixes[spread(range_starts, counts)]
        suffix_ranges = np.repeat(np.arange(len(counts)), counts)
        pieces = pieces[is_active]
        depth = depth + key_length
    return np.concatenate(starts), np.concatenate(ids)
