"""Per-language interpolated modified Kneser-Ney n-gram models (Chen and Goodman, 1998), with counts computed in Spark.

Symbols and n-grams are 64-bit hashes, so there is no vocabulary and no pruning. The model is as large as its corpus and
cannot fit in one task, so it is sharded: each chunk of texts has a sorted array of its own n-gram hashes, along with
their corpus-wide counts.

Counts are computed from the highest order down. Each n-gram is owned by one chunk, which adds it to the totals of its
suffix (for the continuation count) and its context (for the back-off weight). Discount statistics are aggregated on the
empty n-gram.

Scoring is leave-one-out, because a model overestimates the likelihood of its own training texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from perdure.llm.batches import (
    factorize_keys,
    lengths_to_offsets,
    encode_varints,
    segment_sums,
    splitmix64,
    spread,
    decode_varints,
)
from perdure.llm.tallies import (
    PACKETS_SCHEMA,
    BucketSubset,
    aggregate_counts,
    unpack_totals,
)
from perdure.sources.storage import materialize

# Distinct symbol hashes, their languages, and the code-to-symbol mapping (empty if every code has its own symbol).
SYMBOL_TABLE_SCHEMA = "struct<hashes: binary, languages: binary, of_codes: binary>"

_MOMENTS_SCHEMA = "struct<mean: double, variance: double>"
_SCORES_SCHEMA = (
    f"chunk long, place int, whole {_MOMENTS_SCHEMA}, backed_off {_MOMENTS_SCHEMA}"
)
_REPORTS_SCHEMA = "chunk long, length long, share long, report binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Fallback discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
# Discounts are rounded to multiples of 1 / scale so that sums are exact and independent of summation order.
_FIXED_POINT_SCALE = 2.0**28
# Approximate number of symbols per scoring batch, sized to fit in the CPU cache.
_SCORING_BATCH_SIZE = 1 << 15

# Layout of an n-gram's totals row: its own count, the summed counts of the n-grams that have it as their context, and
# one histogram per higher order of how many n-grams with this prefix have a count of 1, 2, 3, 4 and 5+.
_COUNT = 0
_FOLLOWING = 1
_HISTOGRAMS = 2
_BINS = 5


def encode_texts(
    codes: np.ndarray,
    lengths: np.ndarray,
    languages: np.ndarray,
    order: int,
    **alphabets: np.ndarray,
) -> dict[str, Any]:
    """Encode the texts concatenated in `codes` as the columns of a chunk, for models up to `order`.

    Each of `alphabets` maps codes to symbol hashes and produces a `SYMBOL_TABLE_SCHEMA` column of the same name. The
    other columns are `codes` and `languages`. Texts are padded with a boundary symbol, and languages never share symbols.
    """
    unique_languages, text_language_ids = np.unique(
        languages.view(np.uint64), return_inverse=True
    )
    padded = np.repeat(text_language_ids, lengths + order)
    padded[spread(lengths_to_offsets(lengths + order)[:-1] + order - 1, lengths)] += (
        codes + 1
    ) * np.int64(len(unique_languages))
    unique_indices, key_ids = factorize_keys(padded)
    # Assign the shortest varint codes to the most frequent symbols.
    frequency_order = np.argsort(-np.bincount(key_ids), kind="stable")
    symbols, language_ids = np.divmod(
        padded[unique_indices[frequency_order]], len(unique_languages)
    )
    columns = {
        "codes": _serialize_varints(
            np.argsort(frequency_order).astype(np.int32)[key_ids]
        ),
        "languages": unique_languages.tobytes(),
    }
    for name, hashes in alphabets.items():
        hashes = splitmix64(
            np.insert(hashes.view(np.uint64), 0, 0)[symbols]
            ^ unique_languages[language_ids]
        )
        unique_indices, inverse = factorize_keys(hashes)
        unique_indices, inverse = factorize_keys(unique_indices[inverse])
        code_to_symbol = (
            _serialize_varints(inverse) if len(unique_indices) < len(inverse) else b""
        )
        columns[name] = {
            "hashes": hashes[unique_indices].tobytes(),
            "languages": _serialize_varints(language_ids[unique_indices]),
            "of_codes": code_to_symbol,
        }
    return columns


def leave_one_out_surprisals(
    chunks_df: DataFrame,
    training_df: DataFrame,
    order: int,
    num_buckets: int = 1,
    num_passes: int = 1,
) -> DataFrame:
    """Train a model on the selected texts and score every text using leave-one-out counts.

    Each row of `chunks_df` has a `chunk` id, the columns from `encode_texts` with one alphabet named `symbols`, and the
    per-text arrays `lengths` and `is_left_out`. `training_df` lists the indices (`places`) of the training texts in each
    `chunk`. When a text with `is_left_out` is scored, its n-grams are subtracted from the counts, floored at zero, so a
    duplicate of a training text also cancels that text's counts. Only the discounts and the number of distinct symbols
    keep their full-model values.

    Counting is partitioned into `num_buckets`. The highest order processes them in `num_passes`; each lower order uses
    half as many passes as the one above, and scoring uses half as many as the highest. Results do not depend on either
    setting or on how the texts are chunked.

    Returns each text's `chunk` and `place`, with the mean and variance of the surprisal (in nats) of its symbols and
    end marker, under both the full model (`whole`) and the lower-order back-off model (`backed_off`).
    """
    chunks_df = chunks_df.select(
        "chunk", "symbols", "codes", "languages", "lengths", "is_left_out"
    )
    level_dfs = [training_df.selectExpr("chunk", "places", "int(NULL) AS length")]
    for length in range(order, -1, -1):
        shares = BucketSubset.all_of(num_buckets, max(num_passes >> order - length, 1))
        known = [level_dfs[-1]] * len(shares)
        if length < order and len(shares) > 1:
            reports_df = materialize(
                _apply_per_chunk(
                    chunks_df,
                    level_dfs[-1],
                    partial(_build_count_reports, length, shares),
                    _REPORTS_SCHEMA,
                ),
                "zstd",
            )
            known = [
                reports_df.filter(col("share") == share_id)
                for share_id in range(len(shares))
            ]
        packet_dfs = (
            _apply_per_chunk(
                chunks_df,
                known_df,
                partial(_emit_count_packets, order, length, share),
                PACKETS_SCHEMA,
            )
            for known_df, share in zip(known, shares)
        )
        totals_dfs = [
            materialize(aggregate_counts(packets_df), "zstd")
            for packets_df in packet_dfs
        ]
        level_dfs.append(
            reduce(DataFrame.union, totals_dfs).withColumn("length", lit(length))
        )

    model_df = reduce(DataFrame.union, level_dfs[1:])
    num_scoring_passes = max(min(num_passes, num_buckets) // 2, 1)
    predicates = (
        pmod(xxhash64("chunk"), lit(num_scoring_passes)) == pass_id
        for pass_id in range(num_scoring_passes)
    )
    score_dfs = (
        _apply_per_chunk(
            chunks_df.filter(predicate),
            model_df.filter(predicate),
            partial(_score_chunk, order),
            _SCORES_SCHEMA,
        )
        for predicate in predicates
    )
    return reduce(DataFrame.union, map(materialize, score_dfs))


def _apply_per_chunk(
    chunks_df: DataFrame, known: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    return (
        chunks_df.groupBy("chunk")
        .cogroup(known.groupBy("chunk"))
        .applyInArrow(func, schema)
    )


def _build_count_reports(
    length: int, shares: list[BucketSubset], chunk: pa.Table, known: pa.Table
) -> pa.Table:
    """Precompute a chunk's partial counts for each bucket subset, to avoid recomputing them on every pass."""
    shard = _ModelShard(chunk, known)
    report = shard.report(length)
    key_columns = {
        "chunk": np.full(len(shares), shard.chunk),
        "length": [length] * len(shares),
    }
    serialized_reports = [
        _serialize_varints(report[shard.places_in(share, length)].ravel())
        for share in shares
    ]
    return pa.table(
        {**key_columns, "share": range(len(shares)), "report": serialized_reports}
    )


def _emit_count_packets(
    order: int, length: int, share: BucketSubset, chunk: pa.Table, known: pa.Table
) -> pa.Table:
    """Build the packets holding a chunk's partial counts for its n-grams of the given length."""
    shard = _ModelShard(chunk, known)
    if length == order:
        return share.packets(shard.chunk, *shard.occurrences(order, share))
    indices = shard.places_in(share, length)
    num_columns = _HISTOGRAMS + _BINS * (order - length)
    report = (
        _deserialize_varints(known["report"][0])
        if "report" in known.column_names
        else shard.report(length)[indices]
    )
    return share.packets(
        shard.chunk,
        shard.level(length).hashes[indices],
        report.reshape(-1, num_columns),
    )


def _serialize_varints(values: np.ndarray) -> bytes:
    return encode_varints(values)[0].tobytes()


def _deserialize_varints(value: pa.Scalar) -> np.ndarray:
    return decode_varints(np.frombuffer(value.as_buffer(), np.uint8))


def _score_chunk(order: int, chunk: pa.Table, known: pa.Table) -> pa.Table:
    shard = _ModelShard(chunk, known)
    estimates = [_NgramEstimates(shard, length) for length in range(1, order + 1)]
    ngram_ids = shard.grams.compress(shard.is_predicted)
    offsets = lengths_to_offsets(shard.sizes)
    moments = []
    _, batch_starts = np.unique(offsets[:-1] // _SCORING_BATCH_SIZE, return_index=True)
    for start, end in pairwise([*batch_starts, len(shard.sizes)]):
        sizes, batch_ngram_ids = (
            shard.sizes[start:end],
            ngram_ids[offsets[start] : offsets[end]],
        )
        text_ids = np.repeat(np.arange(len(sizes)), sizes)
        surprisals = -np.log(
            _compute_probabilities(
                estimates,
                text_ids,
                batch_ngram_ids,
                shard.is_left_out[start + text_ids],
            )
        )
        moments.append(
            [
                segment_sums(values, lengths_to_offsets(sizes)) / sizes
                for values in (*surprisals, *surprisals**2)
            ]
        )
    means, mean_squares = np.split(np.hstack(moments), 2)
    backoff_stats, full_stats = (
        pa.StructArray.from_arrays(pair, ["mean", "variance"])
        for pair in zip(means, np.maximum(mean_squares - means**2, 0))
    )
    key_columns = {
        "chunk": np.full(len(full_stats), shard.chunk),
        "place": np.arange(len(full_stats), dtype=np.int32),
    }
    return pa.table({**key_columns, "whole": full_stats, "backed_off": backoff_stats})


@dataclass(frozen=True)
class _NgramLevel:
    """A chunk's distinct n-grams of one length, sorted by context, with their aggregated counts in `answers`.

    `suffixes` and `contexts` index into the next lower level, giving each n-gram without its first or last symbol
    respectively. `languages` is the index of the empty n-gram for its language.
    """

    hashes: np.ndarray
    suffixes: np.ndarray
    contexts: np.ndarray
    languages: np.ndarray
    answers: pa.Table

    @cached_property
    def counted(self) -> tuple[np.ndarray, np.ndarray]:
        """Each n-gram's totals row, and whether this chunk owns the n-gram."""
        unique_indices, inverse = factorize_keys(self.hashes)
        return tuple(
            values.take(inverse, axis=0)
            for values in unpack_totals(self.answers, len(unique_indices))
        )


class _ModelShard:
    """One chunk's texts and the model data computed for it so far (`known`). `grams` indexes the highest level built."""

    def __init__(self, chunk: pa.Table, known: pa.Table):
        self.chunk = chunk["chunk"][0].as_py()
        self.sizes = chunk["lengths"][0].values.to_numpy() + 1
        self.is_left_out = chunk["is_left_out"][0].values.to_numpy(zero_copy_only=False)
        self._row = chunk
        self._alphabet = chunk["symbols"][0]
        self._known = known
        self._levels = list[_NgramLevel]()
        serialized_hashes = (chunk["languages"][0], self._alphabet["hashes"])
        languages, symbols = (
            np.frombuffer(hashes.as_buffer(), np.uint64) for hashes in serialized_hashes
        )
        self._add_level(languages, *[np.arange(len(languages))] * 3)
        self._add_level(
            symbols,
            *[_deserialize_varints(self._alphabet["languages"]).astype(np.int32)] * 3,
        )

    @cached_property
    def grams(self) -> np.ndarray:
        return self._symbols

    @property
    def is_predicted(self) -> np.ndarray:
        return self._spread(np.ones(len(self.sizes), bool))

    def level(self, length: int) -> _NgramLevel:
        while len(self._levels) <= length:
            unigrams = self._levels[1]
            lower_level = self._levels[-1]
            suffixes = self.grams
            unique_indices, self.grams = factorize_keys(
                np.roll(suffixes, 1) * np.int64(len(unigrams.hashes)) + self._symbols
            )
            contexts = suffixes.take(unique_indices - 1)
            last_symbols = self._symbols.take(unique_indices)
            hashes = lower_level.hashes.take(
                contexts
            ) * _HASH_MULTIPLIER + unigrams.hashes.take(last_symbols)
            self._add_level(
                hashes,
                suffixes.take(unique_indices),
                contexts,
                lower_level.languages.take(contexts),
            )
        return self._levels[length]

    def places_in(self, share: BucketSubset, length: int) -> np.ndarray:
        """Return the indices of the n-grams of the given length in a bucket subset, sorted by hash."""
        indices = np.flatnonzero(share.holds(self.level(length).hashes))
        return indices[factorize_keys(self.level(length).hashes[indices])[0]]

    def occurrences(
        self, order: int, share: BucketSubset
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes of the highest-order n-grams in a bucket subset, and their counts in training texts."""
        hashes = symbol_hashes = self.level(1).hashes.take(self._symbols)
        for _ in range(order - 1):
            hashes = np.roll(hashes, 1)
            hashes *= _HASH_MULTIPLIER
            hashes += symbol_hashes
        is_training = np.isin(
            np.arange(len(self.sizes)),
            pc.list_flatten(self._known["places"]).to_numpy(),
        )
        in_subset = share.holds(hashes)
        keys, counts = np.unique(hashes.compress(in_subset), return_counts=True)
        excluded_keys, excluded_counts = np.unique(
            hashes.compress(in_subset & ~self._spread(is_training)), return_counts=True
        )
        counts[np.searchsorted(keys, excluded_keys)] -= excluded_counts
        return keys, counts[:, None]

    def report(self, length: int) -> np.ndarray:
        """Return partial totals for the n-grams of `length`, aggregated from the next-order n-grams this chunk owns."""
        num_ngrams = len(self.level(length).hashes)
        higher_level = self.level(length + 1)
        totals, is_owned = higher_level.counted
        totals, suffixes, contexts = (
            array.compress(is_owned, 0)
            for array in (totals, higher_level.suffixes, higher_level.contexts)
        )
        counts = totals[:, _COUNT]
        sums = (
            np.bincount(suffixes, counts > 0, num_ngrams),
            np.bincount(contexts, counts, num_ngrams),
            np.bincount(
                np.minimum(counts, _BINS) * num_ngrams + contexts,
                minlength=(_BINS + 1) * num_ngrams,
            )[num_ngrams:],
            *(
                np.bincount(contexts, column, num_ngrams)
                for column in totals[:, _HISTOGRAMS:].T
            ),
        )
        return (
            np.concatenate(sums, dtype=np.int64, casting="unsafe")
            .reshape(-1, num_ngrams)
            .T
        )

    @cached_property
    def _symbols(self) -> np.ndarray:
        codes = _deserialize_varints(self._row["codes"][0])
        code_to_symbol = _deserialize_varints(self._alphabet["of_codes"])
        return (
            code_to_symbol.astype(np.int32).take(codes)
            if len(code_to_symbol)
            else codes.astype(np.int32)
        )

    def _add_level(self, *arrays: np.ndarray) -> None:
        self._levels.append(
            _NgramLevel(
                *arrays,
                self._known.filter(pc.equal(self._known["length"], len(self._levels))),
            )
        )

    def _spread(self, text_flags: np.ndarray) -> np.ndarray:
        """Expand per-text flags to a mask over each text's symbols and end marker. Leading padding is always false."""
        padding_sizes = np.full(
            len(self.sizes), (len(self._symbols) - self.sizes.sum()) // len(self.sizes)
        )
        flags = np.column_stack([np.zeros_like(text_flags), text_flags])
        return np.repeat(
            flags.ravel(), np.column_stack([padding_sizes, self.sizes]).ravel()
        )


class _NgramEstimates:
    """Full-model counts and discounts for a chunk's n-grams of one length and their contexts."""

    def __init__(self, shard: _ModelShard, length: int):
        self.level = shard.level(length)
        lower_level = shard.level(length - 1)
        self.counts = self.level.counted[0][:, _COUNT].copy()
        self.following = lower_level.counted[0][:, _FOLLOWING].copy()
        counts_of_counts = shard.level(0).counted[0][
            :, _HISTOGRAMS + _BINS * (length - 1) :
        ][:, :4]
        count_values = np.arange(1, 4)
        with np.errstate(divide="ignore", invalid="ignore"):
            scale = counts_of_counts[:, :1] / (
                counts_of_counts[:, :1] + 2 * counts_of_counts[:, 1:2]
            )
            discounts = (
                count_values
                - (count_values + 1)
                * scale
                * counts_of_counts[:, 1:]
                / counts_of_counts[:, :-1]
            )
        discounts = np.rint(discounts * _FIXED_POINT_SCALE) / _FIXED_POINT_SCALE
        discounts = np.where(
            (discounts > 0) & (discounts < count_values), discounts, _DEFAULT_DISCOUNTS
        )
        # Per-language discounts for counts of 0, 1, 2 and 3+.
        self.discounts = np.insert(discounts, 0, 0, axis=1).ravel()
        successor_histograms = lower_level.counted[0][:, _HISTOGRAMS:][:, :_BINS]
        self.kinds = successor_histograms.sum(axis=1)
        self.freed = (
            successor_histograms
            * discounts[:, np.minimum(range(_BINS), 2)][lower_level.languages]
        ).sum(axis=1)


def _compute_probabilities(
    estimates: list[_NgramEstimates],
    text_ids: np.ndarray,
    ngram_ids: np.ndarray,
    is_left_out: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the back-off and full-model probabilities of each n-gram's last symbol.

    `ngram_ids` refers to the highest order in `estimates`, and `text_ids` must be sorted ascending. Each occurrence
    flagged in `is_left_out` decrements that n-gram's count for its own text only.
    """
    *lower_orders, current = estimates
    unique_indices, inverse = factorize_keys(text_ids * len(current.counts) + ngram_ids)
    text_ids = text_ids[unique_indices]
    ngram_ids = ngram_ids[unique_indices].astype(np.intp)
    counts = current.counts[ngram_ids]
    contexts = current.level.contexts[ngram_ids]
    language_offsets = 4 * current.level.languages[ngram_ids]
    remaining_counts = np.maximum(
        counts - np.bincount(inverse.compress(is_left_out), minlength=len(counts)), 0
    )
    if lower_orders:
        # When leaving out the text drops an n-gram's count to zero, its suffix's continuation count drops by one.
        _, backoff_probs = _compute_probabilities(
            lower_orders,
            text_ids,
            current.level.suffixes[ngram_ids],
            (counts > 0) & (remaining_counts == 0),
        )
    else:
        backoff_probs = (1 / (current.kinds + 1)).take(contexts)

    group_starts = np.flatnonzero(
        np.diff(text_ids * len(current.freed) + contexts, prepend=-1)
    )
    old_discounts, new_discounts = (
        current.discounts[language_offsets + np.minimum(values, 3)]
        for values in (counts, remaining_counts)
    )
    context_totals = current.following[contexts[group_starts]] - np.add.reduceat(
        counts - remaining_counts, group_starts
    )
    backoff_mass = np.where(
        context_totals > 0,
        current.freed[contexts[group_starts]]
        - np.add.reduceat(old_discounts - new_discounts, group_starts),
        1,
    )
    group_sizes = np.diff(group_starts, append=len(counts))
    full_probs = (
        remaining_counts
        - new_discounts
        + np.repeat(backoff_mass, group_sizes) * backoff_probs
    ) / np.repeat(np.maximum(context_totals, 1), group_sizes)
    return backoff_probs.take(inverse), full_probs.take(inverse)
