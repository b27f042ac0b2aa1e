"""Quality filtering with length and repetition rules, followed by per-language n-gram perplexity bands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    lit,
    median,
    monotonically_increasing_id,
    percentile,
    posexplode,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from perdure.functions.validation import validate_count
from perdure.llm.batches import (
    EncodedWords,
    factorize_keys,
    build_list_array,
    lengths_to_offsets,
    strings_to_buffers,
    segment_sums,
    splitmix64,
    slice_batches,
    sort_with_indices,
)
from perdure.llm.counting import minhash_cluster_keys
from perdure.llm.documents import (
    ROW_KEY,
    WORD_PATTERN,
    join_annotations,
    row_key,
    text_or_empty,
)
from perdure.llm.kneser_ney import (
    SYMBOL_TABLE_SCHEMA,
    encode_texts,
    leave_one_out_surprisals,
)
from perdure.operators.joins import lookup_join
from perdure.sources.storage import (
    bucketed,
    new_scratch_path,
    scratch_scope,
    shuffle_cleanup_scope,
    write_table,
)

SYMBOLS = b"#*$%&|<>"
_NORMAL_IQR = 1.349
# Surprisals are computed under three views: the word model, its lower-order backoff model and the word-shape model.
_MODEL_VIEWS = ("words", "backed_off", "shapes")
_DISPERSION_COLUMNS = ("spread", "word_variance")
_METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_repeat_words", "family")
_SLICES_PER_CHUNK = 4
_SEQUENCES_SCHEMA = f"""
    lengths array<long>, is_left_out array<boolean>, codes binary, languages binary, words {SYMBOL_TABLE_SCHEMA},
    shapes {SYMBOL_TABLE_SCHEMA}
"""

# Word-shape features: length bucket, last character class, a leading non-letter flag and four casing categories.
_WORD_LENGTH_BOUNDS = (2, 4, 7, 12, 20)
_ENDING_CHAR_CLASSES = (
    b"0123456789",
    b".",
    b",;:",
    b"!?",
    b"\"')]}",
    b"#$%&(*+-/<=>@[\\^_`{|~",
)
_SHAPE_DIMENSIONS = (len(_WORD_LENGTH_BOUNDS) + 1, len(_ENDING_CHAR_CLASSES) + 1, 2, 4)
_MAX_FUNCTION_WORD_LENGTH = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and model settings for the quality filter.

    * `min_words`: the minimum word count.
    * `max_repeat_percent`: the maximum percentage of words covered by repeated windows of `repeat_window` words.
    * `word_order` and `shape_order`: the n-gram orders of the word and word-shape models.
    * `band_deviations`: the allowed distance of a log-perplexity from its language's median, in standard deviations.
    * `min_band_ratio`: a shape perplexity within this factor of the median always passes, however uniform the corpus.
      Word perplexity uses the square of this factor, because vocabulary varies more than word shape.
    * `prior_documents`: the pseudo-count used to shrink each band's width towards the pooled width of all languages.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    word_order: int = 2
    shape_order: int = 3
    band_deviations: float = 4.0
    min_band_ratio: float = 2.0
    prior_documents: int = 10

    def __post_init__(self) -> None:
        for name in ("repeat_window", "word_order", "shape_order"):
            validate_count(name, getattr(self, name))


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for n-gram counting. They do not affect the results.

    Each task processes `chunk_bytes` of text at a time and aggregates the n-grams of at most about `bucket_words`
    words. The highest-order word n-grams are counted in `passes` passes, each covering a subset of the buckets, to
    bound shuffle disk usage.
    """

    chunk_bytes: int = 16 << 20
    bucket_words: int = 1 << 21
    passes: int = 6


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    learn_from: Column | bool = True,
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Score and flag every document using Kneser-Ney models trained on the documents that match `learn_from`.

    A document that fails the length or repetition rules is flagged `base_failed`. Any other document is `kept` if it
    falls within two perplexity bands:

    * `perplexity`, bounded by `min_perplexity` and `max_perplexity`, comes from the word n-gram model. Gibberish,
      scrambled text and other languages score above the band, and keyword stuffing scores below it. Good prose that
      shares passages with other documents also scores below it, but is kept because its perplexity is normal under
      the backoff model, whose continuation counts are not inflated by repetition.
    * `shape_perplexity`, bounded by `min_shape_perplexity` and `max_shape_perplexity`, comes from n-grams of function
      words and the other words' length, case and punctuation. Lists, all-caps text and symbol spam fall outside it.

    Scoring is leave-one-out, so a document's own counts are excluded. Each band is centred on the median of the
    language's documents that pass the base rules, and widens for short documents, whose perplexity is noisier. Exact
    and near duplicates count once per language, in both the models and the bands.

    Returns one row per input row with the columns above plus `doc_id`, `lang`, `row_key`, `n_words`, `word_chars`,
    `n_symbols`, `n_dup_lines` and `n_repeat_words`. Null and empty texts have no words and fail, and long texts are
    never truncated. A null `lang` is treated as a separate language, and a null `learn_from` as false. Band bounds are
    inclusive. Duplicate rows get identical results, null ids are preserved, and empty input produces empty output.
    """
    metrics_df = _compute_document_metrics(
        documents, coalesce(lit(learn_from), lit(False)), rules, layout
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )

    ratios = dict(
        zip(
            _MODEL_VIEWS,
            (rules.min_band_ratio**2, rules.min_band_ratio**2, rules.min_band_ratio),
        )
    )
    bounds = {
        view: _log_perplexity_bounds(view, rules.band_deviations, ratio)
        for view, ratio in ratios.items()
    }
    is_low = {view: col(f"{view}.mean") < lower for view, (lower, _) in bounds.items()}
    is_high = {view: col(f"{view}.mean") > upper for view, (_, upper) in bounds.items()}
    is_outlier = (
        is_high["words"]
        | (is_low["words"] & is_low["backed_off"])
        | is_high["shapes"]
        | is_low["shapes"]
    )
    perplexities = (
        exp(value).alias(prefix + name)
        for view, name in (("words", "perplexity"), ("shapes", "shape_perplexity"))
        for prefix, value in zip(("", "min_", "max_"), (f"{view}.mean", *bounds[view]))
    )
    return lookup_join(
        metrics_df,
        _estimate_perplexity_bands(metrics_df.filter("NOT base_failed"), rules),
        "lang",
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        (~(col("base_failed") | is_outlier)).alias("kept"),
        *("lang", *perplexities, ROW_KEY),
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    learn_from: Column | bool = True,
) -> DataFrame:
    """Return the documents that pass `assess_quality`, with all their columns."""
    passing_keys = (
        assess_quality(documents, rules, learn_from=learn_from)
        .filter("kept")
        .select(ROW_KEY)
        .distinct()
    )
    return join_annotations(documents, passing_keys, "left_semi")


def hash_word_shapes(words: EncodedWords) -> np.ndarray:
    """Hash the shape of each distinct word. Short lowercase words, a proxy for function words, keep their own hash."""
    (data, offsets), lengths = (
        strings_to_buffers(words.distinct),
        pc.utf8_length(words.distinct).to_numpy(),
    )
    class_by_byte = np.zeros(256, np.int64)
    for class_id, characters in enumerate(_ENDING_CHAR_CLASSES, 1):
        class_by_byte[list(characters)] = class_id
    predicates = (
        pc.utf8_is_alpha,
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_upper,
    )
    is_alpha, *case_masks = (
        predicate(words.distinct).to_numpy(zero_copy_only=False)
        for predicate in predicates
    )
    features = (
        np.searchsorted(_WORD_LENGTH_BOUNDS, lengths),
        class_by_byte[data[offsets[1:] - 1]],
        np.minimum(class_by_byte[data[offsets[:-1]]], 1),
        np.select(case_masks, [1, 2, 3]),
    )
    is_function_word = is_alpha & case_masks[0] & (lengths <= _MAX_FUNCTION_WORD_LENGTH)
    return np.where(
        is_function_word,
        words.hashes.view(np.uint64),
        splitmix64(np.ravel_multi_index(features, _SHAPE_DIMENSIONS) + 1),
    )


def _compute_document_metrics(
    documents: DataFrame,
    is_training: Column,
    rules: QualityRules,
    layout: PartitionConfig,
) -> DataFrame:
    """Compute each row's counts and per-view surprisal mean and variance, reading and tokenizing the texts once."""
    spark = documents.sparkSession
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    texts = documents.select(
        *(
            "doc_id",
            "lang",
            row_key(),
            xxhash64("lang").alias("language"),
            is_training.alias("is_learned"),
        ),
        *(lines.alias("lines"), text_or_empty()),
    ).selectExpr(
        "* EXCEPT (lines)",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
    )
    row_schema = (
        texts.drop("text")
        .withColumns({name: lit(0).cast("long") for name in _METRIC_COLUMNS})
        .schema.simpleString()
    )
    chunks = texts.mapInArrow(
        partial(_iter_chunks, rules, layout.chunk_bytes),
        f"rows array<{row_schema}>, {_SEQUENCES_SCHEMA}",
    )
    chunks = chunks.withColumn("chunk", monotonically_increasing_id())
    output_path = new_scratch_path(spark)

    with scratch_scope(spark), shuffle_cleanup_scope(spark), bucketed(
        chunks, "chunk"
    ) as chunks:
        rows = chunks.select("chunk", posexplode("rows").alias("place", "row")).select(
            "chunk", "place", "row.*"
        )
        representatives, total_words = _select_cluster_representatives(rows)
        num_buckets = max(math.ceil(total_words / layout.bucket_words), 1)
        shapes_path = new_scratch_path(spark)
        with scratch_scope(spark):
            shape_chunks = chunks.withColumnRenamed("shapes", "symbols")
            shape_scores = leave_one_out_surprisals(
                shape_chunks, representatives, rules.shape_order, num_buckets
            )
            shape_scores, _ = write_table(
                shape_scores.selectExpr("chunk", "place", "whole AS shapes"),
                shapes_path,
            )
        word_scores = leave_one_out_surprisals(
            chunks.withColumnRenamed("words", "symbols"),
            representatives,
            rules.word_order,
            num_buckets,
            layout.passes,
        )
        scores = word_scores.withColumnRenamed("whole", "words").join(
            shape_scores, ["chunk", "place"]
        )
        return write_table(rows.join(scores, ["chunk", "place"]), output_path)[0]


def _select_cluster_representatives(rows: DataFrame) -> tuple[DataFrame, int]:
    """Pick one training document per language and near-duplicate cluster.

    Returns their positions (`places`) in each chunk, and the word count of all rows, plus one per row.
    """
    representative = F.min(
        when(col("is_learned"), struct(f"{ROW_KEY}.text_hash", "chunk", "place"))
    ).alias("head")
    clusters = rows.groupBy("language", "family").agg(
        representative, F.sum(col("n_words") + 1).alias("size")
    )
    by_chunk = clusters.groupBy("head.chunk").agg(
        collect_list("head.place").alias("places"), F.sum("size").alias("size")
    )
    stored_df, totals = write_table(
        by_chunk, new_scratch_path(rows.sparkSession), words=zeroifnull(F.sum("size"))
    )
    return stored_df.filter("chunk IS NOT NULL"), totals["words"]


def _estimate_perplexity_bands(valid_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Estimate outlier-robust bands per language and view, counting each near-duplicate cluster once."""

    def band_stats(view: str) -> Column:
        # An exact percentile keeps one count per distinct value, so rounding bounds its state.
        quartiles = percentile(F.round(f"{view}.mean", 2), [0.25, 0.5, 0.75])
        return struct(
            quartiles[1].alias("centre"),
            ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("spread"),
            median(F.round(f"{view}.variance", 1)).alias("word_variance"),
        ).alias(view)

    clusters = valid_df.groupBy("lang", "family").agg(
        F.min(struct(f"{ROW_KEY}.text_hash", *_MODEL_VIEWS)).alias("head")
    )
    bands = (
        clusters.select("lang", "head.*")
        .groupBy("lang")
        .agg(*map(band_stats, _MODEL_VIEWS), count("*").alias("documents"))
    )
    doc_count = col("documents")
    prior = rules.prior_documents
    widths = {
        f"{view}_{stat}": col(view)[stat]
        for view in _MODEL_VIEWS
        for stat in _DISPERSION_COLUMNS
    }
    weighted_means = {
        name: F.sum(doc_count * width) / F.sum(doc_count)
        for name, width in widths.items()
    }
    bands, pooled = write_table(
        bands, new_scratch_path(valid_df.sparkSession), **weighted_means
    )
    smoothed = {
        name: (doc_count * width + prior * (pooled[name] or 0.0)) / (doc_count + prior)
        for name, width in widths.items()
    }

    def smoothed_band(view: str) -> Column:
        return struct(
            f"{view}.centre",
            *(smoothed[f"{view}_{stat}"].alias(stat) for stat in _DISPERSION_COLUMNS),
        )

    return bands.select(
        "lang", *(smoothed_band(view).alias(f"{view}_band") for view in _MODEL_VIEWS)
    )


def _log_perplexity_bounds(
    view: str, num_deviations: float, min_ratio: float
) -> tuple[Column, Column]:
    """Return the lower and upper log-perplexity bounds, adjusted for document length."""
    band = col(f"{view}_band")
    stddev = sqrt(band["spread"] ** 2 + band["word_variance"] / (col("n_words") + 1))
    margin = greatest(num_deviations * stddev, lit(math.log(min_ratio)))
    return band["centre"] - margin, band["centre"] + margin


def _iter_chunks(
    rules: QualityRules, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one encoded row per `size` bytes of text, holding only one slice of raw text at a time."""
    slices, buffered_bytes = [], 0
    for batch in slice_batches(batches, "text", math.ceil(size / _SLICES_PER_CHUNK)):
        words = EncodedWords.split(batch["text"])
        rows = batch.drop_columns(["text"])
        rows = pa.StructArray.from_arrays(
            [*rows.columns, *_compute_text_metrics(words, rules)],
            [*rows.schema.names, *_METRIC_COLUMNS],
        )
        slices.append(
            (
                pa.concat_arrays([rows]),
                words.codes,
                words.hashes,
                hash_word_shapes(words),
            )
        )
        if (buffered_bytes := buffered_bytes + batch["text"].nbytes) >= size:
            yield _build_chunk(rules, *zip(*slices))
            slices, buffered_bytes = [], 0
    if slices:
        yield _build_chunk(rules, *zip(*slices))


def _build_chunk(
    rules: QualityRules, rows: tuple, codes: tuple, hashes: tuple, shapes: tuple
) -> pa.RecordBatch:
    """Merge slices into one chunk holding their `rows`, with metrics, and their words encoded for the models."""
    rows, word_hashes = pa.concat_arrays(rows), np.concatenate(hashes).view(np.uint64)
    first_indices, merged_codes = factorize_keys(word_hashes)
    codes = np.concatenate(
        [
            merged_codes[offset:].take(slice_codes)
            for offset, slice_codes in zip(
                lengths_to_offsets(list(map(len, hashes))), codes
            )
        ]
    )
    lengths, languages = (
        rows.field(name).to_numpy() for name in ("n_words", "language")
    )
    vocabularies = {
        "words": word_hashes[first_indices],
        "shapes": np.concatenate(shapes)[first_indices],
    }
    encoded = encode_texts(
        codes,
        lengths,
        languages,
        max(rules.word_order, rules.shape_order),
        **vocabularies,
    )
    list_values = {
        "rows": rows,
        "lengths": lengths,
        "is_left_out": rows.field("is_learned"),
    }
    columns = {
        name: build_list_array(values, np.array([0, len(rows)]))
        for name, values in list_values.items()
    }
    return pa.record_batch(
        columns | {name: [values] for name, values in encoded.items()}
    )


def _compute_text_metrics(
    words: EncodedWords, rules: QualityRules
) -> tuple[np.ndarray, ...]:
    data, offsets = strings_to_buffers(words.distinct)
    return (
        words.counts,
        words.total(pc.utf8_length(words.distinct).to_numpy()),
        words.total(
            segment_sums(np.isin(np.arange(256), list(SYMBOLS))[data], offsets)
        ),
        segment_sums(_repeated_window_mask(words, rules.repeat_window), words.offsets),
        minhash_cluster_keys(words),
    )


def _repeated_window_mask(words: EncodedWords, window_size: int) -> np.ndarray:
    """Return a mask of the words covered by a window of `window_size` words that repeats within the same text."""
    doc_indices = words.owners
    hashes = splitmix64(words.codes)
    mask = np.zeros(len(words.codes), bool)
    num_windows = max(len(doc_indices) - window_size + 1, 0)
    window_hashes = doc_indices[:num_windows].astype(np.uint64)
    for offset in range(window_size):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += hashes[offset : offset + num_windows]
    window_starts = np.flatnonzero(
        doc_indices[:num_windows] == doc_indices[window_size - 1 :]
    )
    sorted_hashes, order = sort_with_indices(window_hashes[window_starts])
    duplicates = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    repeated_starts = window_starts[order[np.concatenate([duplicates, duplicates + 1])]]
    for offset in range(window_size):
        mask[repeated_starts + offset] = True
    return mask
