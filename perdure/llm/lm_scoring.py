"""Score every document with a recurrent language model trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    rint,
    sqrt,
    xxhash64,
    zeroifnull,
)

from perdure.llm.batches import (
    EncodedWords,
    buffers_to_binary_array,
    map_column,
    build_list_array,
    lengths_to_offsets,
    strings_to_buffers,
    segment_sums,
    slice_batches,
)
from perdure.llm.counting import filter_most_frequent, count_words
from perdure.llm.documents import row_key, text_or_empty
from perdure.llm.gru import EOS_SYMBOL, Architecture, GRUNetwork
from perdure.operators.joins import lookup_join
from perdure.sources.storage import (
    new_scratch_path,
    scratch_scope,
    shuffle_cleanup_scope,
    write_table,
)

_FIRST_WORD_SYMBOL = EOS_SYMBOL + 1
_SYMBOL_DTYPE = np.dtype("<u2")

_INITIAL_SQUARED_GRADIENTS = 1.0
_SUM_WIDTH = 32
# Fixed-point values add up exactly, so sums do not depend on aggregation order.
_FIXED_POINT_SCALE = 2.0**36


def score_documents(
    documents: DataFrame,
    held_out: Column,
    *,
    architecture: Architecture = Architecture(),
    smoothing: float = 0.1,
    shard_tokens: int = 1 << 20,
    learning_rate: float = 0.15,
    shared_words: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Train on the documents that are not `held_out`, and compute the log10 probability of every document.

    A text is tokenized into words, with A-Z lower-cased, followed by an EOS token. `base_score` comes from an additively
    smoothed unigram model of the training tokens, in which all unseen words form one extra outcome. `score` comes from
    a GRU. Neither includes the cost of spelling an unseen word. The most frequent words each have a dedicated symbol.
    Every other word is assigned to a class by its last byte and hashed to a symbol in that class, which has an
    embedding. Words that share a symbol split its probability in proportion to their smoothed counts.

    Training runs for one epoch. Texts are hash-partitioned into shards of about `shard_tokens` tokens and sorted
    deterministically, so scores do not depend on input partitioning. Shards are trained in parallel waves of one, three,
    five and so on, and the weights are averaged after each wave, so a larger corpus gets more averaging rounds.
    Tasks keep the counts of at most `shared_words` words in memory; the remaining counts are looked up with a join.

    Returns one row per input row, with `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, both scores, `perplexity` and `row_key`. Null and empty texts consist of just EOS, and long texts are
    not truncated. Duplicate rows are counted separately. A null `held_out` is treated as true. Without training texts
    every score is zero, and empty input gives empty output.
    """
    if architecture.classes < 3 or architecture.symbols > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(
            f"the network must have three classes at least, and {np.iinfo(_SYMBOL_DTYPE).max} symbols at most"
        )
    spark = documents.sparkSession
    texts = documents.select(
        "doc_id",
        row_key(),
        coalesce(held_out, lit(True)).alias("held_out"),
        text_or_empty(),
    )
    texts = texts.withColumn("draw", xxhash64("row_key", lit(seed)))
    word_counts, word_metrics = write_table(
        count_words(texts.filter("NOT held_out"), fold_case=True),
        new_scratch_path(spark),
        distinct=count("*"),
        all=zeroifnull(F.sum("count")),
    )
    words = _with_slots(word_counts, architecture)
    top_words = (
        filter_most_frequent(words, shared_words)
        .toArrow()
        .sort_by([("count", "descending"), ("hash", "ascending")])
    )
    encoded, text_metrics = write_table(
        _encode(texts, _Vocabulary.of(top_words, architecture), smoothing),
        new_scratch_path(spark),
        ends=expr("count_if(NOT held_out)"),
        tokens=zeroifnull(F.sum("n_tokens")),
    )

    eos_count = text_metrics["ends"]
    train_tokens = word_metrics["all"] + eos_count
    smoothed_total = train_tokens + smoothing * (
        word_metrics["distinct"] + (eos_count > 0) + 1
    )
    unigrams = _unigram_probabilities(
        words, top_words, eos_count, smoothing, architecture
    )
    num_train_shards, num_shards = (
        max(math.ceil(size / shard_tokens), 1)
        for size in (train_tokens, text_metrics["tokens"])
    )
    weights = GRUNetwork.from_unigrams(architecture, unigrams, seed).vector
    weights = _train(
        encoded.filter("NOT held_out"),
        num_train_shards,
        architecture,
        weights,
        train_tokens,
        learning_rate,
    )

    def compute_gain(batch: pa.RecordBatch) -> dict:
        symbols, offsets = _symbols(batch)
        gru_log_probs = GRUNetwork(architecture, weights).log_probabilities(
            symbols, offsets
        ) / np.log(10)
        return {
            "gain": gru_log_probs
            - segment_sums(np.log10(np.maximum(unigrams, 1e-300))[symbols], offsets)
        }

    sharded = _partition_by_shard(
        encoded.drop("other_words"), pmod("draw", lit(num_shards)), num_shards
    )
    scored = map_column(sharded, "symbols", "gain double", compute_gain)
    scored = scored.join(
        _aggregate_oov_counts(encoded, word_counts, smoothing), "row_no", "left"
    )
    log_counts = (
        col("log_counts")
        + zeroifnull("other_log_counts")
        + float(np.log10(eos_count + smoothing))
    )
    base_score = log_counts - col("n_tokens") * float(np.log10(smoothed_total))
    score = base_score + col("gain") * int(eos_count > 0)
    return scored.select(
        *("doc_id", "held_out", "n_tokens"),
        (col("n_shared") + zeroifnull("other_known") + int(eos_count > 0)).alias(
            "n_known"
        ),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
        "row_key",
    )


@dataclass(frozen=True)
class _Vocabulary:
    """In-memory vocabulary: sorted word `hashes`, their frequency `ranks`, and `counts` by rank in descending order.

    The top-ranked words get dedicated symbols. All others map to a shared slot in the last third of the classes: the
    word's last byte, which is a good predictor of its usage, selects the class, and its hash selects the member.
    """

    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    architecture: Architecture

    @classmethod
    def of(cls, top_words: pa.Table, architecture: Architecture) -> _Vocabulary:
        ranks = np.argsort(top_words["hash"].to_numpy()).astype(np.int32)
        return cls(
            top_words["hash"].to_numpy()[ranks],
            ranks,
            top_words["count"].to_numpy(),
            architecture,
        )

    def ranks_of(self, words: EncodedWords) -> np.ndarray:
        """Return the rank of each distinct word, or -1 if it is out of vocabulary."""
        if not len(self.hashes):
            return np.full(len(words.distinct), -1)
        indices = np.searchsorted(self.hashes[:-1], words.hashes)
        return np.where(self.hashes[indices] == words.hashes, self.ranks[indices], -1)

    def symbols_of(self, words: EncodedWords, ranks: np.ndarray) -> np.ndarray:
        (data, offsets), (first_slot, num_classes, class_size) = strings_to_buffers(
            words.distinct
        ), _shared_slot_layout(self.architecture)
        slots = (
            data[offsets[1:] - 1].astype(np.int64) % num_classes * class_size
            + words.hashes % class_size
        )
        has_dedicated_symbol = (ranks >= 0) & (_FIRST_WORD_SYMBOL + ranks < first_slot)
        return np.where(
            has_dedicated_symbol, _FIRST_WORD_SYMBOL + ranks, first_slot + slots
        ).astype(_SYMBOL_DTYPE)


def _shared_slot_layout(architecture: Architecture) -> tuple[int, int, int]:
    """Return the first shared symbol, the number of shared classes, and the number of symbols per class."""
    num_classes = architecture.classes // 3
    return (
        architecture.symbols - num_classes * architecture.members,
        num_classes,
        architecture.members,
    )


def _with_slots(word_counts: DataFrame, architecture: Architecture) -> DataFrame:
    """Return each word's `count`, `hash` and `slot`, the shared symbol it uses if it has no dedicated one."""
    (first_slot, num_classes, class_size), word_hash = _shared_slot_layout(
        architecture
    ), xxhash64("word")
    last_byte = expr("int(conv(hex(substring(binary(word), -1)), 16, 10))")
    slot = (
        first_slot
        + last_byte % num_classes * class_size
        + pmod(word_hash, lit(class_size))
    )
    return word_counts.select("count", word_hash.alias("hash"), slot.alias("slot"))


def _unigram_probabilities(
    words: DataFrame,
    top_words: pa.Table,
    eos_count: int,
    smoothing: float,
    architecture: Architecture,
) -> np.ndarray:
    """Return each symbol's smoothed unigram probability, spreading the unseen-word mass evenly over the shared slots."""
    (first_slot, num_classes, class_size), totals = _shared_slot_layout(
        architecture
    ), np.zeros((architecture.symbols, 2))
    for slot, num_tokens, num_distinct in (
        words.groupBy("slot").agg(F.sum("count"), count("*")).collect()
    ):
        totals[slot] = num_tokens, num_distinct
    dedicated_words = top_words.slice(0, first_slot - _FIRST_WORD_SYMBOL)
    dedicated_totals = np.column_stack(
        [dedicated_words["count"].to_numpy(), np.ones(len(dedicated_words))]
    )
    np.subtract.at(totals, dedicated_words["slot"].to_numpy(), dedicated_totals)
    totals[EOS_SYMBOL], totals[_FIRST_WORD_SYMBOL:][: len(dedicated_words)] = (
        eos_count,
        1,
    ), dedicated_totals
    totals[first_slot:, 1] += 1 / (num_classes * class_size)
    smoothed_counts = totals @ [1, smoothing]
    return smoothed_counts / smoothed_counts.sum()


def _encode(texts: DataFrame, vocabulary: _Vocabulary, smoothing: float) -> DataFrame:
    """Encode texts as symbols, aggregate their in-vocabulary words, and list their out-of-vocabulary (OOV) words."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        words = EncodedWords.split(pc.ascii_lower(batch["text"]))
        ranks = vocabulary.ranks_of(words)
        symbols = np.insert(
            vocabulary.symbols_of(words, ranks)[words.codes],
            words.offsets[1:],
            EOS_SYMBOL,
        )
        n_shared = words.total(ranks >= 0)
        log_counts = np.zeros(len(ranks))
        log_counts[ranks >= 0] = np.log10(
            vocabulary.counts[ranks[ranks >= 0]] + smoothing
        )
        oov_words = words.distinct.take(words.codes[(ranks < 0)[words.codes]])
        return {
            "n_tokens": words.counts + 1,
            "n_shared": n_shared,
            "log_counts": words.total(log_counts),
            "symbols": buffers_to_binary_array(
                symbols.view(np.uint8),
                lengths_to_offsets(words.counts + 1) * _SYMBOL_DTYPE.itemsize,
            ),
            "other_words": build_list_array(
                oov_words, lengths_to_offsets(words.counts - n_shared)
            ),
        }

    schema = "n_tokens long, n_shared long, log_counts double, symbols binary, other_words array<string>"
    return map_column(texts, "text", schema, encode_batch).withColumn(
        "row_no", monotonically_increasing_id()
    )


def _symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = strings_to_buffers(batch["symbols"])
    return data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize


def _aggregate_oov_counts(
    encoded: DataFrame, word_counts: DataFrame, smoothing: float
) -> DataFrame:
    oov_words = lookup_join(
        encoded.select("row_no", explode("other_words").alias("word")),
        word_counts,
        "word",
    )
    log_count = rint(log10(zeroifnull("count") + smoothing) * _FIXED_POINT_SCALE)
    return oov_words.groupBy("row_no").agg(
        count("count").alias("other_known"),
        (F.sum(log_count) / _FIXED_POINT_SCALE).alias("other_log_counts"),
    )


def _partition_by_shard(
    texts: DataFrame, shard_id: Column, num_shards: int
) -> DataFrame:
    """Repartition consecutive shards into one partition each, sorted by content hash for a deterministic order."""
    return texts.repartitionById(num_shards, shard_id.cast("int")).sortWithinPartitions(
        "draw"
    )


def _train(
    texts: DataFrame,
    num_shards: int,
    architecture: Architecture,
    weights: np.ndarray,
    total_tokens: int,
    learning_rate: float,
) -> np.ndarray:
    """Return the weights after one epoch. Wave k starts at shard k^2; optimizer state is averaged with the weights."""
    spark = texts.sparkSession
    shard_id = pmod("draw", lit(num_shards))
    state = np.stack([weights, np.full_like(weights, _INITIAL_SQUARED_GRADIENTS**0.5)])
    with scratch_scope(spark), shuffle_cleanup_scope(spark):
        waves = texts.select("draw", "symbols", floor(sqrt(shard_id)).alias("wave"))
        waves, _ = write_table(
            waves.repartitionById(num_shards, shard_id.cast("int")),
            new_scratch_path(spark),
            ["wave"],
        )
        for wave in range(math.isqrt(num_shards - 1) + 1):
            sharded = _partition_by_shard(
                waves.filter(col("wave") == wave),
                shard_id,
                min(2 * wave + 1, num_shards - wave**2),
            )
            state = _train_and_average(
                sharded.select("symbols"),
                architecture,
                state,
                total_tokens,
                learning_rate,
            )
    return state[0]


def _train_and_average(
    wave_df: DataFrame,
    architecture: Architecture,
    state: np.ndarray,
    total_tokens: int,
    learning_rate: float,
) -> np.ndarray:
    """Train a replica of `state` on each partition, and average the replicas weighted by their token counts.

    Spark sums the replicas in chunks of fixed-point integers, so the aggregation is distributed and order-independent.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = GRUNetwork(architecture, state[0].copy())
        squared_gradients = np.square(state[1])
        tokens_seen = 0
        for batch in slice_batches(batches, "symbols"):
            symbols, _ = _symbols(batch)
            network.train(symbols, squared_gradients, learning_rate)
            tokens_seen += len(symbols)
        if tokens_seen:
            values = np.concatenate(
                [
                    [1.0],
                    network.vector,
                    np.sqrt(squared_gradients),
                    np.zeros(-(state.size + 1) % _SUM_WIDTH),
                ]
            )
            values = np.rint(
                values * (_FIXED_POINT_SCALE * tokens_seen / total_tokens)
            ).astype(np.int64)
            offsets = np.arange(0, len(values) + 1, _SUM_WIDTH)
            yield pa.record_batch(
                {"first": offsets[:-1], "values": build_list_array(values, offsets)}
            )

    elementwise_sum = expr(
        f"array({', '.join(f'sum(`values`[{i}])' for i in range(_SUM_WIDTH))})"
    )
    summed = (
        wave_df.mapInArrow(train_partition, "first long, values array<long>")
        .groupBy("first")
        .agg(elementwise_sum.alias("values"))
    )
    values = pc.list_flatten(summed.toArrow().sort_by("first")["values"]).to_numpy()
    return (
        (values[1 : state.size + 1] / values[0]).astype(np.float32).reshape(state.shape)
        if len(values)
        else state
    )
