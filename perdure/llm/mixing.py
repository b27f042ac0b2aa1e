"""Mix sources to target weights using a low-discrepancy schedule.

Each source's documents are shuffled, concatenated for as many epochs as its target requires, and split into blocks
with a fixed word count. The mix is a sequence of slots. Each slot goes to the source whose cumulative weight interval
contains the van der Corput point of the slot number, and a source's nth slot gets its nth block. The full mix meets the
targets exactly, and any contiguous range meets them to within O(log n) blocks, so training can stop at any point.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from perdure.llm.documents import (
    ROW_KEY,
    join_annotations,
    row_key,
    text_or_empty,
    split_words,
)
from perdure.operators.joins import lookup_join
from perdure.operators.ordering import position, running, total
from perdure.sources.storage import materialize, new_scratch_path, write_table

# log2 of the number of range buckets used to sort a source's rows in parallel.
_RANGE_BITS = 10
# log2 of the bin size for the range join that matches points to sources.
_CELL_BITS = 6
_POSITION_COLUMNS = ("slot", "slot_offset", "epoch")


@dataclass(frozen=True)
class MixPlan:
    """The plan for a mix. It contains only metadata, not document text.

    * `sizes`: the `row_no`, `row_key`, `source` and `size` (in words) of each input row.
    * `sources`: the `source_no`, `source_size`, `weight` and `target` of each source.
    * `schedule`: the contents of each `slot` starting at `slot_offset`: `n_words` words of a row, starting at
      `first_word`, in the source's `epoch`. Slot numbers increase in training order but are not contiguous.
    """

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def taken(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, `taken` and `source` for each input row.

        `taken` counts sampled words, including repeats. Sampled rows also have the `first_slot` in which they appear.
        """
        usage = self.schedule.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return lookup_join(
            self.sizes.join(usage, "row_no", "left"), self.sources, "source"
        ).select(
            *(
                f"{ROW_KEY}.doc_id",
                "size",
                "source_size",
                "target",
                zeroifnull("taken").alias("taken"),
            ),
            *("source", "first_slot"),
        )

    def in_order(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents in training order, with one row per occurrence in the mix.

        Adds each document's starting `slot` and `slot_offset` and its source's `epoch`, replacing columns of those names.
        If a source's target ends mid-document, that document is included in full if at least half of it is sampled.
        """
        return self._placed(documents.drop(*_POSITION_COLUMNS)).selectExpr(
            "* EXCEPT (_places)", "_places.*"
        )

    def whole_documents(self, documents: DataFrame) -> DataFrame:
        """Return the same rows as `in_order`, with only the input columns."""
        return self._placed(documents).drop("_places")

    def _placed(self, documents: DataFrame) -> DataFrame:
        occurrences = self.schedule.groupBy(ROW_KEY, "row_no", "epoch", "size").agg(
            F.sum("n_words").alias("taken"),
            F.min(struct(*_POSITION_COLUMNS)).alias("place"),
        )
        positions = (
            occurrences.filter("2 * taken >= size")
            .groupBy(ROW_KEY)
            .agg(collect_list("place").alias("_places"))
        )
        sampled = join_annotations(documents, positions, "inner", once=True)
        return sampled.withColumn("_places", explode("_places")).orderBy(
            "_places.slot", "_places.slot_offset"
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    budget: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget` times the corpus word count, allocated across the values of `source` by weight.

    `weights` is either a mapping from source to weight, where omitted sources get zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each target is capped at `max_epochs` times its source's
    size, and the excess is redistributed to the other sources. The plan depends on `seed` and the row contents, not on
    row order or partitioning.

    Null is treated as a regular source. Null, empty and blank texts have no words and are never sampled. Duplicate rows
    and rows without an id are counted separately. A long text can span blocks. Empty input gives an empty mix.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights, default=-1)
        < 0
    ):
        raise ValueError("give at least one weight, and none that is negative")
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    sizes = materialize(
        documents.select(
            monotonically_increasing_id().alias("row_no"), row_key(), "source", size
        )
    )
    sources = _allocate_source_targets(
        _get_source_weights(sizes, weights), budget, max_epochs
    )
    word_quota = least(F.round("target"), floor(col("source_size") * max_epochs)).cast(
        "long"
    )
    quotas = sources.withColumn("quota", word_quota).filter("quota > 0")
    schedule = _blocks(sizes, quotas, block_words, seed).join(
        _assign_block_slots(quotas, block_words), ["source_no", "block"]
    )
    return MixPlan(sizes, sources, schedule)


def _with_cumulative_columns(
    sources: DataFrame, order_by: list[str], **columns
) -> DataFrame:
    """Add running aggregates across all sources, scaling to any number of sources."""
    return running(
        sources.withColumn("corpus", lit(0)), ["corpus"], order_by, **columns
    ).drop("corpus")


def _get_source_weights(
    sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), isnull("source").alias("unnamed")
    )
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        weight_index = (col("source_no") - 1) % len(weights)
        weight = get(lit([float(value) for value in weights]), weight_index.cast("int"))
    numbered = _with_cumulative_columns(
        materialize(totals), ["unnamed", "source"], source_no=position()
    )
    return numbered.select("source", "source_no", "source_size", weight.alias("weight"))


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add `target` by water-filling: the source's weight times a common level, capped at its epoch limit.

    Sources reach their caps in order of cap / weight. Each source gives a candidate level by assuming that exactly the
    sources before it are capped. No candidate exceeds the true level and one equals it, so the maximum is used.
    """
    cap = col("source_size") * float(max_epochs)
    is_weighted = col("weight") > 0
    sources, metrics = write_table(
        sources.withColumn(
            "full_at", when(is_weighted, cap / col("weight")).otherwise(0.0)
        ),
        new_scratch_path(sources.sparkSession),
        words=coalesce(F.sum("source_size"), lit(0)),
        weight=coalesce(F.sum("weight"), lit(0.0)),
    )
    prefix_sums = _add_prefix_sums(
        sources.filter(is_weighted),
        [],
        floor(log1p("full_at") * (1 << _RANGE_BITS)),
        ["full_at", "source_no"],
        size_before=col("source_size"),
        weight_before=col("weight"),
    )
    remaining_words = float(budget) * metrics["words"] - col("size_before") * float(
        max_epochs
    )
    remaining_weight = greatest(metrics["weight"] - col("weight_before"), "weight")
    level = prefix_sums.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return sources.drop("full_at").withColumn(
        "target", least(cap, col("weight") * level)
    )


def _blocks(
    sizes: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return the document segments that make up each source's blocks. Documents are reshuffled for every epoch."""
    epoch_rows = (
        lookup_join(
            sizes.filter("size > 0"),
            quotas.select("source", "source_no", "source_size", "quota"),
            "source",
            "inner",
        )
        .withColumn("epoch", explode(expr("sequence(0, (quota - 1) DIV source_size)")))
        .withColumn("draw", xxhash64(lit(seed), "epoch", ROW_KEY))
    )
    hash_bucket = shiftright("draw", 64 - _RANGE_BITS)
    spans = (
        _add_prefix_sums(
            materialize(epoch_rows),
            ["source_no", "epoch"],
            hash_bucket,
            ["draw", ROW_KEY],
            begin=col("size"),
        )
        .withColumn("begin", expr("epoch * source_size + begin"))
        .withColumn("end", expr("least(begin + size, quota)"))
        .filter("begin < end")
    )
    segments = spans.withColumn(
        "block",
        explode(
            expr(f"sequence(begin DIV {block_words}, (end - 1) DIV {block_words})")
        ),
    ).withColumn("cut", expr(f"greatest(begin, block * {block_words})"))
    return segments.selectExpr(
        *("source_no", "block", "source", "epoch", "row_no", ROW_KEY, "size"),
        f"cut - block * {block_words} AS slot_offset",
        "cut - begin AS first_word",
        f"least(end, (block + 1) * {block_words}) - cut AS n_words",
    )


def _assign_block_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Return each `slot` with the `source_no` and `block` assigned to it.

    The first 2^k van der Corput points are exactly the multiples of 2^-k. With weights measured in blocks on that grid,
    each source gets exactly one point per block. Slots whose points fall beyond the last source stay empty.
    """
    spark = quotas.sparkSession
    intervals = quotas.selectExpr(
        "source_no", f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    )
    intervals, metrics = write_table(
        _with_cumulative_columns(
            intervals, ["source_no"], low=total(col("blocks"), inclusive=False)
        ),
        new_scratch_path(spark),
        blocks=coalesce(F.sum("blocks"), lit(0)),
    )
    num_bits = max(metrics["blocks"] - 1, 1).bit_length()
    point_sql = " | ".join(
        f"((id >> {bit} & 1) << {num_bits - 1 - bit})" for bit in range(num_bits)
    )
    points = spark.range(1 << num_bits).selectExpr(
        "id AS slot", f"{point_sql} AS point", f"({point_sql}) >> {_CELL_BITS} AS cell"
    )
    cells = intervals.withColumn(
        "cell",
        explode(
            expr(f"sequence(low >> {_CELL_BITS}, (low + blocks - 1) >> {_CELL_BITS})")
        ),
    )
    matched = points.join(materialize(cells), "cell").filter(
        "point BETWEEN low AND low + blocks - 1"
    )
    slot_bucket = shiftright("slot", max(num_bits - _RANGE_BITS, 0))
    return _add_prefix_sums(
        matched.select("slot", "source_no"),
        ["source_no"],
        slot_bucket,
        ["slot"],
        block=lit(1),
    )


def _add_prefix_sums(
    df: DataFrame, key: list[str], bucket: Column, order_by: list[str], **values: Column
) -> DataFrame:
    """Add each value's exclusive prefix sum per key. `bucket` must split a key into ranges consistent with `order_by`."""
    df = df.withColumn("part", bucket)
    bucket_window = (
        Window.partitionBy(*key or [lit(0)])
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(*key, "part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = df.groupBy(*key, "part").agg(
        *(
            F.sum(F.sum(value)).over(bucket_window).alias(name)
            for name, value in values.items()
        )
    )
    prefix_sums = {
        name: zeroifnull(name) + zeroifnull(F.sum(value).over(row_window))
        for name, value in values.items()
    }
    return df.join(bucket_offsets, [*key, "part"]).withColumns(prefix_sums).drop("part")
