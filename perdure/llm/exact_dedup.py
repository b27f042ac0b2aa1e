"""Exact deduplication by most-significant-digit (MSD) radix partitioning. Compares the texts themselves, not hashes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    length,
    lit,
    monotonically_increasing_id,
    substr,
    substring,
    when,
)

from perdure.llm.documents import ROW_KEY, fold_case, row_key, text_or_empty
from perdure.operators.joins import lookup_join
from perdure.sources.storage import new_scratch_path, write_table

_DIGIT_GROWTH_FACTOR = 8
_MAX_DIGIT_BYTES = 1 << 20


def find_exact_duplicates(
    documents: DataFrame, *, ignore_case: bool = True, first_digit_bytes: int = 64
) -> DataFrame:
    """Group documents with identical text, lower-casing A-Z first if `ignore_case` is set.

    All texts start in one group. Each iteration splits the unresolved groups by the next bytes of their texts (the
    radix digit). A group is resolved once it has a single row or its texts are fully consumed, and only unresolved
    groups carry their remaining bytes forward. The digit width grows 8x per iteration, so most texts resolve in the
    first one and a 1 MB text takes six. Groups can be any size, because counts are partially aggregated before the
    shuffle and the join can split skewed partitions.

    Returns one row per input row with `doc_id`, `keep_id` (the group's largest id), `group_size`, `kept` and `row_key`.
    Null and empty texts form one group. Every row counts toward `group_size`, and all copies of the retained row are
    marked `kept`. A null id is retained only if its group has no other id. Very long texts are compared in full, and
    empty input returns no rows.
    """
    pending_df = documents.select(
        row_key(),
        lit("").alias("group"),
        text_or_empty().cast("binary").alias("unread"),
    )
    # The group id is the digit in the first iteration, and afterwards the row number of one of its persisted rows.
    group_id = col("digit")
    digit_bytes = first_digit_bytes
    resolved_dfs = []
    while True:
        split_df, metrics = write_table(
            _split_groups(pending_df, digit_bytes, group_id, ignore_case),
            new_scratch_path(documents.sparkSession),
            open=count("group"),
        )
        resolved_dfs.append(
            split_df.filter("group IS NULL").select(ROW_KEY, "keep_id", "group_size")
        )
        if not metrics["open"]:
            break
        pending_df = split_df.filter("group IS NOT NULL").select(
            ROW_KEY, "group", "unread", "row_no"
        )
        group_id = F.max("row_no").cast("string")
        digit_bytes = min(digit_bytes * _DIGIT_GROWTH_FACTOR, _MAX_DIGIT_BYTES)

    doc_id = col(f"{ROW_KEY}.doc_id")
    return reduce(DataFrame.unionByName, resolved_dfs).select(
        doc_id,
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(col("keep_id")).alias("kept"),
        ROW_KEY,
    )


def _split_groups(
    pending_df: DataFrame, digit_bytes: int, group_id: Column, ignore_case: bool
) -> DataFrame:
    """Split each group by its next `digit_bytes` bytes. Resolved rows get a null `group`."""
    # Latin-1 maps each byte to one character, so a digit can safely end in the middle of a UTF-8 sequence.
    digit = decode(substring("unread", 1, digit_bytes), "ISO-8859-1")
    digits_df = pending_df.withColumn(
        "digit", fold_case(digit) if ignore_case else digit
    )
    duplicate_groups_df = (
        digits_df.groupBy("group", "digit")
        .agg(
            count("*").alias("size"),
            F.max(f"{ROW_KEY}.doc_id").alias("largest_id"),
            group_id.alias("name"),
        )
        .filter("size > 1")
    )
    is_unresolved = col("size").isNotNull() & (length("unread") >= digit_bytes)
    return lookup_join(digits_df, duplicate_groups_df, ["group", "digit"]).select(
        ROW_KEY,
        coalesce("largest_id", f"{ROW_KEY}.doc_id").alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        when(is_unresolved, col("name")).alias("group"),
        when(is_unresolved, substr(col("unread"), lit(digit_bytes + 1))).alias(
            "unread"
        ),
        monotonically_increasing_id().alias("row_no"),
    )
