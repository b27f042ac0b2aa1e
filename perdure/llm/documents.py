"""Shared conventions for corpus operators: text and word definitions, and joining annotations back to documents.

Operators read `doc_id` and `text` and ignore any columns they do not reference. A null text is treated as
empty. Rows are identified by `row_key`, which combines the id with a hash of the text, so null or
duplicate ids never cause annotations to be joined to the wrong text.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    row_number,
    spark_partition_id,
    struct,
    translate,
    when,
    xxhash64,
)

from perdure.operators.ordering import running, total
from perdure.session import apply_scale_settings
from perdure.sources.storage import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ROW_KEY = "row_key"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return apply_scale_settings(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )


def text_or_empty() -> Column:
    return coalesce(col("text"), lit("")).alias("text")


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> Column:
    return struct("doc_id", xxhash64(text_or_empty()).alias("text_hash")).alias(ROW_KEY)


def join_annotations(
    documents: DataFrame,
    annotations: DataFrame,
    how: str = "left",
    *,
    once: bool = False,
) -> DataFrame:
    """Join documents to `annotations` (one row per `row_key`), whose columns replace any with the same name.

    If `once` is set, rows with the same id and text are deduplicated.
    """
    annotation_cols = [name for name in annotations.columns if name != ROW_KEY]
    base_df = documents.drop(*annotation_cols)
    temp_cols = [f"_own_{i}" for i in range(len(base_df.columns))]
    # Matching the key types lets the window reuse the join's partitioning, so the texts are shuffled only once.
    join_key = row_key().cast(annotations.schema[ROW_KEY].dataType)
    joined = (
        base_df.select("*", join_key)
        .toDF(*temp_cols, ROW_KEY)
        .join(annotations, ROW_KEY, how)
    )
    if once:
        dedup_window = Window.partitionBy(ROW_KEY).orderBy(ROW_KEY)
        joined = joined.withColumn("_copy", row_number().over(dedup_window)).filter(
            "_copy = 1"
        )
    return joined.select(*temp_cols, *annotation_cols).toDF(
        *base_df.columns, *annotation_cols
    )


def with_positions(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a row-preserving `transform` and add a zero-based `position` that follows the storage order of `df`.

    Spark may read the files of a sorted table in any order, so each row is tagged with its input split, and the split
    offsets are computed afterwards. Rows that are not read from files keep their partition order.
    """
    split_id = struct(input_file_name(), input_file_block_start(), spark_partition_id())
    tagged = materialize(
        transform(
            df.withColumns({"_piece": split_id, "_turn": monotonically_increasing_id()})
        )
    )
    splits = materialize(
        tagged.groupBy("_piece").agg(
            count("*").alias("size"), F.min("_turn").alias("first")
        )
    )
    splits = running(
        splits.withColumn("table", lit(0)),
        ["table"],
        ["_piece"],
        end=total(col("size")),
    )
    offsets = splits.selectExpr("_piece", "end - size - first AS _shift")
    return tagged.join(offsets, "_piece").selectExpr(
        "* EXCEPT (_piece, _turn, _shift)", "_turn + _shift AS position"
    )
