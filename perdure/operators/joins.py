"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of `df`, which may be skewed, to a lookup table with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly from
    a shuffle, which is not the case when `lookup_df` was just aggregated by the join key. A null-safe
    comparison hash-partitions on expressions other than the bare key, so each side gets its own shuffle.
    It also prevents downstream stages from inheriting the skewed partitioning. Spark still broadcasts
    `lookup_df` when its measured size is small enough.
    """
    key_cols = [key] if isinstance(key, str) else list(key)
    key_aliases = {name: f"_matched_{name}" for name in key_cols}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items()
    )
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(condition), how
    ).drop(*key_aliases.values())
