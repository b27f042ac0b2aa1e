from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, last, row_number, zeroifnull

from perdure.operators.joins import lookup_join
from perdure.operators.ordering import (
    BLOCK_COLUMN,
    GroupOrder,
    as_of,
    first_n_per_group,
    running_last,
    position,
    running_min,
    total,
)
from tests.compare import assert_same_rows
from tests.rows import create_df, values


@pytest.mark.parametrize("reverse", [False, True])
def test_split_groups_match_standard_window_functions(spark, split_groups, reverse):
    rng = Random(0)
    df = create_df(
        "name string, time int, id int, value int",
        [
            (
                rng.choice([None, "hot", str(n % 40)]),
                rng.randrange(3),
                n,
                rng.choice([None] * 9 + [n]),
            )
            for n in range(400)
        ],
    )
    order = GroupOrder(df, ["name"], ["time", "id"])
    value = col("value")
    assert order.is_split
    actual_df = order.running(
        df,
        reverse=reverse,
        n=position(),
        sum=total(value, False),
        last=running_last(value, False),
        low=running_min(value),
    )

    window = Window.partitionBy("name").orderBy(
        *map(desc if reverse else asc, ("time", "id"))
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "n": row_number().over(window),
        "sum": zeroifnull(F.sum(value).over(preceding_window)),
        "last": last(value, ignorenulls=True).over(preceding_window),
        "low": F.min(value).over(window),
    }
    assert_same_rows(actual_df, df.withColumns(expected_columns))


def test_skewed_group_is_split_even_when_all_timestamps_tie(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id DIV 30) AS key", "0 AS time", "id"
    )
    blocks_df = GroupOrder(df, ["key"], ["time", "id"]).with_block(df)
    block_stats_df = (
        blocks_df.groupBy("key", BLOCK_COLUMN)
        .count()
        .groupBy("key")
        .agg(F.count("*").alias("blocks"), F.max("count").alias("largest"))
    )
    ((key, max_block_size),) = values(
        block_stats_df.filter("blocks > 1"), "key", "largest"
    )
    assert key == -1 and max_block_size < 400_000


def test_small_groups_are_not_split(spark):
    assert not GroupOrder(
        spark.range(1_000_000).selectExpr("id DIV 100 AS key", "id"), ["key"], ["id"]
    ).is_split


@pytest.mark.parametrize(
    ("forward", "strict", "expected"),
    [
        (False, False, [None, "b", "b", "c"]),
        (False, True, [None, None, "b", "c"]),
        (True, False, ["a", "a", "c", None]),
        (True, True, ["a", "c", "c", None]),
    ],
)
def test_as_of_join_matches_nearest_event(spark, forward, strict, expected):
    df = create_df(
        "key int, id int, time int", [(1, 1, 5), (1, 2, 10), (1, 3, 15), (1, 4, 25)]
    )
    events_df = create_df(
        "key int, no int, time int, name string",
        [(1, 1, 10, "a"), (1, 2, 10, "b"), (1, 3, 20, "c"), (2, 4, 5, "x")],
    )
    joined_df = as_of(
        df,
        ("time", "id"),
        events_df,
        ("time", "no"),
        ["key"],
        forward=forward,
        strict=strict,
        name=running_last(col("name")),
    )
    assert [name for _, name in values(joined_df, "id", "name")] == expected


@pytest.mark.parametrize("count", [2, 1_500])
def test_first_n_per_group_handles_small_and_large_n(spark, count):
    df = spark.range(4_000).selectExpr("id % 2 AS key", "-id AS rank")
    assert values(first_n_per_group(df, ["key"], ["rank"], count), "-rank") == list(
        range(4_000 - 2 * count, 4_000)
    )


def test_lookup_join_against_aggregate_uses_skew_join_for_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "uuid() AS content"
    )
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key", "content")
        .agg(F.sum("count").alias("n"))
        .agg(F.sum("n"))
    )
    assert joined_df.collect()[0][0] == 30_000**2 + 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()
