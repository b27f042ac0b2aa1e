"""Parquet tables with atomic commits and idempotent writes, so a restarted job does not create duplicates.

Each write goes to a new directory and becomes visible only once a commit record references it, so orphaned files
from a failed job are never read. Nothing is overwritten or deleted. A table supports one writer at a time,
although that writer's threads may append concurrently.
"""

from __future__ import annotations

import json
import math
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    max_by,
    pmod,
    struct,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.types import StructType

from perdure.functions.times import SECONDS_PER_DAY
from perdure.operators.joins import lookup_join
from perdure.sources.storage import Folder, materialize, write_table

COMMIT_ROWS_SETTING = "spark.perdure.rowsPerCommit"
DEFAULT_COMMIT_ROWS = 20_000_000

# Partition columns in a table's paths: the commit directory and the `Partitioning` value.
_PART, _CELL = "_part", "_cell"


@dataclass(frozen=True)
class Commit:
    """Metadata for one completed write. If `replaces` is set, it supersedes all earlier commits."""

    label: str | None
    part: str
    schema: dict[str, Any]
    metrics: dict[str, Any]
    replaces: bool

    @property
    def row_count(self) -> int:
        return self.metrics["row_count"]


@dataclass(frozen=True, eq=False)
class Partitioning:
    """Partitions rows by the `cell` expression, which must be non-null and have low cardinality.

    Unless the input is already `clustered` by that expression, it is rebalanced on write to avoid small files.
    """

    cell: Column
    clustered: bool = False

    @classmethod
    def by_time(cls, column: str, seconds: int = SECONDS_PER_DAY) -> Partitioning:
        return cls(floor(unix_seconds(column) / seconds))

    @classmethod
    def by_hash(cls, column: str, num_buckets: int) -> Partitioning:
        return cls(pmod(xxhash64(column), lit(num_buckets)))

    def cells_of(self, rows: DataFrame) -> list[Any]:
        return [
            partition_value
            for (partition_value,) in rows.select(self.cell).distinct().collect()
        ]


class Ledger:
    """An append-only table with atomic commits.

    With `base`, the ledger is a zero-copy clone of that table: reads return the base plus the ledger's own commits,
    and the base is never modified. `partitioning` enables partition pruning and must not change over the lifetime of
    the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        base: DataFrame | None = None,
        partitioning: Partitioning | None = None,
    ):
        if base is not None and partitioning:
            raise ValueError("a ledger cannot partition its base")
        self.spark = spark
        self.folder = folder
        self.partitioning = partitioning
        self.commits: list[Commit] = []
        self._base = base
        self._publishing = threading.Lock()
        self._records = Folder(spark, f"{folder}/commits")
        commit_files = self._records.names()
        self.commit_count = len(commit_files)
        while commit_files and not (self.commits and self.commits[0].replaces):
            self.commits.insert(
                0, Commit(**json.loads(self._records.read_text(commit_files.pop())))
            )

    @property
    def is_empty(self) -> bool:
        return self._base is None and not any(
            commit.row_count for commit in self.commits
        )

    def find(self, label: str) -> Commit | None:
        """Return the commit with this label, or None if it does not exist or has been superseded."""
        return next(
            (commit for commit in reversed(self.commits) if commit.label == label), None
        )

    def rows_of(self, *commits: Commit) -> DataFrame:
        return self._scan(commits).drop(_CELL)

    def read(self) -> DataFrame:
        """Return all committed rows."""
        if self._base is None:
            return self.rows_of(*self.commits)
        return (
            self._base.unionByName(self.rows_of(*self.commits))
            if self.commits
            else self._base
        )

    def rows_in(self, partition_values: Iterable[Any]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return (
            self._scan(self.commits)
            .filter(col(_CELL).isin(list(partition_values)))
            .drop(_CELL)
        )

    def rows_from(self, start_partition: Any) -> DataFrame:
        """Read `start_partition` and all later partitions, pruning earlier ones."""
        return (
            self._scan(self.commits).filter(col(_CELL) >= start_partition).drop(_CELL)
        )

    def rows_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read the partitions that the rows of `lookup_df` map to."""
        return self.rows_in(self.partitioning.cells_of(lookup_df))

    def append(
        self, rows: DataFrame, label: str | None = None, **metrics: Column
    ) -> Commit:
        """Commit `rows` and record `metrics`, which are numeric aggregates over them.

        `label` is an idempotency key: reusing it skips the computation and returns the existing commit.
        An empty, unlabeled append to an existing table creates no commit record.
        """
        return self._commit(rows, label, False, metrics)

    def replace(
        self, rows: DataFrame, label: str | None = None, **metrics: Column
    ) -> Commit:
        """Like `append`, but supersede all earlier commits, which stay visible until this one completes."""
        return self._commit(rows, label, True, metrics)

    def append_new(
        self, rows: DataFrame, key: Sequence[str], label: str | None = None
    ) -> Commit:
        """Deduplicate `rows` by `key` and append those whose key is not already stored.

        In a partitioned ledger, duplicates must share a partition, since only those that `rows` maps to are checked.
        """
        new_df = rows.dropDuplicates(list(key))
        if not self.is_empty:
            existing_df = self.rows_near(rows) if self.partitioning else self.read()
            new_df = lookup_join(new_df, existing_df.select(*key), key, "left_anti")
        return self.append(new_df, label)

    def retired_folders(self) -> list[str]:
        """List the directories of superseded commits and failed writes, safe to delete once no reader uses them."""
        active_parts = {commit.part for commit in self.commits}
        cutoff = f"{_PART}={self.commit_count:08d}"
        parts = (
            name
            for name in Folder(self.spark, self.folder).names()
            if name.startswith(_PART)
        )
        return [
            f"{self.folder}/{name}"
            for name in parts
            if name not in active_parts and name < cutoff
        ]

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"nothing has been committed to {self.folder}")
        schema = StructType.fromJson(commits[-1].schema).add(_PART, "string")
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(
            *(f"{self.folder}/{commit.part}" for commit in commits)
        ).drop(_PART)

    def _commit(
        self,
        rows: DataFrame,
        label: str | None,
        replaces: bool,
        metrics: dict[str, Column],
    ) -> Commit:
        if label is not None and (existing_commit := self.find(label)):
            return existing_commit
        if self.partitioning:
            rows = rows.withColumn(_CELL, self.partitioning.cell)
            rows = (
                rows if self.partitioning.clustered else rows.hint("rebalance", _CELL)
            )
        part = f"{_PART}={self.commit_count:08d}-{uuid.uuid4().hex}"
        partition_by = [_CELL] if self.partitioning else []
        _, metric_values = write_table(
            rows, f"{self.folder}/{part}", partition_by, row_count=count("*"), **metrics
        )
        commit = Commit(label, part, rows.schema.jsonValue(), metric_values, replaces)
        with self._publishing:
            if commit.row_count or label is not None or replaces or not self.commits:
                self._records.publish(
                    f"{self.commit_count:08d}.json", json.dumps(asdict(commit)).encode()
                )
                self.commit_count += 1
                self.commits = [commit] if replaces else [*self.commits, commit]
        return commit


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Replace the contents of the ledger in `folder` with `rows` and return the stored rows."""
    table = Ledger(rows.sparkSession, folder)
    return table.rows_of(table.replace(rows))


def get_rows_per_commit(spark: SparkSession) -> int:
    return int(spark.conf.get(COMMIT_ROWS_SETTING, str(DEFAULT_COMMIT_ROWS)))


def split_by_hash_range(
    df: DataFrame, key: Sequence[str], max_total_rows: int
) -> Iterator[DataFrame]:
    """Split `df`, which has at most `max_total_rows` rows, into commit-sized batches by the hash of `key`.

    A job that commits after each batch loses at most one batch of work on failure.
    """
    num_batches = math.ceil(max_total_rows / get_rows_per_commit(df.sparkSession))
    if num_batches <= 1:
        yield df
        return
    batch_id_col = pmod(xxhash64(*key), lit(num_batches))
    batched_df = materialize(
        df.withColumn("_range", batch_id_col).sortWithinPartitions("_range")
    )
    for batch_id in range(num_batches):
        yield batched_df.filter(col("_range") == batch_id).drop("_range")


class StateTable:
    """A merge-on-read table: upserts append to a changelog without reading it, and reads return the latest row per key."""

    _VERSION = "_version"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        partitioning: Partitioning | None = None,
    ):
        self.ledger = Ledger(spark, folder, partitioning=partitioning)
        self.key = list(key)

    @property
    def is_empty(self) -> bool:
        return self.ledger.is_empty

    def read(self) -> DataFrame:
        return self._newest(self.ledger.read())

    def rows_in(
        self, partition_values: Iterable[Any], keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key in the given partitions, optionally filtered to the keys in `keys_df`."""
        df = self.ledger.rows_in(partition_values)
        return self._newest(
            df
            if keys_df is None
            else lookup_join(df, keys_df, keys_df.columns, "left_semi")
        )

    def rows_from(self, start_partition: Any) -> DataFrame:
        """Return the latest row per key across `start_partition` and all later partitions."""
        return self._newest(self.ledger.rows_from(start_partition))

    def rows_of(self, commit: Commit) -> DataFrame:
        return self.ledger.rows_of(commit).drop(self._VERSION)

    def upsert(
        self, rows: DataFrame, label: str | None = None, **metrics: Column
    ) -> Commit:
        """Upsert `rows`, which must contain at most one row per key. `label` is an idempotency key."""
        return self.ledger.append(
            rows.withColumn(self._VERSION, lit(self.ledger.commit_count)),
            label,
            **metrics,
        )

    def _newest(self, changelog_df: DataFrame) -> DataFrame:
        if sum(commit.row_count > 0 for commit in self.ledger.commits) <= 1:
            return changelog_df.drop(self._VERSION)
        latest_row = max_by(struct(*changelog_df.columns), self._VERSION).alias(
            "newest"
        )
        return (
            changelog_df.groupBy(self.key)
            .agg(latest_row)
            .select("newest.*")
            .drop(self._VERSION)
        )
