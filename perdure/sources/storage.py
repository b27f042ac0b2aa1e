"""Utilities for storage shared by all executors: small files, job directories and scratch tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_TEMP_PREFIX = "_draft-"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BUCKET_LIMIT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)

_scratch_folders: WeakKeyDictionary[SparkContext, _ScratchDirectory] = (
    WeakKeyDictionary()
)
_local_folders: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_scoped_scratch: ContextVar[_ScratchDirectory | None] = ContextVar(
    "scratch", default=None
)


class Folder:
    """Reads and writes small files in a directory on any Hadoop-compatible file system configured in Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark._jvm
        self._make_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The directory's fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, excluding temporary and hidden files."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(
            name for name in names if not name.startswith((_TEMP_PREFIX, "."))
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises `FileExistsError` instead of overwriting an existing file."""
        temp_path = self._make_path(self._path, f"{_TEMP_PREFIX}{uuid.uuid4().hex}")
        target_path = self._make_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"another writer has already published {target_path.toString()}"
            )


class _ScratchDirectory(Folder):
    """A randomly named temporary directory. These are the only directories that the library ever deletes."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, resolve_job_dir(spark, "scratch"))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def is_one_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    A local session may leave it unset and gets a temporary folder. A cluster may not, because its
    executors share no disk.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_one_machine(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        if sc not in _local_folders:
            _local_folders[sc] = f"file:{tempfile.mkdtemp(prefix='perdure-')}"
        checkpoint_dir = _local_folders[sc]
    return checkpoint_dir.rstrip("/")


def resolve_job_dir(
    spark: SparkSession, name: str, job_dir: str | os.PathLike | None = None
) -> str:
    """Return the directory for a job's tables: `job_dir` if given, else a new path under the checkpoint directory."""
    if job_dir:
        return str(job_dir).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/perdure-{name}-{uuid.uuid4().hex}"


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to a new Parquet directory. Return the stored rows and the metrics observed during the write."""
    observation = Observation()
    observed_df = (
        rows.observe(observation, *(m.alias(name) for name, m in metrics.items()))
        if metrics
        else rows
    )
    observed_df.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), (
        observation.get if metrics else {}
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new intermediate table path, deleted when the current `scratch_scope` (or else the application) exits."""
    sc = spark.sparkContext
    if _scoped_scratch.get() is None and sc not in _scratch_folders:
        _scratch_folders[sc] = _ScratchDirectory(spark)
    return f"{(_scoped_scratch.get() or _scratch_folders[sc]).path}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that long-running jobs do not accumulate them."""
    scratch_dir = _ScratchDirectory(spark)
    token = _scoped_scratch.set(scratch_dir)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        scratch_dir.discard()


@contextmanager
def shuffle_cleanup_scope(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block. Intended for jobs that materialize every step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield `rows` as a temporary table bucketed by `key`, so joins and aggregations on that key do not shuffle it."""
    spark = rows.sparkSession
    table_name = f"perdure_{uuid.uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get(setting)) for setting in _BUCKET_LIMIT_SETTINGS
    )
    rows.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, format="parquet", path=new_scratch_path(spark), compression="zstd"
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `rows` once and truncate their lineage by writing them to shared storage, which survives executor loss."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
