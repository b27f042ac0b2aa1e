"""Offload large payloads from the journal to a side table, or to individual files referenced by a JSON envelope."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    expr,
    from_json,
    lit,
    octet_length,
    replace,
    sha2,
    struct,
    to_json,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from perdure.sources.ledger import Ledger, Partitioning
from perdure.sources.schemas import UPDATE_KEY
from perdure.sources.storage import (
    Folder,
    is_one_machine,
    materialize,
    get_checkpoint_dir,
)

# Payloads of at least this many UTF-8 bytes are offloaded instead of stored inline.
INLINE_LIMIT_BYTES = 256 * 1024
# Set to true if every node in the cluster mounts the same local paths.
SHARED_MOUNT_SETTING = "spark.perdure.sharedMount"


class OffloadedJournal:
    """A journal that stores large payloads in a side table to keep scans cheap."""

    def __init__(
        self, spark: SparkSession, folder: str, limit_bytes: int = INLINE_LIMIT_BYTES
    ):
        self.journal = Ledger(
            spark, f"{folder}/journal", partitioning=Partitioning.by_time("ts")
        )
        self.side_table = Ledger(
            spark, f"{folder}/large_payloads", partitioning=Partitioning.by_time("ts")
        )
        self.limit_bytes = limit_bytes

    def append(self, df: DataFrame) -> None:
        """Append updates that are not already stored. The side table is written first to avoid dangling references."""
        flagged_df = df.withColumn(
            "is_offloaded",
            (octet_length("payload") >= self.limit_bytes).eqNullSafe(True),
        )
        payloads_df = flagged_df.filter("is_offloaded").select(
            *UPDATE_KEY, "ts", "payload"
        )
        self.side_table.append_new(payloads_df, UPDATE_KEY)
        journal_df = flagged_df.withColumn(
            "payload", expr("if(is_offloaded, NULL, payload)")
        )
        self.journal.append_new(journal_df, UPDATE_KEY)

    def read(self) -> DataFrame:
        """Return all updates with their payloads restored and an `is_offloaded` flag. Only offloaded rows are joined."""
        journal_df = self.journal.read()
        # Force a sort-merge join: highly compressed payloads can make the side table look small enough to broadcast.
        payloads_df = self.side_table.read().drop("ts").hint("merge")
        restored_df = (
            journal_df.filter("is_offloaded")
            .drop("payload")
            .join(payloads_df, list(UPDATE_KEY), "left")
        )
        return journal_df.filter("NOT is_offloaded").unionByName(restored_df)


class PathEncoding(Enum):
    """How a name is encoded as a path segment: a fixed-length hash or human-readable percent-encoding."""

    HASH = "HASH"
    URI = "URI"

    def segment(self, name: Column | str) -> Column:
        if self is PathEncoding.HASH:
            return sha2(name, 256)
        escaped = url_encode(name)
        # Prevent path traversal out of the base directory through names such as "..".
        for character, escape in (("+", "%20"), ("*", "%2A"), (".", "%2E")):
            escaped = replace(escaped, lit(character), lit(escape))
        return escaped


class PayloadFileStore:
    """Offloads large results to files referenced by `{"file": path}` and inlines small ones as `{"data": payload}`.

    If `always` is set, every result is offloaded. Executors read and write the files directly, so `folder` must
    be on a file system accessible to both Spark and PyArrow. Files are read in batches of about `batch_bytes`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        always: bool = False,
        encoding: PathEncoding = PathEncoding.HASH,
        limit_bytes: int = INLINE_LIMIT_BYTES,
        batch_bytes: int = 32 << 20,
    ):
        uri = Folder(spark, folder).uri
        is_mounted = (
            is_one_machine(spark)
            or spark.conf.get(SHARED_MOUNT_SETTING, "false").lower() == "true"
        )
        is_shared = is_mounted or uri.startswith(
            f"{Folder(spark, get_checkpoint_dir(spark)).uri}/"
        )
        if uri.startswith("file:") and not is_shared:
            raise ValueError(
                f"{uri} is on each executor's own disk; if it is not, set {SHARED_MOUNT_SETTING}"
            )
        self._files = _FileSystemClient(uri.removeprefix("file:"), batch_bytes)
        self.encoding = encoding
        self.limit_bytes = 0 if always else limit_bytes

    def store(self, results_df: DataFrame, preview: Column | None = None) -> DataFrame:
        """Write the payload files and replace `payload` with `envelope` and a relative `file_path`.

        File paths are built from `execution_ref` and `op_id`, under one directory per `execution_id` because
        execution names are not unique. `preview` is included in the envelopes of offloaded payloads.
        """
        should_offload = (octet_length("payload") >= self.limit_bytes).eqNullSafe(True)
        inline_envelope = when(
            col("payload").isNotNull(), to_json(struct(col("payload").alias("data")))
        )
        write_udf = arrow_udf(self._files.write, "string").asNondeterministic()
        file_path = concat_ws(
            "/", *map(self.encoding.segment, ("execution_ref", "op_id"))
        )
        written_path = write_udf(
            expr("execution_id || '/' || file_path"),
            when(should_offload, col("payload")),
        )
        file_envelope = to_json(
            struct(col("_file").alias("file"), lit(preview).alias("preview"))
        )
        return materialize(
            results_df.withColumn("file_path", when(should_offload, file_path))
            .withColumn("_file", written_path)
            .withColumn(
                "envelope",
                when(should_offload, file_envelope).otherwise(inline_envelope),
            )
            .drop("payload", "_file")
        )

    def resolve(self, envelopes_df: DataFrame) -> DataFrame:
        """Add a `payload` column by resolving each `envelope` to its inline data or file contents."""
        parsed_df = envelopes_df.withColumn(
            "_inside", from_json("envelope", "data string, file string")
        )
        inline_df = parsed_df.filter("_inside.file IS NULL").withColumn(
            "payload", col("_inside.data")
        )
        # Envelopes are tiny but reference large files, so repartition to spread the reads across all tasks.
        num_partitions = int(
            envelopes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        offloaded_df = (
            parsed_df.filter("_inside.file IS NOT NULL")
            .repartition(num_partitions, "envelope")
            .mapInArrow(
                self._files.read,
                StructType(list(parsed_df.schema)).add("payload", "string"),
            )
        )
        return inline_df.unionByName(offloaded_df).drop("_inside")


@dataclass(frozen=True)
class _FileSystemClient:
    """Executor-side client that reads and writes payload files under an absolute path or URI."""

    base: str
    batch_bytes: int

    def write(self, paths: pa.Array, payloads: pa.Array) -> pa.Array:
        """Write each payload to a temp file and rename it, so failed or duplicate tasks leave no partial target file."""
        file_system, root = self._open()
        for path, payload in zip(paths.drop_null().to_pylist(), payloads.drop_null()):
            target_path = f"{root}/{path}"
            temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
            file_system.create_dir(target_path.rpartition("/")[0])
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(payload.as_buffer())
            file_system.move(temp_path, target_path)
        return pa.array(
            [path and f"{self.base}/{path}" for path in paths.to_pylist()], pa.string()
        )

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each row's file into `payload`, yielding a batch whenever the buffered payloads reach `batch_bytes`."""
        file_system, root = self._open()
        for batch in batches:
            payloads, buffered_bytes = [], 0
            for end, path in enumerate(batch["_inside"].field("file").to_pylist(), 1):
                if not path.startswith(f"{self.base}/") or ".." in path.split("/"):
                    raise ValueError(f"{path} lies outside {self.base}")
                with file_system.open_input_stream(
                    root + path.removeprefix(self.base), compression=None
                ) as stream:
                    payloads.append(stream.read())
                buffered_bytes += len(payloads[-1])
                if buffered_bytes >= self.batch_bytes or end == len(batch):
                    yield batch[end - len(payloads) : end].append_column(
                        "payload", pa.array(payloads, pa.string())
                    )
                    payloads, buffered_bytes = [], 0

    def _open(self) -> tuple[FileSystem, str]:
        if self.base.startswith("/"):
            return FileSystem.from_uri(self.base)
        return FileSystem.from_uri(
            quote(self.base.replace("s3a://", "s3://", 1), safe=":/@")
        )
