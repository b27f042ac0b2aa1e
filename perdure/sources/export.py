"""Batch and streaming readers for the tables exported by a workflow service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perdure.session import apply_scale_settings
from perdure.sources.schemas import TABLE_SCHEMAS

DEFAULT_DELIVERY_BYTES = 256 * 1024**3


def read_stream(
    spark: SparkSession,
    table: str,
    path: str,
    file_format: str = "parquet",
    delivery_bytes: int | None = DEFAULT_DELIVERY_BYTES,
) -> DataFrame:
    """Stream new files under `path` using the schema of `table`.

    `delivery_bytes` limits the size of each micro-batch. If None, all pending files are processed in one micro-batch.
    """
    reader = (
        apply_scale_settings(spark)
        .readStream.schema(TABLE_SCHEMAS[table])
        .format(file_format)
    )
    if delivery_bytes:
        reader = reader.option("maxBytesPerTrigger", delivery_bytes)
    return reader.load(path)


class ExportReader:
    """Reads `<folder>/<table>.parquet`, either a single file or a directory, with the table's declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_scale_settings(spark)
        self.folder = str(folder).rstrip("/")

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(
        self, table: str, delivery_bytes: int | None = DEFAULT_DELIVERY_BYTES
    ) -> DataFrame:
        # The streaming file source only accepts a single file if the path is a glob pattern.
        return read_stream(
            self.spark,
            table,
            f"{self.folder}/{{{table}}}.parquet",
            delivery_bytes=delivery_bytes,
        )
