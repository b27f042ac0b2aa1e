"""Idempotent ingestion of JSON Lines journal files, which may be delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from perdure.functions.payloads import (
    ISO_TIMESTAMP_OPTIONS,
    with_columns_no_pushdown,
    parse_json_object,
)
from perdure.functions.validation import update_violations
from perdure.sources.ledger import Ledger, Partitioning
from perdure.sources.schemas import JOURNAL_SCHEMA, JOURNAL_REQUIRED_COLUMNS, UPDATE_KEY
from perdure.sources.storage import materialize


def write_json_lines(updates_df: DataFrame, path: str) -> None:
    """Write updates to a new directory in the format `JournalIngest.load` reads, with microsecond precision."""
    updates_df.write.options(**ISO_TIMESTAMP_OPTIONS).json(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each non-blank line into `update`, or keep its raw text in `unreadable` if malformed or incomplete."""
    lines_df = spark.read.text(path).filter("trim(value) != ''")
    is_complete = " AND ".join(
        f"update.{name} IS NOT NULL" for name in JOURNAL_REQUIRED_COLUMNS
    )
    return with_columns_no_pushdown(
        lines_df, update=parse_json_object(col("value"), JOURNAL_SCHEMA)
    ).selectExpr(
        f"if({is_complete}, update, NULL) AS update",
        f"if({is_complete}, NULL, value) AS unreadable",
    )


class JournalIngest:
    """Routes input lines to three tables: `journal`, `quarantine` and `unreadable`.

    Each write is deduplicated against its target table, so a file can safely be loaded twice, and a load that
    failed between two writes can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.journal = Ledger(
            spark, f"{folder}/journal", partitioning=Partitioning.by_time("ts")
        )
        self.quarantine = Ledger(
            spark, f"{folder}/quarantine", partitioning=Partitioning.by_time("ts")
        )
        self.unreadable = Ledger(spark, f"{folder}/unreadable")

    def load(self, path: str) -> None:
        lines_df = materialize(
            read_json_lines(self.spark, path)
            .select("unreadable", "update.*")
            .withColumn("violations", update_violations())
        )
        updates_df = lines_df.filter("unreadable IS NULL").drop("unreadable")
        self.journal.append_new(
            updates_df.filter("size(violations) = 0").drop("violations"), UPDATE_KEY
        )
        self.quarantine.append_new(
            updates_df.filter("size(violations) > 0"), UPDATE_KEY
        )
        self.unreadable.append_new(
            lines_df.filter("unreadable IS NOT NULL").selectExpr("unreadable AS line"),
            ["line"],
        )

    def receipts(self) -> DataFrame:
        """Return each update's destination table and validation violations, read back from the stored tables."""
        valid_df = self.journal.read().selectExpr(
            "*", "'journal' AS destination", "array() AS violations"
        )
        quarantined_df = self.quarantine.read().withColumn(
            "destination", lit("quarantine")
        )
        return valid_df.unionByName(quarantined_df).selectExpr(
            *UPDATE_KEY,
            "destination",
            "violations",
            "ts",
            "CAST(octet_length(payload) AS bigint) AS payload_bytes",
        )
