"""Jobs that read captured invocation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from perdure.sources import requests
from perdure.sources.export import ExportReader
from perdure.sources.ledger import publish
from perdure.sources.storage import resolve_job_dir, materialize


def request_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load paginated requests, flag those whose handler starts in replay, and quarantine invalid ones."""
    pages = ExportReader(spark, data_dir)["state_pages"]
    job_dir = resolve_job_dir(spark, "requests", out_dir)
    loaded_requests = publish(requests.load_requests(pages), f"{job_dir}/requests")
    invalid_requests = loaded_requests.filter("problem IS NOT NULL").select(
        "invocation_id", "problem"
    )
    publish(
        pages.filter("marker = ''").join(invalid_requests, "invocation_id").distinct(),
        f"{job_dir}/quarantine",
    )
    return loaded_requests


def request_operations_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the operations in the JSON state pages as a typed table, and quarantine malformed pages."""
    job_dir = resolve_job_dir(spark, "request-operations", out_dir)
    parsed_pages = requests.parse_pages(ExportReader(spark, data_dir)["state_pages"])
    pages = materialize(
        parsed_pages.withColumn("body", expr("if(is_readable, NULL, body)"))
    )
    publish(
        pages.filter("NOT is_readable").select(*requests.PAGE_KEY, "body"),
        f"{job_dir}/quarantine",
    )
    return publish(requests.parse_operations(pages), f"{job_dir}/operations")
