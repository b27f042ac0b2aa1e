"""A job with checkpointed stages that can be stopped after any stage and resumed."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from perdure.jobs.pricing import compute_price
from perdure.plans.stages import JobStopped, Scope, StagedJob
from perdure.sources.export import ExportReader
from perdure.sources.storage import resolve_job_dir


def publish_totals(job: Scope, export: ExportReader) -> DataFrame:
    """Price the valid items of every fan-out, and publish the totals joined with the fan-out names."""
    items = job.stage("load", lambda: export["fanout_items"])
    price_outcome = compute_price(col("quantity"), col("unit_cents"))

    def compute_totals(scope: Scope) -> DataFrame:
        valid_items = scope.stage(
            "valid", lambda: items.filter(price_outcome["error"].isNull())
        )
        return scope.stage(
            "totals",
            lambda: valid_items.groupBy("fanout_id").agg(
                F.sum(price_outcome["value"]).alias("amount")
            ),
        )

    totals = job.scope("pricing", compute_totals)
    return job.stage(
        "publish",
        lambda: totals.join(
            export["fanouts"].select("fanout_id", "fanout_name"), "fanout_id"
        ),
    )


def staged_run_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop the pricing job after its `valid` stage, restart it, and report which stages each run computed or reused."""
    export = ExportReader(spark, data_dir)
    job_dir = resolve_job_dir(spark, "staged-pricing", out_dir)
    stage_records = []
    for run_no, stop_after in enumerate(("valid", None), start=1):
        job = StagedJob(spark, job_dir, stop_after)
        with suppress(JobStopped):
            job.run(lambda root_scope: publish_totals(root_scope, export))
        stage_records += [{"run_no": run_no, **asdict(record)} for record in job.visits]
    schema = (
        "run_no int, stage_name string, outcome string, op_id string, row_count bigint"
    )
    return spark.createDataFrame(pa.Table.from_pylist(stage_records), schema)
