"""Jobs that process the items of bulk map and parallel calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    zeroifnull,
)

from perdure.functions.completion import CompletionRule
from perdure.functions.tasks import build_outcome, require
from perdure.jobs.pricing import compute_price, price_item, price_item_blocking
from perdure.operators.fanouts import ITEM_KEY, THRESHOLDS
from perdure.operators.joins import lookup_join
from perdure.plans.branches import run_branches
from perdure.plans.maps import (
    EarlyStoppingMap,
    map_nested,
    item_status,
    resume_map,
    run_map,
)
from perdure.plans.throttle import DEFAULT_THREADS, HAS_VALID_LIMIT, run_throttled
from perdure.sources.export import ExportReader
from perdure.sources.ledger import Ledger, publish
from perdure.sources.storage import resolve_job_dir


def map_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price every map item and record its amount or error in the journal."""
    export = ExportReader(spark, data_dir)
    maps_df = export["fanouts"].filter("kind = 'MAP'").select("fanout_id")
    items_df = lookup_join(export["fanout_items"], maps_df, "fanout_id", "left_semi")
    journal = Ledger(spark, f"{resolve_job_dir(spark, 'map', out_dir)}/journal")
    return run_map(items_df, price_item, journal).select(
        "item_id",
        "fanout_id",
        "idx",
        item_status().alias("status"),
        col("value").alias("amount"),
        "error.error_type",
        "error.error_message",
    )


def map_run_resume(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume interrupted fan-outs, reusing reported outcomes and pricing only the remaining items."""
    export = ExportReader(spark, data_dir)
    reports = Ledger(
        spark,
        f"{resolve_job_dir(spark, 'map-resume', out_dir)}/reports",
        base=export["item_reports"],
    )
    return resume_map(export["fanout_items"], price_item, reports).selectExpr(
        "item_id",
        "fanout_id",
        "origin",
        "if(ok, 'SUCCEEDED', 'FAILED') AS status",
        "payload",
        "error_type",
    )


def map_run_early_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price each fan-out's items in input order, stopping early once a completion threshold is reached."""
    export = ExportReader(spark, data_dir)
    fanouts_df = export["fanouts"].select("fanout_id", *THRESHOLDS)
    map_result = EarlyStoppingMap(
        spark, resolve_job_dir(spark, "early-stop", out_dir)
    ).run(fanouts_df, export["fanout_items"], price_item, CompletionRule.from_columns())
    amounts_df = map_result.outcomes.groupBy("fanout_id").agg(
        F.sum("value").alias("amount")
    )
    return map_result.decisions.join(amounts_df, "fanout_id", "left").selectExpr(
        "fanout_id",
        "total",
        "reason",
        "succeeded",
        "failed",
        "total - succeeded - failed AS skipped",
        "nvl(amount, 0) AS amount",
    )


def map_run_throttled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threads: int = DEFAULT_THREADS,
) -> DataFrame:
    """Price each item within its fan-out's concurrency limit, recording each call's start and end time."""
    export = ExportReader(spark, data_dir)
    job_dir = resolve_job_dir(spark, "throttled-map", out_dir)
    publish(export["fanouts"].filter(f"NOT ({HAS_VALID_LIMIT})"), f"{job_dir}/rejected")
    items_df = export["fanout_items"].select(*ITEM_KEY, "quantity", "unit_cents")
    calls_df = run_throttled(
        export["fanouts"],
        items_df,
        price_item_blocking,
        Ledger(spark, f"{job_dir}/journal"),
        threads,
    )
    return calls_df.selectExpr(
        "item_id", "fanout_id", "error IS NULL AS ok", "began_at", "finished_at"
    )


def nested_map_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Price each item's lots and return the amounts as one array per item, in lot order."""

    def price_lots(item: Column, _idx: Column) -> Column:
        amounts = map_nested(
            item["lots"], lambda lot: compute_price(lot, item["unit_cents"])
        )
        return build_outcome(
            amounts,
            require(item["lots"].isNotNull(), "NoLots", "the item has no list of lots"),
        )

    journal = Ledger(spark, f"{resolve_job_dir(spark, 'nested-map', out_dir)}/journal")
    return run_map(
        ExportReader(spark, data_dir)["fanout_items"], price_lots, journal
    ).select(
        "item_id",
        "fanout_id",
        "idx",
        item_status().alias("status"),
        col("value.values").alias("amounts"),
        col("value.succeeded").alias("lots_succeeded"),
        col("value.failed").alias("lots_failed"),
    )


def parallel_branches_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute total units, mean price and distinct SKUs as three branches of each parallel call, tolerating one failure."""
    export = ExportReader(spark, data_dir)
    quantity_outcome = compute_price(col("quantity"), lit(1))
    all_priced = (count("*") > 0) & (count("unit_cents") == count("*"))
    branches = {
        "units": build_outcome(
            zeroifnull(F.sum(quantity_outcome["value"])),
            require(count(quantity_outcome["error"]) == 0, "BadQuantity"),
        ),
        "mean_cents": build_outcome(avg("unit_cents"), require(all_priced, "NoPrice")),
        "skus": build_outcome(sort_array(collect_set("sku"))),
    }
    calls_df = export["fanouts"].filter("kind = 'PARALLEL'").select("fanout_id")
    journal = Ledger(spark, f"{resolve_job_dir(spark, 'branches', out_dir)}/journal")
    return run_branches(
        calls_df,
        export["fanout_items"],
        branches,
        CompletionRule(tolerated_failures=1),
        journal,
    ).select(
        "fanout_id",
        *(col(name)["value"].alias(name) for name in branches),
        array(*(col(name)["status"] for name in branches)).alias("statuses"),
        "succeeded",
        "failed",
        "skipped",
        "reason",
    )
