"""Parse and validate captured invocation requests, which are JSON documents with a paginated list of operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    regexp_substr,
    timestamp_millis,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import IntegerType, LongType, StringType

from perdure.functions.lifecycle import ERROR_STATUSES
from perdure.functions.payloads import (
    with_columns_no_pushdown,
    parse_json_object,
    cast_variant_strict,
)
from perdure.operators.forest import traverse_ancestors
from perdure.operators.joins import lookup_join
from perdure.sources.storage import materialize

PAGE_KEY = ("invocation_id", "marker")

_PAGE_SCHEMA = "struct<Operations: array<variant>, NextMarker: string>"
_REQUEST_SCHEMA = f"struct<ExecutionRef: string, InitialExecutionState: {_PAGE_SCHEMA}>"
_LISTING_SCHEMA = "struct<Id: string, ExecutionDetails: struct<InputPayload: string>>"

# The field that holds the result and the error, for each operation type that has them.
_DETAILS_FIELD_BY_TYPE = {
    "STEP": "StepDetails",
    "CALLBACK": "CallbackDetails",
    "CHAINED_INVOKE": "ChainedInvokeDetails",
    "CONTEXT": "ContextDetails",
}
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}(Z|[+-]\d\d:\d\d)\z"
# Valid timestamp range (years 1 to 9999) in epoch milliseconds.
_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate and parse pages, adding `is_readable`, `operations`, `next_marker` and a request's `execution_ref`."""
    is_request = col("marker") == ""
    parsed_df = with_columns_no_pushdown(
        pages_df.dropDuplicates(list(PAGE_KEY)),
        request=when(is_request, parse_json_object(col("body"), _REQUEST_SCHEMA)),
        page=when(~is_request, parse_json_object(col("body"), _PAGE_SCHEMA)),
    )
    return parsed_df.selectExpr(
        *pages_df.columns,
        "request IS NOT NULL OR page IS NOT NULL AS is_readable",
        "request.ExecutionRef AS execution_ref",
        "coalesce(request.InitialExecutionState.Operations, page.Operations, array()) AS operations",
        "nullif(coalesce(request.InitialExecutionState.NextMarker, page.NextMarker), '') AS next_marker",
    )


def _parse_timestamp(value: Column) -> Column:
    """Epoch milliseconds, or text such as `2026-03-02 22:25:58.841246-05:00`; anything else is null."""
    millis = cast_variant_strict(value, LongType())
    text = regexp_substr(
        cast_variant_strict(value, StringType()), lit(_TIMESTAMP_PATTERN)
    )
    return when(millis.between(*_MILLIS_RANGE), timestamp_millis(millis)).otherwise(
        text.try_cast("timestamp")
    )


def parse_operations(parsed_pages_df: DataFrame) -> DataFrame:
    """Explode pages into one typed row per operation, including pages that are unreachable from a request."""

    def get_field(path: str, data_type: str = "string") -> Column:
        return try_variant_get("operation", f"$.{path}", data_type)

    def get_detail(path: str) -> Column:
        op_type = col("op_type")
        return coalesce(
            *(
                when(op_type == t, get_field(f"{name}.{path}"))
                for t, name in _DETAILS_FIELD_BY_TYPE.items()
            )
        )

    return (
        parsed_pages_df.select(
            *PAGE_KEY, posexplode("operations").alias("pos", "operation")
        )
        .withColumns({"op_type": get_field("Type"), "status": get_field("Status")})
        .select(
            *PAGE_KEY,
            "pos",
            get_field("Id").alias("op_id"),
            "op_type",
            "status",
            _parse_timestamp(get_field("StartTimestamp", "variant")).alias(
                "started_at"
            ),
            _parse_timestamp(get_field("EndTimestamp", "variant")).alias("ended_at"),
            get_detail("Result").alias("payload"),
            when(
                col("status").isin(*ERROR_STATUSES), get_detail("Error.ErrorType")
            ).alias("error_type"),
            cast_variant_strict(
                get_field("StepDetails.Attempt", "variant"), IntegerType()
            ).alias("attempt"),
        )
    )


def load_requests(pages_df: DataFrame) -> DataFrame:
    """Traverse each request's pages and return its first validation `problem`, or a summary of its initial state.

    A handler starts in replay mode if the pages contain any operation besides the execution's own.
    """
    summaries_df = materialize(
        parse_pages(pages_df)
        .withColumn(
            "operations",
            transform(
                "operations", lambda operation: operation.try_cast(_LISTING_SCHEMA)
            ),
        )
        .withColumn(
            "is_bad", expr("NOT is_readable OR exists(operations, op -> op IS NULL)")
        )
        .selectExpr(
            *PAGE_KEY,
            "is_bad",
            "operations",
            "if(is_bad, NULL, next_marker) AS next_marker",
            "substring_index(execution_ref, '/', -1) AS own_id",
        )
    )
    # Treat the next page as the parent, so a page is reachable if and only if its subtree contains the request.
    traversal_df = traverse_ancestors(
        summaries_df.drop("operations"),
        "marker",
        "next_marker",
        ["invocation_id"],
        top=col("is_bad"),
        sums={"requests_below": col("marker") == ""},
    )
    operations_df = (
        summaries_df.join(
            traversal_df.filter("requests_below > 0"), list(PAGE_KEY), "left_semi"
        )
        .select("invocation_id", inline("operations"))
        .groupBy("invocation_id", "Id")
        .agg(count("*").alias("listings"), F.max("ExecutionDetails").alias("details"))
    )
    request_stats_df = (
        lookup_join(
            operations_df,
            summaries_df.filter("marker = ''").select("invocation_id", "own_id"),
            "invocation_id",
        )
        .groupBy("invocation_id")
        .agg(
            expr("CAST(sum(listings) AS int) AS operation_count"),
            expr("bool_or(listings > 1 AND Id IS NOT NULL) AS has_duplicate"),
            expr("bool_or(Id = own_id) AS has_execution"),
            expr("max(details) FILTER (WHERE Id = own_id) AS details"),
        )
    )
    error_code = expr("""
        CASE
            WHEN top THEN 'BAD_PAGE'
            WHEN lost_parent IS NOT NULL THEN 'MISSING_PAGE'
            WHEN endless THEN 'LOOP'
            WHEN has_duplicate THEN 'DUPLICATE_OPERATION'
            WHEN has_execution IS NOT TRUE THEN 'NO_EXECUTION'
            WHEN details IS NULL THEN 'NO_DETAILS'
        END
    """)
    return (
        traversal_df.filter("marker = ''")
        .join(request_stats_df, "invocation_id", "left")
        .withColumn("problem", error_code)
        .selectExpr(
            "invocation_id",
            "problem",
            "CASE WHEN problem IS NULL THEN depth + 1 END AS page_count",
            "CASE WHEN problem IS NULL THEN operation_count END AS operation_count",
            "CASE WHEN problem IS NULL THEN operation_count > 1 END AS is_replay",
            "CASE WHEN problem IS NULL THEN details.InputPayload END AS input_payload",
        )
    )
