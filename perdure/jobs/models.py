"""Jobs that train and save a model on a time-based split, then score the holdout set with the saved model."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from perdure.functions.times import timestamp_lit
from perdure.jobs.defaults import TRAINING_END
from perdure.operators import tuning
from perdure.sources.export import ExportReader
from perdure.sources.ledger import publish
from perdure.sources.storage import resolve_job_dir, materialize


def retry_success_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Predict the probability that a failed step's next attempt succeeds, so low-probability retries can be skipped."""
    examples_df = materialize(
        tuning.build_retry_examples(ExportReader(spark, data_dir)["operation_updates"])
    )
    is_training = col("ts") < timestamp_lit(training_end)
    model = publish(
        tuning.fit_recovery_model(examples_df.filter(is_training)),
        f"{resolve_job_dir(spark, 'retry-model', out_dir)}/model",
    )
    predictions_df = tuning.predict_recovery(examples_df.filter(~is_training), model)
    return predictions_df.select(
        "execution_id", "seq", "op_id", "error_type", "recovered", "probability"
    )


def callback_timeout_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Suggest a timeout for each new callback based on the 90th percentile of response time."""
    export = ExportReader(spark, data_dir)
    examples_df = materialize(
        tuning.build_response_examples(
            export["operation_updates"], export["callback_signals"]
        )
    )
    is_training = col("created_at") < timestamp_lit(training_end)
    model = publish(
        tuning.fit_timeout_model(examples_df.filter(is_training)),
        f"{resolve_job_dir(spark, 'timeout-model', out_dir)}/model",
    )
    return tuning.suggest_timeouts(examples_df.filter(~is_training), model).drop(
        "created_at"
    )
