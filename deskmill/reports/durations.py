"""Predict sync durations from historical runs.

Effects on run time are multiplicative: each table scales it by a constant factor, and it grows as
a power of the tenant count. The model is therefore a ridge regression on log duration. It predicts
the typical run and is fairly robust to outliers such as hung jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.reports.runs import job_duration_seconds
from deskmill.runtime import materialize

RIDGE_PENALTY = 0.001

_CATEGORICAL_COLUMNS = ["table_kind", "mode_kind"]


def sync_durations(jobs: DataFrame) -> DataFrame:
    """Return non-backfill jobs, with `actual_seconds` set for those that completed."""
    has_duration = (F.col("status") == "completed") & (job_duration_seconds() > 0)
    syncs = jobs.filter(F.col("processing_mode") != "backfill")
    return syncs.withColumn(
        "actual_seconds", F.when(has_duration, job_duration_seconds())
    )


def _with_features(jobs: DataFrame) -> DataFrame:
    return jobs.withColumns(
        {
            "table_kind": F.concat_ws(":", F.lit("table"), "table_name"),
            "mode_kind": F.concat_ws(":", F.lit("mode"), "processing_mode"),
            "log_tenants": F.log(F.greatest("tenant_count", F.lit(1))),
        }
    )


@dataclass(frozen=True)
class DurationModel:
    """A fitted duration model. With no training data, `regression` is None and it predicts null."""

    regression: PipelineModel | None

    @classmethod
    def fit(cls, syncs: DataFrame) -> DurationModel:
        """Train on the output of `sync_durations`.

        Rows with identical features are aggregated into one weighted row, which gives the same fit.
        """
        training_df = materialize(
            _with_features(syncs.filter("actual_seconds IS NOT NULL"))
            .groupBy(*_CATEGORICAL_COLUMNS, "log_tenants")
            .agg(
                F.avg(F.log("actual_seconds")).alias("label"),
                F.count("*").alias("jobs"),
            )
        )
        if training_df.isEmpty():
            return cls(None)
        index_cols = [f"{name}_code" for name in _CATEGORICAL_COLUMNS]
        one_hot_cols = [f"{name}_flags" for name in _CATEGORICAL_COLUMNS]
        stages = [
            StringIndexer(
                inputCols=_CATEGORICAL_COLUMNS,
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=[*one_hot_cols, "log_tenants"], outputCol="features"
            ),
            LinearRegression(weightCol="jobs", regParam=RIDGE_PENALTY, solver="normal"),
        ]
        return cls(Pipeline(stages=stages).fit(training_df))

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add `predicted_seconds`. Requires `table_name`, `processing_mode` and `tenant_count`."""
        if self.regression is None:
            return jobs.withColumn("predicted_seconds", F.lit(None).cast("double"))
        scored = self.regression.transform(_with_features(jobs))
        return scored.select(
            *jobs.columns, F.exp("prediction").alias("predicted_seconds")
        )


def holdout_predictions(jobs: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the syncs created before `cutoff` and predict those created at or after it."""
    syncs = sync_durations(jobs)
    model = DurationModel.fit(syncs.filter(F.col("created_at") < cutoff))
    return model.predict(syncs.filter(F.col("created_at") >= cutoff))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error over jobs whose actual duration is known."""
    absolute_error = F.abs(F.col("predicted_seconds") - F.col("actual_seconds"))
    return predictions.agg(
        F.count(absolute_error).alias("scored_jobs"),
        F.avg(absolute_error).alias("mean_absolute_error"),
        F.avg("actual_seconds").alias("mean_actual_seconds"),
    )
