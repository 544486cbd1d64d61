"""Predicts production of newly arrived records with a model trained on earlier ones.

The fitted scaling and tree are stored together; scoring reads that model and the new
records only, so it can run elsewhere and later, and repeat its results.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.operators.learning import FEATURES
from croplens.sources.sinks import read_csv, write_rows_csv

#: Records loaded before this moment train the model, later ones are scored.
TRAINED_UNTIL = datetime(2022, 1, 1, tzinfo=timezone.utc)

_USABLE = "sown > 0 AND harvested > 0 AND standing > 0 AND price >= 0"


def loaded_before(moment: datetime) -> Column:
    """Whether a record was loaded before ``moment``, in any time zone of the session."""
    return F.col("loaded_at") < F.timestamp_seconds(F.lit(int(moment.timestamp())))


def train_production_model(accepted: DataFrame, model_path: str, until: datetime = TRAINED_UNTIL) -> None:
    """Fits a regression tree on accepted records loaded before ``until`` and stores it with
    the scaling of its inputs at ``model_path``, replacing an earlier model."""
    rows = accepted.where(_USABLE).where("production > 0").where(loaded_before(until)).select(*FEATURES, "production")
    steps = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True, withStd=True),
        DecisionTreeRegressor(labelCol="production", maxDepth=10, minInstancesPerNode=5, maxBins=32, seed=123),
    ])
    steps.fit(rows).write().overwrite().save(model_path)


def score_arrivals(records: DataFrame, model_path: str, output_path: str, since: datetime = TRAINED_UNTIL) -> DataFrame:
    """Predictions of the stored model for records loaded from ``since`` on that have the four
    measures, also for those without production; written as CSV files and read back."""
    rows = records.where(_USABLE).where(~loaded_before(since)).select("record_id", "production", *FEATURES)
    scored = PipelineModel.load(model_path).transform(rows).select("record_id", "production", "prediction")
    write_rows_csv(scored, output_path)
    return read_csv(records.sparkSession, output_path, scored.schema)
