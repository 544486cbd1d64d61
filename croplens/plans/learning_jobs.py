"""End-to-end learning jobs over the crop table.

Both jobs stage the learning rows once as Parquet in a work folder, so the scaler,
the median, the split, the iterative training and the scoring all read a small
written table instead of re-cleaning the raw records each time.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.operators import cleaning, learning
from croplens.session import join_path
from croplens.sources.sinks import read_csv, stage_table, write_rows_csv

log = logging.getLogger(__name__)

PREDICTION_COLUMNS = (*learning.scaled_names(), "label", "prediction")
PREDICTIONS_SCHEMA = ", ".join(f"{c} double" for c in PREDICTION_COLUMNS)


def learning_rows(raw: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Learning rows of the raw crop table, staged as Parquet when a folder is given."""
    rows = cleaning.ml_rows(cleaning.clean_crops(raw))
    return stage_table(rows, join_path(work_dir, "learning_rows")) if work_dir else rows


def scaled_rows(rows: DataFrame) -> DataFrame:
    """Learning rows with the four features standardized over all of them."""
    return learning.standardize(rows)


def predictions_sink(scored: DataFrame, path: str) -> int:
    """Writes scaled features, label and prediction of scored rows as flat CSV
    columns, in parallel, replacing the folder.  Returns the rows written."""
    return write_rows_csv(scored.select(*PREDICTION_COLUMNS), path)


def read_predictions(spark, path: str) -> DataFrame:
    return read_csv(spark, path, PREDICTIONS_SCHEMA)


@dataclass
class LearningRun:
    metrics: DataFrame
    n_predictions: int
    seconds: float
    predictions_path: str


def classification_inputs(rows: DataFrame) -> tuple[DataFrame, float]:
    """Scaled rows labelled against the exact median production, with split columns."""
    threshold = learning.median_threshold(rows, "production")
    labelled = learning.median_label(scaled_rows(rows), "production", threshold)
    return learning.train_test_split(labelled), threshold


def regression_inputs(rows: DataFrame) -> DataFrame:
    return learning.train_test_split(learning.regression_label(scaled_rows(rows), "production"))


def mlp_classification_job(raw: DataFrame, output_dir: str, work_dir: str) -> LearningRun:
    """Learning rows → scaling → median label → split → 4-8-6-2 network → metrics;
    the test predictions are written to ``output_dir`` as flat CSV."""
    started = time.perf_counter()
    run = run_mlp(learning_rows(raw, work_dir), output_dir)
    run.seconds = time.perf_counter() - started
    return run


def tree_regression_job(raw: DataFrame, output_dir: str, work_dir: str) -> LearningRun:
    """Learning rows → scaling → split → regression tree → metrics and importances;
    the test predictions are written to ``output_dir`` as flat CSV."""
    started = time.perf_counter()
    run = run_tree(learning_rows(raw, work_dir), output_dir)
    run.seconds = time.perf_counter() - started
    return run


def run_mlp(rows: DataFrame, output_dir: str) -> LearningRun:
    """The classification steps over (staged) learning rows."""
    started = time.perf_counter()
    spark = rows.sparkSession
    split, threshold = classification_inputs(rows)
    _, scored = learning.mlp_classifier(split.filter("is_train"), split.filter(~F.col("is_train")))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    written = predictions_sink(scored, output_dir)
    metric_rows = [(r.metric, r.value) for r in learning.classification_metrics(scored).collect()]
    scored.unpersist()
    metric_rows.append(("median_threshold", threshold))
    seconds = time.perf_counter() - started
    log.info("classification: %s in %.1f s", metric_rows, seconds)
    metrics = spark.createDataFrame(metric_rows, "metric string, value double")
    return LearningRun(metrics, written, seconds, output_dir)


def run_tree(rows: DataFrame, output_dir: str) -> LearningRun:
    """The regression steps over (staged) learning rows."""
    started = time.perf_counter()
    spark = rows.sparkSession
    split = regression_inputs(rows)
    model, scored = learning.tree_regressor(split.filter("is_train"), split.filter(~F.col("is_train")))
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    written = predictions_sink(scored, output_dir)
    metric_rows = [(r.metric, r.value) for r in learning.regression_metrics(scored).collect()]
    scored.unpersist()
    importances = learning.feature_importances(spark, model).collect()
    metric_rows += [(f"importance_{r.feature}", r.importance) for r in importances]
    seconds = time.perf_counter() - started
    log.info("regression: %s in %.1f s", metric_rows, seconds)
    metrics = spark.createDataFrame(metric_rows, "metric string, value double")
    return LearningRun(metrics, written, seconds, output_dir)
