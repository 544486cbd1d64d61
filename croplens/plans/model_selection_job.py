"""Finds the regression tree that predicts production best, and whether the crop helps it.

Candidates are compared on training rows alone, each part predicted by a tree fitted on the
others.  The best one is then fitted on all of them, stored, and tried on the test rows.
"""

from __future__ import annotations

from itertools import product
from multiprocessing.pool import ThreadPool
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.functions.crop import split_bucket
from croplens.operators.learning import FEATURES, median_threshold, train_test_split
from croplens.session import join_path, work_folder
from croplens.sources.sinks import read_csv, stage_table, write_rows_csv

DEPTHS = (5, 10, 15)
PARTS = 3
#: Trees fitted at the same time.
PARALLEL = 4


class Candidate(NamedTuple):
    max_depth: int
    uses_crop: bool


def _rows(accepted: DataFrame) -> DataFrame:
    """Learning rows; no crop is a crop of its own, the empty name, which no other has."""
    usable = accepted.where("sown > 0 AND harvested > 0 AND standing > 0 AND production > 0")
    part = split_bucket("record_id", seed=7, buckets=PARTS).alias("part")
    return train_test_split(usable).select("record_id", *FEATURES, "production", F.coalesce("crop", F.lit("")).alias("crop"), "is_train", part)


def _inputs(train: DataFrame) -> PipelineModel:
    """Vectors of the measures without and with the crop; crops never seen share a number."""
    return Pipeline(stages=[
        StringIndexer(inputCol="crop", outputCol="crop_number", handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="measures"),
        VectorAssembler(inputCols=[*FEATURES, "crop_number"], outputCol="measures_and_crop"),
    ]).fit(train)


def _tree(candidate: Candidate, crops: int) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(
        featuresCol="measures_and_crop" if candidate.uses_crop else "measures", labelCol="production", maxDepth=candidate.max_depth,
        minInstancesPerNode=5, maxBins=max(32, crops + 1), seed=123)


def _validation_errors(train: DataFrame, candidates: list[Candidate], crops: int) -> dict[Candidate, float]:
    """Mean absolute error per candidate over all training rows."""
    def error(task: tuple[Candidate, int]) -> tuple[float, int]:
        candidate, part = task
        model = _tree(candidate, crops).fit(train.where(F.col("part") != part))
        missed = F.abs(F.col("prediction") - F.col("production"))
        return tuple(model.transform(train.where(F.col("part") == part)).agg(F.coalesce(F.sum(missed), F.lit(0.0)), F.count("*")).first())

    tasks = list(product(candidates, range(PARTS)))
    with ThreadPool(PARALLEL) as pool:
        errors = dict(zip(tasks, pool.map(inheritable_thread_target(train.sparkSession)(error), tasks), strict=True))
    return {c: sum(errors[c, p][0] for p in range(PARTS)) / sum(errors[c, p][1] for p in range(PARTS)) for c in candidates}


def select_production_model(accepted: DataFrame, output_root: str) -> DataFrame:
    """One row per candidate with its error; the chosen one also has that on the test rows.

    ``accepted`` are curated records.  Writes the chosen ``model``, which takes records with the
    four measures and a crop, '' for none, and ``predictions`` of the test rows as CSV files
    under ``output_root``.  Raises ValueError if there are no training rows."""
    spark = accepted.sparkSession
    candidates = [Candidate(*c) for c in product(DEPTHS, (False, True))]
    with work_folder(spark, "model-selection") as work:
        rows = stage_table(_rows(accepted), join_path(work, "rows"))
        train, test = rows.where("is_train"), rows.where("NOT is_train")
        median = median_threshold(train)
        inputs = _inputs(train)
        crops, vectors = len(inputs.stages[0].labels), inputs.transform(train)
        errors = _validation_errors(vectors, candidates, crops)
        chosen = min(candidates, key=lambda c: (errors[c], c))
        model = PipelineModel([*inputs.stages, _tree(chosen, crops).fit(vectors)])
        model.write().overwrite().save(join_path(output_root, "model"))
        predicted = model.transform(test).select("record_id", "production", "prediction")
        write_rows_csv(predicted, join_path(output_root, "predictions"))
    tested = read_csv(spark, join_path(output_root, "predictions"), predicted.schema)
    test_mae, baseline = tested.agg(F.avg(F.abs(F.col("prediction") - F.col("production"))), F.avg(F.abs(median - F.col("production")))).first()
    return spark.createDataFrame(
        [(*c, errors[c], c == chosen, test_mae if c == chosen else None, baseline) for c in candidates],
        "max_depth int, uses_crop boolean, validation_mae double, chosen boolean, test_mae double, baseline_mae double")
