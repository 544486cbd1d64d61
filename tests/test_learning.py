"""Learning laws: split repeatability, scaling, model floors and metric cross-checks."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from croplens.operators import learning
from croplens.plans import learning_jobs
from croplens.sources.tables import crop_records


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return learning_jobs.learning_rows(crop_records(spark, sf001)).cache()


def test_split_ignores_partitioning(rows):
    one = {(r.record_id, r.is_train) for r in learning.train_test_split(rows.coalesce(1)).collect()}
    many = {(r.record_id, r.is_train) for r in learning.train_test_split(rows.repartition(7)).collect()}
    assert one == many
    sides = learning.train_test_split(rows).groupBy("is_train").count().collect()
    shares = {r.is_train: r["count"] for r in sides}
    assert sum(shares.values()) == rows.count()
    assert 0.75 < shares[True] / rows.count() < 0.85


def test_scaled_columns_are_standard(rows):
    scaled = learning.standardize(rows)
    stats = scaled.agg(*[F.avg(c) for c in learning.scaled_names()],
                       *[F.stddev_samp(c) for c in learning.scaled_names()]).first()
    assert all(abs(v) < 1e-9 for v in stats[:4]) and all(abs(v - 1) < 1e-9 for v in stats[4:])


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "sown double, price double")
    out = learning.standardize(df, columns=("sown", "price")).collect()
    assert [r.sown_scaled for r in out] == [0.0, 0.0]


def test_mlp_floor_and_metrics(rows):
    split, _ = learning_jobs.classification_inputs(rows)
    _, scored = learning.mlp_classifier(split.filter("is_train"), split.filter(~F.col("is_train")))
    scored = scored.cache()
    ours = {r.metric: r.value for r in learning.classification_metrics(scored).collect()}
    assert ours["accuracy"] >= 0.70
    assert ours["weighted_recall"] == pytest.approx(ours["accuracy"])
    for metric, name in [("accuracy", "accuracy"), ("weightedFMeasure", "f1")]:
        mllib = MulticlassClassificationEvaluator(metricName=metric).evaluate(scored)
        assert ours[name] == pytest.approx(mllib, abs=1e-12)


def test_tree_quality_and_importances(spark, rows):
    split = learning_jobs.regression_inputs(rows)
    train, test = split.filter("is_train"), split.filter(~F.col("is_train"))
    model, scored = learning.tree_regressor(train, test)
    ours = {r.metric: r.value for r in learning.regression_metrics(scored).collect()}
    for metric in ("rmse", "mae", "r2"):
        assert ours[metric] == pytest.approx(RegressionEvaluator(metricName=metric).evaluate(scored), rel=1e-9)
    median_label = learning.median_threshold(train, "production")
    baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(median_label)))).first()[0]
    assert ours["mae"] < baseline
    importances = [r.importance for r in learning.feature_importances(spark, model).collect()]
    assert all(v >= 0 for v in importances) and sum(importances) == pytest.approx(1.0)


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_mlp_floor_on_any_layout(rows, partitions):
    split, _ = learning_jobs.classification_inputs(rows)
    train, test = split.where("is_train"), split.where("NOT is_train")
    _, scored = learning.mlp_classifier(train, test, partitions=partitions)
    assert scored.where("label = prediction").count() >= 0.70 * scored.count()


def test_more_rows_are_trained_on_in_more_parts(rows, monkeypatch):
    train = learning.median_label(learning.standardize(rows.limit(500)), "production", 10.0).cache()
    parts, layout = [], learning.training_layout

    def noted(df, **how):
        parts.append(layout(df, **how).rdd.getNumPartitions())
        return layout(df, **how)

    monkeypatch.setattr(learning, "training_layout", noted)
    learning.mlp_classifier(train, train, max_iter=1)
    monkeypatch.setattr(learning, "PARTITION_ROWS", 20, raising=False)
    learning.mlp_classifier(train, train, max_iter=1)
    assert parts == [16, 25]
