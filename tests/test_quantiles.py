"""Exact order statistics by bracket narrowing, against sorting in Python."""

from __future__ import annotations

import random

import numpy as np

from croplens.operators.quantiles import interpolated_quantiles, lower_median, order_statistics


def test_order_statistics_refine_path(spark):
    rng = random.Random(7)
    values = [rng.choice([rng.gauss(0, 1), rng.randint(0, 5) * 1.0, 1e9]) for _ in range(20000)]
    values += [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    present = sorted(v for v in values if v is not None)
    ks = [1, 2, 777, 10000, 15001, len(present)]
    got = order_statistics(df, {"x": ks}, {"x": len(present)}, accuracy=100)
    assert [got[("x", k)] for k in ks] == [present[k - 1] for k in ks]


def test_interpolated_matches_numpy(spark):
    rng = random.Random(3)
    values = [rng.uniform(-5, 5) for _ in range(3001)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = interpolated_quantiles(df, {"x": len(values)}, accuracy=50)["x"]
    assert np.allclose(got, np.percentile(values, [25, 50, 75]), rtol=0, atol=1e-12)


def test_lower_median_small(spark):
    df = spark.createDataFrame([(v,) for v in [4.0, 1.0, 3.0, 2.0]], "x double")
    assert lower_median(df, "x") == 2.0
    df = spark.createDataFrame([(v,) for v in [5.0, 1.0, 3.0]], "x double")
    assert lower_median(df, "x") == 3.0
