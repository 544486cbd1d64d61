"""Reporting gaps, price index, forecasts, dataset quality and the choice of a model."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from croplens.operators import forecasts, gaps, prices, quality
from croplens.operators.learning import train_test_split
from croplens.operators.names import canonical_name
from croplens.plans import curation_job, forecast_job, model_selection_job, quality_job
from croplens.sources.tables import crop_records, farm_survey


@pytest.fixture(scope="module")
def accepted(spark, sf001, tmp_path_factory):
    return curation_job.curate_records(crop_records(spark, sf001), str(tmp_path_factory.mktemp("curated"))).accepted


def _next(month: int) -> int:
    return month + 1 if month % 100 < 12 else month + 89


def test_gaps_equal_plain_python(spark, sf001):
    reported = defaultdict(set)
    for r in crop_records(spark, sf001).select("department", "crop", "period").distinct().collect():
        names = [n and canonical_name(n) for n in (r.department, r.crop)]
        if all(names) and r.period and r.period > 99_999 and 1 <= r.period % 100 <= 12:
            reported[tuple(names)].add(r.period)
    latest, expected = max(map(max, reported.values())), set()
    for pair, months in reported.items():
        month, gap = min(months), []
        while month <= latest:
            if month not in months:
                gap.append(month)
            if gap and (month in months or month == latest):
                expected.add((*pair, gap[0], gap[-1], len(gap), month not in months))
                gap = []
            month = _next(month)
    found = gaps.reporting_gaps(crop_records(spark, sf001)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_gaps_over_the_end_of_a_year(spark):
    rows = [("A", "X", 202210), (" a", "x", 202303), ("A", "X", 202303), ("B", "X", 202304), ("B", None, 202001), ("A", "X", 7), ("A", "X", None), ("A", "X", 202413)]
    found = gaps.reporting_gaps(spark.createDataFrame(rows, "department string, crop string, period int")).collect()
    assert set(map(tuple, found)) == {("A", "X", 202211, 202302, 4, False), ("A", "X", 202304, 202304, 1, True)}
    assert gaps.reporting_gaps(spark.createDataFrame([], "department string, crop string, period int")).count() == 0


def test_price_index(spark):
    rows = [("A", 2014, 10.0, 1.0), ("A", 2014, 30.0, 3.0), ("B", 2014, 100.0, 1.0), ("A", 2015, 1.0, 5.0), ("B", 2015, 7.0, 2.0), ("C", 2015, 9.0, 9.0),
            ("A", 2013, 2.0, 5.0), ("A", 2016, 0.0, 5.0), (None, 2014, 5.0, 5.0), ("A", None, 5.0, 5.0)]
    found = prices.crop_price_index(spark.createDataFrame(rows, "crop string, year int, production double, price double")).collect()
    # The basket: 40 of A at 2.5 and 100 of B at 1, for 100 each.
    assert [tuple(r) for r in found] == [(2013, 1, 200.0, 0.5), (2014, 2, 100.0, 1.0), (2015, 2, 200.0, 1.0)]


def test_twice_the_prices_double_the_index(accepted):
    dearer = accepted.withColumn("price", F.expr("IF(year = 2018, 2, 1) * price"))
    before, after = ({r.year: r.price_index for r in prices.crop_price_index(t).collect()} for t in (accepted, dearer))
    assert before[2014] == pytest.approx(100)
    assert after == pytest.approx(before | {2018: 2 * before[2018]})


def test_forecasts_follow_level_and_season(spark):
    # Made up: A grows in June only, B alike in all months, C since last year, D no longer.
    rows = [("A", y * 100 + 6, 120.0) for y in range(2015, 2020)] + [("B", y * 100 + m, 5.0) for y in range(2015, 2020) for m in range(1, 13)]
    rows += [("C", 201903, 24.0), ("D", 201001, 8.0), ("E", 202001, 1.0)]
    found = forecasts.forecast_production(spark.createDataFrame(rows, "crop string, period int, production double"), 2020).collect()
    expected = {("A", m): 120.0 if m == 6 else 0.0 for m in range(1, 13)}
    expected |= {(crop, m): value for crop, value in (("B", 5.0), ("C", 2.0), ("D", 0.0)) for m in range(1, 13)}
    assert {(r.crop, r.period - 202000): r.forecast for r in found} == pytest.approx(expected)


def test_forecasts_beat_last_year_and_know_only_history(accepted, scratch_dir):
    found = {(r.crop, r.period): r for r in forecast_job.forecast_job(accepted, scratch_dir).collect()}
    monthly = {(r.crop, r.period): r.production for r in forecasts.monthly_production(accepted).collect()}
    totals = defaultdict(float)
    for (crop, period), production in monthly.items():
        totals[crop] += production if period < 202301 else 0
    assert len(found) == 12 * len(totals.keys() & {c for c, p in monthly if p < 202301})
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 and r.actual_production == pytest.approx(monthly.get(k, 0)) for k, r in found.items())

    def error(forecast):
        return math.fsum(((forecast(k) - r.actual_production) / totals[k[0]]) ** 2 for k, r in found.items() if totals[k[0]])
    assert error(lambda k: found[k].forecast) <= 0.81 * error(lambda k: monthly.get((k[0], k[1] - 100), 0))

    later = forecasts.monthly_production(accepted.withColumn("production", F.expr("IF(period > 202300, 9, 1) * production")))
    assert {(r.crop, r.period): r.forecast for r in forecasts.forecast_production(later, 2023).collect()} == pytest.approx({k: r.forecast for k, r in found.items()})
    assert len([f for f in os.listdir(f"{scratch_dir}/forecasts") if f.endswith(".csv")]) == 1


def test_quality_of_a_small_table(spark, scratch_dir):
    # Made up: double entries that differ in a value, in a gap, or not at all.
    nan = math.nan
    rows = [(1, "a", 1.0, 5), (1, "a", 1.0, 5), (2, "b", nan, 5), (2, "b", None, 5), (3, "c", 2.0, 5), (3, "C", None, 5), (None, "d", 3.0, 5), (None, "e", 3.0, 5),
            (None, None, None, None), (None, None, nan, None), (4, "f", 1000.0, 6), (5, "f", 2.0, None)]
    table = spark.createDataFrame(rows, "id long, `the name` string, size double, same int")
    found = {(r.check, r.column_name): r.value for r in quality_job.dataset_quality(table, "id", scratch_dir).collect()}
    assert found == {
        ("completeness_pct", None): pytest.approx(100 * 34 / 48), ("duplicate_rows", None): 3,
        ("contradictions", "the name"): 1, ("contradictions", "size"): 1, ("contradictions", "same"): 0, ("outliers", "size"): 1, ("outliers", "same"): 1}
    review = spark.read.parquet(f"{scratch_dir}/contradictions").collect()
    assert sorted((r.id, r["the name"], r.differing_columns) for r in review) == [(3, "C", ["the name", "size"]), (3, "c", ["the name", "size"])]
    assert "generated_at" in spark.read.option("header", True).csv(f"{scratch_dir}/report").columns


def test_quality_equals_pandas(spark, sf001):
    survey = farm_survey(spark, sf001)
    table = survey.toPandas()
    assert quality.completeness(survey) == pytest.approx(100 * table.notna().to_numpy().mean())
    assert quality.duplicate_rows(survey) == table.duplicated().sum()
    numbers = table.select_dtypes("number").drop(columns="survey_id")
    low, high = numbers.quantile(0.25), numbers.quantile(0.75)
    far = ((numbers < low - 1.5 * (high - low)) | (numbers > high + 1.5 * (high - low))).sum()
    assert quality.outliers(survey, "survey_id") == far.to_dict()


def test_quality_of_an_empty_table(spark, scratch_dir):
    found = quality_job.dataset_quality(spark.createDataFrame([], "id long, size double"), "id", scratch_dir).collect()
    assert [tuple(r) for r in found] == [("completeness_pct", None, None), ("duplicate_rows", None, 0), ("contradictions", "size", 0), ("outliers", "size", 0)]


def test_the_best_tree_is_stored(spark, accepted, scratch_dir):
    found = model_selection_job.select_production_model(accepted, scratch_dir).collect()
    assert sorted((r.max_depth, r.uses_crop) for r in found) == [(d, c) for d in (5, 10, 15) for c in (False, True)]
    best = [r for r in found if r.chosen]
    assert len(best) == 1 and best[0].validation_mae == min(r.validation_mae for r in found)
    assert [r for r in found if r.test_mae is not None] == best and best[0].test_mae <= 0.8 * best[0].baseline_mae
    unseen = spark.createDataFrame([("NEVER GROWN", 5.0, 5.0, 5.0, 1.0), ("", 5.0, 5.0, 5.0, 1.0)], "crop string, sown double, harvested double, standing double, price double")
    assert all(r.prediction > 0 for r in PipelineModel.load(f"{scratch_dir}/model").transform(unseen).collect())


def test_test_rows_play_no_part_in_the_choice(spark, accepted, scratch_dir):
    is_test = train_test_split(accepted).where("NOT is_train").select("record_id", F.lit(50).alias("times"))
    changed = accepted.join(is_test, "record_id", "left").withColumn("production", F.coalesce("times", F.lit(1)) * F.col("production"))
    errors = [{(r.max_depth, r.uses_crop): (r.validation_mae, r.chosen) for r in model_selection_job.select_production_model(t, f"{scratch_dir}/{k}").collect()}
              for k, t in enumerate((accepted, changed))]
    assert [errors[0][k][1] for k in errors[0]] == [errors[1][k][1] for k in errors[0]]
    assert {k: v[0] for k, v in errors[0].items()} == pytest.approx({k: v[0] for k, v in errors[1].items()}, rel=0.02)
