"""Small crop tables built here, with values computed by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from croplens.operators import cleaning, counts, reports
from croplens.operators.learning import median_label, median_threshold

SCHEMA = ("record_id string, department string, province string, crop string, year int, period int, "
          "sown double, harvested double, production double, standing double, price double, "
          "loaded_at timestamp")
T0 = dt.datetime(2021, 1, 1)
NAN = float("nan")
# Made-up records: boundaries, NULLs, a NaN, zero and negative measures.
ROWS = [
    ("r01", "NORTH", "P", "RICE", 2020, 202001, 10.0, 10.0, 100.0, 5.0, 2.0, T0),
    ("r02", "NORTH", "P", "RICE", 2021, 202101, 10.0, 5.0, 300.0, 5.0, 4.0, T0),
    ("r03", "NORTH", "P", "LIMÓN", 2020, 202002, 2.0, 2.0, 10.0, 1.0, 1.0, T0),
    ("r04", "SOUTH", "P", "MANGO", 2020, 202001, 0.0, 4.0, 40.0, 2.0, 3.0, T0),
    ("r05", "SOUTH", "P", "MANGO", 2021, 202112, 2.0, 0.0, 120.0, None, 0.0, T0),
    ("r06", "SOUTH", "P", "PIÑA", 2021, 202112, -1.0, 1.0, 0.0, 1.0, 5.0, T0),
    ("r07", "SOUTH", "P", None, 2021, 202112, 1.0, 1.0, 20.0, 1.0, 2.0, T0),
    ("r08", "SOUTH", "P", "CANE", 2020, 202003, 1.0, 1.0, 50.0, 0.0, 1.0, T0),
    ("r09", "NORTH", "P", "RICE", 2020, 202001, None, 1.0, 5.0, 1.0, 1.0, T0),
    ("r10", "NORTH", "P", "RICE", 2020, 202001, 1.0, 1.0, -5.0, 1.0, 1.0, T0),
    ("r11", "NORTH", "P", "RICE", 2020, 202001, 1.0, 1.0, 5.0, 1.0, None, T0),
    ("r12", "NORTH", "P", "RICE", 2020, 202001, 1.0, 1.0, NAN, 1.0, 1.0, T0),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def clean(raw):
    return cleaning.clean_crops(raw)


def test_clean(clean):
    rows = {r.record_id: r for r in clean.collect()}
    assert sorted(rows) == [f"r0{i}" for i in range(1, 9)]
    assert rows["r04"].sowing_efficiency == 0.0 and rows["r06"].sowing_efficiency == 0.0
    assert rows["r01"].production_tier == "Media" and rows["r03"].production_tier == "Baja"
    assert rows["r05"].harvest_efficiency == 0.0 and rows["r06"].revenue == 0.0


def test_clean_is_idempotent(clean):
    again = cleaning.clean_crops(clean.drop("sowing_efficiency", "harvest_efficiency", "revenue",
                                            "production_tier"))
    assert sorted(again.collect()) == sorted(clean.collect())


def test_department_year(clean):
    got = {(r.department, r.year): (r.total_production, r.avg_price, r.n_records, r.n_crops)
           for r in reports.department_year_production(clean).collect()}
    assert got == {("NORTH", 2020): (110.0, 1.5, 2, 2), ("NORTH", 2021): (300.0, 4.0, 1, 1),
                   ("SOUTH", 2020): (90.0, 2.0, 2, 2), ("SOUTH", 2021): (140.0, 1.0, 1, 1)}


def test_department_summary(clean):
    got = [tuple(r) for r in reports.department_production_summary(clean).collect()]
    assert got == [("NORTH", 205.0, 300.0, 110.0, 2.75, 3), ("SOUTH", 115.0, 140.0, 90.0, 1.5, 3)]


def test_efficiency_report(clean):
    got = {r.crop: r for r in reports.crop_efficiency_report(clean).collect()}
    assert (got["MANGO"].avg_efficiency, got["MANGO"].efficiency_tier, got["MANGO"].efficiency_percentile) \
        == (60.0, "Muy Eficiente", 100.0)
    assert (got["CANE"].efficiency_tier, got["CANE"].efficiency_percentile) == ("Eficiente", 75.0)
    assert got["RICE"].efficiency_percentile == got[None].efficiency_percentile == 25.0
    assert got["RICE"].efficiency_tier == "Poco Eficiente"
    assert (got["LIMÓN"].efficiency_tier, got["LIMÓN"].efficiency_percentile) == ("Ineficiente", 0.0)
    assert got["RICE"].stddev_efficiency == pytest.approx(14.142136, abs=1e-6)
    assert got["MANGO"].stddev_efficiency is None


def test_monthly_series(clean):
    got = {r.month_key: (r.total_production, r.n_records) for r in reports.monthly_series(clean).collect()}
    assert got == {"202001": (140.0, 2), "202002": (10.0, 1), "202003": (50.0, 1),
                   "202101": (300.0, 1), "202112": (140.0, 3)}


def test_dataset_counts(raw):
    row = counts.dataset_counts(raw).first()
    assert tuple(row) == (12, 8, 4, 2, 6)


def test_learning_rows_and_median(clean):
    ml = cleaning.ml_rows(clean)
    assert sorted(r.record_id for r in ml.collect()) == ["r01", "r02", "r03", "r07"]
    extract = cleaning.correlation_extract(clean)
    assert extract.count() == 5
    threshold = median_threshold(ml, "production")
    assert threshold == 20.0
    labels = {r.record_id: r.label for r in median_label(ml, "production", threshold).collect()}
    assert labels == {"r01": 1.0, "r02": 1.0, "r03": 0.0, "r07": 0.0}


def test_month_key_short_period(spark):
    from croplens.functions.crop import month_key
    df = spark.createDataFrame([(2019, 201907), (2019, 7), (2020, 201912), (None, 201901), (2019, None)],
                               "year int, period int")
    assert [r[0] for r in df.select(month_key()).collect()] == ["201907", "201900", "202012", None, None]
