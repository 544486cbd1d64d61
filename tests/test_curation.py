"""Yields, the curated record table, growth by year, and scoring of later arrivals."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from datetime import datetime
from statistics import median, median_low

import pytest
from pyspark.sql import functions as F

from croplens.operators import reports, yields
from croplens.operators.names import canonical_name
from croplens.plans import curation_job, scoring_job
from croplens.sources.tables import crop_records

SCHEMA = ("record_id string, department string, province string, crop string, year int, period int, sown double, "
          "harvested double, production double, standing double, price double, loaded_at timestamp")


def _record(key, crop="PAPA", production=10.0, **other):
    row = {"record_id": key, "department": "ALTO", "province": None, "crop": crop, "year": 2020, "period": 202001, "sown": 1.0,
           "harvested": 1.0, "production": production, "standing": 1.0, "price": 1.0, "loaded_at": datetime(2020, 2, 1)} | other
    return tuple(row.values())


def test_yield_check_equals_plain_python(spark, sf001):
    # Made up for the test: every hundredth record's production is in the wrong unit.
    records = crop_records(spark, sf001).withColumn("production", F.expr("IF(crc32(record_id) % 100 = 0, 1000, 1) * production"))
    found = defaultdict(list)
    for r in {r.record_id: r for r in records.collect()}.values():
        crop = r.crop and canonical_name(r.crop)
        if crop and (r.harvested or 0) > 0 and (r.production or 0) > 0:
            found[crop].append((r.production / r.harvested, r.production))
    expected = {}
    for crop, rows in found.items():
        typical = median_low([y for y, _ in rows])
        far = [p for y, p in rows if y > 100 * typical]
        expected[crop] = (len(rows), typical, len(far), pytest.approx(math.fsum(far)))
    got = {r[0]: tuple(r[1:]) for r in yields.crop_yield_check(records).collect()}
    assert got == expected and sum(r[2] for r in got.values()) > 0


def test_typical_yield_of_ties_and_even_counts(spark):
    rows = [("A", v) for v in (3.0, 1.0, 4.0, 2.0)] + [("B", 5.0)] * 3 + [("B", 1e-9), ("B", 1e9)] + [("C", 7.5)]
    typical = yields.typical_yields(spark.createDataFrame(rows, "crop string, yield double"))
    assert dict(map(tuple, typical.collect())) == {"A": 2.0, "B": 5.0, "C": 7.5}


def test_records_are_accepted_or_set_aside(spark, scratch_dir):
    rows = [_record("1"), _record("1"), _record("2", " papa "), _record("3", production=5000.0), _record("4", production=-1.0),
            _record("5", price=math.nan), _record("6", production=None, price=-1.0), _record("7", crop=None, production=1e9),
            _record("8", harvested=0.0), _record("9", standing=math.nan, sown=-2.0)]
    records = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):  # a second run replaces the tables
        tables = curation_job.curate_records(records, scratch_dir)
    assert {r.record_id: r.problem for r in tables.quarantine.collect()} == {
        "3": "outlier", "4": "negative", "5": "incomplete", "6": "incomplete"}
    accepted = {r.record_id: r for r in tables.accepted.collect()}
    assert tables.accepted.count() == len(accepted)
    assert set(accepted) == {"1", "2", "7", "8", "9"} and accepted["2"].crop == "PAPA" and accepted["9"].standing is None
    assert [name for name in os.listdir(os.path.join(scratch_dir, "problems")) if name.endswith(".csv")]


def test_growth_compares_with_the_calendar_year_before(spark):
    rows = [("A", "X", 2018, 2.0), ("A", "X", 2019, 3.0), ("A", "X", 2019, 1.0), ("A", "X", 2021, 5.0), ("A", None, 2019, 0.0),
            ("A", None, 2020, 1.0), (None, "X", 2020, 4.0), (None, "X", 2021, 2.0), ("A", "X", None, 9.0)]
    got = reports.crop_year_over_year(spark.createDataFrame(rows, "department string, crop string, year int, production double"))
    assert {tuple(r) for r in got.collect()} == {
        ("A", "X", 2018, 2.0, None, None), ("A", "X", 2019, 4.0, 2.0, 2.0), ("A", "X", 2021, 5.0, None, None),
        ("A", None, 2019, 0.0, None, None), ("A", None, 2020, 1.0, 0.0, None), (None, "X", 2020, 4.0, None, None),
        (None, "X", 2021, 2.0, 4.0, 0.5)}


def test_stored_model_scores_later_arrivals(spark, sf001, scratch_dir):
    tables = curation_job.curate_records(crop_records(spark, sf001), os.path.join(scratch_dir, "tables"))
    model = os.path.join(scratch_dir, "model")
    scoring_job.train_production_model(tables.accepted, model)
    both = tables.accepted.unionByName(tables.quarantine)
    first, again = [{r.record_id: r for r in scoring_job.score_arrivals(both, model, os.path.join(scratch_dir, run)).collect()}
                    for run in ("first", "again")]
    assert first == again and any(r.production is None for r in first.values())

    usable = tables.accepted.where("sown > 0 AND harvested > 0 AND standing > 0 AND production > 0")
    known = [r.production for r in usable.where("loaded_at < '2022-01-01'").select("production").collect()]
    later = [r for r in usable.where("loaded_at >= '2022-01-01'").select("record_id", "production").collect()]
    assert all(min(known) <= r.prediction <= max(known) for r in first.values())
    error = sum(abs(first[r.record_id].prediction - r.production) for r in later)
    assert error <= 0.8 * sum(abs(median(known) - r.production) for r in later)
