"""Canonical names, late arrivals, monthly totals, and edge cases of counts and numbers."""

from __future__ import annotations

from datetime import datetime

import pytest

from croplens.operators import arrivals, cleaning, names, profiling, reports
from croplens.operators.counts import dataset_counts
from croplens.sources import landing
from croplens.sources.tables import crop_records
from croplens.streaming import crop_stream


def test_canonical_names(spark):
    rows = [("1", " ri\u0301o  claro\u00a0", "PAPA"), ("2", "R\u00cdO\tCLARO", "PAP\u00c1"), ("3", None, " \u2003\t")]
    found = names.canonical_names(spark.createDataFrame(rows, "record_id string, department string, crop string")).collect()
    assert sorted(map(tuple, found)) == [("1", "R\u00cdO CLARO", "PAPA"), ("2", "R\u00cdO CLARO", "PAP\u00c1"), ("3", None, None)]


def test_late_records(spark):
    rows = [("a", datetime(2020, 2, 3), 201911), ("b", datetime(2020, 2, 29, 23), 201908), ("b", datetime(2020, 2, 29, 23), 201908),
            ("c", datetime(2020, 2, 1), 201802), ("d", datetime(2020, 2, 1), 7), ("e", datetime(2020, 2, 1), 201913), ("f", datetime(2020, 3, 1), None)]
    found = arrivals.late_record_report(spark.createDataFrame(rows, "record_id string, loaded_at timestamp, period int")).collect()
    assert [tuple(r) for r in found] == [(202002, 5, 2, 2, 15.0, 24), (202003, 1, 1, 0, None, None)]


def test_months_add_up_to_the_monthly_series(spark, sf001):
    clean = cleaning.clean_crops(crop_records(spark, sf001))
    by_month = {r[0]: r[1] for r in reports.department_month_production(clean).groupBy("month_key").sum("total_production").collect()}
    assert by_month == pytest.approx({r.month_key: r.total_production for r in reports.monthly_series(clean).collect()})


def test_empty_tables_have_counts_of_zero(spark, sf001):
    none = crop_records(spark, sf001).limit(0)
    assert [tuple(r) for r in dataset_counts(none).collect()] == [(0, 0, 0, 0, 0)]
    assert [tuple(r) for r in profiling.categorical_cardinality(none).collect()] == [(c, 0, 0) for c in ("record_id", "department", "province", "crop")]


def test_only_decimal_numbers_are_numbers(spark):
    # Made up: a landing file with fields that a plain cast would take for numbers.
    content = ",".join(landing.LANDING_HEADER) + "\nA,B,C,2020,202001,12d,NaN,Infinity,1.5e1,-2\n"
    table = spark.createDataFrame([(1, "f.csv", datetime(2020, 1, 1), bytearray(content.encode()))], "file_id long, file_name string, modified_at timestamp, content binary")
    assert tuple(landing.crop_csv_load(table).first())[4:] == (2020, 202001, None, None, None, 15.0, -2.0)


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_one_file_and_folders(spark, sf001, scratch_dir, files):
    table = crop_records(spark, sf001)
    path = f"{scratch_dir}/crop_records.parquet"
    if files == 1:
        path = f"{sf001}/crop_records.parquet"
    else:
        table.repartition(files).write.parquet(path)
    crop_stream.stream_monthly_series(crop_stream.table_stream(spark, path, 1), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    found = {r.month_key: (r.n_records, pytest.approx(r.total_production)) for r in spark.read.parquet(f"{scratch_dir}/out").collect()}
    assert {r.month_key: (r.n_records, r.total_production) for r in reports.monthly_series(cleaning.clean_crops(table)).collect()} == found
