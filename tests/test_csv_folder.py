"""CSV folders of any header in two encodings, and landing files read as a stream."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date

from croplens.plans import crop_job
from croplens.sources import landing
from croplens.sources.csv_folder import csv_scan
from croplens.sources.tables import landing_files
from croplens.streaming import crop_stream


def _write(folder: str, name: str, text: str, encoding: str) -> None:
    with open(os.path.join(folder, name), "wb") as handle:
        handle.write(text.encode(encoding))


def test_types_and_encodings_are_found(spark, scratch_dir):
    header = "año,name,share,open,day,mixed,none\n"
    _write(scratch_dir, "a.csv", header + '1,Piña,1.5,true,2020-01-31,1,\n-,"a ""b"", c",2,,NA,x,\n', "latin-1")
    _write(scratch_dir, "b.csv", header + '9000000000, ñandú ,1E3,false,2021-02-28,2020-01-01,N/A\n,,,,,,\n', "utf-8")
    rows = csv_scan(spark, scratch_dir)
    assert rows.dtypes == [("año", "bigint"), ("name", "string"), ("share", "double"), ("open", "boolean"),
                           ("day", "date"), ("mixed", "string"), ("none", "string")]
    assert {tuple(r) for r in rows.collect()} == {
        (1, "Piña", 1.5, True, date(2020, 1, 31), "1", None), (None, 'a "b", c', 2.0, None, None, "x", None),
        (9_000_000_000, " ñandú ", 1000.0, False, date(2021, 2, 28), "2020-01-01", None), (None,) * 7}


def test_a_given_schema_replaces_the_search(spark, scratch_dir):
    _write(scratch_dir, "a.csv", "n,word\n1,ä\nx,b\n", "utf-8")
    rows = csv_scan(spark, scratch_dir, "n int, word string")
    assert rows.dtypes == [("n", "int"), ("word", "string")] and {tuple(r) for r in rows.collect()} == {(1, "ä"), (None, "b")}


def test_streamed_landing_files_equal_the_batch(spark, sf0001, scratch_dir):
    files = landing_files(spark, sf0001)
    source = os.path.join(scratch_dir, "files")
    result, checkpoint = crop_stream.run_folders(scratch_dir)
    for part in files.randomSplit([0.5, 0.5], 1):  # the second run goes on where the first stopped
        part.repartition(2).write.mode("append").parquet(source)
        crop_stream.stream_crop_csv_load(crop_stream.table_stream(spark, source, 1), result, checkpoint)
    streamed = spark.read.parquet(result)
    expected = landing.crop_csv_load(files)
    assert streamed.columns == expected.columns
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, expected.collect()))


def test_reports_of_raw_files_agree_on_production(spark, sf0001, scratch_dir):
    run = crop_job.analyze_landing_files(landing_files(spark, sf0001), scratch_dir)
    totals = {r.output: r.total_production for r in crop_job.production_totals(run, scratch_dir).collect()}
    same = [totals[name] for name in ("department_statistics", "yearly_trend", "crop_totals", "production_heatmap", "monthly_series")]
    assert len(totals) == 11 and totals["run_metrics"] is None and min(same) > 0 and max(same) - min(same) < 1e-6 * max(same)
