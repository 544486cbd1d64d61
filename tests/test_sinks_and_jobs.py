"""Written outputs: CSV round trips, publication folders, the stored profile report."""

from __future__ import annotations

import os

from croplens.operators import cleaning
from croplens.plans import survey_job
from croplens.plans.on_tables import REPORT_SCHEMA
from croplens.sources import landing
from croplens.sources.sinks import read_csv, write_report_csv, write_rows_csv
from croplens.sources.tables import farm_survey
from tests import landing_reference as ref
from tests.compare import assert_same_rows


def test_report_round_trip_keeps_text(spark, scratch_dir):
    rows = [(" SUR ", 1.5, 2.0, 1.0, 0.25, 3), ("PIÑA, \"Ñ\"", 1e-300, 1e300, -0.0, None, 0),
            ("", 2.0, 2.0, 2.0, 2.0, 1), (None, 0.1 + 0.2, 1.0, 1.0, 1.0, 7), ("\tRÍO\t", 3.0, 3.0, 3.0, 3.0, 2)]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    path = os.path.join(scratch_dir, "report")
    assert write_report_csv(df, path) == 5
    assert write_report_csv(df.limit(2), path) == 2  # a second write replaces the folder
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    write_report_csv(df, path)
    assert_same_rows(read_csv(spark, path, REPORT_SCHEMA).collect(), rows, "round trip")


def test_row_level_output_is_parallel(spark, scratch_dir):
    df = spark.range(1000).repartition(4).selectExpr("CAST(id AS DOUBLE) AS x")
    path = os.path.join(scratch_dir, "rows")
    assert write_rows_csv(df, path) == 1000
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 4
    assert read_csv(spark, path, "x double").count() == 1000


def test_publish_clean_dataset(spark, sf001, scratch_dir):
    survey = farm_survey(spark, sf001)
    counts = survey_job.publish_clean_dataset(survey, scratch_dir, "farm_survey").first()
    assert counts.rows_before == survey.count()
    assert counts.rows_after == cleaning.drop_empty_rows(survey).count()
    processed = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "processed", "farm_survey"))
    raw = spark.read.option("header", "true").csv(os.path.join(scratch_dir, "raw", "farm_survey"))
    assert processed.count() == counts.rows_after and raw.count() == counts.rows_before
    assert processed.filter("district IS NULL OR producer_type IS NULL").count() == 0


def test_profile_report_is_stored_with_time(spark, sf001, scratch_dir):
    items = survey_job.survey_profile(farm_survey(spark, sf001), scratch_dir, "farm_survey")
    stored = [r.value for r in spark.read.text(os.path.join(scratch_dir, "profile", "report")).collect()]
    assert stored[0] == "profile of farm_survey" and stored[1].startswith("generated_at: ")
    assert {r.item for r in items.collect()} == {
        "n_rows", "n_columns", "n_numeric", "n_categorical", "n_other", "numeric_columns",
        "categorical_columns", "other_columns", "total_missing"}
    assert os.path.isdir(os.path.join(scratch_dir, "profile", "numeric_summary"))


def test_landing_folder_reads_files_from_disk(spark, scratch_dir):
    # made-up files for the test, one UTF-8 with a BOM and one Latin-1
    files = {"x.csv": b"\xef\xbb\xbfA,B\nPI\xc3\x91A,1\n", "y.csv": b"A,B\r\nLIM\xd3N,2\r\n"}
    for name, content in files.items():
        with open(os.path.join(scratch_dir, name), "wb") as handle:
            handle.write(content)
    got = landing.file_manifest(landing.landing_folder(spark, scratch_dir)).collect()
    by_name = {os.path.basename(r.file_name): r for r in got}
    for name, content in files.items():
        expected = ref.manifest_row(name, None, content)
        row = by_name[name]
        assert (row.n_bytes, row.n_lines, row.encoding, row.header) == expected[1:2] + expected[3:]
