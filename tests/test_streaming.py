"""Streaming reports equal the batch ones, also across a stop and restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from croplens.operators import cleaning, reports
from croplens.streaming import crop_stream
from croplens.sources.tables import crop_records, table_path
from tests.compare import assert_same_rows


def _deliver(raw, folder: str, parts: range, n_parts: int) -> None:
    """Writes the records of the given arrival slices as one Parquet file each."""
    os.makedirs(folder, exist_ok=True)
    ranked = raw.withColumn("slice", F.ntile(n_parts).over(Window.orderBy("loaded_at", "record_id")))
    for p in parts:
        table = ranked.filter(F.col("slice") == p + 1).drop("slice").toArrow()
        pq.write_table(table, os.path.join(folder, f"delivery_{p:02d}.parquet"))


def test_restart_neither_loses_nor_double_counts(spark, sf001, scratch_dir):
    raw = crop_records(spark, sf001)
    source = os.path.join(scratch_dir, "source")
    root = os.path.join(scratch_dir, "out")
    clean_out, clean_ck = os.path.join(root, "clean"), os.path.join(root, "clean_ck")
    month_out, month_ck = os.path.join(root, "month"), os.path.join(root, "month_ck")
    dy_out, dy_ck = os.path.join(root, "dy"), os.path.join(root, "dy_ck")

    def run_all():
        stream = crop_stream.record_stream(spark, source, pattern="*.parquet", max_files_per_trigger=1)
        crop_stream.stream_clean_records(stream, clean_out, clean_ck)
        crop_stream.stream_monthly_series(stream, month_out, month_ck)
        crop_stream.stream_department_year_production(stream, dy_out, dy_ck)

    _deliver(raw, source, range(0, 2), 4)
    run_all()  # first run sees half of the deliveries, then stops
    _deliver(raw, source, range(2, 4), 4)
    run_all()  # restart from the checkpoints with the rest
    run_all()  # a rerun with nothing new changes nothing

    clean = cleaning.clean_crops(raw)
    assert_same_rows(spark.read.parquet(clean_out).collect(), clean.collect(), "clean")
    assert_same_rows(spark.read.parquet(month_out).collect(), reports.monthly_series(clean).collect(), "month")
    assert_same_rows(spark.read.parquet(dy_out).collect(),
                     reports.department_year_production(clean).collect(), "department_year")


@pytest.mark.parametrize(("run", "shuffles"), [(crop_stream.stream_monthly_series, 1), (crop_stream.stream_department_year_production, 2)])
def test_one_task_sorts_the_result_once(spark, sf0001, scratch_dir, run, shuffles):
    """Only the aggregations run in many tasks, and each of them once."""
    query = run(crop_stream.table_stream(spark, table_path(sf0001, "crop_records")), *crop_stream.run_folders(scratch_dir))
    tracker, many = spark.sparkContext.statusTracker(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    stages = {k for job in tracker.getJobIdsForGroup(str(query.runId)) for k in tracker.getJobInfo(job).stageIds}
    finished = [info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info]
    assert finished.count(many) == shuffles * len(query.recentProgress)
