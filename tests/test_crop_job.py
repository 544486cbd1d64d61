"""The crop analysis job from raw CSV files to its eleven outputs."""

from __future__ import annotations

import os
import threading

from croplens.plans import crop_job
from croplens.session import shared_root
from croplens.sources import landing
from croplens.sources.csv_folder import csv_scan
from croplens.sources.tables import crop_records, landing_files

ROW_LEVEL = {"correlation_extract", "mlp_predictions", "tree_predictions"}


def _csv_files(folder: str) -> list[str]:
    return [name for name in os.listdir(folder) if name.endswith(".csv")]


def test_landing_folder_to_eleven_outputs(spark, sf0001, scratch_dir):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(source)
    for row in landing_files(spark, sf0001).toLocalIterator():
        with open(os.path.join(source, os.path.basename(row.file_name)), "wb") as handle:
            handle.write(row.content)
    # left-overs of a stopped run are replaced
    os.makedirs(os.path.join(target, "yearly_trend"))
    with open(os.path.join(target, "yearly_trend", "part-old.csv"), "w") as handle:
        handle.write("year\n1\n")

    run = crop_job.analyze_landing_folder(spark, source, target)

    assert sorted(os.listdir(target)) == sorted(crop_job.OUTPUTS)
    for output, n_rows in run.outputs.collect():
        folder = os.path.join(target, output)
        assert csv_scan(spark, folder).count() == n_rows > 0, output
        assert output in ROW_LEVEL or len(_csv_files(folder)) == 1, output
    metrics = {r.metric: r.value for r in run.run_metrics.collect()}
    assert len(metrics) == 10 and metrics["mlp_accuracy"] >= 0.7
    records = landing.landed_crop_records(landing.csv_scan_any_encoding(landing.landing_folder(spark, source)))
    kept = records.where("sown IS NOT NULL AND harvested IS NOT NULL AND production >= 0 AND price >= 0").count()
    assert metrics["rows_processed"] == kept > 0
    work = os.path.join(shared_root(spark).removeprefix("file:"), "croplens")
    assert not [name for name in os.listdir(work) if name.startswith("crop-analysis")]


def test_landed_records_have_stable_keys(spark, sf0001):
    files = landing_files(spark, sf0001)
    keys = [r.record_id for r in landing.landed_crop_records(landing.csv_scan_any_encoding(files)).select("record_id").collect()]
    again = [r.record_id for r in landing.landed_crop_records(landing.csv_scan_any_encoding(files.repartition(3))).select("record_id").collect()]
    assert sorted(keys) == sorted(again) and len(set(keys)) == len(keys) == landing.crop_csv_load(files).count()


def test_large_csv_file_is_split(spark, scratch_dir):
    path = os.path.join(scratch_dir, "large.csv")
    with open(path, "w") as handle:
        handle.write("n,name\n" + "".join(f"{n},name {n}\n" for n in range(50_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        rows = csv_scan(spark, path, "n long, name string")
        assert rows.rdd.getNumPartitions() > 1
        assert rows.selectExpr("sum(n)", "count(distinct name)").first()[:] == (50_000 * 49_999 // 2, 50_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_models_are_trained_at_once(spark, sf0001, scratch_dir, monkeypatch):
    begun, together = threading.Event(), []
    tree, network = crop_job.learning_jobs.run_tree, crop_job.learning_jobs.run_mlp
    monkeypatch.setattr(crop_job.learning_jobs, "run_tree", lambda *given: begun.set() or tree(*given))
    monkeypatch.setattr(crop_job.learning_jobs, "run_mlp", lambda *given: together.append(begun.wait(60)) or network(*given))
    run = crop_job.crop_analysis(crop_records(spark, sf0001), os.path.join(scratch_dir, "out"))
    assert together == [True] and run.outputs.where("n_rows > 0").count() == len(crop_job.OUTPUTS)
