"""The crop analysis job: load, clean once, write every report, extract and model.

The clean table is written once as Parquet in a folder that the job removes at its
end, and every output reads that table, so the raw records are scanned and cleaned a single time and each
report reads only the columns it needs.  Reports (one row per department, crop,
year or month) are written as one CSV file each; row-level outputs (the correlation
extract and the predictions) are written by all tasks in parallel.  Each output
folder is replaced, so rerunning the job after a stop leaves complete outputs.
"""

from __future__ import annotations

import logging
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from croplens.operators import cleaning, reports
from croplens.plans import learning_jobs
from croplens.session import join_path, work_folder
from croplens.sources.csv_lines import csv_files
from croplens.sources.landing import LANDING_HEADER, csv_scan_any_encoding, landed_crop_records
from croplens.sources.sinks import CSV_READ_OPTIONS, read_csv, stage_table, write_report_csv, write_rows_csv

log = logging.getLogger(__name__)

# Output folders in the order the job writes them.
OUTPUTS = (
    "department_production_summary",
    "crop_efficiency_report",
    "mlp_predictions",
    "tree_predictions",
    "department_statistics",
    "yearly_trend",
    "crop_totals",
    "run_metrics",
    "production_heatmap",
    "correlation_extract",
    "monthly_series",
)
BI_EXTRACTS = ("production_heatmap", "correlation_extract", "monthly_series")


@dataclass
class CropRun:
    outputs: DataFrame
    run_metrics: DataFrame
    written: dict[str, int] = field(default_factory=dict)


def stage_clean(raw: DataFrame, work_dir: str) -> tuple[DataFrame, int]:
    """Cleans the raw table once into a Parquet table; returns it and its row count
    (counted while writing).  Columns that no output reads are left out."""
    obs = Observation("clean")
    clean = cleaning.clean_crops(raw).drop("province", "loaded_at").observe(obs, F.count(F.lit(1)).alias("rows"))
    staged = stage_table(clean, join_path(work_dir, "clean"))
    return staged, int(obs.get["rows"])


def write_bi_extracts(clean: DataFrame, output_root: str) -> dict[str, int]:
    """The heat map and monthly series as single-file reports, the correlation
    extract as parallel row-level CSV."""
    return {
        "production_heatmap": write_report_csv(
            reports.production_heatmap(clean), join_path(output_root, "production_heatmap")),
        "correlation_extract": write_rows_csv(
            cleaning.correlation_extract(clean), join_path(output_root, "correlation_extract")),
        "monthly_series": write_report_csv(
            reports.monthly_series(clean), join_path(output_root, "monthly_series")),
    }


def _show(df: DataFrame, n: int, label: str) -> None:
    for row in df.limit(n).collect():
        log.info("%s: %s", label, row)


def _timed(step):
    started = time.perf_counter()
    result = step()
    return result, time.perf_counter() - started


def _report(df: DataFrame, path: str, preview: int = 0, label: str = "") -> int:
    written = write_report_csv(df, path)
    if preview:
        _show(read_csv(df.sparkSession, path, df.schema), preview, label)
    return written


def analyze_landing_folder(spark: SparkSession, input_path: str, output_root: str) -> CropRun:
    """The whole job from raw files to reports: reads the CSV files under ``input_path``,
    in UTF-8 or Latin-1, large ones by several tasks, and writes the eleven outputs under
    ``output_root``."""
    with work_folder(spark, "crop-lines") as work_dir:
        return _analyze_text(csv_files(spark, input_path, work_dir, LANDING_HEADER), output_root)


def analyze_landing_files(landing: DataFrame, output_root: str) -> CropRun:
    """The same for a table of landing files."""
    return _analyze_text(csv_scan_any_encoding(landing), output_root)


def _analyze_text(text: DataFrame, output_root: str) -> CropRun:
    """Fields that should be numbers but aren't are read as missing, and their count is logged."""
    fields = Observation("landing")
    run = crop_analysis(landed_crop_records(text, fields), output_root)
    log.info("%s of %s lines' numbers are unreadable", fields.get["unreadable_numbers"], fields.get["rows"])
    return run


def production_totals(run: CropRun, output_root: str) -> DataFrame:
    """The run's outputs with the total production that each written one holds, to check
    that the reports agree; NULL for outputs without production totals."""
    spark, rows = run.outputs.sparkSession, []
    for name, n_rows in run.written.items():
        column = "production" if name == "correlation_extract" else "total_production"
        written = spark.read.options(**CSV_READ_OPTIONS).csv(join_path(output_root, name))
        total = written.agg(F.sum(F.col(column).cast("double"))).first()[0] if column in written.columns else None
        rows.append((name, n_rows, total))
    return spark.createDataFrame(rows, "output string, n_rows bigint, total_production double")


def crop_analysis(raw: DataFrame, output_root: str, concurrent_reports: int = 4) -> CropRun:
    """Runs the whole job; returns one row per written output with its row count.

    After the clean table is staged, the five reports are independent Spark jobs:
    they and the regression tree are submitted from ``concurrent_reports`` driver
    threads while the network trains, so their stages fill cores that its passes
    leave idle."""
    with work_folder(raw.sparkSession, "crop-analysis") as work_dir:
        return _write_outputs(raw, output_root, work_dir, concurrent_reports)


def _write_outputs(raw: DataFrame, output_root: str, work_dir: str, concurrent_reports: int) -> CropRun:
    spark = raw.sparkSession
    out = {name: join_path(output_root, name) for name in OUTPUTS}
    written: dict[str, int] = {}
    started = time.perf_counter()

    clean, rows_processed = stage_clean(raw, work_dir)
    report_steps = {
        "department_production_summary": lambda: _report(
            reports.department_production_summary(clean), out["department_production_summary"],
            10, "department summary"),
        "crop_efficiency_report": lambda: _report(
            reports.crop_efficiency_report(clean), out["crop_efficiency_report"], 15, "crop efficiency"),
        "department_statistics": lambda: _report(
            reports.department_statistics(clean), out["department_statistics"]),
        "yearly_trend": lambda: _report(reports.yearly_trend(clean), out["yearly_trend"], 20, "yearly trend"),
        "crop_totals": lambda: _report(reports.crop_totals(clean), out["crop_totals"]),
    }
    with ThreadPoolExecutor(max_workers=max(1, concurrent_reports)) as pool:
        pending = {name: pool.submit(_timed, step) for name, step in report_steps.items()}
        rows = stage_table(cleaning.ml_rows(clean), join_path(work_dir, "learning_rows"))
        training = pool.submit(learning_jobs.run_tree, rows, out["tree_predictions"])
        mlp = learning_jobs.run_mlp(rows, out["mlp_predictions"])
        tree = training.result()
        finished = {name: future.result() for name, future in pending.items()}
    for name, (count, _) in finished.items():
        written[name] = count
    written["mlp_predictions"] = mlp.n_predictions
    written["tree_predictions"] = tree.n_predictions
    total_seconds = time.perf_counter() - started

    mlp_scores = {r.metric: r.value for r in mlp.metrics.collect()}
    tree_scores = {r.metric: r.value for r in tree.metrics.collect()}
    log.info("mlp weighted recall %s, tree mae %s", mlp_scores["weighted_recall"], tree_scores["mae"])
    metric_rows = [
        ("total_seconds", total_seconds),
        ("department_summary_seconds", finished["department_production_summary"][1]),
        ("crop_efficiency_seconds", finished["crop_efficiency_report"][1]),
        ("mlp_seconds", mlp.seconds),
        ("tree_seconds", tree.seconds),
        ("rows_processed", float(rows_processed)),
        ("mlp_accuracy", mlp_scores["accuracy"]),
        ("mlp_f1", mlp_scores["f1"]),
        ("tree_rmse", tree_scores["rmse"]),
        ("tree_r2", tree_scores["r2"]),
    ]
    run_metrics = spark.createDataFrame(metric_rows, "metric string, value double")
    written["run_metrics"] = write_report_csv(run_metrics, out["run_metrics"])

    written.update(write_bi_extracts(clean, output_root))
    outputs = spark.createDataFrame([(name, written[name]) for name in OUTPUTS], "output string, n_rows bigint")
    return CropRun(outputs, run_metrics, written)


def bi_extracts(raw: DataFrame, output_root: str) -> DataFrame:
    """Writes the three BI extracts; one row per extract with its row count.  Each reads
    the few columns it needs from the raw table."""
    written = write_bi_extracts(cleaning.clean_crops(raw), output_root)
    return raw.sparkSession.createDataFrame(
        [(name, written[name]) for name in BI_EXTRACTS], "extract string, n_rows bigint")
