"""Entry points that run one operator over the stored tables.

Each function takes a session and the folder holding the Parquet tables and returns
a lazy DataFrame; nothing is collected.  Jobs that write files put them in a new
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from croplens.functions.crop import efficiency_tier as efficiency_tier_col
from croplens.functions.crop import month_key as month_key_col
from croplens.functions.crop import sowing_efficiency as sowing_efficiency_col
from croplens.operators import arrivals, cleaning, correlation, counts, gaps, learning, names, prices, profiling, reports, yields
from croplens.plans import (
    crop_job,
    curation_job,
    forecast_job,
    learning_jobs,
    model_selection_job,
    quality_job,
    scoring_job,
    survey_job,
)
from croplens.session import join_path, new_run_folder, work_folder
from croplens.sources import landing
from croplens.streaming import crop_stream
from croplens.sources.sinks import read_csv, stage_table, write_report_csv, write_rows_csv
from croplens.sources.tables import crop_records, farm_survey, landing_files, table_path

log = logging.getLogger(__name__)


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_crops(crop_records(spark, data_dir))


# ------------------------------------------------------------ per record


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(crop_records(spark, data_dir))


def drop_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_negative(crop_records(spark, data_dir))


def sowing_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_sowing_efficiency(crop_records(spark, data_dir)).select(
        "record_id", "sown", "production", "sowing_efficiency")


def harvest_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_harvest_efficiency(crop_records(spark, data_dir)).select(
        "record_id", "harvested", "production", "harvest_efficiency")


def revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_revenue(crop_records(spark, data_dir)).select(
        "record_id", "production", "price", "revenue")


def production_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.with_production_tier(crop_records(spark, data_dir)).select(
        "record_id", "production", "production_tier")


def efficiency_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    measured = cleaning.measures_nan_as_null(crop_records(spark, data_dir))
    return measured.select(
        "record_id", sowing_efficiency_col().alias("sowing_efficiency")
    ).withColumn("efficiency_tier", efficiency_tier_col("sowing_efficiency"))


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_records(spark, data_dir).select(
        "record_id", "year", "period", month_key_col().alias("month_key"))


def clean_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def efficiency_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.efficiency_rows(_clean(spark, data_dir))


def ml_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ml_rows(_clean(spark, data_dir))


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.dataset_counts(crop_records(spark, data_dir))


# ------------------------------------------------------------ reports


def department_year_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_year_production(_clean(spark, data_dir))


def department_production_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_production_summary(_clean(spark, data_dir))


def crop_efficiency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crop_efficiency_stats(_clean(spark, data_dir))


def crop_efficiency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crop_efficiency_report(_clean(spark, data_dir))


def efficiency_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = reports.crop_efficiency_stats(_clean(spark, data_dir)).select("crop", "avg_efficiency")
    return reports.efficiency_percentile(stats)


def department_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_statistics(_clean(spark, data_dir))


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_trend(_clean(spark, data_dir))


def crop_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crop_totals(_clean(spark, data_dir))


def production_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.production_heatmap(_clean(spark, data_dir))


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_series(_clean(spark, data_dir))


def production_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.production_rank(reports.department_year_production(_clean(spark, data_dir)))


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k(department_production_summary(spark, data_dir), 10,
                         F.desc("avg_annual_production"), F.asc_nulls_first("department"))


def top_efficient_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k(crop_efficiency_report(spark, data_dir), 15,
                         F.desc("avg_efficiency"), F.asc_nulls_first("crop"))


def top_department_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k(department_statistics(spark, data_dir), 10,
                         F.desc("total_production"), F.asc_nulls_first("department"))


def top_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_k(crop_totals(spark, data_dir), 15,
                         F.desc("total_production"), F.asc_nulls_first("crop"))


def yearly_trend_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(yearly_trend(spark, data_dir), 20, F.asc_nulls_first("year"))


# ------------------------------------------------------------ profiling and repair


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return farm_survey(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(_survey(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_roles(_survey(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.missing_values(_survey(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(_survey(spark, data_dir), exact=True)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(_survey(spark, data_dir), exact=False)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_table(_survey(spark, data_dir))


def categorical_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.categorical_cardinality(_survey(spark, data_dir))


def category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.category_values(_survey(spark, data_dir))


def continuous_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.continuous_ranges(_survey(spark, data_dir))


def ml_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.ml_readiness(_survey(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = join_path(new_run_folder(spark, "profile_report"), "profile")
    return profiling.profile_report(_survey(spark, data_dir), "farm_survey", report)


def grouped_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farm area (mean, spread) and income (total) per district."""
    return reports.grouped_metrics(_survey(spark, data_dir), "district", "area_ha", "income")


def drop_empty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_empty_rows(_survey(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_mean(_survey(spark, data_dir))


def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.impute_unknown(_survey(spark, data_dir))


# ------------------------------------------------------------ names and arrivals


def canonical_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.canonical_names(crop_records(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrivals.late_record_report(crop_records(spark, data_dir))


def department_month_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Written as one CSV file and read back, as a BI tool would get it."""
    path = join_path(new_run_folder(spark, "report_csv"), "department_month_production")
    write_report_csv(reports.department_month_production(_clean(spark, data_dir)), path)
    return read_csv(spark, path, "department string, month_key string, total_production double")


def crop_yield_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return yields.crop_yield_check(crop_records(spark, data_dir))


def _curated(spark: SparkSession, data_dir: str) -> curation_job.Curated:
    return curation_job.curate_records(crop_records(spark, data_dir), new_run_folder(spark, "curated"))


def crop_curation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record once, accepted or with its problem."""
    tables = _curated(spark, data_dir)
    return tables.accepted.unionByName(tables.quarantine)


def crop_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.crop_year_over_year(_curated(spark, data_dir).accepted)


def production_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for records that arrived since the model was trained."""
    run = new_run_folder(spark, "production-scoring")
    tables = _curated(spark, data_dir)
    scoring_job.train_production_model(tables.accepted, join_path(run, "model"))
    return scoring_job.score_arrivals(tables.accepted.unionByName(tables.quarantine), join_path(run, "model"),
                                      join_path(run, "predictions"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return gaps.reporting_gaps(crop_records(spark, data_dir))


def crop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.crop_price_index(_curated(spark, data_dir).accepted)


def production_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for each crop and month, beside what was produced."""
    return forecast_job.forecast_job(_curated(spark, data_dir).accepted, new_run_folder(spark, "production-forecast"))


def production_model_selection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The candidates' errors and which one was stored."""
    return model_selection_job.select_production_model(_curated(spark, data_dir).accepted, new_run_folder(spark, "model-selection"))


def dataset_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of the farm survey."""
    return quality_job.dataset_quality(farm_survey(spark, data_dir), "survey_id", new_run_folder(spark, "dataset-quality"))


# ------------------------------------------------------------ landing files


def landing_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_manifest(landing_files(spark, data_dir))


def file_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.file_head_tail(landing_files(spark, data_dir))


def csv_scan_any_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.csv_scan_any_encoding(landing_files(spark, data_dir))


def crop_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    seen = Observation("landing")
    path = join_path(new_run_folder(spark, "crop_csv_load"), "records")
    loaded = stage_table(landing.crop_csv_load(landing_files(spark, data_dir), seen), path)
    log.info("%s unreadable numbers in %s lines", seen.get["unreadable_numbers"], seen.get["rows"])
    return loaded


# ------------------------------------------------------------ learning


def _learning(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ml_rows(_clean(spark, data_dir))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.assemble_features(_learning(spark, data_dir)).select("record_id", "features")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.standardize(_learning(spark, data_dir)).select(
        "record_id", *learning.scaled_names())


def median_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    with work_folder(spark, "median") as work_dir:  # the search reads this one column again and again
        values = stage_table(_learning(spark, data_dir).select("production"), join_path(work_dir, "production"))
        return spark.createDataFrame([(learning.median_threshold(values, "production"),)], "median double")


def approx_median_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    value = learning.median_threshold(_learning(spark, data_dir), "production", relative_error=0.01)
    return spark.createDataFrame([(value,)], "median double")


def median_label(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _learning(spark, data_dir)
    threshold = learning.median_threshold(rows, "production")
    return learning.median_label(rows, "production", threshold).select("record_id", "production", "label")


def regression_label(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = learning.standardize(_learning(spark, data_dir))
    return learning.regression_label(scaled, "production").select(
        "record_id", *learning.scaled_names(), "label")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.train_test_split(_learning(spark, data_dir)).select("record_id", "bucket", "is_train")


def mlp_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_run_folder(spark, "mlp_classifier")
    rows = learning_jobs.learning_rows(crop_records(spark, data_dir), work)
    split, _ = learning_jobs.classification_inputs(rows)
    _, scored = learning.mlp_classifier(split.filter("is_train"), split.filter(~F.col("is_train")))
    return scored.select("record_id", "label", "prediction")


def _fitted_tree(spark: SparkSession, data_dir: str):
    work = new_run_folder(spark, "tree_regressor")
    rows = learning_jobs.learning_rows(crop_records(spark, data_dir), work)
    split = learning_jobs.regression_inputs(rows)
    return learning.tree_regressor(split.filter("is_train"), split.filter(~F.col("is_train")))


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    _, scored = _fitted_tree(spark, data_dir)
    return scored.select("record_id", "label", "prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = _fitted_tree(spark, data_dir)
    return learning.feature_importances(spark, model)


def mlp_classification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "mlp_classification_job")
    return learning_jobs.mlp_classification_job(
        crop_records(spark, data_dir), join_path(run, "mlp_predictions"), join_path(run, "_work")).metrics


def tree_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_folder(spark, "tree_regression_job")
    return learning_jobs.tree_regression_job(
        crop_records(spark, data_dir), join_path(run, "tree_predictions"), join_path(run, "_work")).metrics


# ------------------------------------------------------------ whole jobs


def crop_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_job.crop_analysis(crop_records(spark, data_dir), new_run_folder(spark, "crop_analysis")).outputs


def csv_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crop job from raw CSV files, with the production total of each output."""
    target = new_run_folder(spark, "csv_analysis")
    return crop_job.production_totals(crop_job.analyze_landing_files(landing_files(spark, data_dir), target), target)


def crop_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_job.crop_analysis(crop_records(spark, data_dir), new_run_folder(spark, "crop_analysis")).run_metrics


def bi_extracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_job.bi_extracts(crop_records(spark, data_dir), new_run_folder(spark, "bi_extracts"))


def correlation_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract, written as parallel CSV and read back from the written folder."""
    path = join_path(new_run_folder(spark, "correlation_extract"), "correlation_extract")
    write_rows_csv(cleaning.correlation_extract(_clean(spark, data_dir)), path)
    return read_csv(spark, path, CORRELATION_EXTRACT_SCHEMA)


CORRELATION_EXTRACT_SCHEMA = ("sown double, harvested double, production double, standing double, "
                              "price double, sowing_efficiency double")


def crop_measure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.pairwise_correlation(
        cleaning.correlation_extract(_clean(spark, data_dir)), complete_rows=True)


REPORT_SCHEMA = ("department string, avg_annual_production double, max_annual_production double, "
                 "min_annual_production double, avg_annual_price double, crop_years bigint")


def report_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department summary written as one CSV file and read back."""
    path = join_path(new_run_folder(spark, "report_csv"), "department_production_summary")
    write_report_csv(department_production_summary(spark, data_dir), path)
    return read_csv(spark, path, REPORT_SCHEMA)


def publish_clean_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_job.publish_clean_dataset(_survey(spark, data_dir), new_run_folder(spark, "publish"), "farm_survey")


def survey_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return survey_job.survey_profile(_survey(spark, data_dir), new_run_folder(spark, "survey_profile"), "farm_survey")


# ------------------------------------------------------------ streaming


#: Files of a stored table that a streaming query takes at a time.
STREAM_FILES = 100


def _crop_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return crop_stream.table_stream(spark, table_path(data_dir, "crop_records"), STREAM_FILES)


def streaming_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = crop_stream.run_folders(new_run_folder(spark, "stream_clean"))
    crop_stream.stream_clean_records(_crop_stream(spark, data_dir), result, checkpoint)
    return spark.read.parquet(result)


def streaming_crop_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    files = crop_stream.table_stream(spark, table_path(data_dir, "landing_files"), STREAM_FILES)
    result, checkpoint = crop_stream.run_folders(new_run_folder(spark, "stream_csv_load"))
    crop_stream.stream_crop_csv_load(files, result, checkpoint)
    return spark.read.parquet(result)


def streaming_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = crop_stream.run_folders(new_run_folder(spark, "stream_monthly"))
    crop_stream.stream_monthly_series(_crop_stream(spark, data_dir), result, checkpoint)
    return spark.read.parquet(result)


def streaming_department_year_production(spark: SparkSession, data_dir: str) -> DataFrame:
    result, checkpoint = crop_stream.run_folders(new_run_folder(spark, "stream_department_year"))
    crop_stream.stream_department_year_production(_crop_stream(spark, data_dir), result, checkpoint)
    return spark.read.parquet(result)
