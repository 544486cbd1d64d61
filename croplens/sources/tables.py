"""Reading the Parquet tables a job starts from.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data folder.
Reads are lazy: the operators' projections and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from croplens.session import join_path

CROP_RECORDS = "crop_records"
LANDING_FILES = "landing_files"
FARM_SURVEY = "farm_survey"


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def crop_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered monthly crop records: one row per delivery, re-deliveries included."""
    return read_table(spark, data_dir, CROP_RECORDS)


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV files of the landing folder, one row per file with its bytes."""
    return read_table(spark, data_dir, LANDING_FILES)


def farm_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """A transcribed household questionnaire: a table of unknown shape for profiling."""
    return read_table(spark, data_dir, FARM_SURVEY)
