"""Writing results: single-file reports, parallel row-level extracts, staged tables.

Reports are aggregated rows (one per department, crop, year or month), so writing
them through one task as one CSV file is cheap; row-level outputs are written by
every task in parallel.  Every write replaces its folder, so a rerun after a stop
leaves no partial output behind.  Text is written as UTF-8 with blanks kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}
# The writer leaves NULL fields empty and quotes empty strings (""). Spark's reader
# would turn both into NULL, because it compares each value with ``nullValue`` ("");
# a NUL sentinel that never occurs in written text makes only the unquoted empty
# field NULL, so empty strings come back as empty strings.
CSV_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
}


def _counted(df: DataFrame, label: str) -> tuple[DataFrame, Observation]:
    obs = Observation(label)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_report_csv(df: DataFrame, path: str) -> int:
    """Writes an aggregated report as exactly one CSV file with a header, replacing
    the folder; keeps the report's row order.  Returns the rows written."""
    counted, obs = _counted(df, "report")
    counted.coalesce(1).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def write_rows_csv(df: DataFrame, path: str) -> int:
    """Writes row-level output as CSV files with a header, one per task, replacing
    the folder.  Returns the rows written."""
    counted, obs = _counted(df, "rows")
    counted.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads CSV written by these sinks back with a known schema (no inference)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Writes an intermediate table as Parquet and reads it back.

    Later steps read the written table instead of recomputing its lineage, keep
    column pruning and filter pushdown, and survive the loss of executors."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
