"""Profiling, repair and publication of a table of unknown shape.

Each profile is one aggregate over the table; the repaired table is written next to
a raw copy, both as UTF-8 CSV with a header, and the row counts before and after
repair are observed while writing (no extra pass).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from croplens.operators import cleaning, profiling
from croplens.session import join_path
from croplens.sources.sinks import CSV_WRITE_OPTIONS, write_report_csv


def repair(df: DataFrame) -> DataFrame:
    """Drops all-missing rows, fills numeric gaps with means and text gaps with 'Unknown'."""
    return cleaning.impute_unknown(cleaning.impute_mean(cleaning.drop_empty_rows(df)))


def publish_clean_dataset(df: DataFrame, root: str, name: str) -> DataFrame:
    """Writes ``raw/<name>`` and ``processed/<name>`` (repaired) as UTF-8 CSV and
    returns one row: rows_before, rows_after.  A failed write raises."""
    before, after = Observation(f"{name}_raw"), Observation(f"{name}_processed")
    raw = df.observe(before, F.count(F.lit(1)).alias("rows"))
    raw.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(join_path(root, "raw", name))
    repaired = repair(df).observe(after, F.count(F.lit(1)).alias("rows"))
    repaired.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(join_path(root, "processed", name))
    return df.sparkSession.createDataFrame(
        [(int(before.get["rows"]), int(after.get["rows"]))], "rows_before bigint, rows_after bigint")


PROFILES = {
    "table_shape": profiling.table_shape,
    "column_roles": profiling.column_roles,
    "missing_values": profiling.missing_values,
    "numeric_summary": profiling.numeric_summary,
    "categorical_cardinality": profiling.categorical_cardinality,
    "continuous_ranges": profiling.continuous_ranges,
    "ml_readiness": profiling.ml_readiness,
}


def survey_profile(df: DataFrame, root: str, name: str) -> DataFrame:
    """Profiles the table (each profile stored as a CSV report under
    ``profile/``), stores the text report with its generation time, then publishes
    raw and repaired copies.  Returns the report's (item, value) rows."""
    for label, build in PROFILES.items():
        write_report_csv(build(df), join_path(root, "profile", label))
    items = profiling.profile_report(df, name, join_path(root, "profile", "report"))
    publish_clean_dataset(df, root, name)
    return items
