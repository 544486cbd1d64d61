"""Fills in the quality section of a dataset's fact sheet."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.operators import quality
from croplens.session import join_path
from croplens.sources.sinks import stage_table, write_report_csv


def dataset_quality(df: DataFrame, key: str, output_root: str) -> DataFrame:
    """Completeness, duplicates, contradictions and outliers as (check, column_name, value).

    ``key`` names the column whose values should stand for one thing each.  Writes under
    ``output_root`` the figures with the time they were made as one CSV file (``report``), and
    for review all rows of keys with contradictions (``contradictions``), each with the names
    of the columns in which they differ as ``differing_columns``."""
    differing = quality.contradictions(df, key)
    review = stage_table(df.join(differing, key), join_path(output_root, "contradictions"))
    others = [c for c in df.columns if c != key]
    per_key = review.groupBy(f"`{key}`").agg(F.first("differing_columns").alias("names"))
    found = per_key.select(F.explode("names").alias("name")).groupBy("name").count().collect()
    contradicting = {r["name"]: r["count"] for r in found}
    figures = [("completeness_pct", None, quality.completeness(df)), ("duplicate_rows", None, float(quality.duplicate_rows(df))),
               *[("contradictions", c, float(contradicting.get(c, 0))) for c in others],
               *[("outliers", c, float(n)) for c, n in quality.outliers(df, key).items()]]
    report = df.sparkSession.createDataFrame(figures, "check string, column_name string, value double")
    made = datetime.now(timezone.utc).isoformat(timespec="seconds")
    write_report_csv(report.withColumn("generated_at", F.lit(made)), join_path(output_root, "report"))
    return report
