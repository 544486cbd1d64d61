"""Row counts through the stages of the crop job, in one scan of the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.operators.cleaning import is_complete, is_non_negative, measures_nan_as_null


def _distinct_with_null(column: str) -> F.Column:
    # Distinct values among groups with clean rows, NULL counting as one when present.
    has_null = F.max(F.when((F.col("clean") > 0) & F.col(column).isNull(), 1).otherwise(0))
    return (F.count_distinct(F.when(F.col("clean") > 0, F.col(column))) + F.coalesce(has_null, F.lit(0))).cast("bigint")


def dataset_counts(raw: DataFrame) -> DataFrame:
    """Rows loaded, clean and fit for learning, and distinct departments and crops
    among clean rows.  Rows are counted per department and crop first, so the distinct
    counts run over those few groups; an empty table gives zeros."""
    clean = is_complete() & is_non_negative()
    learnable = clean & F.col("standing").isNotNull() & (F.col("sown") > 0) & (
        F.col("harvested") > 0) & (F.col("production") > 0) & (F.col("standing") > 0)
    groups = measures_nan_as_null(raw).groupBy("department", "crop").agg(
        F.count(F.lit(1)).alias("loaded"), F.count_if(clean).alias("clean"), F.count_if(learnable).alias("ml"))
    return groups.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"rows_{c}") for c in ("loaded", "clean", "ml")],
        _distinct_with_null("department").alias("n_departments"),
        _distinct_with_null("crop").alias("n_crops"),
    )
