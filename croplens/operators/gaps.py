"""Stretches of months for which nobody sent a record."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.functions.months import is_month, month_number, month_of
from croplens.operators.names import unify_names


def reporting_gaps(records: DataFrame) -> DataFrame:
    """One row per department, crop and longest stretch of months without a record.

    A month counts as reported whatever the record's measures are.  A pair is looked at from
    its first reported month to the latest month that any pair reported; ``still_open`` tells
    that the stretch reaches that month.  Records without a department, a crop or a usable
    period are left out; spelling variants are one name."""
    months = records.where(is_month("period")).select("department", "crop", month_number("period").alias("month")).distinct()
    reported = unify_names(months, "department", "crop").where("department IS NOT NULL AND crop IS NOT NULL").distinct()
    following = F.lead("month").over(Window.partitionBy("department", "crop").orderBy("month"))
    # Past a pair's last month, the gap ends where the table does.
    latest = reported.select(F.max("month")).scalar()
    return (reported.withColumn("following", following).withColumn("until", F.coalesce(F.col("following") - 1, latest)).where("until > month")
            .select("department", "crop", month_of(F.col("month") + 1).alias("gap_start"), month_of("until").alias("gap_end"),
                    (F.col("until") - F.col("month")).alias("n_months"), F.col("following").isNull().alias("still_open")))
