"""Forecasts of monthly production from a crop's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.functions.months import is_month

#: Years before the forecast that set its level, and those that show the seasons.
LEVEL_YEARS = 3
SEASON_YEARS = 10


def monthly_production(accepted: DataFrame) -> DataFrame:
    """(crop, period, production) of the months for which curated records came in."""
    return (accepted.where("crop IS NOT NULL").where(is_month("period"))
            .groupBy("crop", "period").agg(F.sum("production").alias("production")))


def _seasons(past: DataFrame) -> DataFrame:
    """(crop, month, season): production in a month over that of an average month.

    Months of small crops differ by chance more than by season.  So a crop's seasons are drawn
    towards 1 by the share of their spread that the changes from year to year explain."""
    means = past.groupBy("crop", "year").agg((F.sum("production") / 12).alias("mean")).where("mean > 0")
    months = means.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    ratio = F.coalesce("production", F.lit(0.0)) / F.col("mean")
    found = (months.join(past, ["crop", "year", "month"], "left").groupBy("crop", "month")
             .agg(F.avg(ratio).alias("usual"), (F.var_samp(ratio) / F.count("*")).alias("chance")))
    of_crop = Window.partitionBy("crop")
    spread = F.var_samp("usual").over(of_crop)
    trust = F.when(spread > 0, F.greatest(1 - F.avg("chance").over(of_crop) / spread, F.lit(0.0)))
    # One year alone can't tell seasons from chance.
    return found.select("crop", "month", (1 + F.coalesce(trust * F.when(F.col("chance").isNotNull(), 1), F.lit(0.0)) * (F.col("usual") - 1)).alias("season"))


def forecast_production(monthly: DataFrame, year: int) -> DataFrame:
    """(crop, period, forecast) for the twelve months of ``year`` and every crop seen before it.

    The forecast is the crop's mean month of the last LEVEL_YEARS years, or of as many as it
    has been grown, times the month's season."""
    past = (monthly.where(F.col("period") < year * 100)
            .select("crop", F.floor(F.col("period") / 100).cast("int").alias("year"), (F.col("period") % 100).alias("month"), "production"))
    recent = F.sum(F.when(F.col("year") >= year - LEVEL_YEARS, F.col("production")).otherwise(0.0))
    levels = past.groupBy("crop").agg((recent / (12 * F.least(F.lit(LEVEL_YEARS), year - F.min("year")))).alias("level"))
    return (levels.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
            .join(_seasons(past.where(F.col("year") >= year - SEASON_YEARS)), ["crop", "month"], "left")
            .select("crop", (year * 100 + F.col("month")).alias("period"), (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("forecast")))
