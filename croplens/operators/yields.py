"""Typical yields per crop, and records implausibly far above them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from croplens.operators.names import unify_names

#: A yield more than this many times the crop's typical one is implausible; production
#: entered in the wrong unit is 1000 times too large.
IMPLAUSIBLE = 100
#: Bins per factor e in which yields are counted before the median is looked up.
BINS = 1024


def measured_yields(records: DataFrame) -> DataFrame:
    """crop, harvested, production and yield of records that have all of them above 0."""
    present = ~F.isnan("harvested") & ~F.isnan("production")
    return (records.where("crop IS NOT NULL AND harvested > 0 AND production > 0").where(present)
            .select("crop", "harvested", "production", (F.col("production") / F.col("harvested")).alias("yield")))


def typical_yields(measured: DataFrame) -> DataFrame:
    """(crop, typical_yield): the exact lower median of each crop's yields.

    Yields are first counted in narrow bins; only those in the bin that holds a crop's
    median are then put in order.  So no task sees all yields of a common crop."""
    binned = measured.select("crop", "yield", F.floor(F.ln("yield") * BINS).alias("bin"))
    of_crop = Window.partitionBy("crop")
    middle = (binned.groupBy("crop", "bin").agg(F.count("*").alias("n"))
              .select("crop", "bin", F.sum("n").over(of_crop).alias("total"),
                      (F.sum("n").over(of_crop.orderBy("bin")) - F.col("n")).alias("below"), "n")
              .where("2 * below < total AND 2 * (below + n) >= total").drop("n"))
    return (binned.join(middle, ["crop", "bin"]).groupBy("crop", "total", "below", "yield").agg(F.count("*").alias("n"))
            .withColumn("upto", F.col("below") + F.sum("n").over(of_crop.orderBy("yield")))
            .where("2 * upto >= total").groupBy("crop").agg(F.min("yield").alias("typical_yield")))


def is_implausible() -> Column:
    """Whether a record lies too far above its crop's typical_yield."""
    found = F.try_divide("production", "harvested") > IMPLAUSIBLE * F.col("typical_yield")
    return F.coalesce((F.col("harvested") > 0) & (F.col("production") > 0) & found, F.lit(False))


def crop_yield_check(records: DataFrame) -> DataFrame:
    """Per crop: records with a yield, the typical yield, and how many records with how
    much production lie implausibly far above it.

    Deliveries of the same record_id are copies and count once; spelling variants of a
    crop are one crop."""
    measured = measured_yields(unify_names(records.dropDuplicates(["record_id"]), "crop"))
    implausible = F.when(is_implausible(), F.col("production"))
    return (measured.join(typical_yields(measured), "crop").groupBy("crop", "typical_yield")
            .agg(F.count("*").alias("n_records"), F.count(implausible).alias("n_outliers"),
                 F.coalesce(F.sum(implausible), F.lit(0.0)).alias("outlier_production"))
            .select("crop", "n_records", "typical_yield", "n_outliers", "outlier_production"))
