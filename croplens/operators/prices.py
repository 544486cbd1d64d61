"""How farm-gate prices move, whatever is grown."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The year whose harvest makes up the basket.
BASE_YEAR = 2014


def crop_price_index(accepted: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Per year, what the base year's harvest would have cost, as a percentage of its cost then.

    ``accepted`` are curated records.  A crop's price is the mean over its production.  Crops
    of the basket without a price in some year are left out of both costs of that year;
    ``basket_share`` is the share of the basket's base-year cost that remains."""
    yearly = (accepted.where("crop IS NOT NULL AND year IS NOT NULL AND production > 0 AND price > 0")
              .groupBy("year", "crop").agg(F.sum("production").alias("quantity"), F.sum(F.col("production") * F.col("price")).alias("worth")))
    basket = yearly.where(F.col("year") == base_year).select("crop", F.col("quantity").alias("basket_quantity"), F.col("worth").alias("base_cost"))
    cost = F.sum(F.col("worth") / F.col("quantity") * F.col("basket_quantity"))
    return (yearly.join(basket, "crop").groupBy("year")
            .agg(F.count("*").alias("n_crops"), (100 * cost / F.sum("base_cost")).alias("price_index"), F.sum("base_cost").alias("compared"))
            .select("year", "n_crops", "price_index", (F.col("compared") / basket.select(F.sum("base_cost")).scalar()).alias("basket_share"))
            .orderBy("year"))
