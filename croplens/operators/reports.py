"""Crop reports: grouped statistics, rankings, series and top-k views.

Every report is one or two ``groupBy`` aggregations over the clean table.  Spark
plans them as a partial aggregation before the shuffle and a final one after it, so
a department holding a large share of the rows costs one partial row per map task,
not a hot reducer.  Distinct counts are planned as a second aggregation level on
(keys, value), which also combines map-side.  The two global windows (rank and
percentile) and the sorts run on aggregated rows only, whose count is bounded by
the department, year and crop lists, never by the record count.

NULL keys form their own groups and text is compared exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from croplens.functions.crop import efficiency_tier, month_key


def department_year_production(clean: DataFrame) -> DataFrame:
    """Per department and year, over rows with production > 0: total production,
    mean price, records naming a crop and distinct crops."""
    return (
        clean.filter(F.col("production") > 0)
        .groupBy("department", "year")
        .agg(
            F.sum("production").alias("total_production"),
            F.avg("price").alias("avg_price"),
            F.count("crop").alias("n_records"),
            F.count_distinct("crop").alias("n_crops"),
        )
    )


def department_production_summary(clean: DataFrame) -> DataFrame:
    """Per department: mean, best and worst annual production, mean of the yearly
    mean prices and crop-years (a crop counted once in each year it appears).
    Highest average annual production first."""
    yearly = department_year_production(clean)
    return (
        yearly.groupBy("department")
        .agg(
            F.avg("total_production").alias("avg_annual_production"),
            F.max("total_production").alias("max_annual_production"),
            F.min("total_production").alias("min_annual_production"),
            F.avg("avg_price").alias("avg_annual_price"),
            F.sum("n_crops").cast("bigint").alias("crop_years"),
        )
        .orderBy(F.desc("avg_annual_production"), F.asc_nulls_first("department"))
    )


def crop_efficiency_stats(clean: DataFrame) -> DataFrame:
    """Per crop, statistics of sowing efficiency over rows with sown > 0 and
    production > 0 (sample stddev, NULL for a one-row crop)."""
    rows = clean.filter((F.col("sown") > 0) & (F.col("production") > 0))
    return rows.groupBy("crop").agg(
        F.avg("sowing_efficiency").alias("avg_efficiency"),
        F.max("sowing_efficiency").alias("max_efficiency"),
        F.min("sowing_efficiency").alias("min_efficiency"),
        F.stddev_samp("sowing_efficiency").alias("stddev_efficiency"),
        F.sum("production").alias("total_production"),
        F.count(F.lit(1)).alias("n_records"),
    )


def efficiency_percentile(stats: DataFrame) -> DataFrame:
    """Adds ``100 * (rank - 1) / (n - 1)`` by ascending mean efficiency; ties share
    the lowest rank and a lone crop gets 0.  The window is global but runs over one
    row per crop."""
    window = Window.orderBy("avg_efficiency")
    return stats.withColumn("efficiency_percentile", F.percent_rank().over(window) * 100.0)


def crop_efficiency_report(clean: DataFrame) -> DataFrame:
    """Crop efficiency statistics with tier and percentile, best crops first."""
    stats = crop_efficiency_stats(clean)
    return (
        efficiency_percentile(stats.withColumn("efficiency_tier", efficiency_tier("avg_efficiency")))
        .orderBy(F.desc("avg_efficiency"), F.asc_nulls_first("crop"))
    )


def department_statistics(clean: DataFrame) -> DataFrame:
    """Per department over all clean rows: counts, production totals and spread,
    mean price, mean sowing efficiency (zeros included) and total revenue."""
    return (
        clean.groupBy("department")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.sum("production").alias("total_production"),
            F.avg("production").alias("avg_production"),
            F.max("production").alias("max_production"),
            F.stddev_samp("production").alias("stddev_production"),
            F.avg("price").alias("avg_price"),
            F.avg("sowing_efficiency").alias("avg_efficiency"),
            F.sum("revenue").alias("total_revenue"),
        )
        .orderBy(F.desc("total_production"), F.asc_nulls_first("department"))
    )


def yearly_trend(clean: DataFrame) -> DataFrame:
    """Per year: total production, mean price, distinct crops, mean sowing efficiency."""
    return (
        clean.groupBy("year")
        .agg(
            F.sum("production").alias("total_production"),
            F.avg("price").alias("avg_price"),
            F.count_distinct("crop").alias("n_crops"),
            F.avg("sowing_efficiency").alias("avg_efficiency"),
        )
        .orderBy(F.asc_nulls_first("year"))
    )


def crop_totals(clean: DataFrame) -> DataFrame:
    """Per crop: total production, mean price and distinct departments; every crop."""
    return (
        clean.groupBy("crop")
        .agg(
            F.sum("production").alias("total_production"),
            F.avg("price").alias("avg_price"),
            F.count_distinct("department").alias("n_departments"),
        )
        .orderBy(F.desc("total_production"), F.asc_nulls_first("crop"))
    )


def production_heatmap(clean: DataFrame) -> DataFrame:
    """Total production per department and year in long form (zero rows included)."""
    return (
        clean.groupBy("department", "year")
        .agg(F.sum("production").alias("total_production"))
        .orderBy(F.asc_nulls_first("department"), F.asc_nulls_first("year"))
    )


def department_month_production(clean: DataFrame) -> DataFrame:
    """Total production per department and month key: the heat map at monthly grain."""
    return (clean.groupBy("department", month_key().alias("month_key"))
            .agg(F.sum("production").alias("total_production"))
            .orderBy(F.asc_nulls_first("department"), F.asc_nulls_first("month_key")))


def monthly_series(clean: DataFrame) -> DataFrame:
    """Production, mean price and record count per year-month key; empty months absent."""
    return (
        clean.groupBy(month_key().alias("month_key"))
        .agg(
            F.sum("production").alias("total_production"),
            F.avg("price").alias("avg_price"),
            F.count(F.lit(1)).alias("n_records"),
        )
        .orderBy(F.asc_nulls_first("month_key"))
    )


def crop_year_over_year(accepted: DataFrame) -> DataFrame:
    """Production of each department and crop by year, next to that of the calendar year
    before; NULL names are groups of their own, and records without a year are left out."""
    yearly = (accepted.where("year IS NOT NULL").groupBy("department", "crop", "year")
              .agg(F.sum("production").alias("total_production")))
    year_before = Window.partitionBy("department", "crop").orderBy("year").rangeBetween(-1, -1)
    return (yearly.withColumn("previous_production", F.max("total_production").over(year_before))
            .withColumn("change_ratio", F.try_divide("total_production", "previous_production")))


def production_rank(yearly: DataFrame) -> DataFrame:
    """Numbers all department-years together 1..n by total production, highest
    first, then department and year ascending (NULL first); no shared ranks."""
    window = Window.orderBy(
        F.desc("total_production"), F.asc_nulls_first("department"), F.asc_nulls_first("year"))
    return yearly.withColumn("production_rank", F.row_number().over(window))


def grouped_metrics(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Per ``key`` value: mean and sample stddev of ``x``, sum of ``y`` (NaN skipped),
    row count; highest mean first."""
    y_value = F.col(y)
    if dict(df.dtypes)[y] in ("double", "float"):
        y_value = F.nanvl(y_value, F.lit(None).cast("double"))
    return (
        df.groupBy(key)
        .agg(
            F.avg(x).alias("mean_x"),
            F.stddev_samp(x).alias("stddev_x"),
            F.sum(y_value).cast("double").alias("sum_y"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .orderBy(F.desc_nulls_last("mean_x"), F.asc_nulls_first(key))
    )


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in the given order; planned as a per-partition top-k
    (TakeOrderedAndProject), so only k rows per task travel."""
    return df.orderBy(*order).limit(k)


def preview(df: DataFrame, n: int, *order) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given."""
    return (df.orderBy(*order) if order else df).limit(n)


# ------------------------------------------------------------------ DuckDB SQL
# The same reports stated in DuckDB SQL over the raw ``crop_records`` table; the
# tests compare each report with its statement.

CLEAN_CROPS_SQL = """
WITH measured AS (
  SELECT * REPLACE (
    CASE WHEN isnan(sown) THEN NULL ELSE sown END AS sown,
    CASE WHEN isnan(harvested) THEN NULL ELSE harvested END AS harvested,
    CASE WHEN isnan(production) THEN NULL ELSE production END AS production,
    CASE WHEN isnan(standing) THEN NULL ELSE standing END AS standing,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price)
  FROM crop_records
),
clean AS (
  SELECT *,
    CASE WHEN sown > 0 THEN production / sown ELSE 0.0 END AS sowing_efficiency,
    CASE WHEN harvested > 0 THEN production / harvested ELSE 0.0 END AS harvest_efficiency,
    CASE WHEN production > 0 THEN production * price ELSE 0.0 END AS revenue,
    CASE WHEN production > 100 THEN 'Alta' WHEN production > 10 THEN 'Media' ELSE 'Baja' END
      AS production_tier
  FROM measured
  WHERE sown IS NOT NULL AND harvested IS NOT NULL AND production IS NOT NULL
    AND price IS NOT NULL AND production >= 0 AND price >= 0
)
"""

DEPARTMENT_YEAR_PRODUCTION_SQL = CLEAN_CROPS_SQL + """
SELECT department, year, sum(production) AS total_production, avg(price) AS avg_price,
       CAST(count(crop) AS BIGINT) AS n_records, CAST(count(DISTINCT crop) AS BIGINT) AS n_crops
FROM clean WHERE production > 0
GROUP BY department, year
"""

DEPARTMENT_PRODUCTION_SUMMARY_SQL = CLEAN_CROPS_SQL + """
, yearly AS (
  SELECT department, year, sum(production) AS total_production, avg(price) AS avg_price,
         count(DISTINCT crop) AS n_crops
  FROM clean WHERE production > 0
  GROUP BY department, year
)
SELECT department,
       avg(total_production) AS avg_annual_production,
       max(total_production) AS max_annual_production,
       min(total_production) AS min_annual_production,
       avg(avg_price) AS avg_annual_price,
       CAST(sum(n_crops) AS BIGINT) AS crop_years
FROM yearly GROUP BY department
"""

CROP_EFFICIENCY_STATS_SQL = CLEAN_CROPS_SQL + """
SELECT crop, avg(sowing_efficiency) AS avg_efficiency, max(sowing_efficiency) AS max_efficiency,
       min(sowing_efficiency) AS min_efficiency, stddev_samp(sowing_efficiency) AS stddev_efficiency,
       sum(production) AS total_production, CAST(count(*) AS BIGINT) AS n_records
FROM clean WHERE sown > 0 AND production > 0
GROUP BY crop
"""

CROP_EFFICIENCY_REPORT_SQL = CLEAN_CROPS_SQL + """
, stats AS (
  SELECT crop, avg(sowing_efficiency) AS avg_efficiency, max(sowing_efficiency) AS max_efficiency,
         min(sowing_efficiency) AS min_efficiency, stddev_samp(sowing_efficiency) AS stddev_efficiency,
         sum(production) AS total_production, CAST(count(*) AS BIGINT) AS n_records
  FROM clean WHERE sown > 0 AND production > 0
  GROUP BY crop
)
SELECT *,
  CASE WHEN avg_efficiency > 50 THEN 'Muy Eficiente' WHEN avg_efficiency > 20 THEN 'Eficiente'
       WHEN avg_efficiency > 5 THEN 'Poco Eficiente' ELSE 'Ineficiente' END AS efficiency_tier,
  100.0 * percent_rank() OVER (ORDER BY avg_efficiency) AS efficiency_percentile
FROM stats
"""

EFFICIENCY_PERCENTILE_SQL = CLEAN_CROPS_SQL + """
, stats AS (
  SELECT crop, avg(sowing_efficiency) AS avg_efficiency
  FROM clean WHERE sown > 0 AND production > 0
  GROUP BY crop
)
SELECT crop, avg_efficiency,
       100.0 * percent_rank() OVER (ORDER BY avg_efficiency) AS efficiency_percentile
FROM stats
"""

DEPARTMENT_STATISTICS_SQL = CLEAN_CROPS_SQL + """
SELECT department, CAST(count(*) AS BIGINT) AS n_records, sum(production) AS total_production,
       avg(production) AS avg_production, max(production) AS max_production,
       stddev_samp(production) AS stddev_production, avg(price) AS avg_price,
       avg(sowing_efficiency) AS avg_efficiency, sum(revenue) AS total_revenue
FROM clean GROUP BY department
"""

YEARLY_TREND_SQL = CLEAN_CROPS_SQL + """
SELECT year, sum(production) AS total_production, avg(price) AS avg_price,
       CAST(count(DISTINCT crop) AS BIGINT) AS n_crops, avg(sowing_efficiency) AS avg_efficiency
FROM clean GROUP BY year
"""

CROP_TOTALS_SQL = CLEAN_CROPS_SQL + """
SELECT crop, sum(production) AS total_production, avg(price) AS avg_price,
       CAST(count(DISTINCT department) AS BIGINT) AS n_departments
FROM clean GROUP BY crop
"""

PRODUCTION_HEATMAP_SQL = CLEAN_CROPS_SQL + """
SELECT department, year, sum(production) AS total_production
FROM clean GROUP BY department, year
"""

MONTHLY_SERIES_SQL = CLEAN_CROPS_SQL + """
SELECT CAST(year AS VARCHAR) || lpad(substr(CAST(period AS VARCHAR), 5, 2), 2, '0') AS month_key,
       sum(production) AS total_production, avg(price) AS avg_price,
       CAST(count(*) AS BIGINT) AS n_records
FROM clean GROUP BY 1
"""

PRODUCTION_RANK_SQL = CLEAN_CROPS_SQL + """
, yearly AS (
  SELECT department, year, sum(production) AS total_production, avg(price) AS avg_price,
         CAST(count(crop) AS BIGINT) AS n_records, CAST(count(DISTINCT crop) AS BIGINT) AS n_crops
  FROM clean WHERE production > 0
  GROUP BY department, year
)
SELECT *, CAST(row_number() OVER (ORDER BY total_production DESC, department ASC NULLS FIRST,
                                  year ASC NULLS FIRST) AS INTEGER) AS production_rank
FROM yearly
"""

TOP_DEPARTMENTS_SQL = DEPARTMENT_PRODUCTION_SUMMARY_SQL + """
ORDER BY avg_annual_production DESC, department ASC NULLS FIRST LIMIT 10
"""

TOP_EFFICIENT_CROPS_SQL = CROP_EFFICIENCY_REPORT_SQL + """
ORDER BY avg_efficiency DESC, crop ASC NULLS FIRST LIMIT 15
"""

TOP_DEPARTMENT_STATISTICS_SQL = DEPARTMENT_STATISTICS_SQL + """
ORDER BY total_production DESC, department ASC NULLS FIRST LIMIT 10
"""

TOP_CROPS_SQL = CROP_TOTALS_SQL + """
ORDER BY total_production DESC, crop ASC NULLS FIRST LIMIT 15
"""

YEARLY_TREND_PREVIEW_SQL = YEARLY_TREND_SQL + """
ORDER BY year ASC NULLS FIRST LIMIT 20
"""

GROUPED_METRICS_SQL = """
SELECT district, avg(area_ha) AS mean_x, stddev_samp(area_ha) AS stddev_x,
       sum(CASE WHEN isnan(income) THEN NULL ELSE income END) AS sum_y,
       CAST(count(*) AS BIGINT) AS n_rows
FROM farm_survey GROUP BY district
"""

BI_EXTRACTS_JOB_SQL = CLEAN_CROPS_SQL + """
SELECT 'production_heatmap' AS extract,
       CAST((SELECT count(*) FROM (SELECT DISTINCT department, year FROM clean)) AS BIGINT) AS n_rows
UNION ALL
SELECT 'correlation_extract',
       CAST((SELECT count(*) FROM clean WHERE sown > 0 AND harvested > 0 AND production > 0) AS BIGINT)
UNION ALL
SELECT 'monthly_series', CAST((SELECT count(*) FROM (
  SELECT DISTINCT CAST(year AS VARCHAR) || lpad(substr(CAST(period AS VARCHAR), 5, 2), 2, '0') FROM clean)) AS BIGINT)
"""
