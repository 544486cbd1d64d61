"""Cleaning and enrichment of the crop table, and repair of any table.

The crop cleaning keeps records whose four key measures are known and whose
production and price are not negative, then adds the derived columns every report
reads.  NaN is read as NULL first: Spark orders NaN above every number, so a NaN
would otherwise pass ``>= 0``.  Every step is a filter or a projection, so the
whole cleaning fuses into one codegen stage over the scan, and the filters on the
measures reach Parquet as pushed predicates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from croplens.functions.crop import (
    CROP_MEASURES,
    harvest_efficiency,
    measure,
    production_tier,
    revenue,
    sowing_efficiency,
)
from croplens.functions.missing import is_missing, is_numeric_type, present_value

REQUIRED_MEASURES = ("production", "price", "sown", "harvested")
NON_NEGATIVE_MEASURES = ("production", "price")


def measures_nan_as_null(raw: DataFrame) -> DataFrame:
    """The crop table with NaN in any present measure replaced by NULL."""
    present = [m for m in CROP_MEASURES if m in raw.columns]
    return raw.withColumns({m: measure(m) for m in present})


def _all(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def is_complete() -> Column:
    return _all([F.col(m).isNotNull() for m in REQUIRED_MEASURES])


def is_non_negative() -> Column:
    return _all([F.col(m) >= 0 for m in NON_NEGATIVE_MEASURES])


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows whose production, price, sown and harvested are all known."""
    return measures_nan_as_null(raw).filter(is_complete())


def drop_negative(raw: DataFrame) -> DataFrame:
    """Rows with production >= 0 and price >= 0 (unknown fails); areas may be negative."""
    return measures_nan_as_null(raw).filter(is_non_negative())


def with_sowing_efficiency(raw: DataFrame) -> DataFrame:
    return measures_nan_as_null(raw).withColumn("sowing_efficiency", sowing_efficiency())


def with_harvest_efficiency(raw: DataFrame) -> DataFrame:
    return measures_nan_as_null(raw).withColumn("harvest_efficiency", harvest_efficiency())


def with_revenue(raw: DataFrame) -> DataFrame:
    return measures_nan_as_null(raw).withColumn("revenue", revenue())


def with_production_tier(raw: DataFrame) -> DataFrame:
    return measures_nan_as_null(raw).withColumn("production_tier", production_tier())


def scan_prefilter() -> Column:
    """The part of the cleaning test Parquet can evaluate on raw values.

    It is implied by the full test (a NaN passes it and is removed afterwards), so
    adding it changes no result but lets the scan skip row groups.
    """
    return _all([F.col(m).isNotNull() for m in REQUIRED_MEASURES]
                + [F.col(m) >= 0 for m in NON_NEGATIVE_MEASURES])


def clean_crops(raw: DataFrame) -> DataFrame:
    """Complete, non-negative rows with efficiencies, revenue and production tier.

    Text is kept exactly as delivered and re-delivered rows stay repeated, so the
    reports count what was delivered.  Cleaning its own output changes nothing.
    """
    return (
        measures_nan_as_null(raw.filter(scan_prefilter()))
        .filter(is_complete() & is_non_negative())
        .withColumns({
            "sowing_efficiency": sowing_efficiency(),
            "harvest_efficiency": harvest_efficiency(),
            "revenue": revenue(),
            "production_tier": production_tier(),
        })
    )


def efficiency_rows(clean: DataFrame) -> DataFrame:
    """Clean rows with positive sowing and production, for the efficiency report."""
    return (clean.filter((F.col("sown") > 0) & (F.col("production") > 0))
            .select("crop", "department", "sown", "production", "sowing_efficiency"))


LEARNING_COLUMNS = ("record_id", "sown", "harvested", "production", "standing", "price")


def ml_rows(clean: DataFrame) -> DataFrame:
    """Clean rows fit for learning: standing known, areas and production positive."""
    positive = _all([F.col(c) > 0 for c in ("sown", "harvested", "production", "standing")])
    return clean.filter(F.col("standing").isNotNull() & positive).select(*LEARNING_COLUMNS)


def correlation_extract(clean: DataFrame) -> DataFrame:
    """Row-level measures and sowing efficiency for a BI correlation view."""
    positive = _all([F.col(c) > 0 for c in ("sown", "harvested", "production")])
    return clean.filter(positive).select(
        "sown", "harvested", "production", "standing", "price", "sowing_efficiency")


# ---------------------------------------------------------------- any table


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one present value (NULL and float NaN are missing)."""
    if not df.columns:
        return df
    all_missing = _all([is_missing(f.name, f.dataType) for f in df.schema.fields])
    return df.filter(~all_missing)


def impute_mean(df: DataFrame) -> DataFrame:
    """Fill missing numeric values with their column's mean.

    One aggregate computes each numeric column's mean and gap count (a handful of
    scalars, whatever the row count); the fill is then a projection.  A column with
    gaps becomes double; a column without keeps its type; an all-missing column
    stays NULL.
    """
    numeric = [f for f in df.schema.fields if is_numeric_type(f.dataType)]
    if not numeric:
        return df
    aggs = []
    for i, f in enumerate(numeric):
        aggs.append(F.avg(present_value(f.name, f.dataType)).alias(f"m{i}"))
        aggs.append(F.count_if(is_missing(f.name, f.dataType)).alias(f"g{i}"))
    stats = df.agg(*aggs).first()
    fills = {}
    for i, f in enumerate(numeric):
        if stats[f"g{i}"] > 0:
            value = present_value(f.name, f.dataType).cast("double")
            mean = stats[f"m{i}"]
            fills[f.name] = (F.coalesce(value, F.lit(float(mean))) if mean is not None
                             else value)
    return df.withColumns(fills) if fills else df


def impute_unknown(df: DataFrame, fill: str = "Unknown") -> DataFrame:
    """Fill NULL text with a constant; empty and blank strings are values."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.na.fill(fill, subset=text) if text else df


# ------------------------------------------------------------------ DuckDB SQL
# The per-record operators stated in DuckDB SQL over the raw ``crop_records`` table.

_MEASURED_SQL = """
WITH measured AS (
  SELECT * REPLACE (
    CASE WHEN isnan(sown) THEN NULL ELSE sown END AS sown,
    CASE WHEN isnan(harvested) THEN NULL ELSE harvested END AS harvested,
    CASE WHEN isnan(production) THEN NULL ELSE production END AS production,
    CASE WHEN isnan(standing) THEN NULL ELSE standing END AS standing,
    CASE WHEN isnan(price) THEN NULL ELSE price END AS price)
  FROM crop_records
)
"""

DROP_INCOMPLETE_SQL = _MEASURED_SQL + """
SELECT * FROM measured
WHERE sown IS NOT NULL AND harvested IS NOT NULL AND production IS NOT NULL AND price IS NOT NULL
"""

DROP_NEGATIVE_SQL = _MEASURED_SQL + """
SELECT * FROM measured WHERE production >= 0 AND price >= 0
"""

SOWING_EFFICIENCY_SQL = _MEASURED_SQL + """
SELECT record_id, sown, production,
       CASE WHEN sown > 0 THEN production / sown ELSE 0.0 END AS sowing_efficiency
FROM measured
"""

HARVEST_EFFICIENCY_SQL = _MEASURED_SQL + """
SELECT record_id, harvested, production,
       CASE WHEN harvested > 0 THEN production / harvested ELSE 0.0 END AS harvest_efficiency
FROM measured
"""

REVENUE_SQL = _MEASURED_SQL + """
SELECT record_id, production, price,
       CASE WHEN production > 0 THEN production * price ELSE 0.0 END AS revenue
FROM measured
"""

PRODUCTION_TIER_SQL = _MEASURED_SQL + """
SELECT record_id, production,
       CASE WHEN production > 100 THEN 'Alta' WHEN production > 10 THEN 'Media' ELSE 'Baja' END
         AS production_tier
FROM measured
"""

EFFICIENCY_TIER_SQL = _MEASURED_SQL + """
, eff AS (
  SELECT record_id, CASE WHEN sown > 0 THEN production / sown ELSE 0.0 END AS sowing_efficiency
  FROM measured
)
SELECT record_id, sowing_efficiency,
       CASE WHEN sowing_efficiency > 50 THEN 'Muy Eficiente' WHEN sowing_efficiency > 20 THEN 'Eficiente'
            WHEN sowing_efficiency > 5 THEN 'Poco Eficiente' ELSE 'Ineficiente' END AS efficiency_tier
FROM eff
"""

MONTH_KEY_SQL = """
SELECT record_id, year, period,
       CAST(year AS VARCHAR) || lpad(substr(CAST(period AS VARCHAR), 5, 2), 2, '0') AS month_key
FROM crop_records
"""

_CLEAN_SQL = _MEASURED_SQL + """
, clean AS (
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

CLEAN_CROPS_SQL = _CLEAN_SQL + "SELECT * FROM clean"

EFFICIENCY_ROWS_SQL = _CLEAN_SQL + """
SELECT crop, department, sown, production, sowing_efficiency
FROM clean WHERE sown > 0 AND production > 0
"""

ML_ROWS_SQL = _CLEAN_SQL + """
SELECT record_id, sown, harvested, production, standing, price
FROM clean
WHERE standing IS NOT NULL AND sown > 0 AND harvested > 0 AND production > 0 AND standing > 0
"""

CORRELATION_EXTRACT_SQL = _CLEAN_SQL + """
SELECT sown, harvested, production, standing, price, sowing_efficiency
FROM clean WHERE sown > 0 AND harvested > 0 AND production > 0
"""

DATASET_COUNTS_SQL = _CLEAN_SQL + """
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM crop_records) AS rows_loaded,
  CAST(count(*) AS BIGINT) AS rows_clean,
  CAST(count(*) FILTER (WHERE standing IS NOT NULL AND sown > 0 AND harvested > 0
                          AND production > 0 AND standing > 0) AS BIGINT) AS rows_ml,
  CAST(count(DISTINCT department) + max(CASE WHEN department IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS n_departments,
  CAST(count(DISTINCT crop) + max(CASE WHEN crop IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_crops
FROM clean
"""

CROP_MEASURE_CORRELATION_SQL = _CLEAN_SQL + """
, complete AS (
  SELECT sown, harvested, production, standing, price, sowing_efficiency
  FROM clean WHERE sown > 0 AND harvested > 0 AND production > 0 AND standing IS NOT NULL
)
SELECT 'sown' AS column_a, 'harvested' AS column_b, CASE WHEN stddev_samp(sown) * stddev_samp(harvested) > 0 THEN covar_samp(sown, harvested) / (stddev_samp(sown) * stddev_samp(harvested)) END AS correlation FROM complete
UNION ALL
SELECT 'sown' AS column_a, 'production' AS column_b, CASE WHEN stddev_samp(sown) * stddev_samp(production) > 0 THEN covar_samp(sown, production) / (stddev_samp(sown) * stddev_samp(production)) END AS correlation FROM complete
UNION ALL
SELECT 'sown' AS column_a, 'standing' AS column_b, CASE WHEN stddev_samp(sown) * stddev_samp(standing) > 0 THEN covar_samp(sown, standing) / (stddev_samp(sown) * stddev_samp(standing)) END AS correlation FROM complete
UNION ALL
SELECT 'sown' AS column_a, 'price' AS column_b, CASE WHEN stddev_samp(sown) * stddev_samp(price) > 0 THEN covar_samp(sown, price) / (stddev_samp(sown) * stddev_samp(price)) END AS correlation FROM complete
UNION ALL
SELECT 'sown' AS column_a, 'sowing_efficiency' AS column_b, CASE WHEN stddev_samp(sown) * stddev_samp(sowing_efficiency) > 0 THEN covar_samp(sown, sowing_efficiency) / (stddev_samp(sown) * stddev_samp(sowing_efficiency)) END AS correlation FROM complete
UNION ALL
SELECT 'harvested' AS column_a, 'production' AS column_b, CASE WHEN stddev_samp(harvested) * stddev_samp(production) > 0 THEN covar_samp(harvested, production) / (stddev_samp(harvested) * stddev_samp(production)) END AS correlation FROM complete
UNION ALL
SELECT 'harvested' AS column_a, 'standing' AS column_b, CASE WHEN stddev_samp(harvested) * stddev_samp(standing) > 0 THEN covar_samp(harvested, standing) / (stddev_samp(harvested) * stddev_samp(standing)) END AS correlation FROM complete
UNION ALL
SELECT 'harvested' AS column_a, 'price' AS column_b, CASE WHEN stddev_samp(harvested) * stddev_samp(price) > 0 THEN covar_samp(harvested, price) / (stddev_samp(harvested) * stddev_samp(price)) END AS correlation FROM complete
UNION ALL
SELECT 'harvested' AS column_a, 'sowing_efficiency' AS column_b, CASE WHEN stddev_samp(harvested) * stddev_samp(sowing_efficiency) > 0 THEN covar_samp(harvested, sowing_efficiency) / (stddev_samp(harvested) * stddev_samp(sowing_efficiency)) END AS correlation FROM complete
UNION ALL
SELECT 'production' AS column_a, 'standing' AS column_b, CASE WHEN stddev_samp(production) * stddev_samp(standing) > 0 THEN covar_samp(production, standing) / (stddev_samp(production) * stddev_samp(standing)) END AS correlation FROM complete
UNION ALL
SELECT 'production' AS column_a, 'price' AS column_b, CASE WHEN stddev_samp(production) * stddev_samp(price) > 0 THEN covar_samp(production, price) / (stddev_samp(production) * stddev_samp(price)) END AS correlation FROM complete
UNION ALL
SELECT 'production' AS column_a, 'sowing_efficiency' AS column_b, CASE WHEN stddev_samp(production) * stddev_samp(sowing_efficiency) > 0 THEN covar_samp(production, sowing_efficiency) / (stddev_samp(production) * stddev_samp(sowing_efficiency)) END AS correlation FROM complete
UNION ALL
SELECT 'standing' AS column_a, 'price' AS column_b, CASE WHEN stddev_samp(standing) * stddev_samp(price) > 0 THEN covar_samp(standing, price) / (stddev_samp(standing) * stddev_samp(price)) END AS correlation FROM complete
UNION ALL
SELECT 'standing' AS column_a, 'sowing_efficiency' AS column_b, CASE WHEN stddev_samp(standing) * stddev_samp(sowing_efficiency) > 0 THEN covar_samp(standing, sowing_efficiency) / (stddev_samp(standing) * stddev_samp(sowing_efficiency)) END AS correlation FROM complete
UNION ALL
SELECT 'price' AS column_a, 'sowing_efficiency' AS column_b, CASE WHEN stddev_samp(price) * stddev_samp(sowing_efficiency) > 0 THEN covar_samp(price, sowing_efficiency) / (stddev_samp(price) * stddev_samp(sowing_efficiency)) END AS correlation FROM complete
"""
