"""Per-record expressions of the crop table.

All of them are plain Spark SQL expressions, so they stay inside whole-stage codegen.
Divisions are guarded by ``when`` so that ANSI mode never sees a zero divisor.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five measures of a crop record, in table order.
CROP_MEASURES = ("sown", "harvested", "production", "standing", "price")

# Production tiers: label given when production is strictly above the bound,
# checked top down; anything else (zero, negative, NULL) is the last label.
PRODUCTION_TIERS = ((100.0, "Alta"), (10.0, "Media"))
PRODUCTION_TIER_DEFAULT = "Baja"

# Efficiency tiers over sowing efficiency (production per hectare sown).
EFFICIENCY_TIERS = ((50.0, "Muy Eficiente"), (20.0, "Eficiente"), (5.0, "Poco Eficiente"))
EFFICIENCY_TIER_DEFAULT = "Ineficiente"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure(c: str | Column) -> Column:
    """A floating-point measure with NaN read as NULL.

    ``NaN >= 0`` is true in Spark, so a NaN left in place would pass every
    cleaning filter; reading it as missing keeps the filters meaningful.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def _guarded_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    den = _col(denominator)
    return F.when(den > 0, _col(numerator) / den).otherwise(F.lit(0.0))


def sowing_efficiency(production: str | Column = "production", sown: str | Column = "sown") -> Column:
    """Production per hectare sown; 0.0 when nothing (or nothing known) was sown."""
    return _guarded_ratio(production, sown)


def harvest_efficiency(production: str | Column = "production", harvested: str | Column = "harvested") -> Column:
    """Production per hectare harvested; 0.0 when nothing was harvested."""
    return _guarded_ratio(production, harvested)


def revenue(production: str | Column = "production", price: str | Column = "price") -> Column:
    """Production times farm-gate price (no cost term); 0.0 when nothing was produced."""
    p = _col(production)
    return F.when(p > 0, p * _col(price)).otherwise(F.lit(0.0))


def tier(value: str | Column, bounds: tuple[tuple[float, str], ...], default: str) -> Column:
    """Label of the first bound the value is strictly above, else ``default``."""
    v = _col(value)
    expr = None
    for bound, label in bounds:
        expr = (F.when(v > bound, F.lit(label)) if expr is None
                else expr.when(v > bound, F.lit(label)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def production_tier(production: str | Column = "production") -> Column:
    return tier(production, PRODUCTION_TIERS, PRODUCTION_TIER_DEFAULT)


def efficiency_tier(efficiency: str | Column = "sowing_efficiency") -> Column:
    return tier(efficiency, EFFICIENCY_TIERS, EFFICIENCY_TIER_DEFAULT)


def month_key(year: str | Column = "year", period: str | Column = "period") -> Column:
    """Year as text followed by characters 5-6 of the period, padded to two with '0'.

    Periods are ``YYYYMM``; a bare month number (1-12) has no characters 5-6 and
    gives ``'00'``.  NULL when either input is NULL.
    """
    month = F.lpad(F.substring(_col(period).cast("string"), 5, 2), 2, "0")
    return F.concat(_col(year).cast("string"), month)


def split_bucket(key: str | Column = "record_id", seed: int = 123, buckets: int = 100) -> Column:
    """Bucket 0..buckets-1 from the MD5 of ``'<seed>:' || key``.

    The bucket depends only on the key, so a split built on it is the same for
    any partitioning, row order or cluster size, and copies of a record land on
    the same side.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)).cast("int")
