"""Months written as six digits, YYYYMM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_month(period: str | Column) -> Column:
    """Whether a number has six digits that end in 01 to 12; NULL for NULL."""
    period = F.col(period) if isinstance(period, str) else period
    return period.between(100_000, 999_999) & (period % 100).between(1, 12)


def month_number(period: str | Column) -> Column:
    """Months since year 0, so that neighbouring months differ by one."""
    period = F.col(period) if isinstance(period, str) else period
    return (F.floor(period / 100) * 12 + period % 100 - 1).cast("int")


def month_of(number: str | Column) -> Column:
    """The month with a given ``month_number``."""
    number = F.col(number) if isinstance(number, str) else number
    return (F.floor(number / 12) * 100 + number % 12 + 1).cast("int")
