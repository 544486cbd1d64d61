"""Figures on the quality of any table.

Missing are NULL and, in floating-point columns, NaN; missing values equal each other.
Columns must be of types that Spark can group and order by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.functions.missing import is_float_type, is_integer_type, present_value
from croplens.operators.profiling import numeric_summary, total_missing

#: The part of a quartile by which a value must pass an outlier limit, so that rounding
#: in the limit makes no value that equals it an outlier.
ROUNDING = 1e-10


def _q(name: str) -> str:
    return f"`{name}`"


def completeness(df: DataFrame) -> float | None:
    """Percentage of cells that aren't missing; None for a table without cells."""
    found = df.agg(F.count("*").alias("n_rows"), total_missing(df).alias("missing")).first()
    cells = found.n_rows * len(df.columns)
    return 100 * (cells - found.missing) / cells if cells else None


def duplicate_rows(df: DataFrame) -> int:
    """Rows less different rows."""
    present = df.select(*[present_value(f.name, f.dataType).alias(f.name) for f in df.schema])
    return present.groupBy(*map(_q, df.columns)).agg(F.count("*").alias("copies")).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]


def contradictions(df: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` whose rows differ, with ``differing_columns``, their names.

    Only counts and extremes of a key's rows are kept, so a frequent key is no burden."""
    values = {f.name: present_value(f.name, f.dataType) for f in df.schema}
    differing = [F.when((F.min(v) != F.max(v)) | F.count(v).between(1, F.count("*") - 1), F.lit(name)) for name, v in values.items() if name != key]
    return (df.where(values[key].isNotNull()).groupBy(_q(key)).agg(F.array_compact(F.array(*differing)).alias("differing_columns"))
            .where(F.size("differing_columns") > 0))


def outliers(df: DataFrame, key: str) -> dict[str, int]:
    """Per integer or floating-point column but ``key``, values more than 1.5 times the
    distance of the quartiles below the lower or above the upper one."""
    measures = [f.name for f in df.schema if f.name != key and (is_integer_type(f.dataType) or is_float_type(f.dataType))]
    if not measures:
        return {}
    values = df.select(*[present_value(f.name, f.dataType).cast("double").alias(f.name) for f in df.schema if f.name in measures])
    counts = []
    for r in numeric_summary(values).collect():
        if r.n:
            reach, margin = 1.5 * (r.q3 - r.q1), ROUNDING * max(abs(r.q1), abs(r.q3))
            value = F.col(_q(r.column_name))
            counts.append(F.count_if((value < r.q1 - reach - margin) | (value > r.q3 + reach + margin)).alias(r.column_name))
    found = values.agg(*counts).first().asDict() if counts else {}
    return {name: found.get(name, 0) for name in measures}
