"""Pearson correlation of every pair of numeric columns, in one aggregate.

The coefficient is ``covar_samp / (stddev_a * stddev_b)`` with the division guarded,
so a constant column or fewer than two rows gives NULL instead of an ANSI error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def pairwise_correlation(df: DataFrame, columns=None, complete_rows: bool = True) -> DataFrame:
    """(column_a, column_b, correlation) for each unordered pair, in column order.

    With ``complete_rows`` only rows where every column is present are used, so all
    pairs see the same rows."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, (T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                                              T.ShortType, T.ByteType, T.DecimalType))]
    columns = list(columns)
    if len(columns) < 2:
        raise ValueError("correlation needs at least two numeric columns")
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c)
                         for c in columns])
    if complete_rows:
        values = values.filter(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    aggs = [F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    aggs += [F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}") for i, j in pairs]
    stats = values.agg(*aggs)
    structs = []
    for i, j in pairs:
        denominator = F.col(f"s{i}") * F.col(f"s{j}")
        corr = F.when(denominator > 0, F.col(f"c{i}_{j}") / denominator)
        structs.append(F.struct(F.lit(columns[i]).alias("column_a"), F.lit(columns[j]).alias("column_b"),
                                corr.alias("correlation")))
    return stats.select(F.inline(F.array(*structs)))


