"""Profiling of a table of unknown shape.

Every statistic of one kind comes from one aggregate over the table (never one pass
per column): the aggregate's single row is then turned into one row per column with
``inline``, still inside Spark.  Results hold one row per column, so their size
follows the schema, not the row count.

A value is missing when it is NULL, or NaN in a floating-point column.  Numeric
columns are integer, floating-point or decimal; text columns are strings; every
other type (boolean, date, timestamp) has the role ``other``.  A numeric column is
continuous when it is floating-point, or integer with at least one missing value
(an integer column with gaps is what a pandas reader would load as floats).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from croplens.functions.missing import (
    is_continuous_type,
    is_missing,
    is_numeric_type,
    present_value,
)
from croplens.operators.quantiles import DEFAULT_ACCURACY, interpolated_quantiles


def _role(dtype: T.DataType) -> str:
    if is_numeric_type(dtype):
        return "numeric"
    if isinstance(dtype, T.StringType):
        return "categorical"
    return "other"


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _numeric_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if is_numeric_type(f.dataType)]


def _text_fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _as_double(f: T.StructField) -> Column:
    return present_value(f.name, f.dataType).cast("double")


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _missing_by_column(df: DataFrame) -> DataFrame:
    """One aggregate: missing count per column, plus the row count, as one row per
    column (position, column_name, data_type, role, is_continuous_type, n_missing, n_rows)."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)]
    structs = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(_role(f.dataType)).alias("role"),
            F.lit(is_continuous_type(f.dataType)).alias("float_like"),
            F.col(f"m{i}").alias("n_missing"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggs).select("n_rows", F.inline(F.array(*structs)))


def _continuous(frame: DataFrame) -> Column:
    return (frame["role"] == "numeric") & (frame["float_like"] | (frame["n_missing"] > 0))


def column_roles(df: DataFrame) -> DataFrame:
    """Position, type, role and continuity of every column."""
    per_column = _missing_by_column(df)
    return per_column.select(
        "position", "column_name", "data_type", "role",
        _continuous(per_column).alias("continuous"),
    ).orderBy("position")


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count and percentage for each column with at least one gap."""
    per_column = _missing_by_column(df)
    return (
        per_column.filter(F.col("n_missing") > 0)
        .select(
            "column_name", "n_missing",
            (F.col("n_missing") * 100.0 / F.col("n_rows")).alias("pct_missing"),
            "position",
        )
        .orderBy("position")
        .drop("position")
    )


def ml_readiness(df: DataFrame) -> DataFrame:
    """Whether the table suits aggregation (three or more numeric columns) and
    suggested targets: the first continuous column for regression, the first text
    column for classification."""
    roles = column_roles(df)
    return roles.agg(
        F.count_if(F.col("role") == "numeric").cast("int").alias("n_numeric"),
        (F.count_if(F.col("role") == "numeric") >= 3).alias("fit_for_aggregation"),
        F.min_by("column_name", F.when(F.col("continuous"), F.col("position"))).alias("regression_target"),
        F.min_by("column_name", F.when(F.col("role") == "categorical", F.col("position")))
        .alias("classification_target"),
    )


def continuous_ranges(df: DataFrame) -> DataFrame:
    """Minimum and maximum (as double) of every continuous column, in one pass."""
    numeric = _numeric_fields(df)
    if not numeric:
        return df.sparkSession.createDataFrame([], "column_name string, min double, max double")
    aggs = []
    structs = []
    for i, f in enumerate(numeric):
        aggs += [
            F.count_if(is_missing(f.name, f.dataType)).alias(f"g{i}"),
            F.min(_as_double(f)).alias(f"lo{i}"),
            F.max(_as_double(f)).alias(f"hi{i}"),
        ]
        continuous = F.lit(True) if is_continuous_type(f.dataType) else (F.col(f"g{i}") > 0)
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
            continuous.alias("continuous"),
        ))
    return (df.agg(*aggs).select(F.inline(F.array(*structs)))
            .filter("continuous").drop("continuous"))


def describe_table(df: DataFrame) -> DataFrame:
    """Count, mean, sample stddev, minimum and maximum of numeric and text columns.

    Text minimum and maximum compare the exact strings by code point (UTF-8 byte
    order equals code point order)."""
    fields = [f for f in df.schema.fields
              if is_numeric_type(f.dataType) or isinstance(f.dataType, T.StringType)]
    aggs, structs = [], []
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    for i, f in enumerate(fields):
        if is_numeric_type(f.dataType):
            v = _as_double(f)
            aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"),
                     F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
            values = (F.col(f"a{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}"), null_s, null_s)
        else:
            c = _q(f.name)
            aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
            values = (null_d, null_d, null_d, null_d, F.col(f"lo{i}"), F.col(f"hi{i}"))
        names = ("mean", "stddev", "min_number", "max_number", "min_text", "max_text")
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("n"),
            *[v.alias(n) for v, n in zip(values, names)]))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def numeric_summary(df: DataFrame, exact: bool = True, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per numeric column: count, mean, sample stddev, min, quartiles and max.

    With ``exact`` the quartiles are linearly interpolated between order statistics
    found by bracket narrowing (see ``quantiles``); otherwise they are observed
    values within ``1/accuracy`` of the rank, from one sketch pass.
    """
    numeric = _numeric_fields(df)
    spark = df.sparkSession
    schema = ("column_name string, n bigint, mean double, stddev double, min double, "
              "q1 double, median double, q3 double, max double")
    if not numeric:
        return spark.createDataFrame([], schema)
    values = df.select(*[_as_double(f).alias(f"v{i}") for i, f in enumerate(numeric)])
    aggs = []
    for i, _ in enumerate(numeric):
        v = F.col(f"v{i}")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
        if not exact:
            aggs.append(F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"))
    stats = values.agg(*aggs).first()
    if exact:
        counts = {f"v{i}": stats[f"n{i}"] for i, _ in enumerate(numeric)}
        quartiles = interpolated_quantiles(values, counts, accuracy=accuracy)
    else:
        quartiles = {f"v{i}": (stats[f"q{i}"] or [None] * 3) for i, _ in enumerate(numeric)}
    rows = []
    for i, f in enumerate(numeric):
        q1, q2, q3 = quartiles[f"v{i}"]
        rows.append((f.name, stats[f"n{i}"], stats[f"a{i}"], stats[f"s{i}"], stats[f"lo{i}"],
                     q1, q2, q3, stats[f"hi{i}"]))
    return spark.createDataFrame(rows, schema)


def _first_text_columns(df: DataFrame, max_columns: int) -> list[tuple[int, str]]:
    positions = {f.name: i + 1 for i, f in enumerate(df.schema.fields)}
    return [(positions[f.name], f.name) for f in _text_fields(df)][:max_columns]


def _distinct_pairs(df: DataFrame, columns: list[tuple[int, str]]) -> DataFrame:
    """Distinct (position, column_name, value) of the given text columns: one scan,
    one shuffle; repeated values collapse map-side before it."""
    pairs = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(name).alias("column_name"), _q(name).alias("value"))
        for pos, name in columns
    ])
    return df.select(F.inline(pairs)).distinct()


def categorical_cardinality(df: DataFrame, max_columns: int = 5) -> DataFrame:
    """Distinct values of the first text columns, without and with NULL."""
    columns = _first_text_columns(df, max_columns)
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n_distinct bigint, n_distinct_with_null bigint")
    counts = (_distinct_pairs(df, columns).groupBy("position")
              .agg(F.count("value").alias("n"), F.max(F.col("value").isNull().cast("bigint")).alias("has_null")))
    # From the column list, so that an empty table has its rows too.
    names = df.sparkSession.createDataFrame(columns, "position int, column_name string")
    distinct = F.coalesce("n", F.lit(0))
    return (names.join(counts, "position", "left").orderBy("position")
            .select("column_name", distinct.alias("n_distinct"),
                    (distinct + F.coalesce("has_null", F.lit(0))).alias("n_distinct_with_null")))


def category_values(df: DataFrame, max_columns: int = 5, max_distinct: int = 20) -> DataFrame:
    """Values of the first text columns having at most ``max_distinct`` distinct
    values (NULL counted), ordered by column position then value, NULL first.

    The distinct pairs are computed once; the shuffle is reused by the small
    per-column count and the semi join back to the pairs."""
    columns = _first_text_columns(df, max_columns)
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    pairs = _distinct_pairs(df, columns)
    small = (pairs.groupBy("position").agg(F.count(F.lit(1)).alias("n"))
             .filter(F.col("n") <= max_distinct).select("position"))
    return (
        pairs.join(F.broadcast(small), "position", "left_semi")
        .orderBy("position", F.asc_nulls_first("value"))
        .select("column_name", "value")
    )


def total_missing(df: DataFrame) -> Column:
    fields = df.schema.fields
    return sum((F.count_if(is_missing(f.name, f.dataType)) for f in fields), F.lit(0)).cast("bigint")


def profile_items(df: DataFrame) -> DataFrame:
    """The stored profile as (item, value) text rows, from one aggregate."""
    fields = df.schema.fields
    by_role = {"numeric": [], "categorical": [], "other": []}
    for f in fields:
        by_role[_role(f.dataType)].append(f.name)
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), total_missing(df).alias("total_missing"))
    items = [
        ("n_rows", F.col("n_rows").cast("string")),
        ("n_columns", F.lit(str(len(fields)))),
        ("n_numeric", F.lit(str(len(by_role["numeric"])))),
        ("n_categorical", F.lit(str(len(by_role["categorical"])))),
        ("n_other", F.lit(str(len(by_role["other"])))),
        ("numeric_columns", F.lit(", ".join(by_role["numeric"]))),
        ("categorical_columns", F.lit(", ".join(by_role["categorical"]))),
        ("other_columns", F.lit(", ".join(by_role["other"]))),
        ("total_missing", F.col("total_missing").cast("string")),
    ]
    structs = [F.struct(F.lit(k).alias("item"), v.alias("value")) for k, v in items]
    return stats.select(F.inline(F.array(*structs)))


def profile_report(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """The profile items; with ``path``, also stored there as a text report
    headed by the table name and the generation time (UTC)."""
    items = profile_items(df)
    if path is not None:
        generated = datetime.now(timezone.utc).isoformat(timespec="seconds")
        header = df.sparkSession.createDataFrame(
            [(0, f"profile of {name}"), (1, f"generated_at: {generated}")], "o int, line string")
        body = items.select(F.lit(2).alias("o"), F.concat_ws(": ", "item", "value").alias("line"))
        (header.unionByName(body).coalesce(1).sortWithinPartitions("o").select("line")
         .write.mode("overwrite").text(path))
    return items
