"""Intermediate tables of the corpus operators, and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from croplens.session import new_run_folder

#: Most rows of a side that is sent to every executor; such rows hold a few numbers.
BROADCAST_ROWS = 500_000


def staged(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to the shared folder and read back.

    Later steps read the files, so a lost executor costs its own tasks only, and the
    work before this point runs once however often the result is used."""
    path = new_run_folder(df.sparkSession, label)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_few_rows(df: DataFrame, most_rows: int | None = None) -> bool:
    """Whether ``df`` may be sent to every executor.  It should be a staged table, so that
    counting it is cheap."""
    most_rows = BROADCAST_ROWS if most_rows is None else most_rows
    return df.limit(most_rows + 1).count() <= most_rows


def broadcast_if_small(df: DataFrame, most_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``most_rows`` narrow rows; a
    larger one is left to a shuffled join."""
    return F.broadcast(df) if has_few_rows(df, most_rows) else df
