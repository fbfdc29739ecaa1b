"""Shared helpers: staged tables, text columns and the split into learning and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir

#: The separators of words: space and the control characters tab to carriage return.
SEPARATORS = " \t\n\x0b\f\r"


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps reuse the files instead of computing the rows again, a lost
    executor costs only its own tasks, and joins see the true size of the
    table, so that Spark broadcasts it only when it is small. ``options`` go to the writer.
    """
    path = work_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds`` - 1; a null key falls into fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from every column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
