"""Row-selection operators: latest row per key, ordered de-duplication,
per-group samples, ordered slices and top groups.

``latest_per_key`` is a ``row_number() == 1`` window; Spark plans it with a
partial ``WindowGroupLimit`` before the shuffle, so even a key that holds a
third of the rows sends only one row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir


def _cols(xs) -> list:
    if isinstance(xs, (str, Column)):
        xs = [xs]
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _order(order, descending: bool) -> list:
    out = []
    for o in _cols(order):
        out.append(o.desc_nulls_last() if descending else o.asc_nulls_first())
    return out


def latest_per_key(df: DataFrame, key, order, tiebreak=None) -> DataFrame:
    """The whole row with the greatest ``order`` (a column or tuple of columns) per ``key``."""
    spec = Window.partitionBy(*_cols(key)).orderBy(*_order(order, True), *_order(tiebreak or [], True))
    return df.withColumn("_rn", F.row_number().over(spec)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_ordered(df: DataFrame, key, order, keep: str = "first") -> DataFrame:
    """One row per ``key``: the first (``keep='first'``) or last row by ``order``."""
    spec = Window.partitionBy(*_cols(key)).orderBy(*_order(order, keep != "first"))
    return df.withColumn("_rn", F.row_number().over(spec)).where(F.col("_rn") == 1).drop("_rn")


def rank_claims(df: DataFrame, key, order, name: str = "claim_rank") -> DataFrame:
    """Number competing rows per ``key`` by ``order`` (1 = the winning claim)."""
    spec = Window.partitionBy(*_cols(key)).orderBy(*_order(order, False))
    return df.withColumn(name, F.row_number().over(spec))


def sample_per_group(df: DataFrame, group, order, n: int = 5) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (a sampling report, so the cap is the feature)."""
    spec = Window.partitionBy(*_cols(group)).orderBy(*_order(order, False))
    return df.withColumn("_rn", F.row_number().over(spec)).where(F.col("_rn") <= n).drop("_rn")


def after_key(key_cols, after) -> Column:
    """Rows whose composite key is strictly greater than ``after``, field by field."""
    cond = F.lit(False)
    eq = F.lit(True)
    for c, v in zip(key_cols, after):
        cond = cond | (eq & (F.col(c) > F.lit(v)))
        eq = eq & (F.col(c) == F.lit(v))
    return cond


def ordered_slice(df: DataFrame, key_cols, after, limit: int) -> DataFrame:
    """The next ``limit`` rows after the composite key ``after`` in key order."""
    out = df.where(after_key(key_cols, after)) if after is not None else df
    return out.orderBy(*[F.col(c).asc() for c in key_cols]).limit(limit)


def top_groups(df: DataFrame, cols, k: int = 20) -> DataFrame:
    """The ``k`` most frequent groups, ties broken by the group columns ascending."""
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    return counted.orderBy(F.col("rows").desc(), *[F.col(c).asc_nulls_first() for c in cols]).limit(k)


def _null_safe_on(left: DataFrame, right: DataFrame, key: list) -> Column:
    cond = None
    for k in key:
        e = left[k].eqNullSafe(right[f"_g_{k}"])
        cond = e if cond is None else cond & e
    return cond


def mark_first(df: DataFrame, key, order, name: str = "_first") -> DataFrame:
    """Flag the first row per ``key`` by ``order`` (ascending, NULLs first).

    The first ordering value per key is found by aggregation (a partial minimum
    before the shuffle) and joined back, so a key holding a large share of the
    rows is never sorted in one task as a ranking window would. Rows that tie
    on every ordering column are all flagged; pass ordering columns that
    identify a row when exactly one must win.
    """
    key = [key] if isinstance(key, str) else list(key)
    ords = _cols(order)
    tagged = df.withColumn("_mf", F.struct(*[o.alias(f"o{i}") for i, o in enumerate(ords)]))
    firsts = tagged.groupBy(*[F.col(k).alias(f"_g_{k}") for k in key]).agg(F.min("_mf").alias("_mf_min"))
    j = tagged.join(firsts, _null_safe_on(tagged, firsts, key), "left")
    return j.withColumn(name, F.coalesce(F.col("_mf").eqNullSafe(F.col("_mf_min")), F.lit(False))) \
        .drop("_mf", "_mf_min", *[f"_g_{k}" for k in key])


def count_per_key(df: DataFrame, key, name: str) -> DataFrame:
    """Add the number of rows sharing each row's ``key`` (NULL keys form one group),
    by aggregation joined back rather than a window over the key."""
    key = [key] if isinstance(key, str) else list(key)
    counts = df.groupBy(*[F.col(k).alias(f"_g_{k}") for k in key]).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, _null_safe_on(df, counts, key), "left").drop(*[f"_g_{k}" for k in key])


def number_rows(df: DataFrame, order, name: str = "row_no", partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in the given order, without sorting them in one task.

    The rows are written in ranges of ``order``, whose limits Spark takes from the data, to
    the shared work folder; a range's first number follows from the sizes of those before it. Rows
    that tie are numbered in any order.
    """
    spark, path = df.sparkSession, work_dir(df.sparkSession, "numbered")
    ranges = df.repartitionByRange(partitions, *_cols(order)) if partitions else df.repartitionByRange(*_cols(order))
    numbered = ranges.sortWithinPartitions(*_cols(order)).withColumn("_id", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    rows = spark.read.schema(numbered.schema).parquet(path).withColumn("_part", F.shiftright("_id", 33))
    sizes = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_before"))
    number = F.col("_before") + F.col("_id") - F.shiftleft("_part", 33) + 1
    return rows.join(before, on="_part").withColumn(name, number).drop("_part", "_id", "_before")
