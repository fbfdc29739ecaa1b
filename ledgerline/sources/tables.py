"""Source and target tables, and the scoped scans that read them.

``Sources`` opens the lending tables of one folder (one Parquet file or
directory per table). Scans only declare filters; Catalyst pushes them into
the Parquet reader, and for JDBC sources the same filters become the
partition predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the two source systems, the token vault and the two damaged targets.
SOURCE_TABLES = (
    "market_user",
    "device",
    "user_data",
    "log_user_password",
    "device_ad_channel",
    "market_application",
    "core_application",
    "repay_plan",
    "repay_record",
    "vt_token_cache",
    "market_register",
    "market_application_changes",
)
#: The damaged targets, stored rows of the other target tables, and the journals of earlier repairs.
TARGET_TABLES = ("tgt_application", "tgt_loan", "tgt_user_rows", "repair_journal")


class Sources:
    """Lazy access to the lending tables stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        suffix = f".{self.fmt}" if self.fmt == "parquet" else ""
        return f"{self.root}/{name}{suffix}"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.format(self.fmt).load(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_TABLES or name in TARGET_TABLES:
            return self.table(name)
        raise AttributeError(name)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """A copy whose table ``name`` is replaced by ``df`` (e.g. a scoped or streamed slice)."""
        other = Sources(self.spark, self.root, self.fmt)
        other._frames = dict(self._frames)
        other._frames[name] = df
        return other


def scan_key_range(df: DataFrame, key: str, lo=None, hi=None, cap=None) -> DataFrame:
    """Rows with ``lo < key <= hi``; ``cap`` is an optional exclusive upper id limit."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(key) > F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(key) <= F.lit(hi))
    if cap is not None:
        cond = cond & (F.col(key) < F.lit(cap))
    return df.where(cond)


def scan_time_range(df: DataFrame, col: str, since=None, until=None, drop_blank: str | None = None) -> DataFrame:
    """Rows with ``since <= col < until``; optionally drop rows with a blank ``drop_blank``."""
    cond = F.lit(True)
    if since is not None:
        cond = cond & (F.col(col) >= F.lit(since))
    if until is not None:
        cond = cond & (F.col(col) < F.lit(until))
    if drop_blank:
        cond = cond & (F.length(F.trim(F.col(drop_blank))) > 0)
    return df.where(cond)


def hash_shard(key: Column | str, n: int) -> Column:
    """Disjoint shard number of a string key: ``CRC32(key) % n``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(k.cast("string")), F.lit(n))


def write_hash_shards(df: DataFrame, path: str, key: str, n: int) -> None:
    """Lay a table out by the CRC32 shard of a key, one folder per shard, in the new folder ``path``.

    Several jobs can then each read their shards and no others.
    """
    df.withColumn("shard", hash_shard(key, n)).write.partitionBy("shard").parquet(path)


def read_hash_shards(spark: SparkSession, path: str, shards: list) -> DataFrame:
    """Rows of the given shards; the files of others are not opened."""
    wanted = [f"{path}/shard={k}" for k in shards]
    return spark.read.option("basePath", path).parquet(*wanted)
