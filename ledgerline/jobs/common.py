"""Shared plumbing of the query jobs: open the tables of a folder and build the
expected target tables once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.builders import targets as T
from ledgerline.builders.migrate import active_vault, current_profiles, staged
from ledgerline.functions import columns as C
from ledgerline.operators.rows import dedupe_ordered, latest_per_key
from ledgerline.sources.tables import Sources


def open_sources(spark: SparkSession, root: str) -> Sources:
    return Sources(spark, root)


def excluded_tenant(app_id_col) -> object:
    """True for the tenants reconciliation leaves out (NULL tenants are kept)."""
    return F.coalesce(app_id_col.isin(*config.EXCLUDED_TENANTS), F.lit(False))


def expected_pairs(src: Sources) -> DataFrame:
    """Application pairs, written once for jobs that expect both applications and loans."""
    return staged(T.application_pairs(src, src.vt_token_cache, config.RECONCILE), "expected-pairs")


def expected_applications(src: Sources, profile: str = config.RECONCILE, pairs: DataFrame | None = None) -> DataFrame:
    """Applications built from source (or from its ``pairs``), money clamped at 0, excluded tenants removed."""
    if pairs is None:
        pairs = T.application_pairs(src, src.vt_token_cache, profile)
    rows = dedupe_ordered(pairs, T.TARGET_KEYS["application"], ["_source_id", "_core_id"])
    for c in T.APPLICATION_MONEY:
        rows = rows.withColumn(c, C.clamp_zero(c))
    return rows.where(~excluded_tenant(F.col("app_id")))


def expected_loans(src: Sources, pairs: DataFrame | None = None) -> DataFrame:
    """Loans of disbursed applications, money clamped, excluded tenants and
    placeholder creation times removed."""
    if pairs is None:
        pairs = T.application_pairs(src, src.vt_token_cache, config.RECONCILE)
    pairs = pairs.where(F.col("_disburse_raw") > 0).where(~excluded_tenant(F.col("app_id")))
    rows = T.build_loan(src, pairs).rows
    for c in T.LOAN_MONEY:
        rows = rows.withColumn(c, C.clamp_zero(c))
    return rows.where(F.col("created_time") != F.lit(config.PLACEHOLDER_CREATED_MS))


def stored_user_tables(rows: DataFrame) -> dict:
    """The stored user targets and identity edges by table name, from a table that holds a
    row of one of them in each row; of several rows with one key, the highest ``row_id`` counts."""
    out = {}
    for name, key in T.TARGET_KEYS.items():
        column = f"tgt_{name}"
        if column in rows.columns:
            table = rows.where(F.col(column).isNotNull()).select("row_id", f"{column}.*")
            out[name] = latest_per_key(table, key, "row_id").drop("row_id")
    return out


def expected_user_tables(src: Sources, since: str | None = None) -> dict:
    """The four user targets built from source, excluded tenants removed.

    With ``since`` only accounts created on or after that date take part; their profiles
    and products count whole. Of accounts with one key, the one with the lowest id counts.
    Tokens, users and their current profiles, which several tables need, are written once.
    """
    accounts = src.market_user.where(~excluded_tenant(F.col("appId")))
    if since is not None:
        accounts = accounts.where(F.col("created") >= F.lit(since).cast("timestamp_ntz"))
    vault = active_vault(src.vt_token_cache)
    users = staged(T.build_user(src, vault, config.RECONCILE, accounts=accounts).rows, "expected-users")
    src = current_profiles(src, users.select(F.col("user_id").alias("id")))
    return {
        "user": dedupe_ordered(T.user_table(users), T.TARGET_KEYS["user"], "user_id"),
        "user_info": T.build_user_info(src, vault, users, config.RECONCILE, register=src.market_register).rows,
        "user_bankcard": T.build_user_bankcard(src, vault, users, config.RECONCILE).rows,
        "user_product": T.build_user_product(src, users, config.RECONCILE).rows,
    }
