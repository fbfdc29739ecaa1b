"""Token vault joins: replace personal values with their vault tokens.

The vault maps ``(vt_type, raw_value)`` to a token. Only active rows (status 1,
non-empty token) count; if several active rows exist, the greatest token wins.
The vault grows with the data (millions of rows), so it is never force-
broadcast: each lookup is an ordinary equi-join that AQE may turn into a
broadcast at runtime when the filtered side is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions.columns import col, phone_candidates


def active_tokens(vault: DataFrame, vt_type: str | None = None) -> DataFrame:
    """``(vt_type, raw_value, token)``: one active token per type and value."""
    v = vault.where((F.col("status") == 1) & F.col("token").isNotNull() & (F.col("token") != ""))
    if vt_type is not None:
        v = v.where(F.col("vt_type") == vt_type)
    return v.groupBy("vt_type", "raw_value").agg(F.max("token").alias("token"))


def lookup_token(df: DataFrame, value: Column | str, vault: DataFrame, vt_type: str,
                 out: str) -> DataFrame:
    """Left-join the active ``vt_type`` token of trimmed ``value`` into column ``out``.

    NULL means no token (or a blank value); the caller decides whether a miss
    drops the row, gives NULL or gives ``''``.
    """
    probe = f"_probe_{out}"
    tokens = (active_tokens(vault, vt_type)
              .select(F.col("raw_value").alias(probe), F.col("token").alias(out)))
    keyed = df.withColumn(probe, F.trim(col(value)))
    return keyed.join(tokens, on=probe, how="left").drop(probe)


def lookup_tokens(df: DataFrame, row_key: list, vault: DataFrame, specs: dict) -> DataFrame:
    """Add one token column per entry of ``specs`` (``out -> (value column, vt_type)``)
    with a single vault join.

    The values are unpivoted into narrow ``(row key, out, vt_type, raw_value)``
    probes, joined once with the active vault and regrouped per row, so the wide
    rows of ``df`` cross the network once instead of once per column. ``row_key``
    must identify a row of ``df``.
    """
    probes = df.select(*row_key, F.inline(F.array(*[
        F.struct(F.lit(out).alias("_out"), F.lit(vt).alias("vt_type"), F.trim(col(v)).alias("raw_value"))
        for out, (v, vt) in specs.items()
    ]))).where(F.col("raw_value").isNotNull() & (F.length("raw_value") > 0))
    hits = probes.join(active_tokens(vault), on=["vt_type", "raw_value"], how="inner")
    found = hits.groupBy(*row_key).agg(*[
        F.max(F.when(F.col("_out") == out, F.col("token"))).alias(out) for out in specs
    ])
    return df.join(found, on=row_key, how="left")


def tokenize_ranked(entries: DataFrame, phone: str, vault: DataFrame, entry_key: list,
                          out: str = "token") -> DataFrame:
    """First token over a phone's ordered spellings, trying ``mobile`` then
    ``emergency_contact`` for each spelling; a miss gives NULL.

    ``entries`` has one row per contact entry identified by ``entry_key``.
    """
    cands = entries.select(*entry_key, F.posexplode(phone_candidates(phone)).alias("_pos", "_cand"))
    types = active_tokens(vault).where(F.col("vt_type").isin(config.VT_MOBILE, config.VT_EMERGENCY_CONTACT))
    types = types.select(
        F.col("raw_value").alias("_cand"), "token",
        F.when(F.col("vt_type") == config.VT_MOBILE, 0).otherwise(1).alias("_type_rank"),
    )
    hits = cands.join(types, on="_cand", how="inner")
    best = hits.groupBy(*entry_key).agg(
        F.min_by("token", F.struct("_pos", "_type_rank")).alias(out)
    )
    return entries.join(best, on=entry_key, how="left")
