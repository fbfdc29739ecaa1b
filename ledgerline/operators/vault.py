"""Growing the token vault: request tokens for values the vault lacks.

Values needing a token are unpivoted into ``(vt_type, raw_value)``, made
distinct, anti-joined against the active vault and sent to a token provider in
Arrow batches (``mapInPandas``); the new rows are appended to the vault before
any builder joins it. The provider must be idempotent: asking twice for the
same value gives the same token, so a retried task or a rerun is harmless.
"""

from __future__ import annotations

import hashlib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.tokens import active_tokens

VAULT_SCHEMA = "vt_type string, raw_value string, token string, status int"


class KeyedHashProvider:
    """A deterministic provider for offline runs: the token is a keyed SHA-256 of
    the type and value. A production deployment passes a client of its vault."""

    def __init__(self, key: str, prefix: str = "VT", length: int = 24):
        self.key = key
        self.prefix = prefix
        self.length = length

    def __call__(self, batches):
        for pdf in batches:
            tokens = [
                self.prefix + hashlib.sha256(f"{self.key}|{t}|{v}".encode()).hexdigest().upper()[: self.length]
                for t, v in zip(pdf["vt_type"], pdf["raw_value"])
            ]
            yield pd.DataFrame({"vt_type": pdf["vt_type"], "raw_value": pdf["raw_value"],
                                "token": tokens, "status": 1})


def values_to_tokenize(frames: list) -> DataFrame:
    """Union of ``(vt_type, raw_value)`` frames: trimmed, non-blank, distinct."""
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    v = out.select("vt_type", F.trim("raw_value").alias("raw_value"))
    return v.where(F.length("raw_value") > 0).distinct()


def _ship_by_value(provider) -> None:
    """Providers defined in this package travel to the executors with the task,
    so Python workers need not have the package on their path."""
    module = sys.modules.get(type(provider).__module__)
    if module is not None and module.__name__.startswith(__name__.split(".")[0] + "."):
        cloudpickle.register_pickle_by_value(module)


def extend_vault(values: DataFrame, vault: DataFrame, provider, path: str) -> tuple[DataFrame, DataFrame]:
    """Request tokens for values that have no active one, and add them to the vault.

    Returns the vault rows added and the values that got an empty answer. Below the new folder
    ``path``, ``answers`` is the record of all requests, written once, so that no later step asks
    again, and ``vault`` is the extended vault.
    """
    spark = values.sparkSession
    _ship_by_value(provider)
    known = active_tokens(vault).select("vt_type", "raw_value")
    missing = values.join(known, on=["vt_type", "raw_value"], how="left_anti")
    missing.mapInPandas(provider, VAULT_SCHEMA).write.parquet(f"{path}/answers")
    answers = spark.read.schema(VAULT_SCHEMA).parquet(f"{path}/answers")
    empty = F.coalesce(F.trim("token"), F.lit("")) == ""
    new = answers.where(~empty)
    vault.select(*new.columns).unionByName(new).write.parquet(f"{path}/vault")
    return new, answers.where(empty).select("vt_type", "raw_value")
