"""Jobs that move plans and vault rows through files: the dated plan round trip
and the vault extension."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.builders import targets as T
from ledgerline.functions import columns as C
from ledgerline.jobs.common import expected_loans, open_sources
from ledgerline.operators.vault import KeyedHashProvider, extend_vault as _extend, values_to_tokenize
from ledgerline.plans import core as P
from ledgerline.plans import specs as S
from ledgerline.session import work_dir
from ledgerline.sources.plan_files import read_plan, write_plan


def plan_roundtrip(spark: SparkSession, root: str, plan_date: str | None = None) -> DataFrame:
    """Save the loan reconcile plan as dated JSON files and reload it for a later apply run."""
    src = open_sources(spark, root)
    plan = P.reconcile_plan(expected_loans(src), src.tgt_loan, S.LOAN)
    plan_date = plan_date or dt.datetime.now(dt.timezone.utc).date().isoformat()
    path = work_dir(spark, "plans") + "/loan"
    write_plan(plan, path, plan_date)
    return read_plan(spark, path, plan.schema, plan_date)


def extend_vault(spark: SparkSession, root: str, key: str | None = None) -> DataFrame:
    """New vault rows for phones, emails, credential and id numbers and bank accounts that
    have no active token. The extended vault and the values without an answer lie in the run's work folder.

    Tokens come from a keyed hash. Without ``key``, a random one serves this run alone, so
    that nobody can compute a value's token again.
    """
    src, path = open_sources(spark, root), work_dir(spark, "extended-vault")
    latest = T.latest_profiles(src.user_data)
    wanted = [(src.market_user, config.VT_MOBILE, C.normalize_phone("mobile")), (src.market_user, config.VT_ID2, F.col("credentialNo")),
              (latest, config.VT_EMAIL, F.col("email")), (latest, config.VT_ID_NUMBER, F.col("bvn")), (latest, config.VT_BANK, F.col("bankAccount"))]
    values = values_to_tokenize([t.select(F.lit(kind).alias("vt_type"), value.alias("raw_value")) for t, kind, value in wanted])
    new, unanswered = _extend(values, src.vt_token_cache, KeyedHashProvider(key or secrets.token_hex(32)), path)
    unanswered.write.parquet(f"{path}/unanswered")
    return new
