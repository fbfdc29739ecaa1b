"""Builders of the seven target tables from the two source systems.

Each builder is a lazy DataFrame plan and returns ``Build(rows, rejects)``:
``rows`` are target rows, ``rejects`` say which driving source rows produced
nothing and why (keys and reasons only, never raw personal data).

Three profiles share one set of builders: ``batch`` (the migration),
``reconcile`` (the expectation a plan is computed against) and ``stream``
(the change-driven sync, which differs in a few documented conventions).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.config import BATCH, RECONCILE, STREAM
from ledgerline.functions import columns as C
from ledgerline.functions.columns import null_str, zero
from ledgerline.functions import documents as D
from ledgerline.operators.joins import enrich_dimensions, join_phone_variants, restrict_to_parents
from ledgerline.operators.rows import dedupe_ordered, latest_per_key
from ledgerline.operators.surrogate import assign_surrogate_ids
from ledgerline.operators.tokens import active_tokens, lookup_token, lookup_tokens
from ledgerline.sources.tables import Sources

REJECT_COLUMNS = ["table_name", "source_key", "kind", "field", "vt_type"]

USER_COLUMNS = [
    "user_id", "mobile", "app_id", "group_user_id", "info_user_id", "closed_time", "reg_time",
    "test_flag", "password", "reg_device_uuid", "utm_source", "utm_medium", "utm_campaign",
    "utm_content", "utm_term", "campaign_id", "ad_group_id", "advertiser_id",
]
USER_INFO_COLUMNS = ["user_id", "id_number", "full_name", "password", "live_image", "id_card", "info"]
BANKCARD_COLUMNS = ["id", "group_user_id", "bank_code", "bank_account_number", "is_default"]
PRODUCT_COLUMNS = ["group_user_id", "product_id", "credit_amount", "unpaid_amount",
                   "locked_amount", "available_amount", "is_open", "schemes"]
APPLICATION_COLUMNS = [
    "application_no", "mobile", "sn", "id_number", "gaid_idfa", "bank_account_number", "bank_code",
    "device_uuid", "product_id", "repayment_plan", "coupon_code", "bank_account_name", "session_id",
    "bid", "app_version", "product_scheme_id", "product_scheme_param", "is_first_apply", "term",
    "status", "is_test", "is_auto_apply", "periods", "repayment_method",
    "product_calculator_version", "repay_calculator_version", "rollover_calculator_version",
    "app_id", "user_id", "group_user_id", "credit_limit", "loan_amount", "principal",
    "disbursed_amount", "total_amount", "created_time", "submited_time", "reviewed_time",
    "disbursed_time", "last_paid_time", "paid_off_time", "lock_expire_time",
]
APPLICATION_MONEY = ["credit_limit", "loan_amount", "principal", "disbursed_amount", "total_amount"]
LOAN_COLUMNS = [
    "loan_no", "application_no", "period", "roll_sequence", "status", "start_date", "due_date",
    "due_date_final", "paid_off_date", "principal", "interest", "admin_fee", "penalty_amount",
    "total_amount", "paid_amount", "paid_time", "created_time", "service_fee", "tax_fee",
    "reduction_amount",
]
LOAN_MONEY = ["principal", "interest", "admin_fee", "penalty_amount", "total_amount", "paid_amount",
              "service_fee", "tax_fee", "reduction_amount"]
ID_MAPPING_COLUMNS = ["id", "app_id", "mapping_id", "type", "event_time"]

# Target key of each table.
TARGET_KEYS = {
    "user": ["mobile", "app_id", "closed_time"],
    "user_info": ["user_id"],
    "user_bankcard": ["group_user_id", "bank_account_number"],
    "user_product": ["group_user_id", "product_id"],
    "application": ["mobile", "group_user_id", "sn"],
    "loan": ["application_no", "period", "roll_sequence"],
    "id_mapping": ["id", "app_id", "mapping_id", "type"],
}



@dataclass
class Build:
    rows: DataFrame
    rejects: DataFrame


def reject_rows(df: DataFrame, table: str, key: Column, kind: Column, field: Column,
                vt_type: Column | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), key.cast("string").alias("source_key"),
        kind.alias("kind"), field.alias("field"),
        (vt_type if vt_type is not None else null_str()).alias("vt_type"),
    )


# ------------------------------------------------------------------ shared lookups

def latest_profiles(user_data: DataFrame, users: DataFrame | None = None,
                    user_col: str = "userId") -> DataFrame:
    """Current profile per user (highest id); optionally only for ``users``' ids.

    Histories are ranked before the semi-join: the top row per user and map task
    is then taken before any shuffle, however long one user's history is.
    """
    current = latest_per_key(user_data, "userId", "id")
    return current if users is None else restrict_to_parents(current, users, {"userId": user_col})


def current_repay_plans(repay_plan: DataFrame) -> DataFrame:
    """Current schedule row per core sn (highest plan_sn; exact copies are interchangeable)."""
    return latest_per_key(repay_plan, "sn", "plan_sn", tiebreak=["created_at"])


def latest_channels(channels: DataFrame) -> DataFrame:
    return latest_per_key(channels, "deviceId", "id")


def attribution(channels: DataFrame, profile: str = BATCH, devices: DataFrame | None = None) -> DataFrame:
    """Per device: raw channel, utm_source and the campaign / ad-group ids; with
    ``devices`` (a ``deviceId`` column) only for these."""
    latest = latest_channels(channels)
    if devices is not None:
        latest = restrict_to_parents(latest, devices, "deviceId")
    campaign, group = C.campaign_ids(
        "channel",
        ("google_ads_campaign_id", "google_ads_adgroup_id"),
        ("fb_install_referrer_campaign_id", "fb_install_referrer_campaign_group_id"),
        stream=(profile == STREAM),
    )
    return latest.select("deviceId", "channel", C.utm_source("channel").alias("utm_source"),
                         campaign.alias("campaign_id"), group.alias("ad_group_id"))


def last_payments(core_app: DataFrame, repay_record: DataFrame) -> DataFrame:
    """Latest repay_time per market number over all of its core rows (0 included)."""
    pay = repay_record.groupBy("sn").agg(F.max("repay_time").alias("_t"))
    return (core_app.select("sn", "ext_sn").join(pay, on="sn", how="inner")
            .groupBy("ext_sn").agg(F.max("_t").alias("last_repay_time")))


# ------------------------------------------------------------------ user

def build_user(src: Sources, vault: DataFrame | None, profile: str = BATCH,
               accounts: DataFrame | None = None) -> Build:
    """One target user per account whose normalised phone has a ``mobile`` token.

    Rows keep ``_device_id`` and ``_channel`` for the user_info builder.
    """
    mu = accounts if accounts is not None else src.market_user
    base = mu.withColumn("_mobile_norm", C.normalize_phone("mobile"))
    if vault is not None:
        base = lookup_token(base, "_mobile_norm", vault, config.VT_MOBILE, "_mobile_token")
    else:
        base = base.withColumn("_mobile_token", F.col("_mobile_norm"))

    ok = base.where(F.col("_mobile_token").isNotNull())
    # batch matches the password log on the normalised phone, the stream on the raw spelling
    spelling = ("raw",) if profile == STREAM else ("normalised",)
    ok = join_phone_variants(ok, src.log_user_password, spellings=spelling, out="_password")
    ok = enrich_dimensions(ok, device=src.device).withColumnRenamed("device_uuid", "_uuid")
    att = attribution(src.device_ad_channel, profile, devices=ok.select("deviceId")) \
        .withColumnRenamed("deviceId", "_att_dev")
    ok = ok.join(att, F.col("deviceId") == F.col("_att_dev"), "left")

    closed = F.when(F.col("isCancel") == 1, C.timestamp_ms("updated")).otherwise(zero())
    rows = ok.select(
        F.col("id").alias("user_id"),
        F.col("_mobile_token").alias("mobile"),
        F.col("appId").alias("app_id"),
        F.col("id").alias("group_user_id"),
        F.col("id").alias("info_user_id"),
        closed.alias("closed_time"),
        C.timestamp_ms("created").alias("reg_time"),
        zero().alias("test_flag"),
        F.coalesce("_password", F.lit("")).alias("password"),
        F.coalesce("_uuid", F.lit("")).alias("reg_device_uuid"),
        F.col("utm_source"),
        null_str().alias("utm_medium"), null_str().alias("utm_campaign"),
        null_str().alias("utm_content"), null_str().alias("utm_term"),
        F.col("campaign_id"), F.col("ad_group_id"), null_str().alias("advertiser_id"),
        F.col("deviceId").alias("_device_id"),
        F.col("channel").alias("_channel"),
    )
    miss = base.where(F.col("_mobile_token").isNull())
    rejects = reject_rows(
        miss, "user", F.col("id"),
        F.when(F.col("_mobile_norm").isNull(), F.lit("blank_key")).otherwise(F.lit("token_miss")),
        F.lit("mobile"), F.lit(config.VT_MOBILE))
    return Build(rows, rejects)


def user_table(rows: DataFrame) -> DataFrame:
    return rows.select(*USER_COLUMNS)


# ------------------------------------------------------------------ user_info

def clean_profiles(ud: DataFrame, clip: bool = True) -> DataFrame:
    """Profile text clipped to target widths (batch), trimmed, blanks as NULL, and the full name."""
    return C.clean_text(ud, config.PROFILE_TEXT_WIDTHS, blank_only=("company", "salary"),
                        name_parts=("firstName", "middleName", "lastName"), clip=clip)


def registrations(register: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current name per tenant (``_tenant``, ``_app_name``) and registration address per user
    (``_reg_user``, ``_ip``) from the register of both; the highest id is current."""
    def current(key: str, value: str, names: tuple) -> DataFrame:
        rows = latest_per_key(register.where(F.col(key).isNotNull()), key, "id")
        return rows.select(F.col(key).alias(names[0]), C.blank_to_null(value).alias(names[1]))

    return current("appId", "name", ("_tenant", "_app_name")), current("userId", "ip", ("_reg_user", "_ip"))


def build_user_info(src: Sources, vault: DataFrame | None, users: DataFrame,
                    profile: str = BATCH, register: DataFrame | None = None) -> Build:
    """One user_info row per built user from the latest profile, even with no profile.

    ``users`` are ``build_user`` rows (with ``_channel``). With ``register``, documents
    also hold the tenant's name and the address that the user registered from.
    """
    ud = latest_profiles(src.user_data, users, "user_id")
    ud = clean_profiles(ud, clip=(profile != STREAM))
    contacts = D.contact_documents(ud, ["userId"], "emergencyContact", vault, every_profile=False)
    if vault is not None:
        ud = lookup_token(ud, "bvn", vault, config.VT_ID_NUMBER, "_bvn_token")
    else:
        ud = ud.withColumn("_bvn_token", F.col("bvn"))
    missed = ud.where(F.col("bvn").isNotNull() & F.col("_bvn_token").isNull()).select("userId")
    ud = ud.join(contacts, on="userId", how="left")
    u = users.select("user_id", "app_id", "reg_time", "password", "_channel")
    j = u.join(ud, u["user_id"] == ud["userId"], "left")
    if register is not None:
        tenants, addresses = registrations(register)
        j = j.join(tenants, j["app_id"] == tenants["_tenant"], "left").join(addresses, j["user_id"] == addresses["_reg_user"], "left")
    else:
        j = j.withColumn("_app_name", null_str()).withColumn("_ip", null_str())
    if profile == STREAM:
        j = j.where((F.length(F.col("full_name")) > 0) | F.col("email").isNotNull() | F.col("bvn").isNotNull())
    empty_contacts = F.array(F.struct(null_str().alias("name"), null_str().alias("mobile"), null_str().alias("relation")))
    doc = D.profile_document({
        "full_name": F.nullif(F.col("full_name"), F.lit("")),
        "email": F.col("email"), "birthday": F.col("birthday"), "gender": F.col("gender"),
        "province": F.col("addressState"), "city": F.col("addressDistrict"), "detail": F.col("address"),
        "company": F.col("company"), "education": F.col("education"), "marital": F.col("marital"),
        "profession": F.col("profession"), "salary": F.col("salary"),
        "emergency_contacts": F.coalesce(F.col("emergency_contacts"), empty_contacts),
        "registration_ip": F.col("_ip"),
        "registration_time": F.when(F.col("reg_time") != 0, F.col("reg_time")),
        "children_num": F.col("numberOfChildren"), "pay_cycle": F.col("payCycle"),
        "salary_day": F.col("salaryDay"),
        "app_name": F.col("_app_name"), "app_id": F.col("app_id").cast("string"),
        "install_source": C.blank_to_null("_channel"),
    })
    rows = j.select(
        F.col("user_id"),
        F.coalesce(F.when(F.col("bvn").isNotNull(), F.col("_bvn_token")), F.lit("")).alias("id_number"),
        F.coalesce(F.col("full_name"), F.lit("")).alias("full_name"),
        F.coalesce(F.col("password"), F.lit("")).alias("password"),
        F.lit("").alias("live_image"), F.lit("").alias("id_card"),
        doc.alias("info"),
    )
    miss = users.select("user_id").join(missed, F.col("user_id") == F.col("userId"), "inner")
    rejects = reject_rows(miss, "user_info", F.col("user_id"), F.lit("token_miss"),
                          F.lit("bvn"), F.lit(config.VT_ID_NUMBER))
    return Build(rows, rejects)


# ------------------------------------------------------------------ user_bankcard

def build_user_bankcard(src: Sources, vault: DataFrame | None, users: DataFrame,
                        profile: str = BATCH, as_of_ms: int | None = None,
                        profiles: DataFrame | None = None) -> Build:
    """One default card per built user from the latest profile's bank details.

    The latest profile is picked before any filtering, so an older card never
    resurfaces. The stream profile keeps a blank bank code as ``''``.
    """
    ud = profiles if profiles is not None else latest_profiles(src.user_data, users, "user_id")
    ud = ud.join(users.select(F.col("user_id").alias("userId")).distinct(), on="userId", how="left_semi")
    code = F.trim(F.col("bankCode"))
    acct = F.trim(F.col("bankAccount"))
    c = ud.withColumn("_code", code).withColumn("_acct", acct)
    if profile == STREAM:
        c = c.withColumn("_ok", C.blank_to_null("_acct").isNotNull())
    else:
        c = c.withColumn("_ok", C.blank_to_null("_code").isNotNull() & C.blank_to_null("_acct").isNotNull())
    cand = c.where("_ok")
    if vault is not None:
        cand = lookup_token(cand, "_acct", vault, config.VT_BANK, "_acct_token")
    else:
        cand = cand.withColumn("_acct_token", F.col("_acct"))
    hit = cand.where(F.col("_acct_token").isNotNull())
    rows = hit.select(
        F.col("userId").alias("group_user_id"),
        F.coalesce(F.substring("_code", 1, 64), F.lit("")).alias("bank_code"),
        F.col("_acct_token").alias("bank_account_number"),
        F.lit(1).alias("is_default"),
    )
    rows = assign_surrogate_ids(rows, ["group_user_id", "bank_account_number"], as_of_ms)
    rows = rows.select(*BANKCARD_COLUMNS)
    rejects = reject_rows(cand.where(F.col("_acct_token").isNull()), "user_bankcard", F.col("userId"),
                          F.lit("token_miss"), F.lit("bankAccount"), F.lit(config.VT_BANK))
    return Build(rows, rejects)


# ------------------------------------------------------------------ user_product

def build_user_product(src: Sources, users: DataFrame, profile: str = BATCH,
                       applications: DataFrame | None = None) -> Build:
    """Latest application per (user, product) with a non-zero product, for built users."""
    ma = applications if applications is not None else src.market_application
    ma = ma.where(F.col("productId") != 0)
    ma = ma.join(users.select(F.col("user_id").alias("userId")).distinct(), on="userId", how="left_semi")
    latest = latest_per_key(ma, ["userId", "productId"], "id")
    amount = F.col("amount")
    unpaid = zero() if profile == STREAM else amount
    available = amount if profile == STREAM else zero()
    rows = latest.select(
        F.col("userId").alias("group_user_id"),
        F.col("productId").cast("string").alias("product_id"),
        amount.alias("credit_amount"),
        unpaid.alias("unpaid_amount"),
        zero().alias("locked_amount"),
        available.alias("available_amount"),
        F.lit(1).alias("is_open"),
        D.schemes_document(amount).alias("schemes"),
    )
    empty = src.spark.createDataFrame([], ", ".join(f"{c} string" for c in REJECT_COLUMNS))
    return Build(rows, empty)


# ------------------------------------------------------------------ applications

ELIGIBLE = ("eligible", "no_ad_token")


def application_facts(src: Sources, vault: DataFrame | None, loans: bool = False,
                      applications: DataFrame | None = None) -> DataFrame:
    """Market applications with their tokens and the first reason they cannot be built.

    Reasons, in order: ``no_market_no``, ``no_core_sn``, ``not_disbursed`` (only
    with ``loans``), ``no_mobile_token``, ``no_bank_token``, ``no_id_token``,
    ``no_ad_token``; otherwise ``eligible``.
    """
    ma = applications if applications is not None else src.market_application
    core_numbers = (src.core_application.select(F.col("ext_sn").alias("_core_no"))
                    .where(F.length(F.trim("_core_no")) > 0).distinct())
    m = ma.withColumn("_market_no", C.blank_to_null("applicationNo"))
    m = m.join(core_numbers, F.col("applicationNo") == F.col("_core_no"), "left")
    m = m.withColumn("_mobile_norm", C.normalize_phone("mobile"))
    m = m.withColumn("_bank_raw", C.blank_to_null("bankAccount"))
    m = m.withColumn("_gaid_raw", C.blank_to_null("gaid"))
    profiles = latest_profiles(src.user_data, ma, "userId").select(
        F.col("userId").alias("_bvn_user"), C.blank_to_null("bvn").alias("_bvn_raw"))
    m = m.join(profiles, F.col("userId") == F.col("_bvn_user"), "left")
    if vault is not None:
        m = lookup_tokens(m, ["id"], vault, {
            "_mobile_token": ("_mobile_norm", config.VT_MOBILE),
            "_bank_token": ("_bank_raw", config.VT_BANK),
            "_id_token": ("_bvn_raw", config.VT_ID_NUMBER),
            "_gaid_token": ("_gaid_raw", config.VT_GAID),
        })
    else:
        for raw, tok in (("_mobile_norm", "_mobile_token"), ("_bank_raw", "_bank_token"),
                         ("_bvn_raw", "_id_token"), ("_gaid_raw", "_gaid_token")):
            m = m.withColumn(tok, F.col(raw))
    reason = F.when(F.col("_market_no").isNull(), F.lit("no_market_no")) \
        .when(F.col("_core_no").isNull(), F.lit("no_core_sn"))
    if loans:
        reason = reason.when(~(F.coalesce(F.col("disburseTime"), F.lit(0)) > 0), F.lit("not_disbursed"))
    reason = (reason
              .when(F.col("_mobile_token").isNull(), F.lit("no_mobile_token"))
              .when(F.col("_bank_raw").isNotNull() & F.col("_bank_token").isNull(), F.lit("no_bank_token"))
              .when(F.col("_bvn_raw").isNotNull() & F.col("_id_token").isNull(), F.lit("no_id_token"))
              .when(F.col("_gaid_raw").isNotNull() & F.col("_gaid_token").isNull(), F.lit("no_ad_token"))
              .otherwise(F.lit("eligible")))
    return m.withColumn("reason", reason)


def application_pairs(src: Sources, vault: DataFrame | None, profile: str = BATCH,
                      applications: DataFrame | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Every (eligible market application, core row) pair as a wide target row.

    ``facts`` are the applications' ``application_facts`` where the caller has them. Internal columns (prefixed ``_``) carry the source ids and raw times the
    loan and edge builders need.
    """
    if facts is None:
        facts = application_facts(src, vault, applications=applications)
    facts = facts.where(F.col("reason").isin(*ELIGIBLE))
    core = src.core_application.select(
        F.col("id").alias("_core_id"), F.col("sn").alias("_core_sn"),
        F.col("orig_fee").alias("_core_fee"), F.col("apply_time").alias("_core_apply"),
        F.col("audit_time").alias("_core_audit"), F.col("ext_sn").alias("_ext_sn"))
    j = facts.join(core, F.col("applicationNo") == F.col("_ext_sn"), "inner")
    stream = profile == STREAM
    if not stream:
        pays = last_payments(src.core_application, src.repay_record).withColumnRenamed("ext_sn", "_pay_no")
        j = j.join(pays, F.col("applicationNo") == F.col("_pay_no"), "left")
        last_paid = C.epoch_ms(F.coalesce("last_repay_time", F.lit(0)))
    else:
        last_paid = zero()

    def money(name):
        v = F.col(name)
        return C.clamp_zero(v, keep_null=True) if stream else v

    status_src = F.coalesce(F.col("status"), F.lit(0)) if stream else F.col("status")
    apply_ms = C.epoch_ms("applyDate")
    plan_doc = D.repayment_plan_document(
        money("disburseAmount"), F.col("_core_fee"), money("repayment"), F.col("term"),
        None if stream else F.col("applyDate"), None if stream else F.col("dueDate"))
    scheme_param = D.scheme_param_document() if stream else F.lit(config.APPLICATION_SCHEME_PARAM)
    v1, v2, v3 = config.CALCULATOR_VERSIONS
    return j.select(
        C.format_application_no("appId", "_market_no").alias("application_no"),
        F.col("_mobile_token").alias("mobile"),
        F.col("_market_no").alias("sn"),
        F.coalesce(F.col("_id_token"), F.lit("")).alias("id_number"),
        F.col("_gaid_token").alias("gaid_idfa"),
        F.coalesce(F.col("_bank_token"), F.lit("")).alias("bank_account_number"),
        F.coalesce(F.col("bankCode"), F.lit("")).alias("bank_code"),
        F.coalesce(F.col("deviceDataId").cast("string"), F.lit("")).alias("device_uuid"),
        F.col("productId").cast("string").alias("product_id"),
        plan_doc.alias("repayment_plan"),
        F.lit("").alias("coupon_code"),
        F.lit("").alias("bank_account_name"),
        null_str().alias("session_id"),
        F.lit(config.APPLICATION_BID).alias("bid"),
        F.lit(config.APPLICATION_APP_VERSION).alias("app_version"),
        F.lit(config.SCHEME_ID).alias("product_scheme_id"),
        scheme_param.alias("product_scheme_param"),
        F.when(F.col("repeatLoan") == 0, 1).otherwise(0).alias("is_first_apply"),
        F.col("term").cast("int").alias("term"),
        C.map_application_status(status_src).alias("status"),
        F.lit(0).alias("is_test"),
        F.lit(0).alias("is_auto_apply"),
        F.lit(1).alias("periods"),
        F.lit(1).alias("repayment_method"),
        F.lit(v1).alias("product_calculator_version"),
        F.lit(v2).alias("repay_calculator_version"),
        F.lit(v3).alias("rollover_calculator_version"),
        F.col("appId").alias("app_id"),
        F.col("userId").alias("user_id"),
        F.col("userId").alias("group_user_id"),
        money("amount").alias("credit_limit"),
        money("amount").alias("loan_amount"),
        money("disburseAmount").alias("principal"),
        money("disburseAmount").alias("disbursed_amount"),
        money("repayment").alias("total_amount"),
        apply_ms.alias("created_time"),
        C.epoch_ms("_core_apply").alias("submited_time"),
        C.epoch_ms("_core_audit").alias("reviewed_time"),
        C.epoch_ms("disburseTime").alias("disbursed_time"),
        last_paid.alias("last_paid_time"),
        C.epoch_ms("paidTime").alias("paid_off_time"),
        F.when(apply_ms > 0, apply_ms + F.lit(config.LOCK_DAYS * 86400 * 1000)).otherwise(zero())
        .alias("lock_expire_time"),
        F.col("id").alias("_source_id"),
        F.col("_core_id"), F.col("_core_sn"),
        F.col("disburseTime").alias("_disburse_raw"),
        F.col("paidTime").alias("_paid_raw"),
        F.col("created").alias("_created"),
        F.col("_id_token"), F.col("_bank_token"), F.col("_gaid_token"),
    )


def build_application(src: Sources, vault: DataFrame | None, profile: str = BATCH,
                      applications: DataFrame | None = None) -> Build:
    """One target application per key (mobile, group_user_id, sn); the first by
    source id (then core row id) wins when several pairs share a key."""
    pairs = application_pairs(src, vault, profile, applications)
    rows = dedupe_ordered(pairs, TARGET_KEYS["application"], ["_source_id", "_core_id"], keep="first")
    return Build(rows, application_rejects(application_facts(src, vault, applications=applications)))


def application_rejects(facts: DataFrame) -> DataFrame:
    bad = facts.where(~F.col("reason").isin(*ELIGIBLE))
    return reject_rows(bad, "application", F.col("id"), F.col("reason"), F.lit("application"))


# ------------------------------------------------------------------ loan

def loan_rows(apps: DataFrame, plans: DataFrame, profile: str = BATCH,
              paid_factor: int = config.LOAN_PAID_TIME_FACTOR) -> DataFrame:
    """Loans of application pairs (with ``application_no``, ``_core_sn``,
    ``_paid_raw``, ``_source_id``, ``_core_id``) from their current plan rows."""
    stream = profile == STREAM
    a = apps.select("application_no", "_core_sn", "_paid_raw", "_source_id", "_core_id", "_disburse_raw")
    j = a.join(plans, a["_core_sn"] == plans["sn"], "inner")
    tz = config.STREAM_TIME_ZONE if stream else config.BATCH_TIME_ZONE
    thr = config.STREAM_MS_THRESHOLD if stream else config.MS_THRESHOLD

    def money(name):
        v = F.coalesce(F.col(name), zero())
        return C.clamp_zero(v) if stream else v

    settle = F.coalesce(F.col("settle_time"), zero())
    paid_raw = F.coalesce(F.col("_paid_raw"), zero()) * F.lit(paid_factor)
    repaid = F.coalesce(F.col("repaid_amt"), zero())
    paid_amount = F.when(F.col("status").isin(2, 4), repaid).otherwise(zero())
    return j.select(
        C.format_loan_no("sn", 1, 0).alias("loan_no"),
        F.col("application_no"),
        F.lit(1).alias("period"),
        F.lit(0).alias("roll_sequence"),
        C.derive_loan_status("status", "repaid_amt").alias("status"),
        C.epoch_date("start_date", tz, thr).alias("start_date"),
        C.epoch_date("due_date", tz, thr).alias("due_date"),
        C.epoch_date("due_date", tz, thr).alias("due_date_final"),
        F.when(settle > 0, C.epoch_date(settle, tz, thr)).alias("paid_off_date"),
        money("prin_amt").alias("principal"),
        money("interest").alias("interest"),
        money("orig_fee").alias("admin_fee"),
        money("penalty").alias("penalty_amount"),
        money("amt").alias("total_amount"),
        (C.clamp_zero(paid_amount) if stream else paid_amount).alias("paid_amount"),
        F.when(paid_raw > 0, paid_raw).alias("paid_time"),
        C.timestamp_ms("created_at").alias("created_time"),
        zero().alias("service_fee"), zero().alias("tax_fee"), zero().alias("reduction_amount"),
        F.col("_source_id"), F.col("_core_id"), F.col("_disburse_raw"),
    )


def build_loan(src: Sources, pairs: DataFrame, profile: str = BATCH) -> Build:
    """One loan per built application key from the current plan of its core sn."""
    plans = current_repay_plans(src.repay_plan)
    rows = loan_rows(pairs, plans, profile)
    rows = dedupe_ordered(rows, TARGET_KEYS["loan"], ["_source_id", "_core_id"], keep="first")
    no_plan = pairs.join(plans.select(F.col("sn").alias("_core_sn")), on="_core_sn", how="left_anti")
    rejects = reject_rows(no_plan, "loan", F.col("_source_id"), F.lit("no_repay_plan"), F.lit("sn"))
    return Build(rows, rejects)


def stream_application_pairs(src: Sources, applications: DataFrame | None = None) -> DataFrame:
    """Disbursed market applications with their core rows, for the loan sync (no token work)."""
    ma = applications if applications is not None else src.market_application
    ma = ma.where((F.col("disburseTime") > 0) & (F.length(F.trim("applicationNo")) > 0))
    core = src.core_application.select(F.col("id").alias("_core_id"), F.col("sn").alias("_core_sn"),
                                       F.col("ext_sn").alias("_ext_sn"))
    j = ma.join(core, F.col("applicationNo") == F.col("_ext_sn"), "inner")
    return j.select(
        C.format_application_no("appId", "applicationNo").alias("application_no"),
        F.col("id").alias("_source_id"), "_core_id", "_core_sn",
        F.col("paidTime").alias("_paid_raw"), F.col("disburseTime").alias("_disburse_raw"))


# ------------------------------------------------------------------ id_mapping

EDGE_TYPES = [
    ("mobile", None),
    ("gaid_idfa", config.VT_GAID),
    ("device_uuid", None),
    ("bank_account", config.VT_BANK),
    ("id_number", config.VT_ID_NUMBER),
    ("id2", config.VT_ID2),
]


def edge_candidates(src: Sources, vault: DataFrame | None, applications: DataFrame | None = None) -> DataFrame:
    """Up to six identity edges per application with a core row, anchored on the
    applicant's phone token, each with the application that it comes from (``_src_id``).
    Values without a token have no ``mapping_id``."""
    ma = applications if applications is not None else src.market_application
    core_numbers = src.core_application.select(F.col("ext_sn").alias("applicationNo")).distinct()
    ma = ma.where(F.length(F.trim("applicationNo")) > 0).join(core_numbers, on="applicationNo", how="left_semi")
    ma = ma.withColumn("_mobile_norm", C.normalize_phone("mobile"))
    if vault is not None:
        ma = lookup_token(ma, "_mobile_norm", vault, config.VT_MOBILE, "_anchor")
    else:
        ma = ma.withColumn("_anchor", F.col("_mobile_norm"))
    anchored = ma.where(F.col("_anchor").isNotNull())
    bvn = latest_profiles(src.user_data, anchored, "userId").select(
        F.col("userId").alias("_bvn_user"), F.col("bvn").alias("_bvn"))
    cred = src.market_user.select(F.col("id").alias("_cred_user"), F.col("credentialNo").alias("_cred"))
    a = (anchored.join(bvn, F.col("userId") == F.col("_bvn_user"), "left")
         .join(cred, F.col("userId") == F.col("_cred_user"), "left"))
    raw = {
        "mobile": F.col("_anchor"),
        "gaid_idfa": F.col("gaid"),
        "device_uuid": F.col("deviceDataId").cast("string"),
        "bank_account": F.col("bankAccount"),
        "id_number": F.col("_bvn"),
        "id2": F.col("_cred"),
    }
    edges = a.select(
        F.col("_anchor").alias("id"), F.col("appId").cast("int").alias("app_id"),
        F.col("id").alias("_src_id"), C.timestamp_ms("created").alias("_event_time"),
        F.inline(F.array(*[
            F.struct(F.lit(t).alias("type"), F.trim(raw[t]).alias("raw_value"),
                     F.lit(vt).cast("string").alias("vt_type"))
            for t, vt in EDGE_TYPES
        ])),
    ).where(F.length("raw_value") > 0)
    if vault is None:
        return edges.withColumn("mapping_id", F.col("raw_value"))
    found = edges.join(active_tokens(vault), on=["vt_type", "raw_value"], how="left")
    return found.withColumn("mapping_id", F.when(F.col("vt_type").isNull(), F.col("raw_value")).otherwise(F.col("token"))).drop("token")


def split_edges(candidates: DataFrame) -> Build:
    """The edges among ``edge_candidates``, and the values without a token."""
    rejects = reject_rows(candidates.where(F.col("mapping_id").isNull()), "id_mapping", F.col("_src_id"),
                          F.lit("token_miss"), F.col("type"), F.col("vt_type"))
    return Build(candidates.where(F.col("mapping_id").isNotNull()), rejects)


def identity_edges(src: Sources, vault: DataFrame | None, applications: DataFrame | None = None) -> Build:
    """The identity edges of applications with a core row, each with its application (``_src_id``)."""
    return split_edges(edge_candidates(src, vault, applications))


def build_id_mapping(src: Sources, vault: DataFrame | None,
                     applications: DataFrame | None = None) -> Build:
    """Identity edges, each once, with the event time of the application with the highest id."""
    edges = identity_edges(src, vault, applications)
    return Build(distinct_edges(edges.rows), edges.rejects)


def distinct_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, with the event time of the application with the highest id."""
    return edges.groupBy("id", "app_id", "mapping_id", "type").agg(
        F.max_by("_event_time", "_src_id").alias("event_time"),
        F.max("_src_id").alias("_src_id"))
