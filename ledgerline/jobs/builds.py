"""Jobs that build target rows and standardised source values from one folder of
lending tables. Each job takes ``(spark, root)`` and returns a lazy DataFrame
whose columns are the job's published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.audit import profiles as A
from ledgerline.builders import targets as T
from ledgerline.functions import columns as C
from ledgerline.functions import documents as D
from ledgerline.jobs.common import open_sources
from ledgerline.jobs.sqlparts import (TOKENS_CTE, app_no, epoch_date, epoch_ms, latest, middle,
                                      norm_phone, suffix)
from ledgerline.operators.rows import latest_per_key
from ledgerline.operators.surrogate import assign_surrogate_ids as _assign_ids
from ledgerline.plans import core as P
from ledgerline.plans import specs as S

# Fixed reference time of the surrogate-id job, so reruns give the same ids.
SURROGATE_AS_OF_MS = 1798761600000


# ------------------------------------------------------------------ target builders

def build_user(spark: SparkSession, root: str) -> DataFrame:
    """Target users: one per account whose normalised phone has a mobile token."""
    src = open_sources(spark, root)
    rows = T.build_user(src, src.vt_token_cache).rows
    return rows.select("user_id", "mobile", "app_id", "closed_time", "reg_time", "password",
                       "reg_device_uuid", "utm_source", "campaign_id", "ad_group_id", "test_flag")


BUILD_USER_SQL = f"""
WITH {TOKENS_CTE},
mu AS (SELECT *, {norm_phone('mobile')} AS mobile_norm FROM market_user),
pw AS (SELECT appId, phone, password FROM (
         SELECT appId, {norm_phone('mobile')} AS phone, password,
                row_number() OVER (PARTITION BY appId, {norm_phone('mobile')} ORDER BY id DESC) AS rn
         FROM log_user_password) WHERE rn = 1 AND phone IS NOT NULL),
ch AS {latest('device_ad_channel', 'deviceId', 'id DESC')}
SELECT mu.id AS user_id, t.token AS mobile, mu.appId AS app_id,
       CASE WHEN mu.isCancel = 1 THEN coalesce(epoch_ms(mu.updated), 0) ELSE 0 END AS closed_time,
       coalesce(epoch_ms(mu.created), 0) AS reg_time,
       coalesce(pw.password, '') AS password,
       coalesce(d.deviceUUID, '') AS reg_device_uuid,
       CASE upper(trim(ch.channel)) WHEN 'ORGANIC' THEN 'organic' WHEN 'FB' THEN 'facebook'
            WHEN 'TT' THEN 'tiktok' WHEN 'GG' THEN 'google' END AS utm_source,
       CASE WHEN ch.channel = 'GG' THEN ch.google_ads_campaign_id
            WHEN ch.channel = 'FB' THEN ch.fb_install_referrer_campaign_id END AS campaign_id,
       CASE WHEN ch.channel = 'GG' THEN ch.google_ads_adgroup_id
            WHEN ch.channel = 'FB' THEN ch.fb_install_referrer_campaign_group_id END AS ad_group_id,
       CAST(0 AS BIGINT) AS test_flag
FROM mu JOIN tok t ON t.vt_type = 'mobile' AND t.raw_value = mu.mobile_norm
LEFT JOIN pw ON pw.appId = mu.appId AND pw.phone = mu.mobile_norm
LEFT JOIN device d ON d.id = mu.deviceId
LEFT JOIN ch ON ch.deviceId = mu.deviceId
"""


def build_user_info(spark: SparkSession, root: str) -> DataFrame:
    """One user_info row per built user with the 26-key profile document."""
    src = open_sources(spark, root)
    users = T.build_user(src, src.vt_token_cache).rows
    return T.build_user_info(src, src.vt_token_cache, users).rows.select(*T.USER_INFO_COLUMNS)


def build_user_bankcard(spark: SparkSession, root: str) -> DataFrame:
    """One default card per built user from the latest profile's bank details."""
    src = open_sources(spark, root)
    users = T.build_user(src, src.vt_token_cache).rows
    return T.build_user_bankcard(src, src.vt_token_cache, users, as_of_ms=SURROGATE_AS_OF_MS).rows


def build_user_product(spark: SparkSession, root: str) -> DataFrame:
    """One product line per built user and product from the latest application."""
    src = open_sources(spark, root)
    users = T.build_user(src, src.vt_token_cache).rows
    return T.build_user_product(src, users).rows.select(*T.PRODUCT_COLUMNS)


BUILD_USER_PRODUCT_SQL = f"""
WITH {TOKENS_CTE},
users AS (SELECT mu.id FROM market_user mu JOIN tok t
          ON t.vt_type = 'mobile' AND t.raw_value = {norm_phone('mu.mobile')}),
a AS (SELECT *, row_number() OVER (PARTITION BY userId, productId ORDER BY id DESC) AS rn
      FROM market_application WHERE productId <> 0 AND userId IN (SELECT id FROM users))
SELECT userId AS group_user_id, CAST(productId AS VARCHAR) AS product_id,
       amount AS credit_amount, amount AS unpaid_amount, CAST(0 AS BIGINT) AS locked_amount,
       CAST(0 AS BIGINT) AS available_amount, 1 AS is_open,
       '[{{"schemeId":"PROD-002-D7","amountRange":[' || amount || ']}}]' AS schemes
FROM a WHERE rn = 1
"""


def build_application(spark: SparkSession, root: str) -> DataFrame:
    """One target application (42 columns) per key from eligible market applications."""
    src = open_sources(spark, root)
    return T.build_application(src, src.vt_token_cache).rows.select(*T.APPLICATION_COLUMNS)


def build_loan(spark: SparkSession, root: str) -> DataFrame:
    """One loan per built application key from the current plan of its core sn."""
    src = open_sources(spark, root)
    pairs = T.application_pairs(src, src.vt_token_cache)
    return T.build_loan(src, pairs).rows.select(
        "application_no", "period", "roll_sequence", "loan_no", "status", "principal", "interest",
        "admin_fee", "penalty_amount", "total_amount", "paid_amount", "paid_time", "start_date",
        "due_date", "paid_off_date", "created_time")


# Eligible applications (tokens for phone, bank and id number) with their core rows.
_ELIGIBLE_PAIRS_SQL = f"""
prof AS (SELECT userId, nullif(trim(bvn), '') AS bvn_raw FROM {latest('user_data', 'userId', 'id DESC')}),
m AS (SELECT a.*, {norm_phone('a.mobile')} AS mobile_norm, nullif(trim(a.bankAccount), '') AS bank_raw,
             p.bvn_raw
      FROM market_application a LEFT JOIN prof p ON p.userId = a.userId
      WHERE trim(a.applicationNo) <> ''),
e AS (SELECT m.* FROM m
      JOIN tok tm ON tm.vt_type = 'mobile' AND tm.raw_value = m.mobile_norm
      LEFT JOIN tok tb ON tb.vt_type = 'bank_account' AND tb.raw_value = m.bank_raw
      LEFT JOIN tok ti ON ti.vt_type = 'id_number' AND ti.raw_value = m.bvn_raw
      WHERE (m.bank_raw IS NULL OR tb.token IS NOT NULL) AND (m.bvn_raw IS NULL OR ti.token IS NOT NULL)),
pairs AS (SELECT e.*, c.id AS core_id, c.sn AS core_sn
          FROM e JOIN core_application c ON c.ext_sn = e.applicationNo)
"""

BUILD_LOAN_SQL = f"""
WITH {TOKENS_CTE}, {_ELIGIBLE_PAIRS_SQL},
plan AS {latest('repay_plan', 'sn', 'plan_sn DESC, created_at DESC')},
l AS (SELECT {app_no('pairs.appId', 'pairs.applicationNo')} AS application_no,
             1 AS period, 0 AS roll_sequence,
             'ng-' || CAST(p.sn AS VARCHAR) || '-01000' AS loan_no,
             CASE WHEN p.status = 1 AND p.repaid_amt = 0 THEN 20 WHEN p.status = 1 THEN 24
                  WHEN p.status = 3 THEN 23 WHEN p.status = 4 THEN 25 WHEN p.status = 2 THEN 27
                  ELSE p.status END AS status,
             p.prin_amt AS principal, p.interest AS interest, p.orig_fee AS admin_fee,
             p.penalty AS penalty_amount, p.amt AS total_amount,
             CASE WHEN p.status IN (2, 4) THEN p.repaid_amt ELSE 0 END AS paid_amount,
             CASE WHEN coalesce(pairs.paidTime, 0) * 100 > 0 THEN pairs.paidTime * 100 END AS paid_time,
             {epoch_date('p.start_date')} AS start_date,
             {epoch_date('p.due_date')} AS due_date,
             CASE WHEN p.settle_time > 0 THEN {epoch_date('p.settle_time')} END AS paid_off_date,
             epoch_ms(p.created_at) AS created_time,
             pairs.id AS source_id, pairs.core_id
      FROM pairs JOIN plan p ON p.sn = pairs.core_sn)
SELECT * EXCLUDE (source_id, core_id, rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY application_no, period, roll_sequence
                               ORDER BY source_id, core_id) AS rk FROM l) WHERE rk = 1
"""


def build_id_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Identity edges per application with a core row, anchored on the phone token."""
    src = open_sources(spark, root)
    return T.build_id_mapping(src, src.vt_token_cache).rows.select(*T.ID_MAPPING_COLUMNS)


BUILD_ID_MAPPING_SQL = f"""
WITH {TOKENS_CTE},
prof AS (SELECT userId, bvn FROM {latest('user_data', 'userId', 'id DESC')}),
a AS (SELECT a.*, t.token AS anchor FROM market_application a
      JOIN tok t ON t.vt_type = 'mobile' AND t.raw_value = {norm_phone('a.mobile')}
      WHERE trim(a.applicationNo) <> '' AND a.applicationNo IN (SELECT ext_sn FROM core_application)),
b AS (SELECT a.*, p.bvn, u.credentialNo FROM a LEFT JOIN prof p ON p.userId = a.userId
      LEFT JOIN market_user u ON u.id = a.userId),
e AS (
  SELECT anchor AS id, CAST(appId AS INTEGER) AS app_id, id AS src_id, epoch_ms(created) AS et,
         'mobile' AS type, trim(anchor) AS raw, NULL AS vt FROM b
  UNION ALL SELECT anchor, CAST(appId AS INTEGER), id, epoch_ms(created), 'gaid_idfa', trim(gaid), 'gaid_idfa' FROM b
  UNION ALL SELECT anchor, CAST(appId AS INTEGER), id, epoch_ms(created), 'device_uuid',
                   trim(CAST(deviceDataId AS VARCHAR)), NULL FROM b
  UNION ALL SELECT anchor, CAST(appId AS INTEGER), id, epoch_ms(created), 'bank_account', trim(bankAccount),
                   'bank_account' FROM b
  UNION ALL SELECT anchor, CAST(appId AS INTEGER), id, epoch_ms(created), 'id_number', trim(bvn), 'id_number' FROM b
  UNION ALL SELECT anchor, CAST(appId AS INTEGER), id, epoch_ms(created), 'id2', trim(credentialNo), 'id2' FROM b),
f AS (SELECT e.id, e.app_id, e.src_id, e.et, e.type,
             CASE WHEN e.vt IS NULL THEN e.raw ELSE t.token END AS mapping_id
      FROM e LEFT JOIN tok t ON t.vt_type = e.vt AND t.raw_value = e.raw
      WHERE e.raw IS NOT NULL AND e.raw <> '')
SELECT id, app_id, mapping_id, type, arg_max(et, src_id) AS event_time
FROM f WHERE mapping_id IS NOT NULL GROUP BY id, app_id, mapping_id, type
"""


def build_profile_json(spark: SparkSession, root: str) -> DataFrame:
    """The 26-key profile document of each user's latest profile (no tokens)."""
    src = open_sources(spark, root)
    ud = T.clean_profiles(T.latest_profiles(src.user_data))
    contacts = D.contact_documents(ud, ["userId"], "emergencyContact", None)
    ud = ud.join(contacts, on="userId", how="left")
    accounts = src.market_user.select(F.col("id").alias("userId"), "appId",
                                      C.timestamp_ms("created").alias("_reg"))
    ud = ud.join(accounts, on="userId", how="left")
    doc = D.profile_document({
        "full_name": F.nullif(F.col("full_name"), F.lit("")), "email": F.col("email"),
        "birthday": F.col("birthday"), "gender": F.col("gender"), "province": F.col("addressState"),
        "city": F.col("addressDistrict"), "detail": F.col("address"), "company": F.col("company"),
        "education": F.col("education"), "marital": F.col("marital"), "profession": F.col("profession"),
        "salary": F.col("salary"), "emergency_contacts": F.col("emergency_contacts"),
        "registration_time": F.when(F.col("_reg") != 0, F.col("_reg")),
        "children_num": F.col("numberOfChildren"), "pay_cycle": F.col("payCycle"),
        "salary_day": F.col("salaryDay"), "app_id": F.col("appId").cast("string"),
    })
    return ud.select("userId", "id", doc.alias("info"))


def normalize_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Each latest profile's contact list as normalised entries with phone tokens."""
    src = open_sources(spark, root)
    ud = T.latest_profiles(src.user_data)
    docs = D.contact_documents(ud, ["userId"], "emergencyContact", src.vt_token_cache)
    return docs.select("userId", F.size("emergency_contacts").alias("entries"),
                       D.to_json_keep_nulls(F.col("emergency_contacts")).alias("emergency_contacts"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each latest profile's stored contact text as the tokenised contact document the
    change-driven sync writes: phone-like values replaced by their ``mobile`` token."""
    src = open_sources(spark, root)
    ud = T.latest_profiles(src.user_data)
    return D.tokenize_documents(ud, ["userId"], "emergencyContact", src.vt_token_cache)


def assign_surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Time / node / sequence ids for the built bank cards."""
    src = open_sources(spark, root)
    users = T.build_user(src, src.vt_token_cache).rows
    cards = T.build_user_bankcard(src, src.vt_token_cache, users, as_of_ms=SURROGATE_AS_OF_MS).rows
    return cards.select("group_user_id", "bank_account_number", "id")


# ------------------------------------------------------------------ current rows

def latest_profile(spark: SparkSession, root: str) -> DataFrame:
    """The whole user_data row with the highest id per user."""
    src = open_sources(spark, root)
    return latest_per_key(src.user_data, "userId", "id").select(
        "userId", "id", "bvn", "firstName", "lastName", "bankCode", "bankAccount", "created")


LATEST_PROFILE_SQL = f"""
SELECT userId, id, bvn, firstName, lastName, bankCode, bankAccount, created
FROM {latest('user_data', 'userId', 'id DESC')}
"""


def current_repay_plan(spark: SparkSession, root: str) -> DataFrame:
    """The current schedule row (highest plan_sn) per core sn."""
    src = open_sources(spark, root)
    return T.current_repay_plans(src.repay_plan).select(
        "sn", "plan_sn", "status", "amt", "repaid_amt", "due_date", "settle_time")


CURRENT_REPAY_PLAN_SQL = """
SELECT DISTINCT sn, plan_sn, status, amt, repaid_amt, due_date, settle_time
FROM repay_plan r WHERE plan_sn = (SELECT max(plan_sn) FROM repay_plan q WHERE q.sn = r.sn)
"""


def last_payment(spark: SparkSession, root: str) -> DataFrame:
    """Latest repay_time per market number over all of its core rows."""
    src = open_sources(spark, root)
    return T.last_payments(src.core_application, src.repay_record)


LAST_PAYMENT_SQL = """
SELECT c.ext_sn, max(r.repay_time) AS last_repay_time
FROM repay_record r JOIN core_application c ON c.sn = r.sn GROUP BY c.ext_sn
"""


def derive_attribution(spark: SparkSession, root: str) -> DataFrame:
    """utm_source and campaign / ad-group ids per device from its latest channel row."""
    src = open_sources(spark, root)
    return T.attribution(src.device_ad_channel).select("deviceId", "utm_source", "campaign_id", "ad_group_id")


DERIVE_ATTRIBUTION_SQL = f"""
SELECT deviceId,
       CASE upper(trim(channel)) WHEN 'ORGANIC' THEN 'organic' WHEN 'FB' THEN 'facebook'
            WHEN 'TT' THEN 'tiktok' WHEN 'GG' THEN 'google' END AS utm_source,
       CASE WHEN channel = 'GG' THEN google_ads_campaign_id
            WHEN channel = 'FB' THEN fb_install_referrer_campaign_id END AS campaign_id,
       CASE WHEN channel = 'GG' THEN google_ads_adgroup_id
            WHEN channel = 'FB' THEN fb_install_referrer_campaign_group_id END AS ad_group_id
FROM {latest('device_ad_channel', 'deviceId', 'id DESC')}
"""


def derive_loan_status(spark: SparkSession, root: str) -> DataFrame:
    """Loan status derived from each sn's current plan row."""
    src = open_sources(spark, root)
    cur = T.current_repay_plans(src.repay_plan)
    return cur.select("sn", F.col("status").alias("plan_status"),
                      C.derive_loan_status("status", "repaid_amt").alias("loan_status"))


DERIVE_LOAN_STATUS_SQL = f"""
SELECT sn, status AS plan_status,
       CASE WHEN status = 1 AND repaid_amt = 0 THEN 20 WHEN status = 1 THEN 24 WHEN status = 3 THEN 23
            WHEN status = 4 THEN 25 WHEN status = 2 THEN 27 ELSE status END AS loan_status
FROM {latest('repay_plan', 'sn', 'plan_sn DESC')}
"""


# ------------------------------------------------------------------ standardised values

def map_application_status(spark: SparkSession, root: str) -> DataFrame:
    """Market status codes mapped to target status codes."""
    src = open_sources(spark, root)
    return src.market_application.select("id", "status", C.map_application_status("status").alias("target_status"))


MAP_APPLICATION_STATUS_SQL = """
SELECT id, status,
       CASE WHEN status IN (0, 1, 2, 4) THEN 1 WHEN status = 5 THEN 3 WHEN status IN (3, 6) THEN 5
            WHEN status = 8 THEN 7 WHEN status = 7 THEN 11 WHEN status IN (9, 10) THEN 13
            WHEN status = 12 THEN 15 WHEN status IN (11, 13, 14, 16) THEN 20 WHEN status = 15 THEN 23
            WHEN status IN (17, 18, 19) THEN 27 ELSE status END AS target_status
FROM market_application
"""

MONEY_COLUMNS = ["amount", "shouldLoanAmount", "repayment", "disburseAmount"]


def clamp_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Money columns of market applications with negatives set to 0, and how many changed."""
    src = open_sources(spark, root)
    changed = sum((F.coalesce(F.col(c) < 0, F.lit(False))).cast("int") for c in MONEY_COLUMNS)
    return src.market_application.select("id", *[C.clamp_zero(c).alias(c) for c in MONEY_COLUMNS],
                                         changed.alias("clamped"))


CLAMP_AMOUNTS_SQL = """
SELECT id,
       CASE WHEN amount < 0 THEN 0 ELSE amount END AS amount,
       CASE WHEN shouldLoanAmount < 0 THEN 0 ELSE shouldLoanAmount END AS shouldLoanAmount,
       CASE WHEN repayment < 0 THEN 0 ELSE repayment END AS repayment,
       CASE WHEN disburseAmount < 0 THEN 0 ELSE disburseAmount END AS disburseAmount,
       CAST(coalesce(amount < 0, false) AS INTEGER) + CAST(coalesce(shouldLoanAmount < 0, false) AS INTEGER)
       + CAST(coalesce(repayment < 0, false) AS INTEGER) + CAST(coalesce(disburseAmount < 0, false) AS INTEGER)
       AS clamped
FROM market_application
"""


def normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Account phones in the +234 form the vault is keyed by."""
    src = open_sources(spark, root)
    return src.market_user.select("id", C.normalize_phone("mobile").alias("mobile_norm"))


NORMALIZE_PHONES_SQL = f"SELECT id, {norm_phone('mobile')} AS mobile_norm FROM market_user"


def expand_phone_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Ordered phone spellings per password-log row."""
    src = open_sources(spark, root)
    return src.log_user_password.select("id", C.phone_candidates("mobile").alias("candidates"))


EXPAND_PHONE_CANDIDATES_SQL = """
WITH t AS (SELECT id, trim(mobile) AS m FROM log_user_password)
SELECT id, CASE WHEN m IS NULL OR m = '' THEN CAST([] AS VARCHAR[]) ELSE list_filter(
  CASE WHEN m LIKE '+234%' THEN [m, substring(m, 5)]
       WHEN m LIKE '234%' THEN [m, '+' || m, substring(m, 4)]
       WHEN m LIKE '0%' THEN [m, '+234' || substring(m, 2), substring(m, 2)]
       ELSE [m, '+234' || m] END, lambda x: x <> '') END AS candidates
FROM t
"""


def normalize_epochs(spark: SparkSession, root: str) -> DataFrame:
    """Market application times as epoch ms and the UTC due day."""
    src = open_sources(spark, root)
    return src.market_application.select(
        "id", C.epoch_ms("applyDate").alias("apply_ms"), C.epoch_ms("dueDate").alias("due_ms"),
        C.epoch_ms("disburseTime").alias("disburse_ms"), C.epoch_date("dueDate").alias("due_day"))


NORMALIZE_EPOCHS_SQL = f"""
SELECT id, {epoch_ms('applyDate')} AS apply_ms, {epoch_ms('dueDate')} AS due_ms,
       {epoch_ms('disburseTime')} AS disburse_ms, {epoch_date('dueDate')} AS due_day
FROM market_application
"""


def clean_profile_text(spark: SparkSession, root: str) -> DataFrame:
    """Profile text clipped to target widths, trimmed, blanks as NULL, with the full name."""
    src = open_sources(spark, root)
    return T.clean_profiles(src.user_data).select("id", "bvn", "email", "address", "bankAccount", "full_name")


def _clip(c: str, w: int) -> str:
    return f"nullif(trim(substring({c}, 1, {w})), '')"


CLEAN_PROFILE_TEXT_SQL = f"""
SELECT id, {_clip('bvn', 64)} AS bvn, {_clip('email', 128)} AS email, {_clip('address', 255)} AS address,
       {_clip('bankAccount', 64)} AS bankAccount,
       concat_ws(' ', {_clip('firstName', 64)}, {_clip('middleName', 64)}, {_clip('lastName', 64)}) AS full_name
FROM user_data
"""


def format_business_keys(spark: SparkSession, root: str) -> DataFrame:
    """Canonical application and loan numbers per market application and core row."""
    src = open_sources(spark, root)
    m, c = src.market_application, src.core_application
    j = m.join(c.select(F.col("sn"), F.col("ext_sn")), m["applicationNo"] == F.col("ext_sn"), "inner")
    return j.select("id", "sn", C.format_application_no("appId", "applicationNo").alias("application_no"),
                    C.format_loan_no("sn").alias("loan_no"))


FORMAT_BUSINESS_KEYS_SQL = f"""
SELECT m.id, c.sn, {app_no('m.appId', 'm.applicationNo')} AS application_no,
       'ng-' || CAST(c.sn AS VARCHAR) || '-01000' AS loan_no
FROM market_application m JOIN core_application c ON c.ext_sn = m.applicationNo
"""


def key_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Market number to core sn with canonical keys and the number of core rows per number."""
    src = open_sources(spark, root)
    return A.key_crosswalk(src.market_application, src.core_application)


KEY_CROSSWALK_SQL = f"""
WITH n AS (SELECT ext_sn, count(*) AS core_matches FROM core_application GROUP BY ext_sn)
SELECT m.id, c.sn, {app_no('m.appId', 'm.applicationNo')} AS application_no,
       'ng-' || CAST(c.sn AS VARCHAR) || '-01000' AS loan_no, n.core_matches
FROM market_application m JOIN core_application c ON c.ext_sn = m.applicationNo
JOIN n ON n.ext_sn = m.applicationNo
WHERE trim(m.applicationNo) <> ''
"""


def split_business_keys(spark: SparkSession, root: str) -> DataFrame:
    """Tenant, market number and core sn recovered from target loan keys."""
    src = open_sources(spark, root)
    return A.split_business_keys(src.tgt_loan)


SPLIT_BUSINESS_KEYS_SQL = f"""
WITH k AS (SELECT application_no, period, roll_sequence,
                  coalesce({middle('loan_no')},
                           nullif(regexp_extract(loan_no, '^NG-([0-9]+)$', 1), '')) AS seg,
                  nullif(regexp_extract(application_no, '^[nN][gG]([0-9]+)-', 1), '') AS t
           FROM tgt_loan)
SELECT application_no, period, roll_sequence, CAST(t AS BIGINT) AS tenant,
       {suffix('application_no')} AS market_no,
       CASE WHEN length(seg) >= 15 THEN NULL ELSE seg END AS core_sn,
       CASE WHEN length(seg) >= 15 THEN seg END AS fallback_market_no
FROM k
"""


def eligibility(spark: SparkSession, root: str, loans: bool = False) -> DataFrame:
    """First reason a market application cannot become a target row, or ``eligible``."""
    src = open_sources(spark, root)
    return T.application_facts(src, src.vt_token_cache, loans=loans).select("id", "reason")


ELIGIBILITY_SQL = f"""
WITH {TOKENS_CTE},
prof AS (SELECT userId, nullif(trim(bvn), '') AS bvn_raw FROM {latest('user_data', 'userId', 'id DESC')}),
m AS (SELECT a.id, a.applicationNo, {norm_phone('a.mobile')} AS mobile_norm,
             nullif(trim(a.bankAccount), '') AS bank_raw, nullif(trim(a.gaid), '') AS gaid_raw, p.bvn_raw
      FROM market_application a LEFT JOIN prof p ON p.userId = a.userId)
SELECT m.id,
  CASE WHEN trim(m.applicationNo) = '' OR m.applicationNo IS NULL THEN 'no_market_no'
       WHEN NOT EXISTS (SELECT 1 FROM core_application c WHERE c.ext_sn = m.applicationNo) THEN 'no_core_sn'
       WHEN tm.token IS NULL THEN 'no_mobile_token'
       WHEN m.bank_raw IS NOT NULL AND tb.token IS NULL THEN 'no_bank_token'
       WHEN m.bvn_raw IS NOT NULL AND ti.token IS NULL THEN 'no_id_token'
       WHEN m.gaid_raw IS NOT NULL AND tg.token IS NULL THEN 'no_ad_token'
       ELSE 'eligible' END AS reason
FROM m
LEFT JOIN tok tm ON tm.vt_type = 'mobile' AND tm.raw_value = m.mobile_norm
LEFT JOIN tok tb ON tb.vt_type = 'bank_account' AND tb.raw_value = m.bank_raw
LEFT JOIN tok ti ON ti.vt_type = 'id_number' AND ti.raw_value = m.bvn_raw
LEFT JOIN tok tg ON tg.vt_type = 'gaid_idfa' AND tg.raw_value = m.gaid_raw
"""


def canonicalize_for_compare(spark: SparkSession, root: str) -> DataFrame:
    """Canonical comparison values of every compared cell of the two target tables."""
    src = open_sources(spark, root)
    out = None
    for df, spec in ((src.tgt_application, S.APPLICATION), (src.tgt_loan, S.LOAN)):
        key = F.concat_ws("|", *[F.col(k).cast("string") for k in spec.key])
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"),
                                   P.canonical(F.col(c), spec.columns[c]).cast("string").alias("canonical"))
                          for c in spec.compared])
        part = df.select(F.lit(spec.name).alias("table_name"), key.alias("row_key"), F.inline(cells))
        out = part if out is None else out.unionByName(part)
    return out
