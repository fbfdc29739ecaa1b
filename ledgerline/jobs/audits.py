"""Profiling, scoping and audit jobs over the source and target tables.

Each job takes ``(spark, root)``; optional keyword parameters have the
defaults documented on the job. Where a job's default depends on the day it
runs (cutoffs, the "last month" window) the day is today's UTC date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.audit import checks as K
from ledgerline.audit import profiles as A
from ledgerline.builders import targets as T
from ledgerline.jobs.common import expected_applications, expected_user_tables, open_sources, stored_user_tables
from ledgerline.jobs.sqlparts import TOKENS_CTE, app_no, latest, middle, norm_phone, suffix
from ledgerline.operators import rows as R
from ledgerline.plans import core as P
from ledgerline.plans import specs as S
from ledgerline.session import work_dir
from ledgerline.sources.plan_files import write_findings


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# ------------------------------------------------------------------ counts

def count_reconciliation(spark: SparkSession, root: str, upto_id=None) -> DataFrame:
    """Expected and actual row counts of the application and loan targets."""
    src = open_sources(spark, root)
    return K.count_reconciliation(src.market_application, src.core_application, src.tgt_application,
                                  src.tgt_loan, upto_id)


COUNT_RECONCILIATION_SQL = """
WITH m AS (SELECT * FROM market_application WHERE trim(applicationNo) <> ''
           AND applicationNo IN (SELECT ext_sn FROM core_application)),
e AS (SELECT count(*) AS a, count(*) FILTER (WHERE disburseTime > 0) AS l FROM m),
aa AS (SELECT count(*) AS n FROM tgt_application), al AS (SELECT count(*) AS n FROM tgt_loan)
SELECT 'application' AS table_name, e.a AS expected, aa.n AS actual, aa.n - e.a AS difference FROM e, aa
UNION ALL
SELECT 'loan', e.l, al.n, al.n - e.l FROM e, al
"""

BLANK_COLUMNS = {
    "user_data": ["bvn", "firstName", "lastName", "email", "bankCode", "bankAccount", "emergencyContact"],
    "market_application": ["mobile", "gaid", "bankCode", "bankAccount"],
}


def blank_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL-or-blank counts of sensitive profile and application columns."""
    src = open_sources(spark, root)
    return A.blank_profile({t: (src.table(t), cols) for t, cols in BLANK_COLUMNS.items()})


BLANK_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '') AS blank, count(*) AS total FROM {t}"
    for t, cols in BLANK_COLUMNS.items() for c in cols)

ID_TABLES = ["market_user", "user_data", "market_application", "core_application", "repay_record"]


def key_bounds(spark: SparkSession, root: str, lo=None, hi=None) -> DataFrame:
    """Minimum, maximum and count of ids in ``(lo, hi]`` per source table with a numeric id."""
    src = open_sources(spark, root)
    return A.key_bounds({t: src.table(t) for t in ID_TABLES}, "id", lo, hi)


KEY_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, min(id) AS min_id, max(id) AS max_id, count(*) AS n FROM {t}"
    for t in ID_TABLES)


def duplicate_loan_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Loan numbers held by more than one target loan, with every member row."""
    src = open_sources(spark, root)
    return A.duplicate_keys(src.tgt_loan, ["loan_no"]).select(
        "loan_no", "application_no", "period", "roll_sequence", "copies")


DUPLICATE_LOAN_NUMBERS_SQL = """
SELECT loan_no, application_no, period, roll_sequence, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY loan_no) AS copies FROM tgt_loan) WHERE copies > 1
"""


def loans_per_application(spark: SparkSession, root: str) -> DataFrame:
    """Applications with several target loans, their count and loan numbers."""
    src = open_sources(spark, root)
    return A.loans_per_application(src.tgt_loan)


LOANS_PER_APPLICATION_SQL = """
SELECT application_no, count(*) AS loans, list_sort(list_distinct(list(loan_no))) AS loan_numbers
FROM tgt_loan GROUP BY application_no HAVING count(*) > 1
"""


def key_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per loan-number middle-segment length, with the non-standard count."""
    src = open_sources(spark, root)
    return A.key_length_histogram(src.tgt_loan)


KEY_LENGTH_HISTOGRAM_SQL = f"""
SELECT CAST(length({middle('loan_no')}) AS INTEGER) AS middle_length, count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(loan_no LIKE '%-01000', false)) AS nonstandard
FROM tgt_loan GROUP BY 1
"""


def dependency_profile(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and (phone, user) pairs with several sn values, and sn off the key suffix."""
    src = open_sources(spark, root)
    return A.dependency_profile(src.tgt_application)


DEPENDENCY_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM (SELECT application_no FROM tgt_application GROUP BY 1
                               HAVING count(DISTINCT sn) > 1)) AS numbers_multi_sn,
       (SELECT count(*) FROM (SELECT mobile, group_user_id FROM tgt_application GROUP BY 1, 2
                               HAVING count(DISTINCT sn) > 1)) AS pairs_multi_sn,
       (SELECT count(*) FROM tgt_application WHERE {suffix('application_no')} IS DISTINCT FROM sn) AS sn_not_suffix
"""

VERSION_COLUMNS = ["product_calculator_version", "repay_calculator_version", "rollover_calculator_version"]


def calculator_version_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each calculator-version triple and whether it is the expected one."""
    src = open_sources(spark, root)
    return A.value_distribution(src.tgt_application, VERSION_COLUMNS, config.CALCULATOR_VERSIONS)


CALCULATOR_VERSION_DISTRIBUTION_SQL = """
SELECT product_calculator_version, repay_calculator_version, rollover_calculator_version, count(*) AS rows,
       coalesce(product_calculator_version = 48 AND repay_calculator_version = 50
                AND rollover_calculator_version = 49, false) AS expected
FROM tgt_application GROUP BY 1, 2, 3
"""


def scheme_param_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Per phone with a non-conforming product_scheme_param: counts and a sample."""
    src = open_sources(spark, root)
    return A.conformance_by_key(src.tgt_application, "mobile", "product_scheme_param")


_CONFORMS = "(product_scheme_param IS NULL OR trim(product_scheme_param) IN ('', '{}'))"
SCHEME_PARAM_CONFORMANCE_SQL = f"""
SELECT mobile, count(*) AS total, count(*) FILTER (WHERE {_CONFORMS}) AS conforming,
       count(*) FILTER (WHERE NOT {_CONFORMS}) AS nonconforming,
       substring(max(CASE WHEN NOT {_CONFORMS} THEN product_scheme_param END), 1, 80) AS sample
FROM tgt_application GROUP BY mobile HAVING count(*) FILTER (WHERE NOT {_CONFORMS}) > 0
"""


def top_groups(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (tenant, status) groups of market applications."""
    src = open_sources(spark, root)
    return R.top_groups(src.market_application, ["appId", "status"], k)


TOP_GROUPS_SQL = """
SELECT appId, status, count(*) AS rows FROM market_application GROUP BY 1, 2
ORDER BY rows DESC, appId ASC NULLS FIRST, status ASC NULLS FIRST LIMIT 20
"""

# Default start key and page size of the ordered slice.
SLICE_AFTER = ("ng0560-", 1, 0)
SLICE_LIMIT = 100


def ordered_slice(spark: SparkSession, root: str, after=SLICE_AFTER, limit: int = SLICE_LIMIT) -> DataFrame:
    """The next ``limit`` target loans after the composite key ``after``."""
    src = open_sources(spark, root)
    return R.ordered_slice(src.tgt_loan, ["application_no", "period", "roll_sequence"], after, limit) \
        .select("application_no", "period", "roll_sequence", "loan_no")


ORDERED_SLICE_SQL = f"""
SELECT application_no, period, roll_sequence, loan_no FROM tgt_loan
WHERE (application_no, period, roll_sequence) > ('{SLICE_AFTER[0]}', {SLICE_AFTER[1]}, {SLICE_AFTER[2]})
ORDER BY application_no, period, roll_sequence LIMIT {SLICE_LIMIT}
"""


def sample_per_group(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` loans per middle-segment length bucket."""
    from ledgerline.functions import columns as C
    src = open_sources(spark, root)
    df = src.tgt_loan.withColumn("middle_length", F.length(C.middle_segment("loan_no")))
    return R.sample_per_group(df, ["middle_length"], ["loan_no", "application_no", "period", "roll_sequence"], n) \
        .select("middle_length", "loan_no", "application_no", "period", "roll_sequence")


SAMPLE_PER_GROUP_SQL = f"""
SELECT middle_length, loan_no, application_no, period, roll_sequence FROM (
  SELECT CAST(length({middle('loan_no')}) AS INTEGER) AS middle_length, *,
         row_number() OVER (PARTITION BY length({middle('loan_no')})
                            ORDER BY loan_no, application_no, period, roll_sequence) AS rn
  FROM tgt_loan) WHERE rn <= 5
"""


def equi_depth_ranges(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Market application id ranges of about equal row counts (``n`` ranges)."""
    src = open_sources(spark, root)
    return A.equi_depth_ranges(src.market_application, "id", n)


EQUI_DEPTH_RANGES_SQL = """
WITH s AS (SELECT id, row_number() OVER (ORDER BY id) AS rk, count(*) OVER () AS total FROM market_application),
b AS (SELECT i, (SELECT id FROM s WHERE rk = (SELECT floor(max(total) * i / 8) FROM s)) AS b
      FROM range(1, 8) t(i) WHERE (SELECT floor(max(total) * i / 8) FROM s) >= 1
      UNION ALL SELECT 0, 0 UNION ALL SELECT 8, (SELECT max(id) FROM market_application)),
r AS (SELECT CAST(i AS INTEGER) AS range_no, lag(b) OVER (ORDER BY i) AS lo, b AS hi FROM b)
SELECT range_no, lo, hi, (SELECT count(*) FROM market_application m WHERE m.id > r.lo AND m.id <= r.hi) AS rows
FROM r WHERE lo IS NOT NULL AND hi > lo
"""


def missing_id_runs(spark: SparkSession, root: str, margin: int = 0) -> DataFrame:
    """Market application ids missing from the target, collapsed into replay ranges."""
    src = open_sources(spark, root)
    keys = src.tgt_application.select(F.col("app_id").alias("appId"), F.col("sn").alias("applicationNo")).distinct()
    missing = src.market_application.join(keys, on=["appId", "applicationNo"], how="left_anti").select("id")
    return A.id_runs(missing, "id", margin)


MISSING_ID_RUNS_SQL = """
WITH m AS (SELECT id FROM market_application a WHERE NOT EXISTS (
             SELECT 1 FROM tgt_application t WHERE t.app_id = a.appId AND t.sn = a.applicationNo)),
g AS (SELECT id, id - row_number() OVER (ORDER BY id) AS grp FROM m)
SELECT greatest(0, min(id) - 1) AS lo, max(id) AS hi, count(*) AS ids FROM g GROUP BY grp
"""


def window_scope(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Keys touched in ``[start, end)`` (default: the last calendar month before today)."""
    src = open_sources(spark, root)
    if start is None or end is None:
        start, end = A.last_month(today_utc())
    return A.window_scope(src.market_user, src.user_data, src.market_application, src.repay_plan, start, end)


def exclude_scope(spark: SparkSession, root: str) -> DataFrame:
    """Target rows reconciliation leaves out, with the reason."""
    src = open_sources(spark, root)
    return A.exclude_scope(src.tgt_application, src.tgt_loan)


_EXCL = ", ".join(str(t) for t in config.EXCLUDED_TENANTS)
_EXCL_PREFIX = " OR ".join(f"lower(application_no) LIKE 'ng{t:04d}-%'" for t in config.EXCLUDED_TENANTS)
EXCLUDE_SCOPE_SQL = f"""
SELECT 'application' AS table_name, concat_ws('|', mobile, CAST(group_user_id AS VARCHAR), sn) AS row_key,
       'excluded_tenant' AS reason FROM tgt_application WHERE app_id IN ({_EXCL})
UNION
SELECT 'loan', concat_ws('|', application_no, CAST(period AS VARCHAR), CAST(roll_sequence AS VARCHAR)),
       CASE WHEN coalesce({_EXCL_PREFIX}, false) THEN 'excluded_tenant' ELSE 'placeholder_time' END
FROM tgt_loan WHERE coalesce({_EXCL_PREFIX}, false) OR created_time = {config.PLACEHOLDER_CREATED_MS}
"""


def classify_keys(spark: SparkSession, root: str, min_len: int = config.LONG_NUMBER_MIN) -> DataFrame:
    """Damaged key-form flags per target loan."""
    src = open_sources(spark, root)
    return A.classify_keys(src.tgt_loan, min_len)


CLASSIFY_KEYS_SQL = f"""
SELECT application_no, period, roll_sequence,
       coalesce(regexp_matches(application_no, '^[0-9]+$'), false) AS bare_numeric,
       coalesce(regexp_matches(application_no, '^[nN][gG][0-9]{{5,}}-'), false) AS long_prefix,
       coalesce(length({middle('loan_no')}) >= 15, false) AS long_loan_no,
       coalesce(regexp_matches(loan_no, '^NG-[0-9]+$'), false) AS legacy,
       coalesce({suffix('application_no')} = {middle('loan_no')}, false) AS suffix_is_core
FROM tgt_loan
"""


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Loans without an application and disbursed applications without a loan."""
    src = open_sources(spark, root)
    return A.find_orphans(src.tgt_application, src.tgt_loan)


FIND_ORPHANS_SQL = """
SELECT DISTINCT 'loan_without_application' AS kind,
       concat_ws('|', application_no, CAST(period AS VARCHAR), CAST(roll_sequence AS VARCHAR)) AS row_key, application_no
FROM tgt_loan l WHERE NOT EXISTS (SELECT 1 FROM tgt_application a WHERE a.application_no = l.application_no)
UNION
SELECT DISTINCT 'application_without_loan', concat_ws('|', mobile, CAST(group_user_id AS VARCHAR), sn), application_no
FROM tgt_application a WHERE disbursed_time > 0
  AND NOT EXISTS (SELECT 1 FROM tgt_loan l WHERE l.application_no = a.application_no)
"""


def key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Proposed canonical application numbers already held by another target row."""
    src = open_sources(spark, root)
    return A.key_collisions(src.tgt_application, src.market_application)


KEY_COLLISIONS_SQL = f"""
WITH m AS {latest('market_application', 'applicationNo', 'id DESC')},
p AS (SELECT a.mobile, a.group_user_id, a.sn, {app_no('m.appId', suffix('a.application_no'))} AS proposed
      FROM tgt_application a JOIN m ON m.applicationNo = {suffix('a.application_no')}
      WHERE NOT coalesce(regexp_matches(a.application_no, '^ng[0-9]{{4}}-'), false)),
c AS (SELECT p.*, (SELECT count(*) FROM tgt_application t WHERE t.application_no = p.proposed
                   AND NOT (t.mobile = p.mobile AND t.group_user_id = p.group_user_id AND t.sn = p.sn)) AS held,
             count(*) OVER (PARTITION BY proposed) AS proposers FROM p)
SELECT mobile, group_user_id, sn, proposed, held + proposers AS holders FROM c WHERE held > 0 OR proposers > 1
"""


def missing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Expected (tenant, market number) keys absent from the target, and extra target keys."""
    src = open_sources(spark, root)
    m = src.market_application.where(F.length(F.trim("applicationNo")) > 0)
    m = m.join(src.core_application.select(F.col("ext_sn").alias("applicationNo")).distinct(),
               on="applicationNo", how="left_semi")
    expected = m.select(F.col("appId").alias("app_id"), F.col("applicationNo").alias("sn"))
    return A.missing_keys(expected, src.tgt_application, ["app_id", "sn"])


MISSING_KEYS_SQL = """
WITH e AS (SELECT DISTINCT appId AS app_id, applicationNo AS sn FROM market_application
           WHERE trim(applicationNo) <> '' AND applicationNo IN (SELECT ext_sn FROM core_application)),
a AS (SELECT DISTINCT app_id, sn FROM tgt_application)
SELECT 'missing' AS side, app_id, sn FROM (SELECT * FROM e EXCEPT SELECT * FROM a)
UNION ALL
SELECT 'extra', app_id, sn FROM (SELECT * FROM a EXCEPT SELECT * FROM e)
"""


def combine_scopes(spark: SparkSession, root: str) -> DataFrame:
    """One deduplicated repair scope from the orphan, duplicate and exclusion findings."""
    src = open_sources(spark, root)
    orphans = A.find_orphans(src.tgt_application, src.tgt_loan).select(
        F.col("kind").alias("scope"), F.col("application_no").alias("key"))
    dups = A.duplicate_keys(src.tgt_loan, ["loan_no"]).select(
        F.lit("duplicate_loan_no").alias("scope"), F.col("application_no").alias("key"))
    excluded = A.exclude_scope(src.tgt_application, src.tgt_loan).select(
        F.col("reason").alias("scope"), F.col("row_key").alias("key"))
    return A.combine_scopes([orphans, dups, excluded])


def acceptance_checks(spark: SparkSession, root: str, due_before=None) -> DataFrame:
    """Counts of target defects that should be zero after repair (cutoff default: today)."""
    src = open_sources(spark, root)
    return K.acceptance_checks(src.tgt_application, src.tgt_loan, due_before or today_utc())


_M = middle("loan_no")
ACCEPTANCE_CHECKS_SQL = f"""
SELECT 'bad_prefix' AS check_name, count(*) FILTER (WHERE NOT coalesce(regexp_matches(application_no, '^ng[0-9]{{4}}-'), false)) AS violations FROM tgt_application
UNION ALL SELECT 'sn_mismatch', count(*) FILTER (WHERE {suffix('application_no')} IS DISTINCT FROM sn) FROM tgt_application
UNION ALL SELECT 'long_loan_no', count(*) FILTER (WHERE coalesce(length({_M}) >= 15, false)) FROM tgt_loan
UNION ALL SELECT 'duplicate_loan_no', coalesce(sum(n) FILTER (WHERE n > 1), 0)
          FROM (SELECT loan_no, count(*) AS n FROM tgt_loan GROUP BY loan_no)
UNION ALL SELECT 'orphan_loan', count(*) FROM tgt_loan l
          WHERE NOT EXISTS (SELECT 1 FROM tgt_application a WHERE a.application_no = l.application_no)
UNION ALL SELECT 'bare_application_no', count(*) FILTER (WHERE coalesce(regexp_matches(application_no, '^[0-9]+$'), false)) FROM tgt_application
UNION ALL SELECT 'legacy_loan_no', count(*) FILTER (WHERE coalesce(regexp_matches(loan_no, '^NG-[^-]*$'), false)) FROM tgt_loan
UNION ALL SELECT 'status_mismatch', count(*) FROM (SELECT DISTINCT l.application_no, l.period, l.roll_sequence
          FROM tgt_loan l JOIN tgt_application a ON a.application_no = l.application_no
          WHERE l.due_date < current_date AND l.status IS DISTINCT FROM a.status)
UNION ALL SELECT 'old_scheme_param', count(*) FILTER (WHERE NOT (product_scheme_param IS NULL
          OR trim(product_scheme_param) IN ('', '{{}}'))) FROM tgt_application
"""

AUDIT_DISBURSED_LOANS_SQL = f"""
WITH au AS (SELECT DISTINCT application_no, trim({suffix('application_no')}) AS sfx FROM tgt_application
            WHERE disbursed_time > 0 AND (app_id IS NULL OR app_id NOT IN ({_EXCL}))),
c AS (SELECT ext_sn, min(sn) AS sn FROM core_application GROUP BY ext_sn),
per AS (SELECT application_no, count(*) AS n,
               min(CASE WHEN period = 1 AND roll_sequence = 0 THEN loan_no END) AS prim, min(loan_no) AS anyl
        FROM tgt_loan GROUP BY application_no),
j AS (SELECT au.application_no, au.sfx, c.sn, per.n,
             coalesce(per.prim, CASE WHEN per.n = 1 THEN per.anyl END) AS prim,
             CASE WHEN c.sn IS NOT NULL THEN 'ng-' || CAST(c.sn AS VARCHAR) || '-01000' END AS exp
      FROM au LEFT JOIN c ON c.ext_sn = au.sfx LEFT JOIN per ON per.application_no = au.application_no),
first AS (SELECT *, CASE WHEN sfx IS NULL OR sfx = '' THEN 'no_market_suffix' WHEN sn IS NULL THEN 'no_core_sn'
                         WHEN n IS NULL THEN 'missing_loan' END AS f FROM j),
issues AS (
  SELECT f AS issue, application_no, '' AS actual_loan_no, coalesce(exp, '') AS expected_loan_no,
         CASE WHEN f IN ('no_market_suffix', 'no_core_sn') THEN NULL ELSE coalesce(n, 0) END AS loan_count
  FROM first WHERE f IS NOT NULL
  UNION ALL SELECT 'duplicate_loan', application_no, '', coalesce(exp, ''), n FROM first
  WHERE f IS NULL AND (n > 1 OR prim IS NULL)
  UNION ALL SELECT 'wrong_loan_no', application_no, prim, coalesce(exp, ''), n FROM first
  WHERE f IS NULL AND prim IS NOT NULL AND prim <> exp),
known AS (SELECT application_no FROM au UNION SELECT application_no FROM tgt_application
          WHERE app_id IN ({_EXCL})),
orphans AS (SELECT 'orphan_loan' AS issue, l.application_no, l.loan_no AS actual_loan_no, '' AS expected_loan_no,
                   per.n AS loan_count
            FROM tgt_loan l JOIN per ON per.application_no = l.application_no
            WHERE l.application_no NOT IN (SELECT application_no FROM known))
SELECT DISTINCT ON (issue, application_no, actual_loan_no) * FROM (SELECT * FROM issues UNION ALL SELECT * FROM orphans)
"""


def audit_disbursed_loans(spark: SparkSession, root: str) -> DataFrame:
    """One-to-one audit of disbursed target applications and their loans; also written as CSV."""
    src = open_sources(spark, root)
    return findings_report(K.audit_disbursed_loans(src.tgt_application, src.tgt_loan, src.core_application), "loan-audit")


def token_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Emergency-contact token coverage per tenant and overall."""
    src = open_sources(spark, root)
    return K.token_coverage(src.user_data, src.market_user, src.vt_token_cache)


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Source rows the builders reject, by target table, kind and token type."""
    src = open_sources(spark, root)
    vault = src.vt_token_cache
    user = T.build_user(src, vault)
    users = user.rows
    parts = [user.rejects, T.build_user_info(src, vault, users).rejects,
             T.build_user_bankcard(src, vault, users).rejects,
             T.build_application(src, vault).rejects,
             T.build_loan(src, T.application_pairs(src, vault)).rejects,
             T.build_id_mapping(src, vault).rejects]
    allr = parts[0]
    for p in parts[1:]:
        allr = allr.unionByName(p)
    return K.reject_summary(allr)


def validate_application_presence(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Source applications missing from the target, and disbursed ones with no loan."""
    src = open_sources(spark, root)
    return findings_report(K.validate_application_presence(src.market_application, src.core_application, src.tgt_application,
                                                           src.tgt_loan, start, end), "application-presence")


VALIDATE_APPLICATION_PRESENCE_SQL = f"""
WITH m AS (SELECT * FROM market_application WHERE trim(applicationNo) <> ''
           AND applicationNo IN (SELECT ext_sn FROM core_application)),
k AS (SELECT m.id, m.disburseTime, m.appId, m.applicationNo,
             EXISTS (SELECT 1 FROM tgt_application t WHERE t.sn = m.applicationNo AND t.app_id = m.appId) AS present,
             EXISTS (SELECT 1 FROM tgt_application t JOIN tgt_loan l ON l.application_no = t.application_no
                     WHERE t.sn = m.applicationNo AND t.app_id = m.appId) AS has_loan
      FROM m)
SELECT 'missing_application' AS finding, id AS source_id, {app_no('appId', 'applicationNo')} AS application_no_expected
FROM k WHERE NOT present
UNION ALL
SELECT 'missing_loan', id, {app_no('appId', 'applicationNo')} FROM k WHERE present AND NOT has_loan AND disburseTime > 0
"""


def validate_user_presence(spark: SparkSession, root: str) -> DataFrame:
    """Source users absent from the stored user, user_info, user_bankcard or user_product
    tables, each traced to its source id, and stored users and profiles without each other.

    An account whose key another account already holds is not missing. The findings are also written as CSV.
    """
    src = open_sources(spark, root)
    stored, expected = stored_user_tables(src.tgt_user_rows), expected_user_tables(src)

    def absent(name: str, finding: str, source: str) -> DataFrame:
        key = T.TARGET_KEYS[name]
        return expected[name].join(stored[name].select(*key), on=key, how="left_anti").select(
            F.lit(finding).alias("finding"), F.col(source).alias("source_id"))

    users, infos = (stored[n].select(F.col("user_id").alias("source_id")) for n in ("user", "user_info"))
    found = (absent("user", "missing_user", "user_id").unionByName(absent("user_info", "missing_user_info", "user_id"))
             .unionByName(absent("user_bankcard", "missing_bankcard", "group_user_id"))
             .unionByName(absent("user_product", "missing_product", "group_user_id").distinct())
             .unionByName(infos.join(users, on="source_id", how="left_anti").select(F.lit("info_without_user").alias("finding"), "source_id"))
             .unionByName(users.join(infos, on="source_id", how="left_anti").select(F.lit("user_without_info").alias("finding"), "source_id")))
    return findings_report(found, "user-presence")


def findings_report(found: DataFrame, name: str) -> DataFrame:
    """``found`` as written to the run's work folder: ``findings`` for later steps, ``csv`` for people."""
    path = work_dir(found.sparkSession, name)
    found.write.parquet(f"{path}/findings")
    saved = found.sparkSession.read.schema(found.schema).parquet(f"{path}/findings")
    write_findings([saved], f"{path}/csv")
    return saved


def validate_identity_edges(spark: SparkSession, root: str) -> DataFrame:
    """Identity edges missing from the stored ones, once for each application that yields
    them: replaying these applications adds all of them. Also written as CSV."""
    src = open_sources(spark, root)
    key = T.TARGET_KEYS["id_mapping"]
    edges = T.identity_edges(src, src.vt_token_cache).rows.withColumn("app_id", F.col("app_id").cast("bigint"))
    stored = stored_user_tables(src.tgt_user_rows)["id_mapping"].select(*key)
    missing = edges.select(*key, F.col("_src_id").alias("source_id")).distinct().join(stored, on=key, how="left_anti")
    return findings_report(missing, "identity-edges")


def field_diff_application(spark: SparkSession, root: str) -> DataFrame:
    """Long-form cell differences between built and target applications on the business key."""
    src = open_sources(spark, root)
    expected = T.build_application(src, src.vt_token_cache).rows
    return P.field_diff(expected, src.tgt_application, ["mobile", "group_user_id", "sn"], FIELD_DIFF_COLUMNS)


FIELD_DIFF_COLUMNS = {
    "status": P.NUMBER, "term": P.NUMBER, "app_id": P.NUMBER, "user_id": P.NUMBER, "credit_limit": P.NUMBER,
    "loan_amount": P.NUMBER, "principal": P.NUMBER, "disbursed_amount": P.NUMBER, "total_amount": P.NUMBER,
    "created_time": P.NUMBER, "disbursed_time": P.NUMBER, "paid_off_time": P.NUMBER, "product_id": P.TEXT,
    "bank_code": P.TEXT, "product_scheme_param": P.TEXT, "product_calculator_version": P.NUMBER,
}


def apply_field_diffs(spark: SparkSession, root: str) -> DataFrame:
    """Write the field diff into a new version of tgt_application, kept in the run's work
    folder, and return the outcome per listed cell: ``applied`` where the cell still
    holds the recorded value."""
    src = open_sources(spark, root)
    key = ["mobile", "group_user_id", "sn"]
    expected = T.build_application(src, src.vt_token_cache).rows
    path = work_dir(spark, "field-diffs")
    found = P.field_diff(expected, src.tgt_application, key, FIELD_DIFF_COLUMNS)
    found.write.parquet(f"{path}/diffs")
    diffs = spark.read.schema(found.schema).parquet(f"{path}/diffs")
    P.apply_field_diffs(src.tgt_application, diffs, key).write.parquet(f"{path}/table")
    return P.field_diff_outcomes(src.tgt_application, diffs, key)


def plan_summary(spark: SparkSession, root: str) -> DataFrame:
    """Planned inserts, updates and deletes per table and changed column over the
    reconcile plans and the key-repair plans of the target tables."""
    from ledgerline.jobs.common import expected_loans, expected_pairs
    from ledgerline.repair import keys as RK
    src = open_sources(spark, root)
    pairs = expected_pairs(src)
    app_plan = P.reconcile_plan(expected_applications(src, pairs=pairs), src.tgt_application, S.APPLICATION)
    loan_plan = P.reconcile_plan(expected_loans(src, pairs), src.tgt_loan, S.LOAN)
    align = RK.align_sn_to_suffix(src.tgt_application).select(
        F.lit("application").alias("table_name"), "action", F.array(F.lit("sn")).alias("changed_cols"))
    dups = RK.resolve_duplicate_applications(src.tgt_application).select(
        F.lit("application").alias("table_name"),
        F.when(F.col("decision") == "fix_sn", F.lit("update")).when(F.col("decision") == "delete", F.lit("delete"))
        .otherwise(F.lit("skip")).alias("action"),
        F.when(F.col("decision") == "fix_sn", F.array(F.lit("sn"))).otherwise(F.array().cast("array<string>"))
        .alias("changed_cols"))
    return P.plan_summary([app_plan, loan_plan, align, dups])
