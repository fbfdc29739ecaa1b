"""Repair jobs over the target tables: each returns the changes that a repair
makes, one row per affected target row. Repairs that set or delete stored rows
also carry their changes out on a copy of the table, with guards and a
journal, in a folder of their own below the shared work folder; with
``dry_run`` they only report. Parameters have the documented defaults; cutoff
dates default to today's UTC date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.audit import checks as K
from ledgerline.builders import targets as T
from ledgerline.jobs.audits import today_utc
from ledgerline.jobs.common import open_sources
from ledgerline.functions import columns as C
from ledgerline.jobs.sqlparts import app_no, middle, suffix
from ledgerline.plans import runs as R
from ledgerline.plans import specs as S
from ledgerline.repair import keys as RK
from ledgerline.repair import loans as RL
from ledgerline.repair.sequence import run_repairs
from ledgerline.session import work_dir
from ledgerline.sources import journals as J
from ledgerline.sources.plan_files import export_sql_patch, update_statements

APP_KEY = ["mobile", "group_user_id", "sn"]
LOAN_KEY = ["application_no", "period", "roll_sequence"]


def carried_out(target: DataFrame, name: str, key: list, changes: DataFrame, values: dict,
                 action: str = "action", dry_run: bool = False) -> DataFrame:
    """``changes`` as saved, after carrying them out: see :mod:`ledgerline.plans.runs` for the files left."""
    spark = target.sparkSession
    path = work_dir(spark, f"repair-{name}")
    changes.write.parquet(f"{path}/changes")
    saved = spark.read.schema(changes.schema).parquet(f"{path}/changes")
    spec = R.value_spec(name, key, values)
    R.carry_out(target, R.value_plan(target, saved, spec, values, action), spec, path, str(today_utc()), dry_run)
    return saved


def align_sn_to_suffix(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Plan setting each application's sn to its key suffix; first claim on a key wins."""
    app = open_sources(spark, root).tgt_application
    return carried_out(app, "application", APP_KEY, RK.align_sn_to_suffix(app), {"sn": "new_sn"}, dry_run=dry_run)


ALIGN_SN_TO_SUFFIX_SQL = f"""
WITH a AS (SELECT mobile, group_user_id, sn, application_no, {suffix('application_no')} AS new_sn
           FROM tgt_application),
c AS (SELECT * FROM a WHERE trim(new_sn) <> '' AND new_sn IS DISTINCT FROM sn),
o AS (SELECT c.*, EXISTS (SELECT 1 FROM tgt_application t WHERE t.mobile = c.mobile
                          AND t.group_user_id = c.group_user_id AND t.sn = c.new_sn) AS occupied FROM c),
r AS (SELECT o.*, row_number() OVER (PARTITION BY mobile, group_user_id, new_sn, occupied
                                     ORDER BY sn, application_no) AS rk FROM o)
SELECT DISTINCT mobile, group_user_id, sn, new_sn,
       CASE WHEN occupied THEN 'skip' WHEN rk = 1 THEN 'update' ELSE 'skip' END AS action,
       CASE WHEN occupied THEN 'occupied' WHEN rk = 1 THEN NULL ELSE 'claimed' END AS reason
FROM r
"""


def resolve_duplicate_applications(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Keep / fix_sn / delete for numbers carried under several sn values."""
    app = open_sources(spark, root).tgt_application
    changes = RK.resolve_duplicate_applications(app).withColumn("new_sn", C.key_suffix("application_no"))
    return carried_out(app, "application", APP_KEY, changes, {"sn": "new_sn"},
                        "CASE decision WHEN 'fix_sn' THEN 'update' ELSE decision END", dry_run).drop("new_sn")


RESOLVE_DUPLICATE_APPLICATIONS_SQL = f"""
WITH g AS (SELECT * , {suffix('application_no')} AS sfx FROM tgt_application
           WHERE application_no IN (SELECT application_no FROM tgt_application GROUP BY 1
                                    HAVING count(DISTINCT sn) > 1)),
f AS (SELECT g.*, max(CAST(sn = sfx AS INTEGER)) OVER (PARTITION BY application_no) AS any_match,
             row_number() OVER (PARTITION BY application_no ORDER BY length(sn), mobile, group_user_id, sn) AS rk
      FROM g),
x AS (SELECT application_no, max(CAST(EXISTS (SELECT 1 FROM tgt_application t WHERE t.mobile = f.mobile
             AND t.group_user_id = f.group_user_id AND t.sn = f.sfx) AS INTEGER)) AS fx
      FROM f WHERE rk = 1 GROUP BY application_no)
SELECT DISTINCT f.mobile, f.group_user_id, f.sn, f.application_no,
       CASE WHEN f.any_match = 1 THEN CASE WHEN f.sn = f.sfx THEN 'keep' ELSE 'delete' END
            WHEN x.fx = 1 THEN 'delete' WHEN f.rk = 1 THEN 'fix_sn' ELSE 'delete' END AS decision
FROM f JOIN x ON x.application_no = f.application_no
"""


def expand_short_applications(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Short suffixes (core sn) replaced by the market number; updates cascade to loans."""
    src = open_sources(spark, root)
    plan = carried_out(src.tgt_application, "application", APP_KEY,
                        RK.expand_short_applications(src.tgt_application, src.core_application),
                        {"application_no": "new_application_no", "sn": "new_sn"}, dry_run=dry_run)
    carried_out(src.tgt_loan, "loan", LOAN_KEY, RK.cascade_to_loans(src.tgt_loan, plan),
                 {"application_no": "new_application_no"}, dry_run=dry_run)
    return plan.select(*APP_KEY, "new_application_no", "action")


def expand_short_applications_loans(spark: SparkSession, root: str) -> DataFrame:
    """The loan side of the short-suffix repair: loans that follow their application."""
    src = open_sources(spark, root)
    plan = RK.expand_short_applications(src.tgt_application, src.core_application)
    return RK.cascade_to_loans(src.tgt_loan, plan)


EXPAND_SHORT_APPLICATIONS_SQL = f"""
WITH a AS (SELECT *, {suffix('application_no')} AS sfx FROM tgt_application),
s AS (SELECT * FROM a WHERE length(sfx) < 15),
c AS (SELECT CAST(sn AS VARCHAR) AS sfx, count(DISTINCT trim(ext_sn)) AS n, min(trim(ext_sn)) AS market
      FROM core_application GROUP BY 1),
j AS (SELECT s.*, c.n, c.market FROM s LEFT JOIN c ON c.sfx = s.sfx),
ok AS (SELECT j.*, regexp_extract(application_no, '^(.*)-[^-]*$', 1) || '-' || market AS new_application_no,
              EXISTS (SELECT 1 FROM tgt_application t WHERE t.mobile = j.mobile AND t.group_user_id = j.group_user_id
                      AND t.sn = j.market AND NOT (t.sn = j.sn)) AS taken,
              row_number() OVER (PARTITION BY mobile, group_user_id, market ORDER BY mobile, group_user_id, sn) AS rk
       FROM j WHERE n = 1)
SELECT DISTINCT mobile, group_user_id, sn, new_application_no,
       CASE WHEN taken OR rk > 1 THEN 'delete' ELSE 'update' END AS action FROM ok
UNION
SELECT DISTINCT mobile, group_user_id, sn, NULL, 'skip' FROM j WHERE n IS NULL OR n <> 1
"""


def adopt_key_from_loan(spark: SparkSession, root: str) -> DataFrame:
    """Orphan disbursed applications take the application_no of the loan built on their sn."""
    src = open_sources(spark, root)
    return RK.adopt_key_from_loan(src.tgt_application, src.tgt_loan)


def propagate_loan_status(spark: SparkSession, root: str, due_before=None, dry_run: bool = False) -> DataFrame:
    """Loan status copied to applications where they differ, for loans due on or before the cutoff."""
    src = open_sources(spark, root)
    changes = RK.propagate_loan_status(src.tgt_application, src.tgt_loan, due_before or today_utc())
    return carried_out(src.tgt_application, "application", APP_KEY, changes, {"status": "new_status"}, "'update'", dry_run)


PROPAGATE_LOAN_STATUS_SQL = """
WITH c AS (SELECT a.mobile, a.group_user_id, a.sn, a.application_no, a.status AS old_status, l.status AS new_status,
                  row_number() OVER (PARTITION BY a.mobile, a.group_user_id, a.sn
                                     ORDER BY l.due_date DESC, l.period DESC, l.roll_sequence DESC,
                                              l.status DESC) AS rk
           FROM tgt_application a JOIN tgt_loan l ON l.application_no = a.application_no
           WHERE l.due_date <= current_date AND (a.status IS NULL OR l.status IS DISTINCT FROM a.status))
SELECT mobile, group_user_id, sn, application_no, old_status, new_status FROM c WHERE rk = 1
"""


def flag_by_child(spark: SparkSession, root: str, due_before=None, status: int = 20,
                  dry_run: bool = False) -> DataFrame:
    """Applications to mark as test: a loan has ``status`` and is due strictly before the cutoff."""
    src = open_sources(spark, root)
    rows, _ = RK.flag_by_child(src.tgt_application, src.tgt_loan, due_before or today_utc(), status)
    return carried_out(src.tgt_application, "application", APP_KEY, rows, {"is_test": "is_test"}, "'update'", dry_run)


FLAG_BY_CHILD_SQL = """
SELECT mobile, group_user_id, sn, application_no, 1 AS is_test FROM tgt_application a
WHERE NOT coalesce(is_test = 1, false)
  AND application_no IN (SELECT application_no FROM tgt_loan WHERE status = 20 AND due_date < current_date)
"""


def flag_by_child_report(spark: SparkSession, root: str, due_before=None, status: int = 20) -> DataFrame:
    """Matched, to-update and missing-parent counts of the test-flag repair."""
    src = open_sources(spark, root)
    _, report = RK.flag_by_child(src.tgt_application, src.tgt_loan, due_before or today_utc(), status)
    return report


def replace_placeholder_times(spark: SparkSession, root: str, fallback: bool = False,
                              dry_run: bool = False) -> DataFrame:
    """New created_time for loans holding the placeholder, from the source disbursement time."""
    src = open_sources(spark, root)
    changes = RK.replace_placeholder_times(src.tgt_loan, src.market_application, src.tgt_application, fallback)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, changes, {"created_time": "new_created_time"}, "outcome", dry_run)


REPLACE_PLACEHOLDER_TIMES_SQL = f"""
WITH l AS (SELECT *, {suffix('application_no')} AS sfx FROM tgt_loan WHERE created_time = {config.PLACEHOLDER_CREATED_MS}),
m AS (SELECT applicationNo, CASE WHEN disburseTime < 1000000000000 THEN disburseTime * 1000 ELSE disburseTime END AS ms
      FROM (SELECT *, row_number() OVER (PARTITION BY applicationNo ORDER BY id DESC) AS rn
            FROM market_application WHERE disburseTime > 0) WHERE rn = 1)
SELECT application_no, period, roll_sequence, m.ms AS new_created_time,
       CASE WHEN m.ms IS NULL THEN 'no_source' ELSE 'update' END AS outcome
FROM l LEFT JOIN m ON m.applicationNo = l.sfx
"""


def backfill_paid_time(spark: SparkSession, root: str, factor: int = config.LOAN_PAID_TIME_FACTOR) -> DataFrame:
    """paid_time of primary loans of disbursed applications from market paidTime × factor."""
    src = open_sources(spark, root)
    return RK.backfill_paid_time(src.tgt_loan, src.market_application, src.core_application, factor)


BACKFILL_PAID_TIME_SQL = f"""
WITH m AS (SELECT application_no, new_paid_time FROM (
             SELECT {app_no('appId', 'applicationNo')} AS application_no,
                    CASE WHEN paidTime > 0 THEN paidTime * 100 END AS new_paid_time,
                    row_number() OVER (PARTITION BY {app_no('appId', 'applicationNo')} ORDER BY id DESC) AS rn
             FROM market_application WHERE disburseTime > 0 AND trim(applicationNo) <> ''
               AND applicationNo IN (SELECT ext_sn FROM core_application)) WHERE rn = 1)
SELECT DISTINCT ON (l.application_no) l.application_no, l.loan_no, l.paid_time AS old_paid_time, m.new_paid_time
FROM tgt_loan l JOIN m ON m.application_no = l.application_no
WHERE l.period = 1 AND l.roll_sequence = 0 AND l.paid_time IS DISTINCT FROM m.new_paid_time
"""


def rescale_epoch_column(spark: SparkSession, root: str) -> DataFrame:
    """Application created times stored in seconds, with the value in milliseconds."""
    return RK.rescale_epoch_column(open_sources(spark, root).tgt_application)


RESCALE_EPOCH_COLUMN_SQL = """
SELECT mobile, group_user_id, sn, created_time, created_time * 1000 AS new_created_time
FROM tgt_application WHERE created_time > 0 AND created_time < 1000000000000
"""


def backfill_calculator_versions(spark: SparkSession, root: str) -> DataFrame:
    """Applications whose calculator versions are not 48, 50, 49, with the old triple."""
    return RK.backfill_calculator_versions(open_sources(spark, root).tgt_application)


BACKFILL_CALCULATOR_VERSIONS_SQL = """
SELECT mobile, group_user_id, sn, product_calculator_version, repay_calculator_version, rollover_calculator_version
FROM tgt_application
WHERE NOT coalesce(product_calculator_version = 48, false) OR NOT coalesce(repay_calculator_version = 50, false)
   OR NOT coalesce(rollover_calculator_version = 49, false)
"""


def backfill_scheme_param(spark: SparkSession, root: str) -> DataFrame:
    """Non-conforming product_scheme_param rows to reset to '{}'."""
    return RK.backfill_scheme_param(open_sources(spark, root).tgt_application)


BACKFILL_SCHEME_PARAM_SQL = """
SELECT mobile, group_user_id, sn, product_scheme_param AS old_value FROM tgt_application
WHERE NOT (product_scheme_param IS NULL OR trim(product_scheme_param) IN ('', '{}'))
"""


def regenerate_schemes(spark: SparkSession, root: str) -> DataFrame:
    """Every built user product line with its schemes document rebuilt from credit_amount."""
    from ledgerline.functions import documents as D
    src = open_sources(spark, root)
    users = T.build_user(src, src.vt_token_cache).rows
    lines = T.build_user_product(src, users).rows
    return lines.select("group_user_id", "product_id", "credit_amount",
                        D.schemes_document(F.col("credit_amount")).alias("schemes"))


def rekey_from_source(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """New keys for all-digit application numbers from the source crosswalk; their loans follow."""
    src = open_sources(spark, root)
    changes = RK.rekey_from_source(src.tgt_application, src.market_application, src.core_application)
    plan = carried_out(src.tgt_application, "application", ["application_no", "sn"],
                        changes.withColumnRenamed("old_application_no", "application_no"),
                        {"application_no": "new_application_no"}, dry_run=dry_run)
    moves = plan.where("action = 'update'").select("application_no", "new_application_no", "new_loan_no") \
        .dropDuplicates(["application_no"])
    loans = src.tgt_loan.join(moves, on="application_no").select(
        *LOAN_KEY, "new_application_no", F.coalesce("new_loan_no", "loan_no").alias("new_loan_no"))
    carried_out(src.tgt_loan, "loan", LOAN_KEY, loans,
                 {"application_no": "new_application_no", "loan_no": "new_loan_no"}, "'update'", dry_run)
    return plan.select(F.col("application_no").alias("old_application_no"), "sn", "new_application_no", "action", "reason")


def rekey_target_only(spark: SparkSession, root: str) -> DataFrame:
    """Canonical keys for all-digit application numbers and their loans, from target rows alone."""
    src = open_sources(spark, root)
    return RK.rekey_target_only(src.tgt_application, src.tgt_loan)


def relink_by_sn(spark: SparkSession, root: str, bad_prefix_only: bool = True, dry_run: bool = False) -> DataFrame:
    """Loans relinked to the application whose suffix is the market number of their core sn."""
    src = open_sources(spark, root)
    changes = RK.relink_by_sn(src.tgt_loan, src.tgt_application, src.core_application, bad_prefix_only)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, changes, {"application_no": "new_application_no"}, dry_run=dry_run)


RELINK_BY_SN_SQL = f"""
WITH l AS (SELECT *, {middle('loan_no')} AS mid FROM tgt_loan WHERE regexp_matches(application_no, '^ng[0-9]{{8}}-')),
a AS (SELECT DISTINCT {suffix('application_no')} AS ext, application_no AS cand FROM tgt_application
      WHERE regexp_matches(application_no, '^ng[0-9]{{4}}-')),
m AS (SELECT l.application_no, l.period, l.roll_sequence, count(DISTINCT a.cand) AS n, min(a.cand) AS one
      FROM l JOIN core_application c ON CAST(c.sn AS VARCHAR) = l.mid JOIN a ON a.ext = c.ext_sn
      GROUP BY 1, 2, 3),
j AS (SELECT l.*, coalesce(m.n, 0) AS n, m.one,
             EXISTS (SELECT 1 FROM tgt_loan h WHERE h.application_no = m.one AND h.period = l.period
                     AND h.roll_sequence = l.roll_sequence AND m.one <> l.application_no) AS held
      FROM l LEFT JOIN m USING (application_no, period, roll_sequence))
SELECT DISTINCT application_no, period, roll_sequence, loan_no,
       CASE WHEN n = 1 THEN one END AS new_application_no,
       CASE WHEN n = 1 AND NOT held THEN 'update' ELSE 'skip' END AS action,
       CASE WHEN n = 0 THEN 'no_match' WHEN n > 1 THEN 'ambiguous' WHEN held THEN 'key_taken' END AS reason
FROM j
"""


def relink_by_market(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Tenant prefixes of 8 digits rebuilt from the market row of the suffix."""
    src = open_sources(spark, root)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, RK.relink_by_market(src.tgt_loan, src.market_application),
                        {"application_no": "correct_application_no"}, "outcome", dry_run)


RELINK_BY_MARKET_SQL = f"""
WITH l AS (SELECT *, {suffix('application_no')} AS sfx FROM tgt_loan WHERE regexp_matches(application_no, '^ng[0-9]{{8}}-')),
m AS (SELECT applicationNo, count(DISTINCT appId) AS apps, min(appId) AS app FROM market_application GROUP BY 1),
j AS (SELECT l.*, m.apps, CASE WHEN m.apps >= 1 THEN {app_no('m.app', 'l.sfx')} END AS correct
      FROM l LEFT JOIN m ON m.applicationNo = l.sfx)
SELECT DISTINCT application_no, period, roll_sequence, CASE WHEN apps = 1 THEN correct END AS correct_application_no,
       CASE WHEN apps IS NULL THEN 'unknown' WHEN apps > 1 THEN 'ambiguous'
            WHEN correct = application_no THEN 'already_correct'
            WHEN EXISTS (SELECT 1 FROM tgt_loan h WHERE h.application_no = j.correct AND h.period = j.period
                         AND h.roll_sequence = j.roll_sequence) THEN 'conflict'
            ELSE 'update' END AS outcome
FROM j
"""


def relink_mismatched_loans(spark: SparkSession, root: str, due_before=None, status: int | None = None,
                            dry_run: bool = False) -> DataFrame:
    """Every loan's application number against the market system, corrected where it can be."""
    src = open_sources(spark, root)
    changes = RK.relink_mismatched(src.tgt_loan, src.market_application, due_before, status)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, changes, {"application_no": "correct_application_no"}, "outcome", dry_run)


RELINK_MISMATCHED_LOANS_SQL = r"""
WITH l AS (SELECT DISTINCT application_no, period, roll_sequence,
                  CASE WHEN regexp_matches(application_no, '^ng[0-9]+-', 'i')
                       THEN trim(regexp_replace(application_no, '^ng[0-9]+-', '', 'i'))
                       WHEN length(split_part(loan_no, '-', 2)) >= 15 THEN split_part(loan_no, '-', 2) END AS market_no
           FROM tgt_loan WHERE regexp_matches(loan_no, '^ng-[0-9]+-[0-9]{5}$', 'i')),
m AS (SELECT applicationNo, arg_max(appId, id) AS app FROM market_application GROUP BY 1),
j AS (SELECT l.*, 'ng' || lpad(CAST(m.app AS VARCHAR), 4, '0') || '-' || market_no AS correct
      FROM l LEFT JOIN m ON m.applicationNo = l.market_no WHERE length(market_no) >= 15),
h AS (SELECT j.*, EXISTS (SELECT 1 FROM tgt_loan t WHERE t.application_no = j.correct AND t.period = j.period
                          AND t.roll_sequence = j.roll_sequence) AS held FROM j)
SELECT application_no, period, roll_sequence, market_no, correct AS correct_application_no,
       CASE WHEN correct IS NULL THEN 'unknown' WHEN correct = application_no THEN 'already_correct'
            WHEN held OR EXISTS (SELECT 1 FROM h o WHERE o.correct = h.correct AND o.period = h.period AND o.roll_sequence = h.roll_sequence
                                 AND o.application_no < h.application_no) THEN 'conflict'
            ELSE 'update' END AS outcome
FROM h
"""


def run_repair_sequence(spark: SparkSession, root: str, due_before: str = "2026-07-06", dry_run: bool = False) -> DataFrame:
    """The recommended repairs in order, each on the result of the one before: every
    remaining loan with its final numbers. Plans, journals and the list for manual review stay
    in the run's work folder."""
    src = open_sources(spark, root)
    journal = J.ingest_audit_logs(J.stored_lines(src.repair_journal))
    loans = run_repairs(src.tgt_loan, src.tgt_application, src.core_application, src.market_application, journal,
                        work_dir(spark, "repair-sequence"), str(today_utc()), due_before, dry_run)
    return loans.select(*LOAN_KEY, "loan_no", "original_application_no")


def shorten_loan_numbers(spark: SparkSession, root: str, min_len: int = config.LONG_NUMBER_MIN,
                         dry_run: bool = False) -> DataFrame:
    """Long loan-number middle segments replaced by the core sn of the market number."""
    src = open_sources(spark, root)
    changes = RK.shorten_loan_numbers(src.tgt_loan, src.core_application, min_len)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, changes, {"loan_no": "correct_loan_no"},
                        "CASE decision WHEN 'rename' THEN 'update' WHEN 'delete_long' THEN 'delete' END", dry_run)


SHORTEN_LOAN_NUMBERS_SQL = f"""
WITH l AS (SELECT *, {middle('loan_no')} AS mid FROM tgt_loan WHERE length({middle('loan_no')}) >= 15),
c AS (SELECT ext_sn, min(sn) AS sn FROM core_application GROUP BY 1),
j AS (SELECT l.*, c.sn, CASE WHEN c.sn IS NOT NULL THEN 'ng-' || CAST(c.sn AS VARCHAR) || '-01000' END AS correct
      FROM l LEFT JOIN c ON c.ext_sn = l.mid)
SELECT application_no, period, roll_sequence, loan_no, correct AS correct_loan_no,
       CASE WHEN sn IS NULL THEN 'skip_no_core'
            WHEN NOT EXISTS (SELECT 1 FROM tgt_loan h WHERE h.loan_no = j.correct) THEN 'rename'
            WHEN EXISTS (SELECT 1 FROM tgt_loan h WHERE h.loan_no = j.correct AND h.application_no = j.application_no)
                 THEN 'delete_long'
            ELSE 'conflict' END AS decision
FROM j
"""


def _audit(src):
    return K.audit_disbursed_loans(src.tgt_application, src.tgt_loan, src.core_application)


def rekey_from_issues(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Audit ``wrong_loan_no`` findings on single-loan applications turned into renames."""
    src = open_sources(spark, root)
    changes = RK.rekey_from_issues(_audit(src), src.tgt_loan)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, changes, {"loan_no": "new_loan_no"},
                        "CASE action WHEN 'rename' THEN 'update' WHEN 'delete_wrong' THEN 'delete' END", dry_run).select(
        "application_no", "period", "roll_sequence", "old_loan_no", "new_loan_no", "action")


def resolve_duplicate_loans(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Keep / delete / manual for every row of a repeated loan number."""
    src = open_sources(spark, root)
    return carried_out(src.tgt_loan, "loan", LOAN_KEY, RK.resolve_duplicate_loans(src.tgt_loan, src.market_application),
                        {"loan_no": "loan_no"}, "decision", dry_run)


def recover_missing_loans(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Relink or insert loans for the audit's ``missing_loan`` applications."""
    src, path = open_sources(spark, root), work_dir(spark, "recover-missing")
    plans = T.current_repay_plans(src.repay_plan)
    found = RL.recover_missing_loans(_audit(src), src.tgt_application, src.tgt_loan, src.core_application,
                                     plans, src.market_application)
    found.write.parquet(f"{path}/outcomes")
    saved = spark.read.schema(found.schema).parquet(f"{path}/outcomes")
    plan = RL.recovery_plan(saved, src.tgt_application, src.tgt_loan, src.core_application, plans, src.market_application)
    R.carry_out(src.tgt_loan, plan, S.LOAN, path, str(today_utc()), dry_run)
    return saved


def resync_stale_loans(spark: SparkSession, root: str, due_before=None, status: int = 20) -> DataFrame:
    """Open loans due before the cutoff re-synced from the source schedule."""
    src = open_sources(spark, root)
    plans = T.current_repay_plans(src.repay_plan)
    return RL.resync_stale_loans(src.tgt_loan, src.tgt_application, src.core_application, plans,
                                 src.market_application, due_before or today_utc(), status)


def export_repair_patch(spark: SparkSession, root: str, due_before: str = "2026-07-05", batch_size: int = 50) -> DataFrame:
    """Loan number and application status repairs as SQL scripts, for targets that Spark
    must not write to: every statement with its place. The scripts lie in the run's work folder."""
    src, path = open_sources(spark, root), work_dir(spark, "repair-patch")
    renamed = RK.rekey_from_issues(_audit(src), src.tgt_loan).where(F.col("action") == "rename")
    copied = RK.propagate_loan_status(src.tgt_application, src.tgt_loan, due_before)
    patches = {
        "loan_no": update_statements(renamed, "loan", LOAN_KEY, {"loan_no": "new_loan_no"}, {"loan_no": "old_loan_no"}),
        "status": update_statements(copied, "application", APP_KEY, {"status": "new_status"}, {"status": "old_status"}),
    }
    numbered = [export_sql_patch(rows, f"{path}/{name}", batch_size).select(F.lit(name).alias("patch"), "*") for name, rows in patches.items()]
    return numbered[0].unionByName(numbered[1]).select("patch", "statement_no", "transaction_no", "statement")


def repair_audited_loans(spark: SparkSession, root: str, dry_run: bool = False) -> DataFrame:
    """Audit the loans of disbursed applications, recover missing loans, correct wrong
    numbers, and audit again: every application with an issue before or after, and what was changed."""
    src = open_sources(spark, root)
    return RL.repair_audited(src.tgt_application, src.tgt_loan, src.core_application, T.current_repay_plans(src.repay_plan),
                             src.market_application, work_dir(spark, "repair-audited"), str(today_utc()), dry_run)
