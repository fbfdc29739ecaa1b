"""Loan repairs that rebuild rows from the source schedule: recovery of loans the
audit found missing, and the re-sync of stale open loans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.audit.checks import audit_disbursed_loans, audited_applications
from ledgerline.builders import targets as T
from ledgerline.functions import columns as C
from ledgerline.functions.columns import null_str, one
from ledgerline.plans import runs as R
from ledgerline.plans import specs as S
from ledgerline.plans.core import differing_columns, reconcile_plan
from ledgerline.repair.keys import loan_number_holders, rekey_from_issues
from ledgerline.sources.plan_files import write_findings

LOAN_KEY = ["application_no", "period", "roll_sequence"]


def _source_loans_for_numbers(numbers: DataFrame, market: DataFrame, core: DataFrame,
                              plans: DataFrame) -> DataFrame:
    """Loan rows (as ``build_loan``) for target application numbers, from their
    market row, its core row and the current plan. ``numbers`` has ``application_no``."""
    m = market.where(F.length(F.trim("applicationNo")) > 0).select(
        C.format_application_no("appId", "applicationNo").alias("application_no"),
        F.col("id").alias("_source_id"), F.col("applicationNo"), F.col("paidTime").alias("_paid_raw"),
        F.col("disburseTime").alias("_disburse_raw"))
    m = m.join(numbers.select("application_no").distinct(), on="application_no", how="left_semi")
    c = core.select(F.col("id").alias("_core_id"), F.col("sn").alias("_core_sn"), F.col("ext_sn").alias("applicationNo"))
    pairs = m.join(c, on="applicationNo", how="inner")
    rows = T.loan_rows(pairs, plans)
    return T.dedupe_ordered(rows, LOAN_KEY, ["_source_id", "_core_id"], keep="first")


def recover_missing_loans(issues: DataFrame, app: DataFrame, loan: DataFrame, core: DataFrame,
                          plans: DataFrame, market: DataFrame) -> DataFrame:
    """For audit ``missing_loan`` applications, the first that applies:
    ``skip_gone``, ``skip_has_loan``, ``relink_expected``, ``relink_suffix``,
    ``insert`` (from the current plan) or ``skip_no_plan``."""
    missing = issues.where(F.col("issue") == "missing_loan").select("application_no", "expected_loan_no").distinct()
    missing = missing.withColumn("_suffix", C.key_suffix("application_no"))
    present = app.select("application_no").distinct().withColumn("_present", F.lit(True))
    has_loan = loan.select("application_no").distinct().withColumn("_has_loan", F.lit(True))
    by_no = loan.groupBy(F.col("loan_no").alias("expected_loan_no")).agg(F.min("loan_no").alias("_exp_loan"))
    by_suffix = loan.groupBy(C.key_suffix("application_no").alias("_suffix")).agg(
        F.count(one()).alias("_n_suffix"), F.min("loan_no").alias("_suffix_loan"))
    core_sn = core.groupBy(F.col("ext_sn").alias("_suffix")).agg(F.min("sn").alias("_core_sn"))
    planned = plans.select(F.col("sn").alias("_core_sn")).distinct().withColumn("_has_plan", F.lit(True))
    j = (missing.join(present, on="application_no", how="left").join(has_loan, on="application_no", how="left")
         .join(by_no, on="expected_loan_no", how="left").join(by_suffix, on="_suffix", how="left")
         .join(core_sn, on="_suffix", how="left").join(planned, on="_core_sn", how="left"))
    outcome = (F.when(F.col("_present").isNull(), F.lit("skip_gone"))
               .when(F.col("_has_loan").isNotNull(), F.lit("skip_has_loan"))
               .when(F.col("_exp_loan").isNotNull(), F.lit("relink_expected"))
               .when(F.col("_n_suffix") == 1, F.lit("relink_suffix"))
               .when(F.col("_has_plan").isNotNull(), F.lit("insert"))
               .otherwise(F.lit("skip_no_plan")))
    loan_no = (F.when(outcome == "relink_expected", F.col("_exp_loan"))
               .when(outcome == "relink_suffix", F.col("_suffix_loan"))
               .when(outcome == "insert", C.format_loan_no("_core_sn")))
    return j.select("application_no", outcome.alias("outcome"), loan_no.alias("loan_no")).dropDuplicates(["application_no"])


def recovered_loan_rows(applications: DataFrame, market: DataFrame, core: DataFrame, plans: DataFrame) -> DataFrame:
    """A loan for each ``application_no``, built like ``build_loan`` from the current plan
    of the smallest core sn of its market number. Of applications with one loan number, the smallest gets it."""
    numbers = core.groupBy(F.col("ext_sn").alias("_suffix")).agg(F.min("sn").alias("_core_sn"))
    paid = market.groupBy(F.col("applicationNo").alias("_suffix")).agg(
        F.max_by(F.struct("paidTime", "disburseTime", "id"), "id").alias("_m"))
    a = applications.select("application_no", C.key_suffix("application_no").alias("_suffix")).distinct()
    a = a.join(numbers, on="_suffix").join(paid, on="_suffix", how="left")
    a = a.select("application_no", "_core_sn", F.col("_m.paidTime").alias("_paid_raw"), F.col("_m.disburseTime").alias("_disburse_raw"),
                 F.col("_m.id").alias("_source_id"), F.lit(0).alias("_core_id"))
    return T.dedupe_ordered(T.loan_rows(a, plans), "loan_no", "application_no").select(*T.LOAN_COLUMNS)


def recovery_plan(outcomes: DataFrame, app: DataFrame, loan: DataFrame, core: DataFrame, plans: DataFrame,
                  market: DataFrame) -> DataFrame:
    """The relinks and inserts that follow from :func:`recover_missing_loans`.

    A loan under an audited application stays there. Of several loans that fit, the one with
    the smallest key moves; of several applications that want one loan, the smallest gets it.
    """
    free = loan.join(audited_applications(app), on="application_no", how="left_anti").select(*LOAN_KEY, "loan_no")
    wanted = outcomes.where(F.col("outcome").isin("relink_expected", "relink_suffix")).select(
        F.col("application_no").alias("new_application_no"), "outcome", "loan_no", C.key_suffix("application_no").alias("_suffix"))
    fits = (F.col("outcome") == "relink_expected") | (C.key_suffix("application_no") == F.col("_suffix"))
    moves = free.join(wanted, on="loan_no").where(fits)
    moves = T.dedupe_ordered(moves, "new_application_no", LOAN_KEY)
    moves = T.dedupe_ordered(moves, LOAN_KEY, "new_application_no").withColumn("action", F.lit("update"))
    values = {"application_no": "new_application_no"}
    new = recovered_loan_rows(outcomes.where(F.col("outcome") == "insert"), market, core, plans)
    return R.value_plan(loan, moves, S.LOAN, values).unionByName(reconcile_plan(new, loan, S.LOAN).where(F.col("action") == "insert"))


def repair_audited(app: DataFrame, loan: DataFrame, core: DataFrame, plans: DataFrame, market: DataFrame,
                   path: str, date: str, dry_run: bool = False) -> DataFrame:
    """Audit, recover missing loans, audit, correct wrong loan numbers, audit.

    Returns every application number with an issue in any audit: the issue in the first and the last
    one, and how it last gained or changed a loan. The new folder ``path`` holds the plans and
    journals of both repairs, what is to be done for each missing loan, and the issues of the audits with CSV copies.
    """
    spark = loan.sparkSession

    def audit(table: DataFrame, name: str) -> DataFrame:
        audit_disbursed_loans(app, table, core).write.parquet(f"{path}/{name}/issues")
        issues = spark.read.parquet(f"{path}/{name}/issues")
        write_findings([issues], f"{path}/{name}/csv")
        issues.groupBy("issue").agg(F.count(one()).alias("rows")).write.parquet(f"{path}/{name}/counts")
        return issues

    def changed(name: str, how: Column, order: int) -> DataFrame:
        done = spark.read.parquet(f"{path}/{name}/plan")
        return done.select(F.col("after.application_no").alias("application_no"), F.struct(F.lit(order).alias("order"), how.alias("change")).alias("last"))

    first = audit(loan, "first-audit")
    recover_missing_loans(first, app, loan, core, plans, market).write.parquet(f"{path}/outcomes")
    outcomes = spark.read.parquet(f"{path}/outcomes")
    loan = R.carry_out(loan, recovery_plan(outcomes, app, loan, core, plans, market), S.LOAN, f"{path}/recovery", date, dry_run)
    second = audit(loan, "second-audit")
    wrong = rekey_from_issues(second, loan).where(F.col("action") == "rename")
    wrong = T.dedupe_ordered(wrong, "new_loan_no", LOAN_KEY).withColumn("action", F.lit("update"))
    spec = R.value_spec("loan", LOAN_KEY, {"loan_no": "new_loan_no"})
    loan = R.carry_out(loan, R.value_plan(loan, wrong, spec, {"loan_no": "new_loan_no"}), spec, f"{path}/renames", date, dry_run)
    last = audit(loan, "last-audit")

    changes = changed("recovery", F.when(F.col("action") == "insert", F.lit("inserted")).otherwise(F.lit("relinked")), 1) \
        .unionByName(changed("renames", F.lit("renamed"), 2)).groupBy("application_no").agg(F.max("last").alias("last"))
    if dry_run:
        changes = changes.limit(0)
    issues = first.select("application_no", F.col("issue").alias("before"), null_str().alias("after")) \
        .unionByName(second.select("application_no", null_str().alias("before"), null_str().alias("after"))) \
        .unionByName(last.select("application_no", null_str().alias("before"), F.col("issue").alias("after")))
    found = issues.groupBy("application_no").agg(F.min("before").alias("issue_before"), F.min("after").alias("issue_after"))
    orphan = F.coalesce("issue_after", "issue_before") == "orphan_loan"
    change = F.when(F.coalesce(orphan, F.lit(False)), F.lit("none")).otherwise(F.coalesce("last.change", F.lit("none")))
    return found.join(changes, on="application_no", how="left").select("application_no", "issue_before", change.alias("change"), "issue_after")


def resync_stale_loans(loan: DataFrame, app: DataFrame, core: DataFrame, plans: DataFrame,
                       market: DataFrame, due_before, status: int = 20) -> DataFrame:
    """Open loans due before the cutoff, compared with their rebuilt source row.

    Actions per loan: ``sync`` (refresh the differing columns, never the key),
    ``rekey_long`` (a long number whose short form is free), ``drop_long`` (the
    short form exists under the same application) and ``delete_other`` (the short
    form sits under another application, whose row is removed). Loans that
    already match give no row.
    """
    stale = loan.where((F.col("status") == status) & (F.col("due_date") < F.lit(due_before).cast("date")))
    expected = _source_loans_for_numbers(stale, market, core, plans)
    e = expected.select(*T.LOAN_COLUMNS).alias("e")
    s = stale.select(*T.LOAN_COLUMNS).alias("a")
    j = s.join(e, [F.col(f"a.{k}") == F.col(f"e.{k}") for k in LOAN_KEY], "inner")
    changed = differing_columns("e", "a", S.LOAN, [c for c in S.LOAN.compared if c != "loan_no"])
    long_no = F.length(C.middle_segment(F.col("a.loan_no"))) >= config.LONG_NUMBER_MIN
    j = j.select(*[F.col(f"a.{k}").alias(k) for k in LOAN_KEY], F.col("a.loan_no").alias("loan_no"),
                 F.col("e.loan_no").alias("source_loan_no"), changed.alias("changed_cols"), long_no.alias("_long"))
    j = loan_number_holders(j, loan, "source_loan_no")
    action = (F.when(F.col("_long") & ~F.col("_held"), F.lit("rekey_long"))
              .when(F.col("_long") & F.col("_held_here"), F.lit("drop_long"))
              .when(F.col("_long"), F.lit("delete_other"))
              .when(F.size("changed_cols") > 0, F.lit("sync")))
    return j.select(*LOAN_KEY, "loan_no", "source_loan_no", action.alias("action"), "changed_cols") \
        .where(F.col("action").isNotNull())
