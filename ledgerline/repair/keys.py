"""Repair planners for damaged business keys and values of the target tables.

Each planner reads one snapshot of the targets (and, where needed, the
sources) and returns a plan: one row per affected target row with the new
value and an action or decision. Competing claims on a new key are ranked
with a window over that key, so "first claim wins" is decided set-wise, and
a key already held by another row is detected with a join, never a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.audit.profiles import CANONICAL_APP_NO, conforming_param
from ledgerline.functions import columns as C
from ledgerline.functions.columns import null_str, one
from ledgerline.operators.joins import join_with_fallback
from ledgerline.operators.rows import dedupe_ordered, mark_first

APP_KEY = ["mobile", "group_user_id", "sn"]
LOAN_KEY = ["application_no", "period", "roll_sequence"]

EIGHT_DIGIT_PREFIX = r"^ng[0-9]{8}-"


def _held_by_other(df: DataFrame, holders: DataFrame, new_key: dict, own_key: list, flag: str) -> DataFrame:
    """Add boolean ``flag``: the proposed key (``new_key``: holder column -> df column)
    is held by a holder row other than the row itself (``own_key`` compared)."""
    h = holders.select(*[F.col(c).alias(f"_h_{c}") for c in set(list(new_key) + own_key)]).distinct()
    cond = None
    for hc, dc in new_key.items():
        e = F.col(f"_h_{hc}").eqNullSafe(F.col(dc))
        cond = e if cond is None else cond & e
    same = None
    for c in own_key:
        e = F.col(f"_h_{c}").eqNullSafe(F.col(c))
        same = e if same is None else same & e
    hits = (df.select(*own_key, *[F.col(dc) for dc in set(new_key.values()) if dc not in own_key]).distinct()
            .join(h, cond & ~same, "inner").select(*own_key).distinct().withColumn(flag, F.lit(True)))
    return df.join(hits, on=own_key, how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def loan_number_holders(df: DataFrame, loan: DataFrame, number: str, application: str = "application_no",
                        held: str | None = "_held", held_here: str = "_held_here") -> DataFrame:
    """Add ``held`` (some target loan carries the loan number in column ``number``)
    and ``held_here`` (a loan under ``df``'s ``application`` carries it).

    Both are left joins on distinct loan numbers and distinct (number,
    application) pairs, so a number held by very many loans is reduced by
    partial aggregation before the shuffle instead of being gathered in a list.
    With ``held=None`` only ``held_here`` is added.
    """
    j = df
    if held is not None:
        nums = loan.select(F.col("loan_no").alias("_lh_no")).distinct().withColumn(held, F.lit(True))
        j = j.join(nums, F.col(number) == F.col("_lh_no"), "left").drop("_lh_no") \
            .withColumn(held, F.coalesce(F.col(held), F.lit(False)))
    pairs = (loan.select(F.col("loan_no").alias("_lh_no2"), F.col("application_no").alias("_lh_app")).distinct()
             .withColumn(held_here, F.lit(True)))
    j = j.join(pairs, (F.col(number) == F.col("_lh_no2")) & (F.col(application) == F.col("_lh_app")), "left")
    return j.drop("_lh_no2", "_lh_app").withColumn(held_here, F.coalesce(F.col(held_here), F.lit(False)))


# ------------------------------------------------------------------ application sn and numbers

def align_sn_to_suffix(app: DataFrame) -> DataFrame:
    """Set ``sn`` to the application_no suffix; occupied keys and later claims are skipped."""
    a = app.withColumn("new_sn", C.key_suffix("application_no"))
    a = a.where(~C.is_blank("new_sn") & ~F.col("new_sn").eqNullSafe(F.col("sn")))
    holders = app.select(*APP_KEY)
    a = _held_by_other(a, holders, {"mobile": "mobile", "group_user_id": "group_user_id", "sn": "new_sn"},
                       APP_KEY, "_occupied")
    free = mark_first(a.where(~F.col("_occupied")), ["mobile", "group_user_id", "new_sn"], ["sn", "application_no"],
                      "_wins")
    taken = a.where(F.col("_occupied")).withColumn("_wins", F.lit(False))
    both = free.unionByName(taken)
    action = F.when(F.col("_occupied"), F.lit("skip")).when(F.col("_wins"), F.lit("update")).otherwise(F.lit("skip"))
    reason = F.when(F.col("_occupied"), F.lit("occupied")).when(F.col("_wins"), null_str()).otherwise(F.lit("claimed"))
    return both.select(*APP_KEY, "new_sn", action.alias("action"), reason.alias("reason")).dropDuplicates(APP_KEY)


def resolve_duplicate_applications(app: DataFrame) -> DataFrame:
    """For numbers carried under several sn values keep the suffix row, else fix the
    first row's sn (or delete all when its corrected key exists)."""
    groups = app.groupBy("application_no").agg(F.countDistinct("sn").alias("_k")).where(F.col("_k") > 1)
    g = app.join(groups.select("application_no"), on="application_no", how="left_semi")
    g = g.withColumn("_suffix", C.key_suffix("application_no")).withColumn("_match", F.col("sn") == F.col("_suffix"))
    matched = g.groupBy("application_no").agg((F.max(F.col("_match").cast("int")) == 1).alias("_any_match"))
    g = g.join(matched, on="application_no", how="inner")
    g = mark_first(g, ["application_no"], [F.length("sn"), F.col("mobile"), F.col("group_user_id"), F.col("sn")],
                   "_is_first")
    g = g.withColumn("_rank", F.when(F.col("_is_first"), F.lit(1)).otherwise(F.lit(2)))
    holders = app.select(F.col("mobile").alias("_hm"), F.col("group_user_id").alias("_hg"),
                         F.col("sn").alias("_hs")).distinct().withColumn("_exists", F.lit(True))
    first = g.where(F.col("_rank") == 1).join(
        holders, (F.col("mobile").eqNullSafe(F.col("_hm"))) & (F.col("group_user_id").eqNullSafe(F.col("_hg")))
        & (F.col("_suffix") == F.col("_hs")), "left") \
        .select("application_no", F.coalesce("_exists", F.lit(False)).alias("_fixed_exists")).distinct()
    first = first.groupBy("application_no").agg(F.max(F.col("_fixed_exists").cast("int")).alias("_fx"))
    g = g.join(first, on="application_no", how="left")
    decision = (F.when(F.col("_any_match"), F.when(F.col("_match"), F.lit("keep")).otherwise(F.lit("delete")))
                .when(F.col("_fx") == 1, F.lit("delete"))
                .when(F.col("_rank") == 1, F.lit("fix_sn"))
                .otherwise(F.lit("delete")))
    return g.select(*APP_KEY, "application_no", decision.alias("decision")).dropDuplicates(APP_KEY)


def expand_short_applications(app: DataFrame, core: DataFrame,
                              min_len: int = config.LONG_NUMBER_MIN) -> DataFrame:
    """Short suffixes are core sns: replace them with the market number; a key already
    taken (or claimed by an earlier row) means the row is deleted instead."""
    a = app.withColumn("_suffix", C.key_suffix("application_no")).where(F.length("_suffix") < min_len)
    c = core.groupBy(F.col("sn").cast("string").alias("_suffix")).agg(
        F.countDistinct(F.trim("ext_sn")).alias("_n"), F.min(F.trim("ext_sn")).alias("_market"))
    a = a.join(c, on="_suffix", how="left")
    ok = F.coalesce(F.col("_n") == 1, F.lit(False))
    prefix = F.regexp_extract(F.col("application_no"), r"^(.*)-[^-]*$", 1)
    a = a.withColumn("new_application_no", F.when(ok, F.concat(prefix, F.lit("-"), F.col("_market"))))
    resolvable = a.where(ok)
    holders = app.select(*APP_KEY)
    resolvable = _held_by_other(resolvable, holders,
                                {"mobile": "mobile", "group_user_id": "group_user_id", "sn": "_market"},
                                APP_KEY, "_exists")
    resolvable = mark_first(resolvable, ["mobile", "group_user_id", "_market"], ["sn"], "_wins")
    action = F.when(F.col("_exists") | ~F.col("_wins"), F.lit("delete")).otherwise(F.lit("update"))
    done = resolvable.select(*APP_KEY, "new_application_no", action.alias("action"),
                             F.col("application_no").alias("old_application_no"), F.col("_market").alias("new_sn"))
    skipped = a.where(~ok).select(*APP_KEY, F.lit(None).cast("string").alias("new_application_no"),
                                  F.lit("skip").alias("action"), F.col("application_no").alias("old_application_no"),
                                  F.lit(None).cast("string").alias("new_sn"))
    return done.unionByName(skipped).dropDuplicates(APP_KEY)


def cascade_to_loans(loan: DataFrame, app_plan: DataFrame) -> DataFrame:
    """Loans whose application_no equals an updated old number take the new one."""
    upd = app_plan.where(F.col("action") == "update").select(
        F.col("old_application_no").alias("application_no"), "new_application_no").dropDuplicates(["application_no"])
    return loan.join(upd, on="application_no", how="inner").select(
        *LOAN_KEY, "loan_no", "new_application_no", F.lit("update").alias("action"))


def adopt_key_from_loan(app: DataFrame, loan: DataFrame) -> DataFrame:
    """Disbursed applications without a loan take the application_no of a loan whose
    number is built on their sn; the longest key with a long suffix is preferred and
    each new number is claimed once."""
    loan_nos = loan.select("application_no").distinct()
    orphans = app.where(F.col("disbursed_time") > 0).join(loan_nos, on="application_no", how="left_anti")
    cand = loan.select(C.middle_segment("loan_no").alias("_mid"), F.col("application_no").alias("new_application_no"))
    j = orphans.join(cand, orphans["sn"] == cand["_mid"], "inner").where(
        F.col("new_application_no") != F.col("application_no"))
    long_suffix = (F.length(C.key_suffix("new_application_no")) >= config.LONG_NUMBER_MIN).cast("int")
    w = Window.partitionBy(*APP_KEY).orderBy(long_suffix.desc(), F.length("new_application_no").desc(),
                                             "new_application_no")
    best = j.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    best = mark_first(best, ["new_application_no"], APP_KEY, "_claims")
    action = F.when(F.col("_claims"), F.lit("update")).otherwise(F.lit("skip"))
    return best.select(*APP_KEY, "application_no", "new_application_no", action.alias("action"))


# ------------------------------------------------------------------ status and flags

def propagate_loan_status(app: DataFrame, loan: DataFrame, due_before) -> DataFrame:
    """Copy the status of the latest differing loan due on or before the cutoff."""
    l_ = loan.where(F.col("due_date") <= F.lit(due_before).cast("date")).select(
        "application_no", "due_date", "period", "roll_sequence", F.col("status").alias("new_status"))
    j = app.select(*APP_KEY, "application_no", F.col("status").alias("old_status")).join(l_, on="application_no")
    j = j.where(~F.col("new_status").eqNullSafe(F.col("old_status")) | F.col("old_status").isNull())
    w = Window.partitionBy(*APP_KEY).orderBy(F.col("due_date").desc(), F.col("period").desc(),
                                             F.col("roll_sequence").desc(), F.col("new_status").desc())
    best = j.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select(*APP_KEY, "application_no", "old_status", "new_status")


def flag_by_child(app: DataFrame, loan: DataFrame, due_before, status: int = 20) -> tuple:
    """Applications to mark as test because a loan has ``status`` and is due strictly
    before the cutoff; returns ``(rows, report)`` with matched, to-update and
    missing-parent counts."""
    matched = loan.where((F.col("status") == status) & (F.col("due_date") < F.lit(due_before).cast("date")))
    nos = matched.select("application_no").distinct()
    rows = (app.join(nos, on="application_no", how="left_semi")
            .where(~F.coalesce(F.col("is_test") == 1, F.lit(False)))
            .select(*APP_KEY, "application_no", F.lit(1).alias("is_test")))
    parents = app.select("application_no").distinct()
    report = matched.agg(F.count(one()).alias("matched")).withColumn("_j", one()) \
        .join(rows.agg(F.count(one()).alias("to_update")).withColumn("_j", one()), "_j") \
        .join(matched.join(parents, on="application_no", how="left_anti")
              .agg(F.count(one()).alias("missing_parent")).withColumn("_j", one()), "_j").drop("_j")
    return rows, report


def apply_corrections(loan: DataFrame, corrections: DataFrame) -> DataFrame:
    """Status changes from a ``(loan_no, old_status, new_status)`` list where the loan's
    current status equals ``old_status`` (when given); blank numbers, NULL new values
    and no-ops are ignored. Of several entries that fit a loan, one that names the old
    status counts first, then the smallest new one. Returns one row per affected loan."""
    c = (corrections.where(~C.is_blank("loan_no") & F.col("new_status").isNotNull())
         .select(F.trim("loan_no").alias("loan_no"), "old_status", "new_status"))
    j = loan.join(c, on="loan_no", how="inner")
    j = j.where(F.col("old_status").isNull() | (F.col("status") == F.col("old_status")))
    j = j.where(F.col("status") != F.col("new_status"))
    j = dedupe_ordered(j, LOAN_KEY, [F.col("old_status").isNull(), "new_status"])
    return j.select(*LOAN_KEY, "loan_no", F.col("status").alias("old_status"), "new_status")


# ------------------------------------------------------------------ times and values

def replace_placeholder_times(loan: DataFrame, market: DataFrame, app: DataFrame,
                              fallback: bool = False) -> DataFrame:
    """New created_time for placeholder loans from the source disbursement time (ms)."""
    ph = loan.where(F.col("created_time") == F.lit(config.PLACEHOLDER_CREATED_MS)) \
        .withColumn("_suffix", C.key_suffix("application_no"))
    src = market.where(F.col("disburseTime") > 0).select(
        F.col("applicationNo").alias("_suffix"), "id", "disburseTime")
    src = src.withColumn("_r", F.row_number().over(Window.partitionBy("_suffix").orderBy(F.col("id").desc()))) \
        .where("_r = 1").select("_suffix", F.when(F.col("disburseTime") < config.MS_THRESHOLD,
                                                  F.col("disburseTime") * 1000).otherwise(F.col("disburseTime"))
                               .alias("_src_ms"))
    j = ph.join(src, on="_suffix", how="left")
    new = F.col("_src_ms")
    if fallback:
        fb = app.where(F.col("disbursed_time") > 0).groupBy("application_no").agg(
            F.max("disbursed_time").alias("_fb"))
        j = j.join(fb, on="application_no", how="left")
        new = F.coalesce(new, F.col("_fb"))
    return j.select(*LOAN_KEY, new.cast("long").alias("new_created_time"),
                    F.when(new.isNull(), F.lit("no_source")).otherwise(F.lit("update")).alias("outcome"))


def backfill_paid_time(loan: DataFrame, market: DataFrame, core: DataFrame,
                       factor: int = config.LOAN_PAID_TIME_FACTOR) -> DataFrame:
    """paid_time of primary loans of disbursed applications from the market paid time."""
    m = market.where((F.col("disburseTime") > 0) & (F.length(F.trim("applicationNo")) > 0))
    m = m.join(core.select(F.col("ext_sn").alias("applicationNo")).distinct(), on="applicationNo", how="left_semi")
    m = m.select(C.format_application_no("appId", "applicationNo").alias("application_no"), "id",
                 F.when(F.col("paidTime") > 0, F.col("paidTime") * factor).alias("new_paid_time"))
    m = m.withColumn("_r", F.row_number().over(Window.partitionBy("application_no").orderBy(F.col("id").desc()))) \
        .where("_r = 1")
    primary = loan.where((F.col("period") == 1) & (F.col("roll_sequence") == 0))
    j = primary.join(m, on="application_no", how="inner")
    j = j.where(~F.col("paid_time").eqNullSafe(F.col("new_paid_time")))
    return j.select("application_no", "loan_no", F.col("paid_time").alias("old_paid_time"),
                    F.col("new_paid_time").cast("long")).dropDuplicates(["application_no"])


def rescale_epoch_column(app: DataFrame, col: str = "created_time") -> DataFrame:
    """Rows whose epoch column is in seconds (0 < v < 10^12), with the value in ms."""
    return app.where((F.col(col) > 0) & (F.col(col) < config.MS_THRESHOLD)).select(
        *APP_KEY, F.col(col).alias(col), (F.col(col) * 1000).alias(f"new_{col}"))


def backfill_constants(df: DataFrame, values: dict, key: list) -> DataFrame:
    """Rows where any column of ``values`` (column -> constant) differs from its
    constant, NULL included; ``key`` and the current values, for a guarded set."""
    bad = None
    for c, v in values.items():
        e = ~F.coalesce(F.col(c) == F.lit(v), F.lit(False))
        bad = e if bad is None else bad | e
    return df.where(bad).select(*key, *values)


def backfill_calculator_versions(app: DataFrame) -> DataFrame:
    """Applications whose calculator versions are not the current triple."""
    v1, v2, v3 = config.CALCULATOR_VERSIONS
    return backfill_constants(app, {"product_calculator_version": v1, "repay_calculator_version": v2,
                                    "rollover_calculator_version": v3}, APP_KEY)


def backfill_scheme_param(app: DataFrame) -> DataFrame:
    """Non-conforming product_scheme_param rows of phones that have any; new value ``{}``."""
    return (app.where(~conforming_param("product_scheme_param"))
            .select(*APP_KEY, F.col("product_scheme_param").alias("old_value")))


# ------------------------------------------------------------------ rekeying

def rekey_from_source(app: DataFrame, market: DataFrame, core: DataFrame) -> DataFrame:
    """New keys for all-digit application numbers from the source crosswalk."""
    bare = app.where(F.coalesce(F.col("application_no").rlike(r"^[0-9]+$"), F.lit(False))) \
        .select(F.col("application_no").alias("old_application_no"), "sn").distinct()
    m = market.where(F.length(F.trim("applicationNo")) > 0)
    m = m.withColumn("_r", F.row_number().over(Window.partitionBy("applicationNo").orderBy(F.col("id").desc()))) \
        .where("_r = 1").select("applicationNo", "appId")
    core_one = core.groupBy("ext_sn").agg(F.min("sn").alias("_core_for_no"))
    by_core = core.select(F.col("sn").cast("string").alias("old_application_no"), F.col("sn").alias("_csn"),
                          F.col("ext_sn").alias("applicationNo")) \
        .withColumn("_r", F.row_number().over(Window.partitionBy("old_application_no").orderBy("applicationNo"))) \
        .where("_r = 1").drop("_r").join(m, on="applicationNo", how="inner") \
        .select("old_application_no", F.col("applicationNo").alias("_via_core_no"), F.col("appId").alias("_via_core_app"),
                "_csn")
    by_market = m.select(F.col("applicationNo").alias("old_application_no"), F.col("appId").alias("_via_m_app")) \
        .join(core_one.select(F.col("ext_sn").alias("old_application_no"), "_core_for_no"),
              on="old_application_no", how="left")
    j = bare.join(by_core, on="old_application_no", how="left").join(by_market, on="old_application_no", how="left")
    number = F.coalesce(F.col("_via_core_no"), F.when(F.col("_via_m_app").isNotNull(), F.col("old_application_no")))
    tenant = F.coalesce(F.col("_via_core_app"), F.col("_via_m_app"))
    csn = F.coalesce(F.col("_csn"), F.col("_core_for_no"))
    j = j.withColumn("new_application_no", F.when(number.isNotNull(), C.format_application_no(tenant, number)))
    j = j.withColumn("new_loan_no", F.when(csn.isNotNull(), C.format_loan_no(csn)))
    holders = app.select(F.col("application_no").alias("_held_no"), F.col("sn").alias("_held_sn")).distinct()
    taken = j.join(holders, (F.col("new_application_no") == F.col("_held_no")) &
                   ~((F.col("_held_no") == F.col("old_application_no")) & (F.col("_held_sn") == F.col("sn"))), "inner") \
        .select("old_application_no", "sn").distinct().withColumn("_taken", F.lit(True))
    j = j.join(taken, on=["old_application_no", "sn"], how="left")
    action = F.when(F.col("new_application_no").isNull(), F.lit("skip")).when(F.col("_taken"), F.lit("skip")) \
        .otherwise(F.lit("update"))
    reason = F.when(F.col("new_application_no").isNull(), F.lit("no_source")).when(F.col("_taken"), F.lit("key_taken"))
    return j.select("old_application_no", "sn", "new_application_no", action.alias("action"),
                    reason.alias("reason"), "new_loan_no")


def rekey_target_only(app: DataFrame, loan: DataFrame) -> DataFrame:
    """Canonical keys for all-digit application numbers from target rows alone:
    the bare number is the market number and the tenant is ``app_id``.

    Loans with a bare application number follow their application, also one that has
    its canonical number already; legacy ``NG-<sn>`` numbers become ``ng-<sn>-01000``.
    Actions: ``update``; ``delete`` for a loan whose new number exists under the
    same application; ``conflict`` where another row holds the new number or
    key; ``unmatched`` for a loan without a single matching application.
    """
    def bare(name: str) -> Column:
        return F.coalesce(F.col(name).rlike(r"^[0-9]+$"), F.lit(False))

    new_no = F.when(bare("application_no"), C.format_application_no("app_id", "application_no")).otherwise(F.col("application_no"))
    held_apps = app.select(F.col("application_no").alias("new_no")).distinct().withColumn("_taken", F.lit(True))
    app_plan = app.where(bare("application_no")).withColumn("new_no", new_no).join(held_apps, on="new_no", how="left") \
        .select(F.lit("application").alias("table_name"), F.col("application_no").alias("old_no"), "new_no",
                F.concat_ws("|", "mobile", F.col("group_user_id").cast("string"), "sn").alias("row_key"),
                null_str().alias("old_loan_no"), null_str().alias("new_loan_no"),
                F.when(F.col("_taken"), F.lit("conflict")).otherwise(F.lit("update")).alias("action"))

    legacy = F.regexp_extract("loan_no", r"^NG-([0-9]+)$", 1)
    l_ = loan.withColumn("_new_loan", F.when(F.length(legacy) > 0, C.format_loan_no(legacy)).otherwise(F.col("loan_no")))
    l_ = l_.where(bare("application_no") | ~F.col("_new_loan").eqNullSafe(F.col("loan_no")))
    l_ = join_with_fallback(l_, app.select(new_no.alias("application_no")), out="_parent")
    l_ = l_.withColumn("_new_app", F.coalesce("_parent", F.when(~bare("application_no"), F.col("application_no"))))
    l_ = loan_number_holders(l_, loan, "_new_loan", "_new_app", held="_held", held_here="_here")
    held_keys = loan.select(F.col("application_no").alias("_new_app"), "period", "roll_sequence").distinct() \
        .withColumn("_occupied", F.lit(True))
    l_ = l_.join(held_keys, on=["_new_app", "period", "roll_sequence"], how="left")
    moved = ~F.col("_new_app").eqNullSafe(F.col("application_no"))
    renamed = ~F.col("_new_loan").eqNullSafe(F.col("loan_no"))
    action = F.when(F.col("_new_app").isNull(), F.lit("unmatched")).when(F.col("_here"), F.lit("delete")) \
        .when(renamed & F.col("_held") | moved & F.col("_occupied"), F.lit("conflict")).otherwise(F.lit("update"))
    loan_plan = l_.select(F.lit("loan").alias("table_name"), F.col("application_no").alias("old_no"),
                          F.col("_new_app").alias("new_no"),
                          F.concat_ws("|", "application_no", F.col("period").cast("string"),
                                      F.col("roll_sequence").cast("string")).alias("row_key"),
                          F.col("loan_no").alias("old_loan_no"), F.col("_new_loan").alias("new_loan_no"),
                          action.alias("action"))
    return app_plan.unionByName(loan_plan)


def relink_by_market(loan: DataFrame, market: DataFrame) -> DataFrame:
    """Rebuild an 8-digit tenant prefix from the market row of the suffix."""
    bad = loan.where(F.coalesce(F.col("application_no").rlike(EIGHT_DIGIT_PREFIX), F.lit(False))) \
        .withColumn("_suffix", C.key_suffix("application_no"))
    m = market.groupBy(F.col("applicationNo").alias("_suffix")).agg(
        F.countDistinct("appId").alias("_apps"), F.min("appId").alias("_app"))
    j = bad.join(m, on="_suffix", how="left")
    j = j.withColumn("correct_application_no",
                     F.when(F.col("_apps") >= 1, C.format_application_no("_app", "_suffix")))
    held = loan.select(F.col("application_no").alias("_ha"), F.col("period").alias("_hp"),
                       F.col("roll_sequence").alias("_hr")).distinct().withColumn("_held", F.lit(True))
    j = j.join(held, (F.col("_ha") == F.col("correct_application_no")) & (F.col("_hp") == F.col("period"))
               & (F.col("_hr") == F.col("roll_sequence")), "left")
    outcome = (F.when(F.col("_apps").isNull(), F.lit("unknown"))
               .when(F.col("_apps") > 1, F.lit("ambiguous"))
               .when(F.col("correct_application_no") == F.col("application_no"), F.lit("already_correct"))
               .when(F.coalesce(F.col("_held"), F.lit(False)), F.lit("conflict"))
               .otherwise(F.lit("update")))
    return j.select(*LOAN_KEY, F.when(F.col("_apps") == 1, F.col("correct_application_no")).alias("correct_application_no"),
                    outcome.alias("outcome")).dropDuplicates(LOAN_KEY)


def relink_mismatched(loan: DataFrame, market: DataFrame, due_before=None, status: int | None = None) -> DataFrame:
    """The application number that the market system gives for each loan, whatever form the stored one has.

    Loans with a regular number (``ng-<digits>-<5 digits>``) take part. Their market
    number is what follows the tenant in ``application_no``, or, without that form, the long
    middle segment of ``loan_no``. Outcomes: ``unknown`` (no such market application), ``already_correct``,
    ``conflict`` (another loan holds the correct key, or one with a smaller
    application_no is to take it), else ``update``.
    """
    l_ = loan.where(F.coalesce(F.col("loan_no").rlike(r"^(?i)ng-[0-9]+-[0-9]{5}$"), F.lit(False)))
    if due_before is not None:
        l_ = l_.where(F.col("due_date") < F.lit(due_before).cast("date"))
    if status is not None:
        l_ = l_.where(F.col("status") == status)
    form, middle = r"(?is)^ng[0-9]+-(.*)$", C.middle_segment("loan_no")
    number = F.when(F.coalesce(F.col("application_no").rlike(form), F.lit(False)), F.trim(F.regexp_extract("application_no", form, 1))) \
        .otherwise(F.when(F.length(middle) >= config.LONG_NUMBER_MIN, middle))
    l_ = l_.select(*LOAN_KEY, number.alias("market_no")).where(F.length("market_no") >= config.LONG_NUMBER_MIN).dropDuplicates(LOAN_KEY)
    tenants = market.groupBy(F.col("applicationNo").alias("market_no")).agg(F.max_by("appId", "id").alias("_app"))
    j = l_.join(tenants, on="market_no", how="left").withColumn(
        "correct_application_no", F.when(F.col("_app").isNotNull(), C.format_application_no("_app", "market_no")))
    wanted = ["correct_application_no", "period", "roll_sequence"]
    held = loan.select(F.col("application_no").alias("correct_application_no"), "period", "roll_sequence").distinct()
    j = j.join(held.withColumn("_held", F.lit(True)), on=wanted, how="left")
    first = j.where(F.col("_held").isNull()).groupBy(*wanted).agg(F.min("application_no").alias("_first"))
    j = j.join(first, on=wanted, how="left")
    outcome = (F.when(F.col("correct_application_no").isNull(), F.lit("unknown"))
               .when(F.col("correct_application_no") == F.col("application_no"), F.lit("already_correct"))
               .when(F.col("_held") | (F.col("_first") < F.col("application_no")), F.lit("conflict"))
               .otherwise(F.lit("update")))
    return j.select(*LOAN_KEY, "market_no", "correct_application_no", outcome.alias("outcome"))


def relink_by_sn(loan: DataFrame, app: DataFrame, core: DataFrame, bad_prefix_only: bool = True) -> DataFrame:
    """Point a loan at the application whose suffix is the market number of the
    core sn in the loan number."""
    l_ = loan
    if bad_prefix_only:
        l_ = l_.where(F.coalesce(F.col("application_no").rlike(EIGHT_DIGIT_PREFIX), F.lit(False)))
    l_ = l_.withColumn("_mid", C.middle_segment("loan_no"))
    c = core.select(F.col("sn").cast("string").alias("_mid"), F.col("ext_sn").alias("_ext"))
    a = app.where(F.coalesce(F.col("application_no").rlike(CANONICAL_APP_NO), F.lit(False))) \
        .select(C.key_suffix("application_no").alias("_ext"), F.col("application_no").alias("_cand")).distinct()
    matches = l_.select(*LOAN_KEY, "_mid").join(c, on="_mid", how="inner").join(a, on="_ext", how="inner") \
        .groupBy(*LOAN_KEY).agg(F.countDistinct("_cand").alias("_n"), F.min("_cand").alias("_one"))
    j = l_.join(matches, on=LOAN_KEY, how="left")
    held = loan.select(F.col("application_no").alias("_ha"), F.col("period").alias("_hp"),
                       F.col("roll_sequence").alias("_hr")).distinct().withColumn("_held", F.lit(True))
    j = j.join(held, (F.col("_ha") == F.col("_one")) & (F.col("_hp") == F.col("period"))
               & (F.col("_hr") == F.col("roll_sequence")) & (F.col("_one") != F.col("application_no")), "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    action = F.when((n == 1) & ~F.coalesce(F.col("_held"), F.lit(False)), F.lit("update")).otherwise(F.lit("skip"))
    reason = (F.when(n == 0, F.lit("no_match")).when(n > 1, F.lit("ambiguous"))
              .when(F.coalesce(F.col("_held"), F.lit(False)), F.lit("key_taken")))
    return j.select(*LOAN_KEY, "loan_no", F.when(n == 1, F.col("_one")).alias("new_application_no"),
                    action.alias("action"), reason.alias("reason")).dropDuplicates(LOAN_KEY)


def rekey_or_merge(loan: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply ``(wrong_loan_no, correct_loan_no[, application_no])`` pairs: only the
    wrong number exists -> ``rename``; both -> ``delete_wrong``; only the correct
    one -> ``done``; neither -> ``skip``."""
    mp = mapping.select("wrong_loan_no", "correct_loan_no",
                        (F.col("application_no") if "application_no" in mapping.columns else null_str())
                        .alias("new_application_no")).dropDuplicates(["wrong_loan_no"])
    nos = loan.select("loan_no").distinct()
    w_ = nos.select(F.col("loan_no").alias("wrong_loan_no"), F.lit(True).alias("_w"))
    c_ = nos.select(F.col("loan_no").alias("correct_loan_no"), F.lit(True).alias("_c"))
    j = mp.join(w_, on="wrong_loan_no", how="left").join(c_, on="correct_loan_no", how="left")
    wr, co = F.coalesce("_w", F.lit(False)), F.coalesce("_c", F.lit(False))
    decision = (F.when(wr & ~co, F.lit("rename")).when(wr & co, F.lit("delete_wrong"))
                .when(co, F.lit("done")).otherwise(F.lit("skip")))
    return j.select("wrong_loan_no", "correct_loan_no", "new_application_no", decision.alias("decision"))


def shorten_loan_numbers(loan: DataFrame, core: DataFrame, min_len: int = config.LONG_NUMBER_MIN) -> DataFrame:
    """Loan numbers whose middle segment is a market number get the core sn instead."""
    l_ = loan.withColumn("_mid", C.middle_segment("loan_no")).where(F.length("_mid") >= min_len)
    c = core.groupBy(F.col("ext_sn").alias("_mid")).agg(F.min("sn").alias("_sn"))
    j = l_.join(c, on="_mid", how="left").withColumn(
        "correct_loan_no", F.when(F.col("_sn").isNotNull(), C.format_loan_no("_sn")))
    j = loan_number_holders(j, loan, "correct_loan_no")
    decision = (F.when(F.col("_sn").isNull(), F.lit("skip_no_core"))
                .when(~F.col("_held"), F.lit("rename"))
                .when(F.col("_held_here"), F.lit("delete_long"))
                .otherwise(F.lit("conflict")))
    return j.select(*LOAN_KEY, "loan_no", "correct_loan_no", decision.alias("decision"))


def rekey_from_issues(issues: DataFrame, loan: DataFrame) -> DataFrame:
    """Fix audit ``wrong_loan_no`` findings where the application has exactly one loan."""
    wrong = issues.where((F.col("issue") == "wrong_loan_no") & (F.col("loan_count") == 1)) \
        .select("application_no", F.col("actual_loan_no").alias("loan_no"), F.col("expected_loan_no").alias("new_loan_no"))
    target = loan.join(wrong, on=["application_no", "loan_no"], how="inner")
    j = loan_number_holders(target, loan, "new_loan_no")
    action = (F.when(~F.col("_held"), F.lit("rename"))
              .when(F.col("_held_here"), F.lit("delete_wrong"))
              .otherwise(F.lit("skip")))
    return j.select(*LOAN_KEY, F.col("loan_no").alias("old_loan_no"), "new_loan_no", action.alias("action"),
                    F.when(action == "skip", F.lit("taken_elsewhere")).alias("reason"))


def resolve_duplicate_loans(loan: DataFrame, market: DataFrame) -> DataFrame:
    """Decide keep / delete / manual for every row of a repeated loan number."""
    dup = loan.groupBy("loan_no").agg(F.count(one()).alias("_n")).where(F.col("_n") > 1)
    g = loan.join(dup.select("loan_no"), on="loan_no", how="left_semi")
    g = g.withColumn("_suffix", C.key_suffix("application_no")).withColumn("_core", C.middle_segment("loan_no"))
    g = g.withColumn("_sc", F.coalesce(F.col("_suffix") == F.col("_core"), F.lit(False)))
    canon = market.select(C.format_application_no("appId", "applicationNo").alias("_canon_no")).distinct() \
        .withColumn("_is_canon", F.lit(True))
    g = g.join(canon, g["application_no"] == canon["_canon_no"], "left") \
        .withColumn("_is_canon", F.coalesce("_is_canon", F.lit(False)))
    # Group facts by aggregation (partial before the shuffle), joined back by loan number,
    # so a number repeated very many times is never gathered in one window.
    # The kept row of rule 3 is the longest application_no, then the smallest, then the smallest key.
    facts = g.groupBy("loan_no").agg(
        F.max(F.col("_sc").cast("int")).alias("_any_sc"), F.min(F.col("_sc").cast("int")).alias("_all_sc"),
        F.countDistinct("_suffix").alias("_suffixes"), F.max(F.col("_is_canon").cast("int")).alias("_any_canon"),
        F.min(F.struct((-F.length("application_no")).alias("l"), F.col("application_no").alias("a"),
                       F.col("period").alias("p"), F.col("roll_sequence").alias("r"))).alias("_first"))
    g = g.join(facts, on="loan_no", how="inner")
    g = g.withColumn("_longest", (F.col("application_no") == F.col("_first.a")) & (F.col("period") == F.col("_first.p"))
                     & (F.col("roll_sequence") == F.col("_first.r")))
    rule = (F.when((F.col("_any_sc") == 1) & (F.col("_all_sc") == 0), F.lit(1))
            .when((F.col("_suffixes") == 1) & (F.col("_any_canon") == 1), F.lit(2))
            .when(F.col("_suffixes") == 1, F.lit(3))
            .otherwise(F.lit(4)))
    g = g.withColumn("rule", rule)
    decision = (F.when(F.col("rule") == 1, F.when(F.col("_sc"), F.lit("delete")).otherwise(F.lit("keep")))
                .when(F.col("rule") == 2, F.when(F.col("_is_canon"), F.lit("keep")).otherwise(F.lit("delete")))
                .when(F.col("rule") == 3, F.when(F.col("_longest"), F.lit("keep")).otherwise(F.lit("delete")))
                .otherwise(F.lit("manual")))
    return g.select(*LOAN_KEY, "loan_no", decision.alias("decision"), F.col("rule").cast("int"))
