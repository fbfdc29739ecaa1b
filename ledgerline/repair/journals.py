"""Repairs driven by earlier repairs' journals: re-key from a backfill journal,
restore links a status repair changed, and undo wrong duplicate deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.rows import mark_first
from ledgerline.repair.keys import loan_number_holders, rekey_or_merge
from ledgerline.sources.journals import latest_record

LOAN_KEY = ["application_no", "period", "roll_sequence"]


def rekey_from_journal(loan: DataFrame, journal: DataFrame) -> DataFrame:
    """Loan renames from a key-backfill journal.

    ``delete`` and ``would_delete`` records of loans hold the wrong number that the
    backfill gave (``new_loan_no``) and the legacy ``NG-<sn>`` number before it, from
    which the right one follows. The first record per wrong number wins; then the
    shared rename-or-merge rule decides.
    """
    sn = F.regexp_extract(F.trim("old_loan_no"), r"(?i)^ng-([0-9]+)$", 1)
    recs = journal.where((F.col("layout") == "rekey") & (F.col("table") == "loan") & (F.length(sn) > 0)
                         & F.col("action").isin("delete", "would_delete") & F.col("new_loan_no").isNotNull())
    recs = recs.withColumn("right", C.format_loan_no(sn)).where(F.col("right") != F.col("new_loan_no"))
    mapping = latest_record(recs, "new_loan_no", first=True).select(
        F.col("new_loan_no").alias("wrong_loan_no"), F.col("right").alias("correct_loan_no"), "application_no")
    rows = loan.select(*LOAN_KEY, F.col("loan_no").alias("wrong_loan_no"))
    return rekey_or_merge(loan, mapping).join(rows, on="wrong_loan_no", how="left")


RESTORE_ACTIONS = ("drop_long", "rekey_long", "rekey_keep_app_no")


def restore_links_from_journal(loan: DataFrame, journal: DataFrame, deleted: DataFrame | None = None) -> DataFrame:
    """Restore ``application_no`` of loans a status repair re-keyed, from its journal
    (last record per loan number wins); optionally match deleted long-row images
    by suffix to short loans not otherwise planned. A key that another loan holds
    (``key_taken``), or that a loan with a smaller application_no is to take (``claimed``), is skipped."""
    recs = journal.where((F.col("layout") == "repair") & F.col("action").isin(*RESTORE_ACTIONS)
                         & F.col("correct_loan_no").isNotNull() & F.col("application_no").isNotNull())
    last = latest_record(recs, "correct_loan_no").select(
        F.col("correct_loan_no").alias("loan_no"), F.col("application_no").alias("restored_application_no"))
    if deleted is not None:
        imgs = deleted.where((F.col("layout") == "deleted") & (F.col("action") == "delete_long")) \
            .select(F.col("application_no").alias("restored_application_no"),
                    C.key_suffix("application_no").alias("_sfx"))
        short = loan.select("loan_no", C.key_suffix("application_no").alias("_sfx"))
        by_suffix = short.join(imgs, on="_sfx", how="inner").select("loan_no", "restored_application_no") \
            .join(last.select("loan_no"), on="loan_no", how="left_anti")
        last = last.unionByName(by_suffix).dropDuplicates(["loan_no"])
    j = loan.join(last, on="loan_no", how="inner").where(F.col("restored_application_no") != F.col("application_no"))
    held = loan.select(F.col("application_no").alias("restored_application_no"), "period", "roll_sequence") \
        .distinct().withColumn("_held", F.lit(True))
    j = j.join(held, on=["restored_application_no", "period", "roll_sequence"], how="left")
    j = mark_first(j, ["restored_application_no", "period", "roll_sequence"], "application_no", "_wins")
    reason = F.when(F.col("_held"), F.lit("key_taken")).when(~F.col("_wins"), F.lit("claimed"))
    return j.select(*LOAN_KEY, "loan_no", "restored_application_no",
                    F.when(reason.isNull(), F.lit("update")).otherwise(F.lit("skip")).alias("action"), reason.alias("reason"))


def recover_wrong_deletes(loan: DataFrame, market: DataFrame, journal: DataFrame) -> DataFrame:
    """Compare the latest ``delete_dup`` record per loan number with current loans.

    Outcomes: ``already_ok`` (the loan sits under the good application) and
    ``fix_app_no`` (it sits under the bad one and moves). Otherwise a single loan
    under the good application is the one to renumber: ``fix_loan_no``, or
    ``blocked_loan_no_taken`` while a third application holds the number. With several loans
    there it is unclear which one (``ambiguous_good_app``); with none the loan is
    elsewhere (``unexpected_state``) or gone (``missing_both``). Only updates are
    planned, never deletes. ``renumbered_loan_no`` is the number that ``fix_loan_no``
    replaces, ``in_market`` tells whether the market system knows the application.
    """
    recs = journal.where((F.col("layout") == "relink") & (F.col("action") == "delete_dup")
                         & F.col("loan_no").isNotNull() & F.col("good_application_no").isNotNull())
    last = latest_record(recs, "loan_no").select("loan_no", "bad_application_no", "good_application_no",
                                                         "market_no")
    known = market.select(F.col("applicationNo").alias("market_no")).distinct().withColumn("in_market", F.lit(True))
    under_good = loan.groupBy(F.col("application_no").alias("good_application_no")).agg(
        F.count(F.lit(1)).alias("_loans"), F.min("loan_no").alias("_number"))
    j = last.join(known, on="market_no", how="left").join(under_good, on="good_application_no", how="left")
    j = loan_number_holders(j, loan, "loan_no", "good_application_no", held="_held", held_here="_on_good")
    j = loan_number_holders(j, loan, "loan_no", "bad_application_no", held=None, held_here="_on_bad")
    outcome = (F.when(F.col("_on_good"), F.lit("already_ok"))
               .when(F.col("_on_bad"), F.lit("fix_app_no"))
               .when(F.col("_loans") > 1, F.lit("ambiguous_good_app"))
               .when(F.col("_loans") == 1, F.when(F.col("_held"), F.lit("blocked_loan_no_taken")).otherwise(F.lit("fix_loan_no")))
               .when(F.col("_held"), F.lit("unexpected_state"))
               .otherwise(F.lit("missing_both")))
    return j.select("loan_no", "bad_application_no", "good_application_no", outcome.alias("outcome"),
                    F.when(outcome == "fix_loan_no", F.col("_number")).alias("renumbered_loan_no"),
                    F.coalesce("in_market", F.lit(False)).alias("in_market"))


def journal_index(journal: DataFrame, loan: DataFrame) -> DataFrame:
    """Per loan number, exactly as written: how often and where the journals name it, what
    was last done to it, and whether the target still shows the loan and its link."""
    recs = journal.where(~C.is_blank("loan_no"))
    latest = latest_record(recs, "loan_no").select(
        "loan_no", F.col("ts").alias("last_recorded_at"), F.col("action").alias("last_action"),
        F.coalesce("application_no", F.lit("")).alias("last_application_no"))
    counts = recs.groupBy("loan_no").agg(F.count(F.lit(1)).alias("records"), F.countDistinct("source_file").alias("files"))
    j = loan_number_holders(counts.join(latest, on="loan_no"), loan, "loan_no", "last_application_no", "in_target", "still_linked")
    return j.select("loan_no", "records", "files", "last_recorded_at", "last_action", "last_application_no", "in_target",
                    (F.col("still_linked") & (F.col("last_application_no") != "")).alias("still_linked"))
