"""Repairs in sequence: one winner per free key, one change per loan, each on the result of the last."""

from __future__ import annotations

from ledgerline.plans import runs as R
from ledgerline.repair import keys as RK

LOAN = "application_no string, period int, roll_sequence int, loan_no string, status int, due_date date"


def loans(spark, rows):
    table = spark.createDataFrame([(*r, 20, "2026-01-01") for r in rows], LOAN.replace("date", "string").replace("due_string", "due_date"))
    return table.withColumn("due_date", table.due_date.cast("date"))


def test_two_loans_that_want_one_key_give_one_change(spark):
    target = loans(spark, [("b", 1, 0, "n1"), ("a", 1, 0, "n2"), ("c", 1, 0, "n3"), ("a", 2, 0, "n4"), ("held", 2, 0, "n5"), ("swap", 1, 0, "n6")])
    wishes = [("b", 1, 0, "new"), ("a", 1, 0, "new"), ("c", 1, 0, "c"), ("a", 2, 0, "held"), ("swap", 1, 0, "a")]
    changes = spark.createDataFrame([(*w, "update") for w in wishes], "application_no string, period int, roll_sequence int, new string, action string")
    spec = R.value_spec("loan", RK.LOAN_KEY, {"application_no": "new"})
    plan = R.value_plan(target, changes, spec, {"application_no": "new"})
    moved = {(r.application_no, r.period, r.after.application_no) for r in plan.collect()}
    assert moved == {("a", 1, "new"), ("c", 1, "c")}


def test_relinking_by_the_market_system(spark):
    """Two loans want one number, one number is held, one is unknown, one right, one too short."""
    m = "17800000000000000"
    target = loans(spark, [(f"ng00000001-{m}1", 1, 0, "ng-5-01000"), (f"{m}1", 1, 0, f"ng-{m}1-01000"), (f"NG9-{m}2", 1, 0, "ng-6-01000"),
                           (f"ng0551-{m}2", 1, 0, "ng-7-01000"), (f"ng0551-{m}3", 1, 0, "ng-8-01000"), ("ng0551-12", 1, 0, "ng-9-01000"), ("x", 1, 0, "odd")])
    market = spark.createDataFrame([(1, 550, f"{m}1"), (2, 551, f"{m}2"), (3, 552, f"{m}1")], "id long, appId long, applicationNo string")
    found = {(r.application_no, r.correct_application_no, r.outcome) for r in RK.relink_mismatched(target, market).collect()}
    assert found == {(f"{m}1", f"ng0552-{m}1", "update"), (f"ng00000001-{m}1", f"ng0552-{m}1", "conflict"), (f"NG9-{m}2", f"ng0551-{m}2", "conflict"),
                     (f"ng0551-{m}2", f"ng0551-{m}2", "already_correct"), (f"ng0551-{m}3", None, "unknown")}
