"""Key repairs on rows with known outcomes; all numbers are made up for the tests."""

from __future__ import annotations

from ledgerline.repair import journals as J
from ledgerline.repair import keys as K


def test_bare_numbers_become_canonical_unless_taken(spark):
    apps = spark.createDataFrame(
        [("m1", 1, "s1", 7, "101"), ("m2", 2, "s2", 7, "102"), ("m3", 3, "s3", 7, "ng0007-102"), ("m4", 4, "s4", 7, "ng0007-103"),
         ("m5", 5, "s5", 7, "104"), ("m6", 6, "s6", 8, "104"), ("m7", 7, "s7", 7, None)],
        "mobile string, group_user_id long, sn string, app_id int, application_no string")
    loans = spark.createDataFrame(
        [("101", 1, 0, "NG-11"),              # follows its application, new number free
         ("101", 2, 0, "ng-12-02000"),        # follows with its number as it is
         ("103", 1, 0, "NG-13"),              # its application is canonical already, which holds the number
         ("ng0007-103", 1, 0, "ng-13-01000"),
         ("103", 2, 0, "NG-14"),              # another application holds the number
         ("ng0007-900", 1, 0, "ng-14-01000"),
         ("102", 1, 0, "ng-15-01000"),        # the key is occupied by another loan
         ("ng0007-102", 1, 0, "ng-16-01000"),
         ("104", 1, 0, "NG-17"),              # two tenants have this number
         ("ng0007-901", 1, 0, "NG-18"),       # only the loan number changes
         (None, 1, 0, None)],
        "application_no string, period int, roll_sequence int, loan_no string")
    plan = K.rekey_target_only(apps, loans).collect()
    assert sorted((r.old_no, r.new_no, r.action) for r in plan if r.table_name == "application") == [
        ("101", "ng0007-101", "update"), ("102", "ng0007-102", "conflict"), ("104", "ng0007-104", "update"), ("104", "ng0008-104", "update")]
    assert sorted((r.old_loan_no, r.new_no, r.new_loan_no, r.action) for r in plan if r.table_name == "loan" and r.new_no) == [
        ("NG-11", "ng0007-101", "ng-11-01000", "update"), ("NG-13", "ng0007-103", "ng-13-01000", "delete"),
        ("NG-14", "ng0007-103", "ng-14-01000", "conflict"), ("NG-18", "ng0007-901", "ng-18-01000", "update"),
        ("ng-12-02000", "ng0007-101", "ng-12-02000", "update"), ("ng-15-01000", "ng0007-102", "ng-15-01000", "conflict")]
    assert [(r.old_no, r.action) for r in plan if r.table_name == "loan" and not r.new_no] == [("104", "unmatched")]


def test_wrong_deletes_have_one_outcome_each(spark):
    loans = spark.createDataFrame(
        [("good-1", "L1"), ("bad-2", "L2"), ("good-3", "X3"), ("good-4", "X4"), ("third-4", "L4"),
         ("good-5", "X5"), ("good-5", "Y5"), ("third-6", "L6")], "application_no string, loan_no string")
    market = spark.createDataFrame([("1",), ("3",), ("3",), (None,)], "applicationNo string")
    records = [(f"2026-01-01 00:00:0{n}", "relink", "delete_dup", f"L{n}", f"bad-{n}", f"good-{n}", str(n)) for n in range(1, 8)]
    records.append(("2025-01-01 00:00:00", "relink", "delete_dup", "L1", "bad-1", "good-old", "1"))
    columns = ["ts", "layout", "action", "loan_no", "bad_application_no", "good_application_no", "market_no"]
    journal = spark.createDataFrame([(*r, "file", k, k) for k, r in enumerate(records)], [*columns, "source_file", "line_no", "line_id"])
    found = {r.loan_no: (r.outcome, r.renumbered_loan_no, r.in_market) for r in J.recover_wrong_deletes(loans, market, journal).collect()}
    assert found == {
        "L1": ("already_ok", None, True), "L2": ("fix_app_no", None, False), "L3": ("fix_loan_no", "X3", True),
        "L4": ("blocked_loan_no_taken", None, False), "L5": ("ambiguous_good_app", None, False),
        "L6": ("unexpected_state", None, False), "L7": ("missing_both", None, False)}


def test_orphan_applications_adopt_the_number_of_their_loan(spark):
    long_no = "ng0007-178000000000000015"
    apps = spark.createDataFrame(
        [("m1", 1, "11", "ng0007-1", 5), ("m2", 2, "12", "ng0007-2", 5), ("m3", 3, "13", "ng0007-3", 0),
         ("m4", 4, "14", "ng0007-4", 5), ("m5", 5, "14", "ng0007-5", 5), ("m6", 6, "15", "ng0007-6", 5), ("m7", 7, "16", None, None)],
        "mobile string, group_user_id long, sn string, application_no string, disbursed_time long")
    loans = spark.createDataFrame(
        [("ng0007-901", "ng-11-01000"),
         ("ng0007-2", "ng-12-01000"), ("ng0007-902", "ng-12-01000"),  # has a loan already
         ("ng0007-903", "ng-13-01000"),                               # not disbursed
         ("ng0007-904", "ng-14-01000"),                               # two applications want it
         ("ng0007-15", "ng-15-01000"), (long_no, "ng-15-01000"),      # the long number is preferred
         ("ng0007-916", None)], "application_no string, loan_no string")
    found = sorted((r.application_no, r.new_application_no, r.action) for r in K.adopt_key_from_loan(apps, loans).collect())
    assert found == [("ng0007-1", "ng0007-901", "update"), ("ng0007-4", "ng0007-904", "update"),
                     ("ng0007-5", "ng0007-904", "skip"), ("ng0007-6", long_no, "update")]
