"""Repair journals: odd lines, the order of records, and what the index says. All lines are made up."""

from __future__ import annotations

import os

from ledgerline.repair import journals as RJ
from ledgerline.sources import journals as J

STATUS, RELINK, KEYS = "repair_loan_status20_1.w0.csv", "repair_loan_app_no_market_1.w0.csv", "backfill_delete_audit_1.w1.csv"
LINES = [
    (STATUS, 1, "ts,action,wrong_loan_no,correct_loan_no,legacy_loan_no,application_no,app_id,result"),
    (STATUS, 2, "2026-07-01 10:00:00,rekey_long,ng-9-01000,ng-1-01000,NG-1,ng0550-9,550,ok, kept"),
    (STATUS, 3, "REPAIR_AUDIT 2026-07-01 10:00:00,drop_long,ng-9-01000,ng-1-01000,NG-1,ng0551-9,551,ok"),
    (STATUS, 4, "2026-07-01 10:00:00,drop_long,ng-9-01000,ng-1-01000,NG-1,ng0551-9,551,ok "),
    (STATUS, 5, "2026-07-02 10:00:00,drop_long,ng-9-"),
    (STATUS, 6, ""),
    (RELINK, 2, "2026-07-01 10:00:00,delete_dup,ng-1-01000,ng00000009-9,ng0550-9,9,550,ok"),
    (RELINK, 3, "2026-07-01 09:00:00,delete_dup,ng-2-01000,ng00000008-8,,8,550,ok"),
    (KEYS, 2, "2026-07-01 09:00:00,delete,loan,9,ng0550-9,NG-77,ng-178000000000000009-01000,550"),
    (KEYS, 3, "2026-07-01 09:30:00,delete,loan,9,ng0550-9,NG-78,ng-178000000000000009-01000,550"),
    ("repair_loan_status20_1.w0.modified.csv", 2, 'ROW_MODIFIED 2026-07-01 08:00:00,rename,ng-3,ng-4,{"application_no": "a", "period": 1},{"application_no": "b", "period": 1}'),
    ("repair_loan_status20_1.w0.deleted.csv", 2, '2026-07-01 08:00:00,delete_long,ng-5,ng0550-5,{"loan_no": "ng-5", "application_'),
]


def lines(spark):
    rows = [(i, f, n, line) for i, (f, n, line) in enumerate(LINES)] + [(99, STATUS, 9, None)]
    return J.stored_lines(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"))


def test_headers_empty_and_cut_off_lines_drop_out(spark):
    found = J.ingest_audit_logs(lines(spark)).collect()
    assert sorted((r.source_file, r.line_no) for r in found) == sorted((f, n) for f, n, line in LINES if (f, n) not in {
        (STATUS, 1), (STATUS, 5), (STATUS, 6), ("repair_loan_status20_1.w0.deleted.csv", 2)})
    image = next(r for r in found if r.layout == "modified")
    assert (image.before_json, image.after_json) == ('{"application_no": "a", "period": 1}', '{"application_no": "b", "period": 1}')
    assert (image.loan_no, image.application_no) == ("ng-4", "b")
    assert next(r.result for r in found if (r.source_file, r.line_no) == (STATUS, 2)) == "ok, kept"


def test_index_takes_the_latest_record_by_time_file_and_line(spark):
    loan = spark.createDataFrame([("ng0551-9", 1, 0, "ng-1-01000"), ("x", 1, 0, "ng-2-01000")], "application_no string, period int, roll_sequence int, loan_no string")
    found = {r.loan_no: tuple(r)[1:] for r in RJ.journal_index(J.ingest_audit_logs(lines(spark)), loan).collect()}
    assert found["ng-1-01000"] == (4, 2, "2026-07-01 10:00:00", "drop_long", "ng0551-9", True, True)
    assert found["ng-2-01000"] == (1, 1, "2026-07-01 09:00:00", "delete_dup", "ng00000008-8", True, False)
    assert found["ng-4"] == (1, 1, "2026-07-01 08:00:00", "rename", "b", False, False)


def test_first_record_gives_the_number_to_replace(spark):
    loan = spark.createDataFrame([("ng0550-9", 1, 0, "ng-178000000000000009-01000")], "application_no string, period int, roll_sequence int, loan_no string")
    found = RJ.rekey_from_journal(loan, J.ingest_audit_logs(lines(spark))).collect()
    assert [(r.wrong_loan_no, r.correct_loan_no, r.decision) for r in found] == [("ng-178000000000000009-01000", "ng-77-01000", "rename")]


def test_merged_journals_hold_each_line_once(spark, tmp_path):
    counts = J.merge_audit_shards(lines(spark), str(tmp_path / "out")).collect()
    assert {(r.family, r.kind): (r.lines, r.duplicates_removed) for r in counts}[("repair_loan_status20", "main")] == (4, 0)
    merged = spark.read.text(str(tmp_path / "out" / "journals"))
    assert merged.count() == sum(r.lines for r in counts) and os.path.isdir(tmp_path / "out" / "journals" / "family=backfill_delete_audit")
