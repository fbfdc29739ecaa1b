"""Growing the vault, SQL scripts that a database can run, keyed writes, and the repair of audited loans."""

from __future__ import annotations

import duckdb
import pandas as pd

from conftest import data_dir
from ledgerline.jobs import repairs as RP
from ledgerline.operators.vault import VAULT_SCHEMA, extend_vault
from ledgerline.repair import loans as RL
from ledgerline.repair.loans import repair_audited
from ledgerline.sources.plan_files import export_sql_patch, update_statements


def test_new_tokens_are_in_the_extended_vault_and_empty_answers_reported(spark, tmp_path):
    def answers(batches):
        """A made-up provider without an answer for values with an x."""
        for b in batches:
            yield pd.DataFrame({"vt_type": b.vt_type, "raw_value": b.raw_value, "token": ["" if "x" in v else f"T{v}" for v in b.raw_value], "status": 1})

    vault = spark.createDataFrame([("email", "old", "T0", 1), ("email", "revoked", "T1", 0)], VAULT_SCHEMA)
    values = spark.createDataFrame([("email", "old"), ("email", "revoked"), ("email", "a"), ("email", "x")], "vt_type string, raw_value string")
    new, unanswered = extend_vault(values, vault, answers, str(tmp_path / "v"))
    assert {(r.raw_value, r.token) for r in new.collect()} == {("revoked", "Trevoked"), ("a", "Ta")}
    assert [tuple(r) for r in unanswered.collect()] == [("email", "x")]
    assert extend_vault(values, spark.read.parquet(str(tmp_path / "v" / "vault")), answers, str(tmp_path / "w"))[0].count() == 0


def test_a_script_changes_a_database_as_the_plan_says(spark, tmp_path):
    """Quotes in values, an unknown old value, and a row that changed since."""
    rows = [(f"k{i:02}", i, i if i % 3 else None, i + 100) for i in range(25)] + [("it's", 1, 5, 6)]
    changes = spark.createDataFrame(rows, "k string, n long, old int, new int")
    statements = update_statements(changes, "t", ["k", "n"], {"v": "new"}, {"v": "old"})
    numbered = export_sql_patch(statements, str(tmp_path / "patch"), 10).collect()
    ordered = sorted(numbered, key=lambda r: r.statement_no)
    assert [r.statement for r in ordered] == sorted(r.statement for r in numbered)
    assert [r.transaction_no for r in ordered] == [k // 10 + 1 for k in range(26)]
    assert "UPDATE t SET v=6 WHERE k='it''s' AND n=1 AND v=5" in {r.statement for r in numbered}
    script = "\n".join(p.read_text() for p in sorted((tmp_path / "patch").glob("part-*")))
    assert script.count("START TRANSACTION;") == script.count("COMMIT;") == 3
    con = duckdb.connect()
    con.execute("CREATE TABLE t (k VARCHAR, n BIGINT, v INT)")
    con.executemany("INSERT INTO t VALUES (?, ?, ?)", [(k, n, 77 if k == "k05" else old) for k, n, old, _ in rows])
    for _ in range(2):
        con.execute(script)
        assert dict(con.execute("SELECT k, v FROM t").fetchall()) == {k: 77 if k == "k05" else new for k, _, _, new in rows}


def test_missing_loans_are_relinked_inserted_or_left(spark, tmp_path):
    """Application 1 gets the loan with its number, 2 a new one, 3 has a wrong number, 4 no plan; 5 and 6 want one loan."""
    app = spark.createDataFrame([(f"ng0550-{n}", 1, 550) for n in (1, 2, 3, 4, 5)] + [("ng0551-5", 1, 551)], "application_no string, disbursed_time long, app_id long")
    core = spark.createDataFrame([(n, 10 + n, str(n)) for n in range(1, 6)], "id long, sn long, ext_sn string")
    market = spark.createDataFrame([(n, 550, str(n), 5, 7) for n in range(1, 6)], "id long, appId long, applicationNo string, paidTime long, disburseTime long")
    columns = "sn long, plan_sn long, prin_amt long, interest long, orig_fee long, penalty long, amt long, repaid_amt long, start_date long, due_date long, settle_time long, status int, created_at timestamp_ntz"
    plans = spark.createDataFrame([(12, 1, 100, 1, 2, 0, 103, 0, 86400, 172800, 0, 1, None)], columns)
    numbers = ["principal", "interest", "admin_fee", "penalty_amount", "total_amount", "paid_amount", "paid_time", "created_time", "service_fee", "tax_fee", "reduction_amount"]
    dates = ["start_date", "due_date", "due_date_final", "paid_off_date"]
    schema = "loan_no string, application_no string, period int, roll_sequence int, status int, " + ", ".join([f"{d} date" for d in dates] + [f"{n} long" for n in numbers])
    loan = spark.createDataFrame([(no, a, 1, 0, 20, *[None] * 4, *[0] * 11) for no, a in
                                  [("ng-11-01000", "other"), ("ng-99-01000", "ng0550-3"), ("ng-15-01000", "else")]], schema)
    found = repair_audited(app, loan, core, plans, market, str(tmp_path / "run"), "2026-07-01")
    assert {tuple(r) for r in found.collect()} == {
        ("ng0550-1", "missing_loan", "relinked", None), ("ng0550-2", "missing_loan", "inserted", None), ("ng0550-3", "wrong_loan_no", "renamed", None),
        ("ng0550-4", "missing_loan", "none", "missing_loan"), ("ng0550-5", "missing_loan", "relinked", None), ("ng0551-5", "missing_loan", "none", "missing_loan"),
        ("other", "orphan_loan", "none", None), ("else", "orphan_loan", "none", None)}
    loans = spark.read.parquet(str(tmp_path / "run" / "renames" / "table"))
    assert {(r.application_no, r.loan_no, r.total_amount) for r in loans.collect()} == {
        ("ng0550-1", "ng-11-01000", 0), ("ng0550-2", "ng-12-01000", 103), ("ng0550-3", "ng-13-01000", 0), ("ng0550-5", "ng-15-01000", 0)}
    again = repair_audited(app, loans, core, plans, market, str(tmp_path / "again"), "2026-07-01").collect()
    assert all(r.change == "none" and r.issue_before == r.issue_after for r in again)


def test_what_missing_loans_need_is_found_once(spark, monkeypatch):
    seen, plan = [], RL.recovery_plan
    monkeypatch.setattr(RL, "recovery_plan", lambda outcomes, *a: seen.append(outcomes) or plan(outcomes, *a))
    RP.repair_audited_loans(spark, data_dir("sf0.001"))
    assert seen[0].count() > 0 and all("/outcomes/" in path for path in seen[0].inputFiles())
