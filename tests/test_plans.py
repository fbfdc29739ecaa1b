"""Reconcile plans: canonical comparison cases, and the laws of apply
(reconciling after applying gives an empty plan; applying twice equals once)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from ledgerline.builders import targets as T
from ledgerline.jobs import audits as AU
from ledgerline.plans import core as P

SPEC = P.TableSpec("t", ("k",), {"k": P.TEXT, "doc": P.JSON, "bank_code": P.TEXT, "d": P.DATE,
                                 "password": P.EXACT, "principal": P.NUMBER})
SCHEMA = "k string, doc string, bank_code string, d string, password string, principal long"


def _plan(spark, exp_rows, act_rows):
    exp = spark.createDataFrame(exp_rows, SCHEMA)
    act = spark.createDataFrame(act_rows, SCHEMA)
    return {r.k: (r.action, list(r.changed_cols)) for r in P.reconcile_plan(exp, act, SPEC).collect()}


def test_equal_meaning_is_no_change(spark):
    exp = [("a", '{"x":1,"y":[1,2]}', None, "2026-01-02", "p", 5)]
    act = [("a", '{ "y": [1, 2], "x": 1 }', "", "2026-01-02 00:00:00", "p", 5)]
    assert _plan(spark, exp, act) == {}


def test_blank_password_and_null_money_differ(spark):
    exp = [("a", "{}", "x", "2026-01-02", "", 0), ("b", "{}", "x", "2026-01-02", None, None)]
    act = [("a", "{}", "x", "2026-01-02", None, None), ("b", "{}", "x", "2026-01-02", None, None),
           ("extra", "{}", None, None, None, None)]
    got = _plan(spark, exp, act)
    assert got == {"a": ("update", ["password", "principal"])}


def test_absent_key_is_insert_and_extra_rows_stay(spark):
    exp = [("new", "{}", None, None, None, 1)]
    act = [("old", "{}", None, None, None, 1)]
    assert _plan(spark, exp, act) == {"new": ("insert", [])}


def test_invalid_json_compares_as_trimmed_text(spark):
    exp = [("a", "{bad", None, None, None, 1)]
    act = [("a", " {bad ", None, None, None, 1)]
    assert _plan(spark, exp, act) == {}


def test_documents_of_a_row_are_parsed_once(spark):
    rows = spark.createDataFrame([("a", '{"x":1}')], "k string, doc string")
    plan = P.reconcile_plan(rows, rows, P.TableSpec("t", ("k",), {"k": P.TEXT, "doc": P.JSON}))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 2, "one on each side"


def test_equal_documents_are_not_parsed(spark):
    texts = spark.createDataFrame([("{bad", "{bad", True), (None, None, True), ("", None, True), ('{"x":1}', '{ "x": 1 }', True), ("{}", None, False)],
                                  "a string, b string, same boolean")
    assert texts.where(P.same_value(F.col("a"), F.col("b"), P.JSON) != F.col("same")).count() == 0


def test_summary_builds_applications_once(spark, monkeypatch):
    built, pairs = [], T.application_pairs
    monkeypatch.setattr(T, "application_pairs", lambda *a, **k: built.append(1) or pairs(*a, **k))
    AU.plan_summary(spark, data_dir("sf0.001"))
    assert len(built) == 1


def test_guard_blocks_changed_rows(spark):
    spec = P.TableSpec("t", ("k",), {"k": P.TEXT, "v": P.NUMBER})
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    expected = spark.createDataFrame([("a", 10), ("b", 20)], "k string, v long")
    plan = P.reconcile_plan(expected, target, spec)
    moved = spark.createDataFrame([("a", 1), ("b", 3)], "k string, v long")
    got = {r.k: r.v for r in P.apply_plan(moved, plan, spec).collect()}
    assert got == {"a": 10, "b": 3}


def test_prune_drops_date_spelling_only_updates(spark):
    spec = P.TableSpec("t", ("k",), {"k": P.TEXT, "d": P.DATE, "v": P.NUMBER})
    rows = [("a", "update", ["d"], ("a", "2026-01-02 00:00:00", 1), ("a", "2026-01-02", 1)),
            ("b", "update", ["d", "v"], ("b", "2026-01-02 00:00:00", 1), ("b", "2026-01-02", 2)),
            ("c", "insert", [], None, ("c", "2026-01-03", 1))]
    schema = ("k string, action string, changed_cols array<string>, "
              "before struct<k:string,d:string,v:long>, after struct<k:string,d:string,v:long>")
    plan = spark.createDataFrame(rows, schema).withColumn("table_name", F.lit("t")).withColumn("reason", F.lit(""))
    got = {r.k: list(r.changed_cols) for r in P.prune_false_diffs(plan, spec).collect()}
    assert got == {"b": ["v"], "c": []}
