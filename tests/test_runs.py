"""Carrying out plans: dry runs, guards, journals and repeated runs, on rows with known outcomes."""

from __future__ import annotations

import json

import pytest

from ledgerline.plans import core as P
from ledgerline.plans import runs as R

ROWS = [("a", 1, "x"), ("b", 2, "y"), ("c", 3, "z"), ("d", 4, None)]
SCHEMA = "k string, v long, other string"
VALUES = {"v": "new_v", "k": "new_k"}


@pytest.fixture
def target(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture
def plan(spark, target):
    """Set ``a`` and rename it, delete ``b``, leave ``c`` alone, name a row that does not exist."""
    changes = spark.createDataFrame(
        [("a", "a2", 10, "update"), ("b", None, None, "delete"), ("c", "c", 30, "skip"), ("gone", "g", 1, "update")],
        "k string, new_k string, new_v int, action string")
    return R.value_plan(target, changes, R.value_spec("t", ["k"], VALUES), VALUES)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_changes_take_effect_and_are_journaled(spark, target, plan, tmp_path):
    spec, path = R.value_spec("t", ["k"], VALUES), str(tmp_path / "run")
    after = R.carry_out(target, plan, spec, path, "2026-01-02")
    assert {tuple(r) for r in after.collect()} == {("a2", 10, "x"), ("c", 3, "z"), ("d", 4, None)}
    assert after.schema == target.schema
    journal = {json.loads(r.key)["k"]: r for r in spark.read.parquet(f"{path}/journal").collect()}
    assert {k: (r.action, r.outcome) for k, r in journal.items()} == {"a": ("update", "applied"), "b": ("delete", "applied")}
    assert json.loads(journal["a"].before_json) == {"k": "a", "v": 1}
    assert json.loads(journal["a"].after_json) == {"k": "a2", "v": 10}
    assert _rows(spark.read.parquet(f"{path}/counts")) == [("t", "delete", 1), ("t", "update", 1)]


def test_second_run_changes_nothing(spark, target, plan, tmp_path):
    spec = R.value_spec("t", ["k"], VALUES)
    once = R.carry_out(target, plan, spec, str(tmp_path / "first"), "2026-01-02")
    twice = R.carry_out(once, plan, spec, str(tmp_path / "second"), "2026-01-02")
    assert twice.exceptAll(once).count() == 0 and once.count() == twice.count()
    outcomes = spark.read.parquet(str(tmp_path / "second" / "journal")).select("outcome").distinct().collect()
    assert [r.outcome for r in outcomes] == ["skipped"]


def test_rows_changed_since_the_plan_are_skipped(spark, plan, tmp_path):
    moved = spark.createDataFrame([("a", 5, "x"), ("b", 2, "y")], SCHEMA)
    after = R.carry_out(moved, plan, R.value_spec("t", ["k"], VALUES), str(tmp_path / "run"), "2026-01-02")
    assert _rows(after) == [("a", 5, "x")]
    journal = spark.read.parquet(str(tmp_path / "run" / "journal"))
    assert {(r.action, r.outcome) for r in journal.collect()} == {("update", "skipped"), ("delete", "applied")}


def test_dry_run_changes_nothing(spark, target, plan, tmp_path):
    after = R.carry_out(target, plan, R.value_spec("t", ["k"], VALUES), str(tmp_path / "run"), "2026-01-02", dry_run=True)
    assert after.exceptAll(target).count() == 0 and after.count() == len(ROWS)
    assert not (tmp_path / "run" / "table").exists()
    actions = {r.action for r in spark.read.parquet(str(tmp_path / "run" / "journal")).collect()}
    assert actions == {"would_update", "would_delete"}


def test_inserts_apply_once(spark, target):
    spec = P.TableSpec("t", ("k",), {"k": P.TEXT, "v": P.NUMBER, "other": P.TEXT})
    expected = spark.createDataFrame([("e", 5, "n"), ("a", 1, "x")], SCHEMA)
    plan = P.reconcile_plan(expected, target, spec)
    assert [r.outcome for r in R.plan_outcomes(target, plan, spec).collect()] == ["applied"]
    after = P.apply_plan(target, plan, spec)
    assert [r.outcome for r in R.plan_outcomes(after, plan, spec).collect()] == ["skipped"]


def test_listed_cells_are_written_where_unchanged(spark, target):
    diffs = spark.createDataFrame(
        [("a", "v", "11", "1"), ("a", "other", "new", "x"), ("b", "v", "22", "9"), ("d", "other", "set", None)],
        "k string, column_name string, expected string, actual string")
    after = {r.k: (r.v, r.other) for r in P.apply_field_diffs(target, diffs, ["k"]).collect()}
    assert after == {"a": (11, "new"), "b": (2, "y"), "c": (3, "z"), "d": (4, "set")}
