"""Loads are replay-safe: a rerun writes nothing, and a partial load followed by a
full load stores exactly what a single full load stores."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.builders import migrate as M
from ledgerline.builders import targets as T
from ledgerline.jobs.common import open_sources

from conftest import data_dir


def _stored(spark, root: str, name: str) -> list:
    """Stored rows; bank card ids depend on the time of the load, so cards compare without them."""
    df = spark.read.parquet(f"{root}/{name}")
    if name == "user_bankcard":
        assert df.select("id").distinct().count() == df.count()
        df = df.drop("id")
    if name == "id_mapping":
        df = M.current_edges(df)
    keys = df.groupBy(*T.TARGET_KEYS[name]).count().where(F.col("count") > 1)
    assert keys.count() == 0, name
    return sorted(map(repr, map(tuple, df.collect())))


def test_loads_are_replay_safe_and_partial_then_full_equals_full(spark):
    src = open_sources(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="ledgerline-loads-", dir="/tmp")
    full, parts = os.path.join(root, "full"), os.path.join(root, "parts")
    first = {r.target_table: r for r in M.migrate(spark, src, full).collect()}
    assert all(first[t].written == first[t].stored for t in M.TABLE_ORDER)
    again = {r.target_table: r for r in M.migrate(spark, src, full).collect()}
    assert all(again[t].written == 0 and again[t].stored == first[t].stored for t in M.TABLE_ORDER)

    ids = sorted(r.id for r in src.market_user.select("id").collect())
    M.migrate(spark, src, parts, lo=ids[len(ids) // 2])
    M.migrate(spark, src, parts, hi=ids[len(ids) // 2])
    M.migrate(spark, src, parts)
    for name in M.TABLE_ORDER:
        assert _stored(spark, parts, name) == _stored(spark, full, name), name


def test_second_window_sync_changes_nothing(spark):
    src = open_sources(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="ledgerline-loads-", dir="/tmp")
    first = {r.target_table: r.affected for r in M.window_sync(spark, src, f"{root}/0", f"{root}/1").collect()}
    again = {r.target_table: r.affected for r in M.window_sync(spark, src, f"{root}/1", f"{root}/2").collect()}
    assert first["user_bankcard"] > 0 and not any(again.values())


def test_window_sync_builds_each_user_and_application_once(spark, monkeypatch, tmp_path):
    built = []
    for name in ("build_user", "application_pairs"):
        monkeypatch.setattr(T, name, lambda *a, _name=name, _build=getattr(T, name), **k: built.append(_name) or _build(*a, **k))
    M.window_sync(spark, open_sources(spark, data_dir("sf0.001")), str(tmp_path / "none"), str(tmp_path / "out"))
    assert sorted(built) == ["application_pairs", "build_user"]


def test_new_rows_are_written_to_their_table_alone(spark, monkeypatch, tmp_path):
    copies = []
    monkeypatch.setattr(M, "staged", lambda df, name, _staged=M.staged: copies.append(name) or _staged(df, name))
    found = {r.target_table: r for r in M.migrate(spark, open_sources(spark, data_dir("sf0.001")), str(tmp_path)).collect()}
    assert not [name for name in copies if name.startswith("new-")]
    assert all(found[name].written == spark.read.parquet(str(tmp_path / name)).count() > 0 for name in M.TABLE_ORDER)


def test_joins_with_a_table_before_its_first_load_move_no_rows(spark, tmp_path):
    table = M.stored(spark, str(tmp_path), "none", StructType().add("user_id", "string").add("mobile", "string"))
    assert table.columns == ["user_id", "mobile"] and table.count() == 0
    rows = spark.range(5).select(F.col("id").cast("string").alias("user_id"))
    new = rows.join(table, on="user_id", how="left_anti")
    assert new.count() == 5 and "Join" not in new._jdf.queryExecution().optimizedPlan().toString()


def test_only_missing_rows_are_replayed(spark):
    src = open_sources(spark, data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="ledgerline-loads-", dir="/tmp")
    first = {r.finding: r for r in M.replay_missing(spark, src, root).collect()}
    assert first["missing_application"].replayed > 0
    assert all(r.missing_after == r.no_token + r.no_repay_plan for r in first.values())
    again = M.replay_missing(spark, src, root).collect()
    assert all(r.replayed == 0 for r in again)


def test_refused_values_are_found_without_building_the_rows_again(spark, sf01):
    src = open_sources(spark, sf01)
    users = T.build_user(src, src.vt_token_cache).rows
    rejects = T.build_user_info(src, src.vt_token_cache, users).rejects
    assert "Generate" not in rejects._jdf.queryExecution().optimizedPlan().toString()
    edges = T.identity_edges(src, src.vt_token_cache).rows
    plan = edges._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in line and "credentialNo" in line for line in plan) == 1
