"""Join, merge, quarantine and store operators checked against brute-force Python
over small rows built in each test (NULL keys, repeats and ties included)."""

from __future__ import annotations

import tempfile
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerline.builders.migrate import current_edges, stored
from ledgerline.operators import joins as J
from ledgerline.operators.rows import number_rows
from ledgerline.repair.keys import backfill_constants
from ledgerline.sources.tables import read_hash_shards, scan_key_range, scan_time_range, write_hash_shards


def _nulls_first(row: tuple) -> tuple:
    return tuple((v is not None, v if v is not None else 0) for v in row)


def _rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_nulls_first)


def test_restrict_to_parents_matches_set_membership(spark):
    child = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "pid long, v string")
    parent = spark.createDataFrame([(2,), (2,), (3,), (None,), (9,)], "id long")
    got = _rows(J.restrict_to_parents(child, parent, {"pid": "id"}), "pid", "v")
    parents = {2, 3, 9}
    want = sorted(((p, v) for p, v in [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")] if p in parents),
                  key=_nulls_first)
    assert got == want


def test_join_latest_takes_greatest_order_per_key(spark):
    left = spark.createDataFrame([(1, 10), (2, 20), (3, 30), (None, 40)], "uid long, x long")
    hist = [(1, 5, "old"), (1, 9, "new"), (2, 7, "only"), (4, 1, "unused"), (None, 3, "nullkey")]
    history = spark.createDataFrame(hist, "userId long, id long, v string")
    out = J.join_latest(left, history, {"uid": "userId"}, "id", ["v"], prefix="h_")
    got = _rows(out, "uid", "x", "h_v")
    best = {}
    for k, i, v in hist:
        if k is not None and (k not in best or i > best[k][0]):
            best[k] = (i, v)
    want = sorted(((u, x, best.get(u, (None, None))[1] if u is not None else None)
                   for u, x in [(1, 10), (2, 20), (3, 30), (None, 40)]), key=_nulls_first)
    assert got == want
    assert out.columns == ["uid", "x", "h_v"]


def test_join_phone_variants_spellings_and_precedence(spark):
    users = spark.createDataFrame([(1, 7, "08000000001"), (2, 7, "8000000002"), (3, 8, "+2348000000003"),
                                   (4, 7, None)], "id long, appId long, mobile string")
    log = spark.createDataFrame([
        (1, 7, "2348000000001", "p-norm-old"), (2, 7, "+2348000000001", "p-norm-new"),
        (3, 7, "8000000002", "p-raw"), (4, 7, "08000000002", "p-norm-2"),
        (5, 9, "+2348000000003", "other-tenant"), (6, 7, None, "no-phone"),
    ], "id long, appId long, mobile string, password string")
    norm = dict(_rows(J.join_phone_variants(users, log, out="pw"), "id", "pw"))
    assert norm == {1: "p-norm-new", 2: "p-norm-2", 3: None, 4: None}
    raw = dict(_rows(J.join_phone_variants(users, log, spellings=("raw",), out="pw"), "id", "pw"))
    assert raw == {1: None, 2: "p-raw", 3: None, 4: None}
    both = dict(_rows(J.join_phone_variants(users, log, spellings=("raw", "normalised"), out="pw"), "id", "pw"))
    assert both == {1: "p-norm-new", 2: "p-raw", 3: None, 4: None}
    with pytest.raises(ValueError):
        J.join_phone_variants(users, log, spellings=("soundex",))


def test_tokenize_columns_miss_policies(spark):
    # made-up vault rows for the test
    vault = spark.createDataFrame([
        ("mobile", "+2341", "T1", 1), ("mobile", "+2341", "T1", 1), ("mobile", "+2342", "OLD", 0),
        ("bank_account", "55", "B55", 1), ("bank_account", "66", "", 1),
    ], "vt_type string, raw_value string, token string, status int")
    df = spark.createDataFrame([(1, " +2341 ", "55"), (2, "+2342", "66"), (3, None, "  ")],
                               "id long, phone string, bank string")
    rules = {"m": ("phone", "mobile", "null"), "b": ("bank", "bank_account", "empty")}
    got = _rows(J.tokenize_columns(df, ["id"], vault, rules), "id", "m", "b")
    assert got == [(1, "T1", "B55"), (2, None, ""), (3, None, "")]
    dropped = J.tokenize_columns(df, ["id"], vault, {"m": ("phone", "mobile", "drop")})
    assert _rows(dropped, "id", "m") == [(1, "T1")]
    raw = J.tokenize_columns(df, ["id"], vault, {"m": ("phone", "mobile", "null")}, enabled=False)
    assert _rows(raw, "id", "m") == [(1, "+2341"), (2, "+2342"), (3, None)]
    with pytest.raises(ValueError):
        J.tokenize_columns(df, ["id"], vault, {"m": ("phone", "mobile", "skip")})


def test_join_embedded_key_with_residual(spark):
    loans = spark.createDataFrame([("ng-11-01000", "A"), ("ng-22-01000", "B"), ("ng-33-01000", "C"), (None, "D")],
                                  "loan_no string, app string")
    core = spark.createDataFrame([("11", "A"), ("22", "X"), ("44", "Y")], "sn string, owner string")
    seg = F.split("loan_no", "-").getItem(1)
    out = J.join_embedded_key(loans, core, seg, "sn", residual=F.col("app") != F.col("owner"))
    assert _rows(out, "loan_no", "owner") == [("ng-22-01000", "X")]


def test_join_with_fallback_exact_suffix_and_ambiguous(spark):
    parent = spark.createDataFrame([("ng0550-100",), ("ng0551-200",), ("ng0552-200",), ("300",), ("ng0553-400",)],
                                   "application_no string")
    child = spark.createDataFrame([("ng0550-100",), ("100",), ("200",), ("300",), ("400 ",), ("999",), (None,)],
                                  "application_no string")
    got = _rows(J.join_with_fallback(child, parent), "application_no", "parent_key", "match")
    want = sorted([("ng0550-100", "ng0550-100", "exact"), ("100", "ng0550-100", "suffix"),
                   ("200", None, None), ("300", "300", "exact"), ("400 ", "ng0553-400", "suffix"),
                   ("999", None, None), (None, None, None)], key=_nulls_first)
    assert got == want


def test_enrich_dimensions_left_joins(spark):
    users = spark.createDataFrame([(1, 10, 550), (2, None, 551), (3, 30, 999)], "id long, deviceId long, appId long")
    device = spark.createDataFrame([(10, "u-10"), (30, None)], "id long, deviceUUID string")
    tenants = spark.createDataFrame([(550, "first"), (551, "second")], "id long, name string")
    got = _rows(J.enrich_dimensions(users, device, tenants), "id", "device_uuid", "tenant_name")
    assert got == [(1, "u-10", "first"), (2, None, "second"), (3, None, None)]


def test_backfill_constants_null_counts_as_different(spark):
    df = spark.createDataFrame([(1, 48, 50), (2, 48, None), (3, 47, 50), (4, None, None)], "k long, a int, b int")
    got = _rows(backfill_constants(df, {"a": 48, "b": 50}, ["k"]), "k")
    assert got == [(2,), (3,), (4,)]


def test_tables_grow_by_appending(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-store-", dir="/tmp")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    assert stored(spark, root, "t", rows.schema).count() == 0
    rows.write.mode("append").parquet(f"{root}/t")
    spark.createDataFrame([(3, "c")], rows.schema).write.mode("append").parquet(f"{root}/t")
    assert _rows(stored(spark, root, "t", rows.schema), "k", "v") == [(1, "a"), (2, "b"), (3, "c")]


def test_edges_take_the_time_of_the_highest_application(spark):
    rows = [("a", 1, "m", "x", 50, 7), ("a", 1, "m", "x", 10, 9), ("a", 1, "m", "x", 99, 8), ("b", 1, "m", "x", 5, 1)]
    edges = spark.createDataFrame(rows, "id string, app_id long, mapping_id string, type string, event_time long, _src_id long")
    assert _rows(current_edges(edges), "id", "event_time") == [("a", 10), ("b", 5)]


def test_rows_are_numbered_in_order_wherever_their_values_lie(spark):
    values = [None, 5, 5, -3, 10**15] + list(range(100, 400))
    numbered = number_rows(spark.createDataFrame([(v,) for v in values], "v long"), "v", partitions=7).collect()
    assert sorted(r.row_no for r in numbered) == list(range(1, len(values) + 1))
    assert [r.v for r in sorted(numbered, key=lambda r: r.row_no)] == sorted(values, key=lambda v: (v is not None, v or 0))


def test_ranges_times_and_shards_are_read_apart(spark):
    root = tempfile.mkdtemp(prefix="ledgerline-shards-", dir="/tmp")
    table = spark.createDataFrame([(i, f"n{i}" if i % 7 else " ", i * 10) for i in range(100)], "id long, no string, t long")
    assert _rows(scan_key_range(table, "id", 10, 20, cap=15), "id") == [(11,), (12,), (13,), (14,)]
    assert _rows(scan_time_range(table, "t", 100, 150, drop_blank="no"), "id") == [(10,), (11,), (12,), (13,)]
    write_hash_shards(table, f"{root}/t", "no", 4)
    shards = [read_hash_shards(spark, f"{root}/t", [k]) for k in range(4)]
    assert sorted(r.id for s in shards for r in s.collect()) == list(range(100))
    assert all(zlib.crc32(r.no.encode()) % 4 == k for k, s in enumerate(shards) for r in s.collect())
    files = shards[1].inputFiles()
    assert files and len(files) < len(spark.read.parquet(f"{root}/t").inputFiles()) and all("shard=1" in f for f in files)


def _resolve_by_hand(loans: list, canonical: set) -> dict:
    """The four duplicate-loan rules, one group at a time, in plain Python."""
    groups = {}
    for app, period, roll, no in loans:
        groups.setdefault(no, []).append((app, period, roll))
    out = {}
    for no, rows in groups.items():
        if len(rows) < 2:
            continue
        core = no.split("-", 1)[1].rsplit("-", 1)[0] if no.count("-") >= 2 else None
        suffix = {r: r[0].rsplit("-", 1)[-1] for r in rows}
        sc = {r: suffix[r] == core for r in rows}
        if any(sc.values()) and not all(sc.values()):
            out.update({(r, no): ("delete" if sc[r] else "keep", 1) for r in rows})
        elif len(set(suffix.values())) == 1 and any(r[0] in canonical for r in rows):
            out.update({(r, no): ("keep" if r[0] in canonical else "delete", 2) for r in rows})
        elif len(set(suffix.values())) == 1:
            first = min(rows, key=lambda r: (-len(r[0]), r[0], r[1], r[2]))
            out.update({(r, no): ("keep" if r == first else "delete", 3) for r in rows})
        else:
            out.update({(r, no): ("manual", 4) for r in rows})
    return out


def test_resolve_duplicate_loans_matches_rules_with_a_hot_number(spark):
    from ledgerline.repair.keys import resolve_duplicate_loans
    # a number held by many rows under one suffix (rule 3), and one group per other rule
    hot = [(f"ng{550 + i % 3:04d}-777", 1, i, "ng-123-01000") for i in range(300)]
    loans = hot + [
        ("ng0550-555", 1, 0, "ng-555-01000"), ("ng0551-900", 1, 0, "ng-555-01000"),   # rule 1
        ("ng0552-800", 1, 0, "ng-444-01000"), ("ng00000552-800", 1, 0, "ng-444-01000"),  # rule 2
        ("ng0553-1", 1, 0, "ng-9-01000"), ("ng0553-2", 1, 0, "ng-9-01000"),  # rule 4
        ("ng0554-3", 1, 0, "ng-3-01000"),  # single loan: not a duplicate
    ]
    market = spark.createDataFrame([(552, "800"), (560, "999")], "appId long, applicationNo string")
    df = spark.createDataFrame(loans, "application_no string, period int, roll_sequence int, loan_no string")
    got = {((r.application_no, r.period, r.roll_sequence), r.loan_no): (r.decision, r.rule)
           for r in resolve_duplicate_loans(df, market).collect()}
    assert got == _resolve_by_hand(loans, {"ng0552-800"})
    assert sum(1 for d, rule in got.values() if rule == 3 and d == "keep") == 1


def test_mark_first_and_count_per_key_with_hot_and_null_keys(spark):
    from ledgerline.operators.rows import count_per_key, mark_first
    rows = [("hot", i % 7, i) for i in range(500)] + [("cold", 3, 1001), ("cold", None, 1002), (None, 5, 1003), (None, 4, 1004)]
    df = spark.createDataFrame(rows, "k string, o long, id long")
    got = {r.id for r in mark_first(df, ["k"], ["o", "id"], "w").where("w").collect()}
    want = set()
    for key in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == key]
        want.add(min(group, key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))[2])
    assert got == want
    counts = {r.id: r.n for r in count_per_key(df, ["k"], "n").collect()}
    sizes = {}
    for key, _, _ in rows:
        sizes[key] = sizes.get(key, 0) + 1
    assert counts == {i: sizes[k] for k, _, i in rows}


def test_history_is_ranked_before_the_shuffle(spark):
    """One account may hold most of the history; only its top rows may travel."""
    from ledgerline.builders.targets import latest_profiles

    history = spark.createDataFrame([(i, i % 3) for i in range(9)], "id long, userId long")
    users = spark.createDataFrame([(1,), (2,)], "userId long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        current = latest_profiles(history, users)
        plan = current._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.id for r in current.collect()) == [7, 8]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = plan.splitlines()
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert not any("Exchange" in line for line in lines[partial:partial + 3])


def test_reading_a_plan_leaves_the_schema_alone(spark, tmp_path):
    from ledgerline.sources.plan_files import read_plan, write_plan

    plan = spark.createDataFrame([("a", 1)], "key string, n int")
    write_plan(plan, str(tmp_path / "plan"), "2026-01-02")
    schema = plan.schema
    assert [tuple(r) for r in read_plan(spark, str(tmp_path / "plan"), schema).collect()] == [("a", 1)]
    assert schema.names == ["key", "n"]
