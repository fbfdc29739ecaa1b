"""Hand-written cases for the column functions and row operators, each built from
small rows in the test (with NULLs, blanks and repeats)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.audit import profiles as A
from ledgerline.functions import columns as C
from ledgerline.functions import documents as D
from ledgerline.operators.rows import latest_per_key
from ledgerline import config


def test_normalize_phone_spellings(spark):
    rows = [("08000000001",), ("2348000000001",), ("8000000001",), ("+2348000000001",), ("  08000000001 ",),
            ("",), ("   ",), (None,), ("+4470",)]
    df = spark.createDataFrame(rows, "m string").select(C.normalize_phone("m").alias("n"))
    got = [r.n for r in df.collect()]
    assert got[:5] == ["+2348000000001"] * 5
    assert got[5:8] == [None, None, None]
    assert got[8] == "+234+4470"


def test_normalize_phone_is_idempotent(spark):
    df = spark.createDataFrame([("0812",), ("234812",), ("812",), ("+234812",)], "m string")
    once = df.select(C.normalize_phone("m").alias("m"))
    twice = once.select(C.normalize_phone("m").alias("m"))
    assert once.collect() == twice.collect()


def test_phone_candidates_order(spark):
    df = spark.createDataFrame([("+2348",), ("2348",), ("08",), ("8",), ("",), (None,)], "m string")
    got = [r.c for r in df.select(C.phone_candidates("m").alias("c")).collect()]
    assert got == [["+2348", "8"], ["2348", "+2348", "8"], ["08", "+2348", "8"], ["8", "+2348"], [], []]


def test_business_keys(spark):
    df = spark.createDataFrame([(7, "123", 45), (-3, "9", 1), (20515427, "5", 2), (7, "  ", 3)],
                               "t long, n string, s long")
    got = df.select(C.format_application_no("t", "n").alias("a"), C.format_loan_no("s").alias("l")).collect()
    assert (got[0].a, got[0].l) == ("ng0007-123", "ng-45-01000")
    assert got[1].a == "ng0000-9"
    assert got[2].a == "ng20515427-5"
    assert got[3].a == ""


def test_middle_segment_and_suffix(spark):
    df = spark.createDataFrame([("ng-217-01000",), ("NG-217",), ("a-b-c-d",), (None,)], "v string")
    got = df.select(C.middle_segment("v").alias("m"), C.key_suffix("v").alias("s")).collect()
    assert [r.m for r in got] == ["217", None, "b-c", None]
    assert [r.s for r in got] == ["01000", "217", "d", None]


def test_epoch_ms(spark):
    df = spark.createDataFrame([("1700000000",), ("1700000000000",), ("abc",), ("0",), ("-5",), (None,)], "v string")
    got = [r.ms for r in df.select(C.epoch_ms("v").alias("ms")).collect()]
    assert got == [1700000000000, 1700000000000, 0, 0, 0, 0]


def test_epoch_date_zones(spark):
    df = spark.createDataFrame([(1767222000,), (0,), (None,)], "v long")
    utc = [r.d for r in df.select(C.epoch_date("v").alias("d")).collect()]
    lagos = [r.d for r in df.select(C.epoch_date("v", "Africa/Lagos", config.STREAM_MS_THRESHOLD).alias("d")).collect()]
    assert utc == [dt.date(2025, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1)]
    assert lagos[0] == dt.date(2026, 1, 1)


def test_loan_status(spark):
    df = spark.createDataFrame([(1, 0), (1, 5), (2, 5), (3, 0), (4, 5), (9, 0), (None, 0)], "s int, r long")
    got = [r.x for r in df.select(C.derive_loan_status("s", "r").alias("x")).collect()]
    assert got == [20, 24, 27, 23, 25, 9, None]


def test_application_status_map(spark):
    df = spark.createDataFrame([(0,), (5,), (3,), (8,), (7,), (10,), (12,), (16,), (15,), (19,), (21,), (None,)], "s int")
    got = [r.x for r in df.select(C.map_application_status("s").alias("x")).collect()]
    assert got == [1, 3, 5, 7, 11, 13, 15, 20, 23, 27, 21, None]


def test_contacts_bad_input_gives_one_empty_entry(spark):
    # Contact lists are made up for the test.
    rows = [(1, None), (2, "[]"), (3, "{bad"), (4, '[["A", 1]]'),
            (5, '[["Ann","Sister","0801"],{"contactName":"Bo","contact_relationship":"Son","contact_number":"0802"}]')]
    df = spark.createDataFrame(rows, "userId long, emergencyContact string")
    docs = {r.userId: r.c for r in D.contact_documents(df, ["userId"], "emergencyContact", None)
            .select("userId", F.col("emergency_contacts").alias("c")).collect()}
    empty = [(None, None, None)]
    for uid in (1, 2, 3, 4):
        assert [tuple(e) for e in docs[uid]] == empty
    assert [tuple(e) for e in docs[5]] == [("Ann", "0801", "Sister"), ("Bo", "0802", "Son")]


def test_latest_per_key_ignores_created_order(spark):
    rows = [(1, 10, "2026-01-05"), (2, 10, "2026-01-01"), (3, 11, "2026-01-01"), (3, 11, "2026-01-01")]
    df = spark.createDataFrame(rows, "id long, userId long, created string")
    got = sorted((r.userId, r.id) for r in latest_per_key(df, "userId", "id").collect())
    assert got == [(10, 2), (11, 3)]


def test_id_runs_across_buckets_and_margin(spark):
    ids = spark.createDataFrame([(x,) for x in (1, 2, 3, 7, 9, 10, 10)], "id long")
    got = sorted((r.lo, r.hi, r.ids) for r in A.id_runs(ids, "id", 0, buckets=3).collect())
    assert got == [(0, 3, 3), (6, 7, 1), (8, 10, 2)]
    merged = sorted((r.lo, r.hi, r.ids) for r in A.id_runs(ids, "id", 1, buckets=3).collect())
    assert merged == [(0, 4, 3), (5, 11, 3)]


def test_id_runs_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    values = sorted({rnd.randint(1, 400) for _ in range(150)})
    want, start, prev = [], values[0], values[0]
    for v in values[1:]:
        if v == prev + 1:
            prev = v
            continue
        want.append((max(0, start - 1), prev))
        start = prev = v
    want.append((max(0, start - 1), prev))
    df = spark.createDataFrame([(v,) for v in values], "id long")
    got = sorted((r.lo, r.hi) for r in A.id_runs(df, "id", 0, buckets=16).collect())
    assert got == want


def test_equi_depth_matches_brute_force(spark):
    ids = list(range(5, 500, 3))
    df = spark.createDataFrame([(i,) for i in ids], "id long")
    n = 8
    total = len(ids)
    bounds = [0] + [ids[(total * i) // n - 1] for i in range(1, n) if (total * i) // n >= 1] + [max(ids)]
    want = [(i + 1, a, b, sum(1 for x in ids if a < x <= b)) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
    got = sorted((r.range_no, r.lo, r.hi, r.rows) for r in A.equi_depth_ranges(df, "id", n, buckets=7).collect())
    assert got == want


def test_last_month_window():
    start, end = A.last_month(dt.date(2026, 3, 31))
    assert (start, end) == (dt.datetime(2026, 2, 28), dt.datetime(2026, 3, 31))


def _tokenise_objects_by_hand(items: list, tokens: dict) -> list:
    """Formatted contact objects with phone-like mobiles replaced, in plain Python."""
    import re
    out = []
    for item in items:
        m = item.get("mobile")
        if isinstance(m, str) and re.search(r"^(\+|0|234)|^[0-9]{7,16}$", m.strip()):
            t = m.strip()
            digits = t[1:] if t.startswith("+") else t
            national = digits[3:] if digits.startswith("234") else digits[1:] if digits.startswith("0") else digits
            item = dict(item, mobile=tokens.get("+234" + national))
        out.append(item)
    return out


def test_tokenize_documents_paths_and_idempotence(spark):
    import json
    # made-up vault rows and contact lists for the test
    vault = spark.createDataFrame([("mobile", "+2348031111111", "TK1", 1), ("mobile", "+2348032222222", "TK2", 1),
                                   ("mobile", "+2348033333333", "OLD", 0)],
                                  "vt_type string, raw_value string, token string, status int")
    objects = [{"name": "Ada", "mobile": "08031111111", "relation": 2, "extra": True},
               {"name": "Bo", "mobile": "n/a"}, {"name": "Cy", "mobile": "2348033333333"},
               {"name": "Di", "mobile": None}, {"name": "Ed", "mobile": " +2348032222222 "}]
    rows = [(1, json.dumps(objects)),
            (2, json.dumps({"a": 1, "emergency_contacts": objects[:2], "z": None})),
            (3, '[["Ada","mother","08031111111"],["Bo","friend","n/a"],["short"]]'),
            (4, '{"a":1}'), (5, None), (6, " null "), (7, "[]"), (8, "not json")]
    df = spark.createDataFrame(rows, "id long, t string")
    got = {r.id: r.document for r in D.tokenize_documents(df, ["id"], "t", vault).collect()}
    tokens = {"+2348031111111": "TK1", "+2348032222222": "TK2"}
    assert json.loads(got[1]) == _tokenise_objects_by_hand(objects, tokens)
    assert json.loads(got[2]) == {"a": 1, "emergency_contacts": _tokenise_objects_by_hand(objects[:2], tokens), "z": None}
    assert json.loads(got[3]) == [{"name": "Ada", "mobile": "TK1", "relation": "mother"},
                                  {"name": "Bo", "mobile": None, "relation": "friend"}]
    assert got[4] == '{"a":1}'
    for i in (5, 6, 7, 8):
        assert got[i] == D.EMPTY_CONTACTS
    again = spark.createDataFrame([(i, got[i]) for i in (1, 2, 3)], "id long, t string")
    twice = {r.id: r.document for r in D.tokenize_documents(again, ["id"], "t", vault).collect()}
    assert {i: json.loads(twice[i]) for i in twice} == {i: json.loads(got[i]) for i in (1, 2, 3)}
