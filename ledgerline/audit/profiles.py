"""Profiling, scoping and audit operators over source and target tables.

All of them are aggregations, windows or anti/semi-joins; none brings table
data to the driver. Where an operator needs a global order (id runs, equal-
depth ranges) it ranks in two levels: inside hash- or range-buckets first, then
over the per-bucket summary, whose size is bounded by the bucket count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import config
from ledgerline.functions import columns as C
from ledgerline.operators.rows import number_rows
from ledgerline.operators.rows import count_per_key


# ------------------------------------------------------------------ counts and blanks

def blank_profile(tables: dict) -> DataFrame:
    """NULL-or-blank counts: ``tables`` maps a table name to (DataFrame, columns)."""
    out = None
    for name, (df, cols) in tables.items():
        aggs = [F.count(F.lit(1)).alias("_total")]
        aggs += [F.count_if(C.is_blank(c)).alias(f"_b_{c}") for c in cols]
        one = df.agg(*aggs)
        rows = one.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"_b_{c}").alias("blank"), F.col("_total").alias("total"))
            for c in cols
        ])))
        out = rows if out is None else out.unionByName(rows)
    return out


def key_bounds(tables: dict, key: str = "id", lo=None, hi=None) -> DataFrame:
    """Minimum, maximum and count of ``key`` with ``lo < key <= hi`` per table."""
    out = None
    for name, df in tables.items():
        d = df
        if lo is not None:
            d = d.where(F.col(key) > lo)
        if hi is not None:
            d = d.where(F.col(key) <= hi)
        one = d.agg(F.lit(name).alias("table_name"), F.min(key).cast("long").alias("min_id"),
                    F.max(key).cast("long").alias("max_id"), F.count(F.lit(1)).alias("n"))
        out = one if out is None else out.unionByName(one)
    return out


def duplicate_keys(df: DataFrame, key: list, name: str = "copies") -> DataFrame:
    """Rows whose ``key`` occurs more than once, with the number of rows sharing it."""
    return count_per_key(df, key, name).where(F.col(name) > 1)


def loans_per_application(loan: DataFrame) -> DataFrame:
    return (loan.groupBy("application_no")
            .agg(F.count(F.lit(1)).alias("loans"), F.array_sort(F.collect_set("loan_no")).alias("loan_numbers"))
            .where(F.col("loans") > 1))


def key_length_histogram(loan: DataFrame) -> DataFrame:
    mid = C.middle_segment("loan_no")
    return (loan.select(F.length(mid).alias("middle_length"),
                        (~F.coalesce(F.col("loan_no").endswith("-01000"), F.lit(False))).alias("_ns"))
            .groupBy("middle_length")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_if("_ns").alias("nonstandard")))


def dependency_profile(app: DataFrame) -> DataFrame:
    """How many numbers and (phone, user) pairs carry several sn values, and rows whose sn
    is not the key suffix. Each count is one aggregation; the three join on a constant
    single-row key, so nothing larger than one row is broadcast."""
    nums = (app.groupBy("application_no").agg(F.countDistinct("sn").alias("k"))
            .agg(F.count_if(F.col("k") > 1).alias("numbers_multi_sn")))
    pairs = (app.groupBy("mobile", "group_user_id").agg(F.countDistinct("sn").alias("k"))
             .agg(F.count_if(F.col("k") > 1).alias("pairs_multi_sn")))
    rows = app.agg(F.count_if(~C.key_suffix("application_no").eqNullSafe(F.col("sn"))).alias("sn_not_suffix"))
    one = F.lit(1)
    return (F.broadcast(nums.withColumn("_j", one))
            .join(F.broadcast(pairs.withColumn("_j", one)), "_j")
            .join(F.broadcast(rows.withColumn("_j", one)), "_j").drop("_j"))


def value_distribution(df: DataFrame, cols: list, expected: tuple) -> DataFrame:
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
    match = F.lit(True)
    for c, v in zip(cols, expected):
        match = match & F.coalesce(F.col(c) == v, F.lit(False))
    return counted.withColumn("expected", match)


def conforming_param(c) -> object:
    """NULL, '' or '{}' after trimming."""
    t = F.trim(C.col(c))
    return t.isNull() | (t == "") | (t == "{}")


def conformance_by_key(df: DataFrame, key: str, value: str, sample_len: int = 80) -> DataFrame:
    ok = conforming_param(value)
    return (df.groupBy(key).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(ok).alias("conforming"),
        F.count_if(~ok).alias("nonconforming"),
        F.substring(F.max(F.when(~ok, F.col(value))), 1, sample_len).alias("sample"))
        .where(F.col("nonconforming") > 0))


# ------------------------------------------------------------------ scopes

EXCLUDED = config.EXCLUDED_TENANTS


def excluded_prefixes() -> list:
    return [f"{config.KEY_PREFIX}{t:04d}-" for t in EXCLUDED]


def exclude_scope(app: DataFrame, loan: DataFrame) -> DataFrame:
    """Target rows reconciliation leaves out, each with its reason."""
    a = app.where(F.coalesce(F.col("app_id").isin(*EXCLUDED), F.lit(False))).select(
        F.lit("application").alias("table_name"),
        F.concat_ws("|", F.col("mobile"), F.col("group_user_id").cast("string"), F.col("sn")).alias("row_key"),
        F.lit("excluded_tenant").alias("reason"))
    lower = F.lower(F.col("application_no"))
    tenant_hit = F.lit(False)
    for p in excluded_prefixes():
        tenant_hit = tenant_hit | F.coalesce(lower.startswith(p.lower()), F.lit(False))
    reason = (F.when(tenant_hit, F.lit("excluded_tenant"))
              .when(F.col("created_time") == F.lit(config.PLACEHOLDER_CREATED_MS), F.lit("placeholder_time")))
    lk = F.concat_ws("|", F.col("application_no"), F.col("period").cast("string"),
                     F.col("roll_sequence").cast("string"))
    l_ = loan.select(F.lit("loan").alias("table_name"), lk.alias("row_key"), reason.alias("reason")) \
        .where(F.col("reason").isNotNull())
    return a.unionByName(l_).dropDuplicates(["table_name", "row_key"])


def last_month(today: dt.date) -> tuple:
    """(start, end) of the default window: end is today's midnight, start one calendar month earlier."""
    end = dt.datetime(today.year, today.month, today.day)
    y, m = (end.year, end.month - 1) if end.month > 1 else (end.year - 1, 12)
    import calendar
    day = min(end.day, calendar.monthrange(y, m)[1])
    return dt.datetime(y, m, day), end


def window_scope(users: DataFrame, profiles: DataFrame, apps: DataFrame, plans: DataFrame,
                 start, end) -> DataFrame:
    """Keys touched in ``[start, end)``, each source by its own clock."""
    s, e = F.lit(str(start)).cast("timestamp_ntz"), F.lit(str(end)).cast("timestamp_ntz")

    def inside(c):
        return (c >= s) & (c < e)

    u = users.where(inside(F.col("created"))).select(F.lit("user").alias("scope"), F.col("id").cast("string").alias("key"))
    clock = F.coalesce(F.col("created"), F.col("updated"))
    b = profiles.where(inside(clock)).select(F.lit("bankcard").alias("scope"), F.col("userId").cast("string").alias("key"))
    apply_ts = C.seconds_to_ntz(F.col("applyDate"))
    a = apps.where(inside(apply_ts)).select(F.lit("application").alias("scope"), F.col("id").cast("string").alias("key"))
    p = plans.where(inside(F.col("created_at"))).select(F.lit("loan").alias("scope"), F.col("sn").cast("string").alias("key"))
    return u.unionByName(b).unionByName(a).unionByName(p).distinct()


def combine_scopes(key_sets: list, within: DataFrame | None = None) -> DataFrame:
    """Distinct union of ``(scope, key)`` sets, optionally intersected with ``within``."""
    out = None
    for k in key_sets:
        out = k if out is None else out.unionByName(k)
    out = out.distinct()
    if within is not None:
        out = out.join(within, on=list(within.columns), how="left_semi")
    return out


# ------------------------------------------------------------------ keys

def classify_keys(loan: DataFrame, min_len: int = config.LONG_NUMBER_MIN) -> DataFrame:
    mid = C.middle_segment("loan_no")
    return loan.select(
        "application_no", "period", "roll_sequence",
        F.coalesce(F.col("application_no").rlike(r"^[0-9]+$"), F.lit(False)).alias("bare_numeric"),
        F.coalesce(F.col("application_no").rlike(r"(?i)^ng[0-9]{5,}-"), F.lit(False)).alias("long_prefix"),
        F.coalesce(F.length(mid) >= min_len, F.lit(False)).alias("long_loan_no"),
        F.coalesce(F.col("loan_no").rlike(r"^NG-[0-9]+$"), F.lit(False)).alias("legacy"),
        F.coalesce(C.key_suffix("application_no") == mid, F.lit(False)).alias("suffix_is_core"),
    )


def split_business_keys(loan: DataFrame, min_len: int = config.LONG_NUMBER_MIN) -> DataFrame:
    mid = C.middle_segment("loan_no")
    legacy = F.regexp_extract(F.col("loan_no"), r"^NG-([0-9]+)$", 1)
    core = F.coalesce(mid, F.when(F.length(legacy) > 0, legacy))
    is_long = F.coalesce(F.length(core) >= min_len, F.lit(False))
    return loan.select(
        "application_no", "period", "roll_sequence",
        C.key_tenant("application_no").alias("tenant"),
        C.key_suffix("application_no").alias("market_no"),
        F.when(~is_long, core).alias("core_sn"),
        F.when(is_long, core).alias("fallback_market_no"),
    )


def key_crosswalk(market: DataFrame, core: DataFrame) -> DataFrame:
    """Market application id ↔ core sn with canonical keys and the number of core rows per number."""
    m = market.where(F.length(F.trim("applicationNo")) > 0).select("id", "appId", "applicationNo")
    c = core.select(F.col("sn"), F.col("ext_sn"))
    matches = c.groupBy("ext_sn").agg(F.count(F.lit(1)).alias("core_matches"))
    j = m.join(c, m["applicationNo"] == c["ext_sn"], "inner").join(matches, on="ext_sn", how="inner")
    return j.select(
        "id", "sn",
        C.format_application_no("appId", "applicationNo").alias("application_no"),
        C.format_loan_no("sn").alias("loan_no"),
        "core_matches",
    )


def find_orphans(app: DataFrame, loan: DataFrame) -> DataFrame:
    nos = app.select("application_no").distinct()
    lo = loan.join(nos, on="application_no", how="left_anti").select(
        F.lit("loan_without_application").alias("kind"),
        F.concat_ws("|", "application_no", F.col("period").cast("string"), F.col("roll_sequence").cast("string")).alias("row_key"),
        "application_no")
    loan_nos = loan.select("application_no").distinct()
    ao = (app.where(F.col("disbursed_time") > 0).join(loan_nos, on="application_no", how="left_anti")
          .select(F.lit("application_without_loan").alias("kind"),
                  F.concat_ws("|", "mobile", F.col("group_user_id").cast("string"), "sn").alias("row_key"),
                  "application_no"))
    return lo.unionByName(ao).dropDuplicates(["kind", "row_key"])


CANONICAL_APP_NO = r"^ng[0-9]{4}-"


def key_collisions(app: DataFrame, market: DataFrame) -> DataFrame:
    """Proposed canonical numbers for badly formed application numbers that another
    target row already holds, or that several rows propose."""
    bad = app.where(~F.coalesce(F.col("application_no").rlike(CANONICAL_APP_NO), F.lit(False)))
    bad = bad.withColumn("_suffix", C.key_suffix("application_no"))
    latest = (market.withColumn("_rn", F.row_number().over(
        Window.partitionBy("applicationNo").orderBy(F.col("id").desc()))).where("_rn = 1")
        .select(F.col("applicationNo").alias("_suffix"), F.col("appId").alias("_app")))
    prop = bad.join(latest, on="_suffix", how="inner").withColumn(
        "proposed", C.format_application_no("_app", "_suffix"))
    holders = app.select(F.col("application_no").alias("proposed"),
                         F.col("mobile").alias("_hm"), F.col("group_user_id").alias("_hg"), F.col("sn").alias("_hs"))
    held = (prop.join(holders, on="proposed", how="inner")
            .where(~((F.col("_hm").eqNullSafe(F.col("mobile"))) & (F.col("_hg").eqNullSafe(F.col("group_user_id")))
                     & (F.col("_hs").eqNullSafe(F.col("sn")))))
            .groupBy("mobile", "group_user_id", "sn", "proposed").agg(F.count(F.lit(1)).alias("_held")))
    prop = count_per_key(prop, ["proposed"], "_proposers")
    j = prop.join(held, on=["mobile", "group_user_id", "sn", "proposed"], how="left")
    j = j.withColumn("_held", F.coalesce("_held", F.lit(0)))
    out = j.where((F.col("_held") > 0) | (F.col("_proposers") > 1))
    return out.select("mobile", "group_user_id", "sn", "proposed",
                      (F.col("_held") + F.col("_proposers")).cast("long").alias("holders"))


def missing_keys(expected: DataFrame, actual: DataFrame, key: list) -> DataFrame:
    e, a = expected.select(*key).distinct(), actual.select(*key).distinct()
    miss = e.join(a, on=key, how="left_anti").withColumn("side", F.lit("missing"))
    extra = a.join(e, on=key, how="left_anti").withColumn("side", F.lit("extra"))
    return miss.unionByName(extra).select("side", *key)


# ------------------------------------------------------------------ global order

def id_runs(ids: DataFrame, key: str = "id", margin: int = 0, buckets: int | None = None) -> DataFrame:
    """Collapse ids into replay ranges ``(max(0, first-1-margin), last+margin]``,
    merging ranges that overlap after widening; ``ids`` counts ids per range.

    Each id meets its predecessor and successor by their place in the global order.
    The n-th id after a gap and the n-th id before one then bound the n-th range. The order
    is found in ranges of about equal size (``buckets`` of them), wherever the ids lie.
    """
    d = ids.select(F.col(key).cast("long").alias("v")).where(F.col("v").isNotNull()).distinct()
    d = number_rows(d, "v", "n", buckets)
    gap = 2 * margin + 1

    def bounds(step: int, value: str, place: str) -> DataFrame:
        other = d.select((F.col("n") + step).alias("n"), F.col("v").alias("w"))
        edge = d.join(other, on="n", how="left").where(F.col("w").isNull() | (F.abs(F.col("v") - F.col("w")) > gap))
        return number_rows(edge.select(F.col("v").alias(value), F.col("n").alias(place)), value, "range", buckets)

    runs = bounds(1, "first", "from").join(bounds(-1, "last", "to"), on="range")
    return runs.select(
        F.greatest(F.lit(0).cast("long"), F.col("first") - 1 - margin).alias("lo"),
        (F.col("last") + margin).alias("hi"), (F.col("to") - F.col("from") + 1).alias("ids"))


def equi_depth_ranges(df: DataFrame, key: str = "id", n: int = 8, buckets: int | None = None) -> DataFrame:
    """Ranges ``(b_{i-1}, b_i]`` of ``key`` with about equal row counts; ``b_i`` is the
    key at 1-based rank ``floor(total*i/n)`` (ranks below 1 skipped), ``b_0`` = 0 and
    ``b_n`` = the maximum key.

    Row counts are differences of ranks: no row is compared with a range. Equal keys
    lie in one range.
    """
    d = number_rows(df.select(F.col(key).cast("long").alias("v")).where(F.col("v").isNotNull()), "v", "rank", buckets)
    total = d.agg(F.max("rank").alias("t")).first()["t"] or 0
    ranks = df.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("range_no"), F.floor(F.lit(total) * F.col("id") / n).alias("rank"))
    bounds = ranks.where(F.col("rank") >= 1).join(d, on="rank").select("range_no", "v")
    upto = d.groupBy("v").agg(F.max("rank").alias("upto")).join(bounds, on="v")
    w = Window.orderBy("range_no")  # one row for each of the n ranges
    ranges = upto.select("range_no", F.coalesce(F.lag("v").over(w), F.lit(0)).alias("lo"), F.col("v").alias("hi"),
                         (F.col("upto") - F.coalesce(F.lag("upto").over(w), F.lit(0))).alias("rows"))
    return ranges.where(F.col("hi") > F.col("lo"))
