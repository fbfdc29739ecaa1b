"""Join operators shared by the builders, audits and repairs.

Every join here is an equi-join (plus, at most, a residual condition on the
matched pair), so Spark plans it as a sort-merge or hash join on the key and
AQE can broadcast a side it measures small or split a skewed key. None of
them forces a broadcast: the joined sides (histories, vault, targets) all grow
with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import columns as C
from ledgerline.operators.rows import latest_per_key
from ledgerline.operators.tokens import lookup_tokens, tokenize_ranked  # re-exported for callers of this module

MISS_POLICIES = ("drop", "null", "empty")


def _pairs(on) -> list:
    """``on`` as ``[(left column, right column)]``; a string or list names both sides alike."""
    if isinstance(on, str):
        return [(on, on)]
    if isinstance(on, dict):
        return list(on.items())
    return [(c, c) for c in on]


def _names(xs) -> list:
    return [xs] if isinstance(xs, (str, Column)) else list(xs)


def restrict_to_parents(child: DataFrame, parent: DataFrame, on) -> DataFrame:
    """Children whose parent key is present in ``parent`` (a left semi-join).

    ``on`` maps child columns to parent columns (or names columns common to
    both). Only the parent's key columns are read, and they are deduplicated
    before the join so repeated parents do not widen the shuffle.
    """
    pairs = _pairs(on)
    keys = parent.select(*[F.col(p).alias(c) for c, p in pairs]).distinct()
    return child.join(keys, on=[c for c, _ in pairs], how="left_semi")


def join_latest(left: DataFrame, history: DataFrame, on, order, cols: list,
                prefix: str = "", tiebreak=None, how: str = "left") -> DataFrame:
    """Attach the current row of ``history`` (greatest ``order`` per key) to ``left``.

    ``on`` maps left columns to history columns; ``cols`` are the history
    columns attached, renamed with ``prefix``. The history is reduced to one row
    per key before it is joined: the window's partial top-1 runs before the
    shuffle, so a key holding many history rows sends one row per map task.
    """
    pairs = _pairs(on)
    hkeys = [h for _, h in pairs]
    ordering = _names(order) + _names(tiebreak or [])
    narrowed = history
    if all(isinstance(o, str) for o in ordering):
        narrowed = history.select(*dict.fromkeys(hkeys + ordering + cols))
    current = latest_per_key(narrowed, hkeys, order, tiebreak=tiebreak)
    right = current.select(*[F.col(h).alias(f"_jl_{h}") for h in hkeys],
                           *[F.col(c).alias(prefix + c) for c in cols])
    cond = None
    for lc, h in pairs:
        e = F.col(lc) == F.col(f"_jl_{h}")
        cond = e if cond is None else cond & e
    return left.join(right, cond, how).drop(*[f"_jl_{h}" for h in hkeys])


def join_phone_variants(users: DataFrame, passwords: DataFrame, user_tenant: str = "appId",
                        user_phone: str = "mobile", spellings: tuple = ("normalised",),
                        out: str = "_password") -> DataFrame:
    """Attach the current password (highest log id) of each user's ``(tenant, phone)``.

    The two tables spell one phone differently (``0…``, ``234…``, bare, ``+234…``).
    ``spellings`` says how the phone is matched, in order of preference:
    ``raw`` (as written on both sides) and ``normalised`` (``+234`` form on both
    sides); the first spelling that finds a log row wins. Each spelling is one
    left equi-join against the log reduced to its current row per key.
    """
    out_df = users
    drop = []
    for i, how in enumerate(spellings):
        if how not in ("raw", "normalised"):
            raise ValueError(f"unknown phone spelling {how!r}")
        phone = F.col("mobile") if how == "raw" else C.normalize_phone("mobile")
        log = passwords.select("appId", "id", "password", phone.alias("_phone")).where(F.col("_phone").isNotNull())
        app, ph, pw = f"_pv{i}_app", f"_pv{i}_phone", f"_pv{i}_pw"
        current = latest_per_key(log, ["appId", "_phone"], "id").select(
            F.col("appId").alias(app), F.col("_phone").alias(ph), F.col("password").alias(pw))
        mine = F.col(user_phone) if how == "raw" else C.normalize_phone(user_phone)
        out_df = out_df.join(current, (F.col(user_tenant) == F.col(app)) & (mine == F.col(ph)), "left")
        drop += [app, ph, pw]
    # the first spelling that found a log row decides
    choice = None
    for i in reversed(range(len(spellings))):
        app, pw = f"_pv{i}_app", f"_pv{i}_pw"
        choice = F.when(F.col(app).isNotNull(), F.col(pw)) if choice is None else \
            F.when(F.col(app).isNotNull(), F.col(pw)).otherwise(choice)
    return out_df.withColumn(out, choice).drop(*drop)


def tokenize_columns(df: DataFrame, row_key: list, vault: DataFrame, rules: dict,
                     enabled: bool = True) -> DataFrame:
    """Replace personal values by their active vault tokens.

    ``rules`` maps an output column to ``(value column, vt_type, on_miss)``;
    ``on_miss`` is ``drop`` (the row is removed), ``null`` or ``empty`` (``''``).
    All columns are looked up with one join of narrow probes (see
    ``lookup_tokens``). With ``enabled=False`` the trimmed raw values pass
    through, for runs without a vault.
    """
    for out, (_, _, miss) in rules.items():
        if miss not in MISS_POLICIES:
            raise ValueError(f"{out}: on_miss must be one of {MISS_POLICIES}, not {miss!r}")
    if enabled:
        found = lookup_tokens(df, row_key, vault, {out: (v, vt) for out, (v, vt, _) in rules.items()})
    else:
        found = df.select("*", *[C.blank_to_null(v).alias(out) for out, (v, _, _) in rules.items()])
    for out, (_, _, miss) in rules.items():
        if miss == "drop":
            found = found.where(F.col(out).isNotNull())
        elif miss == "empty":
            found = found.withColumn(out, F.coalesce(F.col(out), F.lit("")))
    return found


def join_embedded_key(left: DataFrame, right: DataFrame, segment: Column, right_key: str,
                      residual: Column | None = None, how: str = "inner") -> DataFrame:
    """Join ``left`` to ``right`` on a segment extracted from a composite key of
    ``left`` (such as the core sn inside a loan number), with an optional
    residual condition on the matched pair (such as "a different row").

    The segment is materialised as a column first, so the join is an equi-join
    on it rather than a ``LIKE`` or an expression the planner cannot hash.
    """
    keyed = left.withColumn("_ek", segment)
    cond = F.col("_ek") == right[right_key]
    if residual is not None:
        cond = cond & residual
    return keyed.join(right, cond, how).drop("_ek")


def join_with_fallback(child: DataFrame, parent: DataFrame, child_key: str = "application_no",
                       parent_key: str = "application_no", out: str = "parent_key",
                       well_formed: str = r"^ng[0-9]{4}-[0-9]+$") -> DataFrame:
    """Resolve each child's parent: the parent with exactly the child's key, else
    the single well-formed parent whose suffix equals the child's bare number.

    Both lookups are equi-joins (the suffix is extracted, never matched with
    ``LIKE``); a bare number matching several well-formed parents stays
    unresolved. ``out`` holds the parent key and ``match`` says how it was found
    (``exact``, ``suffix`` or NULL).
    """
    exact = parent.select(F.col(parent_key).alias("_fx")).distinct()
    formed = (parent.where(F.coalesce(F.col(parent_key).rlike(well_formed), F.lit(False)))
              .select(C.key_suffix(parent_key).alias("_fs"), F.col(parent_key).alias("_fp")).distinct()
              .groupBy("_fs").agg(F.count(F.lit(1)).alias("_fn"), F.min("_fp").alias("_fp")))
    j = child.join(exact, F.col(child_key) == F.col("_fx"), "left")
    j = j.join(formed, F.trim(F.col(child_key)) == F.col("_fs"), "left")
    found = F.when(F.col("_fx").isNotNull(), F.col("_fx")).when(F.col("_fn") == 1, F.col("_fp"))
    how = F.when(F.col("_fx").isNotNull(), F.lit("exact")).when(F.col("_fn") == 1, F.lit("suffix"))
    return j.withColumn(out, found).withColumn("match", how).drop("_fx", "_fs", "_fn", "_fp")


def enrich_dimensions(users: DataFrame, device: DataFrame | None = None, tenants: DataFrame | None = None,
                      device_col: str = "deviceId", tenant_col: str = "appId") -> DataFrame:
    """Left-join device UUIDs (``device_uuid``) and, where a tenant table
    ``(id, name)`` is supplied, tenant names (``tenant_name``).

    Both dimensions are looked up with ordinary left equi-joins; the device
    table grows with the users, and even the tenant list is left for AQE to
    broadcast once it has measured it.
    """
    out = users
    if device is not None:
        d = device.select(F.col("id").alias("_dim_dev"), F.col("deviceUUID").alias("device_uuid"))
        out = out.join(d, F.col(device_col) == F.col("_dim_dev"), "left").drop("_dim_dev")
    if tenants is not None:
        t = tenants.select(F.col("id").alias("_dim_app"), F.col("name").alias("tenant_name"))
        out = out.join(t, F.col(tenant_col) == F.col("_dim_app"), "left").drop("_dim_app")
    return out
