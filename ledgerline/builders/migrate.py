"""Full, partial and windowed loads of the seven target tables, and the replay of
rows a validation found missing.

Targets are ordinary Parquet tables, one folder each. A load only appends rows with
new keys, so it writes in proportion to what it adds, and running it again adds
nothing. A sync that changes stored rows writes the next version of the tables to a new
folder. The reject log is a table too and holds keys and reasons only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline import config
from ledgerline.audit import checks as K
from ledgerline.builders import targets as T
from ledgerline.operators.merge import quarantine_rows
from ledgerline.operators.rows import dedupe_ordered
from ledgerline.operators.surrogate import resolve_surrogate_ids
from ledgerline.operators.tokens import active_tokens
from ledgerline.session import work_dir
from ledgerline.sources.tables import Sources, scan_key_range

#: Columns given once, when a row is first stored, and kept by every later load.
SURROGATE = {"user_bankcard": "id"}
TABLE_ORDER = ["user", "user_info", "user_bankcard", "user_product", "application", "loan", "id_mapping"]

# Which column orders the "first" incoming row for insert-ignore.
FIRST_BY = {
    "user": ["user_id"], "user_info": ["user_id"], "user_bankcard": ["group_user_id", "id"],
    "user_product": ["group_user_id", "product_id"], "application": ["_source_id", "_core_id"],
    "loan": ["_source_id", "_core_id"], "id_mapping": ["_src_id"],
}
OUT_COLUMNS = {
    "user": T.USER_COLUMNS, "user_info": T.USER_INFO_COLUMNS, "user_bankcard": T.BANKCARD_COLUMNS,
    "user_product": T.PRODUCT_COLUMNS, "application": T.APPLICATION_COLUMNS, "loan": T.LOAN_COLUMNS,
    "id_mapping": T.ID_MAPPING_COLUMNS,
}


def stored(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The table ``name`` below ``root``. Before the first load it is empty, which Spark knows when
    it plans, so that joins with it move no rows."""
    try:
        return spark.read.schema(schema).parquet(f"{root}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).where(F.lit(False)).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder, so that later steps read files and a lost
    executor costs only its own tasks."""
    path = work_dir(df.sparkSession, f"load-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_edges(edges: DataFrame) -> DataFrame:
    """Identity edges, each once. The table keeps every event time with the application that it
    comes from; that of the highest application is current, whatever the order of the loads."""
    return edges.groupBy(*T.TARGET_KEYS["id_mapping"]).agg(F.max_by("event_time", "_src_id").alias("event_time"))


def key_rules(table: str) -> dict:
    """What the target refuses: a row whose key has a NULL part (its key columns are NOT NULL)."""
    return {f"{k}_not_null": F.col(k).isNotNull() for k in T.TARGET_KEYS[table]}


def refused_rejects(refused: DataFrame, table: str, key: list) -> DataFrame:
    """Quarantined rows as reject-log rows: the key as JSON and the broken rules."""
    return T.reject_rows(refused, table, F.to_json(F.struct(*key)), F.lit("refused"),
                         F.concat_ws(",", "failed_rules"))


@dataclass
class Built:
    """Built rows (with internal ordering columns), and per-table driving and rejected counts."""

    rows: dict
    rejected: dict
    rejects: DataFrame


def build_all(src: Sources, vault: DataFrame, users_scope: DataFrame | None = None,
              apps_scope: DataFrame | None = None, profile: str = config.BATCH) -> Built:
    """All seven target tables from source, optionally for a subset of accounts and applications.

    What several tables or their counts need is written once: each step then reads files.
    """
    accounts = users_scope if users_scope is not None else src.market_user
    apps = apps_scope if apps_scope is not None else src.market_application
    user = T.build_user(src, vault, profile, accounts=accounts)
    users = staged(user.rows, "users")
    info = T.build_user_info(src, vault, users, profile)
    card = T.build_user_bankcard(src, vault, users, profile)
    product = T.build_user_product(src, users, profile, applications=apps)
    facts = staged(T.application_facts(src, vault, applications=apps), "application-facts")
    pairs = staged(T.application_pairs(src, vault, profile, facts=facts), "pairs")
    application_rows = T.dedupe_ordered(pairs, T.TARGET_KEYS["application"], ["_source_id", "_core_id"])
    plans = T.current_repay_plans(src.repay_plan)
    loan_all = T.loan_rows(pairs, plans, profile)
    loan_rows = T.dedupe_ordered(loan_all, T.TARGET_KEYS["loan"], ["_source_id", "_core_id"])
    candidates = staged(T.edge_candidates(src, vault, apps), "edges")
    edges = T.split_edges(candidates)

    built_ids = users.select(F.col("user_id").alias("id"))
    not_built = accounts.select("id").join(built_ids, on="id", how="left_anti")
    card_users = card.rows.select(F.col("group_user_id").alias("id"))
    product_drivers = apps.where(F.col("productId") != 0).select(F.col("userId").alias("id"))
    edge_sources = candidates.where(F.col("type") == "mobile").select(F.col("_src_id").alias("id"))
    rejected = {
        "user": not_built,
        "user_info": not_built,
        "user_bankcard": built_ids.join(card_users, on="id", how="left_anti"),
        "user_product": product_drivers.join(built_ids, on="id", how="left_anti"),
        "application": apps.select("id").join(pairs.select(F.col("_source_id").alias("id")), on="id", how="left_anti"),
        "loan": apps.select("id").join(loan_all.select(F.col("_source_id").alias("id")), on="id", how="left_anti"),
        "id_mapping": apps.select("id").join(edge_sources, on="id", how="left_anti"),
    }
    rows = {
        "user": users, "user_info": info.rows, "user_bankcard": card.rows, "user_product": product.rows,
        "application": application_rows, "loan": loan_rows, "id_mapping": T.distinct_edges(edges.rows),
    }
    rejects = user.rejects
    for r in (info.rejects, card.rejects, T.application_rejects(facts), edges.rejects):
        rejects = rejects.unionByName(r)
    return Built(rows, rejected, rejects)


def load(spark: SparkSession, root: str, built: Built) -> DataFrame:
    """Add built rows with new keys to the tables below ``root`` and return
    ``(target_table, rows, rejected, written, stored)`` per table.

    Stored rows are never changed, so a load that stopped is simply run again. An edge
    that is stored gets a further event time if a later application has it. New
    bank cards get ids above all stored ones. Rows without a full key go to the reject log.
    """
    stats, rejects = [], built.rejects
    for name in TABLE_ORDER:
        key, cols = T.TARGET_KEYS[name], OUT_COLUMNS[name] + (["_src_id"] if name == "id_mapping" else [])
        extra = [c for c in FIRST_BY[name] if c not in cols]
        rows = staged(built.rows[name].select(*cols, *extra), name)
        accepted, refused = quarantine_rows(rows, key_rules(name))
        rejects = rejects.unionByName(refused_rejects(refused, name, key))
        first = dedupe_ordered(accepted, key, FIRST_BY[name], keep="last" if name == "id_mapping" else "first")
        table = stored(spark, root, name, rows.select(*cols).schema)
        if name == "id_mapping":
            known = table.groupBy(*key).agg(F.max("_src_id").alias("_known"))
            new = first.join(known, on=key, how="left").where(F.col("_known").isNull() | (F.col("_known") < F.col("_src_id")))
        else:
            new = first.join(table.select(*key), on=key, how="left_anti")
        if name in SURROGATE:
            new = resolve_surrogate_ids(new, table.select(*key, SURROGATE[name]), key)
        before = table.count()
        new.select(*cols).write.mode("append").parquet(f"{root}/{name}")
        after = stored(spark, root, name, table.schema).select(*key)
        total = after.count()
        stats.append((name, first.count(), built.rejected[name].count(), total - before,
                      after.distinct().count() if name == "id_mapping" else total))
    rejects.write.mode("append").parquet(f"{root}/reject_log")
    return spark.createDataFrame(stats, "target_table string, rows bigint, rejected bigint, written bigint, "
                                        "stored bigint")


def active_vault(vault: DataFrame) -> DataFrame:
    """The active vault (one token per type and value), written once: every builder of a
    load looks tokens up in this compact copy."""
    return staged(active_tokens(vault).withColumn("status", F.lit(1)), "vault")


def current_profiles(src: Sources, users: DataFrame | None = None) -> Sources:
    """The sources with each user's current profile alone, written once; with ``users`` only theirs."""
    return src.with_table("user_data", staged(T.latest_profiles(src.user_data, users, "id"), "profiles"))


def migrate(spark: SparkSession, src: Sources, root: str, lo=None, hi=None) -> DataFrame:
    """Full load, or the partial load of users with ``lo < id <= hi`` and their applications."""
    vault = active_vault(src.vt_token_cache)
    if lo is None and hi is None:
        return load(spark, root, build_all(current_profiles(src), vault))
    users = staged(scan_key_range(src.market_user, "id", lo, hi), "range-users")
    apps = src.market_application.join(users.select(F.col("id").alias("userId")), on="userId", how="left_semi")
    return load(spark, root, build_all(current_profiles(src, users), vault, users, staged(apps, "range-applications")))


def window_keys(src: Sources, start, end) -> dict:
    """Source rows touched in ``[start, end)`` by each table's own clock (no bound when None)."""
    from ledgerline.functions.columns import seconds_to_ntz

    def inside(c):
        cond = F.lit(True)
        if start is not None:
            cond = cond & (c >= F.lit(str(start)).cast("timestamp_ntz"))
        if end is not None:
            cond = cond & (c < F.lit(str(end)).cast("timestamp_ntz"))
        return cond

    users = src.market_user.where(inside(F.col("created")))
    profile_users = src.user_data.where(inside(F.coalesce(F.col("created"), F.col("updated")))) \
        .select(F.col("userId").alias("id")).distinct()
    card_users = src.market_user.join(profile_users, on="id", how="left_semi")
    apps = src.market_application.where(inside(seconds_to_ntz(F.col("applyDate"))))
    plan_sns = src.repay_plan.where(inside(F.col("created_at"))).select("sn").distinct()
    edge_apps = src.market_application.where(inside(F.col("created")))
    return {"users": users, "card_users": card_users, "apps": apps, "plan_sns": plan_sns, "edge_apps": edge_apps}


def window_sync(spark: SparkSession, src: Sources, root: str, out: str, start=None, end=None) -> DataFrame:
    """Rebuild the keys touched in a window, keep the last row per key and upsert every
    non-key column. Returns source, deduplicated and affected counts per table.

    The tables below ``root`` are read, their next versions are written to the new
    folder ``out``: Parquet files cannot be changed in place. Only users and applications
    that the window touches are built, each once for all tables.
    """
    vault = active_vault(src.vt_token_cache)
    k = window_keys(src, start, end)
    owners = k["apps"].select(F.col("userId").alias("id"))
    touched = k["users"].select("id").unionByName(k["card_users"].select("id")).unionByName(owners)
    people = staged(T.build_user(src, vault, accounts=src.market_user.join(touched.distinct(), on="id", how="left_semi")).rows, "users")

    def users_of(ids: DataFrame) -> DataFrame:
        return people.join(ids.select(F.col("id").alias("user_id")).distinct(), on="user_id", how="left_semi")

    numbers = src.core_application.join(k["plan_sns"], on="sn", how="left_semi").select(F.col("ext_sn").alias("applicationNo")).distinct()
    planned = src.market_application.join(numbers, on="applicationNo", how="left_semi")
    owners = owners.unionByName(planned.select(F.col("userId").alias("id"))).unionByName(k["edge_apps"].select(F.col("userId").alias("id")))
    src = current_profiles(src, touched.unionByName(owners))
    wanted = k["apps"].select("id").unionByName(planned.select("id")).distinct()
    pairs = staged(T.application_pairs(src, vault, applications=src.market_application.join(wanted, on="id", how="left_semi")), "pairs")
    loan_pairs = pairs.join(k["plan_sns"].select(F.col("sn").alias("_core_sn")), on="_core_sn", how="left_semi")
    user, card_users = users_of(k["users"]), users_of(k["card_users"])
    built = {
        "user": (k["users"], user),
        "user_info": (k["users"], T.build_user_info(src, vault, user).rows),
        "user_bankcard": (k["card_users"], T.build_user_bankcard(src, vault, card_users).rows),
        "user_product": (k["apps"], T.build_user_product(src, people, applications=k["apps"]).rows),
        "application": (k["apps"], pairs.join(k["apps"].select(F.col("id").alias("_source_id")), on="_source_id", how="left_semi")),
        "loan": (k["plan_sns"], T.loan_rows(loan_pairs, T.current_repay_plans(src.repay_plan))),
        "id_mapping": (k["edge_apps"], T.build_id_mapping(src, vault, applications=k["edge_apps"]).rows),
    }
    stats = []
    for name in TABLE_ORDER:
        source_rows, rows = built[name]
        key, cols, order = T.TARGET_KEYS[name], OUT_COLUMNS[name] + (["_src_id"] if name == "id_mapping" else []), FIRST_BY[name]
        last = dedupe_ordered(rows.select(*cols, *[c for c in order if c not in cols]), key, order, keep="last").select(*cols)
        table = stored(spark, root, name, last.schema)
        if name == "id_mapping":
            table = dedupe_ordered(table, key, "_src_id", keep="last")
        if name in SURROGATE:
            last = resolve_surrogate_ids(last, table.select(*key, SURROGATE[name]), key)
        last.select(*cols).write.parquet(f"{out}/{name}")
        last = spark.read.schema(last.select(*cols).schema).parquet(f"{out}/{name}")
        values = [c for c in cols if c not in key]
        have = table.select(*key, F.struct(*values).alias("_have"))
        differs = last.join(have, on=key, how="left").where(~F.struct(*values).eqNullSafe(F.col("_have")))
        counts = (name, source_rows.count(), last.count(), differs.count())
        table.join(last.select(*key), on=key, how="left_anti").select(*cols).write.mode("append").parquet(f"{out}/{name}")
        stats.append(counts)
    return spark.createDataFrame(stats, "target_table string, source bigint, deduplicated bigint, affected bigint")


def replay_missing(spark: SparkSession, src: Sources, root: str) -> DataFrame:
    """Build only the application and loan rows that a presence check finds missing, add
    them to the tables below ``root``, which hold what the stored targets lack, and check again.

    Each finding that remains is explained: the source row is not buildable (``no_token``,
    ``no_core_sn``) or has no plan (``no_repay_plan``).
    """
    vault = active_vault(src.vt_token_cache)
    targets = {"application": src.tgt_application, "loan": src.tgt_loan}

    def present(name: str) -> DataFrame:
        return targets[name].unionByName(stored(spark, root, name, targets[name].schema))

    def check() -> DataFrame:
        return staged(K.validate_application_presence(src.market_application, src.core_application, present("application"), present("loan")), "presence")

    def source_rows(found: DataFrame) -> DataFrame:
        return src.market_application.join(found.select(F.col("source_id").alias("id")).distinct(), on="id", how="left_semi")

    before = check()
    new = {
        "application": T.build_application(src, vault, applications=source_rows(before.where(F.col("finding") == "missing_application"))).rows,
        "loan": T.build_loan(src, T.application_pairs(src, vault, applications=source_rows(before))).rows,
    }
    for name, rows in new.items():
        schema, key = targets[name].schema, T.TARGET_KEYS[name]
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).join(present(name).select(*key), on=key, how="left_anti")
        staged(rows, f"new-{name}").write.mode("append").parquet(f"{root}/{name}")
    facts = T.application_facts(src, vault).select(F.col("id").alias("source_id"), "reason")
    remaining = check().join(facts, on="source_id", how="left")
    b = before.groupBy("finding").agg(F.count(F.lit(1)).alias("missing_before"))
    a = remaining.groupBy("finding").agg(
        F.count(F.lit(1)).alias("missing_after"),
        F.count_if(F.col("reason").isin("no_mobile_token", "no_bank_token", "no_id_token")).alias("no_token"),
        F.count_if(F.col("reason").isin("eligible", "no_ad_token")).alias("no_repay_plan"))
    out = b.join(a, on="finding", how="left").fillna(0, ["missing_after", "no_token", "no_repay_plan"])
    return out.select("finding", "missing_before", (F.col("missing_before") - F.col("missing_after")).alias("replayed"),
                      "missing_after", "no_token", "no_repay_plan")
