"""Carrying out plans: saved, counted, applied with guards and journaled.

A run leaves a folder with everything that it planned and did:

* ``plan``: the plan under its date, which a later run can load and apply;
* ``counts``: rows per table and action, the report of a dry run;
* ``journal``: one record per planned change with its outcome and both row images;
* ``table``: the next version of the target, unless it is a dry run.

Targets are never written in place. A change takes effect only where the target
still holds the plan's ``before`` image, so a plan applied twice or too late
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import null_str
from ledgerline.operators.rows import mark_first
from ledgerline.plans.core import EXACT, TEXT, TableSpec, apply_plan, change_journal, same_value
from ledgerline.sources.plan_files import read_plan, write_plan


def _same_key(key: list, left: str, right: str) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(f"{left}{k}").eqNullSafe(F.col(f"{right}{k}"))
    return cond


def value_spec(name: str, key: list, values: dict) -> TableSpec:
    """The part of a table that a repair of single columns touches."""
    return TableSpec(name, tuple(key), {c: EXACT for c in values})


def without_conflicts(target: DataFrame, plan: DataFrame, key: list) -> DataFrame:
    """``plan`` without updates that would give two rows one key.

    A row may only take a key that no other row holds before the plan is applied. If
    several rows would take the same key, the one with the smallest current key does.
    """
    moves = F.lit(False)
    for k in key:
        moves = moves | ~F.col("after")[k].eqNullSafe(F.col(k))
    moves = (F.col("action") == "update") & moves
    new = [F.col("after")[k].alias(f"_n_{k}") for k in key]
    held = target.select(*[F.col(k).alias(f"_h_{k}") for k in key]).distinct()
    free = plan.where(moves).select("*", *new).join(held, _same_key(key, "_n_", "_h_"), "left_anti")
    won = mark_first(free, [f"_n_{k}" for k in key], key, "_wins").where("_wins")
    return plan.where(~moves).unionByName(won.select(*plan.columns))


def value_plan(target: DataFrame, changes: DataFrame, spec: TableSpec, values: dict, action: str = "action") -> DataFrame:
    """A plan that sets single columns of, or deletes, the rows that ``changes`` names by key.

    ``values`` maps target columns to columns of ``changes``; ``action`` is an
    expression that gives ``update``, ``delete``, or anything else for rows to leave alone.
    Where keys change, no two rows get the same one: see :func:`without_conflicts`.
    """
    key, cols = list(spec.key), spec.all_columns
    todo = changes.withColumn("_action", F.expr(action)).where(F.col("_action").isin("update", "delete")).select(
        *[F.col(k).alias(f"_c_{k}") for k in key], "_action", *[F.col(v).alias(f"_v_{t}") for t, v in values.items()])
    rows = target.select(*cols).dropDuplicates(key)
    j = rows.join(todo.dropDuplicates([f"_c_{k}" for k in key]), _same_key(key, "", "_c_"), "inner")
    update = F.col("_action") == "update"
    after = F.struct(*[(F.col(f"_v_{c}").cast(target.schema[c].dataType) if c in values else F.col(c)).alias(c)
                       for c in cols])
    plan = j.select(
        *key, F.lit(spec.name).alias("table_name"), F.col("_action").alias("action"), null_str().alias("reason"),
        F.when(update, F.array(*[F.lit(c) for c in values])).otherwise(F.array().cast("array<string>"))
        .alias("changed_cols"),
        F.struct(*cols).alias("before"), F.when(update, after).alias("after"))
    return without_conflicts(target, plan, key) if set(values) & set(key) else plan


def plan_outcomes(target: DataFrame, plan: DataFrame, spec: TableSpec) -> DataFrame:
    """``plan`` with ``outcome``: ``applied``, or ``skipped`` where the target no longer
    holds the ``before`` image or already has the key to insert."""
    key, cols = list(spec.key), spec.all_columns
    now = target.select(*cols).dropDuplicates(key).select(
        *[F.col(k).alias(f"_n_{k}") for k in key], F.struct(*cols).alias("_now"))
    same = F.col("_now").isNotNull()
    for c in cols:
        cls = spec.columns.get(c, TEXT)
        same = same & same_value(F.col("_now")[c], F.col("before")[c], cls)
    done = F.when(F.col("action") == "insert", F.col("_now").isNull()).otherwise(same)
    j = plan.join(now, _same_key(key, "", "_n_"), "left")
    return j.select(*plan.columns, F.when(done, F.lit("applied")).otherwise(F.lit("skipped")).alias("outcome"))


def carry_out(target: DataFrame, plan: DataFrame, spec: TableSpec, path: str, plan_date: str,
              dry_run: bool = False) -> DataFrame:
    """Save ``plan`` below the new folder ``path``, apply it and write the journal.

    Returns the next version of the table, read from its files; a dry run
    returns the target as it is and marks its journal records with ``would_``.
    """
    spark = target.sparkSession
    write_plan(plan, f"{path}/plan", plan_date, "parquet")
    saved = read_plan(spark, f"{path}/plan", plan.schema, plan_date, "parquet")
    saved.groupBy("table_name", "action").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{path}/counts")
    change_journal(plan_outcomes(target, saved, spec), dry_run).write.parquet(f"{path}/journal")
    if dry_run:
        return target
    apply_plan(target, saved, spec).write.parquet(f"{path}/table")
    return spark.read.schema(target.schema).parquet(f"{path}/table")
