"""Change plans: compare expected with actual rows, apply the result, journal it.

Every mutation in the library is first a plan DataFrame: one row per target
key with ``action`` (``insert``, ``update``, ``delete``, ``skip``), a
``reason``, the differing columns and the ``before`` / ``after`` row images.
``before`` is both the guard checked at apply time and the undo image.
Plans are computed against one snapshot and applied with joins, so a plan of
any size is applied in one distributed pass, and applying twice is a no-op.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import blank_to_null

# Column classes used by canonical comparison.
JSON = "json"
DATE = "date"
NUMBER = "number"
TEXT = "text"
EXACT = "exact"


@dataclass(frozen=True)
class TableSpec:
    """A target table: key columns, compared columns and their comparison classes."""

    name: str
    key: tuple
    columns: dict = field(default_factory=dict)

    @property
    def compared(self) -> list:
        return [c for c in self.columns if c not in self.key]

    @property
    def all_columns(self) -> list:
        return list(self.key) + self.compared


def canonical(c: Column, cls: str) -> Column:
    """The value two sides are compared on, by column class.

    JSON is key-sorted and compact (invalid JSON stays as trimmed text); dates
    compare as ``yyyy-MM-dd``; numbers as integers with NULL distinct from 0;
    text is trimmed with blank equal to NULL; ``exact`` text is left alone.
    """
    if cls == JSON:
        t = F.trim(c.cast("string"))
        return F.coalesce(F.to_json(F.try_parse_json(t)), blank_to_null(t))
    if cls == DATE:
        return F.substring(c.cast("string"), 1, 10)
    if cls == NUMBER:
        return c.try_cast("long")
    if cls == EXACT:
        return c.cast("string")
    return blank_to_null(c.cast("string"))


def same_value(left: Column, right: Column, cls: str) -> Column:
    """Whether two values are equal as :func:`canonical` values. Equal text is not parsed."""
    same = canonical(left, cls).eqNullSafe(canonical(right, cls))
    if cls != JSON:
        return same
    return F.when(left.cast("string").eqNullSafe(right.cast("string")), F.lit(True)).otherwise(same)


def differing_columns(left: str, right: str, spec: TableSpec, cols: list | None = None) -> Column:
    """Sorted names of compared columns whose canonical values differ (NULL-safe)."""
    cols = cols or spec.compared
    flags = [
        F.when(~same_value(F.col(f"{left}.{c}"), F.col(f"{right}.{c}"), spec.columns[c]), F.lit(c))
        for c in cols
    ]
    return F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))


def _image(alias: str, cols: list) -> Column:
    return F.struct(*[F.col(f"{alias}.{c}").alias(c) for c in cols])


def reconcile_plan(expected: DataFrame, actual: DataFrame, spec: TableSpec) -> DataFrame:
    """Per expected row: ``insert`` when the key is absent, ``update`` with the
    differing columns when any canonical value differs; equal rows give no
    plan row. Extra target rows are never touched.

    Rows of ``actual`` with the same key are copies, so any one of them serves.
    """
    key = list(spec.key)
    cols = spec.all_columns
    exp = expected.select(*cols).alias("e")
    act = actual.select(*cols).dropDuplicates(key).alias("a")
    cond = [F.col(f"e.{k}") == F.col(f"a.{k}") for k in key]
    j = exp.join(act, cond, "left")
    present = F.col(f"a.{key[0]}").isNotNull()
    for k in key[1:]:
        present = present | F.col(f"a.{k}").isNotNull()
    changed = F.when(present, differing_columns("e", "a", spec)).otherwise(F.array().cast("array<string>"))
    # Rows to plan are exploded, not filtered, so that each pair of rows is compared once.
    planned = F.filter(F.array(changed), lambda c: ~present | (F.size(c) > 0))
    return j.select(
        *[F.col(f"e.{k}").alias(k) for k in key],
        F.lit(spec.name).alias("table_name"),
        F.when(present, F.lit("update")).otherwise(F.lit("insert")).alias("action"),
        F.when(present, F.lit("differs")).otherwise(F.lit("absent")).alias("reason"),
        F.explode(planned).alias("changed_cols"),
        F.when(present, _image("a", cols)).alias("before"),
        _image("e", cols).alias("after"),
    )


def apply_plan(target: DataFrame, plan: DataFrame, spec: TableSpec) -> DataFrame:
    """The target after applying ``plan``: inserts, guarded updates, deletes.

    An update or delete takes effect only where the target row still equals the
    plan's ``before`` image (canonically); otherwise the row is left as it is.
    Rows without a plan entry are kept unchanged, including extras and copies.
    """
    key = list(spec.key)
    cols = spec.all_columns
    p = plan.where(F.col("action").isin("update", "delete", "insert")).select(
        *[F.col(k).alias(f"_p_{k}") for k in key], "action", "before", "after")
    t = target.alias("t")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"_p_{k}")) for k in key]
    j = t.join(p.where(F.col("action") != "insert"), cond, "left")
    guard = F.lit(True)
    for c in cols:
        cls = spec.columns.get(c, TEXT)
        guard = guard & same_value(F.col(f"t.{c}"), F.col("before")[c], cls)
    # A column of its own, so that the guard is evaluated once a row and not once a column.
    j = j.withColumn("_hit", F.col("action").isNotNull() & guard)
    hit = F.col("_hit")
    kept = j.where(~((F.col("action") == "delete") & hit) | F.col("action").isNull())
    out_cols = []
    for c in target.columns:
        if c in cols:
            out_cols.append(F.when(hit & (F.col("action") == "update"), F.col("after")[c].cast(target.schema[c].dataType))
                            .otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out_cols.append(F.col(f"t.{c}").alias(c))
    updated = kept.select(*out_cols)
    inserts = p.where(F.col("action") == "insert")
    existing = target.select(*key)
    inserts = inserts.join(existing, [F.col(f"_p_{k}").eqNullSafe(existing[k]) for k in key], "left_anti")
    schema = target.schema
    ins_cols = []
    for f in schema.fields:
        if f.name in cols:
            ins_cols.append(F.col("after")[f.name].cast(f.dataType).alias(f.name))
        else:
            ins_cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return updated.unionByName(inserts.select(*ins_cols))


def change_journal(plan: DataFrame, dry_run: bool = False, run_ts: str | None = None) -> DataFrame:
    """One record per planned change: key, action (``would_`` prefix on dry runs),
    changed columns and the before / after images as JSON; with its ``outcome`` if
    the plan has that column."""
    key_cols = [c for c in plan.columns
                if c not in ("table_name", "action", "reason", "changed_cols", "before", "after", "outcome")]
    action = F.concat(F.lit("would_"), F.col("action")) if dry_run else F.col("action")
    return plan.select(
        F.lit(run_ts).cast("string").alias("ts") if run_ts else F.current_timestamp().cast("string").alias("ts"),
        F.col("table_name"),
        action.alias("action"),
        F.col("reason"),
        F.to_json(F.struct(*key_cols)).alias("key"),
        F.array_join(F.col("changed_cols"), ",").alias("changed_cols"),
        F.to_json(F.col("before"), {"ignoreNullFields": "false"}).alias("before_json"),
        F.to_json(F.col("after"), {"ignoreNullFields": "false"}).alias("after_json"),
        *(["outcome"] if "outcome" in plan.columns else []),
    )


def plan_summary(plans: list[DataFrame]) -> DataFrame:
    """Counts per table, action and changed column; ``changed_col`` '' counts whole rows."""
    rows = None
    for p in plans:
        base = p.select("table_name", "action", F.col("changed_cols"))
        whole = base.select("table_name", "action", F.lit("").alias("changed_col"))
        per_col = base.select("table_name", "action", F.explode("changed_cols").alias("changed_col"))
        both = whole.unionByName(per_col)
        rows = both if rows is None else rows.unionByName(both)
    return rows.groupBy("table_name", "action", "changed_col").agg(F.count(F.lit(1)).alias("rows"))


def prune_false_diffs(plan: DataFrame, spec: TableSpec) -> DataFrame:
    """Re-check a saved plan's updates with canonical comparison and drop those
    whose differences vanish (for example a date written as text); other
    actions pass through unchanged."""
    cols = spec.compared
    flags = [
        F.when(~same_value(F.col("before")[c], F.col("after")[c], spec.columns[c]), F.lit(c))
        for c in cols
    ]
    recheck = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    upd = plan.where(F.col("action") == "update").withColumn("changed_cols", recheck) \
        .where(F.size("changed_cols") > 0)
    return plan.where(F.col("action") != "update").unionByName(upd)


def field_diff(expected: DataFrame, actual: DataFrame, key: list, cols: dict) -> DataFrame:
    """Long-form ``(key…, column_name, expected, actual)`` for matched rows.

    Strict: numbers compare numerically, text exactly (``''`` differs from NULL).
    """
    e = expected.select(*key, *cols.keys()).alias("e")
    a = actual.select(*key, *cols.keys()).dropDuplicates(key).alias("a")
    j = e.join(a, [F.col(f"e.{k}") == F.col(f"a.{k}") for k in key], "inner")
    cells = []
    for c, cls in cols.items():
        ev, av = F.col(f"e.{c}"), F.col(f"a.{c}")
        if cls == NUMBER:
            same = ev.try_cast("long").eqNullSafe(av.try_cast("long"))
        else:
            same = ev.cast("string").eqNullSafe(av.cast("string"))
        cells.append(F.when(~same, F.struct(F.lit(c).alias("column_name"),
                                            ev.cast("string").alias("expected"),
                                            av.cast("string").alias("actual"))))
    exploded = j.select(*[F.col(f"e.{k}").alias(k) for k in key],
                        F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("d"))
    return exploded.select(*key, "d.column_name", "d.expected", "d.actual")


def apply_field_diffs(target: DataFrame, diffs: DataFrame, key: list) -> DataFrame:
    """Write expected values into listed cells where the cell still holds the
    recorded actual value; returns the patched target plus an ``outcome`` per diff
    via ``field_diff_outcomes``."""
    grouped = diffs.groupBy(*key).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", F.struct("expected", "actual")))).alias("_cells"))
    t = target.join(grouped, on=key, how="left")
    out = []
    for f in target.schema.fields:
        c = f.name
        cell = F.col("_cells")[c]
        still = F.col(c).cast("string").eqNullSafe(cell["actual"])
        patch = F.when(F.col("_cells").isNotNull() & F.map_contains_key("_cells", c) & still,
                       cell["expected"].try_cast(f.dataType)).otherwise(F.col(c))
        out.append(patch.alias(c) if c not in key else F.col(c))
    return t.select(*out)


def field_diff_outcomes(target: DataFrame, diffs: DataFrame, key: list) -> DataFrame:
    """Per diff: ``applied`` when the cell still held the recorded value, else
    ``stale``; ``missing`` when the row is gone."""
    cols = [f.name for f in target.schema.fields if f.name not in key]
    t = target.select(*key, F.map_from_arrays(
        F.array(*[F.lit(c) for c in cols]),
        F.array(*[F.col(c).cast("string") for c in cols])).alias("_vals")).dropDuplicates(key)
    j = diffs.join(t, on=key, how="left")
    current = F.col("_vals")[F.col("column_name")]
    outcome = (F.when(F.col("_vals").isNull(), F.lit("missing"))
               .when(current.eqNullSafe(F.col("actual")), F.lit("applied"))
               .otherwise(F.lit("stale")))
    return j.select(*key, "column_name", "expected", "actual", outcome.alias("outcome"))
