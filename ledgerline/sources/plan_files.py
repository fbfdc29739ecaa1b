"""Plans and findings as files: dated plan snapshots that a later run applies,
SQL patch scripts rendered from a plan, and CSV findings reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.operators.rows import number_rows


def write_plan(plan: DataFrame, path: str, plan_date: str, fmt: str = "json") -> str:
    """Save a plan below ``path`` as the new folder ``plan_date=<date>`` (JSON lines or Parquet).

    A date that is there already is an error: saved plans are never replaced.
    """
    folder = f"{path}/plan_date={plan_date}"
    plan.write.format(fmt).save(folder)
    return folder


def read_plan(spark: SparkSession, path: str, schema: StructType, plan_date: str | None = None,
              fmt: str = "json") -> DataFrame:
    """Reload a saved plan with its schema: the named date, else the newest saved date."""
    df = spark.read.schema(StructType([*schema.fields, StructField("plan_date", StringType())])).format(fmt).load(path)
    if plan_date is None:
        newest = df.agg(F.max("plan_date").alias("d")).first()["d"]
        plan_date = newest
    return df.where(F.col("plan_date") == plan_date).drop("plan_date")


def sql_text(c: Column) -> Column:
    """A value as SQL text: ``'`` and ``\\`` are doubled, numbers stay bare, NULL is ``NULL``."""
    quoted = F.concat(F.lit("'"), F.replace(F.replace(c.cast("string"), F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("''")), F.lit("'"))
    return F.coalesce(F.when(F.typeof(c) == "string", quoted).otherwise(c.cast("string")), F.lit("NULL"))


def update_statements(changes: DataFrame, table: str, key: list, values: dict, guards: dict) -> DataFrame:
    """One guarded ``UPDATE`` per change (column ``statement``).

    ``values`` and ``guards`` map columns of the table to the columns of ``changes`` with the new
    and the old value. As a statement requires the old value, running it twice changes nothing more.
    """
    def equal(column: str, value: str) -> Column:
        return F.concat(F.lit(f"{column}="), sql_text(F.col(value)))

    sets = F.concat_ws(", ", *[equal(c, v) for c, v in values.items()])
    old = [F.when(F.col(v).isNull(), F.lit(f"{c} IS NULL")).otherwise(equal(c, v)) for c, v in guards.items()]
    where = F.concat_ws(" AND ", *[equal(k, k) for k in key], *old)
    return changes.select(F.concat(F.lit(f"UPDATE {table} SET "), sets, F.lit(" WHERE "), where).alias("statement"))


def export_sql_patch(statements: DataFrame, path: str, batch_size: int = 500) -> DataFrame:
    """Write statements in code point order as a script of small transactions to the new folder ``path``.

    Returns each statement with its ``statement_no`` and ``transaction_no``, both from 1. A transaction
    holds ``batch_size`` statements, the last one fewer. The script's files are to be run in order of their names.
    """
    numbered = number_rows(statements, "statement", "statement_no")
    batch = F.floor((F.col("statement_no") - 1) / batch_size)
    numbered = numbered.select("statement_no", (batch + 1).alias("transaction_no"), "statement")
    grouped = numbered.groupBy("transaction_no").agg(F.array_sort(F.collect_list(F.struct("statement_no", "statement"))).alias("all"))
    text = F.array_join(F.transform("all", lambda s: F.concat(s["statement"], F.lit(";"))), "\n")
    script = grouped.select("transaction_no", F.concat(F.lit("START TRANSACTION;\n"), text, F.lit("\nCOMMIT;")).alias("value"))
    script.repartitionByRange("transaction_no").sortWithinPartitions("transaction_no").select("value").write.text(path)
    return numbered


def write_findings(findings: list, path: str, limit: int | None = None) -> DataFrame:
    """Write findings of different kinds to the new folder ``path``, as one CSV under the union of their columns."""
    out = findings[0]
    for f in findings[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    if limit is not None:
        out = out.limit(limit)
    out.write.option("header", "true").csv(path)
    return out
