"""Repair journals as text logs: render plans into the journal layouts, parse
sharded journal files of several layouts into one table, and merge shards.

Journal lines are CSV fields, optionally behind a tag (``DELETE_AUDIT``,
``REPAIR_AUDIT``, ``REPAIR``, ``ROW_DELETED``, ``ROW_MODIFIED``); files may
carry header lines. The last field of a layout takes the rest of the line, so
a result text or an unquoted JSON row image with commas stays whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.rows import dedupe_ordered

# Journal layouts: tag and field names in line order.
LAYOUTS = {
    "rekey": ("DELETE_AUDIT", ["ts", "action", "table", "old_application_no", "new_application_no",
                               "old_loan_no", "new_loan_no", "app_id"]),
    "repair": ("REPAIR_AUDIT", ["ts", "action", "wrong_loan_no", "correct_loan_no", "legacy_loan_no",
                                "application_no", "app_id", "result"]),
    "relink": ("REPAIR", ["ts", "action", "loan_no", "bad_application_no", "good_application_no",
                          "market_no", "app_id", "result"]),
    "deleted": ("ROW_DELETED", ["ts", "action", "loan_no", "application_no", "row_json"]),
    "modified": ("ROW_MODIFIED", ["ts", "action", "old_loan_no", "new_loan_no", "before_json", "after_json"]),
}
TAG_PATTERN = r"^(DELETE_AUDIT|REPAIR_AUDIT|REPAIR|ROW_DELETED|ROW_MODIFIED)\s+"

# Columns of the parsed journal table (every layout maps into them).
PLACE_COLUMNS = ["source_file", "line_no", "line_id"]
JOURNAL_COLUMNS = [*PLACE_COLUMNS, "layout", "ts", "action", "table", "loan_no", "old_loan_no", "new_loan_no",
                   "wrong_loan_no", "correct_loan_no", "legacy_loan_no", "application_no", "old_application_no",
                   "new_application_no", "bad_application_no", "good_application_no", "market_no", "app_id",
                   "result", "row_json", "before_json", "after_json"]

# File-name families of sharded journals, by name prefix.
FAMILIES = [
    ("repair_loan_status20", r"^repair_loan_status20"),
    ("repair_dup_loan_no", r"^repair_dup_loan_no"),
    ("repair_loan_no_core_sn", r"^repair_loan_no_core_sn"),
    ("repair_loan_plan", r"^repair_loan_plan\.csv$"),
    ("backfill_delete_audit", r"^backfill_delete_audit"),
    ("repair_drop_wrong_app_no", r"^repair_drop_wrong_app_no"),
    ("repair_loan_app_no_market", r"^repair_loan_app_no_market"),
    ("repair_loan_audit", r"^repair_loan_audit"),
]


def _csv_field(c: Column) -> Column:
    """A CSV field: quoted (with doubled quotes) when it holds a comma or a quote."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.contains(",") | s.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.regexp_replace(s, '"', '""'), F.lit('"'))).otherwise(s)


def render_journal(df: DataFrame, layout: str, tagged: bool = True) -> DataFrame:
    """Journal lines (column ``value``) for rows carrying the layout's fields.

    JSON row images (the trailing fields of ``deleted`` and ``modified``) are
    written unquoted, as the journals store them.
    """
    tag, fields = LAYOUTS[layout]
    parts = []
    for f in fields:
        c = F.col(f) if f in df.columns else F.lit(None)
        parts.append(F.coalesce(c.cast("string"), F.lit("")) if f.endswith("_json") else _csv_field(c))
    line = F.concat_ws(",", *parts)
    if tagged:
        line = F.concat(F.lit(tag + " "), line)
    return df.select(line.alias("value"))


def header_line(layout: str) -> str:
    return ",".join(LAYOUTS[layout][1])


def _unquote(c: Column) -> Column:
    t = F.trim(c)
    inner = F.regexp_extract(t, r'^"(.*)"$', 1)
    return F.when(t.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(t)


def _fields(body: Column, layout: str) -> dict:
    """Field columns of a line without its tag. Row images are JSON objects at the end
    of the line, with a comma between them; one that is cut off is NULL."""
    fields = LAYOUTS[layout][1]
    images = [f for f in fields if f.endswith("_json")]
    plain = fields[:len(fields) - len(images)]
    parts = F.split(body, ",", len(plain) + bool(images))
    found = {f: F.get(parts, F.lit(i)) for i, f in enumerate(plain)}
    pattern = "^" + r",\s*".join([r"(\{.*\})"] * len(images)) + "$"
    return found | {f: F.nullif(F.regexp_extract(F.get(parts, F.lit(len(plain))), pattern, k), F.lit(""))
                    for k, f in enumerate(images, 1)}


def parse_journal(lines: DataFrame, layout: str) -> DataFrame:
    """Parse ``value`` lines of one layout; headers, empty and cut-off lines drop out.

    ``loan_no`` and ``application_no`` are always the numbers that the loan has after
    the recorded change, or had before it if the record names no new one.
    """
    body = F.regexp_replace(F.trim(F.col("value")), TAG_PATTERN, "")
    fields = _fields(F.col("_body"), layout)
    l_ = lines.select(*PLACE_COLUMNS, body.alias("_body"))
    l_ = l_.where(~F.col("_body").startswith("ts,") & fields[LAYOUTS[layout][1][-1]].isNotNull())
    cols = {f: F.nullif(F.trim(c) if f.endswith("_json") else _unquote(c), F.lit("")) for f, c in fields.items()}
    after = {
        "rekey": ("new_loan_no", "old_loan_no", "new_application_no", "old_application_no"),
        "repair": ("correct_loan_no", "wrong_loan_no", "application_no", "application_no"),
        "relink": ("loan_no", "loan_no", "good_application_no", "bad_application_no"),
        "deleted": ("loan_no", "loan_no", "application_no", "application_no"),
        "modified": ("new_loan_no", "old_loan_no", None, None),
    }[layout]
    held = (F.coalesce(*(F.nullif(F.get_json_object(cols[c], "$.application_no"), F.lit("")) for c in ("after_json", "before_json")))
            if layout == "modified" else F.coalesce(cols[after[2]], cols[after[3]]))
    cols |= {"loan_no": F.coalesce(cols[after[0]], cols[after[1]]), "application_no": held, "layout": F.lit(layout)}
    return l_.select(*PLACE_COLUMNS, *[cols.get(c, F.lit(None).cast("string")).alias(c) for c in JOURNAL_COLUMNS if c not in PLACE_COLUMNS])


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """Text lines of journal files with the name of the file each came from.

    A part file written by Spark takes the name of its folder, which is the
    journal's logical file name. Text files do not number their lines.
    """
    df = spark.read.text(paths if isinstance(paths, list) else [paths])
    name = F.col("_metadata.file_name")
    parent = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    logical = F.when(name.startswith("part-"), parent).otherwise(name)
    return df.select("value", logical.alias("source_file"), F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("long").alias("line_id"))


def stored_lines(table: DataFrame) -> DataFrame:
    """Lines of journals that are kept as a table of ``file_name``, ``line_no``, ``line_id`` and ``line``."""
    return table.select(F.col("line").alias("value"), F.col("file_name").alias("source_file"), "line_no", "line_id")


def layout_of_line() -> Column:
    """The layout a tagged line belongs to (untagged lines give NULL)."""
    v = F.trim(F.col("value"))
    return (F.when(v.startswith("DELETE_AUDIT "), F.lit("rekey"))
            .when(v.startswith("REPAIR_AUDIT "), F.lit("repair"))
            .when(v.startswith("REPAIR "), F.lit("relink"))
            .when(v.startswith("ROW_DELETED "), F.lit("deleted"))
            .when(v.startswith("ROW_MODIFIED "), F.lit("modified")))


def layout_of_file(name: Column) -> Column:
    """The layout of untagged lines, by the file they lie in."""
    by_family = {"backfill_delete_audit": "rekey", "repair_loan_audit": "rekey", "repair_loan_status20": "repair",
                 "repair_loan_app_no_market": "relink", "repair_dup_loan_no": "relink"}
    out = F.lit(None).cast("string")
    for family, layout in by_family.items():
        out = F.when(family_of(name) == family, F.lit(layout)).otherwise(out)
    return F.when(kind_of(name).isin("deleted", "modified"), kind_of(name)).otherwise(out)


def ingest_audit_logs(lines: DataFrame, default_layout: str | None = None) -> DataFrame:
    """One table of recorded changes from journal lines of any of the layouts.

    ``lines`` come from :func:`read_lines` or :func:`stored_lines`. A tagged line
    names its layout; others take that of their file, else ``default_layout``.
    """
    layout = F.coalesce(layout_of_line(), layout_of_file(F.col("source_file")), F.lit(default_layout))
    tagged = lines.withColumn("_layout", layout)
    out = None
    for name in LAYOUTS:
        part = parse_journal(tagged.where(F.col("_layout") == name), name)
        out = part if out is None else out.unionByName(part)
    return out


def latest_record(journal: DataFrame, key: str, first: bool = False) -> DataFrame:
    """The last (or first) record per ``key``: by time as text, then file, line number and line id."""
    order = [F.coalesce("ts", F.lit("")), "source_file", "line_no", "line_id"]
    return dedupe_ordered(journal, key, order, keep="first" if first else "last")


def family_of(name: Column) -> Column:
    out = F.lit(None).cast("string")
    for fam, pat in reversed(FAMILIES):
        out = F.when(name.rlike(pat), F.lit(fam)).otherwise(out)
    return out


def kind_of(name: Column) -> Column:
    return (F.when(name.endswith(".deleted.csv"), F.lit("deleted"))
            .when(name.endswith(".modified.csv"), F.lit("modified"))
            .when(name.endswith(".csv"), F.lit("main")))


def merge_audit_shards(lines: DataFrame, out_path: str) -> DataFrame:
    """Merge the lines of sharded journals into one journal per family and kind.

    Headers and empty lines are dropped, and of lines that are equal but for white
    space at their ends one stays. The journals are written to the new folder ``out_path``, one folder
    each, in order of time. Returns lines kept and repeats removed per journal.
    """
    t = lines.select(family_of(F.col("source_file")).alias("family"), kind_of(F.col("source_file")).alias("kind"),
                     F.trim("value").alias("line"))
    t = t.where(F.col("family").isNotNull() & F.col("kind").isNotNull() & (F.length("line") > 0)
                & ~F.col("line").startswith("ts,") & ~F.col("line").startswith("wrong_loan_no,"))
    counted = t.groupBy("family", "kind", "line").agg(F.count(F.lit(1)).alias("copies"))
    counted.write.parquet(f"{out_path}/lines")
    saved = lines.sparkSession.read.schema(counted.schema).parquet(f"{out_path}/lines")
    order = ["family", "kind", F.regexp_replace("line", TAG_PATTERN, "")]
    saved.repartitionByRange(*order).sortWithinPartitions(*order).select("family", "kind", "line") \
        .write.partitionBy("family", "kind").text(f"{out_path}/journals")
    return saved.groupBy("family", "kind").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("copies") - 1).cast("long").alias("duplicates_removed"))
