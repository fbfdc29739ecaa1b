"""WARC archives: writing records with revisits, and reading them back in parallel.

A payload may itself hold the words that open a record, so a reader that starts in
the middle of a file cannot trust them. Every opening is therefore only a
candidate. Each one names its successor: the place where, by its stated length,
the next record must open. Following these from the start of a file reaches
all true records and nothing else. The walk is done in two steps: inside each block of
a file by the task that holds it, and from block to block by pointer jumping,
which doubles the length of every jump in each round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

OPENING = "WARC/1.1\r\n"
GAP = "\r\n\r\n"
DATE = "2000-01-01T00:00:00Z"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAME = "urn:x-record:"

PLACE = ["file", "block", "row"]


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest of text or bytes in base 32, as archives write it."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, key: str, url: str, payload: str, min_revisit_bytes: int = 0, date: str = DATE) -> DataFrame:
    """One archive record per row, as text in the column ``value``.

    Of rows with equal payloads of at least ``min_revisit_bytes``, those with the
    largest key are responses; the others revisit them and carry no payload. A null payload is
    empty, a null URL is left out, white space in a URL is escaped.
    """
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    shared = rows.filter(F.col("size") >= min_revisit_bytes).groupBy("digest").agg(F.max("key").alias("original"), F.count("*").alias("n")).filter("n > 1")
    shared = staged(shared.select(F.col("digest").alias("shared"), "original"), "shared-payloads")
    rows = rows.join(shared, F.col("digest") == F.col("shared"), "left")
    revisit = F.col("shared").isNotNull() & ~F.col("key").eqNullSafe(F.col("original"))
    name = lambda c: F.concat(F.lit(f"<{NAME}"), F.coalesce(F.url_encode(F.col(c).cast("string")), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(GAP))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    header = F.concat_ws(
        "\r\n",
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), name("key")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("original"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    return rows.select(F.concat(F.lit(OPENING), header, F.lit(GAP), block).alias("value"))


def write_archive(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write ``pages`` as uncompressed WARC files, one per task, into the new folder ``path``."""
    records(pages, key, url, payload, min_revisit_bytes).write.option("lineSep", GAP).text(path)


def _field(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """What follows each candidate opening, up to the next one, with its place in the files.

    Places depend on how the files are split, which may differ in each scan, so they are written down once.
    """
    lines = spark.read.option("lineSep", OPENING).text(path)
    placed = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
    return staged(placed, "archive-pieces", compression="zstd")


def _candidates(pieces: DataFrame) -> DataFrame:
    """Offset (``at``) and successor (``next``) of every candidate; pieces before the first opening have none."""
    head = F.substring_index("value", GAP, 1)
    step = len(OPENING)
    sizes = pieces.select(*PLACE, F.octet_length("value").alias("size"), (F.octet_length(head) + 2 * len(GAP) + _field(head, "Content-Length").try_cast("long")).alias("length"))
    sizes = staged(sizes, "archive-openings")
    within = F.sum(F.col("size") + step).over(Window.partitionBy("file", "block").orderBy("row")) - F.col("size") - step
    blocks = sizes.groupBy("file", "block").agg(F.sum(F.col("size") + step).alias("total"))
    start = F.sum("total").over(Window.partitionBy("file").orderBy("block")) - F.col("total")
    starts = staged(blocks.select("file", "block", start.alias("start")), "archive-blocks")
    placed = sizes.withColumn("within", within).join(starts, ["file", "block"])
    at = F.col("start") + F.col("within") - step
    return placed.select(*PLACE, at.alias("at"), (at + step + F.col("length")).alias("next"))


def _leave(block: pd.DataFrame) -> pd.DataFrame:
    """For every candidate of a block, where the walk from it leaves the block."""
    block = block.sort_values("at", ignore_index=True)
    at, ahead = block["at"].to_numpy(), block["next"].fillna(-1).to_numpy(np.int64)
    to = np.searchsorted(at, ahead)
    inside = (ahead > at) & (to < len(at)) & (at[np.minimum(to, len(at) - 1)] == ahead)
    leaves = ahead.copy()
    for k in np.flatnonzero(inside)[::-1]:
        leaves[k] = leaves[to[k]]
    return block[["file", "at"]].assign(leaves=leaves)


def _owners(block: pd.DataFrame) -> pd.DataFrame:
    """For every piece of a block the true record it belongs to, walking from the block's entry; -1 before the entry."""
    block = block.sort_values("at", ignore_index=True)
    at, ahead = block["at"].to_numpy(), block["next"].fillna(-1).to_numpy(np.int64)
    owner = np.full(len(at), -1)
    entries = np.flatnonzero(block["entry"].to_numpy())
    k = int(entries[0]) if len(entries) else len(at)
    while k < len(at):
        to = int(np.searchsorted(at, ahead[k])) if ahead[k] > at[k] else len(at)
        owner[k:to] = at[k]
        if to < len(at) and at[to] != ahead[k]:
            break
        k = to
    return block[[*PLACE, "at"]].assign(owner=owner)


def _entries(candidates: DataFrame) -> DataFrame:
    """Where the chain from each file's start enters its blocks."""
    jumps = staged(candidates.groupBy("file", "block").applyInPandas(_leave, "file string, at long, leaves long"), "archive-jumps")
    found = staged(candidates.filter(F.col("at") == 0).select("file", "at"), "archive-entries")
    known = 0
    while (count := found.count()) > known:
        known = count
        landed = found.join(jumps, ["file", "at"]).select("file", F.col("leaves").alias("at")).join(jumps, ["file", "at"], "left_semi")
        found = staged(found.union(landed).distinct(), "archive-entries")
        after = jumps.select("file", F.col("at").alias("leaves"), F.col("leaves").alias("further"))
        jumps = staged(jumps.join(after, ["file", "leaves"], "left").select("file", "at", F.coalesce("further", "leaves").alias("leaves")), "archive-jumps")
    return found


def _split_records(candidates: DataFrame) -> DataFrame:
    """Pieces that are not a whole record of their own, with the record that each belongs to."""
    entries = _entries(candidates).withColumn("entry", F.lit(True))
    marked = candidates.filter(F.col("at") >= 0).join(entries, ["file", "at"], "left").withColumn("entry", F.coalesce("entry", F.lit(False)))
    owned = staged(marked.select(*PLACE, "at", "next", "entry").groupBy("file", "block").applyInPandas(_owners, "file string, block long, row long, at long, owner long"), "archive-owners")
    last = owned.groupBy("file", "block").agg(F.max("owner").alias("last"))
    carried = F.max("last").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    carried = staged(last.select("file", "block", carried.alias("carried")), "archive-carried")
    owned = owned.join(carried, ["file", "block"]).withColumn("owner", F.when(F.col("owner") < 0, F.coalesce("carried", F.lit(-1))).otherwise(F.col("owner")))
    strangers = owned.filter(F.col("owner") != F.col("at"))
    broken = strangers.select("file", "owner").distinct()
    heads = owned.filter(F.col("owner") == F.col("at")).join(staged(broken, "archive-broken"), ["file", "owner"], "left_semi")
    return staged(strangers.union(heads.select(*strangers.columns)).select(*PLACE, "at", "owner"), "archive-split")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The true records of the WARC files at ``path``.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``, ``digest``
    (as stated), ``payload`` (bytes; of a revisit null) and ``payload_bytes``
    (of a revisit as stated). Openings inside payloads are not records. What
    follows a record with a wrong length is not reached.
    """
    pieces = _pieces(spark, path)
    split = _split_records(_candidates(pieces))
    whole = pieces.filter(F.col("value") != "").join(split, PLACE, "left_anti").select("value")
    parts = pieces.join(split.filter(F.col("owner") >= 0), PLACE).groupBy("file", "owner").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("parts"))
    joined = parts.select(F.array_join(F.transform("parts", lambda p: p["value"]), OPENING).alias("value"))
    head = F.substring_index("value", GAP, 1)
    rows = whole.union(joined).withColumn("head", head).withColumn("body", F.substring(F.col("value").cast("binary"), F.octet_length(head) + 1 + len(GAP), _field(head, "Content-Length").cast("int")))
    http = F.substring_index(F.col("body").cast("string"), GAP, 1)
    name = lambda field: F.url_decode(F.regexp_extract(_field(F.col("head"), field), f"<{NAME}([^>]*)>", 1))
    kind = _field(F.col("head"), "WARC-Type")
    rows = rows.withColumn("http", http).withColumn("payload", F.when(kind == "response", F.substring(F.col("body"), F.octet_length("http") + 1 + len(GAP), F.octet_length("body"))))
    return rows.select(
        name("WARC-Record-ID").alias("record_id"), kind.alias("record_type"), _field(F.col("head"), "WARC-Target-URI").alias("url"), name("WARC-Refers-To").alias("refers_to"),
        F.regexp_extract(_field(F.col("head"), "WARC-Payload-Digest"), "sha1:(.*)", 1).alias("digest"), "payload",
        F.coalesce(F.octet_length("payload").cast("long"), _field(F.col("http"), "Content-Length").cast("long")).alias("payload_bytes"))
