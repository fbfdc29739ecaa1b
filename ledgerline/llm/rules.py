"""Quality rules with a verdict per host.

Every text is measured once with built-in column functions. Texts that are too
short or too repetitive fail on their own. The share of failures per host is
then shrunk towards the share over all hosts by a beta prior fitted to the hosts,
and the hosts whose shrunk share is too high lose their other documents as well.
A host with few documents stays near the overall share, however they fare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SEPARATORS, staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_HOST_FAILURES = 0.5
#: The prior weighs at least as much as this many documents.
LEAST_PRIOR = 10.0
WINDOW = 3

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(text: Column) -> Column:
    """The words of a text; none for a null or blank one."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(SEPARATORS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))


def measured(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of the five measures.

    Repeated windows are found by sorting: each window becomes one number, its
    hash with the lowest bits replaced by its position, so that equal windows
    are neighbours and differ only within those bits (``mask``).
    """
    words, mask, keys, places, lines = (f"{name}_{x}" for x in ("words", "mask", "keys", "places", "lines"))
    t = F.coalesce(F.col(text), F.lit(""))
    n = F.size(words)

    def key(i: Column) -> Column:
        h = F.xxhash64(*(F.get(F.col(words), i + k) for k in range(WINDOW)))
        return F.shiftrightunsigned(h, 1).bitwiseAND(F.bitwise_not(F.col(mask))).bitwiseOR(i.cast("long"))

    def repeated(v: Column, k: Column) -> Column:
        return F.least(v.bitwiseXOR(F.get(F.col(keys), k + 1)), v.bitwiseXOR(F.get(F.col(keys), k - 1))) <= F.col(mask)

    def reach(p: Column, k: Column) -> Column:
        return F.least(F.lit(WINDOW).cast("long"), F.get(F.col(places), k + 1) - p)

    step = docs.withColumn(words, _words(F.col(text)))
    step = step.withColumn(mask, F.pow(F.lit(2), F.ceil(F.log2(n + 1))).cast("long") - 1)
    step = step.withColumn(keys, F.when(n >= WINDOW, F.sort_array(F.transform(F.sequence(F.lit(0), n - WINDOW), key))).otherwise(F.array().cast("array<bigint>")))
    step = step.withColumn(places, F.sort_array(F.transform(F.filter(keys, repeated), lambda v: v.bitwiseAND(F.col(mask)))))
    step = step.withColumn(lines, F.filter(F.split(t, "\n"), lambda line: F.btrim(line, F.lit(SEPARATORS)) != ""))
    measures = F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.aggregate(F.transform(F.col(places), reach), F.lit(0).cast("long"), lambda a, x: a + x).alias("n_repeat_words"))
    return step.withColumn(name, measures).drop(words, mask, keys, places, lines)


def base_failed(measures: Column) -> Column:
    """Whether a text is too short or too repetitive, by its measures."""
    too_few = measures["n_words"] < MIN_WORDS
    return too_few | (measures["n_repeat_words"] * 100 > measures["n_words"] * MAX_REPEATED_PERCENT)


def rejected_hosts(failures: DataFrame, host: str = "host", failed: str = "failed", max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Hosts whose shrunk failure rate exceeds ``max_failures``: host, documents, rate.

    The beta prior has the mean of all documents and a weight fitted to how much
    hosts differ beyond chance (method of moments), ``LEAST_PRIOR`` documents at least,
    and, if hosts do not differ, outweighs any host. Documents without a host take no part.
    """
    per_host = staged(failures.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col(failed).cast("long")).alias("k")), "host-failures")
    total = per_host.agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.count("*").alias("hosts"), F.sum(F.col("n") * F.col("n")).alias("squares")).first()
    if not total.n:
        return per_host.select("host", "n", F.lit(0.0).alias("rate")).limit(0)
    mean = total.k / total.n
    between = per_host.agg(F.sum(F.col("n") * F.pow(F.col("k") / F.col("n") - mean, 2)).alias("s")).first().s
    chance = mean * (1 - mean)
    spread = (between - (total.hosts - 1) * chance) / max(total.n - total.squares / total.n, 1)
    weight = max(chance / spread - 1, LEAST_PRIOR) if spread > 0 else max(float(total.n), LEAST_PRIOR)
    rate = (F.col("k") + mean * weight) / (F.col("n") + weight)
    return per_host.select("host", "n", rate.alias("rate")).filter(F.col("rate") > max_failures)


def verdicts(docs: DataFrame, text: str = "text", host: str = "source", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name``: the measures, ``base_failed`` and ``kept``.

    A null text counts as empty and fails. A document without a host is judged
    on its own. Repeated rows stay repeated.
    """
    rows = staged(measured(docs, text, name), "quality-measures")
    rows = rows.withColumn(name, F.col(name).withField("base_failed", base_failed(F.col(name))))
    bad = rejected_hosts(rows.select(F.col(host).alias("host"), F.col(name)["base_failed"].alias("failed")))
    flag = f"{name}_host"
    bad = staged(bad.select(F.col("host").alias(flag)), "rejected-hosts")
    joined = rows.join(bad, rows[host] == bad[flag], "left")
    return joined.withColumn(name, F.col(name).withField("kept", ~F.col(name)["base_failed"] & F.col(flag).isNull())).drop(flag)
