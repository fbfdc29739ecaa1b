"""Hash trees against a plain version on small rows, odd ones included."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import manifest

SCHEMA = "id long, lang string, text string, root int"


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings, level by level."""
    proofs, places = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for proof, place in zip(proofs, places):
            left, right = (leaves[place - 1], "") if place % 2 else ("", leaves[place + 1] if place + 1 < len(leaves) else "")
            proof.append((left, right))
        places = [p // 2 for p in places]
        leaves = [sha(*leaves[k:k + 2]) for k in range(0, len(leaves), 2)]
    return leaves[0], proofs


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("block", [2, 8, 4096])
def test_trees_match_plain_ones(spark, block):
    rows = [(i, ("de", "en", None, "fr", "é")[i % 5 if i < 40 else 1], f"text {i}", 1) for i in range(75)]
    rows += [(7, "only", None, None), (None, "en", "", 2), (None, "en", None, 2), rows[3], rows[3]]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    leaf = manifest.digest_of(F.col("id"), F.col("lang"), F.col("text"))
    found = manifest.with_proofs(table.withColumn("leaf", leaf), "leaf", "lang", "id", block=block)
    got = sorted((r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in found.collect())
    assert set(found.columns) == {"id", "lang", "text", "leaf", "subroot", "root", "proof"}

    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append(((r[0] is not None, r[0] or 0), sha(*map(field, r[:3]))))
    tops = {g: plain_tree([leaf for _, leaf in sorted(leaves)]) for g, leaves in trees.items()}
    order = sorted(tops, key=lambda g: (g is not None, (g or "").encode()))
    root, upper = plain_tree([tops[g][0] for g in order])
    want = [(leaf, tops[g][0], root, tuple(proof + upper[order.index(g)])) for g, leaves in trees.items() for (_, leaf), proof in zip(sorted(leaves), tops[g][1])]
    assert got == sorted(want)


def test_proofs_lead_to_the_root_unless_a_row_changed(spark):
    table = spark.range(300).select("id", F.lit("x").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.with_proofs(table, "leaf", "lang", "id", block=16)
    other = F.when(F.col("id") % 3 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("leaf"))
    checked = found.select("id", (manifest.folded(other, F.col("proof")) == F.col("root")).alias("ok")).collect()
    assert len(checked) == 300 and all(r.ok == (r.id % 3 != 0) for r in checked)


def test_one_row_and_no_row(spark):
    table = spark.createDataFrame([(1, "x", "leaf")], "id long, lang string, leaf string")
    one = manifest.with_proofs(table, "leaf", "lang", "id").first()
    assert (one.subroot, one.root, one.proof) == ("leaf", "leaf", [])
    assert manifest.with_proofs(table.filter("id > 1"), "leaf", "lang", "id").count() == 0
