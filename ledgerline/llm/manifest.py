"""Merkle trees over a corpus, with a proof for every row.

Rows form one hash tree per group (say, language), whose roots form a tree in turn.
A tree is computed by time-forward processing: nodes have labels that are smaller than
their parents' labels, and a priority queue ordered by label delivers the digests of
children to their parent. A sweep in the opposite order then delivers to each node the part of
the proof that lies above it.

A tree of any size is cut into blocks of ``BLOCK`` neighbouring nodes. The queue
of a block fits into memory; between blocks, Spark's shuffle, which sorts on disk, is the queue.
The top nodes of the blocks are the nodes of the next tier, so three tiers
reach over more than ten billion rows.
"""

from __future__ import annotations

import hashlib
import heapq
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.llm.common import staged

#: Nodes of a tree that one task works on at a time; a power of two.
BLOCK = 1 << 12
#: What a proof adds to a digest at one level: the siblings to its left and right, or nothing.
STEP = "struct<left: string, right: string>"
Step = tuple[str, str]


def digest_of(*fields: Column) -> Column:
    """SHA-256 of a row's fields as lowercase hex text.

    A field counts as the number of its UTF-8 bytes, a colon and its value, a null as
    a hyphen, so that no two different rows give the same input.
    """
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof from the row up to the root, as one text."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def climb(digests: list[str], height: int) -> dict[int, list[str]]:
    """Each inner node's label with the digests that it received, in order of label; the last one is the top.

    The node at a level and place has the label ``level * len(digests) + place``.
    """
    width = len(digests)
    queue = [(width + place // 2, place, digest) for place, digest in enumerate(digests)] if height else []
    received: dict[int, list[str]] = {}
    while queue:
        label = queue[0][0]
        below = received[label] = []
        while queue and queue[0][0] == label:
            below.append(heapq.heappop(queue)[2])
        level, place = divmod(label, width)
        if level < height:
            heapq.heappush(queue, ((level + 1) * width + place // 2, place, hashed(below)))
    return received


def hashed(digests: list[str]) -> str:
    """The digest of a node that received ``digests``."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def descend(digests: list[str], height: int, above: list[Step]) -> list[list[Step]]:
    """The proof of each node of a block: its own part, then ``above``, the proof of the block's top."""
    width = len(digests)
    received = climb(digests, height)
    queue = [(-height * width, above)]
    proofs = []
    while queue:
        label, proof = heapq.heappop(queue)
        level, place = divmod(-label, width)
        if level == 0:
            proofs.append(proof)
            continue
        below = received[-label]
        for k in range(len(below)):
            step = ("".join(below[:k]), "".join(below[k + 1:]))
            heapq.heappush(queue, (-((level - 1) * width + 2 * place + k), [step, *proof]))
    return proofs[::-1]


def _height(nodes: int, here: int, block: int) -> int:
    """Levels above a block of ``here`` nodes in a tree that has ``nodes`` at this tier."""
    return block.bit_length() - 1 if nodes > block else (here - 1).bit_length()


def _tops(nodes: DataFrame, size: int) -> DataFrame:
    """The top node of each block, as nodes of the next tier."""
    def top(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        tree, position, total = (group[c][0].as_py() for c in ("tree", "position", "nodes"))
        digests = group["digest"].to_pylist()
        received = climb(digests, _height(total, len(digests), size))
        digest = hashed(received[max(received)]) if received else digests[0]
        return pa.table({"tree": [tree], "position": [position // size], "digest": [digest], "nodes": [-(-total // size)]})

    block = F.floor(F.col("position") / size)
    return nodes.select("tree", "position", "digest", "nodes", block.alias("block")).groupBy("tree", "block").applyInArrow(top, "tree bigint, position bigint, digest string, nodes bigint")


def _proofs(nodes: DataFrame, tops: DataFrame, size: int) -> DataFrame:
    """``nodes`` with ``subroot`` and ``proof``, given those of the blocks' tops."""
    def proofs(group: pa.Table, above: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        digests = group["digest"].to_pylist()
        proof = [(s["left"], s["right"]) for s in above["proof"][0].as_py()]
        found = descend(digests, _height(group["nodes"][0].as_py(), len(digests), size), proof)
        levels = len(found[0])
        left, right = zip(*chain.from_iterable(found)) if levels else ((), ())
        steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
        offsets = pa.array([levels * k for k in range(len(found) + 1)], pa.int32())
        subroot = pa.array([above["subroot"][0].as_py()] * len(found), pa.string())
        return group.drop_columns("block").append_column("subroot", subroot).append_column("proof", pa.ListArray.from_arrays(offsets, steps))

    schema = StructType(nodes.schema.fields + StructType.fromDDL(f"subroot string, proof array<{STEP}>").fields)
    below = nodes.withColumn("block", F.floor(F.col("position") / size)).groupBy("tree", "block")
    above = tops.select("tree", F.col("position").alias("block"), "subroot", "proof").groupBy("tree", "block")
    return below.cogroup(above).applyInArrow(proofs, schema)


def _tiers(nodes: DataFrame, size: int) -> list[DataFrame]:
    """``nodes`` and the tiers above, up to that in which every tree has one node."""
    tiers = [nodes]
    while (nodes.agg(F.max("nodes")).first()[0] or 0) > 1:
        nodes = staged(_tops(nodes, size), "tree-tier")
        tiers.append(nodes)
    return tiers


def _down(tiers: list[DataFrame], tops: DataFrame, size: int) -> DataFrame:
    """The lowest tier with ``subroot`` and ``proof``, given those of the highest."""
    for tier in reversed(tiers[:-1]):
        tops = _proofs(tier, tops, size)
    return tops


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in the given order, from 0, found without sorting them in one task."""
    ordered = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("number", 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = staged(sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")), "places")
    place = F.col("before") + F.col("number") - F.shiftleft("part", 33)
    return ordered.withColumn("part", part).join(before, "part").withColumn("place", place).drop("part", "before", "number")


def with_proofs(rows: DataFrame, digest: str, group: str, key: str, block: int = BLOCK) -> DataFrame:
    """``rows`` with the ``subroot`` of their group's tree, the ``root`` over all groups, and a ``proof``.

    Within a group, rows ascend by ``key`` and then by digest; every two
    neighbours get a common parent, a last odd one a parent of its own, until one node is left.
    Groups are ordered by their value. Nulls come first in both orders. Repeated
    rows are leaves of their own, and an empty table gives an empty result.
    Columns that are named like a result are replaced. ``block`` is a power of two.
    """
    leaves = rows.select(F.col(group).alias("group"), F.col(key).alias("key"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    placed = _placed(leaves, "group", "key", "digest")
    groups = staged(placed.groupBy(F.col("group").alias("value")).agg(F.min("place").alias("tree"), F.count("*").alias("nodes")), "trees")
    nodes = placed.join(groups, F.col("group").eqNullSafe(F.col("value")))
    tiers = _tiers(staged(nodes.select("tree", (F.col("place") - F.col("tree")).alias("position"), "digest", "nodes", "row"), "leaves"), block)

    subroots = _placed(tiers[-1].select(F.col("tree").alias("group"), "digest"), "group")
    subroots = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("position"), "digest", F.lit(groups.count()).cast("long").alias("nodes"), "group")
    upper = _tiers(staged(subroots, "subroots"), block)
    root = upper[-1].first()
    no_steps = F.array().cast(f"array<{STEP}>")
    top = upper[-1].select("*", F.lit("").alias("subroot"), no_steps.alias("proof"))
    tops = staged(_down(upper, top, block).select(F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("digest").alias("subroot"), "proof"), "subroot-proofs")

    found = _down(tiers, tops, block) if len(tiers) > 1 else tiers[0].join(tops, ["tree", "position"])
    kept = [F.col("row")[c].alias(c) for c in rows.columns if c not in ("subroot", "root", "proof")]
    return found.select(*kept, "subroot", F.lit(root.digest if root else None).cast("string").alias("root"), "proof")
