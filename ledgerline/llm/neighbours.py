"""Exact top-k search by inner product with a vector-approximation file.

Every component is put into one of ``CELLS`` equally wide cells. The cells alone bound
a vector's inner product with a query from above and from below. A search first
scans the cells, then reads the exact vectors by falling upper bound, and ends when
the kth score found exceeds every bound that is left.

Vectors are kept in blocks of bounded size, and each task answers a block of queries
against a block of vectors; the best of all blocks are merged by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import staged

CELLS = 64
VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 512
READ_AT_ONCE = 64


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of ``id`` and ``vector`` packed into blocks: ``ids`` and ``parts``, one row of integers after the other."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.table({"id": pa.array([], pa.int64()), "vector": pa.array([], pa.list_(pa.int64()))})
        for batch in [*batches, None]:
            if batch is not None:
                held = pa.concat_tables([held, pa.table({"id": batch.column(0), "vector": batch.column(1).cast(pa.list_(pa.int64()))})])
            while len(held) >= rows or batch is None and len(held):
                part, held = held.slice(0, rows), held.slice(rows)
                vector = part["vector"].combine_chunks()
                size = vector.value_lengths().to_numpy(zero_copy_only=False)
                matrix = np.zeros((len(part), int(size.max(initial=0))), np.int64)
                matrix[np.arange(matrix.shape[1]) < size[:, None]] = vector.flatten().to_numpy()
                small = matrix.astype(np.int16)
                matrix = small if (small == matrix).all() else matrix
                yield pa.RecordBatch.from_arrays([pa.array([part["id"].to_numpy().tobytes()]), pa.array([matrix.tobytes()]), pa.array([matrix.dtype.itemsize], pa.int32()), pa.array([matrix.shape[1]], pa.int32())], ["ids", "parts", "bytes", "width"])

    return vectors.mapInArrow(packed, "ids binary, parts binary, bytes int, width int")


def _matrix(data: bytes, size: int, width: int, rows: int, to: int) -> np.ndarray:
    """A block's vectors as integers, filled up with zeros to ``to`` components."""
    values = np.frombuffer(data, np.int16 if size == 2 else np.int64).reshape(rows, width)
    return np.pad(values.astype(np.int64), ((0, 0), (0, to - width)))


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number and the positions and scores of the best ``k`` vectors, ties to smaller ids."""
    low = int(vectors.min(initial=0))
    width = (int(vectors.max(initial=0)) - low) // CELLS + 1
    cells = (vectors - low) // width
    half = (width - 1) / 2
    middle = cells * width + (low + half)
    slack = np.abs(queries).sum(1) * half
    scan = queries.astype(np.float64) @ middle.T
    for n, estimate in enumerate(scan):
        open_ = ids != query_ids[n]
        upper = np.where(open_, estimate + slack[n], -np.inf)
        if k < open_.sum():
            sure = np.partition(np.where(open_, estimate - slack[n], -np.inf), -k)[-k]
            near = np.flatnonzero(upper >= sure - 0.5)
        else:
            near = np.flatnonzero(open_)
        near = near[np.argsort(-upper[near], kind="stable")]
        best, scores = near[:0], np.zeros(0, np.int64)
        for start in range(0, len(near), READ_AT_ONCE):
            if len(best) == k and scores[-1] > upper[near[start]] + 0.5:
                break
            more = near[start:start + READ_AT_ONCE]
            best, scores = np.concatenate([best, more]), np.concatenate([scores, vectors[more] @ queries[n]])
            order = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[order], scores[order]
        yield n, best, scores


def nearest(vectors: DataFrame, is_query: Column, key: str = "id", vector: str = "vector", k: int = 20) -> DataFrame:
    """The ``k`` best rows for every query row: ``query_id``, ``rank``, ``id``, ``score``.

    ``vector`` holds integers whose inner products fit 64 bits; shorter vectors
    are filled up with zeros. All rows but those with the query's own key are
    candidates. Rows with a null key, vector or component take no part. If there are
    fewer candidates than ``k``, all are returned; repeated query rows are answered once.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<bigint>").alias("vector"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    stored = staged(_blocks(rows.select("id", "vector"), VECTORS_PER_BLOCK), "vector-blocks")
    asked = staged(_blocks(rows.filter("asks").select("id", "vector").dropDuplicates(["id"]), QUERIES_PER_BLOCK), "query-blocks")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                ids, query_ids = np.frombuffer(r["ids"], np.int64), np.frombuffer(r["q_ids"], np.int64)
                width = max(r["width"], r["q_width"])
                data = _matrix(r["parts"], r["bytes"], r["width"], len(ids), width)
                questions = _matrix(r["q_parts"], r["q_bytes"], r["q_width"], len(query_ids), width)
                found = list(search(questions, query_ids, data, ids, k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([np.repeat(query_ids[n], len(best)) for n, best, _ in found])),
                    pa.array(np.concatenate([ids[best] for _, best, _ in found])),
                    pa.array(np.concatenate([scores for *_, scores in found]))], ["query_id", "id", "score"])

    pairs = asked.select(*(F.col(c).alias(f"q_{c}") for c in asked.columns)).crossJoin(stored)
    best = pairs.mapInArrow(answered, "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
