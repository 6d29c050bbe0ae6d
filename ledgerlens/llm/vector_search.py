"""Exact top-k search by inner product with multi-resolution segment statistics.

A vector is cut into segments, and each segment is described by its mean and its
standard deviation. For two segments of length L, the squared distance is at least
L * ((difference of means)^2 + (difference of deviations)^2), which bounds the
distance of whole vectors from below. As the inner product is half of
|q|^2 + |x|^2 - distance^2, the same statistics bound it from above. The search
takes few long segments first, then more and shorter ones, and computes the exact
product only for rows that may still enter a query's best k. The result equals that
of a full scan.

Similar rows are searched together, so that a query skips whole steps of rows unlike
it. That saves most products where vectors form clusters, and few where they don't.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vectors import matrix, usable_vectors

BLOCK_ROWS = 8192
STEP_ROWS = 128
SEGMENTS = (4, 16, 64)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that the inner product of two
    rows' statistics is never below the inner product of the rows."""
    parts = np.array_split(x, min(segments, x.shape[1]), axis=1)
    scale = np.sqrt([p.shape[1] for p in parts])
    means = np.stack([p.mean(1) for p in parts], 1)
    deviations = np.stack([p.std(1) for p in parts], 1)
    return np.concatenate([means * scale, deviations * scale], 1)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all queries with all vectors."""
    return queries @ vectors.T


def similar_together(statistics: np.ndarray) -> np.ndarray:
    """An order of the rows in which those nearest to the same of some evenly picked rows are neighbours."""
    picked = statistics[::STEP_ROWS]
    return np.argsort(np.argmax(statistics @ picked.T - (picked**2).sum(1) / 2, axis=1), kind="stable")


def reached_by(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, bounds: np.ndarray, k: int
) -> np.ndarray:
    """A score that at least ``k`` rows reach for each query: the lowest of the k + 1 rows with the
    highest bounds, the query's own row left out."""
    if len(ids) <= k:
        return np.full(len(queries), -np.inf)
    likely = np.argpartition(bounds, len(ids) - k - 1, axis=1)[:, -k - 1:]
    scores = np.einsum("qd,qkd->qk", queries, vectors[likely])
    return np.where(ids[likely] == query_ids[:, None], np.inf, scores).min(1)


def best_in_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of each query's best ``k`` rows of the block and all ties with the last."""
    # statistics as wide as the vectors themselves would save nothing
    segments = [s for s in SEGMENTS if 2 * s < queries.shape[1]] or SEGMENTS[:1]
    order = similar_together(segment_statistics(vectors, segments[-1])) if len(ids) else np.arange(0)
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, s), segment_statistics(vectors, s)) for s in segments]
    slack = 1e-9 * (1 + np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1])
    reached = np.concatenate([np.zeros(0)] + [
        reached_by(query_ids[i:i + STEP_ROWS], queries[i:i + STEP_ROWS], ids, vectors,
                   levels[-1][0][i:i + STEP_ROWS] @ levels[-1][1].T, k)
        for i in range(0, len(queries), STEP_ROWS)]) - slack
    best = np.full((len(queries), k), -np.inf)
    found = []
    for at in range(0, len(ids), STEP_ROWS):
        rows, asking = np.arange(at, min(at + STEP_ROWS, len(ids))), np.arange(len(queries))
        for of_queries, of_rows in levels:
            needed = np.maximum(best[asking, 0], reached[asking])[:, None]
            open_ = of_queries[asking] @ of_rows[rows].T + slack >= needed
            rows, asking = rows[open_.any(0)], asking[open_.any(1)]
            if not len(rows):
                break
        if not len(rows):
            continue
        scores = products(queries[asking], vectors[rows])
        scores[query_ids[asking, None] == ids[rows]] = -np.inf
        pool = np.concatenate([best[asking], scores], 1)
        best[asking] = np.sort(np.partition(pool, pool.shape[1] - k, 1)[:, -k:], 1)
        q, r = np.nonzero((scores >= best[asking, :1]) & (scores > -np.inf))
        found.append((asking[q], rows[r], scores[q, r]))
    if not found:
        return query_ids[:0], ids[:0], np.zeros(0)
    q, r, scores = (np.concatenate(x) for x in zip(*found))
    keep = scores >= best[q, 0]
    return query_ids[q[keep]], ids[r[keep]], scores[keep]


def _blocks(vectors: DataFrame, rows: int, name: str) -> tuple[DataFrame, int]:
    """Rows packed into blocks of about ``BLOCK_ROWS``."""
    count = max(1, -(-rows // BLOCK_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")
    return vectors.groupBy(block).agg(F.collect_list(F.struct("id", "vector")).alias(name)), count


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Returns query_id, rank (from 1), the id and score (double); ties go to the smaller id, and a
    row is never its own neighbour. Scores are exact as long as sums fit a double; for vectors of
    whole numbers, up to 2^53. Vectors that are null or hold a null, NaN or infinite component take
    no part. With fewer than ``k`` other vectors, all are returned; empty tables give no rows.

    Every block of queries meets every block of vectors; a block holds about 8,192 rows.
    """
    asked, n_queries, width_q = usable_vectors(queries, id_column, vector_column)
    held, n_rows, width_h = usable_vectors(vectors, id_column, vector_column)
    width = max(width_q, width_h)
    pad = lambda v, own: v.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - own)))
    query_blocks, _ = _blocks(pad(asked, width_q), n_queries, "queries")
    row_blocks, count = _blocks(pad(held, width_h), n_rows, "rows")
    pairs = query_blocks.select("queries", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                q, r = batch["queries"][i].values, batch["rows"][i].values
                query, row, score = best_in_block(
                    q.field("id").to_numpy(), matrix(q.field("vector"), width),
                    r.field("id").to_numpy(), matrix(r.field("vector"), width), k)
                yield pa.record_batch({"query_id": query, id_column: row, "score": score})

    found = pairs.join(row_blocks, "block").select("queries", "rows").mapInArrow(
        search, f"query_id long, `{id_column}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", id_column, "score")
    )
