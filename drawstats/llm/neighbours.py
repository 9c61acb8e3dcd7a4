"""Exact nearest vectors by inner product: columnar branch and bound.

Vectors are whole numbers.  Queries and candidates are dealt into blocks of a
bounded size, and every pair of blocks is one piece of work.  Inside it the
candidates lie in vertical layout, one row per dimension.  Products are added up
one block of dimensions after the other.  By the Cauchy-Schwarz inequality, what
the remaining dimensions can still add to a score is at most the product of both
vectors' norms over them.  A candidate whose sum and remaining mass cannot reach
a query's best scores so far is dropped, and the others are compacted before the
next dimensions are read.  Nothing is approximated: sums of whole numbers are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, id long, score long"
_DIMENSIONS = 16  # dimensions added up between two prunings
_CHUNK = 4096  # candidates bounded together
_LARGEST = 2.0**62  # of a vector's squared norm, so that every score fits a long


def whole_vectors(vector: str, scale: int) -> Column:
    """Each component of ``vector`` times ``scale``, rounded down; null where a vector takes no part.

    That is where the vector or a component is null, a component is not finite,
    or the vector is so long that a score might not fit 64 bits.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x.cast("double")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    norm = F.aggregate(vector, F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), 2.0))
    return F.when(finite & (norm < _LARGEST), scaled)


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of ``table``, one row each."""
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _remaining(vectors: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the norm of every vector (row) over the dimensions from there on."""
    squares = vectors.astype(np.float64) ** 2
    starts = range(0, vectors.shape[1], _DIMENSIONS)
    # The margin outweighs the rounding of the square roots, so no candidate is dropped for it.
    return np.array([np.sqrt(squares[:, s:].sum(1)) * (1 + 1e-9) for s in starts] + [np.zeros(len(vectors))])


def _keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[scores >= kth], scores[scores >= kth]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def best_of_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's ``k`` best candidates of this block: its id, theirs and their scores.

    A candidate with the id of the query is its own row and takes no part.
    """
    largest = float(max(np.abs(queries).max(initial=0), np.abs(candidates).max(initial=0)))
    # Sums below 2^53 are exact in floating point, which is faster; larger ones are only bounded in it.
    exact, slack = (np.float64, 0.0) if largest**2 * queries.shape[1] < 2**53 else (np.int64, 4096.0)
    queries, left_q = queries.astype(exact), _remaining(queries)
    starts = [*range(0, queries.shape[1], _DIMENSIONS)]
    columns, left_c = np.ascontiguousarray(candidates.T.astype(exact)), _remaining(candidates)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
    for at in range(0, len(ids), _CHUNK):
        chunk, bound, names = columns[:, at : at + _CHUNK], left_c[:, at : at + _CHUNK], ids[at : at + _CHUNK]
        first = queries[:, :_DIMENSIONS] @ chunk[:_DIMENSIONS]  # of no use to prune before any product is known
        for q, query in enumerate(queries):
            alive, total = np.flatnonzero(names != query_ids[q]), None
            for block, start in enumerate(starts):
                if block:
                    total = total + query[start : start + _DIMENSIONS] @ chunk[start : start + _DIMENSIONS, alive]
                else:
                    total = first[q][alive]
                mass = bound[block + 1][alive] * left_q[block + 1, q] + slack
                least = best[q][1][-1] if len(best[q][1]) == k else -np.inf
                if len(total) > k:
                    least = max(least, np.partition(total - mass, len(total) - k)[len(total) - k])
                reach = total + mass >= least
                alive, total = alive[reach], total[reach]
            total = total.astype(np.int64) if starts else np.zeros(len(alive), np.int64)
            best[q] = _keep_best(np.concatenate([best[q][0], names[alive]]), np.concatenate([best[q][1], total]), k)
    yield from ((int(query_ids[q]), *found) for q, found in enumerate(best))


def _blocks(rows: int, least: int, most: int) -> int:
    """Into how many blocks to deal ``rows``: some 64 of them, but none of under ``least`` or over ``most`` rows."""
    return -(-rows // min(most, max(least, rows // 64))) or 1


def nearest(candidates: DataFrame, queries: DataFrame, k: int, least: int = 4096, most: int = 1 << 16) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, ties to the smaller id.

    Both tables have ``id`` (long) and ``vector`` (array of longs, as
    ``whole_vectors`` makes them); other columns are ignored.  Rows with a null id
    or vector take no part, shorter vectors count as filled up with zeros, and rows
    that repeat an id are candidates of their own.  Of queries that repeat an id,
    the one with the greatest vector counts.  Returns ``query_id``, ``rank`` (from
    1), ``id`` and ``score``; a query has fewer than ``k`` rows if there are fewer
    candidates, and empty tables give an empty result.

    Work grows with queries times candidates.  Blocks hold at most ``most`` rows, so
    memory is bounded, and each row is sent once for every block of the other side.
    """
    usable = "id is not null and vector is not null"
    candidates, queries = candidates.where(usable), queries.where(usable).groupBy("id").agg(F.max("vector").alias("vector"))
    size = [F.count("*").alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width")]
    c, q = candidates.agg(*size).first(), queries.agg(*size).first()
    width = max(c["width"], q["width"], 1)
    c_blocks, q_blocks = _blocks(c["n"], least, most), _blocks(q["n"], least, most)
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector"))).alias("vector")
    of_c, of_q = F.pmod(F.xxhash64("id"), F.lit(c_blocks)), F.pmod(F.xxhash64("id"), F.lit(q_blocks))
    every_c, every_q = (F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (c_blocks, q_blocks))
    left = queries.select("id", filled, of_q.alias("q_block"), every_c.alias("c_block"))
    right = candidates.select("id", filled, every_q.alias("q_block"), of_c.alias("c_block"))

    def search(some: pa.Table, others: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if some.num_rows and others.num_rows:
            sides = [x for t in (some, others) for x in (t["id"].to_numpy(), _matrix(t, width))]
            found += [(np.full(len(ids), query), ids, scores) for query, ids, scores in best_of_block(*sides, k)]
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "id", "score"])

    blocks = ["q_block", "c_block"]
    found = left.groupBy(*blocks).cogroup(right.groupBy(*blocks)).applyInArrow(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
