"""Exact nearest vectors against a brute-force search."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from drawstats.llm import neighbours

ROWS = "id long, embedding array<double>, score string"


def vectors(spark, rows):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], ROWS)
    return df.select("id", neighbours.whole_vectors("embedding", 64).alias("vector"), "score")


def brute_force(rows, queries, k):
    """The expected rows; vectors with a missing or endless component take no part."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = {}
    for q, a in whole:
        if q in queries:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)
            found[q] = [(i, -s) for s, i in scores[:k]]
    return found


@pytest.mark.parametrize("blocks", [(4096, 1 << 16), (7, 20)])
def test_nearest_equals_brute_force(spark, blocks):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1 / (d + 1)) for d in range(40)]) for i in range(150)]
    rows += [(200 + i, list(rows[20][1])) for i in range(30)]  # ties with each other and with a query
    rows += [(300, None), (301, [None] * 40), (302, [math.nan] * 40), (303, [math.inf] * 40), (304, []), (305, [1.0]), (None, [1.0]), (306, [0.0] * 40)]
    table, queries = vectors(spark, rows), {0, 20, 40, 200, 300, 304, 305, 306}
    got = {}
    for r in neighbours.nearest(table, table.where(table.id.isin(queries)), 9, *blocks).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.id, r.score))
        assert r["rank"] == len(got[r.query_id])
    assert got == brute_force(rows, queries, 9)


def test_few_rows_and_repeated_ids(spark):
    few = vectors(spark, [(1, [1.0]), (2, [0.5]), (2, [0.25]), (3, [1e300])])
    got = neighbours.nearest(few, few.where("id = 1"), 5).collect()
    # The vector whose scores would not fit 64 bits takes no part; a repeated id is found twice.
    assert [tuple(r) for r in got] == [(1, 1, 2, 2048), (1, 2, 2, 1024)]
    assert neighbours.nearest(few.limit(0), few, 5).count() == neighbours.nearest(few, few.limit(0), 5).count() == 0


def test_large_numbers_stay_exact():
    candidates = np.array([[2**31, 1], [2**31, 0], [2**31, 2]])
    found = next(neighbours.best_of_block(np.array([9]), np.array([[2**30, 1]]), np.array([1, 2, 3]), candidates, 2))
    assert found[1].tolist() == [3, 1] and found[2].tolist() == [2**61 + 2, 2**61 + 1]
