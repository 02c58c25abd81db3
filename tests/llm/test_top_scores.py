"""Top scores against plain inner products of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from eventstrata.llm import top_scores as module
from eventstrata.llm.top_scores import top_scores

SCHEMA = "vec_id long, embedding array<double>, id int, rank string, slice int"


def brute(rows, k, scale):
    whole = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    queries = {}
    for i, v in whole:
        if i % 7 == 0:
            queries[i] = min(queries.get(i, v), v)
    out = {}
    for q, vector in queries.items():
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in whole if i != q)
        out[q] = [(i, -s) for s, i in scored[:k]]
    return {q: found for q, found in out.items() if found}


@pytest.mark.parametrize("size, scale", [(1.0, 256.0), (1.0, 4.0), (3000.0, 256.0), (3e6, 256.0)])
def test_matches_all_pairs(spark, monkeypatch, size, scale):
    monkeypatch.setattr(module, "SLICE_COMPONENTS", 300)
    rng = random.Random(int(size))
    rows = [(i, [rng.uniform(-size, size) for _ in range(6)]) for i in range(300)]
    rows += [(i, [size / 2] * 6) for i in range(300, 450)]  # one very common vector
    rows += [(7, None), (14, [1.0, None]), (21, [math.nan]), (28, [math.inf, 1.0]), (None, [1.0] * 6), (450, [size]), (455, []), (456, [0.0] * 8)]
    rows += [rows[100], rows[105], rows[105]]
    table = spark.createDataFrame([(i, v, 1, "x", 3) for i, v in rows], SCHEMA)
    found = {}
    for r in top_scores(table, F.col("vec_id") % 7 == 0, 5, scale).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert found == brute(rows, 5, scale)


def test_few_rows(spark):
    few = [(0, [1.0], 1, "x", 3), (1, [0.5], 1, "x", 3), (2, [-1.0], 1, "x", 3)]
    run = lambda rows: [tuple(r) for r in top_scores(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()]
    assert run(few) == [(0, 1, 1, 32768), (0, 2, 2, -65536)]
    assert run(few[:1]) == run([]) == []


def test_scores_beyond_whole_numbers_are_refused(spark):
    with pytest.raises(ValueError):
        top_scores(spark.createDataFrame([(0, [1e30], 1, "x", 3)], SCHEMA), F.col("vec_id") == 0)
