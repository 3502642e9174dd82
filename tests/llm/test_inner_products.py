"""The vectors with the greatest inner products against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.llm import inner_products
from pricebars.llm.inner_products import best_in_shard, top_products, whole

ROWS = "vec_id long, vector array<long>, score string"


def full(queries, items, k):
    """Rows (query_id, rank, vec_id, score) from all products."""
    out, width = set(), max([1, *(len(v) for _, v in items)])
    wide = lambda v: [int(x) for x in v] + [0] * (width - len(v))
    for name, vector in dict(queries).items():
        scored = [(-sum(a * b for a, b in zip(wide(vector), wide(v), strict=True)), i) for i, v in items if i != name]
        out |= {(name, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k])}
    return out


@pytest.mark.parametrize("kind", ["even", "long tail", "few directions", "huge"])
def test_shard_equals_full_comparison(kind):
    rng = np.random.default_rng(len(kind))
    vectors = rng.normal(size=(3_000, 12)) * 100
    if kind == "long tail":
        vectors *= rng.pareto(1.0, size=(3_000, 1))
    if kind == "few directions":
        vectors = np.concatenate([np.repeat(vectors[:3], 800, axis=0), vectors[:600]])
    if kind == "huge":
        vectors *= 1e6
    vectors = np.floor(vectors).astype(np.int64)
    ids = rng.permutation(3_000)
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    ids, vectors = ids[order], vectors[order]
    turn = np.linalg.svd(vectors.T.astype(float) @ vectors)[0]
    asked = rng.choice(3_000, 40, replace=False)
    names, scores = best_in_shard(ids[asked], vectors[asked], ids, vectors, turn, 4, 5)
    for q, got_ids, got in zip(asked, names, scores, strict=True):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((ids, -score)) if i != q][:5]
        assert ids[best].tolist() == got_ids.tolist() and score[best].tolist() == got.tolist()


def test_over_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "SHARD", 100)
    monkeypatch.setattr(inner_products, "QUERIES", 20)
    rng = np.random.default_rng(2)
    items = [(i, rng.integers(-9, 9, 6).tolist()) for i in range(700)] + [(i, [3, 3, 3, 3, 3, 3]) for i in range(700, 1_000)] + [(1_000, []), (1_001, [5]), (1_002, [0] * 6)]
    queries = items[::10] + items[-3:]
    odd = [(None, [1], ""), (5_000, None, ""), (5_001, None, "")]
    frame = lambda rows: spark.createDataFrame([(*r, "") for r in rows] + odd, ROWS)
    got = top_products(frame([*queries, queries[0]]), frame(items)).collect()
    assert len(got) == 5 * len(dict(queries)) and {tuple(r) for r in got} == full(queries, items, 5)


def test_fewer_vectors_than_asked_for(spark):
    two = spark.createDataFrame([(1, [1, 2], ""), (2, [3, 4], "")], ROWS)
    assert {tuple(r) for r in top_products(two, two).collect()} == {(1, 1, 2, 11), (2, 1, 1, 11)}
    assert top_products(two.limit(0), two.limit(0)).collect() == []
    assert top_products(two, two.limit(0)).collect() == [] == top_products(two.limit(0), two).collect()


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([1.0, None],), ([float("-inf")],), (None,), ([],)]
    got = spark.createDataFrame(rows, "v array<float>").select(whole(F.col("v"))).collect()
    assert [r[0] for r in got] == [[128, -1], None, None, None, None, []]


def test_queries_are_not_gathered_in_one_place(spark):
    items = spark.createDataFrame([(i, [i, 1], "") for i in range(50)], ROWS)
    assert "Broadcast" not in top_products(items, items)._jdf.queryExecution().toString()
