"""Exact search for the vectors with the greatest inner products.

Vectors are dealt into shards that one task can hold, and each shard is sorted
by length.  A block of queries goes through a shard from its longest vector on:

1. an inner product is at most the product of both lengths, so a query is done
   with a shard at the first vector too short to beat its k-th best so far;
2. for the others, the products over the first few coordinates are taken, after
   a rotation from the singular value decomposition of all vectors that moves
   as much length as possible to the front.  By the Cauchy-Schwarz inequality the
   rest adds at most the product of the remaining lengths;
3. only vectors that pass both bounds are multiplied in full, in whole numbers.

The bounds only skip what cannot win, so the result equals a full comparison.
Every query meets every shard in a join on the shard, block by block; no task
holds more than one shard and one block of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from pricebars.llm.tables import large_side, release, stored

#: Vectors in a shard and queries in a block, about.
SHARD, QUERIES = 16_384, 2_048
#: Vectors that are tried at once.
STEP = 1_024
#: Share of all squared length that the first coordinates hold after the rotation.
FRONT = 0.5
#: Room for rounding in the bounds, as a share of the product of both lengths.
SLACK = 1e-9
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53
NONE, LOWEST = np.iinfo(np.int64).max, -np.iinfo(np.int64).max


def whole(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null
    or holds a component that is null or not finite."""
    numbers = vector.cast("array<double>")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(numbers, lambda x: F.floor(x * scale)))


def _packed(rows: DataFrame, size: int, width: int, name: str) -> DataFrame:
    """Rows (``name``, ids, vectors): groups of about ``size`` vectors as bytes,
    each sorted by falling length and then id."""
    groups = max(1, -(-rows.count() // size))

    def pack(part: pa.Table) -> pa.Table:
        ids = part["id"].to_numpy()
        lists = part["vector"].combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        vectors = np.zeros((len(ids), width), np.int64)
        vectors[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
        order = np.lexsort((ids, -np.linalg.norm(vectors.astype(float), axis=1)))
        return pa.table({name: part[name][:1], "ids": [ids[order].tobytes()], "vectors": [vectors[order].tobytes()]})

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("place"), F.lit(groups)))
    return stored(dealt.groupBy(name).applyInArrow(pack, f"{name} long, ids binary, vectors binary"))


def _rotation(shards: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """The right singular vectors of all vectors as columns, and how many of
    them hold ``FRONT`` of the squared length.  The products of coordinates are
    added up by Spark; only one sum for each pair of coordinates comes back."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                v = np.frombuffer(data.as_py(), np.int64).reshape(-1, width).astype(float)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array((v.T @ v).reshape(-1))], ["cell", "x"])

    sums = shards.select("vectors").mapInArrow(products, "cell long, x double").groupBy("cell").agg(F.sum("x").alias("x")).collect()
    total = np.zeros(width * width)
    for r in sums:
        total[r["cell"]] = r["x"]
    turn, strength, _ = np.linalg.svd(total.reshape(width, width))
    front = int(np.searchsorted(np.cumsum(strength), FRONT * strength.sum())) + 1
    return turn, min(front, width)


def best_in_shard(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, front: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and products of the ``k`` best vectors for each query, best first,
    without the query's own id.  ``vectors`` are sorted by falling length.
    ``NONE`` stands for a missing id."""

    def lengths(v: np.ndarray) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", v, v))

    best_id, best = np.full((len(queries), k), NONE), np.full((len(queries), k), LOWEST)
    turned = queries @ turn
    length, rest = lengths(turned), lengths(turned[:, front:])
    longest = lengths(vectors[:1].astype(float)).max(initial=0.0)
    exact = np.float64 if length.max(initial=0.0) * longest < EXACT else np.int64
    for at in range(0, len(ids), STEP):
        some, some_ids = vectors[at : at + STEP], ids[at : at + STEP]
        # Far from exact numbers a double may round a bound down, which the slack outweighs.
        slack = SLACK * length * longest + SLACK
        open_ = np.flatnonzero(length * lengths(some[:1].astype(float)) + slack >= best[:, -1])
        if not len(open_):
            break
        there = some @ turn
        bound = turned[open_, :front] @ there[:, :front].T
        bound += np.outer(rest[open_], lengths(there[:, front:]))
        near = bound + slack[open_, None] >= best[open_, -1:]
        rows, columns = open_[near.any(axis=1)], np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        scores = (queries[rows].astype(exact) @ some[columns].astype(exact).T).astype(np.int64)
        names, worst = some_ids[columns], best[rows, -1:]
        better = (scores > worst) | ((scores == worst) & (names < best_id[rows, -1:]))
        better &= names != query_ids[rows, None]
        if len(columns) > k + 1:  # one more than k, as the query itself may be among them
            better &= scores >= np.partition(scores, len(columns) - k - 1, axis=1)[:, len(columns) - k - 1, None]
        row, column = np.nonzero(better)
        owner = np.concatenate([np.repeat(np.arange(len(rows)), k), row])
        score = np.concatenate([best[rows].reshape(-1), scores[row, column]])
        name = np.concatenate([best_id[rows].reshape(-1), names[column]])
        order = np.lexsort((name, -score, owner))
        first = np.searchsorted(owner[order], np.arange(len(rows)))
        chosen = order[first[:, None] + np.arange(k)]
        best[rows], best_id[rows] = score[chosen], name[chosen]
    return best_id, best


def top_products(queries: DataFrame, items: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """Rows (query_id, rank, id, score): for each query the ``k`` rows of
    ``items`` with the greatest inner products, ranked from 1.

    Vectors are arrays of longs; scores must fit a long.  Equal scores rank by
    the smaller id.  Rows with the query's own id do not count; a query with
    fewer than ``k`` others gets them all.  Shorter vectors are continued with
    zeros.  Rows whose id or vector is null take no part; a query that is there
    twice is answered once.  Other columns are not read.
    """
    def valid(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
        return stored(rows.filter("id is not null and vector is not null").withColumn("place", F.monotonically_increasing_id()))

    asked, held = valid(queries.dropDuplicates([id_col])), valid(items)
    width = max(1, *(t.agg(F.max(F.size("vector"))).first()[0] or 0 for t in (asked, held)))
    shards, blocks = _packed(held, SHARD, width, "shard"), _packed(asked, QUERIES, width, "block")
    for done in (asked, held):
        release(done)
    turn, front = _rotation(shards, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                query_ids, ids = (np.frombuffer(x.as_py(), np.int64) for x in row[::2])
                given, vectors = (np.frombuffer(x.as_py(), np.int64).reshape(-1, width) for x in row[1::2])
                found, scores = best_in_shard(query_ids, given, ids, vectors, turn, front, k)
                real = found != NONE
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, real.sum(axis=1))), pa.array(found[real]), pa.array(scores[real])], ["query_id", "id", "score"])

    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, (shards.agg(F.max("shard")).first()[0] or 0))).cast("long")))
    met = blocks.select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), every.alias("shard")).join(large_side(shards), "shard")
    found = met.select("query_ids", "queries", "ids", "vectors").mapInArrow(search, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
