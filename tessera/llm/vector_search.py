"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors become documents of integer term weights.  Each shard of documents is
cut into ranges, and each range keeps the largest and smallest weight of every
term.  A query adds up what each range can give at most, visits the ranges from
the highest bound down, and stops when no range can reach its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, usable

# Documents of a shard and queries of a batch, about; one task holds one of each.
SHARD_ROWS = 1000
BATCH_QUERIES = 1000
RANGE_ROWS = 64


def weights(vectors: pd.Series, width: int, scale: float) -> np.ndarray:
    return np.floor(scale * matrix(vectors, width))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; fails where a score does not fit 64 bits."""
    largest = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if largest < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.array([[int(x) for x in row] for row in a], object), np.array([[int(x) for x in row] for row in b], object)
    return np.dot(whole[0], whole[1].T).astype(np.int64)


def search_shard(queries: np.ndarray, query_ids: np.ndarray, docs: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` scores and ids for each query, padded with id -1; a query never finds its own id."""
    order = np.lexsort((docs > 0).T[np.argsort(docs.var(0))])  # likes together: by sign of the terms that vary most
    docs, ids = docs[order], ids[order]
    starts = np.arange(0, len(docs), RANGE_ROWS)
    top, low = np.maximum.reduceat(docs, starts), np.minimum.reduceat(docs, starts)
    bounds = np.maximum(queries, 0) @ top.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, 1, kind="stable")
    least = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), least)
    found = np.full((len(queries), k), -1, np.int64)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        block = visits[active, step]
        slack = 1e-12 * np.abs(bounds[active, block]) + 1  # sums over 2**53 are rounded
        open_ = (found[active, -1] < 0) | (bounds[active, block] + slack >= scores[active, -1])
        active, block = active[open_], block[open_]
        for b in np.unique(block):
            who = active[block == b]
            part = slice(starts[b], starts[b] + RANGE_ROWS)
            new = products(queries[who], docs[part])
            names = np.broadcast_to(ids[part], new.shape)
            own = names == query_ids[who, None]
            new = np.concatenate([scores[who], np.where(own, least, new)], 1)
            names = np.concatenate([found[who], np.where(own, -1, names)], 1)
            best = np.lexsort((names, ~new, names < 0))[:, :k]
            scores[who], found[who] = np.take_along_axis(new, best, 1), np.take_along_axis(names, best, 1)
    return scores, found


def search(table: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_column: str = "vec_id",
           vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best other rows of every query row.

    A component x becomes the integer floor(scale * x); the score is the
    integer inner product, ties go to the smaller id.  Rows without an id, or
    whose vector is null or not finite, take no part; shorter vectors end in
    zeros.  Rows that share an id ask once, with the smallest of their vectors.
    A score beyond 64 bits fails the job.
    """
    rows = (table.withColumn("_query", F.coalesce(is_query, F.lit(False)))
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), "_query")
            .where(usable("vector") & F.col("id").isNotNull()))
    n, queries, width = rows.agg(F.count(F.lit(1)), F.count_if("_query"), F.max(F.size("vector"))).first()
    shards, batches, width = math.ceil(n / SHARD_ROWS) or 1, math.ceil(queries / BATCH_QUERIES) or 1, max(1, width or 1)

    def spread(side: DataFrame, own: str, n: int, other: str, others: int) -> DataFrame:
        """Send every row to its own shard or batch, paired with each of the other kind."""
        return side.select("id", "vector", F.pmod(F.xxhash64("id", F.lit(own)), F.lit(n)).alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")).alias(other))

    asked = rows.where("_query").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = spread(asked, "batch", batches, "shard", shards).groupBy("shard", "batch")
    docs = spread(rows, "shard", shards, "batch", batches).groupBy("shard", "batch")

    def best(asked: pd.DataFrame, docs: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(docs):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        ids = asked.id.to_numpy()
        scores, found = search_shard(weights(asked.vector, width, scale), ids, weights(docs.vector, width, scale), docs.id.to_numpy(), k)
        row, column = np.nonzero(found >= 0)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found[row, column], "score": scores[row, column]})

    found = asked.cogroup(docs).applyInPandas(best, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
