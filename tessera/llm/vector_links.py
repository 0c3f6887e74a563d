"""Near-duplicate vectors: all pairs of high cosine, by PCA-ordered tiles.

Unit vectors are turned so that the directions of most variance come first.
They are cut into blocks along the first direction, and every pair of blocks
that can hold a link is one tile, compared by one task.  A tile adds up leading
directions first; what the rest can add is bounded by the product of the
norms of the remaining parts, so most pairs are settled after a few directions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.vectors import matrix, usable
from tessera.operators.graph import edge_components
from tessera.session import require_checkpoint_dir

# Vectors of a block, about; a tile holds two blocks and one matrix of their products.
BLOCK_ROWS = 2500
# Directions added in the first step; each further step takes as many as all before it.
FIRST_DIRECTIONS = 16
# Pairs this close to the threshold are computed once more from the vectors as given.
CLOSE = 1e-9


def principal_directions(vectors: DataFrame, width: int) -> np.ndarray:
    """Columns are directions, those of most variance about zero first."""
    def products(frames):
        total = np.zeros((width, width))
        for frame in frames:
            x = matrix(frame.vector, width)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pd.DataFrame({"total": [total.tobytes()]})

    total = np.zeros((width, width))
    for row in vectors.select("vector").mapInPandas(products, "total binary").toLocalIterator():
        total += np.frombuffer(row.total).reshape(width, width)
    return np.linalg.eigh(total)[1][:, ::-1]


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` (unit vectors, leading directions first) whose cosine may reach the threshold."""
    width, done = a.shape[1], min(FIRST_DIRECTIONS, a.shape[1])
    rest = [np.sqrt(np.maximum(0, np.cumsum((x * x)[:, ::-1], 1)[:, ::-1])) for x in (a, b)]
    products = a[:, :done] @ b[:, :done].T
    if done < width:
        products += rest[0][:, done, None] * rest[1][None, :, done]
    left, right = np.nonzero(products >= threshold - CLOSE)
    so_far = np.einsum("ij,ij->i", a[left, :done], b[right, :done])
    while done < width and len(left):
        more = min(width, 2 * done)
        so_far += np.einsum("ij,ij->i", a[left, done:more], b[right, done:more])
        bound = so_far + (rest[0][left, more] * rest[1][right, more] if more < width else 0)
        keep = bound >= threshold - CLOSE
        left, right, so_far, done = left[keep], right[keep], so_far[keep], more
    return left, right


def smallest_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest row number reachable over the links ``left[i] - right[i]``, for each row."""
    while len(left):
        low = np.minimum(labels[left], labels[right])
        before = labels.copy()
        np.minimum.at(labels, before[left], low)
        np.minimum.at(labels, before[right], low)
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def link_vectors(table: DataFrame, threshold: float, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` of every row.

    ``n_links`` counts the other rows with cosine >= ``threshold`` (above 0),
    in double precision; ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the row that has it.  Rows whose vector is null, empty,
    zero or not finite link with nothing.  Equal vectors are compared once and
    counted as often as they occur.
    """
    require_checkpoint_dir(table.sparkSession)
    rows = table.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"))
    good = usable("vector") & F.exists("vector", lambda x: x != 0)
    distinct = (rows.where(good & F.col("id").isNotNull()).groupBy("vector")
                .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint())
    n, width = distinct.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    alone = F.lit(0).cast("long")
    if not n:
        return rows.select(F.col("id").alias(id_column), alone.alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    turn = principal_directions(distinct, width)
    blocks = math.ceil(n / BLOCK_ROWS)

    @F.pandas_udf("double")
    def place(vectors: pd.Series) -> pd.Series:
        x = matrix(vectors, width)
        return pd.Series(np.arccos(np.clip(x @ turn[:, 0] / np.linalg.norm(x, axis=1), -1, 1)))

    placed = distinct.withColumn("at", place("vector"))
    cuts = placed.agg(F.percentile_approx("at", [k / blocks for k in range(1, blocks)], 100 * blocks)).first()[0] if blocks > 1 else []
    cuts = np.array(cuts)
    reach = math.acos(min(1, threshold)) + CLOSE

    @F.pandas_udf("array<long>")
    def tiles(at: pd.Series, first: pd.Series) -> pd.Series:
        """Tiles of a row's block; rows on a cut are spread over the blocks that it bounds."""
        low, high = np.searchsorted(cuts, at, "left"), np.searchsorted(cuts, at, "right")
        block = low + (first.to_numpy() % (high - low + 1))
        edges = np.concatenate([[-1.0], cuts, [math.pi + 1]])
        near = [np.flatnonzero((edges[:-1] <= edges[b + 1] + reach) & (edges[1:] >= edges[b] - reach)) for b in range(blocks)]
        return pd.Series([np.minimum(b, near[b]) * blocks + np.maximum(b, near[b]) + (b << 40) for b in block])

    def compare(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        tile = key[0]
        x = matrix(frame.vector, width)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y = x @ turn
        side = frame.block.to_numpy() != tile // blocks
        same = tile // blocks == tile % blocks
        a = np.flatnonzero(~side)
        b = a if same else np.flatnonzero(side)
        ids, copies = frame["first"].to_numpy(), frame.copies.to_numpy()
        left, right = linked_pairs(y[a], y[b], threshold)
        left, right = a[left], b[right]
        if same:
            left, right = left[left < right], right[left < right]
        close = np.flatnonzero(np.abs(np.einsum("ij,ij->i", y[left], y[right]) - threshold) <= 2 * CLOSE)
        raw = matrix(frame.vector, width)
        exact = np.einsum("ij,ij->i", raw[left[close]], raw[right[close]]) / (
            np.linalg.norm(raw[left[close]], axis=1) * np.linalg.norm(raw[right[close]], axis=1))
        keep = np.ones(len(left), bool)
        keep[close] = exact >= threshold
        left, right = left[keep], right[keep]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
        label = smallest_labels(np.arange(len(ids)), left, right)
        some = links > 0
        return pd.DataFrame({"a": ids[some], "b": ids[label[some]], "n": links[some].astype(np.int64)})

    found = (placed.select("first", "copies", "vector", F.explode(tiles("at", "first")).alias("tile"))
             .withColumn("block", F.shiftright("tile", 40)).withColumn("tile", F.col("tile").bitwiseAND(F.lit((1 << 40) - 1)))
             .groupBy("tile").applyInPandas(compare, "a long, b long, n long").checkpoint())
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    labels = edge_components(found.select("a", "b")).withColumnRenamed("node", "first")
    classes = distinct.join(counts, "first", "left").join(labels, "first", "left")
    component = F.coalesce("component", "first", "id")
    return (rows.join(classes, "vector", "left")
            .select(F.col("id").alias(id_column), F.coalesce(F.col("copies") - 1 + F.coalesce("n", alone), alone).alias("n_links"),
                    component.alias("component_id"), (F.col("id") == component).alias("kept")))
