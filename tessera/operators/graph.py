"""Iterative graph operators on DataFrames: connected components and transitive closure.

Both loop on the driver over *rounds*, never over data: every round is a few
joins and aggregations, and its result is checkpointed to the session's
checkpoint folder so that lineage stays short and a lost executor recomputes
one round only.  Neither has a limit on rounds: both end when nothing changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import require_checkpoint_dir


def _cut(df: DataFrame, checkpoint: bool) -> DataFrame:
    if checkpoint:
        require_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df.cache()


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free hash sums of an edge table, to see whether a round changed it."""
    h = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(h), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))).first())


def edge_components(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Smallest reachable node of every node that has an edge in ``edges(a, b)``.

    Alternates two star steps: every node first hands its larger neighbours to
    its smallest neighbour, then its smaller ones.  That halves path lengths
    like pointer jumping does, so a chain of n nodes needs about log n rounds.
    Rows with a null end and self links are ignored.  Returns ``(node, component)``.
    """
    stars = _cut(edges.where(F.col("a") != F.col("b"))
                 .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
                 .distinct(), checkpoint)
    before = _fingerprint(stars)
    while before[0]:
        both = stars.unionByName(stars.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.min("component").alias("m"))
        handed = (both.where(F.col("component") > F.col("node")).join(smallest, "node")
                  .select(F.col("component").alias("node"), F.least("node", "m").alias("component")).distinct())
        root = handed.groupBy("node").agg(F.min("component").alias("m"))
        stars = _cut(handed.join(root, "node").where(F.col("component") != F.col("m"))
                     .select(F.col("component").alias("node"), F.col("m").alias("component"))
                     .unionByName(root.select("node", F.col("m").alias("component"))).distinct(), checkpoint)
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(roots)


def connected_components(nodes: DataFrame, memberships: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes(node)`` lists the nodes; ``memberships(node, group)`` says that a
    node belongs to a group, and all nodes of a group are connected.  A group
    becomes a star around its smallest member instead of every pair of members,
    so a group holding a third of all nodes costs linear work.
    Returns ``(node, component)``.
    """
    hubs = memberships.groupBy("group").agg(F.min("node").alias("b"))
    labels = edge_components(memberships.join(hubs, "group").select(F.col("node").alias("a"), "b"), checkpoint)
    return (nodes.select("node").distinct().join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def transitive_closure(edges: DataFrame, checkpoint: bool = True) -> DataFrame:
    """All (src, dst, depth) reachable over ``edges(src, dst)``, depth = shortest path.

    Breadth-first: each round extends the newest pairs by one edge and keeps
    only pairs not seen before, so the first depth found is the shortest and
    cycles end once their pairs are known.  Each round writes only its own new
    pairs; the rounds are put together at the end.
    """
    e = _cut(edges.select("src", "dst").distinct(), checkpoint)
    rounds = [e.withColumn("depth", F.lit(1))]
    while True:
        step = (rounds[-1].alias("f").join(e.alias("e"), F.col("f.dst") == F.col("e.src"))
                .select(F.col("f.src").alias("src"), F.col("e.dst").alias("dst")).distinct())
        seen = reduce(DataFrame.unionByName, rounds).select("src", "dst")
        new = _cut(step.join(seen, ["src", "dst"], "left_anti").withColumn("depth", F.lit(len(rounds) + 1)), checkpoint)
        if new.isEmpty():
            return reduce(DataFrame.unionByName, rounds)
        rounds.append(new)
