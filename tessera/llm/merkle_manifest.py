"""A manifest of a dataset as Merkle trees: it shows which documents are what they were.

Every document is a leaf, and each group of documents (such as a language) a
tree; two neighbouring nodes make their parent, and a last one without a
neighbour makes it alone.  The roots of the trees are the leaves of one more,
whose root stands for the whole dataset.

A tree is cut into aligned subtrees of equal height.  Each is built by one task
and stored in van Emde Boas order: the upper half of its levels first, then
every subtree below it, each of them stored the same way.  A node's place is
computed, so a path from leaf to root touches few stretches of memory, whatever
their size.  The roots of the subtrees are the leaves of the next ones above.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tessera.operators.lookup import bounded_broadcast
from tessera.session import require_checkpoint_dir

# Levels between the leaves and the root of a stored subtree: 4096 leaves, 256 KB.
HEIGHT = 12
DIGEST = 32
# Stands for the digest below in a step of a proof.
BELOW = "*"
# Number of the tree whose leaves are the roots of all others.
TOP = -1
ROW_BITS = 33


def digest(*values: Column | str) -> Column:
    """SHA-256, in lower-case hex, of values with their lengths; null differs from any value."""
    texts = [F.col(v).cast("string") if isinstance(v, str) else v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf leads to by the steps of a proof."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda below, step: F.sha2(F.replace(step, F.lit(BELOW), below), 256))


def addresses(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Places of nodes ``index`` of a depth in the van Emde Boas order of a full binary tree."""
    place = np.zeros(len(index), np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
        else:
            levels -= top
            depth -= top
            place += (1 << top) - 1 + (index >> depth) * ((1 << levels) - 1)
            index = index & ((1 << depth) - 1)
    return place


def _levels(nodes: int, height: int) -> int:
    """Levels above the leaves of a subtree, in a tree with that many nodes beside each other."""
    return min(height, (int(nodes) - 1).bit_length())


def build_subtree(leaves: list[str], levels: int) -> tuple[bytes, str]:
    """Digests of a subtree in van Emde Boas order, absent ones zero, and its root."""
    stored = np.zeros(((2 << levels) - 1, DIGEST), np.uint8)
    for depth in range(levels, -1, -1):
        stored[addresses(levels + 1, depth, np.arange(len(leaves)))] = np.frombuffer(bytes.fromhex("".join(leaves)), np.uint8).reshape(-1, DIGEST)
        if depth:
            leaves = [sha256("".join(leaves[i:i + 2]).encode()).hexdigest() for i in range(0, len(leaves), 2)]
    return stored.tobytes(), leaves[0]


def subtree_steps(stored: bytes, levels: int, leaves: int, at: np.ndarray) -> list[list[str]]:
    """For each leaf ``at``, what to hash on the way to the subtree's root: its sibling beside ``BELOW``."""
    digests = stored.hex()
    steps = []
    for up in range(levels):
        node = at >> up
        there = (node ^ 1) < -(-leaves >> up)
        places = 2 * DIGEST * addresses(levels + 1, levels - up, node ^ 1)
        steps.append([BELOW if not t else digests[p:p + 2 * DIGEST] + BELOW if right else BELOW + digests[p:p + 2 * DIGEST]
                      for t, p, right in zip(there.tolist(), places.tolist(), (node & 1).tolist())])
    return [list(s) for s in zip(*steps)] if steps else [[] for _ in at]


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``row``, their place from 0 on in that order, stored in a checkpoint."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("row", ROW_BITS)
    # One row for each partition.
    parts = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    first = parts.select("part", F.coalesce(before, F.lit(0)).alias("first"))
    return (placed.join(F.broadcast(first), part == first.part)
            .withColumn("row", F.col("first") + F.col("row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).drop("part", "first"))


@dataclass
class Manifest:
    """The trees over a dataset.

    ``entries(id, tree, at, leaf)`` has a row for each document and
    ``subtrees(tree, block, size, nodes, subroot, proof)`` one for each stored
    subtree of documents, with its tree's root and the steps from its own root
    to that of the dataset.
    """

    entries: DataFrame
    subtrees: DataFrame
    root: str
    height: int


def _build(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Stored subtrees over ``nodes(tree, at, size, leaf)``, a frame for each storey, the lowest first."""
    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        size = int(frame["size"].iloc[0])
        stored, root = build_subtree(frame.sort_values("at").leaf.tolist(), _levels(size, height))
        return pd.DataFrame({"tree": [key[0]], "block": [key[1]], "size": [size], "nodes": [stored], "root": [root]})

    storeys: list[DataFrame] = []
    while not storeys or not nodes.isEmpty():
        storeys.append(nodes.groupBy("tree", F.shiftright("at", height).alias("block"))
                       .applyInPandas(build, "tree long, block long, size long, nodes binary, root string").checkpoint())
        nodes = (storeys[-1].where(F.col("size") > 1 << height)
                 .select("tree", F.col("block").alias("at"), F.ceil(F.col("size") / (1 << height)).alias("size"), F.col("root").alias("leaf")))
    return storeys


def _steps(subtree: pd.Series, height: int, at: np.ndarray) -> list[list[str]]:
    """Steps from leaves ``at`` of one stored subtree to the dataset's root."""
    leaves = min(1 << height, subtree["size"] - (subtree.block << height))
    above = list(subtree.proof)
    return [steps + above for steps in subtree_steps(subtree.nodes, _levels(subtree["size"], height), leaves, at)]


def _lead(storeys: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The lowest storey with the ``subroot`` and ``proof`` of ``tops(tree, subroot, proof)`` carried down to its subtrees."""
    def carry(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        subtree = frame.iloc[0]
        at = np.arange(min(1 << height, subtree["size"] - (subtree.block << height)))
        return pd.DataFrame({"tree": key[0], "block": (subtree.block << height) + at, "subroot": subtree.subroot, "proof": _steps(subtree, height, at)})

    led = None
    for storey in reversed(storeys):
        highest = storey.where(F.col("size") <= 1 << height).join(tops, "tree")
        if led is not None:
            below = led.groupBy("tree", "block").applyInPandas(carry, "tree long, block long, subroot string, proof array<string>")
            highest = highest.unionByName(storey.where(F.col("size") > 1 << height).join(below, ["tree", "block"]))
        led = highest.checkpoint()
    return led


def build_manifest(docs: DataFrame, fields: list[str], group: str = "lang", id_column: str = "doc_id", height: int = HEIGHT) -> Manifest:
    """The manifest of all rows of ``docs``; a leaf is the digest of the ``fields``.

    Groups stand in the order of their names and leaves in that of their ids,
    null first; rows that share an id stand in the order of their digests.  The
    root of an empty dataset is the digest of nothing.
    """
    require_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(group).alias("group"), F.col(id_column).alias("id"), digest(*fields).alias("leaf"))
    leaves = numbered(rows, "group", "id", "leaf")
    # A tree is numbered by its first leaf, so numbers are in the order of the groups.
    trees = leaves.groupBy(F.col("group").alias("name")).agg(F.min("row").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    entries = (leaves.join(bounded_broadcast(trees), F.col("group").eqNullSafe(F.col("name")))
               .select("id", "tree", (F.col("row") - F.col("tree")).alias("at"), "size", "leaf").checkpoint())
    storeys = _build(entries, height)
    roots = reduce(DataFrame.unionByName, storeys).where(F.col("size") <= 1 << height)
    roots = numbered(roots.select("tree", F.col("root").alias("subroot")), "tree").checkpoint()
    count = F.lit(roots.count()).cast("long")
    upper = _build(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("row").alias("at"), count.alias("size"), F.col("subroot").alias("leaf")), height)
    last = upper[-1].select("root").first()
    nothing = docs.sparkSession.range(1).select(F.lit(TOP).cast("long").alias("tree"), F.lit("").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    tops = with_proofs(roots.select(F.lit(TOP).cast("long").alias("top"), F.col("row").alias("at"), "tree"), _lead(upper, nothing, height), height, "top")
    tops = tops.drop("subroot").join(roots, "tree").select("tree", "subroot", "proof").checkpoint()
    return Manifest(entries.drop("size"), _lead(storeys, tops, height), last.root if last else sha256(b"").hexdigest(), height)


def with_proofs(entries: DataFrame, subtrees: DataFrame, height: int = HEIGHT, tree: str = "tree") -> DataFrame:
    """``entries`` with ``subroot`` and ``proof``, the steps from each to the dataset's root.

    ``entries`` may be any rows of the manifest's, with further columns of any
    other name; each stored subtree is read once for all of them.
    """
    columns = entries.columns
    block = F.shiftright("at", height)

    def prove(entries: pd.DataFrame, subtrees: pd.DataFrame) -> pd.DataFrame:
        if not len(entries) or not len(subtrees):
            return pd.DataFrame({c: [] for c in [*columns, "subroot", "proof"]})
        steps = _steps(subtrees.iloc[0], height, entries["at"].to_numpy() & ((1 << height) - 1))
        return entries[columns].assign(subroot=subtrees.subroot.iloc[0], proof=steps)

    schema = StructType([*entries.schema.fields, StructField("subroot", StringType()), StructField("proof", ArrayType(StringType()))])
    return entries.groupBy(tree, block).cogroup(subtrees.groupBy("tree", "block")).applyInPandas(prove, schema)


def verify(docs: DataFrame, manifest: Manifest, fields: list[str], id_column: str = "doc_id") -> DataFrame:
    """What the manifest says of its documents as they are in ``docs`` now.

    ``(id, leaf, subroot, root, proof, folded_root, verified)`` for every entry:
    ``folded_root`` is where the digest of the present row leads by the entry's
    proof, null if there is no such row, and ``verified`` says that it is the
    root.  Rows without an entry are left out.  Where an id is repeated, each
    of its rows meets each of its entries.
    """
    now = docs.select(F.col(id_column).alias("now_id"), digest(*fields).alias("now"))
    entries = manifest.entries.join(now, F.col("id").eqNullSafe(F.col("now_id")), "left").drop("now_id")
    found = with_proofs(entries, manifest.subtrees, manifest.height)
    folded = F.when(F.col("now").isNotNull(), fold("now", "proof"))
    return (found.select(F.col("id").alias(id_column), "leaf", "subroot", F.lit(manifest.root).alias("root"), "proof", folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
