"""Spelling variants: words one letter apart, each under the form that is used most.

Two words that differ by one inserted, deleted or replaced letter have letter
counts at a squared distance of at most two.  Words are put into blocks by how
many letters of each group they have, so near words meet in the same block or
in one whose counts differ by a letter.  Per block one matrix product gives all
squared distances, and only pairs at most two apart are compared letter by
letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import require_checkpoint_dir

WORD = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters are dealt into groups of about equal frequency; those not listed form one more.
GROUPS = ("begvz", "cmnswx", "adry", "fhjlpqt")
# Letters of a block that one task holds, about, and distances computed at a time.
BLOCK_LETTERS = 100_000
DISTANCES = 4_000_000
# Code points are told apart by their last eight bits, as words hold no others.
LETTERS = 256


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: maximal runs of letters of all whole texts, A to Z in lower case."""
    found = F.regexp_extract_all(F.translate(F.col(text), UPPER, LOWER), F.lit(WORD), F.lit(0))
    long = F.filter(found, lambda w: F.length(w) >= least_length)
    return (docs.select(F.explode(long).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def _moves() -> list[tuple[int, ...]]:
    """From a block to those where its words are compared: one letter more, or one of a later group for an earlier."""
    n = len(GROUPS) + 1
    unit = np.eye(n, dtype=int)
    return [tuple(unit[a].tolist()) for a in range(n)] + [tuple((unit[b] - unit[a]).tolist()) for a in range(n) for b in range(a + 1, n)]


class _Words:
    """Words of one length: their letters and letter counts, a row for each."""

    def __init__(self, words: list[str], n: np.ndarray):
        self.words, self.n = np.array(words, object), n
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint8).reshape(len(words), -1)
        at = self.letters + np.arange(len(words))[:, None] * LETTERS
        # Sums of products stay exact in single precision below 2**24.
        kind = np.float32 if self.letters.shape[1] < 2000 else np.float64
        self.counts = np.bincount(at.ravel(), minlength=len(words) * LETTERS).reshape(-1, LETTERS).astype(kind)
        self.norms = np.einsum("ij,ij->i", self.counts, self.counts)


def one_edit(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether each row of letters becomes that of the other matrix by one replaced or one deleted letter."""
    if longer.shape[1] == shorter.shape[1]:
        return (longer != shorter).sum(1) == 1
    before = np.logical_and.accumulate(longer[:, :-1] == shorter, 1).sum(1)
    after = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], 1).sum(1)
    return before + after >= shorter.shape[1]


def near_pairs(a: _Words, b: _Words, same: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` one edit apart; words of ``a`` have as many letters or one more.  ``same``: a is b."""
    used = np.flatnonzero(a.counts.any(0))
    left, right = [], []
    twice = 2 * a.counts[:, used]
    for start in range(0, len(b.words), step := max(1, DISTANCES // len(a.words))):
        distance = a.norms[:, None] + b.norms[None, start:start + step] - twice @ b.counts[start:start + step, used].T
        i, j = np.nonzero(distance <= 2)
        keep = i < j + start if same else slice(None)
        i, j = i[keep], j[keep] + start
        for k in range(0, len(i), part := max(1, DISTANCES // a.letters.shape[1])):
            found = one_edit(a.letters[i[k:k + part]], b.letters[j[k:k + part]])
            left.append(i[k:k + part][found])
            right.append(j[k:k + part][found])
    return np.concatenate([*left, np.empty(0, int)]).astype(int), np.concatenate([*right, np.empty(0, int)]).astype(int)


def _compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words of every block; rows come block by block, the block's own words first."""
    block, own = None, []
    for frame in frames:
        found = []
        where = frame.block.to_numpy()
        guest = frame.guest.to_numpy()
        cuts = np.flatnonzero((where[1:] != where[:-1]) | (guest[1:] != guest[:-1])) + 1
        names, counts = frame.word.to_numpy(), frame.n.to_numpy()
        for i, j in zip([0, *cuts], [*cuts, len(frame)]):
            if where[i] != block:
                block, own = where[i], []
            lengths = np.array([len(w) for w in names[i:j]])
            for length in np.unique(lengths):  # guests may be one letter shorter
                at = i + np.flatnonzero(lengths == length)
                words = _Words(names[at].tolist(), counts[at])
                pairs = [(held, *near_pairs(held, words)) for held in own]
                if not guest[i]:
                    pairs.append((words, *near_pairs(words, words, same=True)))
                    own.append(words)
                for held, a, b in pairs:
                    found += [(held.words[a], words.words[b], words.n[b]), (words.words[b], held.words[a], held.n[a])]
        columns = [np.concatenate([np.empty(0, object), *c]) for c in zip(*found)] if found else [[], [], []]
        yield pd.DataFrame({"word": columns[0], "near": columns[1], "near_n": np.asarray(columns[2], np.int64)})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: all pairs of distinct ``words(word, n)`` one edit apart, in both directions."""
    groups = [F.length(F.col("word")) - F.length(F.translate("word", g, "")) for g in GROUPS]
    rest = F.length("word") - sum(groups[1:], groups[0])
    placed = words.select("word", "n", F.array(*groups, rest).alias("cell"))
    # A large block is cut, and each part is compared with itself, the parts after it and all guests.
    letters = F.aggregate("cell", F.lit(0), lambda a, x: a + x).cast("long")
    cells = (placed.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"))
             .select("cell", F.ceil(F.col("rows") * letters / BLOCK_LETTERS).cast("int").alias("parts")))

    def moved(cell: Column) -> Column:
        return F.array(*(F.array(*(cell[k] + step for k, step in enumerate(move))) for move in _moves()))

    part = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    at_home = (placed.join(cells, "cell").select("word", "n", "cell", part.alias("own"), F.explode(F.sequence(part, F.col("parts") - 1)).alias("part"))
               .withColumn("guest", F.col("part") != F.col("own")).drop("own"))
    away = (placed.select("word", "n", F.explode(moved(F.col("cell"))).alias("cell")).join(cells, "cell")
            .select("word", "n", "cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("guest")))
    block = F.concat_ws(".", F.col("cell").cast("array<string>"), F.col("part").cast("string"))
    return (at_home.unionByName(away).select(block.alias("block"), "guest", "word", "n").repartition("block")
            .sortWithinPartitions("block", "guest").mapInPandas(_compare, "word string, near string, near_n long"))


def spelling_variants(docs: DataFrame, text: str = "text", least_length: int = 7, least_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of at least that length and count.

    ``n_near`` counts the words one edit away.  The one of them used most (of
    equals, the first in code point order) is the word's ``form`` if it is used
    at least ``ratio`` times as often; ``root`` is where forms end, the word
    itself if it has none.  Null and empty texts have no words, repeated rows
    count as often as they occur, and other columns are not read.
    """
    require_checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text, least_length, least_count).checkpoint()
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    used = F.coalesce(-F.col("best.col1") >= ratio * F.col("n"), F.lit(False))
    found = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(used, F.col("best.near")).alias("form"),
                     F.when(used, -F.col("best.col1")).alias("form_n")).checkpoint())
    # Every step multiplies the count, so paths are short; each round doubles how far a root reaches.
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return (found.join(roots.drop("moved"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
