"""Near-duplicate documents: an exact Jaccard self-join of word shingles.

Two sets that are similar enough share a shingle among the first few of both,
under any order of all shingles.  The first order puts frequent shingles last,
so that a passage which many documents share brings no pairs together; the
candidates it finds must also share first shingles under two more orders before
their sets are compared.

Only classes of linked documents are asked for, so groups of copies need no
pairs of their own: equal sets count as one, and sets that agree in a sketch are
linked through one of them beforehand.  The join then looks for links between
classes only, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.token_counts import slices
from tessera.operators.graph import edge_components
from tessera.operators.skew import salted_join
from tessera.session import require_checkpoint_dir

# Frequent shingles put last, those in most documents first; bounds the broadcast to 8 MB.
# The order holds for any choice, so this changes the work only.
FREQUENT = 500_000
# Shingles counted at a time, and repeats among them from which one may be frequent.
COUNTED = 2_000_000
REPEATS = 3
FURTHER_ORDERS = 2
# Characters of texts handled at a time; bounds the memory of a worker.
SLICE_CHARS = 250_000
SKETCH = 12
SKETCH_KEYS = 4
SKETCH_AGREES = 8
# Bits that say which documents' texts a comparison needs; 1 MB.
NEEDED_BITS = 23


SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
BASE = 0x9E3779B97F4A7C15
BYTES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
LISTED_BITS = 22
POWER_BITS = 19


@lru_cache(2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    found = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        power = np.full(1 << bits, base, np.uint64)
        power[0] = 1
        found.append(np.multiply.accumulate(power))
    return tuple(found)


def mix(x: np.ndarray, order: int) -> np.ndarray:
    """A different shuffle of 64-bit numbers for each order."""
    x = (x ^ np.uint64(order * BASE & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, one text after the other, and where each text's words end.

    Words are runs of characters other than ASCII white space, A to Z in lower case.
    A word's hash is a difference of running sums, so all are computed together.
    """
    parts = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(SPACES[data])) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(POWER_BITS, len(data).bit_length()))
    sums = np.cumsum(BYTES[data] * power[:len(data)])
    found = mix((sums[ends - 1] - sums[starts - 1]) * inverse[starts], 0)
    return found, np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))


def shingles(texts: list[str], size: int) -> list[np.ndarray]:
    """For each text, sorted hashes of its distinct runs of ``size`` words; a shorter text is one run."""
    hashes, ends = word_hashes(texts)
    factors = [np.uint64(pow(BASE, 3 + 2 * k, 1 << 64)) for k in range(size)]
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs += hashes[k:k + len(runs)] * factors[k]
    runs = mix(runs, size)
    found, start = [], 0
    for end in ends.tolist():
        if end - start >= size:
            found.append(np.unique(runs[start:end - size + 1]))
        else:
            words = hashes[start:end]
            found.append(mix((words * np.array(factors[:len(words)], np.uint64)).sum(keepdims=True), len(words)) if len(words) else words)
        start = end
    return found


@dataclass
class FrequentShingles:
    """Sorted shingles with their counts, and which first bits occur among them."""

    names: np.ndarray
    counts: np.ndarray

    def __post_init__(self):
        self.listed = np.zeros(1 << LISTED_BITS, bool)
        self.listed[self.names >> np.uint64(64 - LISTED_BITS)] = True

    def first(self, found: np.ndarray, least: int) -> np.ndarray:
        """The shingles of a set that a similar set must share one of, frequent ones last."""
        number = len(found) - -(-least * len(found) // 100) + 1
        place = mix(found, 2) >> np.uint64(20)
        often = np.flatnonzero(self.listed[found >> np.uint64(64 - LISTED_BITS)])
        at = np.minimum(np.searchsorted(self.names, found[often]), len(self.names) - 1)
        same = self.names[at] == found[often] if len(self.names) else at < 0
        place[often[same]] |= self.counts[at[same]] << np.uint64(44)
        first = np.flatnonzero(place <= np.partition(place, number - 1)[number - 1])
        return found[first[np.argsort(place[first], kind="stable")]]


def frequent_shingles(rows: DataFrame, size: int, most: int = FREQUENT) -> FrequentShingles:
    """Shingles that occur in many documents, and about how many."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for frame in frames:
            for a, b in slices(frame.text, SLICE_CHARS):
                held += shingles(frame.text.iloc[a:b].tolist(), size)
                n += sum(map(len, held[a - b:]))
                if n > COUNTED:
                    yield repeated(held)
                    held, n = [], 0
        yield repeated(held)

    def repeated(held: list[np.ndarray]) -> pd.DataFrame:
        names, counts = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
        often = counts >= REPEATS
        return pd.DataFrame({"shingle": names[often].view(np.int64), "n": counts[often]})

    found = (rows.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "shingle").limit(most).toPandas())
    names = found.shingle.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(names)
    return FrequentShingles(names[order], np.minimum(found.n.to_numpy(np.int64), (1 << 20) - 1).astype(np.uint64)[order])


def id_bit() -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(1 << NEEDED_BITS))


def marked(bits: np.ndarray, at: pd.Series) -> np.ndarray:
    at = at.to_numpy()
    return bits[at >> 3] << (at & 7) & 128 > 0


def needed_bits(pairs: DataFrame) -> Broadcast:
    """A bitmap of fixed size that has the bits of all ids in ``pairs(a, b)``, to leave out most other rows early."""
    def collect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(1 << NEEDED_BITS, bool)
        for frame in frames:
            seen[frame.bit] = True
        yield pd.DataFrame({"seen": [np.packbits(seen).tobytes()]})

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).select(id_bit().alias("bit"))
    seen = np.zeros(1 << NEEDED_BITS - 3, np.uint8)
    for row in ids.coalesce(16).mapInPandas(collect, "seen binary").toLocalIterator():
        seen |= np.frombuffer(row.seen, np.uint8)
    return pairs.sparkSession.sparkContext.broadcast(seen)


def extract(found: np.ndarray, least: int) -> tuple[int, list[int], list[bytes]]:
    """First shingles of a set under each further order, as 16-bit numbers, to tell whether a similar set is possible.

    Of sets with at least ``needed`` shingles in common, the first ones share
    ``share`` or more if each extract goes that far beyond the shingles that may
    differ.  Returns ``share``, and for each order how many shingles fell
    together with others, and the numbers.
    """
    needed = -(-least * len(found) // 100)
    share = min(needed, max(1, len(found) // 8))
    number = len(found) - needed + share
    numbers = [np.unique(np.partition(mix(found, 3 + k), number - 1)[:number].astype(np.uint16)) for k in range(FURTHER_ORDERS)]
    return share, [number - len(n) for n in numbers], [n.tobytes() for n in numbers]


def may_link(a: tuple, b: tuple) -> bool:
    """Whether two sets with these extracts may be similar enough; never false for sets that are."""
    return all(len(np.intersect1d(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), True)) + lost >= min(a[0], b[0])
               for lost, x, y in zip(a[1], a[2], b[2]))


def _with_both(pairs: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """``pairs(a, b)`` with a column of the rows that ``a`` and ``b`` name."""
    return (pairs.join(rows.select(F.col("id").alias("a"), F.col(column).alias(f"{column}_a")), "a")
            .join(rows.select(F.col("id").alias("b"), F.col(column).alias(f"{column}_b")), "b"))


def linked(pairs: DataFrame, rows: DataFrame, size: int, least: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` whose sets are similar enough."""
    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:  # left out here and not before, as a filter in Python would keep another worker busy
            frame = frame[marked(first.value, frame.bit)]
            for i, j in slices(frame.text, SLICE_CHARS):
                part = frame.iloc[i:j]
                yield pd.DataFrame({"id": part.id.array, "extract": [
                    dict(zip(("share", "lost", "numbers"), extract(s, least))) if len(s) else None for s in shingles(part.text.tolist(), size)]})

    def select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keep = [x is not None and y is not None and may_link(tuple(x.values()), tuple(y.values()))
                    for x, y in zip(frame.extract_a, frame.extract_b)]
            yield frame.loc[keep, ["a", "b"]]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length = frame.text_a.str.len() + frame.text_b.str.len()
            for _, part in frame.groupby((length.cumsum() - length) // SLICE_CHARS):
                texts = dict(zip(part.a, part.text_a)) | dict(zip(part.b, part.text_b))
                known = dict(zip(texts, shingles(list(texts.values()), size)))
                both = np.array([len(np.intersect1d(known[a], known[b], True)) for a, b in zip(part.a, part.b)])
                sizes = np.array([len(known[a]) + len(known[b]) for a, b in zip(part.a, part.b)])
                yield part.loc[(both > 0) & (100 * both >= least * (sizes - both)), ["a", "b"]]

    @F.pandas_udf("boolean")
    def fetched(at: pd.Series) -> pd.Series:
        return pd.Series(marked(second.value, at))

    pairs = pairs.checkpoint()
    first = needed_bits(pairs)
    extracts = (rows.select("id", "text", id_bit().alias("bit"))
                .mapInPandas(describe, "id long, extract struct<share int, lost array<int>, numbers array<binary>>"))
    likely = _with_both(pairs, extracts, "extract").mapInPandas(select, "a long, b long").checkpoint()
    second = needed_bits(likely)
    return _with_both(likely, rows.where(fetched(id_bit())), "text").mapInPandas(compare, "a long, b long").checkpoint()


def possible_pairs(left: DataFrame, right: DataFrame, condition: Column, least: int) -> DataFrame:
    """Pairs ``(a, b, shared)`` of different classes that share a leading shingle early enough for a link.

    Two linked sets have at least ``needed`` shingles in common.  All of them come at or after the first one in
    both sets, so a shingle with fewer than that many left in either set cannot be the first.
    """
    right = right.select("token", *(F.col(c).alias(f"{c}_b") for c in ("id", "place", "n", "component")))
    needed = F.ceil((F.col("n") + F.col("n_b")) * least / (100 + least) - 1e-6)
    early = (F.col("n") - F.col("place") >= needed) & (F.col("n_b") - F.col("place_b") >= needed)
    return (left.join(right, "token").where(condition & early & (F.col("component") != F.col("component_b")))
            .groupBy(F.col("id").alias("a"), F.col("id_b").alias("b")).agg(F.count(F.lit(1)).alias("shared")))


def central_pairs(postings: DataFrame, links: DataFrame, least: int) -> DataFrame:
    """At most one pair for each document, with the centre of another class that it shares most leading shingles with.

    The centre of a shingle is its document with the most links so far.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    centres = (postings.join(ends, "id").groupBy("token")
               .agg(F.max_by(F.struct("id", "place", "n", "component"), F.struct("links", "id")).alias("centre"))
               .select("token", "centre.*"))
    return (possible_pairs(postings, centres, F.lit(True), least)
            .groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b")))


def similar_documents(docs: DataFrame, size: int = 5, least: int = 80, text: str = "text",
                      id_column: str = "doc_id") -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row.

    Two documents link when 100 * intersection >= ``least`` * union of their
    sets of ``size``-word shingles; ``component_id`` is the smallest id
    reachable by links.  Null and blank texts have no shingles and link with
    nothing, nor do rows with a null id.  Rows that share an id are one document
    in the result's classes, so ids should be unique.
    """
    require_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(rows, size))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factors = np.random.default_rng(2).integers(1 << 62, 1 << 63, SKETCH, np.uint64) | np.uint64(1)
        for frame in frames:
            out = []
            for found in (f for a, b in slices(frame.text, SLICE_CHARS) for f in shingles(frame.text.iloc[a:b].tolist(), size)):
                marks = [(found * factor).min() for factor in factors] if len(found) else []
                out.append((len(found), int(found.sum(dtype=np.uint64).view(np.int64)),
                            int(np.bitwise_xor.reduce(mix(found, 99)).view(np.int64)), np.array(marks, np.uint64).view(np.int64)))
            part = pd.DataFrame(out, columns=["n", "total", "parity", "sketch"])
            part.insert(0, "id", frame.id.array)
            yield part

    sets = rows.mapInPandas(describe, "id long, n long, total long, parity long, sketch array<long>").checkpoint()
    some = sets.where((F.col("n") > 0) & F.col("id").isNotNull())
    equal = ["n", "total", "parity"]
    firsts = some.groupBy(*equal).agg(F.min(F.struct("id", "sketch")).alias("first")).select(*equal, "first.*")
    # One text may have very many copies, which are dealt to several tasks.
    holders = firsts.select("total", F.col("n").alias("n_b"), F.col("parity").alias("parity_b"), F.col("id").alias("b"))
    copies = (salted_join(some.select("id", *equal), holders, "total", ["id"])
              .where((F.col("n") == F.col("n_b")) & (F.col("parity") == F.col("parity_b"))).select(F.col("id").alias("a"), "b"))

    # Links through one document for all that share a mark of the sketch and agree in most others.
    marks = firsts.select("id", "sketch", F.posexplode(F.slice("sketch", 1, SKETCH_KEYS)).alias("k", "mark"))
    hubs = marks.groupBy("k", "mark").agg(F.min(F.struct("id", "sketch")).alias("hub"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    agree = F.aggregate(F.zip_with("sketch", "hub.sketch", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    stars = (marks.join(hubs, ["k", "mark"]).where((F.col("id") != F.col("hub.id")) & (agree >= SKETCH_AGREES))
             .groupBy(F.col("id").alias("a")).agg(F.max_by("hub.id", F.struct(agree, "hub.id")).alias("b")))
    near = linked(stars, rows, size, least)
    classes = edge_components(near)

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b in slices(frame.text, SLICE_CHARS):
                part = frame.iloc[a:b]
                sets = shingles(part.text.tolist(), size)
                first = [shared.value.first(s, least) if len(s) else s for s in sets]
                n = [len(f) for f in first]
                yield pd.DataFrame({"token": np.concatenate(first).view(np.int64), "id": np.repeat(part.id.to_numpy(np.int64), n),
                                    "place": np.concatenate([np.arange(k, dtype=np.int32) for k in n]),
                                    "n": np.repeat(np.array([len(s) for s in sets], np.int32), n)})

    # The count below uses every column and all have values, so that it reads the same shuffle as the join.
    postings = (rows.where(F.col("id").isNotNull()).mapInPandas(index, "token long, id long, place int, n int")
                .where(F.col("token").isNotNull() & F.col("id").isNotNull()).repartition("token"))
    several = (postings.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.min("place").alias("place"),
                                             F.min("n").alias("n"))
               .where((F.col("low") < F.col("high")) & (F.col("place") < F.col("n"))))
    same = copies.withColumnRenamed("a", "id").withColumnRenamed("b", "first")
    open_ = (postings.join(several.select("token"), "token")
             .join(same.where(F.col("id") == F.col("first")).select("id"), "id")  # one document of equal sets
             .join(classes.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")).checkpoint())
    # Large groups of near copies would still fall into many classes here, so they are linked through their centres.
    near = near.unionByName(linked(central_pairs(open_, near, least), rows, size, least)).checkpoint()
    classes = edge_components(near)
    open_ = (open_.drop("component").join(classes.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("component", F.coalesce("component", "id")))
    between = (open_.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .where(F.col("low") < F.col("high")).select("token"))
    left = open_.join(between, "token")
    far = linked(possible_pairs(left, left, F.col("id") < F.col("id_b"), least).select("a", "b"), rows, size, least)
    found = edge_components(copies.unionByName(near).unionByName(far)).withColumnRenamed("node", "id")
    return (sets.join(found, "id", "left")
            .select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")))
