"""Mixing overlapping sources to target weights by a min-cost flow.

Documents that belong to the same set of sources are interchangeable for the
mix, so only their total size matters: one node of a small network stands for
each such pattern.  A pattern feeds the sources it belongs to; its first pass
over the documents is free and each further pass costs more than the one
before, so repetition is spread before it is deepened.  The cheapest flow says
how many words every pattern gives, and a seeded order of its documents says
which of them give.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Patterns that the network may have; they are collected to the driver.
MAX_PATTERNS = 100_000
# The seeded order is cut by its first bits, and only the range where a pattern's words end is sorted.
RANGE_BITS = 10


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: list[float], total: float, most: float) -> dict:
    """Targets by source: ``total`` shared by weight, none above ``most`` times its source's size.

    Sources are taken in code point order, null last, and the weights repeat.
    What a full source cannot take is shared again among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    while free:
        left = total - sum(target.values())
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full} if full else {s: unit * weight[s] for s in free}
        free = free - full if full else set()
    return target


def route(capacity: dict, quota: dict, passes: int) -> dict:
    """Words of each pattern for each of its sources, at the lowest repetition cost.

    ``capacity`` has the words of each pattern (a tuple of sources), ``quota``
    those each source wants.  Pass k over a pattern costs k * k a word.
    Augments along cheapest paths until no path is left.
    """
    flow = {(p, s): 0 for p in capacity for s in p if s in quota}
    given, got = dict.fromkeys(capacity, 0), dict.fromkeys(quota, 0)
    members: dict = {s: [p for p in capacity if s in p] for s in quota}

    def cost(p) -> float:
        return (given[p] // capacity[p]) ** 2 if capacity[p] and given[p] < passes * capacity[p] else float("inf")

    while True:
        # Cheapest way to each pattern: its own next pass, or taking over from a pattern that can give more.
        best = {p: (cost(p), None, None) for p in capacity}
        queue = sorted((p for p in best if best[p][0] < float("inf")), key=lambda p: best[p][0])
        reached: set = set()
        for p in queue:  # taking over costs nothing, so the cheapest patterns settle first
            stack = [p]
            while stack:
                a = stack.pop()
                if a in reached:
                    continue
                reached.add(a)
                for s in (s for s in a if s in quota):
                    for b in members[s]:
                        if b not in reached and flow[b, s] > 0 and best[b][0] > best[p][0]:
                            best[b] = (best[p][0], a, s)
                            stack.append(b)
        open_ends = [(best[p][0], i, p, s) for i, (p, s) in enumerate(flow) if got[s] < quota[s] and best[p][0] < float("inf")]
        if not open_ends:
            return flow
        _, _, p, s = min(open_ends, key=lambda x: x[:2])
        path, a = [(p, s)], p
        amount = quota[s] - got[s]
        while best[a][1] is not None:
            _, before, through = best[a]
            amount = min(amount, flow[a, through])
            path.append((a, through, before))
            a = before
        amount = min(amount, capacity[a] - given[a] % capacity[a])
        given[a] += amount
        got[s] += amount
        flow[p, s] += amount
        for b, through, before in path[1:]:
            flow[b, through] -= amount
            flow[before, through] += amount


@dataclass
class Mix:
    """``docs`` with what the mix takes, and the target of every source."""

    docs: DataFrame
    sizes: dict
    targets: dict


def mix_sources(docs: DataFrame, weights: list[float], share: float, most: int = 2, size: Column | None = None,
                sources: Column | None = None, id_column: str = "doc_id", seed: int = 0) -> Mix:
    """Add ``size`` and ``taken`` (words the mix takes, repeats counted) to every document.

    ``sources`` is an array of the sources a document belongs to (by default
    its ``source``); the mix is ``share`` times all words.  Each pattern gives
    whole passes over its documents, then one more of the first documents in
    an order hashed from ``seed`` and the id; the last of these gives only the
    words still missing, so the words taken meet the flow to the word.  No
    document gives more than ``most`` times its size.  Documents without words
    or sources give nothing.  Rows that share an id are taken alike.
    """
    size = word_count() if size is None else size
    sources = F.array("source") if sources is None else sources
    columns = [c for c in docs.columns if c not in ("size", "taken", "_pattern", "_order")]
    sized = docs.select(*columns, size.alias("size"), F.array_distinct(F.array_sort(sources)).alias("_pattern"),
                        F.xxhash64(F.lit(seed), F.col(id_column).cast("string")).alias("_order"))
    small = sized.select("_pattern", "_order", "size", F.shiftrightunsigned("_order", 64 - RANGE_BITS).alias("_range")).checkpoint()
    found = small.groupBy("_pattern").agg(F.sum("size").alias("n")).limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} sets of sources")
    capacity = {tuple(r["_pattern"]): r.n for r in found if r["_pattern"] is not None}
    sizes: dict = {}
    for pattern, n in capacity.items():
        for s in pattern:
            sizes[s] = sizes.get(s, 0) + n
    targets = share_targets(sizes, weights, share * sum(capacity.values()), most)
    flow = route(capacity, {s: round(t) for s, t in targets.items()}, most)
    given = dict.fromkeys(capacity, 0)
    for (p, _), n in flow.items():
        given[p] += n
    spark = docs.sparkSession
    kind = sized.schema["_pattern"].dataType.simpleString()
    plan = spark.createDataFrame([(list(p), n // max(1, capacity[p]), n % max(1, capacity[p])) for p, n in given.items()],
                                 f"_pattern {kind}, _passes long, _rest long")
    key = F.to_json(F.struct("_pattern"), {"ignoreNullFields": "false"})
    plan = plan.select(key.alias("_key"), "_passes", "_rest")
    small = small.withColumn("_key", key)
    # Where the extra pass ends: first the range of the seeded order, then the place inside it.
    ranges = small.groupBy("_key", "_range").agg(F.sum("size").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("_key").orderBy("_range")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = (ranges.withColumn("_before", before).join(F.broadcast(plan), "_key")
           .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("n")))
           .select("_key", "_range", "_before", "_rest"))
    places = (small.join(F.broadcast(cut), ["_key", "_range"]).groupBy("_key", "_order", "_before", "_rest")
              .agg(F.sum("size").alias("n")))
    order = Window.partitionBy("_key").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    ends = (places.withColumn("_before", F.col("_before") + F.coalesce(F.sum("n").over(order), F.lit(0)))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_rest") < F.col("_before") + F.col("n")))
            .select("_key", F.col("_order").alias("_end"), ((F.col("_rest") - F.col("_before")) / F.col("n")).alias("_part"))
            .collect())
    ends = spark.createDataFrame([tuple(r) for r in ends], "_key string, _end long, _part double")
    rules = plan.join(F.broadcast(ends), "_key", "left")
    # The order is that of _order read as an unsigned number, as its ranges are.
    flip = F.lit(-(1 << 63))
    at, end = F.col("_order").bitwiseXOR(flip), F.col("_end").bitwiseXOR(flip)
    extra = (F.when(at < end, F.col("size")).when(at == end, F.round(F.col("size") * F.col("_part")).cast("long"))
             .otherwise(F.lit(0)))
    taken = F.coalesce(F.col("_passes") * F.col("size") + extra, F.lit(0)).cast("long")
    mixed = (sized.withColumn("_key", key).join(F.broadcast(rules), "_key", "left")
             .select(*columns, "size", taken.alias("taken")))
    return Mix(mixed, sizes, targets)
