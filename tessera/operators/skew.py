"""Joins that stay balanced when one key holds a large share of the rows.

A hash-partitioned join sends all rows of a key to one task.  ``salted_join``
first finds the keys of the large side that hold more than ``share`` of its
rows (one partial aggregation; at most ``1/share`` keys qualify, so the list
is small and bounded).  Only those keys are salted: their large-side rows are
spread over ``salts`` buckets by a hash of a row-identifying column, and their
small-side rows are copied once per bucket.  Other keys join as usual.  The
result equals the plain join for inner and left joins (large side on the left).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DEFAULT_SHARE = 0.01
DEFAULT_SALTS = 64


def hot_keys(df: DataFrame, key: str, share: float = DEFAULT_SHARE) -> list:
    """Values of ``key`` holding more than ``share`` of the rows (at most ``1/share`` values).

    One job: per-key counts are combined map-side, the total is observed while
    the largest counts are taken, and only those few rows reach the driver.
    Pass a DataFrame of just the key column, ideally straight from a table scan.
    """
    limit = int(1 / share) + 1
    totals = Observation("key_rows")
    counts = df.select(key).where(F.col(key).isNotNull()).groupBy(key).count()
    top = counts.observe(totals, F.sum("count").alias("total")).orderBy(F.col("count").desc()).limit(limit).collect()
    total = totals.get.get("total") or 0
    return [r[key] for r in top if total and r["count"] > share * total]


def salted_join(large: DataFrame, small: DataFrame, key: str, salt_by: Sequence[str], how: str = "inner",
                share: float = DEFAULT_SHARE, salts: int = DEFAULT_SALTS,
                detect_on: DataFrame | None = None) -> DataFrame:
    """``large.join(small, key, how)`` with hot keys of ``large`` spread over ``salts`` tasks.

    ``salt_by`` names large-side columns whose hash spreads a hot key's rows.
    ``detect_on`` is a cheaper DataFrame with the same key distribution (such
    as the key column of the scanned base table) used to find hot keys; salting
    a key that turns out less hot only costs a few copied dimension rows.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(detect_on if detect_on is not None else large, key, share)
    if not hot:
        return large.join(small, key, how)
    is_hot: Column = F.col(key).isin(hot)
    spread_by = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salts))
    big = large.withColumn("_salt", F.when(is_hot, spread_by).otherwise(F.lit(0)).cast("int"))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    dim = small.withColumn("_salt", F.explode(copies))
    return big.join(dim, [key, "_salt"], how).drop("_salt")
