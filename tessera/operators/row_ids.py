"""Gap-free row numbering (1..N) that scales out.

A global ``row_number() OVER (ORDER BY ...)`` runs in a single task.  Instead,
rows are spread over ``16 ** hex_digits`` buckets by the MD5 of a unique key,
numbered inside their bucket, and shifted by the row count of all earlier
buckets.  The result equals one global ``row_number`` ordered by
``(md5 prefix, key...)``:

* it is deterministic, so a recomputed task (lost executor) gives the same ids;
* buckets are uniform even when one value of the data holds a third of all
  rows, because the hashed key is unique;
* the only data moved besides the one shuffle is the per-bucket count table,
  whose size is bounded by the bucket count (not by the data), so it is
  broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HEX_DIGITS = 4  # 65,536 buckets


def bucket_of(key_cols: Sequence[str], hex_digits: int = DEFAULT_HEX_DIGITS) -> Column:
    """Hex prefix of the MD5 of the key's decimal text, joined with ``'|'``."""
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    return F.substring(F.md5(text), 1, hex_digits)


def assign_row_ids(df: DataFrame, key_cols: Sequence[str], id_col: str = "id",
                   id_type: str = "bigint", hex_digits: int = DEFAULT_HEX_DIGITS) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N without gaps.

    ``key_cols`` must identify a row uniquely; the numbering order is
    ``(substr(md5(key text), 1, hex_digits), key_cols...)``.
    """
    bucket = "_rid_bucket"
    rn = "_rid_rn"
    numbered = (df.withColumn(bucket, bucket_of(key_cols, hex_digits))
                .withColumn(rn, F.row_number().over(
                    Window.partitionBy(bucket).orderBy(*[F.col(c).asc_nulls_first() for c in key_cols]))))
    # One row per non-empty bucket; the window below sees at most 16**hex_digits rows.
    counts = numbered.groupBy(bucket).agg(F.max(rn).alias("_rid_n"))
    offsets = counts.select(
        bucket,
        F.coalesce(F.sum("_rid_n").over(
            Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_rid_off"))
    out = (numbered.join(F.broadcast(offsets), bucket)
           .withColumn(id_col, (F.col("_rid_off") + F.col(rn)).cast(id_type))
           .drop(bucket, rn, "_rid_off"))
    return out.select(id_col, *[c for c in out.columns if c != id_col])


def row_id_order_sql(key_exprs: Sequence[str], hex_digits: int = DEFAULT_HEX_DIGITS) -> str:
    """The ``ORDER BY`` text that gives the same numbering in a SQL engine with ``md5``."""
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in key_exprs)
    return f"substr(md5({text}), 1, {hex_digits}), " + ", ".join(f"{k} ASC NULLS FIRST" for k in key_exprs)
