"""Broadcasting small lookup tables behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup broadcast to every executor; above it the join stays a shuffle join.
MAX_BROADCAST_ROWS = 100_000
# Largest total size of the stored files behind a broadcast lookup (compressed bytes).
MAX_BROADCAST_FILE_BYTES = 8 * 1024 * 1024


def _input_bytes(df: DataFrame) -> int | None:
    """Total size of the files a DataFrame reads, from file metadata (no Spark job)."""
    files = df.inputFiles()
    if not files:
        return None
    sc = df.sparkSession.sparkContext
    path_cls = sc._jvm.org.apache.hadoop.fs.Path
    conf = sc._jsc.hadoopConfiguration()
    total = 0
    for f in files:
        p = path_cls(f)
        total += p.getFileSystem(conf).getFileStatus(p).getLen()
    return total


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                      max_file_bytes: int = MAX_BROADCAST_FILE_BYTES) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged.

    A DataFrame read from files is bounded by the size of those files (a
    projection, filter or distinct of them is no larger), checked from file
    metadata.  Otherwise rows are counted, stopping after ``max_rows + 1``.
    """
    size = _input_bytes(df)
    if size is not None:
        return F.broadcast(df) if size <= max_file_bytes else df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
