"""Reading a relational source over JDBC as parallel, typed partitions.

The lab inventory lives in a relational database.  ``jdbc_extract`` reads a
table or query in ``num_partitions`` slices of a numeric key range, so the
copy is spread over executors; ``num_partitions`` also caps the concurrent
connections the source sees.  Bounds come from the source itself (one small
``min``/``max`` query) unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
                 num_partitions: int = 8, fetch_size: int = 10_000, bounds: tuple[int, int] | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table_or_query`` (a table name or ``(SELECT ...) alias``) from ``url``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    if bounds is None:
        probe = (spark.read.format("jdbc").option("url", url)
                 .option("dbtable", f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                    f"FROM {table_or_query}) b"))
        for k, v in (properties or {}).items():
            probe = probe.option(k, v)
        row = probe.load().first()
        if row is None or row["lo"] is None:
            return reader.load()
        bounds = (int(row["lo"]), int(row["hi"]))
    return (reader.option("partitionColumn", partition_column).option("lowerBound", bounds[0])
            .option("upperBound", bounds[1] + 1).option("numPartitions", num_partitions).load())
