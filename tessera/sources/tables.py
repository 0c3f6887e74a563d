"""Reading the raw source tables (one Parquet dataset per table under a folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

IDENTITY_TABLES = ("link_payloads",)
FORM_TABLES = ("form_exports", "form_dictionary")
LAB_TABLES = (
    "lab_sdg", "lab_sdg_user", "lab_sample", "lab_sample_user", "lab_aliquot",
    "lab_aliquot_user", "lab_aliquot_formulation", "lab_unit", "lab_phrase_entry",
)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


class Sources:
    """Lazily opened raw tables of one source folder, by table name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.source_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the scan yields fewer partitions than that.

    Landed pages are few, large text rows whose parsing dominates the cost; a
    small table of them is one file split, so one task would parse them all.
    Large inputs already have many splits and are returned unchanged (no
    shuffle is added).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
