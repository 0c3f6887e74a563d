"""Distinct subjects per collection site over any period, from stored daily summaries.

A summary holds a sketch of the subjects that a site had specimens from on one
day.  Sketches merge, and a subject seen on several days counts once, so no
period needs the specimens again.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.publish import TableStore
from tessera.session import scratch_path
from tessera.sources.tables import Sources

SITE_DAYS = "site_days"
# Base-2 logarithm of a sketch's registers: a standard error below 1 %.
SKETCH_SIZE = 14


def summarise_days(specimens: DataFrame, samples: DataFrame, subjects: DataFrame) -> DataFrame:
    """``(collection_site, day, subjects, n_specimens)``: one row per site and day of receipt.

    Specimens are counted per visit and day first, so a visit that holds a large
    share of them joins as a few rows.  Those without a date are left out.
    """
    received = (specimens.where(F.col("received_on").isNotNull())
                .groupBy("sample_id", F.to_date("received_on").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    rows = (received.join(samples.select("sample_id", "sdg_id"), "sample_id")
            .join(subjects.select("sdg_id", F.col("u_collection_site").alias("collection_site")), "sdg_id"))
    return rows.groupBy("collection_site", "day").agg(
        F.hll_sketch_agg("sdg_id", SKETCH_SIZE).alias("subjects"), F.sum("n").alias("n_specimens"))


def add_days(store: TableStore, src: Sources, until: datetime.date | None = None) -> None:
    """Summarise the days after the last one stored, up to and without ``until``.

    The filter on the time of receipt reaches the scan, so earlier specimens are
    not read again.  Add a day when it is over: its summary is not changed later.
    """
    specimens = src.lab_aliquot.select("sample_id", "received_on")
    if store.exists(SITE_DAYS) and (last := store.read(SITE_DAYS).agg(F.max("day")).first()[0]):
        specimens = specimens.where(F.col("received_on") >= F.lit(last + datetime.timedelta(1)).cast("timestamp_ntz"))
    if until:
        specimens = specimens.where(F.col("received_on") < F.lit(until).cast("timestamp_ntz"))
    store.append(SITE_DAYS, summarise_days(specimens, src.lab_sample, src.lab_sdg_user))


def subjects_by_period(days: DataFrame, months: int = 12) -> DataFrame:
    """Subjects and specimens of every site in the ``months`` up to each month in which it received any."""
    month = F.trunc("day", "month").alias("first")
    by_month = days.groupBy("collection_site", month).agg(F.hll_union_agg("subjects").alias("subjects"), F.sum("n_specimens").alias("n"))
    periods = F.sequence("first", F.add_months("first", months - 1), F.make_ym_interval(F.lit(0), F.lit(1)))
    return (by_month.withColumn("month", F.explode(periods)).groupBy("collection_site", "month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("subjects")).alias("n_subjects"), F.sum("n").alias("n_specimens"),
                 F.max(F.col("first") == F.col("month")).alias("_received"))
            .where("_received").drop("_received"))


def site_subject_sketches(spark: SparkSession, source_dir: str, since: datetime.date = datetime.date(2016, 1, 1)) -> DataFrame:
    """Store the days before ``since``, add the later ones, and report the year up to each month."""
    store = TableStore(spark, scratch_path(spark, "site-days"))
    src = Sources(spark, source_dir)
    add_days(store, src, until=since)
    add_days(store, src)
    return subjects_by_period(store.read(SITE_DAYS))
