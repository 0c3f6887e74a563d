"""Structured Streaming jobs: crosswalk ingestion, specimen arrival counts and overdue specimens.

All keep their progress in a checkpoint folder on the shared file system, so
a restarted query resumes where it stopped, and all write through
``foreachBatch`` in a way that makes a replayed micro-batch harmless:

* the crosswalk stream publishes each batch in one commit that records the
  batch number, so readers see whole batches and a page is applied exactly once;
* the arrivals stream keeps running counts in Spark's state store (no
  watermark, so late rows still update their day) and upserts each batch's
  changed groups into a small published result table;
* the overdue watch appends what each batch tells about every visit.  These
  notes merge in any order, so a row is never too late to lift an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.scalars import excluded_status
from tessera.operators.publish import TableStore
from tessera.plans.identity import crosswalk_rows
from tessera.plans.lab import DISPOSAL_LOCATION
from tessera.session import scratch_path
from tessera.sources.tables import table_path

LINK_STREAM_COLUMNS = ("ehb_id", "external_system_id", "external_id", "organization_id",
                       "organization_subject_id", "dob", "created", "payload_id")
LINK_STREAM_TABLE = "streamed_links"
ARRIVALS_TABLE = "specimen_arrivals"
ARRIVAL_KEYS = ("day", "unit_id")
VISIT_NOTES = "visit_notes"


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or one file (read from its folder by name)."""
    schema = spark.read.parquet(path).schema
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def start_link_ingest(spark: SparkSession, pages_path: str, store: TableStore, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Decode landed pages as they arrive and append their crosswalk rows to the published table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = crosswalk_rows(batch).select(*LINK_STREAM_COLUMNS)
        store.publish(append={LINK_STREAM_TABLE: rows}, mark=(checkpoint, batch_id))

    writer = (read_stream(spark, pages_path, max_files_per_trigger).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def arrival_counts(aliquots: DataFrame) -> DataFrame:
    """Running arrivals per (day, unit); works on a stream or a batch DataFrame."""
    return (aliquots.groupBy(F.to_date(F.col("received_on")).alias("day"), "unit_id")
            .agg(F.count(F.lit(1)).alias("n_arrivals"),
                 F.count(F.when(F.col("location_id") == DISPOSAL_LOCATION, 1)).alias("n_at_disposal"),
                 F.count(F.when(excluded_status("status"), 1)).alias("n_excluded")))


def upsert_groups(current: DataFrame, changed: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Replace rows of ``current`` whose key (NULL-safe) appears in ``changed``; add the rest."""
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(changed[k])
        cond = c if cond is None else cond & c
    kept = current.join(changed.select(*keys), cond, "left_anti")
    return kept.unionByName(changed.select(*current.columns))


def start_arrivals(spark: SparkSession, aliquot_path: str, store: TableStore, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the arrival counts table current; a late row updates its day's counts."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if store.exists(ARRIVALS_TABLE):
            merged = upsert_groups(store.read(ARRIVALS_TABLE), batch, ARRIVAL_KEYS)
        else:
            merged = batch
        store.replace({ARRIVALS_TABLE: merged})

    counts = arrival_counts(read_stream(spark, aliquot_path).select("received_on", "unit_id", "location_id", "status"))
    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_overdue_watch(spark: SparkSession, visits_path: str, specimens_path: str, store: TableStore, checkpoint: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow visits and specimens; ``overdue_visits`` tells from what was noted which visits wait too long."""
    def received(path: str) -> DataFrame:
        return read_stream(spark, path, max_files_per_trigger).where(F.col("received_on").isNotNull())

    visits = received(visits_path).select("sample_id", "received_on", F.struct("received_on", "sdg_id").alias("visit"))
    specimens = received(specimens_path).select("sample_id", "received_on", F.col("received_on").alias("specimen"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        notes = batch.groupBy("sample_id").agg(F.max("visit").alias("visit"), F.min("specimen").alias("first_specimen"),
                                               F.max("received_on").alias("latest"))
        store.publish(append={VISIT_NOTES: notes}, mark=(checkpoint, batch_id))

    writer = (visits.unionByName(specimens, allowMissingColumns=True).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def overdue_visits(notes: DataFrame, wait_days: int = 30) -> DataFrame:
    """Visits without a specimen up to ``wait_days`` after them, as of the latest receipt of all.

    Of repeated rows of a visit the latest one counts.
    """
    visits = notes.groupBy("sample_id").agg(F.max("visit").alias("visit"), F.min("first_specimen").alias("first_specimen"))
    due = visits.select("sample_id", "visit.sdg_id", "visit.received_on", "first_specimen",
                        (F.col("visit.received_on") + F.make_dt_interval(F.lit(wait_days))).alias("due_at"))
    late = F.col("first_specimen").isNull() | (F.col("first_specimen") > F.col("due_at"))
    return (due.where(late & (F.col("due_at") < notes.agg(F.max("latest")).scalar()))
            .select("sample_id", "sdg_id", "received_on", "due_at"))


# --- (spark, source_dir) entry points -------------------------------------------------------

def link_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "link-stream")
    store = TableStore(spark, f"{base}/tables")
    start_link_ingest(spark, table_path(source_dir, "link_payloads"), store, f"{base}/checkpoint").awaitTermination()
    return store.read(LINK_STREAM_TABLE).select(*LINK_STREAM_COLUMNS)


def specimen_arrivals_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    base = scratch_path(spark, "arrivals-stream")
    store = TableStore(spark, f"{base}/tables")
    q = start_arrivals(spark, table_path(source_dir, "lab_aliquot"), store, f"{base}/checkpoint")
    q.awaitTermination()
    return store.read(ARRIVALS_TABLE)


def overdue_specimens_stream(spark: SparkSession, source_dir: str, wait_days: int = 30) -> DataFrame:
    base = scratch_path(spark, "overdue-stream")
    store = TableStore(spark, f"{base}/tables")
    start_overdue_watch(spark, table_path(source_dir, "lab_sample"), table_path(source_dir, "lab_aliquot"), store,
                        f"{base}/checkpoint").awaitTermination()
    return overdue_visits(store.read(VISIT_NOTES), wait_days)
