"""Entry-point jobs that write tables: staging, transform, cleanup, full run and lab staging.

Each job takes a ``TableStore`` target and publishes through its commit log,
so every table (or group of tables) appears whole or not at all.  The
``(spark, source_dir)`` variants run a job against a fresh target folder
under the session's checkpoint folder and return the job's summary rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tessera.operators.constraints import check_or_raise, violation_report
from tessera.operators.lookup import bounded_broadcast
from tessera.operators.publish import TableStore
from tessera.plans import forms as FM
from tessera.plans import lab as LB
from tessera.plans.identity import (
    build_final_link,
    build_hashed_link,
    build_portal_subject,
    crosswalk_rows,
    number_link,
)
from tessera.session import checkpointed, scratch_path
from tessera.sources.form_csv import collect_layouts, form_table
from tessera.sources.tables import LAB_TABLES, Sources, read_source

RAW_LINK = "ehb_link_raw"
HASHED_LINK = "ehb_link_md5"
FINAL_LINK = "ehb_link"
PORTAL_SUBJECT = "portal_subject"
RUN_LOG = "etl_stats"
LINK_PAGES = "ehb_link_pages"
LINK_ROWS = "ehb_link_rows"
APPLIED = "etl_applied"
FORM_OUTPUTS = ("subject", "meal", "visit", "visit_medications")

RUN_LOG_SCHEMA = StructType([StructField("etl_datetime", TimestampNTZType())])
CBIO_SCHEMA = StructType([
    StructField("internal_id", IntegerType()), StructField("stable_id", StringType()),
    StructField("sdg_id", StringType()), StructField("sample_type", StringType()),
    StructField("patient_id", IntegerType()), StructField("type_of_cancer", StringType()),
    StructField("cancer_study_identifier", StringType())])
COUNT_SCHEMA = StructType([StructField("table_name", StringType()), StructField("n_rows", LongType())])


class JobStopped(RuntimeError):
    """Raised by the ``stop_after`` hook to simulate a job stopped at a step."""


def _step(stop_after: str | None, name: str) -> None:
    if stop_after == name:
        raise JobStopped(f"stopped after step {name}")


def _counts(spark: SparkSession, store: TableStore, names: list[str]) -> DataFrame:
    """One summary row per table; the rows are per table, not per record."""
    return spark.createDataFrame([(n, store.count(n)) for n in names], COUNT_SCHEMA)


# --- staging ------------------------------------------------------------------------------------

def parsed_link(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Crosswalk rows without ids, parsed once into a table of the target, which the caller drops."""
    store.replace({LINK_ROWS: crosswalk_rows(payloads)})
    return store.read(LINK_ROWS)


def stage_identity(store: TableStore, payloads: DataFrame) -> list[str]:
    try:
        store.replace({RAW_LINK: number_link(parsed_link(store, payloads)),
                       LINK_PAGES: payloads.select("payload_id", "fetched_at")})
    finally:
        store.drop([LINK_ROWS], remove_own_data=True)
    return [RAW_LINK]


def stage_forms_tables(store: TableStore, exports: DataFrame, dictionary: DataFrame) -> list[str]:
    """One all-text table per form in the dictionary, published together; legacy forms empty."""
    spark = exports.sparkSession
    frames: dict[str, DataFrame] = {}
    for form, (project, loaded, cols) in collect_layouts(dictionary).items():
        if loaded:
            frames[form] = form_table(exports, cols, form, project).select(*cols)
        else:
            frames[form] = spark.createDataFrame([], StructType([StructField(c, StringType()) for c in cols]))
    store.replace(frames)
    return list(frames)


def run_staging_job(spark: SparkSession, source_dir: str, store: TableStore, part: str = "all") -> list[str]:
    if part not in ("identity", "forms", "all"):
        raise ValueError("part must be identity, forms or all")
    written: list[str] = []
    if part in ("identity", "all"):
        written += stage_identity(store, read_source(spark, source_dir, "link_payloads"))
    if part in ("forms", "all"):
        written += stage_forms_tables(store, read_source(spark, source_dir, "form_exports"),
                                      read_source(spark, source_dir, "form_dictionary"))
    return written


# --- transform ----------------------------------------------------------------------------------

def _staged_form(store: TableStore, name: str) -> DataFrame:
    # A record key for gap-free numbering: the position of the row in the staged
    # files, fixed for a given file split, so a retried task numbers it the same way.
    return store.read(name).withColumn("_row", F.monotonically_increasing_id())


def run_transform_job(store: TableStore, stop_after: str | None = None) -> list[str]:
    """Hash the staged crosswalk, publish the link tables, log the run, then the form tables."""
    spark = store.spark
    raw = store.read(RAW_LINK)
    store.replace({HASHED_LINK: build_hashed_link(raw)})
    hashed = store.read(HASHED_LINK)
    store.replace({PORTAL_SUBJECT: build_portal_subject(hashed), FINAL_LINK: build_final_link(hashed)})
    _step(stop_after, "link")
    store.ensure(RUN_LOG, RUN_LOG_SCHEMA)
    store.append(RUN_LOG, spark.range(1).select(F.localtimestamp().alias("etl_datetime")))
    _step(stop_after, "log")
    final = store.read(FINAL_LINK)
    visits = _staged_form(store, FM.VISITS)
    options = [c for c in visits.columns if c.startswith(f"{FM.MEDICATION_FIELD}___")]
    frames = {
        "subject": FM.build_subject(_staged_form(store, FM.DEMOGRAPHICS), final, ["_row"]),
        "meal": FM.build_meal(_staged_form(store, FM.MEALS), final, ["_row"]),
        "visit": FM.build_visit(visits, final, ["_row"]),
        "visit_medications": FM.build_visit_medications(visits, final, ["_row"], options),
    }
    store.replace(frames)
    return [HASHED_LINK, PORTAL_SUBJECT, FINAL_LINK, RUN_LOG, *FORM_OUTPUTS]


def run_cleanup_job(store: TableStore, remove_own_data: bool = False) -> dict[str, bool]:
    """Unpublish the two identifying crosswalk tables, and the page log with them; safe to repeat."""
    dropped = store.drop([RAW_LINK, HASHED_LINK, LINK_PAGES, LINK_ROWS], remove_own_data=remove_own_data)
    return {n: dropped[n] for n in (RAW_LINK, HASHED_LINK)}


def applied_inputs(payloads: DataFrame, exports: DataFrame) -> DataFrame:
    """Log of the inputs a run has applied, so that a refresh leaves them out."""
    return (payloads.select(F.lit("page").alias("kind"), F.col("payload_id").alias("input_id"))
            .union(exports.select(F.lit("export"), "export_id")))


def run_etl_job(spark: SparkSession, source_dir: str, store: TableStore, stop_after: str | None = None) -> list[str]:
    return load_all(store, *[read_source(spark, source_dir, t) for t in ("link_payloads", "form_exports", "form_dictionary")],
                    stop_after=stop_after)


def load_all(store: TableStore, payloads: DataFrame, exports: DataFrame, dictionary: DataFrame,
             stop_after: str | None = None) -> list[str]:
    """Stage, transform and clean up; the published tables then hold exactly what these inputs give."""
    stage_identity(store, payloads)
    stage_forms_tables(store, exports, dictionary)
    store.replace({APPLIED: applied_inputs(payloads, exports)})
    _step(stop_after, "staging")
    run_transform_job(store, stop_after)
    _step(stop_after, "forms")
    run_cleanup_job(store, remove_own_data=True)
    return [PORTAL_SUBJECT, FINAL_LINK, *FORM_OUTPUTS, RUN_LOG]


# --- lab staging --------------------------------------------------------------------------------

def run_lab_staging_job(spark: SparkSession, source_dir: str, store: TableStore,
                        length_limits: str = "report") -> list[str]:
    """Build the three lab staging tables, check every rule on the written rows, publish together."""
    src = Sources(spark, source_dir)
    rules = {LB.SUBJECT_TABLE: LB.SUBJECT_RULES, LB.VISIT_TABLE: LB.VISIT_RULES,
             LB.SPECIMEN_TABLE: LB.specimen_rules(length_limits)}
    frames = {
        LB.SUBJECT_TABLE: LB.build_lab_subjects(src),
        LB.VISIT_TABLE: LB.build_lab_visits(src),
        LB.SPECIMEN_TABLE: LB.order_specimens(LB.specimen_rows(src)),
    }

    def validate(written: dict[str, DataFrame]) -> None:
        check_or_raise([violation_report(written[n], rules[n]) for n in frames])

    store.replace(frames, validate=validate)
    store.ensure(LB.CBIO_TABLE, CBIO_SCHEMA)
    return [LB.SUBJECT_TABLE, LB.VISIT_TABLE, LB.SPECIMEN_TABLE, LB.CBIO_TABLE]


def lab_constraint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of every staging rule (strict limits) for the rows the lab staging would write."""
    src = Sources(spark, source_dir)
    parts = [violation_report(LB.build_lab_subjects(src), LB.SUBJECT_RULES),
             violation_report(LB.build_lab_visits(src), LB.VISIT_RULES),
             violation_report(LB.specimen_rows(src), LB.SPECIMEN_RULES)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def extract_lab_tables_job(spark: SparkSession, source_dir: str, store: TableStore) -> list[str]:
    store.replace({name: read_source(spark, source_dir, name) for name in LAB_TABLES})
    return list(LAB_TABLES)


def merge_specimens(existing: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert by ``aliquot_name``: snapshot rows replace existing rows of the same name.

    Names are compared alone, so whole existing rows are shuffled for it only if many of them stay.
    """
    names = existing.select("aliquot_name").join(snapshot.select("aliquot_name"), "aliquot_name", "left_anti")
    stay = bounded_broadcast(checkpointed(names.distinct().withColumnRenamed("aliquot_name", "_name")))
    kept = existing.join(stay, F.col("aliquot_name").eqNullSafe(F.col("_name")), "left_semi")
    return LB.order_specimens(kept.unionByName(snapshot.select(*existing.columns)))


def merge_specimen_snapshot(spark: SparkSession, source_dir: str, store: TableStore,
                            length_limits: str = "report") -> None:
    """Upsert the lab's current specimens; a merged table that breaks a staging rule is not published."""
    snapshot = LB.specimen_rows(Sources(spark, source_dir))

    def validate(written: dict[str, DataFrame]) -> None:
        check_or_raise([violation_report(written[LB.SPECIMEN_TABLE], LB.specimen_rules(length_limits))])

    if not store.exists(LB.SPECIMEN_TABLE):
        store.replace({LB.SPECIMEN_TABLE: LB.order_specimens(snapshot)}, validate=validate)
        return
    # The merged table goes to a new data folder, so it never overwrites what it reads.
    store.replace({LB.SPECIMEN_TABLE: merge_specimens(store.read(LB.SPECIMEN_TABLE), snapshot)}, validate=validate)


# --- incremental crosswalk ----------------------------------------------------------------------

def refresh_link(store: TableStore, payloads: DataFrame) -> int:
    """Append crosswalk rows of pages not applied before; ids continue after the current maximum.

    Applied pages are tracked by ``payload_id`` in a side table, committed
    together with the rows by staging and by every refresh, so a page is never
    applied twice.  Without a crosswalk, as after a cleanup, all pages are new.
    """
    spark = store.spark
    if store.exists(RAW_LINK):
        applied = store.read(LINK_PAGES).select("payload_id")
        offset = store.read(RAW_LINK).agg(F.max("id")).first()[0] or 0
    else:
        applied = spark.createDataFrame([], "payload_id bigint")
        offset = 0
    new_pages = payloads.join(applied, "payload_id", "left_anti")
    try:
        store.publish(append={RAW_LINK: number_link(parsed_link(store, new_pages), after=offset),
                              LINK_PAGES: new_pages.select("payload_id", "fetched_at")})
    finally:
        store.drop([LINK_ROWS], remove_own_data=True)
    return store.count(LINK_PAGES)


# --- (spark, source_dir) variants on a fresh target ---------------------------------------------

def _fresh_store(spark: SparkSession, prefix: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, prefix))


def run_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "staging")
    return _counts(spark, store, run_staging_job(spark, source_dir, store, "all"))


def run_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "transform")
    run_staging_job(spark, source_dir, store, "all")
    return _counts(spark, store, run_transform_job(store))


def run_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "cleanup")
    stage_identity(store, read_source(spark, source_dir, "link_payloads"))
    store.replace({HASHED_LINK: build_hashed_link(store.read(RAW_LINK))})
    dropped = run_cleanup_job(store, remove_own_data=True)
    return spark.createDataFrame(sorted(dropped.items()), "table_name string, dropped boolean")


def run_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "etl")
    return _counts(spark, store, run_etl_job(spark, source_dir, store))


def run_etl_restart(spark: SparkSession, source_dir: str, stop_after: str = "log") -> DataFrame:
    """Stop a full run after ``stop_after``, run again to completion, report the final tables."""
    store = _fresh_store(spark, "etl-restart")
    try:
        run_etl_job(spark, source_dir, store, stop_after=stop_after)
    except JobStopped:
        pass
    return _counts(spark, store, run_etl_job(spark, source_dir, TableStore(spark, store.root, store.run_id)))


def run_lab_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "lab-staging")
    return _counts(spark, store, run_lab_staging_job(spark, source_dir, store))


def extract_lab_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    store = _fresh_store(spark, "lab-extract")
    return _counts(spark, store, extract_lab_tables_job(spark, source_dir, store))


def specimen_inventory_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the specimen table, then upsert the current snapshot into it."""
    store = _fresh_store(spark, "specimen-merge")
    merge_specimen_snapshot(spark, source_dir, store)
    merge_specimen_snapshot(spark, source_dir, store)
    return store.read(LB.SPECIMEN_TABLE)


def incremental_link_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh an empty crosswalk from all landed pages, then refresh again (nothing new)."""
    store = _fresh_store(spark, "link-refresh")
    payloads = read_source(spark, source_dir, "link_payloads")
    refresh_link(store, payloads)
    refresh_link(TableStore(spark, store.root), payloads)
    return store.read(RAW_LINK)

