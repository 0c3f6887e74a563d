"""Jobs that change published tables instead of rebuilding them: refresh, withdrawal and merging of subjects.

Each job commits all its tables together, so a run that fails changes none of
them, and running it again finishes or repeats it safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import pseudonym
from tessera.operators.graph import edge_components
from tessera.operators.publish import TableStore
from tessera.plans import forms as FM
from tessera.plans import jobs as J
from tessera.plans import lab as LB
from tessera.plans.identity import (
    build_duplicate_entries,
    build_final_link,
    build_hashed_link,
    build_portal_subject,
    number_link,
)
from tessera.session import checkpointed, scratch_path
from tessera.sources.form_csv import collect_layouts, form_table
from tessera.sources.tables import read_source

PUBLISHED = (J.PORTAL_SUBJECT, J.FINAL_LINK, *J.FORM_OUTPUTS)
LAB_NAME_COLUMNS = {LB.SUBJECT_TABLE: "sample_subject_id", LB.VISIT_TABLE: "sample_subject_id",
                    LB.SPECIMEN_TABLE: "sample_subject_name"}


def refresh_job(store: TableStore, payloads: DataFrame, exports: DataFrame, dictionary: DataFrame) -> None:
    """Apply the pages and exports that no earlier run applied.

    New crosswalk rows meet all form records, new form records all crosswalk
    rows; pairs of earlier ones are published already and are not joined again.
    Published rows keep their ids, and new ones are numbered after them.
    """
    applied = store.read(J.APPLIED)

    def unapplied(rows: DataFrame, kind: str, key: str) -> DataFrame:
        return rows.join(applied.where(F.col("kind") == kind).select(F.col("input_id").alias(key)), key, "left_anti")

    def last_id(table: str) -> int:
        return store.read(table).agg(F.max("id")).first()[0] or 0

    pages, new_exports = unapplied(payloads, "page", "payload_id"), unapplied(exports, "export", "export_id")
    layouts = {form: (project, cols) for form, (project, loaded, cols) in collect_layouts(dictionary).items() if loaded}
    link = store.read(J.FINAL_LINK)
    try:
        raw = number_link(J.parsed_link(store, pages), after=last_id(J.FINAL_LINK))
        new_link = build_final_link(build_hashed_link(raw))
        all_links = link.unionByName(new_link)

        def new_records(form: str) -> DataFrame:
            project, cols = layouts[form]
            return form_table(new_exports, cols, form, project)

        def added(table: str, form: str, rows, *options) -> DataFrame:
            key = [*FM.RECORD_KEY, *([FM.OPTION] if options else []), FM.LINK_ID]
            # Staged records have no export number; their position in the staged files tells them apart.
            staged = (store.read(form).withColumn("export_id", F.lit(-1).cast("bigint"))
                      .withColumn("record_no", F.monotonically_increasing_id()))
            both = rows(staged, new_link, *options, key).unionByName(rows(new_records(form), all_links, *options, key))
            return FM.numbered(both, key, after=last_id(table))

        medications = [c for c in layouts[FM.VISITS][1] if c.startswith(f"{FM.MEDICATION_FIELD}___")]
        subjects = build_portal_subject(raw).join(store.read(J.PORTAL_SUBJECT).select("ehb_id"), "ehb_id", "left_anti")
        store.publish(append={
            J.PORTAL_SUBJECT: subjects,
            J.FINAL_LINK: new_link,
            "subject": added("subject", FM.DEMOGRAPHICS, FM.subject_rows),
            "meal": added("meal", FM.MEALS, FM.meal_rows),
            "visit": added("visit", FM.VISITS, FM.visit_rows),
            "visit_medications": added("visit_medications", FM.VISITS, FM.medication_rows, medications),
            **{form: new_records(form).select(*cols) for form, (_, cols) in layouts.items()},
            J.APPLIED: J.applied_inputs(pages, new_exports),
            J.RUN_LOG: store.spark.range(1).select(F.localtimestamp().alias("etl_datetime"))})
    finally:
        store.drop([J.LINK_ROWS], remove_own_data=True)


def specimens_left(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """Specimens of all subjects but ``gone(sample_subject_name)``, in the order of the specimen table.

    The keys of withdrawn specimens are found first and sorted in among the
    rows, where they strike out their own, so the wide rows are shuffled once.
    """
    key = ["aliquot_id", "sample_subject_name"]
    struck = rows.select(*key).join(gone, "sample_subject_name", "left_semi").withColumn("_gone", F.lit(True))
    both = (rows.withColumn("_gone", F.lit(False)).unionByName(struck, allowMissingColumns=True)
            .repartitionByRange("aliquot_id"))
    left = both.withColumn("_gone", F.bool_or("_gone").over(Window.partitionBy(*key))).where(~F.col("_gone"))
    return left.select(*rows.columns).sortWithinPartitions("aliquot_id", F.col("received_on").asc_nulls_last())


def withdraw_job(store: TableStore, forms: list[str], organization_id: str) -> list[tuple[str, int, int]]:
    """Erase an organization's subjects; returns (table, rows deleted, rows left) for each table.

    Published rows go by pseudonym.  Staged form and lab rows go when their
    record belongs to withdrawn subjects only.  Tables that lose no row are not
    written again.  Replaced files of this run are deleted, also those that a
    stopped withdrawal left behind.
    """
    link = store.read(J.FINAL_LINK)
    subjects = link.where(F.col("organization_id") == organization_id).select("ehb_id").distinct()
    records = (link.join(subjects.withColumn("_gone", F.lit(True)), "ehb_id", "left")
               .groupBy("external_id").agg(F.count_if(F.col("_gone").isNull()).alias("_others"))
               .where(F.col("_others") == 0).select("external_id"))
    columns = {**{t: "ehb_id" for t in PUBLISHED}, **{f: "study_id" for f in forms}, **LAB_NAME_COLUMNS}
    kept: dict[str, DataFrame] = {}
    out = []
    for table, column in columns.items():
        rows = store.read(table)
        gone = subjects if column == "ehb_id" else records.select(F.col("external_id").alias(column))
        total, deleted = rows.count(), rows.join(gone, column, "left_semi").count()
        out.append((table, deleted, total - deleted))
        if deleted:
            kept[table] = (specimens_left(rows, gone) if table == LB.SPECIMEN_TABLE
                           else rows.join(gone, column, "left_anti").select(*rows.columns))
    if kept:
        store.replace(kept)
    store.remove_replaced(list(columns))
    return out


def merge_job(store: TableStore, pairs: DataFrame) -> list[tuple[str, int, int, int]]:
    """Make one subject of all that ``pairs(a, b)`` of integer ids connect, under the smallest of their ids.

    Returns (table, rows before, rows after, rows of merged subjects) for each
    published table.  Rows change their subject only; the list of subjects
    follows the crosswalk.  All tables change in one commit, and merging again
    changes nothing.  A later refresh brings new rows under the ids that the
    pages give, so merge again after it.
    """
    others = edge_components(pairs).where(F.col("node") != F.col("component"))
    merges = checkpointed(others.select(pseudonym("node").alias("ehb_id"), F.col("component").cast("int").alias("_kept")))
    kept = {"ehb_id": pseudonym("_kept"), "ehb_id_int": F.col("_kept")}

    def merged(table: str) -> DataFrame:
        rows = store.read(table)
        return rows.join(merges, "ehb_id", "left").select(
            *[F.coalesce(kept[c], F.col(c)).alias(c) if c in kept else c for c in rows.columns])

    before = {t: tuple(store.read(t).join(merges, "ehb_id", "left").agg(F.count(F.lit(1)), F.count("_kept")).first())
              for t in PUBLISHED}
    changed = {t: merged(t) for t, (_, n) in before.items() if n and t != J.PORTAL_SUBJECT}
    if J.FINAL_LINK in changed:
        changed[J.PORTAL_SUBJECT] = build_portal_subject(changed[J.FINAL_LINK].select(F.col("ehb_id_int").alias("ehb_id")))
    if changed:
        store.replace(changed)
    return [(t, total, store.count(t), n) for t, (total, n) in before.items()]


# --- (spark, source_dir) variants on a fresh target ---------------------------------------------

def run_etl_refresh(spark: SparkSession, source_dir: str, since: str = "2016-12-11 00:00:00") -> DataFrame:
    """Load what was fetched before ``since``, then apply the rest; rows before, added and after per table."""
    store = TableStore(spark, scratch_path(spark, "etl-refresh"))
    payloads, exports, dictionary = (read_source(spark, source_dir, t)
                                     for t in ("link_payloads", "form_exports", "form_dictionary"))
    start = F.lit(since).cast("timestamp_ntz")
    J.load_all(store, payloads.where(F.col("fetched_at") < start), exports.where(F.col("exported_at") < start), dictionary)
    before = {t: store.count(t) for t in PUBLISHED}
    refresh_job(store, payloads, exports, dictionary)
    after = {t: store.count(t) for t in PUBLISHED}
    return spark.createDataFrame([(t, before[t], after[t] - before[t], after[t]) for t in PUBLISHED],
                                 "table_name string, n_before bigint, n_added bigint, n_after bigint")


def withdraw_subjects(spark: SparkSession, source_dir: str, organization_id: str = "2") -> DataFrame:
    """Run the full job and the lab staging, then erase the subjects of one organization."""
    store = TableStore(spark, scratch_path(spark, "withdrawal"))
    J.run_etl_job(spark, source_dir, store)
    J.run_lab_staging_job(spark, source_dir, store)
    forms = list(collect_layouts(read_source(spark, source_dir, "form_dictionary")))
    return spark.createDataFrame(withdraw_job(store, forms, organization_id),
                                 "table_name string, n_deleted bigint, n_left bigint")


def merge_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the full job, then merge the subjects that share name and birth date."""
    store = TableStore(spark, scratch_path(spark, "merge"))
    J.run_etl_job(spark, source_dir, store)
    return spark.createDataFrame(merge_job(store, build_duplicate_entries(read_source(spark, source_dir, "link_payloads"))),
                                 "table_name string, n_before bigint, n_after bigint, n_merged bigint")
