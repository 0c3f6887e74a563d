"""Identity crosswalk: landed pages -> raw crosswalk -> hashed -> published tables.

``build_*`` functions take and return DataFrames; the functions named after
the tables take ``(spark, source_dir)`` and read the raw ``link_payloads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import (
    checked_cast,
    checked_date,
    checked_timestamp_ntz,
    fail_when,
    pseudonym,
    research_id,
)
from tessera.operators.graph import connected_components
from tessera.operators.row_ids import assign_row_ids
from tessera.operators.text import nfc, trimmed
from tessera.session import checkpointed
from tessera.sources.payloads import decode_entries, entry_records, listed_sources, page_contents
from tessera.sources.tables import read_source

# Length limits of the crosswalk's text columns.
LINK_TEXT_LIMIT = 30
LINK_KEY = ("payload_id", "entry", "record_no")


def _limited(col: str, limit: int = LINK_TEXT_LIMIT) -> F.Column:
    c = F.col(col)
    return fail_when(F.length(c) > limit,
                     F.concat(F.lit(f"crosswalk {col} longer than {limit} characters: "), c), c)


def crosswalk_rows(payloads: DataFrame) -> DataFrame:
    """Typed, checked crosswalk rows without ids, keeping the page key columns."""
    r = entry_records(payloads)
    typed = r.select(
        "payload_id", "entry", "record_no",
        checked_cast(F.col("subject_id"), "int", "subject id").alias("ehb_id"),
        checked_cast(F.col("external_system_id"), "int", "external system id").alias("external_system_id"),
        F.col("record_id").alias("external_id"),
        F.col("organization_id").cast("string").alias("organization_id"),
        "organization_subject_id",
        checked_date(F.col("dob"), "subject dob").alias("dob"),
        checked_timestamp_ntz(F.col("created"), "record created").alias("created"),
    )
    return typed.select(
        "payload_id", "entry", "record_no",
        fail_when(F.col("ehb_id").isNull(), "crosswalk ehb_id is null", F.col("ehb_id")).alias("ehb_id"),
        fail_when(F.col("external_system_id").isNull(), "crosswalk external_system_id is null",
                  F.col("external_system_id")).alias("external_system_id"),
        _limited("external_id").alias("external_id"),
        _limited("organization_id").alias("organization_id"),
        _limited("organization_subject_id").alias("organization_subject_id"),
        "dob", "created",
    )


def build_stage_link(payloads: DataFrame) -> DataFrame:
    """Raw crosswalk numbered 1..N: one row per (page, subject entry, external record).

    The pages are parsed once, into a checkpoint; numbering reads that twice.
    """
    return number_link(checkpointed(crosswalk_rows(payloads)))


def number_link(rows: DataFrame, after: int = 0) -> DataFrame:
    """Number stored crosswalk rows without gaps, from ``after + 1`` on."""
    numbered = assign_row_ids(rows, LINK_KEY, "id", "bigint").withColumn("id", F.col("id") + F.lit(after))
    return numbered.select("id", "ehb_id", "external_system_id", "external_id", "organization_id",
                           "organization_subject_id", "dob", "created")


def build_hashed_link(raw_link: DataFrame) -> DataFrame:
    return raw_link.select(
        "id", pseudonym("ehb_id").alias("ehb_id_md5"), "ehb_id", "external_system_id", "external_id",
        "organization_id", "organization_subject_id", "created", "dob")


def build_portal_subject(hashed_link: DataFrame) -> DataFrame:
    """One row per distinct subject: pseudonym and research id (dedup on the int id first)."""
    ids = hashed_link.select("ehb_id").distinct()
    return ids.select(pseudonym("ehb_id").alias("ehb_id"), research_id("ehb_id").alias("research_id"))


def build_final_link(hashed_link: DataFrame) -> DataFrame:
    return hashed_link.select(
        "id", F.col("ehb_id_md5").alias("ehb_id"), F.col("ehb_id").alias("ehb_id_int"),
        "external_system_id", "external_id", "organization_id", "organization_subject_id", "created", "dob")


def build_link(payloads: DataFrame) -> DataFrame:
    """The published crosswalk without row ids, for analyses that have no use for them."""
    return crosswalk_rows(payloads).select(
        pseudonym("ehb_id").alias("ehb_id"), F.col("ehb_id").alias("ehb_id_int"), "external_system_id",
        "external_id", "organization_id", "organization_subject_id", "created", "dob")


# --- crosswalk analytics -----------------------------------------------------------------

def build_duplicate_links(raw_link: DataFrame) -> DataFrame:
    return (raw_link.groupBy("external_system_id", "external_id")
            .agg(F.count(F.lit(1)).alias("n_links"), F.countDistinct("ehb_id").alias("n_subjects"),
                 F.min("created").alias("first_created"), F.max("created").alias("last_created"))
            .where(F.col("n_links") >= 2))


def build_link_coverage(raw_link: DataFrame) -> DataFrame:
    return (raw_link.groupBy("external_system_id")
            .agg(F.count(F.lit(1)).alias("n_links"),
                 F.countDistinct("external_id").alias("n_records"),
                 F.countDistinct("ehb_id").alias("n_subjects"),
                 F.count(F.when(F.col("external_id") == "", 1)).alias("n_empty_ids")))


EPOCH_TEXT = "1970-01-01 00:00:00"


def build_latest_record_per_system(raw_link: DataFrame) -> DataFrame:
    """Latest record per (subject, system); ties go to the smallest external_id.

    A ``min`` over ``(-created micros, external_id)`` picks the row in one
    partial-aggregated pass, so a subject with a huge group is combined map-side.
    """
    epoch = F.lit(EPOCH_TEXT).cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("created"))
    picked = (raw_link.groupBy("ehb_id", "external_system_id")
              .agg(F.min(F.struct((-micros).alias("neg"), F.col("external_id").alias("eid"),
                                  F.col("created").alias("ts"))).alias("best"),
                   F.count(F.lit(1)).alias("n_records"),
                   F.countDistinct("external_id").alias("n_distinct_ids")))
    return picked.select("ehb_id", "external_system_id", F.col("best.eid").alias("external_id"),
                         F.col("best.ts").alias("created"), "n_records", "n_distinct_ids")


def build_link_attribute_conflicts(raw_link: DataFrame) -> DataFrame:
    return (raw_link.groupBy("ehb_id")
            .agg(F.countDistinct("dob").alias("n_dobs"), F.countDistinct("organization_id").alias("n_orgs"),
                 F.countDistinct("organization_subject_id").alias("n_org_subject_ids"))
            .where((F.col("n_dobs") > 1) | (F.col("n_orgs") > 1) | (F.col("n_org_subject_ids") > 1)))


HISTORY_ATTRIBUTES = ("dob", "organization_id", "organization_subject_id")


def build_subject_attribute_history(payloads: DataFrame) -> DataFrame:
    """Periods over which a subject's attributes stayed the same from fetch to fetch.

    Of several entries fetched at one time the last of the largest page counts;
    they are reduced before they are put in order.  Only the first fetch of
    every period is kept then, and the next one says where the period ends.
    """
    fetched = payloads.select("payload_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"))
    seen = (decode_entries(payloads).join(fetched, "payload_id").groupBy("subject_id", "fetched_at")
            .agg(F.max_by(F.struct(*HISTORY_ATTRIBUTES), F.struct("payload_id", "entry")).alias("now")))
    order = Window.partitionBy("subject_id").orderBy("fetched_at")
    total = F.count(F.lit(1)).over(Window.partitionBy("subject_id"))
    changes = (seen.select("*", F.lag("now").over(order).alias("before"), F.row_number().over(order).alias("at"), total.alias("total"))
               .where(~F.col("now").eqNullSafe(F.col("before"))))
    return changes.select("subject_id", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(order).alias("valid_to"), "now.*",
                          (F.coalesce(F.lead("at").over(order), F.col("total") + 1) - F.col("at")).cast("bigint").alias("n_fetches"))


def build_payload_audit(payloads: DataFrame) -> DataFrame:
    pages = (payloads.groupBy("data_source_id")
             .agg(F.count(F.lit(1)).alias("n_pages"), F.min("fetched_at").alias("first_fetched"),
                  F.max("fetched_at").alias("last_fetched")))
    entries = (decode_entries(payloads).groupBy("data_source_id")
               .agg(F.count(F.lit(1)).alias("n_entries"), F.countDistinct("subject_id").alias("n_subjects"),
                    F.sum("n_records").cast("bigint").alias("n_records"),
                    F.count(F.when(F.col("n_records") == 0, 1)).alias("n_without_records")))
    out = pages.join(entries, "data_source_id", "left")
    return out.select(
        "data_source_id", "n_pages",
        *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
          for c in ("n_entries", "n_subjects", "n_records", "n_without_records")],
        F.col("first_fetched").cast("timestamp_ntz").alias("first_fetched"),
        F.col("last_fetched").cast("timestamp_ntz").alias("last_fetched"))


def build_identity_fetch_audit(listings: DataFrame, payloads: DataFrame) -> DataFrame:
    """What the identity fetch lost, per data source that was listed or landed.

    The pages are parsed once; per source there is then one count of pages, one
    of distinct subjects and one of records by system.
    """
    source = ["protocol_id", "data_source_id"]
    contents = checkpointed(page_contents(payloads))
    pages = contents.groupBy(*source).agg(
        F.count(F.lit(1)).alias("n_pages"),
        (F.max("page") + 1 - F.countDistinct("page")).alias("n_missing_pages"),
        F.max("declared_count").alias("_declared"))
    subjects = (contents.select(*source, F.explode("subject_ids").alias("s")).distinct()
                .groupBy(*source).agg(F.count(F.lit(1)).alias("_found")))
    records = (contents.select(*source, F.explode("systems").alias("_system"))
               .groupBy(*source, "_system").agg(F.count(F.lit(1)).alias("_n")))
    listed = listed_sources(listings)
    foreign = (records.join(listed, source).where(F.col("_system") != F.col("external_system_id"))
               .groupBy(*source).agg(F.sum("_n").alias("n_foreign_records")))
    out = (listed.withColumn("listed", F.lit(True)).join(pages, source, "full")
           .join(subjects, source, "left").join(foreign, source, "left"))
    listed_too = F.coalesce("listed", F.lit(False))

    def count(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(0)).cast("bigint")

    return out.select(
        *source, listed_too.alias("listed"), "external_system_id", count(F.col("n_pages")).alias("n_pages"),
        count(F.col("n_missing_pages")).alias("n_missing_pages"),
        F.greatest(count(F.col("_declared")) - count(F.col("_found")), F.lit(0)).alias("n_missing_subjects"),
        F.when(listed_too, count(F.col("n_foreign_records"))).alias("n_foreign_records"))


def named_subjects(entries: DataFrame) -> DataFrame:
    """Distinct ``(subject_id, fn, ln, dob)``, names composed, trimmed and in lower case; none of them empty."""
    def norm(c: str) -> F.Column:
        return F.lower(trimmed(nfc(F.col(c))))

    return (entries.select("subject_id", norm("first_name").alias("fn"), norm("last_name").alias("ln"), "dob")
            .where((F.col("fn") != "") & (F.col("ln") != "") & (F.col("dob") != "")).distinct())


def build_probable_duplicate_subjects(payloads: DataFrame) -> DataFrame:
    """Pairs of distinct subject ids sharing normalised first name, last name and dob.

    The pair list is the requested output, so it is produced by an equi-join on
    the normalised key (never a cross join); subjects are first reduced to one
    row each, and rows with an empty key part never join.
    """
    people = named_subjects(decode_entries(payloads))
    a = people.alias("a")
    b = people.alias("b")
    pairs = a.join(b, (F.col("a.fn") == F.col("b.fn")) & (F.col("a.ln") == F.col("b.ln"))
                   & (F.col("a.dob") == F.col("b.dob")) & (F.col("a.subject_id") < F.col("b.subject_id")))
    return pairs.select(F.col("a.subject_id").alias("subject_a"), F.col("b.subject_id").alias("subject_b"),
                        F.col("a.dob").alias("dob")).distinct()


def build_duplicate_entries(payloads: DataFrame) -> DataFrame:
    """The same duplicates as a star: each subject ``a`` with the smallest id ``b`` of its name and birth date."""
    people = named_subjects(decode_entries(payloads))
    first = people.groupBy("fn", "ln", "dob").agg(F.min("subject_id").alias("b"))
    return (people.join(first, ["fn", "ln", "dob"]).where(F.col("subject_id") != F.col("b"))
            .select(F.col("subject_id").alias("a"), "b"))


def build_identity_components(raw_link: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Connected components of subjects that share a non-empty external record."""
    subjects = raw_link.select(F.col("ehb_id").alias("node")).distinct()
    memberships = (raw_link.where(F.col("external_id") != "")
                   .select(F.col("ehb_id").alias("node"),
                           F.struct("external_system_id", "external_id").alias("group"))
                   .distinct())
    labels = connected_components(subjects, memberships, checkpoint=checkpoint)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").cast("int").alias("ehb_id"), F.col("component").cast("int").alias("component_id"),
                    "component_size"))


# --- (spark, source_dir) entry points -------------------------------------------------------

def _payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "link_payloads")


def decode_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_entries(_payloads(spark, source_dir))


def stage_link(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_stage_link(_payloads(spark, source_dir))


def hashed_link(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_hashed_link(stage_link(spark, source_dir))


def portal_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_portal_subject(crosswalk_rows(_payloads(spark, source_dir)))


def final_link(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_final_link(hashed_link(spark, source_dir))


def duplicate_links(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_duplicate_links(crosswalk_rows(_payloads(spark, source_dir)))


def link_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_link_coverage(crosswalk_rows(_payloads(spark, source_dir)))


def latest_record_per_system(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_latest_record_per_system(crosswalk_rows(_payloads(spark, source_dir)))


def link_attribute_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_link_attribute_conflicts(crosswalk_rows(_payloads(spark, source_dir)))


def payload_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_payload_audit(_payloads(spark, source_dir))


def subject_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_subject_attribute_history(_payloads(spark, source_dir))


def probable_duplicate_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_probable_duplicate_subjects(_payloads(spark, source_dir))


def identity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_identity_components(crosswalk_rows(_payloads(spark, source_dir)))


def identity_fetch_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_identity_fetch_audit(read_source(spark, source_dir, "protocol_listings"), _payloads(spark, source_dir))
