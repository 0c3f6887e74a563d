"""Lab inventory staging: cohort subjects, their visits and a denormalised specimen table.

Vocabulary of the lab database: an *SDG* is a lab subject, a *sample* is a
visit and an *aliquot* is a specimen; every base table has a ``_user`` table
of custom fields on the same key.  The cohort is the subjects of one study
(``'7316'`` by default) whose status is not excluded.

Join strategy: the few columns of the aliquot table meet the visit dimension on
``sample_id`` first; the wide custom fields and the formulation then join on
``aliquot_id``, so that they are shuffled once.  One pooled visit can hold a
large share of all specimens, so its rows are salted.  The unit and phrase
tables are code lists; they are broadcast only after their row count is checked.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import (
    NUMBER_PATTERN,
    availability_flags,
    checked_cast,
    concat_null_as_empty,
    excluded_status,
    parse_rr_date,
    universal_id,
)
from tessera.operators.constraints import TableRules, enforce, enforce_unique
from tessera.operators.graph import transitive_closure
from tessera.operators.lookup import bounded_broadcast
from tessera.operators.skew import salted_join
from tessera.sources.tables import Sources

STUDY = "7316"
DISPOSAL_LOCATION = 426

# Type descriptions that drop a specimen: exact primary descriptions, exact
# secondary descriptions, a secondary prefix, and a marker denied in both.
DENIED_PRIMARY = ("TISS", "CELN", "CSF", "BLD")
DENIED_SECONDARY = ("Frozen Media", "FFRZ", "FFZM")
DENIED_SECONDARY_PREFIX = "EDTA P"
DENIED_MARKER = "PENN"

SUBJECT_TABLE = "nautilus_sdg_staging"
VISIT_TABLE = "nautilus_visit_staging"
SPECIMEN_TABLE = "nautilus_aliquot_staging"
CBIO_TABLE = "cbio_sample"

SUBJECT_RULES = TableRules(
    SUBJECT_TABLE,
    not_null=("sdg_id", "sample_subject_id", "potential_universal_id"),
    max_length={"sample_subject_id": 255, "external_reference": 255, "collection_site": 30,
                "potential_universal_id": 255})
VISIT_RULES = TableRules(
    VISIT_TABLE,
    not_null=("visit_id", "sample_subject_id", "sdg_id", "received_on", "sd_group_name", "visit_name",
              "visit_time_date"),
    max_length={"sample_subject_id": 255, "sd_group_name": 2000, "visit_name": 2000, "visit_description": 4000})
SPECIMEN_RULES = TableRules(
    SPECIMEN_TABLE,
    not_null=("aliquot_id", "aliquot_name", "visit_id"),
    max_length={"sample_subject_name": 255, "collection_site": 30, "potential_universal_id": 255,
                "visit_name": 2000, "aliquot_name": 255, "sample_type_code": 2000, "secondary_sample_code": 2000,
                "sample_type": 4000, "secondary_sample_type": 4000, "full_sample_type_desc": 4000,
                "collection_event_name": 2000, "draw_note": 2000, "tissue_type": 30, "specimen_category": 2000,
                "collect_method": 2000, "vol_units": 255, "conc_units": 30, "disposed_flag": 1,
                "available_flag": 1, "disposed": 1},
    unique=("aliquot_name",))

SPECIMEN_COLUMNS = (
    "sdg_id", "sample_subject_name", "collection_site", "potential_universal_id", "visit_name", "aliquot_id",
    "aliquot_name", "parent_aliquot_id", "visit_id", "received_on", "sample_type_code", "secondary_sample_code",
    "sample_type", "secondary_sample_type", "full_sample_type_desc", "collection_event_name", "draw_note",
    "tissue_type", "specimen_category", "collect_method", "received_date_time", "volume_received",
    "volume_remaining", "vol_units", "concentration", "conc_units", "unit_id", "disposed_flag", "available_flag",
    "disposed", "location_id", "collect_date_time")


def _ntz(c: str) -> F.Column:
    return F.col(c).cast("timestamp_ntz")


def cohort(src: Sources, study: str = STUDY) -> DataFrame:
    """Subjects of the study whose status is not excluded (reference untested)."""
    sdg = src.lab_sdg.where(~excluded_status("status"))
    user = src.lab_sdg_user.where(F.col("u_sd_study_name") == study)
    return sdg.join(user, "sdg_id").select("sdg_id", "name", "external_reference", "u_collection_site")


def build_lab_subjects(src: Sources, study: str = STUDY) -> DataFrame:
    c = cohort(src, study).where(F.col("external_reference").isNotNull()
                                 & ~F.col("external_reference").isin("0", "00"))
    return c.select("sdg_id", F.col("name").alias("sample_subject_id"), "external_reference",
                    F.col("u_collection_site").alias("collection_site"),
                    universal_id("external_reference", "name").alias("potential_universal_id"))


def build_lab_visits(src: Sources, study: str = STUDY) -> DataFrame:
    s = src.lab_sample.where(~excluded_status("status"))
    v = s.join(src.lab_sample_user, "sample_id").join(cohort(src, study).select("sdg_id", "name"), "sdg_id")
    return v.select(F.col("sample_id").alias("visit_id"), F.col("name").alias("sample_subject_id"), "sdg_id",
                    F.col("received_on").cast("date").alias("received_on"),
                    F.col("u_sd_group_name").alias("sd_group_name"), F.col("u_sd_visit_name").alias("visit_name"),
                    F.col("description").alias("visit_description"),
                    F.col("u_visit_time_date").cast("date").alias("visit_time_date"))


def phrases(src: Sources) -> DataFrame:
    """The code list, each (code, description) once; broadcast after a size check."""
    return bounded_broadcast(src.lab_phrase_entry.select("phrase_name", "phrase_description").distinct())


def decode_types(rows: DataFrame, phrase_list: DataFrame) -> DataFrame:
    """Attach every primary and secondary description of a row's codes, then apply the deny rules.

    The deny rules run after the outer joins: a row whose only primary match
    is denied, or that has no primary match, drops; a row whose secondary code
    matches nothing stays, but one whose secondary matches are all denied drops.
    """
    p = phrase_list.select(F.col("phrase_name").alias("_p_code"), F.col("phrase_description").alias("sample_type"))
    p1 = phrase_list.select(F.col("phrase_name").alias("_p1_code"),
                            F.col("phrase_description").alias("secondary_sample_type"))
    j = (rows.join(p, rows["u_sample_type"] == p["_p_code"], "left")
         .join(p1, rows["u_secondary_sample_type"] == p1["_p1_code"], "left"))
    t, t1 = F.col("sample_type"), F.col("secondary_sample_type")
    keep_primary = t.isNotNull() & ~t.isin(*DENIED_PRIMARY) & ~t.contains(DENIED_MARKER)
    keep_secondary = t1.isNull() | (~t1.isin(*DENIED_SECONDARY) & ~t1.startswith(DENIED_SECONDARY_PREFIX)
                                    & ~t1.contains(DENIED_MARKER))
    return (j.where(keep_primary & keep_secondary).drop("_p_code", "_p1_code")
            .withColumn("full_sample_type_desc", concat_null_as_empty(t, t1)))


def build_specimen_types(src: Sources) -> DataFrame:
    """Decoded, deny-filtered type rows per specimen (unique given the distinct code list)."""
    d = decode_types(src.lab_aliquot_user.select("aliquot_id", "u_sample_type", "u_secondary_sample_type"),
                     phrases(src))
    return d.select("aliquot_id", F.col("u_sample_type").alias("sample_type_code"),
                    F.col("u_secondary_sample_type").alias("secondary_sample_code"),
                    "sample_type", "secondary_sample_type", "full_sample_type_desc")


def build_collect_date_parse(src: Sources, as_of_year: int | None = None) -> DataFrame:
    au = src.lab_aliquot_user
    return au.select("aliquot_id", F.col("u_collect_date_time").alias("collect_text"),
                     parse_rr_date(F.col("u_collect_date_time"), as_of_year).alias("collect_date"))


def specimen_rows(src: Sources, study: str = STUDY, as_of_year: int | None = None) -> DataFrame:
    """Specimen staging rows before the staging rules are checked.

    Given the table keys (aliquot, user rows, visit, subject: unique ids;
    formulation: no row twice) and the de-duplicated code list, every row is
    distinct already, so no wide ``DISTINCT`` shuffle is needed.
    """
    a = (src.lab_aliquot.where(~excluded_status("status")).drop("status")
         .withColumnRenamed("name", "aliquot_name"))
    au = decode_types(src.lab_aliquot_user, phrases(src))
    form = src.lab_aliquot_formulation.select(F.col("child_aliquot_id").alias("aliquot_id"), "parent_aliquot_id")
    visits = (src.lab_sample.select("sample_id", "sdg_id")
              .join(src.lab_sample_user.select("sample_id", "u_sd_visit_name"), "sample_id")
              .join(cohort(src, study), "sdg_id"))
    # One pooled visit can hold a large share of all specimens: salt its rows.
    j = salted_join(a, visits, "sample_id", ["aliquot_id"], detect_on=src.lab_aliquot.select("sample_id"))
    j = j.join(au, "aliquot_id").join(form, "aliquot_id", "left")
    unit = bounded_broadcast(src.lab_unit.select("unit_id", F.col("name").alias("vol_units")))
    j = j.join(unit, "unit_id", "left")
    disposed, available = availability_flags("location_id", "u_alq_status", DISPOSAL_LOCATION)
    rows = j.select(
        "sdg_id", F.col("name").alias("sample_subject_name"), F.col("u_collection_site").alias("collection_site"),
        universal_id("external_reference", "name").alias("potential_universal_id"),
        F.col("u_sd_visit_name").alias("visit_name"), "aliquot_id",
        "aliquot_name",
        "parent_aliquot_id", F.col("sample_id").alias("visit_id"), _ntz("received_on").alias("received_on"),
        F.col("u_sample_type").alias("sample_type_code"), F.col("u_secondary_sample_type").alias("secondary_sample_code"),
        "sample_type", "secondary_sample_type", "full_sample_type_desc",
        F.col("u_sd_collect_event_name").alias("collection_event_name"), F.col("u_drw_alq_note").alias("draw_note"),
        F.col("u_tissue_type").alias("tissue_type"), F.col("u_specimen_category").alias("specimen_category"),
        F.col("u_collect_method").alias("collect_method"), _ntz("u_received_date_time").alias("received_date_time"),
        checked_cast("u_volume_received", "double", "volume received").alias("volume_received"),
        checked_cast("u_vol_remain", "double", "volume remaining").alias("volume_remaining"),
        "vol_units",
        checked_cast("u_conc", "double", "concentration").alias("concentration"),
        F.col("u_units").alias("conc_units"), "unit_id",
        disposed.alias("disposed_flag"), available.alias("available_flag"),
        F.col("u_disposed").alias("disposed"), "location_id",
        parse_rr_date(F.col("u_collect_date_time"), as_of_year).alias("collect_date_time"))
    return rows.select(*SPECIMEN_COLUMNS)


def specimen_rules(length_limits: str = "report") -> TableRules:
    """Specimen staging rules; with ``length_limits="report"`` long draw notes are reported, not fatal.

    The lab database holds free-text draw notes longer than the staging
    table's limit in a small share of kept specimens, so a strict load could
    never publish.  By default such text is kept whole and shows up in the
    constraint report; ``"fail"`` restores the strict load.
    """
    if length_limits == "fail":
        return SPECIMEN_RULES
    if length_limits == "report":
        return replace(SPECIMEN_RULES, max_length={c: n for c, n in SPECIMEN_RULES.max_length.items() if c != "draw_note"})
    raise ValueError(f"length_limits must be 'fail' or 'report', not {length_limits!r}")


def order_specimens(rows: DataFrame) -> DataFrame:
    return rows.orderBy(F.col("aliquot_id").asc(), F.col("received_on").asc_nulls_last())


def build_lab_specimens(src: Sources, study: str = STUDY, as_of_year: int | None = None,
                        length_limits: str = "report") -> DataFrame:
    rules = specimen_rules(length_limits)
    rows = enforce_unique(enforce(specimen_rows(src, study, as_of_year), rules), rules)
    return order_specimens(rows)


# --- lab analytics ----------------------------------------------------------------------------

def build_lab_orphans(specimens: DataFrame, subjects: DataFrame, visits: DataFrame,
                      visit_keys: DataFrame) -> DataFrame:
    """``visit_keys`` holds the ``visit_id`` of every specimen, to find pooled visits cheaply."""
    s = specimens.select("aliquot_id", "sdg_id", "visit_id").distinct()
    staged_subjects = subjects.select("sdg_id").distinct().withColumn("subject_staged", F.lit(True))
    staged_visits = visits.select("visit_id").distinct().withColumn("visit_staged", F.lit(True))
    j = salted_join(s.join(staged_subjects, "sdg_id", "left"), staged_visits, "visit_id", ["aliquot_id"], "left",
                    detect_on=visit_keys)
    out = j.select("aliquot_id", "sdg_id", "visit_id",
                   F.coalesce("subject_staged", F.lit(False)).alias("subject_staged"),
                   F.coalesce("visit_staged", F.lit(False)).alias("visit_staged"))
    return out.where(~F.col("subject_staged") | ~F.col("visit_staged"))


HOUR_MICROS = 3_600_000_000.0
LATE_AFTER_HOURS = 8760.0


def build_late_specimen_receipts(src: Sources) -> DataFrame:
    a = src.lab_aliquot.select("aliquot_id", "sample_id", _ntz("received_on").alias("aliquot_received"))
    s = src.lab_sample.select("sample_id", _ntz("received_on").alias("visit_received"))
    j = salted_join(a, s, "sample_id", ["aliquot_id"], detect_on=src.lab_aliquot.select("sample_id"))
    lag = F.timestamp_diff("MICROSECOND", F.col("visit_received"), F.col("aliquot_received")) / F.lit(HOUR_MICROS)
    return (j.select("aliquot_id", "sample_id", "aliquot_received", "visit_received", lag.alias("lag_hours"))
            .where((F.col("lag_hours") < 0) | (F.col("lag_hours") > LATE_AFTER_HOURS)))


def build_inventory_by_subject_type(specimens: DataFrame) -> DataFrame:
    av = specimens.where(F.col("available_flag") == "Y")
    out = (av.groupBy("sdg_id", "sample_type")
           .agg(F.countDistinct("aliquot_id").alias("n_available"),
                F.sum("volume_remaining").alias("volume_remaining"),
                F.countDistinct("vol_units").alias("_nu"), F.min("vol_units").alias("_u")))
    return out.select("sdg_id", "sample_type", "n_available", "volume_remaining",
                      F.when(F.col("_nu") == 1, F.col("_u")).alias("vol_units"))


def build_top_subjects_by_specimens(specimens: DataFrame, top: int = 20) -> DataFrame:
    """Subjects ranked by specimen count, ties kept at the boundary.

    The rank of a count value is 1 + the subjects with a larger count; only
    the ``top`` largest distinct count values can rank within ``top``, so the
    ranking window runs over at most ``top`` rows, never over all subjects.
    """
    counts = (specimens.groupBy("sdg_id").agg(F.countDistinct("aliquot_id").alias("n_specimens"),
                                               F.min("sample_subject_name").alias("sample_subject_name")))
    values = (counts.groupBy("n_specimens").agg(F.count(F.lit(1)).alias("k"))
              .orderBy(F.col("n_specimens").desc()).limit(top))
    ranked = values.select("n_specimens", (F.lit(1) + F.coalesce(F.sum("k").over(
        Window.orderBy(F.col("n_specimens").desc()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .cast("int").alias("rank")).where(F.col("rank") <= top)
    return (counts.join(F.broadcast(ranked), "n_specimens")
            .select("rank", "sdg_id", "sample_subject_name", "n_specimens"))


def build_subject_specimen_counts(src: Sources) -> DataFrame:
    """Counts over the raw tables: specimens are combined per visit before the visit join."""
    per_visit = (src.lab_aliquot.groupBy("sample_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(excluded_status("status"), 1)).alias("x"),
                      F.max(_ntz("received_on")).alias("last")))
    visits = src.lab_sample.select("sample_id", "sdg_id").join(per_visit, "sample_id", "left")
    per_subject = (visits.groupBy("sdg_id")
                   .agg(F.count(F.lit(1)).alias("n_visits"), F.sum("n").alias("n_specimens"),
                        F.sum("x").alias("n_excluded"), F.max("last").alias("last_received")))
    j = src.lab_sdg.select("sdg_id").join(per_subject, "sdg_id", "left")
    return j.select("sdg_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                for c in ("n_visits", "n_specimens", "n_excluded")], "last_received")


def build_approx_distinct_subjects_by_site(src: Sources, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct subjects per site; specimens are pre-counted per visit first."""
    per_visit = src.lab_aliquot.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n"))
    j = (per_visit.join(src.lab_sample.select("sample_id", "sdg_id"), "sample_id")
         .join(src.lab_sdg_user.select("sdg_id", "u_collection_site"), "sdg_id"))
    return (j.groupBy(F.col("u_collection_site").alias("collection_site"))
            .agg(F.approx_count_distinct("sdg_id", rsd).alias("n_subjects"),
                 F.sum("n").cast("bigint").alias("n_specimens")))


def build_approx_volume_quantiles(specimens: DataFrame, accuracy: int = 10000) -> DataFrame:
    v = specimens.where(F.col("volume_remaining").isNotNull())
    q = F.percentile_approx("volume_remaining", [0.5, 0.95], accuracy)
    return (v.groupBy("sample_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("sample_type", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q95")))


def build_lab_visits_by_month(visits: DataFrame) -> DataFrame:
    return (visits.groupBy(F.trunc("visit_time_date", "month").alias("month"), "sd_group_name")
            .agg(F.count(F.lit(1)).alias("n_visits"), F.countDistinct("sdg_id").alias("n_subjects")))


def build_specimen_matrix(specimens: DataFrame) -> DataFrame:
    return (specimens.groupBy("visit_name", "sample_type")
            .agg(F.countDistinct("aliquot_id").alias("n_specimens"), F.countDistinct("sdg_id").alias("n_subjects"),
                 F.countDistinct(F.when(F.col("available_flag") == "Y", F.col("aliquot_id"))).alias("n_available")))


def build_disposal_audit(src: Sources) -> DataFrame:
    j = src.lab_aliquot.select("aliquot_id", "location_id").join(
        src.lab_aliquot_user.select("aliquot_id", F.col("u_disposed").alias("disposed")), "aliquot_id")
    at = F.col("location_id").eqNullSafe(F.lit(DISPOSAL_LOCATION))
    marked = F.col("disposed").eqNullSafe(F.lit("T"))
    issue = (F.when(at & ~marked, F.lit("at_disposal_not_marked"))
             .when(marked & ~at, F.lit("marked_not_at_disposal")))
    return j.select("aliquot_id", "location_id", "disposed", issue.alias("issue")).where(F.col("issue").isNotNull())


def build_visits_without_specimens(visits: DataFrame, specimens: DataFrame) -> DataFrame:
    return (visits.join(specimens.select("visit_id").distinct(), "visit_id", "left_anti")
            .select("visit_id", "sdg_id", "visit_name", "visit_time_date"))


def build_lineage_audit(src: Sources) -> DataFrame:
    f = src.lab_aliquot_formulation.select("parent_aliquot_id", "child_aliquot_id").distinct()
    known = src.lab_aliquot.select("aliquot_id", "sample_id")
    par = known.select(F.col("aliquot_id").alias("parent_aliquot_id"), F.col("sample_id").alias("_ps"))
    chi = known.select(F.col("aliquot_id").alias("child_aliquot_id"), F.col("sample_id").alias("_cs"))
    n_parents = f.groupBy("child_aliquot_id").agg(F.countDistinct("parent_aliquot_id").alias("n_parents"))
    j = (f.join(par, "parent_aliquot_id", "left").join(chi, "child_aliquot_id", "left")
         .join(n_parents, "child_aliquot_id"))
    issue = (F.when(F.col("parent_aliquot_id") == F.col("child_aliquot_id"), F.lit("self"))
             .when(F.col("_ps").isNull(), F.lit("unknown_parent"))
             .when(F.col("_cs").isNull(), F.lit("unknown_child"))
             .when(F.col("_ps") != F.col("_cs"), F.lit("cross_visit")))
    return (j.select("parent_aliquot_id", "child_aliquot_id", issue.alias("issue"), "n_parents")
            .where(F.col("issue").isNotNull()))


def build_volume_audit(src: Sources) -> DataFrame:
    au = src.lab_aliquot_user.select("aliquot_id", "u_volume_received", "u_vol_remain", "u_conc")
    cols = ("u_volume_received", "u_vol_remain", "u_conc")

    def num(c: str) -> F.Column:
        return F.when(F.col(c).rlike(NUMBER_PATTERN), F.col(c).try_cast("double"))

    bad = F.lit(False)
    neg = F.lit(False)
    for c in cols:
        bad = bad | (F.col(c).isNotNull() & ~F.col(c).rlike(NUMBER_PATTERN))
        neg = neg | F.coalesce(num(c) < 0, F.lit(False))
    exceeds = F.coalesce(num("u_vol_remain") > num("u_volume_received"), F.lit(False))
    issues = F.array_compact(F.array(F.when(bad, F.lit("not_numeric")), F.when(neg, F.lit("negative")),
                                     F.when(exceeds, F.lit("remain_exceeds_received"))))
    return au.select("aliquot_id", F.explode(issues).alias("issue"))


def build_specimen_lineage_closure(src: Sources, checkpoint: bool = True) -> DataFrame:
    edges = src.lab_aliquot_formulation.select(F.col("child_aliquot_id").alias("src"),
                                               F.col("parent_aliquot_id").alias("dst"))
    c = transitive_closure(edges, checkpoint=checkpoint)
    return c.select(F.col("src").alias("aliquot_id"), F.col("dst").alias("ancestor_id"),
                    F.col("depth").cast("int").alias("depth"))


# --- (spark, source_dir) entry points -------------------------------------------------------

def lab_subjects(spark: SparkSession, source_dir: str) -> DataFrame:
    return enforce(build_lab_subjects(Sources(spark, source_dir)), SUBJECT_RULES)


def lab_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    return enforce(build_lab_visits(Sources(spark, source_dir)), VISIT_RULES)


def specimen_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_specimen_types(Sources(spark, source_dir))


def collect_date_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_collect_date_parse(Sources(spark, source_dir))


def lab_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_lab_specimens(Sources(spark, source_dir))


def lab_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return build_lab_orphans(specimen_rows(src), build_lab_subjects(src), build_lab_visits(src),
                             src.lab_aliquot.select(F.col("sample_id").alias("visit_id")))


def late_specimen_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_late_specimen_receipts(Sources(spark, source_dir))


def inventory_by_subject_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_inventory_by_subject_type(specimen_rows(Sources(spark, source_dir)))


def top_subjects_by_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_top_subjects_by_specimens(specimen_rows(Sources(spark, source_dir)))


def subject_specimen_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_subject_specimen_counts(Sources(spark, source_dir))


def approx_distinct_subjects_by_site(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_distinct_subjects_by_site(Sources(spark, source_dir))


def approx_volume_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_approx_volume_quantiles(specimen_rows(Sources(spark, source_dir)))


def lab_visits_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_lab_visits_by_month(build_lab_visits(Sources(spark, source_dir)))


def specimen_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_specimen_matrix(specimen_rows(Sources(spark, source_dir)))


def disposal_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_disposal_audit(Sources(spark, source_dir))


def visits_without_specimens(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return build_visits_without_specimens(build_lab_visits(src), specimen_rows(src))


def lineage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_lineage_audit(Sources(spark, source_dir))


def volume_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_volume_audit(Sources(spark, source_dir))


def specimen_lineage_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_specimen_lineage_closure(Sources(spark, source_dir))
