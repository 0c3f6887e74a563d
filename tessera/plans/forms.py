"""Form tables: staged form records joined to the pseudonymous crosswalk.

The four published tables attach the crosswalk's pseudonym to form records
whose ``study_id`` equals a crosswalk ``external_id`` exactly (the external
system is not compared).  Unlinked records drop; a study id linked twice, or
a repeated record, gives repeated rows, as in the source system.

``build_*`` functions take DataFrames.  ``key_cols`` name columns that
identify a form record uniquely; with the crosswalk row id they order the
gap-free numbering.  From raw exports these are ``(export_id, record_no)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import checked_cast, checked_date, label_flag
from tessera.operators.row_ids import assign_row_ids
from tessera.operators.skew import salted_join
from tessera.operators.text import WHITE_SPACE, words
from tessera.plans.identity import build_final_link, build_hashed_link, build_link, build_stage_link
from tessera.session import checkpointed
from tessera.sources.form_csv import (
    collect_layouts,
    form_columns,
    form_table,
    parse_pages,
    stage_records,
)
from tessera.sources.tables import read_source

RECORD_KEY = ("export_id", "record_no")
# Columns that tell apart the rows of one record: the crosswalk row and the ticked option.
LINK_ID = "_link_id"
OPTION = "_option"

# The forms the published tables read, and the lab values of the visit form.
DEMOGRAPHICS = "demographics"
MEALS = "meal_description_form"
VISITS = "baseline_visit_data"
LAB_VALUE_FIELDS = (("prealbumin", "prealb_b"), ("creatine", "creat_b"),
                    ("total_chol", "chol_b"), ("transferrin", "transferrin_b"))
BODY_MEASURES = ("height", "weight")
MEDICATION_FIELD = "meds"
# A blank value: only white space, as Unicode defines white space.
BLANK_PATTERN = rf"^[{WHITE_SPACE}]+$"


def link_identity(records: DataFrame, final_link: DataFrame, link_cols: Sequence[str],
                  salt_by: Sequence[str] | None = None) -> DataFrame:
    """Inner-join form records to every crosswalk row with ``external_id == study_id``.

    Without ``salt_by`` the join is a plain shuffle join whose skewed partitions
    adaptive execution splits; finding hot study ids up front would parse the
    pages twice.  With ``salt_by`` (columns identifying a record), study ids
    holding a large share of the records are salted explicitly.
    """
    ids = [F.col("id").alias(LINK_ID)] if "id" in final_link.columns else []
    link = final_link.select(*ids, F.col("external_id").alias("study_id"), *link_cols)
    if salt_by:
        return salted_join(records, link, "study_id", salt_by)
    return records.join(link, "study_id")


def _entered(records: DataFrame) -> DataFrame:
    return records.where(F.col("form_status").isNotNull())


def numbered(rows: DataFrame, key_cols: Sequence[str], after: int = 0) -> DataFrame:
    """Number linked rows from ``after + 1`` on; computed once, into a checkpoint, they lose the key columns."""
    ids = assign_row_ids(checkpointed(rows), key_cols, "id", "int").drop(*key_cols)
    return ids.withColumn("id", (F.col("id") + F.lit(after)).cast("int"))


def subject_rows(demographics: DataFrame, link: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Entered, linked demographics without ids; ``keep`` names further columns to carry along."""
    return link_identity(_entered(demographics), link, ["ehb_id", "ehb_id_int"]).select(
        *keep, "study_id", "date_enrolled", "ethnicity", "race", "sex", "given_birth", "num_children",
        "ehb_id", "ehb_id_int")


def meal_rows(meals: DataFrame, link: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return link_identity(_entered(meals), link, ["ehb_id"]).select(
        *keep, F.col("study_id").alias("visit_id"), F.col("redcap_event_name").alias("meal_type"),
        "meal_description", "healthy", "ehb_id")


def visit_rows(visits: DataFrame, link: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Entered, linked visits with typed values.

    The casts run after the status filter and the join, so bad numeric text
    fails the job only in rows that are published.
    """
    return link_identity(_entered(visits), link, ["ehb_id"]).select(
        *keep, F.col("study_id").alias("visit_id"), F.col("redcap_event_name").alias("visit_type"),
        *[checked_cast(F.col(m), "int", f"visit {m}").alias(m) for m in BODY_MEASURES],
        *[checked_cast(F.col(src), "double", f"visit {src}").alias(out) for out, src in LAB_VALUE_FIELDS],
        label_flag("ibd_flag", "No").alias("ibd_flag"),
        "ehb_id")


def build_subject(demographics: DataFrame, final_link: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    key = [*key_cols, LINK_ID]
    return numbered(subject_rows(demographics, final_link, key), key)


def build_meal(meals: DataFrame, final_link: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    key = [*key_cols, LINK_ID]
    return numbered(meal_rows(meals, final_link, key), key)


def build_visit(visits: DataFrame, final_link: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    key = [*key_cols, LINK_ID]
    return numbered(visit_rows(visits, final_link, key), key)


def unpivot_checkboxes(records: DataFrame, ids: Sequence[str], option_cols: Sequence[str],
                       value_name: str) -> DataFrame:
    """One row per ticked option (non-NULL value), with the option's position as ``OPTION``."""
    opts = F.array(*[F.struct(F.lit(i + 1).alias("o"), F.col(c).alias("v")) for i, c in enumerate(option_cols)])
    long = records.select(*ids, F.explode(opts).alias("_opt"))
    return (long.where(F.col("_opt.v").isNotNull())
            .select(*ids, F.col("_opt.o").alias(OPTION), F.col("_opt.v").alias(value_name)))


def medication_rows(visits: DataFrame, link: DataFrame, option_cols: Sequence[str],
                    keep: Sequence[str] = ()) -> DataFrame:
    """All visit records, no status filter: one row per ticked medication and crosswalk row."""
    carried = [c for c in keep if c not in (OPTION, LINK_ID)]
    meds = unpivot_checkboxes(visits, [*carried, "study_id", "redcap_event_name"], option_cols, "med_type")
    return link_identity(meds, link, ["ehb_id"]).select(
        *keep, F.col("study_id").alias("visit_id"), F.col("redcap_event_name").alias("visit_type"),
        "med_type", "ehb_id")


def build_visit_medications(visits: DataFrame, final_link: DataFrame, key_cols: Sequence[str],
                            option_cols: Sequence[str]) -> DataFrame:
    key = [*key_cols, OPTION, LINK_ID]
    return numbered(medication_rows(visits, final_link, option_cols, key), key)


# --- analytics over the published tables ----------------------------------------------------

def build_enrollment_trend(subject: DataFrame) -> DataFrame:
    month = F.trunc(checked_date(F.col("date_enrolled"), "date_enrolled"), "month")
    return (subject.groupBy(month.alias("month"), "sex")
            .agg(F.countDistinct("ehb_id").alias("n_subjects"), F.count(F.lit(1)).alias("n_rows")))


def build_cohort_demographics(subject: DataFrame) -> DataFrame:
    return subject.groupBy("sex", "ethnicity", "race").agg(F.countDistinct("ehb_id").alias("n_subjects"))


def _measures_long(visit: DataFrame, measures: Sequence[str]) -> DataFrame:
    return visit.unpivot(["visit_type", "ehb_id"], [F.col(m).cast("double").alias(m) for m in measures],
                         "measure", "value")


def build_visit_measure_stats(visit: DataFrame) -> DataFrame:
    measures = [*BODY_MEASURES, *[out for out, _ in LAB_VALUE_FIELDS]]
    long = _measures_long(visit.select("visit_type", "ehb_id", *measures), measures)
    v = F.col("value")
    return (long.groupBy("visit_type", "measure")
            .agg(F.count(v).alias("n"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"),
                 F.min(v).alias("min"), F.max(v).alias("max"),
                 F.countDistinct(F.when(v.isNotNull(), F.col("ehb_id"))).alias("n_subjects")))


def build_lab_value_quantiles(visit: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per visit type and lab value: exact count and approximate quantiles (rank error <= n/accuracy)."""
    measures = [out for out, _ in LAB_VALUE_FIELDS]
    long = _measures_long(visit.select("visit_type", "ehb_id", *measures), measures)
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return (long.groupBy("visit_type", "measure")
            .agg(F.count("value").alias("n"), q.alias("q"))
            .select("visit_type", "measure", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def build_medication_prevalence(visit_medications: DataFrame) -> DataFrame:
    per_med = (visit_medications.groupBy("visit_type", "med_type")
               .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("ehb_id").alias("n_subjects")))
    per_type = visit_medications.groupBy("visit_type").agg(F.countDistinct("ehb_id").alias("_den"))
    out = per_med.join(per_type, per_med["visit_type"].eqNullSafe(per_type["visit_type"]))
    return out.select(per_med["visit_type"], "med_type", "n_rows", "n_subjects",
                      (F.col("n_subjects") / F.col("_den")).alias("share"))


def build_medication_cooccurrence(visit_medications: DataFrame) -> DataFrame:
    """Pairs of medications ticked at the same visit.

    Rows are first reduced to distinct (visit, medication), so a visit holds
    at most one row per option; the per-visit set is therefore bounded by the
    form's option count, and its pairs are generated inside the row.
    """
    visit = ["visit_id", "visit_type", "ehb_id"]
    meds = (visit_medications.select(*visit, "med_type").distinct()
            .groupBy(*visit).agg(F.array_sort(F.collect_list("med_type")).alias("meds")))
    pairs = F.flatten(F.transform(F.col("meds"), lambda a: F.transform(
        F.filter(F.col("meds"), lambda b: b > a), lambda b: F.struct(a.alias("med_a"), b.alias("med_b")))))
    exploded = meds.select("ehb_id", F.explode(pairs).alias("p"))
    return (exploded.groupBy(F.col("p.med_a").alias("med_a"), F.col("p.med_b").alias("med_b"))
            .agg(F.count(F.lit(1)).alias("n_visits"), F.countDistinct("ehb_id").alias("n_subjects")))


def build_meal_healthy_share(meal: DataFrame) -> DataFrame:
    h = F.col("healthy")
    out = (meal.groupBy("meal_type")
           .agg(F.count(F.lit(1)).alias("n_meals"), F.count(F.when(h == "Yes", 1)).alias("n_yes"),
                F.count(F.when(h == "No", 1)).alias("n_no"), F.countDistinct("ehb_id").alias("n_subjects")))
    return out.select("meal_type", "n_meals", "n_yes", "n_no",
                      (F.col("n_meals") - F.col("n_yes") - F.col("n_no")).alias("n_other"), "n_subjects")


def build_meal_text_terms(meal: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent words.

    Each meal's words are sorted within its row, so a word's first occurrence
    is the one that differs from the word before it; rows meet only by word.
    """
    meals = meal.select(F.array_sort(words(F.col("meal_description"))).alias("w"))
    before = F.concat(F.array(F.lit(None).cast("string")), F.col("w"))
    pairs = meals.select(F.explode(F.arrays_zip(F.col("w").alias("word"), before.alias("before"))).alias("p"))
    per_word = (pairs.where(F.col("p.word").isNotNull()).groupBy(F.col("p.word").alias("word"))
                .agg(F.count(F.lit(1)).alias("n_occurrences"),
                     F.count_if(~F.col("p.before").eqNullSafe(F.col("p.word"))).alias("n_meals")))
    ranked = per_word.orderBy(F.col("n_occurrences").desc(), F.col("word").asc()).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("n_occurrences").desc(), F.col("word").asc()))
        .cast("int").alias("rank"),
        "word", "n_occurrences", "n_meals")


def build_form_completeness(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("project", "form_name", "redcap_event_name", "form_status")
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("study_id").alias("n_studies")))


def build_export_audit(exports: DataFrame, final_link: DataFrame) -> DataFrame:
    pages = exports.groupBy("project", "form_name").agg(F.count(F.lit(1)).alias("n_pages"))
    parsed = parse_pages(exports, keep=("project", "form_name"))
    linked_ids = final_link.select(F.col("external_id").alias("_sid")).distinct()
    marked = (parsed.withColumn("_sid", F.col("values")[0])
              .join(linked_ids.withColumn("_linked", F.lit(True)), "_sid", "left"))
    recs = (marked.groupBy("project", "form_name")
            .agg(F.count(F.lit(1)).alias("n_records"), F.countDistinct("values").alias("n_distinct_records"),
                 F.count(F.when(F.col("_linked").isNull(), 1)).alias("n_unlinked")))
    out = pages.join(recs, ["project", "form_name"], "left")
    return out.select("project", "form_name", "n_pages",
                      *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                        for c in ("n_records", "n_distinct_records", "n_unlinked")])


def build_form_field_profile(staged: DataFrame, columns: DataFrame) -> DataFrame:
    """Per staged column of each loaded form: filled, distinct, longest, blank and 'NULL' values."""
    entries = F.array(
        F.struct(F.lit("study_id").alias("k"), F.col("study_id").alias("v")),
        F.struct(F.lit("redcap_event_name").alias("k"), F.col("redcap_event_name").alias("v")),
        F.struct(F.lit("form_status").alias("k"), F.col("form_status").alias("v")))
    mapped = F.transform(F.map_entries(F.col("fields")),
                         lambda e: F.struct(e["key"].alias("k"), e["value"].alias("v")))
    long = staged.select("form_name", F.explode(F.concat(entries, mapped)).alias("e"))
    v = F.col("e.v")
    stats = (long.groupBy("form_name", F.col("e.k").alias("column_name"))
             .agg(F.count(v).alias("n_values"), F.countDistinct(v).alias("n_distinct"),
                  F.max(F.length(v)).alias("max_length"),
                  F.count(F.when(v.rlike(BLANK_PATTERN), 1)).alias("n_blank"),
                  F.count(F.when(v == "NULL", 1)).alias("n_null_text")))
    wanted = columns.where(F.col("loaded")).select("form_name", "column_name").distinct()
    out = wanted.join(stats, ["form_name", "column_name"], "left")
    return out.select("form_name", "column_name",
                      *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("n_values", "n_distinct")],
                      F.col("max_length").cast("int").alias("max_length"),
                      *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in ("n_blank", "n_null_text")])


def build_study_form_coverage(staged: DataFrame, final_link: DataFrame) -> DataFrame:
    s = staged.where(F.col("form_name").isin(DEMOGRAPHICS, MEALS, VISITS))
    entered = F.col("form_status").isNotNull()
    per_study = (s.groupBy("study_id")
                 .agg(F.max((F.col("form_name") == DEMOGRAPHICS) & entered).alias("has_demographics"),
                      F.count(F.when((F.col("form_name") == MEALS) & entered, 1)).alias("n_meals"),
                      F.countDistinct(F.when((F.col("form_name") == VISITS) & entered,
                                             F.col("redcap_event_name"))).alias("n_visit_events")))
    links = final_link.groupBy(F.col("external_id").alias("_sid")).agg(F.count(F.lit(1)).alias("_n"))
    out = per_study.join(links, per_study["study_id"] == links["_sid"], "left")
    return out.select("study_id", F.coalesce("has_demographics", F.lit(False)).alias("has_demographics"),
                      "n_meals", "n_visit_events", F.coalesce(F.col("_n"), F.lit(0).cast("bigint")).alias("n_links"))


def completed_years(born: F.Column, on: F.Column) -> F.Column:
    """Whole years from ``born`` to ``on``; a 29 February birthday counts as 1 March in other years."""
    by, bm, bd = F.year(born), F.month(born), F.dayofmonth(born)
    oy = F.year(on)
    leap = ((oy % 4 == 0) & (oy % 100 != 0)) | (oy % 400 == 0)
    feb29 = (bm == 2) & (bd == 29) & ~leap
    bm2 = F.when(feb29, F.lit(3)).otherwise(bm)
    bd2 = F.when(feb29, F.lit(1)).otherwise(bd)
    before = (F.month(on) < bm2) | ((F.month(on) == bm2) & (F.dayofmonth(on) < bd2))
    return (oy - by - F.when(before, 1).otherwise(0)).cast("int")


def build_age_at_enrollment(demographics: DataFrame, final_link: DataFrame) -> DataFrame:
    """Age at enrollment of each linked, entered demographics record.

    The crosswalk rows paired with a subject row are exactly the rows the
    subject table was joined with, so one join carries the birth date.
    """
    j = link_identity(_entered(demographics), final_link, ["ehb_id", "dob"])
    j = j.where(F.col("dob").isNotNull() & F.col("date_enrolled").isNotNull())
    pairs = j.select("study_id", "ehb_id", "dob",
                     checked_date(F.col("date_enrolled"), "date_enrolled").alias("date_enrolled")).distinct()
    return pairs.withColumn("age_years", completed_years(F.col("dob"), F.col("date_enrolled")))


# --- (spark, source_dir) entry points -------------------------------------------------------

class FormInputs:
    """Raw form exports, the dictionary layouts and the final crosswalk of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.exports = read_source(spark, source_dir, "form_exports")
        self.dictionary = read_source(spark, source_dir, "form_dictionary")
        self.payloads = read_source(spark, source_dir, "link_payloads")
        self._layouts = None

    @property
    def layouts(self) -> dict[str, tuple[str, bool, list[str]]]:
        if self._layouts is None:
            self._layouts = collect_layouts(self.dictionary)
        return self._layouts

    def form(self, name: str) -> DataFrame:
        project, loaded, cols = self.layouts[name]
        df = form_table(self.exports, cols, name, project)
        return df if loaded else df.limit(0)

    def option_columns(self, form: str, field: str) -> list[str]:
        cols = self.layouts[form][2]
        return [c for c in cols if c.startswith(f"{field}___")]

    def final_link(self) -> DataFrame:
        return build_final_link(build_hashed_link(build_stage_link(self.payloads)))

    def link(self) -> DataFrame:
        """The crosswalk without row ids."""
        return build_link(self.payloads)

    def subjects(self) -> DataFrame:
        return subject_rows(self.form(DEMOGRAPHICS), self.link())

    def meals(self) -> DataFrame:
        return meal_rows(self.form(MEALS), self.link())

    def visits(self) -> DataFrame:
        return visit_rows(self.form(VISITS), self.link())

    def medications(self) -> DataFrame:
        return medication_rows(self.form(VISITS), self.link(), self.option_columns(VISITS, MEDICATION_FIELD))


def read_form_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_pages(read_source(spark, source_dir, "form_exports"))


def form_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    return form_columns(read_source(spark, source_dir, "form_dictionary"))


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_records(read_source(spark, source_dir, "form_exports"),
                         read_source(spark, source_dir, "form_dictionary"))


def stage_forms(spark: SparkSession, source_dir: str) -> DataFrame:
    return _staged(spark, source_dir).select("project", "form_name", "study_id", "redcap_event_name",
                                             "form_status", "fields")


def subject(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_subject(f.form(DEMOGRAPHICS), f.final_link(), RECORD_KEY)


def meal(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_meal(f.form(MEALS), f.final_link(), RECORD_KEY)


def visit(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_visit(f.form(VISITS), f.final_link(), RECORD_KEY)


def visit_medications(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_visit_medications(f.form(VISITS), f.final_link(), RECORD_KEY,
                                   f.option_columns(VISITS, MEDICATION_FIELD))


def enrollment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_enrollment_trend(FormInputs(spark, source_dir).subjects())


def cohort_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_cohort_demographics(FormInputs(spark, source_dir).subjects())


def visit_measure_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_visit_measure_stats(FormInputs(spark, source_dir).visits())


def lab_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_lab_value_quantiles(FormInputs(spark, source_dir).visits())


def medication_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_medication_prevalence(checkpointed(FormInputs(spark, source_dir).medications()))


def medication_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_medication_cooccurrence(FormInputs(spark, source_dir).medications())


def meal_healthy_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_meal_healthy_share(FormInputs(spark, source_dir).meals())


def meal_text_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_meal_text_terms(FormInputs(spark, source_dir).meals())


def form_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_form_completeness(_staged(spark, source_dir))


def export_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_export_audit(f.exports, f.link())


def form_field_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_form_field_profile(_staged(spark, source_dir),
                                    form_columns(read_source(spark, source_dir, "form_dictionary")))


def study_form_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_study_form_coverage(_staged(spark, source_dir), f.link())


def age_at_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FormInputs(spark, source_dir)
    return build_age_at_enrollment(f.form(DEMOGRAPHICS), f.link())
