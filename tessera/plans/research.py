"""Products that bring the crosswalk, the forms and the lab together for researchers and data managers.

The specimen catalogue lists what can be requested and who donated it, under
research ids; feasibility counts tell whether a study finds enough donors; the
timeline orders each subject's events; the release gives all facts under research
ids, with days since enrolment instead of dates; the reconciliation lists records
that one system knows and another does not.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import checked_date, research_id
from tessera.operators.publish import TableStore
from tessera.plans import forms as FM
from tessera.plans import lab as LB
from tessera.plans.profile import FORM_SYSTEM, LAB_SYSTEM
from tessera.session import checkpointed, scratch_path
from tessera.sources.form_csv import stage_records
from tessera.sources.tables import Sources

CATALOG_TABLE = "specimen_catalog"
RELEASE_TABLE = "research_release"
CATALOG_FILTERS = ("sex", "ibd_flag", "sample_type", "collection_event_name")


def lab_names(link: DataFrame) -> DataFrame:
    """Each subject's names in the lab: ``ehb_id``, ``ehb_id_int``, ``name``."""
    return (link.where(F.col("external_system_id") == LAB_SYSTEM)
            .select("ehb_id", "ehb_id_int", F.col("external_id").alias("name")).distinct())


def build_specimen_catalog(specimens: DataFrame, link: DataFrame, subject: DataFrame, visit: DataFrame) -> DataFrame:
    """Available specimens with their donors' research ids and the measures taken at the same event.

    A specimen without a donor, or a donor without form records, keeps its row
    with those columns null.  Donors and measures are reduced to distinct rows
    before they meet the specimens.
    """
    people = subject.select("ehb_id", "sex", "race").distinct()
    donors = (lab_names(link).join(people, "ehb_id", "left")
              .select(F.col("name").alias("sample_subject_name"), "ehb_id",
                      research_id("ehb_id_int").alias("research_id"), "sex", "race"))
    measures = visit.select("ehb_id", F.col("visit_type").alias("collection_event_name"), "height", "weight",
                            "ibd_flag").distinct()
    available = specimens.where(F.col("available_flag") == "Y").select(
        "aliquot_name", "sample_subject_name", "sample_type", "secondary_sample_type", "volume_remaining", "vol_units",
        "collection_event_name")
    return (available.join(donors, "sample_subject_name", "left")
            .join(measures, ["ehb_id", "collection_event_name"], "left")
            .select("aliquot_name", "research_id", "sample_type", "secondary_sample_type", "volume_remaining",
                    "vol_units", "collection_event_name", "sex", "race", "height", "weight", "ibd_flag")
            .distinct())


def _counted_per_filter(rows: DataFrame, item: str, count: str) -> DataFrame:
    """Distinct items for every subset of the catalogue filters and every combination of their values.

    An item's combinations are gathered first, so that within one row it is
    reduced to once per subtotal; what is left are plain counts, combined
    before they are shuffled however common a combination is.
    """
    subsets = [s for n in range(len(CATALOG_FILTERS) + 1) for s in combinations(CATALOG_FILTERS, n)]
    types = {f.name: f.dataType for f in rows.schema}

    def subtotals(c: F.Column) -> F.Column:
        return F.array(*[F.struct(F.lit(",".join(s)).alias("filters"), *[
            (c[f] if f in s else F.lit(None).cast(types[f])).alias(f) for f in CATALOG_FILTERS]) for s in subsets])

    found = (rows.where(F.col(item).isNotNull()).groupBy(item)
             .agg(F.collect_set(F.struct(*CATALOG_FILTERS)).alias("c")))
    return (found.select(F.explode(F.array_distinct(F.flatten(F.transform("c", subtotals)))).alias("s"))
            .groupBy("s.filters", *[f"s.{f}" for f in CATALOG_FILTERS]).agg(F.count(F.lit(1)).alias(count)))


def build_cohort_feasibility(catalog: DataFrame) -> DataFrame:
    """Donors and specimens for every combination of catalogue filters, subtotals included."""
    parts = _counted_per_filter(catalog, "research_id", "n_subjects").unionByName(
        _counted_per_filter(catalog, "aliquot_name", "n_specimens"), allowMissingColumns=True)
    return parts.groupBy("filters", *CATALOG_FILTERS).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_subjects", "n_specimens")])


def build_subject_timeline(subject: DataFrame, link: DataFrame, visits: DataFrame, specimens: DataFrame) -> DataFrame:
    """Dated events per subject; lab rows are counted per lab name before they meet the crosswalk."""
    enrolled = subject.select("ehb_id", checked_date(F.col("date_enrolled"), "date_enrolled").alias("event_date"),
                              "study_id").distinct()
    linked = link.select("ehb_id", F.col("created").cast("date").alias("event_date"), "external_system_id",
                         "external_id").distinct()
    visited = visits.select(F.col("sample_subject_id").alias("name"), F.col("visit_time_date").alias("event_date"),
                            "visit_id").distinct()
    collected = specimens.select(F.col("sample_subject_name").alias("name"),
                                 F.col("collect_date_time").alias("event_date"), "aliquot_name").distinct()

    def counted(rows: DataFrame, who: str) -> DataFrame:
        return rows.where(F.col("event_date").isNotNull()).groupBy(who, "event_date").agg(F.count(F.lit(1)).alias("n"))

    names = lab_names(link)
    events = reduce(DataFrame.unionByName, [
        rows.select("ehb_id", "event_date", F.lit(kind).alias("event_type"), "n") for kind, rows in (
            ("enrolled", counted(enrolled, "ehb_id")), ("linked", counted(linked, "ehb_id")),
            ("lab_visit", counted(visited, "name").join(names, "name")),
            ("collected", counted(collected, "name").join(names, "name")))])
    events = events.groupBy("ehb_id", "event_date", "event_type").agg(F.sum("n").alias("n_events"))
    earlier = Window.partitionBy("ehb_id").orderBy(F.unix_date("event_date")).rangeBetween(Window.unboundedPreceding, -1)
    return events.withColumn("days_since_previous",
                             F.date_diff("event_date", F.max("event_date").over(earlier)).cast("int"))


def build_time_to_first_specimen(subject: DataFrame, link: DataFrame, specimens: DataFrame) -> DataFrame:
    """Share of enrolled subjects, per sex, still without a specimen after so many days.

    Subjects without one count as waiting up to the latest collection of all,
    so they stay among those at risk until then.  Waits are counted per day
    first, and the running shares are taken over these few rows.
    """
    cases = (subject.select("ehb_id", "sex", checked_date(F.col("date_enrolled"), "date_enrolled").alias("start"))
             .groupBy("ehb_id", "sex").agg(F.min("start").alias("start")).where(F.col("start").isNotNull()))
    collected = specimens.select(F.col("sample_subject_name").alias("name"), F.col("collect_date_time").alias("day")).dropna().distinct()
    days = collected.join(lab_names(link), "name").select("ehb_id", "day").distinct()
    last = specimens.agg(F.max("collect_date_time").alias("last"))
    first = (cases.join(days, "ehb_id", "left").groupBy("ehb_id", "sex", "start")
             .agg(F.min(F.when(F.col("day") >= F.col("start"), F.col("day"))).alias("first")))
    waits = (first.join(F.broadcast(last)).select("sex", F.col("first").isNotNull().alias("ended"),
                                                  F.date_diff(F.coalesce("first", "last"), "start").alias("days"))
             .where(F.col("days") >= 0))
    counts = waits.groupBy("sex", "days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_ended"))
    onward = Window.partitionBy("sex").orderBy(F.desc("days"))
    at_risk = counts.withColumn("n_at_risk", F.sum("n").over(onward)).where(F.col("n_ended") > 0)
    so_far = Window.partitionBy("sex").orderBy("days")
    return at_risk.select("sex", "days", "n_at_risk", "n_ended",
                          F.product(1 - F.col("n_ended") / F.col("n_at_risk")).over(so_far).alias("share_waiting"))


WITHHELD = "*"


def build_anonymous_cohort_release(subject: DataFrame, link: DataFrame, k: int = 5, max_share: float = 0.01) -> DataFrame:
    """Counts of subjects by demographics, generalised for all alike until nearly every group has ``k`` or more.

    Of the ways that leave at most ``max_share`` of the subjects in smaller
    groups, the one that withholds least is released, without those groups.
    Subjects are counted per combination once; all ways then work on the counts.
    """
    born = link.groupBy("ehb_id").agg(F.year(F.min("dob")).alias("year"))
    people = subject.groupBy("ehb_id").agg(*[F.min(c).alias(c) for c in ("race", "ethnicity", "sex")]).join(born, "ehb_id", "left")
    counts = people.groupBy("year", "race", "ethnicity", "sex").agg(F.count(F.lit(1)).alias("n"))
    year, decade = F.col("year"), (F.floor(F.col("year") / 10) * 10).cast("int")
    ways = [F.struct(F.lit(birth).alias("birth"), *[F.lit(c in kept).alias(f"keeps_{c}") for c in ("race", "ethnicity", "sex")],
                     F.lit((birth == 2) + 3 - len(kept)).alias("n_withheld"),
                     (year, decade, F.lit(None).cast("int"))[birth].alias("birth_year"),
                     *[(F.col(c) if c in kept else F.lit(WITHHELD)).alias(c) for c in ("race", "ethnicity", "sex")])
            for birth in range(3) for m in range(4) for kept in combinations(("race", "ethnicity", "sex"), m)]
    way = ["n_withheld", "birth", "keeps_race", "keeps_ethnicity", "keeps_sex"]
    groups = checkpointed(counts.select(F.explode(F.array(*ways)).alias("w"), "n").select("w.*", "n")
                          .groupBy(*way, "birth_year", "race", "ethnicity", "sex").agg(F.sum("n").alias("n_subjects")))
    small = F.coalesce(F.sum(F.when(F.col("n_subjects") < k, F.col("n_subjects"))), F.lit(0))
    best = (groups.groupBy(*way).agg(small.alias("n_small"), F.sum("n_subjects").alias("n"))
            .where(F.col("n_small") <= max_share * F.col("n"))
            .orderBy("n_withheld", "birth", "n_small", F.desc("keeps_race"), F.desc("keeps_ethnicity")).limit(1))
    return (groups.where(F.col("n_subjects") >= k).join(F.broadcast(best.select(*way)), way)
            .select("birth_year", "race", "ethnicity", "sex", "n_subjects"))


def _facts(rows: DataFrame, event: str | None, concepts: tuple[str, ...], value: str = "value_text") -> DataFrame:
    """Distinct (ehb_id, event, concept, value), one for every column of ``concepts`` that is not null."""
    kind = "double" if value == "value_number" else "string"
    named = F.col(event) if event else F.lit(None).cast("string")
    return (rows.select("ehb_id", named.alias("event"), *[F.col(c).cast(kind).alias(c) for c in concepts])
            .unpivot(["ehb_id", "event"], list(concepts), "concept", value).where(F.col(value).isNotNull()).distinct())


def build_research_release(subject: DataFrame, visit: DataFrame, medications: DataFrame, meal: DataFrame, link: DataFrame,
                           visits: DataFrame, specimens: DataFrame) -> DataFrame:
    """Clinical and lab facts as one long table that names subjects by research id only.

    Only lab facts are dated, by days since the subject's first enrolment.
    Facts are made distinct before they meet the crosswalk.
    """
    forms = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        _facts(visit, "visit_type", (*FM.BODY_MEASURES, *[c for c, _ in FM.LAB_VALUE_FIELDS]), "value_number"),
        _facts(subject, None, ("sex", "race", "ethnicity", "given_birth", "num_children")),
        _facts(visit, "visit_type", ("ibd_flag",)), _facts(medications, "visit_type", ("med_type",)),
        _facts(meal, "meal_type", ("healthy",))])
    people = link.select("ehb_id", research_id("ehb_id_int").alias("research_id")).distinct()
    enrolled = subject.groupBy("ehb_id").agg(F.min(checked_date(F.col("date_enrolled"), "date_enrolled")).alias("start"))
    donors = (lab_names(link).join(enrolled, "ehb_id", "left")
              .select("name", research_id("ehb_id_int").alias("research_id"), "start"))

    def dated(rows: DataFrame, name: str, date: str, event: str, concept: str, *more: str) -> DataFrame:
        found = (rows.where(F.col(concept).isNotNull())
                 .select(F.col(name).alias("name"), F.col(date).alias("date"), F.col(event).alias("event"),
                         F.lit(concept).alias("concept"), F.col(concept).alias("value_text"), *more).distinct())
        return found.join(donors, "name").withColumn("day", F.date_diff("date", "start"))

    fact = ["research_id", "day", "event", "concept", "value_text"]
    groups = dated(visits, "sample_subject_id", "visit_time_date", "visit_name", "sd_group_name").select(*fact).distinct()
    samples = (dated(specimens, "sample_subject_name", "collect_date_time", "collection_event_name", "sample_type", "aliquot_name")
               .groupBy(*fact).agg(F.countDistinct("aliquot_name").cast("double").alias("value_number")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [forms.join(people, "ehb_id").drop("ehb_id"), groups, samples])
    return every.select("research_id", "day", "event", "concept", "value_number", "value_text")


def build_source_reconciliation(link: DataFrame, study_ids: DataFrame, names: DataFrame) -> DataFrame:
    """Ids that only the crosswalk or only the form or lab system knows, and ids shared by subjects.

    ``study_ids`` and ``names`` have one column each, the record ids of the form and the lab system.
    """
    linked = (link.where(F.col("external_system_id").isin(FORM_SYSTEM, LAB_SYSTEM))
              .groupBy("external_system_id", "external_id").agg(F.countDistinct("ehb_id").alias("n_subjects")))
    records = reduce(DataFrame.union, [
        ids.distinct().select(F.lit(system).alias("external_system_id"), F.col(ids.columns[0]).alias("external_id"))
        for system, ids in ((FORM_SYSTEM, study_ids), (LAB_SYSTEM, names))]).where(F.col("external_id").isNotNull())
    both = linked.join(records.withColumn("known", F.lit(True)), ["external_system_id", "external_id"], "full")
    issues = F.array_compact(F.array(
        F.when(F.col("n_subjects").isNull(), "unlinked"),
        F.when(F.col("known").isNull(), "unknown_record"),
        F.when((F.col("n_subjects") > 1) & (F.col("external_id") != ""), "shared")))
    return both.select("external_system_id", "external_id", F.explode(issues).alias("issue"),
                       F.coalesce("n_subjects", F.lit(0)).cast("bigint").alias("n_subjects"))


# --- (spark, source_dir) entry points -------------------------------------------------------

def _catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FM.FormInputs(spark, source_dir)
    link = checkpointed(f.link())
    return build_specimen_catalog(LB.specimen_rows(Sources(spark, source_dir)), link,
                                  FM.subject_rows(f.form(FM.DEMOGRAPHICS), link),
                                  FM.visit_rows(f.form(FM.VISITS), link))


def publish_specimen_catalog(spark: SparkSession, source_dir: str, store: TableStore) -> None:
    """Replace the catalogue in ``store``; of all subject ids it holds only the research id."""
    store.replace({CATALOG_TABLE: _catalog(spark, source_dir)})


def specimen_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "catalog"))
    publish_specimen_catalog(spark, source_dir, store)
    return store.read(CATALOG_TABLE)


def cohort_feasibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return build_cohort_feasibility(checkpointed(_catalog(spark, source_dir)))


def subject_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FM.FormInputs(spark, source_dir)
    src = Sources(spark, source_dir)
    link = checkpointed(f.link())
    return build_subject_timeline(FM.subject_rows(f.form(FM.DEMOGRAPHICS), link), link, LB.build_lab_visits(src),
                                  LB.specimen_rows(src))


def time_to_first_specimen(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FM.FormInputs(spark, source_dir)
    link = checkpointed(f.link())
    return build_time_to_first_specimen(FM.subject_rows(f.form(FM.DEMOGRAPHICS), link), link,
                                        LB.specimen_rows(Sources(spark, source_dir)))


def anonymous_cohort_release(spark: SparkSession, source_dir: str, k: int = 5, max_share: float = 0.01) -> DataFrame:
    f = FM.FormInputs(spark, source_dir)
    link = checkpointed(f.link())
    return build_anonymous_cohort_release(FM.subject_rows(f.form(FM.DEMOGRAPHICS), link), link, k, max_share)


def publish_research_release(spark: SparkSession, source_dir: str, store: TableStore) -> None:
    """Replace the release in ``store``; of all subject ids it holds only the research id."""
    f, src = FM.FormInputs(spark, source_dir), Sources(spark, source_dir)
    link = checkpointed(f.link())
    visits = f.form(FM.VISITS)
    store.replace({RELEASE_TABLE: build_research_release(
        FM.subject_rows(f.form(FM.DEMOGRAPHICS), link), FM.visit_rows(visits, link),
        FM.medication_rows(visits, link, f.option_columns(FM.VISITS, FM.MEDICATION_FIELD)), FM.meal_rows(f.form(FM.MEALS), link),
        link, LB.build_lab_visits(src), LB.specimen_rows(src))})


def research_release(spark: SparkSession, source_dir: str) -> DataFrame:
    store = TableStore(spark, scratch_path(spark, "release"))
    publish_research_release(spark, source_dir, store)
    return store.read(RELEASE_TABLE)


def source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    f = FM.FormInputs(spark, source_dir)
    return build_source_reconciliation(f.link(), stage_records(f.exports, f.dictionary).select("study_id"),
                                       Sources(spark, source_dir).lab_sdg.select("name"))
