"""One row per pseudonymous subject, combining form and lab activity through the crosswalk.

Form tables carry the pseudonym directly.  Lab tables carry lab subject
names, which the crosswalk lists as external records of system 2; lab rows
are first counted per name, so the crosswalk joins small per-name counts
instead of every lab row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import forms as FM
from tessera.plans import lab as LB
from tessera.plans.identity import build_portal_subject
from tessera.session import checkpointed
from tessera.sources.tables import Sources

FORM_SYSTEM = 1
LAB_SYSTEM = 2


def build_subject_profile(portal: DataFrame, final_link: DataFrame, visit: DataFrame,
                          visit_medications: DataFrame, meal: DataFrame, lab_visits: DataFrame,
                          lab_specimens: DataFrame) -> DataFrame:
    study_ids = (final_link.where(F.col("external_system_id") == FORM_SYSTEM).groupBy("ehb_id")
                 .agg(F.countDistinct("external_id").alias("n_study_ids")))
    form_visits = visit.groupBy("ehb_id").agg(F.countDistinct("visit_id", "visit_type").alias("n_form_visits"))
    meds = visit_medications.groupBy("ehb_id").agg(F.countDistinct("med_type").alias("n_medications"))
    meals = meal.groupBy("ehb_id").agg(F.count(F.lit(1)).alias("n_meals"))
    names = (final_link.where(F.col("external_system_id") == LAB_SYSTEM)
             .select("ehb_id", F.col("external_id").alias("name")).distinct())
    visits_per_name = lab_visits.groupBy(F.col("sample_subject_id").alias("name")).agg(F.count(F.lit(1)).alias("v"))
    specimens_per_name = (lab_specimens.where(F.col("available_flag") == "Y")
                          .groupBy(F.col("sample_subject_name").alias("name"))
                          .agg(F.countDistinct("aliquot_id").alias("s")))
    lab = (names.join(visits_per_name, "name", "left").join(specimens_per_name, "name", "left")
           .groupBy("ehb_id").agg(F.sum("v").alias("n_lab_visits"), F.sum("s").alias("n_available_specimens")))
    out = portal.select("ehb_id", "research_id")
    for part in (study_ids, form_visits, meds, meals, lab):
        out = out.join(part, "ehb_id", "left")
    counts = ("n_study_ids", "n_form_visits", "n_medications", "n_meals", "n_lab_visits", "n_available_specimens")
    return out.select("ehb_id", "research_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                 for c in counts])


def subject_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crosswalk and the visit records feed several branches, so each is computed once
    and checkpointed to the shared checkpoint folder before the branches read it."""
    f = FM.FormInputs(spark, source_dir)
    link = checkpointed(f.link())
    portal = build_portal_subject(link.select(F.col("ehb_id_int").alias("ehb_id")))
    src = Sources(spark, source_dir)
    visits = checkpointed(f.form(FM.VISITS))
    return build_subject_profile(
        portal, link,
        FM.visit_rows(visits, link),
        FM.medication_rows(visits, link, f.option_columns(FM.VISITS, FM.MEDICATION_FIELD)),
        FM.meal_rows(f.form(FM.MEALS), link),
        LB.build_lab_visits(src), LB.specimen_rows(src))
