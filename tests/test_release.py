"""Cohort products from small made-up rows."""

import datetime

import pytest

from tessera.plans import research

D = datetime.date
LINK = "ehb_id string, ehb_id_int int, external_system_id int, external_id string, dob date"


def _release(spark, people, **options):
    subject = spark.createDataFrame([(f"h{i}", sex, race, "e") for i, (_, sex, race) in enumerate(people)], "ehb_id string, sex string, race string, ethnicity string")
    link = spark.createDataFrame([(f"h{i}", i, 1, "x", D(year, 5, 5) if year else None) for i, (year, _, _) in enumerate(people)], LINK)
    return sorted(((r.birth_year, r.race, r.ethnicity, r.sex, r.n_subjects) for r in
                   research.build_anonymous_cohort_release(subject.union(subject.limit(1)), link, **options).collect()), key=str)


def test_release_withholds_as_little_as_possible(spark):
    same = [(1990, "F", "a")] * 5 + [(1990, None, "a")] * 5
    assert _release(spark, same) == [(1990, "a", "e", "F", 5), (1990, "a", "e", None, 5)]
    decades = [(1990 + i % 10, "F", "a") for i in range(10)]
    assert _release(spark, decades) == [(1990, "a", "e", "F", 10)]
    races = [(1990, "F", r) for r in "abcdefg"]
    assert _release(spark, races) == [(1990, "*", "e", "F", 7)]
    # One subject in eleven is too many to leave out at the default share, but not at a tenth.
    odd = [(1990, "F", "a")] * 10 + [(1990, "M", "a")]
    assert _release(spark, odd) == [(1990, "a", "e", "*", 11)]
    assert _release(spark, odd, max_share=0.1) == [(1990, "a", "e", "F", 10)]
    assert _release(spark, odd[:4]) == []


def test_waits_for_a_first_specimen(spark):
    start = "2014-01-01"
    people = [("a", "F", start), ("a", "F", "2014-03-01"), ("b", "F", start), ("c", "F", start), ("d", "F", None), ("e", None, start), ("f", "F", "2015-01-01")]
    subject = spark.createDataFrame(people, "ehb_id string, sex string, date_enrolled string")
    link = spark.createDataFrame([(p, i, 2, f"S{p}", None) for i, p in enumerate("abcdef")] + [("c", 2, 1, "Sa", None)], LINK)
    rows = [("Sa", D(2013, 12, 31)), ("Sa", D(2014, 1, 11)), ("Sa", D(2014, 1, 11)), ("Sb", D(2014, 1, 1)), ("Se", D(2014, 1, 11)), ("Sd", D(2014, 2, 1)), ("Sx", None)]
    found = research.build_time_to_first_specimen(subject, link, spark.createDataFrame(rows, "sample_subject_name string, collect_date_time date"))
    got = {(r.sex, r.days): (r.n_at_risk, r.n_ended, r.share_waiting) for r in found.collect()}
    # c waits to the end, f enrolled after it, d has no date.
    assert got == {("F", 0): (3, 1, pytest.approx(2 / 3)), ("F", 10): (2, 1, pytest.approx(1 / 3)), (None, 10): (1, 1, 0.0)}
