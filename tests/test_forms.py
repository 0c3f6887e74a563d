from collections import Counter

import pytest

from brute import crosswalk_rows, csv_records, md5_hex
from tessera.plans import forms


def _brute_link(spark, d):
    pages = spark.read.parquet(f"{d}/link_payloads.parquet").collect()
    by_external = {}
    for row in crosswalk_rows([(p.payload_id, p.body) for p in pages]):
        by_external.setdefault(row[2], []).append(row)
    return by_external


def _brute_form(spark, d, form):
    exports = spark.read.parquet(f"{d}/form_exports.parquet").where(f"form_name = '{form}'").collect()
    return [rec for e in exports for rec in csv_records(e.body)]


def test_subject_meal_visit_medications_match_brute_force(spark, sf001):
    link = _brute_link(spark, sf001)
    demo = _brute_form(spark, sf001, "demographics")
    want_subject = Counter(
        (r[0], *r[2:8], md5_hex(l[0]), l[0]) for r in demo if r[-1] is not None for l in link.get(r[0], []))
    got = forms.subject(spark, sf001).collect()
    assert Counter(tuple(x)[1:] for x in got) == want_subject
    assert sorted(x.id for x in got) == list(range(1, len(got) + 1))

    meals = _brute_form(spark, sf001, "meal_description_form")
    want_meal = Counter((r[0], r[1], r[2], r[3], md5_hex(l[0]))
                        for r in meals if r[-1] is not None for l in link.get(r[0], []))
    assert Counter(tuple(x)[1:] for x in forms.meal(spark, sf001).collect()) == want_meal

    visits = _brute_form(spark, sf001, "baseline_visit_data")
    want_meds = Counter((r[0], r[1], m, md5_hex(l[0]))
                        for r in visits for m in r[9:14] if m is not None for l in link.get(r[0], []))
    assert Counter(tuple(x)[1:] for x in forms.visit_medications(spark, sf001).collect()) == want_meds

    def num(v, t):
        return None if v is None else t(v)
    want_visit = Counter(
        (r[0], r[1], num(r[2], int), num(r[3], int), num(r[4], float), num(r[5], float), num(r[6], float),
         num(r[7], float), r[8] == "No", md5_hex(l[0]))
        for r in visits if r[-1] is not None for l in link.get(r[0], []))
    assert Counter(tuple(x)[1:] for x in forms.visit(spark, sf001).collect()) == want_visit


def made_up_visits(spark, height, status):
    # Made-up visit record and crosswalk row for the numeric-text rule.
    records = spark.createDataFrame(
        [(1, 1, "S1", "Baseline", height, None, None, None, None, None, None, status)],
        "export_id bigint, record_no int, study_id string, redcap_event_name string, height string, "
        "weight string, prealb_b string, creat_b string, chol_b string, transferrin_b string, ibd_flag string, "
        "form_status string")
    link = spark.createDataFrame([(1, "S1", "hash")], "id bigint, external_id string, ehb_id string")
    return forms.build_visit(records, link, forms.RECORD_KEY)


def test_bad_number_fails_only_in_published_rows(spark):
    with pytest.raises(Exception, match="not a valid int"):
        made_up_visits(spark, "170.5", "Complete").collect()
    assert made_up_visits(spark, "170.5", None).collect() == []
    row = made_up_visits(spark, "170", "Incomplete").first()
    assert (row.id, row.height, row.ibd_flag) == (1, 170, False)


def test_meal_text_terms_brute_force(spark, sf001):
    import re
    import unicodedata
    meals = [r.meal_description for r in forms.meal(spark, sf001).collect()]
    occ, rows = Counter(), Counter()
    for m in meals:
        if m is None:
            continue
        ws = re.findall(r"\w+", unicodedata.normalize("NFC", m).lower())
        ws = [w for w in ws if "_" not in w]
        occ.update(ws)
        rows.update(set(ws))
    ranked = sorted(occ, key=lambda w: (-occ[w], w))[:100]
    got = forms.meal_text_terms(spark, sf001).orderBy("rank").collect()
    assert [(r.word, r.n_occurrences, r.n_meals) for r in got] == [(w, occ[w], rows[w]) for w in ranked]
    assert [r.rank for r in got] == list(range(1, len(got) + 1))


def test_medication_cooccurrence_brute_force(spark, sf001):
    vm = forms.visit_medications(spark, sf001).collect()
    per_visit = {}
    for r in vm:
        per_visit.setdefault((r.visit_id, r.visit_type, r.ehb_id), set()).add(r.med_type)
    visits, subjects = Counter(), {}
    for (v, t, e), meds in per_visit.items():
        for a in meds:
            for b in meds:
                if a < b:
                    visits[(a, b)] += 1
                    subjects.setdefault((a, b), set()).add(e)
    got = {(r.med_a, r.med_b): (r.n_visits, r.n_subjects) for r in forms.medication_cooccurrence(spark, sf001).collect()}
    assert got == {k: (n, len(subjects[k])) for k, n in visits.items()}
