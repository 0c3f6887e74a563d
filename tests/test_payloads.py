from collections import Counter

import pytest

from brute import crosswalk_rows, decode_page
from tessera.plans.identity import build_stage_link, crosswalk_rows as spark_crosswalk
from tessera.sources.payloads import decode_entries


def test_decode_matches_python_json(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/link_payloads.parquet")
    want = set()
    for r in pages.select("payload_id", "body").collect():
        count, subjects = decode_page(r.body)
        for i, s in enumerate(subjects):
            want.add((r.payload_id, i + 1, int(s.get("id") or 0), s.get("first_name") or "",
                      s.get("organization_subject_id") or "", len(s.get("external_records") or []), count))
    got = {(r.payload_id, r.entry, r.subject_id, r.first_name, r.organization_subject_id, r.n_records,
            r.declared_count) for r in decode_entries(pages).collect()}
    assert got == want


def test_crosswalk_matches_python_json(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/link_payloads.parquet")
    want = Counter(crosswalk_rows([(r.payload_id, r.body) for r in pages.collect()]))
    rows = spark_crosswalk(pages).collect()
    got = Counter((r.ehb_id, r.external_system_id, r.external_id, r.organization_id, r.organization_subject_id,
                   r.dob, r.created, r.payload_id) for r in rows)
    assert got == want


def test_ids_are_gap_free(spark, sf01):
    link = build_stage_link(spark.read.parquet(f"{sf01}/link_payloads.parquet"))
    ids = sorted(r.id for r in link.select("id").collect())
    assert ids == list(range(1, len(ids) + 1))


def made_up_pages(spark, bodies):
    # Made-up identity-service pages for edge cases.
    return spark.createDataFrame([(i + 1, 1, 101, 0, b) for i, b in enumerate(bodies)],
                                 "payload_id bigint, protocol_id bigint, data_source_id bigint, page int, body string")


def test_key_case_missing_keys_and_empty_records(spark):
    body = ('{"Count": 3, "Subjects": [{"ID": 9, "DOB": "2000-01-02", "Organization_Id": 4, '
            '"External_Records": [{"External_System_Id": 1, "Created": "2015-01-01 00:00:00"}]}, '
            '{"id": 10, "dob": "2001-01-01", "external_records": []}, {"id": 11, "dob": "2001-01-01"}]}')
    rows = build_stage_link(made_up_pages(spark, [body])).collect()
    assert [(r.id, r.ehb_id, r.external_id, r.organization_id, r.organization_subject_id) for r in rows] == [
        (1, 9, "", "4", "")]


@pytest.mark.parametrize("body,msg", [
    ('{"subjects": [', "MALFORMED"),
    ('{"subjects": [{"id": 1, "external_records": [{"external_system_id": 1, "created": "2015-01-01 00:00:00"}]}]}',
     "dob"),
    ('{"subjects": [{"id": 1, "dob": "2000-01-01", "external_records": [{"external_system_id": 1, '
     '"record_id": "' + "x" * 31 + '", "created": "2015-01-01 00:00:00"}]}]}', "longer than 30"),
])
def test_bad_pages_fail(spark, body, msg):
    with pytest.raises(Exception, match=msg):
        build_stage_link(made_up_pages(spark, [body])).collect()
