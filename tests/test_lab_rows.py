"""Lab staging tables from hand-written rows (all values are made up for the tests)."""

import datetime
from types import SimpleNamespace

import pytest

from tessera.plans import lab

DAY = datetime.datetime(2014, 1, 5, 9, 30)
DATE = DAY.date()


@pytest.fixture(scope="module")
def src(spark):
    def table(schema, *rows):
        return spark.createDataFrame(list(rows), schema)

    return SimpleNamespace(
        lab_sdg=table("sdg_id bigint, name string, external_reference string, status string",
                      (1, "SUBJ-1", "0", "V"), (2, "SUBJ-2", "R2", "C"), (3, "SUBJ-3", None, "V"),
                      (4, "SUBJ-4", "R4", "X"), (5, "SUBJ-5", "R5", "V"), (6, "SUBJ-6", "R6-longer-than-16", "V")),
        lab_sdg_user=table("sdg_id bigint, u_collection_site string, u_sd_study_name string",
                           (1, "A", "7316"), (2, "A", "7316"), (3, None, "7316"), (4, "A", "7316"), (5, "B", " 7316"),
                           (6, "B", "7316")),
        lab_sample=table("sample_id bigint, sdg_id bigint, received_on timestamp, description string, status string",
                         (10, 2, DAY, "first", "V"), (11, 3, DAY, None, "V"), (12, 2, DAY, None, "S"),
                         (13, 5, DAY, None, "V"), (14, 2, DAY, None, None)),
        lab_sample_user=table("sample_id bigint, u_sd_group_name string, u_sd_visit_name string, u_visit_time_date timestamp",
                              *[(i, "G", f"V{i}", DAY) for i in (10, 11, 12, 13, 14)]),
        lab_aliquot=table("aliquot_id bigint, name string, sample_id bigint, received_on timestamp, unit_id bigint, "
                          "location_id bigint, status string",
                          (100, "child", 10, DAY, 1, None, "V"), (101, "parent", 10, DAY, 99, 426, "V"),
                          (102, "denied", 10, DAY, 1, None, "V"), (103, "excluded", 10, DAY, 1, None, "U"),
                          (104, "excluded visit", 12, DAY, None, 7, "V"), (105, "other study", 13, DAY, 1, None, "V"),
                          (106, "denied second", 10, DAY, 1, None, "V"), (107, "two types", 11, DAY, 1, None, "V")),
        lab_aliquot_user=table(
            "aliquot_id bigint, u_sample_type string, u_secondary_sample_type string, u_sd_collect_event_name string, "
            "u_drw_alq_note string, u_tissue_type string, u_specimen_category string, u_collect_method string, "
            "u_received_date_time timestamp, u_volume_received string, u_vol_remain string, u_conc string, "
            "u_units string, u_alq_status string, u_disposed string, u_collect_date_time string",
            *[(i, t, t2, "E", None, None, None, None, DAY, "1.5", "1e0", None, "u", s, None, "5-jan-14")
              for i, t, t2, s in ((100, "SER", None, None), (101, "SER", "??", None), (102, "CSF", None, None),
                                  (103, "SER", None, None), (104, "SER", "PLA", "sent"), (105, "SER", None, None),
                                  (106, "SER", "FZ", None), (107, "DNA", None, None))]),
        lab_aliquot_formulation=table("parent_aliquot_id bigint, child_aliquot_id bigint", (101, 100)),
        lab_unit=table("unit_id bigint, name string", (1, "mL")),
        lab_phrase_entry=table("phrase_name string, phrase_description string", ("SER", "Serum"), ("SER", "Serum"),
                               ("PLA", "Plasma"), ("CSF", "CSF"), ("FZ", "Frozen Media"), ("DNA", "DNA"),
                               ("DNA", "Genomic DNA"), ("DNA", "DNA PENN")))


def test_lab_subjects(src):
    # Left out: a reference of '0' or none, an excluded status, another study.
    assert sorted(tuple(r) for r in lab.build_lab_subjects(src).collect()) == [
        (2, "SUBJ-2", "R2", "A", "R2".rjust(16)), (6, "SUBJ-6", "R6-longer-than-16", "B", "R6-longer-than-1")]


def test_lab_visits(src):
    # Visits need no reference of their subject, but a status of their own.
    assert sorted(tuple(r) for r in lab.build_lab_visits(src).collect()) == [
        (10, "SUBJ-2", 2, DATE, "G", "V10", "first", DATE), (11, "SUBJ-3", 3, DATE, "G", "V11", None, DATE)]


def test_specimen_types(src):
    # A code with two descriptions gives two rows; an unknown second code stays, a denied one drops the row.
    got = {(r.aliquot_id, r.sample_type, r.secondary_sample_type, r.full_sample_type_desc)
           for r in lab.build_specimen_types(src).collect()}
    assert got == {(i, "Serum", None, "Serum ") for i in (100, 101, 103, 105)} | {
        (104, "Serum", "Plasma", "Serum Plasma"), (107, "DNA", None, "DNA "), (107, "Genomic DNA", None, "Genomic DNA ")}


def test_lab_specimens(src):
    rows = lab.specimen_rows(src, as_of_year=2020)
    assert tuple(rows.columns) == lab.SPECIMEN_COLUMNS
    got = {(r.aliquot_name, r.sample_type): r for r in rows.collect()}
    assert set(got) == {("child", "Serum"), ("parent", "Serum"), ("excluded visit", "Serum"), ("two types", "DNA"),
                        ("two types", "Genomic DNA")}
    child, parent, other = got["child", "Serum"], got["parent", "Serum"], got["excluded visit", "Serum"]
    assert (child.parent_aliquot_id, child.vol_units, child.disposed_flag, child.available_flag) == (101, "mL", None, "Y")
    assert (parent.parent_aliquot_id, parent.vol_units, parent.disposed_flag, parent.available_flag) == (None, None, "Y", None)
    assert (other.available_flag, other.visit_id, other.sdg_id, other.collection_site) == (None, 12, 2, "A")
    assert (child.volume_received, child.volume_remaining, child.concentration) == (1.5, 1.0, None)
    assert (child.collect_date_time, child.received_on, child.potential_universal_id) == (DATE, DAY, "R2".rjust(16))


def test_specimen_with_two_descriptions_stops_the_load(src):
    with pytest.raises(Exception, match="aliquot_name repeats"):
        lab.build_lab_specimens(src, as_of_year=2020).collect()
