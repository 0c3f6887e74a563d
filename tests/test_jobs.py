import pytest

from tessera.operators.constraints import ConstraintViolation
from tessera.operators.publish import TableStore
from tessera.plans import forms, identity, jobs, lab
from tessera.session import scratch_path


def test_run_etl_publishes_matching_tables(spark, sf001):
    store = TableStore(spark, scratch_path(spark, "test-etl"))
    names = jobs.run_etl_job(spark, sf001, store)
    counts = {n: store.count(n) for n in names}
    assert counts["portal_subject"] == identity.portal_subject(spark, sf001).count()
    assert counts["ehb_link"] == identity.final_link(spark, sf001).count()
    for name in ("subject", "meal", "visit", "visit_medications"):
        assert counts[name] == getattr(forms, name)(spark, sf001).count()
    assert counts["etl_stats"] == 1
    assert not store.exists(jobs.RAW_LINK) and not store.exists(jobs.HASHED_LINK)
    assert store.exists("demographics") and store.count("household") == 0
    ids = sorted(r.id for r in store.read("visit").collect())
    assert ids == list(range(1, len(ids) + 1))
    # A second run gives the same tables and a second log row.
    jobs.run_etl_job(spark, sf001, TableStore(spark, store.root))
    assert {n: store.count(n) for n in names} == {**counts, "etl_stats": 2}


def test_restart_after_stop(spark, sf001):
    rows = {r.table_name: r.n_rows for r in jobs.run_etl_restart(spark, sf001, stop_after="staging").collect()}
    assert rows["etl_stats"] == 1
    rows2 = {r.table_name: r.n_rows for r in jobs.run_etl_restart(spark, sf001, stop_after="log").collect()}
    assert rows2 == {**rows, "etl_stats": 2}


def test_cleanup_is_repeatable(spark, sf001):
    store = TableStore(spark, scratch_path(spark, "test-cleanup"))
    jobs.run_staging_job(spark, sf001, store, "identity")
    assert jobs.run_cleanup_job(store) == {jobs.RAW_LINK: True, jobs.HASHED_LINK: False}
    assert jobs.run_cleanup_job(store) == {jobs.RAW_LINK: False, jobs.HASHED_LINK: False}


def test_lab_staging_violation_leaves_target_untouched(spark, sf001, odd):
    store = TableStore(spark, scratch_path(spark, "test-lab"))
    jobs.run_lab_staging_job(spark, sf001, store)
    before = {n: store.count(n) for n in (lab.SUBJECT_TABLE, lab.VISIT_TABLE, lab.SPECIMEN_TABLE)}
    assert before[lab.SPECIMEN_TABLE] == lab.lab_specimens(spark, sf001).count()
    with pytest.raises(ConstraintViolation):
        jobs.run_lab_staging_job(spark, odd, store)
    assert {n: store.count(n) for n in before} == before
    assert store.count(lab.CBIO_TABLE) == 0


def test_incremental_refresh_applies_pages_once(spark, sf001):
    rows = jobs.incremental_link_refresh(spark, sf001).collect()
    assert len(rows) == identity.stage_link(spark, sf001).count()
    assert sorted(r.id for r in rows) == list(range(1, len(rows) + 1))


def test_refresh_of_a_staged_crosswalk_equals_a_full_build(spark, sf001):
    from pyspark.sql import functions as F
    from tessera.sources.tables import read_source
    pages = read_source(spark, sf001, "link_payloads")
    full = sorted(tuple(r)[1:] for r in identity.stage_link(spark, sf001).collect())
    store = TableStore(spark, scratch_path(spark, "test-refresh"))
    jobs.stage_identity(store, pages.where(F.col("payload_id") % 2 == 0))
    for _ in range(2):
        jobs.refresh_link(store, pages)
        rows = store.read(jobs.RAW_LINK).collect()
        assert sorted(tuple(r)[1:] for r in rows) == full
        assert sorted(r.id for r in rows) == list(range(1, len(full) + 1))
    jobs.run_cleanup_job(store)
    jobs.refresh_link(store, pages)
    assert store.count(jobs.RAW_LINK) == len(full)


def test_interleaved_jobs_keep_both_tables_and_failures_leave_no_folder(spark, tmp_path):
    root = str(tmp_path)
    one, two = TableStore(spark, root), TableStore(spark, root)
    one.replace({"a": spark.range(1)}, validate=lambda written: two.replace({"b": spark.range(2)}))
    latest, stale = one._latest, [one._latest()]
    two.replace({"c": spark.range(3)})
    one._latest = lambda: stale.pop() if stale else latest()  # read before the other job's commit
    one.replace({"d": spark.range(4)})
    assert {n: two.count(n) for n in two.tables()} == {"a": 1, "b": 2, "c": 3, "d": 4}
    with pytest.raises(Exception):
        one.replace({"bad": spark.range(1).selectExpr("raise_error('broken') AS x")})
    assert not list(tmp_path.glob("bad/*"))


def test_cleanup_leaves_no_identifying_files(spark, sf001):
    import glob
    store = TableStore(spark, scratch_path(spark, "test-erase"))
    with pytest.raises(jobs.JobStopped):
        jobs.run_etl_job(spark, sf001, store, stop_after="log")
    again = TableStore(spark, store.root, store.run_id)
    jobs.run_etl_job(spark, sf001, again)
    root = store.root.removeprefix("file:")
    assert glob.glob(f"{root}/{jobs.FINAL_LINK}/*")
    assert not [f for n in (jobs.RAW_LINK, jobs.HASHED_LINK) for f in glob.glob(f"{root}/{n}/*")]


def test_later_cleanup_names_what_earlier_runs_left(spark, sf001):
    tables = [jobs.RAW_LINK, jobs.HASHED_LINK]
    first = TableStore(spark, scratch_path(spark, "test-later"))
    jobs.run_staging_job(spark, sf001, first, "identity")
    first.replace({jobs.HASHED_LINK: identity.build_hashed_link(first.read(jobs.RAW_LINK))})
    later = TableStore(spark, first.root)
    assert later.unused_folders(tables) == []
    assert all(jobs.run_cleanup_job(later, remove_own_data=True).values())
    left = later.unused_folders(tables)
    assert len(left) == 2 and all(first.run_id in f for f in left)
    # Continued under its own run id, the first run takes its files away itself.
    jobs.run_cleanup_job(TableStore(spark, first.root, first.run_id), remove_own_data=True)
    assert later.unused_folders(tables) == []


def test_merge_with_repeated_name_publishes_nothing(spark, sf001, odd):
    store = TableStore(spark, scratch_path(spark, "test-merge"))
    jobs.merge_specimen_snapshot(spark, sf001, store)
    before = store.tables()
    with pytest.raises(ConstraintViolation):
        jobs.merge_specimen_snapshot(spark, odd, store)
    assert store.tables() == before
