from collections import Counter

from tessera.plans.identity import crosswalk_rows
from tessera.streaming import ingest
from tessera.sources.tables import read_source


def test_link_stream_equals_batch(spark, sf001):
    got = Counter(tuple(r) for r in ingest.link_stream_ingest(spark, sf001).collect())
    want = Counter(tuple(r) for r in crosswalk_rows(read_source(spark, sf001, "link_payloads"))
                   .select(*ingest.LINK_STREAM_COLUMNS).collect())
    assert got == want


def test_arrivals_stream_equals_batch(spark, sf001):
    got = {tuple(r) for r in ingest.specimen_arrivals_stream(spark, sf001).collect()}
    want = {tuple(r) for r in ingest.arrival_counts(read_source(spark, sf001, "lab_aliquot")).collect()}
    assert got == want


def test_identity_landing_replays_every_page(spark, sf001):
    from tessera.sources.fetch import fetch_identity_payloads
    got = {(r.protocol_id, r.data_source_id, r.page, r.body) for r in fetch_identity_payloads(spark, sf001).collect()}
    want = {(r.protocol_id, r.data_source_id, r.page, r.body)
            for r in read_source(spark, sf001, "link_payloads").collect()}
    assert got == want


def test_parents_are_listed_once_and_pages_are_spread(spark, tmp_path):
    import uuid
    from tessera.session import scratch_path
    from tessera.sources.fetch import fetch_paged, land, list_children
    calls = str(tmp_path)

    def children(rec):  # made-up service: parent p has the children p and p + 10
        open(f"{calls}/{rec['p']}-{uuid.uuid4()}", "w").close()
        return [rec["p"], rec["p"] + 10]

    base = scratch_path(spark, "test-fetch")
    parents = spark.createDataFrame([(1,), (2,), (2,), (3,)], "p bigint")
    keys = land(list_children(parents, ["p"], "k", children), f"{base}/keys")
    # Child k has k pages; page 1 is missing and page 2 was landed twice.
    pages = fetch_paged(keys, ["k"], lambda rec: rec["k"], lambda rec, n: ["x"] * (n if 0 < n < 3 and n != 1 else n != 1),
                        f"{base}/counts", pages_per_task=4)
    assert pages.rdd.getNumPartitions() == 13
    got = sorted((r.k, r.page) for r in land(pages, f"{base}/pages").collect())
    assert got == sorted((k, n) for k in (1, 2, 3, 11, 12, 13) for n in range(k) if n != 1 for _ in range(2 if n == 2 else 1))
    assert len(list(tmp_path.iterdir())) == 3


def test_link_stream_stopped_between_batches_resumes(spark, sf001):
    from tessera.operators.publish import TableStore
    from tessera.session import scratch_path
    base = scratch_path(spark, "test-stream-restart")
    read_source(spark, sf001, "link_payloads").repartition(4).write.parquet(f"{base}/pages")

    class Stopping(TableStore):
        published = 0

        def publish(self, *args, **kwargs):
            if self.published == 2:
                raise RuntimeError("stopped")
            super().publish(*args, **kwargs)
            self.published += 1

    def run(store):
        ingest.start_link_ingest(spark, f"{base}/pages", store, f"{base}/checkpoint", max_files_per_trigger=1).awaitTermination()

    try:
        run(Stopping(spark, f"{base}/tables"))
        raise AssertionError("the stream did not stop")
    except Exception as e:
        assert "stopped" in str(e)
    store = TableStore(spark, f"{base}/tables")
    assert len(store.tables()[ingest.LINK_STREAM_TABLE]) == 2
    run(store)
    got = Counter(tuple(r) for r in store.read(ingest.LINK_STREAM_TABLE).select(*ingest.LINK_STREAM_COLUMNS).collect())
    assert got == Counter(tuple(r) for r in crosswalk_rows(read_source(spark, sf001, "link_payloads"))
                          .select(*ingest.LINK_STREAM_COLUMNS).collect())


def test_form_landing_replays_every_page(spark, sf001):
    from tessera.sources.fetch import fetch_form_exports
    got = sorted((r.project, r.form_name, r.body) for r in fetch_form_exports(spark, sf001).collect())
    want = sorted((r.project, r.form_name, r.body) for r in read_source(spark, sf001, "form_exports").collect())
    assert got == want


def test_late_specimens_lift_alerts_and_a_restart_repeats_none(spark):
    import datetime
    from tessera.operators.publish import TableStore
    from tessera.session import scratch_path
    base = scratch_path(spark, "test-overdue")

    def day(n):
        return datetime.datetime(2015, 1, 1) + datetime.timedelta(n)

    def land(visits, specimens):
        for name, rows, kind in (("visits", visits, "sample_id long, sdg_id long, received_on timestamp_ntz"),
                                 ("specimens", specimens, "sample_id long, received_on timestamp_ntz")):
            spark.createDataFrame(rows, kind).coalesce(1).write.mode("append").parquet(f"{base}/{name}")

    def overdue():
        store = TableStore(spark, f"{base}/tables")
        ingest.start_overdue_watch(spark, f"{base}/visits", f"{base}/specimens", store, f"{base}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in ingest.overdue_visits(store.read(ingest.VISIT_NOTES)).collect())

    # Visit 1 has a specimen in time, 2 one too late, 3 none yet, 4 no date; 5 is not due; 6 had its specimen before.
    land([(1, 10, day(0)), (2, 10, day(0)), (3, 11, day(1)), (4, 11, None), (5, 12, day(40)), (6, 12, day(2))],
         [(1, day(30)), (2, day(31)), (6, day(-400)), (3, None), (9, day(60))])
    late = [(2, 10, day(0), day(30)), (3, 11, day(1), day(31))]
    assert overdue() == late and overdue() == late
    land([], [(3, day(5)), (9, day(71))])
    assert overdue() == [late[0], (5, 12, day(40), day(70))]
