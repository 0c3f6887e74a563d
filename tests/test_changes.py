"""Refresh and withdrawal, compared with a full run over the same inputs."""

from collections import Counter

from pyspark.sql import functions as F

from tessera.functions.scalars import pseudonym, research_id
from tessera.operators.publish import TableStore
from tessera.plans import changes, jobs
from tessera.session import scratch_path
from tessera.sources.form_csv import collect_layouts
from tessera.sources.tables import read_source


def rows(store, table):
    df = store.read(table)
    return Counter(tuple(r) for r in df.select(*[c for c in sorted(df.columns) if c != "id"]).collect())


def test_refresh_equals_a_full_run_and_applies_inputs_once(spark, sf001):
    payloads, exports, dictionary = (read_source(spark, sf001, t)
                                     for t in ("link_payloads", "form_exports", "form_dictionary"))
    full, store = (TableStore(spark, scratch_path(spark, "test-changes")) for _ in range(2))
    jobs.load_all(full, payloads, exports, dictionary)
    jobs.load_all(store, payloads.where("payload_id % 2 = 0"), exports.where("export_id % 3 = 0"), dictionary)
    before = {r.id: r for r in store.read("visit").collect()}
    for _ in range(2):
        changes.refresh_job(store, payloads, exports, dictionary)
        for table in (*changes.PUBLISHED, "demographics", "OLD_labs"):
            assert rows(store, table) == rows(full, table), table
    after = {r.id: r for r in store.read("visit").collect()}
    assert sorted(after) == list(range(1, len(after) + 1)) and before.items() <= after.items()
    assert store.count(jobs.RUN_LOG) == 3
    assert not any(store.exists(t) for t in (jobs.RAW_LINK, jobs.HASHED_LINK, jobs.LINK_ROWS))


def test_withdrawal_leaves_no_trace_and_can_be_repeated(spark, sf001):
    store = TableStore(spark, scratch_path(spark, "test-withdrawal"))
    jobs.run_etl_job(spark, sf001, store)
    jobs.run_lab_staging_job(spark, sf001, store)
    link = store.read(jobs.FINAL_LINK).collect()
    gone = {r.ehb_id for r in link if r.organization_id == "2"}
    records = {r.external_id for r in link if r.ehb_id in gone} - {r.external_id for r in link if r.ehb_id not in gone}
    forms = list(collect_layouts(read_source(spark, sf001, "form_dictionary")))
    kept = rows(store, "visit")
    first = {t: (n, left) for t, n, left in changes.withdraw_job(store, forms, "2")}
    assert gone and first[jobs.PORTAL_SUBJECT][0] == len(gone) and set(forms) < set(first)
    assert rows(store, "visit") == Counter({r: n for r, n in kept.items() if not gone & set(r)})
    assert not {r.study_id for r in store.read("demographics").collect()} & records
    # No file of the target, replaced ones included, still names a withdrawn subject.
    for table in changes.PUBLISHED:
        files = spark.read.option("recursiveFileLookup", True).parquet(f"{store.root}/{table}")
        assert files.where(F.col("ehb_id").isin(list(gone))).count() == 0, table
    assert {t: (n, left) for t, n, left in changes.withdraw_job(store, forms, "2")} == {
        t: (0, left) for t, (_, left) in first.items()}


def test_merged_subjects_keep_every_row_and_merging_again_changes_nothing(spark, sf001):
    store = TableStore(spark, scratch_path(spark, "test-merge"))
    jobs.run_etl_job(spark, sf001, store)
    ids = sorted({r.ehb_id_int for r in store.read(jobs.FINAL_LINK).collect()})
    a, b, c, d, e = ids[:5]
    # Made-up duplicates: a chain in any order and direction, and one whose smallest id has no link.
    pairs = spark.createDataFrame([(c, b), (b, a), (b, c), (d, -7), (e, e), (None, e)], "a long, b long")
    kept = {b: a, c: a, d: -7}
    names = {r.i: (r.p, r.r) for r in spark.createDataFrame([(i,) for i in [*ids, -7]], "i int")
             .select("i", pseudonym("i").alias("p"), research_id("i").alias("r")).collect()}
    renamed = {names[i][0]: names[k][0] for i, k in kept.items()}

    def expected(row):
        return {k: renamed.get(v, v) if k == "ehb_id" else kept.get(v, v) if k == "ehb_id_int" else v for k, v in row.asDict().items()}

    before = {t: store.read(t).collect() for t in changes.PUBLISHED}
    for run in range(2):
        report = {t: rest for t, *rest in changes.merge_job(store, pairs)}
        for table in changes.PUBLISHED:
            after = [r.asDict() for r in store.read(table).collect()]
            if table == jobs.PORTAL_SUBJECT:
                assert sorted((r["ehb_id"], r["research_id"]) for r in after) == sorted(names[i] for i in {kept.get(i, i) for i in ids})
            else:
                assert sorted(after, key=lambda r: r["id"]) == sorted(map(expected, before[table]), key=lambda r: r["id"])
            merged = 0 if run else sum(r.ehb_id in renamed for r in before[table])
            assert report[table] == [len(after) if run else len(before[table]), len(after), merged], table
