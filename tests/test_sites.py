"""Site summaries against exact counts, and days that are added later."""

import datetime
from collections import defaultdict

from tessera.operators.publish import TableStore
from tessera.plans import sites
from tessera.session import scratch_path
from tessera.sources.tables import Sources


def exact(src):
    site = defaultdict(list)
    for r in src.lab_sdg_user.collect():
        site[r.sdg_id].append(r.u_collection_site)
    visit = defaultdict(list)
    for r in src.lab_sample.select("sample_id", "sdg_id").collect():
        visit[r.sample_id].append(r.sdg_id)
    months = defaultdict(list)
    for r in src.lab_aliquot.where("received_on is not null").select("sample_id", "received_on").collect():
        for sdg in visit[r.sample_id]:
            for s in site[sdg]:
                months[s, r.received_on.year * 12 + r.received_on.month - 1].append(sdg)
    return {(s, datetime.date(m // 12, m % 12 + 1, 1)): [x for k in range(12) for x in months.get((s, m - k), [])] for s, m in list(months)}


def test_summaries_estimate_every_period(spark, sf001, odd):
    for folder in (sf001, odd):
        want = exact(Sources(spark, folder))
        got = {(r.collection_site, r.month): r for r in sites.site_subject_sketches(spark, folder).collect()}
        assert got.keys() == want.keys()
        for key, subjects in want.items():
            n = len(set(subjects))
            assert got[key].n_specimens == len(subjects) and abs(got[key].n_subjects - n) <= max(1, 0.05 * n), key


def test_added_days_leave_earlier_ones_alone(spark, sf001):
    store, src = TableStore(spark, scratch_path(spark, "test-sites")), Sources(spark, sf001)
    sites.add_days(store, src, until=datetime.date(2014, 5, 1))
    first = {(r.collection_site, r.day) for r in store.read(sites.SITE_DAYS).collect()}
    assert first and max(d for _, d in first) < datetime.date(2014, 5, 1)
    for _ in range(2):
        sites.add_days(store, src)
        days = [(r.collection_site, r.day) for r in store.read(sites.SITE_DAYS).collect()]
        assert first < set(days) and len(days) == len(set(days))
