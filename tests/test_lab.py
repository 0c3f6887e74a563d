import pytest

import oracle
from tessera.plans import jobs, lab
from tessera.plans.lab_sql import lab_oracle_sql
from tessera.sources.tables import Sources

QUERIES = sorted(lab_oracle_sql())


@pytest.mark.parametrize("name", QUERIES)
def test_lab_query_matches_reference_sql(spark, sf001, name):
    df = getattr(lab, name)(spark, sf001)
    oracle.assert_same_rows(df, sf001, lab_oracle_sql()[name])


def test_duplicate_specimen_names_fail(spark, odd):
    # The odd tables hold specimens with two parents, so aliquot_name repeats.
    with pytest.raises(Exception, match="aliquot_name repeats"):
        lab.lab_specimens(spark, odd).collect()


def test_strict_length_limits_fail(spark, sf001):
    with pytest.raises(Exception, match="draw_note longer than 2000"):
        lab.build_lab_specimens(Sources(spark, sf001), length_limits="fail").collect()


def test_constraint_report_lists_every_rule(spark, sf001):
    rows = {(r.table_name, r.rule): r.violations for r in jobs.lab_constraint_report(spark, sf001).collect()}
    assert rows[("nautilus_aliquot_staging", "unique:aliquot_name")] == 0
    assert rows[("nautilus_aliquot_staging", "max_length:draw_note")] >= 1
    assert rows[("nautilus_visit_staging", "not_null:visit_time_date")] == 0
    assert len(rows) == 3 + 4 + 7 + 4 + 3 + 20 + 1


def test_approximate_queries_are_close(spark, sf001):
    src = Sources(spark, sf001)
    approx = {r.collection_site: (r.n_subjects, r.n_specimens)
              for r in lab.approx_distinct_subjects_by_site(spark, sf001).collect()}
    import duckdb
    exact = dict(((s, (n, k)) for s, n, k in duckdb.sql(
        f"SELECT u.u_collection_site, count(DISTINCT s.sdg_id), count(*) FROM '{sf001}/lab_aliquot.parquet' a "
        f"JOIN '{sf001}/lab_sample.parquet' s USING (sample_id) JOIN '{sf001}/lab_sdg_user.parquet' u USING (sdg_id) "
        "GROUP BY 1").fetchall()))
    assert approx.keys() == exact.keys()
    for site, (n, k) in exact.items():
        assert abs(approx[site][0] - n) <= 0.05 * n and approx[site][1] == k
    vols = lab.specimen_rows(src).where("volume_remaining IS NOT NULL").groupBy("sample_type").count().collect()
    q = {r.sample_type: r.n for r in lab.approx_volume_quantiles(spark, sf001).collect()}
    assert q == {r.sample_type: r["count"] for r in vols}


def test_lineage_closure_with_cycle(spark):
    # Made-up formulation links: a chain 1 <- 2 <- 3 and a cycle 7 <- 8 <- 7.
    edges = spark.createDataFrame([(1, 2), (2, 3), (1, 2), (7, 8), (8, 7)], "parent_aliquot_id bigint, child_aliquot_id bigint")

    class Src:
        lab_aliquot_formulation = edges

    got = {tuple(r) for r in lab.build_specimen_lineage_closure(Src()).collect()}
    assert got == {(2, 1, 1), (3, 2, 1), (3, 1, 2), (8, 7, 1), (7, 8, 1), (7, 7, 2), (8, 8, 2)}


def test_checks_hold_for_counts_too(spark, odd):
    # The odd tables hold visits without a visit time: counting must fail like collecting.
    with pytest.raises(Exception, match="is null"):
        lab.lab_visits(spark, odd).count()
