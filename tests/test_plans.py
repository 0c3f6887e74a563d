import pytest
from pyspark.sql import functions as F

from tessera.plans import changes, forms, identity, jobs, lab
from tessera.sources.tables import Sources

QUERIES = [identity.stage_link, identity.link_coverage, forms.subject, forms.visit_medications,
           forms.medication_cooccurrence, lab.lab_specimens, lab.subject_specimen_counts,
           lab.top_subjects_by_specimens]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_cartesian_product_or_row_udf(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "CartesianProduct" not in text
    assert "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text


@pytest.mark.parametrize("query,scans", [
    (forms.enrollment_trend, 2), (forms.visit_measure_stats, 2), (forms.meal_text_terms, 2), (forms.subject, 0),
    (identity.stage_link, 0), (identity.link_coverage, 1)], ids=lambda q: getattr(q, "__name__", q))
def test_raw_pages_are_parsed_once(spark, sf001, query, scans):
    # Analyses read each raw table once; numbered tables read a checkpoint instead.
    assert plan_text(query(spark, sf001)).count("FileScan parquet") == scans


def test_filters_reach_the_scan(spark, sf001):
    text = plan_text(lab.lab_visits(spark, sf001))
    assert "PushedFilters: [IsNotNull(u_sd_study_name), EqualTo(u_sd_study_name,7316)" in text


def test_bounded_broadcast_checks_size(spark, sf001):
    from tessera.operators.lookup import bounded_broadcast
    small = spark.read.parquet(f"{sf001}/lab_unit.parquet")
    assert "broadcast" in bounded_broadcast(small)._jdf.queryExecution().analyzed().toString().lower()
    big = spark.read.parquet(f"{sf001}/lab_aliquot.parquet")
    assert "broadcast" not in bounded_broadcast(big, max_file_bytes=100)._jdf.queryExecution().analyzed().toString().lower()
    rows = spark.range(10)
    assert "broadcast" not in bounded_broadcast(rows, max_rows=5)._jdf.queryExecution().analyzed().toString().lower()


def shuffles_of(df, column: str, capsys) -> int:
    """How many shuffles of the plan carry a column of this name."""
    df.explain("formatted")
    nodes = capsys.readouterr().out.split("\n\n")
    return sum(") Exchange" in n and f"{column}#" in n for n in nodes)


@pytest.fixture
def no_small_tables(spark):
    """Joins are planned as for large tables, except with lists that are broadcast on purpose."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_wide_specimen_rows_are_shuffled_once(spark, sf001, capsys, no_small_tables):
    rows = lab.specimen_rows(Sources(spark, sf001))
    assert shuffles_of(rows, "u_drw_alq_note", capsys) == 1
    # Rows that the snapshot replaces are left out without a shuffle of the whole table.
    table = rows.checkpoint()
    assert shuffles_of(jobs.merge_specimens(table, table), "draw_note", capsys) == 1


def test_specimens_missing_from_a_snapshot_stay(spark, sf001):
    table = lab.specimen_rows(Sources(spark, sf001)).checkpoint()
    half = table.where("aliquot_id % 2 = 0").withColumn("draw_note", F.lit("new"))
    # A made-up row without a name, which no row of the snapshot can replace.
    unnamed = table.limit(1).withColumn("aliquot_name", F.lit(None).cast("string"))
    merged = jobs.merge_specimens(table.union(unnamed), half)
    assert merged.count() == table.count() + 1
    assert merged.where("draw_note = 'new'").count() == half.count()


def test_withdrawal_shuffles_wide_specimen_rows_once_and_keeps_their_order(spark, sf001, capsys, no_small_tables):
    table = lab.specimen_rows(Sources(spark, sf001)).checkpoint()
    gone = table.select("sample_subject_name").distinct().limit(3).checkpoint()
    left = changes.specimens_left(table, gone)
    assert shuffles_of(left, "draw_note", capsys) == 1
    names = [r[0] for r in gone.collect()]
    assert names and left.collect() == lab.order_specimens(table.where(~F.col("sample_subject_name").isin(names))).collect()
