import duckdb
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.operators.row_ids import assign_row_ids, row_id_order_sql


def test_ids_gap_free_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 7).alias("k"), F.col("id").alias("u"))
    for n in (1, 3, 17):
        ids = [r.id for r in assign_row_ids(base.repartition(n), ["u"]).select("id").collect()]
        assert sorted(ids) == list(range(1, 5001))


def test_ids_match_sql_row_number(spark):
    rows = [(i, f"t{i % 3}") for i in range(300)]
    got = {(r.u, r.id) for r in assign_row_ids(spark.createDataFrame(rows, "u bigint, t string"), ["u"]).collect()}
    want = set(duckdb.sql(
        f"SELECT u, row_number() OVER (ORDER BY {row_id_order_sql(['u'])}) FROM (SELECT range AS u FROM range(300))"
    ).fetchall())
    assert got == want


def test_connected_components(spark):
    # Made-up memberships: 1-2 share g1, 2-3 share g2, 5 alone, 4-6 share g3.
    nodes = spark.createDataFrame([(i,) for i in range(1, 7)], "node bigint")
    member = spark.createDataFrame([(1, "g1"), (2, "g1"), (2, "g2"), (3, "g2"), (4, "g3"), (6, "g3")],
                                   "node bigint, group string")
    got = {(r.node, r.component) for r in connected_components(nodes, member).collect()}
    assert got == {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 4)}
