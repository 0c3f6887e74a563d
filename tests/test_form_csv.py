import pytest
from pyspark.sql import functions as F

from brute import csv_records
from tessera.sources.form_csv import collect_layouts, form_columns, parse_pages


def parse(spark, bodies):
    df = spark.createDataFrame([(i + 1, b) for i, b in enumerate(bodies)], "export_id bigint, body string")
    return [(r.export_id, r.record_no, list(r["values"])) for r in parse_pages(df).orderBy("export_id", "record_no").collect()]


def test_quoting_and_nulls(spark):
    # Made-up export page covering the CSV dialect: quoted commas, doubled quotes,
    # embedded LF and CRLF, spaces and NULL as text, an apostrophe, CRLF line ends.
    body = ('h1,h2,h3\r\n'
            '"a,b","say ""hi""",\r\n'
            ' ,NULL,O\'B\r\n'
            '"multi\nline","crlf\r\ninside",""\r\n')
    assert parse(spark, [body]) == [
        (1, 1, ["a,b", 'say "hi"', None]),
        (1, 2, [" ", "NULL", "O'B"]),
        (1, 3, ["multi\nline", "crlf\r\ninside", None]),
    ]


def test_final_line_end_optional_and_blank_lines(spark):
    # Made-up export pages.
    assert parse(spark, ["h1,h2\nx,y"]) == [(1, 1, ["x", "y"])]
    assert parse(spark, ["h1,h2\n\nx,y\n"]) == [(1, 1, ["x", "y"])]
    assert parse(spark, ["h1,h2\n"]) == []


@pytest.mark.parametrize("body", ["h1,h2\nonly_one\n", "h1,h2\na,b,c\n"])
def test_ragged_record_fails(spark, body):
    with pytest.raises(Exception, match="field count differs"):
        parse(spark, [body])


def test_unbalanced_quote_fails(spark):
    with pytest.raises(Exception, match="malformed CSV"):
        parse(spark, ['h1,h2\n"open,b\n'])


def test_pages_match_python_csv(spark, sf01):
    exports = spark.read.parquet(f"{sf01}/form_exports.parquet")
    want = {}
    for r in exports.select("export_id", "body").collect():
        for i, rec in enumerate(csv_records(r.body)):
            want[(r.export_id, i + 1)] = rec
    got = {(r.export_id, r.record_no): list(r["values"]) for r in parse_pages(exports).collect()}
    assert got == want


def test_form_columns(spark):
    # A made-up data dictionary with a checkbox field and legacy form names.
    d = spark.createDataFrame([
        ("p", "visits", "height", 1, None), ("p", "visits", "meds", 2, 3), ("p", "visits", "meds", 2, 3),
        ("p", "household", "size", 1, None), ("p", "labs_old", "crp", 1, None), ("p", "OLD_labs", "crp", 1, None),
    ], "project string, form_name string, field_name string, position int, n_options int")
    layouts = collect_layouts(d)
    assert layouts["visits"] == ("p", True, ["study_id", "redcap_event_name", "height", "meds___1", "meds___2",
                                             "meds___3", "form_status"])
    assert not layouts["household"][1] and not layouts["labs_old"][1] and layouts["OLD_labs"][1]
    rows = form_columns(d).where(F.col("form_name") == "visits").orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, 8))


def test_form_name_in_two_projects_fails(spark):
    # A made-up dictionary defining one form name in two projects.
    d = spark.createDataFrame([("p1", "f", "a", 1, None), ("p2", "f", "a", 1, None)],
                              "project string, form_name string, field_name string, position int, n_options int")
    with pytest.raises(Exception, match="two projects"):
        form_columns(d).collect()
