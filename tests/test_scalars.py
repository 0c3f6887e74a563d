import datetime

import pytest
from pyspark.sql import functions as F

from tessera.functions import scalars as S


def one(spark, expr, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_pseudonym_and_research_id(spark):
    assert one(spark, S.pseudonym, 1, "int") == "c4ca4238a0b923820dcc509a6f75849b"
    for i, want in [(0, "Z0"), (7, "Z1239"), (2147483647, "Z380104605519")]:
        assert one(spark, S.research_id, i, "int") == want


def test_universal_id(spark):
    # Made-up lab references and subject names.
    df = spark.createDataFrame([("0", "SUBJ-1"), ("123", "n"), ("12345678901234567890", "n"), (None, "n"),
                                ("a b", "n")], "ref string, name string")
    got = [r[0] for r in df.select(S.universal_id("ref", "name")).collect()]
    assert got == ["SUBJ-1", " " * 13 + "123", "1234567890123456", None, " " * 13 + "a b"]


def test_concat_and_flags(spark):
    # Made-up descriptions, labels and locations.
    assert one(spark, lambda c: S.concat_null_as_empty(F.lit("Blood"), c), None) == "Blood "
    assert one(spark, lambda c: S.concat_null_as_empty(c, c), None) == " "
    df = spark.createDataFrame([("No",), ("Yes",), (None,)], "v string")
    assert [r[0] for r in df.select(S.label_flag("v")).collect()] == [True, False, False]
    loc = spark.createDataFrame([(426, None), (None, None), (100, "Shipped"), (426, "Shipped")],
                                "loc bigint, st string")
    d, a = S.availability_flags("loc", "st")
    assert [tuple(r) for r in loc.select(d, a).collect()] == [("Y", None), (None, "Y"), (None, None), ("Y", None)]


def test_rr_dates(spark):
    # Made-up collection date texts.
    df = spark.createDataFrame([("05-JAN-49",), ("5-jan-50",), ("05-JAN-1949",), ("05-Jan-14",), (None,)],
                               "v string")
    got = [r[0] for r in df.select(S.parse_rr_date("v", 2025)).collect()]
    assert got == [datetime.date(2049, 1, 5), datetime.date(1950, 1, 5), datetime.date(1949, 1, 5),
                   datetime.date(2014, 1, 5), None]
    late = spark.createDataFrame([("05-JAN-49",), ("05-JAN-50",)], "v string")
    assert [r[0] for r in late.select(S.parse_rr_date("v", 2060)).collect()] == [
        datetime.date(2149, 1, 5), datetime.date(2050, 1, 5)]


@pytest.mark.parametrize("bad", ["5-jan-14\n", "31-FEB-15", "05-XYZ-14", "2014-01-05", "5 JAN 14"])
def test_rr_date_rejects_bad_text(spark, bad):
    with pytest.raises(Exception, match="not a d-mon-yy date"):
        one(spark, lambda c: S.parse_rr_date(c, 2025), bad)


def test_checked_cast(spark):
    assert one(spark, lambda c: S.checked_cast(c, "int", "h"), "170") == 170
    assert one(spark, lambda c: S.checked_cast(c, "int", "h"), None) is None
    with pytest.raises(Exception, match="not a valid int"):
        one(spark, lambda c: S.checked_cast(c, "int", "h"), "170.5")


def test_checked_timestamp(spark):
    got = one(spark, lambda c: S.checked_timestamp_ntz(c, "t"), "2016-09-03 03:39:57")
    assert got == datetime.datetime(2016, 9, 3, 3, 39, 57)
    with pytest.raises(Exception, match="not a timestamp"):
        one(spark, lambda c: S.checked_timestamp_ntz(c, "t"), "")


def test_numbers_with_type_letters_fail(spark):
    import pytest
    from tessera.functions.scalars import checked_cast
    good = spark.createDataFrame([("1e3",), (" 12.5",), (None,)], "x string")
    assert [r.n for r in good.select(checked_cast("x", "double", "x").alias("n")).collect()] == [1000.0, 12.5, None]
    for text in ("12.5f", "7d", "NaN", "1\n2"):
        with pytest.raises(Exception, match="not a valid double"):
            spark.createDataFrame([(text,)], "x string").select(checked_cast("x", "double", "x")).collect()
