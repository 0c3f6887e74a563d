"""Decoding landed identity-service pages (JSON text) into typed rows.

A page body is ``{"count": n, "subjects": [subject, ...]}`` and each subject
holds an ``external_records`` array.  Keys may come in any letter case,
unknown keys are ignored, and a missing number reads as 0 and a missing string
as ``''`` (the zero values of the service's client).  Spark's ``from_json`` is
case-sensitive for struct fields, so objects below the top level are parsed
as ``map<string,string>`` (nested values stay raw JSON text) and fields are
looked up by lower-cased key.  Malformed JSON fails the job (``FAILFAST``).

Every step is a JVM-side expression; each page row is parsed inside the task
that reads it, so the work is spread over the pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import checked_cast
from tessera.sources.tables import spread

_FAILFAST = {"mode": "FAILFAST"}
_OBJECT = "map<string,string>"
_OBJECTS = "array<map<string,string>>"


def json_field(obj: Column, key: str) -> Column:
    """Value of ``key`` in a parsed JSON object, matching the key in any letter case.

    When an object repeats a key in different cases the last one wins, as in
    the service client's decoder.
    """
    matches = F.map_values(F.map_filter(obj, lambda k, v: F.lower(k) == F.lit(key)))
    return F.try_element_at(matches, F.lit(-1))


def _number(obj: Column, key: str, what: str) -> Column:
    return F.coalesce(checked_cast(json_field(obj, key), "bigint", what), F.lit(0).cast("bigint"))


def _text(obj: Column, key: str) -> Column:
    return F.coalesce(json_field(obj, key), F.lit(""))


def _typed_top(body: Column) -> Column:
    # Fast path: the usual lower-case top-level keys parse straight into one typed struct.
    return F.from_json(body, f"struct<count:string,subjects:{_OBJECTS}>", _FAILFAST)


def _subjects_array(body: Column) -> Column:
    top = F.from_json(body, _OBJECT, _FAILFAST)  # fallback for other spellings of the keys
    return F.coalesce(_typed_top(body)["subjects"], F.from_json(json_field(top, "subjects"), _OBJECTS, _FAILFAST))


def _declared_count(body: Column) -> Column:
    top = F.from_json(body, _OBJECT, _FAILFAST)
    raw = F.coalesce(_typed_top(body)["count"], json_field(top, "count"))
    return F.coalesce(checked_cast(raw, "bigint", "payload count"), F.lit(0).cast("bigint"))


def subject_entries(payloads: DataFrame) -> DataFrame:
    """One row per subject entry of every page, in body order, repeats kept.

    Columns: payload_id, data_source_id, entry (1-based position),
    declared_count and ``subject`` (the entry as a case-preserving map).
    """
    return (spread(payloads)
            .select("payload_id", "data_source_id",
                    _declared_count(F.col("body")).alias("declared_count"),
                    F.posexplode(_subjects_array(F.col("body"))).alias("pos", "subject"))
            .withColumn("entry", (F.col("pos") + 1).cast("int"))
            .drop("pos"))


def page_contents(payloads: DataFrame) -> DataFrame:
    """One row per page, with the ids it holds: ``subject_ids``, and ``systems``, that of every record."""
    pages = spread(payloads).select("protocol_id", "data_source_id", "page",
                                    _declared_count(F.col("body")).alias("declared_count"),
                                    _subjects_array(F.col("body")).alias("subjects"))

    def systems(s: Column) -> Column:
        records = F.from_json(json_field(s, "external_records"), _OBJECTS, _FAILFAST)
        return F.coalesce(F.transform(records, lambda r: _number(r, "external_system_id", "external system id")),
                          F.array().cast("array<bigint>"))

    return pages.select("protocol_id", "data_source_id", "page", "declared_count",
                        F.transform("subjects", lambda s: _number(s, "id", "subject id")).alias("subject_ids"),
                        F.flatten(F.transform("subjects", systems)).alias("systems"))


def listed_sources(listings: DataFrame) -> DataFrame:
    """Data sources that the landed protocol listings name, with the system their records belong to."""
    found = listings.select("protocol_id", F.explode(F.from_json("body", _OBJECTS, _FAILFAST)).alias("s"))
    source = F.from_json(json_field(F.col("s"), "datasource"), _OBJECT, _FAILFAST)
    return (found.groupBy("protocol_id", _number(F.col("s"), "id", "data source id").alias("data_source_id"))
            .agg(F.max(_number(source, "ehb_service_es_id", "external system id")).cast("int").alias("external_system_id")))


def decode_entries(payloads: DataFrame) -> DataFrame:
    """Typed subject entries: the decode_payloads table."""
    e = subject_entries(payloads)
    s = F.col("subject")
    records = F.from_json(json_field(s, "external_records"), _OBJECTS, _FAILFAST)
    return e.select(
        "payload_id", "data_source_id", "entry",
        _number(s, "id", "subject id").alias("subject_id"),
        _text(s, "first_name").alias("first_name"),
        _text(s, "last_name").alias("last_name"),
        _number(s, "organization_id", "organization id").alias("organization_id"),
        _text(s, "organization_subject_id").alias("organization_subject_id"),
        _text(s, "dob").alias("dob"),
        F.coalesce(F.when(records.isNotNull(), F.size(records)), F.lit(0)).cast("int").alias("n_records"),
        "declared_count",
    )


def entry_records(payloads: DataFrame) -> DataFrame:
    """One row per (page, subject entry, external record), repeats kept.

    Entries whose ``external_records`` is missing or empty give no row.  Values
    are still text here; typing and checks belong to the crosswalk step.
    """
    e = subject_entries(payloads)
    s = F.col("subject")
    records = F.from_json(json_field(s, "external_records"), _OBJECTS, _FAILFAST)
    flat = e.select(
        "payload_id", "data_source_id", "entry",
        _number(s, "id", "subject id").alias("subject_id"),
        _number(s, "organization_id", "organization id").alias("organization_id"),
        _text(s, "organization_subject_id").alias("organization_subject_id"),
        _text(s, "dob").alias("dob"),
        F.posexplode(records).alias("rpos", "record"),
    )
    r = F.col("record")
    return flat.select(
        "payload_id", "data_source_id", "entry",
        (F.col("rpos") + 1).cast("int").alias("record_no"),
        "subject_id", "organization_id", "organization_subject_id", "dob",
        _number(r, "external_system_id", "external system id").alias("external_system_id"),
        _text(r, "record_id").alias("record_id"),
        json_field(r, "created").alias("created"),
    )
