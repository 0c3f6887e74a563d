"""Form exports: RFC 4180 CSV pages stored as text, bound to the data dictionary.

Each ``form_exports`` row holds one page of a form's export: a header line of
human labels, then records.  Pages are parsed inside the task that reads them
with two JVM regular expressions (no Python):

* ``RECORD_PATTERN`` splits a page into records.  Quoted fields may hold
  commas, doubled quotes and line breaks; possessive quantifiers keep the
  match linear and stack-safe on long quoted texts.
* ``FIELD_PATTERN`` splits a record (prefixed with a comma) into fields.

The matched records must tile the page exactly, otherwise the page is
malformed (e.g. an unterminated quote) and the job fails.  A record whose
field count differs from its header's fails the job as well.  Blank lines are
skipped, as the form system's CSV reader does.

Columns of a form come from the dictionary: ``study_id``,
``redcap_event_name``, the fields by position (a checkbox field ``f`` with
``n`` options becomes ``f___1`` .. ``f___n``), then ``form_status``.  Header
text is ignored; values bind by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.scalars import fail_when
from tessera.sources.tables import spread

_QUOTED = r'"(?:[^"]++|"")*+"'
_BARE = r'[^,"\r\n]*+'
RECORD_PATTERN = rf'(?:{_QUOTED}|{_BARE})(?:,(?:{_QUOTED}|{_BARE}))*+(?:\r\n|\n|$)'
FIELD_PATTERN = rf',({_QUOTED}|{_BARE})'

# Marker of legacy forms: a form whose name contains it loads no rows (case-sensitive).
LEGACY_MARKER = "old"
KEY_COLUMNS = ("study_id", "redcap_event_name")
STATUS_COLUMN = "form_status"


def _field_value(f: Column) -> Column:
    """Quoted fields lose their quotes and doubled quotes; then ``''`` becomes NULL."""
    unquoted = F.when(f.startswith('"'),
                      F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
                      ).otherwise(f)
    return F.nullif(unquoted, F.lit(""))


def parse_pages(exports: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data record of every page: ``export_id``, ``record_no``, ``values``.

    ``values`` is the record's fields in order, exactly as written except that
    an empty field is NULL.  ``keep`` names extra export columns to carry along.
    """
    body = F.col("body")
    records = F.filter(F.regexp_extract_all(body, F.lit(RECORD_PATTERN), 0), lambda r: r != F.lit(""))
    covered = F.aggregate(records, F.lit(0).cast("bigint"), lambda acc, r: acc + F.length(r))
    records = fail_when(covered != F.length(body),
                        F.concat(F.lit("form export "), F.col("export_id").cast("string"),
                                 F.lit(": malformed CSV (unbalanced quotes or stray characters)")),
                        records)
    # Drop line ends, then blank lines.
    lines = F.transform(records, lambda r: F.regexp_replace(r, F.lit(r"(\r\n|\n)$"), F.lit("")))
    lines = F.filter(lines, lambda r: r != F.lit(""))
    pages = spread(exports).select("export_id", *keep, lines.alias("lines"))
    header_width = F.size(F.regexp_extract_all(F.concat(F.lit(","), F.col("lines")[0]),
                                               F.lit(FIELD_PATTERN), 1))
    pages = pages.withColumn("width", header_width)
    rows = pages.select("export_id", *keep, "width", F.posexplode("lines").alias("pos", "line")).where(F.col("pos") > 0)
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("line")), F.lit(FIELD_PATTERN), 1)
    values = F.transform(fields, _field_value)
    checked = fail_when(F.size(values) != F.col("width"),
                        F.concat(F.lit("form export "), F.col("export_id").cast("string"),
                                 F.lit(" record "), F.col("pos").cast("string"),
                                 F.lit(": field count differs from the header")),
                        values)
    return rows.select("export_id", *keep, F.col("pos").cast("int").alias("record_no"), checked.alias("values"))


def form_columns(dictionary: DataFrame) -> DataFrame:
    """Staged column list of every (project, form_name), with the legacy mark.

    Columns: project, form_name, position, column_name, loaded.  A form name
    defined in two projects fails the job.
    """
    d = dictionary.select("project", "form_name", "field_name", "position", "n_options").distinct()
    names = F.when(F.col("n_options").isNull(), F.array(F.col("field_name"))).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.col("n_options"), F.lit(1))),
                    lambda i: F.concat(F.col("field_name"), F.lit("___"), i.cast("string"))))
    opts = d.select("project", "form_name", "position", F.posexplode(names).alias("opt", "column_name"))
    per_form = Window.partitionBy("project", "form_name")
    fields = opts.select(
        "project", "form_name", "column_name",
        (F.row_number().over(per_form.orderBy("position", "opt")) + 2).alias("position"))
    n_fields = fields.groupBy("project", "form_name").agg(F.count(F.lit(1)).alias("n"))
    forms = n_fields.select("project", "form_name", "n")
    keys = forms.select("project", "form_name", F.explode(F.array(
        F.struct(F.lit(1).alias("position"), F.lit(KEY_COLUMNS[0]).alias("column_name")),
        F.struct(F.lit(2).alias("position"), F.lit(KEY_COLUMNS[1]).alias("column_name")),
        F.struct((F.col("n") + 3).alias("position"), F.lit(STATUS_COLUMN).alias("column_name")))).alias("c"))
    keys = keys.select("project", "form_name", F.col("c.position").cast("int").alias("position"),
                       F.col("c.column_name").alias("column_name"))
    cols = fields.select("project", "form_name", F.col("position").cast("int"), "column_name").unionByName(keys)
    projects_per_form = F.size(F.collect_set("project").over(Window.partitionBy("form_name")))
    loaded = ~F.col("form_name").contains(LEGACY_MARKER)
    return cols.select(
        "project",
        fail_when(projects_per_form > 1, F.concat(F.lit("form name used by two projects: "), F.col("form_name")),
                  F.col("form_name")).alias("form_name"),
        "position", "column_name", loaded.alias("loaded"))


def form_layouts(dictionary: DataFrame) -> DataFrame:
    """One row per form: project, form_name, loaded, ``columns`` (names in position order)."""
    cols = form_columns(dictionary)
    return (cols.groupBy("project", "form_name", "loaded")
            .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("c"))
            .select("project", "form_name", "loaded", F.col("c.column_name").alias("columns")))


def collect_layouts(dictionary: DataFrame) -> dict[str, tuple[str, bool, list[str]]]:
    """The dictionary's form layouts on the driver: ``{form_name: (project, loaded, columns)}``.

    The dictionary describes forms, not records: a few rows per form field,
    fixed in size, so one scan collects it and the layout is built in Python
    with the same rules as ``form_columns``.
    """
    rows = (dictionary.select("project", "form_name", "field_name", "position", "n_options")
            .distinct().collect())
    fields: dict[tuple[str, str], list[tuple[int, int, str]]] = {}
    for r in rows:
        names = ([r.field_name] if r.n_options is None
                 else [f"{r.field_name}___{i}" for i in range(1, max(r.n_options, 1) + 1)])
        fields.setdefault((r.project, r.form_name), []).extend(
            (r.position, i, n) for i, n in enumerate(names))
    out: dict[str, tuple[str, bool, list[str]]] = {}
    for (project, form), cols in sorted(fields.items()):
        if form in out:
            raise ValueError(f"form name used by two projects: {form}")
        ordered = [n for _, _, n in sorted(cols)]
        out[form] = (project, LEGACY_MARKER not in form, [*KEY_COLUMNS, *ordered, STATUS_COLUMN])
    return out


def stage_records(exports: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Records of every loaded form bound to their columns (the long stage_forms table).

    Columns: project, form_name, export_id, record_no, study_id,
    redcap_event_name, form_status, fields (map of the other columns).
    """
    layouts = form_layouts(dictionary).where(F.col("loaded"))
    parsed = parse_pages(exports, keep=("project", "form_name"))
    # The layout table has one row per form, so it is broadcast without a size risk.
    bound = parsed.join(F.broadcast(layouts.drop("loaded")), ["project", "form_name"])
    n = F.size(F.col("columns"))
    values = fail_when(F.size(F.col("values")) != n,
                       F.concat(F.lit("form "), F.col("form_name"), F.lit(" export "),
                                F.col("export_id").cast("string"), F.lit(": record width differs from the form")),
                       F.col("values"))
    bound = bound.withColumn("values", values)
    middle = n - 3
    fields = F.map_from_arrays(F.slice(F.col("columns"), 3, middle), F.slice(F.col("values"), 3, middle))
    return bound.select(
        "project", "form_name", "export_id", "record_no",
        F.col("values")[0].alias("study_id"), F.col("values")[1].alias("redcap_event_name"),
        F.element_at(F.col("values"), -1).alias("form_status"), fields.alias("fields"))


def form_table(exports: DataFrame, columns: list[str], form_name: str, project: str | None = None) -> DataFrame:
    """Records of one form as named text columns, plus ``export_id`` and ``record_no``.

    The form filter reaches the Parquet scan, so only that form's pages are parsed.
    """
    pages = exports.where(F.col("form_name") == form_name)
    if project is not None:
        pages = pages.where(F.col("project") == project)
    parsed = parse_pages(pages)
    n = len(columns)
    values = fail_when(F.size(F.col("values")) != F.lit(n),
                       F.lit(f"form {form_name}: record width differs from its {n} dictionary columns"),
                       F.col("values"))
    parsed = parsed.withColumn("values", values)
    return parsed.select("export_id", "record_no",
                         *[F.col("values")[i].alias(c) for i, c in enumerate(columns)])
