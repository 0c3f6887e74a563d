"""Landing remote pages: fan requests out over tasks, fetch each page once, store the raw text.

Remote reads are not idempotent from Spark's point of view (a task may be
retried or recomputed), so pages are fetched in one ``mapInPandas`` stage,
written to a landing folder, and every later step reads the landed files.
The fetch functions are injected: an HTTP client in production, or a reader
of already landed pages (``LandedPages``) to replay a landing.

Two fan-outs are provided: ``list_children`` maps each parent row to child
keys (a protocol to its data sources, a project to its forms), and
``fetch_paged`` asks each key for its number of pages and fetches ranges of
them side by side.  Land a listing before fetching from it, so that parents are
asked once.
"""

from __future__ import annotations

import datetime
import sys
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tessera.session import scratch_path
from tessera.sources.tables import table_path

# Ship this module's functions to Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_children(parents: DataFrame, key_cols: list[str], child_col: str,
                  lister: Callable[[dict], list[int]]) -> DataFrame:
    """One row per (parent key, child id) returned by ``lister``; an empty listing gives no row."""
    schema = StructType([*[parents.schema[c] for c in key_cols], StructField(child_col, LongType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [{**rec, child_col: int(child)} for rec in pdf[key_cols].to_dict("records")
                   for child in lister(rec)]
            yield pd.DataFrame(out, columns=[*key_cols, child_col])

    return parents.select(*key_cols).distinct().mapInPandas(run, schema)


def fetch_paged(keys: DataFrame, key_cols: list[str], count_pages: Callable[[dict], int],
                fetch_page: Callable[[dict, int], list[str]], folder: str, pages_per_task: int = 50) -> DataFrame:
    """Pages of every key: ``key_cols``, ``page`` (0-based), ``fetched_at``, ``body``.

    ``count_pages(key)`` tells how many page numbers a key has; the counts are
    landed in ``folder`` before any page is fetched.  ``fetch_page(key, page)``
    returns the texts of a page: none for a number the source skips, several
    for one it has more than once.  It should raise on a transport error so
    the task is retried.  Each page is handed on as it arrives.
    """
    fields = [keys.schema[c] for c in key_cols]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(pages=[count_pages(rec) for rec in pdf.to_dict("records")])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for *key, first, last in pdf[[*key_cols, "first", "last"]].itertuples(index=False):
                rec = dict(zip(key_cols, key))
                for page in range(first, last + 1):
                    bodies = fetch_page(rec, page)
                    if bodies:
                        yield pd.DataFrame([{**rec, "page": page, "fetched_at": datetime.datetime.now(), "body": body}
                                            for body in bodies])

    distinct = keys.select(*key_cols).distinct()
    counted = land(distinct.repartition(*key_cols).mapInPandas(count, StructType([*fields, StructField("pages", LongType())])), folder)
    firsts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pages") - 1, F.lit(pages_per_task).cast("long")))
    ranges = (counted.where(F.col("pages") > 0).select(*key_cols, "pages", firsts.alias("first"))
              .select(*key_cols, "first", F.least(F.col("first") + pages_per_task, F.col("pages")).alias("end"))
              .select(*key_cols, "first", (F.col("end") - 1).alias("last")))
    tasks = max(1, counted.agg(F.sum(F.ceil(F.col("pages") / pages_per_task))).first()[0] or 0)
    schema = StructType([*fields, StructField("page", LongType()), StructField("fetched_at", TimestampNTZType()),
                         StructField("body", StringType())])
    return ranges.repartition(tasks).mapInPandas(run, schema)


def land(df: DataFrame, folder: str) -> DataFrame:
    """Write fetched pages once and continue from the written files."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


class LandedPages:
    """Serves listings and pages from an already landed Parquet table (a replay source).

    Each call reads only the matching rows (Arrow filter pushdown), inside the
    task that makes the call.
    """

    def __init__(self, path: str, parent_col: str, key_col: str, child_col: str | None = None):
        self.path, self.parent_col, self.key_col, self.child_col = path, parent_col, key_col, child_col

    def children(self, rec: dict) -> list[int]:
        t = ds.dataset(self.path).to_table(columns=[self.child_col],
                                           filter=pc.field(self.parent_col) == rec[self.parent_col])
        return sorted(set(t.column(self.child_col).to_pylist()))

    def count_pages(self, rec: dict) -> int:
        t = ds.dataset(self.path).to_table(columns=["page"], filter=pc.field(self.key_col) == rec[self.key_col])
        return 1 + max(t.column("page").to_pylist(), default=-1)

    def page(self, rec: dict, page: int) -> list[str]:
        t = ds.dataset(self.path).to_table(columns=["body"], filter=(pc.field(self.parent_col) == rec[self.parent_col]) & (
            pc.field(self.key_col) == rec[self.key_col]) & (pc.field("page") == page))
        return t.column("body").to_pylist()


def fetch_identity_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the identity landing: protocols -> data sources -> paged subject listings."""
    path = table_path(source_dir, "link_payloads")
    service = LandedPages(path, "protocol_id", "data_source_id", "data_source_id")
    protocols = spark.read.parquet(path).select("protocol_id").distinct()
    base = scratch_path(spark, "identity-landing")
    sources = land(list_children(protocols, ["protocol_id"], "data_source_id", service.children), f"{base}/sources")
    pages = fetch_paged(sources, ["protocol_id", "data_source_id"], service.count_pages, service.page, f"{base}/counts")
    landed = land(pages, f"{base}/pages")
    return landed.select(F.monotonically_increasing_id().alias("payload_id"), "protocol_id", "data_source_id",
                         F.col("page").cast("int").alias("page"), "fetched_at", "body")


class LandedExports:
    """Replays a form system from landed exports and dictionary rows.

    ``forms(project)`` lists a project's forms, ``page(form, n)`` returns the
    n-th export page of a form in export order, ``fields(project)`` returns
    the project's dictionary rows.  Each call reads only the matching rows.
    """

    def __init__(self, exports_path: str, dictionary_path: str):
        self.exports_path, self.dictionary_path = exports_path, dictionary_path
        self._ids: dict[tuple[str, str], list[int]] = {}

    def forms(self, rec: dict) -> list[str]:
        t = ds.dataset(self.dictionary_path).to_table(columns=["form_name"],
                                                      filter=pc.field("project") == rec["project"])
        return sorted(set(t.column("form_name").to_pylist()))

    def _export_ids(self, rec: dict) -> list[int]:
        key = (rec["project"], rec["form_name"])
        if key not in self._ids:
            t = ds.dataset(self.exports_path).to_table(
                columns=["export_id"], filter=(pc.field("project") == key[0]) & (pc.field("form_name") == key[1]))
            self._ids[key] = sorted(t.column("export_id").to_pylist())
        return self._ids[key]

    def count_pages(self, rec: dict) -> int:
        return len(self._export_ids(rec))

    def page(self, rec: dict, page: int) -> list[str]:
        wanted = pc.field("export_id") == self._export_ids(rec)[page]
        return ds.dataset(self.exports_path).to_table(columns=["body"], filter=wanted).column("body").to_pylist()[:1]

    def fields(self, rec: dict) -> list[dict]:
        t = ds.dataset(self.dictionary_path).to_table(filter=pc.field("project") == rec["project"])
        return t.to_pylist()


def fetch_dictionary(projects: DataFrame, lister: Callable[[dict], list[dict]], schema: StructType) -> DataFrame:
    """One row per dictionary field returned by ``lister`` for each project."""
    cols = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [{c: row.get(c) for c in cols} for rec in pdf[["project"]].to_dict("records")
                   for row in lister(rec)]
            yield pd.DataFrame(out, columns=cols)

    return projects.select("project").distinct().mapInPandas(run, schema)


def fetch_form_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the form landing: each project's dictionary, then every form's export pages."""
    exports_path = table_path(source_dir, "form_exports")
    dictionary_path = table_path(source_dir, "form_dictionary")
    service = LandedExports(exports_path, dictionary_path)
    dictionary = spark.read.parquet(dictionary_path)
    projects = spark.read.parquet(exports_path).select("project").distinct()
    base = scratch_path(spark, "form-landing")
    land(fetch_dictionary(projects, service.fields, dictionary.schema), f"{base}/form_dictionary")
    forms = spark.read.parquet(exports_path).select("project", "form_name").distinct()
    pages = land(fetch_paged(forms, ["project", "form_name"], service.count_pages, service.page, f"{base}/counts"),
                 f"{base}/form_exports")
    return pages.select(F.monotonically_increasing_id().alias("export_id"), "project", "form_name",
                        F.col("fetched_at").alias("exported_at"), "body")
