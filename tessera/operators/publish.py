"""Publishing tables atomically under one target folder.

Parquet overwrites are not atomic and a Spark writer commits per task, so a
stopped job could leave a half-written table.  Instead every write goes to a
new data folder, and tables become visible only through a commit file:

    {root}/_commits/000000000042.json   {"tables": {name: [data folder, ...]}, "marks": {stream: batch}}
    {root}/{name}/{run id}/part-*.parquet

A commit names the full set of tables, so several tables are replaced
together or not at all.  Readers take the newest commit.  A commit changes only
the tables it names: if another job committed meanwhile, the change is applied
again to what that job left.  A stopped run leaves only unreferenced folders
behind; folders written by a failing call are removed.  File system calls go through Hadoop's FileSystem
API, so the root can be HDFS, an object store or a local path.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_COMMITS = "_commits"


class TableStore:
    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        """``run_id`` continues an earlier run, whose folders then count as this run's own."""
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._jvm = jvm
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.run_id = run_id or f"{time.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"

    # -- commit log ---------------------------------------------------------------------------
    def _commit_dir(self):
        return self._Path(f"{self.root}/{_COMMITS}")

    def _latest(self) -> tuple[int, dict]:
        d = self._commit_dir()
        if not self._fs.exists(d):
            return 0, {"tables": {}}
        names = [s.getPath().getName() for s in self._fs.listStatus(d)]
        numbers = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        if not numbers:
            return 0, {"tables": {}}
        n = numbers[-1]
        stream = self._fs.open(self._Path(f"{self.root}/{_COMMITS}/{n:012d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return n, json.loads(text)

    def _commit(self, change: Callable[[dict], bool]) -> bool:
        """Apply ``change`` to the newest commit and write the next; False if it declines.

        When another job writes that number first, the change is applied to its commit instead.
        """
        self._fs.mkdirs(self._commit_dir())
        while True:
            n, state = self._latest()
            if not change(state):
                return False
            tmp = self._Path(f"{self.root}/{_COMMITS}/.tmp-{uuid.uuid4().hex}")
            out = self._fs.create(tmp, False)
            try:
                out.write(bytearray(json.dumps({**state, "run": self.run_id}, sort_keys=True).encode()))
            finally:
                out.close()
            dst = self._Path(f"{self.root}/{_COMMITS}/{n + 1:012d}.json")
            if not self._fs.exists(dst) and self._fs.rename(tmp, dst):
                return True
            self._fs.delete(tmp, False)
            if not self._fs.exists(dst):
                raise RuntimeError(f"cannot write commits to {self.root}")

    # -- reading ------------------------------------------------------------------------------
    def tables(self) -> dict[str, list[str]]:
        return self._latest()[1]["tables"]

    def exists(self, name: str) -> bool:
        return name in self.tables()

    def read(self, name: str) -> DataFrame:
        folders = self.tables().get(name)
        if folders is None:
            raise KeyError(f"no published table {name!r} under {self.root}")
        return self.spark.read.parquet(*folders)

    def count(self, name: str) -> int:
        return self.read(name).count()

    # -- writing ------------------------------------------------------------------------------
    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{self.run_id}-{uuid.uuid4().hex[:8]}"

    def _remove(self, folders: list[str]) -> None:
        for f in folders:
            self._fs.delete(self._Path(f), True)

    def publish(self, replace: dict[str, DataFrame] | None = None, append: dict[str, DataFrame] | None = None,
                validate: Callable[[dict[str, DataFrame]], None] | None = None,
                mark: tuple[str, int] | None = None) -> None:
        """Write every frame, optionally validate the written data, then commit all together.

        ``replace`` frames become the whole table; ``append`` frames are added
        to the table's existing data.  ``validate`` sees the written rows of
        each frame (read back from storage, so checks scan only the columns
        they use) and raises to abandon the whole commit.  ``mark`` names a
        stream and its batch number: a batch that was committed before is
        left out, so a replayed batch is applied once.
        """
        replace, append = replace or {}, append or {}
        written = {name: self._new_folder(name) for name in [*replace, *append]}

        def change(state: dict) -> bool:
            if mark and state.get("marks", {}).get(mark[0], -1) >= mark[1]:
                return False
            tables = state["tables"]
            tables |= {n: [written[n]] for n in replace} | {n: [*tables.get(n, []), written[n]] for n in append}
            if mark:
                state["marks"] = {**state.get("marks", {}), mark[0]: mark[1]}
            return True

        try:
            for name, df in [*replace.items(), *append.items()]:
                df.write.mode("errorifexists").parquet(written[name])
            if validate is not None:
                validate({n: self.spark.read.parquet(f) for n, f in written.items()})
            done = self._commit(change)
        except BaseException:
            self._remove(list(written.values()))
            raise
        if not done:
            self._remove(list(written.values()))

    def replace(self, frames: dict[str, DataFrame],
                validate: Callable[[dict[str, DataFrame]], None] | None = None) -> None:
        self.publish(replace=frames, validate=validate)

    def append(self, name: str, df: DataFrame) -> None:
        self.publish(append={name: df})

    def ensure(self, name: str, schema: StructType) -> bool:
        """Create ``name`` empty if it is missing; keep it otherwise.  Returns True if created."""
        if self.exists(name):
            return False
        self.replace({name: self.spark.createDataFrame([], schema)})
        return True

    def drop(self, names: list[str], remove_own_data: bool = False) -> dict[str, bool]:
        """Unpublish tables; True for each that existed.  Safe to repeat.

        With ``remove_own_data`` all data folders that this run wrote for these
        tables are deleted as well, also those that a later write replaced.
        """
        existed: dict[str, bool] = {}

        def change(state: dict) -> bool:
            existed.update({n: n in state["tables"] for n in names})
            for n in names:
                state["tables"].pop(n, None)
            return any(existed.values())

        self._commit(change)
        if remove_own_data:
            self.remove_replaced(names)
        return existed

    def unused_folders(self, names: list[str]) -> list[str]:
        """Data folders of these tables that no published table uses, whichever run wrote them.

        They still hold what was dropped, replaced or withdrawn.  A store deletes
        only those of its own run; the others are for whoever owns the target to delete.
        """
        used = {f.rsplit("/", 1)[-1] for folders in self.tables().values() for f in folders}
        found = []
        for folder in (self._Path(f"{self.root}/{n}") for n in names):
            if self._fs.exists(folder):
                found += [s.getPath().toString() for s in self._fs.listStatus(folder) if s.getPath().getName() not in used]
        return sorted(found)

    def remove_replaced(self, names: list[str]) -> None:
        """Delete the data folders that this run wrote for these tables and no table uses any more."""
        self._remove([f for f in self.unused_folders(names) if f.rsplit("/", 1)[-1].startswith(f"{self.run_id}-")])
