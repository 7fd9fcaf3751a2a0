"""Tables that streams and batch jobs change while others read them.

A table is a folder of Parquet folders, one per partition value and write, and a log of small numbered
files. The newest of these names the folders that make up the table now, so a change shows at once and
whole, and a reader keeps the folders it began with. It also names the last batch of each writer: a batch
that comes again after a restart changes nothing.

Folders that a change replaced stay, as a reader may still use them; :meth:`Store.unused` lists them for a
clean-up job.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PART = "_part"
ROWS_PER_FILE = 1_000_000
EMPTY = {"parts": {}, "done": {}, "schema": None}
_commits = threading.Lock()


class Store:
    """A stored table at ``path``. ``part`` gives the partition of a row: a column whose text has only
    letters, digits and hyphens, such as a date."""

    def __init__(self, spark: SparkSession, path: str, part: Column):
        self.spark, self.path, self.part = spark, path.rstrip("/"), part.cast("string")
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._files = self._hadoop.Path(self.path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._hadoop.Path(folder)
        return sorted(f.getPath().getName() for f in self._files.listStatus(path)) if self._files.exists(path) else []

    def _latest(self) -> tuple[int, dict]:
        names = [n for n in self._names(f"{self.path}/log") if n.endswith(".json")]
        if not names:
            return 0, EMPTY
        stream = self._files.open(self._hadoop.Path(f"{self.path}/log/{names[-1]}"))
        text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return int(names[-1].split(".")[0]), json.loads(text)

    def _commit(self, change: Callable[[dict], dict]) -> None:
        """Apply ``change`` to the newest state, again if another writer was faster."""
        while True:
            with _commits:
                number, state = self._latest()
                text = json.dumps(change(state))
                draft = self._hadoop.Path(f"{self.path}/log/{uuid.uuid4().hex}.draft")
                stream = self._files.create(draft, False)
                stream.write(text.encode())
                stream.close()
                target = self._hadoop.Path(f"{self.path}/log/{number + 1:012d}.json")
                if not self._files.exists(target) and self._files.rename(draft, target):
                    return

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Store rows in a new folder: the folder of each partition."""
        folder = f"data/{uuid.uuid4().hex}"
        # a partition's rows meet first, in more than one task only where they are many
        rows.withColumn(PART, self.part).hint("rebalance", PART).write.partitionBy(PART).parquet(f"{self.path}/{folder}")
        return {n.split("=", 1)[1]: f"{folder}/{n}" for n in self._names(f"{self.path}/{folder}") if n.startswith(PART)}

    def parts(self) -> list[str]:
        return sorted(self._latest()[1]["parts"])

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The partitions that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self.part.alias(PART)).distinct().collect() if r[0] is not None)

    def is_done(self, writer: str, batch: int) -> bool:
        return self._latest()[1]["done"].get(writer, -1) >= batch

    def read(self, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The rows now, of the given partitions or of all; None before anything was stored."""
        state = self._latest()[1]
        if state["schema"] is None:
            return None
        schema = T.StructType.fromJson(state["schema"])
        wanted = state["parts"] if parts is None else [p for p in parts if p in state["parts"]]
        folders = [f"{self.path}/{f}" for p in wanted for f in state["parts"][p]]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def append(self, rows: DataFrame, writer: str, batch: int, once: Sequence[str] = ()) -> None:
        """Add the rows of one batch. With ``once``, a row is added only if none equal in these columns is
        there; equal rows must fall into the same partition. Only partitions that the batch touches are read."""
        if self.is_done(writer, batch):
            return
        if once:
            rows = rows.dropDuplicates(list(once))
            known = self.read(self.parts_of(rows)) if self.parts() else None
            if known is not None:
                same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in once]
                rows = rows.alias("new").join(known.select(*once).alias("old"), same, "left_anti")
        added = self._write(rows)

        def change(state: dict) -> dict:
            parts = {**state["parts"], **{p: [*state["parts"].get(p, []), f] for p, f in added.items()}}
            return {"parts": parts, "done": {**state["done"], writer: batch}, "schema": rows.schema.jsonValue()}

        self._commit(change)

    def replace(self, rows: DataFrame, parts: Iterable[str], writer: str, batch: int) -> None:
        """Put ``rows`` in the place of all rows of ``parts``."""
        if self.is_done(writer, batch):
            return
        added, gone = self._write(rows), set(parts)

        def change(state: dict) -> dict:
            kept = {p: f for p, f in state["parts"].items() if p not in gone}
            return {"parts": {**kept, **{p: [f] for p, f in added.items()}}, "done": {**state["done"], writer: batch},
                    "schema": rows.schema.jsonValue()}

        self._commit(change)

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the files of every partition that was written more than once since it was last merged.
        Rows that come meanwhile stay in files of their own until the next time."""
        before = {p: f for p, f in self._latest()[1]["parts"].items() if len(f) > 1 or not f[0].startswith("data/merged-")}
        if not before:
            return
        schema = T.StructType.fromJson(self._latest()[1]["schema"])
        rows = self.spark.read.schema(schema).parquet(*[f"{self.path}/{f}" for fs in before.values() for f in fs])
        sizes = rows.groupBy(self.part.alias(PART)).agg(
            F.ceil(F.count(F.lit(1)) / rows_per_file).cast("int").alias("_files"))
        # A file's rows meet in one task, which writes them together.
        dealt = rows.withColumn(PART, self.part).join(sizes, PART).repartition(
            PART, F.pmod(F.xxhash64(*schema.names), F.col("_files")))
        folder = f"data/merged-{uuid.uuid4().hex}"
        dealt.drop("_files").write.partitionBy(PART).parquet(f"{self.path}/{folder}")

        def change(state: dict) -> dict:
            # a partition replaced meanwhile stays as it is
            parts = {p: [f"{folder}/{PART}={p}", *(f for f in fs if f not in before[p])]
                     if p in before and set(before[p]) <= set(fs) else fs for p, fs in state["parts"].items()}
            return {**state, "parts": parts}

        self._commit(change)

    def unused(self) -> list[str]:
        """Folders that no longer belong to the table."""
        used = {f for fs in self._latest()[1]["parts"].values() for f in fs}
        return [f"{self.path}/data/{w}/{p}" for w in self._names(f"{self.path}/data")
                for p in self._names(f"{self.path}/data/{w}") if p.startswith(PART) and f"data/{w}/{p}" not in used]
