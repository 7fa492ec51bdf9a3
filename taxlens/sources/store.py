"""A folder of derived tables whose readers never see a half-finished change.

Each change writes new folders beside the old ones and then publishes a small
file that names, for every table and partition, the folder to read.  Publishing
is one rename, so a job that stops before it leaves the tables as they were,
and one that reads meanwhile keeps its own version.  Partitions that a change
does not write stay in the folders they had.

The published file also records the state of the source files and what was
loaded, so that a reader knows whether the tables are up to date.  Folders of
older versions are kept; delete them when no job reads them any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSIONS = "_versions"


def _folder(spark: SparkSession, path: str):
    """The path and its file system, as Spark reaches them."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, path = _folder(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []


def source_state(spark: SparkSession, paths: Iterable[str]) -> list[list]:
    """Name, size and time of change of every file under ``paths``."""
    found = []
    for path in paths:
        files = (lambda fs, p: fs.listFiles(p, True))(*_folder(spark, path))
        while files.hasNext():
            f = files.next()
            found.append([f.getPath().toString(), f.getLen(), f.getModificationTime()])
    return sorted(found)


class TableStore:
    """The published version of the tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.number, self.tables, self.loaded = 0, {}, None
        published = [n for n in _names(spark, f"{root}/{VERSIONS}") if n.endswith(".json")]
        if published:
            name = max(published)
            text = spark.read.text(f"{root}/{VERSIONS}/{name}", wholetext=True).first()[0]
            self.number = int(name.removesuffix(".json"))
            self.tables, self.loaded = (json.loads(text)[k] for k in ("tables", "loaded"))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def partitions(self, name: str) -> list[int]:
        """The stored periods of a table, without reading it."""
        return sorted(map(int, self.tables[name]["parts"]))

    def read(self, name: str) -> DataFrame:
        """A table with the columns it was written with; a filter on its partition column prunes folders."""
        table = self.tables[name]
        schema, by = T.StructType.fromJson(table["schema"]), table["by"]
        paths = [f"{self.root}/{name}/_written={v}" + (f"/{by}={part}" if by else "")
                 for part, versions in table["parts"].items() for v in versions.split(",")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        found = self.spark.read.schema(schema).option("basePath", f"{self.root}/{name}").parquet(*paths)
        return found.select(*schema.names)


class Change(TableStore):
    """A new version in the making.  ``read`` gives tables as written so far; nobody else sees them before ``publish``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.version = uuid.uuid4().hex[:12]

    def write(self, name: str, df: DataFrame, by: str | None = None, only: Iterable[int] | None = None,
              in_place: bool = False) -> DataFrame:
        """Replace a table, or with ``only`` these partitions of it, and return the rows just written.

        A partition of ``only`` without rows in ``df`` becomes empty.  With
        ``in_place`` every task writes the rows that it has, a file for each of
        its partitions, which spares large tables a shuffle of whole rows.
        """
        path = f"{self.root}/{name}/_written={self.version}"
        if by:
            # Large partitions are split over several tasks, small ones gathered, so files stay few.
            (df if in_place else df.hint("rebalance", by)).write.partitionBy(by).parquet(path, compression="zstd")
            parts = {n.split("=", 1)[1]: self.version for n in _names(self.spark, path) if n.startswith(f"{by}=")}
        else:
            df.write.parquet(path, compression="zstd")
            parts = {"": self.version}
        table = {"schema": json.loads(df.schema.json()), "by": by, "parts": parts}
        kept = {}
        if only is not None and name in self:
            dropped = set(map(str, only))
            kept = {p: v for p, v in self.tables[name]["parts"].items() if p not in dropped}
        self.tables = self.tables | {name: table}
        written = self.read(name)
        self.tables[name] = table | {"parts": kept | parts}
        return written

    def add(self, name: str, df: DataFrame, by: str) -> None:
        """Add rows to a stored table; the files that it has stay in use."""
        old = self.tables[name]["parts"]
        self.write(name, df, by, in_place=True)
        new = self.tables[name]["parts"]
        self.tables[name]["parts"] = old | {p: f"{old[p]},{v}" if p in old else v for p, v in new.items()}

    def stage(self, name: str, df: DataFrame, by: str | None = None) -> DataFrame:
        """Store intermediate rows until this change is published, and return them read back."""
        path = f"{self.root}/_staging/{self.version}/{name}"
        df.write.partitionBy(*[by] if by else []).parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def publish(self, loaded: dict | None = None) -> TableStore:
        """Make all written tables current in one step.  ``loaded`` describes what they reflect."""
        text = json.dumps({"loaded": loaded, "tables": self.tables})
        fs, draft = _folder(self.spark, f"{self.root}/{VERSIONS}/{self.version}.draft")
        out = fs.create(draft)
        out.write(bytearray(text.encode()))
        out.close()
        _, final = _folder(self.spark, f"{self.root}/{VERSIONS}/{self.number + 1:08d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another job changed the tables in {self.root} meanwhile")
        fs, staged = _folder(self.spark, f"{self.root}/_staging/{self.version}")
        fs.delete(staged, True)
        return TableStore(self.spark, self.root)


def periods_in(df: DataFrame, column: str = "period") -> list[int]:
    """The distinct periods of a table, ascending: one number per month."""
    return sorted(r[0] for r in df.select(F.col(column)).distinct().collect())
