"""A folder of versioned Parquet tables with a run log.

Parquet has no MERGE and Spark refuses (or, for a path, silently breaks) an
overwrite of a table that the same plan reads.  Each write therefore goes to
a new folder ``<root>/<table>/v=<seq>``; a table's current version is the one
named by the newest row of the run log, which is appended only after all of a
run's tables are complete.  Readers see the old or the new state, never a
mix, and a job that dies part-way resumes from the last logged run.

A table that only grows by changes is kept as parts: a run writes one part with
its changed rows, and readers combine the parts.  Parts are folded together as
they pile up, so a row is rewritten a few times in all rather than once a run.

At large scale the same functions can sit on a table format with MERGE
(Delta Lake, Iceberg); the folder layout here needs nothing but Parquet.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard.session import join

# So many parts of one size are folded into one of the next size.
FOLD = 8

# Codec of stored tables: marts are written in full by every run, so their size counts.
CODEC = "zstd"


class RunLog:
    """An append-only log of small JSON entries in a folder, one file per entry.

    Entries are written under a temporary name and renamed into place, so a
    reader never sees a partial entry.  Uses the Hadoop file system of the
    path, so it works on HDFS, object stores and local disks alike.
    """

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self.folder = jvm.org.apache.hadoop.fs.Path(folder)
        self.fs = self.folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def entries(self) -> list[dict]:
        if not self.fs.exists(self.folder):
            return []
        out = []
        for status in self.fs.listStatus(self.folder):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = self.fs.open(status.getPath())
            try:
                text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            out.append(json.loads(text))
        return out

    def append(self, name: str, entry: dict) -> None:
        path = self._jvm.org.apache.hadoop.fs.Path(self.folder, f"{name}.json")
        tmp = self._jvm.org.apache.hadoop.fs.Path(self.folder, f".{name}.json.tmp")
        out = self.fs.create(tmp, True)
        try:
            out.write(bytearray(json.dumps(entry, default=str, sort_keys=True).encode("utf-8")))
        finally:
            out.close()
        if not self.fs.rename(tmp, path):
            raise OSError(f"could not publish run log entry {name}")


class TableStore:
    """Versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = RunLog(spark, join(root, "_runs"))
        self._schemas: dict[str, T.StructType] = {}

    # -- run log ---------------------------------------------------------
    def runs(self) -> list[dict]:
        """Logged runs, oldest first."""
        out = []
        for e in self.log.entries():
            e["as_of"] = dt.datetime.fromisoformat(e["as_of"])
            out.append(e)
        return sorted(out, key=lambda r: r["seq"])

    def last_run(self) -> dict | None:
        runs = self.runs()
        return runs[-1] if runs else None

    def run_at(self, as_of: dt.datetime) -> dict | None:
        """The last logged run at or before ``as_of``."""
        runs = [r for r in self.runs() if r["as_of"] <= as_of]
        return runs[-1] if runs else None

    def log_run(self, seq: int, as_of: dt.datetime, tables: dict, stats: dict) -> None:
        self.log.append(f"{seq:08d}", {"seq": seq, "as_of": as_of.isoformat(), "tables": tables, "stats": stats})

    # -- tables ----------------------------------------------------------
    def table_path(self, table: str, seq: int) -> str:
        """The folder that run ``seq`` writes ``table`` to."""
        return join(self.root, table, f"v={seq:06d}")

    def write(self, table: str, df: DataFrame, seq: int) -> str:
        """Write a new version of ``table``; returns its folder."""
        path = self.table_path(table, seq)
        df.write.mode("overwrite").parquet(path, compression=CODEC)
        return path

    def add_part(self, table: str, parts: list[dict], df: DataFrame, seq: int) -> list[dict]:
        """Write ``df`` as a new part of a table and return its parts.

        A row of a table with n parts has been rewritten about log(n) times.
        The folded parts stay, because earlier runs in the log name them.
        """
        parts = [*parts, {"path": self.write(table, df, seq), "level": 0}]
        while len(parts) >= FOLD and len({p["level"] for p in parts[-FOLD:]}) == 1:
            level = parts[-1]["level"] + 1
            path = join(self.root, table, f"v={seq:06d}-folded-{level}")
            self.read_parts(parts[-FOLD:]).write.mode("overwrite").parquet(path, compression=CODEC)
            parts = [*parts[:-FOLD], {"path": path, "level": level}]
        return parts

    def read_parts(self, parts: list[dict]) -> DataFrame | None:
        """The rows of all parts; None when there are none."""
        if not parts:
            return None
        paths = [p["path"] for p in parts]
        # All parts share the schema of the first one; naming it saves a look into the files each time.
        if paths[0] not in self._schemas:
            self._schemas[paths[0]] = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schemas[paths[0]]).parquet(*paths)

    def read_path(self, path: str | None) -> DataFrame | None:
        return None if path is None else self.spark.read.parquet(path)

    def current(self, table: str, run: dict | None = None) -> DataFrame | None:
        """The table as of a logged run (default: the last one); None if it was never written."""
        run = run if run is not None else self.last_run()
        if run is None or table not in run["tables"]:
            return None
        return self.read_path(run["tables"][table])


def stats_frame(runs: list[dict], columns: list[tuple[str, str]]) -> list[tuple]:
    """Rows of (as_of, stats...) from logged runs, for small report tables."""
    out = []
    for r in runs:
        out.append(tuple([r["as_of"]] + [r["stats"].get(c) for c, _ in columns]))
    return out


def typed_stats(spark: SparkSession, runs: list[dict], columns: list[tuple[str, str]]) -> DataFrame:
    """The run log as a DataFrame with one typed column per statistic."""
    schema = T.StructType([T.StructField("as_of", T.TimestampNTZType())] +
                          [T.StructField(c, T.StringType()) for c, _ in columns])
    df = spark.createDataFrame(stats_frame(runs, columns), schema)
    return df.select("as_of", *[F.col(c).cast(t).alias(c) for c, t in columns])
