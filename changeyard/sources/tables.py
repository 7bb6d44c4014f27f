"""Reading the source tables: extracts, the broker's change log and capture settings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.schemas import SPECS
from changeyard.session import join

# capture_tables is configuration: one row per table of the source schema.
MAX_CAPTURE_ROWS = 100_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(join(base, f"{name}.parquet"))


def change_log(spark: SparkSession, base: str) -> DataFrame:
    """Broker messages: key, value, topic, partition, offset, timestamp."""
    return read_table(spark, base, "change_log")


def capture_settings(spark: SparkSession, base: str) -> list[dict]:
    """The capture settings as a list of dicts (a small configuration table)."""
    df = read_table(spark, base, "capture_tables")
    rows = df.limit(MAX_CAPTURE_ROWS + 1).collect()
    if len(rows) > MAX_CAPTURE_ROWS:
        raise ValueError("capture_tables has more rows than a schema has tables")
    return [r.asDict(recursive=True) for r in rows]


def captured_table_names(settings: list[dict]) -> list[str]:
    """Names of the tables whose changes go downstream."""
    return sorted({s["table_name"] for s in settings if s.get("captured")})


def captured_topics(settings: list[dict]) -> list[str]:
    """Topics to subscribe to: those of captured tables."""
    return sorted({s["topic"] for s in settings if s.get("captured")})


def check_columns(settings: list[dict], table: str) -> list[str]:
    """History check columns of a captured table, from the capture settings."""
    for s in settings:
        if s["table_name"] == table:
            return list(s.get("check_columns") or [])
    return []


def stored_files(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The files behind a table (path, size and time of change), listed without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(join(base, f"{name}.parquet"))
    return files.select("path", "length", "modificationTime")


def source_state(spark: SparkSession, base: str, names: list[str] | None = None) -> str:
    """A digest of the files behind the source tables, which changes when any of them does."""
    names = names or ["change_log", "capture_tables", *[spec.extract for spec in SPECS.values()]]
    found = reduce(DataFrame.union, [stored_files(spark, base, name) for name in names]).distinct()
    row = found.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*found.columns))).first()
    return f"{row[0]}-{row[1]}"


def extract(spark: SparkSession, base: str, spec) -> DataFrame:
    """The extract of a captured table taken when capture started."""
    return read_table(spark, base, spec.extract)


def read_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a source table over JDBC in ``partitions`` parallel key ranges.

    Each task reads one range of ``key`` between ``lower`` and ``upper``, so
    the initial extract is spread over the cluster instead of one connection.
    """
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
