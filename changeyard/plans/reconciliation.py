"""Jobs that compare with, or go back to, the true state of the source tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators import restore
from changeyard.plans.common import captured_names, decoded_messages
from changeyard.plans.warehouse import built_warehouse
from changeyard.schemas import SPECS
from changeyard.session import join, new_workspace
from changeyard.sources import tables

# Where the warehouse keeps the current row of each source table.
CURRENT = {"customers": "customer_mart", "accounts": "account_mart", "transactions": "transaction_fact"}


def source_rows(spark: SparkSession, base: str, until=None) -> DataFrame:
    """Rows of all captured tables as they stood before ``until`` (default: after the last change)."""
    captured = captured_names(spark, base)
    specs = [spec for name, spec in SPECS.items() if name in captured]
    extracts = {s.name: tables.extract(spark, base, s) for s in specs}
    return restore.restore_rows(restore.row_changes(decoded_messages(spark, base), specs), extracts, specs, until)


def point_in_time_restore(spark: SparkSession, base: str, until=dt.datetime(2025, 3, 15, 12)) -> DataFrame:
    """Restore the source tables as they stood at ``until``, deletes included.

    The rows are computed once, stored, and written as one table for each source
    table with its own columns.  Returns all rows, null where a table has no
    such column.
    """
    folder = new_workspace(spark, "restored")
    source_rows(spark, base, until).write.partitionBy("table_name").parquet(join(folder, "rows"))
    rows = spark.read.parquet(join(folder, "rows"))
    for name in captured_names(spark, base):
        if name in SPECS:
            rows.filter(F.col("table_name") == name).select(*SPECS[name].landing_columns).write.parquet(join(folder, name))
    return rows.select("table_name", *[c for c in rows.columns if c != "table_name"])


def warehouse_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every row where the finished warehouse disagrees with the source's final state, and how.

    Deletes never reach the warehouse and late transactions are dropped, so
    some disagreement is expected; this lists it row by row.
    """
    folder = join(new_workspace(spark, "reconciled"), "rows")
    source_rows(spark, base).write.partitionBy("table_name").parquet(folder)
    rows, wh, found = spark.read.parquet(folder), built_warehouse(spark, base), []
    for name in captured_names(spark, base):
        if name in SPECS:
            stored = wh.table(CURRENT[name])
            stored = stored.filter("is_current") if "is_current" in stored.columns else stored
            issues = restore.differences(rows.filter(F.col("table_name") == name), stored, SPECS[name])
            found.append(issues.select(F.lit(name).alias("table_name"), "id", "issue"))
    return reduce(DataFrame.unionByName, found)
