"""The source tables as they stood at an instant, folded from extracts and change events.

Unlike staging, which keeps deleted rows and orders versions by ``created_at``,
this follows the source's own history: commit time, then log position, with
deletes.  The order in which messages arrived does not matter.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.json import fitting_value
from changeyard.functions.time import as_datetime, parse_iso_utc
from changeyard.operators import cdc, staging
from changeyard.schemas import TableSpec


def row_changes(decoded: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """What each decoding message did to a row: table_name, id, ``_present``, the columns of all tables, ts_ms, _lsn.

    A non-empty after-image sets the row; any other delete removes it.  Messages
    that name no row, or do neither, are left out.
    """
    good, _ = cdc.split_malformed(decoded)
    key = F.when(F.col("has_image"), F.col("after_id")).when(F.col("op") == "d", F.col("before_id"))
    columns = {c: t for s in specs for c, t in s.landing if c != s.key}
    fields = [F.when(F.col("has_image"), fitting_value(F.col("after"), f"$.{c}", t)).alias(c) for c, t in columns.items()]
    return (good.filter(F.col("table_name").isin([s.name for s in specs]))
            .select("table_name", key.alias("id"), F.col("has_image").alias("_present"), *fields, "ts_ms",
                    cdc.log_position(good).alias("_lsn")).filter("id IS NOT NULL"))


def restore_rows(changes: DataFrame, extracts: dict[str, DataFrame], specs: list[TableSpec], until=None) -> DataFrame:
    """One row per table and id that exists just before ``until``, or in the end when it is None.

    ``changes`` come from ``row_changes`` and ``extracts`` hold each table's first
    rows.  With ``until``, changes without a commit time are ignored; without it,
    they rank before those that have one.  The latest change of a key is picked
    by an aggregation that combines map-side, so a hot key reaches its reducer
    as one row per task.
    """
    if until is not None:
        micros = (as_datetime(until) - as_datetime("1970-01-01")) // dt.timedelta(microseconds=1)
        changes = changes.filter(F.col("ts_ms") * 1000 < micros)
    first = []
    for spec in specs:
        rows = staging.latest_versions(cdc.extract_rows(extracts[spec.name], spec), spec)
        first.append(rows.select(F.lit(spec.name).alias("table_name"), F.lit(True).alias("_present"), *spec.landing_columns, "_lsn"))
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [changes, *first])
    columns = [c for c in changes.columns if c not in ("table_name", "id", "ts_ms", "_lsn")]
    latest = events.groupBy("table_name", "id").agg(
        F.max_by(F.struct(*columns), F.struct("ts_ms", "_lsn")).alias("_row"))
    # created_at comes last, as a time.
    kept = [c for c in columns if c not in ("_present", "created_at")]
    return latest.filter("_row._present").select("table_name", "id", *[f"_row.{c}" for c in kept],
                                                 parse_iso_utc(F.col("_row.created_at")).alias("created_at"))


def differences(source: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Where a stored table disagrees with the source rows of one table: id, issue.

    ``stored`` has the staged columns.  An issue is ``missing`` (only the source
    has the row), ``deleted`` (only the store has it) or ``different:<column>``.
    """
    compared = [(name, column, kind) for name, column, kind in spec.staged if column != spec.key]
    left = source.select("id", F.lit(True).alias("_source"),
                         *[F.col(column).cast(kind).alias(f"_source_{column}") for _, column, kind in compared])
    right = stored.select(F.col(spec.staged_key).cast("bigint").alias("id"), F.lit(True).alias("_stored"),
                          *[F.col(name).alias(f"_stored_{column}") for name, column, _ in compared]).filter("id IS NOT NULL")
    both = F.col("_source") & F.col("_stored")
    issues = [F.when(F.col("_stored").isNull(), "missing"), F.when(F.col("_source").isNull(), "deleted")]
    issues += [F.when(both & ~F.col(f"_source_{c}").eqNullSafe(F.col(f"_stored_{c}")), f"different:{c}") for _, c, _ in compared]
    return left.join(right, "id", "full").select("id", F.explode(F.array_compact(F.array(*issues))).alias("issue"))
