"""Staging: the typed latest version of every key as of a run time.

Versions of a key are the extract row (``_lsn`` -1, always visible) and every
non-empty after-image whose message reached the broker before ``as_of``.
The newest ``created_at`` wins, a NULL counting as newest, then the highest
log position.  Deletes are not versions, so deleted rows stay staged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeyard.functions.time import instant_literal, ntz_literal, parse_iso_utc
from changeyard.schemas import TableSpec


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row per key under ``order``.

    ``row_number() ... = 1`` is planned as a WindowGroupLimit that keeps one
    row per key in every map task before the shuffle, so a key carrying a
    third of all rows still reaches its reducer as one row per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def version_order(spec: TableSpec) -> list[Column]:
    """Newest created_at first (NULL as newest), then highest log position, then tie-breaks."""
    order = [F.col("_created").desc_nulls_first(), F.col("_lsn").desc_nulls_last()]
    order += [F.col(c).desc_nulls_last() for c in spec.tie_breaks]
    return order


def visible_versions(versions: DataFrame, as_of: dt.datetime | str | None) -> DataFrame:
    """Versions whose message reached the broker strictly before ``as_of`` (extract rows always)."""
    if as_of is None:
        return versions
    return versions.filter(F.col("_ts").isNull() | (F.col("_ts") < instant_literal(as_of)))


def latest_versions(versions: DataFrame, spec: TableSpec, as_of=None) -> DataFrame:
    """The winning version per id, still in landing form plus ``_created``."""
    v = visible_versions(versions, as_of).withColumn("_created", parse_iso_utc(F.col("created_at")))
    return latest_per_key(v, [spec.key], version_order(spec))


def typed(latest: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Rename and type the winning versions into the staged columns.

    Columns of ``latest`` starting with ``_run`` are carried along.
    """
    cols = []
    for staged, source, t in spec.staged:
        if source == "created_at":
            cols.append(F.col("_created").alias(staged))
        elif t == "string":
            cols.append(F.col(source).cast("string").alias(staged))
        else:
            cols.append(F.col(source).cast(t).alias(staged))
    carried = [c for c in latest.columns if c.startswith("_run")]
    return latest.select(*cols, ntz_literal(as_of).alias("load_timestamp"), *carried)


def stage_runs(versions: DataFrame, spec: TableSpec, runs: list[tuple[int, dt.datetime]]) -> DataFrame:
    """What each of several runs stages, computed in one pass.

    ``runs`` are numbers and times in ascending order.  One row per key and run
    before which a version of the key arrived, with the staged columns except
    ``load_timestamp``; the row holds from run ``_run`` until before run
    ``_run_until`` (NULL for the last), and ``_run_before`` tells whether an
    earlier one of the runs staged the key already.  A hot key shrinks to one row per
    run in every map task.
    """
    (first, start), *later = runs
    run = F.when(F.col("_ts").isNull() | (F.col("_ts") < instant_literal(start)), first)
    for number, time in later:
        run = run.when(F.col("_ts") < instant_literal(time), number)
    arrived = versions.withColumn("_run", run).filter("_run IS NOT NULL").withColumn("_created", parse_iso_utc(F.col("created_at")))
    needed = [c for c in spec.landing_columns if c != "created_at"] + ["_created"]
    best = latest_per_key(arrived.select(*needed, "_lsn", "_run"), [spec.key, "_run"], version_order(spec))
    rank = F.struct(F.col("_created").isNull(), "_created", "_lsn", *spec.tie_breaks)
    row = F.struct(*needed)
    by_run = Window.partitionBy(spec.key).orderBy("_run")
    so_far = F.max(F.struct(rank.alias("rank"), row.alias("row"))).over(by_run.rowsBetween(Window.unboundedPreceding, 0))
    latest = best.select("_run", F.lead("_run").over(by_run).alias("_run_until"),
                         F.lag("_run").over(by_run).isNotNull().alias("_run_before"), so_far.alias("_best"))
    return typed(latest.select("_best.row.*", "_run", "_run_until", "_run_before"), spec, start).drop("load_timestamp")


def stage(versions: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Staged rows of one table as of ``as_of``: one per id, typed and stamped."""
    return typed(latest_versions(versions, spec, as_of), spec, as_of)
