"""The change feed of the warehouse: what every refresh added or changed, for copies kept elsewhere."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.time import ntz_literal
from changeyard.operators import scd2
from changeyard.plans.warehouse import HISTORIES, Warehouse, built_warehouse
from changeyard.session import join
from changeyard.sources.store import RunLog

FACT = "transaction_fact"


def history_changes(openings: DataFrame, key: str, since=None) -> DataFrame:
    """Versions that runs after ``since`` opened or closed, as each run left them, with ``as_of`` and ``change``.

    A run that changes a key gives two rows: an update of the version it closes
    and an insert of the one it opens.
    """
    if since is not None:
        recent = openings.filter(F.col("valid_from") > ntz_literal(since)).select(key).distinct()
        openings = openings.join(recent, key, "left_semi")
    versions = scd2.with_validity(openings, key)
    opened = (versions.withColumn("as_of", F.col("valid_from")).withColumn("change", F.lit("insert"))
              .withColumn("valid_to", F.lit(None).cast("timestamp_ntz")))
    closed = (versions.filter("valid_to IS NOT NULL").withColumn("as_of", F.col("valid_to"))
              .withColumn("change", F.lit("update")))
    changes = opened.unionByName(closed)
    return changes if since is None else changes.filter(F.col("as_of") > ntz_literal(since))


def fact_changes(rows: DataFrame, since=None) -> DataFrame:
    """Fact rows that runs after ``since`` added or replaced, with ``as_of`` and ``change``."""
    changes = rows.select(*[c for c in rows.columns if c not in ("_seq", "_replaces")],
                          F.col("load_timestamp").alias("as_of"),
                          F.when(F.col("_replaces"), "update").otherwise("insert").alias("change"))
    return changes if since is None else changes.filter(F.col("as_of") > ntz_literal(since))


def publish_changes(wh: Warehouse) -> None:
    """Write the full changed rows of every run that the feed does not hold yet.

    Call it after each refresh.  An entry of the feed's log names the folders
    of one publication, so readers see it whole or not at all, and what was
    published before is never touched.
    """
    log, run = RunLog(wh.spark, join(wh.store.root, "_feed")), wh.store.last_run()
    entries = log.entries()
    done = max((e["seq"] for e in entries), default=0)
    if run is None or run["seq"] <= done:
        return
    since = next((r["as_of"] for r in wh.store.runs() if r["seq"] == done), None)
    folder = join(wh.store.root, "feed", f"{run['seq']:08d}-{uuid.uuid4().hex[:8]}")
    for name, (_, key) in HISTORIES.items():
        history_changes(wh.store.read_parts(run["tables"][name]), key, since).write.parquet(join(folder, name))
    fact_changes(wh.store.read_parts(run["tables"][FACT]), since).write.parquet(join(folder, FACT))
    log.append(f"{run['seq']:08d}", {"seq": run["seq"], "folder": folder})


def published_changes(wh: Warehouse, name: str) -> DataFrame:
    """All published changes of one table: its full rows with ``as_of`` and ``change``."""
    folders = [join(e["folder"], name) for e in RunLog(wh.spark, join(wh.store.root, "_feed")).entries()]
    if not folders:
        raise LookupError("no changes have been published")
    return wh.spark.read.parquet(*folders)


def apply_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The table that a copy holds after applying ``changes``: each row as its last change left it."""
    rest = [c for c in changes.columns if c not in (*keys, "as_of", "change")]
    last = changes.groupBy(*keys).agg(F.max_by(F.struct(*rest), "as_of").alias("_row"))
    return last.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def warehouse_change_feed(spark: SparkSession, base: str) -> DataFrame:
    """Which rows of the histories and the fact each daily refresh added or changed."""
    wh = built_warehouse(spark, base)
    publish_changes(wh)
    keys = {name: (key, F.col("valid_from")) for name, (_, key) in HISTORIES.items()}
    keys[FACT] = ("transaction_id", F.lit(None).cast("timestamp_ntz"))
    feed = None
    for name, (key, valid_from) in keys.items():
        rows = published_changes(wh, name).select(
            "as_of", F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            valid_from.alias("valid_from"), "change")
        feed = rows if feed is None else feed.unionByName(rows)
    return feed
