"""Profiles of the change stream: hot keys, distinct changed keys and per-key version spans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.functions.time import millis_to_utc
from changeyard.operators.windows import HOT_KEY_ROWS, lead_by_key


def hot_keys(keyed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Keys whose messages exceed ``threshold`` of their table's keyed messages.

    Counting per key is a partial (map-side) aggregation, so a hot key is
    pre-counted in every task before the shuffle.  Per-table totals come from
    the per-key counts: one row per table, bounded by the capture settings.
    """
    per_key = (keyed.filter(F.col("id").isNotNull())
               .groupBy("table_name", "id").agg(F.count(F.lit(1)).alias("messages")))
    totals = per_key.groupBy("table_name").agg(F.sum("messages").alias("_total"))
    return (per_key.join(F.broadcast(totals), "table_name")
            .filter(F.col("messages") > F.lit(threshold) * F.col("_total"))
            .select("table_name", "id", "messages", (F.col("messages") / F.col("_total")).alias("share")))


def distinct_changed_keys(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per table and UTC commit day.

    Sketches merge map-side, so memory per group is fixed whatever the
    group's size.
    """
    day = millis_to_utc(F.col("ts_ms")).cast("date")
    return (keyed.filter(F.col("id").isNotNull()).withColumn("day", day).filter(F.col("day").isNotNull())
            .groupBy("table_name", "day")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("changed_keys")))


def next_event_validity(events: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Each image valid from its commit time until the next event (image or delete) of its key."""
    with_next = lead_by_key(events, ["table_name", "id"], ["_lsn"], "valid_from", "valid_to", hot_rows)
    return with_next.filter(F.col("has_image")).select("table_name", "id", "_lsn", "op", "valid_from", "valid_to")


def arrival_lag(keyed: DataFrame) -> DataFrame:
    """Per table and UTC commit day: how long after the commit messages reached the broker.

    Lag is broker time minus source commit time, in seconds; percentiles are
    approximate (mergeable sketches), so a hot day stays one row per task
    before the shuffle.
    """
    lag = (F.unix_micros(F.col("timestamp")) - F.col("ts_ms") * F.lit(1000)) / F.lit(1e6)
    day = millis_to_utc(F.col("ts_ms")).cast("date")
    return (keyed.filter(F.col("ts_ms").isNotNull()).select("table_name", day.alias("day"), lag.alias("lag"))
            .groupBy("table_name", "day")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.percentile_approx("lag", 0.5, 10000).alias("p50_sec"),
                 F.percentile_approx("lag", 0.95, 10000).alias("p95_sec"),
                 F.max("lag").alias("max_sec"),
                 F.count_if(F.col("lag") > 3600).alias("over_1h")))
