"""Live aggregates over the change stream, kept in checkpointed streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeyard.functions.time import parse_iso_utc
from changeyard.operators import cdc
from changeyard.streaming.capture import _trigger, upsert_sink

EVENT_COUNT_KEYS = ["table_name", "op", "window_start"]
LATEST_KEYS = ["table_name", "id"]


def event_counts(decoded: DataFrame, window: str = "1 hour", lateness: str = "24 hours") -> DataFrame:
    """Decoded events per table, operation and tumbling event-time window.

    Event time is the source commit time.  The watermark accepts events up to
    ``lateness`` behind the newest one and lets Spark drop the state of
    windows that can no longer change.
    """
    good, _ = cdc.split_malformed(decoded)
    events = good.select("table_name", "op", cdc.event_time(F.col("ts_ms")).alias("event_time")) \
        .filter(F.col("event_time").isNotNull())
    return (events.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", window), "table_name", "op")
            .agg(F.count(F.lit(1)).alias("events"))
            .select("table_name", "op", F.col("window.start").alias("window_start"), "events"))


def latest_state(decoded: DataFrame) -> DataFrame:
    """The current image per table and id as a streaming aggregation.

    Each group keeps the maximum of (created_at is NULL, created_at, _lsn),
    so a message arriving after a newer version of its key never replaces it
    and the answer does not depend on arrival order.  The aggregation is
    combined map-side within each micro-batch, so a hot key costs one state
    update per batch and task.
    """
    images = cdc.drop_empty_images(decoded)
    rows = images.select(
        "table_name", F.col("after_id").alias("id"), cdc.log_position(images).alias("_lsn"),
        parse_iso_utc(F.try_variant_get(F.col("after"), "$.created_at", "string")).alias("created_at"))
    rank = F.struct(F.col("created_at").isNull().alias("n"), "created_at", "_lsn")
    return (rows.groupBy(*LATEST_KEYS).agg(F.max(rank).alias("_best"))
            .select(*LATEST_KEYS, F.col("_best._lsn").alias("_lsn"), F.col("_best.created_at").alias("created_at")))


def start_upserts(agg: DataFrame, target: str, checkpoint: str, keys: list[str],
                  trigger: dict | None = None) -> StreamingQuery:
    """Run an aggregation in update mode into an idempotent upsert sink."""
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_sink(target, keys)))
    return _trigger(writer, trigger).start()
