"""Change events: routing, redelivery removal, decoding, rejects and new-row images.

The flow per message is route -> deduplicate -> decode -> split good/bad ->
extract the after-image.  Routing and decoding are narrow (no shuffle);
deduplication shuffles once on the message identity (topic, partition,
offset), which is uniformly spread, so no key can be hot.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.json import decode_body, fitting_value
from changeyard.functions.time import iso_utc_text, parse_iso_utc, utc_date
from changeyard.schemas import TOPIC_PREFIX, TableSpec

MESSAGE_ID = ["topic", "partition", "offset"]


def table_of(topic: Column) -> Column:
    """The table a topic carries: the text after its last '.'."""
    return F.substring_index(topic, ".", -1)


def route(messages: DataFrame, tables: list[str]) -> DataFrame:
    """Keep messages of the given tables and label each with ``table_name``.

    Copies and undecodable values pass unchanged; nothing is deduplicated.
    """
    return (messages.withColumn("table_name", table_of(F.col("topic")))
            .filter(F.col("table_name").isin(list(tables))))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per broker message (topic, partition, offset).

    Redelivered copies are byte-identical, so which copy survives is
    irrelevant.  Applying this to its own output changes nothing.
    """
    return messages.dropDuplicates(MESSAGE_ID)


def decode(messages: DataFrame) -> DataFrame:
    """Add decoding columns to (deduplicated) messages.

    ``reason`` is NULL for messages that decode; otherwise the first of
    null_value, bad_utf8, bad_json and not_object that applies.
    """
    return decode_body(messages, "value")


_observations = itertools.count()


def observe_decoding(decoded: DataFrame) -> DataFrame:
    """Attach decode metrics (messages, rejects) to the plan.

    The metrics node also stops later filters from being pushed into the
    decoding projections, where Catalyst would otherwise inline (and repeat)
    the JSON parse inside every filter condition.
    """
    return decoded.observe(f"decode_{next(_observations)}", F.count(F.lit(1)).alias("messages"),
                           F.count_if(F.col("reason").isNotNull()).alias("rejected"))


def captured_messages(change_log: DataFrame, tables: list[str]) -> DataFrame:
    """Distinct, decoded messages of the captured tables."""
    return observe_decoding(decode(dedup_messages(route(change_log, tables))))


def delivered_messages(change_log: DataFrame, tables: list[str]) -> DataFrame:
    """Decoded messages of the captured tables, redelivered copies included.

    For readers that keep one row per key: copies are equal, so they cannot
    change the result, and no message body is shuffled to remove them.
    """
    return observe_decoding(decode(route(change_log, tables)))


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages that decode, rejects with their reason)."""
    good = decoded.filter(F.col("reason").isNull())
    bad = decoded.filter(F.col("reason").isNotNull())
    return good, bad


def rejects(decoded: DataFrame) -> DataFrame:
    """The rejects table: topic, partition, offset, reason and the unchanged bytes."""
    _, bad = split_malformed(decoded)
    return bad.select("topic", "partition", "offset", "reason", "value")


def reject_counts(rejected: DataFrame) -> DataFrame:
    """Distinct rejected messages per table and reason."""
    return (rejected.withColumn("table_name", table_of(F.col("topic")))
            .groupBy("table_name", "reason")
            .agg(F.count_distinct(*[F.col(c) for c in MESSAGE_ID]).alias("rejected")))


def log_position(df: DataFrame) -> Column:
    """``_lsn``: the source log position, else the broker offset."""
    return F.coalesce(F.col("lsn"), F.col("offset"))


def after_images(decoded: DataFrame) -> DataFrame:
    """One row per decoding message with its operation and after-image facts."""
    good, _ = split_malformed(decoded)
    return good.select("table_name", "partition", "offset", "op", "lsn", "wrapped", "after_id", "empty_after")


def drop_empty_images(decoded: DataFrame) -> DataFrame:
    """Decoding messages whose after-image is a non-empty object; deletes never pass."""
    good, _ = split_malformed(decoded)
    return good.filter(F.col("has_image"))


def image_rows(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed landing rows of one table from its non-empty after-images.

    Declared columns only (ids bigint, money double, text as received), plus
    ``_lsn``, the broker ``timestamp`` as ``_ts`` and the processing ``date``.
    Absent fields and values that do not fit the declared type become NULL.
    """
    images = drop_empty_images(decoded).filter(F.col("table_name") == spec.name)
    fields = [fitting_value(F.col("after"), f"$.{c}", t).alias(c) for c, t in spec.landing]
    return images.select(*fields, log_position(images).alias("_lsn"),
                         F.col("timestamp").alias("_ts"), utc_date(F.col("timestamp")).alias("date"))


def all_image_rows(decoded: DataFrame, specs: list[TableSpec]) -> DataFrame:
    """Typed landing rows of several tables in one pass, with ``table_name``.

    Columns are the union of the tables' declared columns (a column a table
    lacks is NULL), so one projection over the decoded messages serves every
    table and the change log is parsed once.
    """
    columns = {}
    for spec in specs:
        columns.update(dict(spec.landing))
    images = drop_empty_images(decoded).filter(F.col("table_name").isin([s.name for s in specs]))
    fields = [fitting_value(F.col("after"), f"$.{c}", t).alias(c) for c, t in columns.items()]
    return images.select("table_name", *fields, log_position(images).alias("_lsn"),
                         F.col("timestamp").alias("_ts"), utc_date(F.col("timestamp")).alias("date"))


def extract_rows(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a source extract in landing form, ranked before every change (``_lsn`` -1)."""
    cols = []
    for c, t in spec.landing:
        if c == "created_at":
            cols.append(iso_utc_text(F.col(c)).alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return extract.select(*cols, F.lit(-1).cast("bigint").alias("_lsn"),
                          F.lit(None).cast("timestamp").alias("_ts"),
                          F.lit(None).cast("date").alias("date"))


def source_snapshot(extract: DataFrame, spec: TableSpec) -> DataFrame:
    """Initial 'r' events for the rows of an extract, as if read by the connector.

    Each row keeps its full after-image as a variant object with ``_lsn`` -1,
    so staging treats it as the oldest version of its key.
    """
    rows = extract_rows(extract, spec)
    after = F.to_variant_object(F.struct(*[F.col(c) for c in spec.landing_columns]))
    return rows.select(F.lit(spec.name).alias("table_name"), F.col("id"), F.lit("r").alias("op"),
                       F.col("_lsn"), parse_iso_utc(F.col("created_at")).alias("created_at"),
                       after.alias("after"))


def encode_events(extract: DataFrame, spec: TableSpec, op: str = "c", lsn: int = 0,
                  prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Encode rows as JSON change events on ``<prefix><table>``.

    Money stays a JSON number equal to the decimal, ``created_at`` becomes
    ISO-8601 UTC text with microseconds, and NULL fields are written as JSON
    null rather than omitted.  Every event has a value (no tombstones).
    """
    after_fields = []
    for c, t in spec.landing:
        if c == "created_at":
            after_fields.append(iso_utc_text(F.col(c)).alias(c))
        else:
            after_fields.append(F.col(c).alias(c))
    payload = F.struct(
        F.lit(None).cast("string").alias("before"),
        F.struct(*after_fields).alias("after"),
        F.struct(F.lit(spec.name).alias("table"), F.lit(lsn).cast("bigint").alias("lsn")).alias("source"),
        F.lit(op).alias("op"),
    )
    value = F.to_json(F.struct(payload.alias("payload")), {"ignoreNullFields": "false"})
    return extract.select(F.lit(prefix + spec.name).alias("topic"), F.col("id").cast("bigint").alias("id"),
                          F.lit(op).alias("op"), value.alias("value"))


def event_keys(decoded: DataFrame) -> DataFrame:
    """Keyed events of decoding messages: key = after.id for images, before.id for deletes.

    Adds ``id`` (NULL when the message names no key), ``_lsn`` and ``event_time``
    (the source commit time as UTC wall time).
    """
    good, _ = split_malformed(decoded)
    key = F.when(F.col("has_image"), F.col("after_id")).when(F.col("op") == "d", F.col("before_id"))
    return good.select("table_name", "topic", "partition", "offset", "op", "timestamp", "has_image",
                       key.alias("id"), log_position(good).alias("_lsn"), "ts_ms")


def event_time(ts_ms: Column) -> Column:
    """Source commit time (epoch ms) as an instant."""
    return F.timestamp_millis(ts_ms)


__all__ = [
    "route", "dedup_messages", "decode", "captured_messages", "delivered_messages", "split_malformed", "rejects",
    "reject_counts", "after_images", "drop_empty_images", "image_rows", "extract_rows",
    "source_snapshot", "encode_events", "event_keys", "event_time",
]
