"""The incremental transaction fact: high-water mark, filter, enrichment and keyed upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.functions.time import ntz_literal

FACT_COLUMNS = ["transaction_id", "account_id", "customer_id", "amount", "related_account_id", "status",
                "transaction_type", "transaction_time", "load_timestamp"]

# So many keys may be sent to every task to look them up in a fact.
SENT_KEYS = 500_000


def fact_state(fact: DataFrame | None, time_col: str = "transaction_time") -> tuple[int, dt.datetime | None]:
    """(row count, greatest non-null time) of a fact table; (0, None) when it is absent.

    One aggregation returns two scalars to the driver.
    """
    if fact is None:
        return 0, None
    row = fact.agg(F.count(F.lit(1)).alias("n"), F.max(time_col).alias("mark")).first()
    return int(row["n"]), row["mark"]


def high_water_mark(fact: DataFrame | None, time_col: str = "transaction_time") -> DataFrame:
    """One row: the latest non-null time in the fact, NULL when it is absent or empty."""
    if fact is None:
        raise ValueError("high_water_mark needs a fact table; use fact_state for an absent one")
    return fact.agg(F.max(time_col).cast("timestamp_ntz").alias("high_water_mark"))


def newer_than(src: DataFrame, mark: dt.datetime | None, first_run: bool,
               time_col: str = "transaction_time") -> DataFrame:
    """Rows strictly newer than the mark; every row on a first run.

    Equal, earlier and NULL times never pass once a fact exists, so such rows
    are lost for the incremental path (a full rebuild recovers them).
    """
    if first_run:
        return src
    if mark is None:
        return src.filter(F.lit(False))
    return src.filter(F.col(time_col) > ntz_literal(mark))


def enrich_transactions(txns: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """Left-join staged transactions to current staged accounts for ``customer_id``.

    No transaction is dropped; a missing account leaves ``customer_id`` NULL.
    Columns of ``txns`` starting with ``_`` are carried along.
    The accounts side is not forced to broadcast because it grows with the
    data; Spark broadcasts it when its measured size allows, and adaptive
    execution splits a hot account's partition otherwise.
    """
    owners = accounts.select("account_id", "customer_id")
    joined = txns.drop("load_timestamp").join(owners, "account_id", "left")
    return joined.select(
        "transaction_id", "account_id", "customer_id", "amount", "related_account_id", "status",
        "transaction_type", "transaction_time", ntz_literal(as_of).alias("load_timestamp"),
        *[c for c in txns.columns if c.startswith("_")])


def upsert(target: DataFrame | None, delta: DataFrame, key: str | list[str]) -> DataFrame:
    """Replace target rows whose key is in ``delta`` and insert the rest of ``delta``."""
    if target is None:
        return delta
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys), keys, "left_anti")
    return kept.unionByName(delta.select(*target.columns))


def mark_replacements(delta: DataFrame, target: DataFrame | None, key: str, seq: int, maybe: Column | None = None) -> DataFrame:
    """Rows that run ``seq`` adds, with ``_seq`` and whether each ``_replaces`` one that ``target`` holds.

    ``maybe`` may tell which rows the target can hold at all.  Only their keys are
    looked up, and while they are few the target is not shuffled.
    """
    delta = delta.withColumns({"_seq": F.lit(seq).cast("long"), "_replaces": F.lit(False)})
    if target is None:
        return delta
    asked = delta if maybe is None else delta.filter(maybe)
    n = asked.count()
    if not n:
        return delta
    sized = F.broadcast if n <= SENT_KEYS else lambda keys: keys
    held = target.select(key).join(sized(asked.select(key)), key, "left_semi").distinct().withColumn("_held", F.lit(True))
    marked = asked.join(sized(held), key, "left").withColumn("_replaces", F.col("_held").isNotNull()).select(*delta.columns)
    return marked if maybe is None else marked.unionByName(delta.filter(~maybe))


def live_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows of all runs without those that a later run replaced."""
    last = rows.filter("_replaces").groupBy(F.col(key).alias("_key")).agg(F.max("_seq").alias("_last"))
    return rows.join(last, (F.col(key) == F.col("_key")) & (F.col("_seq") < F.col("_last")), "left_anti").drop("_seq", "_replaces")


def fact_step(fact: DataFrame | None, txns: DataFrame, accounts: DataFrame, as_of) -> DataFrame:
    """One incremental run: filter by high-water mark, enrich, upsert by transaction id.

    An absent or empty fact counts as a first run and takes every row.
    """
    count, mark = fact_state(fact)
    first_run = count == 0
    delta = enrich_transactions(newer_than(txns, mark, first_run), accounts, as_of)
    return delta if first_run else upsert(fact, delta, "transaction_id")
