"""Jobs over the warehouse built by the daily refresh: histories, fact, marts and their audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeyard.functions.time import as_datetime, daily_runs, instant_literal, ntz_literal, utc_wall_time
from changeyard.operators import facts, marts, scd2
from changeyard.operators.audits import history_checks as check_history
from changeyard.operators.cdc import delivered_messages, split_malformed
from changeyard.plans.common import FIRST_RUN, LAST_RUN, captured_names
from changeyard.plans.warehouse import WAREHOUSE_TABLES, built_warehouse, open_warehouse
from changeyard.schemas import SPECS
from changeyard.session import join, new_workspace
from changeyard.sources import tables as source_tables
from changeyard.sources.publish import publish_table
from changeyard.sources.store import TableStore, typed_stats

MIDPOINT = dt.datetime(2025, 3, 1)


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Customer SCD2 history after every daily run of the capture window."""
    return built_warehouse(spark, base).table("customer_history")


def account_history(spark: SparkSession, base: str) -> DataFrame:
    """Account SCD2 history after every daily run; a currency change alone opens nothing."""
    return built_warehouse(spark, base).table("account_history")


def scd2_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """History rows of every captured table that has check columns, in one generic shape."""
    settings = source_tables.capture_settings(spark, base)
    wh = built_warehouse(spark, base)
    parts = []
    for s in settings:
        if not s.get("captured") or not s.get("check_columns"):
            continue
        name = {"customers": "customer_history", "accounts": "account_history"}.get(s["table_name"])
        if name is None:
            raise LookupError(f"no history is kept for captured table {s['table_name']!r}")
        key = SPECS[s["table_name"]].staged_key
        parts.append(wh.table(name).select(F.lit(s["table_name"]).alias("table_name"),
                                           F.col(key).alias("key_value"), "valid_from", "valid_to", "updated_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def account_mart(spark: SparkSession, base: str) -> DataFrame:
    """The account mart as replaced by the last run."""
    return built_warehouse(spark, base).table("account_mart")


def customer_mart(spark: SparkSession, base: str) -> DataFrame:
    """The customer mart as replaced by the last run."""
    return built_warehouse(spark, base).table("customer_mart")


def customer_mart_inverted(spark: SparkSession, base: str) -> DataFrame:
    """The customer mart with the inverted current flag (closed versions flagged), for comparing with marts built that way."""
    return marts.customer_mart(built_warehouse(spark, base).table("customer_history"), invert_current=True)


def fact_incremental(spark: SparkSession, base: str) -> DataFrame:
    """The transaction fact after the last incremental run."""
    return built_warehouse(spark, base).table("transaction_fact")


def high_water_mark(spark: SparkSession, base: str, through=MIDPOINT) -> DataFrame:
    """Latest transaction time in the fact after the runs through ``through``."""
    wh = built_warehouse(spark, base, last_run=through)
    return facts.high_water_mark(wh.table("transaction_fact", as_of=through))


def incremental_filter(spark: SparkSession, base: str, through=MIDPOINT,
                       as_of=MIDPOINT + dt.timedelta(days=1)) -> DataFrame:
    """Staged transactions the next run would take: strictly newer than the fact's mark."""
    wh = built_warehouse(spark, base, last_run=through)
    count, mark = facts.fact_state(wh.table("transaction_fact", as_of=through))
    taken = facts.newer_than(wh.staged("transactions", as_of), mark, count == 0)
    return taken.select("transaction_id", "transaction_time")


def scd2_changes(spark: SparkSession, base: str, through=MIDPOINT,
                 as_of=MIDPOINT + dt.timedelta(days=1)) -> DataFrame:
    """Each staged account labelled new, changed or unchanged against its open version."""
    wh = built_warehouse(spark, base, last_run=through)
    labeled = scd2.detect_changes(wh.table("account_history", as_of=through), wh.staged("accounts", as_of),
                                  "account_id", wh.checks["accounts"])
    return labeled.select("account_id", "change")


def history_as_of(spark: SparkSession, base: str, instant=dt.datetime(2025, 3, 15, 12)) -> DataFrame:
    """The account version in force at ``instant``."""
    history = built_warehouse(spark, base).table("account_history")
    return scd2.history_as_of(history, instant,
                              ["account_id", "customer_id", "account_type", "balance", "currency"])


def history_checks(spark: SparkSession, base: str) -> DataFrame:
    """Type-2 laws of both histories: one open row per key, no overlaps, gaps or empty periods."""
    wh = built_warehouse(spark, base)
    return check_history(wh.table("customer_history"), "customer_id", "customer_history").unionByName(
        check_history(wh.table("account_history"), "account_id", "account_history"))


def fact_full_rebuild(spark: SparkSession, base: str, as_of=LAST_RUN) -> DataFrame:
    """The fact rebuilt from scratch at ``as_of``, replacing any previous fact."""
    wh = open_warehouse(spark, base)
    fact = facts.enrich_transactions(wh.staged("transactions", as_of), wh.staged("accounts", as_of), as_of)
    store = TableStore(spark, join(wh.store.root, "rebuild"))
    last = store.last_run()
    seq = (last["seq"] + 1) if last else 1
    path = store.write("transaction_fact", fact.select(*facts.FACT_COLUMNS), seq)
    store.log_run(seq, as_datetime(as_of), {"transaction_fact": path}, {})
    return store.current("transaction_fact")


def fact_staging_drift(spark: SparkSession, base: str) -> DataFrame:
    """Transactions the incremental fact misses or holds with another status or customer."""
    incremental = fact_incremental(spark, base).select(
        "transaction_id", F.col("status").alias("_fs"), F.col("customer_id").alias("_fc"), F.lit(True).alias("_in"))
    rebuild = fact_full_rebuild(spark, base)
    joined = rebuild.join(incremental, "transaction_id", "left")
    issues = F.array_compact(F.array(
        F.when(F.col("_in").isNull(), F.lit("missing")),
        F.when(F.col("_in") & ~F.col("status").eqNullSafe(F.col("_fs")), F.lit("status")),
        F.when(F.col("_in") & ~F.col("customer_id").eqNullSafe(F.col("_fc")), F.lit("customer")),
    ))
    return joined.select("transaction_id", F.explode(issues).alias("issue"))


def fact_with_owner_at_time(spark: SparkSession, base: str, as_of=LAST_RUN) -> DataFrame:
    """The customer owning each transaction's account at the transaction's time.

    A transaction before every version takes the account's first version.
    """
    wh = built_warehouse(spark, base)
    txns = wh.staged("transactions", as_of).select("transaction_id", "account_id", "transaction_time")
    return scd2.value_at_time(wh.table("account_history"), txns, "account_id", "account_id", "transaction_time",
                              "customer_id", "owner_customer_id")


def late_rows_report(spark: SparkSession, base: str, as_of=LAST_RUN) -> DataFrame:
    """Why each transaction is missing from, or stale in, the incremental fact.

    The run that first staged a transaction follows from its earliest
    version's broker time; the run log gives the fact's mark just before that
    run (one row per run, so it is broadcast).
    """
    wh = built_warehouse(spark, base)
    runs = wh.store.runs()
    run_marks = typed_stats(spark, runs, [("transaction_fact_mark_before", "timestamp_ntz")]) \
        .select(F.col("as_of").alias("_run"), F.col("transaction_fact_mark_before").alias("mark"))
    first_run = as_datetime(runs[0]["as_of"])
    arrival = (wh.inputs["transactions"].groupBy(F.col("id").cast("string").alias("transaction_id"))
               .agg(F.min(F.coalesce(utc_wall_time(F.col("_ts")), ntz_literal(first_run - dt.timedelta(days=1))))
                    .alias("_arrived")))
    run_of = F.greatest(ntz_literal(first_run),
                        F.date_trunc("DAY", F.col("_arrived")).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY"))
    final = wh.staged("transactions", as_of)
    fact = wh.table("transaction_fact").select(
        "transaction_id", *[F.col(c).alias(f"_f_{c}") for c in ("status", "amount", "account_id",
                                                                 "related_account_id")], F.lit(True).alias("_in"))
    rows = (final.join(arrival, "transaction_id", "left")
            .withColumn("_run", run_of)
            .join(F.broadcast(run_marks), "_run", "left")
            .join(fact, "transaction_id", "left"))
    stale = ~(F.col("status").eqNullSafe(F.col("_f_status")) & F.col("amount").eqNullSafe(F.col("_f_amount"))
              & F.col("account_id").eqNullSafe(F.col("_f_account_id"))
              & F.col("related_account_id").eqNullSafe(F.col("_f_related_account_id")))
    reason = (F.when(F.col("_in").isNull() & F.col("transaction_time").isNull(), F.lit("null_time"))
              .when(F.col("_in").isNull() & (F.col("transaction_time") == F.col("mark")), F.lit("tie"))
              .when(F.col("_in").isNull(), F.lit("late"))
              .when(stale, F.lit("stale")))
    return rows.select("transaction_id", reason.alias("reason"), "transaction_time", "mark") \
        .filter(F.col("reason").isNotNull())


def first_deletes(log: DataFrame, captured: list[str], before) -> DataFrame:
    """When each customer and account was first deleted at the source, by messages that arrived before ``before``.

    Only messages of these two tables are decoded.  Redelivered copies do not change the earliest time.
    """
    names = [name for name in ("customers", "accounts") if name in captured]
    good, _ = split_malformed(delivered_messages(log.filter(F.col("timestamp") < instant_literal(before)), names))
    return (good.filter((F.col("op") == "d") & F.col("before_id").isNotNull())
            .groupBy("table_name", F.col("before_id").cast("string").alias("id"))
            .agg(F.min("timestamp").alias("deleted_at")))


def deleted_but_current(spark: SparkSession, base: str, before=LAST_RUN) -> DataFrame:
    """Customers and accounts deleted at the source that the final marts still show as current."""
    deletes = first_deletes(source_tables.change_log(spark, base), captured_names(spark, base), before)
    wh = built_warehouse(spark, base)
    current = (wh.table("customer_mart").filter("is_current").select(F.lit("customers").alias("table_name"),
                                                                       F.col("customer_id").alias("id"))
               .unionByName(wh.table("account_mart").filter("is_current")
                            .select(F.lit("accounts").alias("table_name"), F.col("account_id").alias("id")))
               .distinct())
    return deletes.join(current, ["table_name", "id"], "left_semi")


REFRESH_STATS = [("customer_history_rows", "bigint"), ("account_history_rows", "bigint"),
                 ("account_history_open", "bigint"), ("transaction_fact_rows", "bigint"),
                 ("transaction_fact_mark", "timestamp_ntz")]


def refresh_series(spark: SparkSession, base: str, fresh: bool = False) -> DataFrame:
    """One row per daily run: history sizes, open accounts, fact size and high-water mark.

    ``fresh=True`` builds a new warehouse instead of continuing the one kept
    for these source tables.
    """
    wh = built_warehouse(spark, base, fresh=fresh)
    runs = [r for r in wh.store.runs() if FIRST_RUN <= r["as_of"] <= LAST_RUN]
    stats = typed_stats(spark, runs, REFRESH_STATS)
    return stats.select("as_of", F.col("customer_history_rows").alias("customer_versions"),
                        F.col("account_history_rows").alias("account_versions"),
                        F.col("account_history_open").alias("open_accounts"),
                        F.col("transaction_fact_rows").alias("fact_rows"),
                        F.col("transaction_fact_mark").alias("fact_mark"))


def warehouse_refresh(spark: SparkSession, base: str,
                      run_times=(FIRST_RUN, FIRST_RUN + dt.timedelta(days=1))) -> DataFrame:
    """Two refreshes of an empty warehouse, then row counts of the five written tables."""
    wh = open_warehouse(spark, base, root=join(new_workspace(spark, "refresh"), "warehouse"))
    for t in run_times:
        wh.refresh(t)
    stats = wh.store.last_run()["stats"]
    rows = [(name, int(stats[f"{name}_rows"])) for name in WAREHOUSE_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def publish_account_mart(spark: SparkSession, base: str) -> DataFrame:
    """Publish the account mart after the 2025-03-01 run, then again after the last run."""
    wh = built_warehouse(spark, base)
    target = join(new_workspace(spark, "published"), "account_mart")
    publish_table(wh.table("account_mart", as_of=MIDPOINT), target)
    return publish_table(wh.table("account_mart"), target)



def history_backfill(spark: SparkSession, base: str, table: str, first_run=FIRST_RUN, last_run=LAST_RUN) -> DataFrame:
    """A table's SCD2 history for every daily run, computed in one pass instead of run by run."""
    wh = open_warehouse(spark, base)
    return scd2.backfill(wh.inputs[table], SPECS[table], wh.checks[table], daily_runs(first_run, last_run))


def account_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The account history of the daily series, rebuilt in one pass (for backfills and audits)."""
    cols = ["account_id", "customer_id", "account_type", "balance", "currency", "created_at", "load_timestamp",
            "valid_from", "valid_to", "scd_id", "updated_at"]
    return history_backfill(spark, base, "accounts").select(*cols)


def customer_history_backfill(spark: SparkSession, base: str) -> DataFrame:
    """The customer history of the daily series, rebuilt in one pass (for backfills and audits)."""
    cols = ["customer_id", "first_name", "last_name", "email", "created_at", "load_timestamp",
            "valid_from", "valid_to", "scd_id", "updated_at"]
    return history_backfill(spark, base, "customers").select(*cols)
