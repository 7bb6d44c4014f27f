"""Reports over completed payments: monthly account statements and flows between customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.time import millis_to_utc
from changeyard.operators import restore, scd2
from changeyard.operators.round_trips import round_trips
from changeyard.operators.windows import carry_forward_by_key
from changeyard.plans.common import CAPTURE_START, DEFAULT_AS_OF, decoded_messages
from changeyard.plans.staging import staged
from changeyard.plans.warehouse import built_warehouse
from changeyard.schemas import ACCOUNTS
from changeyard.session import join, new_workspace
from changeyard.sources import tables

ENTRIES = ["deposits", "withdrawals", "transfers_out", "transfers_in"]


def account_entries(txns: DataFrame) -> DataFrame:
    """What each completed transaction with a time adds to which account: account_id, month, entry, amount.

    A transfer is an entry for both of its accounts.
    """
    kind = F.col("transaction_type")
    own = F.when(kind == "DEPOSIT", "deposits").when(kind == "WITHDRAWAL", "withdrawals").when(kind == "TRANSFER", "transfers_out")
    other = F.when((kind == "TRANSFER") & F.col("related_account_id").isNotNull(), "transfers_in")
    both = F.array(F.struct(F.col("account_id").alias("account_id"), own.alias("entry")),
                   F.struct(F.col("related_account_id").alias("account_id"), other.alias("entry")))
    return (txns.filter((F.col("status") == "COMPLETED") & F.col("transaction_time").isNotNull())
            .select(F.trunc("transaction_time", "month").alias("month"), "amount", F.explode(both).alias("_to"))
            .select("_to.account_id", "month", "_to.entry", "amount").filter("entry IS NOT NULL"))


def monthly_totals(entries: DataFrame) -> DataFrame:
    """One row per account and month with the sum of each kind of entry."""
    sums = [F.coalesce(F.sum(F.when(F.col("entry") == e, F.col("amount"))), F.lit(0.0)).alias(e) for e in ENTRIES]
    return entries.groupBy("account_id", "month").agg(*sums)


def month_end_balances(months: DataFrame, changes: DataFrame, accounts: DataFrame, captured_from: dt.date) -> DataFrame:
    """Add ``closing_balance`` to rows of account_id and month.

    It is the balance of the account's last image committed before the month's
    end, in the source's own order, else the one in the extract ``accounts``.
    Balances were captured from ``captured_from`` on, so months that end before
    it have none.  Images shrink to one per account and month before the lookup.
    """
    known = changes.filter("_present AND ts_ms IS NOT NULL").groupBy(
        F.col("id").cast("string").alias("account_id"), F.trunc(millis_to_utc(F.col("ts_ms")), "month").alias("month"))
    known = known.agg(F.max_by(F.struct("balance"), F.struct("ts_ms", "_lsn")).alias("_image"))
    rows = months.withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    # Images of a month come before its statement.
    rows = rows.withColumn("_place", F.col("_asked").isNotNull())
    found = carry_forward_by_key(rows, ["account_id"], ["month", "_place"], "_image", "_last").filter("_asked")
    first = accounts.select(F.col("id").cast("string").alias("account_id"), F.col("balance").cast("double").alias("_first"))
    balance = F.when(F.col("_last").isNotNull(), F.col("_last.balance")).otherwise(F.col("_first"))
    captured = F.add_months("month", 1) >= F.lit(captured_from)
    return found.join(first, "account_id", "left").select(*months.columns, F.when(captured, balance).alias("closing_balance"))


def monthly_statements(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per account and month: completed deposits, withdrawals, transfers out and in, and the balance at month end."""
    totals = monthly_totals(account_entries(staged(spark, base, "transactions", as_of)))
    return month_end_balances(totals, restore.row_changes(decoded_messages(spark, base), [ACCOUNTS]), tables.extract(spark, base, ACCOUNTS),
                              CAPTURE_START.date())


def transfer_flows(transfers: DataFrame, history: DataFrame) -> DataFrame:
    """Transfers between customers, by the owners of both accounts at the time of each transfer."""
    owned = scd2.value_at_time(history, transfers, "account_id", "account_id", "transaction_time", "customer_id", "from_customer_id")
    owned = scd2.value_at_time(history, owned, "account_id", "related_account_id", "transaction_time", "customer_id",
                               "to_customer_id")
    return owned.groupBy("from_customer_id", "to_customer_id").agg(
        F.count(F.lit(1)).alias("transfers"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.min("transaction_time").alias("first_time"), F.max("transaction_time").alias("last_time"))


def customer_transfer_flows(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Who pays whom: number, amount and first and last time of completed transfers between customers."""
    wh = built_warehouse(spark, base)
    transfers = wh.staged("transactions", as_of).filter(
        "transaction_type = 'TRANSFER' AND status = 'COMPLETED' AND related_account_id IS NOT NULL")
    # The lookups of both owners read the transfers several times, so they are staged once and stored.
    path = join(new_workspace(spark, "flows"), "transfers")
    transfers.select("account_id", "related_account_id", "transaction_time", "amount").write.parquet(path)
    return transfer_flows(spark.read.parquet(path), wh.table("account_history"))


def round_trip_transfers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Completed transfers that bring money back to where it left within 30 days, a sign of laundering."""
    txns = staged(spark, base, "transactions", as_of)
    return round_trips(txns.filter("transaction_type = 'TRANSFER' AND status = 'COMPLETED'"))
