"""Jobs over the staged (current, typed) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.functions.time import as_datetime
from changeyard.operators import facts, staging
from changeyard.plans.common import DEFAULT_AS_OF, spec, versions
from changeyard.session import join, new_workspace
from changeyard.sources.store import TableStore


def staged(spark: SparkSession, base: str, table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One table staged as of ``as_of`` from its extract and captured changes."""
    s = spec(table)
    return staging.stage(versions(spark, base, s, as_of), s, as_of)


def stage_customers(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current customers as of ``as_of``: extract and captured changes, latest per id."""
    return staged(spark, base, "customers", as_of)


def stage_accounts(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current accounts as of ``as_of``."""
    return staged(spark, base, "accounts", as_of)


def stage_transactions(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Current transactions as of ``as_of``."""
    return staged(spark, base, "transactions", as_of)


def fact_enrich(spark: SparkSession, base: str, as_of="2025-03-01") -> DataFrame:
    """Every staged transaction with the owning customer of its current account."""
    txns = staged(spark, base, "transactions", as_of)
    accounts = staged(spark, base, "accounts", as_of)
    return facts.enrich_transactions(txns, accounts, as_of)


def transaction_owner(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which customer made each transaction, from current staged transactions and accounts."""
    txns = staged(spark, base, "transactions", as_of)
    accounts = staged(spark, base, "accounts", as_of)
    return txns.join(accounts.select("account_id", "customer_id"), "account_id", "left") \
        .select("transaction_id", "account_id", "customer_id")


def transfer_counterparty_orphans(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Transfers without a valid counterparty, and non-transfers that name one.

    The unknown-account test is a left anti join on ``related_account_id``;
    the other three issues are row-local.
    """
    txns = staged(spark, base, "transactions", as_of)
    accounts = staged(spark, base, "accounts", as_of).select(F.col("account_id").alias("related_account_id"))
    related = F.col("related_account_id")
    is_transfer = F.col("transaction_type") == "TRANSFER"
    local = txns.select("transaction_id", F.explode(F.array_compact(F.array(
        F.when(is_transfer & related.isNull(), F.lit("missing_counterparty")),
        F.when(related.isNotNull() & (related == F.col("account_id")), F.lit("self_transfer")),
        F.when(~is_transfer & related.isNotNull(), F.lit("unexpected_counterparty")),
    ))).alias("issue"))
    unknown = (txns.filter(related.isNotNull()).join(accounts, "related_account_id", "left_anti")
               .select("transaction_id", F.lit("unknown_account").alias("issue")))
    return local.unionByName(unknown)


def keyed_upsert(spark: SparkSession, base: str, target_as_of="2025-03-01", delta_as_of=DEFAULT_AS_OF) -> DataFrame:
    """Upsert later staged transactions into a table of earlier ones by transaction id.

    The target is written first; the delta holds the later rows that are new
    or whose status changed.  The upsert writes a new version of the target in
    which delta rows replace their keys and every untouched row is kept.
    """
    store = TableStore(spark, join(new_workspace(spark, "upsert"), "target"))
    cols = ["transaction_id", "status", "transaction_time", "load_timestamp"]
    first = store.write("transactions", staged(spark, base, "transactions", target_as_of).select(*cols), 1)
    store.log_run(1, as_datetime(target_as_of), {"transactions": first}, {})
    target = store.current("transactions")
    later = staged(spark, base, "transactions", delta_as_of).select(*cols)
    known = target.select("transaction_id", F.col("status").alias("_old"), F.lit(True).alias("_known"))
    delta = (later.join(known, "transaction_id", "left")
             .filter(F.col("_known").isNull() | ~F.col("status").eqNullSafe(F.col("_old")))
             .select(*cols))
    path = store.write("transactions", facts.upsert(target, delta, "transaction_id"), 2)
    store.log_run(2, as_datetime(delta_as_of), {"transactions": path}, {})
    return store.current("transactions")
