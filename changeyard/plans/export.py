"""Exports of the warehouse for readers outside."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators.pseudonyms import pseudonym
from changeyard.plans.warehouse import built_warehouse
from changeyard.session import join, new_workspace
from changeyard.sources.publish import publish_table

# Exported columns; ids become keys.  Columns added to the warehouse later stay inside until they are named here.
CUSTOMER_COLUMNS = ("created_at", "effective_from", "effective_to", "is_current")
ACCOUNT_COLUMNS = ("account_type", "balance", "currency", "created_at", "effective_from", "effective_to", "is_current")
FACT_COLUMNS = ("amount", "transaction_type", "status", "transaction_time")


def pseudonymised_export(spark: SparkSession, base: str, secret: bytes | None = None, target: str | None = None) -> DataFrame:
    """Export both marts and the fact without names and emails, with ids replaced by pseudonyms that still join.

    Exports with the same ``secret`` join with each other.  Without one, a new
    random secret is used and forgotten.  The tables are published below
    ``target``, by default a new folder; returns the exported fact.
    """
    secret = secrets.token_bytes(32) if secret is None else secret
    target = target or new_workspace(spark, "export")
    warehouse = built_warehouse(spark, base)
    account, customer = pseudonym(F.col("account_id"), "account", secret), pseudonym(F.col("customer_id"), "customer", secret)
    related = pseudonym(F.col("related_account_id"), "account", secret)
    exports = {
        "customer_mart": [customer.alias("customer_key"), *CUSTOMER_COLUMNS],
        "account_mart": [account.alias("account_key"), customer.alias("customer_key"), *ACCOUNT_COLUMNS],
        "transaction_fact": ["transaction_id", account.alias("account_key"), related.alias("related_account_key"),
                             customer.alias("customer_key"), *FACT_COLUMNS]}
    written = {name: publish_table(warehouse.table(name).select(*columns), join(target, name))
               for name, columns in exports.items()}
    return written["transaction_fact"]
