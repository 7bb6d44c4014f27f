"""Constraint, key and reference checks over the source extracts, and id assignment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators import cdc, constraints
from changeyard.plans.common import decoded_messages
from changeyard.schemas import BY_EXTRACT, CUSTOMERS, FOREIGN_KEYS, TOPIC_PREFIX, UNIQUE_COLUMNS
from changeyard.session import join, new_workspace
from changeyard.sources import tables

EXTRACTS = ["bank_customers", "bank_accounts", "bank_txns"]

# Checked with DuckDB over the same tables in the tests.
ROW_VIOLATIONS_SQL = """
SELECT table_name, id, rule FROM (
  SELECT 'bank_customers' AS table_name, id, unnest([
      CASE WHEN first_name IS NULL THEN 'not_null:first_name' END,
      CASE WHEN last_name IS NULL THEN 'not_null:last_name' END,
      CASE WHEN email IS NULL THEN 'not_null:email' END,
      CASE WHEN length(first_name) > 100 THEN 'length:first_name' END,
      CASE WHEN length(last_name) > 100 THEN 'length:last_name' END,
      CASE WHEN length(email) > 255 THEN 'length:email' END]) AS rule
  FROM bank_customers
  UNION ALL
  SELECT 'bank_accounts', id, unnest([
      CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
      CASE WHEN account_type IS NULL THEN 'not_null:account_type' END,
      CASE WHEN balance IS NULL THEN 'not_null:balance' END,
      CASE WHEN currency IS NULL THEN 'not_null:currency' END,
      CASE WHEN length(account_type) > 50 THEN 'length:account_type' END,
      CASE WHEN length(currency) > 3 THEN 'length:currency' END,
      CASE WHEN balance < 0 THEN 'check:balance' END])
  FROM bank_accounts
  UNION ALL
  SELECT 'bank_txns', id, unnest([
      CASE WHEN account_id IS NULL THEN 'not_null:account_id' END,
      CASE WHEN txn_type IS NULL THEN 'not_null:txn_type' END,
      CASE WHEN amount IS NULL THEN 'not_null:amount' END,
      CASE WHEN status IS NULL THEN 'not_null:status' END,
      CASE WHEN length(txn_type) > 50 THEN 'length:txn_type' END,
      CASE WHEN length(status) > 20 THEN 'length:status' END,
      CASE WHEN amount <= 0 THEN 'check:amount' END])
  FROM bank_txns
) WHERE rule IS NOT NULL
"""

DUPLICATE_KEYS_SQL = """
SELECT table_name, key_column, key_value, occurrences FROM (
  SELECT 'bank_customers' AS table_name, 'id' AS key_column, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
  FROM bank_customers WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'bank_customers', 'email', email, count(*) FROM bank_customers WHERE email IS NOT NULL GROUP BY email
  UNION ALL
  SELECT 'bank_accounts', 'id', CAST(id AS VARCHAR), count(*) FROM bank_accounts WHERE id IS NOT NULL GROUP BY id
  UNION ALL
  SELECT 'bank_txns', 'id', CAST(id AS VARCHAR), count(*) FROM bank_txns WHERE id IS NOT NULL GROUP BY id
) WHERE occurrences > 1
"""

FK_ORPHANS_SQL = """
SELECT 'bank_accounts' AS child_table, a.id AS child_id, 'customer_id' AS fk_column, a.customer_id AS fk_value
FROM bank_accounts a WHERE a.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.id = a.customer_id)
UNION ALL
SELECT 'bank_txns', t.id, 'account_id', t.account_id
FROM bank_txns t WHERE t.account_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bank_accounts a WHERE a.id = t.account_id)
"""


CASCADE_DELETE_SQL = """
WITH gone_customers AS (SELECT DISTINCT id FROM bank_customers WHERE id % 10 = 0),
     gone_accounts AS (SELECT DISTINCT id FROM bank_accounts WHERE customer_id IN (SELECT id FROM gone_customers))
SELECT 'customers' AS table_name, id FROM bank_customers WHERE id IN (SELECT id FROM gone_customers)
UNION ALL
SELECT 'accounts', id FROM bank_accounts WHERE customer_id IN (SELECT id FROM gone_customers)
UNION ALL
SELECT 'transactions', id FROM bank_txns WHERE account_id IN (SELECT id FROM gone_accounts)
"""

SOURCE_QUALITY_SQL = """
WITH violations AS (""" + ROW_VIOLATIONS_SQL + """),
     duplicates AS (""" + DUPLICATE_KEYS_SQL + """),
     orphans AS (""" + FK_ORPHANS_SQL + """)
SELECT table_name, rule, count(*) AS breaches FROM violations GROUP BY table_name, rule
UNION ALL
SELECT table_name, 'duplicate:' || key_column, sum(occurrences) FROM duplicates GROUP BY table_name, key_column
UNION ALL
SELECT child_table, 'orphan:' || fk_column, count(*) FROM orphans GROUP BY child_table, fk_column
"""


def _extracts(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, base, name) for name in EXTRACTS}


def violations_of(extracts: dict[str, DataFrame]) -> DataFrame:
    """Row-rule breaches of all extracts."""
    return reduce(DataFrame.unionByName,
                  [constraints.violations(df, BY_EXTRACT[name], name) for name, df in extracts.items()])


def duplicates_of(extracts: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys and unique columns of all extracts."""
    parts = []
    for name, df in extracts.items():
        cols = ["id"] + [c for t, c in UNIQUE_COLUMNS if t == name]
        parts.append(constraints.duplicate_keys(df, name, cols))
    return reduce(DataFrame.unionByName, parts)


def orphans_of(extracts: dict[str, DataFrame]) -> DataFrame:
    """Reference breaches between the extracts."""
    return reduce(DataFrame.unionByName,
                  [constraints.orphans(extracts[child], child, fk, extracts[parent], pk)
                   for child, fk, parent, pk in FOREIGN_KEYS])


def row_violations(spark: SparkSession, base: str) -> DataFrame:
    """Breaches of NOT NULL, length and CHECK rules in the source extracts."""
    return violations_of(_extracts(spark, base))


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Primary-key values and emails that occur more than once."""
    return duplicates_of(_extracts(spark, base))


def fk_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Accounts without their customer and transactions without their account."""
    return orphans_of(_extracts(spark, base))


def quality_report(extracts: dict[str, DataFrame]) -> DataFrame:
    """Breach counts per table and rule: constraint rules, duplicates (rows affected) and orphans."""
    v = violations_of(extracts).groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("breaches"))
    d = duplicates_of(extracts).groupBy("table_name", F.concat(F.lit("duplicate:"), "key_column").alias("rule")) \
        .agg(F.sum("occurrences").alias("breaches"))
    o = orphans_of(extracts).groupBy(F.col("child_table").alias("table_name"),
                                     F.concat(F.lit("orphan:"), "fk_column").alias("rule")) \
        .agg(F.count(F.lit(1)).alias("breaches"))
    return v.unionByName(d).unionByName(o)


def source_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per source table and broken rule with the number of breaching rows."""
    return quality_report(_extracts(spark, base))


def cascade_delete(spark: SparkSession, base: str, every: int = 10) -> DataFrame:
    """Delete customers with ``id % every == 0`` and everything that references them.

    The remaining rows of the three tables are written back; the removed rows
    are returned as (table_name, id).
    """
    ex = _extracts(spark, base)
    chosen = ex["bank_customers"].filter(F.col("id") % every == 0)
    removed, customers, accounts, txns = constraints.cascade_delete(
        ex["bank_customers"], ex["bank_accounts"], ex["bank_txns"], chosen)
    out = new_workspace(spark, "cascade")
    for name, df in (("bank_customers", customers), ("bank_accounts", accounts), ("bank_txns", txns)):
        df.write.mode("overwrite").parquet(join(out, f"{name}.parquet"))
    return removed


def assign_customer_ids(spark: SparkSession, base: str) -> DataFrame:
    """Ids after the current maximum for customers inserted through the change log, in commit order."""
    decoded = decoded_messages(spark, base)
    inserts = (cdc.drop_empty_images(decoded)
               .filter((F.col("topic") == F.lit(TOPIC_PREFIX + CUSTOMERS.name)) & (F.col("op") == "c"))
               .select(F.col("after_id").alias("source_id"), cdc.log_position(decoded).alias("_lsn"), "offset"))
    start = tables.read_table(spark, base, "bank_customers").agg(F.max("id")).first()[0] or 0
    return constraints.assign_ids(inserts, ["_lsn", "offset"], int(start)).select("source_id", "_lsn", "new_id")
