"""Source-database rules checked over whole tables.

The source enforces NOT NULL, VARCHAR lengths, CHECKs, keys and references
row by row at insert time.  Here each rule is a column expression or a join
evaluated in one distributed pass, so dirty extracts can be measured instead
of rejected.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.functions.time import ntz_literal, parse_iso_utc
from changeyard.schemas import TableSpec
from changeyard.session import new_workspace

_COMPARE = {">=": lambda c, b: c >= b, ">": lambda c, b: c > b, "<=": lambda c, b: c <= b, "<": lambda c, b: c < b}


def violations(df: DataFrame, spec: TableSpec, table_name: str, id_col: str = "id") -> DataFrame:
    """One row per breach per input row: (table_name, id, rule).

    Rules are 'not_null:<col>', 'length:<col>' (Unicode characters) and
    'check:<col>'.  A NULL passes length and value checks.  All rules of a
    row are evaluated together and exploded, so the table is read once.
    """
    flags = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in spec.not_null]
    flags += [F.when(F.length(F.col(c)) > n, F.lit(f"length:{c}")) for c, n in spec.max_length.items()]
    flags += [F.when(F.col(c).isNotNull() & ~_COMPARE[op](F.col(c), F.lit(bound)), F.lit(f"check:{c}"))
              for c, (op, bound) in spec.checks.items()]
    return df.select(F.lit(table_name).alias("table_name"), F.col(id_col).cast("bigint").alias("id"),
                     F.explode(F.array_compact(F.array(*flags))).alias("rule"))


def duplicate_keys(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Values of each column that occur more than once: (table_name, key_column, key_value, occurrences).

    Values compare exactly and NULL is never a duplicate.  Counting is a
    map-side combined aggregation, so a heavily repeated value stays cheap.
    """
    parts = []
    for c in columns:
        parts.append(df.filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("occurrences")).filter(F.col("occurrences") > 1)
                     .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("key_column"),
                             "key_value", "occurrences"))
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, child_table: str, fk: str, parent: DataFrame, pk: str,
            child_id: str = "id") -> DataFrame:
    """Child rows whose non-null reference has no parent: (child_table, child_id, fk_column, fk_value).

    A left anti join; adaptive execution splits a hot reference value on the
    child side, and the parent side is reduced to its distinct keys first.
    """
    keys = parent.select(F.col(pk).alias("_pk")).filter(F.col("_pk").isNotNull()).distinct()
    missing = child.filter(F.col(fk).isNotNull()).join(keys, F.col(fk) == F.col("_pk"), "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.col(child_id).cast("bigint").alias("child_id"),
                          F.lit(fk).alias("fk_column"), F.col(fk).cast("bigint").alias("fk_value"))


def cascade_delete(customers: DataFrame, accounts: DataFrame, txns: DataFrame,
                   deleted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Delete customers and, level by level, the accounts and transactions referencing them.

    ``deleted`` holds the customer rows to delete.  Returns the removed rows
    as (table_name, id) - one per removed input row - and the remaining
    customers, accounts and transactions.  Semi joins find the children and
    anti joins drop them; deleted keys are de-duplicated before each join.
    """
    gone_customers = deleted.select(F.col("id").alias("customer_id")).distinct()
    removed_accounts = accounts.join(gone_customers, "customer_id", "left_semi")
    gone_accounts = removed_accounts.select(F.col("id").alias("account_id")).distinct()
    removed_txns = txns.join(gone_accounts, "account_id", "left_semi")
    removed_customers = customers.join(gone_customers.withColumnRenamed("customer_id", "id"), "id", "left_semi")
    removed = (removed_customers.select(F.lit("customers").alias("table_name"), "id")
               .unionByName(removed_accounts.select(F.lit("accounts").alias("table_name"), "id"))
               .unionByName(removed_txns.select(F.lit("transactions").alias("table_name"), "id")))
    remaining_customers = customers.join(gone_customers.withColumnRenamed("customer_id", "id"), "id", "left_anti")
    remaining_accounts = accounts.join(gone_customers, "customer_id", "left_anti")
    remaining_txns = txns.join(gone_accounts, "account_id", "left_anti")
    # Joins put their key first; what remains is written back in its own column order.
    return (removed, remaining_customers.select(customers.columns), remaining_accounts.select(accounts.columns),
            remaining_txns.select(txns.columns))


def apply_defaults(images: DataFrame, spec: TableSpec, as_of: dt.datetime, columns: list[tuple[str, str]]) -> DataFrame:
    """Conform insert images (``after`` variant) to the declared schema.

    An omitted field takes the column default ('now' means ``as_of``); a field
    present as JSON null stays NULL.  ``columns`` lists the output columns
    and types; those the table lacks are NULL.
    """
    declared = dict(spec.landing)
    out = []
    for c, t in columns:
        if c not in declared:
            out.append(F.lit(None).cast(t).alias(c))
            continue
        present = F.try_variant_get(F.col("after"), f"$.{c}", "variant").isNotNull()
        if c == "created_at":
            value = parse_iso_utc(F.try_variant_get(F.col("after"), f"$.{c}", "string"))
            default = ntz_literal(as_of) if c in spec.defaults else F.lit(None).cast(t)
        else:
            value = F.try_variant_get(F.col("after"), f"$.{c}", t)
            default = F.lit(spec.defaults[c]).cast(t) if c in spec.defaults else F.lit(None).cast(t)
        out.append(F.when(present, value).otherwise(default).alias(c))
    return images.select(F.lit(spec.name).alias("table_name"),
                         F.try_variant_get(F.col("after"), "$.id", "bigint").alias("id"), *out)


def assign_ids(rows: DataFrame, order_cols: list[str], start: int, partitions: int = 0) -> DataFrame:
    """Number rows ``start+1, start+2, ...`` in ``order_cols`` order, without gaps.

    No global window: rows are range-partitioned on the order, numbered within
    their partition, and shifted by the sizes of earlier partitions (one small
    row per partition, broadcast back).  The partitioned rows are written once:
    its bounds come from a sample, and a second sample would deal rows anew.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = rows.repartitionByRange(n, *order_cols).withColumn("_pid", F.spark_partition_id())
    path = new_workspace(rows.sparkSession, "ids")
    ranged.write.parquet(path)
    ranged = rows.sparkSession.read.schema(ranged.schema).parquet(path)
    ranked = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_cols)))
    sizes = ranked.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: the running total runs over a table of partition sizes only.
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = ranked.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return numbered.withColumn("new_id", F.lit(start).cast("bigint") + F.col("_offset") + F.col("_rank")) \
        .drop("_pid", "_rank", "_offset")
