"""The synthetic-data generator: customers, accounts and transactions after the existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeyard.operators import generate
from changeyard.plans.quality import duplicates_of, orphans_of, violations_of
from changeyard.session import join, new_workspace
from changeyard.sources import tables

DEFAULT_ITERATIONS = 1000
DEFAULT_SEED = 42


def _max_id(spark: SparkSession, base: str, name: str) -> int:
    value = tables.read_table(spark, base, name).agg(F.max("id")).first()[0]
    return int(value or 0)


def gen_customers(spark: SparkSession, base: str, iterations: int = DEFAULT_ITERATIONS,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Ten customers per iteration after the largest existing customer id."""
    existing = tables.read_table(spark, base, "bank_customers")
    return generate.gen_customers(spark, _max_id(spark, base, "bank_customers"), iterations, seed,
                                  existing.select("email"))


def gen_accounts(spark: SparkSession, base: str, iterations: int = DEFAULT_ITERATIONS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Two accounts per generated customer after the largest existing account id."""
    return generate.gen_accounts(spark, _max_id(spark, base, "bank_customers"),
                                 _max_id(spark, base, "bank_accounts"), iterations, seed)


def gen_transactions(spark: SparkSession, base: str, iterations: int = DEFAULT_ITERATIONS,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Fifty transactions per iteration after the largest existing transaction id."""
    return generate.gen_transactions(spark, _max_id(spark, base, "bank_accounts"),
                                     _max_id(spark, base, "bank_txns"), iterations, seed)


def gen_iteration(spark: SparkSession, base: str, iterations: int = DEFAULT_ITERATIONS,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate and write all three tables, then count their rows and rule breaches.

    Breaches are the rows each table contributes to the constraint, duplicate
    and orphan checks applied to the generated tables alone; all must be 0.
    """
    out = new_workspace(spark, "generated")
    made = {"bank_customers": gen_customers(spark, base, iterations, seed),
            "bank_accounts": gen_accounts(spark, base, iterations, seed),
            "bank_txns": gen_transactions(spark, base, iterations, seed)}
    for name, df in made.items():
        df.write.mode("overwrite").parquet(join(out, f"{name}.parquet"))
    written = {name: spark.read.parquet(join(out, f"{name}.parquet")) for name in made}
    breaches = (violations_of(written).select("table_name")
                .unionByName(duplicates_of(written).select("table_name"))
                .unionByName(orphans_of(written).select(F.col("child_table").alias("table_name")))
                .groupBy("table_name").agg(F.count(F.lit(1)).alias("breaches")))
    names = {"bank_customers": "customers", "bank_accounts": "accounts", "bank_txns": "transactions"}
    rows = spark.createDataFrame([(names[n], n, int(df.count())) for n, df in written.items()],
                                 "table_name string, _extract string, rows bigint")
    return (rows.join(breaches.withColumnRenamed("table_name", "_extract"), "_extract", "left")
            .select("table_name", "rows", F.coalesce("breaches", F.lit(0)).cast("bigint").alias("breaches")))
