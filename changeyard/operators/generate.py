"""Synthetic banking rows generated in parallel as a function of (seed, id).

Each value is drawn from a 64-bit hash of the seed, the row id and a salt,
so the output is identical for any partitioning or executor count.  Ids
continue after the largest existing ids, as the source's serial columns do.
Per iteration: 10 customers, 2 accounts each (20), and 50 transactions on
that iteration's accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CUSTOMERS_PER_ITERATION = 10
ACCOUNTS_PER_CUSTOMER = 2
TRANSACTIONS_PER_ITERATION = 50

# Given and family names the generator picks from.
FIRST_NAMES = ["Ada", "Bruno", "Chiara", "Dmitri", "Elena", "Farid", "Greta", "Hiro", "Ines", "Jonas",
               "Kemal", "Lucia", "Mateo", "Nadia", "Oskar", "Priya", "Quentin", "Rosa", "Sven", "Tara"]
LAST_NAMES = ["Almeida", "Berger", "Castillo", "Dubois", "Eriksen", "Fischer", "Gallo", "Haddad", "Ivanova",
              "Jensen", "Kowalski", "Lindqvist", "Moreau", "Novak", "Okafor", "Petrov", "Quinn", "Rossi",
              "Sato", "Tanaka"]
ACCOUNT_TYPES = ["SAVINGS", "CHECKING"]
TXN_TYPES = ["DEPOSIT", "WITHDRAWAL", "TRANSFER"]
EMAIL_DOMAIN = "example.com"


def _hash(seed: int, salt: str, *cols: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), *cols)


def _pick(values: list[str], h: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(h, F.lit(len(values))) + 1).cast("int"))


def _uniform(h: Column) -> Column:
    """A double in [0, 1) from a 64-bit hash."""
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def gen_customers(spark: SparkSession, start_id: int, iterations: int, seed: int,
                  taken_emails: DataFrame | None = None) -> DataFrame:
    """``10 * iterations`` customers with ids ``start_id + 1 ...``, names and unique emails.

    The id is part of the email, so generated emails are unique; any that
    equals an email in ``taken_emails`` gets a seed-tagged form instead.
    """
    ids = spark.range(1, CUSTOMERS_PER_ITERATION * iterations + 1).select(
        (F.col("id") + F.lit(start_id)).alias("id"))
    first = _pick(FIRST_NAMES, _hash(seed, "first", F.col("id")))
    last = _pick(LAST_NAMES, _hash(seed, "last", F.col("id")))
    rows = ids.select("id", first.alias("first_name"), last.alias("last_name"))
    email = F.lower(F.concat_ws(".", "first_name", "last_name", F.col("id").cast("string")))
    rows = rows.withColumn("email", F.concat(email, F.lit("@" + EMAIL_DOMAIN)))
    if taken_emails is not None:
        taken = taken_emails.select(F.col("email").alias("_taken")).filter(F.col("_taken").isNotNull()).distinct()
        rows = (rows.join(taken, F.col("email") == F.col("_taken"), "left")
                .withColumn("email", F.when(F.col("_taken").isNull(), F.col("email"))
                            .otherwise(F.concat(email, F.lit(f".s{seed}@gen.{EMAIL_DOMAIN}"))))
                .drop("_taken"))
    return rows.select("id", "first_name", "last_name", "email")


def gen_accounts(spark: SparkSession, customer_start: int, account_start: int, iterations: int,
                 seed: int) -> DataFrame:
    """Two accounts per generated customer: C0+k owns A0+2k-1 and A0+2k.

    Balances are uniform in [10.00, 1000.00] and truncated to cents.
    """
    n = CUSTOMERS_PER_ITERATION * ACCOUNTS_PER_CUSTOMER * iterations
    rows = spark.range(1, n + 1).select(
        (F.col("id") + F.lit(account_start)).alias("id"),
        (F.lit(customer_start) + F.ceil(F.col("id") / F.lit(ACCOUNTS_PER_CUSTOMER))).cast("bigint")
        .alias("customer_id"))
    u = _uniform(_hash(seed, "balance", F.col("id")))
    balance = F.floor((F.lit(10.0) + u * F.lit(990.0)) * F.lit(100)).cast("decimal(18,0)") / F.lit(100)
    return rows.select("id", "customer_id",
                       _pick(ACCOUNT_TYPES, _hash(seed, "type", F.col("id"))).alias("account_type"),
                       F.least(balance, F.lit(1000)).cast("decimal(18,2)").alias("balance"),
                       F.lit("USD").alias("currency"))


def gen_transactions(spark: SparkSession, account_start: int, txn_start: int, iterations: int,
                     seed: int) -> DataFrame:
    """Fifty transactions per iteration on that iteration's twenty accounts.

    Amounts are uniform in [1.00, 1000.00] with two decimals; a transfer's
    counterparty is another account of the same iteration.
    """
    per_iter_accounts = CUSTOMERS_PER_ITERATION * ACCOUNTS_PER_CUSTOMER
    n = TRANSACTIONS_PER_ITERATION * iterations
    rows = spark.range(0, n).select(
        (F.col("id") + F.lit(txn_start + 1)).alias("id"),
        F.floor(F.col("id") / F.lit(TRANSACTIONS_PER_ITERATION)).alias("_iter"))
    base = F.lit(account_start) + F.col("_iter") * F.lit(per_iter_accounts)
    slot = F.pmod(_hash(seed, "account", F.col("id")), F.lit(per_iter_accounts))
    other = F.pmod(slot + F.lit(1) + F.pmod(_hash(seed, "related", F.col("id")), F.lit(per_iter_accounts - 1)),
                   F.lit(per_iter_accounts))
    txn_type = _pick(TXN_TYPES, _hash(seed, "txn_type", F.col("id")))
    amount = F.round(F.lit(1.0) + _uniform(_hash(seed, "amount", F.col("id"))) * F.lit(999.0), 2)
    return rows.select(
        "id", (base + slot + F.lit(1)).cast("bigint").alias("account_id"), txn_type.alias("txn_type"),
        F.least(amount, F.lit(1000.0)).cast("decimal(18,2)").alias("amount"),
        F.when(txn_type == "TRANSFER", base + other + F.lit(1)).cast("bigint").alias("related_account_id"),
        F.lit("COMPLETED").alias("status"))
