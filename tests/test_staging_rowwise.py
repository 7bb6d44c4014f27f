"""Staging against the row-by-row model, and its independence from order and redelivery."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from changeyard.plans import staging
from changeyard.session import join, local_path, new_workspace
from tests.rowwise import decode, latest, versions

AS_OF = dt.datetime(2025, 3, 10, 12)


def test_staged_tables_match_rowwise_model(spark, odd):
    dec = decode(odd)
    cases = [("customers", "bank_customers", "customer_id", None, "first_name", "first_name"),
             ("accounts", "bank_accounts", "account_id", None, "balance", "balance"),
             ("transactions", "bank_txns", "transaction_id", "status", "status", "status")]
    for table, extract, key, tie, src, col in cases:
        expected = {str(k): v[3].get(src) for k, v in latest(versions(odd, table, extract, AS_OF, dec), tie).items()}
        got = {r[key]: r[col] for r in staging.staged(spark, odd, table, AS_OF).collect()}
        assert got == expected, table


def test_staging_ignores_order_and_redelivery(spark, odd):
    ws = new_workspace(spark, "t-shuffled")
    folder = local_path(ws)
    os.makedirs(folder, exist_ok=True)
    for name in ("bank_customers", "bank_accounts", "bank_txns", "capture_tables"):
        shutil.copy(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    log = spark.read.parquet(f"{odd}/change_log.parquet")
    log.unionByName(log).orderBy(F.rand(3)).repartition(5).write.parquet(join(ws, "change_log.parquet"))
    for table in ("customers", "accounts", "transactions"):
        a = staging.staged(spark, odd, table, AS_OF).collect()
        b = staging.staged(spark, ws, table, AS_OF).collect()
        assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
