"""Golden cases for staging order, SCD2 history, marts and the incremental fact."""

import datetime as dt

from pyspark.sql import functions as F

from changeyard.operators import facts, marts, scd2, staging
from changeyard.operators.audits import history_checks
from changeyard.schemas import ACCOUNTS, TRANSACTIONS

R1, R2, R3 = dt.datetime(2024, 1, 16), dt.datetime(2024, 1, 31), dt.datetime(2024, 2, 1)
ACCOUNT_SCHEMA = ("account_id string, customer_id string, account_type string, balance double, currency string, "
                  "created_at timestamp_ntz, load_timestamp timestamp_ntz")


def staged_accounts(spark, rows, as_of):
    created = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(a, "1", "CHECKING", bal, cur, created, as_of) for a, bal, cur in rows],
                                 ACCOUNT_SCHEMA)


def run_history(spark):
    runs = [
        (R1, [("1", 100.0, "USD"), ("2", 50.0, "USD"), ("3", None, "USD"), ("4", 5.0, "USD")]),
        (R2, [("1", 120.0, "USD"), ("2", 50.0, "EUR"), ("3", 10.0, "USD"), ("5", 1.0, "USD")]),
        (R3, [("1", 100.0, "USD"), ("2", 50.0, "EUR"), ("3", 10.0, "USD"), ("5", 1.0, "USD")]),
    ]
    history = None
    for as_of, rows in runs:
        history = scd2.scd2_step(history, staged_accounts(spark, rows, as_of), "account_id",
                                 ["customer_id", "account_type", "balance"], as_of)
        history = spark.createDataFrame(history.collect(), history.schema)
    return history


def test_account_history_golden(spark):
    h = {(r["account_id"], r["valid_from"]): r for r in run_history(spark).collect()}
    assert len(h) == 8
    assert sum(1 for r in h.values() if r["valid_to"] is None) == 5
    assert [(k[1], h[k]["valid_to"], h[k]["balance"]) for k in sorted(k for k in h if k[0] == "1")] == [
        (R1, R2, 100.0), (R2, R3, 120.0), (R3, None, 100.0)]
    assert [(k[1], h[k]["currency"]) for k in h if k[0] == "2"] == [(R1, "USD")]
    assert sorted((k[1], h[k]["valid_to"], h[k]["balance"]) for k in h if k[0] == "3") == [
        (R1, R2, None), (R2, None, 10.0)]
    assert [(k[1], h[k]["valid_to"]) for k in h if k[0] == "4"] == [(R1, None)]
    assert [(k[1], h[k]["valid_to"]) for k in h if k[0] == "5"] == [(R2, None)]
    assert len({r["scd_id"] for r in h.values()}) == 8
    assert all(r["updated_at"] == r["valid_from"] for r in h.values())


def test_rerun_at_same_time_changes_nothing(spark):
    history = run_history(spark)
    again = scd2.scd2_step(history, staged_accounts(
        spark, [("1", 100.0, "USD"), ("2", 50.0, "EUR"), ("3", 10.0, "USD"), ("5", 1.0, "USD")], R3),
        "account_id", ["customer_id", "account_type", "balance"], R3)
    assert again.exceptAll(history).count() == 0 and history.exceptAll(again).count() == 0


def test_history_laws_hold(spark):
    checks = {r["check_name"]: r["breaches"] for r in history_checks(run_history(spark), "account_id", "h").collect()}
    assert checks == {"open_rows": 0, "overlap": 0, "gap": 0, "empty_period": 0}


def test_history_checks_count_breaches(spark):
    rows = [("1", R1, R2, "a"), ("1", R1, None, "b"), ("2", R2, R2, "c"), ("2", R3, None, "d")]
    h = spark.createDataFrame(rows, "k string, valid_from timestamp_ntz, valid_to timestamp_ntz, scd_id string")
    checks = {r["check_name"]: r["breaches"] for r in history_checks(h, "k", "h").collect()}
    assert checks == {"open_rows": 0, "overlap": 1, "gap": 2, "empty_period": 1}


def test_marts_current_flag_and_inverted(spark):
    history = run_history(spark)
    current = marts.account_mart(history).filter("is_current").count()
    assert current == 5
    customer_like = history.select(F.col("account_id").alias("customer_id"), F.lit("a").alias("first_name"),
                                   F.lit("b").alias("last_name"), F.lit("c").alias("email"), "created_at",
                                   "load_timestamp", "valid_from", "valid_to")
    normal = {(r["customer_id"], r["effective_from"]): r["is_current"]
              for r in marts.customer_mart(customer_like).collect()}
    inverted = {(r["customer_id"], r["effective_from"]): r["is_current"]
                for r in marts.customer_mart(customer_like, invert_current=True).collect()}
    assert all(inverted[k] == (not v) for k, v in normal.items())
    assert sum(inverted.values()) == 3
    assert "load_timestamp" not in marts.account_mart(history).columns


TXN_SCHEMA = ("transaction_id string, account_id string, amount double, transaction_type string, "
              "related_account_id string, status string, transaction_time timestamp_ntz, "
              "load_timestamp timestamp_ntz")


def t(h, m):
    return dt.datetime(2024, 1, 10, h, m)


def test_incremental_fact_golden(spark):
    def txns(rows, as_of):
        return spark.createDataFrame([(i, a, 1.0, "DEPOSIT", None, s, tm, as_of) for i, a, s, tm in rows], TXN_SCHEMA)

    def accounts(rows, as_of):
        return spark.createDataFrame([(a, c, "CHECKING", 1.0, "USD", None, as_of) for a, c in rows], ACCOUNT_SCHEMA)

    d1, d2, d3 = dt.datetime(2024, 1, 11), dt.datetime(2024, 1, 12), dt.datetime(2024, 1, 13)
    run1 = txns([("1", "1", "COMPLETED", t(10, 0)), ("2", "9", "COMPLETED", t(10, 5))], d1)
    fact = facts.fact_step(None, run1, accounts([("1", "1")], d1), d1)
    empty = spark.createDataFrame([], fact.schema)
    same = facts.fact_step(empty, run1, accounts([("1", "1")], d1), d1)
    assert sorted(fact.collect()) == sorted(same.collect())
    fact = spark.createDataFrame(fact.collect(), fact.schema)

    run2 = txns([("1", "1", "REVERSED", t(10, 0)), ("2", "9", "COMPLETED", t(10, 5)), ("3", "1", "COMPLETED", t(10, 5)),
                 ("4", "1", "COMPLETED", t(9, 0)), ("5", "9", "COMPLETED", t(10, 6)), ("6", "1", "COMPLETED", None)], d2)
    fact = facts.fact_step(fact, run2, accounts([("1", "1"), ("9", "7")], d2), d2)
    fact = spark.createDataFrame(fact.collect(), fact.schema)
    run3 = txns([("1", "1", "REVERSED", t(11, 0)), ("2", "9", "COMPLETED", t(10, 5)), ("3", "1", "COMPLETED", t(10, 5)),
                 ("4", "1", "COMPLETED", t(9, 0)), ("5", "9", "COMPLETED", t(10, 6)), ("6", "1", "COMPLETED", None)], d3)
    fact = facts.fact_step(fact, run3, accounts([("1", "1"), ("9", "7")], d3), d3)
    got = {r["transaction_id"]: (r["status"], r["customer_id"]) for r in fact.collect()}
    assert got == {"1": ("REVERSED", "1"), "2": ("COMPLETED", None), "5": ("COMPLETED", "7")}


def test_staging_order_null_time_then_log_position(spark):
    rows = [
        (1, 1, "a", 1.0, None, "COMPLETED", "2024-01-01T00:00:00Z", -1, None),
        (1, 1, "b", 1.0, None, "COMPLETED", None, 5, dt.datetime(2024, 1, 2)),
        (1, 1, "c", 1.0, None, "COMPLETED", "2024-01-03T00:00:00.5Z", 9, dt.datetime(2024, 1, 3)),
        (2, 1, "d", 1.0, None, "COMPLETED", "2024-01-01T00:00:00Z", 3, dt.datetime(2024, 1, 2)),
        (2, 1, "e", 1.0, None, "COMPLETED", "2024-01-01T00:00:00Z", 4, dt.datetime(2024, 1, 9)),
        (3, 1, "f", 1.0, None, "COMPLETED", "2024-01-01T00:00:00Z", -1, None),
        (3, 1, "f", 1.0, None, "REVERSED", "2024-01-01T00:00:00Z", -1, None),
    ]
    schema = ("id bigint, account_id bigint, txn_type string, amount double, related_account_id bigint, "
              "status string, created_at string, _lsn bigint, _ts timestamp")
    versions = spark.createDataFrame(rows, schema)
    got = {r["transaction_id"]: r for r in staging.stage(versions, TRANSACTIONS, dt.datetime(2024, 1, 5)).collect()}
    assert got["1"]["transaction_type"] == "b"
    assert got["2"]["transaction_type"] == "d"
    assert got["3"]["status"] == "REVERSED"
    assert all(r["load_timestamp"] == dt.datetime(2024, 1, 5) for r in got.values())


def test_staging_plan_limits_per_key_before_shuffle(spark, small):
    from changeyard.plans.common import versions
    plan = staging.stage(versions(spark, small, ACCOUNTS), ACCOUNTS, R1)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_history_step_rejects_a_source_with_repeated_keys(spark):
    import pytest
    staged = staged_accounts(spark, [("1", 1.0, "USD"), ("1", 2.0, "USD")], R1)
    with pytest.raises(ValueError):
        scd2.scd2_step(None, staged, "account_id", ["balance"], R1, check_unique=True)
