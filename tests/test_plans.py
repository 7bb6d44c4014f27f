"""Plan shapes: no Python UDFs and no single-partition steps over table data."""

import datetime as dt

import pytest

from changeyard.plans import history, staging


def test_staging_reads_one_topic_up_to_its_time_and_shuffles_no_bodies(spark, small):
    plan = staging.stage_transactions(spark, small, "2025-03-01")._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "Scan parquet" in line and "topic" in line)
    assert "LessThan(timestamp" in scan
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "hashpartitioning(id" in exchanges[0]


def test_first_deletes_shuffle_keys_but_no_bodies(spark):
    """Made-up messages: a delete that was delivered twice, a later one, one after the end and one of another table."""
    day = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    body = '{"payload": {"before": {"id": 7}, "after": null, "op": "d"}}'
    rows = [(bytearray(body.encode()), f"corebank.public.{table}", 0, offset, day + dt.timedelta(days=days))
            for table, offset, days in [("customers", 1, 1), ("customers", 1, 1), ("customers", 2, 3), ("accounts", 1, 9),
                                        ("transactions", 1, 1)]]
    log = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    deletes = history.first_deletes(log, ["accounts", "customers", "transactions"], day + dt.timedelta(days=5))
    found = deletes.selectExpr("table_name", "id", "date_diff(deleted_at, timestamp'2025-03-01 00:00:00Z') AS days")
    assert [tuple(r) for r in found.collect()] == [("customers", "7", 1)]
    plan = deletes._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and all("hashpartitioning(table_name" in line for line in exchanges)
