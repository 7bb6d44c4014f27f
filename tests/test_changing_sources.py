"""Sources that are stored as many files, or change between two jobs."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from changeyard.functions.time import daily_runs, instant_literal
from changeyard.operators.constraints import assign_ids, cascade_delete
from changeyard.plans.warehouse import built_warehouse, warehouse_root


@pytest.fixture
def many_files(spark, small, tmp_path):
    """The small source tables with the change log as a folder of four files."""
    for name in os.listdir(small):
        if name.endswith(".parquet") and name != "change_log.parquet":
            shutil.copy(os.path.join(small, name), tmp_path)
    spark.read.parquet(os.path.join(small, "change_log.parquet")).repartition(4).write.parquet(
        str(tmp_path / "change_log.parquet"))
    return str(tmp_path)


def test_a_changed_source_gets_a_new_warehouse(spark, many_files):
    before = warehouse_root(spark, many_files)
    assert warehouse_root(spark, many_files) == before
    log = os.path.join(many_files, "change_log.parquet")
    spark.read.parquet(log).limit(5).write.mode("append").parquet(log)
    assert warehouse_root(spark, many_files) != before


def test_ids_are_gapless_over_many_partitions(spark):
    rows = spark.range(1_000_000).select(F.xxhash64("id").alias("at"), F.col("id").alias("source_id"))
    found = assign_ids(rows, ["at", "source_id"], 10, partitions=8)
    low, high, distinct = found.agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id")).first()
    assert (low, high, distinct) == (11, 1_000_010, 1_000_000)


def test_what_remains_keeps_its_column_order(spark):
    customers = spark.createDataFrame([("a", 1), ("b", 2)], "name string, id long")
    accounts = spark.createDataFrame([(5, 1), (6, 2)], "id long, customer_id long")
    txns = spark.createDataFrame([(7, 5, 1.0), (8, 6, 2.0)], "id long, account_id long, amount double")
    removed, *remaining = cascade_delete(customers, accounts, txns, customers.filter("id = 1"))
    assert [df.columns for df in remaining] == [customers.columns, accounts.columns, txns.columns]
    assert [[tuple(r) for r in df.collect()] for df in remaining] == [[("b", 2)], [(6, 2)], [(8, 6, 2.0)]]
    assert removed.count() == 3


def test_a_log_that_grows_adds_only_new_runs(spark, many_files):
    """Later messages, with one old message delivered again, continue the series; the result equals a full replay."""
    log = os.path.join(many_files, "change_log.parquet")
    cut = dt.datetime(2025, 2, 6)
    everything = spark.read.parquet(log)
    base = os.path.join(many_files, "growing")
    shutil.copytree(many_files, base, ignore=shutil.ignore_patterns("change_log.parquet", "growing"))
    grown = os.path.join(base, "change_log.parquet")
    before = F.col("timestamp") < instant_literal(cut)
    everything.filter(before).write.parquet(grown)
    first = built_warehouse(spark, base, last_run=cut)
    stored = {p["path"] for p in first.store.last_run()["tables"]["account_history"]}

    everything.filter(~before).union(everything.filter(before).limit(3)).write.mode("append").parquet(grown)
    last = cut + dt.timedelta(days=4)
    wh = built_warehouse(spark, base, last_run=last)
    assert wh.store.root == first.store.root
    assert [r["as_of"] for r in wh.store.runs()] == daily_runs(dt.datetime(2025, 2, 2), last)
    assert stored <= {p["path"] for r in wh.store.runs() for p in r["tables"]["account_history"]}
    replay = built_warehouse(spark, many_files, last_run=last)
    for name in ("account_history", "customer_history", "transaction_fact", "account_mart"):
        assert sorted(map(str, wh.table(name).collect())) == sorted(map(str, replay.table(name).collect())), name
    # Each run adds less to a history than the history holds, and small parts are folded.
    parts = wh.store.last_run()["tables"]["account_history"]
    assert [p["level"] for p in parts] == [1, 0] and len(wh.store.runs()) == 9


def test_earlier_runs_can_still_be_read(spark, many_files):
    wh = built_warehouse(spark, many_files, last_run=dt.datetime(2025, 2, 5))
    for run in wh.store.runs():
        for name in ("account_history", "customer_history", "transaction_fact", "customer_mart"):
            assert wh.table(name, as_of=run["as_of"]).count() == run["stats"][f"{name}_rows"]
