"""A short daily refresh series against a row-by-row model of the same rules."""

import collections
import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from changeyard.functions.time import daily_runs
from changeyard.operators import cdc
from changeyard.operators.marts import account_mart
from changeyard.plans import statements
from changeyard.plans.warehouse import open_warehouse
from changeyard.session import join, new_workspace
from changeyard.sources.store import FOLD, TableStore
from tests.rowwise import decode, latest, versions

RUNS = daily_runs(dt.datetime(2025, 2, 2), dt.datetime(2025, 2, 6)) + [dt.datetime(2025, 3, 15),
                                                                        dt.datetime(2025, 4, 2)]


@pytest.fixture(scope="module")
def built(spark, odd):
    wh = open_warehouse(spark, odd, root=join(new_workspace(spark, "t-warehouse"), "wh"))
    wh.run_series(RUNS)
    return wh


def simulate(base):
    dec = decode(base)
    hist = {"customers": {}, "accounts": {}}
    checks = {"customers": ["first_name", "last_name", "email"],
              "accounts": ["customer_id", "account_type", "balance"]}
    extracts = {"customers": "bank_customers", "accounts": "bank_accounts"}
    fact, mark = {}, None
    for run in RUNS:
        staged = {t: latest(versions(base, t, extracts[t], run, dec)) for t in hist}
        for t, h in hist.items():
            for k, v in staged[t].items():
                rows = h.setdefault(str(k), [])
                open_rows = [r for r in rows if r[2] is None]
                if not open_rows:
                    rows.append([v[3], run, None])
                elif any(open_rows[0][0].get(c) != v[3].get(c) for c in checks[t]):
                    open_rows[0][2] = run
                    rows.append([v[3], run, None])
        txns = latest(versions(base, "transactions", "bank_txns", run, dec), "status")
        taken = txns.values() if not fact else [v for v in txns.values()
                                                 if v[1] is not None and mark is not None and v[1] > mark]
        for v in taken:
            acc = staged["accounts"].get(v[3].get("account_id"))
            owner = acc[3].get("customer_id") if acc else None
            fact[str(v[0])] = (v[3].get("status"), None if owner is None else str(owner), v[1])
        times = [f[2] for f in fact.values() if f[2] is not None]
        mark = max(times) if times else None
    return hist, fact


def test_series_matches_rowwise_model(built, odd):
    hist, fact = simulate(odd)
    for table, key, name in (("customers", "customer_id", "customer_history"),
                             ("accounts", "account_id", "account_history")):
        expected = {(k, r[1], r[2]) for k, rows in hist[table].items() for r in rows}
        got = {(r[key], r["valid_from"], r["valid_to"]) for r in built.table(name).collect()}
        assert got == expected, name
    got_fact = {r["transaction_id"]: (r["status"], r["customer_id"], r["transaction_time"])
                for r in built.table("transaction_fact").collect()}
    assert got_fact == fact


def test_rerun_is_a_noop_and_runs_are_logged(built):
    before = built.table("account_history").collect()
    runs = built.run_series(RUNS)
    assert [r["as_of"] for r in runs] == RUNS
    built.refresh(RUNS[-1])
    after = built.table("account_history").collect()
    assert collections.Counter(map(tuple, before)) == collections.Counter(map(tuple, after))


def test_marts_follow_histories(built):
    mart = built.table("account_mart")
    history = built.table("account_history")
    assert mart.count() == history.count()
    assert mart.filter("is_current").count() == history.filter("valid_to IS NULL").count()


def test_backfill_equals_run_by_run(built):
    from changeyard.operators.scd2 import backfill
    from changeyard.schemas import ACCOUNTS, CUSTOMERS
    for spec, name in ((ACCOUNTS, "account_history"), (CUSTOMERS, "customer_history")):
        expected = built.table(name)
        got = backfill(built.inputs[spec.name], spec, built.checks[spec.name], RUNS).select(*expected.columns)
        assert collections.Counter(map(tuple, got.collect())) == collections.Counter(map(tuple, expected.collect()))


def test_stopped_series_resumes_to_the_same_tables(spark, odd, built):
    wh = open_warehouse(spark, odd, root=join(new_workspace(spark, "t-resume"), "wh"))
    wh.run_series(RUNS[:3])
    assert [r["as_of"] for r in wh.store.runs()] == RUNS[:3]
    wh.run_series(RUNS)
    for name in ("customer_history", "account_history", "transaction_fact", "account_mart"):
        a = collections.Counter(map(tuple, wh.table(name).collect()))
        b = collections.Counter(map(tuple, built.table(name).collect()))
        assert a == b, name


def test_end_of_day_snapshot_matches_point_lookups(built):
    from changeyard.operators.scd2 import end_of_day_snapshot, history_as_of
    history = built.table("account_history")
    first, last = dt.datetime(2025, 2, 2), dt.datetime(2025, 3, 20)
    snap = end_of_day_snapshot(history, "account_id", ["balance"], first, last)
    got = collections.Counter((r["account_id"], r["day"], r["balance"]) for r in snap.collect())
    expected = collections.Counter()
    day = first
    while day <= last:
        moment = day + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
        for r in history_as_of(history, moment, ["account_id", "balance"]).collect():
            expected[(r["account_id"], day.date(), r["balance"])] += 1
        day += dt.timedelta(days=1)
    assert got == expected


def test_a_series_reads_the_versions_once(spark, odd, built, monkeypatch):
    wh = open_warehouse(spark, odd, root=join(new_workspace(spark, "t-once"), "wh"))
    stage = wh.stage_runs

    def stage_and_forget(plan, last):
        stage(plan, last)
        wh.inputs = {}
    monkeypatch.setattr(wh, "stage_runs", stage_and_forget)
    wh.run_series(RUNS[:3])
    for name in ("account_history", "transaction_fact", "account_mart"):
        expected = built.table(name, as_of=RUNS[2])
        assert collections.Counter(map(tuple, wh.table(name).collect())) == collections.Counter(map(tuple, expected.collect())), name
    mart = account_mart(wh.table("account_history"))
    assert collections.Counter(map(tuple, wh.table("account_mart").collect())) == collections.Counter(map(tuple, mart.collect()))


def test_a_history_goes_on_while_its_mart_is_replaced(spark, odd, built, monkeypatch):
    wh = open_warehouse(spark, odd, root=join(new_workspace(spark, "t-chains"), "wh"))
    write, second_step, in_time = wh.store.write, threading.Event(), []

    def slow_mart(table, df, seq):
        if (table, seq) == ("account_mart", 1):
            in_time.append(second_step.wait(60))
        path = write(table, df, seq)
        if (table, seq) == ("account_history", 2):
            second_step.set()
        return path
    monkeypatch.setattr(wh.store, "write", slow_mart)
    wh.run_series(RUNS[:2])
    assert in_time == [True]
    expected = built.table("account_mart", as_of=RUNS[1])
    assert collections.Counter(map(tuple, wh.table("account_mart").collect())) == collections.Counter(map(tuple, expected.collect()))


def test_transfer_flows_decode_no_messages_again(spark, odd, built, monkeypatch):
    def refuse(*_):
        raise AssertionError("the warehouse holds the decoded versions")
    monkeypatch.setattr(statements, "built_warehouse", lambda *_: built)
    monkeypatch.setattr(cdc, "decode", refuse)
    flows = statements.customer_transfer_flows(spark, odd).agg(F.sum("transfers")).first()[0]
    transfers = built.staged("transactions", RUNS[-1]).filter(
        "transaction_type = 'TRANSFER' AND status = 'COMPLETED' AND related_account_id IS NOT NULL")
    assert flows == transfers.count() > 0


def test_stored_tables_are_compressed_well(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    parts = []
    for seq in range(1, FOLD + 1):
        parts = store.add_part("numbers", parts, spark.range(seq), seq)
    files = list(tmp_path.rglob("*.parquet"))
    assert len(parts) == 1 and files and all(f.name.endswith(".zstd.parquet") for f in files)
    assert store.read_parts(parts).count() == FOLD * (FOLD + 1) // 2
