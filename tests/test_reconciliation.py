"""Restored source rows, differences, statements and transfer flows against row-by-row models."""

import collections
import datetime as dt

import pytest

from changeyard.operators import restore
from changeyard.plans import reconciliation, statements
from changeyard.plans.staging import staged
from changeyard.schemas import SPECS
from tests.rowwise import decode, latest, load, lsn_of, parse_ts, versions

END = dt.datetime(2025, 4, 2)


@pytest.fixture(scope="module")
def decoded(odd):
    return decode(odd)


def committed(m):
    source = m["ev"].get("source")
    return source.get("ts_ms") if isinstance(source, dict) else None


def state(base, decoded, table, until=None):
    """Rows of a source table after all changes committed before ``until``, one event at a time."""
    spec = SPECS[table]
    rows = {k: v[3] for k, v in latest(versions(base, table, spec.extract, dt.datetime(1970, 1, 1), []), "status").items()}
    events = [m for m in decoded if not m["reason"] and m["table_name"] == table]
    if until:
        limit = until.replace(tzinfo=dt.timezone.utc).timestamp() * 1000
        events = [m for m in events if committed(m) is not None and committed(m) < limit]
    for m in sorted(events, key=lambda m: (committed(m) is not None, committed(m) or 0, lsn_of(m))):
        after, before = m["ev"].get("after"), m["ev"].get("before")
        if isinstance(after, dict) and after:
            rows[after.get("id")] = after
        elif m["ev"].get("op") == "d" and isinstance(before, dict):
            rows.pop(before.get("id"), None)
    rows.pop(None, None)
    return rows


def values(row, spec):
    """A row's columns as restored."""
    out = []
    for column, kind in spec.landing:
        value = row.get(column)
        if column == "created_at":
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(value, dt.datetime) else parse_ts(value)
        out.append(float(value) if kind == "double" and value is not None else value)
    return tuple(out)


@pytest.mark.parametrize("until", [None, dt.datetime(2025, 3, 15, 12)])
def test_restored_rows_equal_a_replay_of_events(spark, odd, decoded, until):
    rows = reconciliation.point_in_time_restore(spark, odd, until) if until else reconciliation.source_rows(spark, odd)
    for table, spec in SPECS.items():
        got = collections.Counter(tuple(r[c] for c in spec.landing_columns) for r in rows.filter(f"table_name = '{table}'").collect())
        assert got == collections.Counter(values(r, spec) for r in state(odd, decoded, table, until).values()), table


def test_differences_name_every_row_that_disagrees(spark, odd, decoded):
    """Staged rows keep deleted ones and order by creation, so they differ from the source in known ways."""
    rows = reconciliation.source_rows(spark, odd).cache()
    for table, spec in SPECS.items():
        source = {k: values(r, spec) for k, r in state(odd, decoded, table).items()}
        stored = latest(versions(odd, table, spec.extract, END, decoded), "status" if table == "transactions" else None)
        stored = {k: values(v[3], spec) for k, v in stored.items() if k is not None}
        expected = {(k, "missing") for k in source.keys() - stored.keys()} | {(k, "deleted") for k in stored.keys() - source.keys()}
        for k in source.keys() & stored.keys():
            expected |= {(k, f"different:{c}") for c, a, b in zip(spec.landing_columns, source[k], stored[k]) if a != b}
        found = restore.differences(rows.filter(f"table_name = '{table}'"), staged(spark, odd, table, END), spec).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected, table


def test_statements_equal_sums_in_plain_python(spark, odd, decoded):
    totals = collections.defaultdict(lambda: [0.0] * 4)
    for _, time, _, t in latest(versions(odd, "transactions", "bank_txns", END, decoded), "status").values():
        if t.get("status") != "COMPLETED" or time is None:
            continue
        month = time.date().replace(day=1)
        kind = {"DEPOSIT": 0, "WITHDRAWAL": 1, "TRANSFER": 2}.get(t.get("txn_type"))
        amount = t.get("amount") or 0.0
        if kind is not None:
            totals[t.get("account_id"), month][kind] += amount
        if kind == 2 and t.get("related_account_id") is not None:
            totals[t["related_account_id"], month][3] += amount
    images = collections.defaultdict(list)
    for m in decoded:
        if not m["reason"] and m["table_name"] == "accounts" and m["ev"].get("after") and committed(m) is not None:
            images[m["ev"]["after"].get("id")].append((committed(m), lsn_of(m), m["ev"]["after"].get("balance")))
    first = {r["id"]: r["balance"] for r in load(odd, "bank_accounts")}
    rows = statements.monthly_statements(spark, odd).collect()
    assert {(int(r.account_id), r.month) for r in rows} == set(totals) and len(rows) == len(totals)
    for r in rows:
        account = int(r.account_id)
        assert list(r[2:6]) == pytest.approx(totals[account, r.month])
        end = (r.month + dt.timedelta(days=32)).replace(day=1)
        limit = dt.datetime(end.year, end.month, 1, tzinfo=dt.timezone.utc).timestamp() * 1000
        before = [i for i in images[account] if i[0] < limit]
        balance = max(before)[2] if before else first.get(account)
        expected = None if r.month < dt.date(2025, 1, 1) else balance
        assert r.closing_balance == (None if expected is None else float(expected)), r


def test_flows_follow_the_owner_at_the_time(spark):
    day = lambda d: dt.datetime(2025, 3, d)
    history = spark.createDataFrame(
        [("1", "10", day(2)), ("1", None, day(5)), ("1", "11", day(8)), ("2", "20", day(2))],
        "account_id string, customer_id string, valid_from timestamp_ntz")
    rows = [("1", "2", 5.0, day(1)), ("1", "2", None, day(3)), ("1", "2", 1.0, day(5)), ("1", "2", 2.0, day(9)),
            ("2", "1", 4.0, day(8)), ("2", "2", None, day(4)), ("2", "9", 3.0, day(4)), ("1", "2", 7.0, None)]
    transfers = spark.createDataFrame(rows, "account_id string, related_account_id string, amount double, transaction_time timestamp_ntz")
    got = {(r[0], r[1]): tuple(r[2:]) for r in statements.transfer_flows(transfers, history).collect()}
    assert got == {("10", "20"): (2, 5.0, day(1), day(3)), (None, "20"): (1, 1.0, day(5), day(5)), ("11", "20"): (1, 2.0, day(9), day(9)),
                   ("20", "11"): (1, 4.0, day(8), day(8)), ("20", "20"): (1, 0.0, day(4), day(4)), ("20", None): (1, 3.0, day(4), day(4)),
                   (None, None): (1, 7.0, None, None)}
