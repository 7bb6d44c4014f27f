"""Round trips against a plain search, and pseudonyms against a standard HMAC."""

import datetime as dt
import hashlib
import hmac
import itertools
import random

import pytest
from pyspark.sql import functions as F

from changeyard.operators.pseudonyms import pseudonym
from changeyard.operators.round_trips import round_trips
from changeyard.plans.export import pseudonymised_export
from changeyard.plans.warehouse import built_warehouse

TRANSFERS = ("transaction_id string, account_id string, related_account_id string, transaction_time timestamp_ntz, "
             "amount double")


def plain_round_trips(rows):
    moves = [r for r in rows if r[1] and r[2] and r[1] != r[2] and r[3]]
    after = {a: [m for m in moves if m[1] == a] for a in {m[2] for m in moves}}
    limit = dt.timedelta(days=30)
    for first in moves:
        for second in after[first[2]]:
            if not first[3] < second[3] <= first[3] + limit:
                continue
            found = [(first, second)] if second[2] == first[1] else [
                (first, second, third) for third in after[second[2]]
                if third[2] == first[1] and second[3] < third[3] <= first[3] + limit]
            for trip in found:
                ids = [m[0] for m in trip] + [None] * (3 - len(trip))
                yield (*ids, first[1], first[3], trip[-1][3], min((m[4] for m in trip if m[4] is not None), default=None))


def test_round_trips_match_a_plain_search(spark):
    pick, start = random.Random(4), dt.datetime(2025, 1, 1)
    accounts = ["busy"] * 12 + [f"a{i}" for i in range(15)] + [None]
    rows = [(str(i), pick.choice(accounts), pick.choice(accounts), start + dt.timedelta(days=pick.randrange(90)),
             pick.choice([None, 1.0, 2.5, 9.0])) for i in range(500)]
    rows += [("x1", "p", "q", start, None), ("x2", "q", "p", start + dt.timedelta(days=30), None),
             ("x3", "q", "p", start + dt.timedelta(days=30, microseconds=1), 1.0), ("x4", "q", "p", None, 1.0)]
    found = [tuple(r) for r in round_trips(spark.createDataFrame(rows, TRANSFERS)).collect()]
    expected = list(plain_round_trips(rows))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert {len([i for i in r[:3] if i]) for r in found} == {2, 3} and ("x1", "x2", None) in {r[:3] for r in found}
    assert round_trips(spark.createDataFrame([], TRANSFERS)).count() == 0


@pytest.mark.parametrize("secret", [b"made up for tests", b"long " * 20])
def test_pseudonyms_are_standard_hmacs(spark, secret):
    ids = ["1", "2", None, "é"]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pseudonym(F.col("id"), "account", secret)).collect()
    expected = {i: i and hmac.new(secret, f"account:{i}".encode(), hashlib.sha256).hexdigest() for i in ids}
    assert dict(map(tuple, rows)) == expected


def test_export_joins_like_the_warehouse_and_names_nobody(spark, small, tmp_path):
    target, secret = str(tmp_path / "export"), b"made up for tests"
    exported = pseudonymised_export(spark, small, secret, target)
    fact = built_warehouse(spark, small).table("transaction_fact")
    ids = {r.transaction_id: r for r in fact.collect()}
    rows = exported.collect()
    assert len(rows) == len(ids)
    for kind, column, key in [("account", "account_id", "account_key"), ("account", "related_account_id", "related_account_key"),
                              ("customer", "customer_id", "customer_key")]:
        for r in rows:
            value = ids[r.transaction_id][column]
            assert r[key] == (value and hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest())
    files = list(itertools.chain((tmp_path / "export").rglob("*.parquet")))
    columns = {c for f in files if f.is_file() for c in spark.read.parquet(str(f)).columns}
    assert "customer_key" in columns and not columns & {"first_name", "last_name", "email", "customer_id", "account_id"}
    assert not any(secret in f.read_bytes() for f in (tmp_path / "export").rglob("*") if f.is_file())
