"""Constraint checks against DuckDB SQL, cascades, id assignment, defaults and the generator."""

import collections
import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from changeyard.operators import constraints, generate
from changeyard.plans import quality
from changeyard.schemas import ACCOUNTS, TRANSACTIONS


def duck(base):
    con = duckdb.connect()
    for t in quality.EXTRACTS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name,sql,job", [
    ("row_violations", quality.ROW_VIOLATIONS_SQL, quality.row_violations),
    ("duplicate_keys", quality.DUPLICATE_KEYS_SQL, quality.duplicate_keys),
    ("fk_orphans", quality.FK_ORPHANS_SQL, quality.fk_orphans),
])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_checks_match_sql(spark, request, folder, name, sql, job):
    base = request.getfixturevalue(folder)
    expected = collections.Counter(tuple(r) for r in duck(base).execute(sql).fetchall())
    got = collections.Counter(tuple(r) for r in job(spark, base).collect())
    assert got == expected


def test_quality_report_totals(spark, odd):
    report = {(r["table_name"], r["rule"]): r["breaches"] for r in quality.source_quality_report(spark, odd).collect()}
    con = duck(odd)
    assert report.get(("bank_accounts", "check:balance"), 0) == con.execute(
        "SELECT count(*) FROM bank_accounts WHERE balance < 0").fetchone()[0]
    assert report.get(("bank_customers", "duplicate:email"), 0) == con.execute(
        "SELECT coalesce(sum(n), 0) FROM (SELECT count(*) n FROM bank_customers WHERE email IS NOT NULL "
        "GROUP BY email HAVING count(*) > 1)").fetchone()[0]
    assert all(v > 0 for v in report.values())


def test_cascade_delete_levels(spark, odd):
    removed = collections.Counter(tuple(r) for r in quality.cascade_delete(spark, odd).collect())
    con = duck(odd)
    expected = collections.Counter()
    for r in con.execute("SELECT 'customers', id FROM bank_customers WHERE id % 10 = 0 "
                         "UNION ALL SELECT 'accounts', id FROM bank_accounts WHERE customer_id IN "
                         "(SELECT id FROM bank_customers WHERE id % 10 = 0) "
                         "UNION ALL SELECT 'transactions', id FROM bank_txns WHERE account_id IN "
                         "(SELECT id FROM bank_accounts WHERE customer_id IN "
                         "(SELECT id FROM bank_customers WHERE id % 10 = 0))").fetchall():
        expected[tuple(r)] += 1
    assert removed == expected


def test_assign_ids_laws(spark):
    # Made-up log positions, deliberately out of order and with ties.
    rows = [(i, (i * 7919) % 101, i % 3) for i in range(200)]
    df = spark.createDataFrame(rows, "source_id long, _lsn long, offset long")
    got = constraints.assign_ids(df, ["_lsn", "offset"], 1000, partitions=7).collect()
    assert sorted(r["new_id"] for r in got) == list(range(1001, 1201))
    ordered = sorted(got, key=lambda r: (r["_lsn"], r["offset"]))
    assert [r["new_id"] for r in ordered] == list(range(1001, 1201))


def test_apply_defaults_omitted_versus_null(spark):
    # Made-up insert images: omitted fields take defaults, explicit nulls stay null.
    rows = ['{"id":1,"customer_id":2,"account_type":"CHECKING","created_at":"2025-01-01T00:00:00Z"}',
            '{"id":2,"customer_id":2,"account_type":"CHECKING","balance":null,"currency":null,"created_at":null}',
            '{"id":3,"account_id":2,"txn_type":"DEPOSIT","amount":5.5}']
    df = spark.createDataFrame([(r,) for r in rows], "j string").select(F.parse_json("j").alias("after"))
    cols = [("balance", "double"), ("currency", "string"), ("status", "string"), ("created_at", "timestamp_ntz")]
    as_of = dt.datetime(2025, 4, 2)
    acc = {r["id"]: r for r in constraints.apply_defaults(df.limit(2), ACCOUNTS, as_of, cols).collect()}
    assert (acc[1]["balance"], acc[1]["currency"], acc[1]["status"]) == (0.0, "USD", None)
    assert acc[1]["created_at"] == dt.datetime(2025, 1, 1)
    assert (acc[2]["balance"], acc[2]["currency"], acc[2]["created_at"]) == (None, None, None)
    txn = constraints.apply_defaults(df.filter(F.try_variant_get("after", "$.id", "int") == 3), TRANSACTIONS,
                                     as_of, cols).collect()[0]
    assert (txn["status"], txn["created_at"], txn["balance"]) == ("COMPLETED", as_of, None)


def test_generator_is_partition_independent_and_clean(spark):
    a = generate.gen_transactions(spark, 100, 500, 7, 42)
    b = generate.gen_transactions(spark, 100, 500, 7, 42).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    rows = a.collect()
    assert [r["id"] for r in sorted(rows, key=lambda r: r["id"])] == list(range(501, 851))
    for r in rows:
        it = (r["id"] - 501) // 50
        lo, hi = 100 + 20 * it + 1, 100 + 20 * it + 20
        assert lo <= r["account_id"] <= hi
        assert 1 <= float(r["amount"]) <= 1000
        if r["txn_type"] == "TRANSFER":
            assert lo <= r["related_account_id"] <= hi and r["related_account_id"] != r["account_id"]
        else:
            assert r["related_account_id"] is None
    accounts = generate.gen_accounts(spark, 10, 100, 7, 42).collect()
    assert {r["id"] for r in accounts} == set(range(101, 241))
    assert all(r["customer_id"] == 10 + (r["id"] - 100 + 1) // 2 for r in accounts)
    assert all(10 <= float(r["balance"]) <= 1000 for r in accounts)


def test_generated_emails_avoid_existing(spark):
    taken = spark.createDataFrame([("ada.almeida.1@example.com",)], "email string")
    rows = generate.gen_customers(spark, 0, 100, 1, taken).collect()
    emails = [r["email"] for r in rows]
    assert len(set(emails)) == len(emails) == 1000
    assert "ada.almeida.1@example.com" not in emails


def test_gen_iteration_has_no_breaches(spark, small):
    from changeyard.plans.generator import gen_iteration
    got = {r["table_name"]: (r["rows"], r["breaches"]) for r in gen_iteration(spark, small, iterations=20).collect()}
    assert got == {"customers": (200, 0), "accounts": (400, 0), "transactions": (1000, 0)}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cascade_and_report_match_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duck(base)
    expected = collections.Counter(tuple(r) for r in con.execute(quality.CASCADE_DELETE_SQL).fetchall())
    assert collections.Counter(tuple(r) for r in quality.cascade_delete(spark, base).collect()) == expected
    expected = {(r[0], r[1]): int(r[2]) for r in con.execute(quality.SOURCE_QUALITY_SQL).fetchall()}
    got = {(r["table_name"], r["rule"]): r["breaches"] for r in quality.source_quality_report(spark, base).collect()}
    assert got == expected
