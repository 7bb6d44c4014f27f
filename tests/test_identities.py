"""Customer records of one person, against a plain search through shared emails."""

import collections
import json
import random

from changeyard.operators import identities
from changeyard.plans.identities import customer_identities
from changeyard.sources import tables


def groups(pairs):
    """(id, smallest id, size) of every group, by walking from id to value to id."""
    by_id, by_value = collections.defaultdict(set), collections.defaultdict(set)
    for key, value in pairs:
        by_id[key]
        if value is not None:
            by_id[key].add(value)
            by_value[value].add(key)
    done, out = set(), set()
    for start in by_id:
        if start in done:
            continue
        group, todo = {start}, [start]
        while todo:
            for value in by_id[todo.pop()]:
                new = by_value[value] - group
                group |= new
                todo += new
        done |= group
        out |= {(key, min(group), len(group)) for key in group}
    return out


def test_chains_hubs_and_single_records(spark):
    # Made-up ids and values: a shuffled chain, a value shared by many ids, nulls and repeated rows.
    ids = list(range(1000, 1300))
    random.Random(5).shuffle(ids)
    rows = [(i, f"chain {at + step}") for at, i in enumerate(ids) for step in (0, 1)]
    rows += [(i, "hub") for i in range(400)] + [(7, "hub"), (5000, None), (5001, None), (5002, "alone"), (-3, "hub")]
    found = identities.same_owner(spark.createDataFrame(rows, "id long, value string"))
    assert sorted(tuple(r) for r in found.collect()) == sorted(groups(rows))
    assert identities.same_owner(spark.createDataFrame([], "id long, value string")).count() == 0


def test_emails_compare_without_case_and_white_space(spark):
    # Made-up addresses.
    df = spark.createDataFrame([(" Ä.B@x.org\n",), ("ä.b@X.ORG\t",), (" \t",), (None,)], "email string")
    found = [r[0] for r in df.select(identities.plain_email(df.email)).collect()]
    assert found == ["ä.b@x.org", "ä.b@x.org", None, None]


def test_customer_identities_equal_a_plain_search(spark, odd):
    def plain(email):
        return (email.strip(" \t\r\n").lower() or None) if isinstance(email, str) else None

    pairs = [(r["id"], plain(r["email"])) for r in spark.read.parquet(f"{odd}/bank_customers.parquet").collect()
             if r["id"] is not None]
    for r in tables.change_log(spark, odd).filter("topic = 'corebank.public.customers'").collect():
        try:
            event = json.loads(bytes(r["value"]).decode("utf-8"))
            event = event["payload"] if "payload" in event else event
            after = event.get("after") or {}
        except (TypeError, ValueError, AttributeError):
            continue
        if isinstance(after, dict) and after.get("id") is not None:
            pairs.append((after["id"], plain(after.get("email"))))
    assert len(pairs) > 100
    assert sorted(tuple(r) for r in customer_identities(spark, odd).collect()) == sorted(groups(pairs))
