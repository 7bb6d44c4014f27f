"""The change feed, applied to empty tables, gives the warehouse's own tables."""

import collections
import datetime as dt

from changeyard.plans import feed
from changeyard.plans.warehouse import HISTORIES, open_warehouse
from changeyard.session import join, new_workspace

FIRST = [dt.datetime(2025, 2, 2), dt.datetime(2025, 2, 20)]
LATER = [dt.datetime(2025, 3, 15), dt.datetime(2025, 4, 2)]


def rows(df, columns):
    return collections.Counter(tuple(r) for r in df.select(*columns).collect())


def test_published_changes_rebuild_every_table(spark, odd):
    wh = open_warehouse(spark, odd, root=join(new_workspace(spark, "t-feed"), "wh"))
    keys = {name: [key, "valid_from"] for name, (_, key) in HISTORIES.items()} | {feed.FACT: ["transaction_id"]}
    early = {}
    for runs in (FIRST, LATER):
        wh.run_series(runs)
        feed.publish_changes(wh)
        feed.publish_changes(wh)  # nothing new to publish
        for name, key in keys.items():
            changes = feed.published_changes(wh, name)
            table = wh.table(name)
            assert rows(feed.apply_changes(changes, key), table.columns) == rows(table, table.columns), name
            assert max(rows(changes, ["as_of", *key]).values()) == 1, name
            earlier = rows(changes.filter(changes.as_of <= FIRST[-1]), sorted(changes.columns))
            assert early.setdefault(name, earlier) == earlier, name

    # Each run's inserts are the rows whose key the table did not hold after the run before.
    for name, key in keys.items():
        known = set()
        for run in FIRST + LATER:
            now = set(rows(wh.table(name, run), key))
            changed = feed.published_changes(wh, name).filter(f"as_of = timestamp_ntz'{run}'")
            assert set(rows(changed.filter("change = 'insert'"), key)) == now - known, (name, run)
            assert set(rows(changed.filter("change = 'update'"), key)) <= known, (name, run)
            known = now
