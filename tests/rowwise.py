"""Plain-Python versions of the warehouse rules, used as brute-force models in tests.

They read Parquet with pyarrow and apply the rules row by row, so they are
only suitable for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pyarrow.parquet as pq

CAPTURED = ("customers", "accounts", "transactions")


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def decode(base: str, tables=CAPTURED) -> list[dict]:
    """Distinct messages of captured tables with reason or decoded event."""
    seen = {}
    for r in load(base, "change_log"):
        if r["topic"].rsplit(".", 1)[-1] in tables:
            seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for r in seen.values():
        rec = dict(r, table_name=r["topic"].rsplit(".", 1)[-1], reason=None, ev=None)
        v = r["value"]
        if v is None:
            rec["reason"] = "null_value"
        else:
            try:
                text = v.decode("utf-8")
            except UnicodeDecodeError:
                rec["reason"] = "bad_utf8"
            else:
                try:
                    doc = json.loads(text)
                except ValueError:
                    rec["reason"] = "bad_json"
                else:
                    wrapped = isinstance(doc, dict) and "payload" in doc
                    ev = doc["payload"] if wrapped else doc
                    if isinstance(ev, dict):
                        rec.update(ev=ev, wrapped=wrapped)
                    else:
                        rec["reason"] = "not_object"
        out.append(rec)
    return out


def parse_ts(text):
    if not isinstance(text, str):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def lsn_of(m: dict) -> int:
    src = m["ev"].get("source")
    lsn = src.get("lsn") if isinstance(src, dict) else None
    return int(lsn) if isinstance(lsn, int) else m["offset"]


def versions(base: str, table: str, extract: str, as_of: dt.datetime, decoded: list[dict]) -> list[tuple]:
    """(id, created_at, _lsn, row) for extract rows and images that arrived before ``as_of``."""
    out = []
    for r in load(base, extract):
        row = {k: (float(v) if isinstance(v, decimal.Decimal) else v) for k, v in r.items()}
        c = r["created_at"]
        out.append((r["id"], c.astimezone(dt.timezone.utc).replace(tzinfo=None) if c else None, -1, row))
    cutoff = as_of.replace(tzinfo=dt.timezone.utc)
    for m in decoded:
        if m["reason"] or m["table_name"] != table:
            continue
        after = m["ev"].get("after")
        if not isinstance(after, dict) or not after or m["timestamp"] >= cutoff:
            continue
        out.append((after.get("id"), parse_ts(after.get("created_at")), lsn_of(m), after))
    return out


def latest(vs: list[tuple], tie: str | None = None) -> dict:
    def rank(v):
        return (v[1] is None, v[1] or dt.datetime.min, v[2], (v[3].get(tie) or "") if tie else "")
    best = {}
    for v in vs:
        if v[0] not in best or rank(v) > rank(best[v[0]]):
            best[v[0]] = v
    return best
