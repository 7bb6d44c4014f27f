"""Decoding of change messages: envelopes, rejects, redelivery and routing."""

import json

from pyspark.sql import functions as F

from changeyard.operators import cdc

SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def event(after, op="c", lsn=None, wrapped=True, before=None):
    body = {"before": before, "after": after, "op": op, "source": {"ts_ms": 1738368451698}}
    if lsn is not None:
        body["source"]["lsn"] = lsn
    return json.dumps({"schema": {}, "payload": body} if wrapped else body).encode()


def messages(spark, values, topic="corebank.public.accounts"):
    import datetime as dt
    rows = [(None, v, topic, 0, i, dt.datetime(2025, 2, 1, 1, 0)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA)


# Made-up message bodies covering each envelope case.
CASES = [
    (event({"id": 1, "balance": 1.5}, "c", 10), None, True),
    (event({"id": 2}, "r", 11), None, True),
    (event({"id": 3}, "u"), None, True),
    (event(None, "d", 12, before={"id": 4}), None, False),
    (b'{"payload":{"after":{}}}', None, False),
    (b'{"after":{"id":5}}', None, True),
    (b"{x", "bad_json", False),
    (b"", "bad_json", False),
    (b'{"a":1} trailing', "bad_json", False),
    (b'{"a":1}{"b":2}', "bad_json", False),
    (b'{"a":1},0] x', "bad_json", False),
    (b'{"a":1}, "0" ] {', "bad_json", False),
    (b"[1]", "not_object", False),
    (b'"text"', "not_object", False),
    (b'{"payload":null}', "not_object", False),
    (b"\xff\xfe\x00garbage", "bad_utf8", False),
    (None, "null_value", False),
]


def test_envelope_cases(spark):
    from changeyard.functions.json import REJECT_REASONS
    decoded = cdc.captured_messages(messages(spark, [c[0] for c in CASES]), ["accounts"])
    got = {r["offset"]: r for r in decoded.select("offset", "reason", "has_image").collect()}
    assert {r["reason"] for r in got.values()} - {None} == set(REJECT_REASONS)
    for i, (_, reason, lands) in enumerate(CASES):
        assert got[i]["reason"] == reason, (i, got[i])
        assert bool(got[i]["has_image"]) == lands, (i, got[i])


def test_after_image_facts(spark):
    decoded = cdc.captured_messages(messages(spark, [c[0] for c in CASES]), ["accounts"])
    rows = {r["offset"]: r for r in cdc.after_images(decoded).collect()}
    assert rows[0]["wrapped"] and rows[0]["lsn"] == 10 and rows[0]["after_id"] == 1 and not rows[0]["empty_after"]
    assert rows[2]["lsn"] is None
    assert rows[3]["op"] == "d" and rows[3]["empty_after"] and rows[3]["after_id"] is None
    assert rows[4]["empty_after"]
    assert rows[5]["wrapped"] is False and rows[5]["after_id"] == 5
    assert set(rows) == {0, 1, 2, 3, 4, 5}


def test_log_position_falls_back_to_offset(spark):
    decoded = cdc.captured_messages(messages(spark, [c[0] for c in CASES]), ["accounts"])
    kept = cdc.drop_empty_images(decoded)
    lsn = {r["offset"]: r["_lsn"] for r in kept.select("offset", cdc.log_position(kept).alias("_lsn")).collect()}
    assert lsn == {0: 10, 1: 11, 2: 2, 5: 5}


def test_redelivered_copies_count_once(spark):
    body = event({"id": 7}, "c", 1)
    df = messages(spark, [body, body]).withColumn("offset", F.lit(3).cast("bigint"))
    df = df.unionByName(df)
    assert cdc.dedup_messages(df).count() == 1
    once = cdc.dedup_messages(df)
    assert cdc.dedup_messages(once).count() == once.count()


def test_route_keeps_copies_and_bad_values(spark):
    df = messages(spark, [b"{x", None], topic="corebank.public.transactions").unionByName(
        messages(spark, [b"{}"], topic="corebank.public.audit_log"))
    routed = cdc.route(df.unionByName(df), ["transactions", "accounts"])
    assert routed.count() == 4
    assert {r["table_name"] for r in routed.collect()} == {"transactions"}


def test_decode_matches_rowwise_model_on_odd_rows(spark, odd):
    from changeyard.plans.common import decoded_messages
    from tests.rowwise import decode

    expected = {(m["topic"], m["partition"], m["offset"]): m["reason"] for m in decode(odd)}
    got = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in decoded_messages(spark, odd).select("topic", "partition", "offset", "reason").collect()}
    assert got == expected


def test_values_of_another_json_type_become_null(spark):
    from changeyard.functions.json import fitting_value
    body = '{"n": 5, "f": 12.5, "s": "12.5", "o": {}, "z": null}'
    v = F.parse_json(F.lit(body))
    picks = [("n", "bigint"), ("n", "double"), ("n", "string"), ("f", "bigint"), ("f", "double"), ("s", "double"),
             ("s", "string"), ("o", "string"), ("z", "string"), ("gone", "bigint")]
    row = spark.range(1).select(*[fitting_value(v, f"$.{c}", t).alias(f"{c}_{t}") for c, t in picks]).first()
    assert tuple(row) == (5, 5.0, None, None, 12.5, None, "12.5", None, None, None)


def test_arrays_inside_a_body_are_accepted(spark):
    from changeyard.functions.json import decode_body
    body = b'{"after":{"id":6,"tags":[1,0]}}'
    row = decode_body(spark.createDataFrame([(body,)], "value binary")).select("reason", "after_id").first()
    assert tuple(row) == (None, 6)


def test_a_field_is_read_once_for_its_type_and_once_for_its_value(spark):
    from changeyard.functions.json import fitting_value
    for kind in ("bigint", "double", "string"):
        assert str(fitting_value(F.col("after"), "$.x", kind)).count("try_variant_get") == 2, kind
    values = ["1", "1.5", "1e300", '"1"', "true", "null", "{}", "[1]", "12345678901234567890"]
    v = F.parse_json("body")
    rows = spark.createDataFrame([(f'{{"x": {x}}}',) for x in values], "body string").select(
        *[fitting_value(v, "$.x", kind) for kind in ("bigint", "double", "string")]).collect()
    assert [tuple(r) for r in rows] == [
        (1, 1.0, None), (None, 1.5, None), (None, 1e300, None), (None, None, "1"), *[(None, None, None)] * 4,
        (None, 12345678901234567890.0, None)]
