"""Decoding of change-event message bodies with Spark's variant type.

A body decodes when it is valid UTF-8, is exactly one JSON document, and its
event is a JSON object.  ``try_parse_json`` stops after the first complete
value and ignores what follows it, so the body is parsed as ``[body,0]``:
trailing content then becomes a syntax error or an extra array element, both
of which are rejected.  The event is ``body.payload`` when the body is an
object with a ``payload`` key (the converter's schema envelope), else the body
itself (schema-less converters).  Everything here is a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a message cannot be decoded, in the order they are tested.
REJECT_REASONS = ("null_value", "bad_utf8", "bad_json", "not_object")

JSON_WS = " \t\r\n"

# Types that Spark reports for JSON numbers, without precision.
INTEGERS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
FRACTIONS = ["DECIMAL", "DOUBLE", "FLOAT"]


def as_object(v: Column) -> Column:
    """The top-level fields of a variant as ``map<string, variant>``; NULL unless it holds a JSON object.

    Cheaper than ``schema_of_variant``, which walks every nested value.
    """
    return F.try_variant_get(v, "$", "map<string,variant>")


def fitting_value(v: Column, path: str, kind: str) -> Column:
    """The value at ``path`` as a bigint, double or string; NULL where its JSON type is another.

    Numbers and texts are not converted into each other.
    """
    types = {"bigint": INTEGERS, "double": [*INTEGERS, *FRACTIONS], "string": ["STRING"]}[kind]
    # One look at the type: each further mention in a condition would read the value from the image again.
    found = F.substring_index(F.schema_of_variant(F.try_variant_get(v, path, "variant")), "(", 1)
    return F.when(found.isin(types), F.try_variant_get(v, path, kind))


def is_object(v: Column) -> Column:
    """True when a variant holds a JSON object (False for other values, NULL for SQL NULL)."""
    return F.when(v.isNotNull(), as_object(v).isNotNull())


def json_type(v: Column) -> Column:
    """JSON type of a variant: null, boolean, integer, fraction, string, object or array.

    Numbers written without '.', 'e' or 'E' parse as integers; others as
    decimals or doubles, which are reported as fractions.
    """
    schema = F.schema_of_variant(v)
    return (F.when(F.is_variant_null(v), F.lit("null"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema.isin(INTEGERS), F.lit("integer"))
            .when(F.startswith(schema, F.lit("DECIMAL")) | schema.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
            .when(schema == "STRING", F.lit("string"))
            .when(F.startswith(schema, F.lit("OBJECT")), F.lit("object"))
            .when(F.startswith(schema, F.lit("ARRAY")), F.lit("array"))
            .otherwise(F.lower(schema)))


def decode_stages(value: Column) -> list[dict[str, Column]]:
    """Projections that decode a binary message body, applied in order.

    Each stage refers to the previous stages' columns by name, so every
    parse happens once per row (Catalyst keeps non-trivial expressions that
    are referenced several times in their own projection).  The final columns
    are ``reason`` (NULL when the body decodes), ``event``, ``wrapped``,
    ``op``, ``lsn``, ``ts_ms``, ``after``, ``has_image``, ``empty_after``,
    ``after_id`` and ``before_id``; helper columns start with ``_``.
    """
    text = value.cast("string")
    doc = F.col("_doc")
    one_document = (F.try_variant_get(doc, "$[1]", "int") == 0) & \
        F.try_variant_get(doc, "$[2]", "variant").isNull()
    # A body such as "{},0] x" closes the array itself.  With the 0 in front it has a third value.
    closes_array = F.col("_text").rlike(r",[^{}\[\],:]*\]")
    shifted = F.try_parse_json(F.concat(F.lit("[0,"), F.col("_text"), F.lit("]")))
    one_document &= F.when(closes_array, F.try_variant_get(shifted, "$[2]", "variant").isNull()).otherwise(True)
    root_is_object = F.startswith(F.ltrim(F.col("_text"), F.lit(JSON_WS)), F.lit("{"))
    root = F.col("_root")
    wrapped = F.col("wrapped")
    event = F.col("event")
    after = F.col("after")
    after_fields = F.col("_after_fields")
    return [
        {"_text": text},
        {"_doc": F.try_parse_json(F.concat(F.lit("["), F.col("_text"), F.lit(",0]")))},
        {"_root": F.when(one_document, F.try_variant_get(doc, "$[0]", "variant")),
         "_root_is_object": root_is_object},
        {"_payload": F.when(F.col("_root_is_object"), F.try_variant_get(root, "$.payload", "variant"))},
        {"wrapped": F.coalesce(F.col("_payload").isNotNull(), F.lit(False))},
        {"event": F.when(wrapped, F.col("_payload")).otherwise(root)},
        {"_event_is_object": F.when(wrapped, is_object(event)).otherwise(F.col("_root_is_object")),
         "after": F.try_variant_get(event, "$.after", "variant"),
         "op": F.try_variant_get(event, "$.op", "string"),
         "lsn": F.try_variant_get(event, "$.source.lsn", "bigint"),
         "ts_ms": F.try_variant_get(event, "$.source.ts_ms", "bigint"),
         "before_id": F.try_variant_get(event, "$.before.id", "bigint")},
        {"reason": F.when(value.isNull(), F.lit("null_value"))
                    .when(~F.is_valid_utf8(F.col("_text")), F.lit("bad_utf8"))
                    .when(root.isNull(), F.lit("bad_json"))
                    .when(~F.col("_event_is_object"), F.lit("not_object")),
         "_after_fields": as_object(after),
         "after_id": F.try_variant_get(after, "$.id", "bigint")},
        {"has_image": F.coalesce(F.size(after_fields) > 0, F.lit(False)),
         "empty_after": after.isNull() | F.coalesce(F.is_variant_null(after), F.lit(False)) |
         F.coalesce(F.size(after_fields) == 0, F.lit(False))},
    ]


def decode_body(df, value: str = "value"):
    """Add the decoding columns of ``decode_stages`` to a DataFrame of messages."""
    out = df
    for stage in decode_stages(F.col(value)):
        out = out.withColumns(stage)
    return out.drop(*[c for c in out.columns if c.startswith("_") and c not in df.columns])
