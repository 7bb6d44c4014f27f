"""Keyed pseudonyms for ids, computed with built-in functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64  # bytes in a block of SHA-256


def pseudonym(value: Column, kind: str, secret: bytes) -> Column:
    """HMAC-SHA-256 of an id in hexadecimal; null for a null id.

    Equal ids of one ``kind`` have equal pseudonyms under the same secret.
    Without the secret, trying all ids does not find one.  The secret shapes
    the query plan, so plans and event logs of such jobs must stay private.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")
    key = (hashlib.sha256(secret).digest() if len(secret) > BLOCK else secret).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), value.cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
