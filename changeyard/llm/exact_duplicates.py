"""Exact duplicates: equal texts found by combining copies in three steps.

Copies are combined within each task, then within salted groups of a digest,
and the winners of the salts are combined last.  Every step groups by the full
text beside its digest, so texts with equal digests are never taken for equal.
A group of any size is spread over the salts and no step holds it in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeyard.llm.common import lower_ascii, materialize, pick

SALTS = 64


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest_digits: int = 64) -> DataFrame:
    """Group texts that are equal after lower-casing A-Z: one row per row of ``docs``.

    Returns doc_id, keep_id (the largest doc_id of the group, whose row stays),
    group_size, kept and text_sha256 (of the normalised text).  A null text
    counts as empty.  Rows without id never win over rows with one.  If the row
    that stays occurs repeatedly, one of its copies is marked kept.  An empty
    table gives an empty result.  ``digest_digits`` shortens the digest that
    groups texts; the result does not depend on it.
    """
    text = lower_ascii(F.coalesce("text", F.lit("")))
    rows = (pick(docs, doc_id=id_col, text=text_col).select("doc_id", text.alias("text"))
            .withColumn("text_sha256", F.sha2("text", 256))
            .withColumn("digest", F.substring("text_sha256", 1, digest_digits))
            # Rows of one id share a salt, so repeated rows meet again below.
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")))

    salted = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("best"), F.count(F.lit(1)).alias("n"))
    groups = salted.groupBy("digest", "text").agg(
        F.max("best").alias("keep_id"), F.sum("n").alias("group_size"), F.collect_set("salt").alias("salts"))
    texts = F.count(F.lit(1)).over(Window.partitionBy("digest"))
    winners = materialize(groups.drop("text").withColumn("texts", texts), "duplicate-groups")

    by_digest = winners.filter("texts = 1").select("digest", "keep_id", "group_size", F.explode("salts").alias("salt"))
    found = rows.drop("text").join(by_digest, ["digest", "salt"])
    clashing = winners.filter("texts > 1").select("digest").distinct()
    if not clashing.isEmpty():
        # Different texts under one digest: only the text itself tells their rows apart.
        by_text = groups.join(clashing, "digest", "left_semi").drop("salts")
        found = found.unionByName(rows.join(by_text, ["digest", "text"]).select(found.columns))
    copies = Window.partitionBy("digest", "salt", "doc_id", "text_sha256").orderBy("keep_id")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(copies) == 1)
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")
