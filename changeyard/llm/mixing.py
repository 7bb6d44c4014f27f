"""Mixing sources to target weights by Pfair scheduling.

Every source is cut into blocks of equal volume.  In a period of equal slots, a
source of weight w must have received its i-th block after slot i / w begins
and before slot (i + 1) / w ends.  Serving the released block with the earliest
deadline in each slot meets all deadlines, so at any point each source is less
than one block away from its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import number_rows, pick

# Weights are rounded to multiples of 1 / slots of the period.
SLOTS_PER_SOURCE = 64


def whole_shares(weights: Mapping[str | None, float], slots: int) -> dict[str | None, int]:
    """Slots of a period for each source: at least one, summing to ``slots``, nearest to the weights."""
    total = sum(weights.values())
    ideal = {s: w / total * slots for s, w in weights.items()}
    shares = {s: max(1, int(x)) for s, x in ideal.items()}
    by_need = sorted(ideal, key=lambda s: (shares[s] - ideal[s], str(s)))
    while (gap := slots - sum(shares.values())) > 0:
        for source in by_need[:gap]:
            shares[source] += 1
    while sum(shares.values()) > slots:
        shares[max(shares, key=lambda s: (shares[s] - ideal[s], shares[s], str(s)))] -= 1
    return shares


def pfair_period(shares: Mapping[str | None, int]) -> list[tuple[str | None, int, int, int, int]]:
    """One period of the schedule: (source, block, slot, release, deadline) in slot order."""
    slots = sum(shares.values())
    windows = sorted((i * slots // n, -(-(i + 1) * slots // n), rank, i, source)
                     for rank, (source, n) in enumerate(shares.items()) for i in range(n))
    ready, period, at = [], [], 0
    for slot in range(slots):
        while at < len(windows) and windows[at][0] <= slot:
            release, deadline, rank, i, source = windows[at]
            heapq.heappush(ready, (deadline, rank, i, release, source))
            at += 1
        deadline, _, i, release, source = heapq.heappop(ready)
        period.append((source, i, slot, release, deadline))
    return period


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None, block_size: int = 1 << 20,
                temperature: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Give every row its place in a mixture of the sources.

    Volume is UTF-8 bytes plus one per text.  ``weights`` gives each source's
    share of the mixture; by default it is proportional to the source's volume
    to the power ``temperature``, which lifts small sources.  Sources missing
    in ``weights`` get the smallest weight given.  Once a source is used up its
    slots stay empty and the others keep their ratios; no row is dropped or
    repeated.

    Returns doc_id, source, size, block (of the source), slot (of the mixture),
    release, deadline and offset (bytes of the source before the row).  Reading
    rows by slot, then offset, gives the mixture.  Rows without source form a
    source of their own; null texts have size 1; an empty table gives an empty
    result.  The sources are a short list, as the weights are settings.
    """
    rows = pick(docs, doc_id=id_col, text=text_col, source=source_col).select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"))
    volumes = {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    if weights is None:
        weights = {s: v ** temperature for s, v in volumes.items()}
    present = {s: weights.get(s, min(weights.values())) for s in sorted(volumes, key=str)}
    shares = whole_shares(present, SLOTS_PER_SOURCE * len(present)) if present else {}
    slots = sum(shares.values())
    plan = docs.sparkSession.createDataFrame(
        [(s, shares[s], i, slot, release, deadline) for s, i, slot, release, deadline in pfair_period(shares)],
        "planned string, blocks long, place long, at long, release long, deadline long")

    spread = rows.withColumn("_spread", F.xxhash64("doc_id", F.lit("mixture")))
    placed = number_rows(spread, ["source"], ["_spread", "doc_id", "size"], "doc_id", "_row", F.col("size"), "offset")
    placed = placed.withColumn("block", F.floor(F.col("offset") / F.lit(block_size)).cast("long"))
    share = F.create_map(*[F.lit(x) for s, n in shares.items() for x in (_name(s), n)]) if shares else F.lit(None)
    named = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    placed = placed.withColumn("_blocks", share[named].cast("long") if shares else F.lit(1).cast("long"))
    period = F.floor(F.col("block") / F.col("_blocks")) * slots
    return (placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("planned"))
                        & (F.col("block") % F.col("_blocks") == F.col("place")))
            .select("doc_id", "source", "size", "block", *[(period + F.col(c)).cast("long").alias(a) for c, a in
                    (("at", "slot"), ("release", "release"), ("deadline", "deadline"))], "offset"))


def _name(source: str | None) -> str:
    return "" if source is None else f"={source}"
