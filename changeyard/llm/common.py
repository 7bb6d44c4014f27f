"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeyard.session import new_workspace

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rows of one key are numbered in this many independent chunks.
NUMBERING_CHUNKS = 256

# Bits in one block of Spark's bitmap functions.
BITMAP_BLOCK = 32768


def pick(df: DataFrame, **names: str) -> DataFrame:
    """Select columns by exact name under new names; all other columns are left out.

    Extra columns may therefore have any name, also one that an operator adds
    or one that differs from an input column only in case.
    """
    placed = df.toDF(*[f"_{i}" for i in range(len(df.columns))])
    return placed.select(*[F.col(f"_{df.columns.index(source)}").alias(name) for name, source in names.items()])


def lower_ascii(text: Column) -> Column:
    """Text with A-Z lower-cased and every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read rather than a
    recomputation, and gives later joins the true size of the table.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, column: str, name: str) -> Iterator[DataFrame]:
    """Write ``df`` to a fresh shared folder in buckets of ``column`` and read it back while the context lasts.

    Joins and groupings by that column then leave the rows where they are.  The
    table is known to the session only for that time; its files stay.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    table = "bucketed_" + uuid.uuid4().hex
    # With fewer buckets than shuffle partitions Spark may prefer to move the rows.
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table, format="parquet")
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], spread: str, name: str = "row_index",
                size: Column | None = None, before: str | None = None) -> DataFrame:
    """Number the rows of every key from 0 without gaps, a hot key in many tasks.

    The rows of a key are dealt into chunks by a hash of ``spread``.  Each chunk
    is numbered on its own and starts where the chunks before it end, so no
    task holds more than one chunk of a key.  With ``size``, column ``before``
    gets the total size of all earlier rows of the key.
    """
    chunk = F.pmod(F.xxhash64(spread), F.lit(NUMBERING_CHUNKS)).cast("int")
    rows = df.withColumn("_chunk", chunk).withColumn("_size", size if size is not None else F.lit(0).cast("long"))
    totals = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_rows"), F.sum("_size").alias("_sizes"))
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_chunk").alias("_c"),
                           F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"),
                           F.coalesce(F.sum("_sizes").over(earlier), F.lit(0)).alias("_start_size"))
    same = F.col("_chunk") == F.col("_c")
    for i, key in enumerate(keys):
        same &= F.col(key).eqNullSafe(F.col(f"_k{i}"))
    within = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    out = rows.withColumn("_rank", F.row_number().over(within) - 1)
    if before:
        running = F.sum("_size").over(within.rowsBetween(Window.unboundedPreceding, -1))
        out = out.withColumn("_running", F.coalesce(running, F.lit(0)))
    out = out.join(starts, same).withColumn(name, (F.col("_start") + F.col("_rank")).cast("long"))
    if before:
        out = out.withColumn(before, F.col("_start_size") + F.col("_running"))
    return out.select(*df.columns, name, *([before] if before else []))


def bit_table(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """A table of 2**bits flags, true where the low bits of some key point.

    The table has a fixed size whatever the number of keys.  A key that is in
    ``keys`` always finds its flag set; others rarely do.
    """
    slot = F.pmod(F.col(column), F.lit(1 << bits)) + 1  # bitmap blocks count from 1
    blocks = (keys.select(slot.alias("_slot"))
              .groupBy(F.bitmap_bucket_number("_slot").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_slot")).alias("flags")))
    table = np.zeros(max(1 << bits, BITMAP_BLOCK), dtype=bool)
    for row in blocks.toLocalIterator():
        start = (row["block"] - 1) * BITMAP_BLOCK
        table[start:start + BITMAP_BLOCK] = np.unpackbits(np.frombuffer(row["flags"], np.uint8), bitorder="little")
    return table
