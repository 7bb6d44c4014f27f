"""Ordered per-key window work that stays balanced when one key is hot.

A plain ``lead() OVER (PARTITION BY key ORDER BY t)`` sends every row of a key
to one task.  When a single key carries a large share of the table (a
clearing account, a bot user) that task becomes the whole job.  Here hot
keys are split into ordered sub-ranges of ``t`` first; each sub-range is
windowed on its own and the boundary rows borrow the first value of the next
non-empty sub-range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per key above which the key is split.  Keys above it number at most
# total_rows / HOT_KEY_ROWS, which bounds the broadcast list of hot keys.
HOT_KEY_ROWS = 2_000_000


def _as_number(df: DataFrame, col: str) -> F.Column:
    """An order-preserving double for numeric and time columns (times as epoch microseconds)."""
    dtype = df.schema[col].dataType.simpleString()
    if dtype == "timestamp_ntz":
        return F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"),
                                F.col(col)).cast("double")
    if dtype == "timestamp":
        return F.unix_micros(F.col(col)).cast("double")
    if dtype == "date":
        return F.unix_date(F.col(col)).cast("double")
    return F.col(col).cast("double")


def split_hot_keys(df: DataFrame, keys: list[str], order_col: str, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``_part``: 0 for ordinary keys, an ordered sub-range index for hot keys.

    Sub-ranges cut the key's ``order_col`` span into equal widths, about
    ``hot_rows`` rows each when the values are spread evenly.
    """
    position = _as_number(df, order_col)
    stats = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(position).alias("_lo"),
                                   F.max(position).alias("_hi"))
             .filter(F.col("_n") > hot_rows))
    # At most total_rows / hot_rows keys pass the filter, so the list is small by construction.
    hot = F.broadcast(stats.withColumn("_parts", F.ceil(F.col("_n") / F.lit(hot_rows))))
    width = (F.col("_hi") - F.col("_lo") + F.lit(1.0)) / F.col("_parts")
    part = F.floor((position - F.col("_lo")) / width).cast("bigint")
    joined = df.join(hot, keys, "left")
    return joined.withColumn("_part", F.coalesce(part, F.lit(0).cast("bigint"))) \
        .drop("_n", "_lo", "_hi", "_parts")


def lead_by_key(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, out_col: str,
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the next row of the same key in ``order_cols`` order.

    Equivalent to ``lead(value_col) OVER (PARTITION BY keys ORDER BY order_cols)``.
    """
    parted = split_hot_keys(df, keys, order_cols[0], hot_rows)
    order = [F.col(c) for c in order_cols]
    inner = Window.partitionBy(*keys, "_part").orderBy(*order)
    with_lead = parted.withColumn("_next", F.lead(value_col).over(inner)) \
        .withColumn("_last", F.lead(F.lit(1)).over(inner).isNull())
    firsts = (parted.groupBy(*keys, "_part")
              .agg(F.min_by(F.col(value_col), F.struct(*order)).alias("_first"))
              .withColumn("_next_part_first",
                          F.lead("_first").over(Window.partitionBy(*keys).orderBy("_part")))
              .select(*keys, "_part", "_next_part_first"))
    joined = with_lead.join(firsts, [*keys, "_part"], "left")
    value = F.when(F.col("_last"), F.col("_next_part_first")).otherwise(F.col("_next"))
    return joined.withColumn(out_col, value).drop("_part", "_next", "_last", "_next_part_first")


def carry_forward_by_key(df: DataFrame, keys: list[str], order_cols: list[str], value_col: str, out_col: str,
                         hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Add ``out_col`` = the last non-null ``value_col`` at or before each row of its key.

    Equivalent to ``last(value_col, ignorenulls) OVER (PARTITION BY keys ORDER BY
    order_cols ROWS UNBOUNDED PRECEDING)``; rows of a sub-range with no value
    before them take the last value of the earlier sub-ranges.
    """
    parted = split_hot_keys(df, keys, order_cols[0], hot_rows)
    order = [F.col(c) for c in order_cols]
    inner = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    within = parted.withColumn("_carried", F.last(value_col, ignorenulls=True).over(inner))
    lasts = (parted.filter(F.col(value_col).isNotNull()).groupBy(*keys, "_part")
             .agg(F.max_by(F.col(value_col), F.struct(*order)).alias("_last"))
             .withColumn("_before", F.last("_last", ignorenulls=True).over(
                 Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
             .select(*keys, "_part", "_before"))
    joined = within.join(lasts, [*keys, "_part"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_carried"), F.col("_before"))) \
        .drop("_part", "_carried", "_before")
