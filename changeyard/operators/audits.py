"""Audits of SCD2 histories, computed per key without pairing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECKS = ("open_rows", "overlap", "gap", "empty_period")


def history_checks(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Breach counts of the type-2 laws for one history.

    * open_rows - keys whose number of open rows (NULL valid_to) is not 1;
    * overlap - pairs of a key's rows whose periods intersect, counted with a
      sweep over period starts and ends instead of a self-join;
    * gap - consecutive rows where valid_to differs from the next valid_from;
    * empty_period - rows whose valid_to is not after valid_from.
    """
    h = history.select(F.col(key).alias("_k"), "valid_from", "valid_to", "scd_id")
    open_rows = (h.groupBy("_k").agg(F.count_if(F.col("valid_to").isNull()).alias("_open"))
                 .agg(F.count_if(F.col("_open") != 1).alias("breaches")))

    by_start = Window.partitionBy("_k").orderBy("valid_from", "scd_id")
    gaps = (h.withColumn("_next", F.lead("valid_from").over(by_start))
            .agg(F.count_if(F.col("_next").isNotNull()
                            & (F.col("valid_to").isNull() | (F.col("valid_to") != F.col("_next"))))
                 .alias("breaches")))

    empty = h.agg(F.count_if(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from")))
                  .alias("breaches"))

    # Sweep: at each start, rows already started minus rows already ended are
    # the earlier periods still open, i.e. the pairs this row overlaps.
    proper = h.filter(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    points = proper.select("_k", F.col("valid_from").alias("_t"), F.lit(1).alias("_start")) \
        .unionByName(proper.filter(F.col("valid_to").isNotNull())
                     .select("_k", F.col("valid_to").alias("_t"), F.lit(0).alias("_start")))
    sweep = Window.partitionBy("_k").orderBy("_t", "_start").rowsBetween(Window.unboundedPreceding, -1)
    overlap = (points.withColumn("_started", F.coalesce(F.sum("_start").over(sweep), F.lit(0)))
               .withColumn("_ended", F.coalesce(F.sum(1 - F.col("_start")).over(sweep), F.lit(0)))
               .filter(F.col("_start") == 1)
               .agg(F.coalesce(F.sum(F.col("_started") - F.col("_ended")), F.lit(0)).alias("breaches")))

    parts = [(name, df) for name, df in (("open_rows", open_rows), ("overlap", overlap), ("gap", gaps),
                                         ("empty_period", empty))]
    out = None
    for name, df in parts:
        row = df.select(F.lit(table_name).alias("table_name"), F.lit(name).alias("check_name"),
                        F.col("breaches").cast(T.LongType()).alias("breaches"))
        out = row if out is None else out.unionByName(row)
    return out
