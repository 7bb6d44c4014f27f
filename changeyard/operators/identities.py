"""Records that belong together because they share a value, directly or through other records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.session import join, new_workspace


def plain_email(email: Column) -> Column:
    """An email for comparison: lower case, without white space around it; null if blank."""
    plain = F.lower(F.btrim(email, F.lit(" \t\r\n")))
    return F.when(plain != "", plain)


def same_owner(values: DataFrame) -> DataFrame:
    """Group the ids of ``values(id, value)`` that share values, over chains of any length.

    Returns (id, root, members): root is the smallest id of the group, members
    its size.  Null values link nothing; an id that shares no value is alone.
    Each value links its ids to the smallest of them only, so a value that very
    many ids share adds one link per id.
    """
    values = values.filter("id IS NOT NULL").distinct()
    least = values.filter("value IS NOT NULL").groupBy("value").agg(F.min("id").alias("least"))
    links = values.join(least, "value").filter("id > least").select("id", "least").distinct()
    roots = _roots(links)
    members = (values.select("id").distinct().join(roots, "id", "left")
               .select("id", F.coalesce("root", "id").alias("root")))
    return members.join(members.groupBy("root").agg(F.count(F.lit(1)).alias("members")), "root") \
        .select("id", "root", "members")


def _roots(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, root).

    In each round an id learns the smallest root among its neighbours, tells its
    own root about it, and then takes its root's root.  Groups merge as wholes,
    so the rounds grow with the logarithm of the longest chain.  Every round is
    written to the shared folder.
    """
    spark, folder = links.sparkSession, new_workspace(links.sparkSession, "identities")
    both = (links.select("id", F.col("least").alias("near"))
            .union(links.select(F.col("least").alias("id"), F.col("id").alias("near"))))
    both.write.parquet(join(folder, "links"))
    both = spark.read.parquet(join(folder, "links"))
    roots = both.select("id", F.col("id").alias("root")).distinct()
    total, turn = None, 0
    while True:
        heard = both.join(roots.withColumnRenamed("id", "near"), "near").groupBy("id").agg(F.min("root").alias("heard"))
        known = roots.join(heard, "id")
        told = known.groupBy(F.col("root").alias("id")).agg(F.min("heard").alias("root"))
        better = (known.select("id", F.least("root", "heard").alias("root")).union(told)
                  .groupBy("id").agg(F.min("root").alias("root")))
        above = better.select(F.col("id").alias("root"), F.col("root").alias("top"))
        better.join(above, "root").select("id", F.col("top").alias("root")).write.parquet(join(folder, f"round-{turn}"))
        roots = spark.read.schema("id long, root long").parquet(join(folder, f"round-{turn}"))
        # Roots only ever get smaller, so an equal sum means that none changed.
        earlier, total = total, roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
        if total == earlier:
            return roots
        turn += 1
