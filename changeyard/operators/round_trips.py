"""Money that returns to the account it left, by way of one or two others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_cycles(pairs: DataFrame) -> DataFrame:
    """Triples of accounts (a, b, c) with a pair a to b, b to c and c to a, in each of the three orders.

    ``pairs(source, target)`` are distinct and name two different accounts.
    Paths are only joined at the account with the fewest partners of the three,
    so a busy account is never the middle of a join of all its partners.
    """
    both = pairs.select(F.col("source").alias("account"), F.col("target").alias("partner")).union(
        pairs.select("target", "source")).distinct()
    partners = both.groupBy("account").agg(F.count(F.lit(1)).alias("n"))
    ranked = (pairs.join(partners.select(F.col("account").alias("source"), F.struct("n", "account").alias("_s")), "source")
              .join(partners.select(F.col("account").alias("target"), F.struct("n", "account").alias("_t")), "target"))
    leaving = ranked.filter("_s < _t").select(F.col("source").alias("a"), F.col("target").alias("b"))
    entering = ranked.filter("_t < _s").select(F.col("target").alias("a"), F.col("source").alias("c"))
    closing = pairs.select(F.col("source").alias("b"), F.col("target").alias("c"))
    found = leaving.join(entering, "a").join(closing, ["b", "c"])
    orders = F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b"), F.col(z).alias("c"))
                       for x, y, z in ("abc", "bca", "cab")])
    return found.select(F.explode(orders).alias("cycle")).select("cycle.*")


def round_trips(transfers: DataFrame, days: int = 30) -> DataFrame:
    """Round trips of two or three transfers, each later than the one before, within ``days`` of the first.

    Reads transaction_id, account_id, related_account_id, transaction_time and
    amount.  Transfers without time or counterparty, or to the same account,
    take no part.  Returns the ids in order (third_id null for two transfers),
    the account where the trip starts and ends, its first and last time, and
    the smallest known amount.
    """
    moves = transfers.filter("account_id <> related_account_id AND transaction_time IS NOT NULL").select(
        F.col("account_id").alias("source"), F.col("related_account_id").alias("target"),
        F.struct(F.col("transaction_id").alias("id"), F.col("transaction_time").alias("time"), "amount").alias("move"))

    def leg(source: str, target: str, name: str) -> DataFrame:
        return moves.select(F.col("source").alias(source), F.col("target").alias(target), F.col("move").alias(name))

    def follows(earlier: str, later: str):
        in_time = F.col(f"{later}.time") <= F.col("first.time") + F.make_dt_interval(F.lit(days))
        return (F.col(f"{later}.time") > F.col(f"{earlier}.time")) & in_time

    def trips(df: DataFrame, last: str, third) -> DataFrame:
        amounts = [F.col(f"{name}.amount") for name in dict.fromkeys(("first", "second", last))]
        return df.select(F.col("first.id").alias("first_id"), F.col("second.id").alias("second_id"), third.alias("third_id"),
                         F.col("a").alias("account_id"), F.col("first.time").alias("started_at"),
                         F.col(f"{last}.time").alias("ended_at"), F.least(*amounts).alias("amount"))

    two = leg("a", "b", "first").join(leg("b", "a", "second"), ["a", "b"]).filter(follows("first", "second"))
    cycles = account_cycles(moves.select("source", "target").distinct())
    three = (cycles.join(leg("a", "b", "first"), ["a", "b"])
             .join(leg("b", "c", "second"), ["b", "c"]).filter(follows("first", "second"))
             .join(leg("c", "a", "third"), ["c", "a"]).filter(follows("second", "third")))
    return trips(two, "second", F.lit(None).cast("string")).union(trips(three, "third", F.col("third.id")))
