"""Even shards that keep linked documents together, by balanced label propagation.

Documents start in evenly filled shards.  In each round a document wants to move
to the shard where most of its neighbours are.  Every shard has a fixed number
of places, and whole groups of neighbours take them: the few large groups first,
then all others.  A group that does not fit goes to a shard with room.  Documents
without neighbours, and groups that fit nowhere, fill the places that remain.
Shard sizes never change, while links between shards become fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeyard.llm.common import lower_ascii, materialize, number_rows, pick

ROUNDS = 4

# Groups above this part of a shard are placed one by one; there are few of them at any size of the table.
LARGE_PART = 8

# How often the other groups look for a shard with room before they are split.
TURNS = 5


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = ROUNDS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Deal all rows into shards of equal row counts (at most one apart).

    Rows whose texts are equal, but for the case of A-Z, are linked and kept
    together as far as the counts allow.  Returns doc_id, size (UTF-8 bytes of
    the text plus one), text_crc32, law ("rows": counts are even), shard, slot
    (0, 1, ... within the shard) and grown_shard (null: one more shard would
    deal all rows anew).  A null text has no bytes; it is linked with empty
    texts.  Repeated rows and rows without id are dealt like any other.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(pick(docs, doc_id=id_col, text=text_col).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(lower_ascii(text), 256).alias("topic"), F.monotonically_increasing_id().alias("node")), "shard-rows")
    linked = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = materialize(rows.join(linked, "topic").select("node", "topic"), "shard-links")
    placed = number_rows(balanced_shards(rows.select("node"), links, shards, rounds), ["shard"], ["node"], "node", "slot")
    return rows.join(placed, "node").select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"))


def balanced_shards(nodes: DataFrame, links: DataFrame, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Place ``nodes(node)`` in ``shards`` whose row counts differ by at most one.

    ``links(node, topic)`` says what nodes have in common: nodes that share a
    topic are neighbours.  ``node`` must be unique and not null.  Returns node
    and shard.  The rounds end early when nothing moves.
    """
    numbered = number_rows(nodes.select("node"), [], ["node"], "node")
    placed = materialize(numbered.select("node", (F.col("row_index") % shards).cast("int").alias("shard")), "shards")
    held = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    places = [held.get(s, 0) for s in range(shards)]
    links = _split_large_topics(links, max(places))
    for _ in range(rounds):
        moved = materialize(_deal(_wishes(placed, links), places), "shards")
        still = moved.filter("shard <> earlier").isEmpty()
        placed = moved.select("node", "shard")
        if still:
            break
    return placed


def _split_large_topics(links: DataFrame, most: int) -> DataFrame:
    """Cut topics that no shard can hold into pieces that fit, with room for uneven pieces."""
    large = (links.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most)
             .select("topic", F.ceil(F.col("n") / F.lit(max(0.75 * most, 1))).alias("pieces")))
    piece = F.pmod(F.xxhash64("node"), F.coalesce("pieces", F.lit(1)))
    # Fewer topics than shards exceed a shard for each topic that a node has.
    return links.join(large, "topic", "left").select("node", F.struct("topic", piece.alias("piece")).alias("topic"))


def _wishes(placed: DataFrame, links: DataFrame) -> DataFrame:
    """Add the shard that holds most neighbours of each node, and its group; null without neighbours."""
    counts = links.join(placed, "node").groupBy("topic", "shard").agg(F.count(F.lit(1)).alias("n"))
    votes = counts.groupBy("topic").agg(F.collect_list(F.struct("shard", "n")).alias("votes"))
    preferred = F.max_by("shard", F.struct("n", -F.col("shard")))
    wishes = (links.join(votes, "topic").select("node", F.xxhash64("topic").alias("group"), F.explode("votes").alias("vote"))
              .groupBy("node", F.col("vote.shard").alias("shard")).agg(F.sum("vote.n").alias("n"), F.min("group").alias("group"))
              .groupBy("node").agg(preferred.alias("wish"), F.min("group").alias("group")))
    return placed.join(wishes, "node", "left")


def _deal(wishes: DataFrame, places: list[int]) -> DataFrame:
    """Give the places to whole groups; all other nodes stay where there is room or fill what remains."""
    wishes = materialize(wishes, "shard-wishes")
    linked = wishes.filter("wish IS NOT NULL")
    homes, left = _place_groups(linked.groupBy("group", "wish").agg(F.count(F.lit(1)).alias("n")), places)
    linked = linked.join(homes, ["group", "wish"], "left").select("node", F.col("shard").alias("earlier"), "home")
    loose = linked.filter("home IS NULL").union(
        wishes.filter("wish IS NULL").select("node", F.col("shard").alias("earlier"), F.lit(None).cast("int").alias("home")))
    room = F.array(*[F.lit(n).cast("long") for n in left])
    loose = materialize(number_rows(loose.select("node", "earlier"), ["earlier"], ["node"], "node")
                        .withColumn("stays", F.col("row_index") < room[F.col("earlier")]), "shard-loose")
    stay = {r["earlier"]: r["count"] for r in loose.filter("stays").groupBy("earlier").count().collect()}
    left = [n - stay.get(s, 0) for s, n in enumerate(left)]
    rest = number_rows(loose.filter("NOT stays").select("node", "earlier"), [], ["node"], "node")
    return (linked.filter("home IS NOT NULL").select("node", "earlier", F.col("home").alias("shard"))
            .union(loose.filter("stays").select("node", "earlier", F.col("earlier").alias("shard")))
            .union(rest.select("node", "earlier", _free_shard(F.col("row_index"), left))))


def _place_groups(groups: DataFrame, places: list[int]) -> tuple[DataFrame, list[int]]:
    """Find a shard (home) for each group (group, wish, n) and count the places left.

    Groups that fit nowhere have no row in the result.
    """
    spark, left = groups.sparkSession, list(places)
    groups = materialize(groups.withColumn("shard", F.col("wish")), "shard-groups")
    limit = max(places) // LARGE_PART
    placed = []
    for row in groups.filter(F.col("n") > limit).orderBy(F.desc("n"), "group", "wish").collect():
        shard = row["wish"] if row["n"] <= left[row["wish"]] else left.index(max(left))
        if row["n"] <= left[shard]:
            left[shard] -= row["n"]
            placed.append((row["group"], row["wish"], shard))
    homes = spark.createDataFrame(placed, "group long, wish int, home int")
    groups = groups.filter(F.col("n") <= limit)
    for turn in range(TURNS):
        # Another order in each turn, so that the same groups do not meet the same ends of shards.
        groups = groups.withColumn("spot", F.xxhash64("group", "wish", F.lit(turn)))
        room = F.array(*[F.lit(n).cast("long") for n in left])
        tried = number_rows(groups, ["shard"], ["spot"], "spot", size=F.col("n"), before="ahead")
        tried = materialize(tried.withColumn("fits", F.col("ahead") + F.col("n") <= room[F.col("shard")])
                            .select("group", "wish", "n", "spot", "shard", "fits"), "shard-groups")
        homes = homes.union(tried.filter("fits").select("group", "wish", F.col("shard").alias("home")))
        waiting = 0
        for row in tried.groupBy("shard", "fits").agg(F.sum("n").alias("n")).collect():
            if row["fits"]:
                left[row["shard"]] -= row["n"]
            else:
                waiting += row["n"]
        if not waiting:
            break
        # The others spread over all free places, and so leave equal parts of them free.
        queue = number_rows(tried.filter("NOT fits").select("group", "wish", "n", "spot"), [], ["spot"], "spot",
                            size=F.col("n"), before="ahead")
        groups = queue.select("group", "wish", "n", _free_shard(F.floor(F.col("ahead") * (sum(left) / waiting)), left))
    return homes, left


def _free_shard(index: Column, left: list[int]) -> Column:
    """The shard whose free places hold number ``index`` when all free places are counted."""
    shard, end = F.lit(len(left) - 1), sum(left)
    for s in range(len(left) - 1, 0, -1):
        end -= left[s]
        shard = F.when(index < end, s - 1).otherwise(shard)
    return shard.cast("int").alias("shard")
