"""Balanced label propagation: linked documents gather in shards of equal counts.

Documents with equal texts are linked.  Every linked document starts in a
pseudo-random shard; in each round it is told the shard that most of its
neighbours are in, and moves there while that shard has room.  Documents
that found no room, and those without links, then fill the free places in
one line that keeps neighbours together, so that counts end at most one apart.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugewise.llm.spread import running_total
from gaugewise.sources.sinks import snapshot


#: Documents of one group that are ordered together.
LARGE_GROUP = 1000
#: Parts in which the copies of a text are counted.
COUNT_PARTS = 64


def _quota(rows: int, shards: int):
    """Rows of a shard: the first ones take one more when the rows don't divide evenly."""
    return F.lit(rows // shards) + (F.col("shard") < rows % shards).cast("int")


def propagate(linked: DataFrame, shards: int, rows: int, rounds: int) -> DataFrame:
    """Move linked documents (row, link, piece, pieces) to their neighbours' shards; returns them with ``shard``.

    ``rows`` counts all documents, linked or not; it sets the quota of a
    shard.  A document for which no round found room among its neighbours has
    a null shard.
    """
    place = linked.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    for k in range(rounds):
        last = k == rounds - 1
        votes = place.groupBy("link", "shard").agg(F.count("*").alias("n"), F.max("pieces").alias("pieces"))
        if k:
            # a full shard takes nobody, so it is a choice only for those already there
            full = place.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") >= _quota(rows, shards))
            votes = votes.join(full.select("shard"), "shard", "left_anti")
        wish = votes.groupBy("link").agg(F.max(F.struct("n", F.xxhash64("link", "shard"), "shard")).alias("most"),
                                         F.max("pieces").alias("pieces"))
        # one row for every piece, so that a very large group meets its wish in many tasks
        wish = wish.select("link", F.col("most.shard").alias("wish"), F.explode(F.sequence(F.least("pieces", F.lit(1)), "pieces")).alias("piece"))
        asked = place.join(wish, ["link", "piece"], "left").select(*place.columns, "wish")
        settled = F.coalesce(F.col("shard") == F.col("wish"), F.lit(False))
        if k:
            settled |= F.col("wish").isNull() | F.col("stays")
        # those already there come first, then whole groups of movers one after another
        asked = asked.withColumn("stays", settled).withColumn("wish", F.when(settled, F.col("shard"))
                                                              .otherwise(F.col("wish")))
        here = asked.where("stays").groupBy(F.col("wish").alias("shard")).agg(F.count("*").alias("held"))
        movers = running_total(asked.where("not stays"), ["wish"], ["link"], ["link", "row"], 1, "queue", "piece")
        moved = (movers.withColumn("from", F.col("shard")).withColumn("shard", F.col("wish")).join(here, "shard", "left")
                 .withColumn("stays", F.col("queue") + F.coalesce("held", F.lit(0)) < _quota(rows, shards))
                 .withColumn("shard", F.when(F.col("stays"), F.col("shard")).when(F.lit(not last), F.col("from"))))
        columns = [*linked.columns, "shard", "stays"]
        place = snapshot(asked.where("stays").select(*columns).union(moved.select(*columns)), "shard_rounds")
    return place.drop("stays")


def balanced_shards(docs: DataFrame, shards: int = 40, rounds: int = 3) -> DataFrame:
    """Assign every document to a shard; the counts of any two shards differ by one at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law
    (``rows``), shard, slot (gapless from 0 in each shard) and grown_shard
    (null: adding a shard deals the rows anew).  Documents with equal texts
    share a shard unless they exceed its quota.  A null text counts as an
    empty one.  Repeated rows are documents of their own and linked; an empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text).cast("long") + 16).alias("size"),
                        F.crc32(text).alias("text_crc32"),
                        F.xxhash64(text, F.octet_length(text), F.crc32(text)).alias("link"))
    numbered = running_total(sized, [], ["doc_id"], ["doc_id", "link"], 1, "row")
    # copies are counted in parts, and each part is told the whole count, so that no task meets all copies of a text
    numbered = numbered.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(COUNT_PARTS)))
    groups = numbered.groupBy("link", "part").agg(F.count("*").alias("n")).select(
        "link", "part", F.sum("n").over(Window.partitionBy("link")).alias("n")).where("n > 1")
    # a very large group is handled in pieces, so that no task holds all of it
    pieces = F.when(F.col("n") > LARGE_GROUP, F.ceil(F.col("n") / LARGE_GROUP)).otherwise(0)
    sized = snapshot(numbered.join(groups, ["link", "part"], "left").drop("part").withColumns({
        "pieces": pieces, "linked": F.col("n").isNotNull()}).withColumn(
        "piece", F.when(F.col("pieces") > 0, F.pmod(F.xxhash64("row"), F.col("pieces")) + 1).otherwise(0)).drop("n"), "shard_input")
    rows = sized.count()
    place = propagate(sized.where("linked"), shards, rows, rounds)

    # a shard that more documents started in than it may hold lets the last ones go
    kept = running_total(place.where("shard is not null"), ["shard"], ["link"], ["link", "row"], 1, "queue", "piece")
    kept = snapshot(kept.where(F.col("queue") < _quota(rows, shards)).drop("queue"), "shard_kept")
    held = {r["shard"]: r["count"] for r in kept.groupBy("shard").count().collect()}
    free, ends = 0, []
    for shard in range(shards):
        free += rows // shards + (shard < rows % shards) - held.get(shard, 0)
        ends.append(free)
    rest = running_total(sized.join(kept.select("row"), "row", "left_anti"), [], ["link"], ["link", "row"], 1, "queue", "piece")
    passed = F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("queue"))
    filled = kept.unionByName(rest.withColumn("shard", F.size(passed)).drop("queue"))
    placed = running_total(filled, ["shard"], ["doc_id"], ["doc_id", "row"], 1, "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
