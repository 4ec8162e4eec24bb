"""Mix sources to target weights by drawing fixed-length blocks of their words.

The words of a source are laid in one line and cut into blocks.  Output shards
draw how many blocks they take of each source (a multinomial draw without
replacement, so that the totals meet the targets), the drawn slots are mapped
through a pseudo-random permutation of the source's blocks, and blocks are
joined by that index.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugewise.llm.spread import running_total, uniform
from gaugewise.llm.text import WORD
from gaugewise.sources.sinks import snapshot

WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, limit: float = 2.0) -> DataFrame:
    """Words to take of each source: (source_no, source, source_size, target).

    ``sizes`` has one row (source, source_size) per source.  Sources in code
    point order, null last, weigh ``weights`` in turn and share ``share`` times
    all words.  A target stops at ``limit`` times its source's words; what is
    left over goes to the other sources by weight.  Sources are taken from
    the one that reaches its limit first, which gives the level at which the
    others share without a loop.
    """
    one_line = Window.partitionBy(F.lit(0))
    ranked = sizes.withColumn("source_no", F.row_number().over(one_line.orderBy(F.asc_nulls_last("source"))))
    weighed = ranked.withColumns({
        "weight": F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1),
        "most": F.col("source_size") * F.lit(limit)})
    by_limit = one_line.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(one_line) * F.lit(share)
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(one_line) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumns({"level": left / weight_left, "turn": F.row_number().over(by_limit)})
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct("turn", "level"))).over(one_line)
    return levels.withColumn("shared", level["level"]).select(
        "source_no", "source", "source_size",
        F.least("most", F.coalesce(F.col("shared") * F.col("weight"), "most")).alias("target"))


def draw_blocks(sources: DataFrame, block: int, shard_slots: int) -> DataFrame:
    """Blocks of every output shard: (shard, slot, source_no, block)."""
    counted = sources.where("source_size > 0").withColumn("blocks", F.ceil(F.col("source_size") / block))
    counted = counted.withColumn("slots", F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    slots = counted.where("slots > 0").select("source_no", "blocks", F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("turn"))
    dealt = running_total(slots, [], ["source_no", "turn"], [F.xxhash64("turn", "source_no"), "source_no", "turn"], 1, "position")
    dealt = dealt.select(F.floor(F.col("position") / shard_slots).alias("shard"), F.pmod("position", F.lit(shard_slots)).alias("slot"),
                         "source_no", F.pmod("turn", "blocks").alias("index"))
    line = counted.select("source_no", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    shuffled = running_total(line, ["source_no"], ["block"], [F.xxhash64("block", "source_no"), "block"], 1, "index")
    # merged: the planner can't foresee how many rows the sequences make, and would broadcast them
    return dealt.join(shuffled.hint("merge"), ["source_no", "index"]).select("shard", "slot", "source_no", "block")


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, limit: float = 2.0, block: int = 128,
        shard_slots: int = 8192) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target and taken, in words.

    ``taken`` counts repeats; it is never above ``limit`` times ``size``.  A
    null text has size 0 and takes 0; a null source is a source of its own.
    Repeated rows are documents of their own; an empty table gives an empty
    result.  The same documents give the same mix.
    """
    sized = snapshot(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                 .cast("long").alias("size")), "mix_sizes")
    targets = snapshot(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, limit),
                       "mix_targets")
    numbered = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target")
    columns = ["doc_id", "size", "source_size", "target"]
    lined = running_total(numbered.where("size > 0"), ["source_no"], ["doc_id"], ["doc_id", "size"], "size", "start")
    times = draw_blocks(targets, block, shard_slots).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)
    parts = lined.withColumn("block", F.explode(F.sequence(first, last)))
    inside = (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block) - F.greatest("start", F.col("block") * block))
    taken = (parts.join(times.hint("merge"), ["source_no", "block"], "left").groupBy(*columns, "source_no", "start")
             .agg(F.sum(inside * F.coalesce("times", F.lit(0))).alias("taken")))
    return taken.select(*columns, "taken").union(
        numbered.where("size = 0").select(*columns, F.lit(0).cast("long")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, whole: each as often as the mix takes its words.

    Where that is not a whole number, a reproducible draw rounds it up or
    down with the matching chance, so that sources keep their shares.
    Documents without words or without a doc_id are not taken.
    """
    often = F.floor(F.col("taken") / F.col("size") + uniform("doc_id", F.lit("mix"))).cast("int")
    copies = mix(docs, **options).where("size > 0").groupBy("doc_id").agg(F.max(often).alias("_copies")).where("_copies > 0")
    return (docs.join(copies, "doc_id").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
            .select(*docs.columns))
