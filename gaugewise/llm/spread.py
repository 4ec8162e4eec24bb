"""Work that spans a whole table, cut so that no task ever holds a whole key.

Running totals, pairs inside buckets, and connected components, each built so
that one key may hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

#: Parts that a running total cuts every key into.
PARTS = 1024


def uniform(*columns: str | Column) -> Column:
    """A reproducible pseudo-random number in [0, 1) for the given values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def running_total(rows: DataFrame, keys: list[str], spread: list[str], order: list[str], value: str | int,
                  output: str, piece: str | None = None) -> DataFrame:
    """Add the total of ``value`` over the rows of the same key that come before a row.

    Rows are ordered by the hash of ``spread`` first and by ``order`` inside
    one hash part, so a key is summed in parts and rows equal in ``spread``
    stay next to each other.  Where very many rows may be equal in ``spread``,
    the column ``piece`` cuts their part further.  ``keys`` must not be null.
    """
    parts = [*keys, "_part", "_piece"]
    valued = rows.withColumns({"_value": F.lit(value) if isinstance(value, int) else F.col(value),
                               "_part": F.pmod(F.xxhash64(*spread), F.lit(PARTS)),
                               "_piece": F.col(piece) if piece else F.lit(0)})
    sums = valued.groupBy(*parts).agg(F.sum("_value").alias("_sum"))
    earlier = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy("_part", "_piece")
    starts = sums.select(*parts, F.coalesce(
        F.sum("_sum").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*parts).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (valued.withColumn("_inside", F.coalesce(F.sum("_value").over(inside), F.lit(0)))
            .join(starts.hint("merge"), parts)
            .withColumn(output, F.col("_start") + F.col("_inside"))
            .drop("_value", "_part", "_piece", "_start", "_inside"))


def cells(rows: DataFrame, buckets: list[str], member: str, size: int = 2048) -> DataFrame:
    """Deal the rows of every bucket into cells in which all its pairs meet.

    A bucket of more than ``size`` rows is cut into blocks, and every two
    blocks meet in a cell of their own; ``block`` tells them apart there.
    Rows alone in their bucket are left out.  The result is partitioned and
    sorted by cell.
    """
    counts = rows.groupBy(*buckets).agg(F.count("*").alias("_n")).where("_n > 1")
    dealt = (rows.join(counts.hint("merge"), buckets)
             .withColumn("_blocks", F.ceil(F.col("_n") / size))
             .withColumn("block", F.pmod(F.xxhash64(member), "_blocks").cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks").cast("int") - 1)))
             .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
             .drop("_n", "_blocks", "_other"))
    keys = [*buckets, "low", "high"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from sorted batches, each with the end of every row's group."""
    held: list[pa.RecordBatch] = []

    def table_and_starts():
        table = pa.Table.from_batches(held).combine_chunks()
        new = np.ones(table.num_rows, bool)
        new[1:] = False
        for key in keys:
            column = table[key].to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return table, np.flatnonzero(new)

    def with_ends(table, starts):
        ends = np.append(starts[1:], table.num_rows)
        return table, np.repeat(ends, ends - starts)

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) < rows:
            continue
        table, starts = table_and_starts()
        last = int(starts[-1])
        if last:
            yield with_ends(table.slice(0, last), starts[:-1])
            held = table.slice(last).to_batches()
    if held:
        yield with_ends(*table_and_starts())


def pairs(ends: np.ndarray, together: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in the same group, a distance at a time, as two index arrays."""
    left, distance = np.arange(len(ends)), 1
    while True:
        left = left[left + distance < ends[left]]
        if not len(left):
            return
        yield left, left + distance
        distance += 1


class Forest:
    """Merges linked rows of one task into trees, so that links leave it as one edge per row."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        apart = self.root[left] != self.root[right]
        if not apart.any():
            return
        parent = self.root.tolist()

        def find(x):
            while parent[x] != x:
                parent[x] = x = parent[parent[x]]
            return x

        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
        root = np.array(parent)
        while not np.array_equal(up := root[root], root):
            root = up
        self.root = root


def components(edges: DataFrame, a: str = "a", b: str = "b", name: str = "components") -> DataFrame:
    """The smallest reachable id of every linked id, as (id, component_id).

    Alternates two steps until nothing changes: every id hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The edges
    end as stars around the smallest ids; the number of rounds grows with the
    logarithm of a component's length.  Every round is written, so a lost
    executor costs one round.
    """
    def larger_first(df):
        return (df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())

    def state(df):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    now = snapshot(larger_first(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), name)
    before = None
    while (found := state(now)) != before:
        before = found
        both = now.union(now.select("b", "a")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = larger_first(both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = snapshot(larger_first(small.select("b", "m").union(small.select("a", "m")).toDF("a", "b")), name)
    ids = now.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return ids.union(now.select("b", "b")).distinct()
