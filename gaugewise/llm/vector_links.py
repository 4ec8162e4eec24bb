"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Normalised vectors are projected on random directions and cut into intervals;
several projections make a bucket, several tables make it all but certain that
close vectors share one.  The numbers of projections and tables follow from
the number of vectors, so that a bucket keeps few strangers at any size.  All
pairs of a bucket are checked exactly, but leave it only as link counts and as
edges of a spanning tree.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.spread import Forest, cells, components, pairs, whole_groups
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

#: Width of an interval for vectors of length 1.
WIDTH = 1.2


def collision(distance: float) -> float:
    """The chance that two points fall into the same interval of one projection."""
    t = WIDTH / distance
    return (math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2)))


def hashing_plan(vectors: int, cosine: float, strangers: int = 8, missed: float = 1e-4) -> tuple[int, int]:
    """Projections per bucket and number of tables.

    A bucket holds about ``strangers`` unrelated vectors at most; a pair just at
    ``cosine`` shares no bucket with the chance ``missed``.
    """
    projections = max(2, math.ceil(math.log(max(vectors, 1) / strangers) / -math.log(collision(math.sqrt(2)))))
    together = collision(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, math.ceil(math.log(missed) / math.log(1 - together))


def linked_vectors(vectors: DataFrame, cosine: float = 0.98, block: int = 1024) -> DataFrame:
    """Links between vectors of equal label: (vec_id, n_links, component_id, kept).

    Vectors link when their cosine, in double precision, reaches ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest vec_id reachable over links, itself included, and ``kept`` marks
    that vector.  Equal vectors are compared once.  Null labels, and vectors
    that are null, empty, zero, or hold null or non-finite components, link
    with nothing, as do vectors of different lengths.  An empty table gives
    an empty result.
    """
    value = F.col("embedding")
    sound = (F.col("label").isNotNull() & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
             & F.exists(value, lambda x: x != 0))
    code = F.when(F.coalesce(sound, F.lit(False)), F.struct(
        F.xxhash64("label", "embedding").alias("a"), F.hash("embedding", "label").alias("b")))
    coded = snapshot(vectors.select("vec_id", "label", "embedding", code.alias("code")), "vector_codes")
    classes = snapshot(coded.where("code is not null").groupBy("code").agg(
        F.min("vec_id").cast("long").alias("id"), F.count("*").alias("n"), F.first("label").alias("label"),
        F.first("embedding").alias("embedding")), "vector_classes")
    most = classes.groupBy("label", F.size("embedding").alias("width")).count().agg(
        F.max("count"), F.max("width"), F.count("*")).first()
    projections, tables = hashing_plan(most[0] or 0, cosine)

    def sign(batches):
        planes: dict[int, tuple] = {}
        for batch in batches:
            values = batch["embedding"].cast(pa.list_(pa.float64()))
            widths = pc.list_value_length(values).to_numpy()
            for width in np.unique(widths):
                part = batch.filter(pa.array(widths == width))
                rows = values.filter(pa.array(widths == width)).flatten().to_numpy().reshape(-1, width)
                if width not in planes:
                    random = np.random.default_rng(int(width))
                    planes[width] = random.standard_normal((width, tables * projections)), random.random(tables * projections)
                directions, shifts = planes[width]
                largest = np.abs(rows).max(axis=1, keepdims=True)
                unit = rows / largest
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                cut = np.floor(unit @ directions / WIDTH + shifts).astype(np.int64).reshape(len(rows), tables, projections)
                keys = (cut * np.random.default_rng(7).integers(1, 1 << 62, projections)).sum(axis=2)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["n"], part["group"], pa.array([r.tobytes() for r in unit], pa.binary()),
                     pa.array([r.tobytes() for r in keys], pa.binary()), pa.array(list(keys), pa.list_(pa.int64()))],
                    names=["id", "n", "group", "unit", "keys", "buckets"])

    signed = classes.select("id", "n", F.xxhash64("label", F.size("embedding")).alias("group"), "embedding").mapInArrow(
        sign, "id long, n long, group long, unit binary, keys binary, buckets array<long>")
    listed = signed.select("id", "n", "group", "unit", "keys", F.posexplode("buckets").alias("table", "bucket"))

    def check(batches):
        for found, ends in whole_groups(batches, ["group", "table", "bucket", "low", "high"], 8192):
            ids, n, table = found["id"].to_numpy(), found["n"].to_numpy(), found["table"].to_numpy()
            units = [np.frombuffer(u, np.float64) for u in found["unit"].to_pylist()]
            keys = np.frombuffer(b"".join(found["keys"].to_pylist()), np.int64).reshape(len(ids), -1)
            one_block, block_of = found["low"].to_numpy() == found["high"].to_numpy(), found["block"].to_numpy()
            forest, links = Forest(len(ids)), np.zeros(len(ids), np.int64)
            start = 0
            while start < len(ids):  # groups of one width at a time
                stop = start
                while stop < len(ids) and len(units[stop]) == len(units[start]):
                    stop = int(ends[stop])
                unit = np.stack(units[start:stop])
                for left, right in pairs(ends[start:stop] - start):
                    near = np.einsum("ij,ij->i", unit[left], unit[right]) >= cosine
                    left, right = left[near] + start, right[near] + start
                    met = one_block[left] | (block_of[left] != block_of[right])
                    left, right = left[met], right[met]
                    # a pair that shares several tables counts in the first
                    first = (keys[left] == keys[right]).argmax(axis=1) == table[left]
                    left, right = left[first], right[first]
                    links += np.bincount(left, n[right], len(ids)).astype(np.int64) + np.bincount(right, n[left], len(ids)).astype(np.int64)
                    forest.link(left, right)
                start = stop
            some = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[forest.root[some]]), pa.array(links[some])],
                                             names=["a", "b", "n"])

    found = snapshot(cells(listed, ["group", "table", "bucket"], "id", block).mapInArrow(check, "a long, b long, n long"), "vector_links")
    counts = found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("links"))
    grouped = components(found.select("a", "b"), name="vector_groups")
    heads = classes.select("code", "id", "n").join(counts, "id", "left").join(grouped, "id", "left").select(
        "code", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    own = F.coalesce("component_id", F.col("vec_id").cast("long"))
    return coded.select("vec_id", "code").join(heads, "code", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), (own == F.col("vec_id")).alias("kept"))
