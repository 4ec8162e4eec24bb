"""Hard negatives for contrastive training, found by an exact search over zoned blocks.

Candidate vectors are ordered along a Hilbert curve and written as Parquet
blocks of neighbours.  A zone map holds the least and greatest value of every
dimension in a block.  Interval arithmetic on it bounds the inner product of an
anchor with all of the block, and so tells which blocks can hold an answer:
first the most similar rows of the anchor's own label, its positives, then,
in a window below the score of each, the most similar rows of other labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

#: Rows of a block, and the most anchor data (bytes) that is sent to the tasks of one search.
BLOCK, SENT_BYTES = 1024, 16 << 20
#: Bits per dimension that place a vector on the curve.
CURVE_BITS = 4


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """The place of every row of whole numbers below ``2 ** bits`` on the Hilbert curve, as sortable bytes.

    Skilling's method: rotations and reflections are undone from the highest
    bit down, then the Gray code; the bits of all dimensions interleave.
    """
    x = cells.astype(np.uint32).copy()
    rows, dims = x.shape
    if not dims:
        return [b""] * rows
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for d in range(dims):
            high = (x[:, d] & q) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, d]) & (q - 1)).astype(np.uint32)
            x[:, 0] ^= np.where(high, q - 1, swap).astype(np.uint32)
            x[:, d] ^= swap
    for d in range(1, dims):
        x[:, d] ^= x[:, d - 1]
    turn = np.zeros(rows, np.uint32)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[:, -1] & q, q - 1, 0).astype(np.uint32)
    x ^= turn[:, None]
    planes = (x[:, None, :] >> np.arange(bits - 1, -1, -1, dtype=np.uint32)[:, None]) & 1
    return [k.tobytes() for k in np.packbits(planes.reshape(rows, -1).astype(np.uint8), axis=1)]


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Which columns are among the ``k`` greatest allowed scores of their row; the first of equal ones win."""
    masked = np.where(allowed, scores, -np.inf)
    if masked.shape[1] <= k:
        return allowed
    least = np.partition(masked, -k, axis=1)[:, -k, None]
    above, equal = masked > least, (masked == least) & allowed
    return above | equal & (equal.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))


class Leaders:
    """The ``k`` best rows found so far in every window of every anchor."""

    def __init__(self, windows: int, k: int):
        self.score = np.full((windows, k), -np.inf)
        self.id = np.full((windows, k), np.iinfo(np.int64).max)

    def add(self, window: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Merge found rows, sorted by window, with at most ``k`` of a window."""
        if not len(window):
            return
        k = self.score.shape[1]
        some, start, count = np.unique(window, return_index=True, return_counts=True)
        place = np.arange(len(window)) - np.repeat(start, count)
        scores, every = np.full((len(some), 2 * k), -np.inf), np.full((len(some), 2 * k), np.iinfo(np.int64).max)
        scores[:, :k], every[:, :k] = self.score[some], self.id[some]
        at = np.repeat(np.arange(len(some)), count), k + place
        scores[at], every[at] = score, ids
        order = np.lexsort((every, -scores))[:, :k]
        self.score[some], self.id[some] = np.take_along_axis(scores, order, 1), np.take_along_axis(every, order, 1)


def bounds(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each anchor can have with each zone."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return up @ lows.T + down @ highs.T, up @ highs.T + down @ lows.T


class Search:
    """One search of all blocks for some anchors: where to look, and the best rows seen.

    Every anchor has one or more windows of scores, ``low`` to ``high``, and takes
    the ``k`` best rows of its own label (``same``) or of other labels in each.
    """

    def __init__(self, ids, labels, vectors, low, high, same: bool, k: int):
        self.ids, self.labels, self.vectors, self.low, self.high, self.same, self.k = ids, labels, vectors, low, high, same, k

    def needed(self, lows: np.ndarray, highs: np.ndarray, floor: np.ndarray | None = None) -> np.ndarray:
        """Whether an anchor's windows may hold a row of a zone; ``floor`` raises the low ends."""
        least, greatest = bounds(self.vectors, lows, highs)
        low = self.low if floor is None else np.maximum(self.low, floor)
        return ((greatest[:, :, None] >= low[:, None]) & (least[:, :, None] <= self.high[:, None])).any(axis=2)

    def zones(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The blocks that at least one anchor must read."""
        for batch in batches:
            for a in range(0, batch.num_rows, 64):
                part = batch.slice(a, 64)
                wanted = self.needed(*(np.array(part[c].to_pylist(), float).reshape(part.num_rows, -1) for c in ("lows", "highs")))
                yield pa.RecordBatch.from_arrays([part["block"].filter(pa.array(wanted.any(axis=0)))], names=["block"])

    def read(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The best rows of all blocks of a task for every anchor and window."""
        n, windows = self.low.shape
        found = Leaders(n * windows, self.k)
        for batch in batches:
            for block in batch.to_pylist():
                zone = (np.array(block[c], float)[None] for c in ("lows", "highs"))
                wanted = np.flatnonzero(self.needed(*zone, found.score[:, -1].reshape(n, windows)))
                ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
                rows = np.frombuffer(block["vectors"], np.float64).reshape(len(ids), -1)
                for a in range(0, len(wanted), 512):
                    at = wanted[a:a + 512]
                    scores = self.vectors[at] @ rows.T
                    fits = (self.labels[at, None] == labels) == self.same
                    if self.same:
                        fits &= self.ids[at, None] != ids
                    for w in range(windows):
                        chosen = best(scores, fits & (scores >= self.low[at, w, None]) & (scores <= self.high[at, w, None]), self.k)
                        row, column = np.nonzero(chosen)
                        found.add(at[row] * windows + w, scores[row, column], ids[column])
        window, rank = np.nonzero(found.score > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(self.ids[window // windows]), pa.array((window % windows).astype(np.int32)),
             pa.array(found.score[window, rank].astype(np.int64)), pa.array(found.id[window, rank])],
            names=["anchor_id", "win", "score", "id"])

    def run(self, blocks: DataFrame) -> DataFrame:
        """(anchor_id, win, score, id, rank) of the best rows in every window."""
        # two scans: the zone maps alone, then the blocks that they can't rule out
        wanted = snapshot(blocks.select("block", "lows", "highs").mapInArrow(self.zones, "block long"), "wanted_blocks")
        found = blocks.join(wanted, "block", "left_semi").mapInArrow(self.read, "anchor_id long, win int, score long, id long")
        order = Window.partitionBy("anchor_id", "win").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= self.k)


def candidate_blocks(rows: DataFrame, width: int, low: float, high: float) -> DataFrame:
    """Rows (vec_id, label, anchor, vector) as blocks of neighbours on the Hilbert curve, one row each, with zone maps."""
    def place(batches):
        for batch in batches:
            for a in range(0, batch.num_rows, BLOCK):
                part = batch.slice(a, BLOCK)
                vectors = matrix(part["vector"], width)
                cells = (vectors - low) * ((1 << CURVE_BITS) / (high - low + 1))
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], part["label"], part["anchor"], pa.array([v.tobytes() for v in vectors], pa.binary()),
                     pa.array(hilbert_keys(np.clip(cells, 0, (1 << CURVE_BITS) - 1), CURVE_BITS), pa.binary())],
                    names=["vec_id", "label", "anchor", "vector", "place"])

    def pack(held):
        table = pa.Table.from_batches(held).sort_by("vec_id")
        vectors = np.frombuffer(b"".join(table["vector"].to_pylist()), np.float64).reshape(len(table), width)
        ids, labels = (table[c].to_numpy() for c in ("vec_id", "label"))
        anchors = table["anchor"].to_numpy()
        row = [int(ids[0]), ids.tobytes(), labels.tobytes(), anchors.tobytes(), int(anchors.sum()), vectors.tobytes(),
               vectors.min(axis=0).tolist(), vectors.max(axis=0).tolist()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names=names)

    def cut(batches):
        held, rows = [], 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, BLOCK - rows)
                held, rows, batch = [*held, part], rows + part.num_rows, batch.slice(part.num_rows)
                if rows == BLOCK:
                    yield pack(held)
                    held, rows = [], 0
        if rows:
            yield pack(held)

    names = ["block", "ids", "labels", "anchors", "n_anchors", "vectors", "lows", "highs"]
    kinds = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int64(), pa.binary(), pa.list_(pa.float64()), pa.list_(pa.float64())]
    placed = rows.mapInArrow(place, "vec_id long, label long, anchor boolean, vector binary, place binary")
    ordered = snapshot(placed, "curve_places").repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    # a block is named by its smallest id, which no other block holds
    return snapshot(ordered.mapInArrow(cut, "block long, ids binary, labels binary, anchors binary, n_anchors long, "
                                            "vectors binary, lows array<double>, highs array<double>"), "candidate_blocks")


def first_positives(blocks: DataFrame, positives: int) -> DataFrame:
    """The anchors with their vectors, and the score of their last positive within their own block.

    A better or equal set of positives exists, so a search need not look below that score.
    """
    def run(batches):
        for batch in batches:
            for block in batch.to_pylist():
                ids, labels = (np.frombuffer(block[c], np.int64) for c in ("ids", "labels"))
                at = np.flatnonzero(np.frombuffer(block["anchors"], bool))
                vectors = np.frombuffer(block["vectors"], np.float64).reshape(len(ids), -1)
                scores = np.where((labels[at, None] == labels) & (ids[at, None] != ids), vectors[at] @ vectors.T, -np.inf)
                floor = np.partition(scores, -positives, axis=1)[:, -positives] if len(ids) >= positives else np.full(len(at), -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), block["block"])), pa.array(ids[at]), pa.array(labels[at]), pa.array(floor),
                     pa.array([v.tobytes() for v in vectors[at]], pa.binary())], names=["block", "anchor_id", "label", "floor", "vector"])

    return snapshot(blocks.where("n_anchors > 0").select("block", "ids", "labels", "anchors", "vectors").mapInArrow(
        run, "block long, anchor_id long, label long, floor double, vector binary"), "anchors")


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least_percent: int = 30,
                   most_percent: int = 90, scale: int = 256) -> DataFrame:
    """Negatives for every anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and embedding; rows for which ``anchor`` is true are
    the anchors.  Components become whole numbers, ``floor(scale * x)``, and a
    row's score is its inner product with the anchor.  An anchor's positives
    are the other rows of its label with the highest scores.  The negatives
    of each are the highest scores of other labels between ``least_percent`` and
    ``most_percent`` of the positive's.  Ties go to the smaller vec_id.

    Scores are exact below 2^53.  Rows without vec_id or label, and vectors
    that are null or hold null or non-finite components, take no part;
    shorter vectors count as if zeros followed.  Of rows with equal vec_id one
    takes part.  An empty table gives an empty result.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    given = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(
            F.col("label").cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).alias("row"))
    rows = snapshot(given.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "whole_number_vectors")
    width, low, high, n = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")), F.max(F.array_max("vector")),
                                   F.count_if("anchor")).first()
    blocks = candidate_blocks(rows, width or 0, low or 0.0, high or 0.0)
    anchors = first_positives(blocks, positives)
    # as many anchors are searched together as may be sent to every task
    searches = max(1, math.ceil(n * (width or 1) * 8 / SENT_BYTES))
    cuts = anchors.agg(F.percentile_approx("block", [k / searches for k in range(1, searches)], 10_000)).first()[0] if searches > 1 else []
    out = None
    for start, end in zip([None, *cuts], [*cuts, None]):
        part = anchors.where((F.lit(start is None) | (F.col("block") > start)) & (F.lit(end is None) | (F.col("block") <= end)))
        some = part.toArrow()
        ids, labels = some["anchor_id"].to_numpy(), some["label"].to_numpy()
        sent = np.frombuffer(b"".join(some["vector"].to_pylist()), np.float64).reshape(len(ids), width or 0)
        floor = some["floor"].to_numpy()[:, None]
        near = snapshot(Search(ids, labels, sent, floor, np.full_like(floor, np.inf), True, positives).run(blocks), "positives")
        known = near.toArrow()
        row = np.argsort(ids)[np.searchsorted(np.sort(ids), known["anchor_id"].to_numpy())]
        least, most = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        score, rank = known["score"].to_numpy(), known["rank"].to_numpy() - 1
        least[row, rank], most[row, rank] = -(-least_percent * score // 100), most_percent * score // 100
        far = Search(ids, labels, sent, least, most, False, negatives).run(blocks)
        pairs = far.withColumnRenamed("score", "negative_score").join(near.select(
            "anchor_id", (F.col("rank") - 1).alias("win"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
            ["anchor_id", "win"]).select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", "negative_score")
        out = pairs if out is None else out.union(pairs)
    return out
