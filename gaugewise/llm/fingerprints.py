"""MinHash fingerprints of documents, and near copies found with them.

A document is the set of its shingles of five words.  Universal hash
functions, computed for all shingles of a task at once, give the fingerprint:
the share of equal positions in two of them estimates the Jaccard similarity
of the sets.  Near copies share a band of positions; their similarity
is then verified on the shingles.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.spread import Forest, cells, components, pairs, whole_groups
from gaugewise.llm.text import binaries, numbered, slices, words
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

SHINGLE = 5
#: Hash functions, 16 bits of each kept; 21 bands of 6 miss a pair of similarity 0.8 once in 600, and one of 0.9 never.
FUNCTIONS, BAND = 128, 6
#: Bits of the filter that tells tasks which documents need their shingles.
FILTER_BITS = 25
#: Documents that are put in order together.
STRETCH = 1024


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed shingles of all texts in order, and their number per text.

    A text of fewer than five words has one shingle of all its words; one
    without words has one empty shingle.
    """
    n = len(texts)
    owner, every = words(pc.ascii_lower(pc.fill_null(texts, "")))
    count = np.bincount(owner, minlength=n)
    hashed = np.zeros(len(owner) + SHINGLE, np.uint64)
    if len(owner):
        position, distinct = numbered(every)
        hashed[:len(owner)] = np.array([xxhash.xxh64_intdigest(w) for w in distinct.to_pylist()], np.uint64)[position]
    number = np.maximum(count - SHINGLE + 1, 1)
    starts = np.cumsum(count) - count
    text = np.repeat(np.arange(n), number)
    at = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number) + starts[text]
    ends = (starts + count)[text]
    total = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE):
        there = at + k
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(there < ends, hashed[np.minimum(there, len(hashed) - 1)], np.uint64(k))
        total ^= total >> np.uint64(29)
    return total, number


def signatures(texts: pa.Array) -> np.ndarray:
    """The MinHash of every text: per hash function 16 bits of the smallest value over its shingles."""
    found, number = shingles(texts)
    random = np.random.default_rng(42)
    factors = random.integers(0, 1 << 63, FUNCTIONS, np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = random.integers(0, 1 << 63, FUNCTIONS, np.uint64)
    starts = np.cumsum(number) - number
    out = np.empty((len(texts), FUNCTIONS), ">u2")
    for k in range(FUNCTIONS):
        smallest = np.minimum.reduceat(found * factors[k] + shifts[k], starts)
        out[:, k] = (smallest * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(48)
    return out


def _hex(prints: np.ndarray) -> list[str]:
    return [p.tobytes().hex() for p in prints]


def stretches(docs: DataFrame) -> DataFrame:
    """Documents dealt into stretches of neighbouring ids, each with the document that follows its last one.

    Rows are sorted by descending doc_id inside a stretch; ``follower`` marks
    the extra row.  After the last document the first follows.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    width = max(1, ((high or 0) - (low or 0) + 1) * STRETCH // max(rows, 1))
    placed = docs.withColumn("stretch", F.floor((F.col("doc_id") - F.lit(low or 0)) / width))
    # one row per stretch: its first document, and the stretch whose last document it follows
    line = Window.partitionBy(F.lit(0)).orderBy("stretch")
    heads = placed.groupBy("stretch").agg(F.max("doc_id").alias("doc_id"))
    heads = heads.select("doc_id", F.coalesce(F.lead("stretch").over(line), F.min("stretch").over(
        line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("stretch"))
    # written, so that the planner knows its size and need not shuffle the texts for it
    heads = snapshot(heads, "stretch_heads")
    followers = docs.join(heads, "doc_id").select(*placed.columns, F.lit(True).alias("follower"))
    return placed.withColumn("follower", F.lit(False)).union(followers).repartition("stretch").sortWithinPartitions(
        "stretch", "follower", F.desc("doc_id"))


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one whose second half comes from the next document.

    The next document is the one of the next smaller doc_id, after the last
    the first.  The edited text keeps all but the last half of the code points
    and goes on with as many of the next text.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next,
    the likeness of the fingerprint to those of the edited and the next text,
    and component_id, the smallest doc_id of its group of near copies.

    A null text counts as empty; all texts without words are alike.  Rows
    without a doc_id are left out, and one row of each doc_id is used.  An
    empty table gives an empty result.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    given = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def report(rows):
        """Of rows in order, those that have their next row here."""
        ids, texts, stretch, follower = zip(*rows)
        here = [k for k in range(len(rows) - 1) if stretch[k] == stretch[k + 1] and not follower[k] and ids[k] != ids[k + 1]
                or k + 1 < len(rows) and not follower[k] and follower[k + 1] and stretch[k] == stretch[k + 1]]
        edited = [texts[k][:len(texts[k]) - len(texts[k]) // 2] + texts[k + 1][:len(texts[k]) // 2] for k in here]
        own = signatures(pa.array(texts, pa.string()))
        at = np.array(here, np.int64)
        changed = signatures(pa.array(edited, pa.string())) if here else own[:0]
        columns = [[ids[k] for k in here], [len(texts[k]) for k in here], [hashlib.sha256(e.encode()).hexdigest() for e in edited],
                   _hex(own[at]), _hex(changed), (own[at] == changed).mean(axis=1), (own[at] == own[at + 1]).mean(axis=1)]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def run(batches):
        last = []
        for batch in slices(batches, "text", 4 << 20, 4096):
            rows = last + list(zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "stretch", "follower"))))
            if len(rows) > 1:
                yield report(rows)
            last = rows[-1:]

    told = stretches(given).mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                            "edited_fingerprint string, near_edited double, near_next double")
    groups = near_copies(given).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    return told.join(groups, "doc_id")


def near_copies(docs: DataFrame, similarity: float = 0.8, block: int = 512) -> DataFrame:
    """Groups of near copies: (doc_id, component_id), the smallest doc_id reachable.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``similarity``, 0.8 or more.  Documents with equal sets are
    compared once.  Rows without a doc_id are left out.
    """
    def sets_of(texts):
        found, number = shingles(texts)
        ends = np.cumsum(number)
        sets = [np.unique(found[e - n:e]) for e, n in zip(ends, number)]
        return sets, pa.array([xxhash.xxh64_intdigest(s.tobytes(), len(s)) >> 1 for s in sets], pa.int64())

    def describe(batches):
        for batch in slices(batches, "text", 4 << 20, 4096):
            bands = [[xxhash.xxh64_intdigest(p[k:k + BAND].tobytes(), k) >> 1 for k in range(0, FUNCTIONS - BAND + 1, BAND)]
                     for p in signatures(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sets_of(batch["text"])[1], pa.array(bands, pa.list_(pa.int64()))],
                                             names=["doc_id", "same", "bands"])

    def add_shingles(batches):
        for batch in slices(batches, "text", 4 << 20, 4096):
            place = batch["place"].to_numpy()
            batch = batch.filter(pa.array((words_of_bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1))
            if batch.num_rows:
                sets, same = sets_of(batch["text"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], same, binaries(np.concatenate(sets), np.array([len(s) for s in sets]))], names=["id", "same", "shingles"])

    given = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = snapshot(given.mapInArrow(describe, "doc_id long, same long, bands array<long>"), "document_bands")
    distinct = described.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    # shingles take more room than texts: they are made only for documents that share a band
    banded = distinct.select("id", F.col("same").alias("wanted"), F.explode("bands").alias("bucket"))
    # near copies share many bands: of all buckets with the same members one is enough
    members = F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("who")
    company = banded.groupBy("bucket").agg(*members).where("n > 1").groupBy("n", "who").agg(F.min("bucket").alias("bucket"))
    shared = snapshot(banded.join(company.select("bucket"), "bucket"), "band_sharers")
    # a filter of fixed size keeps nearly all other texts where they are; the join takes out what it lets through
    wanted = snapshot(shared.select("id", F.col("wanted").alias("same")).distinct(), "wanted_shingles")
    place = F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS))
    bits = wanted.select(F.shiftright(place, 6).alias("word"), F.expr("shiftleft(1L, cast(pmod(xxhash64(id), 64) as int))").alias("bit"))
    words_of_bits = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    for word, bit in bits.groupBy("word").agg(F.bit_or("bit")).collect():
        words_of_bits[word] = bit & (1 << 64) - 1
    placed = given.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)).alias("place"))
    sets = placed.mapInArrow(add_shingles, "id long, same long, shingles binary").join(wanted, ["id", "same"])
    listed = sets.groupBy("id").agg(F.first("shingles").alias("shingles")).join(shared.select("id", "bucket"), "id")

    def check(batches):
        for table, ends in whole_groups(batches, ["bucket", "low", "high"], 2048):
            ids = table["id"].to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
            forest = Forest(len(ids))
            for left, right in pairs(ends):
                apart = forest.root[left] != forest.root[right]
                near = [(a, b) for a, b in zip(left[apart].tolist(), right[apart].tolist())
                        if (both := len(np.intersect1d(sets[a], sets[b], True))) >= similarity * (len(sets[a]) + len(sets[b]) - both)]
                if near:
                    forest.link(*np.array(near).T)
            joined = np.flatnonzero(forest.root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[forest.root[joined]])], names=["a", "b"])

    grouped = components(cells(listed, ["bucket"], "id", block).mapInArrow(check, "a long, b long"), name="near_copies")
    heads = distinct.select("same", "id").join(grouped, "id", "left").select("same", F.coalesce("component_id", "id").alias("component_id"))
    return described.select("doc_id", "same").join(heads, "same").select("doc_id", "component_id")
