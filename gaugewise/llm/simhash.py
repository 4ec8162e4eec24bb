"""Near-duplicate documents by 64-bit SimHash fingerprints of word shingles.

Two fingerprints that differ in at most 4 bits agree in at least 4 of their 8
bytes.  An inverted index over byte positions finds such pairs: its keys are
the values of three positions, for 20 choices of positions of which every
four matching bytes contain one.  Inside a posting list the matching bytes of
a pair are tallied, pairs below the guaranteed number are dropped, and the
rest is verified by counting bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.spread import Forest, cells, components, pairs, whole_groups
from gaugewise.llm.text import slices
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

#: Three classes of byte positions; see ``position_triples``.
POSITION_CLASSES = ((0, 1, 2), (3, 4, 5), (6, 7))
SEED = 42


def position_triples() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four positions contain one.

    A triple lies within one class, or has two positions in a class and one
    in the next.  Four positions spread over three classes always put two of
    them into a class whose successor holds another, or three into one class.
    """
    found = [t for c in POSITION_CLASSES for t in combinations(c, 3)]
    for k, c in enumerate(POSITION_CLASSES):
        following = POSITION_CLASSES[(k + 1) % len(POSITION_CLASSES)]
        found += [(*two, one) for two in combinations(c, 2) for one in following]
    return found


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The SimHash of one text: the majority of every bit over its hashed word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends.tolist()[shingle - 1:] or ends.tolist()[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts, ends)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint) of every document; the unsigned fingerprint is held as a signed long.

    Words are split at ASCII white space and A-Z lower-cased.  A text shorter
    than a shingle is hashed as a whole; one without words, null included,
    has the fingerprint 0.
    """
    def run(batches):
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t or b"", shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return given.where("doc_id is not null").mapInArrow(run, "doc_id long, fingerprint long")


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, block: int = 2048) -> DataFrame:
    """Edges (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``distinct`` has one row (id, fingerprint) per different fingerprint.
    Within a posting list only a spanning tree of the links is emitted, which
    keeps every connection.  ``max_bits`` may be 4 at most, since the index
    relies on four matching bytes.
    """
    if max_bits > 4:
        raise ValueError("the byte-position index finds fingerprints at most 4 bits apart")
    least_matches = 8 - max_bits

    def byte(k):
        return F.shiftrightunsigned("fingerprint", 8 * k).bitwiseAND(F.lit(255))

    postings = [F.struct(F.lit(n).alias("triple"), (byte(i) * 65536 + byte(j) * 256 + byte(k)).alias("bytes"))
                for n, (i, j, k) in enumerate(position_triples())]
    listed = distinct.select("id", "fingerprint", F.explode(F.array(*postings)).alias("p")).select(
        "id", "fingerprint", "p.triple", "p.bytes")

    def run(batches):
        for table, ends in whole_groups(batches, ["triple", "bytes", "low", "high"]):
            ids, prints = table["id"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            one_block, block_of = table["low"].to_numpy() == table["high"].to_numpy(), table["block"].to_numpy()
            forest = Forest(len(ids))
            for left, right in pairs(ends):
                differing = prints[left] ^ prints[right]
                matches = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
                near = (matches >= least_matches) & (np.bitwise_count(differing) <= max_bits)
                near &= one_block[left] | (block_of[left] != block_of[right])
                forest.link(left[near], right[near])
            joined = np.flatnonzero(forest.root != np.arange(len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[forest.root[joined]])],
                                             names=["a", "b"])

    return cells(listed, ["triple", "bytes"], "id", block).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document: (doc_id, fingerprint, component_id).

    ``fingerprint`` has 16 lowercase hex digits.  ``component_id`` is the
    smallest doc_id that can be reached over fingerprints at most
    ``max_bits`` bits apart, the document itself included.  Documents of equal
    fingerprints are compared once.  Rows without a doc_id are left out;
    repeated rows stay repeated; an empty table gives an empty table.
    """
    printed = snapshot(fingerprints(docs, shingle), "fingerprints")
    distinct = snapshot(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct_fingerprints")
    grouped = components(fingerprint_links(distinct, max_bits), name="fingerprint_groups")
    heads = distinct.join(grouped, "id", "left").select(
        "fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return printed.join(heads, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents of the smallest doc_id in every group of near duplicates, each once."""
    kept = near_duplicates(docs, shingle, max_bits).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
