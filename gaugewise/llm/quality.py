"""Quality scores by a vote of the most similar labelled documents.

Documents become vectors of latent semantic analysis: weighted counts of word
hashes, character patterns and repetitions, projected on the main directions of a
labelled sample.  Every document is compared with all labelled vectors of
the sample in blocks of exact cosine products; the nearest vote with their
labels, weighted by similarity.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.text import numbered, slices, words

ship_by_value(__name__)

WORD_TERMS, PATTERN_TERMS, REPEAT_TERMS = 2048, 2048, 16
TERMS = WORD_TERMS + PATTERN_TERMS + REPEAT_TERMS
#: Bound of the labelled sample; its vectors are all that is sent to every task.
SAMPLE_ROWS = 4096
LATENT, NEIGHBOURS = 64, 25


def _character_classes() -> np.ndarray:
    """Byte classes: letters by case, digits, bytes beyond ASCII, and every other character by itself."""
    classes = np.arange(256)
    classes[ord("a"):ord("z") + 1], classes[ord("A"):ord("Z") + 1], classes[ord("0"):ord("9") + 1] = 1, 2, 3
    classes[128:] = 4
    return classes


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of term weights per text: words, patterns of three characters, and repetitions.

    Each of the three families has unit length, or is zero for a text without words.
    """
    n = len(texts)
    out = np.zeros((n, TERMS), np.float32)
    texts = pc.fill_null(texts, "")
    owner, every = words(pc.ascii_lower(texts))
    if len(every):
        position, distinct = numbered(every)
        hashed = np.array([zlib.crc32(w) for w in distinct.cast(pa.binary()).to_pylist()], np.int64) % WORD_TERMS
        cells = np.bincount(owner * WORD_TERMS + hashed[position], minlength=n * WORD_TERMS)
        out[:, :WORD_TERMS] = np.log1p(cells.reshape(n, -1))

        classes = _character_classes()
        sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        raw = np.frombuffer(b"\n".join(texts.cast(pa.binary()).to_pylist()) + b"\n\n\n", np.uint8)
        kind = classes[raw]
        pattern = (kind[:-2] * 961 + kind[1:-1] * 31 + kind[2:]) % PATTERN_TERMS
        text_of = np.repeat(np.arange(n), sizes + 1)
        cells = np.bincount(text_of * PATTERN_TERMS + pattern[:len(text_of)], minlength=n * PATTERN_TERMS)
        out[:, WORD_TERMS:WORD_TERMS + PATTERN_TERMS] = np.sqrt(cells.reshape(n, -1))

        # the share of words equal to the one before, as one of several levels
        again = np.bincount(owner[1:][(position[1:] == position[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
        count = np.bincount(owner, minlength=n)
        level = np.minimum(again * 2 * REPEAT_TERMS // np.maximum(count, 1), REPEAT_TERMS - 1)
        out[np.arange(n), WORD_TERMS + PATTERN_TERMS + level] = count > 0
    return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Term weights with every family of terms at unit length; words count half."""
    counts = counts * rarity
    edges = (0, WORD_TERMS, WORD_TERMS + PATTERN_TERMS, TERMS)
    for (a, b), weight in zip(zip(edges, edges[1:]), (0.5, 1.0, 1.0)):
        counts[:, a:b] = _unit(counts[:, a:b]) * weight
    return counts


def latent_space(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rarity of every term and the projection on the main directions, by randomised iteration."""
    rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
    weighted = _weighted(counts, rarity)
    basis = np.random.default_rng(42).standard_normal((TERMS, LATENT + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(weighted.T @ (weighted @ basis))
    _, _, directions = np.linalg.svd(weighted @ basis, full_matrices=False)
    return rarity, (basis @ directions.T)[:, :LATENT]


def vote(vectors: np.ndarray, known: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The similarity-weighted share of label 1 among the nearest labelled vectors.

    Without a labelled vector of positive similarity it is the share of label 1 in the sample.
    """
    k = min(NEIGHBOURS, len(labels))
    cosines = vectors @ known.T
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** 8
    total = weight.sum(axis=1)
    share = (weight * labels[nearest]).sum(axis=1) / np.maximum(total, 1e-300)
    return np.clip(np.where(total > 1e-12, share, labels.mean()), 0, 1)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text")


def score_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """(doc_id, score) of every document; a higher score makes label 1 likelier.

    ``labelled`` has rows (doc_id, label) of documents in ``docs``; at most
    ``sample_rows`` of them, chosen by hash, are learned from.  Null labels
    are ignored.  A text without words gets the share of label 1 in the
    sample, as does every text when no labelled document has words; without
    any label the score is 0.5.  Repeated rows stay repeated.
    """
    chosen = (labelled.where("label is not null and doc_id is not null").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    def describe(batches):
        for batch in slices(batches, "text", 4 << 20, 512):
            rows = [r.tobytes() for r in term_counts(batch["text"]).astype(np.float16)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows)],
                                             names=["doc_id", "label", "terms"])

    sample = _texts(docs).join(chosen.select("doc_id", F.col("label").cast("int")), "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", "label")
    rows = sample.mapInArrow(describe, "doc_id long, label int, terms binary").toPandas().sort_values("doc_id")
    labels = rows["label"].to_numpy(np.float64)
    if len(rows):
        counts = np.frombuffer(b"".join(rows["terms"]), np.float16).reshape(len(rows), TERMS).astype(np.float32)
        rarity, directions = latent_space(counts)
        known = _unit(_weighted(counts, rarity) @ directions).astype(np.float32)

    def run(batches):
        for batch in slices(batches, "text", 4 << 20, 512):
            if len(labels):
                vectors = _unit(_weighted(term_counts(batch["text"]), rarity) @ directions)
                score = vote(vectors, known, labels)
            else:
                score = np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(score)], names=["doc_id", "score"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return given.mapInArrow(run, "doc_id long, score double")


def quality_report(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2,
                   threshold: float = 0.7) -> DataFrame:
    """Scores of all documents, learned from the labelled ones outside the held-out fold."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)) == held_out
    scored = score_quality(docs, labels.where(~fold).select("doc_id", F.col("quality").alias("label")))
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The documents whose quality score reaches the threshold."""
    kept = quality_report(docs, labels, threshold=threshold).where("predicted = 1").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)
