"""Quality rules learned as boosted trees over statistics of a document.

Fixed rules refuse texts that are too short or repeat themselves.  All others
are judged by gradient-boosted trees, trained on labelled documents and
flattened into arrays, so that a task walks all trees for many documents at
once.  More symbols, capitals, repeated lines or repeated phrases can only
lower a score: the trees are constrained to fall with them.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.spread import uniform
from gaugewise.llm.text import numbered, slices, words
from gaugewise.models.boosting import boost, flatten, logistic, margins
from gaugewise.sources.sinks import snapshot

ship_by_value(__name__)

SYMBOLS = "#*$%&|<>"
#: Counts per document, in this order.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals",
          "n_digits", "n_punctuation"]
#: Predictors made from the counts, each with the direction in which a score may move as it grows (0: either).
PREDICTORS = {"words": 0, "word length": 0, "symbols": -1, "repeated lines": -1, "repeated phrases": -1, "capitals": -1,
              "digits": 0, "punctuation": 0, "different words": 0, "words a line": 0}
TREES = {"n_estimators": 80, "max_depth": 4, "learning_rate": 0.15, "min_child_weight": 2.0, "subsample": 0.8}


def character_counts(texts: pa.Array) -> np.ndarray:
    """Symbols, capitals, digits and other punctuation of every text; capitals and digits are ASCII."""
    kinds = np.zeros(256, np.uint8)
    for k, members in enumerate((SYMBOLS, string.ascii_uppercase, string.digits,
                                 "".join(set(string.punctuation) - set(SYMBOLS))), 1):
        kinds[np.frombuffer(members.encode(), np.uint8)] = k
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(texts), 4), np.int64)
    full = np.flatnonzero(size)
    if len(full):
        kind = kinds[np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)]
        starts = (np.cumsum(size) - size)[full]
        for k in range(4):
            out[full, k] = np.add.reduceat(kind == k + 1, starts, dtype=np.int64)
    return out


def document_counts(texts: pa.Array) -> np.ndarray:
    """The ``COUNTS`` of every text as rows.

    A repeated line is one with a word that equals an earlier line; a repeated
    word lies in a window of three words that the text holds twice or more.
    """
    n = len(texts)
    out = np.zeros((n, len(COUNTS)), np.int64)
    owner, every = words(texts)
    if len(every):
        out[:, 0] = np.bincount(owner, minlength=n)
        out[:, 1] = np.bincount(owner, pc.utf8_length(every).to_numpy(), n)
        word, distinct = numbered(every)
        # number the words of each text, then pairs, then triples, each by the number of what came before
        own, seen = numbered(pa.array(owner * len(distinct) + word))
        out[:, 6] = np.bincount(seen.to_numpy() // len(distinct), minlength=n)
        pair, _ = numbered(pa.array(own[:-1].astype(np.int64) * len(distinct) + word[1:]))
        inside = np.flatnonzero(owner[2:] == owner[:-2])
        triple, _ = numbered(pa.array(pair[inside].astype(np.int64) * len(distinct) + word[inside + 2]))
        again = inside[np.bincount(triple)[triple] > 1] if len(inside) else inside
        repeated = np.zeros(len(owner), bool)
        for k in range(3):
            repeated[again + k] = True
        out[:, 4] = np.bincount(owner[repeated], minlength=n)
    pieces = pc.split_pattern(texts, "\n")
    lines = pieces.flatten()
    wordy = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    if pc.any(wordy).as_py():
        line_of = np.repeat(np.arange(n), pc.list_value_length(pieces).to_numpy())[wordy.to_numpy(zero_copy_only=False)]
        line, distinct = numbered(lines.filter(wordy))
        _, different = numbered(pa.array(line_of * len(distinct) + line))
        out[:, 5] = np.bincount(line_of, minlength=n)
        out[:, 3] = out[:, 5] - np.bincount(different.to_numpy() // len(distinct), minlength=n)
    characters = character_counts(texts)
    out[:, 2], out[:, 7:] = characters[:, 0], characters[:, 1:]
    return out


def predictors(counts: np.ndarray) -> np.ndarray:
    """The ``PREDICTORS`` of counted documents."""
    n_words, chars, symbols, dup_lines, repeats, lines, distinct, capitals, digits, punctuation = counts.astype(float).T
    some, letters, some_lines = np.maximum(n_words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(n_words), chars / some, symbols / letters, dup_lines / some_lines, repeats / some,
                     capitals / letters, digits / letters, punctuation / letters, distinct / some, n_words / some_lines], axis=1)


def count_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, counts) of every document; a null text counts as empty."""
    def run(batches):
        for batch in slices(batches, "text", 4 << 20):
            counts = document_counts(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, counts.T)], names=["doc_id", *COUNTS])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def judge(docs: DataFrame, labelled: DataFrame, sample_rows: int = 20_000, min_words: int = 50,
          max_repeated_percent: int = 50, threshold: float = 0.5) -> DataFrame:
    """Counts, score and verdict of every document: doc_id, the counts, base_failed, score, kept.

    A document fails the base rules with fewer than ``min_words`` words or when more
    than ``max_repeated_percent`` of its words lie in repeated phrases.  The
    others get a score, the chance of label 1, and are kept from ``threshold``
    on.  ``labelled`` has rows (doc_id, label) of documents in ``docs``; about
    ``sample_rows`` of them, chosen by hash, train the trees.  Null labels and
    labels of unknown documents are ignored.  Without any usable label every
    score is 1, and the base rules decide alone.  Repeated rows stay repeated;
    an empty table gives an empty result.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    counted = snapshot(count_documents(docs).withColumn("base_failed", failed), "document_counts")
    labels = labelled.where("label is not null and doc_id is not null").groupBy(
        F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("label").cast("int").alias("label"))
    share = sample_rows / max(labels.count(), 1)
    known = counted.where(~F.col("base_failed")).join(labels.where(uniform("doc_id") < share), "doc_id") \
        .dropDuplicates(["doc_id"]).select("doc_id", "label", *COUNTS).toPandas().sort_values("doc_id")
    flat = None
    if len(known):
        flat = flatten(boost(predictors(known[COUNTS].to_numpy()), known["label"].to_numpy(float), TREES, logistic,
                             np.array(list(PREDICTORS.values()))))

    def run(batches):
        for batch in batches:
            score = np.ones(batch.num_rows)
            if flat and batch.num_rows:
                counts = np.stack([batch[c].to_numpy() for c in COUNTS], axis=1)
                score = 1 / (1 + np.exp(-margins(predictors(counts), flat, TREES["max_depth"])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, score double"
    return counted.mapInArrow(run, schema).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def rules_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The verdict on every document with the counts that the base rules use."""
    judged = judge(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         "kept", "score")
