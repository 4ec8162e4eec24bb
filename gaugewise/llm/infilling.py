"""Fill-in-the-middle training texts, cut at line boundaries.

A text is cut at two line ranks.  The lines of every text form an indexable
skip list: each express lane links every fourth node of the lane below and
knows how many lines and code points a link passes.  Descending by these
widths reaches the code point at which any line starts.  All texts of a slice
descend together.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugewise.functions.tasks import ship_by_value
from gaugewise.llm.text import slices

ship_by_value(__name__)

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Nodes of a lane that one link of the lane above passes.
STRIDE = 4


def line_lengths(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of every line in order, line feeds included, and the number of lines per text."""
    pieces = pc.split_pattern(texts, "\n")
    count = pc.list_value_length(pieces).to_numpy(zero_copy_only=False).astype(np.int64)
    length = pc.utf8_length(pieces.flatten()).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    last = np.cumsum(count) - 1
    length[last] -= 1  # no line feed ends the last piece, and an empty one is no line
    empty = length[last] == 0
    return np.delete(length, last[empty]), count - empty


class SkipLists:
    """The lines of many texts, one indexable skip list each."""

    def __init__(self, lengths: np.ndarray, counts: np.ndarray):
        #: Per lane, lowest first: where the nodes of each text start, their number, and the widths of their links.
        self.lanes = [(np.cumsum(counts) - counts, counts, np.ones_like(lengths), lengths)]
        while counts.max(initial=0) > 1:
            start, counts, units, points = self.lanes[-1]
            above = -(-counts // STRIDE)
            first = np.cumsum(above) - above
            heads = np.repeat(start - first * STRIDE, above) + np.arange(above.sum()) * STRIDE
            units, points = (np.add.reduceat(w, heads) if len(heads) else w for w in (units, points))
            self.lanes.append((first, above, units, points))
            counts = above

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The code points before the line of rank ``ranks[t]`` of every text t."""
        passed, offset, node = (np.zeros(len(ranks), np.int64) for _ in range(3))
        for start, count, units, points in reversed(self.lanes):
            node *= STRIDE
            while True:
                at = np.flatnonzero(node < count)
                at = at[passed[at] + units[start[at] + node[at]] <= ranks[at]]
                if not len(at):
                    break
                link = start[at] + node[at]
                passed[at] += units[link]
                offset[at] += points[link]
                node[at] += 1
        return offset


def draws(doc_id: int, seed: int) -> tuple[int, ...]:
    """Four reproducible numbers below 2^32 for a document."""
    digits = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    return tuple(int(digits[k:k + 8], 16) for k in range(0, 32, 8))


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50) -> DataFrame:
    """Every text rearranged so that a model learns to fill in its middle.

    Two line ranks drawn from ``seed`` and the doc_id cut a text in prefix, middle
    and suffix.  ``rate`` percent of the texts are rearranged; of these
    ``suffix_first`` percent have the form ``spm`` (suffix, prefix, middle), the
    others ``psm`` (prefix, suffix, middle).  Texts that are empty or hold a
    marker, and rows without a doc_id, stay ``plain``.

    Returns doc_id, n (lines), form, prefix_chars, middle_chars (code points, null
    if plain) and output.  A null text counts as empty.  Repeated rows stay
    repeated and come out equal; an empty table gives an empty result.
    """
    def run(batches):
        for batch in slices(batches, "text"):
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            lengths, counts = line_lengths(batch["text"])
            drawn = np.array([draws(i, seed) for i in ids], np.int64).reshape(-1, 4)
            cuts = drawn[:, :2] % (counts[:, None] + 1)
            lists = SkipLists(lengths, counts)
            first, second = lists.offsets(cuts.min(axis=1)).tolist(), lists.offsets(cuts.max(axis=1)).tolist()
            out = []
            for i, text, a, b, (_, _, h3, h4) in zip(ids, texts, first, second, drawn.tolist()):
                if i is None or not text or h3 % 100 >= rate or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    out.append(("plain", None, None, text))
                elif h4 % 100 < suffix_first:
                    out.append(("spm", a, b - a, f"{SUFFIX}{text[b:]}{PREFIX}{text[:a]}{MIDDLE}{text[a:b]}"))
                else:
                    out.append(("psm", a, b - a, f"{PREFIX}{text[:a]}{SUFFIX}{text[b:]}{MIDDLE}{text[a:b]}"))
            form, prefix, middle, output = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    given = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # the text before the first marker is empty
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(F.col(output)))


def infilling_report(docs: DataFrame) -> DataFrame:
    """Form, cuts and digests of every rearranged text and of the text restored from it."""
    return fill_in_middle(docs).select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                                       F.sha2("output", 256).alias("output_sha256"),
                                       F.sha2(restored(), 256).alias("restored_sha256"))
