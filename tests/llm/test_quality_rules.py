"""Quality rules: counts against a direct count, and the accuracy of the trees on documents held out."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from gaugewise.llm.quality_rules import COUNTS, document_counts, judge, rules_report

SCHEMA = "doc_id long, text string, n_words string, label string, kept int"
ODD = ["", "\n\n", " \t", "one", "a b a b a b", "x y z\nx y z\n\nx y z\r", "ß # é*é $$ | <b>\x1cü A1!", "w " * 50, "a b c\n" * 40, "long" * 90_000]


def counted(text):
    """Words, their characters, symbols, repeated lines and repeated words, one after the other."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(found, found[1:], found[2:]))
    inside = {k + j for k, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for j in range(3)}
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def made_up(n, seed=4):
    """Texts of random words; bad ones shout or carry symbols after their words."""
    draw = random.Random(seed)
    for k in range(n):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 8))) for _ in range(draw.randint(60, 200))]
        bad = draw.random() < 0.4
        if bad:
            words = [w.upper() for w in words] if k % 2 else [w + draw.choice(["***", "%%", ""]) for w in words]
        yield k, " ".join(words), int(not bad)


def test_counts_equal_a_direct_count():
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choices(["a", "b", "c ", " ", "\n", "é", "#", "A", "7"], k=draw.randint(1, 400))) for _ in range(300)]
    assert COUNTS[:5] == ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert document_counts(pa.array(texts))[:, :5].tolist() == [counted(t) for t in texts]


def test_verdicts_on_held_out_documents(spark):
    rows = list(made_up(600))
    docs = spark.createDataFrame([(k, t, "clash", None, 0) for k, t, _ in rows] + [(10_000 + k, t, None, "", 1) for k, t in enumerate(ODD + [None])], SCHEMA)
    known = spark.createDataFrame([(k, y) for k, _, y in rows if k % 3] + [(None, 1), (5, None), (99_999, 0)], "doc_id long, label int")
    found = {r["doc_id"]: r for r in judge(docs.union(docs.limit(7)), known).collect()}
    assert len(found) == len(rows) + len(ODD) + 1
    held_out = [found[k]["kept"] == bool(y) for k, _, y in rows if k % 3 == 0]
    assert np.mean(held_out) > 0.97
    for k, text in enumerate(ODD + [""]):
        row, (words, *_, repeated) = found[10_000 + k], counted(text)
        assert row["base_failed"] == (words < 50 or repeated * 2 > words) and not (row["base_failed"] and row["kept"])


def test_missing_labels_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60))), "", "", 0), (None, "short", "", "", 0)], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r["doc_id"]: r["kept"] for r in rules_report(docs, labels).collect()} == {1: True, None: False}
    assert rules_report(docs.limit(0), labels).count() == 0
