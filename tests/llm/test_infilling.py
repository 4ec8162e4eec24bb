"""Fill-in-the-middle texts against a direct construction, on made-up rows."""

import hashlib
import re

import numpy as np

from gaugewise.llm.infilling import SkipLists, fill_in_middle, infilling_report, restored

SCHEMA = "doc_id long, text string, output string, form int"
TEXTS = [None, "", "\n", "one", "é\nßß\n\nend", "\n\n\n", "a\r\nb", "with <M> inside\nit", "x<S\n>y\n<", "𝄞𝄞\n" * 9 + "tail",
         "".join(f"line {k} ü\n" for k in range(3000)), "long " * 200_000]


def expected(doc_id, text):
    """The same result by splitting lines and joining them again."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digits[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_every_text_is_cut_rearranged_and_restored(spark):
    rows = [(31 * k + j, t, "clash", 1) for k, t in enumerate(TEXTS) for j in range(8)]
    docs = spark.createDataFrame(rows + rows[:9], SCHEMA)
    given = {r[0]: r[1] for r in rows}
    found = fill_in_middle(docs).withColumn("again", restored()).collect()
    assert len(found) == len(rows) + 9 and {"psm", "spm", "plain"} == {r["form"] for r in found}
    for r in found:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == expected(r["doc_id"], given[r["doc_id"]])
        assert r["again"] == (given[r["doc_id"]] or "")
    for r in infilling_report(docs).collect():
        text = (given[r["doc_id"]] or "").encode()
        assert r["restored_sha256"] == hashlib.sha256(text).hexdigest()
        assert r["output_sha256"] == hashlib.sha256(expected(r["doc_id"], given[r["doc_id"]])[4].encode()).hexdigest()


def test_missing_ids_and_empty_tables(spark):
    assert [(r["form"], r["output"]) for r in fill_in_middle(spark.createDataFrame([(None, "a\nb", "", 1)], SCHEMA)).collect()] == [("plain", "a\nb")]
    assert infilling_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_skip_lists_reach_every_rank():
    draw = np.random.default_rng(2)
    counts = np.array([0, 1, 4, 5, 0, 16, 17, 300, 0])
    lengths = draw.integers(0, 9, counts.sum())
    lists, ends = SkipLists(lengths, counts), np.cumsum(counts)
    for _ in range(300):
        ranks = draw.integers(0, counts + 1)
        assert lists.offsets(ranks).tolist() == [lengths[e - n:e - n + r].sum() for e, n, r in zip(ends, counts, ranks)]
