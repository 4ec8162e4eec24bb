"""Hard negatives against a search of all pairs, on made-up vectors with odd ones among them."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugewise.llm import hard_negatives as module
from gaugewise.llm.hard_negatives import hard_negatives, hilbert_keys

SCHEMA = "vec_id long, embedding array<float>, label int, score string, rank int"


def expected(rows):
    """Sort all rows by score for every anchor."""
    sound = {i: (y, [math.floor(256 * x) for x in v]) for i, v, y in rows
             if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in sound.items():
        if a % 10:
            continue
        scored = sorted((-sum(p * q for p, q in zip(v, w)), i, y) for i, (y, w) in sound.items())
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            inside = [(i, -s) for s, i, y in scored if y != label and -30 * p <= -100 * s <= -90 * p][:10]
            out |= {(a, positive, k + 1, i, -p, s) for k, (i, s) in enumerate(inside)}
    return out


@pytest.mark.parametrize("sent", [16 << 20, 2000])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, sent):
    monkeypatch.setattr(module, "BLOCK", 64)
    monkeypatch.setattr(module, "SENT_BYTES", sent)
    draw = random.Random(9)
    rows = []
    for i in range(700):
        vector = [float(np.float32(draw.gauss(draw.choice([0, 0.3]), 0.3))) for _ in range(8)]
        if i % 3 == 0:  # many equal vectors, and so many ties
            vector = [0.25, -0.5, 0.125, 0.0, 0.5, 0.0, 0.0, 1.0]
        rows.append((i, vector, draw.randrange(4)))
    rows += [(700, None, 1), (710, [1.0, None] * 4, 1), (720, [float("nan")] * 8, 1), (730, [math.inf] * 8, 0), (740, [0.5] * 8, None),
             (None, [0.5] * 8, 1), (750, [0.5, 0.5], 1), (760, [], 2), (770, [0.0] * 8, 3)]
    table = spark.createDataFrame([(*r, "clash", 0) for r in rows + rows[:50]], SCHEMA)
    found = hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found)))
    assert set(map(tuple, found)) == expected(rows)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(10, [1.0], 1, "", 0), (11, [1.0], 2, "", 0)], SCHEMA)
    assert hard_negatives(one, F.lit(None).cast("boolean")).count() == 0
    assert hard_negatives(one, F.lit(True)).count() == 0


def test_neighbours_on_the_curve_touch():
    cells = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    walk = cells[np.argsort(np.array(hilbert_keys(cells, 3)))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
