"""Gradient-boosted regression trees on binned predictors.

A tree grows level by level: one histogram holds the gradients of every open
node by predictor and bin, and the best split of each node is read off its
running sums.  Trees come out in the layout of stored models, so
``models.trees`` scores them like any other.
"""

from __future__ import annotations

import numpy as np

from gaugewise.functions.tasks import ship_by_value

ship_by_value(__name__)

SEED = 42
#: What a fit uses where a parameter isn't given.
DEFAULTS = {"n_estimators": 300, "learning_rate": 0.1, "max_depth": 5, "min_child_weight": 1.0, "subsample": 1.0,
            "colsample_bytree": 1.0, "reg_lambda": 1.0}
LEAF = -1
#: Nodes whose splits are compared together.
NODES_AT_ONCE = 4


def bin_edges(x: np.ndarray, bins: int) -> list[np.ndarray]:
    """Per column up to ``bins - 1`` thresholds between different values, at even shares of the rows."""
    edges = []
    for column in x.T:
        values = np.sort(column[~np.isnan(column)])
        picked = np.unique(values[np.linspace(0, len(values) - 1, min(bins, len(values)) + 1).astype(int)]) if len(values) else values
        middle = picked[:-1] + (picked[1:] - picked[:-1]) / 2
        # between neighbouring doubles the middle may round down to the lower value
        edges.append(np.unique(np.where(middle > picked[:-1], middle, picked[1:])))
    return edges


def squared(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, None]:
    """Gradient of half the squared error; its second derivative is 1 everywhere."""
    return margin - y, None


def logistic(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and second derivative of the log loss of labels 0 and 1."""
    chance = 1 / (1 + np.exp(-margin))
    return chance - y, np.maximum(chance * (1 - chance), 1e-16)


class Tree:
    """A growing tree: one list per field of its nodes."""

    def __init__(self):
        self.feature, self.threshold, self.left, self.right, self.gain, self.value = ([] for _ in range(6))

    def add(self, value: float) -> int:
        for field, empty in ((self.feature, LEAF), (self.threshold, np.nan), (self.left, LEAF), (self.right, LEAF),
                             (self.gain, 0.0), (self.value, value)):
            field.append(empty)
        return len(self.value) - 1

    def split(self, node: int, feature: int, threshold: float, gain: float, left: int, right: int) -> None:
        self.feature[node], self.threshold[node], self.gain[node] = feature, threshold, gain
        self.left[node], self.right[node] = left, right

    def rows(self, names: list[str]) -> list[dict]:
        """The nodes as stored: a split has a feature, a leaf only a value."""
        return [dict(feature=names[f], threshold=t, left=a, right=b, gain=g, value=None) if f != LEAF else
                dict(feature=None, threshold=None, left=None, right=None, gain=None, value=v)
                for f, t, a, b, g, v in zip(self.feature, self.threshold, self.left, self.right, self.gain, self.value)]


class Histogram:
    """Sums of gradients and second derivatives by open node, column and bin.

    Under the squared error a second derivative is 1, so its sum is a count.
    Then gradients are rounded to whole steps and both sums share one double:
    the count in the upper bits, the steps in the lower.  All sums are exact.
    Sums of gradients are in steps of ``unit``.
    """

    #: Beyond so many rows the steps would be too coarse to share a double.
    SHARED_ROWS = 1 << 16

    def __init__(self, codes: np.ndarray, bins: int):
        self.columns, self.bins = codes.shape[1], bins
        self.width = self.columns * bins
        self.keys = np.ascontiguousarray(codes + np.arange(self.columns) * bins)
        # reused throughout a fit, since new arrays of this size cost more than the sums in them
        self.at, self.weight = np.empty_like(self.keys), np.empty(codes.shape)
        self.running, self.spare = np.empty((2, 2, NODES_AT_ONCE, self.columns, bins))

    def weigh(self, g: np.ndarray, h: np.ndarray | None, sample: np.ndarray) -> None:
        """Take the derivatives of a new tree; rows outside the sample weigh nothing."""
        largest = np.abs(g).max()
        self.shared = h is None and len(g) <= self.SHARED_ROWS and 0 < largest < np.inf
        self.unit = 1.0
        if self.shared:
            bits = len(g).bit_length()
            self.unit, self.one = largest / 2.0 ** (51 - 2 * bits), 2.0 ** (52 - bits)
            self.weights = [(np.rint(g / self.unit) + self.one) * sample]
        else:
            self.weights = [g * sample, sample.astype(float) if h is None else h * sample]

    def count(self, rows: np.ndarray | None = None, node: np.ndarray | None = None, nodes: int = 1) -> np.ndarray:
        """The table of the given rows, which lie in these nodes, or of all rows in one node."""
        at, weight = self.keys, self.weight
        if rows is not None:
            at, weight = self.at[:len(rows)], weight[:len(rows)]
            self.keys.take(rows, axis=0, out=at, mode="clip")
            at += node[:, None] * self.width
        found = []
        for w in self.weights:
            weight[:] = (w if rows is None else w[rows])[:, None]
            found.append(np.bincount(at.ravel(), weight.ravel(), nodes * self.width))
        return np.stack(found).reshape(-1, nodes, self.columns, self.bins)

    def below(self, table: np.ndarray) -> np.ndarray:
        """Gradients and second derivatives up to every bin of a few nodes; the next call reuses the array."""
        found = self.running[:, :table.shape[1]]
        if not self.shared:
            return np.cumsum(table, axis=3, out=found)
        steps, count = found
        np.cumsum(table[0], axis=2, out=steps)
        np.multiply(steps, 1 / self.one, out=count)
        np.rint(count, out=count)
        steps -= np.multiply(count, self.one, out=self.spare[0, :len(count)])
        return found


def grow(histogram: Histogram, codes: np.ndarray, edges: list[np.ndarray], sample: np.ndarray, columns: np.ndarray, p: dict,
         rising: np.ndarray | None = None) -> tuple[Tree, np.ndarray]:
    """One tree on the sampled rows and columns, and the value that it gives every row.

    ``codes`` holds for each column and row how many edges its value reaches;
    ``sample`` and ``columns`` mark what the tree may use.  ``rising`` holds 1
    for columns in which the value may only rise, -1 for those in which it may
    only fall, and 0 for free ones.
    """
    bins, unit, shrink, least = histogram.bins, histogram.unit, p["learning_rate"], p["min_child_weight"]
    weight = max(p["reg_lambda"], 1e-16)  # so that an empty side scores 0
    usable = (np.array([len(e) for e in edges])[:, None] > np.arange(bins)) & columns[:, None]  # edges that exist and are sampled
    signs = None if rising is None or not rising[columns].any() else rising[:, None]

    def best_splits(table, total, low, high):
        """Per node the gain of its best split, its place among columns and cuts, and the sums below it."""
        below, whole = histogram.below(table), total[:, :, None, None]
        above = np.subtract(whole, below, out=histogram.spare[:, :len(low)])
        allowed = below[1] >= least
        allowed &= above[1] >= least
        allowed &= usable
        if signs is None:
            # a score of 0 is never a gain
            gain, other = above
            other += weight
            gain *= np.divide(gain, other, out=other)
            np.add(below[1], weight, out=other)
            np.divide(below[0], other, out=other)
            other *= below[0]
            gain += other
            gain *= allowed
        else:
            value_below, value_above = (np.clip(-s[0] / (s[1] + weight), low[:, None, None], high[:, None, None]) for s in (below, above))
            allowed &= signs * (value_above - value_below) >= 0
            gain = sum(-(2 * s[0] * v + (s[1] + weight) * v * v) for s, v in ((below, value_below), (above, value_above)))
            gain = np.where(allowed, gain, -np.inf)
        each, choice = np.arange(len(gain)), gain.reshape(len(gain), -1).argmax(axis=1)
        own = np.clip(-total[0] / (total[1] + weight), low, high)
        return (gain.reshape(len(gain), -1)[each, choice] + 2 * total[0] * own + (total[1] + weight) * own ** 2, choice,
                *(b.reshape(len(gain), -1)[each, choice] for b in below))

    table = histogram.count()
    total = histogram.below(table)[:, :, 0, -1].copy()
    low, high = np.array([-np.inf]), np.array([np.inf])
    tree = Tree()
    ids = np.array([tree.add(shrink * unit * float(-total[0, 0] / (total[1, 0] + weight)))])
    node = np.zeros(codes.shape[1], np.int64)  # position among the open nodes, or -1 once in a leaf
    leaf = np.full(len(node), ids[0])
    for depth in range(int(p["max_depth"])):
        # a few nodes at a time, so that their tables stay in the processor's cache
        parts = [slice(a, a + NODES_AT_ONCE) for a in range(0, len(ids), NODES_AT_ONCE)]
        gain, choice, *below = map(np.concatenate, zip(*(best_splits(table[:, s], total[:, s], low[s], high[s]) for s in parts)))
        gain *= unit ** 2
        open_ = np.flatnonzero(gain > 1e-9)
        if not len(open_):
            break
        column, cut = choice[open_] // bins, choice[open_] % bins
        below = np.stack(below)[:, open_]
        sums = np.stack([below, total[:, open_] - below], axis=2)  # (2, nodes, side)
        low, high = np.repeat(low[open_], 2).reshape(-1, 2), np.repeat(high[open_], 2).reshape(-1, 2)
        values = np.clip(-sums[0] / (sums[1] + weight), low, high)
        if signs is not None:
            middle, sign = values.mean(axis=1), signs[column, 0]
            high[sign > 0, 0], low[sign > 0, 1] = middle[sign > 0], middle[sign > 0]
            low[sign < 0, 0], high[sign < 0, 1] = middle[sign < 0], middle[sign < 0]
        children = np.array([[tree.add(v) for v in pair] for pair in (shrink * unit * values).tolist()])
        for o, feature, c, g, pair in zip(ids[open_].tolist(), column.tolist(), cut.tolist(), gain[open_].tolist(), children.tolist()):
            tree.split(o, feature, float(edges[feature][c]), g, *pair)
        # rows of split nodes move to a child, all others stay in their leaf
        place = np.full(len(ids) + 1, -1)
        place[open_] = np.arange(len(open_))
        node = place[node]
        moving = np.flatnonzero(node >= 0)
        parent = node[moving]
        node[moving] = 2 * parent + (codes.take(column[parent] * len(node) + moving) > cut[parent])
        ids, total, low, high = children.ravel(), sums.reshape(2, -1), low.ravel(), high.ravel()
        leaf[moving] = ids[node[moving]]
        if depth + 1 < p["max_depth"]:
            # only the smaller child of each pair is counted, its sibling is the rest of the parent
            used = moving[sample[moving]]
            here = node[used]
            small = np.bincount(here, minlength=len(ids)).reshape(-1, 2).argmin(axis=1)
            pair = here >> 1
            fewer = (here & 1) == small[pair]
            counted = histogram.count(used[fewer], pair[fewer], len(open_))
            both = np.empty((len(table), len(open_), 2, *table.shape[2:]))
            each = np.arange(len(open_))
            both[:, each, small], both[:, each, 1 - small] = counted, table[:, open_] - counted
            table = both.reshape(len(table), -1, *table.shape[2:])
    return tree, np.array(tree.value)[leaf]


def boost(x: np.ndarray, y: np.ndarray, params: dict, loss=squared, rising: np.ndarray | None = None, bins: int = 64,
          seed: int = SEED) -> list[Tree]:
    """Boosted trees for ``y``; a prediction is the sum of the values that a row reaches.

    The first tree is a lone leaf with the start value.  Row and column
    samples are drawn anew for every tree from ``seed``; a missing predictor
    goes with the values at or above a threshold.  Parameters that this
    learner doesn't know raise an error.
    """
    unknown = set(params) - set(DEFAULTS)
    if unknown:
        raise ValueError(f"unknown parameters: {sorted(unknown)}")
    p = {**DEFAULTS, **params}
    start = Tree()
    mean = float(np.mean(y)) if len(y) else 0.0
    if loss is logistic:
        mean = np.clip(mean, 1e-6, 1 - 1e-6)
        mean = float(np.log(mean / (1 - mean)))
    start.add(mean)
    trees, margin = [start], np.full(len(y), mean)
    edges = bin_edges(x, bins)
    if len(y) < 2 or not max(map(len, edges), default=0):
        return trees
    codes = np.stack([np.searchsorted(e, c, side="right").astype(np.int16) for e, c in zip(edges, x.T)])
    histogram = Histogram(codes.T, max(map(len, edges)) + 1)
    random = np.random.default_rng(seed)
    n, width = x.shape
    for _ in range(int(p["n_estimators"])):
        sample = random.random(n) < p["subsample"] if p["subsample"] < 1 else np.ones(n, bool)
        columns = np.ones(width, bool)
        if p["colsample_bytree"] < 1:
            columns[:] = False
            columns[random.choice(width, max(1, int(p["colsample_bytree"] * width)), replace=False)] = True
        if not sample.any():
            continue
        histogram.weigh(*loss(margin, y), sample)
        tree, step = grow(histogram, codes, edges, sample, columns, p, rising)
        margin += step
        trees.append(tree)
    return trees


def flatten(trees: list[Tree]) -> tuple[np.ndarray, ...]:
    """All trees in one array per field: roots, feature, threshold, left, right, value.

    A leaf points at itself, so every row may take the same number of steps.
    """
    sizes = [len(t.value) for t in trees]
    roots = np.cumsum([0, *sizes[:-1]])
    own = np.arange(sum(sizes))
    shift = np.repeat(roots, sizes)
    feature, threshold, left, right, value = (np.concatenate([getattr(t, f) for t in trees])
                                              for f in ("feature", "threshold", "left", "right", "value"))
    inner = feature != LEAF
    return (roots, np.where(inner, feature, 0), threshold, np.where(inner, left + shift, own),
            np.where(inner, right + shift, own), value)


def margins(x: np.ndarray, flat: tuple[np.ndarray, ...], depth: int, rows: int = 4096) -> np.ndarray:
    """The summed leaf values of every row, walking all trees at once for some rows at a time."""
    roots, feature, threshold, left, right, value = flat
    out = np.empty(len(x))
    for a in range(0, len(x), rows):
        part = x[a:a + rows]
        at = np.tile(roots, (len(part), 1))
        each = np.arange(len(part))[:, None]
        for _ in range(depth):
            at = np.where(part[each, feature[at]] < threshold[at], left[at], right[at])
        out[a:a + rows] = value[at].sum(axis=1)
    return out
