"""Forests of unpruned trees, grown where their rows are.

Every tree has its own bootstrap weights, drawn from a hash of row id and
tree. Nodes with many rows are split by histograms that all partitions add up.
Once a node has at most ``rows_per_task`` rows, one task gets them and grows
the rest below it. Rows to classify follow the same splits, so the trees, which
can have as many leaves as rows, are never gathered in one place. All choices
depend on hashes alone, so results don't depend on where a node was split.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

MAX_LEVELS = 256
NODES_PER_PASS = 512  # a histogram of 64 pixels, 17 levels and 10 classes has 90 KB
NODES_AT_ONCE = 1024
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])


def _mix(v) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    v = np.atleast_1d(v).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    v = (v ^ (v >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    v = (v ^ (v >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return v ^ (v >> np.uint64(31))


def _children(nodes: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mix(nodes.astype(np.uint64) * np.uint64(2) + right.astype(np.uint64)).view(np.int64)


def _bootstrap(ids: np.ndarray, root: int) -> np.ndarray:
    """How often a tree draws each row: Poisson counts of mean 1."""
    uniform = (_mix(_mix(ids) ^ _mix(root)) >> np.uint64(11)) * 2.0**-53
    return np.searchsorted(POISSON, uniform, side="right")


def _best_splits(nodes: np.ndarray, n_features: int, tried: int, counts_of) -> tuple[np.ndarray, np.ndarray]:
    """Feature and last level to the left of each node's purest split by Gini; feature -1 if its rows are all alike.

    A node looks at ``tried`` features in an order of its own, and at further
    ones only until one of them tells its rows apart. ``counts_of(places,
    features)`` gives the drawn rows of these nodes by level and class.
    """
    order = np.argsort(_mix(nodes[:, None].astype(np.uint64) ^ _mix(np.arange(n_features))), axis=1, kind="stable")
    best, feature, cut = np.full(len(nodes), -np.inf), np.full(len(nodes), -1), np.zeros(len(nodes), int)
    for i in range(n_features):
        places = np.arange(len(nodes)) if i < tried else np.flatnonzero(feature < 0)
        if len(places) == 0:
            break
        left = np.cumsum(counts_of(places, order[places, i]), axis=1)
        right = left[:, -1:] - left
        n_left, n_right = left.sum(axis=2), right.sum(axis=2)
        purity = np.einsum("nlc,nlc->nl", left, left) / np.maximum(n_left, 1) + np.einsum("nlc,nlc->nl", right, right) / np.maximum(n_right, 1)
        purity[(n_left == 0) | (n_right == 0)] = -np.inf
        at = purity.argmax(axis=1)
        top = purity[np.arange(len(places)), at]
        better = top > best[places]
        chosen = places[better]
        best[chosen], feature[chosen], cut[chosen] = top[better], order[chosen, i], at[better]
    return feature, cut


@dataclass
class ForestGrower:
    """What all tasks know: the sizes of the problem and the splits made so far, by node."""

    roots: np.ndarray
    n_features: int
    n_levels: int
    n_classes: int
    tried: int
    nodes: np.ndarray
    features: np.ndarray
    cuts: np.ndarray

    def place(self, x: np.ndarray, root: int) -> np.ndarray:
        """The node that each row has reached in a tree."""
        node, rows = np.full(len(x), root), np.arange(len(x))
        while len(self.nodes):
            at = np.searchsorted(self.nodes, node[rows]).clip(max=len(self.nodes) - 1)
            inner = self.nodes[at] == node[rows]
            rows, at = rows[inner], at[inner]
            if len(rows) == 0:
                break
            node[rows] = _children(node[rows], x[rows, self.features[at]] > self.cuts[at])
        return node

    def placed(self, batches):
        """Each tree's rows of each batch, with their node and weight; rows to classify have weight 0."""
        for pdf in batches:
            if len(pdf):
                x = np.frombuffer(b"".join(pdf["x"]), np.uint8).reshape(len(pdf), -1)
                for root in self.roots:
                    weight = np.where(pdf["known"], _bootstrap(pdf["id"].to_numpy(), root), 0)
                    rows = pdf.assign(node=self.place(x, root), weight=weight)
                    use = (weight > 0) | ~pdf["known"].to_numpy()
                    yield rows[use], x[use]

    def sizes(self, batches):
        for rows, _ in self.placed(batches):
            nodes, n = np.unique(rows["node"], return_counts=True)
            yield pd.DataFrame({"node": nodes, "n": n})

    def histograms(self, wanted: np.ndarray):
        shape = self.n_features, self.n_levels, self.n_classes

        def run(batches):
            sums: dict[int, np.ndarray] = {}
            for rows, x in self.placed(batches):
                for node in np.intersect1d(rows["node"], wanted):
                    here = (rows["node"] == node).to_numpy()
                    places = (np.arange(shape[0]) * shape[1] + x[here]) * shape[2] + rows["label"].to_numpy()[here, None]
                    counts = np.bincount(places.ravel(), np.repeat(rows["weight"].to_numpy()[here], shape[0]), math.prod(shape))
                    sums[node] = sums.get(node, 0) + counts
            for node, counts in sums.items():
                yield pd.DataFrame({"node": [node], "counts": [counts.tobytes()]})

        return run

    def split(self, parts: pd.DataFrame) -> pd.DataFrame:
        """The best split of one node from all partitions' histograms."""
        counts = sum(np.frombuffer(c) for c in parts["counts"]).reshape(self.n_features, self.n_levels, self.n_classes)
        nodes = parts["node"].to_numpy()[:1]
        feature, cut = _best_splits(nodes, self.n_features, self.tried, lambda places, features: counts[features])
        return pd.DataFrame({"node": nodes, "feature": feature, "cut": cut})

    def members(self, batches):
        for rows, _ in self.placed(batches):
            yield rows[["node", "id", "label", "known", "weight", "x"]]

    def grow(self, members: pd.DataFrame) -> pd.DataFrame:
        """Grow one node's rows into pure leaves, level by level; classes of the rows to classify."""
        x = np.frombuffer(b"".join(members["x"]), np.uint8).reshape(len(members), -1)
        label, weight = members["label"].to_numpy(np.int64), members["weight"].to_numpy(np.float64)
        predicted = np.zeros(len(x), np.int64)
        # Rows are kept in the order of their nodes; ``place`` is a row's node among ``nodes``.
        nodes, rows, place = members["node"].to_numpy()[:1], np.arange(len(x)), np.zeros(len(x), np.int64)
        while len(rows):
            totals = np.bincount(place * self.n_classes + label[rows], weight[rows], len(nodes) * self.n_classes).reshape(len(nodes), -1)
            predicted[rows] = totals.argmax(axis=1)[place]
            mixed = (totals > 0).sum(axis=1) > 1
            rows, place, nodes = rows[mixed[place]], (np.cumsum(mixed) - 1)[place[mixed[place]]], nodes[mixed]
            feature, cut = np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
            for start in range(0, len(nodes), NODES_AT_ONCE):
                part = slice(start, start + NODES_AT_ONCE)
                span = slice(*np.searchsorted(place, [start, start + NODES_AT_ONCE]))
                feature[part], cut[part] = self._split_here(nodes[part], x[rows[span]], label[rows[span]], weight[rows[span]], place[span] - start)
            split = feature[place] >= 0
            rows, place = rows[split], place[split]
            right = x[rows, feature[place]] > cut[place]
            order = np.argsort(place * 2 + right, kind="stable")
            rows, sides = rows[order], (place * 2 + right)[order]
            used, place = np.unique(sides, return_inverse=True)
            nodes = _children(nodes[used // 2], used % 2)
        asked = ~members["known"].to_numpy() & (weight.sum() > 0)
        return pd.DataFrame({"id": members["id"][asked], "predicted": predicted[asked]})

    def _split_here(self, nodes, x, label, weight, place):
        drawn = weight > 0
        x, label, weight, place = x[drawn], label[drawn], weight[drawn], place[drawn]
        rows, size = np.arange(len(x)), self.n_levels * self.n_classes

        def counts_of(places, features):
            if len(places) == len(nodes):
                use, at = rows, place
            else:
                among = np.full(len(nodes), -1)
                among[places] = np.arange(len(places))
                use = np.flatnonzero(among[place] >= 0)
                at = among[place[use]]
            spots = at * size + x[use, features[at]].astype(np.int64) * self.n_classes + label[use]
            return np.bincount(spots, weight[use], len(places) * size).reshape(len(places), self.n_levels, self.n_classes)

        return _best_splits(nodes, self.n_features, self.tried, counts_of)


def _levels(rows: DataFrame) -> list[float]:
    """All values in ``x``, or ``MAX_LEVELS`` of their quantiles if there are more."""
    values = rows.select(F.explode(F.col("x").cast("array<double>")).alias("v"))
    found = [r[0] for r in values.distinct().limit(MAX_LEVELS + 1).collect()]
    if len(found) > MAX_LEVELS:
        found = values.approxQuantile("v", [(i + 1) / MAX_LEVELS for i in range(MAX_LEVELS)], 0.0005)
    return sorted(set(found))


def forest_votes(train: DataFrame, test: DataFrame, trees: int = 100, tried: int | None = None, seed: int = 42,
                 rows_per_task: int = 131_072) -> DataFrame:
    """Majority vote of unpruned trees on each row of ``test``: ``(id, label, predicted, votes)``.

    Both tables have ``id``, ``label`` (whole numbers from 0) and ``x``, an array
    of numbers. A split considers ``tried`` of its places, by default all. Ties
    go to the smaller label.
    """
    ship_package(train.sparkSession)
    levels = np.array(_levels(train))
    n_features, top_label = train.agg(F.max(F.size("x")), F.max("label")).first()

    def pack(batches):
        for pdf in batches:
            if len(pdf):
                x = np.searchsorted(levels, np.stack(pdf["x"].to_numpy())).clip(max=len(levels) - 1).astype(np.uint8)
                yield pdf.assign(x=[row.tobytes() for row in x])

    rows = train.select("id", "label", F.lit(True).alias("known"), "x").unionByName(
        test.select("id", F.lit(0).alias("label"), F.lit(False).alias("known"), "x")
    ).mapInPandas(pack, "id long, label int, known boolean, x binary").persist()

    roots = _mix(_mix(seed) + np.arange(trees, dtype=np.uint64)).view(np.int64)
    none = np.array([], np.int64)
    grower = ForestGrower(roots, n_features, len(levels), top_label + 1, tried or n_features, none, none, none)
    whole: set[int] = set()  # large nodes whose rows are all alike
    while True:
        sizes = rows.mapInPandas(grower.sizes, "node long, n long").groupBy("node").agg(F.sum("n").alias("n"))
        large = [r["node"] for r in sizes.where(F.col("n") > rows_per_task).collect() if r["node"] not in whole]
        if not large:
            break
        found = []
        for i in range(0, len(large), NODES_PER_PASS):
            parts = rows.mapInPandas(grower.histograms(np.array(large[i:i + NODES_PER_PASS])), "node long, counts binary")
            found += parts.groupBy("node").applyInPandas(lambda rows: grower.split(rows), "node long, feature int, cut int").collect()
        whole |= {r["node"] for r in found if r["feature"] < 0}
        splits = sorted([*zip(grower.nodes, grower.features, grower.cuts), *(tuple(r) for r in found if r["feature"] >= 0)])
        if splits:
            nodes, features, cuts = np.array(splits, np.int64).T
            grower = ForestGrower(roots, n_features, len(levels), top_label + 1, grower.tried, nodes, features, cuts)

    members = rows.mapInPandas(grower.members, "node long, id long, label int, known boolean, weight int, x binary")
    classes = members.repartition(2 * trees, "node").groupBy("node").applyInPandas(lambda rows: grower.grow(rows), "id long, predicted int")
    counts = classes.groupBy("id", "predicted").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    winner = counts.groupBy("id").agg(F.max(F.struct("votes", (-F.col("predicted")).alias("smaller"))).alias("w"))
    return test.select("id", "label").join(winner, "id").select(
        "id", "label", (-F.col("w.smaller")).cast("int").alias("predicted"), F.col("w.votes").alias("votes"))
