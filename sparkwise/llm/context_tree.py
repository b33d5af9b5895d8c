"""Context-tree weighting over bytes: counts, the weighted trees and their predictions.

A byte is predicted from the bytes before it. It is split into eight binary
decisions (most significant bit first), and each decision, told by the bits
before it, has its own context tree. Every node of a tree holds a
Krichevsky-Trofimov estimate from the decisions seen after its context; the
tree mixes the estimates of all depths with the weights that context-tree
weighting prescribes.

A tree keeps every context after which its decision was seen ``LEAST`` times,
however large the corpus is, so the model grows with the corpus. What was seen
after rarer contexts forms one more child of the longest kept suffix; it
predicts what follows contexts that are new.

Trees are cut at contexts of ``STEM`` bytes: all that lies above one such
context is a subtree that can be weighted on its own. The stem below, with at
most the strings of ``STEM`` bytes that the corpus holds, joins the subtrees.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 6
STEM = 3
LEAST = 2


def grams(texts: list[bytes], depth: int = DEPTH) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of every text: its context with the byte itself, as one integer.

    The byte is in the lowest eight bits, the one before it in the next eight,
    and so on; before a text stand zero bytes. Returns the integers and the
    length of each text.
    """
    lengths = np.array([len(t) for t in texts], np.int64)
    pad = bytes(depth)
    data = np.frombuffer(pad + pad.join(texts), np.uint8)
    out = data[depth:].astype(np.int64)
    for back in range(1, depth + 1):
        out |= data[depth - back : len(data) - back].astype(np.int64) << (8 * back)
    inside = np.ones(len(out), bool)
    ends = np.cumsum(lengths + depth)[:-1]
    for k in range(depth):
        inside[ends - depth + k] = False
    return out[inside], lengths


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after six upward steps; exact to about 1e-9 for x >= 0.5."""
    y = x + 6
    steps = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - np.log(steps)


def _kt(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of the counts under the estimator, and its next prediction of a one."""
    log_p = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - np.log(np.pi)
    return log_p, (ones + 0.5) / (zeros + ones + 1)


class Nodes(NamedTuple):
    """Nodes of one length of context and one bit: sorted names, log probabilities of what was seen, and its counts."""

    names: np.ndarray
    log_p: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


class Weights(NamedTuple):
    """For the same nodes: own prediction of a one, weight of stopping here, and the prediction after new contexts."""

    names: np.ndarray
    own: np.ndarray
    stop: np.ndarray
    after_rest: np.ndarray


class Predictions(NamedTuple):
    """For the same nodes: the part of the prediction that is settled, the weight left for longer contexts, and the probability of a one."""

    names: np.ndarray
    settled: np.ndarray
    left: np.ndarray
    one: np.ndarray


def _name_mask(length: int, bit: int) -> int:
    return (1 << (8 * length + bit)) - 1


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order with the sums of ``n``. Sorted runs are merged, not sorted anew."""
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def weigh(keys: np.ndarray, n: np.ndarray, longest: int, shortest: int, above: list[Nodes] | None = None) -> tuple[list[list[Weights]], list[Nodes]]:
    """Weights for contexts of ``longest`` to ``shortest`` bytes, by bit and then by length, shortest first.

    ``keys`` are grams seen ``n`` times. ``above`` holds for each bit the kept
    nodes one byte longer than ``longest``. Also returns the shortest nodes.
    """
    weights: list[list[Weights]] = [[] for _ in range(8)]
    nodes = list(above or [])
    for length in range(longest, shortest - 1, -1):
        keys, n = summed(keys & _name_mask(length, 8), n)
        below = []
        for bit in range(8):
            names = keys >> (8 - bit)
            first = np.flatnonzero(np.diff(names, prepend=-1))
            held = np.add.reduceat(n, first) if len(first) else n
            ones = np.add.reduceat(n * (keys >> (7 - bit) & 1), first) if len(first) else n
            kept = held >= LEAST
            names, ones, zeros = names[first][kept], ones[kept].astype(float), (held - ones)[kept].astype(float)
            log_own, own = _kt(zeros, ones)
            mixed, stop, after_rest = log_own, np.ones_like(own), own
            if nodes:
                longer = nodes[bit]
                at = np.searchsorted(names, longer.names & _name_mask(length, bit))
                under = [np.bincount(at, x, len(names)) for x in longer[1:]]
                log_rest, after_rest = _kt(zeros - under[1], ones - under[2])
                mixed = np.logaddexp(log_own, under[0] + log_rest) - np.log(2)
                stop = np.exp(log_own - np.log(2) - mixed)
            weights[bit].insert(0, Weights(names, own, stop, after_rest))
            below.append(Nodes(names, mixed, zeros, ones))
        nodes = below
    return weights, nodes


def predict(weights: list[list[Weights]], shortest: int, stem: list[list[Predictions]] | None = None) -> list[list[Predictions]]:
    """Predictions of the weighted nodes; those of ``stem``, which end one byte before ``shortest``, come first."""
    out = []
    for bit in range(8):
        found = list(stem[bit]) if stem else []
        for length, (names, own, stop, after_rest) in enumerate(weights[bit], shortest):
            settled, left = np.zeros(len(names)), np.ones(len(names))
            if length:
                at = np.searchsorted(found[-1].names, names & _name_mask(length - 1, bit))
                settled, left = found[-1].settled[at], found[-1].left[at]
            settled, left = settled + left * stop * own, left * (1 - stop)
            found.append(Predictions(names, settled, left, np.clip(settled + left * after_rest, 1e-9, 1 - 1e-9)))
        out.append(found)
    return out


def score(keys: np.ndarray, predictions: list[list[Predictions]]) -> np.ndarray:
    """Log2 probability of each gram's last byte given the bytes before it."""
    total = np.zeros(len(keys))
    for bit, lengths in enumerate(predictions):
        one, inside = np.full(len(keys), 0.5), np.arange(len(keys))
        for length, nodes in enumerate(lengths):
            if not len(nodes.names):
                break
            want = (keys[inside] & _name_mask(length, 8)) >> (8 - bit)
            at = np.minimum(np.searchsorted(nodes.names, want), len(nodes.names) - 1)
            hit = nodes.names[at] == want
            inside = inside[hit]
            one[inside] = nodes.one[at[hit]]
        total += np.log2(np.where(keys >> (7 - bit) & 1, one, 1 - one))
    return total
