"""A context-tree weighting model of bytes.

A byte is predicted from the five bytes before it.  It is coded as eight binary
decisions, each with its own tree of contexts of depth 0 to 5.  Every tree node
has a Krichevsky-Trofimov estimate of its decision, and the nodes on a
context's path are mixed with the weights of context-tree weighting: how well
each depth explains all counts.

A gram is a context and the byte after it as one number, the last byte of the
context first.  Grams that share the last three bytes of their contexts form
the lower part of the trees, and each such part is worked out alone.  Their top
nodes are grouped again by the last byte, to weigh contexts of two bytes and
one; only nodes of one byte of context, of which there are at most 2**16, are
ever brought together.
"""

from __future__ import annotations

import numpy as np

BITS, DEPTH, TOP = 8, 5, 3
# Marks the end of a text and what is before its start: texts are lower-cased, so no other byte has this value.
END = ord("A")
Level = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte and text end, and each text's bounds among them."""
    rows = len(offsets) - 1
    # Each text is followed by its end and more of the same, which reset the context and aren't coded.
    stream = np.full(DEPTH + len(data) + DEPTH * rows, END, dtype=np.int64)
    stream[DEPTH + np.arange(len(data)) + np.repeat(DEPTH * np.arange(rows), np.diff(offsets))] = data
    found = stream[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        found |= stream[DEPTH - back:len(stream) - back] << (8 * (DEPTH + 1 - back))
    coded = np.ones(len(found), dtype=bool)
    ends = offsets[1:] + DEPTH * np.arange(rows)
    for extra in range(1, DEPTH):
        coded[ends + extra] = False
    return found[coded], offsets + np.arange(rows + 1)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 7, carried back to x."""
    product = x.copy()
    for step in range(1, 7):
        product *= x + step
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - np.log(product)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of all decisions of each node under its own estimate, and the estimate of a 1."""
    total = zeros + ones
    log = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(total + 1.0) - np.log(np.pi)
    return np.where(total > 0, log, 0.0), (ones + 0.5) / (total + 1.0)


def _climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray, steps: int):
    """The nodes ``steps`` above sorted ones, with their counts and weighted log probabilities, and the levels between."""
    levels: list[Level] = []
    for _ in range(steps):
        nodes = nodes >> 8
        new = np.concatenate([[True], nodes[1:] != nodes[:-1]])
        begins = np.flatnonzero(new)
        nodes, zeros, ones, below = nodes[begins], *(np.add.reduceat(x, begins) for x in (zeros, ones, logs))
        own, estimate = _estimate(zeros, ones)
        logs = np.logaddexp(own, below) - np.log(2)
        levels.append((np.cumsum(new) - 1, zeros + ones > 0, np.exp(own - np.log(2) - logs), estimate))
    return nodes, zeros, ones, logs, levels


def _descend(levels: list[Level], mixed: np.ndarray, left: np.ndarray, shorter: np.ndarray):
    """For the nodes below: what shorter contexts add to the mix, the weight they leave, and the last one's estimate."""
    for parent, seen, own, estimate in reversed(levels):
        # A context without counts predicts what the shorter one does.
        shorter = np.where(seen, estimate, shorter)
        mixed, left = mixed + left * own * shorter, left * (1 - own)
        mixed, left, shorter = mixed[parent], left[parent], shorter[parent]
    return mixed, left, shorter


def _decisions(found: np.ndarray, counts: np.ndarray):
    """Per decision of a byte: the grams' order by node, their nodes and bits, and the trees from the deepest nodes to the top ones."""
    context, byte = found >> 8, found & 255
    for level in range(BITS):
        nodes = ((1 << level) | (byte >> (BITS - level))) << (8 * DEPTH) | context
        order = np.argsort(nodes, kind="stable")
        nodes, bits = nodes[order], (byte[order] >> (BITS - 1 - level)) & 1
        new = np.concatenate([[True], nodes[1:] != nodes[:-1]])
        begins = np.flatnonzero(new)
        ones = np.add.reduceat(counts[order] * bits, begins).astype(np.float64)
        zeros = np.add.reduceat(counts[order], begins) - ones
        logs, estimate = _estimate(zeros, ones)
        yield order, np.cumsum(new) - 1, bits, zeros + ones > 0, estimate, _climb(nodes[begins], zeros, ones, logs, DEPTH - TOP)


def top_nodes(found: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """Node, zeros, ones and weighted log probability of the top nodes over all grams of some three last bytes."""
    return [np.concatenate(column) for column in zip(*(climbed[:4] for *_, climbed in _decisions(found, counts)))]


def last_byte_nodes(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, ...]:
    """The nodes of one byte of context above all top nodes of some decisions and last bytes, which are sorted."""
    return _climb(nodes, zeros, ones, logs, TOP - 1)[:4]


def without_context(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, ...]:
    """All nodes of one byte of context, sorted, and for each what its decision's root predicts."""
    order = np.argsort(nodes)
    nodes, zeros, ones, logs = (x[order] for x in (nodes, zeros, ones, logs))
    if not len(nodes):
        return nodes, zeros, ones, logs
    roots, *_, levels = _climb(nodes, zeros, ones, logs, 1)
    return nodes, *_descend(levels, np.zeros(len(roots)), np.ones(len(roots)), np.full(len(roots), 0.5))


def shorter_contexts(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, logs: np.ndarray,
                     above: tuple[np.ndarray, ...]) -> tuple[np.ndarray, ...]:
    """For the same top nodes as in ``last_byte_nodes``: what the contexts shorter than each predict."""
    tops, *_, levels = _climb(nodes, zeros, ones, logs, TOP - 1)
    place = np.searchsorted(above[0], tops)
    return nodes, *_descend(levels, *(x[place] for x in above[1:]))


def log_probabilities(found: np.ndarray, counts: np.ndarray, shorter: tuple[np.ndarray, ...]) -> np.ndarray:
    """log10 of the probability of each gram's byte after its context, for all grams of some three last bytes."""
    total = np.zeros(len(found))
    for order, node, bits, seen, estimate, (tops, *_, levels) in _decisions(found, counts):
        place = np.searchsorted(shorter[0], tops)
        mixed, left, last = _descend(levels, *(x[place] for x in shorter[1:]))
        one = (mixed + left * np.where(seen, estimate, last))[node]
        total[order] += np.log10(np.where(bits == 1, one, 1 - one))
    return total
