"""Cover trees for the largest inner products, over vectors lifted to one common norm.

A vector x gets one more component, sqrt(M^2 - |x|^2) with M the largest norm, so all lie
on a sphere, where a larger inner product with a query means a smaller angle. Points enter
the tree farthest first. Each one's level is that of its distance to all before it, in
powers of two; its parent is the nearest point of a higher level. So the points of a level
are spread apart and cover all below them. Each node keeps the radius that covers its own
subtree, as an angle, which bounds the inner products in it.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

# Share of the largest possible inner product allowed for rounding in bounds.
MARGIN = 1e-5

# Points nearer than this share of the norm are one point as far as levels go.
SAME = 1e-6


# A subtree of up to this many points belongs to its parent's node and is searched with it.
LEAF = 64


class Tree(NamedTuple):
    """Nodes in breadth-first order, and the points of each.

    Node i holds ``points[start[i]:start[i + 1]]`` besides its subtree; its children are
    nodes ``first[i]`` to ``last[i]``.
    """

    points: np.ndarray
    start: np.ndarray
    centres: np.ndarray
    first: np.ndarray
    last: np.ndarray
    angle: np.ndarray
    norm: float


def distances(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Distances between the lifted rows of ``x``, and their common norm."""
    squares = np.einsum("ij,ij->i", x, x)
    top = squares.max()
    lift = np.sqrt(top - squares)
    apart = np.sqrt(np.maximum(2 * (top - x @ x.T - np.outer(lift, lift)), 0))
    np.fill_diagonal(apart, 0)
    return apart, float(np.sqrt(top))


def levels(apart: np.ndarray, norm: float) -> np.ndarray:
    """Each point's level, by adding the farthest point until all are covered."""
    lowest, highest = -(1 << 20), 1 << 20
    level = np.full(len(apart), lowest)
    level[0] = highest
    gap = apart[0].copy()
    while gap.max() > SAME * norm:
        at = int(gap.argmax())
        level[at] = int(np.ceil(np.log2(gap[at])))
        np.minimum(gap, apart[at], out=gap)
    return level


def build(x: np.ndarray) -> tuple[np.ndarray, Tree]:
    """Which row of ``x`` each point of the tree is, and the tree.

    Takes time and memory in the square of the number of rows, at least one; cut large
    sets into blocks.
    """
    x = x.astype(float)
    n = len(x)
    apart, norm = distances(x)
    level = levels(apart, norm)
    parent, depth = np.zeros(n, dtype=np.int64), np.zeros(n, dtype=np.int64)
    for value in np.unique(level)[::-1]:
        here, above = np.flatnonzero(level == value), np.flatnonzero(level > value)
        if len(above):
            parent[here] = above[apart[np.ix_(here, above)].argmin(axis=1)]
            depth[here] = depth[parent[here]] + 1

    radius, size = np.zeros(n), np.ones(n, dtype=np.int64)
    point, up = np.arange(1, n), parent[1:]
    while len(point):
        np.maximum.at(radius, up, apart[up, point])
        np.add.at(size, up, 1)
        point, up = point[up > 0], parent[up[up > 0]]

    # Nodes by depth and parent, so that children follow each other.
    size[0] = n + LEAF
    number = np.full(n, -1)
    nodes = np.zeros(1, dtype=np.int64)
    number[0] = 0
    for d in range(1, int(depth.max()) + 1):
        here = np.flatnonzero((depth == d) & (size > LEAF))
        here = here[number[parent[here]].argsort(kind="stable")]
        number[here] = len(nodes) + np.arange(len(here))
        nodes = np.concatenate([nodes, here])
    above = number[parent[nodes[1:]]]
    each = np.arange(len(nodes))

    owner = np.arange(n)
    while (number[owner] < 0).any():
        owner = np.where(number[owner] < 0, parent[owner], owner)
    rows = number[owner].argsort(kind="stable")
    start = np.searchsorted(number[owner][rows], np.arange(len(nodes) + 1))
    angle = 2 * np.arcsin(np.minimum(radius[nodes] / (2 * norm or 1), 1))
    first, last = 1 + np.searchsorted(above, each), 1 + np.searchsorted(above, each, side="right")
    return rows, Tree(x[rows], start, x[nodes], first, last, angle, norm)


def search(tree: Tree, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, low: float, high: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the ``k`` best points with products from ``low`` to ``high``.

    Only points that ``allowed`` marks count. Larger products come first, then smaller ids.
    Nodes are visited by the most that their subtrees can hold; those that can't hold a
    product of the window, or a better one than ``k`` found already, are skipped.
    """
    reach = float(np.sqrt(query @ query)) * tree.norm or 1.0
    best_ids, best = ids[:0], np.zeros(0)
    heap = [(-np.inf, 0)]
    while heap and -heap[0][0] >= low:
        _, node = heapq.heappop(heap)
        a, b = tree.start[node : node + 2]
        products = tree.points[a:b] @ query
        hit = np.flatnonzero(allowed[a:b] & (products >= low) & (products <= high))
        if len(hit) > k:
            hit = hit[products[hit] >= np.partition(products[hit], -k)[-k]]
        if len(hit):
            best_ids, best = np.concatenate([best_ids, ids[a:b][hit]]), np.concatenate([best, products[hit]])
            order = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[order], best[order]
            if len(best) == k:
                low = max(low, best[-1])
        a, b = tree.first[node], tree.last[node]
        if a < b:
            angle = np.arccos(np.clip(tree.centres[a:b] @ query / reach, -1, 1))
            most = reach * (np.cos(np.maximum(angle - tree.angle[a:b], 0)) + MARGIN)
            least = reach * (np.cos(np.minimum(angle + tree.angle[a:b], np.pi)) - MARGIN)
            for i in np.flatnonzero((most >= low) & (least <= high)):
                heapq.heappush(heap, (-min(most[i], high), int(a + i)))
    return best_ids, best
