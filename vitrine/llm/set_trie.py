"""Set-similarity join of a group of sets, with a prefix tree.

All sets are written in one global order of their elements, commonest first,
and stored in a path-compressed trie, so sets that begin alike share their
overlap with a query. On the way down the elements in common are counted; a
subtree goes as soon as what is left of the query and of its longest set can
no longer reach the threshold. Subtrees whose sets are all connected with the
query already are skipped, since only components are asked for.
"""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("label", "children", "members", "least", "rest", "one")

    def __init__(self, label, least, rest):
        self.label, self.least, self.rest = label, least, rest  # smallest set below; most elements after the label
        self.children, self.members, self.one = [], [], None


def ordered_sets(sets: list[np.ndarray]) -> tuple[list[np.ndarray], int]:
    """Each set as ascending ranks of its elements, and the number of ranks."""
    values, index, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    return [np.sort(r) for r in np.split(rank[index], np.cumsum([len(s) for s in sets])[:-1])], len(values)


def build(sets: list[np.ndarray]) -> _Node:
    order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
    shared = []  # length of the common beginning of neighbours
    for i, j in zip(order, order[1:]):
        n = min(len(sets[i]), len(sets[j]))
        differ = np.flatnonzero(sets[i][:n] != sets[j][:n])
        shared.append(int(differ[0]) if len(differ) else n)
    root = _Node(np.empty(0, np.int64), 0, 0)
    todo = [(root, 0, len(order), 0)]
    while todo:
        node, low, high, depth = todo.pop()
        sizes = [len(sets[order[k]]) for k in range(low, high)]
        node.least, node.rest = min(sizes), max(sizes) - depth
        while low < high and len(sets[order[low]]) == depth:
            node.members.append(order[low])
            low += 1
        while low < high:
            end = low + 1
            while end < high and shared[end - 1] > depth:
                end += 1
            own = sets[order[low]]
            upto = min([len(own), *shared[low:end - 1]])
            child = _Node(own[depth:upto], 0, 0)
            node.children.append(child)
            todo.append((child, low, end, upto))
            low = end
    return root


def linked(sets: list[np.ndarray], percent: int, asking: list[int] | None = None) -> list[tuple[int, int]]:
    """Components of the sets under links of Jaccard similarity ``percent`` / 100
    or more, as pairs (i, j): every set but the first of its component, and that
    first one. Sets must not be empty. With ``asking``, only links of the sets at
    these places count."""
    if len(sets) < 2:
        return []
    sets, n_ranks = ordered_sets(sets)
    root, parent = build(sets), list(range(len(sets)))

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    has = np.zeros(n_ranks, bool)
    for x in range(len(sets)) if asking is None else asking:
        own = sets[x]
        has[own] = True
        size = len(own)
        todo = [(root, 0, False)]
        while todo:
            node, overlap, seen = todo.pop()
            if seen:  # all below was visited: is it one component now?
                tops = {top(m) for m in node.members} | {top(c.one) if c.one is not None else -1 for c in node.children}
                node.one = tops.pop() if len(tops) == 1 and -1 not in tops else None
                continue
            if node.one is not None and top(node.one) == top(x):
                continue
            after = size
            if len(node.label):
                overlap += int(np.count_nonzero(has[node.label]))
                after = size - int(np.searchsorted(own, node.label[-1], side="right"))
            if (100 + percent) * (overlap + min(after, node.rest)) < percent * (size + node.least):
                continue
            for y in node.members:
                if (100 + percent) * overlap >= percent * (size + len(sets[y])):
                    first, other = sorted((top(x), top(y)))
                    parent[other] = first
            todo.append((node, overlap, True))
            todo += [(child, overlap, False) for child in node.children]
        has[own] = False
    return [(i, top(i)) for i in range(len(sets)) if top(i) != i]
