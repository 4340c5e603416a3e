"""Links between similar sets, found by walking a signature tree against itself.

Leaves hold a few sets; every node holds the union of their token bitmaps and
the range of their sizes. Two nodes are compared further only if some pair
below them could still share enough tokens.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
LEAF = 16


class Tree:
    """Bitmaps, size ranges and most colliding tokens of all nodes, level by level from the leaves."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        tokens = np.concatenate(sets) % np.uint64(BITS)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        flags = np.zeros((len(sets), BITS), bool)
        flags[owner, tokens.astype(np.int64)] = True
        self.bits = np.packbits(flags, axis=1).view(np.uint64)
        # Tokens that share a bit with another token of their set.
        self.clashes = self.sizes - flags.sum(axis=1)
        self.levels = []
        bits, low, high, clashes = self.bits, self.sizes, self.sizes, self.clashes
        width = LEAF
        while True:
            cuts = np.arange(0, len(bits), width)
            bits = np.bitwise_or.reduceat(bits, cuts)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            clashes = np.maximum.reduceat(clashes, cuts)
            self.levels.append((bits, low, high, clashes))
            if len(bits) == 1:
                break
            width = 4

    def leaf_pairs(self, share: float):
        """Pairs of leaves below which two sets could have a Jaccard similarity of ``share``."""
        left = right = np.zeros(1, np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            bits, low, high, clashes = self.levels[depth]
            if depth < len(self.levels) - 1:  # go down: all pairs of children, each once
                step = np.arange(4)
                a = (left[:, None, None] * 4 + step[:, None] + 0 * step).ravel()
                b = (right[:, None, None] * 4 + 0 * step[:, None] + step).ravel()
                real = (a < len(bits)) & (b < len(bits)) & (a <= b)
                left, right = a[real], b[real]
            common = np.zeros(len(left), np.int64)
            for i in range(0, len(left), 100_000):
                both = bits[left[i : i + 100_000]] & bits[right[i : i + 100_000]]
                common[i : i + 100_000] = np.bitwise_count(both).sum(axis=1)
            most = np.minimum(common + np.minimum(clashes[left], clashes[right]),
                              np.minimum(high[left], high[right]))
            least = share / (1 + share) * (low[left] + low[right])
            possible = most >= least - 1e-9
            left, right = left[possible], right[possible]
        return zip(left.tolist(), right.tolist())


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted sets."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def linked_groups(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> np.ndarray:
    """Join the groups of sets that links connect; pairs within one group aren't compared.

    ``groups`` numbers the group of each set; equal numbers come back for all
    sets that are connected.
    """
    order = np.lexsort((np.array([s[0] for s in sets]), [len(s) for s in sets]))
    sets = [sets[i] for i in order]
    label = groups[order]
    tree = Tree(sets)
    share = percent / 100
    for a, b in tree.leaf_pairs(share):
        rows = np.arange(a * LEAF, min((a + 1) * LEAF, len(sets)))
        cols = np.arange(b * LEAF, min((b + 1) * LEAF, len(sets)))
        apart = label[rows][:, None] != label[cols]
        if not apart.any():
            continue
        sizes = tree.sizes[rows][:, None] + tree.sizes[cols]
        common = np.bitwise_count(tree.bits[rows][:, None] & tree.bits[cols]).sum(axis=2)
        common = np.minimum(common + np.minimum(tree.clashes[rows][:, None], tree.clashes[cols]),
                            np.minimum(tree.sizes[rows][:, None], tree.sizes[cols]))
        possible = common >= share / (1 + share) * sizes - 1e-9
        for i, j in np.argwhere(possible & apart).tolist():
            x, y = label[rows[i]], label[cols[j]]
            if x != y and similar(sets[rows[i]], sets[cols[j]], percent):
                label[label == max(x, y)] = min(x, y)
    result = np.empty_like(label)
    result[order] = label
    return result
