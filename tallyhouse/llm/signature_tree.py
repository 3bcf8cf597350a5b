"""Signature trees: finding linked sets without comparing all pairs.

Each set has a bitmap of its elements. A leaf holds some similar sets, a node
the OR of its children's bitmaps and the range of their sizes. Two nodes are
compared from the top down: when even the largest overlap that their bitmaps
and sizes allow is too small for a link, or all their sets are already
connected, the whole pair of subtrees is passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

_LEAF = 32
_FANOUT = 8


def bitmap(elements: np.ndarray) -> np.ndarray:
    """A set's bitmap, as 64-bit words: at least two bits per element, so that it stays sparse."""
    width = 1 << max(6, (2 * len(elements)).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[elements % np.uint64(width)] = True
    return np.packbits(bits, bitorder="little").view(np.uint64)


def at_width(maps: Iterable[np.ndarray], words: int) -> np.ndarray:
    """Bitmaps of ``words`` words each; those of twice the width are folded."""
    return np.stack([m if len(m) == words else m[:words] | m[words:] for m in maps])


class Links:
    """Connected groups of numbered sets."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in zip(a, b, strict=True):
            x, y = self.group[x], self.group[y]
            if x != y:
                self.group[self.group == max(x, y)] = min(x, y)


def possible(sizes_a: np.ndarray, bits_a: np.ndarray, sizes_b: np.ndarray, bits_b: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs may be ``percent`` alike, by size and bitmaps of one level; never rules out a pair that is.

    Each common element needs its bit on both sides, so a bit on one side alone
    is an element that the other side lacks.
    """
    common = -(-percent * (sizes_a + sizes_b) // (100 + percent))  # fewer than these are not enough
    lacking_b = np.bitwise_count(bits_a & ~bits_b).sum(axis=-1, dtype=np.int64)
    lacking_a = np.bitwise_count(bits_b & ~bits_a).sum(axis=-1, dtype=np.int64)
    return (common <= np.minimum(sizes_a, sizes_b)) & (lacking_b <= sizes_a - common) & (lacking_a <= sizes_b - common)


def connect(sizes: np.ndarray, maps: Sequence[np.ndarray], percent: int,
            check: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Group number per set, after linking all pairs that pass ``check``, or that may be alike if there is none.

    ``check`` gets the numbers of two lists of sets and returns which pairs are
    linked. ``percent`` is over 50, so bitmaps of linked sets differ by one width at most.
    """
    links = Links(len(sizes))
    widths = np.fromiter(map(len, maps), dtype=np.int64, count=len(maps))
    for width in np.unique(widths):
        # A pair is compared at the width of the smaller set.
        own = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(own) < 2:
            continue
        of_level = at_width((maps[i] for i in own), width)
        order = np.lexsort((*of_level.T[:4], sizes[own]))
        own, of_level = own[order], of_level[order]
        leaves = [np.arange(i, min(i + _LEAF, len(own))) for i in range(0, len(own), _LEAF)]
        tree = [(np.bitwise_or.reduce(of_level[x]), int(np.bitwise_count(of_level[x]).sum(axis=1).min()), sizes[own[x]].min(), sizes[own[x]].max(), x)
                for x in leaves]
        while len(tree) > 1:
            tree = [(np.bitwise_or.reduce([n[0] for n in part]), min(n[1] for n in part), min(n[2] for n in part), max(n[3] for n in part), part)
                    for part in (tree[i:i + _FANOUT] for i in range(0, len(tree), _FANOUT))]
        pending = [(tree[0], tree[0])]
        while pending:
            a, b = pending.pop()
            small, large = min(a[3], b[3]), max(a[2], b[2])
            if 100 * small < percent * large:
                continue
            lacking = max(a[1], b[1]) - int(np.bitwise_count(a[0] & b[0]).sum())
            if lacking > max(a[3], b[3]) * (100 - percent) / 100:
                continue
            if isinstance(a[4], list):
                pending += [(x, y) for i, x in enumerate(a[4]) for y in (a[4][i:] if a is b else b[4])]
                continue
            x, y = own[a[4]], own[b[4]]
            if len(np.unique(links.group[np.concatenate([x, y])])) == 1:
                continue
            linked = possible(sizes[x][:, None], of_level[a[4]][:, None], sizes[y], of_level[b[4]], percent)
            linked &= np.minimum(widths[x][:, None], widths[y]) == width
            linked &= links.group[x][:, None] != links.group[y]
            if check is not None and linked.any():
                linked &= check(x, y)
            links.join(*(side[i] for side, i in zip((x, y), np.nonzero(linked), strict=True)))
    return links.group
