"""Equal windows in a collection of byte strings, by merging the Burrows-Wheeler transforms of its parts."""

from __future__ import annotations

import numpy as np


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it; false for the first."""
    new = np.zeros(len(columns[0]), bool)
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Rotations of a text in the order of at least their first ``depth`` bytes, by prefix doubling."""
    size = len(text)
    key = np.zeros(size, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.roll(text, -k)
    known = 8
    while True:
        order = np.argsort(key)
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(_changes(key[order]), dtype=np.uint64)
        if known >= depth or rank[order[-1]] == size - 1:
            return order
        key = (rank << np.uint64(32)) | np.roll(rank, -known)
        known *= 2


def merged_groups(parts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the concatenated parts, ordered by their next ``width`` bytes, and a number for each set of equals.

    Each part is sorted by itself. Their transforms, of two bytes a suffix, are then
    interleaved: a pass moves every suffix of the merged order to where the two bytes before
    it put it, so that after k passes the order is right for 2k bytes, and two neighbours with
    a common prefix of 2k bytes still have one number. An odd width begins with a pass of one
    byte. Bytes wrap around within a part.
    """
    orders = [suffix_order(part, width) for part in parts]
    last = np.concatenate([part[order - 1] for part, order in zip(parts, orders, strict=True)]).astype(np.uint16)
    both = np.concatenate([part[order - 2] for part, order in zip(parts, orders, strict=True)]).astype(np.uint16) << np.uint16(8) | last
    owner = np.repeat(np.arange(len(parts), dtype=np.uint16), [len(x) for x in parts])
    group = np.zeros(len(owner), np.int32)
    for before in [last] * (width % 2) + [both] * (width // 2):
        moved = np.empty_like(before)
        moved[np.argsort(owner, kind="stable")] = before
        following = np.argsort(moved, kind="stable")
        owner, moved, group = owner[following], moved[following], group[following]
        group = np.cumsum(_changes(moved, group), dtype=np.int32)
    starts = np.concatenate(([0], np.cumsum([len(x) for x in parts])))
    positions = np.empty(len(owner), np.int64)
    positions[np.argsort(owner, kind="stable")] = np.concatenate([order + start for order, start in zip(orders, starts[:-1], strict=True)])
    return positions, group


def earliest_holders(strings: list[bytes], holders: np.ndarray, width: int, part_bytes: int = 250_000) -> list[np.ndarray]:
    """Per string and window of ``width`` bytes, the smallest holder of any string with an equal window."""
    sizes = np.array([len(x) + 1 for x in strings])
    starts = np.concatenate(([0], np.cumsum(sizes)))
    text = np.frombuffer(b"\0".join([*strings, b""]), np.uint8)
    cuts = np.unique(np.concatenate((starts[np.searchsorted(starts, np.arange(0, starts[-1], part_bytes))], starts[-1:])))
    positions, group = merged_groups([text[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)], width)
    holder = np.repeat(holders, sizes)
    left = np.repeat(starts[1:], sizes) - 1 - np.arange(len(text))
    holder[left < width] = np.iinfo(np.int64).max  # such windows reach beyond their string
    smallest = np.minimum.reduceat(holder[positions], np.concatenate(([0], np.flatnonzero(_changes(group)))))
    earliest = np.empty(len(text), np.int64)
    earliest[positions] = smallest[group]
    return [earliest[a : b - width] for a, b in zip(starts[:-1], starts[1:], strict=True)]
