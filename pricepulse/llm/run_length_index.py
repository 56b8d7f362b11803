"""A run-compressed Burrows-Wheeler transform that finds repeated passages.

The transform lists the byte before each suffix in the order of the suffixes.
In repetitive texts it has few runs.  Where a run goes on, the byte before a
suffix is also the byte before its neighbour, so a match between the two begins
one byte earlier as well.  The neighbours at the run ends thus tell the
neighbour and the match length of every suffix in between.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _eight(cells: np.ndarray, order: str) -> np.ndarray:
    """Eight bytes from each place on as one number; ``order`` as in numpy's types."""
    padded = np.append(cells, np.zeros(8, np.uint8))
    return np.ndarray(len(cells), f"{order}u8", padded, strides=(1,))


def _new(ordered: np.ndarray) -> np.ndarray:
    """Where an ordered array has another value than before."""
    return np.append(True, ordered[1:] != ordered[:-1]) if len(ordered) else np.zeros(0, bool)


def suffix_order(cells: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The suffixes of all strings in order, by doubling the number of bytes compared.

    Each string ends with a cell that is smaller than any byte; among these, an
    earlier string's is the smaller one.  ``left`` counts the bytes of the
    string from each cell on.
    """
    near = np.minimum(left, 7).astype(np.uint64)
    unused = np.uint64(8) * (np.uint64(8) - near)  # of the eight bytes, in bits
    half = unused >> np.uint64(1)  # a shift by all 64 bits is undefined
    key = ((_eight(cells, ">").astype(np.uint64) >> half >> (unused - half)) << half << (unused - half)) | near
    order = np.argsort(key)
    new = _new(key[order])
    rank = np.empty(len(cells), np.int64)
    slots = np.arange(len(cells))
    rank[order] = np.maximum.accumulate(np.where(new, slots, 0))
    slots, compared = slots[~(new & np.append(new[1:], True))], 7
    while len(slots):
        at = order[slots]
        follows = np.where(left[at] >= compared, rank[np.minimum(at + compared, len(cells) - 1)], at)
        key = rank[at] << 32 | follows
        by_key = np.argsort(key)
        at, new = at[by_key], _new(key[by_key])
        order[slots] = at
        rank[at] = slots[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
        slots = slots[~(new & np.append(new[1:], True))]
        compared *= 2
    return order


@dataclass(frozen=True)
class RunLengthIndex:
    """The runs of the transform and samples at their ends."""

    symbols: np.ndarray  # the byte of each run; 0 before the first byte of a string
    sizes: np.ndarray
    at: np.ndarray  # where the first suffix of each run begins, ascending
    neighbour: np.ndarray  # where the last suffix of the run before it begins
    match: np.ndarray  # bytes that both have in common
    cells: int

    def long_matches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Places whose match with their neighbour has ``length`` bytes or more, and the neighbours.

        Matching statistics are streamed through the text from sample to
        sample: at each step on, a match is one byte shorter.
        """
        room = np.diff(self.at, append=self.cells)
        count = np.clip(self.match - length + 1, 0, room)
        on = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(self.at, count) + on, np.repeat(self.neighbour, count) + on


def with_ends(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The joined strings with a cell after each one, and the bytes left from each cell on."""
    cells = np.zeros(len(text) + len(sizes), np.uint8)
    cells[np.arange(len(text)) + np.repeat(np.arange(len(sizes)), sizes)] = text
    ends = np.cumsum(sizes + 1) - 1
    return cells, np.repeat(ends, sizes + 1) - np.arange(len(cells))


def _common(cells: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The number of bytes, ``most`` at most, that are equal from places ``a`` and ``b`` on."""
    eight, equal, going = _eight(cells, "<"), np.zeros(len(a), np.int64), np.flatnonzero(most)
    while len(going):
        differ = eight[a[going] + equal[going]] ^ eight[b[going] + equal[going]]
        same = np.bitwise_count((differ & -differ) - np.uint64(1)) // 8  # 8 where nothing differs
        equal[going] += same
        going = going[(same == 8) & (equal[going] < most[going])]
    return np.minimum(equal, most)


def build(cells: np.ndarray, left: np.ndarray) -> RunLengthIndex:
    """The index of strings prepared by ``with_ends``."""
    order = suffix_order(cells, left)
    before = cells[order - 1]
    opens = (order == 0) | (left[order - 1] == 0)
    head = np.flatnonzero(_new(before) | opens | np.append(False, opens[:-1]))
    at, neighbour = order[head], order[head - 1]
    match = _common(cells, at, neighbour, np.where(head > 0, np.minimum(left[at], left[neighbour]), 0))
    by_place = np.argsort(at)
    return RunLengthIndex(np.where(opens[head], 0, before[head]), np.diff(head, append=len(order)),
                          at[by_place], neighbour[by_place], match[by_place], len(cells))


def smallest_documents(text: np.ndarray, sizes: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each byte of the joined strings, the smallest document that has the ``length`` bytes from it on.

    ``docs`` has each string's document, which is also the answer where fewer
    bytes are left.  Equal passages are neighbours of neighbours; each one
    follows them to the first, where the smallest document of all is noted.
    """
    cells, left = with_ends(text, sizes)
    at, neighbour = build(cells, left).long_matches(length)
    first = np.arange(len(cells))
    first[at] = neighbour
    while True:
        further = first[first[at]]
        if np.array_equal(further, first[at]):
            break
        first[at] = further
    doc = np.repeat(docs, sizes + 1)
    smallest = doc.copy()
    np.minimum.at(smallest, first[at], doc[at])
    return smallest[first][left > 0]
