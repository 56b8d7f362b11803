"""Binary fuse filters: static sets of 64-bit keys in about 9 bits a key.

A key is in the set if three table cells, one from each of three neighbouring
segments, combine to its 8-bit mark.  Keys of the set always pass; others pass
once in 256 times.
"""

from __future__ import annotations

import numpy as np

HEADER = np.dtype([("seed", "<u8"), ("segment", "<u4"), ("segments", "<u4")])


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _cells(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three cells of each hash, shape (3, n)."""
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    return np.stack([first, (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask),
                     (first + np.uint64(2 * segment)) ^ (h & mask)]).astype(np.int64)


def _mark(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> bytes:
    """The filter of ``keys`` (uint64, repeats allowed)."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << min(18, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 2)))
    segments = max(1, -(-int(room) // segment) - 2) if n > 1 else 1
    for seed in range(1, 1000):
        h = _mix(keys, seed * 0x9E3779B97F4A7C15 % 2**64)
        cells = _cells(h, segment, segments)
        rounds = _peel(cells, segment * (segments + 2))
        if rounds is not None:
            table = np.zeros(segment * (segments + 2), np.uint8)
            for own, peeled in reversed(rounds):
                # The own cell is still 0, so all three together give what it lacks.
                table[own] = _mark(h[peeled]) ^ np.bitwise_xor.reduce(table[cells[:, peeled]], axis=0)
            head = np.array([(seed * 0x9E3779B97F4A7C15 % 2**64, segment, segments)], HEADER)
            return head.tobytes() + table.tobytes()
        segments += seed % 4 == 0
    raise ValueError("no filter found")


def _peel(cells: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (cell, key): each key is alone in its cell once earlier rounds are gone."""
    n = cells.shape[1]
    count = np.bincount(cells.ravel(), minlength=size)
    holds = np.zeros(size, np.int64)  # the xor of the keys in a cell: the key itself where it is alone
    for row in cells:
        np.bitwise_xor.at(holds, row, np.arange(n))
    rounds, left = [], n
    alone = np.flatnonzero(count == 1)
    while len(alone):
        peeled, at = np.unique(holds[alone], return_index=True)
        rounds.append((alone[at], peeled))
        left -= len(peeled)
        touched = cells[:, peeled]
        for row in touched:
            np.subtract.at(count, row, 1)
            np.bitwise_xor.at(holds, row, peeled)
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return rounds if not left else None


def contains(blob: bytes, keys: np.ndarray) -> np.ndarray:
    """For each key, whether it may be in the filter's set."""
    head = np.frombuffer(blob, HEADER, 1)[0]
    table = np.frombuffer(blob, np.uint8, offset=HEADER.itemsize)
    h = _mix(keys, int(head["seed"]))
    cells = _cells(h, int(head["segment"]), int(head["segments"]))
    return np.bitwise_xor.reduce(table[cells], axis=0) == _mark(h)
