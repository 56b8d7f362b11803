"""Plan how pieces of many lengths fill sequences: the configuration linear program.

A configuration is a set of lengths that fit one sequence together.  The
program asks for the fewest sequences, each with a configuration, such that
every length is covered as often as it occurs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

RANK_BITS = 40


@dataclass(frozen=True)
class Plan:
    """Where the n-th piece of each length goes; one entry per configuration and length in it."""

    first: np.ndarray  # length << RANK_BITS | number of the entry's first piece, sorted
    copies: np.ndarray  # pieces of this length in each of the entry's sequences
    sequence: np.ndarray  # the entry's first sequence
    offset: np.ndarray  # offset of the first copy
    sequences: int

    def locate(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and number within it."""
        key = length.astype(np.int64) << RANK_BITS | rank.astype(np.int64)
        at = np.searchsorted(self.first, key, side="right") - 1
        sequence, copy = np.divmod(key - self.first[at], self.copies[at])
        return self.sequence[at] + sequence, self.offset[at] + copy * length


def best_fillings(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: for each capacity, the best total value and a last length.

    ``values[s]`` is the value of a piece of length ``s``.  A last length of 0
    leaves one token empty.
    """
    size = len(values)
    best, last = np.zeros(size), np.zeros(size, np.int64)
    for room in range(1, size):
        totals = best[room - 1::-1] + values[1:room + 1]
        pick = int(np.argmax(totals))
        if totals[pick] > best[room - 1]:
            best[room], last[room] = totals[pick], pick + 1
        else:
            best[room] = best[room - 1]
    return best, last


def _filling(last: np.ndarray, room: int, limit: np.ndarray) -> dict[int, int] | None:
    """The lengths of the best filling; None if it needs more pieces of a length than there are."""
    taken: dict[int, int] = {}
    while room > 0:
        piece = int(last[room])
        if piece:
            taken[piece] = taken.get(piece, 0) + 1
            if taken[piece] > limit[piece]:
                return None
        room -= piece or 1
    return taken


def solve(counts: np.ndarray, rounds: int = 150, tolerance: float = 0.02) -> dict[tuple, float]:
    """Approximate solution of the linear program by multiplicative weights.

    Lengths not yet covered weigh more.  Each round prices all configurations
    by the knapsack program and uses, for every length, the best one with that
    length in it if its value is close to the best of all.
    """
    top = len(counts) - 1
    present = np.flatnonzero(counts)
    covered, used = np.zeros(len(counts)), {}
    for _ in range(rounds):
        share = np.divide(covered, counts, out=np.ones(len(counts)), where=counts > 0)
        # At equal coverage a piece is worth its length; the weight falls as its length is served.
        values = np.where(counts > 0, np.arange(len(counts)) * np.exp(-0.5 * (share - share[present].min())), 0)
        best, last = best_fillings(values)
        with_piece = values[present] + best[top - present]
        for piece in present[with_piece >= (1 - tolerance) * best[top]]:
            filling = _filling(last, top - int(piece), counts)
            if filling is None:
                continue
            filling[int(piece)] = filling.get(int(piece), 0) + 1
            amount = min(counts[s] / a for s, a in filling.items()) / 4
            config = tuple(sorted(filling.items()))
            used[config] = used.get(config, 0) + amount
            for s, a in config:
                covered[s] += a * amount
    return used


def _best_fit(left: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """Pack what rounding leaves over: longest first, each into the fullest sequence with room."""
    top = len(left) - 1
    open_: list[list[tuple[dict[int, int], int]]] = [[] for _ in range(top + 1)]  # by free room
    for piece in range(top, 0, -1):
        need = int(left[piece])
        for room in range(piece, top + 1):
            if not need:
                break
            for content, number in open_[room][:]:
                fit = room // piece
                full, rest = divmod(min(need, number * fit), fit)
                if not full and not rest:
                    break
                open_[room].remove((content, number))
                for copies, times in ((fit, full), (rest, 1 if rest else 0), (0, number - full - (rest > 0))):
                    if times:
                        grown = {**content, piece: copies} if copies else content
                        open_[room - copies * piece].append((grown, times))
                need -= full * fit + rest
        if need:
            fit = top // piece
            for copies, times in ((fit, need // fit), (need % fit, 1)):
                if copies and times:
                    open_[top - copies * piece].append(({piece: copies}, times))
    return [entry for entries in open_ for entry in entries]


def plan_sequences(counts: np.ndarray) -> Plan:
    """Round the program's solution to whole sequences; ``counts[s]`` pieces have length ``s``."""
    left = counts.copy()
    chosen: list[tuple[dict[int, int], int]] = []
    if left.sum():
        solution = solve(counts)
        served = np.zeros(len(counts))
        for config, amount in solution.items():
            for s, a in config:
                served[s] += a * amount
        over = {config: max(served[s] / counts[s] for s, _ in config) for config in solution}
        for config, amount in sorted(solution.items(), key=lambda x: (over[x[0]], -x[1])):
            times = min(int(amount / max(1.0, over[config])), *(int(left[s] // a) for s, a in config))
            if times:
                chosen.append((dict(config), times))
                for s, a in config:
                    left[s] -= a * times
        chosen += _best_fit(left)
    taken, entries, sequences = np.zeros(len(counts), np.int64), [], 0
    for config, times in chosen:
        offset = 0
        for s, a in config.items():
            entries.append((s << RANK_BITS | int(taken[s]), a, sequences, offset))
            taken[s] += a * times
            offset += a * s
        sequences += times
    table = np.array(sorted(entries), np.int64).reshape(-1, 4)
    return Plan(*(np.ascontiguousarray(table[:, i]) for i in range(4)), sequences)
