"""Jaro-Winkler scores of whole blocks of names at once, in numpy.

Comparing two lists of names starts with a bound on every pair: a matrix product over letter counts
gives the letters that two names share, and so the highest score they could reach. Only pairs whose
bound reaches the wanted score are compared letter by letter. Those comparisons run over many pairs at a
time, with a name's places held as the bits of one number, and give exactly the numbers of
:func:`~vitalmerge.functions.similarity.jaro_winkler`.

Most cities have a handful of names. Their pairs are listed and compared together, many cities at once,
so that a city costs what its pairs cost and nothing for being a group of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from .similarity import BOOST_THRESHOLD, PREFIX_LIMIT, PREFIX_WEIGHT, jaro_winkler

CELL = ["city_upper", "state_upper", "__i", "__j"]  # a block of names, or a part of a large one
PLACES = 64  # bits of a number; longer names are compared one pair at a time
NAMES_AT_ONCE = 2048  # of each side, so that a task's matrices stay small
PAIRS_AT_ONCE = 32_768
LISTED_PAIRS = 20_000  # of a cell, most that are listed; a matrix is quicker for more
LISTED_AT_ONCE = 200_000


class _Block:
    """Letter counts and places of the names of two lists, over the letters that both lists use."""

    def __init__(self, left: Sequence[str], right: Sequence[str]):
        self.names = left, right
        self.lengths = [np.array([len(n) for n in names], dtype=np.int64) for names in self.names]
        letters = [np.frombuffer("".join(names).encode("utf-32-le"), dtype=np.uint32) for names in self.names]
        common = np.intersect1d(*letters)
        self.width = len(common) + 1  # letter 0: not in the other list, or past the end
        self.codes, self.counts = [], []
        for points, lengths in zip(letters, self.lengths):
            place = np.searchsorted(common, points)
            code = np.where(common[np.minimum(place, len(common) - 1)] == points, place + 1, 0) if len(common) else np.zeros(len(points), np.int64)
            row = np.repeat(np.arange(len(lengths)), lengths)
            at = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            short = (lengths <= PLACES)[row]
            row, at, code = row[short], at[short], code[short]
            table = np.zeros((PLACES, len(lengths)), dtype=np.int64)
            table[at, row] = code
            self.codes.append(table)
            count = np.bincount(row * self.width + code, minlength=len(lengths) * self.width)
            self.counts.append(count.reshape(-1, self.width)[:, 1:].astype(np.uint8))
        self.places = np.zeros(len(right) * self.width, dtype=np.uint64)
        for k in range(min(PLACES, int(self.lengths[1].max(initial=0)))):
            here = np.flatnonzero(self.codes[1][k])
            self.places[here * self.width + self.codes[1][k][here]] |= np.uint64(1 << k)

    def _shared(self) -> np.ndarray:
        """Most letters that each pair can match: the smaller count of every letter, summed."""
        left, right = self.counts
        most = np.minimum(left.max(0, initial=0), right.max(0, initial=0)).astype(np.int64)
        letter = np.repeat(np.arange(len(most)), most)
        level = np.arange(len(letter)) - np.repeat(np.cumsum(most) - most, most)
        shared = (left[:, letter] > level).astype(np.float32) @ (right[:, letter] > level).astype(np.float32).T
        long = [n > PLACES for n in self.lengths]
        if long[0].any() or long[1].any():
            either = long[0][:, None] | long[1][None, :]
            shared[either] = np.minimum(self.lengths[0][:, None], self.lengths[1][None, :])[either]
        return shared

    def prefix(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Letters that the names of each pair have in common at their start, up to the number that counts."""
        length, same = np.zeros(len(i), np.int64), np.ones(len(i), bool)
        for codes in zip(*(table[:PREFIX_LIMIT] for table in self.codes)):
            letter = codes[0][i]
            same &= (letter == codes[1][j]) & (letter > 0)
            length += same
        return length

    def likeness(self) -> np.ndarray:
        """Most that ``m / len1 + m / len2`` can be for each pair."""
        parts = [1 / np.maximum(n, 1).astype(np.float32) for n in self.lengths]
        return self._shared() * (parts[0][:, None] + parts[1][None, :])

    def likeness_of(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """As :meth:`likeness`, of listed pairs alone."""
        la, lb = self.lengths[0][i], self.lengths[1][j]
        shared = np.minimum(self.counts[0][i], self.counts[1][j]).sum(1, dtype=np.int64)
        return np.where(self._long(i, j), np.minimum(la, lb), shared) * (1 / np.maximum(la, 1) + 1 / np.maximum(lb, 1))

    def reaching(self, likeness: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs with at least the score ``wanted`` of their left name, and their scores."""
        first = [np.array([ord(n[0]) if n else 0 for n in names], np.int32) for names in self.names]
        least = [_least_likeness(wanted, p).astype(np.float32)[:, None] for p in (0, PREFIX_LIMIT)]
        i, j = np.nonzero(likeness >= np.where(first[0][:, None] == first[1][None, :], least[1], least[0]))
        near, score = self.reaching_of(i, j, likeness[i, j], wanted[i])
        return i[near], j[near], score

    def reaching_of(self, i: np.ndarray, j: np.ndarray, likeness: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the listed pairs have at least their score ``wanted``, and those scores."""
        least = _least_likeness(wanted, np.where(self._long(i, j), PREFIX_LIMIT, self.prefix(i, j)))
        near = np.flatnonzero(likeness >= least)
        score = self.scores(i[near], j[near], least[near])
        good = score >= wanted[near]
        return near[good], score[good]

    def scores(self, i: np.ndarray, j: np.ndarray, least: np.ndarray | None = None) -> np.ndarray:
        """Whole scores (0-100, rounded down) of pairs; -1 for those whose likeness proves less than ``least``."""
        out = np.full(len(i), -1)
        for at in range(0, len(i), PAIRS_AT_ONCE):
            part = slice(at, at + PAIRS_AT_ONCE)
            out[part] = self._some_scores(i[part], j[part], None if least is None else least[part])
        for p in np.flatnonzero(self._long(i, j)):
            out[p] = np.floor(jaro_winkler(self.names[0][i[p]], self.names[1][j[p]]) * 100.0 + 1e-9)
        return out

    def _long(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        return (self.lengths[0][i] > PLACES) | (self.lengths[1][j] > PLACES)

    def _some_scores(self, i: np.ndarray, j: np.ndarray, least: np.ndarray | None) -> np.ndarray:
        la, lb = self.lengths[0][i], self.lengths[1][j]
        window = np.minimum(np.maximum(0, np.maximum(la, lb) // 2 - 1), PLACES)
        used, taken = np.zeros(len(i), np.uint64), np.zeros(len(i), np.uint64)
        one, row, steps = np.uint64(1), j * self.width, min(int(la.max(initial=0)), PLACES)
        m = np.zeros(len(i))
        for k in range(steps):
            free = self.places[row + self.codes[0][k][i]] & _REACH[k][window] & ~used
            used |= free & (~free + one)
            hit = free != 0
            taken |= hit.astype(np.uint64) << np.uint64(k)
            m += hit
        with np.errstate(divide="ignore", invalid="ignore"):
            open_ = np.flatnonzero((m > 0) & (m / la + m / lb >= (0.0 if least is None else least)))
        i, j, la, lb, m, row, left, taken = (v[open_] for v in (i, j, la, lb, m, row, used, taken))
        wrong = np.zeros(len(i), np.int64)
        for k in range(steps):
            place = (left & (~left + one)) * ((taken >> np.uint64(k)) & one)
            wrong += (place != 0) & (self.places[row + self.codes[0][k][i]] & place == 0)
            left ^= place
        jaro = (m / la + m / lb + (m - wrong // 2) / m) / 3.0
        out = np.zeros(len(window), np.int64) if least is None else np.where(least > 0, -1, 0)
        out[open_] = np.floor(np.where(jaro > BOOST_THRESHOLD, jaro + PREFIX_WEIGHT * self.prefix(i, j) * (1.0 - jaro), jaro) * 100.0 + 1e-9)
        return out


def _least_likeness(score: np.ndarray, prefix: np.ndarray | int) -> np.ndarray:
    """Least ``m / len1 + m / len2`` with which a pair that shares ``prefix`` first letters can reach ``score``."""
    wanted, boost = score / 100.0, np.multiply(PREFIX_WEIGHT, prefix)
    return 3.0 * np.minimum(wanted, np.maximum(BOOST_THRESHOLD, (wanted - boost) / (1.0 - boost))) - 1.0 - 1e-4


_REACH = np.array([[sum(1 << p for p in range(max(0, k - w), min(PLACES, k + w + 1))) for w in range(PLACES + 1)] for k in range(PLACES)], np.uint64)


def _blocks(left: Sequence[str], right: Sequence[str]) -> Iterator[tuple[int, int, _Block]]:
    for a in range(0, len(left), NAMES_AT_ONCE):
        for b in range(0, len(right), NAMES_AT_ONCE):
            yield a, b, _Block(left[a : a + NAMES_AT_ONCE], right[b : b + NAMES_AT_ONCE])


def pairs_reaching(left: Sequence[str], right: Sequence[str], threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places in both lists, and scores, of all pairs that score at least ``threshold``."""
    found = []
    for a, b, block in _blocks(left, right):
        i, j, score = block.reaching(block.likeness(), np.full(len(block.names[0]), threshold))
        found.append((i + a, j + b, score))
    return tuple(np.concatenate(part) for part in zip(*found))


def best_reaching(left: Sequence[str], right: Sequence[str], threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best right name of each left name that has one scoring at least ``threshold``; ties to the first in ``right``.

    The right name whose letters promise most is scored first, and then those that may score as high.
    """
    best, place = np.full(len(left), threshold - 1), np.full(len(left), -1)
    for a, b, block in _blocks(left, right):
        rows, likeness = np.arange(len(block.names[0])), block.likeness()
        reached = np.maximum(block.scores(rows, likeness.argmax(1)), np.maximum(best[a : a + len(rows)], threshold))
        i, j, score = block.reaching(likeness, reached)
        order = _best_of_each(i, j, score)
        i, j, score = i[order], j[order], score[order]
        better = score > best[a + i]
        best[a + i[better]], place[a + i[better]] = score[better], b + j[better]
    found = np.flatnonzero(place >= 0)
    return found, place[found], best[found]


def _best_of_each(i: np.ndarray, j: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Places of the highest score of each ``i``; ties to the smallest ``j``."""
    order = np.lexsort((j, -score, i))
    return order[np.unique(i[order], return_index=True)[1]]


def _listed(names: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of many small cells that reach ``threshold``: rows of both names, and scores.

    A cell's left names stand from ``start`` to ``middle``, its right names from there to ``end``.
    """
    wide, pairs = end - middle, (middle - start) * (end - middle)
    cell = np.repeat(np.arange(len(start)), pairs)
    at = np.arange(len(cell)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
    rows = start[cell] + at // wide[cell], middle[cell] + at % wide[cell]
    (left, i), (right, j) = (np.unique(r, return_inverse=True) for r in rows)
    block = _Block(names[left].tolist(), names[right].tolist())
    near, score = block.reaching_of(i, j, block.likeness_of(i, j), np.full(len(i), threshold))
    return rows[0][near], rows[1][near], score


def _cell_starts(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Where a new cell begins in rows sorted by cell."""
    new = np.zeros(max(0, rows.num_rows - 1), bool)
    for c in CELL:
        new |= pc.not_equal(rows[c].slice(1), rows[c].slice(0, rows.num_rows - 1)).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.flatnonzero(new) + 1])


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, sorted by cell, in tables that cut no cell: the last cell of a batch waits for the next one."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            last = int(_cell_starts(batch)[-1])
            if last:
                yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
                waiting = []
            elif waiting and any(waiting[-1][c][-1] != batch[c][0] for c in CELL):
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def cell_matcher(threshold: int, best: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over rows sorted by cell that gives the pairs of left and right names reaching ``threshold``.

    In a cell the left names come first (``right`` is false), then the right ones. With ``best`` each left name
    keeps its highest score alone; ties go to the right name that comes first.
    """
    find = best_reaching if best else pairs_reaching

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            start, right = _cell_starts(rows), rows["right"].to_numpy()
            end = np.append(start[1:], len(right))
            middle = end - np.add.reduceat(right.astype(np.int64), start)
            names = rows["name"].to_numpy()
            pairs = (middle - start) * (end - middle)
            found = []
            for a, m, b in zip(*(part[pairs > LISTED_PAIRS].tolist() for part in (start, middle, end))):
                i, j, score = find(names[a:m].tolist(), names[m:b].tolist(), threshold)
                found.append((i + a, j + m, score))
            few = np.flatnonzero((pairs > 0) & (pairs <= LISTED_PAIRS))
            turn = np.cumsum(pairs[few]) // LISTED_AT_ONCE
            for some in np.split(few, np.flatnonzero(np.diff(turn)) + 1) if len(few) else []:
                i, j, score = _listed(names, start[some], middle[some], end[some], threshold)
                keep = _best_of_each(i, j, score) if best else slice(None)
                found.append((i[keep], j[keep], score[keep]))
            if found:
                i, j, score = (np.concatenate(part) for part in zip(*found))
                left, right_rows = rows.take(pa.array(i)), rows.take(pa.array(j))
                yield from pa.table({
                    "city_upper": left["city_upper"], "state_upper": left["state_upper"], "left_name": left["name"],
                    "right_name": right_rows["name"], "hospital_id": right_rows["hospital_id"], "score": pa.array(score, pa.int64()),
                }).to_batches()

    return run


# Shipped to Python workers by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
