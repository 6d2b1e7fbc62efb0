"""Periodic runs of words: menus, spam and stuck generators repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal) that is at least
``SHORTEST`` words and three periods long and that no neighbouring word extends. Words are read one
slice after the other, as they would arrive from a stream. Every completed block of 2**k words has a
catcher, which watches for the block's return within the next 2**k words. A return at distance q is
followed to both sides; the squares found this way merge into one stretch. Any run holds a whole
block of the size that catches its period, so none is missed. Blocks are compared by hash, the
stretches word by word, so the result is exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import GOLDEN, as_batch

SHORTEST = 24  # words in a run
PERIODS = 3  # in a run
SMALLEST_BLOCK = 8  # catches all periods up to 16: a run of 24 words holds such a block and its return
SLICE = 1 << 16  # words appended at once
OUTPUT_BYTES = 16_000_000  # of collapsed text in one result batch
RUNS = "array<struct<start:long,length:long,period:long>>"


class SquareCatcher:
    """Finds the runs of a growing sequence of numbers."""

    def __init__(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.windows: list[tuple[int, np.ndarray]] = []  # by size 2**k: first position held, hashes from there on
        self.stretches: dict[tuple[int, int], int] = {}  # (start, period) -> end
        self.growing: list[tuple[int, int]] = []  # stretches that reach the last word

    def append(self, words: np.ndarray) -> None:
        """Add words, let the growing stretches and all catchers go on, and note what they find."""
        self.words = np.concatenate((self.words, words))
        for start, period in self.growing:
            end = self.stretches[start, period]
            self.stretches[start, period] = self._equal_until(end - period, period) + period
        size, new = 1, self.words[len(self.words) - len(words) :] * GOLDEN
        for level in count():
            if level == len(self.windows):
                self.windows.append((0, np.zeros(0, np.uint64)))
            base, held = self.windows[level]
            first, held = base + len(held), np.concatenate((held, new))
            if size >= SMALLEST_BLOCK:
                self._catch(size, base, held, first)
            ahead = self.windows[level + 1] if level + 1 < len(self.windows) else (0, ())
            following = ahead[0] + len(ahead[1])  # the next window of twice the size
            left = held[following - base : max(0, len(held) - size)]
            new = (left ^ (left >> np.uint64(31))) * GOLDEN + held[following - base + size :] if len(left) else left
            # Later windows look back to the block before their own.
            keep = min(following + len(new), max(0, (base + len(held)) // size - 2) * size)
            self.windows[level] = (keep, held[keep - base :].copy())
            if not len(new):
                break
            size *= 2
        self.growing = [k for k, end in self.stretches.items() if end == len(self.words)]

    def _catch(self, size: int, base: int, held: np.ndarray, first: int) -> None:
        """Compare the windows from ``first`` on with the completed blocks that watch them."""
        at = np.arange(first, base + len(held))
        blocks = [(at // size - 1) * size] if size > SMALLEST_BLOCK else [(at - 1) // size * size, ((at - 1) // size - 1) * size]
        for block in blocks:
            seen = block >= 0
            hits = np.flatnonzero(seen & (held[np.where(seen, block - base, 0)] == held[at - base]))
            if len(hits):
                self._follow(size, block[hits], at[hits])

    def _follow(self, size: int, block: np.ndarray, back: np.ndarray) -> None:
        """Turn returns of blocks into stretches; what lies in a known stretch with that period is known."""
        fresh = np.ones(len(back), bool)
        for (start, period), end in self.stretches.items():
            part = slice(*np.searchsorted(back, (start, end - size + 1)))
            fresh[part] &= (block[part] < start) | ((back[part] - block[part]) % period > 0)
        block, distance = block[fresh], (back - block)[fresh]
        order = np.lexsort((block, distance))
        block, distance = block[order], distance[order]
        edges = np.flatnonzero(np.diff(distance, prepend=-1, append=-1))
        for low, high in zip(edges[:-1], edges[1:]):
            period, starts = int(distance[low]), block[low:high]
            while len(starts):
                start, end = self._equal_from(int(starts[0]), period), self._equal_until(int(starts[0]), period) + period
                self.stretches[start, period] = end
                starts = starts[max(1, np.searchsorted(starts, end - period - size, "right")) :]

    def _equal_until(self, at: int, period: int) -> int:
        """The first place from ``at`` on whose word differs from the one a period later."""
        step, last = 32, len(self.words) - period
        while at < last:
            end = min(at + step, last)
            differs = self.words[at:end] != self.words[at + period : end + period]
            if differs.any():
                return at + int(differs.argmax())
            at, step = end, step * 2
        return at

    def _equal_from(self, at: int, period: int) -> int:
        """The start of the equal places that end before ``at``."""
        step = 32
        while at > 0:
            start = max(0, at - step)
            differs = (self.words[start:at] != self.words[start + period : at + period])[::-1]
            if differs.any():
                return at - int(differs.argmax())
            at, step = start, step * 2
        return at

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, period) of all runs so far, by start, then period."""
        smallest = {}
        for (start, period), end in self.stretches.items():
            if end - start >= max(SHORTEST, PERIODS * period):
                smallest[start, end] = min(period, smallest.get((start, end), period))
        return sorted((start, end - start, period) for (start, end), period in smallest.items())


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs of a list of words."""
    if len(words) < SHORTEST:
        return []
    numbers, catcher = defaultdict(count().__next__), SquareCatcher()
    for k in range(0, len(words), SLICE):
        part = words[k : k + SLICE]
        catcher.append(np.fromiter(map(numbers.__getitem__, part), np.uint64, len(part)))
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by a space, each run cut down to its first period."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period : start + length] = False
        words = [words[k] for k in np.flatnonzero(keep)]
    return b" ".join(words)


def _runs_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
    for batch in batches:
        ids, found, texts, size, done = batch.column(0), [], [], 0, 0
        for k, text in enumerate(batch.column(1)):
            words = (text.as_py() or b"").split()
            runs = find_runs(words)
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            texts.append(collapse(words, runs))
            size += len(texts[-1])
            if size > OUTPUT_BYTES or k == len(ids) - 1:
                yield as_batch(("doc_id", "runs", "collapsed"), (ids[done : k + 1], pa.array(found, kind), pa.array(texts, pa.binary()).cast(pa.string())))
                found, texts, size, done = [], [], 0, k + 1


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists start (word number), length and period by start, then period; ``collapsed`` is the
    text with single spaces in which each run keeps its first period only. Words are separated by
    ASCII white space and compared as they are. Null and blank texts have no runs and an empty
    ``collapsed``; repeated rows and null ids come back as often as given; other columns are ignored.
    """
    return docs.select("doc_id", F.col("text").cast("string").cast("binary")).mapInArrow(
        _runs_of_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string"
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """One comparable row per document of ``periodic_runs``: its most repetitive run and digests of all.

    That run has the greatest length per period; ties go to the smallest start, then period. Exponents
    are compared exactly: as whole periods, then by the rest over the period, which as fractions of
    different value differ by more than doubles of such size can blur.
    """
    exponent = "named_struct('whole', -(r.length div r.period), 'part', -((r.length % r.period) / r.period), 'start', r.start, 'period', r.period, 'length', r.length)"
    best = F.array_min(F.expr(f"transform(runs, r -> {exponent})"))
    lines = F.expr("array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n'), '')")
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "collapsed").select(
        "doc_id",
        "n_runs",
        *(F.col(f"best.{x}").alias(x) for x in ("start", "length", "period")),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
