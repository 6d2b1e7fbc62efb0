"""Documents that hold benchmark items, also edited ones: n-gram seeds, then Smith-Waterman alignment.

Each test item is known by all its word trigrams, as an edit may leave any of them intact. Where a
document holds one, the passage around it is aligned with the item word by word, unless the two share
too few words to reach the score. Words are compared without case and ASCII punctuation.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import ngram_hashes

SEED_WORDS = 3
LEAST_SCORE = 0.5  # of the score of a perfect copy
ITEMS_PER_PASS = 5000  # test items that a task holds at a time; more take further passes
MATCH, MISMATCH, GAP = 2, -1, -1
PUNCTUATION = string.punctuation.encode()
HITS = "doc_id long, item_id long, score double, start_word long, end_word long"


def plain_words(text: str | None) -> np.ndarray:
    words = (text or "").encode("utf-8", "surrogatepass").lower().translate(None, PUNCTUATION).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and where in the passage it ends."""
    steps = np.arange(len(passage) + 1, dtype=np.int64) * -GAP
    above, best, end = np.zeros(len(passage) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        # A run of gaps along the passage is a running maximum once the gap costs are added back.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best, end


class SeedIndex:
    """Trigrams of test items: their hashes, sorted, with the places where they occur."""

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int = SEED_WORDS):
        self.items, self.size = items, size
        grams = [ngram_hashes(words, size) for _, words in items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(hashes, kind="stable")
        self.item = np.repeat(np.arange(len(items)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])[order]
        self.hashes, self.first, self.times = np.unique(hashes[order], return_index=True, return_counts=True)
        self.lengths = np.array([len(words) for _, words in items], np.int64)

    def candidates(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(item, start, end) of each passage that may hold a copy: an item's length more on both sides of a seed's diagonal."""
        grams = ngram_hashes(words, self.size)
        if not len(grams) or not len(self.hashes):
            return
        seed = np.minimum(np.searchsorted(self.hashes, grams), len(self.hashes) - 1)
        where = np.flatnonzero(self.hashes[seed] == grams)
        times = self.times[seed[where]]
        place = np.repeat(self.first[seed[where]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item = self.item[place]
        size = self.lengths[item]
        width = np.maximum(8, size // 2)
        band = (np.repeat(where, times) - self.at[place]) // width
        for k, low in sorted(set(zip(item.tolist(), (band * width).tolist()))):
            size = int(self.lengths[k])
            yield k, max(0, low - size), low + max(8, size // 2) + 2 * size

    def matches(self, words: np.ndarray, least: float) -> Iterator[tuple[int, float, int, int]]:
        """Best alignment with each item of which a seed is found."""
        best: dict[int, tuple] = {}
        for k, start, stop in self.candidates(words):
            item_id, item = self.items[k]
            passage = words[start:stop]
            # Only words that both hold can add to the score.
            if np.count_nonzero(np.isin(item, passage)) < least * len(item):
                continue
            score, end = align(item, passage)
            share = score / (MATCH * len(item))
            if share >= least and share > best.get(k, (0, 0.0))[1]:
                best[k] = (item_id, share, max(start, start + end - len(item)), start + end)
        yield from best.values()


def _search(index: SeedIndex, least: float):
    names = [x.split()[0] for x in HITS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc.as_py(), *m) for doc, text in zip(batch.column(0), batch.column(1)) for m in index.matches(plain_words(text.as_py()), least)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return run


def benchmark_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """``doc_id, item_id, score, start_word, end_word`` for each document and test item it holds.

    ``score`` is 1 for a perfect copy. Null texts hold nothing; items of fewer than three words have
    no seeds and are never found. Repeated rows are reported once; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null").distinct()
    found = docs.sparkSession.createDataFrame([], HITS)
    passes = -(-items.count() // ITEMS_PER_PASS)
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        index = SeedIndex([(r.item_id, plain_words(r.text)) for r in block.collect()])
        found = found.union(docs.mapInArrow(_search(index, least), HITS))
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", "start_word", "end_word")).alias("best")).select("doc_id", "item_id", "best.*")


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it aligns."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents that hold a benchmark item go. Those without an id are told apart by their text."""
    name = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    leaks = benchmark_leaks(docs.select(name.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    held = leaks.select(F.col("doc_id").alias("leaking")).distinct()
    return docs.join(held, F.coalesce(docs["doc_id"].cast("long"), F.xxhash64(docs["text"])) == held["leaking"], "left_anti")
