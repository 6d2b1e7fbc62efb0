"""Collocations: phrases of two or three words that occur together more often than their parts suggest.

Mined with sorted occurrence relations, one for each phrase length. A relation holds the place of every
occurrence, in order of piece and position. Joining it with itself at adjacent places gives the phrases
that are one word longer; these are counted, and a semi-join keeps the occurrences of frequent ones
before the next length is begun.

* Occurrences stay packed, a row for each batch of documents, and are written between lengths.
* A batch counts its pairs before they are exchanged. Pairs frequent within a batch are frequent anyway,
  so only their count is sent; of the others each batch sends fewer places than make a pair frequent. A pair
  found in every document therefore costs its bucket one entry for each batch, not for each occurrence.
* Scores, covered phrases and ranks are Spark SQL over the frequent phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.workspace import new_run_dir
from .words import GOLDEN, as_batch, batch_number, bucket_count, pack, unpack

FREQUENT = 10
COVERED_PERCENT = 50
TOP = 2000
BATCH_BYTES = 12_000_000  # of text, which a task holds several times over as numbers
TO_BREAK = bytes.maketrans(b".,;:!?\n\v\f\r", b"." * 10)

OCCURRENCES = "batch long, code int, lang string, word string, n long, stream binary"
PAIRS = "batch long, first binary, second binary, counts binary, places binary"


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch its words in order, as codes with 0 between pieces, and what the codes mean."""

    def finish() -> Iterator[pa.RecordBatch]:
        stream, number = np.concatenate(streams), batch_number(made)
        words = [(c, lang, w) for lang, known in codes.items() for w, c in known.items() if c]
        times = np.bincount(stream)[[c for c, _, _ in words]] if words else []
        none, size = pa.nulls, len(words)
        langs, texts = pa.array([w[1] for w in words], pa.string()), pa.array([w[2] for w in words], pa.binary()).cast(pa.string())
        names = ("batch", "code", "lang", "word", "n", "stream")
        yield as_batch(names, (pa.array([number] * size, pa.int64()), pa.array([w[0] for w in words], pa.int32()), langs, texts, pa.array(times, pa.int64()), none(size, pa.binary())))
        yield as_batch(names, (pa.array([number]), none(1, pa.int32()), none(1, pa.string()), none(1, pa.string()), none(1, pa.int64()), pa.array([pack(stream)], pa.binary())))

    def start() -> tuple:
        following = count(1).__next__
        return [], defaultdict(lambda: defaultdict(following, {b".": 0})), 0

    made, (streams, codes, size) = 0, start()
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = (text.as_py() or b"").lower().translate(TO_BREAK)
            words = text.replace(b".", b" . ").split()
            words.append(b".")
            streams.append(np.fromiter(map(codes[lang].__getitem__, words), np.int32, len(words)))
            size += len(text)
            if size > BATCH_BYTES:
                yield from finish()
                made, (streams, codes, size) = made + 1, start()
    if streams:
        yield from finish()


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each group starts in it."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    return order, np.flatnonzero(new)


def _deal_pairs(least: int, buckets: int):
    """Join a batch's frequent words at adjacent places and deal the pairs out to buckets."""

    def run(stream: pa.Table, words: pa.Table) -> pa.Table:
        rows = []
        for batch, packed in zip(stream.column("batch").to_pylist(), stream.column("stream").to_pylist()):
            codes = unpack([packed], np.int32)
            numbers = np.zeros(codes.max(initial=0) + 1, np.int64)
            numbers[words.column("code").to_numpy()] = words.column("word_id").to_numpy()
            relation = numbers[codes]
            places = np.flatnonzero(relation).astype(np.int32)
            places = places[:-1][np.diff(places) == 1]
            first, second = relation[places], relation[places + 1]
            order, starts = _groups(first, second)
            counts = np.diff(starts, append=len(order)).astype(np.int32)
            first, second, places = first[order][starts], second[order][starts], places[order]
            often = counts >= least
            whole = np.repeat(often, counts)
            rows.append((-1 - batch % buckets, batch, *map(pack, (first[often], second[often], counts[often], places[whole]))))
            home = ((first.view(np.uint64) * GOLDEN ^ second.view(np.uint64)) * GOLDEN >> np.uint64(33)) % np.uint64(buckets)
            by_home, by_place = np.argsort(home, kind="stable"), np.argsort(np.repeat(home, counts)[~whole], kind="stable")
            edges = np.searchsorted(home[by_home], np.arange(buckets + 1, dtype=np.uint64))
            sent = np.concatenate(([0], np.cumsum(np.where(often, 0, counts)[by_home])))
            places = places[~whole][by_place]
            for k, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
                if high > low:
                    part = by_home[low:high]
                    rows.append((k, batch, *map(pack, (first[part], second[part], counts[part], places[sent[low] : sent[high]]))))
        return pa.table(list(zip(*rows)) or [[]] * 6, schema=pa.schema([("bucket", pa.int32()), *PACKED]))

    return run


PACKED = pa.schema([("batch", pa.int64()), *((x, pa.binary()) for x in ("first", "second", "counts", "places"))])


def _frequent_pairs(least: int):
    """Count the pairs of a bucket over all batches; each batch gets back the places of frequent ones."""

    def run(table: pa.Table) -> pa.Table:
        if table.column("bucket")[0].as_py() < 0:
            return table.select(PACKED.names)
        first, second, counts = (unpack(table.column(c).to_pylist(), t) for c, t in (("first", np.int64), ("second", np.int64), ("counts", np.int32)))
        order, starts = _groups(first, second)
        total = np.add.reduceat(counts[order].astype(np.int64), starts)
        frequent = np.empty(len(order), bool)
        frequent[order] = np.repeat(total >= least, np.diff(starts, append=len(order)))
        rows, at = [], 0
        for batch, size, places in zip(table.column("batch").to_pylist(), table.column("counts").to_pylist(), table.column("places").to_pylist()):
            part = slice(at, at := at + len(size) // 4)
            has_places = counts[part] < least
            keep = frequent[part] & has_places
            if keep.any():
                places = unpack([places], np.int32)[np.repeat(keep[has_places], counts[part][has_places])]
                rows.append((batch, *map(pack, (first[part][keep], second[part][keep], counts[part][keep], places))))
        return pa.table(list(zip(*rows)) or [[]] * 5, schema=PACKED)

    return run


def _count_phrases(table: pa.Table) -> pa.Table:
    """Join a batch's frequent pairs at adjacent places; counts of the pairs and of the triples."""
    first, second, counts, places = (unpack(table.column(c).to_pylist(), t) for c, t in (("first", np.int64), ("second", np.int64), ("counts", np.int32), ("places", np.int32)))
    order = np.argsort(places)
    places, at = places[order], np.repeat(np.arange(len(first)), counts)[order]
    left = np.flatnonzero(np.diff(places) == 1)
    a, b, c = first[at[left]], second[at[left]], second[at[left + 1]]
    order, starts = _groups(a, b, c)
    a, b, c = (x[order][starts] for x in (a, b, c))
    times = np.diff(starts, append=len(order))
    columns = (np.concatenate(x) for x in ((first, a), (second, b), (np.zeros(len(first), np.int64), c), (counts.astype(np.int64), times)))
    return pa.table(list(columns), names=["w1", "w2", "w3", "n"])


def frequent_phrases(docs: DataFrame, least: int = FREQUENT) -> tuple[DataFrame, DataFrame]:
    """Frequent words (``word_id, lang, word, f, n``) and phrases (``w1, w2, w3, a``; w3 is 0 in a pair).

    ``n`` counts all words of the language. The relations are written to the shared work folder.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").cast("binary").alias("text"))
    buckets = bucket_count(texts)
    texts.mapInArrow(_read_words, OCCURRENCES).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    known = words.where("stream is null").select("batch", "code", "lang", "word", "n")
    totals = known.groupBy("lang").agg(F.sum("n").alias("n"))
    counted = known.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    counted.select((F.monotonically_increasing_id() + 1).alias("word_id"), "lang", "word", "f").write.parquet(f"{folder}/frequent_words")
    frequent = spark.read.parquet(f"{folder}/frequent_words")

    codes = known.join(frequent, ["lang", "word"]).select(F.col("batch").alias("of_batch"), "code", "word_id")
    streams = words.where("stream is not null").select("batch", "stream")
    dealt = streams.groupBy("batch").cogroup(codes.groupBy("of_batch")).applyInArrow(_deal_pairs(least, buckets), f"bucket int, {PAIRS}")
    dealt.groupBy("bucket").applyInArrow(_frequent_pairs(least), PAIRS).write.parquet(f"{folder}/pairs")
    phrases = spark.read.parquet(f"{folder}/pairs").groupBy("batch").applyInArrow(_count_phrases, "w1 long, w2 long, w3 long, n long")
    phrases.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("a")).where(F.col("a") >= least).write.parquet(f"{folder}/phrases")
    return frequent.join(totals, "lang"), spark.read.parquet(f"{folder}/phrases")


def collocations(docs: DataFrame, least: int = FREQUENT, covered_percent: int = COVERED_PERCENT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z) and separated by blanks and tabs; phrases don't cross ``.,;:!?`` or line
    breaks. ``a`` counts a phrase, ``l`` and ``r`` its parts at the lowest-scoring cut, ``n`` all words of the
    language; ``score`` is the whole part of 1000000 * a * a / (l * r). A phrase goes if a longer one that
    holds it occurs at least ``covered_percent`` as often. Ties go to the more frequent phrase, then by bytes.
    Documents (``lang``, ``text``) without a language form one of their own, ``und``; null texts have no words;
    repeated rows count as often as given; other columns are ignored.
    """
    words, phrases = frequent_phrases(docs, least)
    score = "1000000BD * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) div (cast({l} as decimal(18, 0)) * cast({r} as decimal(18, 0)))"
    cut = "named_struct('score', " + score + ", 'k', {k}, 'l', {l}, 'r', {r})"

    def word(k: int) -> DataFrame:
        extra = [F.col("lang"), F.col("n")] if k == 1 else []
        return words.select(F.col("word_id").alias(f"w{k}"), F.col("word").alias(f"word{k}"), F.col("f").alias(f"f{k}"), *extra)

    pairs, triples = phrases.where("w3 = 0").drop("w3"), phrases.where("w3 > 0")
    inside = triples.select("w1", "w2", "a").union(triples.select("w2", "w3", "a")).groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    kept = pairs.join(inside, ["w1", "w2"], "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))
    two = kept.join(word(1), "w1").join(word(2), "w2").select("lang", "n", "a", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.expr(cut.format(l="f1", r="f2", k=1)).alias("cut"))
    three = (
        triples.join(pairs.select("w1", "w2", F.col("a").alias("f12")), ["w1", "w2"])
        .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"])
        .join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
        .select("lang", "n", "a", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.expr(f"least({cut.format(l='f1', r='f23', k=1)}, {cut.format(l='f12', r='f3', k=2)})").alias("cut"))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The strongest collocations of each language over all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
