"""Scores of texts under a log-bilinear neural model with exact word counts below it.

Every word has a class: the most frequent words one each, all others one by their last two bytes,
which tell much about language and part of speech. The neural model gives the class from the two
classes before it; within a class a word has its add-one share of the counts. So the model covers
an open vocabulary, its probabilities sum to one, and all its statistics come from all training texts:

1. Word counts are exact. Words travel to their bucket as hashes, and what returns are sums for each
   document, so no vocabulary is ever held in one place.
2. Class trigrams are counted over the corpus; their number has a fixed bound. The model is trained on
   them in numpy by noise-contrastive estimation, with the noise in expectation instead of samples.
3. One batched matrix product gives the normalised log-probabilities of every class in every context.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import shared_dir
from .words import EXCHANGE_SCHEMA, as_batch, batch_number, bucket_count, bucket_rows, joined

FREQUENT = 46  # words with a class of their own
ENDINGS = 48  # classes of other words; below 64, as it takes six bits of a word's hash
CLASSES = 2 + FREQUENT + ENDINGS  # and 0: before the text, 1: its end
LOW = np.uint64(63)
REPEATED = -1  # stands for rows whose equal is already in the batch


def word_keys(text: str | None) -> np.ndarray:
    """A hash for each word whose lowest six bits hold the class of its ending."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    ends = np.fromiter((w[-1] * 31 + (w[-2] if len(w) > 1 else 7) for w in words), np.uint64, len(words))
    return keys & ~LOW | ends % np.uint64(ENDINGS)


class LogBilinearModel:
    """Predicts a vector from two context classes, and a class from its match with that vector."""

    def __init__(self, counts: np.ndarray, width: int = 24, noise: float = 10, steps: int = 200, rate: float = 0.05):
        n, random = len(counts), np.random.default_rng(5)
        share = (counts.sum((0, 1)) + 0.01) / (counts.sum() + 0.01 * n)
        p = {"seen": random.normal(0, 0.1, (n, width)), "near": np.ones(width), "far": np.ones(width) / 2, "out": random.normal(0, 0.1, (n, width)), "bias": np.log(share)}
        mean, square = {k: 0.0 for k in p}, {k: 0.0 for k in p}
        total = max(1.0, counts.sum())
        met = counts.sum(2, keepdims=True)
        for step in range(1, steps + 1):
            context = (p["seen"] * p["far"])[:, None] + (p["seen"] * p["near"])[None]
            data = 1 / (1 + np.exp(-np.clip(context @ p["out"].T + p["bias"] - np.log(noise * share), -30, 30)))
            miss = (counts * (1 - data) - noise * met * share * data) / total
            back = miss @ p["out"]
            grad = {"seen": back.sum(1) * p["far"] + back.sum(0) * p["near"], "far": (back.sum(1) * p["seen"]).sum(0), "near": (back.sum(0) * p["seen"]).sum(0), "out": np.einsum("abc,abd->cd", miss, context, optimize=True), "bias": miss.sum((0, 1))}
            for k, g in grad.items():
                mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
                p[k] = p[k] + rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        score = ((p["seen"] * p["far"])[:, None] + (p["seen"] * p["near"])[None]) @ p["out"].T + p["bias"]
        score[:, :, 0] = -np.inf  # nothing stands before a text again
        score -= score.max(2, keepdims=True)
        self.log10 = ((score - np.log(np.exp(score).sum(2, keepdims=True))) / np.log(10)).astype(np.float32)


def classes_of(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Classes of a text's words and its end, after two places before the text."""
    out = np.zeros(len(keys) + 3, np.int64)
    out[2:-1] = (keys & LOW).astype(np.int64) + 2 + FREQUENT
    if len(frequent) and len(keys):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        out[2:-1] = np.where(frequent[at] == keys, 2 + at, out[2:-1])
    out[-1] = 1
    return out


def _deal(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(batches):
            keys, learn = batch.column(0).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)
            ids, first = np.full(len(keys), REPEATED), np.unique(keys, return_index=True)[1]
            ids[first] = keys[first]
            found = [np.unique(word_keys(t.as_py()), return_counts=True) for t in batch.column(1)]
            if not found:
                continue
            counts = np.array([len(k) for k, _ in found], np.int32)
            times = np.concatenate([n for _, n in found]).astype(np.int32)
            learnt = np.repeat(learn, counts)
            rows = list(bucket_rows(ids, counts, np.concatenate([k for k, _ in found]), buckets, np.where(learnt, times, -times).astype(np.int32)))
            yield as_batch(
                ("bucket", "batch", "docs", "counts", "items", "times"),
                [pa.array([r[0] for r in rows], pa.int32()), pa.array([batch_number(k)] * len(rows), pa.int64()), *(pa.array([r[c].tobytes() for r in rows], pa.binary()) for c in (1, 2, 3, 4))],
            )

    return run


PACKED = pa.schema([("kind", pa.int32()), ("batch", pa.int64()), ("ids", pa.binary()), ("amount", pa.binary()), ("number", pa.binary())])
SUMS = pa.schema([("kind", pa.int32()), ("id", pa.int64()), ("amount", pa.float64()), ("number", pa.int64())])


def _count_words(table: pa.Table) -> pa.Table:
    """Kind 0: each document's sum of log10(count + 1) and number of known words; 1: words and types by ending; 2: frequent words."""
    docs, sizes = joined(table, "docs", np.int64), joined(table, "counts", np.int32)
    items, times = joined(table, "items", np.uint64), joined(table, "times", np.int32)  # negative: not learnt from
    order = np.argsort(items, kind="stable")
    first = np.flatnonzero(np.diff(items[order], prepend=~items[order[:1]]))
    words, total = items[order[first]], np.add.reduceat(np.maximum(times, 0)[order].astype(np.int64), first)
    count = np.empty(len(items), np.int64)
    count[order] = np.repeat(total, np.diff(first, append=len(items)))
    owner, weight = np.repeat(np.arange(len(docs)), sizes), np.abs(times)
    amount = np.bincount(owner, weight * np.log10(count + 1.0), len(docs))
    known = np.bincount(owner, weight * (count > 0), len(docs)).astype(np.int64)
    ending, learnt = (words & LOW).astype(np.int64), total > 0
    top = np.argsort(-total, kind="stable")[:FREQUENT]
    bucket = table.column("bucket")[0].as_py()
    parts, at = [
        (1, bucket, np.arange(ENDINGS), np.bincount(ending, total, ENDINGS), np.bincount(ending[learnt], minlength=ENDINGS)),
        (2, bucket, words[top].view(np.int64), total[top].astype(float), total[top]),
    ], 0
    for batch, ids in zip(table.column("batch").to_pylist(), table.column("docs").to_pylist()):
        part = slice(at, at := at + len(ids) // 8)
        parts.append((0, batch, docs[part], amount[part], known[part]))
    return pa.table([pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.int64()), *(pa.array([p[c].tobytes() for p in parts], pa.binary()) for c in (2, 3, 4))], schema=PACKED)


def _add_up(table: pa.Table) -> pa.Table:
    """One row for each id of a batch."""
    ids, at = np.unique(joined(table, "ids", np.int64), return_inverse=True)
    amount, number = np.bincount(at, joined(table, "amount", np.float64), len(ids)), np.zeros(len(ids), np.int64)
    np.add.at(number, at, joined(table, "number", np.int64))
    return pa.table([np.full(len(ids), table.column("kind")[0].as_py(), np.int32), ids, amount, number], schema=SUMS)


def score_texts(docs: DataFrame, learn: str = "true") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score``, learning from the rows that ``learn`` (SQL) selects.

    Tokens are words and one end. ``base_score`` adds log10 of each token's add-one share of the
    training tokens; ``score`` is the model's log10 probability of the text. Null texts count as
    empty. Every row counts and comes back once, also without a ``doc_id`` or where rows share one.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.expr(learn), F.lit(False)).alias("learn"))
    docs = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))  # equal rows have equal sums, so they share a key
    sums = (
        docs.select("row_key", "text", "learn").mapInArrow(_deal(bucket_count(docs)), EXCHANGE_SCHEMA + ", times binary")
        .groupBy("bucket")
        .applyInArrow(_count_words, "kind int, batch long, ids binary, amount binary, number binary")
        .groupBy("kind", "batch")
        .applyInArrow(_add_up, "kind int, id long, amount double, number long")
        .checkpoint()
    )
    ends = docs.where("learn").count()
    top = sums.where("kind = 2 and number > 0").orderBy(F.desc("number"), "id").limit(FREQUENT).collect()
    frequent = np.array([r.id for r in top], np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, times = frequent[order], np.array([r.number for r in top], float)[order]
    words, types = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for r in sums.where("kind = 1").groupBy("id").agg(F.sum("amount").alias("amount"), F.sum("number").alias("number")).collect():
        words[r.id], types[r.id] = r.amount, r.number
    tokens, distinct = int(words.sum()) + ends, int(types.sum()) + (ends > 0)
    np.subtract.at(words, (frequent & LOW).astype(int), times)
    np.subtract.at(types, (frequent & LOW).astype(int), 1)

    def trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            codes = [np.zeros(0, np.int64)]
            for text in batch.column(0):
                c = classes_of(word_keys(text.as_py()), frequent)
                codes.append((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:])
            code, n = np.unique(np.concatenate(codes), return_counts=True)
            total[code] += n
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], ["code", "n"])

    counts = np.zeros(CLASSES**3)
    seen = docs.where("learn").select("text").mapInArrow(trigrams, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts[seen.column("code").to_numpy()] = seen.column("n").to_numpy()
    table = LogBilinearModel(counts.reshape(CLASSES, CLASSES, CLASSES)).log10
    # What a word of its class costs besides its count; a frequent word has no count to share.
    within = np.concatenate([[0.0, 0.0], np.log10(times + 1), np.zeros(FREQUENT - len(times)), np.log10(words + types + 1)])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                c = classes_of(word_keys(text.as_py()), frequent)
                rows.append((len(c) - 2, float(table[c[:-2], c[1:-1], c[2:]].sum(dtype=np.float64) - within[c[2:]].sum())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.float64())], ["doc_id", "row_key", "n_tokens", "part"])

    scored = docs.select("doc_id", "text", "row_key").mapInArrow(score, "doc_id long, row_key long, n_tokens long, part double")
    own = sums.where(f"kind = 0 and id <> {REPEATED}").select(F.col("id").alias("row_key"), "amount", "number").dropDuplicates(["row_key"])
    amount = F.coalesce("amount", F.lit(0.0))
    return scored.join(own, "row_key", "left").select(
        "doc_id",
        "n_tokens",
        (F.coalesce("number", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (amount + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (amount + F.col("part")).alias("score"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of every document; a seventh of them is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    fold = "crc32(cast(cast(doc_id as string) as binary)) % 7 {} 2"
    return score_texts(docs, fold.format("<>")).select("doc_id", F.expr(fold.format("=")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
