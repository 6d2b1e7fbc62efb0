"""Toxicity of documents by weak supervision.

Lexicon voters are word beginnings that labelled toxic texts use far more often than others, chosen so
that they speak for the toxic texts of rare languages too; pattern
voters look at shouting and at lexicon hits as a whole. A generative label model estimates by
expectation-maximisation how often each voter speaks on toxic and on clean texts, and shares the
weight of voters that speak together. Its posterior labels, not the given ones, train a linear
classifier over the same word beginnings, which then scores every text. Word beginnings are compared
as packed bytes in numpy, so scoring runs at the speed of reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import GOLDEN

TRAINING_ROWS = 20_000  # labelled documents, most that the model learns from
LEAST_TEXTS = 3  # toxic ones that a word beginning must occur in
FALSE_SHARE = 0.1  # of the word beginnings found telling, most that chance may explain
VOTERS = 3  # that speak for a toxic text before it counts for no more
THRESHOLD = 0.7
LENGTHS = (4, 5, 6, 8)  # bytes of a beginning; 8 also stands for whole shorter words
LETTER = np.array([chr(b).isalpha() if b < 128 else True for b in range(256)])


def beginnings(text: str | None) -> np.ndarray:
    """All words' beginnings, by length and then word, as the bytes themselves."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    letter = np.zeros(len(raw) + 2, bool)
    letter[1:-1] = LETTER[np.frombuffer(raw, np.uint8)]
    start, end = np.flatnonzero(letter[1:] & ~letter[:-1]), np.flatnonzero(~letter[1:] & letter[:-1])
    eight = np.ndarray(len(raw) + 1, "<u8", raw + b"\0" * 8, strides=(1,))[start]
    size = end - start
    out = []
    for n in LENGTHS:
        own = eight if n == 8 else eight[size > n]
        cut = np.minimum(size if n == 8 else n, 8).astype(np.uint64)
        mask = np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * cut)
        out.append(own & mask)
    return np.concatenate(out)


def _count_keys(known: np.ndarray | None = None):
    """In how many documents each key occurs: all keys, or those of the sorted array ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            for text in batch.column(0):
                keys = np.unique(beginnings(text.as_py()))
                if known is not None and len(known):
                    keys = keys[known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys]
                found.append(keys)
        keys, docs = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs)], ["word", "docs"])

    return run


def chance(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Upper bound of the chance that a word says nothing, yet so many of its texts are toxic; ``share`` of all texts are."""
    part = toxic / np.maximum(toxic + clean, 1)
    surprise = toxic * np.log(np.maximum(part, 1e-9) / share) + clean * np.log(np.maximum(1 - part, 1e-9) / max(1 - share, 1e-9))
    return np.where(part > share, np.exp(-surprise), 1.0)


def telling_beginnings(toxic: dict[int, int], clean: dict[int, int], share: float) -> tuple[list[int], float]:
    """Beginnings that speak for toxicity, each the shortest of its kind, and the chance that they stay below.

    One must occur nine times as often in toxic texts as in others, and more often than chance
    explains. How many toxic texts there are in all doesn't matter, so a rare language has its words.
    """
    words = list(toxic)
    odds = chance(np.array([toxic[w] for w in words], float), np.array([clean.get(w, 0) for w in words], float), share)
    ranked = np.sort(odds)
    good = np.flatnonzero(ranked <= FALSE_SHARE * np.arange(1, len(words) + 1) / max(1, len(words)))
    limit = float(ranked[good[-1]]) if len(good) else 0.0
    telling = {w for w, odd in zip(words, odds) if odd <= limit and clean.get(w, 0) <= toxic[w] / 9}
    return sorted({next(c for c in (w & (1 << 8 * n) - 1 for n in LENGTHS) if c in telling) for w in telling}), limit


def covering(bits: np.ndarray, clean: np.ndarray, share: float, limit: float) -> list[int]:
    """Places of the beginnings to keep, the one that speaks for most toxic texts first.

    ``bits`` has a packed row for each toxic text. A text counts until it has enough voters, so the
    many words that copies of one text share don't crowd the lexicon.
    """
    held = lambda rows: sum((np.unpackbits(row)[: len(clean)].astype(np.int64) for row in rows), np.zeros(len(clean), np.int64))
    gain, need, chosen = held(bits), np.full(len(bits), VOTERS), []
    while True:
        good = (gain >= LEAST_TEXTS) & (clean <= gain / 9) & (chance(gain, clean, share) <= limit)
        good[chosen] = False
        if not good.any():
            return chosen
        best = int(np.where(good, gain, -1).argmax())
        chosen.append(best)
        speaks = (bits[:, best >> 3] >> (7 - (best & 7)) & 1).astype(bool)
        gain = gain - held(bits[speaks & (need == 1)])
        need[speaks] -= 1


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * GOLDEN >> np.uint64(48)).astype(np.int64)


class ToxicityModel:
    """Word beginnings, their weights and a bias."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.sort(keys)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[_slot(self.keys)] = True
        self.weights, self.bias = np.zeros(len(keys) + 2), -3.0

    def votes(self, text: str | None) -> np.ndarray:
        """Which voters speak: one for each beginning, then shouting, then several hits."""
        found = beginnings(text)
        out = np.zeros(len(self.keys) + 2, np.float32)
        if len(self.keys) and len(found):
            near = found[self.maybe[_slot(found)]]
            at = np.minimum(np.searchsorted(self.keys, near), len(self.keys) - 1)
            hits = at[self.keys[at] == near]
            out[hits] = 1
            out[-1] = len(hits) > 1
        out[-2] = (text or "").count("!") > 3
        return out

    def label_posteriors(self, votes: np.ndarray, given: np.ndarray, rounds: int = 10) -> np.ndarray:
        """Generative label model. The given labels start it; the votes then speak for themselves."""
        centred = votes - votes.mean(0)
        spread = np.sqrt((centred**2).sum(0)) + 1e-9
        alike = (centred.T @ centred) / spread[:, None] / spread
        share = 1 / np.maximum(1, np.where(alike > 0.5, alike, 0).sum(0))  # voters that speak together share one vote
        y = given.astype(float)
        for _ in range(rounds):
            speak = (y @ votes + 0.5) / (y.sum() + 1), ((1 - y) @ votes + 0.5) / ((1 - y).sum() + 1)
            prior = np.clip(y.mean(), 1e-3, 1 - 1e-3)
            # A silent voter abstains: that a text lacks the words of other languages doesn't make it clean.
            score = np.log(prior / (1 - prior)) + votes @ (share * np.log(speak[0] / speak[1]))
            y = 0.5 * given + 0.5 / (1 + np.exp(-np.clip(score, -30, 30)))
        return y

    def fit(self, votes: np.ndarray, given: np.ndarray, steps: int = 15, ridge: float = 0.1) -> ToxicityModel:
        """Logistic regression on the posterior labels, by Newton steps."""
        target = self.label_posteriors(votes, given)
        x = np.hstack([votes, np.ones((len(votes), 1), votes.dtype)])
        w = np.append(self.weights, self.bias)
        pull = np.append(np.full(len(self.weights), ridge), 1e-6)
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (target - p) - pull * w
            bend = (x * (p * (1 - p) + 1e-6)[:, None].astype(x.dtype)).T @ x + np.diag(pull)
            w = w + np.clip(np.linalg.solve(bend, slope), -3, 3)
        self.weights, self.bias = w[:-1], float(w[-1])
        return self

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.votes(text) @ self.weights + self.bias, -30, 30))))


def train(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents, chosen by a hash of their id."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("double")).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    count = lambda part, known=None: part.select("text").mapInArrow(_count_keys(known), "word long, docs long").groupBy("word").agg(F.sum("docs").alias("docs"))
    unsigned = lambda counts: {r.word & (1 << 64) - 1: r.docs for r in counts.collect()}
    toxic = unsigned(count(rows.where("toxic = 1")).where(F.col("docs") >= LEAST_TEXTS))
    clean = unsigned(count(rows.where("toxic <> 1"), np.array(sorted(toxic), np.uint64))) if toxic else {}
    share = chosen.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    telling, limit = telling_beginnings(toxic, clean, share) if toxic else ([], 0.0)
    if telling:
        bits = _cast(ToxicityModel(np.array(telling, np.uint64)), rows.where("toxic = 1"))[1]
        telling = [telling[k] for k in covering(bits, np.array([clean.get(w, 0) for w in telling]), share, limit)]
    model = ToxicityModel(np.array(telling, np.uint64))
    given, bits = _cast(model, rows)
    if not len(given):
        return model
    return model.fit(np.unpackbits(bits, axis=1)[:, : len(model.weights)].astype(np.float32), given)


def _cast(model: ToxicityModel, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Labels of the texts, and their votes as packed rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array([np.packbits(model.votes(t.as_py()) > 0).tobytes() for t in batch.column(0)], pa.binary())], ["toxic", "votes"])

    cast = rows.mapInArrow(run, "toxic double, votes binary").collect()
    return np.array([r.toxic for r in cast]), np.frombuffer(b"".join(bytes(r.votes) for r in cast), np.uint8).reshape(len(cast), -(-len(model.weights) // 8))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``, learnt from ``labels`` (``doc_id, toxic``).

    Null and empty texts get the score of a text without any sign. Rows with a null label are not
    learnt from; without any labels every score is low. Repeated rows are scored each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model = train(docs, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([model.score(t.as_py()) for t in batch.column(1)], pa.float64())], ["doc_id", "score"])

    return docs.mapInArrow(run, "doc_id long, score double")


def _fold(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out from learning."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(_fold() != 1)
    scored = score_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    return scored.select("doc_id", (_fold() == 1).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: documents whose score reaches the threshold go."""
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(_fold() != 1))

    @F.pandas_udf("boolean")
    def clean(texts):
        return texts.map(lambda t: model.score(t) < THRESHOLD).astype(bool)

    return docs.where(clean("text"))
