"""Personal data in texts: strict patterns, and boosted trees over the spans of looser generators.

Strict patterns find e-mail and IP addresses, card numbers and phone numbers; what they find always
counts. Generators of high recall also propose spans that no strict pattern takes: spelt-out mail
addresses, numbers grouped in unusual ways, and credentials. Boosted trees judge them by format and
context. They learn from the corpus itself: spans of the strict kinds and assignments of random-looking
values are examples, ordinary numbers and words in the same places are counter-examples. Every span of
the corpus counts: spans whose features fall between the same steps are counted together, so the model
learns from one weighted row for each such cell. The threshold of each kind is calibrated on held-out spans.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "secret")
BALANCE = 20_000  # spans of a kind and outcome beyond which each weighs less, so that frequent kinds don't drown rare ones
PRECISION = 0.98  # that a threshold must reach on held-out spans
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,}+ ?[\[(] ?(?:at|AT|@) ?[\])] ?[A-Za-z0-9-]{2,}+(?: ?[\[(.] ?(?:dot|DOT)? ?[\])]? ?[A-Za-z]{2,10}){1,3}"),
    "phone": re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[ ./-]{1,2}[0-9]{2,5}){2,5}(?![\w-])"),
    "secret": re.compile(r"(?:\b|_)[A-Za-z_]{3,24}['\"]?\x20?[=:]\x20?['\"]?([A-Za-z0-9+/_.-]{6,})"),
}
# Steps between which the trees can split each feature, in the order of `features`.
STEPS = [np.array(c, float) for c in (
    [0, 1, 2, 3], [7, 9, 11, 13, 16, 20, 28, 40], [0, 1, 3, 6, 8, 9, 11, 15], [0, 3, 7, 12, 20], [0, 0.1, 0.3, 0.6, 0.8, 0.95],
    [1.5, 2, 2.5, 2.8, 3.1, 3.4, 3.8, 4.3], [0, 1, 3, 5, 8, 12], [0, 1, 2, 3, 5], [0, 1, 2, 3], [0], [0], [0], [0], [0],
)]
CONTEXT = {
    "secret": re.compile(r"(?i)(pass|pwd|secret|token|key|credential|auth)[a-z_]*['\"]?\x20?[=:]\x20?['\"]?$"),
    "phone": re.compile(r"(?i)(tel|phone|mobile|fax|call)[a-z.]*[: ]*$"),
    "email": re.compile(r"(?i)(mail|contact|write to)[a-z.]*[: ]*$"),
}


def luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else (int(d) * 2 - 9 * (d > "4")) for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """As a scan for ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, but from each @ backwards, so long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            done = m.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the four strict kinds, in order."""
    out = [(a, 0, b) for a, b in emails(text)]
    out += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() and 12 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d):
            out.append((m.start(), 2, m.end()))
    if "+" in text:
        out += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(out)


def loose_spans(text: str) -> Iterator[tuple[int, int, int]]:
    if "(" in text or "[" in text:
        yield from ((m.start(), 0, m.end()) for m in LOOSE["email"].finditer(text))
    yield from ((m.start(), 3, m.end()) for m in LOOSE["phone"].finditer(text))
    if "=" in text or ":" in text:
        yield from ((m.start(1), 4, m.end(1)) for m in LOOSE["secret"].finditer(text))


def loose_alone(text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The loose spans that overlap none of the strict ones, which are in order."""
    starts, reach = [a for a, _, _ in strict], list(accumulate((b for _, _, b in strict), max))
    before = lambda end: bisect_left(starts, end)  # strict spans that start before a loose one ends
    return [(a, k, b) for a, k, b in loose_spans(text) if not before(b) or reach[before(b) - 1] <= a]


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format of the span and its context."""
    span, before = text[start:end], text[max(0, start - 32) : start]
    digits, letters = sum(c.isdigit() for c in span), sum(c.isalpha() for c in span)
    entropy = -sum(n / len(span) * math.log2(n / len(span)) for n in Counter(span).values())
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:]))
    hint = CONTEXT.get(KINDS[kind])
    return [kind, len(span), digits, letters, digits / len(span), entropy, turns, sum(c in " -./()" for c in span), span.count("."), float("@" in span), float(span[0] == "+"), float(bool(hint and hint.search(before))), float(before[-1:].isspace()), float(text[end : end + 1].isalnum())]


def _outcome(kind: int, x: list[float], strict: bool) -> float:
    """Label of a training span: strict spans are personal; others need a telling context."""
    return float(strict or bool(x[11]) and (kind != 4 or x[2] >= 2))


def _cells(x: np.ndarray) -> np.ndarray:
    """For each feature, the number of steps that it exceeds."""
    return np.stack([np.searchsorted(steps, column, side="left") for steps, column in zip(STEPS, x.T)], axis=1)


def _training_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, outcomes = [], []
        for text in batch.column(0):
            text = text.as_py() or ""
            strict = strict_spans(text)
            for known, spans in ((True, strict), (False, loose_alone(text, strict))):
                for a, k, b in spans:
                    x = features(text, a, k, b)
                    rows.append(x)
                    outcomes.append((k, _outcome(k, x, known), crc32(text[max(0, a - 32) : b].encode("utf-8", "replace")) % 4 == 2))
        if rows:
            counts = Counter((*outcome, bytes(cell)) for outcome, cell in zip(outcomes, _cells(np.array(rows)).astype(np.uint8)))
            types = (pa.int32(), pa.float64(), pa.bool_(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*counts), types)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["kind", "label", "held", "cell", "n"])


def training_cells(docs: DataFrame) -> list:
    """``kind, label, held, cell, n``: how many spans of the corpus fall in each cell of the features' steps.

    The steps are fixed, so the cells stay few however many spans there are.
    """
    spans = docs.select("text").mapInArrow(_training_counts, "kind int, label double, held boolean, cell binary, n long")
    return spans.groupBy("kind", "label", "held", "cell").agg(F.sum("n").alias("n")).collect()


def train(docs: DataFrame, balance: int = BALANCE) -> tuple[BoostedTrees | None, dict[int, float]]:
    """The model and each loose kind's threshold, from all spans.

    Together, the spans of a kind and outcome weigh no more than ``balance`` of them in the model; for the threshold each counts as one.
    """
    rows = sorted(training_cells(docs), key=lambda r: (r.kind, r.label, r.held, bytes(r.cell)))
    if len({r.label for r in rows if not r.held}) < 2:
        return None, {}
    # Between two steps any value splits alike; the upper step stands for them.
    code = np.array([list(r.cell) for r in rows])
    x = np.stack([np.append(steps, steps[-1] + 1)[c] for steps, c in zip(STEPS, code.T)], axis=1)
    y, n, held = (np.array([r[c] for r in rows]) for c in ("label", "n", "held"))
    total = Counter()
    for r in rows:
        total[r.kind, r.label] += r.n
    weight = n * np.array([min(1.0, balance / total[r.kind, r.label]) for r in rows])
    model, limits = BoostedTrees().fit(x[~held], y[~held], weight[~held], STEPS), {}
    for kind in (0, 3, 4):
        own = held & (x[:, 0] == kind)
        scores, place = np.unique(-model.predict(x[own]), return_inverse=True)
        right = np.cumsum(np.bincount(place, y[own] * n[own], len(scores))) / np.cumsum(np.bincount(place, n[own], len(scores)))
        good = np.flatnonzero(right >= PRECISION)
        limits[kind] = max(0.5, float(-scores[good[-1]])) if len(good) else 1.1
    return model, limits


def spans_of(text: str, model: BoostedTrees | None, limits: dict[int, float]) -> list[dict]:
    """All spans of a text, by start and then kind."""
    strict = strict_spans(text)
    spans = [(*s, True) for s in strict]
    loose = loose_alone(text, strict) if model else []
    if loose:
        score = model.predict(np.array([features(text, *s) for s in loose]))
        spans += [(*s, False) for s, p in zip(loose, score) if p >= limits[s[1]]]
    return [{"start": a, "end": b, "kind": KINDS[k], "strict": strict} for a, k, b, strict in sorted(spans)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for each row; a span has ``start``, ``end`` (code points), ``kind`` and ``strict``.

    Null and empty texts have no spans. Rows are kept as they are, repeated ones too; other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    model, limits = train(docs)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("strict", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [spans_of(t.as_py() or "", model, limits) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    return docs.mapInArrow(run, "doc_id long, spans array<struct<start: long, end: long, kind: string, strict: boolean>>")


def redact(text: str, spans: list) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done : s["start"]], f"[{s['kind'].upper()}]"]
        done = max(done, s["end"])
    return "".join(out) + text[done:]


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts of the strict kinds, a digest of their places, and all places found in every document."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    strict = F.filter("spans", lambda s: s["strict"])
    of_kind = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(of_kind, KINDS[:4]), F.sha2(listed(strict).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redact_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: every document stays, with its personal data replaced by the kind of data."""
    model, limits = train(docs.select("doc_id", "text"))

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: None if t is None else redact(t, spans_of(t, model, limits)))

    return docs.withColumn("text", clean("text")).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
