"""Words of a text as 64-bit hashes, and the exchange that brings equal hashes together.

Words are runs of anything but ASCII white space, with A-Z lower-cased. Splitting and lower-casing
bytes does exactly that, also inside UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOLDEN = np.uint64(0x9E3779B97F4A7C15)  # odd multiplier that spreads bits
EXCHANGE_SCHEMA = "bucket int, batch long, docs binary, counts binary, items binary"
BYTES_PER_BUCKET = 24_000_000  # of text; about 4 million words, some 40 MB in a task


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word, in order."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` words, in order; none if there are fewer words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    last = len(words) - size + 1
    out = words[:last].copy()
    for k in range(1, size):
        out = out * GOLDEN + words[k : last + k]
        out ^= out >> np.uint64(29)
    return out


def bucket_count(texts: DataFrame, column: str = "text") -> int:
    """How many buckets keep each one small; grows with the corpus."""
    size = texts.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(4, -(-size // BYTES_PER_BUCKET))


def bucket_rows(doc_ids: np.ndarray, counts: np.ndarray, items: np.ndarray, buckets: int, *extra: np.ndarray) -> Iterator[tuple]:
    """Deal the items of a batch of documents out by hash: one row for each bucket.

    ``counts`` has the number of items of each document, ``items`` their hashes one document after
    the other. Yields (bucket, doc ids, items of each, items, *extra in the same order).
    """
    owner = np.repeat(np.arange(len(doc_ids), dtype=np.int32), counts)
    home = ((items >> np.uint64(20)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(home, kind="stable")
    home, owner, items = home[order], owner[order], items[order]
    extra = [x[order] for x in extra]
    edges = np.flatnonzero(np.diff(home, prepend=-1, append=buckets))
    for start, end in zip(edges[:-1], edges[1:]):
        who, n = np.unique(owner[start:end], return_counts=True)
        yield (int(home[start]), doc_ids[who], n.astype(np.int32), items[start:end], *(x[start:end] for x in extra))


def batch_number(k: int) -> int:
    """A number for the k-th batch of this task; what belongs to its documents comes together under it."""
    return (TaskContext.get().partitionId() << 32) + k


def pack(x: np.ndarray, size: int | None = None) -> bytes:
    """Numbers as bytes, all lowest bytes first, so that the zero bytes of small numbers compress well.

    Only the lowest ``size`` bytes are kept if it is given.
    """
    return x.view(np.uint8).reshape(-1, x.itemsize).T[:size].tobytes()


def unpack(parts: Iterable[bytes], kind: type, size: int | None = None) -> np.ndarray:
    """The numbers of packed arrays, one after the other."""
    full = np.dtype(kind).itemsize
    planes = [np.frombuffer(x, np.uint8).reshape(size or full, -1) for x in parts]
    out = np.zeros((sum(p.shape[1] for p in planes), full), np.uint8)
    if planes:
        np.concatenate(planes, axis=1, out=out.T[: size or full])
    return out.view(kind).ravel()


def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The packed arrays of a column, one after the other."""
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def as_batch(names: Iterable[str], columns: Iterable) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], list(names))
