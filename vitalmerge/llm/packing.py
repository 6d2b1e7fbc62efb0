"""Packing of tokenised documents into fixed windows by the online sum-of-squares rule.

Every document becomes token ids with an end id. Whole windows of a long document stand alone; the
rest goes where it makes the sum of squared counts of partially filled windows, by fill level,
smallest. That keeps no level crowded, so gaps of every size find a partner. Windows still open at
the end of a task, or beyond a bound on memory, are cut anew at window borders, and the last
remainder into powers of two, which need no padding.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 2048
END_ID = 1
MOST_OPEN = 4096  # open windows a task holds, 8 KB each
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MARK = "<|endoftext|>"
PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


def load_encoder(folder: str) -> tiktoken.Encoding:
    """The public 50,257-entry byte-level vocabulary from its rank file; it reads the same ids as the JSON file, several times faster."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={MARK: len(ranks)})


LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")


def token_ids(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. Very long white space, on which the splitting pattern runs out of stack, is split here in the
    same way: all of it but the last character before a word is one piece."""
    encode = lambda part: encoder.encode(part, allowed_special="all") if MARK in part else encoder.encode_ordinary(part)
    ids, done = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encode(text[done : space.start()])
        ids += encoder._encode_single_piece(text[space.start() : end])
        done = end
    return ids + encode(text[done:])


class WindowPacker:
    """Places pieces (doc_id, start, ids, doc_tokens) and hands out filled windows."""

    def __init__(self, first_id: int, window: int = WINDOW, most_open: int = MOST_OPEN):
        self.window, self.most_open, self.next_id = window, most_open, first_id
        self.levels = np.zeros(window + 1, np.int64)  # partially filled windows by fill level
        self.open: dict[int, list[list[tuple]]] = {}
        self.count = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), ids.tobytes(), total, self.next_id, offset
            offset += len(ids)
        self.next_id += 1

    def add(self, doc: int, ids: np.ndarray) -> Iterator[tuple]:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            yield from self._close([(doc, start, ids[start : start + self.window], len(ids))])
        size = len(ids) - whole
        if not size:
            return
        piece, levels = (doc, whole, ids[whole:], len(ids)), self.levels
        # Growth of the sum of squares if the piece joins a window filled to 1, 2, ...
        growth = 2 * (levels[size + 1 :] - levels[1 : self.window + 1 - size]) + 2
        growth[-1:] -= 1
        growth[levels[1 : self.window + 1 - size] == 0] = np.iinfo(np.int64).max
        best = int(np.argmin(growth)) + 1 if len(growth) else 0
        if best and growth[best - 1] <= 2 * levels[size] + 1:
            pieces = self.open[best].pop()
            levels[best] -= 1
            self.count -= 1
        else:
            best, pieces = 0, []
        pieces.append(piece)
        if best + size == self.window:
            yield from self._close(pieces)
            return
        self.open.setdefault(best + size, []).append(pieces)
        levels[best + size] += 1
        self.count += 1
        if self.count > self.most_open:
            yield from self.finish(keep_rest=True)

    def finish(self, keep_rest: bool = False) -> Iterator[tuple]:
        """Cut the open windows anew so that all but a remainder are full."""
        pieces = [p for group in self.open.values() for window in group for p in window]
        self.open, self.count = {}, 0
        self.levels[:] = 0
        left = sum(len(p[2]) for p in pieces)
        row, room = [], min(self.window, 1 << left.bit_length() - 1) if left else 0
        for doc, start, ids, total in pieces:
            while len(ids):
                cut = ids[:room]
                row.append((doc, start, cut, total))
                start, ids, room, left = start + len(cut), ids[len(cut) :], room - len(cut), left - len(cut)
                if not room:
                    yield from self._close(row)
                    row = []
                    if keep_rest and left < self.window:
                        room = self.window
                    else:
                        room = min(self.window, 1 << left.bit_length() - 1) if left else 0
        if row:
            fill = sum(len(p[2]) for p in row)
            self.open[fill], self.count = [row], 1
            self.levels[fill] = 1


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece: ``doc_id, start, length, token_ids, doc_tokens, sequence_id, offset``.

    ``token_ids`` holds unsigned 32-bit little-endian ids. A null or empty text is its end id alone.
    Repeated rows are packed each; other columns are ignored; an empty table gives an empty result.
    ``tokenizer_dir`` holds the vocabulary on every machine (default: environment variable
    TOKENIZER_DIR).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(folder)
        packer = None
        held: list[tuple] = []

        def rows() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), PIECES.types)], schema=PIECES)
            held.clear()
            return out

        for batch in batches:
            if packer is None and batch.num_rows:
                packer = WindowPacker(batch.column(2)[0].as_py() << 40, window)
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(encoder, text.as_py() or "")
                ids.append(END_ID)
                held.extend(packer.add(doc, np.array(ids, "<u4")))
                if len(held) >= 2000:
                    yield rows()
        if packer:
            held.extend(packer.finish())
        if held:
            yield rows()

    # The part's number travels with its rows: one task may pack several parts when the result is coalesced.
    parts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.spark_partition_id())
    return parts.mapInArrow(run, "doc_id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the packed token windows, piece by piece."""
    return pack_documents(docs)
