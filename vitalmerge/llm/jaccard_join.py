"""Near-duplicate documents by the Jaccard similarity of their word shingles, through a token-group matrix.

A document's set holds its distinct five-word shingles; two documents link when their sets share
at least 75 of 100 parts of their union. The join is exact:

1. Shingles are dealt out by hash in packed arrays, and each bucket keeps those that occur in two
   documents or more. A document with too few of these cannot link, which settles most of a corpus.
2. Equal sets are reduced to one representative.
3. Similar sets form groups (by their smallest mixed hash), and the token-group matrix says which
   shingles occur in which group. Sets that link share a shingle among their rarest quarter, so the
   matrix is needed for these only. A set opens a group only if it meets the group there and the
   group's sizes allow the similarity.
4. Large groups are first compared with one leader of each large group. The families found this way need
   not open their own part of a group, so a family of near copies costs a comparison each, not one with every other.
5. Opened parts are compared in cells of bounded size, in which both the members and the sets that open
   them are dealt out. What is already connected within a cell is not compared again. Components over the
   links give each document its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..sources.workspace import new_run_dir
from .words import EXCHANGE_SCHEMA, GOLDEN, as_batch, batch_number, bucket_count, bucket_rows, ngram_hashes, pack, unpack, word_hashes

SHINGLE_WORDS = 5
PERCENT = 75
CELL_MEMBERS = 256  # sets of a group that one cell holds
CELL_OPENERS = 4096  # sets that one cell compares with them
HASH_BYTES = 7  # of a shingle
ALONE = -1  # the family of sets that no leader is like


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct shingle hashes, sorted; a shorter text is one shingle, a text without words none."""
    words = word_hashes(text)
    if 0 < len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(words.tobytes(), seed=len(words)) >> 8], np.uint64)
    return np.unique(ngram_hashes(words, size) >> np.uint64(8))


def needed(n: np.ndarray | int, percent: int = PERCENT):
    """The least overlap with any set that a set of n shingles can link with."""
    return -(-percent * n // 100)


def _deal(buckets: int, size: int):
    """For each batch of documents its ids and set sizes, and a row for each bucket with documents (by number) and shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for k, batch in enumerate(batches):
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            sets = [shingle_set(x.as_py(), size) for x in batch.column(1)]
            if not sets:
                continue
            counts = np.array([len(x) for x in sets], np.int32)
            rows = [(-1 - k % buckets, pack(ids), pack(counts), b"")]
            for bucket, docs, n, items in bucket_rows(np.arange(len(ids), dtype=np.int32), counts, np.concatenate(sets), buckets):
                rows.append((bucket, pack(docs), pack(n), pack(items, HASH_BYTES)))
            columns = list(zip(*rows))
            yield as_batch(("bucket", "batch", "docs", "counts", "items"), [pa.array(columns[0], pa.int32()), [batch_number(k)] * len(rows), *(pa.array(c, pa.binary()) for c in columns[1:])])

    return run


SHARED = pa.schema([("batch", pa.int64()), ("docs", pa.binary()), ("counts", pa.binary()), ("items", pa.binary()), ("freq", pa.binary())])


def _shared_items(table: pa.Table) -> pa.Table:
    """Ids and sizes as they are; of a bucket's shingles, those of two documents or more with their frequency (up to 255)."""
    if table.column("bucket")[0].as_py() < 0:
        return table.select(["batch", "docs", "counts", "items"]).append_column("freq", pa.nulls(table.num_rows, pa.binary())).cast(SHARED)
    items = unpack(table.column("items").to_pylist(), np.uint64, HASH_BYTES)
    order = np.argsort(items, kind="stable")
    first = np.flatnonzero(np.diff(items[order], prepend=~items[order[:1]]))
    times = np.diff(first, append=len(items))
    freq = np.empty(len(items), np.uint8)
    freq[order] = np.repeat(np.minimum(times, 255), times)
    rows, at = [], 0
    for batch, docs, counts in zip(*(table.column(c).to_pylist() for c in ("batch", "docs", "counts"))):
        docs, counts = unpack([docs], np.int32), unpack([counts], np.int32)
        part = slice(at, at := at + int(counts.sum()))
        keep = freq[part] > 1
        left = np.bincount(np.repeat(np.arange(len(counts)), counts)[keep], minlength=len(counts)).astype(np.int32)
        if keep.any():
            rows.append((batch, pack(docs[left > 0]), pack(left[left > 0]), pack(items[part][keep], HASH_BYTES), freq[part][keep].tobytes()))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), SHARED.types)] if rows else [pa.array([], t) for t in SHARED.types], schema=SHARED)


SETS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("same", pa.binary()), ("grp", pa.int64()), ("items", pa.binary()), ("rare", pa.list_(pa.int64()))])


def _prepare(percent: int):
    """Each document with the size of its set; if it can link at all, also its group, its shared and its rarest shingles."""

    def run(table: pa.Table) -> pa.Table:
        sized = np.array([f is None for f in table.column("freq").to_pylist()])
        sizes, shared = (table.filter(pa.array(x)) for x in (sized, ~sized))
        ids, total = unpack(sizes.column("docs").to_pylist(), np.int64), unpack(sizes.column("counts").to_pylist(), np.int32)
        owner = np.repeat(*(unpack(shared.column(c).to_pylist(), np.int32) for c in ("docs", "counts")))
        order = np.argsort(owner, kind="stable")
        owner, all_items = owner[order], unpack(shared.column("items").to_pylist(), np.uint64, HASH_BYTES)[order]
        all_freq, numbers, out = unpack(shared.column("freq").to_pylist(), np.uint8)[order], np.arange(len(ids)), []
        for doc, n, start, end in zip(ids.tolist(), total.tolist(), np.searchsorted(owner, numbers), np.searchsorted(owner, numbers, "right")):
            items, freq = all_items[start:end], all_freq[start:end]
            if not n or len(items) < needed(n, percent):
                out.append((doc, n, None, None, None, None))
                continue
            # Shingles of one document only are the rarest, and cannot be shared.
            rare = items[np.lexsort((items, freq))][: max(0, n - needed(n, percent) + 1 - (n - len(items)))]
            items = np.sort(items)
            same = xxhash.xxh3_128_digest(items.tobytes()) if len(items) == n else None
            out.append((doc, n, same, int(np.min(items * GOLDEN).view(np.int64)), pack(items, HASH_BYTES), rare.view(np.int64).tolist()))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out), SETS.types)], schema=SETS)

    return run


def _compare(percent: int):
    """Compare the sets that open a cell with the cell's members; links that connect something new."""

    def run(table: pa.Table) -> pa.Table:
        rows, sizes = table.column("row").to_numpy(), table.column("n").to_numpy()
        sets = [unpack([x], np.uint64, HASH_BYTES) for x in table.column("items").to_pylist()]
        member, opens = (np.array(table.column(c).to_pylist(), bool) for c in ("member", "opens"))
        members, root, links = np.flatnonzero(member), list(range(len(rows))), []

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for q in np.flatnonzero(opens).tolist():
            items, n = sets[q], int(sizes[q])
            near = np.minimum(sizes[members], n) * 100 >= percent * np.maximum(sizes[members], n)
            for k in members[near].tolist():
                if find(q) == find(k):
                    continue
                at = np.searchsorted(items, sets[k])
                both = int(np.count_nonzero(items[np.minimum(at, len(items) - 1)] == sets[k]))
                if 100 * both >= percent * (int(sizes[k]) + n - both):
                    root[find(q)] = find(k)
                    links.append((rows[q], rows[k]))
        return pa.table({"left": pa.array([x[0] for x in links], pa.int64()), "right": pa.array([x[1] for x in links], pa.int64())})

    return run


PART = ["grp", "family"]
CELL = [*PART, "block", "turn"]


def _dealt(column: str) -> Column:
    return F.pmod(F.xxhash64("row"), F.col(column))


def _links(members: DataFrame, openings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets that open parts of groups (``row``, part) and the members of these parts."""
    counts = members.groupBy(*PART).agg(F.ceil(F.count("*") / CELL_MEMBERS).alias("blocks"))
    cells = counts.join(openings.groupBy(*PART).agg(F.ceil(F.count("*") / CELL_OPENERS).alias("turns")), PART)
    upto = lambda column: F.explode(F.sequence(F.lit(0).cast("long"), F.col(column) - 1))
    held = members.join(cells, PART).select("row", *PART, _dealt("blocks").alias("block"), upto("turns").alias("turn"), F.lit(True).alias("member"), F.lit(False).alias("opens"))
    opened = openings.join(cells, PART).select("row", *PART, upto("blocks").alias("block"), _dealt("turns").alias("turn"), F.lit(False).alias("member"), F.lit(True).alias("opens"))
    # A set that opens its own cell is sent there once; a set alone in a cell is not sent.
    visits = held.union(opened).groupBy("row", *CELL).agg(F.max("member").alias("member"), F.max("opens").alias("opens"))
    shared = visits.groupBy(*CELL).agg(F.count("*").alias("sets")).where("sets > 1").drop("sets")
    full = visits.join(shared, CELL).join(sets.select("row", "n", "items"), "row")
    return full.groupBy(*CELL).applyInArrow(_compare(percent), "left long, right long").checkpoint()


def _families(links: DataFrame) -> DataFrame:
    """``row, family`` of all sets that have a link."""
    return component_labels(links.union(links.select("right", "right"))).toDF("row", "family")


def duplicate_classes(docs: DataFrame, percent: int = PERCENT, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    ``component_id`` is the smallest doc_id that links reach. Null and blank texts have no shingles
    and link with nothing; an empty table gives an empty result; other columns are ignored. Repeated rows
    come back as often as given. Documents without a ``doc_id`` are counted but link with nothing, and their
    ``component_id`` is null.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    unnamed, docs = docs.where("doc_id is null"), docs.where("doc_id is not null")
    (
        docs.mapInArrow(_deal(bucket_count(docs), size), EXCHANGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_shared_items, "batch long, docs binary, counts binary, items binary, freq binary")
        .groupBy("batch")
        .applyInArrow(_prepare(percent), "doc_id long, n long, same binary, grp long, items binary, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id())
        .write.parquet(f"{folder}/sets")
    )
    sets = spark.read.parquet(f"{folder}/sets")
    able = sets.where("grp is not null").withColumn("key", F.coalesce("same", F.encode(F.col("row").cast("string"), "utf-8")))
    copies = able.groupBy("key").agg(F.min("row").alias("keeper"), F.min("doc_id").alias("least_id"))
    members = able.select("row", "n", "grp", "rare").join(copies.select(F.col("keeper").alias("row")), "row")

    matrix = members.select("grp", F.explode("rare").alias("token")).distinct()
    met = members.select("row", "n", F.explode("rare").alias("token")).join(matrix, "token").select("row", "n", "grp").distinct().checkpoint()
    members = members.select("row", "n", "grp").checkpoint()
    wide = members.groupBy("grp").agg(F.count("*").alias("sets"), F.min("row").alias("leader")).where(F.col("sets") > CELL_MEMBERS)
    links, family = None, F.lit(ALONE).cast("long").alias("family")
    homes, guests = members.select("*", family), met.withColumn("own", family)
    if not wide.isEmpty():
        led = met.join(wide.select(F.col("leader").alias("row")), "row", "left_semi").join(wide.select("grp"), "grp", "left_semi")
        links = _links(homes.join(wide.select("grp"), "grp", "left_semi"), led.select("row", "grp", family), sets, percent)
        families = _families(links)
        known = F.coalesce("family", F.lit(ALONE))
        homes = members.join(families, "row", "left").withColumn("family", known)
        guests = met.join(families, "row", "left").select("row", "n", "grp", known.alias("own"))
    parts = homes.groupBy(*PART).agg(F.min("n").alias("least"), F.max("n").alias("most"))
    possible = (F.col("most") * 100 >= F.col("n") * percent) & (F.col("n") * 100 >= F.col("least") * percent)
    elsewhere = (F.col("own") == ALONE) | (F.col("own") != F.col("family"))
    found = _links(homes, guests.join(parts, "grp").where(possible & elsewhere).select("row", *PART), sets, percent)
    labels = _families(found.union(links) if links else found).withColumnRenamed("row", "keeper")

    linked = copies.join(labels, "keeper", "left").withColumn("family", F.coalesce("family", "keeper"))
    smallest = linked.groupBy("family").agg(F.min("least_id").alias("component_id"))
    classes = able.select("row", "key").join(linked.join(smallest, "family").select("key", "component_id"), "key").select("row", "component_id")
    named = sets.select("row", "doc_id", F.col("n").alias("n_shingles")).join(classes, "row", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return named.union(unnamed.mapInArrow(_count_shingles(size), "doc_id long, n_shingles long, component_id long"))


def _count_shingles(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.array([len(shingle_set(x.as_py(), size)) for x in batch.column(1)], pa.int64())
            yield as_batch(("doc_id", "n_shingles", "component_id"), (batch.column(0), counts, batch.column(0)))

    return run


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pipeline stage: the document with the smallest id of each near-duplicate class stays, and all without an id.

    Of rows that repeat an id one stays.
    """
    keepers = duplicate_classes(docs).where("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("rows")).checkpoint()
    repeated = keepers.where("rows > 1")
    kept = docs.join(keepers.where("rows = 1"), "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))
    if repeated.isEmpty():
        return kept
    return kept.union(docs.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"]))
