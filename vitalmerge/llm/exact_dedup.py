"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 digest of each text kept so far. A
delivery is reduced to its distinct digests, these are joined with the index by a sort-merge anti
join, and only the digests that are new are appended. The index is never shuffled: its buckets are the
join's partitions. Each delivery has a partition of its own, so a delivery that is
loaded again after a stop replaces what it had appended.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import new_run_dir, path_exists

DIGESTS_PER_BUCKET = 4_000_000
FREQUENT_SHARE = 1000  # a text is frequent if it makes up more than one row in so many; fewer texts than that can be


def text_digest(text: str = "text"):
    """SHA-256 of a text whose runs of ASCII white space count as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def open_index(spark: SparkSession, name: str, path: str, rows: int) -> str:
    """Register the index stored at ``path``, or a new one laid out for ``rows`` texts, as table ``name``."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name) or "'" in path:
        raise ValueError(f"not a plain table name and path: {name!r}, {path!r}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, delivery STRING) USING parquet PARTITIONED BY (delivery) "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {max(8, -(-rows // DIGESTS_PER_BUCKET))} BUCKETS LOCATION '{path}'"
    )
    if path_exists(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {name}")
    return name


def deduplicate(docs: DataFrame, index: str, delivery: str) -> DataFrame:
    """Add a delivery of documents (``doc_id``, ``text``) to the index; says of every row whether it stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Of equal texts the row with the smallest
    doc_id stays, unless the index has the text from another delivery: then none does, and ``keep_id`` is
    the document kept then. ``group_size`` counts the rows of this delivery. Null texts count as empty.
    Exactly one of fully repeated rows stays; rows without an id come last and have a null ``keep_id`` if
    no equal text has an id. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "digests")
    digests = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text_digest().alias("digest"))
    digests.write.parquet(f"{folder}/rows")  # numbers of rows hold only once they are written
    rows = spark.read.parquet(f"{folder}/rows")

    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("copies")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    earlier = spark.table(index).where(F.col("delivery") != delivery)
    fresh = texts.join(earlier.hint("merge"), "digest", "left_anti")
    fresh.select("digest", F.col("first.doc_id").alias("keep_id")).write.parquet(f"{folder}/fresh")
    _replace_delivery(spark.read.parquet(f"{folder}/fresh"), index, delivery)

    known = earlier.select("digest", F.col("keep_id").alias("earlier_id"), F.lit(True).alias("known"))
    fates = texts.join(known.hint("merge"), "digest", "left").select(
        "digest", "copies", F.when(F.col("known"), F.col("earlier_id")).otherwise(F.col("first.doc_id")).alias("keep_id"), F.when(F.col("known").isNull(), F.col("first.row")).alias("kept_row")
    )
    # Rows of frequent texts would all meet in one task; these few texts are sent to the rows instead.
    frequent = F.col("copies") * FREQUENT_SHARE > rows.count()
    hot = F.broadcast(fates.where(frequent))
    parts = [rows.join(hot, "digest"), rows.join(hot.select("digest"), "digest", "left_anti").join(fates.where(~frequent), "digest")]
    return parts[0].unionByName(parts[1]).select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), F.coalesce(F.col("row") == F.col("kept_row"), F.lit(False)).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def _replace_delivery(fresh: DataFrame, index: str, delivery: str) -> None:
    spark = fresh.sparkSession
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    # One task for each bucket, so that a delivery adds one sorted file to it.
    fresh.repartition(buckets, "digest").createOrReplaceTempView(f"{index}_fresh")
    spark.sql(f"INSERT OVERWRITE TABLE {index} PARTITION (delivery = :delivery) SELECT digest, keep_id FROM {index}_fresh", {"delivery": delivery})


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat another one's text: the whole table as the first delivery to a new index."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "digest_index")
    index = open_index(spark, f"digests_{folder[-32:]}", folder, docs.count())
    return deduplicate(docs, index, "documents")
