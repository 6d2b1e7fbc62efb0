"""Prepare a text corpus for training: each stage reads what the one before it kept.

Toxic documents go, one document of each near-duplicate class stays, documents that hold benchmark
items go, personal data is replaced by its kind, and what is left is packed into token windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalmerge.llm.decontamination import drop_leaks
from vitalmerge.llm.jaccard_join import keep_one_of_each_class
from vitalmerge.llm.packing import pack_stage
from vitalmerge.llm.personal_data import redact_stage
from vitalmerge.llm.toxicity import drop_toxic
from vitalmerge.sources.workspace import new_run_dir

STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_leaks),
    ("personal_data", redact_stage),
    ("packing", pack_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared work folder and read again."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
