"""Batch and stream readers for the raw source tables.

A data folder holds one Parquet dataset per source, named ``<table>.parquet``. Every read
declares its schema (see :mod:`vitalmerge.sources.schemas`), so column pruning and filter
pushdown reach the Parquet scan and no schema inference pass is run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source table with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "hospitals")


def read_safety_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "hospital_safety_grades")


def read_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "hospital_quality_metrics")


def read_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "load_runs")


def stream_source(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a source as a stream of appended Parquet files, with its declared schema.

    ``path`` is a folder (or glob) that new files of the table land in.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
