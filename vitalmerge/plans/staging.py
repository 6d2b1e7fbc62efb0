"""Staging: type the raw tables, rename the feed's columns and add deterministic row keys.

Staging is lazy (a view): later jobs read the same plan, and Catalyst prunes columns and pushes
filters through it down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import lenient_double, surrogate_key
from ..sources import read_hospitals, read_quality_metrics, read_safety_grades
from . import model


def staged_hospitals(raw: DataFrame) -> DataFrame:
    """Hospital master with every column typed and ``_surrogate_key`` of
    (hospital_id, cms_provider_id, created_at). One row per input row."""
    typed = raw.select(
        *[F.col(c).cast("string").alias(c) for c in
          ["hospital_id", "cms_provider_id", "hospital_name", "npi_number", "country_code", "state_code", "city", "hospital_type", "teaching_status"]],
        F.col("bed_count").cast("bigint").alias("bed_count"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("updated_at").cast("timestamp_ntz").alias("updated_at"),
    )
    return typed.select(surrogate_key(typed, *model.HOSPITAL_KEY).alias("_surrogate_key"), *typed.columns)


def staged_quality_metrics(raw: DataFrame) -> DataFrame:
    """First-party metrics typed, with ``_surrogate_key`` of (metric_id, hospital_id, created_at)."""
    typed = raw.select(
        *[F.col(c).cast("string").alias(c) for c in
          ["metric_id", "hospital_id", "metric_source", "metric_category", "metric_name", "data_quality_flag"]],
        F.col("metric_value").cast("double").alias("metric_value"),
        *[F.col(c).cast("timestamp_ntz").alias(c) for c in ["created_at", "measurement_period_start", "measurement_period_end"]],
    )
    return typed.select(surrogate_key(typed, *model.METRIC_KEY).alias("_surrogate_key"), *typed.columns)


def staged_safety_grades(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Vendor deliveries renamed and typed, with the feed's ``_surrogate_key``.

    ``cms_provider_number`` becomes ``cms_provider_id``, ``state`` ``state_code``, ``loaded_at``
    ``created_at`` and ``grade_date`` ``measurement_period_start``. ``safety_grade`` is read
    leniently: trimmed text that is a decimal number, else NULL. Republications of a record share
    its key (facility, provider id, period). ``keep`` columns are passed through at the end.
    """
    keep = list(keep or [])
    typed = raw.select(
        F.col("facility_id").cast("string").alias("facility_id"),
        F.col("cms_provider_number").cast("string").alias("cms_provider_id"),
        F.col("facility_name").cast("string").alias("facility_name"),
        F.col("address_line_1").cast("string").alias("address_line_1"),
        F.col("state").cast("string").alias("state_code"),
        F.col("city").cast("string").alias("city"),
        F.col("zip_code").cast("string").alias("zip_code"),
        lenient_double(F.col("safety_grade").cast("string")).alias("safety_grade"),
        *[F.col(m).cast("double").alias(m) for m in model.MEASURES[1:]],
        F.col("loaded_at").cast("timestamp_ntz").alias("created_at"),
        F.col("grade_date").cast("timestamp_ntz").alias("measurement_period_start"),
        *keep,
    )
    return typed.select(surrogate_key(typed, *model.FEED_KEY).alias("_surrogate_key"), *typed.columns)


def stage_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged hospital master, published as the view ``stg_hospitals``."""
    df = staged_hospitals(read_hospitals(spark, data_dir))
    df.createOrReplaceTempView("stg_hospitals")
    return df


def stage_safety_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged vendor feed, published as the view ``stg_safety_grades``."""
    df = staged_safety_grades(read_safety_grades(spark, data_dir))
    df.createOrReplaceTempView("stg_safety_grades")
    return df


def stage_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged first-party metrics, published as the view ``stg_quality_metrics``."""
    df = staged_quality_metrics(read_quality_metrics(spark, data_dir))
    df.createOrReplaceTempView("stg_quality_metrics")
    return df
