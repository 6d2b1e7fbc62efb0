"""Table sinks: full rebuilds, month-partition replacement and appends, all on Parquet."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import shared_dir


def write_table(df: DataFrame, path: str) -> None:
    """Rebuild a table in full."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a table (history tables are append-only)."""
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def register_partitioned_table(df: DataFrame, name: str, path: str, column: str) -> str:
    """Register (once) an external Parquet table at ``path`` partitioned by ``column``."""
    spark = df.sparkSession
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", name):
        raise ValueError(f"not a plain table name: {name!r}")
    if not spark.catalog.tableExists(name):
        df.limit(0).write.format("parquet").partitionBy(column).option("path", path).saveAsTable(name)
    return name


def replace_partitions(df: DataFrame, table: str, column: str, values: Iterable) -> None:
    """Replace whole partitions ``column=value`` of a registered partitioned table.

    Every partition named in ``values`` ends up holding exactly the rows of ``df`` for it, and a
    named partition with no rows ends up empty; partitions not named are left untouched. Rows of
    ``df`` outside ``values`` are not written. Dynamic partition overwrite alone leaves a
    partition untouched when its new result is empty, so such partitions are cleared with a
    static ``INSERT OVERWRITE ... PARTITION`` of an empty result.
    """
    values = list(values)
    spark = df.sparkSession
    columns = spark.table(table).columns
    shared_dir(spark)
    # Computed once into the shared checkpoint folder: the insert and the list of months that
    # now have rows both read it, and a lost executor does not recompute the upstream job.
    wanted = df.where(F.col(column).isin(values)).select(*columns).checkpoint()
    # The mode is a setting of the session running the write (``df``'s own session, which inside
    # a streaming batch is not the caller's), restored afterwards.
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key, "static")
    try:
        spark.conf.set(key, "dynamic")
        wanted.write.insertInto(table, overwrite=True)
        present = {r[0] for r in wanted.select(column).distinct().collect()}
        missing = [v for v in values if v not in present]
        if missing:
            spark.conf.set(key, "static")
            empty_view = f"{table}__empty"
            wanted.limit(0).drop(column).createOrReplaceTempView(empty_view)
            for value in missing:
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({column} = '{value}') SELECT * FROM {empty_view}")
    finally:
        spark.conf.set(key, previous)
