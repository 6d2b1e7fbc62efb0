"""Metric queries over a fact table: named measures, named metrics, dimensions and time grain.

A metric query is a single ``groupBy().agg()``: every metric asked for is computed in the same
aggregation, so Spark runs one partial (map-side) aggregate, one shuffle of partial results and
one final aggregate, whatever the number of metrics. A metric's own filter (such as
``data_completeness_pct >= 90``) applies inside its aggregate only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import period_start


@dataclass(frozen=True)
class Metric:
    name: str
    build: Callable[[], Column]


def row_count() -> Column:
    """Counts fact rows; an empty group counts 0, never NULL."""
    return F.count(F.lit(1))


def mean_of(column: str) -> Callable[[], Column]:
    """Mean ignoring NULLs (NULL when nothing is left)."""
    return lambda: F.avg(F.col(column))


def rows_where(condition: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(condition())


def define_metrics(definitions: Mapping[str, Callable[[], Column]]) -> dict[str, Metric]:
    return {name: Metric(name, build) for name, build in definitions.items()}


def query_metrics(
    fact: DataFrame,
    metrics: Sequence[Metric],
    by: Sequence[Column | str] = (),
    time_column: str | None = None,
    grain: str | None = None,
    time_alias: str = "period_start",
) -> DataFrame:
    """Aggregate ``metrics`` over ``fact`` grouped by ``by`` and, optionally, a time grain."""
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    if grain is not None:
        keys.append(period_start(F.col(time_column), grain).alias(time_alias))
    return fact.groupBy(*keys).agg(*[m.build().alias(m.name) for m in metrics])
