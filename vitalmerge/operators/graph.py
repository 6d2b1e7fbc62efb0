"""Connected components of a bipartite link graph, as iterated Spark joins.

Nodes are grouped under the smallest label of their component. Each round, every node takes the
smallest label among itself and its neighbours and then the label which that label itself carries
by now, so a long chain halves in every round instead of moving one step. A round is a few
aggregations with a partial (map-side) ``min``, so a node with a great many edges is reduced
before its rows are shuffled. Lineage is cut every round with a reliable checkpoint in the
session's shared checkpoint folder, so a lost executor recomputes at most one round. The loop ends
when a round changes no label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import shared_dir


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every left node of a bipartite graph with the smallest left node of its component.

    ``edges`` has columns ``left`` and ``right`` (never NULL; right nodes named by the caller so
    that kinds do not collide). Returns ``left, label``.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("left", "right").distinct().checkpoint()
    labels = edges.select("left").distinct().withColumn("label", F.col("left")).checkpoint()
    while True:
        right_labels = edges.join(labels, "left").groupBy("right").agg(F.min("label").alias("label"))
        proposed = edges.join(right_labels, "right").groupBy("left").agg(F.min("label").alias("proposed"))
        # The old label's own node learns the new one too, so whole groups move together.
        hooked = (
            labels.join(proposed, "left")
            .select(F.explode(F.array("left", "label")).alias("left"), "proposed")
            .groupBy("left")
            .agg(F.min("proposed").alias("label"))
            .checkpoint()
        )
        own = hooked.select(F.col("left").alias("label"), F.col("label").alias("jumped"))
        updated = (
            labels.withColumnRenamed("label", "old")
            .join(hooked, "left")
            .join(own, "label", "left")
            .select("left", F.least("label", "jumped").alias("label"), "old")
            .checkpoint()
        )
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        labels = updated.drop("old")
        if changed == 0:
            return labels
