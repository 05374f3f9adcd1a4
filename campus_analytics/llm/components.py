"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campus_analytics.llm.tables import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """Rows (doc_id, component) for the ends of all links (a, b).

    ``component`` is the smallest id of the component. In each round every node
    takes the smallest label among its neighbours and then that label's own
    label, so labels travel ever further. Labels are written to ``folder`` after
    each round. Nothing is gathered per component, whatever its size.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = stored(both.where("a <> b"), f"{folder}/links")
    labels = stored(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("a")).alias("component")),
                    f"{folder}/round-0")
    step = 0
    while True:
        step += 1
        heard = (both.join(labels.withColumnRenamed("doc_id", "b"), "b")
                 .groupBy(F.col("a").alias("doc_id")).agg(F.min("component").alias("heard")))
        nearer = labels.join(heard, "doc_id").select(
            "doc_id", "component", F.least("component", "heard").alias("nearer"))
        onward = labels.select(F.col("doc_id").alias("nearer"), F.col("component").alias("onward"))
        moved = stored(nearer.join(onward, "nearer").select(
            "doc_id", F.least("nearer", "onward").alias("component"),
            (F.least("nearer", "onward") < F.col("component")).alias("moved")), f"{folder}/round-{step}")
        labels = moved.select("doc_id", "component")
        if moved.where("moved").isEmpty():
            return labels
