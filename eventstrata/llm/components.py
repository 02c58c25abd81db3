"""Connected components of a link table by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventstrata.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (a, b); the component is its smallest id.

    In each round every node joins its smallest neighbour if that is smaller than itself, and links between
    nodes become links between what they joined. Links inside a component vanish, so the table shrinks until
    none are left. Only links and labels are shuffled; nothing is gathered by component.
    """
    links = checkpointed(links.filter("a <> b").distinct())
    labels = None
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = checkpointed(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")))
        if labels is None:
            labels = joined.select(F.col("a").alias("id"), F.col("to").alias("component"))
        else:
            moved = joined.select(F.col("a").alias("component"), "to")
            labels = labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component"))
        labels = checkpointed(labels)
        first, second = joined.select("a", F.col("to").alias("new_a")), joined.select(F.col("a").alias("b"), F.col("to").alias("new_b"))
        links = links.join(first, "a").join(second, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = checkpointed(links.filter("a <> b").distinct())
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
