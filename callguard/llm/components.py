"""Connected components of a graph given as a table of links, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callguard.llm.batches import saved


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node id it can reach; one row per linked node.

    Each round hooks every node to its smallest neighbour, follows the hooks to their ends,
    and contracts the links to links between those ends. Every group of linked nodes loses
    at least half of its ends per round, so the number of rounds grows with the logarithm of
    the longest chain. Neighbour minima are combined before the shuffle and the links are a
    written table on the long side of each join, so a node with very many links is split.
    Repeated links, links of a node to itself and null ends do no harm; no links, no rows.
    """
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = saved(_ordered(ends.select(F.col(a).alias("lo"), F.col(b).alias("hi"))), "links")
    nodes = edges.select(F.explode(F.array("lo", "hi")).alias("node")).distinct()
    labels = nodes.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        hooks = _followed(saved(edges.groupBy("hi").agg(F.min("lo").alias("end")), "hooks"))
        labels = saved(_moved(labels, "component", hooks), "components")
        edges = saved(_ordered(_moved(_moved(edges, "lo", hooks), "hi", hooks)), "links")
    return labels


def _ordered(edges: DataFrame) -> DataFrame:
    """Distinct links with the smaller end first, without links of a node to itself."""
    lo, hi = F.least("lo", "hi"), F.greatest("lo", "hi")
    return edges.select(lo.alias("lo"), hi.alias("hi")).where("lo < hi").distinct()


def _moved(df: DataFrame, column: str, hooks: DataFrame) -> DataFrame:
    """``df`` with each value of ``column`` that has a hook replaced by the hook's end."""
    hook = hooks.select(F.col("hi").alias("_from"), F.col("end").alias("_to"))
    joined = df.join(hook, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).select(df.columns)


def _followed(hooks: DataFrame) -> DataFrame:
    """Hooks that end where no further hook starts; each step doubles the length followed."""
    while True:
        onward = hooks.select(F.col("hi").alias("_via"), F.col("end").alias("_next"))
        longer = hooks.join(onward, F.col("end") == F.col("_via"), "left")
        if longer.where("_next is not null").isEmpty():
            return hooks
        hooks = saved(longer.select("hi", F.coalesce("_next", "end").alias("end")), "hooks")
