"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlake.session import checkpoint_root


def cut(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut, so that
    later steps read it back even after executors are lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """One star step: every node's neighbours are linked to the least of its
    neighbourhood. ``larger`` moves the neighbours above the node, otherwise the rest."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
    moved = both.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = (moved.select(F.col("b").alias("a"), F.col("root").alias("b"))
                 .union(least.select("a", F.col("root").alias("b"))))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)`` but the roots themselves, where
    root is the smallest node that can be reached. Work and rows stay in proportion to
    the links; the number of rounds grows with the logarithm of the longest chain."""
    state = None
    links = cut(links.select("a", "b").where("a <> b").distinct())
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        state = seen
        links = cut(_contract(_contract(links, larger=True), larger=False))
