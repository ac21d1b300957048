"""Connected components of a link table, without bringing links or labels to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacekeep.sources.io import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked item with the smallest item it can reach.

    ``links`` has two long columns ``a`` and ``b``; nulls and loops are ignored and a link may
    be repeated.  Returns ``item`` and ``component`` for every item that has a link.

    Each round hangs every neighbour of an item under the item's smallest neighbour (first the
    larger ones, then the smaller ones), until each component is a star around its smallest
    item.  The number of rounds grows with the logarithm of the longest path.
    """
    links = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while before != (state := _fingerprint(links)):
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = links.distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        links = links.join(lowest, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link")
        )
        links = materialize(links.select("link.a", "link.b").where("a != b").distinct(), "links")
    return (
        links.select(F.col("a").alias("item"), F.col("b").alias("component"))
        .union(links.select("b", "b"))
        .distinct()
    )


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
