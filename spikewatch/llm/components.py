"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.sources.storage import stored



def _state(links: DataFrame) -> tuple[int, int]:
    """Row count and order-free checksum, to see whether a round changed anything."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def _link_larger(links: DataFrame) -> DataFrame:
    """Every node passes its smallest neighbour (or itself) on to its larger neighbours."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Every node joins itself and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (two long columns ``a``, ``b``).

    ``root`` is the smallest node reachable. Alternates the two star steps until the links
    stand still, which takes a number of rounds logarithmic in the longest chain. Each round
    is stored, nothing is held by Spark's driver but a count and a checksum, and hubs are
    pre-aggregated. Null links are ignored; an empty table gives no rows.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = _state(links)
    while before[0]:
        links = stored(_link_smaller(_link_larger(links)), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
