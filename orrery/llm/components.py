"""Connected components of a graph whose links never meet in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orrery.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component_id) of every id in ``links`` (columns a, b): the smallest id it reaches.

    Alternates two steps until nothing changes: each id's larger neighbours
    move to its smallest neighbour, then its smaller ones do.  Every step
    keeps the number of links or lowers it, and the number of rounds grows
    with the logarithm of the longest path.  Steps are written as tables, so a
    lost executor costs one step.  Links of an id to itself are left out.
    """

    def fingerprint(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = fingerprint(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "links-least")
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        links = materialize(links, "links-large")
        least = materialize(links.groupBy("a").agg(F.min("b").alias("m")), "links-least")
        rest = links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = materialize(rest.union(least.select("a", "m")).distinct(), "links-small")
        now = fingerprint(links)
        if now == seen:
            roots = links.select("b").distinct()
            return links.union(roots.select("b", "b")).toDF("id", "component_id")
        seen = now
