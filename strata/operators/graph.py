"""Connected components of a graph held in a DataFrame.

Links are rewritten towards the least id of each neighbourhood until every
component is a star around its least id.  One round does two rewrites: ids
greater than ``u`` among the neighbours of ``u`` are linked to the least of
them all, then the lesser neighbours of ``u`` are.  The number of links never
grows, and long chains shorten by a constant factor each round, so the rounds
grow with the logarithm of the longest chain whatever the order of its ids.
Minima combine map-side, so an id or key shared by a huge number of others
never gathers them in one task; each round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.workdir import shared_dir


def _link_greater(links: DataFrame) -> DataFrame:
    both = links.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
        links.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    )
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("hi"), F.col("m").alias("lo"))


def _link_lesser(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    moved = links.join(least, "hi").where(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return moved.unionAll(least.select("hi", F.col("m").alias("lo")))


def linked_components(links: DataFrame) -> DataFrame:
    """Undirected links (a, b) to (id, component) for every id that is linked to
    a lesser one; component is the least id reachable from it."""
    shared_dir(links.sparkSession)
    stars = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).distinct().checkpoint(eager=True)
    seen = None
    while True:
        now = tuple(stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())
        if now == seen or not now[0]:
            return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
        seen = now
        stars = _link_lesser(_link_greater(stars).distinct()).distinct().checkpoint(eager=True)


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (id, key) to (id, component): ids that share a key, directly or
    through others, get the least id among them."""
    edges = edges.select("id", "key").distinct()
    centres = edges.groupBy("key").agg(F.min("id").alias("centre"))
    stars = linked_components(edges.join(centres, "key").select(F.col("id").alias("a"), F.col("centre").alias("b")))
    return edges.select("id").distinct().join(stars, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
