"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is connected to) for every node with a smaller neighbour.

    ``edges`` has columns ``a`` and ``b``; direction, repeats, self-links and nulls don't matter.
    Each round first links all larger neighbours of a node to its smallest one, then the node
    and its smaller neighbours to it, until only stars are left. The number of rounds grows
    with the logarithm of the component size. Neighbour lists are never gathered: a node's
    smallest neighbour is an aggregate, joined back to its links.
    """
    links = checkpoint(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(links)
    for _ in range(max_rounds):
        if not state[0]:
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Links (b < a) seen from both ends: those from a smaller node to its larger neighbours.
        stars = links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(least, "a").select(
            F.col("b").alias("a"), F.col("m").alias("b")
        )
        stars = checkpoint(stars.distinct())
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        small = stars.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = checkpoint(small.where("a <> b").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first())
