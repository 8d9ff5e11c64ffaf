"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.frequent import join_values
from ticketlens.sources.store import written


def _to_least(edges: DataFrame, keep: str, many: int | None) -> DataFrame:
    """Link the neighbours of each vertex ``a`` that fulfil ``keep`` to the least of its neighbourhood.

    Vertices may have more than ``many`` neighbours, unless it is None.
    """
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"), F.count("*").alias("n"))
    if many is None:
        joined = edges.join(least, "a")
    else:
        least = written(least, "least")
        joined = join_values(edges, least, "a", "n", many)
    return joined.where(keep).select(F.col("b").alias("a"), F.col("m").alias("b")).union(
        least.where("m < a").select("a", F.col("m").alias("b"))).where("a <> b").distinct()


def connected_components(links: DataFrame, many: int | None = None) -> DataFrame:
    """Return ``id`` and ``component``, the smallest id reachable, for every id that has a link.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered; order, repeats and loops
    don't matter, and rows with a null are left out.  Each round links the
    neighbours of a vertex to the least one among them, first the larger and
    then the smaller neighbours, until every component is a star.  The number
    of rounds grows with the logarithm of the longest path.  A vertex with many
    neighbours is aggregated before the shuffle, and its join can be split.  With
    ``many``, vertices with more neighbours than that are joined without a shuffle.
    """
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = written(ordered, "links"), None
    while True:
        count, total = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == before or not count:
            break
        before = count, total
        frequent = many if many is not None and count > many else None
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = written(_to_least(both, "b > a", frequent), "links")
        edges = written(_to_least(large, "b <> m", frequent), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
