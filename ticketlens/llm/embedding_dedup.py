"""Near-duplicate vectors by random hyperplanes, checked by their exact cosine.

The sides of a vector on random hyperplanes make up its bucket, in several
independent tables.  Vectors that share a bucket are compared in double
precision.  Equal vectors are compared once, through their first one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.tables import sorted_groups
from ticketlens.operators.components import connected_components
from ticketlens.sources.store import written

MIN_COSINE = 0.95
#: Chance that a pair just at the least cosine shares no bucket.
MISS = 1e-4
#: Vectors that a bucket should hold, and that one task compares at once; fuller buckets are split into blocks.
USUAL, BLOCK = 64, 2048


def plan_tables(rows: int, min_cosine: float, miss: float = MISS) -> tuple[int, int]:
    """Hyperplanes per table and number of tables, so that buckets stay small and few pairs are missed."""
    planes = min(60, max(1, math.ceil(math.log2(max(rows, 2) / USUAL))))
    together = (1 - math.acos(min_cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(miss) / math.log(1 - together)))


def _coded(vectors: DataFrame, planes: int, tables: int) -> DataFrame:
    """Add ``dim`` and ``codes``, the bucket of each vector in every table."""
    kind = vectors.schema["embedding"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.diff(batch.column(2).offsets.to_numpy())
            for dim in np.unique(size).tolist():  # vectors of other lengths are not compared
                own = batch.take(pa.array(np.flatnonzero(size == dim)))
                x = own.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
                normals = np.random.default_rng(dim).standard_normal((tables, dim, planes))
                codes = np.stack([(x @ normal > 0) @ (1 << np.arange(planes, dtype=np.int64)) for normal in normals], axis=1)
                ends = pa.array(np.arange(0, codes.size + 1, tables, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(np.full(len(x), dim, np.int32)), pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))],
                    ["id", "n", "embedding", "dim", "codes"])

    return vectors.select("id", "n", "embedding").mapInArrow(
        run, f"id long, n long, embedding {kind}, dim int, codes array<long>")


def _least_linked(ids: np.ndarray, near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least identifier that each vector reaches by the links in ``near``, which has a row for each of ``left``."""
    least, none = ids.copy(), np.iinfo(np.int64).max
    while True:
        before = least.copy()
        least[left] = np.minimum(least[left], np.where(near, least[right], none).min(axis=1))
        least[right] = np.minimum(least[right], np.where(near, least[left][:, None], none).min(axis=0))
        if (least == before).all():
            return least


def _linked(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector of a group, the vectors that it is linked with and the least one reached; between two blocks, only across.

    A link counts in the first table where both vectors share a bucket.
    """
    for group in sorted_groups(batches):
        side, table, ids, n = [group.column(c).to_numpy() for c in ("side", "table", "id", "n")]
        x = group.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        x /= np.abs(x).max(axis=1, keepdims=True)  # squares of the largest or least values would leave the range
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        across = side.any() and not side.all()
        left = np.flatnonzero(side == 0) if across else np.arange(len(ids))
        right = np.flatnonzero(side == 1) if across else left
        near = x[left] @ x[right].T >= min_cosine
        near &= ids[left][:, None] != ids[right]
        if not near.any():
            continue
        least = _least_linked(ids, near, left, right)
        codes = group.column("codes").flatten().to_numpy().reshape(len(ids), -1)
        for k in range(table[0]):
            near &= codes[left, k][:, None] != codes[right, k]
        links = np.zeros(len(ids), np.int64)
        links[left] = near @ n[right]
        if across:
            links[right] = n[left] @ near
        some = (links > 0) | (least != ids)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(least[some])], ["id", "links", "least"])


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return ``id``, ``links`` and ``least`` for the ``vectors`` (id, n, embedding) with a cosine of at least ``min_cosine``.

    A vector has several rows.  Its ``links`` add up to the sum of ``n`` over the
    vectors that it is linked with.  The pairs of ``id`` and ``least`` connect
    what links connect, without listing them all.
    """
    planes, tables = plan_tables(vectors.count(), min_cosine)
    rows = _coded(vectors, planes, tables).select("*", F.posexplode("codes").alias("table", "code"))
    place = ["table", "dim", "code"]
    full = (rows.groupBy(*place).count().where(F.col("count") > BLOCK)
            .select(*place, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    # A vector in block i of a full bucket meets every block j, in the group of blocks (min, max).
    i, j = F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int"), F.col("j")
    dealt = (rows.join(full, place, "left").withColumn("i", i)
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select(F.xxhash64(*place, F.least("i", j), F.greatest("i", j)).alias("group"), "id",
                     (F.col("i") > j).cast("int").alias("side"), "table", "n", "embedding", "codes"))
    return (dealt.repartition("group").sortWithinPartitions("group")
            .mapInArrow(lambda b: _linked(b, min_cosine), "id long, links long, least long"))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding",
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` counts the other vectors with a cosine of at least
    ``min_cosine``; ``component_id`` is the least key that links lead to, and
    ``kept`` marks the row that has it.  About one in ten thousand pairs just
    at the limit is missed, and closer ones more rarely; no pair below it is linked.

    Vectors that are null, empty or zero or hold a null, infinite or NaN value
    have no links, and vectors of different lengths none to each other.  Keys
    should be unique integers; rows without a key are left out.  Other columns
    are ignored.
    """
    x = F.col("embedding")
    sound = x.isNotNull() & F.exists(x, lambda v: v != 0) & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(embedding).alias("embedding"))
    rows = rows.withColumn("embedding", F.when(F.coalesce(sound, F.lit(False)), x))
    groups = written(rows.where("embedding IS NOT NULL").groupBy("embedding").agg(
        F.min("key").cast("long").alias("id"), F.count("*").alias("n")), "distinct-vectors")
    linked = written(linked_vectors(groups, min_cosine), "linked-vectors")
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(linked.select(F.col("id").alias("a"), F.col("least").alias("b")))
    found = (groups.join(links, "id", "left").join(joined, "id", "left")
             .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    return rows.join(found, "embedding", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", F.col("key").cast("long")).alias("component_id"),
    ).withColumn("kept", F.col(key) == F.col("component_id"))
