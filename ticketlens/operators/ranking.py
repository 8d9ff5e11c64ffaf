"""Row numbers within groups that may be very large.

``row_number().over(Window.partitionBy(tenant))`` sends a whole tenant to one
task; when one tenant holds a third of the rows that task is the job.  Here
the rows are range-partitioned on (group, order) keys instead, so a large
group spreads over many tasks.  Each task numbers its rows locally, a small
table of per-task counts gives each (task, group) its offset, and one join
turns local numbers into group-wide ones.

Spark draws the range limits from a sample, anew each time the rows are
evaluated.  The dealt rows are therefore written once, and both the counts and
the join read what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.sources.store import written

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_within(df: DataFrame, partition_cols: list[str], order_cols: list[Column],
                name: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = row_number() over (partition_cols ordered by order_cols), from 1.

    ``order_cols`` should make the order total; ties get distinct numbers in an
    unspecified order.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.asc_nulls_last(c) for c in partition_cols] + list(order_cols)
    cols = df.columns
    mid = F.monotonically_increasing_id()
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .select(*cols, F.spark_partition_id().alias("_pid"), mid.alias("_mid"))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)))
    tagged = written(tagged, "ranked")
    counts = (tagged.groupBy("_pid", *partition_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    w = Window.partitionBy(*partition_cols).orderBy("_pid") if partition_cols else Window.orderBy("_pid")
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n"))
    o = offsets.alias("o")
    t = tagged.alias("t")
    cond = [F.col("t._pid") == F.col("o._pid")] + [F.col(f"t.{c}").eqNullSafe(F.col(f"o.{c}"))
                                                   for c in partition_cols]
    joined = t.join(o, reduce(lambda a, b: a & b, cond), "inner")
    rank = (F.col("o._offset") + F.col("t._local") - F.col("o._first") + 1).cast("int")
    return joined.select(*[F.col(f"t.{c}") for c in cols], rank.alias(name))
