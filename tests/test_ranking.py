import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from ticketlens.operators.ranking import rank_within


def test_rank_within_equals_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # one group holds about a third of the rows
    rows = [("hot" if rnd.random() < 0.35 else f"g{rnd.randrange(40)}", rnd.randrange(50), i) for i in range(3000)]
    rows += [(None, 1, 99999)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.desc("v"), F.asc("id")]
    got = rank_within(df, ["g"], order, num_partitions=7)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_global_rank(spark):
    df = spark.createDataFrame([(i % 13, i) for i in range(500)], "v int, id int")
    got = rank_within(df, [], [F.asc("v"), F.asc("id")], num_partitions=5)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy("v", "id")))
    assert sorted(got.collect()) == sorted(want.collect())
