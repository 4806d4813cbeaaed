from pyspark.sql import Window
from pyspark.sql import functions as F

from burdenmart.operators.keys import surrogate_keys


def test_distributed_keys_equal_window_keys(spark):
    # Made-up members with NULLs and repeated leading values.
    rows = [(y, m, None if (y + m) % 7 == 0 else f"x{m % 3}") for y in range(1990, 2030)
            for m in range(0, 14)]
    df = spark.createDataFrame(rows, "y int, m int, t string").repartition(7)
    a = surrogate_keys(df, "k", ["y", "m", "t"]).collect()
    order = Window.orderBy("y", "m", F.col("t").asc_nulls_last())
    b = df.select(F.row_number().over(order).cast("long").alias("k"), "*").collect()
    assert sorted(a) == sorted(b)
    assert sorted(r.k for r in a) == list(range(1, len(rows) + 1))


def test_keys_unchanged_by_repartitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v"))
    one = {r.v: r.k for r in surrogate_keys(df.repartition(1), "k", ["v"]).collect()}
    many = {r.v: r.k for r in surrogate_keys(df.repartition(13), "k", ["v"]).collect()}
    assert one == many and one[0] == 1 and one[499] == 500
