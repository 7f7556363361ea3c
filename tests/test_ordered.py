"""Bucketed row numbers and previous values equal plain window results, across many small buckets."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pricetide.operators.spot import price_changes
from pricetide.operators.ordered import bucketed_lag, bucketed_row_number
from tests.support import spark_rows


def _rows(spark):
    rng = random.Random(7)
    # Made-up rows for the test: one hot key with most rows, a null key, sparse keys spanning gaps.
    keys = ["hot"] * 300 + ["a", "b", None] * 30 + ["rare"]
    ids = rng.sample(range(10_000), len(keys))
    data = [(k, i, rng.choice([1, 2, 2, 3])) for k, i in zip(keys, ids)]
    return spark.createDataFrame(data, "k string, id bigint, v int")


def test_bucketed_row_number_equals_window(spark):
    df = _rows(spark)
    got = bucketed_row_number(df, ["k"], ["id"], F.floor(F.col("id") / 37), out="n")
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy("id")).cast("bigint"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(expected), key=repr)


def test_bucketed_lag_equals_window(spark):
    df = _rows(spark)
    got = bucketed_lag(df, ["k"], ["id"], F.floor(F.col("id") / 53), ["id", "v"])
    w = Window.partitionBy("k").orderBy("id")
    expected = df.select("*", F.lag("id").over(w).alias("previous_id"), F.lag("v").over(w).alias("previous_v"))
    assert sorted(spark_rows(got), key=repr) == sorted(spark_rows(expected), key=repr)


def test_price_changes_do_not_depend_on_exchange_reuse(spark):
    spot = spark.range(6000).select(
        F.lit("z").alias("availability_zone"), F.lit("t").alias("instance_type"), F.lit("p").alias("product_description"),
        F.expr("timestamp_ntz'2026-07-01' + make_dt_interval(0, id)").alias("ts"),
        F.expr("cast(id % 7 div 2 as decimal(19,5))").alias("price"))
    w = Window.orderBy("ts", "price")
    expected = spot.withColumn("previous_price", F.lag("price").over(w)).filter("price != previous_price").count()
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            assert price_changes(spot).count() == expected
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
