"""Streaming jobs give the batch result after stops, restarts and replays."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from pricetide.operators import spot
from pricetide.streaming import spot_streams
from tests.support import spark_rows


def _spot_rows(spark):
    # Made-up observations for the test: repeats in the same file, a repeat arriving in a later file,
    # rows three weeks and two months late, and a repeat without a zone.
    t0 = dt.datetime(2026, 8, 1, 10, 0, 5)
    rows = [
        (1, t0, "us-east-1a", "g5r.large", "Linux/UNIX", "0.10000"),
        (2, t0, "us-east-1a", "g5r.large", "Linux/UNIX", "0.10000"),
        (3, t0 + dt.timedelta(hours=1), "us-east-1a", "g5r.large", "Linux/UNIX", "0.12000"),
        (4, t0, "us-east-1b", "g5r.large", "Linux/UNIX", "0.11000"),
        (5, t0 + dt.timedelta(days=21), "us-east-1a", "g5r.large", "Linux/UNIX", "0.15000"),
        (6, t0, "us-east-1a", "g5r.large", "Linux/UNIX", "0.10000"),
        (7, t0 + dt.timedelta(hours=1), "us-east-1a", "g5r.large", "Windows", "0.50000"),
        (8, t0 + dt.timedelta(hours=1), "us-east-1a", "g5r.large", "Linux/UNIX", "0.12000"),
        (9, t0 - dt.timedelta(days=60), "us-east-1a", "g5r.large", "Linux/UNIX", "0.09000"),
        (10, t0, None, "g5r.large", "Linux/UNIX", "0.10000"),
        (11, t0, None, "g5r.large", "Linux/UNIX", "0.10000"),
    ]
    return spark.createDataFrame(rows, "id bigint, ts timestamp_ntz, availability_zone string, "
                                       "instance_type string, product_description string, price string") \
        .withColumn("price", F.col("price").cast("decimal(19,5)"))


def _land(df, source, ranges):
    for lo, hi in ranges:
        df.filter((F.col("id") >= lo) & (F.col("id") <= hi)).coalesce(1).write.mode("append").parquet(source)


def test_a_batch_stores_its_keys_in_one_file_per_date(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"keyfiles-{uuid.uuid4().hex}")
    rows = spark.range(600).selectExpr("id", "timestamp_ntz '2026-08-01 00:00:00' + make_interval(0, 0, 0, int(id % 5), 0, int(id), 0) as ts",
                                       "'us-east-1a' as availability_zone", "'g5r.large' as instance_type",
                                       "'Linux/UNIX' as product_description", "cast(id as decimal(19, 5)) as price")
    rows.coalesce(1).write.parquet(f"{root}/in")
    for run in (spot_streams.run_spot_dedup, spot_streams.run_hourly_stats):
        run(spark, f"{root}/in", f"{root}/{run.__name__}", f"{root}/{run.__name__}-checkpoint").awaitTermination()
        keys = spark.read.parquet(f"{root}/{run.__name__}-checkpoint/emitted_keys")
        assert keys.count() == 600 and len(keys.inputFiles()) == 5


def test_stream_dedup_matches_batch_after_restart(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"sdedup-{uuid.uuid4().hex}")
    rows = _spot_rows(spark)
    run = lambda: spot_streams.run_spot_dedup(spark, f"{root}/src", f"{root}/out", f"{root}/ck").awaitTermination()
    _land(rows, f"{root}/src", [(0, 0)])  # a file without rows
    run()
    assert spot_streams.spot_dedup_result(spark, f"{root}/out").count() == 0
    _land(rows, f"{root}/src", [(1, 3), (4, 5)])
    run()
    _land(rows, f"{root}/src", [(6, 10), (11, 11)])
    run()
    run()
    got = spot_streams.spot_dedup_result(spark, f"{root}/out")
    assert sorted(spark_rows(got)) == sorted(spark_rows(spot.dedup(rows)))


def test_stream_hourly_stats_matches_batch(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"shour-{uuid.uuid4().hex}")
    rows = _spot_rows(spark)
    _land(rows, f"{root}/src", [(1, 4), (5, 10), (11, 11)])
    spot_streams.run_hourly_stats(spark, f"{root}/src", f"{root}/out", f"{root}/ck").awaitTermination()
    got = spot_streams.hourly_stats_result(spark, f"{root}/out")
    expected = (spot.dedup(rows).groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("obs_hour"),
                                         "instance_type")
                .agg(F.count("*").alias("observations"), F.min("price").alias("min_price"),
                     F.max("price").alias("max_price")))
    assert sorted(spark_rows(got)) == sorted(spark_rows(expected))
