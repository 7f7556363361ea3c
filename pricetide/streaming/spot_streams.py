"""Streaming jobs over spot data landing as parquet files.

* ``run_spot_dedup``: emit each distinct observation once, as its smallest-id
  row, however late a repeat arrives.
* ``run_spot_pages``: flatten landed pages into typed rows and quarantine,
  one copy per page.
* ``run_hourly_stats``: distinct observation count and price range per hour
  and instance type, updated as rows arrive.

Each job reads its source folder as a file stream (oldest files first, a
bounded number per micro-batch), keeps offsets in ``checkpoint``, and writes
to ``out`` through idempotent per-batch partitions. ``trigger_available_now``
processes everything present and stops; a later run resumes where it ended.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators.spot import SPOT_COLUMNS
from pricetide.operators.spot_pages import PAGE_KEY, TYPED_ITEM_COLUMNS, canonical_pages, page_items, \
    with_typed_values
from pricetide.schemas import SPOT_OBSERVATION_KEY, SPOT_PAGES, SPOT_PRICES
from pricetide.streaming.batches import EmittedKeys, adaptive, read_batches, write_batch

def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           processing_time: str | None = None):
    writer = stream.writeStream.outputMode("append").foreachBatch(handler).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def run_spot_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int = 1, available_now: bool = True):
    """Continuously keep the first-saved (smallest id) row of every distinct spot observation.

    Within a micro-batch repeats collapse to ``min(id)`` by aggregation; rows
    whose observation was emitted by an earlier batch are dropped by an
    anti join against the emitted-keys table kept in the checkpoint folder,
    read only for the dates the batch touches, so rows arriving weeks late
    are still matched. Output rows go to ``out/rows``. Returns the started
    query.
    """
    emitted = EmittedKeys(spark, f"{checkpoint}/emitted_keys", SPOT_OBSERVATION_KEY, F.to_date("ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = adaptive(batch).groupBy(*SPOT_OBSERVATION_KEY).agg(F.min("id").alias("id"))
        new = emitted.keep_new(firsts, batch_id)
        rows = new.select(*SPOT_COLUMNS, "key_date")
        write_batch(rows, f"{out}/rows", batch_id)
        emitted.remember(read_batches(spark, f"{out}/rows", rows.schema, batch_id), batch_id)

    stream = spark.readStream.schema(SPOT_PRICES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    return _start(stream, handle, checkpoint, available_now)


def spot_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    """Rows emitted so far by ``run_spot_dedup``."""
    return read_batches(spark, f"{out}/rows", SPOT_PRICES).select(*SPOT_COLUMNS)


def run_spot_pages(spark: SparkSession, source: str, out: str, checkpoint: str,
                   max_files_per_trigger: int = 1, available_now: bool = True):
    """Flatten landed spot pages as they arrive; one copy per (region, start_time, page_no).

    The copy with the smallest page_id of a batch is kept unless an earlier
    batch already emitted that page. Typed rows go to ``out/rows``,
    unreadable items with their reason to ``out/quarantine``.
    """
    emitted = EmittedKeys(spark, f"{checkpoint}/emitted_pages", PAGE_KEY, F.to_date("start_time"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Held for the three uses below; recomputing it from the batch's files gives the same pages.
        pages = emitted.keep_new(canonical_pages(adaptive(batch)), batch_id).persist(StorageLevel.MEMORY_AND_DISK)
        typed = with_typed_values(page_items(pages))
        write_batch(typed.filter(F.col("reason").isNull()).select(*TYPED_ITEM_COLUMNS), f"{out}/rows", batch_id)
        write_batch(typed.filter(F.col("reason").isNotNull()).select(
            "page_id", "item_pos", "reason", "observed_at", "price_text"), f"{out}/quarantine", batch_id)
        emitted.remember(pages, batch_id)
        pages.unpersist()

    stream = spark.readStream.schema(SPOT_PAGES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    return _start(stream, handle, checkpoint, available_now)


def spot_pages_result(spark: SparkSession, out: str) -> DataFrame:
    """Typed rows emitted so far by ``run_spot_pages``."""
    return read_batches(spark, f"{out}/rows").select(*TYPED_ITEM_COLUMNS)


def run_hourly_stats(spark: SparkSession, source: str, out: str, checkpoint: str,
                     max_files_per_trigger: int = 1, available_now: bool = True):
    """Hourly distinct-observation count and min/max price per instance type, updated as rows arrive.

    Every micro-batch writes the statistics of the observations that no
    earlier batch had, recognised by the emitted-keys table however late a
    repeat or a first observation arrives. ``hourly_stats_result`` adds them up.
    """
    emitted = EmittedKeys(spark, f"{checkpoint}/emitted_keys", SPOT_OBSERVATION_KEY, F.to_date("ts"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = emitted.keep_new(adaptive(batch).select(*SPOT_OBSERVATION_KEY).distinct(), batch_id)
        # Stored for the two uses below, in a few files instead of the many partitions that a cached frame keeps.
        write_batch(found, f"{checkpoint}/new_observations", batch_id)
        new = read_batches(spark, f"{checkpoint}/new_observations", found.schema, batch_id)
        write_batch(_hourly_stats(new), f"{out}/updates", batch_id)
        emitted.remember(new, batch_id)

    stream = spark.readStream.schema(SPOT_PRICES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    return _start(stream, handle, checkpoint, available_now)


def _hourly_stats(observations: DataFrame) -> DataFrame:
    return observations.groupBy(F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("obs_hour"), "instance_type").agg(
        F.count(F.lit(1)).alias("observations"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def hourly_stats_result(spark: SparkSession, out: str) -> DataFrame:
    """Current hourly statistics: what all batches found for every (hour, type)."""
    schema = _hourly_stats(spark.createDataFrame([], SPOT_PRICES)).schema
    return read_batches(spark, f"{out}/updates", schema).groupBy("obs_hour", "instance_type").agg(
        F.sum("observations").alias("observations"), F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"))


HOURLY_STATS_SQL = """
select date_trunc('hour', ts) as obs_hour, instance_type, count(*) as observations,
       min(price) as min_price, max(price) as max_price
from (select distinct ts, availability_zone, instance_type, product_description, price from spot_prices) d
group by 1, 2
"""
