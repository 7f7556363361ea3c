"""The current spot price of every series, kept up to date as observations arrive.

Each micro-batch writes the latest row of every series that it holds. What is
current follows from all batches by the same comparison, so neither the order
of arrival nor a replay matters, and a late row never replaces a newer price.
Now and then all batches so far are merged into one table with a row per
series. A reader takes the last merged table and the batches after it, so that it
reads little however long the stream has run, and can do so at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.schemas import SPOT_PRICES, SPOT_SERIES_KEY
from pricetide.sources.store import TableStore
from pricetide.streaming.batches import adaptive, read_batches, write_batch

COLUMNS = [*SPOT_SERIES_KEY, "id", "ts", "price"]
MERGED = "merged_prices"


def latest_prices(spot: DataFrame) -> DataFrame:
    """The row with the latest ``ts`` of every zone, type and product; of several the one with the largest id."""
    latest = spot.groupBy(*SPOT_SERIES_KEY).agg(F.max(F.struct("ts", "id", "price")).alias("row"))
    return latest.select(*SPOT_SERIES_KEY, "row.id", "row.ts", "row.price")


CURRENT_SPOT_PRICES_SQL = """
select availability_zone, instance_type, product_description, id, ts, price from spot_prices
qualify row_number() over (partition by availability_zone, instance_type, product_description order by ts desc, id desc) = 1
"""


def run_current_prices(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int = 1,
                       merge_every: int = 50, available_now: bool = True):
    """Start to keep the table of current prices below ``out``; every ``merge_every`` batches it is merged. Returns the query.

    ``out`` and ``checkpoint`` belong together: batches are numbered by the checkpoint, so a new one needs a new ``out``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_prices(adaptive(batch)), f"{out}/changes", batch_id)
        if (batch_id + 1) % merge_every == 0:
            TableStore(spark, out).write_version(MERGED, current_prices(spark, out), note=str(batch_id))

    stream = spark.readStream.schema(SPOT_PRICES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_prices(spark: SparkSession, out: str) -> DataFrame:
    """One row per series seen so far, with its current price."""
    store = TableStore(spark, out)
    schema = T.StructType([SPOT_PRICES[column] for column in COLUMNS])
    merged_up_to = store.current_note(MERGED)
    if merged_up_to is None:
        return latest_prices(read_batches(spark, f"{out}/changes", schema))
    later = read_batches(spark, f"{out}/changes", schema, after=int(merged_up_to))
    return latest_prices(store.read(MERGED).unionByName(later))
