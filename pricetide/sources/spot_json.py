"""Landed spot-price history responses stored as JSON documents.

Each landed document is one response page with the fetch context beside the
provider's own fields:

    {"page_id": 17, "region": "us-east-1", "start_time": "2026-08-01T10:00:00",
     "page_no": 0, "fetched_at": "2026-08-01T11:02:03",
     "NextToken": null,
     "SpotPriceHistory": [{"AvailabilityZone": "us-east-1a", "InstanceType": "g5r.large",
                           "ProductDescription": "Linux/UNIX", "SpotPrice": "0.182000",
                           "Timestamp": "2026-08-01T10:15:00.000Z"}, ...]}

``read_landed_pages`` reads them (one document per line) with an explicit
schema, so no inference pass runs over the files, and returns the spot page
table layout used by the ingest jobs. ``write_landed_pages`` writes that
layout back as such documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANDED_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.StringType()),
    T.StructField("NextToken", T.StringType()),
    T.StructField("SpotPriceHistory", T.ArrayType(T.StructType([
        T.StructField("AvailabilityZone", T.StringType()),
        T.StructField("InstanceType", T.StringType()),
        T.StructField("ProductDescription", T.StringType()),
        T.StructField("SpotPrice", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
    ]))),
])


def read_landed_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON response pages as the spot page table (prices and times stay text)."""
    docs = spark.read.schema(LANDED_PAGE_SCHEMA).json(path)
    items = F.transform(F.coalesce(F.col("SpotPriceHistory"), F.array()), lambda i: F.struct(
        i["Timestamp"].alias("observed_at"), i["AvailabilityZone"].alias("availability_zone"),
        i["InstanceType"].alias("instance_type"), i["ProductDescription"].alias("product_description"),
        i["SpotPrice"].alias("price")))
    return docs.select(
        "page_id", "region",
        F.to_timestamp_ntz(F.col("start_time")).alias("start_time"), "page_no",
        F.to_timestamp_ntz(F.col("fetched_at")).alias("fetched_at"),
        F.col("NextToken").alias("next_token"), items.alias("spot_price_history"))


def write_landed_pages(pages: DataFrame, path: str) -> None:
    """Write spot page rows as landed JSON documents (one per line)."""
    items = F.transform(F.col("spot_price_history"), lambda i: F.struct(
        i["availability_zone"].alias("AvailabilityZone"), i["instance_type"].alias("InstanceType"),
        i["product_description"].alias("ProductDescription"), i["price"].alias("SpotPrice"),
        i["observed_at"].alias("Timestamp")))
    (pages.select("page_id", "region",
                  F.date_format("start_time", "yyyy-MM-dd'T'HH:mm:ss").alias("start_time"), "page_no",
                  F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss").alias("fetched_at"),
                  F.col("next_token").alias("NextToken"), items.alias("SpotPriceHistory"))
     .write.mode("errorifexists").option("ignoreNullFields", "false").json(path))
