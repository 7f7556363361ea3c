"""Read price tables kept in a relational database with their external column names.

Relational stores of this data name tables and columns in CamelCase or with
spaces (``"PricePerUnit"``, ``"Instance Type"``). ``to_library_names``
renames them to the snake_case schema used throughout the library, and
``read_jdbc_table`` reads a table over JDBC (partitioned on a numeric id
when bounds are given) and renames it. Money columns arrive as decimals
and are rounded to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.schemas import REQUIRED_PRICE_COLUMNS

# External table name -> library table name.
EXTERNAL_TABLES = {
    "SpotPrices": "spot_prices",
    "QueriesRun": "query_runs",
    "OnDemandCsvFiles": "price_files",
    "OnDemandCsvRows": "price_rows",
    "OnDemandPricing": "on_demand_prices",
}

# External column names of each table -> library column names.
EXTERNAL_COLUMNS = {
    "spot_prices": {"Id": "id", "Timestamp": "ts", "AvailabilityZone": "availability_zone",
                    "InstanceType": "instance_type", "ProductDescription": "product_description", "Price": "price"},
    "query_runs": {"Id": "id", "StartTime": "start_time", "Search": "search"},
    "price_files": {"Id": "id", "CreatedAt": "created_at", "Header": "header", "Url": "url"},
    "price_rows": {"Id": "id", "OnDemandCsvFilesId": "file_id", "CreatedAt": "created_at", "Row": "line"},
    "on_demand_prices": {"Id": "id", "CreatedAt": "created_at", "OnDemandCsvFilesId": "file_id",
                         "OnDemandCsvRowsId": "row_id", **dict(REQUIRED_PRICE_COLUMNS)},
}


def to_library_names(df: DataFrame, table: str) -> DataFrame:
    """Rename the external columns of ``table`` (a library table name) and type them as the library does."""
    mapping = EXTERNAL_COLUMNS[table]
    out = df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])
    if table == "on_demand_prices" and "price_per_unit" in out.columns:
        out = out.withColumn("price_per_unit", F.col("price_per_unit").cast("decimal(19,2)"))
    if table == "spot_prices" and "price" in out.columns:
        out = out.withColumn("price", F.col("price").cast("decimal(19,5)"))
    return out


def read_jdbc_table(spark: SparkSession, url: str, external_table: str, properties: dict[str, str],
                    id_bounds: tuple[int, int] | None = None, partitions: int = 64) -> DataFrame:
    """Read one external table over JDBC and return it with library column names.

    With ``id_bounds`` the read is split into ``partitions`` ranges of the
    ``Id`` column so it runs as parallel tasks.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f'"{external_table}"')
    for key, value in properties.items():
        reader = reader.option(key, value)
    if id_bounds is not None:
        reader = (reader.option("partitionColumn", '"Id"').option("lowerBound", id_bounds[0])
                  .option("upperBound", id_bounds[1]).option("numPartitions", partitions))
    return to_library_names(reader.load(), EXTERNAL_TABLES[external_table])
