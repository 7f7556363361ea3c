"""External (relational) column names map onto the library schema."""

import datetime as dt
import decimal

from pricetide.schemas import ON_DEMAND_PRICES, SPOT_PRICES
from pricetide.sources.external import EXTERNAL_COLUMNS, to_library_names


def test_spot_prices_external_names(spark):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 8, 1), "us-east-1a", "g5r.large", "Linux/UNIX", decimal.Decimal("0.1234567"))],
        "Id bigint, Timestamp timestamp_ntz, AvailabilityZone string, InstanceType string, "
        "ProductDescription string, Price decimal(20,7)")
    out = to_library_names(df, "spot_prices")
    assert out.columns == [f.name for f in SPOT_PRICES.fields]
    assert out.first().price == decimal.Decimal("0.12346")


def test_on_demand_external_names_cover_the_schema(spark):
    mapped = set(EXTERNAL_COLUMNS["on_demand_prices"].values())
    assert {f.name for f in ON_DEMAND_PRICES.fields} <= mapped
    df = spark.createDataFrame([(1, "0.125", "g4x.xlarge")], "Id bigint, PricePerUnit string, `Instance Type` string")
    row = to_library_names(df, "on_demand_prices").first()
    assert (row.id, row.price_per_unit, row.instance_type) == (1, decimal.Decimal("0.13"), "g4x.xlarge")
