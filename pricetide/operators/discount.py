"""Spot prices against the on-demand hourly price in effect for the same type, region and OS.

Spot observations are first reduced to daily ranges per zone, type and
product. The on-demand price in effect on a day is an as-of lookup: the
price of the latest effective date on or before that day. It is computed
without pairing days with price dates: both sides are put in one frame per
(instance type, region, operating system), ordered by date, and each spot
day carries forward the last on-demand price seen (``last(...,
ignorenulls)``). Partitions hold one row per day and zone or per price
date, so they stay small even when one instance type dominates the spot
table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.operators.spot import daily_price_range

# Operating system named in on-demand price lists for each spot product
# description (a trailing " (VPC)" is ignored).
PRODUCT_OPERATING_SYSTEM = {
    "Linux/UNIX": "Linux",
    "Red Hat Enterprise Linux": "RHEL",
    "SUSE Linux": "SUSE",
    "Windows": "Windows",
}
ON_DEMAND_TERM = "OnDemand"
HOURLY_UNIT = "Hrs"
SHARED_TENANCY = "Shared"
LICENSE_INCLUDED = "No License required"

_KEY = ["instance_type", "region_code", "operating_system"]


def spot_operating_system(product_description: str | Column = "product_description") -> Column:
    c = F.col(product_description) if isinstance(product_description, str) else product_description
    base = F.regexp_replace(c, r" \(VPC\)$", "")
    mapping = F.create_map(*[F.lit(x) for kv in PRODUCT_OPERATING_SYSTEM.items() for x in kv])
    return F.element_at(mapping, base)


def zone_region(availability_zone: str | Column = "availability_zone") -> Column:
    """Region of an availability zone: the zone name without its trailing letter."""
    c = F.col(availability_zone) if isinstance(availability_zone, str) else availability_zone
    return F.regexp_extract(c, r"^(.*[0-9])[a-z]+$", 1)


def on_demand_hourly(odp: DataFrame) -> DataFrame:
    """Shared-tenancy, licence-included on-demand hourly price per key and effective date.

    Several rows for one key and date (repeats across files, rare
    disagreements) resolve to the highest price of that date.
    """
    rows = odp.filter((F.col("term_type") == ON_DEMAND_TERM) & (F.col("unit") == HOURLY_UNIT)
                      & (F.col("tenancy") == SHARED_TENANCY) & (F.col("license_model") == LICENSE_INCLUDED)
                      & (F.col("price_per_unit") > 0) & F.col("effective_date").isNotNull())
    return rows.groupBy(*_KEY, "effective_date").agg(F.max("price_per_unit").alias("on_demand_price"))


def spot_discount_vs_on_demand(spot: DataFrame, odp: DataFrame) -> DataFrame:
    """Daily spot range per zone, type and product beside the on-demand price in effect that day.

    ``discount`` is ``1 - mean spot price / on-demand price``; days before any
    known on-demand price, or products without an on-demand counterpart,
    keep their spot figures with NULL on-demand columns.
    """
    days = (daily_price_range(spot)
            .withColumn("region_code", zone_region())
            .withColumn("operating_system", spot_operating_system()))
    prices = on_demand_hourly(odp)
    spot_side = days.select(*_KEY, F.col("obs_date").alias("day"), F.lit(1).alias("side"),
                            "obs_date", "availability_zone", "product_description", "min_price", "max_price",
                            "mean_price", "observations",
                            F.lit(None).cast("decimal(19,2)").alias("on_demand_price"),
                            F.lit(None).cast("date").alias("on_demand_date"))
    price_side = prices.select(*_KEY, F.col("effective_date").alias("day"), F.lit(0).alias("side"),
                               F.lit(None).cast("date").alias("obs_date"),
                               F.lit(None).cast("string").alias("availability_zone"),
                               F.lit(None).cast("string").alias("product_description"),
                               F.lit(None).cast("decimal(19,5)").alias("min_price"),
                               F.lit(None).cast("decimal(19,5)").alias("max_price"),
                               F.lit(None).cast("double").alias("mean_price"),
                               F.lit(None).cast("bigint").alias("observations"),
                               "on_demand_price", F.col("effective_date").alias("on_demand_date"))
    w = (Window.partitionBy(*_KEY).orderBy("day", "side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    merged = spot_side.unionByName(price_side).select(
        "*",
        F.last("on_demand_price", ignorenulls=True).over(w).alias("od_price"),
        F.last("on_demand_date", ignorenulls=True).over(w).alias("od_date"))
    return (merged.filter(F.col("side") == 1)
            .select("obs_date", "availability_zone", "instance_type", "product_description", "region_code",
                    "operating_system", "min_price", "max_price", "mean_price", "observations",
                    F.col("od_price").alias("on_demand_price"), F.col("od_date").alias("on_demand_date"),
                    (F.lit(1.0) - F.col("mean_price") / F.col("od_price").cast("double")).alias("discount")))


SPOT_DISCOUNT_VS_ON_DEMAND_SQL = """
with days as (
  select cast(ts as date) as obs_date, availability_zone, instance_type, product_description,
         min(price) as min_price, max(price) as max_price, avg(cast(price as double)) as mean_price,
         count(*) as observations,
         regexp_extract(availability_zone, '^(.*[0-9])[a-z]+$', 1) as region_code,
         case regexp_replace(product_description, ' [(]VPC[)]$', '')
           when 'Linux/UNIX' then 'Linux' when 'Red Hat Enterprise Linux' then 'RHEL'
           when 'SUSE Linux' then 'SUSE' when 'Windows' then 'Windows' end as operating_system
  from (select distinct ts, availability_zone, instance_type, product_description, price from spot_prices) d
  group by 1, 2, 3, 4),
od as (
  select instance_type, region_code, operating_system, effective_date, max(price_per_unit) as on_demand_price
  from on_demand_prices
  where term_type = 'OnDemand' and unit = 'Hrs' and tenancy = 'Shared' and license_model = 'No License required'
    and price_per_unit > 0 and effective_date is not null
  group by all),
pick as (
  select d.*, o.on_demand_price, o.effective_date as on_demand_date,
         row_number() over (partition by d.obs_date, d.availability_zone, d.instance_type, d.product_description
                            order by o.effective_date desc nulls last) as n
  from days d left join od o
    on o.instance_type = d.instance_type and o.region_code = d.region_code
   and o.operating_system = d.operating_system and o.effective_date <= d.obs_date)
select obs_date, availability_zone, instance_type, product_description, region_code, operating_system,
       min_price, max_price, mean_price, observations, on_demand_price, on_demand_date,
       1.0 - mean_price / cast(on_demand_price as double) as discount
from pick where n = 1
"""
