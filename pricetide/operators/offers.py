"""Ways to rent an instance compared: reserved offers, the cheapest way per GPU, and cheaper types that can stand in.

Prices of a price list recur in many versions, so every report first takes
the current price of each offer: the highest one on its latest effective date.
That is one aggregation, in which repeated rows change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.joins import broadcast_if_small

#: Years of a reservation by the text that price lists use for it.
LEASE_YEARS = {"1yr": 1, "1 yr": 1, "3yr": 3, "3 yr": 3}
HOURS_PER_YEAR = 8760


def _current(condition: Column | None = None) -> Column:
    """Aggregate: highest price on the latest effective date, of rows that meet the condition."""
    dated = F.struct("effective_date", "price_per_unit")
    return F.max(dated if condition is None else F.when(condition, dated))["price_per_unit"]


def _lease_years() -> Column:
    years = F.lit(None).cast("int")
    for text, length in LEASE_YEARS.items():
        years = F.when(F.col("lease_contract_length") == text, length).otherwise(years)
    return years


def reserved_offer_savings(on_demand: DataFrame) -> DataFrame:
    """Hourly cost of every reserved offer with its upfront fee spread over the lease, and what it saves.

    ``saving`` is the share of the on-demand price of the same product that the offer saves, negative if it is dearer.
    """
    prices = on_demand.filter("effective_date is not null and price_per_unit is not null")
    key = ["sku", "offer_term_code", "purchase_option", "offering_class", "lease_years"]
    reserved = prices.filter("term_type = 'Reserved'").withColumn("lease_years", _lease_years()).dropna(subset=key)
    upfront = F.when(F.col("purchase_option") == "No Upfront", F.lit(0).cast("decimal(19,2)")).otherwise(F.col("fee"))
    offers = (reserved.groupBy(*key).agg(_current(F.col("unit") == "Hrs").alias("hourly"), _current(F.col("unit") == "Quantity").alias("fee"))
              .withColumn("upfront", upfront).drop("fee").dropna(subset=["hourly", "upfront"]))
    products = (prices.filter("term_type = 'OnDemand' and unit = 'Hrs'").groupBy("sku").agg(_current().alias("on_demand"))
                .filter("on_demand > 0"))
    effective = F.col("hourly").cast("double") + F.col("upfront").cast("double") / (HOURS_PER_YEAR * F.col("lease_years"))
    return (offers.join(products, "sku").select(*key, "hourly", "upfront", "on_demand", effective.alias("effective_hourly"))
            .withColumn("saving", 1 - F.col("effective_hourly") / F.col("on_demand").cast("double")))


RESERVED_OFFER_SAVINGS_SQL = """
with p as (
  select *, case when lease_contract_length in ('1yr', '1 yr') then 1 when lease_contract_length in ('3yr', '3 yr') then 3 end as lease_years
  from on_demand_prices where effective_date is not null and price_per_unit is not null),
r as (
  select sku, offer_term_code, purchase_option, offering_class, lease_years, unit, price_per_unit as price
  from p
  where term_type = 'Reserved' and unit in ('Hrs', 'Quantity') and sku is not null and offer_term_code is not null
    and purchase_option is not null and offering_class is not null and lease_years is not null
  qualify row_number() over (partition by sku, offer_term_code, purchase_option, offering_class, lease_years, unit
                             order by effective_date desc, price_per_unit desc) = 1),
o as (
  select sku, price_per_unit as on_demand from p where term_type = 'OnDemand' and unit = 'Hrs'
  qualify row_number() over (partition by sku order by effective_date desc, price_per_unit desc) = 1),
j as (
  select h.sku, h.offer_term_code, h.purchase_option, h.offering_class, h.lease_years, h.price as hourly,
         case when h.purchase_option = 'No Upfront' then 0.00 else q.price end as upfront, o.on_demand
  from r h join o on h.sku = o.sku and h.unit = 'Hrs' and o.on_demand > 0
  left join r q on q.unit = 'Quantity' and (h.sku, h.offer_term_code, h.purchase_option, h.offering_class, h.lease_years)
                                         = (q.sku, q.offer_term_code, q.purchase_option, q.offering_class, q.lease_years))
select *, cast(hourly as double) + cast(upfront as double) / (8760 * lease_years) as effective_hourly,
       1 - (cast(hourly as double) + cast(upfront as double) / (8760 * lease_years)) / cast(on_demand as double) as saving
from j where upfront is not null
"""


def gpu_buying_options(instance_types: DataFrame, spot: DataFrame, on_demand: DataFrame) -> DataFrame:
    """Lowest price per GPU-hour of each GPU model by region and way to rent it, with a type that has it.

    Options are ``spot``, ``on_demand``, ``1yr`` and ``3yr`` (reserved without
    upfront fee), all for Linux. Of types with equal prices the first by name is named.
    """
    count = F.expr("aggregate(gpus, 0L, (n, g) -> n + coalesce(g.count, 0))")
    types = (instance_types.select("instance_type", F.col("gpus")[0]["name"].alias("gpu_name"), count.alias("gpu_count"))
             .filter("gpu_count > 0"))
    zones = (spot.filter("product_description = 'Linux/UNIX'").groupBy("availability_zone", "instance_type")
             .agg(F.max(F.struct("ts", "id", "price"))["price"].alias("price")))
    on_spot = zones.select(F.expr("left(availability_zone, length(availability_zone) - 1)").alias("region_code"), "instance_type",
                           F.lit("spot").alias("option"), "price")
    lease = F.when(F.col("purchase_option") == "No Upfront", F.concat(_lease_years().cast("string"), F.lit("yr")))
    option = F.when(F.col("term_type") == "OnDemand", "on_demand").when(F.col("term_type") == "Reserved", lease)
    listed = (on_demand.filter("unit = 'Hrs' and operating_system = 'Linux' and tenancy = 'Shared' and effective_date is not null")
              .withColumn("option", option).filter("option is not null")
              .groupBy("region_code", "instance_type", "option", "offering_class").agg(_current().alias("price"))
              .select("region_code", "instance_type", "option", "price"))
    offers = on_spot.unionByName(listed).filter("price > 0 and region_code != ''").join(broadcast_if_small(types), "instance_type")
    per_gpu = F.col("price").cast("double") / F.col("gpu_count")
    return (offers.groupBy("region_code", "gpu_name", "option").agg(F.min(F.struct(per_gpu.alias("price"), "instance_type")).alias("best"))
            .select("region_code", "gpu_name", "option", F.col("best.price").alias("price_per_gpu"), "best.instance_type"))


GPU_BUYING_OPTIONS_SQL = """
with types as (
  select instance_type, gpus[1].name as gpu_name, list_sum(list_transform(gpus, lambda g: coalesce(g.count, 0))) as gpu_count
  from instance_types where gpu_count > 0),
on_spot as (
  select left(availability_zone, -1) as region_code, instance_type, 'spot' as option, price
  from spot_prices where product_description = 'Linux/UNIX'
  qualify row_number() over (partition by availability_zone, instance_type order by ts desc, id desc) = 1),
listed as (
  select region_code, instance_type, price_per_unit as price, effective_date, offering_class,
         case when term_type = 'OnDemand' then 'on_demand'
              when term_type = 'Reserved' and purchase_option = 'No Upfront' and lease_contract_length in ('1yr', '1 yr') then '1yr'
              when term_type = 'Reserved' and purchase_option = 'No Upfront' and lease_contract_length in ('3yr', '3 yr') then '3yr'
         end as option
  from on_demand_prices
  where unit = 'Hrs' and operating_system = 'Linux' and tenancy = 'Shared' and effective_date is not null),
latest as (
  select region_code, instance_type, option, price from listed where option is not null
  qualify row_number() over (partition by region_code, instance_type, option, offering_class
                             order by effective_date desc, price desc nulls last) = 1)
select region_code, gpu_name, option, cast(price as double) / gpu_count as price_per_gpu, instance_type
from (select * from on_spot union all select * from latest) o join types using (instance_type)
where price > 0 and region_code <> ''
qualify row_number() over (partition by region_code, gpu_name, option order by price_per_gpu, instance_type) = 1
"""


def cheaper_substitutes(instance_types: DataFrame, on_demand: DataFrame) -> DataFrame:
    """For each type on demand, the cheapest other type of the same market that offers as much for less.

    A market is a region, operating system, tenancy and licence model. A
    substitute has at least as many processors, GPUs and as much memory of both
    kinds, and a processor architecture in common. Which types can stand in for which follows from the catalogue
    alone; prices only meet those of their own market.
    """
    total = lambda value: F.expr(f"aggregate(coalesce(gpus, array()), 0L, (n, g) -> n + coalesce({value}, 0))")
    sizes = instance_types.select("instance_type", F.coalesce("vcpus", F.lit(0)).alias("vcpus"),
                                  F.coalesce("memory_mib", F.lit(0)).alias("memory"), total("g.count").alias("gpus"),
                                  total("cast(g.count as bigint) * g.memory_mib").alias("gpu_memory"),
                                  F.explode("processor_architectures").alias("architecture"))
    features = ["vcpus", "memory", "gpus", "gpu_memory"]
    larger = sizes.select(F.col("instance_type").alias("substitute"), "architecture", *(F.col(c).alias(f"other_{c}") for c in features))
    fits = sizes.join(larger, "architecture").filter("substitute != instance_type")
    for feature in features:
        fits = fits.filter(F.col(f"other_{feature}") >= F.col(feature))
    fits = fits.select("instance_type", "substitute").distinct()
    market = ["region_code", "operating_system", "tenancy", "license_model"]
    prices = (on_demand.filter("term_type = 'OnDemand' and unit = 'Hrs' and price_per_unit > 0 and effective_date is not null "
                               "and not coalesce(price_description rlike 'SQL|sql', false)")
              .dropna(subset=market).groupBy(*market, "instance_type").agg(_current().alias("price")))
    others = prices.select(*market, F.col("instance_type").alias("substitute"), F.col("price").alias("substitute_price"))
    cheaper = (prices.join(broadcast_if_small(fits), "instance_type").join(others, [*market, "substitute"]).filter("substitute_price < price"))
    return (cheaper.groupBy(*market, "instance_type", "price").agg(F.min(F.struct("substitute_price", "substitute")).alias("best"))
            .select(*market, "instance_type", "price", "best.substitute", "best.substitute_price",
                    (1 - F.col("best.substitute_price").cast("double") / F.col("price").cast("double")).alias("saving")))


CHEAPER_SUBSTITUTES_SQL = """
with types as (
  select instance_type, coalesce(vcpus, 0) as vcpus, coalesce(memory_mib, 0) as memory, processor_architectures as archs,
         coalesce(list_sum(list_transform(gpus, lambda g: coalesce(g.count, 0))), 0) as gpus,
         coalesce(list_sum(list_transform(gpus, lambda g: coalesce(g.count * g.memory_mib, 0))), 0) as gpu_memory
  from instance_types),
p as (
  select region_code, operating_system, tenancy, license_model, instance_type, price_per_unit as price
  from on_demand_prices
  where term_type = 'OnDemand' and unit = 'Hrs' and price_per_unit > 0 and effective_date is not null
    and region_code is not null and operating_system is not null and tenancy is not null and license_model is not null
    and not coalesce(contains(price_description, 'SQL') or contains(price_description, 'sql'), false)
  qualify row_number() over (partition by region_code, operating_system, tenancy, license_model, instance_type
                             order by effective_date desc, price_per_unit desc) = 1)
select a.region_code, a.operating_system, a.tenancy, a.license_model, a.instance_type, a.price, b.instance_type as substitute,
       b.price as substitute_price, 1 - cast(b.price as double) / cast(a.price as double) as saving
from p a join p b using (region_code, operating_system, tenancy, license_model)
join types t on t.instance_type = a.instance_type join types u on u.instance_type = b.instance_type
where b.price < a.price and a.instance_type <> b.instance_type and u.vcpus >= t.vcpus and u.memory >= t.memory and u.gpus >= t.gpus
  and u.gpu_memory >= t.gpu_memory and list_has_any(t.archs, u.archs)
qualify row_number() over (partition by a.region_code, a.operating_system, a.tenancy, a.license_model, a.instance_type
                           order by b.price, b.instance_type) = 1
"""
