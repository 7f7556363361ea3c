"""Parameter lists (watchlists), the instance-type catalogue and coverage of expected pairs.

Watchlists are small named lists (GPU types to track, product descriptions,
regions, zones). The expected (instance type, product) pairs of a coverage
check are every tracked GPU type combined with every tracked product; they
are built on the executors from the list arrays with two ``explode`` calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.schemas import GPU_FAMILY_PREFIXES, SPOT_SERIES_KEY

GPU_LIST = "gpu_instances"
PRODUCT_LIST = "product_descriptions"


def entries(watchlists: DataFrame) -> DataFrame:
    """One row per list element with its 0-based position; empty lists give no rows."""
    return watchlists.select("list_name", F.posexplode("items").alias("pos", "item"))


WATCHLIST_ENTRIES_SQL = """
select list_name, cast(pos - 1 as integer) as pos, item
from (select list_name, unnest(items) as item, unnest(generate_series(1, len(items))) as pos
      from watchlists where len(items) > 0) t
"""


def list_items(watchlists: DataFrame, list_name: str) -> DataFrame:
    """Distinct items of one named list, as column ``item``."""
    return (watchlists.filter(F.col("list_name") == list_name)
            .select(F.explode("items").alias("item")).distinct())


def expected_pairs(watchlists: DataFrame, types_list: str = GPU_LIST,
                   products_list: str = PRODUCT_LIST) -> DataFrame:
    """Every distinct tracked type combined with every distinct tracked product."""
    lists = watchlists.filter(F.col("list_name").isin(types_list, products_list)).agg(
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("list_name") == types_list, F.col("items")))))
        .alias("types"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("list_name") == products_list, F.col("items")))))
        .alias("products"))
    return (lists.select(F.explode("types").alias("instance_type"), "products")
            .select("instance_type", F.explode("products").alias("product_description")))


def watchlist_prices(spot: DataFrame, watchlists: DataFrame, list_name: str = GPU_LIST) -> DataFrame:
    """Spot rows whose instance type is on the list (listing an item twice does not double rows)."""
    items = list_items(watchlists, list_name).withColumnRenamed("item", "instance_type")
    return spot.join(items, "instance_type", "left_semi").select(*spot.columns)


GPU_WATCHLIST_PRICES_SQL = """
select * from spot_prices
where instance_type in (select unnest(items) from watchlists where list_name = 'gpu_instances')
"""


def gpu_type_catalog(instance_types: DataFrame, prefixes: list[str] | None = None) -> DataFrame:
    """Distinct catalogue instance types of the tracked GPU families, sorted."""
    prefixes = prefixes or GPU_FAMILY_PREFIXES
    match = None
    for p in prefixes:
        term = F.col("instance_type").startswith(p)
        match = term if match is None else match | term
    return instance_types.filter(match).select("instance_type").distinct().orderBy("instance_type")


GPU_TYPE_CATALOG_SQL = """
select distinct instance_type from instance_types
where starts_with(instance_type, 'p4') or starts_with(instance_type, 'p3') or starts_with(instance_type, 'g3')
   or starts_with(instance_type, 'g4') or starts_with(instance_type, 'g5') or starts_with(instance_type, 'g5g')
order by instance_type
"""


def _observed_expected(spot: DataFrame, pairs: DataFrame) -> DataFrame:
    observed = spot.select(*SPOT_SERIES_KEY).distinct()
    return observed.join(pairs, ["instance_type", "product_description"], "left_semi")


def coverage_hit(spot: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per zone, expected (type, product) pairs that occur in saved spot prices."""
    return _observed_expected(spot, expected_pairs(watchlists)).select(*SPOT_SERIES_KEY)


def coverage_gap(spot: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Per zone, expected (type, product) pairs that never occur in saved spot prices.

    The expected set is attached to each distinct zone as one array through a
    scalar subquery and exploded there, so zones and pairs meet without a join.
    """
    pairs = expected_pairs(watchlists)
    pair_array = pairs.agg(F.collect_list(F.struct("instance_type", "product_description")).alias("a"))
    zones = spot.select("availability_zone").distinct()
    wanted = (zones.select("availability_zone", F.explode(pair_array.select("a").scalar()).alias("p"))
              .select("availability_zone", "p.instance_type", "p.product_description"))
    seen = _observed_expected(spot, pairs)
    return wanted.join(seen, SPOT_SERIES_KEY, "left_anti")


_EXPECTED_PAIRS_SQL = """
expected as (
  select distinct t.item as instance_type, p.item as product_description
  from (select unnest(items) as item from watchlists where list_name = 'gpu_instances') t,
       (select unnest(items) as item from watchlists where list_name = 'product_descriptions') p)
"""

COVERAGE_HIT_SQL = f"""
with {_EXPECTED_PAIRS_SQL}
select distinct s.availability_zone, s.instance_type, s.product_description
from spot_prices s join expected e
  on s.instance_type = e.instance_type and s.product_description = e.product_description
"""

COVERAGE_GAP_SQL = f"""
with {_EXPECTED_PAIRS_SQL},
zones as (select distinct availability_zone from spot_prices)
select z.availability_zone, e.instance_type, e.product_description
from zones z, expected e
where not exists (select 1 from spot_prices s where s.availability_zone = z.availability_zone
                  and s.instance_type = e.instance_type and s.product_description = e.product_description)
"""
