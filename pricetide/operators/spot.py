"""Reports over saved spot-price observations.

Every function takes the ``spot_prices`` table (id, ts, availability_zone,
instance_type, product_description, price) and returns a DataFrame. Counting
and min/max style reports are hash aggregations with map-side partial
aggregation, so a hot instance type or a large group of repeated rows is
reduced before the shuffle. Reports that need an order inside a series use
the bucketed helpers of ``pricetide.operators.ordered``.

Each ``*_SQL`` constant states the same report in plain SQL over tables
named after the stored tables; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import ntz_literal
from pricetide.functions.joins import broadcast_if_small
from pricetide.operators.ordered import bucketed_lag, bucketed_row_number
from pricetide.schemas import SPOT_OBSERVATION_KEY, SPOT_SERIES_KEY

SPOT_COLUMNS = ["id", "ts", "availability_zone", "instance_type", "product_description", "price"]
# Width of the id ranges that split one group of repeated rows when numbering them.
ID_BUCKET_WIDTH = 1_000_000


def total_count(spot: DataFrame) -> DataFrame:
    """Number of saved observations, repeats included."""
    return spot.agg(F.count(F.lit(1)).alias("row_count"))


SPOT_TOTAL_COUNT_SQL = "select count(*) as row_count from spot_prices"


def rows_per_day(spot: DataFrame) -> DataFrame:
    """Observations per calendar date of their wall-clock timestamp."""
    return (spot.groupBy(F.to_date("ts").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("row_count")))


SPOT_ROWS_PER_DAY_SQL = "select cast(ts as date) as obs_date, count(*) as row_count from spot_prices group by 1"


def rows_per_type(spot: DataFrame) -> DataFrame:
    """Observations per instance type."""
    return spot.groupBy("instance_type").agg(F.count(F.lit(1)).alias("row_count"))


SPOT_ROWS_PER_TYPE_SQL = "select instance_type, count(*) as row_count from spot_prices group by 1"


def duplicate_count(spot: DataFrame) -> DataFrame:
    """Rows that repeat an earlier observation: rows minus distinct observation keys."""
    per_key = spot.groupBy(*SPOT_OBSERVATION_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"))


SPOT_DUPLICATE_COUNT_SQL = """
select (select count(*) from spot_prices)
     - (select count(*) from (select distinct ts, availability_zone, instance_type, product_description, price
                              from spot_prices)) as duplicate_count
"""


def duplicate_rows(spot: DataFrame, id_bucket_width: int = ID_BUCKET_WIDTH) -> DataFrame:
    """Rows that repeat an earlier-saved observation, with their rank by id inside the repeat group.

    Only rows of observations saved more than once are numbered. A huge repeat
    group is split into id ranges of at most ``id_bucket_width`` ids (ids are
    unique), so no single task sorts more than that many rows.
    """
    counts = spot.groupBy(*SPOT_OBSERVATION_KEY).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    repeated = counts.select(*(F.col(c).alias(f"repeated_{c}") for c in SPOT_OBSERVATION_KEY))
    same = [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in SPOT_OBSERVATION_KEY]
    ranked = bucketed_row_number(spot.join(repeated, same, "left_semi"), SPOT_OBSERVATION_KEY, ["id"],
                                 F.floor(F.col("id") / F.lit(id_bucket_width)), out="dup_rank")
    return ranked.filter("dup_rank >= 2").select(*SPOT_COLUMNS, "dup_rank")


SPOT_DUPLICATE_ROWS_SQL = """
select * from (
  select *, row_number() over (partition by ts, availability_zone, instance_type, product_description, price
                               order by id) as dup_rank
  from spot_prices) t
where dup_rank >= 2
"""


def dedup(spot: DataFrame) -> DataFrame:
    """Keep the lowest id of every group of repeated observations (all columns unchanged).

    The five key columns plus the id are the whole row, so a grouped ``min(id)``
    is the exact result and aggregates partially on the map side.
    """
    return (spot.groupBy(*SPOT_OBSERVATION_KEY).agg(F.min("id").alias("id"))
            .select(*SPOT_COLUMNS))


DEDUP_SPOT_PRICES_SQL = """
select min(id) as id, ts, availability_zone, instance_type, product_description, price
from spot_prices group by ts, availability_zone, instance_type, product_description, price
"""


def history_by_prefix(spot: DataFrame, prefix: str = "p3") -> DataFrame:
    """Rows of one instance-type family prefix, ordered by type, product, time and id."""
    return (spot.filter(F.col("instance_type").startswith(prefix))
            .orderBy("instance_type", "product_description", "ts", "id"))


SPOT_HISTORY_BY_PREFIX_SQL = """
select * from spot_prices where starts_with(instance_type, 'p3')
order by instance_type, product_description, ts, id
"""


def rows_on_date(spot: DataFrame, day: dt.date = dt.date(2026, 8, 15), availability_zone: str = "us-east-1a",
                 instance_type: str = "g4x.xlarge", product_description: str = "Linux/UNIX") -> DataFrame:
    """Point lookup of one zone, type and product on one calendar date, ordered by time and id.

    The date is a half-open timestamp range so the bound reaches the parquet
    scan as a pushed filter.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    return (spot.filter((F.col("ts") >= ntz_literal(start))
                        & (F.col("ts") < ntz_literal(end))
                        & (F.col("availability_zone") == availability_zone)
                        & (F.col("instance_type") == instance_type)
                        & (F.col("product_description") == product_description))
            .orderBy("ts", "id"))


SPOT_ROWS_ON_DATE_SQL = """
select * from spot_prices
where cast(ts as date) = date '2026-08-15' and availability_zone = 'us-east-1a'
  and instance_type = 'g4x.xlarge' and product_description = 'Linux/UNIX'
order by ts, id
"""


def price_changes(spot: DataFrame) -> DataFrame:
    """Each time a zone/type/product series moved to a different price.

    Distinct (ts, price) pairs of a series are ordered by ts then price; a row
    is emitted where the price differs from the preceding pair's. A series is
    split by month, so a very long one is spread over several tasks.
    """
    pairs = spot.select(*SPOT_SERIES_KEY, "ts", "price").distinct()
    month = F.year("ts") * 12 + F.month("ts")
    with_prev = bucketed_lag(pairs, SPOT_SERIES_KEY, ["ts", "price"], month, ["ts", "price"])
    return (with_prev.filter(F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
            .select(*SPOT_SERIES_KEY, "ts", "price", "previous_ts", "previous_price"))


SPOT_PRICE_CHANGES_SQL = """
select availability_zone, instance_type, product_description, ts, price, previous_ts, previous_price from (
  select *, lag(ts) over w as previous_ts, lag(price) over w as previous_price
  from (select distinct availability_zone, instance_type, product_description, ts, price from spot_prices) p
  window w as (partition by availability_zone, instance_type, product_description order by ts, price)) t
where previous_price is not null and price <> previous_price
"""


def daily_price_range(spot: DataFrame) -> DataFrame:
    """Daily min, max and mean price and observation count per zone, type and product (repeats once)."""
    distinct_obs = spot.select(*SPOT_OBSERVATION_KEY).distinct()
    return (distinct_obs.groupBy(F.to_date("ts").alias("obs_date"), *SPOT_SERIES_KEY)
            .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg(F.col("price").cast("double")).alias("mean_price"),
                 F.count(F.lit(1)).alias("observations")))


SPOT_DAILY_PRICE_RANGE_SQL = """
select cast(ts as date) as obs_date, availability_zone, instance_type, product_description,
       min(price) as min_price, max(price) as max_price, avg(cast(price as double)) as mean_price,
       count(*) as observations
from (select distinct ts, availability_zone, instance_type, product_description, price from spot_prices) d
group by 1, 2, 3, 4
"""


def cheapest_zone_per_day(spot: DataFrame) -> DataFrame:
    """Zone with the lowest price per day, type and product; ties go to the smallest zone name.

    The minimum of each zone is a hash aggregation over all rows; only its
    small result is sorted to pick the zone.
    """
    group = ["obs_date", "instance_type", "product_description"]
    per_zone = (spot.groupBy(F.to_date("ts").alias("obs_date"), *group[1:], "availability_zone")
                .agg(F.min("price").alias("price")))
    return (per_zone.groupBy(*group).agg(F.min(F.struct("price", "availability_zone")).alias("best"))
            .select("obs_date", "instance_type", "product_description",
                    F.col("best.availability_zone").alias("availability_zone"),
                    F.col("best.price").alias("min_price")))


CHEAPEST_ZONE_PER_DAY_SQL = """
select obs_date, instance_type, product_description, min(availability_zone) as availability_zone, min_price
from (select cast(ts as date) as obs_date, instance_type, product_description, availability_zone, price,
             min(price) over (partition by cast(ts as date), instance_type, product_description) as min_price
      from spot_prices) t
where price = min_price
group by obs_date, instance_type, product_description, min_price
"""


def approx_price_quantiles(spot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 price per instance type with an exact row count.

    ``percentile_approx`` keeps a mergeable quantile summary per type, so the
    work is a partial aggregation; with ``accuracy`` 10,000 the rank error is
    at most n/10,000.
    """
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (spot.groupBy("instance_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("instance_type", "n",
                    F.col("q")[0].cast("decimal(19,5)").alias("p50"),
                    F.col("q")[1].cast("decimal(19,5)").alias("p90"),
                    F.col("q")[2].cast("decimal(19,5)").alias("p99")))


def approx_distinct_keys(spot: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per date: exact row count and HyperLogLog estimates of distinct series and observations.

    Each map task builds one mergeable HLL sketch per date (2^lg_config_k
    buckets, relative standard error about 1.04 / 2^(lg_config_k/2), 0.8% at
    the default); only sketches are shuffled.
    """
    def estimate(cols):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(*cols), lg_config_k))

    return (spot.groupBy(F.to_date("ts").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 estimate(SPOT_SERIES_KEY).alias("series"),
                 estimate(SPOT_OBSERVATION_KEY).alias("observations")))


def gpu_hour_prices(spot: DataFrame, instance_types: DataFrame) -> DataFrame:
    """Spot price per GPU of each observation of a catalogued GPU instance type."""
    gpu_count = F.aggregate(F.coalesce(F.col("gpus"), F.array()), F.lit(0),
                            lambda acc, g: acc + F.coalesce(g["count"], F.lit(0)))
    catalogue = (instance_types.select("instance_type", gpu_count.cast("int").alias("gpu_count"))
                 .filter("gpu_count > 0"))
    return (spot.join(catalogue, "instance_type", "inner")
            .select("id", "instance_type", "gpu_count", "price",
                    (F.col("price").cast("double") / F.col("gpu_count")).alias("price_per_gpu")))


GPU_HOUR_SPOT_PRICES_SQL = """
with cat as (
  select instance_type, cast(coalesce((select sum(coalesce(g.count, 0)) from unnest(gpus) as u(g)), 0) as integer) as gpu_count
  from instance_types)
select s.id, s.instance_type, c.gpu_count, s.price, cast(s.price as double) / c.gpu_count as price_per_gpu
from spot_prices s join cat c on s.instance_type = c.instance_type
where c.gpu_count > 0
"""


def price_volatility(spot: DataFrame) -> DataFrame:
    """Per day and series: number of price changes and the largest absolute and relative move.

    Built on ``price_changes``; the relative move is against the previous
    price and NULL when that was 0. Days without a change do not appear.
    """
    changes = price_changes(spot)
    move = F.abs(F.col("price") - F.col("previous_price"))
    rel = F.when(F.col("previous_price") != 0, move.cast("double") / F.col("previous_price").cast("double"))
    return (changes.groupBy(F.to_date("ts").alias("obs_date"), *SPOT_SERIES_KEY)
            .agg(F.count(F.lit(1)).alias("changes"), F.max(move).alias("max_move"),
                 F.max(rel).alias("max_relative_move")))


SPOT_PRICE_VOLATILITY_SQL = f"""
select cast(ts as date) as obs_date, availability_zone, instance_type, product_description, count(*) as changes,
       max(abs(price - previous_price)) as max_move,
       max(case when previous_price <> 0 then cast(abs(price - previous_price) as double)
                                              / cast(previous_price as double) end) as max_relative_move
from ({SPOT_PRICE_CHANGES_SQL}) c
group by 1, 2, 3, 4
"""


#: Zones and start of a price-history request that names none.
REQUEST_ZONES = ("us-east-1a", "us-east-2a", "us-west-1a", "us-west-2a")
REQUEST_START = dt.datetime(2026, 9, 30, 12)


def history_request(spot: DataFrame, zones: Sequence[str], types: Sequence[str], start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Saved prices of the given zones and instance types between ``start`` and ``end``, and those in effect at ``start``.

    The prices in effect are the latest ones at or before ``start`` of each
    zone, type and product, however old; several at the same moment all count. The lists and times reach the scan as
    filters. The latest moments are found by aggregation, one row per series, so the history itself is never shuffled.
    """
    asked = spot.filter(F.col("availability_zone").isin(list(zones)) & F.col("instance_type").isin(list(types)))
    before = asked.filter(F.col("ts") <= ntz_literal(start))
    latest = before.groupBy(*SPOT_SERIES_KEY).agg(F.max("ts").alias("ts"))
    in_effect = before.join(broadcast_if_small(latest), [*SPOT_SERIES_KEY, "ts"], "left_semi").select(*spot.columns)
    return in_effect.unionByName(asked.filter((F.col("ts") > ntz_literal(start)) & (F.col("ts") < ntz_literal(end))))


SPOT_HISTORY_REQUEST_SQL = """
with asked as (
  select * from spot_prices
  where availability_zone in ('us-east-1a', 'us-east-2a', 'us-west-1a', 'us-west-2a')
    and instance_type in (select unnest(items) from watchlists where list_name = 'gpu_instances'))
select * from asked where ts > timestamp '2026-09-30 12:00' and ts < timestamp '2026-09-30 13:00'
union all
(select * from asked where ts <= timestamp '2026-09-30 12:00'
 qualify rank() over (partition by availability_zone, instance_type, product_description order by ts desc) = 1)
"""
