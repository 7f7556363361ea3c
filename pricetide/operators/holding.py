"""Spot prices over time: every price holds until the next one of its zone, instance type and product.

Spans between two prices are split at midnight, so that reports add up days of
bounded size instead of ordering a whole series in one task. Money is summed as
decimals over microseconds, which makes results exact and independent of the
order of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exprs import ntz_literal
from pricetide.functions.joins import broadcast_if_small
from pricetide.operators.ordered import bucketed_lag
from pricetide.schemas import SPOT_SERIES_KEY

#: End of the period that the reports cover.
DEFAULT_UNTIL = dt.datetime(2026, 10, 1)
MICROS_PER_HOUR = 3_600_000_000
MARKET = ["region", "instance_type", "product_description"]


def price_spans(spot: DataFrame, until: dt.datetime) -> DataFrame:
    """Columns of the series, ``price``, ``start`` and ``end`` of every time span with one price.

    Of several prices at one moment the highest holds. The last price of a series holds until ``until``.
    """
    known = spot.filter((F.col("ts") < ntz_literal(until)) & F.col("price").isNotNull())
    prices = known.groupBy(*SPOT_SERIES_KEY, "ts").agg(F.max("price").alias("price"))
    ends = known.select(*SPOT_SERIES_KEY).distinct().withColumn("ts", ntz_literal(until)).withColumn(
        "price", F.lit(None).cast(dict(spot.dtypes)["price"]))
    month = F.year("ts") * 12 + F.month("ts")
    spans = bucketed_lag(prices.unionByName(ends), SPOT_SERIES_KEY, ["ts"], month, ["ts", "price"])
    return spans.filter("previous_ts is not null").select(
        *SPOT_SERIES_KEY, F.col("previous_price").alias("price"), F.col("previous_ts").alias("start"), F.col("ts").alias("end"))


def split_at_midnight(spans: DataFrame) -> DataFrame:
    """One row per span and date that it touches, with ``run_date`` and the part of the span on it."""
    last = F.to_date(F.col("end") - F.expr("interval 1 microsecond"))
    midnight = F.col("run_date").cast("timestamp_ntz")
    days = spans.withColumn("run_date", F.explode(F.sequence(F.to_date("start"), last, F.expr("interval 1 day"))))
    return days.withColumn("start", F.greatest("start", midnight)).withColumn("end", F.least("end", midnight + F.expr("interval 1 day")))


def _micros() -> Column:
    """Length of a span of at most a day."""
    return F.expr("cast(timestampdiff(microsecond, start, end) as decimal(11, 0))")


def _hours(micros: Column) -> Column:
    return micros.cast("double") / MICROS_PER_HOUR


def running_cost(spot: DataFrame, until: dt.datetime = DEFAULT_UNTIL) -> DataFrame:
    """Cost per date of running an instance of each series without a break.

    Dates without observations are there too, from the first observation on.
    """
    days = split_at_midnight(price_spans(spot, until)).withColumn("micros", _micros())
    totals = days.groupBy("run_date", *SPOT_SERIES_KEY).agg(
        _hours(F.sum("micros")).alias("hours"), _hours(F.sum(F.col("price") * F.col("micros"))).alias("cost"))
    return totals.withColumn("mean_price", F.col("cost") / F.col("hours"))


SPOT_RUNNING_COST_SQL = """
with p as (
  select availability_zone, instance_type, product_description, ts, max(price) as price
  from spot_prices where ts < timestamp '2026-10-01' group by all),
s as (
  select *, lead(ts, 1, timestamp '2026-10-01') over (
    partition by availability_zone, instance_type, product_description order by ts) as until
  from p),
d as (
  select *, unnest(generate_series(date_trunc('day', ts), until - interval 1 microsecond, interval 1 day)) as midnight from s),
h as (
  select *, cast(epoch_us(least(until, midnight + interval 1 day)) - epoch_us(greatest(ts, midnight)) as decimal(11, 0)) as held
  from d),
c as (
  select cast(midnight as date) as run_date, availability_zone, instance_type, product_description,
         cast(sum(held) as double) / 3.6e9 as hours, cast(sum(price * held) as double) / 3.6e9 as cost
  from h group by all)
select *, cost / hours as mean_price from c
"""


def zone_move_savings(spot: DataFrame, until: dt.datetime = DEFAULT_UNTIL, rows_per_task: int = 250_000) -> DataFrame:
    """What following the cheapest zone of a region costs against staying in its best single zone.

    Both costs cover the time in which all zones of an instance type and product have a price.
    Prices are brought together by market and date, in as many tasks as their number needs (about ``rows_per_task``
    in each); a date begins with the last prices of the dates before it.
    """
    day = [*MARKET, "price_date"]
    known = (spot.filter(F.col("ts") < ntz_literal(until))
             .withColumn("region", F.expr("left(availability_zone, length(availability_zone) - 1)")).dropna(subset=MARKET))
    firsts = known.groupBy(*MARKET, "availability_zone").agg(F.min("ts").alias("first"), F.count("*").alias("n"))
    windows = firsts.groupBy(*MARKET).agg(F.max("first").alias("opens"), F.count("*").alias("zones")).filter("zones > 1")
    # Zones of a region are numbered by name; there are only a few, so each can have a column of its own.
    numbered = firsts.groupBy("region", "availability_zone").agg(F.sum("n").alias("n")).withColumn(
        "zone", F.row_number().over(Window.partitionBy("region").orderBy("availability_zone")))
    most, rows = numbered.agg(F.coalesce(F.max("zone"), F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    zones, tasks = range(1, most + 1), rows // rows_per_task + 1
    numbered = broadcast_if_small(numbered.drop("n"))

    moments = (known.filter(F.col("price").isNotNull()).join(numbered, ["region", "availability_zone"])
               .select(*MARKET, F.to_date("ts").alias("price_date"), "ts", "zone", "price").repartition(tasks, *day)
               .groupBy(*day, "ts").agg(*[F.max(F.when(F.col("zone") == zone, F.col("price"))).alias(f"price_{zone}") for zone in zones]))
    dates = moments.groupBy(*day).agg(F.min("ts").alias("begins"), *[
        F.max_by(f"price_{zone}", F.when(F.col(f"price_{zone}").isNotNull(), F.col("ts"))).alias(f"last_{zone}") for zone in zones])
    by_date = Window.partitionBy(*MARKET).orderBy("price_date")
    before = by_date.rowsBetween(Window.unboundedPreceding, -1)
    carried = dates.join(windows, MARKET).select(
        *day, "opens", F.lead("begins", 1).over(by_date).alias("next_begins"),
        *[F.last(f"last_{zone}", ignorenulls=True).over(before).alias(f"carried_{zone}") for zone in zones])

    in_order = Window.partitionBy(*day).orderBy("ts")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prices = {zone: F.coalesce(F.last(f"price_{zone}", ignorenulls=True).over(so_far), f"carried_{zone}") for zone in zones}
    held = (moments.join(carried.repartition(tasks, *day).hint("shuffle_hash"), day)
            .select(*day, F.greatest("ts", "opens").alias("start"), "opens",
                    F.coalesce(F.lead("ts").over(in_order), "next_begins", ntz_literal(until)).alias("end"),
                    *[price.alias(f"price_{zone}") for zone, price in prices.items()])
            .filter(F.col("end") > F.col("start")))
    offers = [F.when(F.col(f"price_{zone}").isNotNull(), F.struct(F.col(f"price_{zone}").alias("price"), F.lit(zone).alias("zone"))) for zone in zones]
    held = held.withColumn("cheapest", F.array_min(F.array(*offers))).withColumn(
        "micros", F.expr("cast(timestampdiff(microsecond, start, end) as decimal(18, 0))"))
    moved = F.col("cheapest.zone") != F.lag("cheapest.zone").over(Window.partitionBy(*day).orderBy("start"))
    days = held.withColumn("moved", moved).groupBy(*day, "opens").agg(
        F.sum(F.col("cheapest.price") * F.col("micros")).alias("moving"), F.count_if("moved").alias("moves"),
        F.min_by("cheapest.zone", "start").alias("first_zone"), F.max_by("cheapest.zone", "start").alias("last_zone"),
        *[F.sum(F.col(f"price_{zone}") * F.col("micros")).alias(f"cost_{zone}") for zone in zones])
    moved_at_start = (F.col("first_zone") != F.lag("last_zone").over(by_date)).cast("long")
    totals = days.withColumn("moves", F.col("moves") + F.coalesce(moved_at_start, F.lit(0))).groupBy(*MARKET, "opens").agg(
        F.sum("moving").alias("moving"), F.sum("moves").alias("moves"), *[F.sum(f"cost_{zone}").alias(f"cost_{zone}") for zone in zones])
    fixed = [F.when(F.col(f"cost_{zone}").isNotNull(), F.struct(F.col(f"cost_{zone}").alias("cost"), F.lit(zone).alias("zone"))) for zone in zones]
    best = totals.withColumn("best", F.array_min(F.array(*fixed))).withColumn("zone", F.col("best.zone"))
    length = F.timestamp_diff("MICROSECOND", F.col("opens"), ntz_literal(until))
    return best.join(numbered, ["region", "zone"]).select(
        *MARKET, _hours(length).alias("hours"), F.col("availability_zone").alias("best_zone"),
        _hours(F.col("best.cost")).alias("fixed_cost"), _hours(F.col("moving")).alias("moving_cost"), "moves")


ZONE_MOVE_SAVINGS_SQL = """
with p as (
  select availability_zone as zone, left(availability_zone, -1) as region, instance_type, product_description, ts, max(price) as price
  from spot_prices where ts < timestamp '2026-10-01' group by all),
zones as (select region, instance_type, product_description, zone, min(ts) as first from p group by all),
w as (
  select region, instance_type, product_description, max(first) as opens from zones group by all having count(*) > 1),
moments as (
  select distinct w.*, greatest(p.ts, w.opens) as ts from w join p using (region, instance_type, product_description)),
steps as (
  select *, cast(epoch_us(lead(ts, 1, timestamp '2026-10-01') over (
                   partition by region, instance_type, product_description order by ts)) - epoch_us(ts) as decimal(18, 0)) as held
  from moments),
priced as (
  select s.*, z.zone, p.price
  from steps s join zones z using (region, instance_type, product_description)
  asof join p on p.zone = z.zone and p.instance_type = s.instance_type and p.product_description = s.product_description and p.ts <= s.ts),
fixed as (
  select region, instance_type, product_description, zone, sum(price * held) as cost from priced group by all),
best as (
  select * from fixed
  qualify row_number() over (partition by region, instance_type, product_description order by cost, zone) = 1),
cheapest as (
  select * from priced
  qualify row_number() over (partition by region, instance_type, product_description, ts order by price, zone) = 1),
moved as (
  select *, zone <> lag(zone) over (partition by region, instance_type, product_description order by ts) as moves from cheapest),
moving as (
  select region, instance_type, product_description, sum(held) as hours, sum(price * held) as cost,
         count(*) filter (where moves) as moves
  from moved group by all)
select region, instance_type, product_description, cast(m.hours as double) / 3.6e9 as hours, b.zone as best_zone,
       cast(b.cost as double) / 3.6e9 as fixed_cost, cast(m.cost as double) / 3.6e9 as moving_cost, m.moves
from best b join moving m using (region, instance_type, product_description)
"""


def gpu_price_index(spot: DataFrame, instance_types: DataFrame) -> DataFrame:
    """Daily price index of each GPU model, 100 on its first date.

    The index follows the mean relative move of the series that had a price the
    day before. A series counts with its last price, however old, so that new and rarely observed ones do not
    move it. Only days on which a series was observed are computed; on others it does not move.
    """
    models = (instance_types.select("instance_type", F.col("gpus")[0]["name"].alias("gpu_name"),
                                    F.expr("aggregate(gpus, 0L, (n, g) -> n + coalesce(g.count, 0))").alias("gpu_count"))
              .filter("gpu_count > 0 and gpu_name is not null").select("instance_type", "gpu_name"))
    used = spot.filter("price > 0").join(broadcast_if_small(models), "instance_type")
    closing = (used.groupBy("gpu_name", *SPOT_SERIES_KEY, F.to_date("ts").alias("index_date"))
               .agg(F.max(F.struct("ts", "price"))["price"].cast("double").alias("price")))
    before = F.lag("price").over(Window.partitionBy("gpu_name", *SPOT_SERIES_KEY).orderBy("index_date"))
    days = (closing.withColumn("before", before).groupBy("gpu_name", "index_date")
            .agg(F.sum(F.log(F.col("price") / F.col("before"))).alias("moved"), F.count_if(F.col("before").isNull()).alias("new")))
    last = used.agg(F.to_date(F.max("ts")).alias("last")).scalar()
    dates = (days.groupBy("gpu_name").agg(F.min("index_date").alias("first"))
             .select("gpu_name", F.explode(F.sequence("first", last, F.expr("interval 1 day"))).alias("index_date")))
    by_date = Window.partitionBy("gpu_name").orderBy("index_date")
    counted = dates.join(days, ["gpu_name", "index_date"], "left").withColumn("series_count", F.sum(F.coalesce("new", F.lit(0))).over(by_date))
    mean = F.coalesce(F.col("moved") / F.lag("series_count").over(by_date), F.lit(0.0))
    return counted.withColumn("mean", mean).select("gpu_name", "index_date", "series_count",
                                                   (100 * F.exp(F.sum("mean").over(by_date))).alias("price_index"))


GPU_SPOT_PRICE_INDEX_SQL = """
with models as (
  select instance_type, gpus[1].name as gpu_name from instance_types
  where gpus[1].name is not null and list_sum(list_transform(gpus, lambda g: coalesce(g.count, 0))) > 0),
p as (
  select gpu_name, availability_zone, instance_type, product_description, ts, max(price) as price
  from spot_prices join models using (instance_type) where price > 0 group by all),
dates as (
  select gpu_name, unnest(generate_series(date_trunc('day', min(ts)), (select max(ts) from p), interval 1 day)) as midnight
  from p group by gpu_name),
series as (select distinct gpu_name, availability_zone, instance_type, product_description from p),
asked as (select *, midnight + interval 1 day as closes from dates join series using (gpu_name)),
closing as (
  select a.*, cast(p.price as double) as price
  from asked a asof join p on p.availability_zone = a.availability_zone and p.instance_type = a.instance_type
    and p.product_description = a.product_description and p.ts < a.closes),
moves as (
  select *, ln(price / lag(price) over (partition by availability_zone, instance_type, product_description order by midnight)) as move
  from closing),
means as (select gpu_name, midnight, count(*) as series_count, coalesce(avg(move), 0) as mean from moves group by all)
select gpu_name, cast(midnight as date) as index_date, series_count,
       100 * exp(sum(mean) over (partition by gpu_name order by midnight)) as price_index
from means
"""
