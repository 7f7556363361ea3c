"""Landed spot-price history pages: flattening, fetch-order sampling and coverage-driven paging.

A request for one hour of one region returns pages 0, 1, ... each holding an
array of items. A page may have been landed more than once; of copies equal
in (region, start_time, page_no) only the smallest page_id counts. Superseded
copies are found by their keys and ids alone and then left out, so the items of
a page are not moved to choose a copy. Item order within a request is (region fetch order,
page_no, array position); "first item per key" is a ``min_by`` on that order.
Ordering is only ever applied to page-level rows of one request (a handful of
pages), never to items of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exprs import iso_utc_timestamp, plain_decimal, region_rank
from pricetide.functions.joins import broadcast_if_small
from pricetide.operators.watchlist import expected_pairs

PAGE_KEY = ["region", "start_time", "page_no"]
REQUEST_KEY = ["region", "start_time"]
ITEM_KEY = ["instance_type", "product_description"]
# Most pages a coverage-driven fetch reads per region and hour.
MAX_PAGES = 10
# Most ids of superseded copies that are sent to all tasks; beyond it, pages are shuffled by id.
SUPERSEDED_IDS = 5_000_000

TYPED_ITEM_COLUMNS = ["page_id", "item_pos", "region", "start_time", "page_no", "ts", "availability_zone",
                      "instance_type", "product_description", "price"]


def canonical_pages(spot_pages: DataFrame) -> DataFrame:
    """One copy per (region, start_time, page_no): the one with the smallest page_id."""
    keys = spot_pages.select("page_id", *PAGE_KEY)
    repeated = (keys.groupBy(*(F.col(key).alias(f"same_{key}") for key in PAGE_KEY))
                .agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1"))
    same = [F.col(key).eqNullSafe(F.col(f"same_{key}")) for key in PAGE_KEY]
    superseded = keys.join(repeated, [*same, F.col("page_id") > F.col("first_id")], "left_semi").select("page_id")
    return (spot_pages.join(broadcast_if_small(superseded, SUPERSEDED_IDS), "page_id", "left_anti")
            .select(*PAGE_KEY, "page_id", "fetched_at", "next_token", "spot_price_history"))


def page_items(pages: DataFrame) -> DataFrame:
    """Items of the pages with their 0-based array position (empty arrays give no rows)."""
    return pages.select("page_id", *PAGE_KEY, F.posexplode("spot_price_history").alias("item_pos", "item")) \
        .select("page_id", F.col("item_pos").cast("int").alias("item_pos"), *PAGE_KEY,
                F.col("item.observed_at").alias("observed_at"),
                F.col("item.availability_zone").alias("availability_zone"),
                F.col("item.instance_type").alias("instance_type"),
                F.col("item.product_description").alias("product_description"),
                F.col("item.price").alias("price_text"))


def with_typed_values(items: DataFrame) -> DataFrame:
    """Add ``ts`` (UTC wall-clock) and ``price`` (5 decimals) read strictly, and the first failure reason."""
    ts = iso_utc_timestamp("observed_at")
    price = plain_decimal("price_text", 19, 5)
    return (items.withColumn("ts", ts).withColumn("price", price)
            .withColumn("reason", F.when(F.col("observed_at").isNull(), F.lit("null_timestamp"))
                        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
                        .when(F.col("price_text").isNull(), F.lit("null_price"))
                        .when(F.col("price").isNull(), F.lit("bad_price"))))


def flatten_pages(spot_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed spot rows of the canonical pages, and the quarantined items that cannot be read.

    Returns ``(rows, quarantine)``; quarantine rows carry page_id, item_pos,
    the reason and the raw observed_at and price text.
    """
    typed = with_typed_values(page_items(canonical_pages(spot_pages)))
    rows = typed.filter(F.col("reason").isNull()).select(*TYPED_ITEM_COLUMNS)
    bad = typed.filter(F.col("reason").isNotNull()).select(
        "page_id", "item_pos", "reason", "observed_at", "price_text")
    return rows, bad


def ingest_pages(spot_pages: DataFrame) -> DataFrame:
    """Typed spot rows of the landed pages (one copy per page; unreadable items left out)."""
    return flatten_pages(spot_pages)[0]


_SQL_CANONICAL = """
canon as (select * from (select *, row_number() over (partition by region, start_time, page_no order by page_id) as k
                         from spot_pages) c where k = 1),
items as (select page_id, region, start_time, page_no, next_token,
                 cast(generate_subscripts(spot_price_history, 1) - 1 as integer) as item_pos,
                 unnest(spot_price_history) as it
          from canon)
"""
_SQL_TS = ("case when regexp_full_match(it.observed_at, "
           "'([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+]00:00)') "
           "then try_cast(replace(regexp_replace(it.observed_at, '(Z|[+]00:00)$', ''), 'T', ' ') as timestamp) end")
_SQL_PRICE = ("case when regexp_full_match(it.price, '[+-]?[0-9]+([.][0-9]+)?') "
              "then try_cast(it.price as decimal(19,5)) end")

INGEST_SPOT_PAGES_SQL = f"""
with {_SQL_CANONICAL},
typed as (select page_id, item_pos, region, start_time, page_no, {_SQL_TS} as ts,
                 it.availability_zone as availability_zone, it.instance_type as instance_type,
                 it.product_description as product_description, {_SQL_PRICE} as price
          from items)
select * from typed where ts is not null and price is not null
"""


def _fetch_order() -> F.Column:
    return F.struct(region_rank("region").alias("r"), F.col("page_no"), F.col("item_pos"))


def first_items(items: DataFrame) -> DataFrame:
    """Per (start_time, type, product): the first item in fetch order, values as landed."""
    first = F.min_by(F.struct("region", "availability_zone", "observed_at", "price_text"), _fetch_order())
    return (items.groupBy("start_time", *ITEM_KEY).agg(first.alias("f"))
            .select("start_time", *ITEM_KEY, "f.region", "f.availability_zone", "f.observed_at",
                    F.col("f.price_text").alias("price")))


def first_price_per_key(spot_pages: DataFrame) -> DataFrame:
    """For each requested hour, the first item per type and product across regions in fetch order."""
    return first_items(page_items(canonical_pages(spot_pages)))


FIRST_PRICE_PER_KEY_SQL = f"""
with {_SQL_CANONICAL},
ranked as (select start_time, it.instance_type as instance_type, it.product_description as product_description,
                  region, it.availability_zone as availability_zone, it.observed_at as observed_at, it.price as price,
                  row_number() over (partition by start_time, it.instance_type, it.product_description
                                     order by case region when 'us-east-1' then 1 when 'us-east-2' then 2
                                              when 'us-west-1' then 3 when 'us-west-2' then 4 else 5 end,
                                              page_no, item_pos) as n
           from items)
select start_time, instance_type, product_description, region, availability_zone, observed_at, price
from ranked where n = 1
"""


def running_distinct_keys(spot_pages: DataFrame) -> DataFrame:
    """Per request page: pages, items and distinct (type, product) pairs seen so far.

    A pair counts on the first page it appears on; running sums over a
    request's few page-level rows give the totals.
    """
    pages = canonical_pages(spot_pages)
    items = page_items(pages)
    first_seen = (items.groupBy(*REQUEST_KEY, *ITEM_KEY).agg(F.min("page_no").alias("page_no"))
                  .groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("new_pairs")))
    page_rows = pages.select(*PAGE_KEY, F.size("spot_price_history").alias("n_items"))
    w = Window.partitionBy(*REQUEST_KEY).orderBy("page_no").rowsBetween(Window.unboundedPreceding, 0)
    return (page_rows.join(first_seen, PAGE_KEY, "left")
            .select(*PAGE_KEY,
                    F.count(F.lit(1)).over(w).alias("fetch_count"),
                    F.sum("n_items").over(w).cast("bigint").alias("item_count"),
                    F.sum(F.coalesce("new_pairs", F.lit(0))).over(w).cast("bigint").alias("distinct_count")))


RUNNING_DISTINCT_KEYS_SQL = f"""
with {_SQL_CANONICAL},
firsts as (select region, start_time, min(page_no) as page_no from items
           group by region, start_time, it.instance_type, it.product_description),
newp as (select region, start_time, page_no, count(*) as new_pairs from firsts group by all),
pg as (select c.region, c.start_time, c.page_no, len(c.spot_price_history) as n_items,
              coalesce(n.new_pairs, 0) as new_pairs
       from canon c left join newp n using (region, start_time, page_no))
select region, start_time, page_no,
       count(*) over w as fetch_count, cast(sum(n_items) over w as bigint) as item_count,
       cast(sum(new_pairs) over w as bigint) as distinct_count
from pg window w as (partition by region, start_time order by page_no rows between unbounded preceding and current row)
"""


def read_pages(pages: DataFrame, watchlists: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Keys and ids of the pages a coverage-driven fetch reads, with ``covered`` = all expected pairs seen by then.

    Per (region, start_time) pages are walked by page_no, at most
    ``max_pages``; the walk stops (inclusive) at the first page after which
    every expected pair was seen, or whose next_token is null. ``pages`` has one copy of each page.
    Only keys are ordered; the items themselves stay where they are.
    """
    pairs = expected_pairs(watchlists)
    n_expected = pairs.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    order = Window.partitionBy(*REQUEST_KEY).orderBy("page_no")
    walk = (pages.select(*PAGE_KEY, "page_id", "next_token").withColumn("__step", F.row_number().over(order))
            .filter(F.col("__step") <= max_pages))
    seen = (page_items(pages).join(pairs, ITEM_KEY, "left_semi")
            .groupBy(*REQUEST_KEY, *ITEM_KEY).agg(F.min("page_no").alias("page_no"))
            .groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("__new")))
    running = Window.partitionBy(*REQUEST_KEY).orderBy("__step").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*REQUEST_KEY).orderBy("__step").rowsBetween(Window.unboundedPreceding, -1)
    progress = (walk.join(seen, PAGE_KEY, "left")
                .withColumn("covered", F.sum(F.coalesce("__new", F.lit(0))).over(running) >= n_expected)
                .withColumn("__stop", F.col("covered") | F.col("next_token").isNull())
                .withColumn("__stopped_before",
                            F.coalesce(F.max(F.col("__stop").cast("int")).over(before), F.lit(0)) == 1))
    return progress.filter(~F.col("__stopped_before")).select(*PAGE_KEY, "page_id", "covered")


def pages_until_covered(spot_pages: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Region, hour and page_no of every page a coverage-driven fetch reads, with its coverage flag."""
    return read_pages(canonical_pages(spot_pages), watchlists).select(*PAGE_KEY, "covered")


_SQL_EXPECTED = """
expected as (
  select distinct t.item as instance_type, p.item as product_description
  from (select unnest(items) as item from watchlists where list_name = 'gpu_instances') t,
       (select unnest(items) as item from watchlists where list_name = 'product_descriptions') p)
"""

_SQL_READ_PAGES = f"""
{_SQL_CANONICAL},
{_SQL_EXPECTED},
walk as (select *, row_number() over (partition by region, start_time order by page_no) as step from canon),
walk10 as (select * from walk where step <= 10),
witems as (select w.region, w.start_time, w.page_no, it.instance_type as instance_type,
                  it.product_description as product_description
           from (select region, start_time, page_no, unnest(spot_price_history) as it from walk10) w),
firsts as (select region, start_time, min(page_no) as page_no from witems i
           where exists (select 1 from expected e where e.instance_type = i.instance_type
                         and e.product_description = i.product_description)
           group by region, start_time, instance_type, product_description),
newp as (select region, start_time, page_no, count(*) as new_pairs from firsts group by all),
prog as (select w.*, sum(coalesce(n.new_pairs, 0)) over r >= (select count(*) from expected) as covered
         from walk10 w left join newp n using (region, start_time, page_no)
         window r as (partition by region, start_time order by step rows between unbounded preceding and current row)),
stops as (select *, coalesce(max(case when covered or next_token is null then 1 else 0 end) over
                   (partition by region, start_time order by step rows between unbounded preceding and 1 preceding), 0)
                   as stopped_before
          from prog),
readp as (select * from stops where stopped_before = 0)
"""

PAGES_UNTIL_COVERED_SQL = f"""
with {_SQL_READ_PAGES}
select region, start_time, page_no, covered from readp
"""


def sample_by_coverage(spot_pages: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Coverage-driven sample per hour: first readable price per type and product across regions."""
    pages = canonical_pages(spot_pages)
    read = broadcast_if_small(read_pages(pages, watchlists).select("page_id"), SUPERSEDED_IDS)
    chosen = first_items(page_items(pages.join(read, "page_id", "left_semi"))).withColumnRenamed("price", "price_text")
    typed = (chosen.withColumn("ts", iso_utc_timestamp("observed_at"))
             .withColumn("price", plain_decimal("price_text", 19, 5)))
    return (typed.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())
            .select("start_time", *ITEM_KEY, "availability_zone", "ts", "price"))


SAMPLE_SPOT_BY_COVERAGE_SQL = f"""
with {_SQL_READ_PAGES},
ritems as (select region, start_time, page_no, cast(generate_subscripts(spot_price_history, 1) - 1 as integer) as item_pos,
                  unnest(spot_price_history) as it from readp),
ranked as (select start_time, it.instance_type as instance_type, it.product_description as product_description,
                  it.availability_zone as availability_zone, {_SQL_TS} as ts, {_SQL_PRICE} as price,
                  row_number() over (partition by start_time, it.instance_type, it.product_description
                                     order by case region when 'us-east-1' then 1 when 'us-east-2' then 2
                                              when 'us-west-1' then 3 when 'us-west-2' then 4 else 5 end,
                                              page_no, item_pos) as n
           from ritems)
select start_time, instance_type, product_description, availability_zone, ts, price
from ranked where n = 1 and ts is not null and price is not null
"""
