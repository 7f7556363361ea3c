"""Hourly spot sync: plan missing hours, take their landed pages, keep one price per key, save, dedup."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.exprs import iso_utc_timestamp, ntz_literal, plain_decimal
from pricetide.operators import ledger
from pricetide.operators.spot import SPOT_COLUMNS
from pricetide.operators.spot import dedup as dedup_rows
from pricetide.operators.spot_pages import canonical_pages, first_items, page_items
from pricetide.schemas import MAIN_SEARCH, SPOT_OBSERVATION_KEY
from pricetide.session import checkpoint_dir
from pricetide.sources.store import TableStore, with_new_ids

SYNC_COLUMNS = ["start_time", "ts", "availability_zone", "instance_type", "product_description", "price"]


def sync_rows(spark: SparkSession, query_runs: DataFrame, spot_pages: DataFrame,
              as_of: dt.date = ledger.DEFAULT_AS_OF, batch_hours: int = ledger.BATCH_HOURS) -> DataFrame:
    """Rows a sync appends: per planned hour, the first readable item per (type, product) in fetch order.

    The planned hours (at most ``batch_hours``) are a small set joined to the
    pages by start_time; the unreadable first items are left out here and
    quarantined by ``sync_quarantine``.
    """
    typed = _chosen_items(spark, query_runs, spot_pages, as_of, batch_hours)
    return typed.filter(F.col("ts").isNotNull() & F.col("price").isNotNull()).select(*SYNC_COLUMNS)


def sync_quarantine(spark: SparkSession, query_runs: DataFrame, spot_pages: DataFrame,
                    as_of: dt.date = ledger.DEFAULT_AS_OF, batch_hours: int = ledger.BATCH_HOURS) -> DataFrame:
    """Chosen first items whose timestamp or price cannot be read."""
    typed = _chosen_items(spark, query_runs, spot_pages, as_of, batch_hours)
    return typed.filter(F.col("ts").isNull() | F.col("price").isNull()).select(
        "start_time", "instance_type", "product_description", "region", "availability_zone",
        "observed_at", F.col("price_text").alias("price"))


def _chosen_items(spark, query_runs, spot_pages, as_of, batch_hours) -> DataFrame:
    planned = ledger.next_hours_batch(spark, query_runs, as_of, batch_hours)
    pages = spot_pages.join(planned, "start_time", "left_semi")
    chosen = first_items(page_items(canonical_pages(pages))).withColumnRenamed("price", "price_text")
    return (chosen.withColumn("ts", iso_utc_timestamp("observed_at"))
            .withColumn("price", plain_decimal("price_text", 19, 5)))


SYNC_SPOT_PRICES_SQL = """
with planned as (
  select start_time from (
    select cast(d as timestamp) + to_hours(h) as start_time
    from range(date '2026-07-02', date '2026-10-01', interval 1 day) t(d), range(0, 24) u(h)) g
  where start_time not in (select start_time from query_runs where search = 'GpuMlMain')
  order by start_time desc limit 250),
canon as (select * from (select *, row_number() over (partition by region, start_time, page_no order by page_id) as k
                         from spot_pages where start_time in (select start_time from planned)) c where k = 1),
items as (select region, start_time, page_no, cast(generate_subscripts(spot_price_history, 1) - 1 as integer) as item_pos,
                 unnest(spot_price_history) as it from canon),
ranked as (select start_time, it.instance_type as instance_type, it.product_description as product_description,
                  it.availability_zone as availability_zone,
                  case when regexp_full_match(it.observed_at,
                       '([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+]00:00)')
                       then try_cast(replace(regexp_replace(it.observed_at, '(Z|[+]00:00)$', ''), 'T', ' ') as timestamp)
                  end as ts,
                  case when regexp_full_match(it.price, '[+-]?[0-9]+([.][0-9]+)?')
                       then try_cast(it.price as decimal(19,5)) end as price,
                  row_number() over (partition by start_time, it.instance_type, it.product_description
                                     order by case region when 'us-east-1' then 1 when 'us-east-2' then 2
                                              when 'us-west-1' then 3 when 'us-west-2' then 4 else 5 end,
                                              page_no, item_pos) as n
           from items)
select start_time, ts, availability_zone, instance_type, product_description, price
from ranked where n = 1 and ts is not null and price is not null
"""


@dataclass
class SyncResult:
    """What one spot sync did."""
    hours_queried: int
    prices_inserted: int
    duplicates_deleted: int
    elapsed_ms: int

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [tuple(asdict(self).values())],
            "hours_queried bigint, prices_inserted bigint, duplicates_deleted bigint, elapsed_ms bigint")


# Log note of a spot table version written by deduplication; the sync keeps
# such a version free of repeats by appending only new observations.
CLEAN_NOTE = "dedup"


def dedup_table(store: TableStore, table: str = "spot_prices") -> int:
    """Write the deduplicated rows of ``table`` as its next version; returns the rows removed.

    The new version is range-partitioned and sorted by ``ts`` so that files
    and row groups cover narrow time ranges, which lets time filters (such as
    the sync's check of new rows) skip most of the table.
    """
    current = store.read(table)
    before = current.count()
    clustered = dedup_rows(current).repartitionByRange("ts", "id").sortWithinPartitions("ts", "id")
    store.write_version(table, clustered, note=CLEAN_NOTE)
    after = store.read(table).count()
    return before - after


def new_observations(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows whose observation is in neither ``existing`` nor an earlier (smaller id) row of ``rows``.

    ``existing`` is only read within the time range of ``rows`` (a pushed
    filter), and only its rows matching a new key are carried to the final
    anti join, so the cost follows the size of ``rows``, not of the table.
    """
    firsts = dedup_rows(rows)
    bounds = firsts.agg(F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if bounds["lo"] is None:
        return firsts
    keys = firsts.select(*SPOT_OBSERVATION_KEY)
    hits = (existing.filter((F.col("ts") >= ntz_literal(bounds["lo"])) & (F.col("ts") <= ntz_literal(bounds["hi"])))
            .select(*SPOT_OBSERVATION_KEY).join(keys, SPOT_OBSERVATION_KEY, "left_semi").distinct())
    return firsts.join(hits, SPOT_OBSERVATION_KEY, "left_anti")


def run_spot_sync(spark: SparkSession, store: TableStore, spot_pages: DataFrame,
                  as_of: dt.date = ledger.DEFAULT_AS_OF, batch_hours: int = ledger.BATCH_HOURS) -> SyncResult:
    """One hourly spot sync against the tables of ``store``.

    Steps: plan the newest missing hours (frozen in a table under the
    checkpoint folder, because appending the ledger changes the plan; their
    time span is pushed to the page scan as a range filter), keep
    the first readable item per (type, product) of each planned hour,
    quarantine unreadable chosen items, give the prices new ids, append one
    ledger row per planned hour even without prices, and deduplicate.

    Deduplication keeps the lowest id per observation. When the current
    price-table version was written by deduplication it holds no repeats, so
    only the new rows can repeat anything: they are checked against the
    table within their own time range and only new observations are
    appended (the same rows and counts as appending all and deduplicating,
    without rewriting the table). Otherwise all rows are appended and the
    whole table is deduplicated into a new version.
    """
    started = time.monotonic()
    run_dir = f"{checkpoint_dir(spark)}/spot-sync-{uuid.uuid4().hex}"
    runs = store.read("query_runs")
    ledger.next_hours_batch(spark, runs, as_of, batch_hours).write.parquet(f"{run_dir}/planned")
    planned = spark.read.parquet(f"{run_dir}/planned")
    hours = planned.count()

    span = planned.agg(F.min("start_time").alias("lo"), F.max("start_time").alias("hi")).first()
    if span["lo"] is not None:
        spot_pages = spot_pages.filter((F.col("start_time") >= ntz_literal(span["lo"]))
                                       & (F.col("start_time") <= ntz_literal(span["hi"])))
    pages = spot_pages.join(planned, "start_time", "left_semi")
    chosen = first_items(page_items(canonical_pages(pages))).withColumnRenamed("price", "price_text")
    typed = (chosen.withColumn("ts", iso_utc_timestamp("observed_at"))
             .withColumn("price", plain_decimal("price_text", 19, 5)))
    typed.write.parquet(f"{run_dir}/chosen")
    chosen_rows = spark.read.parquet(f"{run_dir}/chosen")
    good = chosen_rows.filter(F.col("ts").isNotNull() & F.col("price").isNotNull())
    bad = chosen_rows.filter(F.col("ts").isNull() | F.col("price").isNull())
    if not bad.isEmpty():
        store.append("spot_quarantine", bad.select(
            "start_time", "instance_type", "product_description", "region", "availability_zone",
            "observed_at", F.col("price_text").alias("price")))

    spot = store.read("spot_prices")
    with_new_ids(good.select(*SPOT_COLUMNS[1:]), store.next_id("spot_prices")).write.parquet(f"{run_dir}/new_rows")
    new_rows = spark.read.parquet(f"{run_dir}/new_rows")
    inserted = new_rows.count()
    if store.current_note("spot_prices") == CLEAN_NOTE:
        kept = new_observations(new_rows, spot)
        kept.write.parquet(f"{run_dir}/kept_rows")
        kept = spark.read.parquet(f"{run_dir}/kept_rows")
        removed = inserted - kept.count()
        store.append("spot_prices", kept.select(*SPOT_COLUMNS))
    else:
        store.append("spot_prices", new_rows)
        removed = None
    with_new_ids(planned.select("start_time", F.lit(MAIN_SEARCH).alias("search")),
                 store.next_id("query_runs")).write.parquet(f"{run_dir}/ledger_rows")
    store.append("query_runs", spark.read.parquet(f"{run_dir}/ledger_rows"))
    if removed is None:
        removed = dedup_table(store, "spot_prices")
    return SyncResult(hours, inserted, removed, int((time.monotonic() - started) * 1000))


def backfill(spark: SparkSession, store: TableStore, spot_pages: DataFrame,
             as_of: dt.date = ledger.DEFAULT_AS_OF, batch_hours: int = ledger.BATCH_HOURS) -> DataFrame:
    """Repeat the spot sync until no hour of the window is missing from the ledger.

    Every sync ledgers all its planned hours, so each sync shrinks the
    missing set by up to ``batch_hours``. A sync that leaves as many hours
    missing as before raises an error. Returns one summary row per sync.
    """
    results = []
    missing = ledger.hours_to_fetch(spark, store.read("query_runs"), as_of).count()
    while missing:
        r = run_spot_sync(spark, store, spot_pages, as_of, batch_hours)
        before, missing = missing, ledger.hours_to_fetch(spark, store.read("query_runs"), as_of).count()
        if missing >= before:
            raise RuntimeError(f"the last sync recorded no hour; {missing} hours are still missing from the ledger")
        results.append((len(results) + 1, r.hours_queried, r.prices_inserted, r.duplicates_deleted, r.elapsed_ms))
    return spark.createDataFrame(
        results, "sync_no int, hours_queried bigint, prices_inserted bigint, duplicates_deleted bigint, "
                 "elapsed_ms bigint")
