"""Entry points: each report run over a folder of stored tables.

Every function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``) and returns the report as a lazy DataFrame.
Some take further parameters, whose defaults are those of the underlying operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pricetide.operators import audit, changes, discount, forecast, holding, ledger, offers, pricelist, spot, spot_pages, watchlist
from pricetide.plans import spot_sync
from pricetide.sources.tables import Tables


# Spot observations -------------------------------------------------------

def spot_total_count(spark: SparkSession, folder: str) -> DataFrame:
    """Total number of saved spot observations."""
    return spot.total_count(Tables(spark, folder).spot_prices)


def spot_rows_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Saved spot observations per calendar day."""
    return spot.rows_per_day(Tables(spark, folder).spot_prices)


def spot_rows_per_type(spark: SparkSession, folder: str) -> DataFrame:
    """Saved spot observations per instance type."""
    return spot.rows_per_type(Tables(spark, folder).spot_prices)


def spot_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of spot rows that repeat an earlier observation."""
    return spot.duplicate_count(Tables(spark, folder).spot_prices)


def spot_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The spot rows deduplication would delete, with their rank in the repeat group."""
    return spot.duplicate_rows(Tables(spark, folder).spot_prices)


def dedup_spot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Spot prices with repeated observations removed (lowest id kept)."""
    return spot.dedup(Tables(spark, folder).spot_prices)


def spot_history_by_prefix(spark: SparkSession, folder: str, prefix: str = "p3") -> DataFrame:
    """Ordered spot history of the instance types that start with ``prefix``."""
    return spot.history_by_prefix(Tables(spark, folder).spot_prices, prefix)


def spot_rows_on_date(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 8, 15),
                      availability_zone: str = "us-east-1a", instance_type: str = "g4x.xlarge",
                      product_description: str = "Linux/UNIX") -> DataFrame:
    """Spot rows of one zone, type and product on one date."""
    return spot.rows_on_date(Tables(spark, folder).spot_prices, day, availability_zone, instance_type, product_description)


def spot_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Spot price change events per series."""
    return spot.price_changes(Tables(spark, folder).spot_prices)


def spot_daily_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Daily min, max and mean spot price per series."""
    return spot.daily_price_range(Tables(spark, folder).spot_prices)


def cheapest_zone_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest zone per day, type and product."""
    return spot.cheapest_zone_per_day(Tables(spark, folder).spot_prices)


def approx_spot_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 spot price per instance type."""
    return spot.approx_price_quantiles(Tables(spark, folder).spot_prices)


def approx_distinct_spot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily distinct series and observations."""
    return spot.approx_distinct_keys(Tables(spark, folder).spot_prices)


def gpu_hour_spot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Spot price per GPU-hour of catalogued GPU types."""
    t = Tables(spark, folder)
    return spot.gpu_hour_prices(t.spot_prices, t.instance_types)


# Watchlists and coverage ---------------------------------------------------

def watchlist_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Parameter lists flattened to one row per entry."""
    return watchlist.entries(Tables(spark, folder).watchlists)


def gpu_watchlist_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Spot rows of the GPU types on the watchlist."""
    t = Tables(spark, folder)
    return watchlist.watchlist_prices(t.spot_prices, t.watchlists)


def gpu_type_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted catalogue types of the tracked GPU families."""
    return watchlist.gpu_type_catalog(Tables(spark, folder).instance_types)


def coverage_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Expected GPU type/product pairs never seen per zone."""
    t = Tables(spark, folder)
    return watchlist.coverage_gap(t.spot_prices, t.watchlists)


def coverage_hit(spark: SparkSession, folder: str) -> DataFrame:
    """Expected GPU type/product pairs seen per zone."""
    t = Tables(spark, folder)
    return watchlist.coverage_hit(t.spot_prices, t.watchlists)


# Ledger planning -----------------------------------------------------------

def hours_to_fetch(spark: SparkSession, folder: str, as_of: dt.date = ledger.DEFAULT_AS_OF) -> DataFrame:
    """Hours of the 91-day window not yet fetched."""
    return ledger.hours_to_fetch(spark, Tables(spark, folder).query_runs, as_of)


def days_to_fetch(spark: SparkSession, folder: str, as_of: dt.date = ledger.DEFAULT_AS_OF) -> DataFrame:
    """Days of the 91-day window without any fetched hour."""
    return ledger.days_to_fetch(spark, Tables(spark, folder).query_runs, as_of)


def next_hours_batch(spark: SparkSession, folder: str, as_of: dt.date = ledger.DEFAULT_AS_OF) -> DataFrame:
    """The newest 250 unfetched hours."""
    return ledger.next_hours_batch(spark, Tables(spark, folder).query_runs, as_of)


def ledger_rows_for_batch(spark: SparkSession, folder: str, as_of: dt.date = ledger.DEFAULT_AS_OF) -> DataFrame:
    """Ledger rows a sync records for its batch of hours."""
    return ledger.ledger_rows_for_batch(spark, Tables(spark, folder).query_runs, as_of)


def unparsed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Price-list files with no parsed rows yet."""
    t = Tables(spark, folder)
    return ledger.unparsed_files(spark, t.price_files, t.on_demand_prices)


def urls_fetched(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct urls of downloaded price-list files."""
    return ledger.urls_fetched(Tables(spark, folder).price_files)


# Price-list files ------------------------------------------------------------

def price_file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Header field count and missing required columns per price-list file."""
    return pricelist.header_check(Tables(spark, folder).price_files)


def parse_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw price-list line parsed by its file's header, with a parse flag."""
    t = Tables(spark, folder)
    return pricelist.parse_rows(t.price_rows, t.price_files)


def parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw price-list lines that cannot be parsed, with the first reason."""
    t = Tables(spark, folder)
    return pricelist.quarantine(t.price_rows, t.price_files)


def parse_price_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of unparsed price-list files that parse completely."""
    t = Tables(spark, folder)
    return pricelist.parse_backlog(spark, t.price_files, t.price_rows, t.on_demand_prices)


def row_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines with file id and row id prepended as quoted CSV fields."""
    return pricelist.row_provenance(Tables(spark, folder).price_rows)


def file_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Header and up to 99 distinct data lines per price-list file."""
    t = Tables(spark, folder)
    return pricelist.file_preview(t.price_files, t.price_rows)


def file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Price-list version and version date of each downloaded file."""
    return pricelist.file_versions(Tables(spark, folder).price_files)


def version_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price-list versions from 2023 on, newest first."""
    return pricelist.version_index(Tables(spark, folder).offer_index_docs)


def price_list_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Price lists of the fetched regions from the catalogue documents."""
    return pricelist.price_list_catalog(Tables(spark, folder).offer_index_docs)


def urls_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Price-list urls of recent versions not downloaded yet."""
    t = Tables(spark, folder)
    return pricelist.urls_to_fetch(t.offer_index_docs, t.price_files)


# On-demand price changes -------------------------------------------------------

def price_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max and count of GPU prices per contract-term group."""
    return changes.group_summary(Tables(spark, folder).on_demand_prices)


def price_group_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """md5 price-group key per seven-column group."""
    return changes.group_hashes(Tables(spark, folder).on_demand_prices)


def sql_license_flag(spark: SparkSession, folder: str) -> DataFrame:
    """SQL-licence flag of every on-demand row."""
    return changes.sql_license_flag(Tables(spark, folder).on_demand_prices)


def contract_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct contract-term combinations for GPU instances."""
    return changes.contract_terms(Tables(spark, folder).on_demand_prices)


def price_cuts(spark: SparkSession, folder: str, ordered: bool = False) -> DataFrame:
    """Range and history of g4 RHEL No-Upfront hourly one-year GPU groups."""
    return changes.price_cuts(Tables(spark, folder).on_demand_prices, ordered)


def recent_price_changes(spark: SparkSession, folder: str, cutoff: dt.date = changes.RECENT_CUTOFF,
                         ordered: bool = False) -> DataFrame:
    """Price-cut history after ``cutoff``."""
    return changes.recent_price_changes(Tables(spark, folder).on_demand_prices, cutoff, ordered)


def changed_group_history(spark: SparkSession, folder: str, cutoff: dt.date = changes.CHANGED_GROUP_CUTOFF,
                          ordered: bool = False) -> DataFrame:
    """History of RHEL dedicated hourly GPU groups with a varying, recently changed price."""
    return changes.changed_group_history(Tables(spark, folder).on_demand_prices, cutoff, ordered)


def price_differentials(spark: SparkSession, folder: str, from_date: dt.date = changes.DIFFERENTIALS_FROM,
                        ordered: bool = False) -> DataFrame:
    """Prices of varying GPU groups traced to their price-list version."""
    t = Tables(spark, folder)
    return changes.price_differentials(t.on_demand_prices, t.price_files, from_date, ordered)


def daily_representative_prices(spark: SparkSession, folder: str, region: str = changes.REPORT_REGION) -> DataFrame:
    """One row per group and date for the hourly groups of a region whose price moved."""
    return changes.daily_representative_prices(Tables(spark, folder).on_demand_prices, region)


def price_moves_by_group(spark: SparkSession, folder: str, region: str = changes.REPORT_REGION) -> DataFrame:
    """Distinct dated prices per GPU price group whose price moved, with SQL flag."""
    return changes.price_moves_by_group(Tables(spark, folder).on_demand_prices, region)


def rate_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of on-demand prices per rate."""
    return changes.rate_price_changes(Tables(spark, folder).on_demand_prices)


# Spot pages ------------------------------------------------------------------

def ingest_spot_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed spot rows of the landed pages."""
    return spot_pages.ingest_pages(Tables(spark, folder).spot_pages)


def first_price_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """First item per type and product per requested hour."""
    return spot_pages.first_price_per_key(Tables(spark, folder).spot_pages)


def running_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Running page, item and distinct pair counts per request."""
    return spot_pages.running_distinct_keys(Tables(spark, folder).spot_pages)


def pages_until_covered(spark: SparkSession, folder: str) -> DataFrame:
    """Pages a coverage-driven fetch reads."""
    t = Tables(spark, folder)
    return spot_pages.pages_until_covered(t.spot_pages, t.watchlists)


def sample_spot_by_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage-driven first price per type and product per hour."""
    t = Tables(spark, folder)
    return spot_pages.sample_by_coverage(t.spot_pages, t.watchlists)


def sync_spot_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Rows one hourly spot sync appends for its planned hours."""
    t = Tables(spark, folder)
    return spot_sync.sync_rows(spark, t.query_runs, t.spot_pages)


def spot_discount_vs_on_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spot ranges beside the on-demand hourly price in effect for the same type, region and OS."""
    t = Tables(spark, folder)
    return discount.spot_discount_vs_on_demand(t.spot_prices, t.on_demand_prices)


def spot_price_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of price changes and largest move per spot series."""
    return spot.price_volatility(Tables(spark, folder).spot_prices)


def price_list_version_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rates added, removed and repriced between consecutive price-list versions per region."""
    t = Tables(spark, folder)
    return changes.version_diff(t.on_demand_prices, t.price_files)


def spot_history_request(spark: SparkSession, folder: str, zones: tuple = spot.REQUEST_ZONES, types: tuple = (),
                         start: dt.datetime = spot.REQUEST_START, end: dt.datetime | None = None) -> DataFrame:
    """Prices of zones and instance types in a time window, one hour by default, and those in effect at its start.

    Without ``types``, those of the watchlist of GPU types count.
    """
    t = Tables(spark, folder)
    types = types or [row.item for row in watchlist.list_items(t.watchlists, watchlist.GPU_LIST).collect()]
    return spot.history_request(t.spot_prices, zones, types, start, end or start + dt.timedelta(hours=1))


# Prices over time and offers compared ------------------------------------------

def spot_running_cost(spark: SparkSession, folder: str, until: dt.datetime = holding.DEFAULT_UNTIL) -> DataFrame:
    """Daily cost of running an instance of every spot series without a break."""
    return holding.running_cost(Tables(spark, folder).spot_prices, until)


def zone_move_savings(spark: SparkSession, folder: str, until: dt.datetime = holding.DEFAULT_UNTIL) -> DataFrame:
    """Cost of always moving to the cheapest zone against staying in the best one."""
    return holding.zone_move_savings(Tables(spark, folder).spot_prices, until)


def gpu_spot_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Daily spot price index per GPU model, 100 on its first date."""
    t = Tables(spark, folder)
    return holding.gpu_price_index(t.spot_prices, t.instance_types)


def spot_price_forecast(spark: SparkSession, folder: str, start: dt.date = forecast.DEFAULT_START) -> DataFrame:
    """Expected spot price of every series for two weeks from a date on."""
    return forecast.forecast_prices(Tables(spark, folder).spot_prices, start)


def reserved_offer_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly cost of reserved offers with their upfront fee, and what they save against on demand."""
    return offers.reserved_offer_savings(Tables(spark, folder).on_demand_prices)


def gpu_buying_options(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest price per GPU-hour of each GPU model by region and way to rent it."""
    t = Tables(spark, folder)
    return offers.gpu_buying_options(t.instance_types, t.spot_prices, t.on_demand_prices)


def cheaper_substitutes(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest other instance type that offers at least as much for less."""
    t = Tables(spark, folder)
    return offers.cheaper_substitutes(t.instance_types, t.on_demand_prices)


def audit_stored_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows that break the keys and links the syncs rely on."""
    t = Tables(spark, folder)
    return audit.audit_tables(t.price_files, t.price_rows, t.on_demand_prices, t.query_runs)
