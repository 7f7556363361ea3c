"""Reports on how on-demand prices changed over price-list versions.

Groups are contract-term combinations of ``on_demand_prices``. Group
summaries are hash aggregations; reports that pair a group with its detail
rows join the (small, filtered) summary back to the detail table on the
group columns, where an equality join drops NULL keys. The summary side is
left to AQE, which broadcasts it when its measured size is small and splits
skewed partitions of a sort-merge join otherwise. Representatives of a
(group, date) are picked with ``min_by`` on the row id, an aggregation, so a
hot group is reduced map-side instead of being sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.functions.exprs import first_match, pricegroup
from pricetide.schemas import (CONTRACT_TERM_COLUMNS, PRICE_GROUP_KEY10, PRICE_GROUP_KEY11,
                               PRICE_GROUP_KEY7)

GPU_FAMILY = "GPU instance"
SQL_PATTERN = "(sql|SQL)"
# Filters of the price-cut reports: g4 GPU offers on RHEL, No Upfront, hourly, one-year terms.
PRICE_CUT_TYPE_PREFIX = "g4"
PRICE_CUT_OS = "RHEL"
PRICE_CUT_PURCHASE = "No Upfront"
HOURLY_UNIT = "Hrs"
ONE_YEAR_LEASES = ["1yr", "1 yr"]
RECENT_CUTOFF = dt.date(2023, 1, 1)
CHANGED_GROUP_CUTOFF = dt.date(2022, 1, 1)
DIFFERENTIALS_FROM = dt.date(2022, 9, 1)
REPORT_REGION = "us-east-1"


def _gpu(odp: DataFrame) -> DataFrame:
    return odp.filter(F.col("instance_family") == GPU_FAMILY)


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def group_summary(odp: DataFrame, keys: list[str] = PRICE_GROUP_KEY11) -> DataFrame:
    """Min and max of non-null prices and the row count per group of GPU-instance rows."""
    return _gpu(odp).groupBy(*keys).agg(
        F.min("price_per_unit").alias("min_price"), F.max("price_per_unit").alias("max_price"),
        F.count(F.lit(1)).alias("set_count"))


_K11 = ", ".join(PRICE_GROUP_KEY11)
_K10 = ", ".join(PRICE_GROUP_KEY10)
_K7 = ", ".join(PRICE_GROUP_KEY7)

PRICE_GROUP_SUMMARY_SQL = f"""
select {_K11}, min(price_per_unit) as min_price, max(price_per_unit) as max_price, count(*) as set_count
from on_demand_prices where instance_family = 'GPU instance' group by all
"""


def group_hashes(odp: DataFrame) -> DataFrame:
    """Distinct seven-column price groups with their md5 group key."""
    return odp.select(*PRICE_GROUP_KEY7).distinct().withColumn("pricegroup", pricegroup())


_SQL_ROW_FIELD = ("coalesce(case when {c} = '' or regexp_matches({c}, '[\",\\\\\\\\()\\t\\n\\x0B\\f\\r ]') "
                  "then '\"' || regexp_replace({c}, '([\"\\\\\\\\])', '\\1\\1', 'g') || '\"' else {c} end, '')")
_SQL_PRICEGROUP = ("md5('(' || " + " || ',' || ".join(
    _SQL_ROW_FIELD.format(c=c) for c in ["instance_type", "tenancy", "operating_system", "license_model",
                                         "purchase_option", "offering_class", "purchase_option",
                                         "lease_contract_length"]) + " || ')')")

PRICE_GROUP_HASHES_SQL = f"""
select {_K7}, {_SQL_PRICEGROUP} as pricegroup
from (select distinct {_K7} from on_demand_prices) g
"""


def sql_license_flag(odp: DataFrame) -> DataFrame:
    """Per row: the first 'sql' or 'SQL' in the price description, NULL when absent."""
    return odp.select("id", first_match("price_description", SQL_PATTERN).alias("sql_flag"))


SQL_LICENSE_FLAG_SQL = """
select id, nullif(regexp_extract(price_description, '(sql|SQL)', 1), '') as sql_flag from on_demand_prices
"""


def contract_terms(odp: DataFrame) -> DataFrame:
    """Distinct contract-term combinations offered for GPU instances (values exact)."""
    return _gpu(odp).select(*CONTRACT_TERM_COLUMNS).distinct()


CONTRACT_TERMS_SQL = f"""
select distinct {", ".join(CONTRACT_TERM_COLUMNS)} from on_demand_prices where instance_family = 'GPU instance'
"""


def _price_cut_filter() -> Column:
    return (F.col("instance_type").startswith(PRICE_CUT_TYPE_PREFIX)
            & (F.col("operating_system") == PRICE_CUT_OS)
            & (F.col("purchase_option") == PRICE_CUT_PURCHASE)
            & (F.col("unit") == HOURLY_UNIT)
            & F.col("lease_contract_length").isin(ONE_YEAR_LEASES))


_CUT_COLUMNS = ["instance_type", "min_price", "max_price", "set_count", "effective_date", "price_per_unit",
                "unit", "price_description", "term_type", "lease_contract_length", "purchase_option",
                "offering_class", "current_generation", "tenancy", "operating_system", "license_model"]


def largest_spread_first(df: DataFrame, then: list[str]) -> DataFrame:
    """Order a report by price spread (max - min) descending, then by ``then`` ascending, nulls last."""
    spread = F.abs(F.col("max_price") - F.col("min_price"))
    return df.orderBy(spread.desc_nulls_first(), *[F.col(c).asc_nulls_last() for c in then])


def price_cuts(odp: DataFrame, ordered: bool = False) -> DataFrame:
    """Price range and full history of g4 RHEL No-Upfront hourly one-year GPU offer groups.

    The group filters are on group columns, so they are applied to both sides
    of the join and reach the parquet scan. With ``ordered`` the rows come
    largest spread first, then by group columns and effective date.
    """
    groups = group_summary(odp.filter(_price_cut_filter()))
    detail = odp.filter(_price_cut_filter() & _not_null(PRICE_GROUP_KEY11)).select(
        *PRICE_GROUP_KEY11, "effective_date", "price_per_unit")
    out = groups.join(detail, PRICE_GROUP_KEY11, "inner").select(*_CUT_COLUMNS)
    return largest_spread_first(out, PRICE_GROUP_KEY11 + ["effective_date"]) if ordered else out


_PRICE_CUT_GROUPS_SQL = f"""
g as (select {_K11}, min(price_per_unit) as min_price, max(price_per_unit) as max_price, count(*) as set_count
      from on_demand_prices where instance_family = 'GPU instance' group by all)
"""
_K11_JOIN = " and ".join(f"g.{k} = p.{k}" for k in PRICE_GROUP_KEY11)

PRICE_CUTS_SQL = f"""
with {_PRICE_CUT_GROUPS_SQL}
select g.instance_type, g.min_price, g.max_price, g.set_count, p.effective_date, p.price_per_unit,
       g.unit, g.price_description, g.term_type, g.lease_contract_length, g.purchase_option, g.offering_class,
       g.current_generation, g.tenancy, g.operating_system, g.license_model
from g join on_demand_prices p on {_K11_JOIN}
where starts_with(g.instance_type, 'g4') and g.operating_system = 'RHEL' and g.purchase_option = 'No Upfront'
  and g.unit = 'Hrs' and g.lease_contract_length in ('1yr', '1 yr')
"""


def recent_price_changes(odp: DataFrame, cutoff: dt.date = RECENT_CUTOFF, ordered: bool = False) -> DataFrame:
    """The price-cut history restricted to rows effective strictly after ``cutoff``."""
    out = price_cuts(odp).filter(F.col("effective_date") > F.lit(cutoff))
    return largest_spread_first(out, PRICE_GROUP_KEY11 + ["effective_date"]) if ordered else out


RECENT_PRICE_CHANGES_SQL = f"""
select * from ({PRICE_CUTS_SQL}) c where effective_date > date '2023-01-01'
"""


def changed_group_history(odp: DataFrame, cutoff: dt.date = CHANGED_GROUP_CUTOFF,
                          ordered: bool = False) -> DataFrame:
    """Full history of RHEL dedicated hourly GPU groups whose price varied and that changed recently.

    One aggregation over the rows of the kept groups computes the GPU-row
    summary and the latest effective date of any matching row together; the
    recent-change test is then a group filter, and the history is one join.
    """
    keep = ((F.col("unit") == HOURLY_UNIT) & (F.col("operating_system") == "RHEL")
            & (F.col("tenancy") == "Dedicated"))
    rows = odp.filter(keep)
    is_gpu = F.col("instance_family") == GPU_FAMILY
    groups = (rows.filter(_not_null(PRICE_GROUP_KEY10)).groupBy(*PRICE_GROUP_KEY10).agg(
        F.min(F.when(is_gpu, F.col("price_per_unit"))).alias("min_price"),
        F.max(F.when(is_gpu, F.col("price_per_unit"))).alias("max_price"),
        F.count_if(is_gpu).alias("set_count"),
        F.max("effective_date").alias("__latest"))
        .filter((F.col("set_count") > 0) & (F.col("min_price") != F.col("max_price"))
                & (F.col("__latest") > F.lit(cutoff)))
        .drop("__latest"))
    detail = rows.filter(_not_null(PRICE_GROUP_KEY10)).select(*PRICE_GROUP_KEY10, "effective_date",
                                                               "price_per_unit")
    out = groups.join(detail, PRICE_GROUP_KEY10, "inner").select(
        "instance_type", "effective_date", "price_per_unit", "min_price", "max_price", "set_count",
        *[c for c in PRICE_GROUP_KEY10 if c != "instance_type"])
    if ordered:
        out = out.orderBy(*[F.col(c).asc_nulls_last() for c in PRICE_GROUP_KEY10 + ["effective_date"]])
    return out


_K10_JOIN = " and ".join(f"g.{k} = p.{k}" for k in PRICE_GROUP_KEY10)

CHANGED_GROUP_HISTORY_SQL = f"""
with g as (select {_K10}, min(price_per_unit) as min_price, max(price_per_unit) as max_price, count(*) as set_count
           from on_demand_prices where instance_family = 'GPU instance' group by all),
r as (select g.instance_type, p.effective_date, p.price_per_unit, g.min_price, g.max_price, g.set_count,
             {", ".join(f"g.{k}" for k in PRICE_GROUP_KEY10 if k != "instance_type")}
      from g join on_demand_prices p on {_K10_JOIN}
      where g.unit = 'Hrs' and g.operating_system = 'RHEL' and g.tenancy = 'Dedicated'
        and g.min_price <> g.max_price)
select * from r
where exists (select 1 from r r2 where r2.effective_date > date '2022-01-01' and
              {" and ".join(f"r2.{k} = r.{k}" for k in PRICE_GROUP_KEY10)})
"""


def price_differentials(odp: DataFrame, price_files: DataFrame,
                        from_date: dt.date = DIFFERENTIALS_FROM, ordered: bool = False) -> DataFrame:
    """Prices of varying GPU groups from ``from_date`` on, traced to their price-list file version.

    The detail join ignores the unit, so a row pairs with every group that
    differs from it only in unit.
    """
    key_no_unit = [k for k in PRICE_GROUP_KEY11 if k != "unit"]
    groups = group_summary(odp).drop("set_count").filter(F.col("min_price") != F.col("max_price"))
    detail = (odp.filter((F.col("effective_date") >= F.lit(from_date)) & _not_null(key_no_unit))
              .select(*key_no_unit, "effective_date", "price_per_unit", "file_id"))
    versions = price_files.select(F.col("id").alias("file_id"),
                                  first_match("url", "[0-9]{14}").alias("file_version"))
    out = (groups.join(detail, key_no_unit, "inner")
           .join(versions, "file_id", "inner")
           .select("instance_type", "file_version", "effective_date", "price_per_unit", "min_price",
                   "max_price", "unit", "term_type", "lease_contract_length", "purchase_option",
                   "offering_class", "current_generation", "tenancy", "operating_system", "license_model"))
    return largest_spread_first(out, key_no_unit[:1] + ["unit"] + key_no_unit[2:] + ["effective_date"]) \
        if ordered else out


_KNU_JOIN = " and ".join(f"g.{k} = p.{k}" for k in PRICE_GROUP_KEY11 if k != "unit")

PRICE_DIFFERENTIALS_SQL = f"""
with g as (select {_K11}, min(price_per_unit) as min_price, max(price_per_unit) as max_price
           from on_demand_prices where instance_family = 'GPU instance' group by all)
select g.instance_type, nullif(regexp_extract(f.url, '[0-9]{{14}}'), '') as file_version, p.effective_date,
       p.price_per_unit, g.min_price, g.max_price, g.unit, g.term_type, g.lease_contract_length,
       g.purchase_option, g.offering_class, g.current_generation, g.tenancy, g.operating_system, g.license_model
from g join on_demand_prices p on {_KNU_JOIN}
join price_files f on f.id = p.file_id
where p.effective_date >= date '2022-09-01' and g.min_price <> g.max_price
"""


def _hourly_region_rows(odp: DataFrame, region: str) -> DataFrame:
    return odp.filter((F.col("unit") == HOURLY_UNIT) & (F.col("region_code") == region)
                      & (F.col("price_per_unit") > 0))


def daily_representative_prices(odp: DataFrame, region: str = REPORT_REGION) -> DataFrame:
    """One representative row per seven-column group and effective date, for groups whose price moved.

    The representative of a (group, date) is its row with the smallest id.
    Group min/max come from the per-date minima/maxima, ordered per group
    over at most one row per date.
    """
    rows = _hourly_region_rows(odp, region)
    rep = F.min_by(F.struct("price_per_unit", "sku", "rate_code", "file_id", "row_id"), "id")
    per_date = rows.groupBy(*PRICE_GROUP_KEY7, "effective_date").agg(
        rep.alias("r"), F.min("price_per_unit").alias("__dmin"), F.max("price_per_unit").alias("__dmax"))
    g = Window.partitionBy(*PRICE_GROUP_KEY7)
    ranged = (per_date.withColumn("min_price", F.min("__dmin").over(g))
              .withColumn("max_price", F.max("__dmax").over(g))
              .filter(F.col("min_price") != F.col("max_price")))
    return ranged.select(*PRICE_GROUP_KEY7, "effective_date", pricegroup().alias("pricegroup"),
                         "min_price", "max_price", "r.price_per_unit", "r.sku", "r.rate_code", "r.file_id",
                         "r.row_id")


DAILY_REPRESENTATIVE_PRICES_SQL = f"""
with rows as (select * from on_demand_prices
              where unit = 'Hrs' and region_code = 'us-east-1' and price_per_unit > 0),
t as (select *, min(price_per_unit) over g as min_price, max(price_per_unit) over g as max_price,
             row_number() over (partition by {_K7}, effective_date order by id) as n
      from rows window g as (partition by {_K7}))
select {_K7}, effective_date, {_SQL_PRICEGROUP} as pricegroup, min_price, max_price, price_per_unit,
       sku, rate_code, file_id, row_id
from t where n = 1 and min_price <> max_price
"""


def price_moves_by_group(odp: DataFrame, region: str = REPORT_REGION) -> DataFrame:
    """Each distinct dated price of hourly GPU offers per price group, for groups whose price moved.

    One row per (pricegroup, effective_date, price_per_unit), taken from its
    smallest-id row, with that row's SQL-licence flag.
    """
    rows = _gpu(_hourly_region_rows(odp, region)).withColumn("pricegroup", pricegroup())
    rep = F.min_by(F.struct(*PRICE_GROUP_KEY7, "price_description", "sku", "rate_code", "file_id", "row_id"),
                   "id")
    per_price = rows.groupBy("pricegroup", "effective_date", "price_per_unit").agg(rep.alias("r"))
    g = Window.partitionBy("pricegroup")
    ranged = (per_price.withColumn("min_price", F.min("price_per_unit").over(g))
              .withColumn("max_price", F.max("price_per_unit").over(g))
              .filter(F.col("min_price") != F.col("max_price")))
    return ranged.select("pricegroup", "effective_date", "price_per_unit", "min_price", "max_price",
                         *[F.col(f"r.{c}").alias(c) for c in PRICE_GROUP_KEY7],
                         first_match("r.price_description", SQL_PATTERN).alias("sql_flag"),
                         "r.sku", "r.rate_code", "r.file_id", "r.row_id")


PRICE_MOVES_BY_GROUP_SQL = f"""
with rows as (select *, {_SQL_PRICEGROUP} as pricegroup from on_demand_prices
              where instance_family = 'GPU instance' and unit = 'Hrs' and region_code = 'us-east-1'
                and price_per_unit > 0),
t as (select *, min(price_per_unit) over (partition by pricegroup) as min_price,
             max(price_per_unit) over (partition by pricegroup) as max_price,
             row_number() over (partition by pricegroup, effective_date, price_per_unit order by id) as n
      from rows)
select pricegroup, effective_date, price_per_unit, min_price, max_price, {_K7},
       nullif(regexp_extract(price_description, '(sql|SQL)', 1), '') as sql_flag, sku, rate_code, file_id, row_id
from t where n = 1 and min_price <> max_price
"""


def rate_price_changes(odp: DataFrame) -> DataFrame:
    """Per rate, each effective date whose daily price differs from the rate's previous date.

    The daily price is the highest price of the rate that day; ``conflicts``
    counts the distinct prices seen that day. After the daily aggregation a
    rate has one row per date, so ordering a rate's dates stays small.
    """
    rows = odp.filter(F.col("rate_code").isNotNull() & F.col("effective_date").isNotNull()
                      & F.col("price_per_unit").isNotNull())
    daily = rows.groupBy("rate_code", "effective_date").agg(
        F.max("price_per_unit").alias("price_per_unit"),
        F.count_distinct("price_per_unit").alias("conflicts"))
    w = Window.partitionBy("rate_code").orderBy("effective_date")
    return (daily.withColumn("previous_date", F.lag("effective_date").over(w))
            .withColumn("previous_price", F.lag("price_per_unit").over(w))
            .filter(F.col("previous_price").isNotNull() & (F.col("price_per_unit") != F.col("previous_price")))
            .select("rate_code", "effective_date", "price_per_unit", "previous_date", "previous_price",
                    F.col("conflicts").cast("bigint").alias("conflicts")))


RATE_PRICE_CHANGES_SQL = """
with daily as (select rate_code, effective_date, max(price_per_unit) as price_per_unit,
                      count(distinct price_per_unit) as conflicts
               from on_demand_prices
               where rate_code is not null and effective_date is not null and price_per_unit is not null
               group by 1, 2),
l as (select *, lag(effective_date) over w as previous_date, lag(price_per_unit) over w as previous_price
      from daily window w as (partition by rate_code order by effective_date))
select rate_code, effective_date, price_per_unit, previous_date, previous_price, conflicts
from l where previous_price is not null and price_per_unit <> previous_price
"""


# A price-list url holds its version and region as .../<yyyyMMddHHmmss>/<region>/...
URL_VERSION_REGION = r"([0-9]{14})/([^/]+)/"


def version_diff(odp: DataFrame, price_files: DataFrame) -> DataFrame:
    """Rates added, removed, repriced and unchanged between consecutive price-list versions of a region.

    A snapshot is every parsed row of the files of one (region, version),
    region and version read from the file url; a rate's price in a snapshot
    is its highest price there. Each snapshot is compared with the previous
    version of the same region by a full outer join on the rate, so the work
    is a shuffle on (region, version, rate) with no ordering of large groups.
    Only versions with parsed rows are snapshots (a file still in the parse
    backlog does not make its rates look removed); the first snapshot of a
    region has no row.
    """
    files = price_files.select(F.col("id").alias("file_id"),
                               F.regexp_extract("url", URL_VERSION_REGION, 1).alias("version"),
                               F.regexp_extract("url", URL_VERSION_REGION, 2).alias("region"))
    files = files.filter(F.col("version") != "")
    snap = (odp.filter(F.col("rate_code").isNotNull() & F.col("price_per_unit").isNotNull())
            .join(files, "file_id", "inner")
            .groupBy("region", "version", "rate_code").agg(F.max("price_per_unit").alias("price")))
    order = Window.partitionBy("region").orderBy("version")
    versions = (snap.select("region", "version").distinct()
                .withColumn("next_version", F.lead("version").over(order))
                .withColumn("previous_version", F.lag("version").over(order)))
    shifted = (snap.join(versions.filter(F.col("next_version").isNotNull()), ["region", "version"], "inner")
               .select("region", F.col("next_version").alias("version"), "rate_code",
                       F.col("price").alias("previous_price")))
    pairs = snap.join(shifted, ["region", "version", "rate_code"], "full_outer")
    counts = pairs.groupBy("region", "version").agg(
        F.count_if(F.col("previous_price").isNull()).alias("rates_added"),
        F.count_if(F.col("price").isNull()).alias("rates_removed"),
        F.count_if(F.col("price") != F.col("previous_price")).alias("rates_repriced"),
        F.count_if(F.col("price") == F.col("previous_price")).alias("rates_unchanged"))
    return (counts.join(versions.filter(F.col("previous_version").isNotNull()), ["region", "version"], "inner")
            .select("region", "version", "previous_version", "rates_added", "rates_removed", "rates_repriced",
                    "rates_unchanged"))


PRICE_LIST_VERSION_DIFF_SQL = """
with files as (
  select id as file_id, regexp_extract(url, '([0-9]{14})/([^/]+)/', 1) as version,
         regexp_extract(url, '([0-9]{14})/([^/]+)/', 2) as region
  from price_files),
vf as (select * from files where version <> ''),
snap as (select region, version, rate_code, max(price_per_unit) as price
         from on_demand_prices p join vf using (file_id)
         where rate_code is not null and price_per_unit is not null group by all),
versions as (select region, version, lag(version) over (partition by region order by version) as previous_version
             from (select distinct region, version from snap) v)
select v.region, v.version, v.previous_version,
       (select count(*) from snap c where c.region = v.region and c.version = v.version
          and not exists (select 1 from snap p where p.region = v.region and p.version = v.previous_version
                          and p.rate_code = c.rate_code)) as rates_added,
       (select count(*) from snap p where p.region = v.region and p.version = v.previous_version
          and not exists (select 1 from snap c where c.region = v.region and c.version = v.version
                          and c.rate_code = p.rate_code)) as rates_removed,
       (select count(*) from snap c join snap p on p.rate_code = c.rate_code
          where c.region = v.region and c.version = v.version and p.region = v.region
            and p.version = v.previous_version and c.price <> p.price) as rates_repriced,
       (select count(*) from snap c join snap p on p.rate_code = c.rate_code
          where c.region = v.region and c.version = v.version and p.region = v.region
            and p.version = v.previous_version and c.price = p.price) as rates_unchanged
from versions v where v.previous_version is not null
"""
