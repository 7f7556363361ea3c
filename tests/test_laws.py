"""Laws of the reports: dedup idempotence, coverage partition, ledger shrinkage, null-aware exclusion,
running counts, approximate results within their bounds."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pricetide import reports
from pricetide.operators import spot, spot_pages, watchlist
from pricetide.sources.tables import Tables
from tests.support import data_dir, duck

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_laws(spark, scale):
    s = Tables(spark, data_dir(scale)).spot_prices
    kept = spot.dedup(s).cache()
    total, n_kept = s.count(), kept.count()
    removed = spot.duplicate_count(s).first()["duplicate_count"]
    assert total == n_kept + removed
    assert spot.dedup(kept).count() == n_kept
    assert spot.duplicate_rows(kept).count() == 0
    assert spot.duplicate_rows(s).count() == removed
    assert kept.select(*spot.SPOT_OBSERVATION_KEY).distinct().count() == n_kept


@pytest.mark.parametrize("scale", SCALES)
def test_coverage_hit_and_gap_partition_expected_pairs(spark, scale):
    t = Tables(spark, data_dir(scale))
    hit = watchlist.coverage_hit(t.spot_prices, t.watchlists)
    gap = watchlist.coverage_gap(t.spot_prices, t.watchlists)
    assert hit.intersect(gap).count() == 0
    zones = t.spot_prices.select("availability_zone").distinct().count()
    pairs = watchlist.expected_pairs(t.watchlists).count()
    assert hit.count() + gap.count() == zones * pairs


@pytest.mark.parametrize("scale", SCALES)
def test_running_distinct_keys_never_decrease(spark, scale):
    rows = reports.running_distinct_keys(spark, data_dir(scale)).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault((r.region, r.start_time), []).append(r)
    for pages in by_request.values():
        pages.sort(key=lambda r: r.page_no)
        for a, b in zip(pages, pages[1:]):
            assert b.distinct_count >= a.distinct_count
        for p in pages:
            assert p.distinct_count <= p.item_count


@pytest.mark.parametrize("scale", SCALES)
def test_approx_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    got = {r.instance_type: r for r in reports.approx_spot_price_quantiles(spark, folder).collect()}
    con = duck(folder)
    prices = {}
    for t, p in con.execute("select instance_type, price from spot_prices order by 1, 2").fetchall():
        prices.setdefault(t, []).append(p)
    assert set(got) == set(prices)
    for t, ps in prices.items():
        n = len(ps)
        assert got[t].n == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            exact_rank = math.ceil(q * n)
            value = getattr(got[t], col)
            ranks = [i + 1 for i, p in enumerate(ps) if p == value]
            assert ranks, f"{t} {col} {value} is not a price of the type"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.obs_date: r for r in reports.approx_distinct_spot_keys(spark, folder).collect()}
    exact = duck(folder).execute("""
        select cast(ts as date), count(*),
               count(distinct (availability_zone, instance_type, product_description)),
               count(distinct (ts, availability_zone, instance_type, product_description, price))
        from spot_prices group by 1""").fetchall()
    assert len(exact) == len(got)
    for d, n, series, obs in exact:
        r = got[d]
        assert r.row_count == n
        assert abs(r.series - series) <= 0.05 * series
        assert abs(r.observations - obs) <= 0.05 * obs


def test_sync_rows_follow_fetch_order(spark):
    # Made-up pages for the test: the same type/product in two regions and two pages, re-landed copies,
    # an unreadable price and an item with a null type.
    item = "struct<observed_at:string,availability_zone:string,instance_type:string," \
           "product_description:string,price:string>"
    h = dt.datetime(2026, 9, 30, 10)
    pages = spark.createDataFrame([
        (1, "us-west-1", h, 0, h, None, [("2026-09-30T09:00:00Z", "us-west-1a", "g5r.large", "Linux/UNIX", "0.30")]),
        (2, "us-east-2", h, 1, h, None, [("2026-09-30T09:00:00Z", "us-east-2a", "g5r.large", "Linux/UNIX", "0.20")]),
        (3, "us-east-2", h, 0, h, "t", [("2026-09-30T08:00:00+00:00", "us-east-2b", "g5r.large", "Linux/UNIX", "0.10"),
                                        ("2026-09-30T08:00:00Z", "us-east-2b", "p3v.large", "Linux/UNIX", "n/a"),
                                        ("2026-09-30T08:00:00Z", "us-east-2b", None, "Linux/UNIX", "1.0")]),
        (9, "us-east-2", h, 0, h, "t", [("2026-09-30T07:00:00Z", "us-east-2c", "g5r.large", "Linux/UNIX", "9.99")]),
    ], f"page_id bigint, region string, start_time timestamp_ntz, page_no int, fetched_at timestamp_ntz, "
       f"next_token string, spot_price_history array<{item}>")
    first = {(r.instance_type, r.product_description): r for r in spot_pages.first_price_per_key(pages).collect()}
    assert first[("g5r.large", "Linux/UNIX")].price == "0.10"
    assert first[("p3v.large", "Linux/UNIX")].price == "n/a"
    assert first[(None, "Linux/UNIX")].price == "1.0"
    rows, bad = spot_pages.flatten_pages(pages)
    assert rows.count() == 4 and bad.count() == 1


def test_ordered_reports_keep_rows_and_order(spark):
    from pricetide.operators import changes
    t = Tables(spark, data_dir("sf0.01"))
    plain = changes.price_cuts(t.on_demand_prices)
    ordered = changes.price_cuts(t.on_demand_prices, ordered=True).collect()
    assert len(ordered) == plain.count()
    spreads = [abs(r.max_price - r.min_price) for r in ordered if r.max_price is not None]
    assert spreads == sorted(spreads, reverse=True)
    diffs = changes.price_differentials(t.on_demand_prices, t.price_files, ordered=True).collect()
    spreads = [r.max_price - r.min_price for r in diffs]
    assert spreads == sorted(spreads, reverse=True)


def test_recent_price_changes_filter_form_equals_exists_form(spark):
    from pricetide.operators import changes
    folder = data_dir("sf0.01")
    keys = changes.PRICE_GROUP_KEY11
    exists_form = f"""
    with cuts as ({changes.PRICE_CUTS_SQL}),
    recent as (select * from on_demand_prices where effective_date > date '2023-01-01')
    select * from cuts c
    where exists (select 1 from recent r where {" and ".join(f"r.{k} = c.{k}" for k in keys)}
                  and r.effective_date = c.effective_date and r.price_per_unit is not distinct from c.price_per_unit)
    """
    from tests.support import diff
    problem = diff(reports.recent_price_changes(spark, folder), duck(folder), exists_form)
    assert problem is None, problem


@pytest.mark.parametrize("scale", SCALES)
def test_running_distinct_ends_at_true_distinct_count(spark, scale):
    folder = data_dir(scale)
    rows = reports.running_distinct_keys(spark, folder)
    finals = rows.groupBy("region", "start_time").agg(F.max_by("distinct_count", "page_no").alias("d")).collect()
    items = spot_pages.page_items(spot_pages.canonical_pages(Tables(spark, folder).spot_pages))
    truth = {(r.region, r.start_time): r.n for r in items.groupBy("region", "start_time").agg(
        F.count_distinct(F.struct("instance_type", "product_description")).alias("n")).collect()}
    assert finals
    for r in finals:
        assert r.d == truth.get((r.region, r.start_time), 0)
