"""Spot prices over time on small hand-made series."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from pricetide.operators import holding, spot

SPOT = "id long, ts timestamp_ntz, availability_zone string, instance_type string, product_description string, price decimal(19,5)"
UNTIL = dt.datetime(2026, 8, 5)


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 8, day, hour, minute)


def prices(spark, rows):
    """Rows of (moment, zone, price), all of one type and product; a fourth value names another type."""
    return spark.createDataFrame([(n, r[0], r[1], r[3] if len(r) > 3 else "g4.large", "Linux", Decimal(r[2])) for n, r in enumerate(rows)], SPOT)


def test_running_cost_carries_prices_over_empty_days(spark):
    rows = [(at(1, 12), "z1a", "2"), (at(1, 12), "z1a", "1"), (at(1, 18), "z1a", "4"), (at(1, 18), "z1a", "4"), (at(4), "z1a", "0"),
            (at(5), "z1a", "99"), (at(4, 23, 30), "z1b", "8")]
    got = {(r.availability_zone, r.run_date.day): (r.hours, r.cost, r.mean_price) for r in holding.running_cost(prices(spark, rows), UNTIL).collect()}
    assert got == {("z1a", 1): (12, 36, 3), ("z1a", 2): (24, 96, 4), ("z1a", 3): (24, 96, 4), ("z1a", 4): (24, 0, 0), ("z1b", 4): (0.5, 4, 8)}


def test_hours_of_a_series_add_up(spark):
    rows = [(at(1 + n % 4, n % 24, n % 60), "z1" + "abc"[n % 3], str(n)) for n in range(60)]
    got = holding.running_cost(prices(spark, rows), UNTIL).groupBy("availability_zone").sum("hours").collect()
    for zone, hours in got:
        first = min(r[0] for r in rows if r[1] == zone)
        assert hours == pytest.approx((UNTIL - first).total_seconds() / 3600)


def test_moving_between_zones(spark):
    rows = [(at(1), "z1a", "1"), (at(2), "z1b", "2"), (at(2), "z1a", "3"), (at(3), "z1a", "1"), (at(4), "z1a", "2"), (at(4, 12), "z1a", "2"),
            (at(1), "z1a", "5", "only.one"), (at(1), "z2a", "1"), (at(6), "z2b", "1")]
    # All zones are known from the 2nd: b is cheapest, then a, then both are equal and a stays.
    got = holding.zone_move_savings(prices(spark, rows + rows[:3]), UNTIL).collect()
    assert [tuple(r) for r in got] == [("z1", "g4.large", "Linux", 72, "z1a", 144, 120, 1)]


def test_index_ignores_new_series_and_repeats(spark):
    types = spark.createDataFrame([("g4.large", [("T", 1)]), ("c5.large", None), ("g0.large", [("T", 0)]), ("g1.large", [(None, 1)])],
                                  "instance_type string, gpus array<struct<name string, count int>>")
    rows = [(at(1), "z1a", "1"), (at(1, 5), "z1a", "2"), (at(2), "z1b", "50"), (at(4), "z1a", "8"), (at(4), "z1a", "7"), (at(4), "z1b", "50"),
            (at(3), "z1a", "0"), (at(1), "z1a", "9", "c5.large"), (at(1), "z1a", "9", "g0.large"), (at(1), "z1a", "9", "g1.large")]
    got = holding.gpu_price_index(prices(spark, rows + rows), types).orderBy("index_date").collect()
    assert [(r.gpu_name, r.index_date.day, r.series_count) for r in got] == [("T", 1, 1), ("T", 2, 2), ("T", 3, 2), ("T", 4, 2)]
    assert [r.price_index for r in got] == pytest.approx([100, 100, 100, 200])


def test_history_request_has_old_prices_still_in_effect(spark):
    rows = [(dt.datetime(2025, 1, 1), "z1a", "1"), (at(1), "z1b", "1"), (at(2), "z1b", "2"), (at(2), "z1b", "3"), (at(3), "z1b", "4"),
            (at(3, 0, 30), "z1a", "5"), (at(3, 1), "z1a", "6"), (at(1), "z1c", "7"), (at(1), "z1a", "8", "m5.large")]
    got = spot.history_request(prices(spark, rows), ["z1a", "z1b", "z1a"], ["g4.large"], at(2, 12), at(3, 1)).collect()
    assert sorted(r.id for r in got) == [0, 2, 3, 4, 5]
    assert sorted(r.id for r in spot.history_request(prices(spark, rows), ["z1b"], ["g4.large"], at(3), at(3, 1)).collect()) == [4]


def test_no_prices_give_no_rows(spark):
    empty = prices(spark, [(at(1), "z1a", "1")]).filter("id < 0")
    assert holding.running_cost(empty).count() == holding.zone_move_savings(empty).count() == 0


@pytest.mark.parametrize("rows_per_task", [7, 250_000])
def test_zone_moves_are_the_same_however_many_tasks_share_the_prices(spark, rows_per_task):
    rng = random.Random(3)
    # Some dates have no price, and every date begins with prices of earlier ones.
    rows = [(at(rng.choice([1, 2, 4]), rng.randrange(24), rng.randrange(0, 60, 20)), f"z1{rng.choice('abc')}", str(rng.randrange(1, 9))) for _ in range(80)]
    held = {(zone, moment): max(int(r[2]) for r in rows if r[:2] == (moment, zone)) for moment, zone, _ in rows}
    opens = max(min(moment for name, moment in held if name == zone) for zone in ("z1a", "z1b", "z1c"))
    moments = sorted({max(moment, opens) for _, moment in held})
    fixed, moving, cheapest = dict.fromkeys(("z1a", "z1b", "z1c"), 0), 0, []
    for start, end in zip(moments, [*moments[1:], UNTIL]):
        hours = (end - start).total_seconds() / 3600
        now = {zone: held[zone, max(m for name, m in held if name == zone and m <= start)] for zone in fixed}
        fixed = {zone: cost + now[zone] * hours for zone, cost in fixed.items()}
        cheapest.append(min((price, zone) for zone, price in now.items()))
        moving += cheapest[-1][0] * hours
    best = min((cost, zone) for zone, cost in fixed.items())
    moves = sum(a[1] != b[1] for a, b in zip(cheapest, cheapest[1:]))
    [got] = holding.zone_move_savings(prices(spark, rows), UNTIL, rows_per_task=rows_per_task).collect()
    assert (got.best_zone, got.moves) == (best[1], moves)
    assert (got.hours, got.fixed_cost, got.moving_cost) == pytest.approx(((UNTIL - opens).total_seconds() / 3600, best[0], moving))
