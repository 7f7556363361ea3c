"""Forecasts beat the last price on later observations, follow the market, and learn only from the past."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricetide import reports
from pricetide.operators.forecast import DEFAULT_START, forecast_prices
from pricetide.schemas import SPOT_PRICES, SPOT_SERIES_KEY
from pricetide.sources.tables import Tables
from tests.support import data_dir


def made_up(next_price):
    """Sixty series with a price every six hours over two months, up to the day of the forecast."""
    rng, rows = random.Random(1), []
    for zone in range(60):
        price = base = 1 + zone % 7
        for hour in range(0, 24 * 60, 6):
            price = next_price(rng, base, price)
            rows.append((len(rows), dt.datetime(2026, 7, 19) + dt.timedelta(hours=hour), f"z{zone}a", "g4", "Linux", Decimal(str(round(price, 5)))))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecasts_beat_the_last_price(spark, scale):
    spot = Tables(spark, data_dir(scale)).spot_prices
    got = reports.spot_price_forecast(spark, data_dir(scale))
    known = spot.filter((F.col("ts") < F.lit(DEFAULT_START).cast("timestamp_ntz")) & (F.col("price") > 0)).select(*SPOT_SERIES_KEY).distinct().count()
    assert got.count() == known * 14 and got.filter("predicted_price > 0").count() == known * 14
    later = (spot.filter("price > 0").select(*SPOT_SERIES_KEY, "ts", "price").distinct().withColumn("forecast_date", F.to_date("ts"))
             .join(got, [*SPOT_SERIES_KEY, "forecast_date"]))
    error = lambda column: F.avg(F.abs(F.col(column).cast("double") - F.col("price")) / F.col("price"))
    predicted, last = later.agg(error("predicted_price"), error("last_price")).first()
    assert predicted < 0.9 * last


def test_steady_prices_keep_the_last_one_and_swinging_ones_the_level(spark):
    moved = lambda rng, base, price: max(0.1, price * rng.choice([0.8, 1, 1, 1, 1.25]))
    swinging = lambda rng, base, price: base * rng.choice([0.7, 1, 1.4])
    steady = forecast_prices(spark.createDataFrame(made_up(moved), SPOT_PRICES)).filter(
        "abs(predicted_price / last_price - 1) < 0.35").count()
    assert steady > 0.9 * 60 * 14
    rows = forecast_prices(spark.createDataFrame(made_up(swinging), SPOT_PRICES)).filter("forecast_date = '2026-09-30'").collect()
    assert all(abs(r.predicted_price / (1 + int(r.availability_zone[1:-1]) % 7) - 1) < 0.15 for r in rows)


def test_only_the_past_counts_and_repeats_count_once(spark):
    rows = made_up(lambda rng, base, price: base * rng.choice([0.7, 1, 1.4]))[:500]
    once = rows[0][1]
    rows += [(9000, once, "new", "g9", "Linux", Decimal(3)), (9001, once, "new", "g9", "Linux", Decimal(5)), (9002, once, "free", "g9", "Linux", Decimal(0))]
    later = [(9003, dt.datetime(2026, 9, 17), "z1a", "g4", "Linux", Decimal(99)), (9004, dt.datetime(2026, 9, 18), "later", "g4", "Linux", Decimal(1))]
    plain, changed = (sorted((tuple(r)[:5], round(r[5], 9)) for r in forecast_prices(spark.createDataFrame(data, SPOT_PRICES)).collect())
                      for data in (rows, rows + rows[:200] + later))
    assert plain == changed
    assert {r[0][4] for r in plain if r[0][0] == "new"} == {Decimal(5)} and not any(r[0][0] == "free" for r in plain)
    assert forecast_prices(spark.createDataFrame([], SPOT_PRICES)).count() == 0
