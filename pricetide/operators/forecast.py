"""Forecast of spot prices from their history.

Every series has a level: the mean of its log prices, drawn towards the mean of
its instance type and product over all zones as long as it has few
observations. How much of the last price to keep depends on the market. Where prices
stay put, the last one says most; where they swing, the level does. The weight
is the one that would have been best in the two weeks before the forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.exprs import ntz_literal
from pricetide.schemas import SPOT_OBSERVATION_KEY, SPOT_SERIES_KEY

DEFAULT_START = dt.date(2026, 9, 17)
DAYS = 14
#: Observations of its own at which a series counts as much as its instance type and product.
PRIOR_ROWS = 5
#: Weights of the last price that are tried out.
WEIGHTS = tuple(n / 10 for n in range(11))


def _levels(observations: DataFrame) -> DataFrame:
    """Last price and level of every series; ``observations`` has each one once."""
    product = ["instance_type", "product_description"]
    series = observations.groupBy(*SPOT_SERIES_KEY).agg(
        F.count("*").alias("n"), F.sum(F.log(F.col("price").cast("double"))).alias("logs"), F.max(F.struct("ts", "price"))["price"].alias("last_price"))
    products = series.groupBy(*product).agg((F.sum("logs") / F.sum("n")).alias("usual"))
    level = (F.col("logs") + PRIOR_ROWS * F.col("usual")) / (F.col("n") + PRIOR_ROWS)
    return series.join(products, product).select(*SPOT_SERIES_KEY, "last_price", level.alias("level"))


def _predicted(weight: float):
    return F.exp(weight * F.log(F.col("last_price").cast("double")) + (1 - weight) * F.col("level"))


def _best_weight(observations: DataFrame, start: dt.datetime) -> float:
    """Weight of the last price with the smallest mean relative error in the ``DAYS`` before ``start``."""
    split = ntz_literal(start - dt.timedelta(days=DAYS))
    tried = observations.filter(F.col("ts") >= split).join(_levels(observations.filter(F.col("ts") < split)), SPOT_SERIES_KEY)
    price = F.col("price").cast("double")
    errors = tried.agg(*(F.avg(F.abs(_predicted(weight) - price) / price) for weight in WEIGHTS)).first()
    return min((error, weight) for error, weight in zip(errors, WEIGHTS))[1] if errors[0] is not None else 0.5


def forecast_prices(spot: DataFrame, start: dt.date = DEFAULT_START) -> DataFrame:
    """Expected price of every series on each of the 14 dates from ``start`` on, beside its last price before.

    Only positive prices from before ``start`` are used, and repeated observations count once.
    """
    midnight = dt.datetime.combine(start, dt.time())
    observations = spot.filter((F.col("ts") < ntz_literal(midnight)) & (F.col("price") > 0)).select(*SPOT_OBSERVATION_KEY).distinct()
    dates = F.sequence(F.lit(start), F.lit(start + dt.timedelta(days=DAYS - 1)), F.expr("interval 1 day"))
    return (_levels(observations).withColumn("predicted_price", _predicted(_best_weight(observations, midnight)))
            .select(*SPOT_SERIES_KEY, F.explode(dates).alias("forecast_date"), "last_price", "predicted_price"))
