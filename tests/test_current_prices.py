"""The table of current prices is the same for any order of arrival and any restart, and readable between batches."""

import datetime as dt
import os
import random
import uuid
from decimal import Decimal

import pytest

from pricetide.schemas import SPOT_PRICES
from pricetide.streaming.current_prices import COLUMNS, current_prices, run_current_prices


def observations():
    rng = random.Random(1)
    start = dt.datetime(2026, 8, 1)
    return [(n, start + dt.timedelta(hours=rng.randrange(40)), f"z1{rng.choice('ab')}", rng.choice(["g4", "g5"]), "Linux", Decimal(rng.randrange(9)))
            for n in range(200)]


def expected(rows):
    latest = {}
    for row in sorted(rows, key=lambda r: (r[1], r[0])):
        latest[row[2:5]] = (*row[2:5], row[0], row[1], row[5])
    return sorted(latest.values())


@pytest.mark.parametrize("seed", [None, 1, 2])
def test_any_order_and_restarts_give_the_latest_rows(spark, scratch_dir, seed):
    root = os.path.join(scratch_dir, f"current-{uuid.uuid4().hex}")
    rows, arrived = observations(), []
    if seed:
        random.Random(seed).shuffle(rows)
    for start in range(0, len(rows), 40):
        part = rows[start:start + 40]
        spark.createDataFrame(part, SPOT_PRICES).coalesce(1).write.mode("append").parquet(f"{root}/source")
        # Every run is a restart; the table is merged after every second batch.
        run_current_prices(spark, f"{root}/source", f"{root}/out", f"{root}/checkpoint", merge_every=2).awaitTermination()
        arrived += part
        table = current_prices(spark, f"{root}/out")
        assert table.columns == COLUMNS
        assert sorted(tuple(r) for r in table.collect()) == expected(arrived)


def test_a_batch_that_runs_again_changes_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, f"current-{uuid.uuid4().hex}")
    for part in (observations()[:100], observations()[100:]):
        spark.createDataFrame(part, SPOT_PRICES).coalesce(1).write.mode("append").parquet(f"{root}/source")
    for _ in range(2):
        run_current_prices(spark, f"{root}/source", f"{root}/out", f"{root}/checkpoint", merge_every=2).awaitTermination()
        assert sorted(tuple(r) for r in current_prices(spark, f"{root}/out").collect()) == expected(observations())
        # As after a stop between the last batch's output and its commit.
        for name in ("1", ".1.crc"):
            os.remove(f"{root}/checkpoint/commits/{name}")
