"""Jobs that write: table versions, spot sync, backlog parse, landed-file ingest."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from pricetide.operators import spot
from pricetide.plans import price_sync, spot_sync
from pricetide.plans.spot_sync import SYNC_COLUMNS
from pricetide.schemas import REQUIRED_HEADER_NAMES
from pricetide.sources.store import TableStore
from pricetide.sources.tables import Tables
from tests.support import data_dir


@pytest.fixture
def store(spark, scratch_dir):
    return TableStore(spark, os.path.join(scratch_dir, f"warehouse-{uuid.uuid4().hex}"))


def test_table_store_versions(spark, store):
    assert store.current_version("t") is None
    assert store.write_version("t", spark.range(3)) == 1
    store.append("t", spark.range(10, 12))
    assert store.read("t").count() == 5
    assert store.write_version("t", store.read("t").filter("id < 10")) == 2
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def test_sync_rows_columns(spark):
    t = Tables(spark, data_dir("odd"))
    assert spot_sync.sync_rows(spark, t.query_runs, t.spot_pages).columns == SYNC_COLUMNS


def _header(names):
    return ",".join(f'"{n}"' for n in names)


def _line(values):
    return ",".join('"' + v.replace('"', '""') + '"' for v in values)


def _good_values(sku, price="0.5260000000", date="2026-01-01"):
    values = []
    for name in REQUIRED_HEADER_NAMES:
        values.append({"SKU": sku, "EffectiveDate": date, "PricePerUnit": price, "Unit": "Hrs"}.get(name, ""))
    return values


def test_landed_file_ingest_numbers_lines_and_skips_known_urls(spark, store, scratch_dir):
    landing = os.path.join(scratch_dir, f"landing-{uuid.uuid4().hex}")
    os.makedirs(os.path.join(landing, "a"))
    # Made-up landed files for the test: preamble, header, data lines including an empty one.
    content = {"a/new.csv": ["p1", "p2", "p3", "p4", "p5", '"SKU","Unit"', '"X","Hrs"', "", '"Y","Hrs"'],
               "known.csv": ["p1", "p2", "p3", "p4", "p5", '"SKU"', '"Z"']}
    for rel, lines in content.items():
        with open(os.path.join(landing, rel), "w") as f:
            f.write("\n".join(lines) + "\n")
    urls = spark.createDataFrame([(f"file:{landing}/a/new.csv", "https://x/new"),
                                  (f"file:{landing}/known.csv", "https://x/known")], "file_path string, url string")
    urls.write.parquet(f"{landing}/_urls")
    store.write_version("price_files", spark.createDataFrame(
        [(5, dt.datetime(2026, 1, 1), '"SKU"', "https://x/known")],
        "id bigint, created_at timestamp_ntz, header string, url string"))
    store.write_version("price_rows", spark.createDataFrame(
        [(100, 5, dt.datetime(2026, 1, 1), '"Z"')], "id bigint, file_id bigint, created_at timestamp_ntz, line string"))
    assert price_sync.ingest_landed_files(spark, store, landing) == (1, 3)
    new_file = store.read("price_files").filter("url = 'https://x/new'").first()
    assert new_file.id > 5 and new_file.header == '"SKU","Unit"'
    lines = store.read("price_rows").filter(F.col("file_id") == new_file.id).orderBy("id").collect()
    assert [r.line for r in lines] == ['"X","Hrs"', "", '"Y","Hrs"']
    assert min(r.id for r in lines) > 100
    # Files that are stored already are not opened again: without them, a later file is stored all the same.
    for rel in content:
        os.remove(os.path.join(landing, rel))
    assert price_sync.ingest_landed_files(spark, store, landing) == (0, 0)
    with open(os.path.join(landing, "later file.csv"), "w") as f:
        f.write("\n".join(["p"] * 5 + ['"SKU"', '"L"']))
    spark.createDataFrame([(f"file:{landing}/later%20file.csv", "https://x/later")], urls.schema).write.mode("append").parquet(f"{landing}/_urls")
    assert price_sync.ingest_landed_files(spark, store, landing) == (1, 1)


def test_second_sync_on_clean_table_appends_only_new_observations(spark, store):
    t = Tables(spark, data_dir("sf0.01"))
    for name in ["spot_prices", "query_runs"]:
        store.write_version(name, getattr(t, name))
    first = spot_sync.run_spot_sync(spark, store, t.spot_pages)
    version = store.current_version("spot_prices")
    # Land the first sync's hours again under a later window so the second sync re-reads known prices.
    before = store.read("spot_prices").count()
    runs = store.read("query_runs")
    expected_rows = spot_sync.sync_rows(spark, runs, t.spot_pages, as_of=dt.date(2026, 9, 20))
    existing = store.read("spot_prices").select(*spot.SPOT_OBSERVATION_KEY)
    union = existing.unionByName(expected_rows.select(*spot.SPOT_OBSERVATION_KEY))
    expected_removed = union.count() - union.distinct().count()
    second = spot_sync.run_spot_sync(spark, store, t.spot_pages, as_of=dt.date(2026, 9, 20))
    assert store.current_version("spot_prices") == version  # no rewrite
    assert second.prices_inserted == expected_rows.count()
    assert second.duplicates_deleted == expected_removed
    after = store.read("spot_prices")
    assert after.count() == before + second.prices_inserted - second.duplicates_deleted
    assert spot.duplicate_count(after).first()[0] == 0
    assert first.hours_queried == 250


def test_next_id_follows_logged_high_water_marks(spark, store):
    assert store.next_id("t") == 1
    store.write_version("t", spark.range(5))
    assert store.next_id("t") == 5
    store.append("t", spark.range(100, 103))
    assert store.next_id("t") == 103
    store.write_version("t", store.read("t").filter("id < 3"))
    assert store.next_id("t") == 3


def test_a_write_that_dies_before_its_log_row_leaves_no_trace(spark, scratch_dir, monkeypatch):
    store = TableStore(spark, f"{scratch_dir}/crash")
    store.append("t", spark.range(1, 4))

    def die(*_):
        raise RuntimeError("lost")

    for write in (store.append, store.write_version):
        with monkeypatch.context() as patch:
            patch.setattr(store, "_commit", die)
            with pytest.raises(RuntimeError):
                write("t", spark.range(4, 9))
        assert store.next_id("t") == 4 and store.read("t").count() == 3
    store.append("t", spark.range(4, 6))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2, 3, 4, 5]
    assert store.write_version("t", spark.range(2)) == 2 and store.read("t").count() == 2
