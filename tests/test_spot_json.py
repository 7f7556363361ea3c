"""Landed JSON response pages round-trip to the spot page table and ingest like it."""

import os
import uuid

from pricetide.operators import spot_pages
from pricetide.sources.spot_json import read_landed_pages, write_landed_pages
from pricetide.sources.tables import read_table
from tests.support import data_dir, spark_rows


def test_landed_json_pages_round_trip(spark, scratch_dir):
    pages = read_table(spark, data_dir("odd"), "spot_pages")
    path = os.path.join(scratch_dir, f"pages-json-{uuid.uuid4().hex}")
    write_landed_pages(pages, path)
    back = read_landed_pages(spark, path)
    assert back.schema.simpleString() == pages.schema.simpleString()
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(pages), key=repr)
    assert sorted(spark_rows(spot_pages.ingest_pages(back)), key=repr) == sorted(
        spark_rows(spot_pages.ingest_pages(pages)), key=repr)
