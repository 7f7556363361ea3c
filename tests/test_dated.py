"""Tables of many appends keep their rows while small files are merged, read, appended to and after a stop."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.sources.dated import DatedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("ts", T.TimestampNTZType())])


def day(n):
    return dt.datetime(2026, 8, 1 + n, 5)


def contents(df):
    return sorted(((r.id, r.ts) for r in df.collect()), key=str)


@pytest.fixture
def filled(spark, scratch_dir):
    """A table of 12 appends with repeated rows, late rows and rows without a date, and its rows."""
    table = DatedTable(spark, os.path.join(scratch_dir, f"dated-{uuid.uuid4().hex}"), SCHEMA, F.to_date("ts"))
    rows = []
    for n in range(12):
        part = [(n, day(n % 4)), (n, day(n % 4)), (n + 100, day(0)), (n + 200, None)]
        table.append(spark.createDataFrame(part, SCHEMA).repartition(2))
        rows += part
    return table, sorted(rows, key=str)


def test_merging_keeps_rows_and_is_done_once(spark, filled):
    table, rows = filled
    before, reader = table.files().count(), table.read()
    assert contents(reader) == rows and before > 20
    assert table.merge_small_files() == 5
    assert table.files().groupBy("stored_date").count().filter("count > 1").count() == 0
    assert contents(table.read()) == rows == contents(reader)
    assert table.merge_small_files() == 0 and len(table.replaced()) > 12
    table.append(spark.createDataFrame([(999, day(3))], SCHEMA))
    assert contents(table.read()) == sorted([*rows, (999, day(3))], key=str)
    assert table.merge_small_files() == 1
    assert [r.id for r in table.read([dt.date(2026, 8, 4)]).filter("id > 900").collect()] == [999]


def test_a_date_may_have_a_file_per_size(filled):
    table, rows = filled
    size = table.files().filter("stored_date is null").agg(F.sum("length")).first()[0]
    table.merge_small_files(file_bytes=size // 3)
    per_date = table.files().groupBy("stored_date").agg(F.count("*").alias("n"), F.sum("length").alias("bytes")).collect()
    assert all(r.n <= 1 + r.bytes / (size // 3) for r in per_date)
    assert contents(table.read()) == rows


def test_a_stop_halfway_and_appends_meanwhile_lose_nothing(spark, filled, monkeypatch):
    table, rows = filled
    listed = DatedTable._files

    def stop_after_writing(self, folders):
        folders = list(folders)
        if len(folders) == 1:
            raise RuntimeError("stopped")
        return listed(self, folders)

    with monkeypatch.context() as patch:
        patch.setattr(DatedTable, "_files", stop_after_writing)
        with pytest.raises(RuntimeError):
            table.merge_small_files()
    assert contents(table.read()) == rows

    write = DatedTable._write

    def append_before_writing(self, merged, replaces):
        if replaces and not meanwhile:
            meanwhile.append((777, day(1)))
            write(self, spark.createDataFrame(meanwhile, SCHEMA), {})
        write(self, merged, replaces)

    meanwhile = []
    monkeypatch.setattr(DatedTable, "_write", append_before_writing)
    table.merge_small_files()
    assert contents(table.read()) == sorted([*rows, *meanwhile], key=str)


def test_an_empty_table(spark, scratch_dir):
    table = DatedTable(spark, os.path.join(scratch_dir, f"dated-{uuid.uuid4().hex}"), SCHEMA, F.to_date("ts"))
    assert table.read().count() == table.files().count() == table.merge_small_files() == 0
