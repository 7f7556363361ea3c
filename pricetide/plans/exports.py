"""Small write jobs: quarantine tables, provenance text export, page ingest, ledger append, JSON lists."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.operators import ledger, pricelist
from pricetide.operators.spot_pages import flatten_pages
from pricetide.operators.watchlist import gpu_type_catalog
from pricetide.session import checkpoint_dir
from pricetide.sources.store import TableStore, with_new_ids


def quarantine_unparsable_lines(store: TableStore) -> int:
    """Append every raw line that cannot be parsed, with its first reason, to ``price_row_quarantine``.

    Lines already quarantined (same row id) are not added again. Returns the
    number of lines added.
    """
    bad = pricelist.quarantine(store.read("price_rows"), store.read("price_files"))
    if store.exists("price_row_quarantine"):
        bad = bad.join(store.read("price_row_quarantine").select("row_id"), "row_id", "left_anti")
    stamped = bad.withColumn("quarantined_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
    stamped = stamped.cache()
    n = stamped.count()
    if n:
        store.append("price_row_quarantine", stamped)
    stamped.unpersist()
    return n


def export_provenance_lines(price_rows: DataFrame, path: str) -> None:
    """Write each raw line with its file id and row id prepended as plain text, one folder per file id."""
    (pricelist.row_provenance(price_rows).select("file_id", "line")
     .repartition("file_id").sortWithinPartitions("file_id", "line")
     .write.mode("errorifexists").partitionBy("file_id").text(path))


def ingest_spot_pages(store: TableStore, spot_pages: DataFrame) -> tuple[int, int]:
    """Append typed rows of the landed pages to ``spot_page_rows`` and unreadable items to ``spot_page_quarantine``.

    Pages are read with the declared schema by the caller; one copy per page
    is used. Returns (rows written, items quarantined).
    """
    rows, bad = flatten_pages(spot_pages)
    rows, bad = rows.cache(), bad.cache()
    n_rows, n_bad = rows.count(), bad.count()
    store.append("spot_page_rows", rows)
    if n_bad:
        store.append("spot_page_quarantine", bad)
    rows.unpersist()
    bad.unpersist()
    return n_rows, n_bad


def append_ledger_rows(spark: SparkSession, store: TableStore, as_of: dt.date = ledger.DEFAULT_AS_OF,
                       batch_hours: int = ledger.BATCH_HOURS) -> int:
    """Record the next batch of hours in ``query_runs`` with new unique ids; returns the rows added."""
    run = f"{checkpoint_dir(spark)}/ledger-append-{uuid.uuid4().hex}"
    batch = ledger.ledger_rows_for_batch(spark, store.read("query_runs"), as_of, batch_hours)
    with_new_ids(batch, store.next_id("query_runs")).select("id", "start_time", "search").write.parquet(run)
    rows = spark.read.parquet(run)
    store.append("query_runs", rows)
    return rows.count()


def export_gpu_types(instance_types: DataFrame, path: str) -> None:
    """Write the sorted GPU instance types of the tracked families as a JSON list file."""
    (gpu_type_catalog(instance_types).agg(F.collect_list("instance_type").alias("gpuInstances"))
     .write.mode("errorifexists").json(path))
