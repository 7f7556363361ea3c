"""Price-list sync: store newly landed price-list files, parse the backlog, append typed rows.

Landed files are text files anywhere below a landing folder; beside them a
small ``_urls`` parquet table maps each file path to the url it was
downloaded from (Spark skips names starting with ``_`` when it lists the
data files). Lines 1-5 of a file are a preamble, line 6 is the header, and
every later line is a data line. Lines are numbered per file split (see
``pricetide.sources.landed``) so a large file is never read by one task.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.functions.joins import broadcast_if_small
from pricetide.operators.ledger import unparsed_files
from pricetide.operators.pricelist import file_layouts, tokenize_lines, urls_to_fetch, whole_file_verdicts
from pricetide.session import checkpoint_dir
from pricetide.sources.landed import number_lines, read_files
from pricetide.sources.store import TableStore, with_new_ids

PREAMBLE_LINES = 5
HEADER_LINE = PREAMBLE_LINES + 1


def landed_urls(spark: SparkSession, landing: str) -> DataFrame:
    """(file_path, url) of every landed file, from the landing folder's ``_urls`` table."""
    return spark.read.parquet(f"{landing}/_urls").select("file_path", "url")


def new_landed_files(spark: SparkSession, landing: str, price_files: DataFrame, staging: str,
                     only_urls: DataFrame | None = None) -> DataFrame:
    """Data lines of landed files whose url is not recorded yet: url, header, line_no, line.

    ``line_no`` counts from 1 after the header; empty lines are kept. With
    ``only_urls`` (a frame with column ``url``) only those landed files count.
    """
    return new_file_lines(spark, landing, price_files, staging, only_urls).filter("line_no > 0")


def new_file_lines(spark: SparkSession, landing: str, price_files: DataFrame, staging: str,
                   only_urls: DataFrame | None = None) -> DataFrame:
    """Like ``new_landed_files``, with the header itself as line 0, so that a file without data has a row too.

    New files are chosen by their urls before any text is read. Their paths pass through here like those of any files
    that Spark reads. The raw lines are written to ``staging`` first, so that numbering reads a stable copy.
    """
    urls = landed_urls(spark, landing).join(price_files.select("url").distinct(), "url", "left_anti")
    if only_urls is not None:
        urls = urls.join(only_urls.select("url").distinct(), "url", "left_semi")
    files = urls.collect()
    read_files(spark, [file.file_path for file in files]).write.mode("errorifexists").parquet(staging)
    urls = spark.createDataFrame(files, urls.schema)
    lines = number_lines(spark.read.parquet(staging)).join(broadcast_if_small(urls), "file_path", "inner")
    headers = lines.filter(F.col("line_no") == HEADER_LINE).select("file_path", F.col("line").alias("header"))
    data = lines.filter(F.col("line_no") >= HEADER_LINE)
    return (data.join(broadcast_if_small(headers), "file_path", "inner")
            .select("url", "header", (F.col("line_no") - HEADER_LINE).alias("line_no"), "line"))


def ingest_landed_files(spark: SparkSession, store: TableStore, landing: str,
                        only_urls: DataFrame | None = None) -> tuple[int, int]:
    """Append one ``price_files`` record per new landed file and one ``price_rows`` line per data line.

    Returns (files stored, lines stored). A landed file whose url is already
    recorded is skipped, as is a file without a header line. New ids follow
    the order of url and line number.
    """
    run = f"{checkpoint_dir(spark)}/landed-ingest-{uuid.uuid4().hex}"
    new_file_lines(spark, landing, store.read("price_files"), f"{run}/lines", only_urls).write.parquet(f"{run}/new")
    stored = spark.read.parquet(f"{run}/new")
    new = stored.filter("line_no > 0")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    records = with_new_ids(stored.select("url", "header").distinct().orderBy("url"), store.next_id("price_files")).select(
        "id", F.lit(now).cast("timestamp_ntz").alias("created_at"), "header", "url")
    records.write.parquet(f"{run}/records")
    records = spark.read.parquet(f"{run}/records")
    lines = (new.join(broadcast_if_small(records.select(F.col("id").alias("file_id"), "url")), "url", "inner")
             .select("file_id", F.lit(now).cast("timestamp_ntz").alias("created_at"), "line", "line_no"))
    with_new_ids(lines.orderBy("file_id", "line_no").drop("line_no"), store.next_id("price_rows")).select(
        "id", "file_id", "created_at", "line").write.parquet(f"{run}/lines_with_ids")
    n_files, n_lines = records.count(), new.count()
    store.append("price_files", records)
    store.append("price_rows", spark.read.parquet(f"{run}/lines_with_ids"))
    return n_files, n_lines


def parse_backlog_job(spark: SparkSession, store: TableStore) -> tuple[int, int]:
    """Parse every unparsed file into ``on_demand_prices``; reject files with any bad line.

    Appended rows get new ids and one UTC ``created_at`` for the batch;
    rejected files go to ``price_file_quarantine`` with the first reason, and
    stay in the backlog. Returns (rows appended, files rejected).
    """
    run = f"{checkpoint_dir(spark)}/backlog-parse-{uuid.uuid4().hex}"
    odp = store.read("on_demand_prices")
    backlog = unparsed_files(spark, store.read("price_files"), odp)
    # Lines of files that are parsed already are not split again.
    lines = store.read("price_rows").join(backlog.select(F.col("id").alias("file_id")), "file_id", "left_semi")
    tokenize_lines(lines, file_layouts(backlog)).write.parquet(f"{run}/lines")
    rows, rejected = whole_file_verdicts(spark.read.parquet(f"{run}/lines"))
    rows.write.parquet(f"{run}/rows")
    rejected.write.parquet(f"{run}/rejected")
    rows = spark.read.parquet(f"{run}/rows")
    rejected = spark.read.parquet(f"{run}/rejected")
    batch_time = dt.datetime.now(dt.timezone.utc)
    typed = with_new_ids(rows.select(
        F.lit(batch_time).cast("timestamp").alias("created_at"), "file_id", "row_id",
        *[c for c in rows.columns if c not in ("file_id", "row_id")]), store.next_id("on_demand_prices"))
    typed.select(*odp.columns).write.parquet(f"{run}/typed")
    n_rows, n_rejected = rows.count(), rejected.count()
    store.append("on_demand_prices", spark.read.parquet(f"{run}/typed"))
    # A file stays in the backlog when it is rejected, but is quarantined once.
    if store.exists("price_file_quarantine"):
        rejected = rejected.join(store.read("price_file_quarantine").select("file_id").distinct(), "file_id", "left_anti")
    if not rejected.isEmpty():
        store.append("price_file_quarantine", rejected.withColumn(
            "rejected_at", F.lit(batch_time).cast("timestamp")))
    return n_rows, n_rejected


@dataclass
class PriceListSyncResult:
    """What one end-to-end price-list sync did."""
    urls_to_fetch: int
    files_stored: int
    lines_stored: int
    rows_parsed: int
    files_rejected: int

    def as_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([tuple(asdict(self).values())],
                                     "urls_to_fetch bigint, files_stored bigint, lines_stored bigint, "
                                     "rows_parsed bigint, files_rejected bigint")


def run_price_list_sync(spark: SparkSession, store: TableStore, landing: str) -> PriceListSyncResult:
    """End-to-end sync: urls to fetch from the index, store the landed ones, parse the backlog.

    The price-list service is represented by ``store.offer_index_docs`` and
    by the files already downloaded into ``landing``; only landed files whose
    url is among the urls to fetch are stored.
    """
    wanted = urls_to_fetch(store.read("offer_index_docs"), store.read("price_files"))
    n_wanted = wanted.count()
    run = f"{checkpoint_dir(spark)}/price-list-sync-{uuid.uuid4().hex}"
    wanted.write.parquet(f"{run}/wanted")
    n_files, n_lines = ingest_landed_files(
        spark, store, landing, spark.read.parquet(f"{run}/wanted").select(F.col("file_url").alias("url")))
    n_rows, n_rejected = parse_backlog_job(spark, store)
    return PriceListSyncResult(n_wanted, n_files, n_lines, n_rows, n_rejected)
