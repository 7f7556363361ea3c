"""Versioned parquet tables in one warehouse folder.

Each table lives in ``<root>/<table>/`` as folders of parquet files plus a small
``_versions`` log. A job writes a new folder completely, then appends its log
row. Readers take the logged folders of the highest version, so what a job
wrote before it died is never seen, and a table is never overwritten while it
is read. Appends log a further folder of the current version. Log rows carry
the highest ``id`` written, so new ids are allocated without scanning the table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("note", T.StringType()),
    T.StructField("max_id", T.LongType()),
])


class TableStore:
    """Warehouse of versioned parquet tables rooted at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_versions"

    def _new_path(self, name: str, version: int) -> str:
        """A folder that no earlier attempt has written to; only folders in the log belong to a table."""
        return f"{self.root}/{name}/v{version:06d}-{uuid.uuid4().hex}"

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path(name))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def current_version(self, name: str) -> int | None:
        """Highest committed version of ``name``, or None when the table has none."""
        log = self._log(name)
        return None if log is None else log.agg(F.max("version")).first()[0]

    def current_note(self, name: str) -> str | None:
        """Note of the version-creating log row of the current version of ``name``, or None."""
        version = self.current_version(name)
        if version is None:
            return None
        rows = (self._log(name).filter((F.col("version") == version) & (F.col("note") != "append"))
                .select("note").collect())
        return rows[0]["note"] if rows else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version of table ``name``."""
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        paths = [row["path"] for row in self._log(name).filter(F.col("version") == version).select("path").collect()]
        return self.spark.read.parquet(*paths)

    def _commit(self, name: str, version: int, path: str, note: str, max_id: int | None) -> None:
        entry = self.spark.createDataFrame(
            [(version, path, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
              note, max_id)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path(name))

    @staticmethod
    def _max_id(df: DataFrame) -> int | None:
        return df.agg(F.max("id")).first()[0] if "id" in df.columns else None

    def write_version(self, name: str, df: DataFrame, note: str = "") -> int:
        """Write ``df`` as the next version of ``name`` and commit it; returns the version number."""
        version = (self.current_version(name) or 0) + 1
        path = self._new_path(name, version)
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, version, path, note, self._max_id(self.spark.read.parquet(path)))
        return version

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df`` to the current version of ``name`` (creating version 1 if needed).

        ``df`` should be materialized (read from storage) when it feeds the id
        high-water mark, since it is read twice.
        """
        version = self.current_version(name)
        if version is None:
            self.write_version(name, df, note="created by append")
            return
        path = self._new_path(name, version)
        df.write.mode("errorifexists").parquet(path)
        self._commit(name, version, path, "append", self._max_id(df))

    def next_id(self, name: str) -> int:
        """First unused id of table ``name`` (1 for an empty or missing table).

        Taken from the log's high-water marks of the current version; a table
        whose log lacks them is scanned once.
        """
        version = self.current_version(name)
        if version is None:
            return 1
        marks = self._log(name).filter(F.col("version") == version).agg(
            F.max("max_id").alias("m"), F.count_if(F.col("max_id").isNull() & (F.col("note") != "append")).alias("u"))
        row = marks.first()
        if row["u"] or row["m"] is None:
            scanned = self.read(name).agg(F.max("id")).first()[0]
            return (scanned or 0) + 1
        return row["m"] + 1


def with_new_ids(df: DataFrame, first_id: int, id_col: str = "id") -> DataFrame:
    """Prefix ``df`` with an ``id_col`` of new unique ids, all at least ``first_id``.

    Ids are ``first_id + monotonically_increasing_id()``: unique without any
    global ordering, dense within each partition. Materialize the result
    before using it twice, as recomputation may renumber rows.
    """
    return df.select((F.lit(first_id) + F.monotonically_increasing_id()).alias(id_col), *df.columns)
