"""A parquet table filled by many small appends, stored by date, whose small files can be merged while it is read.

Every append writes a folder per date and then one log file that names them.
Merging writes the rows of a date anew and logs the new folder together with
those that it replaces. Readers take the logged folders that nothing replaces,
so each row counts once at any moment, whatever was written before a stop.
Replaced files stay: a reader that began earlier still needs them. ``replaced``
names them for whoever cleans up the storage.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Size from which a further file of a date is worth having.
FILE_BYTES = 64 * 1024 * 1024
_LOG = "stored_date date, path string, replaces array<string>"


class DatedTable:
    """Table in folder ``root`` with rows of ``schema``; ``date_of`` tells the date of a row."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, date_of: Column):
        self.spark, self.root, self.schema, self.date_of = spark, root.rstrip("/"), schema, date_of

    def _entries(self) -> list[Row]:
        try:
            return self.spark.read.schema(_LOG).parquet(f"{self.root}/_log").collect()
        except Exception as error:
            if "PATH_NOT_FOUND" in str(error):
                return []
            raise

    def _live(self) -> list[Row]:
        entries = self._entries()
        gone = {path for entry in entries for path in entry.replaces}
        return [entry for entry in entries if entry.path not in gone]

    def replaced(self) -> list[str]:
        """Folders that no reader that starts now will read."""
        return sorted({path for entry in self._entries() for path in entry.replaces})

    def _write(self, rows: DataFrame, replaces: dict[dt.date | None, list[str]]) -> None:
        """Write ``rows`` by date and make them part of the table, in place of the folders given for each date."""
        folder = f"{self.root}/rows-{uuid.uuid4().hex}"
        rows.withColumn("stored_date", self.date_of).write.partitionBy("stored_date").parquet(folder)
        written = self._files([folder]).select("stored_date", "folder").distinct().collect()
        entries = [(row.stored_date, row.folder, replaces.get(row.stored_date, [])) for row in written]
        # All entries are in one file, which is there or not.
        self.spark.createDataFrame(entries, _LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")

    def _files(self, folders: Iterable[str]) -> DataFrame:
        """Data files below the folders; only their names and sizes are read."""
        files = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
                 .load(list(folders)))
        date = F.regexp_extract("path", "/stored_date=([^/]+)/", 1).try_cast("date")
        return files.select(date.alias("stored_date"), "path", F.regexp_replace("path", "/[^/]+$", "").alias("folder"), "length")

    def append(self, rows: DataFrame) -> None:
        """Add the rows, in as many files per date as ``rows`` has partitions with that date."""
        self._write(rows, {})

    def read(self, dates: Iterable[dt.date | None] | None = None) -> DataFrame:
        """All rows, or those of some dates; other dates are not opened."""
        wanted = None if dates is None else set(dates)
        return self._read([entry.path for entry in self._live() if wanted is None or entry.stored_date in wanted])

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def files(self) -> DataFrame:
        """``stored_date``, ``path`` and ``length`` of every file that holds rows of the table."""
        folders = [entry.path for entry in self._live()]
        if not folders:
            return self.spark.createDataFrame([], "stored_date date, path string, length long")
        return self._files(folders).select("stored_date", "path", "length")

    def merge_small_files(self, file_bytes: int = FILE_BYTES) -> int:
        """Merge the files of each date that has more than 1 + size / ``file_bytes``; returns how many dates were written anew.

        Rows can be read and appended meanwhile. Two merges at a time would store rows twice.
        """
        merged: set[dt.date | None] = set()
        while live := self._live():
            sizes = (self._files(entry.path for entry in live).groupBy("stored_date")
                     .agg(F.count("*").alias("n"), F.sum("length").alias("bytes")))
            crowded = {row.stored_date: row.bytes // file_bytes + 1 for row in sizes.filter(F.col("n") > 1 + F.col("bytes") / file_bytes).collect()}
            if not crowded:
                break
            replaces = {date: [entry.path for entry in live if entry.stored_date == date] for date in crowded}
            rows = self._read([path for paths in replaces.values() for path in paths])
            shares = self.spark.createDataFrame(list(crowded.items()), "date date, files long")
            spread = (rows.withColumn("stored_date", self.date_of).join(F.broadcast(shares), F.col("stored_date").eqNullSafe(F.col("date")))
                      .repartition("stored_date", F.pmod(F.xxhash64(*self.schema.names), "files")))
            self._write(spread.select(*self.schema.names), replaces)
            merged |= crowded.keys()
        return len(merged)
