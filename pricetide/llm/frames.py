"""Small helpers that the text operators share."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# White space beyond ASCII, at which str.split() cuts too.
_RARE_SPACE = regex.compile(r"(?V1)[\x1c-\x1f\x85\p{Z}--\x20]")
_WORD = regex.compile(r"[^\x20\x09-\x0D]+")


def plain_words(text: str) -> list[str]:
    """The words of a text between spaces, tabs and line ends; other white space belongs to words."""
    return _WORD.findall(text) if _RARE_SPACE.search(text) else text.split()


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of the session, which all executors share.

    A session without one gets a temporary folder, but only when it runs on
    this machine alone; on a cluster a missing setting is an error.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


#: Bits of the filter of ``roughly_in``; it has at most a 64th as many rows.
FILTER_BITS = 2 ** 25


def roughly_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """``df`` without most rows whose ``column`` is not among ``keys``, a frame with a column of that name.

    Keys are marked in a bitmap of fixed size, which all tasks get. No key is lost; rows
    that share a bit with one stay. It spares an exchange of wide rows that a join would drop.
    """
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    marks = (keys.select((bit / 64).cast("int").alias("_word"), (bit % 64).cast("int").alias("_bit")).groupBy("_word")
             .agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits")))
    place = df.select("*", (bit / 64).cast("int").alias("_word"), (bit % 64).cast("int").alias("_bit"))
    return (place.join(F.broadcast(marks), "_word").filter("shiftrightunsigned(_bits, _bit) % 2 != 0").select(*df.columns))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds what a Python worker holds at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts_of(column: pa.Array) -> list[str]:
    """The strings of a column; null counts as the empty string."""
    return [text or "" for text in column.to_pylist()]
