"""Row numbers and previous-row values inside groups that may be very large.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task; when
one key holds a large share of the data that task dominates the job. These
helpers split each key into ordered buckets, work inside each (key, bucket)
with a window, and stitch the buckets together through a small per-bucket
summary that is ordered per key. Only the summary, one row per (key,
bucket), is ever ordered as a whole per key.

A bucket must not decrease along the ordering and must follow from the row
alone, such as the month of a timestamp: plans compute it more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def bucketed_row_number(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
                        bucket: Column, out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1-based position of each row within its key by ``order_cols``.

    ``bucket`` must not decrease when ``order_cols`` increase, and
    ``order_cols`` must order the rows of a key totally. One window pass over
    (key, bucket) gives positions and bucket sizes; the sizes of a key's
    buckets, one row each, are summed in order to give each bucket's offset.
    """
    keys = list(keys)
    part = keys + [_BUCKET]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    whole = Window.partitionBy(*part)
    ranked = df.withColumn(_BUCKET, bucket).select(
        "*", F.row_number().over(w).alias("__pos"), F.count(F.lit(1)).over(whole).alias("__size"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranked.filter(F.col("__pos") == 1)
               .select(*part, F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")))
    o = offsets.alias("o")
    r = ranked.alias("r")
    joined = r.join(o, _null_safe_on(r, o, part), "inner")
    return joined.select(*[F.col(f"r.{c}") for c in df.columns],
                         (F.col("o.__offset") + F.col("r.__pos")).cast("bigint").alias(out))


def bucketed_lag(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], bucket: Column,
                 value_cols: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + v`` = value of ``v`` on the preceding row of the key by ``order_cols``.

    The first row of a key gets NULLs. ``bucket`` must not decrease when
    ``order_cols`` increase, and ``order_cols`` must order a key's rows totally.
    One window pass over (key, bucket) gives the in-bucket previous values and
    each bucket's last values; a key's buckets, one row each, are ordered to
    carry the last values of the previous bucket to the first row of the next.
    """
    keys = list(keys)
    part = keys + [_BUCKET]
    w = Window.partitionBy(*part).orderBy(*order_cols)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*value_cols)
    local = df.withColumn(_BUCKET, bucket).select(
        "*",
        F.row_number().over(w).alias("__pos"),
        F.lag(values).over(w).alias("__prev"),
        F.last(values).over(whole).alias("__last"))
    carried = (local.filter(F.col("__pos") == 1)
               .select(*part, F.lag("__last").over(Window.partitionBy(*keys).orderBy(_BUCKET)).alias("__carry")))
    r = local.alias("r")
    c = carried.alias("c")
    joined = r.join(c, _null_safe_on(r, c, part), "inner")
    prev = F.when(F.col("r.__pos") == 1, F.col("c.__carry")).otherwise(F.col("r.__prev"))
    return joined.select(*[F.col(f"r.{x}") for x in df.columns],
                         *[prev[v].alias(prefix + v) for v in value_cols])
