"""Quality rules for documents: fixed limits and outliers of their group.

A document fails the fixed rule with fewer than ten words, or if over a fifth
of its words stand in runs of five that repeat. The others are compared with
the documents of their language and source: a vector of text statistics is
rejected if its Mahalanobis distance from the bulk of the group is too large.
Centre and spread come from the minimum-covariance-determinant method, which
junk cannot shift: the three quarters of a group that lie closest together are
found by repeated concentration steps, each a grouped aggregation over all rows.
The estimate of a small group is drawn to that of its language, the more the
fewer documents it has.
Repeats are left to the fixed rule: most texts have none, so that beside them a
single repeated sentence would look like an outlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.functions.joins import broadcast_if_small
from pricetide.llm.frames import checkpointed, plain_words, slices, texts_of
from pricetide.llm.near_dedup import RUN_WORDS, run_hashes

LEAST_WORDS, MOST_REPEATED = 10, 20
#: Part of a group that its centre and spread are taken from, and concentration steps.
CORE, STEPS = 0.75, 3
#: Spread that every statistic has at least; what differs by less is no sign of bad text.
LEAST_SPREAD = 0.03
#: Groups whose estimates, some 300 bytes each, are sent to all tasks; more are joined by a shuffle.
MOST_BROADCAST = 50_000

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
STATISTICS = ["word_length", "symbols", "capitals", "marks"]
#: Averages that an estimate rests on: of each statistic and of the products of two.
MOMENTS = len(STATISTICS) * (len(STATISTICS) + 3) // 2
#: Documents that a group's language counts for in its estimate, and all documents in that of a language: one for each average.
PRIOR_DOCUMENTS = MOMENTS
#: Most documents that may lie beyond the cutoff, whatever the distribution; of normal ones, next to none do.
MOST_REJECTED = 1 / 15
#: Squared distance beyond which a vector is an outlier, by Chebyshev's inequality for vectors.
CUTOFF = len(STATISTICS) / MOST_REJECTED


def text_counts(text: str) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text."""
    words = plain_words(text)
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    chars = int(letters.sum() - letters[0x80:0xC0].sum() - letters[_SPACES].sum())
    seen: set[str] = set()
    repeated_lines = 0
    for line in text.split("\n"):
        if line in seen:
            repeated_lines += 1
        elif line.strip(" \t\r\x0b\x0c"):
            seen.add(line)
    marks = int(letters[33:48].sum() + letters[58:65].sum() - letters[44] - letters[46])
    return (len(words), chars, int(letters[_SYMBOLS].sum()), repeated_lines, repeated_words(words),
            int(letters[65:91].sum()), marks)


def repeated_words(words: list[str]) -> int:
    """Words in runs of five that occur twice or more in the text, the first occurrence included."""
    if len(words) < RUN_WORDS:
        return 0
    runs = run_hashes(words)
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    at = order[np.r_[same, False] | np.r_[False, same]]
    edges = np.zeros(len(words) + 1, np.int64)
    edges[at] += 1
    edges[at + RUN_WORDS] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        counts = np.array([text_counts(text) for text in texts_of(batch.column("text"))], np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c) for c in counts.T.copy())], names=["row", *COUNTS])


def count_texts(df: DataFrame, text_column: str) -> DataFrame:
    """``row``, a struct of the other columns of ``df``, and the counts of each text; null counts as empty."""
    rest = [F.col(f"`{name}`") for name in df.columns if name != text_column]
    rows = df.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(text_column).alias("text"))
    return rows.mapInArrow(_count, ", ".join([f"row {dict(rows.dtypes)['row']}", *(f"{name} long" for name in COUNTS)]))


def _statistics() -> list[Column]:
    """Shares on a scale where their spread does not depend on their size; short texts are drawn to usual values."""
    share = lambda count, of, usual: F.sqrt((F.col(count) + 100 * usual) / (F.col(of) + 100))
    length = F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)) / 2
    return [c.alias(name) for c, name in zip(
        [length, share("n_symbols", "word_chars", 0.0), share("n_capitals", "word_chars", 0.03),
         share("n_marks", "word_chars", 0.0)], STATISTICS)]


def _estimates(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from its mean values and products."""
    n = len(STATISTICS)
    upper = np.triu_indices(n)
    for frame in frames:
        moments = np.stack(frame["moments"].to_list()) if len(frame) else np.empty((0, MOMENTS))
        centre, spread = moments[:, :n], np.zeros((len(frame), n, n))
        spread[:, upper[0], upper[1]] = spread[:, upper[1], upper[0]] = moments[:, n:]
        spread -= centre[:, :, None] * centre[:, None, :]
        inverse = np.linalg.inv(spread + LEAST_SPREAD**2 * np.eye(n))
        yield pd.DataFrame({"group": frame["group"], "centre": list(centre), "inverse": list(inverse.reshape(-1, n * n))})


def _distance() -> Column:
    n = len(STATISTICS)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(STATISTICS)]
    return sum((off[i] * off[j] * F.col("inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def blended_moments(moments: DataFrame, levels: list[str]) -> DataFrame:
    """``group`` and ``moments`` of the finest groups, each drawn to those of the next coarser one.

    ``moments`` has ``size``, an array of averages and a key for each of ``levels``, from
    coarse to fine. The coarser group weighs as much as ``PRIOR_DOCUMENTS`` documents.
    """
    blended = None
    for above, level in zip([None, *levels], levels):
        keys = [level] if above is None else [above, level]
        own = moments.groupBy(*keys).agg(F.sum("size").alias("size"), F.array(
            *(F.sum(F.col("size") * F.col("moments")[i]) / F.sum("size") for i in range(MOMENTS))).alias("moments"))
        if above is not None:
            drawn = F.zip_with("moments", "prior", lambda own, prior: (F.col("size") * own + PRIOR_DOCUMENTS * prior)
                               / (F.col("size") + PRIOR_DOCUMENTS))
            own = own.join(blended.select(F.col("group").alias(above), F.col("moments").alias("prior")), above).withColumn("moments", drawn)
        blended = own.select(F.col(level).alias("group"), "moments")
    return blended


def outlier_distances(df: DataFrame, group_columns: list[str]) -> DataFrame:
    """``df`` with ``distance``, the squared Mahalanobis distance of its statistics from the core of its group.

    ``group_columns`` go from coarse to fine; null is a value like any other.
    """
    levels = [f"level_{depth}" for depth in range(len(group_columns) + 1)]
    keys = [F.to_json(F.struct(F.lit(0).alias("k"), *(F.col(c).alias(f"k{i}") for i, c in enumerate(group_columns[:depth])))).alias(level)
            for depth, level in enumerate(levels)]
    group = levels[-1]
    rows = df.select("*", *keys)
    middles = checkpointed(rows.groupBy(group).agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"middle_{name}") for name in STATISTICS)))
    start = sum(((F.col(name) - F.col(f"middle_{name}")) ** 2 for name in STATISTICS), F.lit(0.0))
    rows = rows.join(broadcast_if_small(middles, MOST_BROADCAST), group).withColumn("distance", start).select(*df.columns, *levels, "distance")
    for _ in range(STEPS):
        rows = checkpointed(rows)
        most = checkpointed(rows.groupBy(group).agg(F.percentile_approx("distance", CORE, 1000).alias("most")))
        core = rows.join(broadcast_if_small(most, MOST_BROADCAST), group).filter("distance <= most")
        products = [F.avg(F.col(a) * F.col(b)) for i, a in enumerate(STATISTICS) for b in STATISTICS[i:]]
        moments = checkpointed(core.groupBy(*levels).agg(F.count("*").alias("size"), F.array(
            *(F.avg(name) for name in STATISTICS), *products).alias("moments")))
        estimates = checkpointed(blended_moments(moments, levels)
                                 .mapInPandas(_estimates, "group string, centre array<double>, inverse array<double>"))
        rows = (rows.join(broadcast_if_small(estimates.withColumnRenamed("group", group), MOST_BROADCAST), group)
                .withColumn("distance", _distance()).select(*df.columns, *levels, "distance"))
    return rows.drop(*levels)


def judge_documents(df: DataFrame, text_column: str, group_columns: list[str], cutoff: float = CUTOFF) -> DataFrame:
    """A row per document: ``row`` with its other columns, its counts, ``base_failed``, ``distance`` and ``kept``.

    Null and empty texts fail for want of words.
    """
    failed = F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words")
    counted = count_texts(df, text_column).withColumn("base_failed", failed)
    counted = checkpointed(counted.select("*", *_statistics(), *(F.col(f"row.`{c}`").cast("string").alias(f"group_{i}")
                                                                 for i, c in enumerate(group_columns))))
    judged = outlier_distances(counted.filter("not base_failed"), [f"group_{i}" for i in range(len(group_columns))])
    failures = counted.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    both = judged.unionByName(failures)
    return both.select("row", *COUNTS, "base_failed", "distance", F.expr(f"not base_failed and distance <= {cutoff}").alias("kept"))
