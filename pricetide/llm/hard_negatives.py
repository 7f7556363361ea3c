"""Hard negatives: rows of another label that score nearly as high with an anchor as its best positives.

Anchors and rows meet in cells: every block of anchors with every block of
rows, each of bounded size. A task scores the anchors of its cell with the rows
by Strassen multiplication of int64 matrices and keeps the best rows of each
anchor. The best of several cells are merged by a ranking that keeps no more
than is asked for. A first pass finds the positives. Their scores set the windows in which a
second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import checkpointed

#: Anchors and rows in a cell, on average.
ANCHOR_ROWS, OTHER_ROWS = 8192, 8192
#: Anchors whose scores a task holds at once.
TILE_ROWS = 256
#: Matrices with a side of at most this length are multiplied directly.
LEAF = 32
#: Scores of vectors with a smaller squared length always fit 64 bits.
LARGE_SQUARE = 2.0 ** 62
#: Stands for every higher score too.
HIGHEST = np.iinfo(np.int64).max


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of two int64 matrices by Strassen's method; odd sides are padded with zeros.

    Sums may wrap around 64 bits on the way; a product that fits 64 bits is right all the same.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        return _multiply_leaf(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def _multiply_leaf(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of small matrices. Doubles are faster, and exact as long as no sum can reach 2^53."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _scaled(column: pa.ChunkedArray, scale: float, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    lengths = column.combine_chunks().value_lengths().to_numpy()
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = flat
    with np.errstate(over="ignore"):
        return np.nan_to_num(np.floor(scale * matrix))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner product of every row of ``a`` with every row of ``b``; one beyond 64 bits becomes the nearest 64-bit number."""
    with np.errstate(over="ignore"):
        large_a, large_b = (np.square(side).sum(axis=1) >= LARGE_SQUARE for side in (a, b))
    scores = multiply(np.where(large_a[:, None], 0, a).astype(np.int64), np.where(large_b[:, None], 0, b).astype(np.int64).T)
    # Python's integers have no limit, but are slow; few vectors are that long.
    whole = np.vectorize(int, otypes=[object])
    exact = lambda rows, others: np.clip(whole(rows) @ whole(others).T, -HIGHEST, HIGHEST).astype(np.int64)
    if large_a.any():
        scores[large_a] = exact(a[large_a], b)
    if large_b.any():
        scores[:, large_b] = exact(a, b[large_b])
    return scores


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``count`` highest allowed scores of every row; of equal scores the first columns."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > count:
        allowed = allowed & (scores >= np.partition(scores, -count, axis=1)[:, -count, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _tiles(anchors: pa.Table, others: pa.Table, scale: float) -> Iterator[tuple]:
    """Scores of a cell, some anchors at a time: anchors, scores, and which rows have the label and id of the anchor."""
    width = max(int(side.column("vector").combine_chunks().value_lengths().to_numpy().max()) for side in (anchors, others))
    matrix = _scaled(others.column("vector"), scale, width)
    _, codes = np.unique(np.concatenate([np.asarray(side.column("label").to_pylist(), object) for side in (anchors, others)]).astype(str),
                         return_inverse=True)
    mine, labels = codes[:len(anchors)], codes[len(anchors):]
    own, ids = (side.column("id").to_numpy() for side in (anchors, others))
    for start in range(0, len(anchors), TILE_ROWS):
        part = slice(start, start + TILE_ROWS)
        tile = anchors.slice(start, TILE_ROWS)
        yield (tile, _products(_scaled(tile.column("vector"), scale, width), matrix),
               mine[part, None] == labels, own[part, None] == ids)


def _find_positives(anchors: pa.Table, others: pa.Table, scale: float, count: int, schema: pa.Schema) -> pa.Table:
    found = [schema.empty_table()]
    if len(anchors) and len(others):
        others = others.sort_by("id")
        for tile, scores, same_label, same_id in _tiles(anchors, others, scale):
            row, column = _best(scores, same_label & ~same_id, count)
            found.append(pa.table([tile.column("id").take(row), others.column("id").take(column), pa.array(scores[row, column])],
                                  schema=schema))
    return pa.concat_tables(found)


def _find_negatives(anchors: pa.Table, others: pa.Table, scale: float, count: int, window: tuple[int, int], schema: pa.Schema) -> pa.Table:
    found = [schema.empty_table()]
    if len(anchors) and len(others):
        others = others.sort_by("id")
        for tile, scores, same_label, _ in _tiles(anchors, others, scale):
            positives = tile.column("positives").to_pylist()
            for rank in range(max(map(len, positives))):
                with_rank = np.array([k for k, p in enumerate(positives) if len(p) > rank and p[rank]["score"] < HIGHEST], int)
                ids, best = (np.array([positives[k][rank][field] for k in with_rank], np.int64) for field in ("id", "score"))
                least = np.array([-(-window[0] * score // 100) for score in best.tolist()], np.int64)
                most = np.array([window[1] * score // 100 for score in best.tolist()], np.int64)
                near = scores[with_rank]
                row, column = _best(near, ~same_label[with_rank] & (near >= least[:, None]) & (near <= most[:, None]), count)
                found.append(pa.table([tile.column("id").take(with_rank[row]), pa.array(ids[row]), pa.array(best[row]),
                                       others.column("id").take(column), pa.array(near[row, column])], schema=schema))
    return pa.concat_tables(found)


def mine(df: DataFrame, id_column: str, vector_column: str, label_column: str, is_anchor: Column, positives: int = 5, negatives: int = 10,
         window: tuple[int, int] = (30, 90), scale: float = 256.0, anchor_rows: int = ANCHOR_ROWS, other_rows: int = OTHER_ROWS) -> DataFrame:
    """Columns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    The score of two rows is the inner product of their vectors, each
    component first multiplied by ``scale`` and rounded down. An anchor's
    positives are the ``positives`` best rows of its label. For each, the
    ``negatives`` best rows of other labels count whose score is within ``window``,
    in percent of the positive's score. Of equal scores the smaller id comes first.

    Rows without an id or label, with a null vector or with null or non-finite
    components take no part. Shorter vectors are filled up with zeros. Repeated
    rows count each, but an anchor is no positive of its own, and a repeated
    anchor counts once. Ids are whole numbers. A positive whose score is beyond 64 bits
    keeps its place, but no rows can state its score.
    """
    finite = f"forall({vector_column}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    rows = df.filter(F.expr(f"{id_column} is not null and {label_column} is not null and {finite}")).select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    anchors = rows.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    # New column identities keep both sides of a cell apart.
    anchors = checkpointed(anchors.select(F.col("id").alias("id"), "row.label", "row.vector"))
    of_anchors, of_rows = (max(1, -(-side.count() // size)) for side, size in ((anchors, anchor_rows), (df, other_rows)))
    # Both sides number blocks in the same type: a cell's number hashes to another task in another type.
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    others = (rows.drop("anchor").withColumn("row_block", block(of_rows)).withColumn("anchor_block", every(of_anchors))
              .groupBy("row_block", "anchor_block"))
    blocks_of = lambda side: (side.withColumn("anchor_block", block(of_anchors)).withColumn("row_block", every(of_rows))
                              .groupBy("row_block", "anchor_block"))
    found = pa.schema([("id", pa.int64()), ("positive_id", pa.int64()), ("score", pa.int64())])
    close = blocks_of(anchors).cogroup(others).applyInArrow(
        lambda a, b: _find_positives(a, b, scale, positives, found), "id long, positive_id long, score long")
    best = Window.partitionBy("id").orderBy(F.desc("score"), "positive_id")
    chosen = (close.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives).groupBy("id")
              .agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), "score")).alias("positives")))
    negative = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                          ("negative_id", pa.int64()), ("negative_score", pa.int64())])
    near = blocks_of(anchors.join(chosen, "id")).cogroup(others).applyInArrow(
        lambda a, b: _find_negatives(a, b, scale, negatives, window, negative),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    first = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (near.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
