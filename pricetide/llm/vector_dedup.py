"""Near-duplicate vectors by sign hashing, exact cosines and components.

Equal vectors are first made one. Each table of the index cuts space by random
hyperplanes; vectors on the same side of all of them share a bucket. Vectors of
a bucket are compared exactly, in blocks of bounded size, so that a bucket with
a large part of all rows is spread over many tasks. A pair counts in the first
table in which it meets. Tasks return how many vectors each one is linked with
and a forest of links, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components
from pricetide.llm.frames import checkpointed, slices

THRESHOLD = 0.93
#: Tables and hyperplanes in each; two vectors at the threshold meet with a chance of 98 %, at 0.95 of 99.5 %.
TABLES, PLANES = 16, 12
#: Vectors of a bucket that are compared in one block, on average.
BLOCK_ROWS = 2000
SEED = 7


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _sign(batches: Iterator[pa.RecordBatch], tables: int, planes: int) -> Iterator[pa.RecordBatch]:
    normals: dict[int, np.ndarray] = {}
    for batch in slices(batches):
        sizes = batch.column("dim").to_numpy()
        for dim in np.unique(sizes):
            rows = batch.filter(pa.array(sizes == dim))
            if dim not in normals:
                normals[dim] = np.random.default_rng([SEED, int(dim)]).standard_normal((int(dim), tables * planes))
            vectors = _matrix(rows.column("vector"))
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            signs = (vectors @ normals[dim] > 0).reshape(-1, tables, planes)
            hashes = signs @ (1 << np.arange(planes))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(list(hashes.astype(np.int32)), pa.list_(pa.int32()))],
                                             names=[*rows.schema.names, "hashes"])


class _Forest:
    """Disjoint sets over row numbers, joined many pairs at a time."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        apart = self.root[a] != self.root[b]
        if not apart.any():
            return
        parent = {}

        def find(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        for x, y in zip(self.root[a[apart]].tolist(), self.root[b[apart]].tolist()):
            x, y = find(x), find(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
        moved = np.arange(len(self.root))
        for x in parent:
            moved[x] = find(x)
        self.root = moved[self.root]


def _compare(rows: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links and forest of the vectors in whole cells; rows of a cell stand together."""
    vectors = _matrix(rows.column("vector").combine_chunks())
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    hashes = _matrix(rows.column("hashes").combine_chunks()).astype(np.int32)
    cell, side, table, copies, node = (rows.column(c).to_numpy() for c in ("cell", "side", "table", "copies", "node"))
    _, cell = np.unique(cell, return_inverse=True)
    within = rows.column("within").to_numpy(zero_copy_only=False)
    links, forest = np.zeros(len(rows), np.int64), _Forest(len(rows))
    earlier = np.arange(hashes.shape[1])
    for step in range(1, len(rows)):
        a = np.flatnonzero(cell[:-step] == cell[step:])
        if not len(a):
            break
        a = a[within[a] | (side[a] != side[a + step])]
        a = a[np.einsum("ij,ij->i", vectors[a], vectors[a + step]) >= threshold]
        b = a + step
        forest.join(a, b)
        new = ~((hashes[a] == hashes[b]) & (earlier < table[a][:, None])).any(axis=1)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
    found = (links > 0) | (forest.root != np.arange(len(rows)))
    return pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (node, links, node[forest.root])],
                                      names=["node", "links", "root"])


def _compare_cells(batches: Iterator[pa.RecordBatch], threshold: float, rows: int = 4 * BLOCK_ROWS) -> Iterator[pa.RecordBatch]:
    """Compare cell by cell; cells are gathered into chunks of about ``rows`` vectors."""
    held: list[pa.RecordBatch] = []
    for batch in slices(batches):
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            cells = table.column("cell").to_numpy()
            whole = int(np.flatnonzero(cells != cells[-1])[-1]) + 1 if (cells != cells[-1]).any() else 0
            if whole:
                yield _compare(table.slice(0, whole), threshold)
                held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield _compare(pa.Table.from_batches(held), threshold)


def _usable(vector: str) -> str:
    return (f"size({vector}) > 0 and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) "
            f"and exists({vector}, x -> x != 0)")


def link_vectors(df: DataFrame, id_column: str, vector_column: str, label_column: str, threshold: float = THRESHOLD,
                 tables: int = TABLES, planes: int = PLANES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every row.

    Only vectors of the same label and length are compared. Rows without an
    id or label, and vectors that are null, empty or zero or hold null or
    non-finite values, link with nothing. Rows with equal ids share a
    component; equal vectors are linked whatever their number.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = F.coalesce(F.expr(f"id is not null and label is not null and ({_usable('vector')})"), F.lit(False))
    valid = rows.filter(usable)
    classes = checkpointed(valid.groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
                           .withColumn("dim", F.size("vector")))
    kinds = dict(classes.dtypes)
    schema = ", ".join([*(f"{name} {kind}" for name, kind in kinds.items()), "hashes array<int>"])
    signed = (classes.mapInArrow(lambda batches: _sign(batches, tables, planes), schema)
              .select("*", F.posexplode("hashes").alias("table", "hash"))
              .withColumn("bucket", F.xxhash64("label", "dim", "table", "hash")))
    full = signed.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.expr(f"cast(ceil(members / {block_rows}) as int)")
    cells = (signed.join(full, "bucket").withColumn("blocks", blocks)
             .withColumn("side", F.expr("cast(pmod(xxhash64(vector, 1), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .withColumn("within", F.expr("side = other"))
             .withColumn("cell", F.expr("xxhash64(bucket, least(side, other), greatest(side, other))"))
             .select("cell", "side", "within", "table", "node", "copies", "vector", "hashes"))
    # Spread by cell alone; each cell is bounded, and cells of one bucket go to different tasks.
    compared = (cells.repartition("cell").sortWithinPartitions("cell")
                .mapInArrow(lambda batches: _compare_cells(batches, threshold),
                            f"node {kinds['node']}, links long, root {kinds['node']}"))
    compared = checkpointed(compared)
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = (classes.select("label", "vector", "node", "copies").join(links, "node", "left").join(components, "node", "left")
             .select("label", "vector", F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = valid.join(known, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone)
