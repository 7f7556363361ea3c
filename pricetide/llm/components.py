"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.frames import checkpointed

#: Links that one task joins.
TASK_LINKS = 500_000


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links from every node of a task to the smallest one that it reaches through the task's links."""
    parent: dict = {}

    def root(node):
        top = node
        while parent.setdefault(top, top) != top:
            top = parent[top]
        while parent[node] != top:
            parent[node], node = top, parent[node]
        return top

    schema = None
    for batch in batches:
        schema = batch.schema
        for u, v in zip(batch.column("u").to_pylist(), batch.column("v").to_pylist()):
            u, v = root(u), root(v)
            parent[max(u, v)] = min(u, v)
    stars = [(node, root(node)) for node in parent]
    stars = [(node, top) for node, top in stars if node != top]
    if stars:
        yield pa.RecordBatch.from_arrays([pa.array(side, field.type) for side, field in zip(zip(*stars), schema)], schema=schema)


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge: columns ``node`` and ``component``.

    ``edges`` has columns ``a`` and ``b`` of one type; direction, repeats and
    loops do not matter, and edges with a null end are ignored. Tasks of
    bounded size first join the links that they hold, which is all if there is only one task. Then each round
    links every node's larger neighbours to its smallest one, then its smaller
    neighbours, until each component is a star around its smallest node. The
    number of rounds grows with the logarithm of the longest path. Minima are
    aggregated before they are joined, so a node with very many edges is no
    bottleneck.
    """
    pairs = checkpointed(edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")))
    tasks = max(1, ceil(pairs.count() / TASK_LINKS))
    pairs = checkpointed(pairs.coalesce(tasks).mapInArrow(_join_links, pairs.schema))
    state = None
    while tasks > 1 and (found := _state(pairs)) != state:
        state = found
        pairs = checkpointed(_small_star(_large_star(pairs)))
    stars = pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("u").agg(F.min("v").alias("m"))
    moved = pairs.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.withColumnRenamed("m", "v")).distinct()
