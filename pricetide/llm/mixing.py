"""Mixing sources to target weights by balanced sampling.

Every source gets a target number of words. A document of the source is taken
target / source size times on average: the whole part always, the rest as the
chance of one more copy. Chances become decisions by the cube method. Three
documents at a time, it moves their chances along the direction that changes
neither the expected words nor the expected number of documents, until one of
them is settled. This runs in blocks of bounded size, each of which leaves two
documents open at most. These meet again in the next round, until one block
holds all that a source has left. Only the last two documents are then settled
without keeping both totals.
"""

from __future__ import annotations

import random
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.functions.joins import broadcast_if_small
from pricetide.llm.frames import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that one block holds, on average.
BLOCK_ROWS = 4_000
#: A document counts as large if it has more than this share of the words of all smaller ones in its block.
LARGE = 0.01
SEED = 11
#: Chances this close to 0 or 1 count as settled.
_SETTLED = 1e-9


def _move(chances: list[float], units: list[int], direction: list[float], chance: random.Random) -> None:
    """Move along ``direction``, forwards or backwards, until a chance is 0 or 1; expected values stay as they are."""
    room = [((1 - chances[k]) / d, chances[k] / d) if d > 0 else (chances[k] / -d, (1 - chances[k]) / -d)
            for k, d in zip(units, direction) if d]
    forwards, backwards = min(r[0] for r in room), min(r[1] for r in room)
    step = forwards if chance.random() * (forwards + backwards) < backwards else -backwards
    for k, d in zip(units, direction):
        moved = chances[k] + step * d
        chances[k] = 0.0 if moved < _SETTLED else 1.0 if moved > 1 - _SETTLED else moved


def settle_large(sizes: list[int], common: float, chance: random.Random) -> list[float]:
    """Chances after the large documents are settled; ``sizes`` fall, and all start with the ``common`` chance.

    What a large document gains or loses, all smaller ones make up for alike, so that the expected words stay as they are.
    """
    chances, smaller = [], sum(sizes)
    for size in sizes:
        smaller -= size
        if size <= LARGE * smaller or not smaller or not 0 < common < 1:
            break
        ends = [common, common]
        _move(ends, [0, 1], [smaller, -size], chance)
        chances.append(ends[0])
        common = ends[1]
    return chances + [common] * (len(sizes) - len(chances))


def settle(sizes: list[int], chances: list[float], last: bool, chance: random.Random) -> list[float]:
    """Chances moved to 0 or 1 with both totals kept, but for two at most; with ``last``, these are settled too.

    Of the last two, one is settled with the words kept; the chance of the other is rounded.
    """
    chances, open_units = list(chances), []
    for unit in range(len(sizes)):
        if not 0 < chances[unit] < 1:
            continue
        open_units.append(unit)
        if len(open_units) == 3:
            a, b, c = (sizes[k] for k in open_units)
            _move(chances, open_units, [b - c, c - a, a - b] if a != b or b != c else [1, -1, 0], chance)
            open_units = [k for k in open_units if 0 < chances[k] < 1]
    if last and len(open_units) == 2:
        a, b = (sizes[k] for k in open_units)
        _move(chances, open_units, [b, -a] if a and b else [1, -1], chance)
        open_units = [k for k in open_units if 0 < chances[k] < 1]
    for k in open_units if last else []:
        chances[k] = float(chances[k] >= 0.5)
    return chances


def _settle_block(key: tuple, rows: pa.Table) -> pa.Table:
    """Settle one block. Large documents come first, so that what stays open is small."""
    source, block, blocks = (k.as_py() for k in key)
    rows = rows.sort_by([("size", "descending"), ("id", "ascending")])
    sizes, chances = rows.column("size").to_pylist(), rows.column("chance").to_pylist()
    chance = random.Random(f"{SEED} {source} {blocks} {block}")
    if len(set(chances)) == 1:
        chances = settle_large(sizes, chances[0], chance)
    chances = settle(sizes, chances, blocks == 1, chance)
    return rows.set_column(rows.schema.get_field_index("chance"), "chance", pa.array(chances, pa.float64()))


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """``sources`` (columns ``source_size`` and ``weight``) with the words that each gives to the mix, as ``target``.

    The mix has ``share`` times the words of all sources, shared by weight. No
    source gives more than ``most`` times its words; what is above goes to the others by weight.
    """
    limit, total = F.col("source_size") * most, None
    level = 0.0
    while True:
        above = F.col("weight") * level > limit
        left, weights, total = sources.agg(
            F.sum("source_size") * share - F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
            F.sum(F.when(~above, F.col("weight")).otherwise(0)).cast("double"), F.sum("source_size")).first()
        found = left / weights if weights else float("inf")
        if not total or found <= level * (1 + 1e-12):
            break
        level = found
    capped = F.lit(level == float("inf")) | (F.col("weight") * level > limit)
    target = F.when(F.col("weight") <= 0, 0).when(capped, limit).otherwise(F.col("weight") * level)
    return sources.withColumn("target", target.cast("double"))


def mix_sources(docs: DataFrame, id_column: str, text_column: str, source_column: str, weights: DataFrame,
                share: float = 1.5, most: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Columns ``id``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``weights`` has one row per source with a ``source`` and its ``weight``;
    sources that it lacks weigh nothing and give nothing. ``size`` is the number of words, 0 for null
    or empty texts. ``taken`` is the number of words that the mix takes from
    the document, repeats counted: a multiple of its size, at most ``most``
    times it. A null source is a source of its own. Repeated rows are
    documents of their own. The same documents give the same mix, whatever
    their order or partitions.
    """
    rows = checkpointed(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                    F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members"))
    weights = weights.select(F.col("source").alias("weighed"), F.col("weight").cast("double").alias("weight"))
    sizes = checkpointed(sizes.join(weights, F.col("source").eqNullSafe(F.col("weighed")), "left").drop("weighed")
                         .fillna(0.0, ["weight"]).withColumn("blocks", F.ceil(F.col("members") / block_rows)))
    targets = source_targets(sizes, share, most).withColumnRenamed("source", "of")
    rows = rows.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("of")))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (rows.withColumn("times", times).withColumn("copies", F.floor("times"))
            .select("id", "source", "size", "source_size", "target", "blocks", "copies", (F.col("times") - F.col("copies")).alias("chance")))
    settled, undecided = rows.filter("chance <= 0"), rows.filter("chance > 0")
    blocks = sizes.agg(F.max("blocks")).first()[0] or 0
    while blocks:
        block = F.pmod(F.xxhash64("id", "size", "blocks"), "blocks")
        found = checkpointed(undecided.withColumn("block", block).groupBy("source", "block", "blocks")
                             .applyInArrow(_settle_block, undecided.withColumn("block", block).schema).drop("block"))
        settled = settled.unionByName(found.filter("chance in (0, 1)"))
        undecided = found.filter("chance not in (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") * 2 / block_rows))
        blocks = ceil(blocks * 2 / block_rows) if blocks > 1 else 0
    taken = (F.col("size") * (F.col("copies") + F.col("chance"))).cast("long")
    return settled.select("id", "size", "source_size", "target", taken.alias("taken"))
