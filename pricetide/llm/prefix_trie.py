"""Prefix trie of conversations that are put together from stored ones.

A rebuilt conversation is the head of a base conversation followed by the rest
of its own turns. Its texts are never put together. Every sequence of turns has
a fingerprint, and the fingerprint of two sequences in a row follows from both
(``join``). So those of all prefixes of rebuilt conversations follow from those
of the stored conversations. Conversations that share a prefix meet in its
node. Equal fingerprints are not trusted: the rows of a node must name the same
stored turn and parent, and turns of the same name must have the same text.
Otherwise all is computed again with another base.

Totals over subtrees need no walk through the tree. The smallest member of a
node stands for it, so that every conversation stands for a chain of nodes down
to its end. A subtree holds the rest of its top's chain and the whole chains of
its other members.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import checkpointed

PRIME = 2 ** 127 - 1
EMPTY = bytes(16)
#: Turns of a conversation that one window sums up.
CHAIN_ROWS = 10_000
#: Ids that are written as one piece of text before they are hashed.
ID_ROWS = 50_000
#: Characters of a text that put turns of equal number in order.
START_CHARS = 100


class Fingerprints:
    """Fingerprints of sequences: the value of a polynomial, with the turns as coefficients, at a secret point."""

    def __init__(self, attempt: int):
        self.point = int.from_bytes(hashlib.sha256(b"%d" % attempt).digest(), "big") % PRIME
        self.power = lru_cache(100_000)(lambda n: pow(self.point, n, PRIME))

    def __reduce__(self):
        return _restore, (self.point,)

    def join(self, first: int, second: int, length: int) -> int:
        """Fingerprint of two sequences in a row, the second of ``length`` turns."""
        return (first * self.power(length) + second) % PRIME


def _restore(point: int) -> Fingerprints:
    prints = Fingerprints(0)
    prints.point = point
    return prints


def _number(value: bytes | None) -> int:
    return int.from_bytes(value or EMPTY, "big")


def _bytes(value: int) -> bytes:
    return value.to_bytes(16, "big")


def _walk(batches: Iterator[pa.RecordBatch], prints: Fingerprints, carried: dict[int, tuple]) -> Iterator[tuple]:
    """Batches of sorted turns with the position and the fingerprint up to each; ``carried`` has what came before a partition."""
    known = length = value = None
    for batch in batches:
        positions, before, after = [], [], []
        for part, key, turn in zip(*(batch.column(c).to_pylist() for c in ("part", "id", "name"))):
            if known is None:
                known, length, value = carried.get(part, (None, 0, 0))
            if key != known:
                known, length, value = key, 0, 0
            before.append(value)
            length, value = length + 1, prints.join(value, _number(turn), 1)
            positions.append(length)
            after.append(value)
        yield batch, positions, before, after


def _last_of_parts(batches: Iterator[pa.RecordBatch], prints: Fingerprints) -> Iterator[pa.RecordBatch]:
    """One row per partition: its first and last conversation, and what it holds of the last one."""
    first = None
    for batch, positions, _, after in _walk(batches, prints, {}):
        if batch.num_rows:
            first = batch.column("id")[0].as_py() if first is None else first
            last = (batch.column("part")[-1].as_py(), first, batch.column("id")[-1].as_py(), positions[-1], _bytes(after[-1]))
    if first is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "first", "last", "length", "value"), last))])


def _prefixes(turns: DataFrame, prints: Fingerprints) -> DataFrame:
    """Position of every turn in its conversation, with the fingerprints before and after it.

    Turns lie sorted in partitions, and a conversation may span many of them.
    What one partition hands to the next is one row, so these few rows are put in order here.
    """
    ends = turns.mapInArrow(lambda batches: _last_of_parts(batches, prints),
                            "part long, first long, last long, length long, value binary").collect()
    carried, known = {}, (None, 0, 0)
    for part in sorted(ends):
        if known[0] == part.first:
            carried[part.part] = known
        length, value = part.length, _number(part.value)
        if part.part in carried and part.last == part.first:
            length, value = known[1] + length, prints.join(known[2], value, length)
        known = (part.last, length, value)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, positions, before, after in _walk(batches, prints, carried):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(positions, pa.int64()), pa.array(map(_bytes, before), pa.binary()),
                 pa.array(map(_bytes, after), pa.binary()), batch.column("name"), batch.column("n_bytes")],
                names=["id", "position", "before", "after", "name", "n_bytes"])

    return turns.mapInArrow(number, "id long, position long, before binary, after binary, name binary, n_bytes long")


def _move_tails(prints: Fingerprints) -> Callable:
    """Turns after the head, with their fingerprints as if the base's head stood before them instead of the own one."""
    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("position", "before", "after", "head", "new_head", "old_head"))
            parents, nodes = [], []
            for position, before, after, head, new_head, old_head in zip(*columns):
                change = _number(new_head) - _number(old_head)
                parents.append(_bytes(prints.join(change, _number(before), position - 1 - head)))
                nodes.append(_bytes(prints.join(change, _number(after), position - head)))
            yield pa.RecordBatch.from_arrays([batch.column("member"), batch.column("depth"), pa.array(nodes, pa.binary()),
                                              pa.array(parents, pa.binary()), batch.column("name"), batch.column("n_bytes")],
                                             names=["member", "depth", "node", "parent", "name", "n_bytes"])
    return move


def _memberships(turns: DataFrame, rebuilt: DataFrame, prints: Fingerprints) -> DataFrame:
    """One row per rebuilt conversation and prefix of it, the empty one included."""
    prefixes = checkpointed(_prefixes(turns, prints))
    heads = (prefixes.join(rebuilt.withColumnRenamed("base", "id"), "id").filter("position <= head")
             .select("member", F.col("position").alias("depth"), F.col("after").alias("node"), F.col("before").alias("parent"), "name", "n_bytes"))
    own = prefixes.join(rebuilt.withColumn("id", F.col("member")).drop("base"), "id")
    new_heads = heads.groupBy("member").agg(F.max(F.struct("depth", "node")).alias("new"))
    old_heads = own.filter("position = head").select("member", F.col("after").alias("old_head"))
    tails = (own.filter("position > head").join(new_heads, "member", "left").join(old_heads, "member", "left")
             .select("member", (F.coalesce("new.depth", F.lit(0)) + F.col("position") - F.col("head")).alias("depth"), "position",
                     "before", "after", "head", F.col("new.node").alias("new_head"), "old_head", "name", "n_bytes"))
    root = rebuilt.select("member", F.lit(0).cast("long").alias("depth"), F.lit(EMPTY).alias("node"), F.lit(None).cast("binary").alias("parent"),
                          F.lit(None).cast("binary").alias("name"), F.lit(0).cast("long").alias("n_bytes"))
    return heads.unionByName(tails.mapInArrow(_move_tails(prints), heads.schema)).unionByName(root)


def _hash_pieces(pieces: Iterator[pa.StringScalar]) -> str:
    found = hashlib.sha256()
    for place, piece in enumerate(pieces):
        found.update(b"," * (place > 0) + piece.as_py().encode())
    return found.hexdigest()


def _hash_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids of each node, joined by commas.

    Ids are joined to pieces of text in many tasks. Only the hash itself, which
    has to see its text in order, takes one task per node; it holds a piece at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("member").to_pylist()))
        pieces = (([*itertools.islice(group, ID_ROWS)], node, group) for node, group in itertools.groupby(rows, lambda row: row[0]))
        held: list[dict] = []
        for ids, node, group in pieces:
            while ids:
                held.append({"node": node, "first": ids[0][1], "ids": ",".join(str(member) for _, member in ids)})
                ids = [*itertools.islice(group, ID_ROWS)]
                if len(held) == 1000 or ids:
                    yield pa.RecordBatch.from_pylist(held)
                    held = []
        if held:
            yield pa.RecordBatch.from_pylist(held)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ids")))
        hashed = ({"node": node, "ends_sha256": _hash_pieces(ids for _, ids in pieces)}
                  for node, pieces in itertools.groupby(rows, lambda row: row[0]))
        while held := [*itertools.islice(hashed, 1000)]:
            yield pa.RecordBatch.from_pylist(held)

    joined = (ends.repartitionByRange("node", "member").sortWithinPartitions("node", "member")
              .mapInArrow(join, "node binary, first long, ids string"))
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def _summed_up(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``below``: what the nodes of the same chain save from each one down; long chains are summed in stretches."""
    stretch = (F.col("depth") / CHAIN_ROWS).cast("long")
    down = Window.partitionBy("conv_id", "stretch").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    nodes = nodes.withColumn("stretch", stretch).withColumn("below", F.sum("saves").over(down))
    later = Window.partitionBy("conv_id").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    after = (nodes.groupBy("conv_id", "stretch").agg(F.sum("saves").alias("saved")).withColumn("after", F.sum("saved").over(later))
             .filter("after > 0").drop("saved"))
    return nodes.join(after, ["conv_id", "stretch"], "left").withColumn("below", F.col("below") + F.coalesce("after", F.lit(0))).drop("after", "stretch")


def build_trie(conversations: DataFrame, rebuilt: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
               role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per node of the trie of rebuilt conversations.

    ``rebuilt`` has one row per conversation: its ``member`` id, the ``base``
    conversation and the length ``head``. The conversation is the first
    ``head`` turns of the base (all, if it has fewer), then its own turns after
    the first ``head``. With a head of 0 it is the stored conversation. A base
    that is null or has no turns gives none.

    Columns: ``conv_id``, the smallest member of the node; ``depth``;
    ``parent_conv_id``; ``n_convs``, its members; ``n_children``; ``n_leaves``,
    nodes without children in its subtree, itself included; ``saved_tokens``, the
    UTF-8 bytes of texts in its subtree that need not be stored or computed again;
    ``ends_sha256``, hash of the sorted ids of the members that end here.

    Turns are ordered by number, null first, those of one number by role, the
    start of the text and a hash of it. Null roles and texts are empty ones. Repeated rows are turns of
    their own. Turns without a conversation id are left out. Ids are whole numbers.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    stored = conversations.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(turn_column).alias("turn"), role.alias("role"), text.alias("text"))
    rebuilt = checkpointed(rebuilt.select(*(F.col(c).cast("long").alias(c) for c in ("member", "base", "head"))))
    for attempt in itertools.count():
        named = stored.withColumn("name", _name(attempt))
        turns = checkpointed(named.select("id", "turn", "role", F.left("text", F.lit(START_CHARS)).alias("start"), "name",
                                          F.octet_length("text").cast("long").alias("n_bytes")))
        order = [F.col("id"), F.col("turn").asc_nulls_first(), "role", "start", "name"]
        turns = checkpointed(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
                             .select("part", "id", "name", "n_bytes"))
        members = checkpointed(_memberships(turns, rebuilt, Fingerprints(attempt)))
        nodes = checkpointed(members.groupBy("node", "depth", "parent", "name", "n_bytes").agg(
            F.count("*").alias("n_convs"), F.min("member").alias("conv_id")))
        same_text = named.groupBy("name").agg(F.min(F.struct("role", "text")).alias("least"), F.max(F.struct("role", "text")).alias("most"))
        if nodes.groupBy("node").count().filter("count > 1").isEmpty() and same_text.filter("least != most").isEmpty():
            return _describe(nodes, members)


def _name(attempt: int) -> Column:
    """Name of a stored turn, which only turns of the same role and text should have."""
    return F.unhex(F.md5(F.concat_ws(":", F.lit(str(attempt)), F.length("role").cast("string"), F.concat("role", "text"))))


def _describe(nodes: DataFrame, members: DataFrame) -> DataFrame:
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = (nodes.join(children, "node", "left").fillna(0, ["n_children"])
             .withColumn("saves", (F.col("n_convs") - 1) * F.col("n_bytes")))
    nodes = checkpointed(_summed_up(nodes))
    # The end of a chain is the end of its conversation; it is a leaf if no other conversation goes on there.
    chains = nodes.groupBy(F.col("conv_id").alias("member")).agg(
        F.min("depth").alias("top"), F.sum("saves").alias("saves"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    joined = (members.select("member", "depth", "node").join(chains, "member").filter("depth < top")
              .groupBy("node").agg(F.sum("saves").alias("joined_saves"), F.sum("leaves").alias("joined_leaves")))
    ends = members.groupBy("member").agg(F.max(F.struct("depth", "node")).alias("end")).select("end.node", "member")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    own = chains.select(F.col("member").alias("conv_id"), "leaves")
    return (nodes.join(own, "conv_id").join(joined, "node", "left").join(_hash_ids(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves") + F.coalesce("joined_leaves", F.lit(0))).alias("n_leaves"),
                    (F.col("below") + F.coalesce("joined_saves", F.lit(0))).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
