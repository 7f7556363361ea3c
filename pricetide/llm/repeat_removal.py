"""Removal of passages that occur more than once, by a distributed merge sort of suffixes.

Every string of ``LENGTH`` bytes that starts in two places is a repeat. To find
all of them without sorting a suffix for each byte, each string is assigned to
an anchor: the first of its 32-byte pieces with the smallest hash. Equal strings
have their anchors in the same place, so only suffixes that start at an anchor
are sorted, and only those of anchors that occur twice.

Tasks sort the suffixes of their texts into runs. A run stores each suffix as
the length of the prefix shared with the one before it and the rest. Runs are
exchanged by anchor and merged with a loser tree that knows how much of every
suffix it has compared already and never compares it again. The merged order
with its common prefixes tells which suffixes agree on the part of a string
after its anchor; those that also agree on the part before it are repeats.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import checkpointed, slices, texts_of

LENGTH = 200
#: Bytes of an anchor: five doublings of one byte.
ANCHOR_BYTES = 32
#: Bytes of a text that are searched for anchors at once.
SEGMENT_BYTES = 1 << 19
#: Suffixes of a run before it is sent, and those that one task merges, on average.
RUN_SUFFIXES, MERGE_SUFFIXES = 20_000, 30_000

_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                               0xA0761D6478BD642F)]
_PLACE_BITS = np.uint64(20)


def find_anchors(data: bytes, length: int = LENGTH) -> np.ndarray:
    """Rows (hash, anchor, first, last): the strings of ``length`` bytes from ``first`` to ``last`` have this anchor."""
    found = [np.empty((0, 4), np.int64)]
    for at in range(0, max(0, len(data) - length + 1), SEGMENT_BYTES):
        hashes = np.frombuffer(data, np.uint8, min(len(data) - at, SEGMENT_BYTES + length - 1), at).astype(np.uint64) * _MIX[0]
        span = 1
        for mix in _MIX:
            hashes = hashes[:-span] * mix + hashes[span:]
            hashes ^= hashes >> np.uint64(31)
            span *= 2
        ranks = hashes >> _PLACE_BITS << _PLACE_BITS | np.arange(len(hashes), dtype=np.uint64)
        width, covered = length - ANCHOR_BYTES + 1, 1
        while covered * 2 <= width:
            ranks = np.minimum(ranks[:-covered], ranks[covered:])
            covered *= 2
        if covered < width:
            ranks = np.minimum(ranks[:covered - width], ranks[width - covered:])
        first = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]])
        anchors = (ranks[first] & np.uint64((1 << 20) - 1)).astype(np.int64)
        last = np.r_[first[1:], len(ranks)] - 1
        found.append(np.stack([hashes[anchors].view(np.int64), anchors + at, first + at, last + at], axis=1))
    return np.concatenate(found)


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first row of each ``node``, so that a text with many copies is searched about once per task, not per copy."""
    seen: set[int] = set()
    for batch in batches:
        first = []
        for node in batch.column("node").to_pylist():
            first.append(node not in seen)
            seen.add(node)
        yield batch.filter(pa.array(first, pa.bool_()))


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(without_copies(batches)):
        anchors = [find_anchors(text.encode(), length) for text in texts_of(batch.column("text"))]
        nodes = np.repeat(batch.column("node").to_numpy(), [len(a) for a in anchors])
        hashes, at, first, last = np.concatenate(anchors).T
        # One number holds the anchor and how far before it its strings start; it orders anchors by place.
        places = at << 16 | at - first << 8 | at - last
        yield pa.RecordBatch.from_arrays([pa.array(hashes.copy()), pa.array(nodes), pa.array(places)], names=["hash", "node", "place"])


def common_prefix(a: bytes, b: bytes, start: int = 0) -> int:
    """Length of the prefix that both share, known to be ``start`` at least."""
    end = min(len(a), len(b))
    step = 8
    while start < end:
        if a[start:start + step] == b[start:start + step]:
            start = min(end, start + step)
            step *= 2
        elif step == 1:
            return start
        else:
            step = max(1, step // 4)
    return end


def front_code(suffixes: list[bytes]) -> tuple[list[int], bytes, list[int]]:
    """Shared prefix lengths, the rests in a row, and the lengths of the rests."""
    shared = [0] + [common_prefix(a, b) for a, b in zip(suffixes, suffixes[1:])]
    return shared, b"".join(s[n:] for s, n in zip(suffixes, shared)), [len(s) - n for s, n in zip(suffixes, shared)]


def front_decode(shared: list[int], rests: bytes, sizes: list[int]) -> list[bytes]:
    out, before, at = [], b"", 0
    for n, size in zip(shared, sizes):
        before = before[:n] + rests[at:at + size]
        at += size
        out.append(before)
    return out


class LoserTree:
    """Merges sorted runs; each suffix carries the length of its prefix shared with the last one given out."""

    def __init__(self, runs: list[tuple[list[bytes], list[int]]]):
        self.runs, self.size = runs, 1 << max(0, len(runs) - 1).bit_length()
        self.at = [0] * len(runs)
        self.shared = [0] * self.size
        self.heads: list[bytes | None] = [run[0][0] if run[0] else None for run in runs] + [None] * (self.size - len(runs))
        self.losers = [0] * self.size
        winners = list(range(self.size))
        level = self.size
        while level > 1:
            level //= 2
            played = []
            for i in range(level):
                winner, loser = self._play(winners[2 * i], winners[2 * i + 1])
                self.losers[level + i] = loser
                played.append(winner)
            winners = played
        self.winner = winners[0]

    def _play(self, a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared prefix is from now on that with the winner."""
        x, y = self.heads[a], self.heads[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        n, m = self.shared[a], self.shared[b]
        if n != m:  # the one that shares more with the last suffix comes first
            return (a, b) if n > m else (b, a)
        n = common_prefix(x, y, n)
        if x[n:n + 1] <= y[n:n + 1]:
            self.shared[b] = n
            return a, b
        self.shared[a] = n
        return b, a

    def __iter__(self) -> Iterator[tuple[int, int, int]]:
        """(run, index in it, prefix shared with the suffix before) in sorted order."""
        while self.heads[run := self.winner] is not None:
            i = self.at[run]
            yield run, i, self.shared[run]
            self.at[run] = i = i + 1
            suffixes, shared = self.runs[run]
            if i < len(suffixes):
                self.heads[run], self.shared[run] = suffixes[i], shared[i]
            else:
                self.heads[run] = None
            winner, node = run, (self.size + run) // 2
            while node:
                winner, self.losers[node] = self._play(winner, self.losers[node])
                node //= 2
            self.winner = winner


def _runs(batches: Iterator[pa.RecordBatch], buckets: int, length: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[int, bytes, bytes, int, int, int, int]] = []

    def send() -> pa.RecordBatch:
        held.sort(key=lambda s: (s[0], s[1]))
        rows = []
        starts = [i for i, s in enumerate(held) if not i or s[0] != held[i - 1][0]]
        for a, b in zip(starts, [*starts[1:], len(held)]):
            shared, rests, sizes = front_code([s[1] for s in held[a:b]])
            numbers = np.array([[n, size, len(s[2]), *s[3:]] for n, size, s in zip(shared, sizes, held[a:b])], np.int64)
            rows.append({"bucket": held[a][0], "numbers": numbers.tobytes(), "rests": rests,
                         "lefts": b"".join(s[2] for s in held[a:b])})
        held.clear()
        return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int32()), ("numbers", pa.binary()),
                                                           ("rests", pa.binary()), ("lefts", pa.binary())]))

    for batch in slices(without_copies(batches), 200):
        hits = batch.column("hits").to_pylist()
        for node, text, own in zip(batch.column("node").to_pylist(), texts_of(batch.column("text")), hits):
            data = text.encode()
            for hit in own:
                anchor = hit["place"] >> 16
                first, last = anchor - (hit["place"] >> 8 & 255), anchor - (hit["place"] & 255)
                held.append((hit["hash"] % buckets, data[anchor:last + length], data[first:anchor], node, anchor, first, last))
        if len(held) >= RUN_SUFFIXES:
            yield send()
    if held:
        yield send()


def repeated_strings(shared: np.ndarray, lefts: list[bytes], before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
    """Which strings of sorted suffixes occur twice: a matrix by suffix and by bytes before the anchor.

    ``shared`` has the prefix that each suffix shares with the one before it.
    Suffix ``i`` has the strings with ``after[i]`` to ``before[i]`` bytes before the anchor.
    """
    widest = int(before.max())
    letters = np.zeros((len(lefts), widest), np.uint8)
    for i, left in enumerate(lefts):
        letters[i, :len(left)] = np.frombuffer(left, np.uint8)[::-1]
    found = np.zeros((len(lefts), widest + 1), bool)
    left_hash = np.zeros(len(lefts), np.uint64)
    for n in range(widest + 1):
        if n:
            left_hash = (left_hash ^ left_hash >> np.uint64(29)) * _MIX[0] + letters[:, n - 1] + np.uint64(1)
        own = np.flatnonzero((after <= n) & (n <= before))
        if len(own) < 2:
            continue
        # Suffixes between two breaks agree on the part of the string after the anchor.
        part = np.cumsum(shared < length - n)[own].astype(np.uint64)
        keys = (left_hash[own] ^ part * _MIX[1]) * _MIX[2] + part
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found[own[order], n] = np.r_[same, False] | np.r_[False, same]
    return found


def _merge(group: pa.Table, length: int) -> pa.Table:
    runs, numbers, lefts = [], [], []
    for row in group.to_pylist():
        own = np.frombuffer(row["numbers"], np.int64).reshape(-1, 7)
        runs.append((front_decode(own[:, 0].tolist(), row["rests"], own[:, 1].tolist()), own[:, 0].tolist()))
        numbers.append(own)
        ends = np.cumsum(own[:, 2]).tolist()
        lefts.append([row["lefts"][a:b] for a, b in zip([0, *ends], ends)])
    merged = list(LoserTree(runs))
    starts = np.cumsum([0] + [len(own) for own in numbers])
    order = np.array([starts[run] + i for run, i, _ in merged])
    node, anchor, first, last = np.concatenate(numbers)[order, 3:].T
    found = repeated_strings(np.array([n for _, _, n in merged]), [lefts[run][i] for run, i, _ in merged],
                             anchor - first, anchor - last, length)
    # Strings next to each other in a text are next to each other in a row, from the right.
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    rows, ends = np.nonzero(edges == 1)
    _, begins = np.nonzero(edges == -1)
    return pa.table({"node": node[rows], "start": anchor[rows] - begins + 1, "end": anchor[rows] - ends + length})


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``node``, ``start`` and ``end`` of byte ranges made up of repeats; ranges may overlap.

    ``texts`` has ``node``, the ``xxhash64`` of ``text``, and any column
    ``row``. Covers each string of ``length`` bytes, up to 255, that starts in two
    places, in one text or in two. A text that several rows have is one range
    if it is long enough.
    """
    copies = (texts.filter(F.octet_length("text") >= length).groupBy("node").count().filter(F.col("count") > 1)
              .select("node", F.lit(0).cast("long").alias("start"), F.lit(2**31).cast("long").alias("end")))
    anchors = texts.select("node", "text").mapInArrow(lambda batches: _anchor_rows(batches, length), "hash long, node long, place long")
    # Rows of one anchor in one text stand together; copies of a text count once here.
    order = Window.partitionBy("hash").orderBy("node", "place")
    own = F.struct("node", "place")
    near = anchors.withColumn("before", F.lag(own).over(order)).withColumn("after", F.lead(own).over(order))
    twice = near.filter((F.col("before").isNull() & F.col("after").isNotNull()) | (F.col("before") != own))
    hits = checkpointed(twice.groupBy("node").agg(F.collect_list(F.struct("hash", "place")).alias("hits")))
    buckets = max(1, math.ceil((hits.agg(F.sum(F.size("hits"))).first()[0] or 0) / MERGE_SUFFIXES))
    # All columns stay, so that a later join of the same texts by node can use the same exchange.
    runs = texts.join(hits, "node").mapInArrow(lambda batches: _runs(batches, buckets, length),
                                               "bucket int, numbers binary, rests binary, lefts binary")
    merged = runs.groupBy("bucket").applyInArrow(lambda group: _merge(group, length), "node long, start long, end long")
    return merged.unionByName(copies)


def without_overlaps(ranges: DataFrame) -> DataFrame:
    """The same bytes of each ``node`` as ranges that neither overlap nor touch."""
    in_order = Window.partitionBy("node").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = ranges.withColumn("opens", (reached.isNull() | (F.col("start") > reached)).cast("long"))
    numbered = opens.withColumn("number", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("node", "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number")


def remove_ranges(data: bytes, ranges: list[tuple[int, int]]) -> tuple[list[bytes], int]:
    """What is left of ``data`` without the ranges, and the number of gaps."""
    left, at, gaps, gap_end = [], 0, 0, -1
    for start, end in sorted(ranges):
        end = min(end, len(data))
        if start > gap_end:
            left.append(data[at:start])
            gaps += 1
        gap_end = at = max(gap_end, end)
    return [*left, data[at:]], gaps


def _apply(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 500):
        out = []
        for text, ranges in zip(texts_of(batch.column("text")), batch.column("ranges").to_pylist()):
            data = text.encode()
            parts, gaps = remove_ranges(data, [(r["start"], r["end"]) for r in ranges or []])
            left = b"".join(parts)
            out.append((len(data), len(data) - len(left), gaps, hashlib.sha256(left).hexdigest(),
                        text if not gaps else "".join(part.decode(errors="ignore") for part in parts)))
        sizes, removed, gaps, digests, texts = (list(c) for c in zip(*out))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in names), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(gaps, pa.int64()), pa.array(digests), pa.array(texts)],
            names=[*names, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(df: DataFrame, text_column: str, length: int = LENGTH) -> DataFrame:
    """A row per input row: ``row`` (all its columns), ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``, ``kept_text``.

    Every byte of a repeat is removed, wherever it stands; null counts as an
    empty text. Characters that lose some of their bytes go from ``kept_text``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rest = F.struct(*(F.col(f"`{name}`") for name in df.columns if name != text_column), F.lit(0).alias("_")).alias("row")
    keyed = df.select(F.xxhash64(text).alias("node"), rest, text.alias("text"))
    # Each copy of a text gets the ranges of all, so they have to be few.
    ranges = (without_overlaps(find_repeats(keyed, length)).groupBy("node")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    joined = keyed.join(ranges, "node", "left").select("row", "text", "ranges")
    kind = dict(joined.dtypes)["row"]
    return joined.mapInArrow(lambda batches: _apply(batches, ["row"]),
                             f"row {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
