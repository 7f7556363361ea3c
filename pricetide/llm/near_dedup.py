"""Near-duplicate documents by Order MinHash and banded alignment.

A document is the sequence of its overlapping runs of five words, each
labelled with how often it occurred before. Every sketch takes the few
smallest of them under a random order and keeps them in text order, so two
documents share a sketch only if they share these runs in the same order.
Documents with a common sketch are candidates. Two documents are near copies
if an alignment within a band finds at most a fifth of the words changed.

Equal texts count as one. In each bucket of a sketch, all members are first
compared with a single one, another for each bucket, which settles large
groups of copies at linear cost: each document begins with its largest bucket,
and its other pairs are compared only if they could still join groups. Only buckets that still hold members of
different groups are then compared in full, in blocks of bounded size, and
only the links that join groups leave a task. Pairs whose one-bit minima show that they have too few
runs in common are left out before their words are compared.
"""

from __future__ import annotations

import functools
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.components import connected_components
from pricetide.llm.frames import checkpointed, roughly_in, slices, texts_of

RUN_WORDS = 5
SIMILARITY = 0.8
#: Runs that near copies have in common at least, as a share of those of both; changing every tenth word leaves about this.
SHARED_RUNS = 0.4
#: Sketches per document, and runs in each; of pairs with the least share of common runs, 97 in 100 have a common sketch.
SKETCHES, SKETCH_RUNS = 20, 2
#: Words of 64 one-bit minima that estimate the similarity of two documents.
MINIMA_WORDS = 8
#: Standard deviations by which minima may differ more often than with the least share of common runs.
MARGIN = 3.3
#: Documents of a bucket that are compared in one block or with one copy of a text, on average.
BLOCK_ROWS = 1000
SEED = 11

_BITS = [f"bits{i}" for i in range(MINIMA_WORDS)]
_TRAITS = ["size", "most", *_BITS]
_MIX = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: str) -> bytes:
        if len(self) > 300_000:
            self.clear()
        data = word.encode("utf-8", "surrogatepass")
        value = self[word] = struct.pack("<II", zlib.adler32(data), zlib.crc32(data))
        return value


@functools.cache
def word_hashes() -> _WordHashes:
    """Hashes by word, remembered by all tasks of one Python worker."""
    return _WordHashes()


def run_hashes(words: list[str], length: int = RUN_WORDS) -> np.ndarray:
    """A hash of each run of ``length`` words; a shorter text is one run, an empty one has none."""
    if not words:
        return np.empty(0, np.uint64)
    single = np.frombuffer(b"".join(map(word_hashes().__getitem__, words)), "<u8")
    length = min(length, len(words))
    hashes = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * _MIX + single[i:i + len(hashes)]
    return hashes ^ hashes >> np.uint64(32)


def label_repeats(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with each later occurrence of a value changed by its number."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]]
    if new.all():
        return hashes
    at = np.arange(len(hashes))
    occurrence = np.empty(len(hashes), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return hashes + occurrence * np.uint64(0xD6E8FEB86659FD93)


@functools.cache
def _orders(count: int) -> np.ndarray:
    return np.random.default_rng(SEED).integers(1, 2**63, count, np.uint64) | np.uint64(1)


def _ranks(values: np.ndarray, order: np.uint64) -> np.ndarray:
    ranks = values * order
    ranks ^= ranks >> np.uint64(32)
    return ranks * _MIX


def order_sketches(labelled: np.ndarray, starts: np.ndarray, sketches: int = SKETCHES, runs: int = SKETCH_RUNS) -> np.ndarray:
    """One row per document and value per sketch: the smallest ``runs`` labelled runs under its order, as they follow in the text.

    ``labelled`` has the runs of all documents in a row, and ``starts`` where each begins; none is empty.
    """
    sizes = np.diff(np.r_[starts, len(labelled)])
    out = np.zeros((len(starts), sketches), np.uint64)
    taken = np.iinfo(np.uint64).max
    for sketch, order in enumerate(_orders(sketches)):
        ranks, places = _ranks(labelled, order), []
        for _ in range(runs):
            least = np.flatnonzero(ranks == np.repeat(np.minimum.reduceat(ranks, starts), sizes))
            if len(least) > len(starts):
                least = least[np.unique(np.searchsorted(starts, least, "right"), return_index=True)[1]]
            places.append(least)
            ranks[least] = taken
        for nth, place in enumerate(np.sort(places, axis=0)):
            mixed = (out[:, sketch] ^ out[:, sketch] >> np.uint64(31)) * _MIX + labelled[place]
            out[:, sketch] = np.where(nth < sizes, mixed, out[:, sketch])
    return out


def one_bit_minima(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each document, bits of its smallest runs in 64 bins, under ``MINIMA_WORDS`` orders; an empty bin gives 0."""
    bins = (hashes * _MIX >> np.uint64(58)).astype(np.int64)
    bins += np.repeat(np.arange(len(starts)) * 64, np.diff(np.r_[starts, len(hashes)]))
    order = np.argsort(bins, kind="stable")
    hashes, bins = hashes[order], bins[order]
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    bins = bins[first]
    documents = np.flatnonzero(np.r_[True, bins[1:] >> 6 != bins[:-1] >> 6])
    out = np.zeros((len(starts), MINIMA_WORDS), np.uint64)
    for word, multiplier in enumerate(_orders(SKETCHES + MINIMA_WORDS)[SKETCHES:]):
        least = np.minimum.reduceat(_ranks(hashes, multiplier), first) >> np.uint64(5) & np.uint64(1)
        out[:, word] = np.bitwise_or.reduceat(least << (bins & 63).astype(np.uint64), documents)
    return out


def most_different(size: int) -> int:
    """Bits in which documents of ``size`` runs may differ if they have enough of them in common."""
    used = 64 * MINIMA_WORDS * (1 - np.exp(-1.25 * size / 64))
    share = (1 - SHARED_RUNS) / 2
    return int(np.ceil(used * share + MARGIN * np.sqrt(used * share * (1 - share)))) + 1


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 200):
        hashes = [run_hashes(text.split()) for text in texts_of(batch.column("text"))]
        sizes = np.array([len(h) for h in hashes])
        full = np.flatnonzero(sizes)
        minima, sketches = np.zeros((len(hashes), MINIMA_WORDS), np.int64), [[] for _ in hashes]
        if len(full):
            starts = np.r_[0, np.cumsum(sizes[full])[:-1]]
            minima[full] = one_bit_minima(np.concatenate(hashes), starts).view(np.int64)
            labelled = np.concatenate([label_repeats(hashes[i]) for i in full])
            for i, values in zip(full, order_sketches(labelled, starts).view(np.int64)):
                sketches[i] = values
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("node"), pa.array(sizes, pa.int32()), pa.array([most_different(n) for n in sizes], pa.int32()),
             *(pa.array(bits) for bits in minima.T.copy()), pa.array(sketches, pa.list_(pa.int64()))],
            names=["id", "node", *_TRAITS, "sketches"])


def changed_words(a: list[str], b: list[str], limit: int) -> int | None:
    """Words to insert, delete or replace to turn ``a`` into ``b``; None if there are more than ``limit``.

    Follows the diagonals within ``limit`` of the main one, each as far as each number of changes reaches.
    """
    n, m = len(a), len(b)
    if abs(n - m) > limit:
        return None
    reached: dict[int, int] = {}
    for changes in range(limit + 1):
        now: dict[int, int] = {}
        for k in range(-changes, changes + 1):
            if not -m <= k <= n:
                continue
            i = max(reached.get(k, -2) + 1, reached.get(k - 1, -2) + 1, reached.get(k + 1, -2)) if changes else 0
            i = min(i, n, m + k)
            if i < max(0, k):
                continue
            while i < n and i - k < m and a[i] == b[i - k]:
                i += 1
            now[k] = i
        if now.get(n - m) == n:
            return changes
        reached = now
    return None


def word_codes(text: str) -> np.ndarray:
    """The words of a text as numbers of 32 bits, which are shorter to send and faster to compare."""
    return np.frombuffer(b"".join(map(word_hashes().__getitem__, text.split())), "<u4")[1::2]


def near_copies(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether few enough words have to change to turn one text into the other; texts are given as word codes."""
    longest = max(len(a), len(b))
    limit = int((1 - similarity) * longest + 1e-9)
    if longest - min(len(a), len(b)) > limit:
        return False
    # In any order, at least the words that only one of them has must change.
    _, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
    counts = [np.bincount(part, minlength=codes.max(initial=0) + 1) for part in (codes[:len(a)], codes[len(a):])]
    if longest - np.minimum(*counts).sum() > limit:
        return False
    return changed_words(a.tolist(), b.tolist(), limit) is not None


def _encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = [word_codes(text).tobytes() for text in texts_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(words, pa.binary())], names=["node", "words"])


def _words_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Words of the given nodes, once each; texts of other nodes hardly leave the tasks that read them."""
    return (roughly_in(texts.select("node", "text"), "node", nodes).mapInArrow(_encode_words, "node long, words binary")
            .dropDuplicates(["node"]).join(nodes, "node", "left_semi"))


def _codes(words: bytes) -> np.ndarray:
    return np.frombuffer(words, "<u4")


def _verify(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 200):
        pairs = zip(batch.column("words_a").to_pylist(), batch.column("words_b").to_pylist())
        near = pa.array([near_copies(_codes(a), _codes(b), similarity) for a, b in pairs], pa.bool_())
        yield batch.select(["a", "b"]).filter(near)


def _alike(similarity: float) -> Column:
    """Whether sizes and one-bit minima of ``a`` and ``b`` allow them to be near copies."""
    different = " + ".join(f"bit_count(a_{name} ^ b_{name})" for name in _BITS)
    return F.expr(f"least(a_size, b_size) >= {similarity} * greatest(a_size, b_size) * 0.9 and {different} <= greatest(a_most, b_most)")


def _near(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes whose texts are near copies.

    ``b`` may stand in about ``members`` pairs; the text of a frequent one is given to several tasks.
    """
    needed = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    used = _words_of(texts, needed)
    side = lambda name: used.select(F.col("node").alias(name), F.col("words").alias(f"words_{name}"))
    salted = pairs.withColumn("salt", F.expr(f"pmod(xxhash64(a), ceil(members / {BLOCK_ROWS}))"))
    spread = salted.select("b", "salt").distinct().join(side("b"), "b")
    return (salted.join(side("a"), "a").join(spread, ["b", "salt"]).select("a", "b", "words_a", "words_b")
            .mapInArrow(lambda batches: _verify(batches, similarity), "a long, b long"))


def _as_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one group yet."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    return pairs.filter("coalesce(group_a, a) != coalesce(group_b, b)").select("a", "b", "members")


def _groups_in_cell(rows: list[dict], similarity: float) -> Iterator[tuple[int, int]]:
    """Links between documents of one cell that join different groups."""
    sizes, most, sketch, side = (np.array([r[name] for r in rows]) for name in ("size", "most", "sketch", "side"))
    bits = np.array([[r[name] for name in _BITS] for r in rows], np.int64).view(np.uint64)
    sketches = np.array([r["sketches"] for r in rows])
    _, group = np.unique([r["component"] for r in rows], return_inverse=True)
    earlier = np.arange(sketches.shape[1]) < sketch[0]
    words_of = lambda i: _codes(rows[i]["words"])
    for i in range(len(rows) - 1):
        rest = slice(i + 1, None)
        fits = ((group[rest] != group[i]) & (np.minimum(sizes[rest], sizes[i]) >= 0.9 * similarity * np.maximum(sizes[rest], sizes[i]))
                & (rows[i]["within"] | (side[rest] != side[i])))
        at = np.flatnonzero(fits) + i + 1
        at = at[np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1, dtype=np.int64) <= np.maximum(most[at], most[i])]
        # Documents that share an earlier sketch are compared there.
        at = at[~((sketches[at] == sketches[i]) & earlier).any(axis=1)]
        for j in at.tolist():
            if group[i] != group[j] and near_copies(words_of(i), words_of(j), similarity):
                group[group == group[j]] = group[i]
                yield rows[i]["node"], rows[j]["node"]


def _compare_cells(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in slices(batches, 200) for row in batch.to_pylist())
    for _, cell in groupby(rows, key=lambda row: row["cell"]):
        links = list(_groups_in_cell(list(cell), similarity))
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*links)], names=["a", "b"])


def _join_groups(members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between near copies of different groups among the ``members`` of buckets."""
    used = _words_of(texts, members.select("node").distinct())
    cells = (members.withColumn("blocks", F.expr(f"cast(ceil(members / {BLOCK_ROWS}) as int)"))
             .withColumn("side", F.expr("cast(pmod(xxhash64(node, 1), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("node", "component", "sketch", "side", F.expr("side = other").alias("within"),
                     F.expr("xxhash64(sketch, value, least(side, other), greatest(side, other))").alias("cell")))
    return (cells.join(nodes.drop("first_id").join(used, "node"), "node").repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(lambda batches: _compare_cells(batches, similarity), "a long, b long"))


def group_near_copies(df: DataFrame, id_column: str, text_column: str, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of near copies: one row per distinct text with ``node``, ``first_id``, ``component``, ``component_id``.

    ``node`` is ``xxhash64`` of the text, null counting as empty. ``first_id``
    is the smallest id of the text, ``component_id`` that of its group, null
    ids coming last. Texts without words form one group if they are equal.
    """
    texts = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("node", F.xxhash64("text"))
    kind = dict(texts.dtypes)["id"]
    traits = ", ".join(["size int", "most int", *(f"{name} long" for name in _BITS)])
    nodes = checkpointed(
        texts.mapInArrow(_sketch, f"id {kind}, node long, {traits}, sketches array<long>")
        .groupBy("node").agg(F.min("id").alias("first_id"), *(F.first(name).alias(name) for name in [*_TRAITS, "sketches"])))
    members = nodes.select("node", F.posexplode("sketches").alias("sketch", "value"))
    bucket = ["sketch", "value"]
    side = lambda name: nodes.select(F.col("node").alias(name), *(F.col(trait).alias(f"{name}_{trait}") for trait in _TRAITS))

    heads = (members.groupBy(*bucket).agg(F.min_by("node", F.xxhash64("node", *bucket)).alias("head"), F.count("*").alias("members"))
             .filter("members > 1"))
    # Most buckets have a single member; from here on only the others are needed.
    members = checkpointed(members.join(heads, bucket))
    starred = (members.filter("node != head").groupBy(F.least("node", "head"), F.greatest("node", "head"))
               .agg(F.max(F.struct("members", "node", "head")).alias("pair"))
               .select(F.col("pair.node").alias("a"), F.col("pair.head").alias("b"), "pair.members"))
    pairs = checkpointed(starred.join(side("a"), "a").join(side("b"), "b").filter(_alike(similarity)).select("a", "b", "members"))
    largest = pairs.groupBy("a").agg(F.max(F.struct("members", "b")).alias("pair")).select("a", "pair.b", "pair.members")
    groups = connected_components(checkpointed(_near(largest, texts, similarity)))
    open_pairs = _between_groups(pairs.join(largest, ["a", "b"], "left_anti"), groups)
    groups = connected_components(_as_links(groups).unionByName(checkpointed(_near(open_pairs, texts, similarity))))

    placed = members.drop("head", "members").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy(*bucket).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"))
             .filter("low != high").drop("low", "high"))
    apart = placed.join(mixed, bucket)
    more = checkpointed(_join_groups(apart, nodes, texts, similarity))

    groups = connected_components(_as_links(groups).unionByName(more))
    result = (nodes.select("node", "first_id").join(groups, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    firsts = result.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return result.join(firsts, "component").select("node", "first_id", "component", "component_id")


def document_groups(df: DataFrame, id_column: str, text_column: str, similarity: float = SIMILARITY) -> DataFrame:
    """``id`` and ``component_id``, the smallest id of its group of near copies, for every row."""
    groups = group_near_copies(df, id_column, text_column, similarity).select("node", "component_id")
    rows = df.select(F.col(id_column).alias("id"), F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("node"))
    return rows.join(groups, "node").select("id", "component_id")


def drop_near_copies(df: DataFrame, id_column: str, text_column: str, similarity: float = SIMILARITY) -> DataFrame:
    """The row with the smallest id of each group of near copies, with all columns of ``df``."""
    groups = group_near_copies(df, id_column, text_column, similarity)
    kept = (groups.groupBy("component").agg(F.min_by("node", F.struct(F.col("first_id").isNull(), "first_id", "node")).alias("node"))
            .join(groups.select("node", "first_id"), "node"))
    row = F.struct(*(F.col(f"`{name}`") for name in df.columns)).alias("row")
    keyed = df.select(F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("node"), F.col(id_column).alias("id"), row)
    return (keyed.join(kept.select("node", "first_id"), "node").filter(F.col("id").eqNullSafe(F.col("first_id")))
            .dropDuplicates(["node"]).select("row.*"))
