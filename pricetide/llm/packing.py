"""Packing of tokenised documents into sequences of fixed length.

Documents longer than a sequence are cut into full pieces and a last, shorter
one. Pieces are spread over groups at random. In each group they are placed
best fit first, longest first; a local search then empties the least filled
sequence. It moves pieces out of it and exchanges one or two of its pieces for
a shorter one elsewhere, each step raising the sum of squared fills, until no
step is left or the sequences are as few as the tokens allow. What stays in
poorly filled sequences meets that of other groups in the next round, in groups
of the same size, until a round saves hardly any sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.bpe import vocabulary_path, word_encoder
from pricetide.llm.frames import checkpointed, slices, texts_of

SEQUENCE_TOKENS = 2048
#: Token that ends each document.
END_ID = 0
#: Pieces that one task packs together, on average.
GROUP_PIECES = 20_000
#: Share of the sequences opened again that a round has to save for another one to follow.
LEAST_SAVED = 0.001

PIECES = "piece int, start long, length long, ids_crc32 long"


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    encode, end, width = word_encoder(path), END_ID.to_bytes(4, "little"), 4 * capacity
    for batch in slices(batches):
        rows: list[tuple[int, int, int, int, int]] = []
        for i, text in enumerate(texts_of(batch.column("text"))):
            ids = encode(text) + end
            for k, at in enumerate(range(0, len(ids), width)):
                part = ids[at:at + width]
                rows.append((i, k, at // 4, len(part) // 4, zlib.crc32(part)))
        owner, piece, start, length, crc = (np.array(c, np.int64) for c in zip(*rows))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array(start),
             pa.array(length), pa.array(crc)], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def cut_pieces(df: DataFrame, id_column: str, text_column: str, path: str | None = None,
               capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens; an empty or null text has its end token only."""
    path = vocabulary_path(path)
    texts = df.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(lambda batches: _pieces(batches, path, capacity),
                            f"doc_id {dict(texts.dtypes)['doc_id']}, {PIECES}")


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: each piece, longest first, goes where it leaves the least room."""
    sequences: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
            sequences[at].append(i)
        else:
            room, at = capacity, len(sequences)
            sequences.append([i])
        by_room[room - length].append(at)
        rooms |= 1 << (room - length)
    return sequences


def improve(sequences: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty sequences by steps that raise the sum of squared fills; stops where no step does."""
    sequences = [list(s) for s in sequences]
    fill = np.array([lengths[s].sum() for s in sequences], np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    home = np.empty(len(lengths), np.int64)
    for at, members in enumerate(sequences):
        home[members] = at
    stuck = np.zeros(len(sequences), bool)
    while np.count_nonzero(fill) > fewest:
        open_fill = np.where((fill > 0) & (fill < capacity) & ~stuck, fill, capacity)
        low = int(open_fill.argmin())
        if open_fill[low] == capacity:
            break
        step = _best_step(sequences[low], low, lengths, home, fill, capacity)
        if step is None:
            stuck[low] = True
            continue
        out, back, at = step
        for i in out:
            sequences[low].remove(i)
            sequences[at].append(i)
            home[i] = at
        if back is not None:
            sequences[at].remove(back)
            sequences[low].append(back)
            home[back] = low
        moved = int(lengths[out].sum()) - (0 if back is None else int(lengths[back]))
        fill[low] -= moved
        fill[at] += moved
        stuck[low] = stuck[at] = False
    return [s for s in sequences if s]


def _best_step(members: list[int], low: int, lengths: np.ndarray, home: np.ndarray, fill: np.ndarray,
               capacity: int) -> tuple[list[int], int | None, int] | None:
    """The move or exchange that takes most tokens out of sequence ``low``: pieces out, piece back, where to."""
    room = capacity - fill
    room[low] = -1
    room[fill == 0] = -1
    least = np.maximum(0, fill[low] - fill)  # what has to move for the sum of squares to rise
    best, most = None, 0
    for i in members:
        length = int(lengths[i])
        fits = (room >= length) & (length > least)
        if length > most and fits.any():
            best, most = ([i], None, int(np.where(fits, room, capacity + 1).argmin())), length
    own = sorted(members, key=lambda i: -lengths[i])
    outs = [[i] for i in own] + [[a, b] for a, b in zip(own, own[1:])] + [[own[0], b] for b in own[2:]]
    spare, needed = room[home], least[home]
    for out in outs:
        gain = int(lengths[out].sum()) - lengths
        gain = np.where((spare >= gain) & (gain > needed), gain, 0)
        back = int(gain.argmax())
        if gain[back] > most:
            best, most = (out, back, int(home[back])), int(gain[back])
    return best


def _pack_group(group: pd.DataFrame, capacity: int) -> pd.DataFrame:
    group = group.sort_values(["doc_id", "piece", "start", "ids_crc32"], ignore_index=True)
    lengths = group["length"].to_numpy(np.int64)
    sequences = improve(best_fit(lengths, capacity), lengths, capacity)
    number, offset = np.empty(len(group), np.int64), np.empty(len(group), np.int64)
    filled = np.empty(len(group), np.int64)
    for at, members in enumerate(sequences):
        ends = np.cumsum(lengths[members])
        number[members], offset[members], filled[members] = at, ends - lengths[members], ends[-1]
    return group.assign(sequence_id=group["bin"] * 2**32 + number, offset=offset, filled=filled)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in as few sequences as the search finds.

    Repeated rows are packed like any others; an empty table gives an empty result.
    """
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    packed = f"{fields}, bin long, sequence_id long, offset long, filled long"
    done, rest, first = None, checkpointed(pieces), 0
    rows, sequences, placed_before = rest.count(), math.inf, None
    columns = [*pieces.columns, "sequence_id", "offset"]
    while True:
        bins = max(1, math.ceil(rows / group_pieces))
        salted = (rest.select(*pieces.columns)
                  .withColumn("bin", F.pmod(F.xxhash64("doc_id", "piece", F.lit(first)), F.lit(bins)) + first))
        placed = checkpointed(salted.groupBy("bin").applyInPandas(lambda group: _pack_group(group, capacity), packed))
        # Sequences with room for a typical leftover are opened again as long as several groups have them.
        loose = F.col("filled") < capacity * 15 // 16
        used, left, rows = placed.agg(F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & loose), F.count_if(loose)).first()
        if used > sequences:
            return done.unionByName(placed_before.select(*columns))
        last = bins == 1 or not rows or used > (1 - LEAST_SAVED) * sequences
        closed = (placed if last else placed.filter(~loose)).select(*columns)
        done = closed if done is None else done.unionByName(closed)
        if last:
            return done
        rest = placed_before = placed.filter(loose)
        first, sequences = first + bins, left
