"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Texts are encoded exactly as the ``tokenizers`` library encodes them. Its
vocabulary drops white space, so words are encoded one by one and remembered.
A text longer than ``piece_chars`` is cut into pieces that tasks encode in
parallel, wherever the cuts fall. Neighbouring token lists are then joined
in a tree: a window of text around each cut is encoded anew and grows until it
agrees with the left and with the right list on a token at the same place. A
pair merge looks at neighbouring tokens only, so from an agreed token on both
encodings are the same, and the joined list equals that of the whole text.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricetide.llm.frames import plain_words, slices, texts_of

VOCABULARY_FILE = "word_bpe_49k.json"
#: Longest text, in characters, that one task encodes alone.
PIECE_CHARS = 100_000
#: Characters on each side of a cut in the first window of a join.
FIRST_WINDOW = 64
#: Words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_500_000

# Words of this range are unchanged by Unicode normalisation, so their parts can be looked up one by one.
_WESTERN = regex.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


# The vocabulary writes each byte as one printable character: itself, or one above U+0100 for the others.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = {byte: chr(byte if byte in _PRINTABLE else 256 + sum(b not in _PRINTABLE for b in range(byte)))
                 for byte in range(256)}


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


@functools.lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _Remembered(dict):
    """Values by word, computed at first sight and forgotten together when there are too many."""

    def __init__(self, compute: Callable[[str], object], most: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, word: str):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.compute(word)
        return value


class WordEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.parts = _Remembered(self._part)
        self.words = _Remembered(self._word)

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else "".join(
            map(_BYTE_LETTERS.__getitem__, part.encode()))
        return np.array([token.id for token in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        if _WESTERN.fullmatch(word):
            return b"".join(map(self.parts.__getitem__, _PARTS.findall(word.lower())))
        return self._encode(word)

    def __call__(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, plain_words(text)))


@functools.lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder that all tasks of one Python worker share."""
    return WordEncoder(path)


def _list_array(values: list[bytes]) -> pa.Array:
    ends = np.cumsum([0] + [len(v) // 4 for v in values], dtype=np.int64).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(values), "<i4")))


@functools.lru_cache(maxsize=2)
def _token_texts(path: str) -> list[str]:
    """The text of every token by its id."""
    tokenizer = load_tokenizer(path)
    return [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]


def _id_columns(encoded: list[bytes], path: str) -> dict[str, pa.Array]:
    return {"ids": _list_array(encoded)}


def _digest_columns(encoded: list[bytes], path: str) -> dict[str, pa.Array]:
    """Number of tokens and digests of the ids and of the decoded text; neither leaves the task."""
    texts, digests = _token_texts(path), []
    for value in encoded:
        ids = np.frombuffer(value, "<u4").tolist()
        digests.append((len(ids), *(hashlib.sha256(" ".join(map(write, ids)).encode()).hexdigest() for write in (str, texts.__getitem__))))
    counts, *hashes = zip(*digests) if digests else ([], [], [])
    return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": pa.array(hashes[0], pa.string()), "decoded_sha256": pa.array(hashes[1], pa.string())}


def _encode_short(batches: Iterator[pa.RecordBatch], path: str, columns: Callable) -> Iterator[pa.RecordBatch]:
    encode = word_encoder(path)
    for batch in slices(batches, 200):
        found = columns([encode(text) for text in texts_of(batch.column("text"))], path)
        yield pa.RecordBatch.from_arrays([batch.column("id"), *found.values()], names=["id", *found])


class Encoded:
    """A text with its tokens' ids and places, which another text can follow."""

    def __init__(self, text: str, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.text, self.ids, self.starts, self.ends = text, ids, starts, ends

    @classmethod
    def of(cls, text: str, tokenizer: Tokenizer) -> Encoded:
        found = tokenizer.encode(text, add_special_tokens=False)
        places = np.array(found.offsets, np.int64).reshape(-1, 2)
        return cls(text, np.array(found.ids, np.int64), places[:, 0], places[:, 1])

    def join(self, right: Encoded, tokenizer: Tokenizer, window: int = FIRST_WINDOW) -> Encoded:
        """The encoding of both texts together."""
        cut = len(self.text)
        while window < cut or window < len(right.text):
            low = max(0, cut - window)
            middle = Encoded.of(self.text[low:] + right.text[:window], tokenizer)
            left_at = (0, 0) if low == 0 else _agreed(self, middle, low, last=False)
            right_at = ((len(middle.ids), len(right.ids)) if window >= len(right.text)
                        else _agreed(middle, right, cut - low, last=True))
            if left_at and right_at and left_at[1] <= right_at[0]:
                keep, skip = slice(left_at[1], right_at[0]), slice(right_at[1], None)
                return Encoded(self.text + right.text, *(
                    np.concatenate([a[:left_at[0]], b[keep] + low * moved, c[skip] + cut * moved])
                    for a, b, c, moved in ((self.ids, middle.ids, right.ids, 0),
                                           (self.starts, middle.starts, right.starts, 1),
                                           (self.ends, middle.ends, right.ends, 1))))
            window *= 2
        return Encoded.of(self.text + right.text, tokenizer)


def _agreed(left: Encoded, right: Encoded, shift: int, last: bool) -> tuple[int, int] | None:
    """Indices after a token that both have at the same place; ``right`` starts ``shift`` characters into ``left``.

    The last token of ``left`` ends where its text was cut and does not count.
    """
    known = {place: i for i, place in enumerate(zip(left.ids[:-1].tolist(), left.starts[:-1].tolist(),
                                                    left.ends[:-1].tolist())) if place[1] >= shift}
    tokens = enumerate(zip(right.ids.tolist(), (right.starts + shift).tolist(), (right.ends + shift).tolist()))
    limit = int(left.ends[-1]) if len(left.ends) else 0
    for j, place in tokens:
        if place[1] > limit:
            break
        # Tokens that share a character with a neighbour have no place of their own.
        if place in known and place[2] > place[1]:
            i = known[place]
            if _alone(left, i) and _alone(right, j):
                return i + 1, j + 1
    return None


def _alone(encoded: Encoded, i: int) -> bool:
    return ((i == 0 or encoded.ends[i - 1] <= encoded.starts[i])
            and (i + 1 == len(encoded.ids) or encoded.starts[i + 1] >= encoded.ends[i]))


def join_tree(pieces: list[Encoded], tokenizer: Tokenizer) -> Encoded:
    """Join neighbours in pairs until one encoding is left."""
    while len(pieces) > 1:
        pieces = [pieces[i].join(pieces[i + 1], tokenizer) if i + 1 < len(pieces) else pieces[i]
                  for i in range(0, len(pieces), 2)]
    return pieces[0]


def _encode_pieces(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(path)
    for batch in slices(batches, 8):
        found = [Encoded.of(text, tokenizer) for text in texts_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(name) for name in ("row", "id", "piece", "text")]
            + [pa.array([getattr(e, part) for e in found], pa.list_(pa.int64())) for part in ("ids", "starts", "ends")],
            names=["row", "id", "piece", "text", "ids", "starts", "ends"])


def _join_pieces(group: pa.Table, path: str, columns: Callable) -> pa.Table:
    group = group.sort_by("piece")
    pieces = [Encoded(r["text"], *(np.array(r[part], np.int64) for part in ("ids", "starts", "ends")))
              for r in group.to_pylist()]
    ids = join_tree(pieces, load_tokenizer(path)).ids
    return pa.table({"id": group.column("id").slice(0, 1), **columns([ids.astype("<u4").tobytes()], path)})


def encode_texts(df: DataFrame, id_column: str, text_column: str, path: str | None = None,
                 piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Token ids of every text: columns ``id`` and ``ids``, one row per input row.

    Null and empty texts have no tokens. Rows with equal or null ids stay rows
    of their own, and other columns play no part.
    """
    return _encode(df, id_column, text_column, path, piece_chars, _id_columns, "ids array<int>")


def digest_texts(df: DataFrame, id_column: str, text_column: str, path: str | None = None, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """Columns ``id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every text, encoded as by ``encode_texts``.

    The first digest is that of the ids in decimal, separated by spaces, the second that of the text decoded from them.
    """
    return _encode(df, id_column, text_column, path, piece_chars, _digest_columns, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _encode(df: DataFrame, id_column: str, text_column: str, path: str | None, piece_chars: int, columns: Callable, schema: str) -> DataFrame:
    """Encode every text and turn its ids to ``columns`` in the same task."""
    path = vocabulary_path(path)
    texts = df.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = dict(texts.dtypes)["id"]
    long = F.length("text") > piece_chars
    short = texts.filter(~long).mapInArrow(lambda batches: _encode_short(batches, path, columns), f"id {kind}, {schema}")
    pieces = (texts.filter(long).withColumn("row", F.monotonically_increasing_id())
              .select("row", "id", "text", F.explode(F.expr(
                  f"sequence(0, cast((length(text) - 1) div {piece_chars} as int))")).alias("piece"))
              .select("row", "id", "piece", F.expr(f"substring(text, piece * {piece_chars} + 1, {piece_chars})").alias("text"))
              .repartition("row", "piece")
              .mapInArrow(lambda batches: _encode_pieces(batches, path),
                          f"row long, id {kind}, piece int, text string, "
                          "ids array<long>, starts array<long>, ends array<long>"))
    joined = pieces.groupBy("row").applyInArrow(lambda group: _join_pieces(group, path, columns), f"id {kind}, {schema}")
    return short.unionByName(joined)


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    tokens = _token_texts(path)
    for batch in slices(batches):
        texts = []
        for ids in _lists(batch.column("ids")):
            texts.append(" ".join(map(tokens.__getitem__, ids)))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                         names=[*batch.schema.names, "decoded"])


def _lists(column: pa.ListArray) -> Iterable[list[int]]:
    """The integer lists of a column; null counts as an empty list."""
    values, ends = column.values.to_pylist() if column.offset == 0 and len(column) == 0 else None, column.offsets.to_pylist()
    if values is None:
        values = column.values.slice(ends[0], ends[-1] - ends[0]).to_pylist()
    return (values[a - ends[0]:b - ends[0]] for a, b in zip(ends, chain(ends[1:])))


def decode_ids(df: DataFrame, path: str | None = None) -> DataFrame:
    """``df`` with a column ``decoded``: the text that the tokens in ``ids`` stand for.

    This vocabulary has no decoder, so a text is its tokens with one space
    between them, as the ``tokenizers`` library writes it.
    """
    path = vocabulary_path(path)
    fields = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)
    return df.mapInArrow(lambda batches: _decode(batches, path), f"{fields}, decoded string")
