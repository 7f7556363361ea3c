"""Secrets in texts: plain patterns, and credentials whose parts stand apart.

Three patterns count wherever they match: a value assigned to a name such as
``password``, an access identifier, and a long hexadecimal string. Bare keys,
endpoints, and the names of clients, accounts and users are weak: alone they may
be anything. They are reported only if the parts that complete a credential
stand within ``reach`` characters of them: an identifier for a key, an assigned
value or a key for a client or user name, and for an endpoint either an assigned
value or an identifier and a key. Parts are matched by an interval join over
tiles as wide as the reach. A tile needs only the first and the last place of
each kind of part, so a text full of keys costs no more than its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.frames import checkpointed, slices, texts_of

#: Kinds in the order in which they are listed where they start together.
KINDS = ["assign", "access", "hex", "key", "endpoint", "identifier"]
#: Kinds that play each part of a credential.
PARTS = {"identifier": (1, 5), "value": (0,), "key": (3,)}
REACH = 500

_ASSIGN = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_KEY = re.compile(r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{32,}={0,2}(?![A-Za-z0-9/+=])")
_MIXED = re.compile(r"(?=.*[a-z])(?=.*[A-Z]).*[0-9]")
_ENDPOINT = re.compile(r"""\b(?:https?|s3|jdbc:[a-z]+|postgres|mysql|redis)://[^\s"'<>]+|\b(?:[0-9]{1,3}\.){3}[0-9]{1,3}\b""")
_IDENTIFIER = re.compile(r"""(?<![a-z])(?:client_?id|account(?:_?(?:id|name))?|user_?(?:name|id)|login)["']?\x20*[:=]\x20*["']?[\w.@+-]+""", re.I)

SPAN = "struct<kind: int, start: int, end: int>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the plain patterns, by start and then by kind."""
    spans = []
    if "=" in text or ":" in text:
        spans = [(0, m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(1, m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [(2, m.start(), m.end()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def weak_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Bare keys, endpoints and identifiers outside the base spans; none in texts that have nothing to complete them.

    A key has capitals, small letters and digits, which paths and long words rarely have.
    """
    found = [(5, *m.span()) for m in _IDENTIFIER.finditer(text)] if "=" in text or ":" in text else []
    if not found and all(kind == 2 for kind, _, _ in base):
        return []
    found += [(3, *m.span()) for m in _KEY.finditer(text) if _MIXED.match(m[0])]
    found += [(4, *m.span()) for m in _ENDPOINT.finditer(text)]
    found.sort(key=lambda s: s[1])
    free, at, covered = [], 0, 0
    for span in found:
        while at < len(base) and base[at][1] < span[2]:
            covered = max(covered, base[at][2])
            at += 1
        if covered <= span[1]:
            free.append(span)
    return free


_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    as_rows = lambda lists: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in lists], _SPANS)
    for batch in slices(batches):
        texts = texts_of(batch.column("text"))
        base = [base_spans(text) for text in texts]
        weak = [weak_spans(text, spans) for text, spans in zip(texts, base)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("node"), as_rows(base), as_rows(weak)],
                                         names=["id", "node", "base", "weak"])


def scan_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Base spans and weak candidates of every text, with ``node``, its ``xxhash64``.

    Columns: ``id``, ``node``, ``base``, ``weak``. Places are code points, ends exclusive.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = df.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))
    return texts.mapInArrow(_scan, f"id {dict(texts.dtypes)['id']}, node long, base array<{SPAN}>, weak array<{SPAN}>")


def linked_spans(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """Weak candidates (``row``, ``kind``, ``start``, ``end``) with their complementary parts within ``reach``.

    ``parts`` holds a row per span with ``row``, the number of its text.
    """
    tiled = parts.withColumn("tile", F.expr(f"start div {reach}"))
    roles = {role: F.col("kind").isin(*kinds) for role, kinds in PARTS.items()}
    ends = [f(F.when(is_role, F.col(place))).alias(f"{edge}_{role}")
            for role, is_role in roles.items() for edge, f, place in (("first", F.min, "start"), ("last", F.max, "end"))]
    tiles = tiled.groupBy("row", "tile").agg(*ends)
    order = Window.partitionBy("row").orderBy("tile")
    near = tiles
    for role in roles:
        # The nearest part after a tile lies in the next tile that has one; before it, a long one may begin further back.
        near = (near.withColumn(f"before_{role}", F.max(f"last_{role}").over(order.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn(f"after_{role}", F.first(f"first_{role}", True).over(order.rowsBetween(1, Window.unboundedFollowing))))

    def close(role: str) -> Column:
        return (F.col(f"first_{role}").isNotNull()
                | F.coalesce(F.col("start") - F.col(f"before_{role}") <= reach, F.lit(False))
                | F.coalesce(F.col(f"after_{role}") - F.col("end") <= reach, F.lit(False)))

    complete = (F.when(F.col("kind") == 3, close("identifier")).when(F.col("kind") == 5, close("value") | close("key"))
                .otherwise(close("value") | (close("identifier") & close("key"))))
    return tiled.filter(F.col("kind") >= 3).join(near, ["row", "tile"]).filter(complete).select("row", "kind", "start", "end")


def find_secrets(df: DataFrame, id_column: str, text_column: str, reach: int = REACH) -> DataFrame:
    """One row per text: ``id``, ``node``, ``base`` and ``spans``, both ordered by start and kind.

    ``spans`` holds the base spans and the linked weak ones. Null and empty
    texts have none; rows with equal or null ids stay rows of their own.
    """
    scanned = checkpointed(scan_texts(df, id_column, text_column).withColumn("row", F.monotonically_increasing_id()))
    parts = (scanned.filter(F.size("weak") > 0)
             .select("row", F.explode(F.concat("base", "weak")).alias("span")).select("row", "span.*"))
    linked = (linked_spans(parts, reach).groupBy("row")
              .agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked")))
    both = F.expr(f"concat(base, coalesce(linked, cast(array() as array<{SPAN}>)))")
    ordered = F.expr("""array_sort(spans, (a, b) -> case when a.start != b.start then a.start - b.start
                                                         else a.kind - b.kind end)""")
    return (scanned.join(linked, "row", "left").withColumn("spans", both).withColumn("spans", ordered)
            .select("id", "node", "base", "spans"))


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[SECRET]") -> str:
    """``text`` with ``mark`` in place of each run of overlapping spans, given by start."""
    out, at = [], 0
    for start, end in spans:
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        spans = ([(s["start"], s["end"]) for s in row or []] for row in batch.column("spans").to_pylist())
        masked = pa.array([redact(*pair) for pair in zip(texts_of(batch.column("text")), spans)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("row"), masked], names=["row", "masked_text"])


def mask_secrets(df: DataFrame, text_column: str, reach: int = REACH) -> DataFrame:
    """``row``, a struct of the other columns of ``df``, and ``masked_text`` without secrets; null becomes empty."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    found = (find_secrets(df.select(F.lit(0).alias("id"), text.alias("text")), "id", "text", reach)
             .filter(F.size("spans") > 0).select("node", "spans").dropDuplicates(["node"]))
    rest = F.struct(*(F.col(f"`{c}`") for c in df.columns if c != text_column), F.lit(0).alias("_")).alias("row")
    rows = df.select(F.xxhash64(text).alias("node"), rest, text.alias("text"))
    return (rows.join(found, "node", "left").select("row", "text", "spans")
            .mapInArrow(_mask, f"row {dict(rows.dtypes)['row']}, masked_text string"))
