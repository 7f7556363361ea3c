"""Column expressions used across the jobs.

Everything here returns a ``Column`` made of built-in functions, so the
expressions stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetide.schemas import FETCH_REGIONS, PRICE_GROUP_HASH_FIELDS

# A plain decimal number: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A calendar date written yyyy-MM-dd.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# An ISO-8601 UTC instant: date, 'T', time with optional fraction, then 'Z' or '+00:00'.
ISO_UTC_INSTANT_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|\+00:00)$"
# One CSV field with its leading separator: a quoted field with doubled inner
# quotes, or an unquoted run of non-comma characters. The quantifiers are
# possessive so Java's matcher neither backtracks nor recurses per character
# (a plain "(?:[^\"]|\"\")*" overflows the stack on fields of some 100k characters).
CSV_FIELD_PATTERN = r'(?:^|,)("(?:[^"]++|"")*+"|[^,]*+)'
# Characters that force a value to be quoted in the text form of a row:
# double quote, comma, backslash, parentheses and white space.
ROW_TEXT_QUOTE_TRIGGER = r'[",\\()\t\n\x0B\f\r ]'


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal of a naive datetime, built from its text so no time zone is applied."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """Round a decimal or decimal text to cents, halves away from zero (money semantics)."""
    return _col(c).try_cast("decimal(19,2)")


def is_plain_decimal(c: str | Column) -> Column:
    """True when the text is a plain decimal number (no exponent, no grouping)."""
    return F.coalesce(_col(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def plain_decimal(c: str | Column, precision: int = 19, scale: int = 5) -> Column:
    """Read plain decimal text at ``scale`` digits (halves away from zero); NULL when unreadable."""
    return F.when(is_plain_decimal(c), _col(c).try_cast(f"decimal({precision},{scale})"))


def strict_date(c: str | Column) -> Column:
    """Read ``yyyy-MM-dd`` text as a DATE; NULL for any other form or an impossible date."""
    return F.when(F.coalesce(_col(c).rlike(ISO_DATE_PATTERN), F.lit(False)),
                  F.try_to_date(_col(c), "yyyy-MM-dd"))


def iso_utc_timestamp(c: str | Column) -> Column:
    """Read an ISO-8601 UTC instant ('Z' or '+00:00') as UTC wall-clock TIMESTAMP_NTZ; NULL if unreadable."""
    text = _col(c)
    ok = F.coalesce(text.rlike(ISO_UTC_INSTANT_PATTERN), F.lit(False))
    wall = F.concat(F.regexp_extract(text, ISO_UTC_INSTANT_PATTERN, 1), F.lit(" "),
                    F.regexp_extract(text, ISO_UTC_INSTANT_PATTERN, 2))
    return F.when(ok, wall.try_cast("timestamp_ntz"))


def unquote_field(f: Column) -> Column:
    """Value of one raw CSV field: outer quotes removed and doubled quotes undone when quoted."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def csv_raw_fields(c: str | Column) -> Column:
    """Split one CSV line into its raw fields (still quoted); ``size()`` is the field count."""
    return F.regexp_extract_all(_col(c), F.lit(CSV_FIELD_PATTERN), F.lit(1))


def csv_fields(c: str | Column) -> Column:
    """Split one CSV line into its field values (quotes removed, doubled quotes undone)."""
    return F.transform(csv_raw_fields(c), unquote_field)


def _row_text_field(c: Column) -> Column:
    needs_quotes = (c == F.lit("")) | c.rlike(ROW_TEXT_QUOTE_TRIGGER)
    escaped = F.regexp_replace(c, r'(["\\])', "$1$1")
    return F.coalesce(F.when(needs_quotes, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(c), F.lit(""))


def row_text(*cols: str | Column) -> Column:
    """Text form of an anonymous record, ``(v1,v2,...)``.

    NULL renders as nothing; a value is double-quoted when it is empty or holds
    a quote, backslash, parenthesis, comma or white space, and inner quotes and
    backslashes are doubled. NULL and the empty string therefore differ.
    """
    return F.concat(F.lit("("), F.concat_ws(",", *[_row_text_field(_col(c)) for c in cols]), F.lit(")"))


def pricegroup() -> Column:
    """Stable price-group key: lower-case hex md5 of the record text of the group values."""
    return F.md5(row_text(*PRICE_GROUP_HASH_FIELDS))


def first_match(c: str | Column, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in the text, NULL when there is none."""
    return F.regexp_substr(_col(c), F.lit(pattern))


def region_rank(c: str | Column = "region") -> Column:
    """Fetch position of a region (1 = fetched first); unknown regions sort last."""
    pos = F.array_position(F.array(*[F.lit(r) for r in FETCH_REGIONS]), _col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(FETCH_REGIONS) + 1)).cast("int")
