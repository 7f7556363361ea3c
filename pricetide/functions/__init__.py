"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from pricetide.functions.exprs import (
    cents, csv_fields, csv_raw_fields, first_match, iso_utc_timestamp, is_plain_decimal, ntz_literal,
    plain_decimal, pricegroup, region_rank, row_text, strict_date, unquote_field,
)

__all__ = [
    "cents", "csv_fields", "csv_raw_fields", "first_match", "iso_utc_timestamp", "is_plain_decimal", "ntz_literal",
    "plain_decimal", "pricegroup", "region_rank", "row_text", "strict_date", "unquote_field",
]
