"""Checks of the keys and links between stored tables that the syncs rely on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.schemas import MAIN_SEARCH


def _found(problem: str, rows: DataFrame, id_column: str = "id") -> DataFrame:
    return rows.select(F.lit(problem).alias("problem"), F.col(id_column).alias("row_id"))


def _stored_again(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key also stands in a row with a smaller id.

    Only keys that occur more than once are joined back, and each has one row there, however often it was stored.
    """
    firsts = (rows.groupBy(*(F.col(key).alias(f"first_{key}") for key in keys)).agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
              .filter("n > 1"))
    same = [F.col(key).eqNullSafe(F.col(f"first_{key}")) for key in keys]
    return rows.join(firsts, [*same, F.col("id") > F.col("first_id")], "left_semi")


def audit_tables(price_files: DataFrame, price_rows: DataFrame, on_demand: DataFrame, query_runs: DataFrame) -> DataFrame:
    """One row per fault: ``problem`` and the id of the row at fault; a row can have several.

    * ``line_without_file``, ``price_without_file``: a raw line or a parsed price whose file is not recorded
    * ``line_parsed_twice``: a parsed price of a raw line that an earlier one came from
    * ``url_stored_twice``: a file whose address an earlier file has
    * ``hour_ledgered_twice``: an hour that the ledger has for the same search
    * ``not_on_the_hour``: an entry of the regular sync that is not for a full hour
    """
    files = price_files.select(F.col("id").alias("file_id"))
    problems = [
        _found("line_without_file", price_rows.select("id", "file_id").join(files, "file_id", "left_anti")),
        _found("price_without_file", on_demand.select("id", "file_id").join(files, "file_id", "left_anti")),
        _found("line_parsed_twice", _stored_again(on_demand.select("id", "row_id").filter("row_id is not null"), ["row_id"])),
        _found("url_stored_twice", _stored_again(price_files.select("id", "url").filter("url is not null"), ["url"])),
        _found("hour_ledgered_twice", _stored_again(query_runs.select("id", "start_time", "search"), ["start_time", "search"])),
        _found("not_on_the_hour", query_runs.filter((F.col("search") == MAIN_SEARCH)
                                                    & (F.date_trunc("hour", "start_time").cast("timestamp_ntz") != F.col("start_time")))),
    ]
    found = problems[0]
    for problem in problems[1:]:
        found = found.unionByName(problem)
    return found


AUDIT_STORED_TABLES_SQL = """
select 'line_without_file' as problem, id as row_id from price_rows r where not exists (from price_files f where f.id = r.file_id)
union all
select 'price_without_file', id from on_demand_prices r where not exists (from price_files f where f.id = r.file_id)
union all
select 'line_parsed_twice', id from on_demand_prices qualify row_number() over (partition by row_id order by id) > 1
union all
select 'url_stored_twice', id from price_files qualify row_number() over (partition by url order by id) > 1
union all
select 'hour_ledgered_twice', id from query_runs qualify row_number() over (partition by start_time, search order by id) > 1
union all
select 'not_on_the_hour', id from query_runs where search = 'GpuMlMain' and date_trunc('hour', start_time) <> start_time
"""
