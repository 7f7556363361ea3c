"""Command line: run a report over a folder of tables, or one of the table-maintenance jobs.

    python -m pricetide list
    python -m pricetide report price_moves_by_group --tables /data/prices [--out /data/out/moves] [--show 20]
    python -m pricetide report spot_history_by_prefix --tables /data/prices --set prefix=g5
    python -m pricetide init-warehouse --warehouse /data/wh --tables /data/prices
    python -m pricetide spot-sync --warehouse /data/wh --pages /data/landed/spot_pages [--as-of 2026-09-30]
    python -m pricetide backfill --warehouse /data/wh --pages /data/landed/spot_pages
    python -m pricetide dedup --warehouse /data/wh
    python -m pricetide parse-backlog --warehouse /data/wh
    python -m pricetide price-list-sync --warehouse /data/wh --landing /data/landed/price_lists

Jobs write intermediate tables below ``spark.checkpoint.dir``; pass
``--checkpoint-dir`` when the cluster configuration does not set it.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from collections.abc import Callable

from pricetide import reports
from pricetide.schemas import SPOT_PAGES, TABLE_SCHEMAS
from pricetide.session import build_session
from pricetide.sources.store import TableStore
from pricetide.sources.tables import read_table


def report_functions() -> dict:
    """Reports by name: every public function of ``pricetide.reports`` taking (spark, folder)."""
    return {name: fn for name, fn in inspect.getmembers(reports, inspect.isfunction)
            if fn.__module__ == reports.__name__ and not name.startswith("_")}


def read_parameters(report: Callable, given: list[str]) -> dict:
    """Values of ``name=value`` texts, read as the type of that parameter; several values are separated by commas."""
    parameters = inspect.signature(report).parameters
    defaults = {name: p.default for name, p in parameters.items() if p.default is not p.empty}
    values = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in defaults:
            raise ValueError(f"{report.__name__} has no parameter {name!r}; it has: {', '.join(defaults) or 'none'}")
        if isinstance(defaults[name], bool):
            if value not in ("true", "false"):
                raise ValueError(f"{name} must be true or false")
            values[name] = value == "true"
        elif isinstance(defaults[name], tuple):
            values[name] = tuple(value.split(","))
        elif "datetime" in str(parameters[name].annotation):
            values[name] = dt.datetime.fromisoformat(value)
        elif isinstance(defaults[name], dt.date):
            values[name] = dt.date.fromisoformat(value)
        else:
            values[name] = value
    return values


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pricetide")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    rep = sub.add_parser("report")
    rep.add_argument("name", choices=sorted(report_functions()), metavar="NAME")
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out")
    rep.add_argument("--show", type=int, default=20)
    rep.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE", dest="parameters")
    init = sub.add_parser("init-warehouse")
    init.add_argument("--warehouse", required=True)
    init.add_argument("--tables", required=True)
    for name in ("spot-sync", "backfill"):
        job = sub.add_parser(name)
        job.add_argument("--warehouse", required=True)
        job.add_argument("--pages", required=True)
        job.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today())
    sub.add_parser("dedup").add_argument("--warehouse", required=True)
    sub.add_parser("parse-backlog").add_argument("--warehouse", required=True)
    pls = sub.add_parser("price-list-sync")
    pls.add_argument("--warehouse", required=True)
    pls.add_argument("--landing", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(report_functions().items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    if args.command == "report":
        report = report_functions()[args.name]
        try:
            parameters = read_parameters(report, args.parameters)
        except ValueError as error:
            parser.error(str(error))

    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(master=args.master, extra_conf=extra)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)

    if args.command == "report":
        df = report(spark, args.tables, **parameters)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
        return

    store = TableStore(spark, args.warehouse)
    if args.command == "init-warehouse":
        for name in TABLE_SCHEMAS:
            if not store.exists(name):
                store.write_version(name, read_table(spark, args.tables, name), note="initial load")
        return
    if args.command in ("spot-sync", "backfill"):
        from pricetide.plans import spot_sync
        pages = spark.read.schema(SPOT_PAGES).parquet(args.pages)
        if args.command == "spot-sync":
            print(json.dumps(spot_sync.run_spot_sync(spark, store, pages, args.as_of).__dict__))
        else:
            spot_sync.backfill(spark, store, pages, args.as_of).show(truncate=False)
        return
    if args.command == "dedup":
        from pricetide.plans import spot_sync
        print(json.dumps({"duplicates_deleted": spot_sync.dedup_table(store)}))
        return
    from pricetide.plans import price_sync
    if args.command == "parse-backlog":
        rows, rejected = price_sync.parse_backlog_job(spark, store)
        print(json.dumps({"rows_parsed": rows, "files_rejected": rejected}))
    else:
        print(json.dumps(price_sync.run_price_list_sync(spark, store, args.landing).__dict__))


if __name__ == "__main__":
    main()
