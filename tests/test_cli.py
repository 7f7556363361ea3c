"""The command line lists reports and writes a report's result."""

import datetime as dt
import os
import uuid

import pytest

from pricetide import reports
from pricetide.__main__ import main, read_parameters, report_functions
from tests.support import data_dir


def test_parameters_are_read_as_the_type_of_their_default():
    assert read_parameters(reports.spot_history_by_prefix, ["prefix=g5"]) == {"prefix": "g5"}
    given = read_parameters(reports.recent_price_changes, ["cutoff=2024-02-03", "ordered=true"])
    assert given == {"cutoff": dt.date(2024, 2, 3), "ordered": True}
    assert read_parameters(reports.spot_history_request, ["zones=a1,b1", "end=2026-09-01T05:00"]) == {
        "zones": ("a1", "b1"), "end": dt.datetime(2026, 9, 1, 5)}
    for wrong in ("colour=red", "ordered=yes", "cutoff=soon"):
        with pytest.raises(ValueError):
            read_parameters(reports.recent_price_changes, [wrong])


def test_ordered_price_cuts_start_with_the_largest_spread(spark):
    cuts = reports.price_cuts(spark, data_dir("sf0.01"), ordered=True).collect()
    spreads = [r.max_price - r.min_price for r in cuts if r.max_price is not None]
    assert spreads == sorted(spreads, reverse=True)


def test_list_names_every_report(capsys):
    main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(report_functions())
    assert {"price_moves_by_group", "hours_to_fetch", "spot_discount_vs_on_demand"} <= listed


def test_report_writes_parquet(spark, scratch_dir):
    out = os.path.join(scratch_dir, f"cli-{uuid.uuid4().hex}")
    main(["report", "spot_rows_per_type", "--tables", data_dir("sf0.01"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["instance_type", "row_count"]
    assert written.agg({"row_count": "sum"}).first()[0] == 50000
