"""Offers compared, and the audit of stored tables, on small hand-made rows."""

import datetime as dt
from decimal import Decimal

import pytest

from pricetide.operators import audit, offers
from pricetide.schemas import TABLE_SCHEMAS

OLD, NEW = dt.date(2026, 1, 1), dt.date(2026, 6, 1)
COMMON = {"created_at": dt.datetime(2026, 7, 1), "file_id": 1, "unit": "Hrs", "effective_date": NEW, "region_code": "r1", "operating_system": "Linux",
          "tenancy": "Shared", "license_model": "none", "instance_type": "g4.large", "term_type": "OnDemand", "sku": "A"}


def listed(spark, *rows):
    """Price-list rows with the given fields over common ones; each is stored twice."""
    schema = TABLE_SCHEMAS["on_demand_prices"]
    full = [{**dict.fromkeys(schema.names), **COMMON, "id": n, "row_id": n, **row} for n, row in enumerate(rows * 2)]
    for row in full:
        row["price_per_unit"] = None if row["price_per_unit"] is None else Decimal(row["price_per_unit"])
    return spark.createDataFrame([tuple(row[name] for name in schema.names) for row in full], schema)


def test_reserved_offers_spread_their_fee(spark):
    offer = {"term_type": "Reserved", "offer_term_code": "T", "purchase_option": "Partial Upfront", "offering_class": "standard",
             "lease_contract_length": "1yr"}
    free = offer | {"purchase_option": "No Upfront", "lease_contract_length": "3 yr"}
    rows = listed(spark, {"price_per_unit": "2.00"}, {"price_per_unit": "9.00", "effective_date": OLD}, {"price_per_unit": "1.50"},
                  {"price_per_unit": None}, {"price_per_unit": "99", "effective_date": None},
                  offer | {"price_per_unit": "0.50"}, offer | {"price_per_unit": "0.40", "lease_contract_length": "1 yr"},
                  offer | {"price_per_unit": "8760", "unit": "Quantity", "effective_date": OLD}, free | {"price_per_unit": "3.00"},
                  free | {"price_per_unit": "5", "unit": "Quantity"}, offer | {"price_per_unit": "1", "offering_class": "no fee known"},
                  free | {"price_per_unit": "1", "lease_contract_length": "5yr"}, free | {"price_per_unit": "1", "sku": "not on demand"},
                  free | {"price_per_unit": "1", "offer_term_code": None})
    got = {r.purchase_option: r for r in offers.reserved_offer_savings(rows).collect()}
    assert set(got) == {"Partial Upfront", "No Upfront"}
    partial, none = got["Partial Upfront"], got["No Upfront"]
    assert (partial.lease_years, partial.hourly, partial.upfront, partial.on_demand) == (1, Decimal("0.50"), 8760, 2)
    assert (partial.effective_hourly, partial.saving) == pytest.approx((1.5, 0.25))
    assert (none.lease_years, none.upfront, none.saving) == (3, 0, pytest.approx(-0.5))


def test_buying_options_pick_the_cheapest_way_per_gpu(spark):
    types = spark.createDataFrame([("g4.large", [("T", 1)]), ("g4.huge", [("T", 3), ("T", 1)]), ("g4.twin", [("T", 4)]), ("c5.large", None)],
                                  "instance_type string, gpus array<struct<name string, count int>>")
    spot = spark.createDataFrame(
        [(1, dt.datetime(2026, 8, 1), "r1a", "g4.large", "Linux/UNIX", Decimal(1)), (2, dt.datetime(2026, 8, 2), "r1a", "g4.large", "Linux/UNIX", Decimal(5)),
         (3, dt.datetime(2026, 8, 2), "r1a", "g4.large", "Linux/UNIX", Decimal(4)), (4, dt.datetime(2026, 8, 9), "r1a", "g4.large", "Windows", Decimal(1)),
         (5, dt.datetime(2026, 8, 1), "r1b", "g4.huge", "Linux/UNIX", Decimal(0)), (6, dt.datetime(2026, 8, 1), "r2a", "c5.large", "Linux/UNIX", Decimal(1))],
        TABLE_SCHEMAS["spot_prices"])
    reserved = {"term_type": "Reserved", "purchase_option": "No Upfront"}
    rows = listed(spark, {"price_per_unit": "8"}, {"price_per_unit": "20", "instance_type": "g4.twin"}, {"price_per_unit": "20", "instance_type": "g4.huge"},
                  {"price_per_unit": "1", "tenancy": "Dedicated"}, {"price_per_unit": "1", "region_code": None}, {"price_per_unit": "1", "region_code": ""},
                  reserved | {"lease_contract_length": "1 yr", "price_per_unit": "6", "offering_class": "standard"},
                  reserved | {"lease_contract_length": "1yr", "price_per_unit": "5", "offering_class": "convertible"},
                  reserved | {"lease_contract_length": "3yr", "price_per_unit": "1", "purchase_option": "All Upfront"})
    got = {(r.region_code, r.gpu_name, r.option): (r.price_per_gpu, r.instance_type) for r in offers.gpu_buying_options(types, spot, rows).collect()}
    assert got == {("r1", "T", "spot"): (4, "g4.large"), ("r1", "T", "on_demand"): (5, "g4.huge"), ("r1", "T", "1yr"): (5, "g4.large")}


def test_substitutes_offer_as_much_for_less(spark):
    gpu = [("T", 1, 16000)]
    types = spark.createDataFrame(
        [("big", 8, 64, gpu, ["x86"]), ("same", 8, 64, gpu, ["arm", "x86"]), ("b.same", 8, 64, gpu, ["x86"]), ("no gpu", 8, 64, None, ["x86"]),
         ("other chip", 8, 64, gpu, ["arm"]), ("small", 4, 64, [("T", 2, None)], ["x86"])],
        "instance_type string, vcpus int, memory_mib long, gpus array<struct<name string, count int, memory_mib int>>, processor_architectures array<string>")
    price = lambda name, amount, **more: {"instance_type": name, "price_per_unit": amount, **more}
    rows = listed(spark, price("big", "10"), price("same", "7"), price("b.same", "7"), price("no gpu", "1"), price("other chip", "2"), price("small", "1"),
                  price("big", "3", price_description="with SQL"), price("big", "9", region_code="r2"), price("not in catalogue", "1"))
    got = {r.instance_type: (r.region_code, r.substitute, r.substitute_price, r.saving) for r in offers.cheaper_substitutes(types, rows).collect()}
    assert got == {"big": ("r1", "b.same", 7, pytest.approx(0.3)), "same": ("r1", "other chip", 2, pytest.approx(5 / 7))}


def test_audit_finds_each_kind_of_fault_and_nothing_else(spark):
    hour = dt.datetime(2026, 8, 1, 5)
    files = spark.createDataFrame([(1, "u1"), (2, "u2"), (3, "u1"), (4, "u1")], "id long, url string")
    lines = spark.createDataFrame([(1, 1), (2, 9), (3, None)], "id long, file_id long")
    prices = spark.createDataFrame([(1, 1, 10), (2, 8, 11), (3, 1, 10)], "id long, file_id long, row_id long")
    runs = spark.createDataFrame([(1, hour, "GpuMlMain"), (2, hour, "GpuMlMain"), (3, hour, "GpuMlProbe"), (4, hour.replace(minute=1), "GpuMlMain"),
                                  (5, hour.replace(minute=1), "GpuMlProbe")], "id long, start_time timestamp_ntz, search string")
    found = sorted(tuple(r) for r in audit.audit_tables(files, lines, prices, runs).collect())
    assert found == [("hour_ledgered_twice", 2), ("line_parsed_twice", 3), ("line_without_file", 2), ("line_without_file", 3), ("not_on_the_hour", 4),
                     ("price_without_file", 2), ("url_stored_twice", 3), ("url_stored_twice", 4)]
    clean = audit.audit_tables(files.filter("id < 3"), lines.filter("id = 1"), prices.filter("id = 1"), runs.filter("id in (1, 3, 5)"))
    assert clean.count() == 0
