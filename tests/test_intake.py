"""Validation, admission and catalog jobs against a plain sequential model."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from forms import base_product, form, frames
from supplyline.operators import batches, catalog, validation
from supplyline.sources.tables import read_table


def _model_input(folder):
    rows = pq.read_table(f"{folder}/product_forms.parquet").to_pylist()
    distinct = {}
    for r in rows:
        distinct[(r["session_id"], r["seq"])] = r
    roster = {r["vendor"] for r in pq.read_table(f"{folder}/feed_vendors.parquet").to_pylist()}
    return list(distinct.values()), roster


def test_worked_examples(spark):
    rows = [
        base_product("a", 1),
        base_product("b", 1, level_net_effective_date=["2025-11-18"]),
        base_product("c", 1, level_net_effective_date=["soon"]),
        base_product("d", 1, barcode_type="EAN", barcode_number="1234567890123"),
        base_product("e", 1, barcode_type="ISBN", barcode_number="123"),
        base_product("f", 1, desc_code=["DES", "DES", "MKT"], desc_value=["x" * 40, "y" * 41, "z" * 41]),
        base_product("g", 1, level_type=[]),
        base_product("h", 1, level_type=[""], level_currency=[""], level_pricing_method=[""],
                     level_net_list_price=[""], level_net_net_cost=[""], level_net_effective_date=[""]),
        base_product("i", 1, level_type=["", "Each"], level_currency=["", ""],
                     level_pricing_method=["", "net_cost"], level_net_list_price=["", "10"],
                     level_net_net_cost=["", "8"], level_net_effective_date=["", "2025-11-19"]),
    ]
    forms, vendors = frames(spark, rows)
    got = {r.session_id: list(r.errors) for r in validation.validate_products(forms, vendors).collect()}
    assert got["a"] == []
    assert got["b"] == ["Pricing Level 1 (Net Cost): Effective Date cannot be before today."]
    assert got["c"] == []
    assert got["d"] == ["EAN Barcode must be exactly 14 digits."]
    assert got["e"] == ["Barcode Type must be UPC or EAN."]
    assert got["f"] == ["Description with code DES must be <= 40 characters."]
    assert got["g"] == ["At least one pricing level is required."]
    assert got["h"] == ["At least one valid pricing level must be entered."]
    assert got["i"] == ["Pricing Level 2: Currency is required."]


def test_admission_sequences(spark):
    # made-up sessions exercising vendor lock, duplicates and downloads
    rows = [
        base_product("s", 1, vendor="Nope Co"),
        base_product("s", 2, vendor="Acme Parts", sku="A"),
        base_product("s", 3, vendor="Birch Filters", sku="B"),
        base_product("s", 4, vendor="Acme Parts", sku="A"),
        base_product("s", 5, vendor="Acme Parts", sku="a"),
        base_product("t", 1, sku="A"), form("t", 2, "generate"), base_product("t", 3, sku="B"),
        form("t", 4, "download"), form("t", 5, "generate"),
        base_product("u", 1, sku="A"), form("u", 2, "download"), form("u", 3, "generate"),
        form("v", 1, "Add"), form("v", 2, None), form("v", 3, "reset"), form("v", 4, "generate"),
    ]
    forms, vendors = frames(spark, rows)
    got = {(r.session_id, r.seq): (r.batch_no, r.outcome) for r in batches.assign_batches(forms, vendors).collect()}
    assert [got[("s", i)][1] for i in range(1, 6)] == ["invalid", "admitted", "wrong_vendor", "duplicate_sku", "admitted"]
    assert [got[("t", i)] for i in range(1, 6)] == [(1, "admitted"), (1, "generated"), (2, "admitted"),
                                                   (2, "downloaded"), (3, "empty_batch")]
    assert [got[("u", i)] for i in range(1, 4)] == [(1, "admitted"), (1, "no_workbook"), (1, "generated")]
    assert [got[("v", i)] for i in range(1, 5)] == [(1, "unknown_action"), (1, "unknown_action"), (1, "reset"),
                                                   (2, "empty_batch")]


def test_child_tables_and_pricing(spark):
    rows = [base_product(
        "p", 1,
        desc_change_type=["A", "A"], desc_code=["DES", "SHO"], desc_value=["one", "two"], desc_sequence=["1"],
        attr_change_type=[" ", ""], attr_name=["", ""], attr_value=["", ""],
        asset_change_type=["A", "A"], asset_media_type=["Logo", ""], asset_filename=["a.png", "b.png"],
        asset_path=["x", "y"],
        level_type=["Each", "", "Case"], level_currency=["CAD", "", "USD"],
        level_pricing_method=["discount_based", "", "quote_pricing"],
        level_db_base_price=["319.65", "", ""], level_db_discount_pct=["0.475", "", ""],
        level_db_effective_date=["2025-12-01", "", ""],
        level_qt_price=["", "", "5"], level_qt_number=["", "", "Q9"], level_qt_start_date=["", "", "2025-12-01"],
        level_qt_end_date=["", "", "2025-12-01"], level_core_list_price=["", "7", ""],
    )]
    forms, vendors = frames(spark, rows)
    detail = batches.assign_batches_detail(forms, vendors)
    admitted = catalog.admitted_forms(forms, detail)
    assert catalog.descriptions(admitted).count() == 1
    attrs = catalog.attributes(admitted).collect()
    assert [(a.pos, a.Attribute_Change_Type, a.Attribute_Name) for a in attrs] == [(0, "", "")]
    assets = catalog.digital_assets(admitted).collect()
    assert [a.File_Name for a in assets] == ["a.png"]
    prices = {r.pos: r for r in catalog.pricing(catalog.pricing_levels(admitted)).collect()}
    assert sorted(prices) == [0, 1, 2]
    assert prices[0].Pricing_Amount == "167.8162" and prices[0].Pricing_Method == "Discount-Based Pricing"
    assert prices[1].Pricing_Method == "" and prices[1].Core_Cost == ""
    assert prices[2].Notes == "Quote #: Q9" and prices[2].Pricing_Change_Type == "A"
    summary = catalog.batch_summary(admitted).first()
    assert summary.pricing_method == ", Discount-Based Pricing, Quote Pricing"


@pytest.mark.parametrize("batch", [10_000, 7])
def test_long_session_keeps_its_state(spark, batch):
    # one made-up bulk session that adds and exports a product 15,000 times
    rows = 30_000 if batch > 1000 else 300
    events = spark.range(1, rows + 1).selectExpr("'bulk' as session_id", "id as seq", "int(if(id % 2 = 1, 1, 2)) as letter")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = batches.replay_sessions(events).orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [r.batch_no for r in got] == [(i + 2) // 2 for i in range(rows)]
    assert {r.control for r in got if r.seq % 2 == 0} == {"generated"}
