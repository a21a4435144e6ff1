"""Manifests, landing order, latency, re-submitted SKUs and workbook text on small made-up tables."""

from __future__ import annotations

import datetime as dt
import io
import os
import xml.etree.ElementTree as ET
import zipfile

from forms import base_product, form, frames
from supplyline.operators import batches
from supplyline.operators.components import connected_components
from supplyline.plans import landing
from supplyline.sources import store, workbooks

NOON = dt.datetime(2025, 5, 1, 12, 0, tzinfo=dt.timezone.utc)
FILES = "array<struct<role string, filename string, source_path string, size long>>"


def test_manifest_is_exactly_one_object(spark):
    # contents are deliberately damaged in several ways
    cases = {b'{"vendor": "A"}': "A", b'{"vendor": "A"} x': None, b'{"vendor": "A"}{"b": 2}': None, b'{"vendor": "A"},{"b": 2}': None,
             b'{"vendor": "A"},"end"': None, '{"vendor": "é"}'.encode()[:-3]: None, b'{"vendor": "A", "vendor": "B"}': "B",
             b'["vendor"]': None, b"": None, b' {"vendor": 5}\n': ""}
    rows = [(f"raw/vendor=V/logs/{i}.json", c) for i, c in enumerate(cases)]
    got = store.read_manifests(spark.createDataFrame(rows, "path string, content binary")).orderBy("path").collect()
    assert [(r.valid, r.vendor_field) for r in got] == [(v is not None, v or None) for v in cases.values()]


def test_latest_request_wins_a_shared_path(spark, scratch):
    vendor, missing = "Acme Parts", "gone.xml"
    file = lambda role, source: (role, source, source, 1)
    requests = [
        (2, NOON, vendor, "opticat", "vendor_submission", True, [file("product_file", "b.xml"), file("pricing_file", "b.xlsx")]),
        (1, NOON, vendor, "opticat", "vendor_submission", True, [file("product_file", "a.xml"), file("pricing_file", "a.xlsx")]),
        (3, NOON + dt.timedelta(hours=1), vendor, "opticat", "vendor_submission", True, [file("product_file", missing), file("pricing_file", "a.xlsx")]),
        (4, NOON + dt.timedelta(hours=2), vendor, "opticat", "vendor_submission", True, [file("product_file", "a.xml"), file("pricing_file", "gone.xlsx")]),
    ]
    for name in ("a.xml", "a.xlsx", "b.xml", "b.xlsx"):
        with open(os.path.join(scratch, name), "w") as out:
            out.write(name)
    table = spark.createDataFrame(requests, "upload_id long, uploaded_at timestamp, vendor_name string, vendor_type string, "
                                            f"submission_type string, assets_ready boolean, files {FILES}")
    got = {r.upload_id: tuple(r)[1:] for r in landing.land_vendor_files(table, scratch, scratch + "/out").collect()}
    assert got == {1: ("landed", 2, 4, True), 2: ("landed", 2, 4, True), 3: ("incomplete", 2, 0, False), 4: ("incomplete", 2, 1, False)}
    kept = [os.path.join(d, f) for d, _, names in os.walk(scratch + "/out") for f in names if f.endswith((".xml", ".xlsx"))]
    assert sorted(open(f).read() for f in kept if "12-00-00" in f) == ["b.xlsx", "b.xml"]
    assert {r.upload_id for r in landing.write_manifests(table, scratch, scratch + "/two").collect()} == {1, 2}


def test_skus_submitted_again(spark):
    rows = [base_product("s", 1, sku="A"), form("s", 2, "reset"), base_product("s", 3, sku="B"), form("s", 4, "generate"),
            base_product("s", 5, sku="A", vendor="Birch Filters"), base_product("s", 6, sku="A", vendor="Birch Filters"),
            form("s", 7, "generate"), base_product("s", 8, sku="A"), base_product("t", 1, sku="A")]
    got = batches.dedupe_skus_across_batches(batches.assign_batches_detail(*frames(spark, rows))).orderBy("seq").collect()
    assert list(map(tuple, got)) == [("s", 5, 3, "A", "Birch Filters", 1, 1, "Acme Parts", "discarded"),
                                     ("s", 8, 4, "A", "Acme Parts", 3, 5, "Birch Filters", "generated")]


def test_workbook_text_stays_valid_xml():
    file = io.BytesIO()
    book = workbooks.Workbook(file)
    book.start("Texts", ["a\x0bb", "_x0041_", "c & <d>퟿￿"])
    book.close()
    xml = zipfile.ZipFile(file).read("xl/worksheets/sheet1.xml")
    texts = [t.text for t in ET.fromstring(xml).iter() if t.tag.endswith("}t")]
    assert texts == ["a_x000B_b", "_x005F_x0041_", "c & <d>퟿_xFFFF_"]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 3000)] + [(5000, 5000), (6001, 6000), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(3001)} | {5000: 5000, 6000: 6000, 6001: 6000}
