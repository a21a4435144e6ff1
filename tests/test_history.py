"""Catalog history, price comparison and the landing audit on small tables.

All products, requests and stored objects are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from forms import TS, base_product, form, frames

from supplyline import jobs
from supplyline.sources.schemas import BLOB_STORE, STAGED_FILES, UPLOAD_REQUESTS


def _later(minutes):
    return TS + dt.timedelta(minutes=minutes)


def _intake(spark, folder):
    """Three exports: A-1 alone, A-1 again at another price with B-1 beside it, and A-1 unchanged; a batch left open."""
    link = dict(int_change_type=["A"], int_brand_label=["Zed"], int_part_number=["Z1"])
    twice = dict(int_change_type=["A", "A"], int_brand_label=["Zed", "Zed"], int_part_number=["Z1", "Z1"])
    dear = dict(level_net_net_cost=["9"])
    rows = [
        base_product("s1", 1, sku="A-1", **link), form("s1", 2, "generate", _later(1)),
        base_product("s2", 1, sku="A-1", **twice, **dear), form("s2", 2, "generate", _later(2)),
        base_product("s3", 1, sku="A-1", **twice, **dear), form("s3", 2, "generate", _later(3)),
        base_product("s4", 1, vendor="Birch Filters", sku="B-1", **link), form("s4", 2, "generate", _later(2)),
        base_product("s4", 3, vendor="Birch Filters", sku="B-1", level_net_net_cost=["1"], **link),
    ]
    forms, vendors = frames(spark, rows + rows[:1])
    forms.write.parquet(f"{folder}/product_forms.parquet")
    vendors.write.parquet(f"{folder}/feed_vendors.parquet")


def test_history_and_current_catalog_merge_exports_once(spark, scratch):
    _intake(spark, scratch)
    want = {
        ("Acme Parts", "A-1", 1, "s1", _later(1), _later(2), None),
        ("Acme Parts", "A-1", 2, "s2", _later(2), _later(3), ("part_interchange", "pricing")),
        ("Acme Parts", "A-1", 3, "s3", _later(3), None, ()),
        ("Birch Filters", "B-1", 1, "s4", _later(2), None, None),
    }
    for _ in range(2):  # the second merge finds everything stored
        got = jobs.catalog_history(spark, scratch, f"{scratch}/out").collect()
        utc = lambda t: t and t.astimezone(dt.timezone.utc)
        assert len(got) == 4
        assert {(r.vendor, r.sku, r.version, r.session_id, utc(r.valid_from), utc(r.valid_to),
                 r.changed if r.changed is None else tuple(r.changed)) for r in got} == want
        items = jobs.current_item_catalog(spark, scratch, f"{scratch}/out").collect()
        assert {(r.Part_Number, r.session_id, r.versions) for r in items} == {("A-1", "s3", 3), ("B-1", "s4", 1)}


def test_prices_of_replacements(spark, scratch):
    _intake(spark, scratch)
    rows = jobs.compare_interchange_prices(spark, scratch).collect()
    assert [tuple(r) for r in rows] == [("Zed", "Z1", "CAD", "Each", 2, 2, 8.0, 9.0, "Birch Filters", "B-1")]
    assert jobs.compare_interchange_prices(spark, scratch, as_of="2025-11-18").count() == 0


def test_landing_audit(spark, scratch):
    def request(i, vendor, minute):
        return (i, _later(minute), vendor, "non-opticat", "vendor_submission", True, [("non_opticat_file", "u.xlsx", f"in/{i}", 1)])

    requests = spark.createDataFrame([request(1, "Acme", 0), request(2, "Birch", 0), request(3, "Birch", 0), request(4, "Cedar", 5)], UPLOAD_REQUESTS)
    requests.write.parquet(f"{scratch}/upload_requests.parquet")
    stamp, marker = "2025-11-19_12-00-00", "raw/notifymarker/Acme_2025-11-19_12-00-00.json"
    spark.createDataFrame([("in/1", b"one"), ("in/3", b"three")], STAGED_FILES).write.parquet(f"{scratch}/staged_files.parquet")
    text = ('{ "vendor": "Acme", "uploaded_at": "some day", "submission_type": "vendor_submission", "vendor_type": "non-opticat",'
            '"uploaded_files": ["u.xlsx"], "raw_vendor_path": "raw/vendor=Acme", "next_step": "Data team to run vendor ingestion pipeline"}')

    def audit(name, objects):
        rows = [(path, "bronze", TS, len(content), content) for path, content in objects.items()]
        spark.createDataFrame(rows, BLOB_STORE).write.mode("error").parquet(f"{scratch}/{name}/landing_store.parquet")
        from supplyline.operators import landing_audit
        from supplyline.plans.landing import landing_plan
        expected = landing_audit.expected_objects(requests, *landing_plan(requests)[1:])
        found = landing_audit.reconcile_landings(
            expected, spark.read.parquet(f"{scratch}/staged_files.parquet"), spark.read.parquet(f"{scratch}/{name}/landing_store.parquet"))
        return {r.path: (r.upload_id, r.object, r.state, r.land_again) for r in found.collect()}

    acme, birch = (f"raw/vendor={v}/unified/{stamp}_unified.xlsx" for v in ("Acme", "Birch"))
    got = audit("first", {acme: b"one", birch: b"thre", marker: text.encode(), "raw/else": b""})
    assert got[acme] == (1, "non_opticat_file", "intact", True)  # its manifest is missing
    assert got[marker] == (1, "marker", "intact", True)
    assert got[birch] == (3, "non_opticat_file", "damaged", True)  # of two requests at one time the greater id owns it
    assert got["raw/else"] == (None, None, "unexpected", None)
    assert len(got) == 10 and sum(v[2] == "missing" for v in got.values()) == 6
    cedar = next(p for p in got if "Cedar/unified" in p)
    for change in (text.replace('"some day"', "5"), text.replace("{", '{"more": 1,'), text + "x", text.replace('"uploaded_at": "some day",', "")):
        got = audit(f"with-{abs(hash(change))}", {marker: change.encode(), cedar: b"?"})
        assert got[marker][2] == "damaged"
        assert got[cedar][2] == "unverified"
