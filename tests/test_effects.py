"""Sinks, landing, asset plans, graph grouping and streams: round trips and brute force."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from helpers import read_workbook
from supplyline.operators import batches, catalog
from supplyline.sources.schemas import BLOB_STORE, UPLOAD_REQUESTS
from supplyline.sources.tables import read_table

T0 = dt.datetime(2025, 11, 19, 14, 30, 0, tzinfo=dt.timezone.utc)


def _blob(path, content, container="bronze"):
    return (path, container, T0, len(content), content)


def _offer(rid, pos, vendor, name, content, channel="browser", size=None, file_hash="auto"):
    h = hashlib.sha256(content).hexdigest() if file_hash == "auto" else file_hash
    return (rid, pos, T0 + dt.timedelta(seconds=pos), channel, vendor, None, name, f"C:/x/{name}",
            size if size is not None else len(content), h)


def test_landing_round_trip_and_rerun(spark, scratch):
    from supplyline.plans.landing import land_vendor_files
    from supplyline.sources.objects import filesystem
    from supplyline.sources.store import read_markers
    src = os.path.join(scratch, "src")
    for name in ["1/p.xml", "1/q.xlsx", "2/u.xlsx", "3/r.xlsx"]:
        os.makedirs(os.path.dirname(os.path.join(src, name)), exist_ok=True)
        with open(os.path.join(src, name), "wb") as f:
            f.write(name.encode())
    def f(role, n):
        return (role, n.split("/")[1], n, 1)

    # made-up upload requests
    reqs = spark.createDataFrame([
        (1, T0, "Acme Parts", "opticat", "vendor_submission", True, [f("product_file", "1/p.xml"), f("pricing_file", "1/q.xlsx")]),
        (2, T0, "Birch Filters", "non-opticat", "vendor_submission", None, [f("non_opticat_file", "2/u.xlsx")]),
        (3, T0 + dt.timedelta(minutes=5), "Acme Parts", "opticat", "pricing_review", None,
         [f("approved_pricing_file", "3/r.xlsx")]),
        (4, T0, "../evil", "opticat", "vendor_submission", True, [f("product_file", "1/p.xml"), f("pricing_file", "1/q.xlsx")]),
        (5, T0, "Acme Parts", "opticat", "vendor_submission", False, None),
    ], UPLOAD_REQUESTS)
    out = os.path.join(scratch, "store")
    first = {r.upload_id: (r.outcome, r.files, r.objects) for r in land_vendor_files(reqs, src, out).collect()}
    assert first == {1: ("landed", 2, 4), 2: ("landed", 1, 3), 3: ("landed", 1, 2), 4: ("refused", 0, 0),
                     5: ("assets_pending", 0, 0)}
    second = {r.upload_id: (r.outcome, r.files, r.objects) for r in land_vendor_files(reqs, src, out).collect()}
    assert second == first
    listing = []
    for folder, _, files in os.walk(out):
        for name in files:
            full = os.path.join(folder, name)
            rel = os.path.relpath(full, out)
            container, path = rel.split("/", 1)
            with open(full, "rb") as fh:
                listing.append(_blob(path, fh.read(), container))
    assert not any(p.endswith(".tmp") for p, *_ in listing)
    markers = read_markers(spark.createDataFrame(listing, BLOB_STORE)).collect()
    assert len(markers) == 3 and all(m.valid for m in markers)
    assert {m.submission_type for m in markers} == {"vendor_submission", "pricing_review"}
    assert filesystem(out)[1] == out


def test_catalog_and_workbooks_round_trip(spark, odd, scratch):
    from supplyline.sources.catalog_store import read_catalog_table, write_catalog
    from supplyline.sources.workbooks import CONTROLS, export_workbooks
    forms, vendors = read_table(spark, odd, "product_forms"), read_table(spark, odd, "feed_vendors")
    detail = batches.assign_batches_detail(forms, vendors)
    tables = catalog.catalog_tables(catalog.admitted_forms(forms, detail).checkpoint())
    report = {r.table_name: (r.rows, r.columns) for r in write_catalog(tables, scratch + "/cat").collect()}
    again = {r.table_name: (r.rows, r.columns) for r in write_catalog(tables, scratch + "/cat").collect()}
    assert report == again
    for sheet, df in tables.items():
        assert report[sheet][0] == df.count()
        stored = read_catalog_table(spark, scratch + "/cat", sheet)
        assert stored.exceptAll(df.select(*stored.columns)).count() == 0
    exported = batches.exportable_batches(detail)
    index = export_workbooks(tables, exported, scratch + "/wb").collect()
    assert len(index) == 8 * exported.count()
    want = defaultdict(list)
    for sheet, df in tables.items():
        for r in df.orderBy("seq", *["pos"] * ("pos" in df.columns)).collect():
            cells = [CONTROLS.sub(lambda m: f"_x{ord(m.group()):04X}_", r[c] or "") for c in catalog.sheet_columns(sheet)]
            want[r.session_id, r.batch_no, sheet].append(cells)
    for path in {r.path for r in index}:
        with open(os.path.join(scratch, "wb", path), "rb") as fh:
            book = read_workbook(fh.read())
        assert list(book) == catalog.SHEETS
        for r in (r for r in index if r.path == path):
            rows = want[r.session_id, r.batch_no, r.sheet]
            assert (book[r.sheet], r.data_rows) == ([catalog.sheet_headers(r.sheet), *rows], len(rows))


def test_sheets_overflow_to_further_ones(monkeypatch):
    from supplyline.sources import workbooks
    monkeypatch.setattr(workbooks, "MOST_ROWS", 3)
    out = io.BytesIO()
    book = workbooks.Workbook(out)
    for name, rows in (("A", 5), ("B", 2), ("C", 0)):
        book.start(name, ["h", "i"])
        for i in range(rows):
            book.add([str(i), None])
    book.close()
    head = ["h", "i"]
    assert read_workbook(out.getvalue()) == {"A": [head, ["0", ""], ["1", ""]], "A 2": [head, ["2", ""], ["3", ""]], "A 3": [head, ["4", ""]],
                                             "B": [head, ["0", ""], ["1", ""]], "C": [head]}
    assert [workbooks.column_name(i) for i in (0, 25, 26, 701, 702)] == ["A", "Z", "AA", "ZZ", "AAA"]


def test_interchange_groups_match_union_find(spark, odd):
    from supplyline.operators.graph import interchange_groups
    forms, vendors = read_table(spark, odd, "product_forms"), read_table(spark, odd, "feed_vendors")
    admitted = catalog.admitted_forms(forms, batches.assign_batches_detail(forms, vendors)).checkpoint()
    items = catalog.item_master(admitted)
    inter = catalog.part_interchange(admitted)
    got = {(r.vendor, r.sku): (r.group_id, r.group_items, r.group_refs)
           for r in interchange_groups(items, inter).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    nodes = {(r.Vendor, r.Part_Number) for r in items.collect()}
    for n in nodes:
        find(("i",) + n)
    for r in inter.collect():
        if r.Brand_Label and r.Part_Number:
            a, b = find(("i", r.Vendor, r.SKU)), find(("r", r.Brand_Label, r.Part_Number))
            parent[a] = b
    members = {}
    for key in list(parent):
        members.setdefault(find(key), []).append(key)
    for (v, s), (gid, n_items, n_refs) in got.items():
        group = members[find(("i", v, s))]
        item_names = sorted(f"{x[1]}|{x[2]}" for x in group if x[0] == "i")
        assert gid == item_names[0]
        assert n_items == len(item_names) and n_refs == sum(1 for x in group if x[0] == "r")
    assert set(got) == nodes


def _split_forms(folder, out_dir):
    table = pq.read_table(f"{folder}/product_forms.parquet")
    seq = table.column("seq").to_numpy()
    os.makedirs(out_dir, exist_ok=True)
    parts = [seq <= 3, (seq > 3) & (seq <= 8), seq > 8]
    for k, mask in enumerate(parts):
        pq.write_table(table.filter(mask), f"{out_dir}/part-{k}.parquet")
    return table


def test_stream_intake_equals_batch_across_restart(spark, odd, scratch):
    from supplyline.streaming.intake_stream import run_stream_intake
    inbox = os.path.join(scratch, "inbox")
    table = _split_forms(odd, inbox + "_all")
    os.makedirs(inbox)
    vendors = read_table(spark, odd, "feed_vendors")
    names = sorted(os.listdir(inbox + "_all"))
    for name in names[:2]:
        os.link(os.path.join(inbox + "_all", name), os.path.join(inbox, name))
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    run_stream_intake(spark, inbox, vendors, sink, ckpt, max_files_per_trigger=1)
    os.link(os.path.join(inbox + "_all", names[2]), os.path.join(inbox, names[2]))
    pq.write_table(table.slice(0, 50), os.path.join(inbox, "part-9-repeats.parquet"))
    run_stream_intake(spark, inbox, vendors, sink, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(sink)
    want = batches.assign_batches(read_table(spark, odd, "product_forms"), vendors)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_stream_rejection_counts_equal_batch(spark, odd, scratch):
    from supplyline.streaming.intake_stream import run_stream_rejection_counts
    from supplyline.operators.validation import validation_input, with_verdict
    inbox = os.path.join(scratch, "inbox")
    _split_forms(odd, inbox)
    vendors = read_table(spark, odd, "feed_vendors")
    sink = os.path.join(scratch, "sink")
    run_stream_rejection_counts(spark, inbox, vendors, sink, os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    got = spark.read.parquet(sink)
    checked = with_verdict(validation_input(read_table(spark, odd, "product_forms"), vendors)).select(
        "session_id", "seq", "ts", "v_vendor", "is_valid").dropDuplicates(["session_id", "seq"])
    want = (checked.groupBy(F.col("v_vendor").alias("vendor"), F.date_trunc("hour", "ts").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("adds"), F.sum((~F.col("is_valid")).cast("long")).alias("rejected")))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
