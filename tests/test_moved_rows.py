"""Wide rows stay where they are stored, or move once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from forms import base_product, form, frames
from helpers import read_workbook, spark_rows
from supplyline import jobs, session
from supplyline.operators import batches, catalog
from supplyline.operators.forms import METHOD_KEYS, levels_column
from supplyline.plans import appending
from supplyline.sources.schemas import BLOB_STORE
from supplyline.sources.store import retain_listed
from supplyline.sources.submissions import submissions
from supplyline.sources.workbooks import export_workbooks


def shuffles(rows) -> int:
    return rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


# made-up sessions with a repeated delivery
ACTIONS = [base_product("a", 1, sku="A"), base_product("a", 1, sku="A"), form("a", 2, "generate"), base_product("b", 1, sku="B")]


def test_only_repeated_submissions_move(spark):
    forms, _ = frames(spark, ACTIONS + [form(f"s{i}", 1, "reset") for i in range(20)])

    def places(rows):
        return [(r.session_id, r.seq, r.place) for r in rows.select("session_id", "seq", F.spark_partition_id().alias("place")).collect()]

    stored, found = places(forms), places(submissions(forms))
    assert sorted(k[:2] for k in found) == sorted({k[:2] for k in stored})
    assert {k for k in stored if k[:2] != ("a", 1)} <= set(found)


def test_catalog_tables_need_no_comparison_of_rows(spark):
    forms, vendors = frames(spark, ACTIONS)
    admitted = catalog.admitted_forms(forms, batches.assign_batches_detail(forms, vendors)).checkpoint()
    tables = catalog.catalog_tables(admitted) | {"summary": catalog.batch_summary(admitted)}
    assert {name: shuffles(rows) for name, rows in tables.items()} == dict.fromkeys(tables, 0)
    assert tables["Item_Master"].count() == 2


def test_workbook_rows_move_once(spark, scratch):
    forms, vendors = frames(spark, ACTIONS)
    detail = batches.assign_batches_detail(forms, vendors).checkpoint()
    tables = catalog.catalog_tables(catalog.admitted_forms(forms, detail).checkpoint())
    index = export_workbooks(tables, batches.exportable_batches(detail).checkpoint(), scratch)
    assert shuffles(index) == 1
    found = index.collect()
    assert {(r.session_id, r.batch_no) for r in found} == {("a", 1)}
    with open(f"{scratch}/{found[0].path}", "rb") as file:
        assert len(read_workbook(file.read())["Item_Master"]) == 2


def test_clean_up_of_one_large_vendor_is_shared_by_tasks(spark):
    blobs = spark.range(2000).select(
        F.format_string("raw/vendor=A/assets/%d.zip", "id").alias("path"), F.lit("bronze").alias("container"),
        F.current_timestamp().alias("modified"), F.lit(1).cast("long").alias("length"), F.lit(b"x").alias("content"))
    assert set(blobs.columns) == set(BLOB_STORE.names)
    requests = spark.createDataFrame([(i, "A", ["raw/vendor=A/assets/7.zip"]) for i in range(5)],
                                     "request_id long, vendor string, keep_blob_paths array<string>")
    per_task = [r["count"] for r in retain_listed(requests, blobs).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 5 * 1999
    assert max(per_task) < 5 * 1999 / 3


def test_appends_compare_stored_rows_only_after_a_stop(spark, scratch, monkeypatch):
    first, second = [base_product("a", 1, sku="A")], [base_product("a", 2, sku="B"), base_product("c", 1, sku="C")]  # made up
    merged = []
    merge = appending.merge_rows
    monkeypatch.setattr(appending, "merge_rows", lambda *args: merged.append(args[1]) or merge(*args))
    appending.append_products(*frames(spark, first), scratch)
    with monkeypatch.context() as stopped:
        stopped.delattr(batches, "session_states")
        with pytest.raises(AttributeError):
            appending.append_products(*frames(spark, second), scratch)
    assert merged == []
    assert appending.append_products(*frames(spark, second), scratch).count() == 2
    assert merged
    rows = spark_rows(spark.read.parquet(f"{scratch}/Item_Master"), ["session_id", "seq"])
    assert rows == {("a", 1): 1, ("a", 2): 1, ("c", 1): 1}


def test_reports_and_catalogs_store_no_whole_forms(spark, scratch, monkeypatch):
    """Made-up products, one delivered twice: only finished rows and keys are stored on the way."""
    forms, vendors = frames(spark, ACTIONS)
    forms.write.parquet(f"{scratch}/product_forms.parquet")
    vendors.write.parquet(f"{scratch}/feed_vendors.parquet")
    stored = []
    store = session.materialize
    for module in (session, catalog):
        monkeypatch.setattr(module, "materialize", lambda df, label: stored.append(df.columns) or store(df, label))
    jobs.compare_interchange_prices(spark, scratch).collect()
    found = {r.table_name: r.rows for r in jobs.write_catalog(spark, scratch, f"{scratch}/out").collect()}
    assert found["Item_Master"] == 2
    assert stored and not [c for columns in stored for c in columns if c.startswith("level_")]


def test_tables_made_before_admission_equal_those_made_after(spark):
    forms, vendors = frames(spark, ACTIONS)
    detail = batches.assign_batches_detail(forms, vendors).checkpoint()
    admitted = catalog.admitted_forms(forms, detail).checkpoint()
    expected = catalog.catalog_tables(admitted) | {"summary": catalog.batch_summary(admitted)}
    found = catalog.admitted_tables(forms, detail)
    assert {name: spark_rows(rows) for name, rows in found.items()} == {name: spark_rows(rows) for name, rows in expected.items()}


def test_levels_hold_only_the_fields_of_their_method(spark):
    forms, _ = frames(spark, [base_product("a", 1, sku="A")])
    level = forms.select(levels_column().alias("levels")).first().levels[0].asDict()
    assert [code for code in METHOD_KEYS if level[code] is not None] == [level["pricing_method"]]
