"""Products added to a stored catalog in several deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from forms import base_product, form, frames
from helpers import spark_rows
from supplyline.operators import batches, catalog
from supplyline.plans.appending import append_products
from supplyline.sources.tables import read_table


def stored(spark, root, name):
    return spark.read.parquet(f"{root}/{name}")


def test_open_batches_keep_their_vendor_and_skus(spark, scratch):
    # made-up sessions, posted in two deliveries
    first = [base_product("a", 1, sku="A"), base_product("b", 1, sku="A"), form("b", 2, "generate"), form("c", 1, "reset"),
             base_product("d", 1, sku="A"), form("d", 2, "generate"), base_product("d", 3, sku="B")]
    second = [base_product("a", 2, sku="A"), base_product("a", 3, sku="B", vendor="Birch Filters"), base_product("a", 4, sku="C"),
              form("b", 3, "download"), base_product("b", 4, sku="A"), base_product("c", 2, sku="A"), form("e", 1, "generate"),
              form("d", 4, "download"), base_product("d", 5, sku="B")]
    append_products(*frames(spark, first), scratch)
    added = append_products(*frames(spark, first[:1] + second), scratch).collect()
    assert sorted((r.session_id, r.batch_no, r.vendor, r.products_before, r.products_added) for r in added) == [
        ("a", 1, "Acme Parts", 1, 1), ("b", 3, "Acme Parts", 0, 1), ("c", 2, "Acme Parts", 0, 1), ("d", 3, "Acme Parts", 0, 1)]
    assert append_products(*frames(spark, first + second), scratch).count() == 0
    assert stored(spark, scratch, "Item_Master").count() == 8


def test_deliveries_equal_a_single_pass(spark, odd, scratch):
    parts = 2
    forms, vendors = read_table(spark, odd, "product_forms"), read_table(spark, odd, "feed_vendors")
    last = forms.groupBy("session_id").agg(F.max("seq").alias("last"))
    dealt = forms.join(last, "session_id").withColumn("part", F.least(F.floor(F.col("seq") * parts / (F.col("last") + 1)), F.lit(parts - 1)))
    for part in range(parts):
        append_products(dealt.filter(F.col("part") == part).drop("part", "last"), vendors, scratch)
    admitted = catalog.admitted_forms(forms, batches.assign_batches_detail(forms, vendors)).cache()
    whole = catalog.catalog_tables(admitted) | {"summary": catalog.batch_summary(admitted)}
    for name, rows in whole.items():
        assert spark_rows(stored(spark, scratch, name), rows.columns) == spark_rows(rows), name
