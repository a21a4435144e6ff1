"""Adding products to a stored catalog whose batches may still be open.

A catalog folder holds the eight tables, the summary of admitted products and
``sessions``: the state that each session was left in.  New actions are
replayed from there, against the vendor and SKUs of the open batches, so
several deliveries of a session's actions give the catalog that one would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators import batches, catalog
from supplyline.session import materialize
from supplyline.sources.catalog_store import merge_rows

SESSIONS = "session_id string, last_seq long, state int, closed long"
SUMMARY = "session_id string, seq long, batch_no long, sku string, vendor_name string, product_status string, pricing_method string"


def append_products(forms: DataFrame, vendors: DataFrame, root: str) -> DataFrame:
    """Admit the actions that follow those already in the catalog at ``root`` and add their rows to its tables.

    Earlier rows stay as they are, and so do equal child rows of different
    products.  Actions up to the last one handled of their session are taken
    for repeats and skipped, so appending the same forms again adds nothing.
    The sessions' new state is written last: an append that was cut short is
    completed by running it again.  Two appends to one folder must not run at
    the same time.  Returns one row per batch that gained products:
    ``session_id, batch_no, vendor, products_before, products_added``.
    """
    spark, root = forms.sparkSession, root.rstrip("/")
    for name, schema in (("sessions", SESSIONS), ("summary", SUMMARY)):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/{name}")
    left = spark.read.schema(SESSIONS).parquet(f"{root}/sessions").groupBy("session_id").agg(
        F.max_by(F.struct("last_seq", "state", "closed"), "last_seq").alias("s")).select("session_id", "s.*")
    left = materialize(left, "sessions")
    reached = left.select("session_id", "last_seq")
    # Of an append that was cut short, rows may be stored already; they are not held yet.
    held = materialize(
        spark.read.schema(SUMMARY).parquet(f"{root}/summary").join(reached, "session_id").filter("seq <= last_seq")
        .select("session_id", "batch_no", "seq", F.col("vendor_name").alias("vendor"), "sku"), "held")

    detail = batches.assign_batches_detail(forms, vendors, sessions=left, held=held).checkpoint()
    admitted = materialize(catalog.admitted_forms(forms, detail), "admitted")
    tables = catalog.catalog_tables(admitted)
    # Item rows are written first: if all belong to handled actions, no append was cut short and every row is new.
    spark.createDataFrame([], tables["Item_Master"].schema).write.mode("ignore").parquet(f"{root}/Item_Master")
    items = spark.read.parquet(f"{root}/Item_Master").select("session_id", "seq")
    resumed = not items.join(reached, "session_id", "left").filter("last_seq IS NULL OR seq > last_seq").isEmpty()
    for name, rows in (tables | {"summary": catalog.batch_summary(admitted)}).items():
        if resumed:
            merge_rows(rows, f"{root}/{name}", ["session_id", "seq"] + ["pos"] * ("pos" in rows.columns))
        else:
            rows.write.mode("append").parquet(f"{root}/{name}")
    batches.session_states(detail, left).write.mode("append").parquet(f"{root}/sessions")

    batch = ["session_id", "batch_no"]
    added = detail.filter("outcome = 'admitted'").groupBy(*batch).agg(
        F.min("vendor").alias("vendor"), F.count(F.lit(1)).alias("products_added"))
    before = held.groupBy(*batch).agg(F.count(F.lit(1)).alias("products_before"))
    return added.join(before, batch, "left").select(
        *batch, "vendor", F.coalesce("products_before", F.lit(0)).alias("products_before"), "products_added")
