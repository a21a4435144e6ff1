"""Whole product intake: forms in, catalog tables and workbooks out.

read forms (declared schema) -> validate -> replay sessions into batches ->
split admitted products into the eight tables and the summary -> store the
tables partitioned by vendor, write one workbook per exported batch -> report
per batch.  The outcomes of the actions are kept in the cluster's shared
checkpoint folder.  Each catalog table and the summary read only their own
lists of the forms and join their finished rows with the admitted keys, so
that whole form rows are never moved.  Each catalog table is built once;
workbooks and the report read the stored catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators import batches, catalog
from supplyline.session import checkpoint_root
from supplyline.sources.catalog_store import read_catalog_table, write_catalog
from supplyline.sources.workbooks import export_workbooks

TABLE_COUNTS = [
    ("Item_Master", "items"), ("Descriptions", "descriptions"), ("Extended_Info", "extended_info"),
    ("Attributes", "attributes"), ("Part_Interchange", "interchange"), ("Packages", "packages"),
    ("Digital_Assets", "assets"), ("Pricing", "pricing"),
]


def batch_report(detail: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per batch holding an admitted product: vendor, state and table row counts."""
    admitted = detail.filter(F.col("outcome") == "admitted").groupBy("session_id", "batch_no").agg(
        F.min_by("vendor", "seq").alias("vendor"))
    states = batches.batch_states(detail)
    report = admitted.join(states, ["session_id", "batch_no"], "left").withColumn(
        "state", F.coalesce("state", F.lit("open")))
    for sheet, name in TABLE_COUNTS:
        counts = tables[sheet].groupBy("session_id", "batch_no").agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, ["session_id", "batch_no"], "left").withColumn(
            name, F.coalesce(F.col(name), F.lit(0)).cast("long"))
    return report.select("session_id", "batch_no", "vendor", "state", *[n for _, n in TABLE_COUNTS])


def intake_products(forms: DataFrame, vendors: DataFrame, output_root: str) -> DataFrame:
    """Run the whole intake and write its outputs below ``output_root``.

    Writes ``outcomes`` (every action with its outcome and messages), the
    eight catalog tables and ``summary`` partitioned by vendor, and one
    workbook per exported batch under ``workbooks/``.  Every output is
    replaced on a rerun.  Returns the per-batch report.
    """
    spark, root = forms.sparkSession, output_root.rstrip("/")
    checkpoint_root(spark)
    detail = batches.assign_batches_detail(forms, vendors).checkpoint()
    detail.select("session_id", "seq", "ts", "action", "batch_no", "outcome", "errors").write.mode("overwrite").parquet(
        f"{root}/outcomes")
    tables = catalog.admitted_tables(forms, detail)
    write_catalog(tables, f"{root}/catalog")
    tables["summary"].write.mode("overwrite").partitionBy("vendor_name").parquet(f"{root}/summary")
    stored = {sheet: read_catalog_table(spark, f"{root}/catalog", sheet) for sheet, _ in TABLE_COUNTS}
    export_workbooks(stored, batches.exportable_batches(detail), f"{root}/workbooks").write.mode("overwrite").parquet(
        f"{root}/workbook_index")
    return batch_report(detail, stored)
