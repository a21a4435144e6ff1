"""Versions of catalog products over all exported batches.

Each exported product row is one version, kept with a digest of its rows in
each catalog table.  The stored table holds one narrow row per version; the
history is derived from it, so the order in which exports arrive does not
matter and a repeated export adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supplyline.operators.catalog import SHEETS, sheet_columns

TABLE_NAMES = [sheet.lower() for sheet in SHEETS]


def exported_versions(tables: dict[str, DataFrame], exported: DataFrame) -> DataFrame:
    """``vendor, sku, session_id, seq, batch_no, valid_from`` and one digest per catalog table.

    A digest covers the sheet columns of all rows of the product, repeated rows
    included, whatever their order.
    """
    key = ["session_id", "seq"]
    rows = reduce(DataFrame.unionByName, [
        tables[sheet].select(*key, F.lit(name).alias("table"), F.unhex(F.sha2(F.to_json(F.struct(*sheet_columns(sheet))), 256)).alias("row"))
        for sheet, name in zip(SHEETS, TABLE_NAMES)])
    digests = rows.groupBy(*key).agg(*[
        F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("table") == name, F.col("row")))),
                                        lambda row: F.lower(F.hex(row))), ","), 256).alias(name)
        for name in TABLE_NAMES])
    items = tables["Item_Master"].select(*key, "batch_no", F.col("Vendor").alias("vendor"), F.col("Part_Number").alias("sku"))
    times = exported.select("session_id", "batch_no", F.col("generated_at").alias("valid_from"))
    return items.join(times, ["session_id", "batch_no"]).join(digests, key).select(
        "vendor", "sku", *key, "batch_no", "valid_from", *TABLE_NAMES)


def catalog_history(versions: DataFrame) -> DataFrame:
    """Number the versions of each product; say when each held and which tables it changed."""
    product = Window.partitionBy("vendor", "sku").orderBy("valid_from", "session_id", "seq")
    rows = versions.select(
        "*", F.row_number().over(product).cast("long").alias("version"), F.lead("valid_from").over(product).alias("valid_to"),
        F.lag(F.struct(*TABLE_NAMES)).over(product).alias("before"))
    changed = F.array_compact(F.array(*[F.when(F.col(name) != F.col(f"before.{name}"), F.lit(name)) for name in TABLE_NAMES]))
    return rows.select("vendor", "sku", "version", "session_id", "seq", "batch_no", "valid_from", "valid_to",
                       F.when(F.col("before").isNotNull(), changed).alias("changed"))
