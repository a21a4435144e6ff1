"""Interchange groups: connected components of items and interchange references.

Items ``(Vendor, Part Number)`` link to references ``(Brand Label, Part
Number)``, and references link all items that share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators.components import connected_components
from supplyline.session import materialize


def interchange_groups(items: DataFrame, interchange: DataFrame) -> DataFrame:
    """One row per distinct item: ``vendor, sku, group_id, group_items, group_refs``."""
    nodes = items.select(F.col("Vendor").alias("vendor"), F.col("Part_Number").alias("sku")).distinct()
    nodes = materialize(nodes.withColumn("item", F.concat_ws("|", "vendor", "sku")), "items")
    edges = materialize(
        interchange.filter((F.col("Brand_Label") != "") & (F.col("Part_Number") != ""))
        .select(F.concat_ws("|", "Vendor", "SKU").alias("item"),
                F.to_json(F.struct("Brand_Label", "Part_Number")).alias("ref"))
        .distinct(), "interchange")
    # Items sort before references, so that the smallest node of a component is an item.
    found = connected_components(edges.select(F.concat(F.lit("0"), "item").alias("a"), F.concat(F.lit("1"), "ref").alias("b")))
    found = found.filter(F.col("node").startswith("0")).select(
        F.expr("substring(node, 2)").alias("item"), F.expr("substring(component, 2)").alias("found"))
    labels = materialize(nodes.select("item").join(found, "item", "left").select(
        "item", F.coalesce("found", "item").alias("label")), "groups")
    groups = labels.join(nodes, "item")
    items_per = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_items"))
    refs_per = (edges.join(labels, "item").select("label", "ref").distinct()
                .groupBy("label").agg(F.count(F.lit(1)).alias("group_refs")))
    return (groups.join(items_per, "label").join(refs_per, "label", "left")
            .select("vendor", "sku", F.col("label").alias("group_id"), "group_items",
                    F.coalesce("group_refs", F.lit(0)).cast("long").alias("group_refs")))
