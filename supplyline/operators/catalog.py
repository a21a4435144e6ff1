"""The eight catalog tables of admitted products.

An admitted add action becomes one item-master row, child rows for its
descriptions, extended information, attributes, interchange references,
packages and digital assets, and one pricing row per emitted pricing level.
Child sections align their lists by position up to the shortest list; a
position whose raw values are all empty is dropped (digital assets need a media
type and a file name).  Every output value is stripped text.  All of this is
narrow: each admitted row expands on its own executor, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.text import format_fixed4, is_numeric, parse_number, strip
from supplyline.functions.vocab import PRICING_METHOD_LABELS
from supplyline.operators.forms import emitted_methods, repeated_keys, single_rows, zip_to_shortest
from supplyline.operators.joins import broadcast_if_small
from supplyline.session import materialize
from supplyline.sources.schemas import EHC_REGIONS, LEVEL_FIELDS, PRODUCT_SCALARS

# Sheet headers of the item master, one per product scalar.
ITEM_MASTER_HEADERS = [
    "Vendor", "Part Number", "UNSPSC", "HazmatFlag", "Product Status", "Barcode Type",
    "Barcode Number", "Quantity UOM", "Quantity Size", "VMRS Code",
]

# Child sheets: sheet name -> (form lists, sheet headers after SKU).
CHILD_SHEETS = {
    "Descriptions": (
        ["desc_change_type", "desc_code", "desc_value", "desc_sequence"],
        ["Description Change Type", "Description Code", "Description Value", "Sequence"],
    ),
    "Extended_Info": (
        ["ext_change_type", "ext_code", "ext_value"],
        ["Extended Info Change Type", "Extended Info Code", "Extended Info Value"],
    ),
    "Attributes": (
        ["attr_change_type", "attr_name", "attr_value"],
        ["Attribute Change Type", "Attribute Name", "Attribute Value"],
    ),
    "Part_Interchange": (
        ["int_change_type", "int_brand_label", "int_part_number"],
        ["Part Interchange Change Type", "Brand Label", "Part Number"],
    ),
    "Packages": (
        ["pack_change_type", "pack_uom", "pack_qty_each", "pack_weight_uom", "pack_weight", "pack_dim_uom",
         "pack_merch_length", "pack_merch_width", "pack_merch_height",
         "pack_ship_length", "pack_ship_width", "pack_ship_height"],
        ["Package Change Type", "Package UOM", "Package Quantity of Eaches", "Weight UOM", "Weight",
         "Dimension UOM", "Merch Length", "Merch Width", "Merch Height",
         "Ship Length", "Ship Width", "Ship Height"],
    ),
    "Digital_Assets": (
        ["asset_change_type", "asset_media_type", "asset_filename", "asset_path"],
        ["Digital Change Type", "Media Type", "File Name", "File Path"],
    ),
}

# Headers of the Pricing sheet, in sheet order.
PRICING_HEADERS = (
    ["Vendor", "Part Number", "Pricing Method", "Currency", "MOQ Unit", "MOQ", "Pricing Change Type",
     "Pricing Type", "List Price", "Jobber Price", "Discount %", "Multiplier", "Pricing Amount"]
    + [f"EHC {code} {kind}" for _, code, _ in EHC_REGIONS for kind in ("Each", "Case")]
    + ["Tier Min Qty", "Tier Max Qty", "Effective Date", "Start Date", "End Date",
       "Core Part Number", "Core Cost", "Notes"]
)

SHEETS = ["Item_Master", "Descriptions", "Extended_Info", "Attributes", "Part_Interchange",
          "Packages", "Digital_Assets", "Pricing"]


def column_name(header: str) -> str:
    """Table column name of a sheet header: spaces as ``_``, ``%`` as ``Pct``."""
    return header.replace("%", "Pct").replace(" ", "_")


def sheet_headers(sheet: str) -> list[str]:
    if sheet == "Item_Master":
        return ITEM_MASTER_HEADERS
    if sheet == "Pricing":
        return PRICING_HEADERS
    return ["SKU"] + CHILD_SHEETS[sheet][1]


def sheet_columns(sheet: str) -> list[str]:
    return [column_name(h) for h in sheet_headers(sheet)]


KEY_COLUMNS = ["session_id", "seq", "batch_no"]


def form_columns(*sheets: str) -> list[str]:
    """Columns of the admitted form rows that these sheets are made of."""
    lists = {"Item_Master": PRODUCT_SCALARS, "Pricing": LEVEL_FIELDS} | {sheet: names for sheet, (names, _) in CHILD_SHEETS.items()}
    return [*KEY_COLUMNS, "Vendor", *([] if "Item_Master" in sheets else ["SKU"]), *[c for sheet in sheets for c in lists[sheet]]]


# ---------------------------------------------------------------- admitted rows

def admitted_forms(forms: DataFrame, detail: DataFrame) -> DataFrame:
    """Form rows of admitted actions, with ``batch_no``, ``Vendor`` and ``SKU``.

    One row per product, so that the tables need no comparison of their rows.
    The admitted keys are broadcast when their count is within the broadcast
    limit, so the wide form rows stay where they are; beyond it they move
    once, without being sorted.
    """
    return (
        single_rows(forms.filter(F.col("action") == "add"))
        .join(admitted_keys(detail), ["session_id", "seq"])
        .withColumn("Vendor", strip("vendor_name"))
        .withColumn("SKU", strip("sku"))
    )


def products(forms: DataFrame) -> DataFrame:
    """Form rows of all add actions, one per product, with ``Vendor`` and ``SKU`` and an empty ``batch_no``.

    The tables can be made of them and then reduced to admitted products with
    :func:`only_admitted`: the finished rows of a table are much smaller than
    form rows with their many lists, most of which are blank.
    """
    adds = forms.filter(F.col("action") == "add")
    return single_rows(adds, repeated_keys(adds)).withColumns(
        {"Vendor": strip("vendor_name"), "SKU": strip("sku"), "batch_no": F.lit(None).cast("long")})


def admitted_keys(detail: DataFrame) -> DataFrame:
    """``session_id, seq, batch_no`` of admitted actions, stored and ready for joins."""
    keys = detail.filter(F.col("outcome") == "admitted").select("session_id", "seq", "batch_no")
    return broadcast_if_small(materialize(keys, "admitted-keys"), unique=True)


def only_admitted(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of admitted products, with their ``batch_no``; ``rows`` were made of :func:`products`."""
    return rows.drop("batch_no").join(keys, ["session_id", "seq"]).select(*rows.columns)


def admitted_tables(forms: DataFrame, detail: DataFrame) -> dict[str, DataFrame]:
    """All eight catalog tables of the admitted products and their ``summary``."""
    found, keys = products(forms), admitted_keys(detail)
    return {name: only_admitted(rows, keys) for name, rows in (catalog_tables(found) | {"summary": batch_summary(found)}).items()}


# ---------------------------------------------------------------- tables

def item_master(admitted: DataFrame) -> DataFrame:
    """One row per admitted product: its ten stripped identifying fields."""
    return admitted.select(
        *KEY_COLUMNS,
        *[strip(c).alias(column_name(h)) for c, h in zip(PRODUCT_SCALARS, ITEM_MASTER_HEADERS)],
    )


def child_table(admitted: DataFrame, sheet: str) -> DataFrame:
    """Rows of one child sheet: ``session_id, seq, batch_no, Vendor, pos, SKU`` and its columns."""
    lists, headers = CHILD_SHEETS[sheet]
    names = [column_name(h) for h in headers]
    aligned = zip_to_shortest(lists)
    if sheet == "Digital_Assets":
        def keep(p: Column) -> Column:
            return (p["v1"] != "") & (p["v2"] != "")
    else:
        def keep(p: Column) -> Column:
            cond = F.lit(False)
            for k in range(len(lists)):
                cond = cond | (p[f"v{k}"] != "")
            return cond
    rows = admitted.select(*KEY_COLUMNS, "Vendor", "SKU", F.explode(F.filter(aligned, keep)).alias("_p"))
    return rows.select(
        *KEY_COLUMNS, "Vendor", F.col("_p.pos").cast("int").alias("pos"), "SKU",
        *[strip(F.col("_p")[f"v{k}"]).alias(n) for k, n in enumerate(names)],
    )


def descriptions(admitted: DataFrame) -> DataFrame:
    return child_table(admitted, "Descriptions")


def extended_info(admitted: DataFrame) -> DataFrame:
    return child_table(admitted, "Extended_Info")


def attributes(admitted: DataFrame) -> DataFrame:
    return child_table(admitted, "Attributes")


def part_interchange(admitted: DataFrame) -> DataFrame:
    return child_table(admitted, "Part_Interchange")


def packages(admitted: DataFrame) -> DataFrame:
    return child_table(admitted, "Packages")


def digital_assets(admitted: DataFrame) -> DataFrame:
    return child_table(admitted, "Digital_Assets")


def pricing_levels(admitted: DataFrame) -> DataFrame:
    """One row per emitted pricing level, with all 52 level fields stripped.

    Levels are the positions of ``level_type``; every other list is read at
    the same position (``""`` past its end).  The position is exploded first
    and each field is a plain array lookup, so the whole projection runs in
    generated code.
    """
    from supplyline.functions.text import raw_given
    from supplyline.operators.forms import EMIT_RAW_EXTRA, USED_RAW, USED_STRIPPED

    exploded = admitted.select(
        *KEY_COLUMNS, "Vendor", "SKU", *LEVEL_FIELDS,
        F.posexplode(F.coalesce(F.col("level_type"), F.array().cast("array<string>"))).alias("pos", "_t"))
    pos = F.col("pos")
    stripped = {f: strip(F.get(F.col(f), pos)) for f in LEVEL_FIELDS}
    emitted = F.lit(False)
    for k in USED_STRIPPED:
        emitted = emitted | (stripped[f"level_{k}"] != "")
    for k in USED_RAW + EMIT_RAW_EXTRA:
        emitted = emitted | raw_given(F.get(F.col(f"level_{k}"), pos))
    return exploded.filter(emitted).select(
        *KEY_COLUMNS, "Vendor", pos.cast("int").alias("pos"), "SKU",
        *[stripped[f].alias(f) for f in LEVEL_FIELDS],
    )


def method_label(method: Column) -> Column:
    """Sheet label of a method code; an unknown code (even ``""``) passes through."""
    labels = F.create_map(*[x for kv in PRICING_METHOD_LABELS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    return F.coalesce(F.try_element_at(labels, method), method)


def discount_amount(base: Column, discount: Column) -> Column:
    """Net price of a discount level: ``base * (1 - discount)`` with four decimals.

    A blank discount counts as 0; when either value is not a number the base
    text is returned unchanged.
    """
    b = parse_number(base)
    d = F.when(discount == "", F.lit(0.0)).otherwise(parse_number(discount))
    ok = is_numeric(base) & ((discount == "") | is_numeric(discount))
    return F.when(ok, format_fixed4(b * (F.lit(1.0) - d))).otherwise(base)


def _method_values(method: Column, lv) -> dict[str, Column]:
    """Method-specific sheet values: header -> expression (``""`` when not set)."""
    empty = F.lit("")

    def by_method(pairs: dict[str, Column]) -> Column:
        expr = empty
        for code, value in pairs.items():
            expr = F.when(method == code, value).otherwise(expr)
        return expr

    out = {
        "List Price": by_method({"net_cost": lv("level_net_list_price"), "price_levels": lv("level_pl_list_price"),
                                 "discount_based": lv("level_db_list_price_opt")}),
        "Jobber Price": by_method({"price_levels": lv("level_pl_jobber_price")}),
        "Discount %": by_method({"discount_based": lv("level_db_discount_pct")}),
        "Pricing Amount": by_method({
            "net_cost": lv("level_net_net_cost"),
            "price_levels": lv("level_pl_net_cost"),
            "discount_based": discount_amount(lv("level_db_base_price"), lv("level_db_discount_pct")),
            "ehc_based": lv("level_ehc_base_price"),
            "promo_pricing": lv("level_pr_promo_price"),
            "quote_pricing": lv("level_qt_price"),
            "tender_pricing": lv("level_td_price"),
        }),
        "Effective Date": by_method({"net_cost": lv("level_net_effective_date"),
                                     "price_levels": lv("level_pl_effective_date"),
                                     "discount_based": lv("level_db_effective_date")}),
        "Start Date": by_method({"promo_pricing": lv("level_pr_start_date"), "quote_pricing": lv("level_qt_start_date"),
                                 "tender_pricing": lv("level_td_start_date")}),
        "End Date": by_method({"promo_pricing": lv("level_pr_end_date"), "quote_pricing": lv("level_qt_end_date"),
                               "tender_pricing": lv("level_td_end_date")}),
        "Core Part Number": by_method({"core_pricing": lv("level_core_part_number")}),
        "Core Cost": by_method({"core_pricing": lv("level_core_list_price")}),
        "Notes": by_method({
            "ehc_based": F.lit("EHC fees provided by region."),
            "quote_pricing": F.when(lv("level_qt_number") != "",
                                    F.concat(F.lit("Quote #: "), lv("level_qt_number"))).otherwise(empty),
            "tender_pricing": F.when(lv("level_td_number") != "",
                                     F.concat(F.lit("Tender #: "), lv("level_td_number"))).otherwise(empty),
        }),
    }
    for code, sheet_code, _ in EHC_REGIONS:
        for kind in ("each", "case"):
            out[f"EHC {sheet_code} {kind.capitalize()}"] = by_method({"ehc_based": lv(f"level_ehc_{code}_{kind}")})
    return out


def pricing(levels: DataFrame) -> DataFrame:
    """The 35-column Pricing sheet row of every emitted level."""
    lv = F.col
    method = lv("level_pricing_method")
    values = {
        "Vendor": lv("Vendor"),
        "Part Number": lv("SKU"),
        "Pricing Method": method_label(method),
        "Currency": lv("level_currency"),
        "MOQ Unit": lv("level_moq_uom"),
        "MOQ": lv("level_moq_qty"),
        "Pricing Change Type": F.when(lv("level_price_change_type") == "", F.lit("A"))
        .otherwise(lv("level_price_change_type")),
        "Pricing Type": lv("level_type"),
        "Multiplier": F.lit(""),
        "Tier Min Qty": lv("level_tier_min_qty"),
        "Tier Max Qty": lv("level_tier_max_qty"),
    }
    values.update(_method_values(method, lv))
    return levels.select(
        "session_id", "seq", "batch_no", "pos",
        *[values[h].alias(column_name(h)) for h in PRICING_HEADERS],
    )


# Columns each per-method pricing job reports, besides the keys and Vendor / Part Number.
METHOD_JOB_COLUMNS = {
    "net_cost": ["Pricing_Method", "List_Price", "Pricing_Amount", "Effective_Date"],
    "price_levels": ["Pricing_Method", "List_Price", "Jobber_Price", "Pricing_Amount", "Effective_Date"],
    "discount_based": ["Pricing_Method", "List_Price", "Discount_Pct", "Pricing_Amount", "Effective_Date"],
    "ehc_based": ["Pricing_Method", "Pricing_Amount"]
    + [f"EHC_{code}_{kind}" for _, code, _ in EHC_REGIONS for kind in ("Each", "Case")] + ["Notes"],
    "promo_pricing": ["Pricing_Method", "Pricing_Amount", "Start_Date", "End_Date"],
    "quote_pricing": ["Pricing_Method", "Pricing_Amount", "Start_Date", "End_Date", "Notes"],
    "tender_pricing": ["Pricing_Method", "Pricing_Amount", "Start_Date", "End_Date", "Notes"],
    "core_pricing": ["Pricing_Method", "Core_Cost", "Core_Part_Number", "Pricing_Amount"],
}


def price_by_method(levels: DataFrame, method: str) -> DataFrame:
    """Pricing rows of the levels whose stripped method is exactly ``method``."""
    chosen = levels.filter(F.col("level_pricing_method") == method)
    return pricing(chosen).select(
        "session_id", "seq", "batch_no", "pos", "Vendor", "Part_Number", *METHOD_JOB_COLUMNS[method])


def batch_summary(admitted: DataFrame) -> DataFrame:
    """Pending-products summary per admitted product.

    ``pricing_method`` lists the distinct method labels of the product's
    emitted levels, sorted by code point and joined with ``", "``.  The set is
    built inside the row, so no shuffle is needed.
    """
    labels = F.transform(emitted_methods(), method_label)
    return admitted.select(
        "session_id", "seq", "batch_no",
        F.col("SKU").alias("sku"), F.col("Vendor").alias("vendor_name"),
        strip("product_status").alias("product_status"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ", ").alias("pricing_method"),
    )


def catalog_tables(admitted: DataFrame) -> dict[str, DataFrame]:
    """All eight catalog tables of the admitted rows, keyed by sheet name."""
    levels = pricing_levels(admitted)
    return {
        "Item_Master": item_master(admitted),
        "Descriptions": descriptions(admitted),
        "Extended_Info": extended_info(admitted),
        "Attributes": attributes(admitted),
        "Part_Interchange": part_interchange(admitted),
        "Packages": packages(admitted),
        "Digital_Assets": digital_assets(admitted),
        "Pricing": pricing(levels),
    }
