"""Declared schemas of the intake tables.

Every reader uses these schemas: nothing is inferred from the data, and a
source whose stored schema disagrees is refused (see ``tables.read_table``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
ARR = T.ArrayType(T.StringType())

# The ten product scalars of a form, in form order.
PRODUCT_SCALARS = [
    "vendor_name", "sku", "unspsc_code", "hazmat_flag", "product_status",
    "barcode_type", "barcode_number", "quantity_uom", "quantity_size", "vmrs_code",
]

# Child-table sections of a form and the suffixes of their aligned lists.
SECTIONS = {
    "desc": ["change_type", "code", "value", "sequence"],
    "ext": ["change_type", "code", "value"],
    "attr": ["change_type", "name", "value"],
    "int": ["change_type", "brand_label", "part_number"],
    "pack": ["change_type", "uom", "qty_each", "weight_uom", "weight", "dim_uom",
             "merch_length", "merch_width", "merch_height", "ship_length", "ship_width", "ship_height"],
    "asset": ["change_type", "media_type", "filename", "path"],
}

# Environmental-handling-fee regions: list-name code, sheet code, message label.
EHC_REGIONS = [
    ("abmbsk", "AB_MB_SK", "AB/MB/SK"),
    ("bc", "BC", "BC"),
    ("nl", "NL", "NL"),
    ("ns", "NS", "NS"),
    ("nbqc", "NB_QC", "NB/QC"),
    ("pei", "PEI", "PEI"),
    ("yk", "YK", "YK"),
]

# The 52 pricing-level lists, in form order.
LEVEL_FIELDS = (
    ["level_type", "level_price_change_type", "level_moq_uom", "level_moq_qty", "level_currency",
     "level_pricing_method", "level_tier_min_qty", "level_tier_max_qty",
     "level_net_list_price", "level_net_net_cost", "level_net_effective_date",
     "level_pl_list_price", "level_pl_jobber_price", "level_pl_net_cost", "level_pl_effective_date",
     "level_db_base_price", "level_db_discount_pct", "level_db_list_price_opt", "level_db_effective_date",
     "level_ehc_base_price", "level_ehc_canadian_blue", "level_ehc_qty_case", "level_ehc_upc_each",
     "level_ehc_upc_case", "level_ehc_moq"]
    + [f"level_ehc_{r}_{k}" for r, _, _ in EHC_REGIONS for k in ("each", "case")]
    + ["level_pr_promo_price", "level_pr_start_date", "level_pr_end_date",
       "level_qt_price", "level_qt_number", "level_qt_start_date", "level_qt_end_date",
       "level_td_price", "level_td_number", "level_td_start_date", "level_td_end_date",
       "level_core_list_price", "level_core_part_number"]
)

SECTION_FIELDS = [f"{p}_{s}" for p, sufs in SECTIONS.items() for s in sufs]
LIST_FIELDS = SECTION_FIELDS + LEVEL_FIELDS

PRODUCT_FORMS = T.StructType(
    [T.StructField("session_id", S), T.StructField("seq", L), T.StructField("ts", T.TimestampType()),
     T.StructField("action", S)]
    + [T.StructField(c, S) for c in PRODUCT_SCALARS]
    + [T.StructField(c, ARR) for c in LIST_FIELDS]
)

FEED_VENDORS = T.StructType([T.StructField("vendor", S), T.StructField("feed_type", S)])

UPLOAD_FILE = T.StructType([
    T.StructField("role", S), T.StructField("filename", S),
    T.StructField("source_path", S), T.StructField("size", L),
])

UPLOAD_REQUESTS = T.StructType([
    T.StructField("upload_id", L), T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("vendor_name", S), T.StructField("vendor_type", S),
    T.StructField("submission_type", S), T.StructField("assets_ready", T.BooleanType()),
    T.StructField("files", T.ArrayType(UPLOAD_FILE)),
])

BLOB_STORE = T.StructType([
    T.StructField("path", S), T.StructField("container", S),
    T.StructField("modified", T.TimestampType()), T.StructField("length", L),
    T.StructField("content", T.BinaryType()),
])

ASSET_OFFERS = T.StructType([
    T.StructField("request_id", L), T.StructField("pos", T.IntegerType()),
    T.StructField("uploaded_at", T.TimestampType()), T.StructField("channel", S),
    T.StructField("vendor", S), T.StructField("sku", S), T.StructField("filename", S),
    T.StructField("source_path", S), T.StructField("size", L), T.StructField("file_hash", S),
])

CLEANUP_REQUESTS = T.StructType([
    T.StructField("request_id", L), T.StructField("requested_at", T.TimestampType()),
    T.StructField("vendor", S), T.StructField("keep_blob_paths", ARR),
])

STAGED_FILES = T.StructType([T.StructField("source_path", S), T.StructField("content", T.BinaryType())])

TABLES = {
    "product_forms": PRODUCT_FORMS,
    "feed_vendors": FEED_VENDORS,
    "upload_requests": UPLOAD_REQUESTS,
    "blob_store": BLOB_STORE,
    "asset_offers": ASSET_OFFERS,
    "cleanup_requests": CLEANUP_REQUESTS,
    "landing_store": BLOB_STORE,
    "staged_files": STAGED_FILES,
}
