"""Feed-file upload requests: checks, vendor roster, routing and collisions.

A request carries a vendor, a vendor type, a submission type and a list of
files with roles.  Pricing reviews land one approved pricing file in silver;
vendor submissions land an XML product file and an XLSX pricing file
(``opticat`` vendors) or one unified XLSX file (``non-opticat`` vendors) in
bronze.  Every check here is a per-row expression; only the roster lookup and
the collision count need a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.text import strip
from supplyline.operators.joins import broadcast_if_small

REJECTION_MESSAGES = {
    "review_incomplete": "Vendor and pricing file are required.",
    "assets_pending": "Please upload assets successfully before submitting.",
    "feed_pair_missing": "XML and Pricing XLSX are required for OptiCat vendors.",
    "unified_missing": "A unified XLSX file is required for Non-OptiCat vendors.",
    "unknown_type": "Unknown vendor type.",
}

# Routes: role -> (request kind or vendor type, container, folder template, file suffix).
ROUTES = [
    ("approved_pricing_file", "pricing_review", "silver", "approved/vendor={V}/pricing/", "_pricing.xlsx"),
    ("product_file", "opticat", "bronze", "raw/vendor={V}/product/", "_product.xml"),
    ("pricing_file", "opticat", "bronze", "raw/vendor={V}/pricing/", "_pricing.xlsx"),
    ("non_opticat_file", "non-opticat", "bronze", "raw/vendor={V}/unified/", "_unified.xlsx"),
]


def first_file(role: str) -> Column:
    """The first entry of ``files`` with this role and a non-empty file name, else null."""
    files = F.coalesce(F.col("files"), F.array().cast("array<struct<role:string,filename:string,"
                                                       "source_path:string,size:bigint>>"))
    matching = F.filter(files, lambda f: (f["role"] == role) & F.coalesce(f["filename"] != "", F.lit(False)))
    return F.get(matching, 0)


def has_file(role: str) -> Column:
    return first_file(role).isNotNull()


def stamp(ts: Column) -> Column:
    """Upload stamp used in storage names: UTC ``yyyy-MM-dd_HH-mm-ss``."""
    return F.date_format(ts, "yyyy-MM-dd_HH-mm-ss")


def iso_stamp(ts: Column) -> Column:
    """UTC ISO-8601 text with six fraction digits and ``Z``."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def validate_uploads(requests: DataFrame) -> DataFrame:
    """Accept or reject each request with the first failing reason."""
    st, vt = F.col("submission_type"), F.col("vendor_type")
    review = F.coalesce(st == "pricing_review", F.lit(False))
    vendor_missing = F.col("vendor_name").isNull() | (F.col("vendor_name") == "")
    rejection = (
        F.when(review & (vendor_missing | ~has_file("approved_pricing_file")), F.lit("review_incomplete"))
        .when(review, F.lit(None))
        .when(F.col("assets_ready") == F.lit(False), F.lit("assets_pending"))
        .when(vt == "opticat", F.when(~(has_file("product_file") & has_file("pricing_file")),
                                      F.lit("feed_pair_missing")))
        .when(vt == "non-opticat", F.when(~has_file("non_opticat_file"), F.lit("unified_missing")))
        .otherwise(F.lit("unknown_type"))
    )
    messages = F.create_map(*[x for k, v in REJECTION_MESSAGES.items() for x in (F.lit(k), F.lit(v))])
    return requests.select(
        "upload_id",
        F.when(review, F.lit("pricing_review")).otherwise(F.lit("vendor_submission")).alias("kind"),
        rejection.alias("rejection"),
    ).withColumn("message", F.try_element_at(messages, F.col("rejection")))


def classify_vendors(requests: DataFrame, vendors: DataFrame) -> DataFrame:
    """Each request's feed type from the roster (exact name match) and whether its type agrees."""
    roster = broadcast_if_small(vendors.select(F.col("vendor").alias("_v"), F.col("feed_type")))
    joined = requests.join(roster, requests["vendor_name"] == roster["_v"], "left")
    return joined.select(
        "upload_id", "vendor_name", "feed_type", F.col("feed_type").isNotNull().alias("known"),
        F.coalesce(F.col("feed_type").isNotNull() & (F.col("vendor_type") == F.col("feed_type")),
                   F.lit(False)).alias("type_matches"),
    )


def screen_files(requests: DataFrame) -> DataFrame:
    """Every file entry with its lower-cased last extension and whether it is xml or xlsx."""
    entries = requests.select("upload_id", F.posexplode("files").alias("pos", "_f"))
    name = F.coalesce(F.col("_f.filename"), F.lit(""))
    has_dot = name.contains(".")
    ext = F.when(has_dot, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return entries.select(
        "upload_id", F.col("pos").cast("int").alias("pos"), F.col("_f.role").alias("role"), name.alias("filename"),
        ext.alias("extension"), (has_dot & ext.isin("xml", "xlsx")).alias("allowed"),
    )


def vendor_refused(vendor: Column) -> Column:
    """Vendor names that must not become a storage folder."""
    v = F.coalesce(vendor, F.lit(""))
    return (strip(v) == "") | v.contains("/") | v.contains("\\") | v.contains("..")


def route_uploads(requests: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Storage target of every routed file of each accepted request, with collisions.

    Columns: ``upload_id, role, filename, source_path, container, path,
    refused, collides``.  Refused vendor names keep their row with a null path.
    """
    verdict = checked if checked is not None else validate_uploads(requests)
    accepted = requests.join(verdict.filter(F.col("rejection").isNull()).select("upload_id", "kind"), "upload_id")
    ts = stamp(F.col("uploaded_at"))
    per_route = []
    for role, selector, container, folder, suffix in ROUTES:
        if selector == "pricing_review":
            applies = F.col("kind") == "pricing_review"
        else:
            applies = (F.col("kind") == "vendor_submission") & (F.col("vendor_type") == selector)
        f = first_file(role)
        target = F.concat(F.lit(folder.split("{V}")[0]), F.col("vendor_name"), F.lit(folder.split("{V}")[1]),
                          ts, F.lit(suffix))
        per_route.append(F.when(applies & f.isNotNull(), F.struct(
            F.lit(role).alias("role"), f["filename"].alias("filename"), f["source_path"].alias("source_path"),
            F.lit(container).alias("container"), target.alias("target"))))
    routed = accepted.select(
        "upload_id", "vendor_name", F.explode(F.array_compact(F.array(*per_route))).alias("_r"))
    refused = vendor_refused(F.col("vendor_name"))
    rows = routed.select(
        "upload_id", F.col("_r.role").alias("role"), F.col("_r.filename").alias("filename"),
        F.col("_r.source_path").alias("source_path"), F.col("_r.container").alias("container"),
        F.when(~refused, F.col("_r.target")).alias("path"), refused.alias("refused"),
    )
    counts = (rows.filter(F.col("path").isNotNull()).groupBy("container", "path")
              .agg(F.count(F.lit(1)).alias("_n")))
    return rows.join(counts, ["container", "path"], "left").select(
        "upload_id", "role", "filename", "source_path", "container", "path", "refused",
        F.coalesce(F.col("_n") > 1, F.lit(False)).alias("collides"),
    )


def path_collisions(routes: DataFrame) -> DataFrame:
    """Targets written by two or more routed files, with the requests involved."""
    return (
        routes.filter(F.col("path").isNotNull())
        .groupBy("container", "path")
        .agg(F.count(F.lit(1)).alias("_n"), F.countDistinct("upload_id").alias("uploads"),
             F.sort_array(F.collect_set("upload_id")).alias("upload_ids"))
        .filter(F.col("_n") >= 2)
        .select("container", "path", "uploads", "upload_ids")
    )


def landable_requests(requests: DataFrame, checked: DataFrame, routes: DataFrame) -> DataFrame:
    """Accepted requests none of whose routed files is refused."""
    refused = routes.groupBy("upload_id").agg(F.max(F.col("refused").cast("int")).alias("_refused"))
    accepted = requests.join(checked.filter(F.col("rejection").isNull()).select("upload_id", "kind"), "upload_id")
    return (accepted.join(refused, "upload_id", "left")
            .filter(F.coalesce(F.col("_refused"), F.lit(0)) == 0).drop("_refused"))


def manifest_plan(requests: DataFrame, checked: DataFrame, routes: DataFrame) -> DataFrame:
    """One manifest per landable vendor submission, with its path and fields."""
    from supplyline.sources.store import manifest_key

    subs = landable_requests(requests, checked, routes).filter(F.col("kind") == "vendor_submission")
    landed = routes.filter(F.col("path").isNotNull()).groupBy("upload_id").agg(
        *[F.max(F.when(F.col("role") == r, F.concat(F.lit("bronze/"), F.col("path")))).alias(a)
          for r, a in [("product_file", "azure_xml_blob"), ("pricing_file", "azure_pricing_blob"),
                       ("non_opticat_file", "azure_unified_blob")]])
    ts = stamp(F.col("uploaded_at"))
    return subs.join(landed, "upload_id", "left").select(
        "upload_id",
        F.concat(F.lit("raw/vendor="), F.col("vendor_name"), F.lit("/logs/manifest-"),
                 manifest_key(F.col("vendor_name")), F.lit("-"), ts, F.lit(".json")).alias("path"),
        F.col("vendor_name").alias("vendor"), ts.alias("timestamp"),
        "azure_xml_blob", "azure_pricing_blob", "azure_unified_blob",
        F.lit("browser_sas").alias("assets_uploaded_via"),
    )


def manifest_payload() -> Column:
    """JSON text of a manifest row: the fields of its shape, in writing order."""
    opticat = F.col("azure_xml_blob").isNotNull()
    return F.when(opticat, F.to_json(F.struct("vendor", "timestamp", "azure_xml_blob", "azure_pricing_blob",
                                              "assets_uploaded_via"))).otherwise(
        F.to_json(F.struct("vendor", "timestamp", "azure_unified_blob", "assets_uploaded_via")))


def marker_plan(requests: DataFrame, checked: DataFrame, routes: DataFrame) -> DataFrame:
    """One completion marker per landable request, with its path and fields."""
    landable = landable_requests(requests, checked, routes)
    ts = stamp(F.col("uploaded_at"))
    review = F.col("kind") == "pricing_review"
    opticat = F.col("vendor_type") == "opticat"
    v = F.col("vendor_name")
    submitted = F.when(opticat, F.array(first_file("product_file")["filename"], first_file("pricing_file")["filename"])) \
        .otherwise(F.array(first_file("non_opticat_file")["filename"]))
    return landable.select(
        "upload_id",
        F.concat(F.lit("raw/notifymarker/"), v, F.lit("_"), ts, F.lit(".json")).alias("path"),
        F.col("kind").alias("submission_type"), v.alias("vendor"),
        F.when(~review, F.col("vendor_type")).alias("vendor_type"),
        F.when(~review, submitted).alias("uploaded_files"),
        F.when(review, first_file("approved_pricing_file")["filename"]).alias("uploaded_file"),
        F.when(~review, F.concat(F.lit("raw/vendor="), v)).alias("raw_vendor_path"),
        F.when(review, F.concat(F.lit("silver/approved/vendor="), v, F.lit("/pricing"))).alias("reviewed_pricing_path"),
        iso_stamp(F.col("uploaded_at")).alias("uploaded_at"),
        F.when(~review, F.lit("Data team to run vendor ingestion pipeline")).alias("next_step"),
        F.when(review, F.lit("Run pricing pipeline")).alias("action_required"),
    )


def marker_payload() -> Column:
    """JSON text of a marker row, with only the fields of its shape."""
    review = F.col("submission_type") == "pricing_review"
    return F.when(review, F.to_json(F.struct("submission_type", "vendor", "uploaded_file", "reviewed_pricing_path",
                                             "uploaded_at", "action_required"))).otherwise(
        F.to_json(F.struct("submission_type", "vendor", "vendor_type", "uploaded_files", "raw_vendor_path",
                           "uploaded_at", "next_step")))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

VALIDATE_UPLOADS_SQL = """
WITH f AS (
  SELECT upload_id, submission_type, vendor_name, vendor_type, assets_ready,
         len(list_filter(coalesce(files, []), lambda x: x.role = 'approved_pricing_file' AND coalesce(x.filename, '') <> '')) > 0 AS has_review,
         len(list_filter(coalesce(files, []), lambda x: x.role = 'product_file' AND coalesce(x.filename, '') <> '')) > 0 AS has_product,
         len(list_filter(coalesce(files, []), lambda x: x.role = 'pricing_file' AND coalesce(x.filename, '') <> '')) > 0 AS has_pricing,
         len(list_filter(coalesce(files, []), lambda x: x.role = 'non_opticat_file' AND coalesce(x.filename, '') <> '')) > 0 AS has_unified
  FROM upload_requests
), r AS (
  SELECT upload_id,
         CASE WHEN submission_type = 'pricing_review' THEN 'pricing_review' ELSE 'vendor_submission' END AS kind,
         CASE
           WHEN submission_type = 'pricing_review' THEN
             CASE WHEN vendor_name IS NULL OR vendor_name = '' OR NOT has_review THEN 'review_incomplete' END
           WHEN assets_ready = false THEN 'assets_pending'
           WHEN vendor_type = 'opticat' THEN CASE WHEN NOT (has_product AND has_pricing) THEN 'feed_pair_missing' END
           WHEN vendor_type = 'non-opticat' THEN CASE WHEN NOT has_unified THEN 'unified_missing' END
           ELSE 'unknown_type'
         END AS rejection
  FROM f
)
SELECT upload_id, kind, rejection,
       CASE rejection
         WHEN 'review_incomplete' THEN 'Vendor and pricing file are required.'
         WHEN 'assets_pending' THEN 'Please upload assets successfully before submitting.'
         WHEN 'feed_pair_missing' THEN 'XML and Pricing XLSX are required for OptiCat vendors.'
         WHEN 'unified_missing' THEN 'A unified XLSX file is required for Non-OptiCat vendors.'
         WHEN 'unknown_type' THEN 'Unknown vendor type.'
       END AS message
FROM r
"""

CLASSIFY_VENDORS_SQL = """
SELECT u.upload_id, u.vendor_name, v.feed_type, v.feed_type IS NOT NULL AS known,
       coalesce(v.feed_type IS NOT NULL AND u.vendor_type = v.feed_type, false) AS type_matches
FROM upload_requests u LEFT JOIN feed_vendors v ON u.vendor_name = v.vendor
"""

SCREEN_FILES_SQL = """
WITH e AS (
  SELECT upload_id, unnest(generate_series(0, len(files) - 1)) AS pos, files
  FROM upload_requests WHERE files IS NOT NULL AND len(files) > 0
), f AS (
  SELECT upload_id, pos::INTEGER AS pos, files[pos + 1].role AS role, coalesce(files[pos + 1].filename, '') AS filename
  FROM e
)
SELECT upload_id, pos, role, filename,
       CASE WHEN contains(filename, '.') THEN lower(regexp_extract(filename, '\\.([^.]*)$', 1)) ELSE '' END AS extension,
       contains(filename, '.') AND lower(regexp_extract(filename, '\\.([^.]*)$', 1)) IN ('xml', 'xlsx') AS allowed
FROM f
"""
