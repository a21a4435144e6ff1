"""The object store as tables: listings, digests, manifests and markers.

The store is read through a listing table (``path, container, modified,
length, content``).  Paths follow a fixed layout: bronze
``raw/vendor=V/{product,pricing,unified,assets,logs}/...`` and
``raw/notifymarker/...``, silver ``approved/vendor=V/pricing/...``.  Vendor and
folder come from the path text itself, exactly as stored (no URL decoding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.text import strip
from supplyline.operators.joins import broadcast_if_small
from supplyline.session import python_partitions

VENDOR_PREFIX = r"^(?:raw|approved)/vendor="


def path_vendor(path: Column) -> Column:
    """Text between ``vendor=`` and the next ``/`` for vendor paths, else null."""
    rest = F.regexp_extract(path, VENDOR_PREFIX + r"(.*)$", 1)
    return F.when(path.rlike(VENDOR_PREFIX), F.substring_index(rest, "/", 1))


def path_folder(path: Column) -> Column:
    """The path segment after the vendor segment, else null."""
    after = F.regexp_extract(path, VENDOR_PREFIX + r"[^/]*/(.*)$", 1)
    return F.when(path.rlike(VENDOR_PREFIX + r"[^/]*/"), F.substring_index(after, "/", 1))


def asset_vendor(path: Column) -> Column:
    """Vendor of a stored asset (``raw/vendor=V/assets/...``), else null."""
    return F.when(path.rlike(r"^raw/vendor=[^/]*/assets/"), F.regexp_extract(path, r"^raw/vendor=([^/]*)/", 1))


def manifest_key(vendor: Column) -> Column:
    """Vendor key in manifest names: stripped, each space as ``_``."""
    return F.replace(strip(vendor), F.lit(" "), F.lit("_"))


def sha256_hex(content: Column) -> Column:
    """Lower-case hex SHA-256 of the full content (empty content included)."""
    return F.sha2(content, 256)


def scan_files(blobs: DataFrame, vendor: str | None = None) -> DataFrame:
    """Every stored file with container, vendor, folder, size and modification time."""
    out = blobs.select(
        "container", "path", path_vendor(F.col("path")).alias("vendor"),
        path_folder(F.col("path")).alias("folder"), F.col("length").alias("size"), "modified",
    )
    if vendor is not None:
        out = out.filter(F.col("vendor") == F.lit(vendor))
    return out


def fingerprint_files(blobs: DataFrame) -> DataFrame:
    """SHA-256 of every stored file's bytes, computed in full on the executors."""
    return blobs.select("container", "path", F.col("length").alias("size"),
                        sha256_hex(F.col("content")).alias("sha256"))


def json_object(blobs: DataFrame) -> Column:
    """The content of each file as a variant if it is exactly one JSON object in valid UTF-8, else null.

    A parser alone would accept text behind the object, so the content is read
    as the first of two elements of an array.  Of repeated keys the last counts.
    """
    blobs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.try_validate_utf8(F.col("content").cast("string"))
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))
    value = F.try_variant_get(both, "$[0]", "variant")
    alone = (F.try_variant_get(both, "$[1]", "string") == "end") & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(value).startswith("OBJECT"), value)


def _string_fields(value: Column, fields: dict[str, str]) -> dict[str, Column]:
    """``{output name: string field or null}`` of a variant object."""
    found = {name: F.try_variant_get(value, f"$['{key}']", "variant") for name, key in fields.items()}
    return {name: F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))
            for name, field in found.items()}


MANIFEST_FIELDS = {
    "vendor_field": "vendor", "timestamp": "timestamp", "azure_xml_blob": "azure_xml_blob",
    "azure_pricing_blob": "azure_pricing_blob", "azure_unified_blob": "azure_unified_blob",
    "azure_assets_blob": "azure_assets_blob", "assets_uploaded_via": "assets_uploaded_via",
    "assets_hash": "assets_hash",
}
MANIFEST_PATH = r"^raw/vendor=([^/]*)/logs/[^/]+\.json$"


def read_manifests(blobs: DataFrame) -> DataFrame:
    """Every manifest under a vendor's logs folder, with its fields.

    Unparsable content, or JSON that is not an object, gives ``valid`` false
    and null fields: that row is the quarantine record.
    """
    manifests = blobs.filter(F.col("path").startswith("raw/vendor=") & F.col("path").rlike(MANIFEST_PATH))
    manifests = manifests.withColumn("_json", json_object(blobs))
    fields = _string_fields(F.col("_json"), MANIFEST_FIELDS)
    return manifests.select(
        "path", F.regexp_extract("path", MANIFEST_PATH, 1).alias("vendor"), F.col("_json").isNotNull().alias("valid"),
        *[fields[n].alias(n) for n in MANIFEST_FIELDS],
    )


MARKER_PATH = r"^raw/notifymarker/[^/]+\.json$"
MARKER_STRING_FIELDS = ["submission_type", "vendor", "vendor_type", "uploaded_file", "raw_vendor_path",
                        "reviewed_pricing_path", "uploaded_at", "next_step", "action_required"]


def read_markers(blobs: DataFrame) -> DataFrame:
    """Every completion marker with its fields; unparsable markers have ``valid`` false."""
    markers = blobs.filter(F.col("path").startswith("raw/notifymarker/") & F.col("path").rlike(MARKER_PATH))
    markers = markers.withColumn("_json", json_object(blobs))
    fields = _string_fields(F.col("_json"), {k: k for k in MARKER_STRING_FIELDS})
    files = F.try_variant_get("_json", "$['uploaded_files']", "variant")
    uploaded_files = F.when(F.schema_of_variant(files).isin("ARRAY<STRING>", "ARRAY<VOID>"),
                            F.try_variant_get(files, "$", "array<string>"))
    return markers.select(
        "path", F.col("_json").isNotNull().alias("valid"),
        *[fields[k].alias(k) for k in ["submission_type", "vendor", "vendor_type"]],
        uploaded_files.alias("uploaded_files"),
        *[fields[k].alias(k) for k in MARKER_STRING_FIELDS[3:]],
    )


def latest_manifest(blobs: DataFrame) -> DataFrame:
    """Per vendor with anything under its logs folder, the greatest path and its asset hash."""
    logs = blobs.filter(F.col("path").startswith("raw/vendor=") & F.col("path").rlike(r"^raw/vendor=[^/]*/logs/")).select(
        F.regexp_extract("path", r"^raw/vendor=([^/]*)/", 1).alias("vendor"), "path")
    latest = logs.groupBy("vendor").agg(F.max("path").alias("path"))
    parsed = read_manifests(blobs.join(broadcast_if_small(latest.select("path")), "path", "left_semi"))
    return latest.join(parsed.select("path", "assets_hash", F.col("azure_assets_blob").alias("assets_blob")),
                       "path", "left").select("vendor", "path", "assets_hash", "assets_blob")


def _assets(blobs: DataFrame) -> DataFrame:
    return blobs.select("*", asset_vendor(F.col("path")).alias("vendor")).filter(F.col("vendor").isNotNull())


def retain_latest(blobs: DataFrame) -> DataFrame:
    """Assets other than each vendor's greatest path, selected for deletion.

    The per-vendor maximum is a partial aggregate; the comparison joins it back
    to the assets (a broadcast of one row per vendor when that is small).
    """
    assets = _assets(blobs).select("container", "vendor", "path")
    keep = assets.groupBy("vendor").agg(F.max("path").alias("_keep"))
    return (assets.join(broadcast_if_small(keep), "vendor")
            .filter(F.col("path") != F.col("_keep")).select("container", "vendor", "path"))


def retain_listed(requests: DataFrame, blobs: DataFrame) -> DataFrame:
    """For each clean-up request, the vendor's assets that are not on its keep list.

    A path belongs to the vendor whose name stands before ``/assets/``, which
    makes an equi-join on the exact name.  As names may hold slashes, a path
    with several folders of that name is looked up under each.  A few vendors
    can own most assets and post most requests, so the assets are dealt out
    by path and meet the requests, with their keep lists, where they are.
    """
    folders = F.split(F.expr("substr(path, length('raw/vendor=') + 1)"), "/")
    owners = F.transform(F.col("folders"), lambda name, at: F.when(
        (name == "assets") & (at < F.size("folders") - 1), F.array_join(F.slice("folders", F.lit(1), at), "/")))
    assets = (blobs.filter(F.col("path").startswith("raw/vendor=") & F.col("path").contains("/assets/"))
              .select("container", "path", folders.alias("folders"))
              .select("container", "path", F.explode(owners).alias("vendor")))
    assets = assets.filter("vendor <> ''").repartition(python_partitions(blobs.sparkSession), "path")
    kept = F.coalesce(F.array_contains("keep_blob_paths", F.col("path")), F.lit(False))
    return assets.join(broadcast_if_small(requests.select("request_id", "vendor", "keep_blob_paths")), "vendor").filter(~kept).select(
        "request_id", "container", "vendor", "path")


FEED_PATHS = [
    # (kind, container, pattern capturing vendor and stamp)
    ("submission", "bronze", r"^raw/vendor=([^/]*)/product/([^/]*)_product\.xml$"),
    ("submission", "bronze", r"^raw/vendor=([^/]*)/pricing/([^/]*)_pricing\.xlsx$"),
    ("submission", "bronze", r"^raw/vendor=([^/]*)/unified/([^/]*)_unified\.xlsx$"),
    ("review", "silver", r"^approved/vendor=([^/]*)/pricing/([^/]*)_pricing\.xlsx$"),
]


def incomplete_landings(blobs: DataFrame) -> DataFrame:
    """Landed feed files whose submission lacks its manifest or completion marker."""
    kind = F.lit(None).cast("string")
    vendor = F.lit(None).cast("string")
    ts = F.lit(None).cast("string")
    for k, container, pattern in reversed(FEED_PATHS):
        hit = (F.col("container") == container) & F.col("path").rlike(pattern)
        kind = F.when(hit, F.lit(k)).otherwise(kind)
        vendor = F.when(hit, F.regexp_extract("path", pattern, 1)).otherwise(vendor)
        ts = F.when(hit, F.regexp_extract("path", pattern, 2)).otherwise(ts)
    landings = (
        blobs.select(kind.alias("kind"), vendor.alias("vendor"), ts.alias("ts"))
        .filter(F.col("kind").isNotNull())
        .groupBy("kind", "vendor", "ts").agg(F.count(F.lit(1)).cast("int").alias("files"))
        .withColumn("_marker", F.concat(F.lit("raw/notifymarker/"), F.col("vendor"), F.lit("_"), F.col("ts"),
                                        F.lit(".json")))
        .withColumn("_manifest", F.when(
            F.col("kind") == "submission",
            F.concat(F.lit("raw/vendor="), F.col("vendor"), F.lit("/logs/manifest-"), manifest_key(F.col("vendor")),
                     F.lit("-"), F.col("ts"), F.lit(".json"))))
    )
    paths = blobs.select(F.col("path").alias("_p")).distinct()
    markers = paths.select(F.col("_p").alias("_marker"), F.lit(True).alias("has_marker"))
    manifests = paths.select(F.col("_p").alias("_manifest"), F.lit(True).alias("_has_manifest"))
    out = (landings.join(markers, "_marker", "left").join(manifests, "_manifest", "left")
           .select("kind", "vendor", "ts", "files",
                   F.when(F.col("kind") == "submission", F.coalesce("_has_manifest", F.lit(False))).alias("has_manifest"),
                   F.coalesce("has_marker", F.lit(False)).alias("has_marker")))
    return out.filter(~F.col("has_marker") | (F.col("has_manifest") == F.lit(False)))


def storage_by_vendor_folder(blobs: DataFrame) -> DataFrame:
    """Files, bytes, distinct contents and age range per container, vendor and folder."""
    return (
        blobs.select("container", path_vendor(F.col("path")).alias("vendor"),
                     path_folder(F.col("path")).alias("folder"), "length", "modified",
                     sha256_hex(F.col("content")).alias("_sha"))
        .groupBy("container", "vendor", "folder")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
             F.countDistinct("_sha").alias("distinct_contents"),
             F.min("modified").alias("oldest"), F.max("modified").alias("newest"))
    )


def duplicate_asset_content(blobs: DataFrame) -> DataFrame:
    """Groups of a vendor's assets with identical bytes (two or more copies)."""
    assets = _assets(blobs).select("vendor", "path", "length", sha256_hex(F.col("content")).alias("sha256"))
    return (
        assets.groupBy("vendor", "sha256")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("length").alias("_len"), F.max("path").alias("keep_path"),
             F.sort_array(F.collect_list("path")).alias("paths"))
        .filter(F.col("copies") >= 2)
        .select("vendor", "sha256", "copies", ((F.col("copies") - 1) * F.col("_len")).alias("bytes_reclaimable"),
                "keep_path", "paths")
    )


def approx_distinct_contents(blobs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per vendor: asset count and a HyperLogLog estimate of distinct contents."""
    assets = _assets(blobs).select("vendor", sha256_hex(F.col("content")).alias("_sha"))
    return assets.groupBy("vendor").agg(
        F.count(F.lit(1)).alias("assets"),
        F.approx_count_distinct("_sha", rsd).cast("long").alias("distinct_estimate"))


APPROVED_PATH = r"^approved/vendor=([^/]*)/pricing/([^/]*)_pricing\.xlsx$"


def latest_approved_pricing(blobs: DataFrame) -> DataFrame:
    """Per vendor, the approved pricing file with the greatest path, and its digest."""
    approved = blobs.filter((F.col("container") == "silver") & F.col("path").rlike(APPROVED_PATH)).select(
        F.regexp_extract("path", APPROVED_PATH, 1).alias("vendor"), "path")
    latest = approved.groupBy("vendor").agg(F.max("path").alias("path"), F.count(F.lit(1)).alias("files"))
    content = blobs.filter(F.col("container") == "silver").select("path", "length", "content")
    return latest.join(content, "path").select(
        "vendor", "path", F.regexp_extract("path", APPROVED_PATH, 2).alias("ts"), "files",
        F.col("length").alias("size"), sha256_hex(F.col("content")).alias("sha256"))


# ---------------------------------------------------------------- reference SQL (DuckDB), used by the tests

SCAN_FILES_SQL = """
SELECT container, path,
       CASE WHEN regexp_matches(path, '^(raw|approved)/vendor=')
            THEN split_part(regexp_extract(path, '^(?:raw|approved)/vendor=(.*)$', 1), '/', 1) END AS vendor,
       CASE WHEN regexp_matches(path, '^(raw|approved)/vendor=[^/]*/')
            THEN split_part(regexp_extract(path, '^(?:raw|approved)/vendor=[^/]*/(.*)$', 1), '/', 1) END AS folder,
       length AS size, modified
FROM blob_store
"""

FINGERPRINT_FILES_SQL = """
SELECT container, path, length AS size, sha256(content) AS sha256 FROM blob_store
"""

RETAIN_LATEST_SQL = """
WITH a AS (
  SELECT container, regexp_extract(path, '^raw/vendor=([^/]*)/', 1) AS vendor, path
  FROM blob_store WHERE regexp_matches(path, '^raw/vendor=[^/]*/assets/')
)
SELECT container, vendor, path FROM a
WHERE path <> (SELECT max(b.path) FROM a b WHERE b.vendor = a.vendor)
"""

RETAIN_LISTED_SQL = """
SELECT r.request_id, b.container, r.vendor, b.path
FROM cleanup_requests r JOIN blob_store b
  ON starts_with(b.path, 'raw/vendor=' || r.vendor || '/assets/')
WHERE r.vendor IS NOT NULL AND r.vendor <> ''
  AND NOT coalesce(list_contains(r.keep_blob_paths, b.path), false)
"""

STORAGE_BY_VENDOR_FOLDER_SQL = """
WITH s AS (
  SELECT container,
         CASE WHEN regexp_matches(path, '^(raw|approved)/vendor=')
              THEN split_part(regexp_extract(path, '^(?:raw|approved)/vendor=(.*)$', 1), '/', 1) END AS vendor,
         CASE WHEN regexp_matches(path, '^(raw|approved)/vendor=[^/]*/')
              THEN split_part(regexp_extract(path, '^(?:raw|approved)/vendor=[^/]*/(.*)$', 1), '/', 1) END AS folder,
         length, modified, sha256(content) AS sha
  FROM blob_store
)
SELECT container, vendor, folder, count(*) AS files, sum(length) AS bytes,
       count(DISTINCT sha) AS distinct_contents, min(modified) AS oldest, max(modified) AS newest
FROM s GROUP BY ALL
"""

DUPLICATE_ASSET_CONTENT_SQL = """
WITH a AS (
  SELECT regexp_extract(path, '^raw/vendor=([^/]*)/', 1) AS vendor, path, length, sha256(content) AS sha256
  FROM blob_store WHERE regexp_matches(path, '^raw/vendor=[^/]*/assets/')
)
SELECT vendor, sha256, count(*) AS copies, (count(*) - 1) * max(length) AS bytes_reclaimable,
       max(path) AS keep_path, list_sort(list(path)) AS paths
FROM a GROUP BY vendor, sha256 HAVING count(*) >= 2
"""

LATEST_APPROVED_PRICING_SQL = """
WITH a AS (
  SELECT regexp_extract(path, '^approved/vendor=([^/]*)/pricing/', 1) AS vendor, path, length, content
  FROM blob_store
  WHERE container = 'silver' AND regexp_matches(path, '^approved/vendor=[^/]*/pricing/[^/]*_pricing\\.xlsx$')
), l AS (SELECT vendor, max(path) AS path, count(*) AS files FROM a GROUP BY vendor)
SELECT l.vendor, l.path, regexp_extract(l.path, '/pricing/([^/]*)_pricing\\.xlsx$', 1) AS ts, l.files,
       a.length AS size, sha256(a.content) AS sha256
FROM l JOIN a ON a.path = l.path
"""
