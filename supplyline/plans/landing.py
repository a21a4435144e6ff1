"""Feed-file landing: check, route, copy, then manifest, then marker.

The write order is the completion protocol: a manifest is written only after
all files it names are copied, and the completion marker last, only after the
request's files and manifest exist.  Each stage is its own Spark job whose
status table is checkpointed before the next stage reads it, so a retried
stage never repeats or skips an effect by recomputing an earlier one.
Targets are deterministic, so rerunning a request rewrites the same objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators import uploads as U
from supplyline.session import checkpoint_root, python_partitions
from supplyline.sources.objects import copy_objects, write_objects


def landing_plan(requests: DataFrame):
    """(verdicts, routes, manifests, markers) of the requests, all lazy."""
    checked = U.validate_uploads(requests)
    routes = U.route_uploads(requests, checked)
    manifests = U.manifest_plan(requests, checked, routes)
    markers = U.marker_plan(requests, checked, routes)
    return checked, routes, manifests, markers


def planned_paths(routes: DataFrame, manifests: DataFrame, markers: DataFrame) -> DataFrame:
    """``upload_id, container, path`` of every file, manifest and marker that the requests would write."""
    records = manifests.select("upload_id", "path").unionByName(markers.select("upload_id", "path"))
    return routes.filter(F.col("path").isNotNull()).select("upload_id", "container", "path").unionByName(
        records.select("upload_id", F.lit("bronze").alias("container"), "path"))


def colliding(paths: DataFrame) -> DataFrame:
    """``upload_id, collides``: whether another request plans one of the request's paths."""
    counts = paths.groupBy("container", "path").agg(F.countDistinct("upload_id").alias("_n"))
    return paths.join(counts, ["container", "path"]).groupBy("upload_id").agg(F.max(F.col("_n") > 1).alias("collides"))


def _in_order(plan: DataFrame, requests: DataFrame) -> DataFrame:
    """All writers of one path in one partition, the latest request last, so that its object stays."""
    n = python_partitions(requests.sparkSession)
    return (plan.join(requests.select("upload_id", "uploaded_at"), "upload_id").repartition(n, "container", "path")
            .sortWithinPartitions("container", "path", "uploaded_at", "upload_id"))


def _write_records(rows: DataFrame, payload, requests: DataFrame, target_root: str) -> DataFrame:
    plan = rows.select("upload_id", F.lit("bronze").alias("container"), "path", payload.alias("payload"))
    return write_objects(_in_order(plan, requests), target_root, carry=["upload_id"]).checkpoint()


def _land(requests: DataFrame, source_root: str, target_root: str) -> dict[str, DataFrame]:
    """Copy the files, then write manifests, then markers; returns the plans and what was written of each."""
    checkpoint_root(requests.sparkSession)
    checked, routes, manifests, markers = landing_plan(requests)
    routes = routes.checkpoint()
    routed = routes.filter(F.col("path").isNotNull())

    def copy(plan: DataFrame) -> DataFrame:
        done = copy_objects(_in_order(plan, requests), source_root, target_root, carry=["upload_id"]).checkpoint()
        return done.filter(F.col("status") == "copied").select("upload_id")

    # The product file goes first; a request ends with its first failure.
    pricing = F.col("role") == "pricing_file"
    copied = copy(routed.filter(~pricing))
    copied = copied.unionByName(copy(routed.filter(pricing).join(copied, "upload_id", "left_semi")))
    files = (routed.groupBy("upload_id").agg(F.count(F.lit(1)).alias("files"))
             .join(copied.groupBy("upload_id").agg(F.count(F.lit(1)).alias("copied")), "upload_id", "left"))
    whole = files.filter("files = copied").select("upload_id")

    manifest_rows = manifests.join(whole, "upload_id", "left_semi")
    written = _write_records(manifest_rows, U.manifest_payload(), requests, target_root)
    manifest_ids = written.filter(F.col("status") == "written").select("upload_id")
    reviews = checked.filter(F.col("kind") == "pricing_review").select("upload_id")
    ready = whole.join(manifest_ids.unionByName(reviews), "upload_id", "left_semi")
    marker_rows = markers.join(ready, "upload_id", "left_semi")
    written = _write_records(marker_rows, U.marker_payload(), requests, target_root)
    marker_ids = written.filter(F.col("status") == "written").select("upload_id")
    return {"checked": checked, "routes": routes, "files": files, "paths": planned_paths(routes, manifests, markers),
            "manifests": manifests.join(manifest_ids, "upload_id", "left_semi"),
            "markers": markers.join(marker_ids, "upload_id", "left_semi"),
            "manifest_ids": manifest_ids, "marker_ids": marker_ids}


def land_requests(requests: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Land the requests and report one row per request.

    Columns: ``upload_id, outcome, files, objects, collides``.  ``outcome`` is
    the rejection code, ``refused`` for an unsafe vendor name, ``incomplete``
    when a copy or the manifest failed (no marker is then written), else
    ``landed``.  ``objects`` counts files, manifests and markers written.
    """
    done = _land(requests, source_root, target_root)
    refused = done["routes"].groupBy("upload_id").agg(F.max("refused").alias("_refused"))
    report = (done["checked"].select("upload_id", "rejection").join(refused, "upload_id", "left")
              .join(done["files"], "upload_id", "left").join(colliding(done["paths"]), "upload_id", "left")
              .join(done["manifest_ids"].withColumn("_manifest", F.lit(1)), "upload_id", "left")
              .join(done["marker_ids"].withColumn("_marker", F.lit(1)), "upload_id", "left"))
    known = lambda name: F.coalesce(F.col(name), F.lit(0))
    outcome = (F.when(F.col("rejection").isNotNull(), F.col("rejection")).when(F.col("_refused"), "refused")
               .when(F.col("_marker") == 1, "landed").otherwise("incomplete"))
    return report.select(
        "upload_id", outcome.alias("outcome"), known("files").cast("int").alias("files"),
        (known("copied") + known("_manifest") + known("_marker")).cast("int").alias("objects"),
        F.coalesce("collides", F.lit(False)).alias("collides"))


def write_manifests(requests: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy the files of every accepted submission, then write its manifest; one row per manifest written."""
    return _land(requests, source_root, target_root)["manifests"]


def write_markers(requests: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Land every accepted request and write its marker last; one row per marker written."""
    return _land(requests, source_root, target_root)["markers"]


def land_vendor_files(requests: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Check, route, copy, write manifests and markers for every request; one report row each."""
    return land_requests(requests, source_root, target_root)


def land_files(requests: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Copy each routed, unrefused file to its target; one status row per file."""
    routes = U.route_uploads(requests)
    plan = routes.filter(F.col("path").isNotNull())
    status = copy_objects(plan, source_root, target_root, carry=["upload_id", "role", "source_path"])
    return status.select("upload_id", "role", "source_path", "container", "path", "status", "error")


def resume_landing(requests: DataFrame, store_listing: DataFrame, source_root: str, target_root: str) -> DataFrame:
    """Finish requests whose completion marker is missing from the store; leave the others.

    ``store_listing`` is the store as it is now (``container, path``).  A
    request whose marker is listed is complete and is not landed again; every
    other landable request is landed from the start (targets are
    deterministic, so files already copied are simply rewritten).  Returns
    ``upload_id, marker_path, action`` with action ``already_landed``,
    ``landed``, ``incomplete`` or the request's rejection.
    """
    checked, routes, _, markers = landing_plan(requests)
    listed = store_listing.filter(F.col("container") == "bronze").select(F.col("path").alias("marker_path"),
                                                                        F.lit(True).alias("_listed"))
    marker_paths = markers.select("upload_id", F.col("path").alias("marker_path")).join(listed, "marker_path", "left")
    # Of requests that share a marker path, the listed marker can only vouch for the latest, which wrote it last.
    newest = requests.join(marker_paths, "upload_id").groupBy("marker_path").agg(
        F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("_newest"))
    marker_paths = marker_paths.join(newest, "marker_path").withColumn(
        "_listed", F.when(F.col("upload_id") == F.col("_newest"), F.col("_listed"))).drop("_newest")
    pending = marker_paths.filter(F.col("_listed").isNull()).select("upload_id")
    done = marker_paths.filter(F.col("_listed")).select("upload_id", "marker_path",
                                                        F.lit("already_landed").alias("action"))
    to_land = requests.join(pending, "upload_id", "left_semi")
    landed = land_requests(to_land, source_root, target_root)
    landed = landed.join(marker_paths.select("upload_id", "marker_path"), "upload_id", "left").select(
        "upload_id", "marker_path", F.col("outcome").alias("action"))
    rejected = checked.filter(F.col("rejection").isNotNull()).select(
        "upload_id", F.lit(None).cast("string").alias("marker_path"), F.col("rejection").alias("action"))
    refused = (routes.filter(F.col("refused")).select("upload_id").distinct()
               .join(checked.filter(F.col("rejection").isNull()).select("upload_id"), "upload_id")
               .select("upload_id", F.lit(None).cast("string").alias("marker_path"), F.lit("refused").alias("action")))
    return done.unionByName(landed.join(done.select("upload_id"), "upload_id", "left_anti")
                            .filter(~F.col("action").isin(list(U.REJECTION_MESSAGES) + ["refused"]))) \
        .unionByName(rejected).unionByName(refused)
