"""Compare what upload requests should have left in the object store with what is there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators.uploads import manifest_payload, marker_payload
from supplyline.session import materialize
from supplyline.sources.store import json_object, sha256_hex

PLACE = ["container", "path"]


def expected_objects(requests: DataFrame, routes: DataFrame, manifests: DataFrame, markers: DataFrame) -> DataFrame:
    """``container, path, upload_id, object, source_path, payload`` of every planned object.

    Of requests that plan the same object the latest one owns it.  A marker's
    ``payload`` leaves out ``uploaded_at``.
    """
    none = F.lit(None).cast("string")
    bronze = F.lit("bronze").alias("container")
    files = routes.filter(F.col("path").isNotNull()).select(*PLACE, "upload_id", F.col("role").alias("object"), "source_path", none.alias("payload"))
    records = [rows.select(bronze, "path", "upload_id", F.lit(name).alias("object"), none.alias("source_path"), payload.alias("payload"))
               for rows, name, payload in ((manifests, "manifest", manifest_payload()),
                                           (markers.withColumn("uploaded_at", none), "marker", marker_payload()))]
    planned = files.unionByName(records[0]).unionByName(records[1]).join(requests.select("upload_id", "uploaded_at"), "upload_id")
    owner = F.max_by(F.struct("upload_id", "object", "source_path", "payload"), F.struct("uploaded_at", "upload_id"))
    return planned.groupBy(*PLACE).agg(owner.alias("owner")).select(*PLACE, "owner.*")


def reconcile_landings(expected: DataFrame, staged: DataFrame, store: DataFrame) -> DataFrame:
    """State of every object that is expected or stored: ``container, path, upload_id, object, state, land_again``.

    Files are compared with their staged source by SHA-256.  Manifests and
    markers are compared field by field; a marker may hold any text in
    ``uploaded_at``.  ``land_again`` marks all objects of a request that lost one.
    """
    # Only manifests and markers are parsed; a parsed object prints its fields in one fixed order.
    record = F.col("path").startswith("raw/notifymarker/") | F.col("path").contains("/logs/")
    stored = store.withColumn("json", F.when(record, json_object(store)))
    posted = F.try_variant_get("json", "$['uploaded_at']", "variant")
    stored = stored.select(*PLACE, F.lit(True).alias("stored"), sha256_hex(F.col("content")).alias("sha256"), F.to_json("json").alias("json"),
                           F.when(F.schema_of_variant(posted) == "STRING", F.to_json(posted)).alias("posted"))
    sources = staged.select("source_path", sha256_hex(F.col("content")).alias("source_sha256"))
    rows = expected.join(sources, "source_path", "left").join(stored, PLACE, "full")

    marker = F.concat(F.lit('{"uploaded_at":'), "posted", F.lit(","), F.expr("substring(payload, 2)"))
    wanted = F.to_json(F.try_parse_json(F.when(F.col("object") == "marker", marker).otherwise(F.col("payload"))))
    is_file = F.col("payload").isNull()
    same = F.when(is_file, F.col("sha256") == F.col("source_sha256")).otherwise(F.col("json") == wanted)
    state = (F.when(F.col("upload_id").isNull(), "unexpected").when(F.col("stored").isNull(), "missing")
             .when(is_file & F.col("source_sha256").isNull(), "unverified").when(same, "intact").otherwise("damaged"))
    states = materialize(rows.select(*PLACE, "upload_id", "object", state.alias("state")), "landing-states")
    lost = states.filter(F.col("state").isin("missing", "damaged")).select("upload_id", F.lit(True).alias("lost")).distinct()
    return states.join(lost, "upload_id", "left").select(
        *PLACE, "upload_id", "object", "state",
        F.when(F.col("upload_id").isNotNull(), F.coalesce("lost", F.lit(False))).alias("land_again"))
