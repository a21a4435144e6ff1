"""Feed-file landing over upload requests arriving as a stream.

Each micro-batch is landed with the batch job (copy, manifest, marker, in
that order).  The routes of every request seen so far are kept in a table
beside the sink, so collisions are judged over all requests; reports are
written per micro-batch under ``batch_id=N`` and replaced if that batch is
retried after a restart, and landing targets are deterministic, so a request
half landed before a stop is completed by the retry with its marker last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.plans.landing import colliding, land_requests, landing_plan, planned_paths
from supplyline.sources.tables import stream_reader


def run_stream_uploads(spark: SparkSession, requests_path: str, source_root: str, target_root: str, sink: str,
                       checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    requests = stream_reader(spark, "upload_requests", requests_path, max_files_per_trigger).dropDuplicates(["upload_id"])

    def land(batch: DataFrame, batch_id: int) -> None:
        _, routes, manifests, markers = landing_plan(batch)
        planned_paths(routes, manifests, markers).write.mode("overwrite").parquet(f"{sink}/paths/batch_id={batch_id}")
        report = land_requests(batch, source_root, target_root)
        report.write.mode("overwrite").parquet(f"{sink}/reports/batch_id={batch_id}")

    q = (requests.writeStream.option("checkpointLocation", checkpoint).foreachBatch(land)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_upload_results(spark: SparkSession, sink: str) -> DataFrame:
    """Final per-request results, with collisions judged over every request seen."""
    reports = spark.read.parquet(f"{sink}/reports").drop("batch_id", "collides")
    known = colliding(spark.read.parquet(f"{sink}/paths"))
    return reports.join(known, "upload_id", "left").select(
        "upload_id", "outcome", "files", "objects", F.coalesce("collides", F.lit(False)).alias("collides"))
