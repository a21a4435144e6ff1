"""Applying asset requests to a store, with a journal that a stopped run resumes from.

A run first works out the last change of every object and stores this plan.
Bundles are then copied, after them manifests are written, and only then are
objects deleted, so nothing goes before its replacement and manifest are there.
Finished steps are recorded in batches. A new start reads the plan of an
unfinished run instead of looking at the half-changed store, skips what is
recorded, and does the rest again, which leaves the same objects. Only then are
requests taken that no plan holds yet.

The journal is a folder beside the store: ``{n}.plan`` names the tables of run
``n``, ``{n}.done`` ends it, and ``{n}/{step}/`` holds its records.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.functions.vocab import ASSET_SIZE_LIMIT
from supplyline.operators.asset_replay import DELETE, REPORT, STEPS, net_steps, replay_requests
from supplyline.session import materialize
from supplyline.sources.objects import filesystem, list_objects, perform_steps

#: Steps that are recorded together.
RECORDED_TOGETHER = 500


class Journal:
    """Plans and records of all runs on one store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.fs, self.base = filesystem(self.root)

    def has(self, name: str) -> bool:
        return self.fs.get_file_info(f"{self.base}/{name}").is_file

    def note(self, name: str, text: str = "") -> None:
        """Write a small file at once or not at all."""
        self.fs.create_dir(self.base, recursive=True)
        with self.fs.open_output_stream(f"{self.base}/.{name}.tmp") as out:
            out.write(text.encode())
        self.fs.move(f"{self.base}/.{name}.tmp", f"{self.base}/{name}")

    def plans(self) -> list[str]:
        """Folders of the stored plans, the first run first."""
        found = []
        while self.has(f"{len(found)}.plan"):
            with self.fs.open_input_stream(f"{self.base}/{len(found)}.plan") as inp:
                found.append(inp.read().decode())
        return found

    def read(self, table: str) -> DataFrame | None:
        """A table of all plans, with the number of the ``run``."""
        tables = [self.spark.read.parquet(f"{p}/{table}").withColumn("run", F.lit(n)) for n, p in enumerate(self.plans())]
        if not tables:
            return None
        found = tables[0]
        for more in tables[1:]:
            found = found.unionByName(more)
        return found


def last_steps(journal: Journal) -> DataFrame | None:
    """The last step for each object over all runs."""
    steps = journal.read("steps")
    if steps is None:
        return None
    last = F.max(F.struct("run", "step", "request_id", "sha256", "assets_blob")).alias("s")  # one step for each run and object
    return steps.groupBy("container", "path").agg(last).select("container", "path", "s.*")


def current_store(journal: Journal, first: DataFrame) -> DataFrame:
    """What the store holds after all runs, as :func:`~supplyline.operators.asset_replay.describe_store` describes it.

    An uploaded bundle counts as having the digest that was offered with it.
    """
    steps = last_steps(journal)
    if steps is None:
        return first
    untouched = first.join(steps.select("container", "path"), ["container", "path"], "left_anti")
    manifest = F.col("step") == "manifest"
    written = steps.filter(F.col("step") != DELETE).select(
        "container", "path", F.when(~manifest, F.col("sha256")).alias("sha256"),
        F.when(manifest, F.col("sha256")).alias("assets_hash"), "assets_blob", "request_id")
    return untouched.unionByName(written)


def _plan(journal: Journal, offers: DataFrame, first: DataFrame, limit: int) -> None:
    stored = materialize(current_store(journal, first), "store")
    events = materialize(replay_requests(offers, stored, limit), "events")
    folder = f"{journal.root}/plan-{uuid.uuid4().hex}"
    events.filter(F.col("step") == REPORT).write.parquet(f"{folder}/reports")
    steps = materialize(net_steps(events, stored), "steps")
    batches = steps.count() // RECORDED_TOGETHER + 1
    steps.withColumn("batch", F.pmod(F.xxhash64("path"), F.lit(batches))).write.parquet(f"{folder}/steps")
    journal.note(f"{len(journal.plans())}.plan", folder)


def _carry_out(journal: Journal, number: int, source_root: str, store: str, run_id: str) -> None:
    if journal.has(f"{number}.done"):
        return
    steps = journal.spark.read.parquet(f"{journal.plans()[number]}/steps")
    for step in STEPS:
        todo = steps.filter(F.col("step") == step)
        if step == DELETE:
            todo = todo.withColumn("source_path", F.lit(None).cast("string"))
        done = perform_steps(todo, source_root, store, f"{journal.root}/{number}/{step}", run_id)
        failed, error = done.agg(F.sum("failed"), F.max("error")).first()
        if failed:
            raise RuntimeError(f"{failed} {step} steps failed, nothing after them was done; start again to go on. One error: {error}")
    journal.note(f"{number}.done")


def sync_assets(offers: DataFrame, first: DataFrame, source_root: str, store: str, journal_root: str, run_id: str,
                limit: int = ASSET_SIZE_LIMIT) -> DataFrame:
    """Apply browser selections and script runs to the store at ``store``; returns a report for each request.

    ``first`` describes the store before the first run. Offered files are copied
    from ``source_root`` by their ``source_path``. ``run_id`` is the run that created
    the store folder (see :func:`~supplyline.sources.objects.claim_store`). Calling
    this again finishes a stopped run, and does nothing for requests already applied.
    """
    journal = Journal(offers.sparkSession, journal_root)
    for number in range(len(journal.plans())):
        _carry_out(journal, number, source_root, store, run_id)
    known = journal.read("reports")
    fresh = offers if known is None else offers.join(known.select("request_id").distinct(), "request_id", "left_anti")
    if not fresh.isEmpty():
        _plan(journal, fresh, first, limit)
        _carry_out(journal, len(journal.plans()) - 1, source_root, store, run_id)
    return journal.read("reports").join(offers.select("request_id").distinct(), "request_id", "left_semi")


def synced_objects(spark: SparkSession, store: str, journal_root: str) -> DataFrame:
    """``container, path`` of all objects in the store folder and the ``request_id`` that wrote each, null for older ones."""
    steps = last_steps(Journal(spark, journal_root))
    writers = steps.filter(F.col("step") != DELETE).select("container", "path", "request_id")
    return list_objects(spark, store).select("container", "path").join(writers, ["container", "path"], "left")


def selection_report(reports: DataFrame) -> DataFrame:
    """Per browser selection: ``refused``, ``aborted``, ``unchanged`` or ``synced``, with counts of files and deleted assets."""
    return reports.filter("channel = 'browser'").select(
        "request_id", "vendor", "outcome", F.col("uploaded").cast("int"), F.col("reused").cast("int"), "deleted")


def run_report(reports: DataFrame) -> DataFrame:
    """Per script run: ``skip``, ``upload`` with its manifest and deletions, or ``invalid``."""
    return reports.filter("channel = 'script'").select(
        "request_id", "vendor", F.col("outcome").alias("action"), F.col("path").alias("manifest_path"),
        F.coalesce("deleted", F.lit(0)).alias("deleted"))


def bundle_report(reports: DataFrame) -> DataFrame:
    """Per vendor with script runs: their number by action, the last recorded hash, and the assets left."""
    def number(action: str):
        return F.count_if(F.col("outcome") == action)

    last = F.struct("run", "first_at", "request_id", "n")
    return reports.filter("channel = 'script'").groupBy("vendor").agg(
        F.count(F.lit(1)).alias("runs"), number("upload").alias("uploads"), number("skip").alias("skips"),
        number("invalid").alias("invalid"), F.max_by("latest_hash", last).alias("final_hash"),
        F.max_by("assets_left", last).alias("assets_left"))
