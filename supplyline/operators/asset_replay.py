"""What asset requests do to the store, when each sees what earlier ones left.

Browser selections and script runs of a vendor depend on each other, so they are
replayed in order, over rows sorted by vendor and time. A task holds little of a
vendor's store. Assets that no request can overwrite, and that are neither the
vendor's greatest name nor in its latest manifest, are only counted: an offered
file comes with the one it matches, and the first clean-up removes them all. The
removals are then worked out by a join.

The result is the last change of each object. What one request stores and a later
one replaces or deletes never has to be written.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyline.functions.vocab import ASSET_SIZE_LIMIT
from supplyline.operators.assets import BUNDLE_NAME, distinct_offers, upload_path
from supplyline.operators.joins import broadcast_if_small
from supplyline.session import materialize, python_partitions, ship_package
from supplyline.sources.store import manifest_key, read_manifests, sha256_hex

#: Steps of a request in the order in which they must happen.
BUNDLE, MANIFEST, DELETE = STEPS = ("bundle", "manifest", "delete")
#: Removal of all assets that are only counted, but those to keep.
SWEEP, REPORT = "sweep", "report"

EVENTS = ("vendor string, n long, request_id long, step string, path string, sha256 string, source_path string, "
          "stamp string, assets_blob string, keep array<string>, channel string, first_at long, outcome string, "
          "uploaded long, reused long, deleted long, latest_hash string, assets_left long")


def owner(path: Column) -> Column:
    """The vendor in whose assets folder an object lies, or null."""
    return F.nullif(F.regexp_extract(path, r"^raw/vendor=(.*?)/assets/.", 1), F.lit(""))


def describe_store(blobs: DataFrame) -> DataFrame:
    """``container, path`` of every object, the ``sha256`` of assets, and what manifests say of a bundle.

    ``request_id`` is null: no request is known to have written these objects.
    """
    manifests = read_manifests(blobs).select(F.col("path").alias("of"), "assets_hash", F.col("azure_assets_blob").alias("assets_blob"))
    return blobs.join(manifests, F.col("path") == F.col("of"), "left").select(
        "container", "path", F.when(owner(F.col("path")).isNotNull(), sha256_hex(F.col("content"))).alias("sha256"),
        "assets_hash", "assets_blob", F.lit(None).cast("long").alias("request_id"))


class VendorStore:
    """A vendor's assets while its requests are replayed; ``events`` collects what happens to them."""

    def __init__(self, vendor: str | None, state: dict | None = None):
        self.vendor, self.events, self.n = vendor, [], 0
        state = state or defaultdict(lambda: None)
        self.counted: int = state["counted"] or 0
        self.latest, self.latest_hash, self.latest_blob = state["path"], state["sha256"], state["assets_blob"]
        self.latest_elsewhere: bool = bool(state["stored"])
        self.held: dict[str, str | None] = {}  # path -> digest
        self.by_digest: dict[str | None, set[str]] = defaultdict(set)

    def put(self, path: str, digest: str | None) -> None:
        self.drop(path)
        self.held[path] = digest
        self.by_digest[digest].add(path)

    def drop(self, path: str) -> None:
        if path in self.held:
            self.by_digest[self.held.pop(path)].discard(path)

    def note(self, request_id: int, step: str, **values) -> None:
        self.n += 1
        self.events.append({"vendor": self.vendor, "n": self.n, "request_id": request_id, "step": step, **values})

    def keep_only(self, request_id: int, keep: dict[str, str | None]) -> int:
        """Delete all assets but ``keep`` (path -> digest); returns how many."""
        before = self.counted + len(self.held)
        for path in sorted(self.held.keys() - keep.keys()):
            self.drop(path)
            self.note(request_id, DELETE, path=path)
        if self.counted:
            self.note(request_id, SWEEP, keep=sorted(keep))
            for path in keep.keys() - self.held.keys():
                self.put(path, keep[path])
            self.counted = 0
        return before - len(self.held)

    def apply_selection(self, files: list[dict]) -> dict:
        """A browser selection: reuse or upload each file, then delete what it does not name."""
        uploaded = reused = deleted = 0
        keep: dict[str, str | None] = {}
        outcome = "refused" if files[0]["too_large"] else ""
        for f in files if not outcome else []:
            if not f["vendor"] or not f["filename"]:
                outcome = "aborted"
                break
            found = [f["match"]] if self.counted and f["match"] else []
            if f["sha256"]:
                found += [p for p in self.by_digest.get(f["sha256"], ()) if p.endswith(f["filename"])]
            path = min(found, default=f["path"])
            if found:
                reused += 1
            else:
                uploaded += 1
                self.put(path, f["sha256"])
                self.note(f["request_id"], BUNDLE, path=path, sha256=f["sha256"], source_path=f["source_path"])
            keep[path] = f["sha256"]
        if uploaded and not outcome:
            deleted = self.keep_only(files[0]["request_id"], keep)
        return {"outcome": outcome or ("synced" if uploaded else "unchanged"), "uploaded": uploaded, "reused": reused, "deleted": deleted}

    def apply_run(self, f: dict) -> dict:
        """A script run: skip an unchanged bundle, else replace it, record it, and keep the greatest name."""
        if not self.vendor or f["sha256"] is None:
            return {"outcome": "invalid"}
        blob = (self.latest_blob or "").removeprefix("bronze/")
        if self.latest_hash == f["sha256"] and (blob in self.held or self.latest_elsewhere):
            return {"outcome": "skip"}
        self.put(f["path"], f["sha256"])
        self.note(f["request_id"], BUNDLE, path=f["path"], sha256=f["sha256"], source_path=f["source_path"])
        manifest, blob = f["manifest"], "bronze/" + f["path"]
        self.note(f["request_id"], MANIFEST, path=manifest, sha256=f["sha256"], assets_blob=blob, stamp=f["stamp"])
        if self.latest is None or manifest >= self.latest:
            self.latest, self.latest_hash, self.latest_blob, self.latest_elsewhere = manifest, f["sha256"], blob, False
        last = max(self.held)
        return {"outcome": "upload", "path": manifest, "uploaded": 1, "deleted": self.keep_only(f["request_id"], {last: self.held[last]})}

    def apply(self, files: list[dict]) -> None:
        """All files of one request."""
        browser = files[0]["channel"] == "browser"
        for part in [files] if browser else [[f] for f in files]:
            found = self.apply_selection(part) if browser else self.apply_run(part[0])
            self.note(part[0]["request_id"], REPORT, channel=part[0]["channel"], first_at=part[0]["first_at"],
                      latest_hash=self.latest_hash, assets_left=self.counted + len(self.held), **found)


def replay_requests(offers: DataFrame, stored: DataFrame, limit: int = ASSET_SIZE_LIMIT) -> DataFrame:
    """All events of the requests in ``offers`` on the store that ``stored`` describes, in order ``n`` for each vendor.

    Requests go by the time of their first file, then by number. A selection is
    its first file's vendor's; files without a vendor or a name end it. Repeated
    offers count once.
    """
    spark = offers.sparkSession
    ship_package(spark)
    files = distinct_offers(offers).filter(F.col("channel").isin("browser", "script"))
    requests = files.groupBy("request_id").agg(
        F.min("uploaded_at").alias("first_at"), F.min_by("vendor", "pos").alias("of"), F.max(F.col("size") > limit).alias("too_large"))
    stamp = F.date_format("uploaded_at", "yyyy-MM-dd_HH-mm-ss")
    folder = F.concat(F.lit("raw/vendor="), F.col("vendor"))
    script = F.col("channel") == "script"
    files = files.join(requests, "request_id").select(
        "of", "vendor", "request_id", "pos", "channel", "filename", "source_path", F.coalesce("too_large", F.lit(False)).alias("too_large"),
        F.unix_micros("first_at").alias("first_at"), F.col("file_hash").alias("sha256"), stamp.alias("stamp"),
        F.when(script, F.concat(folder, F.lit(f"/assets/{BUNDLE_NAME}")))
        .otherwise(upload_path(F.col("vendor"), F.col("filename"), F.col("uploaded_at"))).alias("path"),
        F.when(script, F.concat(folder, F.lit("/logs/manifest-"), manifest_key(F.col("vendor")), F.lit("-"), stamp, F.lit(".json")))
        .alias("manifest"))

    logs = stored.select("*", F.nullif(F.regexp_extract("path", r"^raw/vendor=(.*?)/logs/.", 1), F.lit("")).alias("vendor"))
    latest = logs.filter("vendor IS NOT NULL").groupBy("vendor").agg(
        F.max(F.struct("path", F.col("assets_hash").alias("sha256"), "assets_blob")).alias("m")).select("vendor", "m.*")
    assets = stored.select(owner(F.col("path")).alias("vendor"), "path", "sha256").filter("vendor IS NOT NULL")
    blob = F.regexp_replace("assets_blob", "^bronze/", "")
    told = (files.select("path").unionByName(latest.select(blob.alias("path")))
            .unionByName(assets.groupBy("vendor").agg(F.max("path").alias("path")).select("path")).distinct())
    assets = materialize(assets.join(told.withColumn("held", F.lit(True)), "path", "left"), "assets")
    held, counted = assets.filter("held").drop("held"), assets.filter("held IS NULL")

    plain = counted.select(F.col("vendor").alias("v"), F.col("path").alias("p"), F.col("sha256").alias("s"))
    matches = (files.filter("channel = 'browser' AND filename <> ''")
               .join(plain, (F.col("vendor") == F.col("v")) & (F.col("sha256") == F.col("s")) & F.col("p").endswith(F.col("filename")))
               .groupBy("request_id", "pos").agg(F.min("p").alias("match")))
    files = files.join(matches, ["request_id", "pos"], "left")
    elsewhere = stored.select(F.col("path").alias("b"), owner(F.col("path")).alias("o"))
    latest = latest.join(elsewhere, blob == F.col("b"), "left").select(
        "vendor", "path", "sha256", "assets_blob", (F.col("b").isNotNull() & ~F.col("o").eqNullSafe(F.col("vendor"))).alias("stored"))
    state = latest.join(counted.groupBy("vendor").agg(F.count(F.lit(1)).alias("counted")), "vendor", "full")

    rows = (state.select("*", F.col("vendor").alias("of"), F.lit(0).alias("kind"))
            .unionByName(held.select("*", F.col("vendor").alias("of"), F.lit(1).alias("kind")), allowMissingColumns=True)
            .unionByName(files.withColumn("kind", F.lit(2)), allowMissingColumns=True))
    # Requests without a vendor change nothing, so they need not come together.
    alone = F.when(F.coalesce("of", F.lit("")) == "", F.col("request_id"))
    ordered = (rows.withColumn("alone", alone).repartition(python_partitions(spark), "of", "alone")
               .sortWithinPartitions("of", "alone", "kind", "first_at", "request_id", "pos"))

    def replay(batches):
        vendor, files = VendorStore(None), []
        for batch in batches:
            for row in batch.to_pylist():
                if files and (row["kind"] < 2 or row["request_id"] != files[0]["request_id"]):
                    vendor.apply(files)
                    files = []
                if row["of"] != vendor.vendor:
                    yield from as_events(vendor)
                    vendor = VendorStore(row["of"], row if row["kind"] == 0 else None)
                if row["kind"] == 1:
                    vendor.put(row["path"], row["sha256"])
                elif row["kind"] == 2:
                    files.append(row)
            yield from as_events(vendor)
        if files:
            vendor.apply(files)
        yield from as_events(vendor)

    return ordered.mapInArrow(replay, EVENTS)


ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "array<string>": pa.list_(pa.string())}
EVENT_SCHEMA = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in EVENTS.split(", "))])


def as_events(vendor: VendorStore):
    """What has been noted since the last call, as at most one batch."""
    if vendor.events:
        yield pa.RecordBatch.from_pylist(vendor.events, EVENT_SCHEMA)
        vendor.events = []


def net_steps(events: DataFrame, stored: DataFrame) -> DataFrame:
    """The last step for each object: ``container, path, step, request_id, sha256, source_path, payload, assets_blob``.

    Objects that were not stored before and are deleted in the end have none.
    """
    sweeps = events.filter(F.col("step") == SWEEP).select("vendor", "n", "request_id", "keep")
    assets = stored.select("container", F.col("path").alias("at"), owner(F.col("path")).alias("vendor"))
    before = stored.select("container", F.col("path").alias("at"))
    steps = events.filter(F.col("step").isin(*STEPS))
    # A sweep comes after everything that happened to a held asset, and assets written again later have later steps.
    swept = assets.join(broadcast_if_small(sweeps), "vendor").filter(~F.array_contains("keep", F.col("at"))).select(
        "vendor", "n", "request_id", F.lit(DELETE).alias("step"), F.col("at").alias("path"))
    overwritten = steps.select(F.col("path").alias("known")).distinct()
    swept = swept.join(overwritten, F.col("path") == F.col("known"), "left_anti")
    last = (steps.select("vendor", "n", "request_id", "step", "path", "sha256", "source_path", "stamp", "assets_blob")
            .groupBy("path").agg(F.max(F.struct("n", "vendor", "request_id", "step", "sha256", "source_path", "stamp", "assets_blob")).alias("s"))
            .select("path", "s.*").unionByName(swept, allowMissingColumns=True))
    manifest = F.to_json(F.struct("vendor", F.col("stamp").alias("timestamp"), F.col("assets_blob").alias("azure_assets_blob"),
                                  F.col("sha256").alias("assets_hash")), {"pretty": "true"})
    return last.join(before, F.col("path") == F.col("at"), "left").filter((F.col("step") != DELETE) | F.col("at").isNotNull()).select(
        F.when(F.col("step") == DELETE, F.col("container")).otherwise("bronze").alias("container"), "path", "step", "request_id",
        "sha256", "source_path", F.when(F.col("step") == MANIFEST, manifest).alias("payload"), "assets_blob")
