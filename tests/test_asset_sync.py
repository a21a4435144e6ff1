"""Asset requests applied to a real store folder, against a sequential model, with stops between the steps."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import random

import pytest

from supplyline.operators.asset_replay import describe_store
from supplyline.plans import asset_sync
from supplyline.sources.objects import claim_store, digest_objects, list_objects, materialize_store
from supplyline.sources.schemas import ASSET_OFFERS, BLOB_STORE
from supplyline.sources.store import scan_files

NOON = dt.datetime(2025, 11, 19, 12, tzinfo=dt.timezone.utc)
VENDORS = ["Acme Parts", "Birch & Co"]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def made_up_store(rng):
    """Stored assets, some with equal bytes, and manifests of earlier bundles, one of them cut short."""
    rows = {}
    for vendor in VENDORS:
        for name in ["20250101_000000_a.zip", "20250102_000000_data.zip", "20250103_000000_a.zip", "assets.zip", "zz.zip", "b.zip"]:
            if rng.random() < 0.7:
                rows[f"raw/vendor={vendor}/assets/{name}"] = rng.choice([b"1", b"2", b"3"])
        manifest = json.dumps({"vendor": vendor, "assets_hash": sha(b"1"), "azure_assets_blob": f"bronze/raw/vendor={vendor}/assets/assets.zip"})
        rows[f"raw/vendor={vendor}/logs/manifest-x-2025-01-01_00-00-00.json"] = manifest[:rng.choice([30, 500])].encode()
    rows["raw/notifymarker/x.json"] = b"{}"
    return rows


def made_up_offers(rng, requests=60):
    rows = []
    for request_id in range(requests):
        channel, vendor = rng.choice(["browser", "browser", "script"]), rng.choice([*VENDORS, *VENDORS, *VENDORS, None, ""])
        at = NOON + dt.timedelta(seconds=rng.randrange(40))
        for pos in range(rng.randrange(1, 4) if channel == "browser" else 1):
            name = "assets.zip" if channel == "script" else rng.choice(["a.zip", "data.zip", "b.zip", "new.zip", rng.choice(["", "a.zip"])])
            digest = rng.choice([sha(b"1"), sha(b"2"), sha(b"3"), sha(b"4"), None])
            size = 2_126_008_812 if channel == "browser" and rng.random() < 0.05 else 10
            row = (request_id, pos, at + dt.timedelta(seconds=pos), channel, vendor, None, name, f"{request_id}/{pos}", size, digest)
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def model(blobs, offers):
    """Final objects with their writers, and the outcome of each request, one request after another."""
    store = {p: (sha(c), None) for p, c in blobs.items()}
    manifests = {}
    for path, content in blobs.items():
        if "/logs/" in path:
            try:
                found = json.loads(content)
                manifests[path] = found["assets_hash"], found["azure_assets_blob"]
            except ValueError:
                manifests[path] = None, None
    requests = {}
    for row in sorted(set(offers), key=lambda r: r[:2]):
        requests.setdefault(row[0], []).append(row)
    outcomes = {}

    def clean(vendor, keep):
        doomed = [p for p in store if p.startswith(f"raw/vendor={vendor}/assets/") and p not in keep]
        for path in doomed:
            del store[path]
        return len(doomed)

    for request_id, files in sorted(requests.items(), key=lambda kv: (min(r[2] for r in kv[1]), kv[0])):
        _, _, at, channel, vendor, _, _, _, _, digest = files[0]
        if channel == "script":
            if not vendor or digest is None:
                outcomes[request_id] = "invalid", 0
                continue
            logs = f"raw/vendor={vendor}/logs/"
            latest = max((p for p in store if p.startswith(logs)), default=None)
            if latest and manifests[latest][0] == digest and manifests[latest][1].removeprefix("bronze/") in store:
                outcomes[request_id] = "skip", 0
                continue
            bundle = f"raw/vendor={vendor}/assets/assets.zip"
            store[bundle] = digest, request_id
            path = f"{logs}manifest-{vendor.replace(' ', '_')}-{at:%Y-%m-%d_%H-%M-%S}.json"
            store[path], manifests[path] = (None, request_id), (digest, "bronze/" + bundle)
            outcomes[request_id] = "upload", clean(vendor, {max(p for p in store if p.startswith(f"raw/vendor={vendor}/assets/"))})
            continue
        if any(f[8] > 2_126_008_811 for f in files):
            outcomes[request_id] = "refused", 0
            continue
        keep, uploaded, aborted = set(), 0, False
        for _, _, at, _, vendor, _, name, _, _, digest in files:
            if not vendor or not name:
                aborted = True
                break
            folder = f"raw/vendor={vendor}/assets/"
            found = [p for p, (d, _) in store.items() if digest and d == digest and p.startswith(folder) and p.endswith(name)]
            path = min(found, default=f"{folder}{at:%Y%m%d_%H%M%S}_{name}")
            if not found:
                uploaded += 1
                store[path] = digest, request_id
            keep.add(path)
        deleted = clean(vendor, keep) if uploaded and not aborted else 0
        outcomes[request_id] = "aborted" if aborted else "synced" if uploaded else "unchanged", deleted
    return {p: writer for p, (_, writer) in store.items()}, outcomes


@pytest.mark.parametrize("seed", [1, 2])
def test_sync_survives_stops(spark, scratch, monkeypatch, seed):
    rng = random.Random(seed)
    blobs, rows = made_up_store(rng), made_up_offers(rng)
    table = spark.createDataFrame([(p, "bronze", NOON, len(c), c) for p, c in blobs.items()], BLOB_STORE)
    offers = spark.createDataFrame(rows, ASSET_OFFERS)
    for source in {r[7] for r in rows}:
        os.makedirs(os.path.dirname(f"{scratch}/offered/{source}"), exist_ok=True)
        with open(f"{scratch}/offered/{source}", "w") as out:
            out.write("made-up bundle " + source)
    store, journal = f"{scratch}/store", f"{scratch}/journal"
    claim_store(store, "run")
    materialize_store(table, store).count()
    first = describe_store(table).checkpoint()
    want, outcomes = model(blobs, rows)

    monkeypatch.setattr(asset_sync, "RECORDED_TOGETHER", 2)
    carry_out, stops = asset_sync.perform_steps, []

    def stopping(steps, *args):
        """Each start gets one call further than the last; there it does some of the steps and stops."""
        stops[-1] += 1
        if stops[-1] < len(stops):
            return carry_out(steps, *args)
        carry_out(steps.filter("batch % 2 = 0"), *args).count()
        raise InterruptedError

    monkeypatch.setattr(asset_sync, "perform_steps", stopping)
    while True:
        stops.append(0)
        try:
            reports = asset_sync.sync_assets(offers, first, f"{scratch}/offered", store, journal, "run")
            break
        except InterruptedError:
            there = {r.path for r in list_objects(spark, store).collect()}
            if len(stops) < 3:  # bundles or manifests are still missing, so nothing may be gone
                assert set(blobs) <= there
            else:
                assert set(want) <= there
    assert len(stops) == 4

    def objects():
        return {r.path: r.request_id for r in asset_sync.synced_objects(spark, store, journal).collect()}

    assert objects() == want
    got = asset_sync.selection_report(reports).select("request_id", "outcome", "deleted").unionByName(
        asset_sync.run_report(reports).select("request_id", "action", "deleted").toDF("request_id", "outcome", "deleted"))
    assert {r[0]: (r[1], r[2]) for r in got.collect()} == outcomes
    asset_sync.sync_assets(offers, first, f"{scratch}/offered", store, journal, "run")
    assert objects() == want

    listed = list_objects(spark, store)
    on_disk = {}
    for folder, _, names in os.walk(f"{store}/bronze"):
        for name in names:
            with open(f"{folder}/{name}", "rb") as data:
                on_disk[os.path.relpath(f"{folder}/{name}", f"{store}/bronze")] = sha(data.read())
    assert {r.path: r.sha256 for r in digest_objects(listed, store).collect()} == on_disk
    assert {r.path for r in scan_files(listed).filter("folder = 'assets'").collect()} == {p for p in want if "/assets/" in p}


def test_later_requests_continue_on_the_same_store(spark, scratch):
    rng = random.Random(3)
    blobs, rows = made_up_store(rng), sorted(made_up_offers(rng, 30), key=lambda r: r[0])
    # The second delivery is later than the first.
    rows = [(*r[:2], r[2] + dt.timedelta(hours=r[0] // 15), *r[3:]) for r in rows]
    table = spark.createDataFrame([(p, "bronze", NOON, len(c), c) for p, c in blobs.items()], BLOB_STORE)
    for source in {r[7] for r in rows}:
        os.makedirs(os.path.dirname(f"{scratch}/offered/{source}"), exist_ok=True)
        with open(f"{scratch}/offered/{source}", "w") as out:
            out.write("made-up bundle")
    store, journal = f"{scratch}/store", f"{scratch}/journal"
    claim_store(store, "run")
    materialize_store(table, store).count()
    first = describe_store(table).checkpoint()
    for part in ([r for r in rows if r[0] < 15], rows):
        asset_sync.sync_assets(spark.createDataFrame(part, ASSET_OFFERS), first, f"{scratch}/offered", store, journal, "run")
    got = {r.path: r.request_id for r in asset_sync.synced_objects(spark, store, journal).collect()}
    assert got == model(blobs, rows)[0]


def test_missing_bundle_stops_before_deletions(spark, scratch):
    blob = "raw/vendor=Acme Parts/assets/old.zip"
    table = spark.createDataFrame([(blob, "bronze", NOON, 1, b"x")], BLOB_STORE)
    offers = spark.createDataFrame([(1, 0, NOON, "browser", "Acme Parts", None, "a.zip", "1/0", 3, sha(b"new"))], ASSET_OFFERS)
    claim_store(f"{scratch}/store", "run")
    materialize_store(table, f"{scratch}/store").count()
    first = describe_store(table).checkpoint()
    args = offers, first, f"{scratch}/offered", f"{scratch}/store", f"{scratch}/journal"
    with pytest.raises(RuntimeError, match="1 bundle steps failed"):
        asset_sync.sync_assets(*args, "run")
    assert os.path.exists(f"{scratch}/store/bronze/{blob}")
    os.makedirs(f"{scratch}/offered/1")
    with open(f"{scratch}/offered/1/0", "w") as out:
        out.write("new")
    with pytest.raises(RuntimeError, match="not created by this run"):
        asset_sync.sync_assets(*args, "another run")
    asset_sync.sync_assets(*args, "run")
    assert [r.path for r in list_objects(spark, f"{scratch}/store").collect()] == ["raw/vendor=Acme Parts/assets/20251119_120000_a.zip"]
