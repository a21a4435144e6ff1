"""Asset listings on small made-up stores."""

from __future__ import annotations

import datetime as dt

from supplyline.sources.schemas import BLOB_STORE
from supplyline.sources.store import retain_listed

NOON = dt.datetime(2025, 11, 19, 12, tzinfo=dt.timezone.utc)


def test_clean_up_finds_vendors_by_their_exact_name(spark):
    paths = ["raw/vendor=A/assets/1.zip", "raw/vendor=A/assets/assets/2.zip", "raw/vendor=A/B/assets/3.zip", "raw/vendor=A/logs/4.json",
             "raw/vendor=/assets/5.zip", "raw/vendor=A/assets"]
    blobs = spark.createDataFrame([(p, "bronze", NOON, 1, b"x") for p in paths], BLOB_STORE)
    requests = spark.createDataFrame(
        [(1, "A", None), (2, "A", [paths[0], "gone"]), (3, "A/B", []), (4, "A/assets", []), (5, "", []), (6, None, []), (7, "a", [])],
        "request_id long, vendor string, keep_blob_paths array<string>")
    got = sorted((r.request_id, r.path) for r in retain_listed(requests, blobs).collect())
    assert got == [(1, paths[0]), (1, paths[1]), (2, paths[1]), (3, paths[2]), (4, paths[1])]
