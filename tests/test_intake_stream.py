"""Streaming admission of a session that holds most rows, over several starts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from forms import base_product, form, frames
from helpers import spark_rows
from supplyline.operators.batches import assign_batches
from supplyline.streaming.intake_stream import run_stream_intake


def test_bulk_session_over_restarts(spark, scratch):
    rng = random.Random(7)
    rows = []  # made-up sessions; the bulk loader keeps a batch open over all deliveries
    for seq in range(900):
        if seq in (100, 101, 850):
            rows.append(form("bulk", seq, rng.choice(["generate", "download"])))
        else:
            rows.append(base_product("bulk", seq, sku=f"S{rng.randrange(600)}", vendor=rng.choice(["Acme Parts"] * 9 + ["Birch Filters"])))
        if seq % 3 == 0:
            rows.append(form(f"s{seq % 7}", seq, rng.choice(["generate", "download", "reset", "save"])) if rng.random() < 0.3
                        else base_product(f"s{seq % 7}", seq, sku=f"S{rng.randrange(9)}"))
    forms, vendors = frames(spark, rows)
    inbox, sink, checkpoint = (f"{scratch}/{n}" for n in ("inbox", "sink", "checkpoint"))
    for start in range(0, 900, 300):
        part = forms.filter(F.col("seq").between(start, start + 299))
        part.coalesce(1).write.mode("append").parquet(inbox)
        run_stream_intake(spark, inbox, vendors, sink, checkpoint)
    forms.filter("session_id = 'bulk' AND seq < 50").coalesce(1).write.mode("append").parquet(inbox)  # delivered again
    run_stream_intake(spark, inbox, vendors, sink, checkpoint)
    want = assign_batches(forms, vendors)
    got = spark.read.parquet(sink)
    assert spark_rows(got, want.columns) == spark_rows(want)
    assert {"admitted", "duplicate_sku", "wrong_vendor", "generated"} <= {r.outcome for r in want.filter("session_id = 'bulk'").collect()}
