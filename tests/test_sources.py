"""Readers refuse tables whose stored schema differs from the declared one."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from supplyline.sources.submissions import read_submissions
from supplyline.sources.tables import SchemaMismatch, read_table


def test_mismatched_schema_is_refused(spark, scratch):
    # a made-up roster whose feed_type column has the wrong type
    pq.write_table(pa.table({"vendor": ["Acme Parts"], "feed_type": [1]}), os.path.join(scratch, "feed_vendors.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch, "feed_vendors")


def test_submissions_have_no_nulls_and_all_lists(spark, odd):
    df = read_submissions(spark, odd)
    rows = df.collect()
    assert len(rows) == df.select("session_id", "seq").distinct().count()
    for r in rows[:500]:
        assert all(v is not None for v in r)
        assert len(r.lists) == 81 and all(v is not None for v in r.lists.values())
