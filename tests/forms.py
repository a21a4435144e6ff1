"""Builders for small product-form tables used by the tests.

All vendors, SKUs and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from supplyline.sources.schemas import LIST_FIELDS, PRODUCT_FORMS, PRODUCT_SCALARS

ROSTER = [("Acme Parts", "opticat"), ("Birch Filters", "non-opticat")]
TS = dt.datetime(2025, 11, 19, 12, 0, 0, tzinfo=dt.timezone.utc)


def form(session="s1", seq=1, action="add", ts=TS, **fields):
    row = {"session_id": session, "seq": seq, "ts": ts, "action": action}
    for c in PRODUCT_SCALARS:
        row[c] = fields.pop(c, None)
    for c in LIST_FIELDS:
        row[c] = fields.pop(c, None)
    assert not fields, f"unknown fields {sorted(fields)}"
    return row


def base_product(session="s1", seq=1, vendor="Acme Parts", sku="A-1", **over):
    """A valid product with one net-cost level, as in the worked examples."""
    fields = dict(
        vendor_name=vendor, sku=sku,
        level_type=["Each"], level_currency=["CAD"], level_pricing_method=["net_cost"],
        level_net_list_price=["10"], level_net_net_cost=["8"], level_net_effective_date=["2025-11-19"],
    )
    fields.update(over)
    return form(session, seq, "add", **fields)


def frames(spark, rows, roster=ROSTER):
    forms = spark.createDataFrame(rows, PRODUCT_FORMS)
    vendors = spark.createDataFrame(roster, "vendor string, feed_type string")
    return forms, vendors
