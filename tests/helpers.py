"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
from collections import Counter
from xml.sax.saxutils import unescape

import duckdb

TABLES = ["product_forms", "feed_vendors", "upload_requests", "blob_store", "asset_offers", "cleanup_requests"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(folder: str, sql: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return Counter(tuple(norm(v) for v in row) for row in rel.fetchall())


def read_workbook(data: bytes) -> dict[str, list[list[str]]]:
    """The rows of each sheet of an XLSX file whose cells are inline strings."""
    out = {}
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        assert package.testzip() is None
        names = re.findall(r'<sheet name="([^"]*)"', package.read("xl/workbook.xml").decode())
        for i, name in enumerate(names, start=1):
            xml = package.read(f"xl/worksheets/sheet{i}.xml").decode()
            out[unescape(name)] = [[unescape(t) for t in re.findall(r"<t(?: [^>]*)?>(.*?)</t>", row, re.S)]
                                   for row in re.findall(r"<row [^>]*>(.*?)</row>", xml, re.S)]
    return out
