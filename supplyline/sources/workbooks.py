"""Exported batches as XLSX workbooks of any size.

The executors write one workbook for each batch, straight from sorted rows as
they arrive, so a task holds a frame of rows and never a batch. Every cell is
an inline string: leading zeros survive and no value becomes a formula.
"""

from __future__ import annotations

import functools
import re
import uuid
import zipfile
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplyline.operators.catalog import SHEETS, sheet_columns, sheet_headers
from supplyline.session import python_partitions, ship_package
from supplyline.sources.objects import filesystem

#: Rows that a sheet can hold, with its header; further ones go to another sheet.
MOST_ROWS = 1_048_576
#: Characters that XML cannot hold, and text that already looks like their escape.
CONTROLS = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
START = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
FORMATS = "http://schemas.openxmlformats.org"
CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
OFFICE = f"{FORMATS}/officeDocument/2006/relationships"


@functools.cache
def column_name(i: int) -> str:
    """``A`` to ``Z``, ``AA`` and so on, from 0."""
    return (column_name(i // 26 - 1) if i >= 26 else "") + chr(65 + i % 26)


def row_xml(number: int, cells: list[str | None]) -> str:
    out = [f'<row r="{number}">']
    for i, value in enumerate(cells):
        text = escape(CONTROLS.sub(lambda m: f"_x{ord(m.group()):04X}_", value or ""))
        space = ' xml:space="preserve"' if text != text.strip() else ""
        out.append(f'<c r="{column_name(i)}{number}" t="inlineStr"><is><t{space}>{text}</t></is></c>')
    return "".join([*out, "</row>"])


def relations(targets: list[tuple[str, str]]) -> str:
    rows = "".join(f'<Relationship Id="rId{i}" Type="{OFFICE}/{kind}" Target="{target}"/>' for i, (kind, target) in enumerate(targets, 1))
    return f'{START}<Relationships xmlns="{FORMATS}/package/2006/relationships">{rows}</Relationships>'


class Workbook:
    """Writes sheets one after another to a file that need not be seekable."""

    def __init__(self, out):
        self.package = zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED)
        self.names: list[str] = []
        self.sheet, self.rows = None, 0

    def start(self, name: str, header: list[str]) -> None:
        self.name, self.header, self.part = name, header, 1
        self._open(name)

    def _open(self, name: str) -> None:
        self._end()
        self.names.append(name)
        self.sheet = self.package.open(f"xl/worksheets/sheet{len(self.names)}.xml", "w", force_zip64=True)
        self.sheet.write(f'{START}<worksheet xmlns="{FORMATS}/spreadsheetml/2006/main"><sheetData>{row_xml(1, self.header)}'.encode())
        self.rows = 1

    def add(self, cells: list[str | None]) -> None:
        if self.rows == MOST_ROWS:
            self.part += 1
            self._open(f"{self.name} {self.part}")
        self.rows += 1
        self.sheet.write(row_xml(self.rows, cells).encode())

    def _end(self) -> None:
        if self.sheet:
            self.sheet.write(b"</sheetData></worksheet>")
            self.sheet.close()

    def close(self) -> None:
        """Write the parts that list the sheets."""
        self._end()
        paths = [f"worksheets/sheet{i}.xml" for i in range(1, len(self.names) + 1)]
        parts = "".join(f'<Override PartName="/xl/{p}" ContentType="{CONTENT}.worksheet+xml"/>' for p in paths)
        sheets = "".join(f'<sheet name={quoteattr(n)} sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(self.names, 1))
        for name, xml in (
                ("[Content_Types].xml",
                 f'{START}<Types xmlns="{FORMATS}/package/2006/content-types"><Default Extension="rels" ContentType="application/'
                 f'vnd.openxmlformats-package.relationships+xml"/><Override PartName="/xl/workbook.xml" ContentType="{CONTENT}.sheet.main+xml"/>'
                 f'{parts}</Types>'),
                ("_rels/.rels", relations([("officeDocument", "xl/workbook.xml")])),
                ("xl/workbook.xml",
                 f'{START}<workbook xmlns="{FORMATS}/spreadsheetml/2006/main" xmlns:r="{OFFICE}"><sheets>{sheets}</sheets></workbook>'),
                ("xl/_rels/workbook.xml.rels", relations([("worksheet", p) for p in paths]))):
            self.package.writestr(name, xml)
        self.package.close()


class BatchFile:
    """The workbook of one batch, under a temporary name until it is complete."""

    def __init__(self, fs, base: str, session_id: str, batch_no: int, stamp: str):
        self.fs, self.key = fs, (session_id, batch_no)
        folder = f"session_id={session_id}/batch_no={batch_no}"
        self.path = f"{folder}/single_products_batch_{stamp}.xlsx"
        self.target, self.temporary = f"{base}/{self.path}", f"{base}/{folder}/.{uuid.uuid4().hex}.tmp"
        fs.create_dir(f"{base}/{folder}", recursive=True)
        self.out = fs.open_output_stream(self.temporary)
        self.book = Workbook(self.out)
        self.counts = [0] * len(SHEETS)
        self.started = 0

    def _start_up_to(self, sheet_no: int) -> None:
        """Begin all sheets up to this one; those without rows keep their header."""
        while self.started <= sheet_no:
            self.book.start(SHEETS[self.started], sheet_headers(SHEETS[self.started]))
            self.started += 1

    def add(self, sheet_no: int, cells: list[str | None]) -> None:
        self._start_up_to(sheet_no)
        self.book.add(cells)
        self.counts[sheet_no] += 1

    def close(self) -> list[tuple]:
        self._start_up_to(len(SHEETS) - 1)
        self.book.close()
        self.out.close()
        self.fs.move(self.temporary, self.target)
        return [(*self.key, sheet, n, self.path) for sheet, n in zip(SHEETS, self.counts)]


EXPORTS = "session_id string, batch_no long, sheet string, data_rows long, path string"


def export_workbooks(tables: dict[str, DataFrame], exported: DataFrame, root: str) -> DataFrame:
    """One eight-sheet workbook per exported batch under ``session_id=S/batch_no=N/``.

    Rows are hashed on the batch and sorted by sheet and arrival, once; those of
    other batches are passed over. Returns one row per batch and sheet.
    """
    spark = exported.sparkSession
    ship_package(spark)
    key = ["session_id", "batch_no"]
    # An exported batch begins with a row of its own, even if it has no others.
    rows = exported.select(*key, F.lit(-1).alias("sheet_no"), F.date_format("generated_at", "yyyyMMdd_HHmmss").alias("stamp"))
    for order, sheet in enumerate(SHEETS):
        place = ["seq", "pos"] if "pos" in tables[sheet].columns else ["seq"]
        rows = rows.unionByName(tables[sheet].select(
            *key, F.lit(order).alias("sheet_no"), *place, F.array(*sheet_columns(sheet)).alias("cells")), allowMissingColumns=True)

    def write(frames):
        fs, base = filesystem(root)
        book, names = None, [c.split()[0] for c in EXPORTS.split(", ")]
        for pdf in frames:
            done = []
            for session_id, batch_no, stamp, sheet_no, cells in zip(*(pdf[c].tolist() for c in [*key, "stamp", "sheet_no", "cells"])):
                if sheet_no < 0:
                    done += book.close() if book else []
                    book = BatchFile(fs, base.rstrip("/"), session_id, batch_no, stamp)
                elif book and book.key == (session_id, batch_no):
                    book.add(sheet_no, cells)
            yield pd.DataFrame(done, columns=names)
        if book:
            yield pd.DataFrame(book.close(), columns=names)

    ordered = rows.repartition(python_partitions(spark), *key).sortWithinPartitions(*key, "sheet_no", "seq", "pos")
    return ordered.mapInPandas(write, EXPORTS)
