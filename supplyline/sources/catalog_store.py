"""The catalog as stored tables.

Tables are written as parquet partitioned by ``Vendor``, one folder per
sheet, replacing any earlier version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from supplyline.operators.catalog import SHEETS, sheet_columns, sheet_headers


def table_columns(sheet: str) -> list[str]:
    """Stored column order: keys, ``Vendor`` (the partition column), then the sheet columns."""
    keys = ["session_id", "seq", "batch_no"] + ([] if sheet == "Item_Master" else ["pos"])
    cols = sheet_columns(sheet)
    return keys + (cols if "Vendor" in cols else ["Vendor"] + cols)


def merge_rows(rows: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Add the rows whose ``key`` the table stored at ``path`` lacks; return the whole table.

    The table is made if it is missing.  Merging the same rows again adds none.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(path)
    table = spark.read.schema(rows.schema)
    rows.join(table.parquet(path).select(*key), key, "left_anti").select(*rows.columns).write.mode("append").parquet(path)
    return table.parquet(path)


def write_catalog(tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Store the eight tables under ``root/{sheet}`` partitioned by Vendor; report rows and columns.

    Each table replaces its earlier version, so a rerun leaves the same data.
    The report counts rows read back from storage.
    """
    spark = next(iter(tables.values())).sparkSession
    report = []
    for sheet in SHEETS:
        df = tables[sheet]
        cols = table_columns(sheet)
        if "Vendor" not in df.columns:
            raise ValueError(f"{sheet} has no Vendor column")
        path = f"{root.rstrip('/')}/{sheet}"
        df.select(*cols).write.mode("overwrite").partitionBy("Vendor").parquet(path)
        stored = read_catalog_table(spark, root, sheet)
        report.append((sheet, stored.count(), len(sheet_headers(sheet))))
    return spark.createDataFrame(report, "table_name string, rows bigint, columns int")


def read_catalog_table(spark: SparkSession, root: str, sheet: str) -> DataFrame:
    """Read a stored sheet back in its stored column order (the partition column moved back)."""
    # Declared, as a vendor named like a number would be read back as one and an empty table has no files to ask.
    kinds = {"seq": T.LongType(), "batch_no": T.LongType(), "pos": T.IntegerType()}
    schema = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in table_columns(sheet)])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{sheet}").select(*table_columns(sheet))
