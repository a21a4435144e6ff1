"""Readers for the intake tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from supplyline.sources.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared schema."""


def _shape(dt: T.DataType):
    """A data type with nullability removed, for comparing stored and declared schemas."""
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    if isinstance(dt, T.TimestampNTZType):
        return "timestamp"
    return dt.simpleString()


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema.

    The stored schema (parquet footer) must list the declared columns with the
    declared types; otherwise :class:`SchemaMismatch` is raised before any row
    is read.  Extra stored columns are ignored.
    """
    schema = TABLES[name]
    path = table_path(root, name)
    if check:
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
        problems = []
        for field in schema.fields:
            if field.name not in stored:
                problems.append(f"missing column {field.name}")
            elif _shape(stored[field.name]) != _shape(field.dataType):
                problems.append(
                    f"column {field.name} is {stored[field.name].simpleString()}, "
                    f"expected {field.dataType.simpleString()}"
                )
        if problems:
            raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def stream_reader(spark: SparkSession, name: str, path: str, max_files_per_trigger: int | None = None,
                  max_bytes_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of table ``name`` from ``path`` with its declared schema.

    A limit on bytes applies where none on files is given.

    ``path`` is a folder that receives parquet files, or a single parquet file
    (then its folder is watched for files of that name only).
    """
    import os

    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    elif max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, base = os.path.split(local.rstrip("/"))
        return reader.option("pathGlobFilter", base).parquet(folder)
    return reader.parquet(path)
