"""Writing, copying and removing named objects under a store root, on executors.

A store root is any URI that ``pyarrow.fs`` understands (a local or mounted
folder, ``s3://``, ``gs://``, ``hdfs://``...).  An object lives at
``{root}/{container}/{path}``.  Each object is written under a temporary
name in its own folder and then renamed, so a reader never sees a partial
file and a retried task rewrites the same name.  The work is a
``mapInPandas`` over plan rows: one status row per object comes back, and
nothing passes through the driver.
"""

from __future__ import annotations

import functools
import hashlib
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supplyline.functions.runs import key_runs
from supplyline.session import materialize, python_partitions, ship_package

STATUS_SCHEMA = T.StructType([
    T.StructField("container", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("error", T.StringType()),
])

#: Bytes of a file that are read at a time.
PIECE = 8 << 20


def filesystem(root: str):
    """``(filesystem, base path)`` for a store root URI or plain local path."""
    import pyarrow.fs as pafs

    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    if root.startswith("file:"):
        return pafs.LocalFileSystem(), root[len("file:"):]
    return pafs.LocalFileSystem(), root


def object_location(base: str, container: str, path: str) -> str:
    return f"{base.rstrip('/')}/{container}/{path}"


def _safe(path: str) -> bool:
    parts = path.split("/")
    return bool(path) and not path.startswith("/") and all(p not in ("", ".", "..") for p in parts)


def _put(fs, location: str, data: bytes) -> None:
    folder, name = location.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(tmp) as out:
        out.write(data)
    fs.move(tmp, location)


def _copy(source_fs, source: str, fs, location: str) -> None:
    """Copy a file of any size in pieces."""
    folder, name = location.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with source_fs.open_input_stream(source) as inp, fs.open_output_stream(tmp) as out:
        while chunk := inp.read(PIECE):
            out.write(chunk)
    fs.move(tmp, location)


def _with_carry(carry: list[str], plan: DataFrame) -> T.StructType:
    fields = [plan.schema[c] for c in carry]
    return T.StructType(fields + list(STATUS_SCHEMA.fields))


def write_objects(plan: DataFrame, root: str, carry: list[str] | None = None) -> DataFrame:
    """Write ``payload`` (string or binary) of each ``(container, path)`` row; one status per row.

    Columns named in ``carry`` (such as a request id) are passed through to the
    status rows, so two plan rows aiming at the same object each get their own.
    """
    ship_package(plan.sparkSession)
    carry = carry or []

    def run(batches):
        fs, base = filesystem(root)
        for pdf in batches:
            status, errors = [], []
            for c, p, payload in zip(pdf["container"], pdf["path"], pdf["payload"]):
                try:
                    if not isinstance(c, str) or not isinstance(p, str) or not _safe(c) or not _safe(p):
                        raise ValueError("unsafe or empty object name")
                    data = payload.encode("utf-8") if isinstance(payload, str) else bytes(payload)
                    _put(fs, object_location(base, c, p), data)
                    status.append("written")
                    errors.append(None)
                except Exception as exc:  # reported per object, the job goes on
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = {c: pdf[c] for c in carry}
            out.update({"container": pdf["container"], "path": pdf["path"], "status": status, "error": errors})
            yield pd.DataFrame(out)

    return plan.select(*carry, "container", "path", "payload").mapInPandas(run, _with_carry(carry, plan))


def copy_objects(plan: DataFrame, source_root: str, root: str, carry: list[str] | None = None) -> DataFrame:
    """Copy ``source_root/source_path`` to ``root/container/path`` for each row, overwriting."""
    ship_package(plan.sparkSession)
    carry = carry or []

    def run(batches):
        import pyarrow.fs as pafs

        src_fs, src_base = filesystem(source_root)
        fs, base = filesystem(root)
        for pdf in batches:
            status, errors = [], []
            for s, c, p in zip(pdf["source_path"], pdf["container"], pdf["path"]):
                try:
                    if not isinstance(s, str) or not _safe(s.replace("\\", "/")):
                        raise ValueError("unsafe or empty source path")
                    if not _safe(c) or not _safe(p):
                        raise ValueError("unsafe or empty object name")
                    src = f"{src_base.rstrip('/')}/{s}"
                    if src_fs.get_file_info(src).type != pafs.FileType.File:
                        status.append("missing_source")
                        errors.append(src)
                        continue
                    _copy(src_fs, src, fs, object_location(base, c, p))
                    status.append("copied")
                    errors.append(None)
                except Exception as exc:  # reported per object, the job goes on
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
            out = {c: pdf[c] for c in carry}
            out.update({"container": pdf["container"], "path": pdf["path"], "status": status, "error": errors})
            yield pd.DataFrame(out)

    cols = carry + [c for c in ("source_path", "container", "path") if c not in carry]
    return plan.select(*cols).mapInPandas(run, _with_carry(carry, plan))


RUN_TOKEN = ".supplyline-run"


def claim_store(root: str, run_id: str) -> None:
    """Mark a store root as created by this run; only such roots accept deletions."""
    fs, base = filesystem(root)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base.rstrip('/')}/{RUN_TOKEN}") as out:
        out.write(run_id.encode("utf-8"))


def owns_store(fs, base: str, run_id: str) -> bool:
    """Whether this run created the store root."""
    try:
        with fs.open_input_stream(f"{base.rstrip('/')}/{RUN_TOKEN}") as inp:
            return inp.read().decode("utf-8") == run_id
    except OSError:
        return False


def delete_objects(plan: DataFrame, root: str, run_id: str, enabled: bool = False) -> DataFrame:
    """Apply a deletion plan of ``(container, path)`` rows under ``root``.

    Dry run unless ``enabled``: each row reports ``would_delete`` or
    ``missing``.  When enabled, objects are removed only from a store root that
    this same run created (see :func:`claim_store`); any other root is refused
    and reported per row, so data the run did not make is never removed.
    """
    ship_package(plan.sparkSession)

    def run(batches):
        import pyarrow.fs as pafs

        fs, base = filesystem(root)
        owned = owns_store(fs, base, run_id)
        for pdf in batches:
            status, errors = [], []
            for c, p in zip(pdf["container"], pdf["path"]):
                loc = object_location(base, c, p) if isinstance(c, str) and isinstance(p, str) else None
                exists = loc is not None and _safe(p) and fs.get_file_info(loc).type == pafs.FileType.File
                if not exists:
                    status.append("missing")
                    errors.append(None)
                elif not enabled:
                    status.append("would_delete")
                    errors.append(None)
                elif not owned:
                    status.append("refused")
                    errors.append("store root was not created by this run")
                else:
                    fs.delete_file(loc)
                    status.append("deleted")
                    errors.append(None)
            yield pd.DataFrame({"container": pdf["container"], "path": pdf["path"], "status": status, "error": errors})

    return plan.select("container", "path").mapInPandas(run, STATUS_SCHEMA)


def materialize_store(blobs: DataFrame, root: str) -> DataFrame:
    """Write every listed blob's bytes under ``root`` (a working copy of a store)."""
    return write_objects(blobs.select("container", "path", blobs["content"].alias("payload")), root)


LISTING = "container string, path string, length long, modified timestamp"


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object below ``root`` as ``container, path, length, modified``, without reading any.

    The executors list one level of folders after another, so neither the driver
    nor a task holds the whole listing. Empty files and names that begin with ``_``
    or ``.`` are listed as well; files beside the containers are not objects.
    """
    ship_package(spark)

    def visit(batches):
        import pyarrow.fs as pafs

        fs, base = filesystem(root)
        start = len(base.rstrip("/")) + 1
        for pdf in batches:
            for folder in pdf["path"]:
                found = fs.get_file_info(pafs.FileSelector(f"{base.rstrip('/')}/{folder}".rstrip("/")))
                yield pd.DataFrame({
                    "folder": [f.type == pafs.FileType.Directory for f in found], "path": [f.path[start:] for f in found],
                    "length": pd.array([f.size for f in found], "Int64"),
                    "modified": pd.Series([f.mtime for f in found], dtype="datetime64[us, UTC]")})

    levels, folders = [], spark.createDataFrame([("",)], "path string")
    while True:
        level = materialize(folders.repartition("path").mapInPandas(
            visit, "folder boolean, path string, length long, modified timestamp"), "listing")
        levels.append(level.filter("NOT folder"))
        folders = level.filter("folder").select("path")
        if folders.isEmpty():
            break
    found = functools.reduce(DataFrame.unionByName, levels).filter(F.col("path").contains("/"))
    return found.select(F.substring_index("path", "/", 1).alias("container"),
                        F.expr("substr(path, instr(path, '/') + 1)").alias("path"), "length", "modified")


def digest_objects(listing: DataFrame, root: str) -> DataFrame:
    """``container, path, size, sha256`` of listed objects of any size, read in pieces; a vanished object has nulls."""
    ship_package(listing.sparkSession)

    def digest(batches):
        fs, base = filesystem(root)
        for pdf in batches:
            sizes, digests = [], []
            for c, p in zip(pdf["container"], pdf["path"]):
                size, state = 0, hashlib.sha256()
                try:
                    with fs.open_input_stream(object_location(base, c, p)) as inp:
                        while piece := inp.read(PIECE):
                            size += len(piece)
                            state.update(piece)
                except FileNotFoundError:
                    size = state = None
                sizes.append(size)
                digests.append(state and state.hexdigest())
            yield pdf.assign(size=pd.array(sizes, "Int64"), sha256=digests)

    rows = listing.select("container", "path").repartition(python_partitions(listing.sparkSession))
    return rows.mapInPandas(digest, "container string, path string, size long, sha256 string")


def perform_steps(steps: DataFrame, source_root: str, root: str, records: str, run_id: str) -> DataFrame:
    """Carry out steps on objects and record them, so that none is repeated after a stop.

    A row has ``container, path``, a ``batch`` number and what to do: store
    ``payload``, copy ``source_path`` from ``source_root``, or delete where both are
    null. When all steps of a batch are done, a file named after it is written below
    ``records``; a batch that has one is skipped. Deleting needs a store root that
    ``run_id`` created. Returns ``batch, steps, failed`` and the first ``error``.
    """
    ship_package(steps.sparkSession)

    def perform(batches):
        source_fs, source_base = filesystem(source_root)
        fs, base = filesystem(root)
        record_fs, record_base = filesystem(records)
        owned = owns_store(fs, base, run_id)
        for (number,), rows in key_runs(batches, ["batch"]):
            record = f"{record_base.rstrip('/')}/{number}"
            if record_fs.get_file_info(record).is_file:
                continue
            errors = []
            for step in rows.itertuples(index=False):
                try:
                    if not _safe(step.container) or not _safe(step.path):
                        raise ValueError("unsafe or empty object name")
                    location = object_location(base, step.container, step.path)
                    if isinstance(step.payload, str):
                        _put(fs, location, step.payload.encode())
                    elif isinstance(step.source_path, str):
                        if not _safe(step.source_path):
                            raise ValueError("unsafe or empty source path")
                        _copy(source_fs, f"{source_base.rstrip('/')}/{step.source_path}", fs, location)
                    elif not owned:
                        raise PermissionError("store root was not created by this run")
                    elif fs.get_file_info(location).is_file:
                        fs.delete_file(location)
                except Exception as exc:  # reported per batch, the others go on
                    errors.append(f"{step.path}: {type(exc).__name__}: {exc}")
            if not errors:
                _put(record_fs, record, "\n".join(rows["path"]).encode())
            yield pd.DataFrame({"batch": [number], "steps": [len(rows)], "failed": [len(errors)], "error": [errors[0] if errors else None]})

    rows = steps.select("batch", "container", "path", "payload", "source_path")
    return (rows.repartition(python_partitions(steps.sparkSession), "batch").sortWithinPartitions("batch")
            .mapInPandas(perform, "batch long, steps long, failed long, error string"))
