"""Session helpers: a tuned SparkSession and the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_CONF = "supplyline.work.root"


def build_session(master: str | None = None, app_name: str = "supplyline",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings these jobs assume.

    Adaptive execution is on so that shuffle partition counts, join strategies
    and skewed partitions are decided at run time from real sizes.  All times
    are UTC.  The web UI stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or need scratch tables write below it, so every
    executor can read what another one wrote.  On a cluster the folder must be
    set; a session that runs in one process gets a temporary one.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
            folder = sc.getCheckpointDir()
    if not folder and re.fullmatch(r"local(\[[^]]*\])?", sc.master):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return folder


def work_root(spark: SparkSession) -> str:
    """Folder for output of jobs run without an explicit output root.

    ``supplyline.work.root`` wins when set; otherwise a folder below the
    shared checkpoint folder, unique to this application, is used.
    """
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if root:
        return root
    base = checkpoint_root(spark)
    root = f"{base.rstrip('/')}/supplyline-{spark.sparkContext.applicationId}"
    spark.conf.set(WORK_ROOT_CONF, root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work root for one run of a job."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to pyarrow's local file system."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs with pandas functions call this once per application; the package is
    zipped into the shared work folder and added to the SparkContext.  When the
    workers can already import it (installed on the cluster or on the
    ``PYTHONPATH``), nothing changes.
    """
    import io
    import zipfile

    import pyarrow.fs as pafs

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{work_root(spark).rstrip('/')}/pyfiles/supplyline.zip"
    fs, path = pafs.FileSystem.from_uri(target) if "://" in target or target.startswith("file:") \
        else (pafs.LocalFileSystem(), target)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path) as out:
        out.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(app)


def python_partitions(spark: SparkSession) -> int:
    """Partitions for stages that run Python over every row: the shuffle setting, and one per core at least."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def materialize(df, label: str):
    """Write ``df`` as a parquet table in the shared checkpoint folder and read it back.

    Used where several jobs read the same intermediate: unlike an RDD
    checkpoint, the table is columnar, so each reader scans only the columns
    it needs, and it survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/supplyline-tables/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
