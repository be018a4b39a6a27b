"""Where jobs keep their durable intermediate files.

Jobs that write tables, envelopes, reports or streaming checkpoints put
them under the cluster's shared checkpoint folder (``spark.checkpoint.dir``
or the SparkContext checkpoint directory). On a local session with no
such folder set, a fresh temporary folder is made and registered as the
checkpoint directory; on a cluster the setting is required, since a
machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
#: Narrow tables up to this many rows are sent to every executor.


def work_dir(spark: SparkSession) -> str:
    """The shared folder for durable job output, set up if missing locally."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if path:
        # SparkContext appends a per-application sub-folder; use its parent.
        return os.path.dirname(path.rstrip("/"))
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder (e.g. on HDFS or S3) "
            "for jobs that persist intermediate results"
        )
    local = tempfile.mkdtemp(prefix="emotide-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job under :func:`work_dir`."""
    base = work_dir(spark)
    return f"{base.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it from there.

    This cuts the lineage: after the loss of an executor later steps read the
    files again instead of repeating the work before them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast if a stored table is small; otherwise Spark shuffles both sides."""
    return F.broadcast(table) if table.count() <= max_rows else table


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


_SHIPPED: set = set()


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per application.

    Python UDFs defined in this package are unpickled on executors by
    module name, so the executors must be able to import it. On a cluster
    the package is expected to be installed on the executors (or submitted
    with ``--py-files``). On a local session where it is not installed as a
    site package, a zip of its sources is added with ``addPyFile``.
    """
    import site
    import sysconfig
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED or not sc.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    installed = [sysconfig.get_paths()["purelib"], *site.getsitepackages()]
    if any(package_dir.startswith(os.path.abspath(p) + os.sep) for p in installed):
        _SHIPPED.add(app)
        return
    parent = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="emotide-pyfiles-"), "emotide.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
