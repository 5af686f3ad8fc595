"""Spark session settings and shared storage locations.

Every job in the library is a plain ``DataFrame -> DataFrame`` function; only
this module knows how a session should be configured.  Jobs that must cut a
long lineage or land an intermediate table use :func:`shared_dir`, which
resolves a folder under the cluster's ``spark.checkpoint.dir`` so that every
executor (and a restarted job) can see it.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution with skew
# handling, and ANSI-off-safe expressions (the library uses try_* functions).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session's configuration.  A
    session that names no folder (a unit test, a laptop) gets one under the
    system temp folder; on a cluster the setting is present and used as is.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        root = tempfile.mkdtemp(prefix="quarry-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def shared_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder under the shared checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    leaf = list(parts)
    if unique:
        leaf.append(uuid.uuid4().hex[:12])
    return os.path.join(root, *leaf) if "://" not in root else "/".join([root.rstrip("/"), *leaf])


def cut_lineage(df):
    """Materialise a DataFrame in the shared checkpoint folder.

    Uses reliable ``checkpoint()`` so a lost executor does not force the whole
    upstream plan to be recomputed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, name: str = "stored", part: str | None = None, dealt: bool = False):
    """Write a DataFrame to the shared folder once and read it back, with only the columns each use needs.

    With ``part``, a column of few values, rows with the same value are stored together; ``dealt`` says that they
    already lie together, so they aren't shuffled.
    """
    out = shared_dir(df.sparkSession, name)
    rows = df.hint("rebalance", part) if part and not dealt else df
    (rows.write.partitionBy(part) if part else rows.write).parquet(out, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(out)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable in Python workers that run pandas code.

    The package is zipped once per application and handed to ``addPyFile``, which serves it from
    the driver to every executor, whatever the shared folder's file system.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import tempfile
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-package-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, dirs, files in os.walk(pkg_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def ensure_utc(spark: SparkSession) -> None:
    """Jobs compute calendar dates in UTC; pin the session time zone if the caller has not."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
