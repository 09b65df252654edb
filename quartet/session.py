"""Session helpers: shared working folders and session settings the jobs rely on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "quartet", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at run
    time; skew-join splitting handles hot keys such as one large election.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without the
    setting (a test or a laptop run) gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="quartet-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_folder(spark: SparkSession, job: str, name: str) -> str:
    """The output folder ``name`` of ``job`` under the shared root."""
    return _join(checkpoint_root(spark), "quartet-output", job, name)


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared root."""
    return output_folder(spark, job, uuid.uuid4().hex[:12])


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers on every executor.

    Pandas UDFs that call helpers of this package need it on the executors; the
    package is zipped once per application on the Spark driver and added with
    ``addPyFile``, which serves it to every executor (as ``spark-submit
    --py-files`` does).
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="quartet-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "quartet"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="quartet")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
