"""Session helpers: the shared folder for checkpoints and intermediate tables.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and write their stored
outputs below the folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; only a local session without one gets a
private folder, so tests and notebooks work out of the box.  On a cluster an
unset folder is an error, because a machine-local folder would not survive
the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only
    for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratewise-checkpoints-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder on shared storage "
        "(HDFS, S3, ...) so that checkpoints and job outputs survive executor loss"
    )


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared folder."""
    return f"{shared_dir(spark)}/ratewise/{name}-{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the session options the jobs are designed for (UTC time zone,
    adaptive execution with skew-join splitting, Arrow transfer)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ratewise`` importable by the Python workers of this session.

    The Arrow kernels (scoring, training, solving) run
    on the executors, and the session is supplied by the caller, so the
    package is zipped once per application on the driver and distributed
    with ``addPyFile``, as ``spark-submit --py-files`` would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import os
    import zipfile
    from pathlib import Path

    import ratewise

    root = Path(ratewise.__file__).parent
    target = os.path.join(tempfile.mkdtemp(prefix="ratewise-pyfiles-"), "ratewise.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(root.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, str(Path("ratewise") / path.relative_to(root)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
