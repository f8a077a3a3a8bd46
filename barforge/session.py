"""Session and work-folder helpers."""

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE on, UI off)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName("barforge")
    for k, v in {**DEFAULT_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only in
    local mode, where the driver machine is the whole cluster, is a fresh
    temporary folder taken when it is unset.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="barforge-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getConf().get("spark.checkpoint.dir", None) or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Jobs that run Python on executors (the live job's state function) need the
    package there. It is zipped into the checkpoint root, which executors can
    read, and added with ``addPyFile``.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(pkg)
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        # Only the driver reads this file; Spark serves it to the executors.
        root = tempfile.mkdtemp(prefix="barforge-pyfiles-")
    local = f"{root}/pyfiles-{uuid.uuid4().hex[:8]}/barforge.zip"
    os.makedirs(os.path.dirname(local), exist_ok=True)
    with zipfile.ZipFile(local, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(local)
    _SHIPPED.add(sc.applicationId)
