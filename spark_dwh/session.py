"""Session construction and lineage helpers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "spark_dwh",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC clock, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and stream checkpoints below it, so it must be a
    location every executor can reach (HDFS, object store).  When the setting is absent
    we fail rather than guess a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        # Spark runs in this one process, so a fresh local folder is shared by every task.
        root = tempfile.mkdtemp(prefix="run-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint root for one job's intermediate table.

    Only the name is made here; Spark's writers create the folder in whatever file system
    the root names.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` in the shared checkpoint folder.

    Used where a result feeds several later steps or a long lineage would otherwise be
    recomputed after an executor loss.  Unlike a table written and read back, the
    checkpoint keeps the result's partitioning, so a following aggregation on the same
    keys needs no shuffle.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Operators that run Python in tasks (``mapInPandas``, ``applyInPandas``, Pandas UDFs)
    reference their functions by module name, so the workers need the package.  The archive
    is built in the driver's temporary folder; ``addPyFile`` sends it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    base = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), "spark_dwh")
    sc.addPyFile(shutil.make_archive(os.path.abspath(base), "zip", os.path.dirname(package), os.path.basename(package)))
    _SHIPPED.add(sc.applicationId)
