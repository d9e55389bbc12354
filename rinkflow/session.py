"""Session settings the library relies on, and the shared scratch location.

JSON semantics depend on three SQL settings: ANSI casts (bad text fails a
cast instead of turning into NULL), UTC as the session time zone, and
duplicate-key tolerance in ``parse_json`` (the last value of a repeated key
wins). They are set at run time because the caller owns the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A union of two shuffled tables would count as shuffled itself, although
    # adaptive execution merges the partitions of each side on its own. A
    # shuffle after it would be left out and rows of one key stay apart.
    "spark.sql.unionOutputPartitioning": "false",
    # Documents and shifts take up to a hundred times the room of their compressed
    # files, by which Spark measures what one task reads, and a batch of rows is
    # held as a whole. These keep a task's memory bounded, however large the tables are.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings every rinkflow job needs; returns the session."""
    for key, value in SQL_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    _ship_by_value()
    return spark


def _ship_by_value() -> None:
    """Pickle this package's functions by value for Python workers, so
    executors need not have rinkflow installed."""
    import rinkflow
    from pyspark import cloudpickle

    if "rinkflow" not in getattr(cloudpickle.cloudpickle, "_PICKLE_BY_VALUE_MODULES", set()):
        cloudpickle.register_pickle_by_value(rinkflow)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach.
    Only a single-machine (``local``) session without the setting gets a
    fresh temporary folder, which is then registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "reachable by all executors"
            )
        root = tempfile.mkdtemp(prefix="rinkflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/rinkflow/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs accept a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
