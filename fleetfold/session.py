"""Session settings and shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "fleetfold", driver_memory: str = "4g"
):
    """A session with adaptive execution on; used by tests and local runs.

    In local mode the driver is also the only executor, so it gets more than the
    1 GB default heap.
    """
    return (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and keep stream state there, so it must be storage every
    executor sees. Only a local-mode session without the setting gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="fleetfold-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for intermediates read more than once; after a lost executor, work
    restarts from the checkpoint instead of from the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


ROWS_PER_TASK = 500_000


def task_count(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks keep each at about ``rows`` rows of ``df`` (``ROWS_PER_TASK`` if not given).

    Well-compressed tables hold very many rows in one file split, and shuffles
    have a fixed number of parts, so a task's memory would grow with the table.
    The rows are counted, which a Parquet table answers from its footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // (rows or ROWS_PER_TASK)))


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Deal ``df`` by ``keys`` to tasks of about ``rows`` rows."""
    return df.repartition(task_count(df, rows), *keys)
