"""Jobs over probe session records and the stack status log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.operators import records, stacks
from fleetfold.session import work_dir
from fleetfold.sources.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "session_records")


def load_session_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, de-duplicated sessions; rows with a non-numeric bearer text are quarantined.

    The typed table is written once, partitioned by the file's date so readers
    of a time range prune whole folders, and read back, so the quarantine and
    the result share one pass over the records. Within a date, sessions for the
    quarantine have a folder of their own, so only these are read to fill it.
    Rows are gathered by folder before the write, so a date gets a handful of files
    instead of one per task, and the rebalance splits a busy date over several
    tasks. The positions of the columns are written beside it, as record files are
    addressed by position.
    """
    table = _records(spark, root)
    loaded = records.load_session_records(table)
    out = work_dir(spark, "sessions")
    positions = spark.createDataFrame(records.column_positions(table), "position int, name string")
    positions.write.parquet(f"{out}/columns")
    (
        loaded.withColumns({"file_date": F.to_date("file_hour"), "bad_bearers": records.has_bad_bearers()})
        .hint("rebalance", "file_date", "bad_bearers")
        .write.mode("overwrite")
        .partitionBy("file_date", "bad_bearers")
        .parquet(f"{out}/sessions")
    )
    stored = spark.read.parquet(f"{out}/sessions")
    suspects = stored.where(F.col("bad_bearers").cast("boolean")).select(*loaded.columns)
    records.bad_bearers(suspects).write.mode("overwrite").parquet(f"{out}/quarantine")
    return stored.select(*loaded.columns)


def session_rollup(spark: SparkSession, root: str) -> DataFrame:
    return records.session_rollup(_records(spark, root))


def probe_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return records.probe_value_counts(_records(spark, root))


def blank_probe_count(spark: SparkSession, root: str) -> DataFrame:
    return records.blank_probe_count(_records(spark, root))


def late_session_files(spark: SparkSession, root: str) -> DataFrame:
    return records.late_session_files(_records(spark, root))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stack_events")


def current_stacks(spark: SparkSession, root: str) -> DataFrame:
    return stacks.current_stacks(_events(spark, root))


def stack_outputs(spark: SparkSession, root: str) -> DataFrame:
    return stacks.stack_outputs(_events(spark, root))


def stack_parameters(spark: SparkSession, root: str) -> DataFrame:
    return stacks.stack_parameters(_events(spark, root))


def stack_launch_parameters(spark: SparkSession, root: str) -> DataFrame:
    return stacks.stack_launch_parameters(_events(spark, root))


def stack_operations(spark: SparkSession, root: str) -> DataFrame:
    return stacks.stack_operations(_events(spark, root))


def server_peak_sessions(spark: SparkSession, root: str) -> DataFrame:
    """How many sessions each probe server handled at once at its busiest moment."""
    return records.server_peak_sessions(_records(spark, root))
