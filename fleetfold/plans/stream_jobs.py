"""Streaming jobs over a table folder, run until all present files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetfold.session import work_dir
from fleetfold.sources.tables import table_pattern
from fleetfold.streaming import jobs as streams


def stream_current_stacks(spark: SparkSession, root: str) -> DataFrame:
    """Read the stack status log of ``root`` as a stream and publish current stacks."""
    base = work_dir(spark, "stream_stacks")
    streams.run_current_stacks(
        spark, table_pattern(root, "stack_events"), f"{base}/state", f"{base}/checkpoint"
    )
    return streams.current_stacks_table(spark, f"{base}/state")


def stream_session_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Read the session records of ``root`` as a stream and publish the rollup."""
    base = work_dir(spark, "stream_rollup")
    streams.run_session_rollup(
        spark, table_pattern(root, "session_records"), f"{base}/rollup", f"{base}/checkpoint"
    )
    return streams.rollup_table(spark, f"{base}/rollup")
