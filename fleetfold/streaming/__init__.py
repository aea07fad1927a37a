"""Structured Streaming jobs that keep fleet tables current as files arrive.

Each job reads a folder of files as a stream and keeps what it must remember in
Spark's state store: the deciding poll per stack, the session ids already
counted, the workbook keys already processed. Every batch adds the rows that it
changed to a Parquet table, under its batch number; readers take the latest row
of each key. A batch that is repeated after a failure adds the same rows again,
which changes nothing, and the stream checkpoint makes a restart resume where it
stopped.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_batch(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Add the rows that a batch changed, in new files."""
    rows.write.parquet(f"{table_dir}/batch={batch_id}/attempt={uuid4().hex}")


def create_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> None:
    """Make sure that the table can be read before its first batch."""
    spark.createDataFrame([], schema).coalesce(1).write.mode("ignore").parquet(f"{table_dir}/batch=-1/attempt=none")


def latest_rows(spark: SparkSession, table_dir: str, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The current table: the row of each key that the latest batch with it has."""
    batch = T.StructField("batch", T.LongType())
    rows = spark.read.schema(T.StructType([*schema.fields, batch])).parquet(table_dir)
    values = [c for c in schema.names if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
    return latest.select(*keys, "latest.*").select(*schema.names)
