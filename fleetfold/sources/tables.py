"""Named Parquet tables of a fleet data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Explicit schemas of the fleet tables; reading with them keeps jobs stable
# when a folder holds files written by different producers.
SCHEMAS: dict[str, T.StructType] = {
    "uploads": T.StructType(
        [
            T.StructField("sheet_id", T.LongType()),
            T.StructField("object_key", T.StringType()),
            T.StructField("bucket", T.StringType()),
            T.StructField("event_time", T.TimestampNTZType()),
            T.StructField("received_at", T.TimestampNTZType()),
            T.StructField("n_bytes", T.LongType()),
        ]
    ),
    "sheet_fields": T.StructType(
        [
            T.StructField("sheet_id", T.LongType()),
            T.StructField("field_pos", T.IntegerType()),
            T.StructField("server_type", T.StringType()),
            T.StructField("field", T.StringType()),
            T.StructField("default_value", T.StringType()),
            T.StructField("mandatory", T.StringType()),
        ]
    ),
    "sheet_cells": T.StructType(
        [
            T.StructField("sheet_id", T.LongType()),
            T.StructField("field_pos", T.IntegerType()),
            T.StructField("host_pos", T.IntegerType()),
            T.StructField("host", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    ),
    "backup_lines": T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "template_lines": T.StructType(
        [
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("line", T.StringType()),
        ]
    ),
    "session_records": T.StructType(
        [
            T.StructField("session_id", T.LongType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("start_time", T.TimestampNTZType()),
            T.StructField("end_time", T.TimestampNTZType()),
            T.StructField("cell_id", T.StringType()),
            T.StructField("conn_type", T.StringType()),
            T.StructField("subscriber", T.StringType()),
            T.StructField("probe", T.StringType()),
            T.StructField("flag", T.StringType()),
            T.StructField("bearers", T.StringType()),
        ]
    ),
    "stack_events": T.StructType(
        [
            T.StructField("stack_id", T.StringType()),
            T.StructField("observed_at", T.TimestampNTZType()),
            T.StructField("seq", T.LongType()),
            T.StructField("stack_status", T.StringType()),
            T.StructField(
                "stack_parameters",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("ParameterKey", T.StringType()),
                            T.StructField("ParameterValue", T.StringType()),
                        ]
                    )
                ),
            ),
            T.StructField(
                "outputs",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("OutputKey", T.StringType()),
                            T.StructField("OutputValue", T.StringType()),
                        ]
                    )
                ),
            ),
        ]
    ),
    "template_docs": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("path", T.StringType()),
            T.StructField("format", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "role_rules": T.StructType(
        [T.StructField("role", T.StringType()), T.StructField("field", T.StringType())]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A path pattern that matches the table itself.

    File streams take a folder or a pattern, not a single file. This one finds
    the table whether it is one file or a folder of part files.
    """
    return f"{table_path(root, name)[:-1]}[t]"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet table from ``root`` with its explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


# Folders that the sheets of a matrix table are dealt to.
SHEET_GROUPS = 512


def _sheet_group():
    return F.pmod("sheet_id", F.lit(SHEET_GROUPS)).cast("int")


def store_by_sheet(table: DataFrame, out: str) -> DataFrame:
    """Write a matrix table in folders by sheet, so that a few sheets can be read without the others."""
    grouped = table.withColumn("sheet_group", _sheet_group()).hint("rebalance", "sheet_group")
    grouped.sortWithinPartitions("sheet_group", "sheet_id").write.partitionBy("sheet_group").parquet(out)
    schema = T.StructType([*table.schema.fields, T.StructField("sheet_group", T.IntegerType())])
    return table.sparkSession.read.schema(schema).parquet(out)


def only_sheets(stored: DataFrame, sheets: DataFrame) -> DataFrame:
    """The rows of ``sheets`` (sheet_id) from a table of :func:`store_by_sheet`; other folders are not read.

    At most the numbers of all folders reach the driver.
    """
    groups = [r[0] for r in sheets.select(_sheet_group()).distinct().collect()]
    rows = stored.where(F.col("sheet_group").isin(groups)).drop("sheet_group")
    return rows.join(sheets.select("sheet_id").distinct(), "sheet_id", "left_semi")
