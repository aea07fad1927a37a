"""Row-per-host settings CSV files, the older form of the settings matrix.

Each file has a ``hostname`` column, a ``server_type`` column and one column per
setting. The row whose hostname is ``mandatory`` marks required columns with the
word ``mandatory``; the ``notes`` row and rows without a hostname are dropped.
Values are stripped of surrounding white space and empty ones become null.
Files are parsed per file with the ``csv`` module inside ``mapInPandas``
(quoted fields may span lines); everything after is Spark.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.session import checkpoint

LONG_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

PART_CELLS = 50_000  # cells that a task hands on at a time


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The cells of every file, in parts of bounded size."""
    cols = [f.name for f in LONG_SCHEMA.fields]

    def part(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=cols).astype({"row_no": "int32", "col_pos": "int32"})

    for pdf in batches:
        rows = []
        for source, text in zip(pdf["source"], pdf["text"]):
            reader = csv.reader(io.StringIO(text))
            header = [x.strip() for x in next(reader, [])]
            for row_no, record in enumerate(reader, start=1):
                for col_pos, name in enumerate(header):
                    value = record[col_pos] if col_pos < len(record) else None
                    rows.append((source, row_no, col_pos, name, value))
                if len(rows) >= PART_CELLS:
                    yield part(rows)
                    rows = []
        if rows:
            yield part(rows)


def read_host_csv_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Whole CSV files below ``path`` as (source, text) rows."""
    return (
        spark.read.option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path, wholetext=True)
        .select(F.col("_metadata.file_path").alias("source"), F.col("value").alias("text"))
    )


def scan_host_csv(files: DataFrame) -> DataFrame:
    """One row per (file, host, setting column) with the mandatory flag of its column.

    Columns: source, host_pos (0-based among kept host rows), host, col_pos,
    field, value (stripped, null when empty), mandatory.
    """
    long = checkpoint(files.select("source", "text").mapInPandas(_parse, LONG_SCHEMA))
    hostname = long.where(F.col("header") == "hostname").select(
        "source", "row_no", F.trim(F.col("value")).alias("hostname")
    )
    marks = (
        long.join(hostname.where(F.col("hostname") == "mandatory"), ["source", "row_no"])
        .where(F.trim("value") == "mandatory")
        .select("source", "col_pos", F.lit(True).alias("mandatory"))
    )
    hosts = hostname.where(
        F.col("hostname").isNotNull() & (F.col("hostname") != "") & ~F.col("hostname").isin("mandatory", "notes")
    )
    w = Window.partitionBy("source").orderBy("row_no")
    hosts = hosts.withColumn("host_pos", (F.row_number().over(w) - 1).cast("int"))
    value = F.regexp_replace("value", r"^\s+|\s+$", "")
    return (
        long.where(F.col("header") != "hostname")
        .join(hosts, ["source", "row_no"])
        .join(marks, ["source", "col_pos"], "left")
        .select(
            "source",
            "host_pos",
            F.col("hostname").alias("host"),
            "col_pos",
            F.col("header").alias("field"),
            F.when(value != "", value).alias("value"),
            F.coalesce("mandatory", F.lit(False)).alias("mandatory"),
        )
    )
