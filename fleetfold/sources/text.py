"""Trees of text files (backups, templates) as numbered lines."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(
    spark: SparkSession, path: str, glob: str | None = None, relative_to: str | None = None
) -> DataFrame:
    """(file_path, line_no, line) for every line of every file below ``path``.

    Files go through Spark's line reader, so a large file is split over tasks
    like any other text input and no file is held as one string. Lines are
    split at ``\n`` (a trailing ``\r`` is dropped) and numbered from 1; a final
    line break gives no extra line and an empty file gives no lines.

    Numbering needs no sort of a file: inside one split of a file the reader
    yields lines in file order with consecutive ``monotonically_increasing_id``
    values, so a line's number is its offset in its split plus the lines of
    the file's earlier splits, summed by a window over one row per split. With
    ``relative_to``, file paths are made relative to that folder, so they match
    the layout the extractors expect (``backups/site-<id>/<host dir>/<file>``).
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_id"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
    splits = raw.groupBy("file_path", "_split").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "_split", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    lines = raw.join(splits, ["file_path", "_split"]).select(
        "file_path",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("int").alias("line_no"),
        "line",
    )
    if relative_to:
        folder = re.sub(r"^[A-Za-z][\w+.-]*:", "", relative_to).strip("/")
        lines = lines.withColumn(
            "file_path", F.regexp_replace("file_path", "^.*?" + re.escape(folder) + "/", "")
        )
    return lines
