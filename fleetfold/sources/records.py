"""Probe record files: gzip CSV with a header row, columns addressed by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfold.sources.tables import SCHEMAS

# 0-based positions of the columns the probe runbooks read with awk: fields
# 11 (connection type), 14 (subscriber), 21 (probe), 56 (flag) and 57 (bearers).
RUNBOOK_POSITIONS = {10: "conn_type", 13: "subscriber", 20: "probe", 55: "flag", 56: "bearers"}


def read_record_files(
    spark: SparkSession, path: str, positions: dict[int, str] = RUNBOOK_POSITIONS, glob: str = "*.csv.gz"
) -> DataFrame:
    """Record files below ``path`` as rows of the named columns, picked by header position.

    ``positions`` maps a 0-based header position to a column name of the
    session records table. Files are gzip CSV with one header row; gzip is
    decoded by extension and every file is read by its own task, so hourly
    files of a whole fleet are read in parallel. Only the picked columns are
    parsed. Columns the table types (``session_id``, the start and end times)
    are converted, a value that does not convert becoming null; the rest stay
    text; an empty field reads as null, the CSV form of a missing value.
    ``source_file`` is the path of the file a row came from.
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("header", "true")
        .csv(path)
    )
    names = raw.columns
    types = {f.name: f.dataType for f in SCHEMAS["session_records"].fields}

    def pick(pos: int, name: str):
        c = F.col(f"`{names[pos]}`")
        t = types.get(name)
        if t is not None and t.simpleString() != "string":
            c = c.try_cast(t)
        return c.alias(name)

    return raw.select(
        *[pick(p, n) for p, n in sorted(positions.items())],
        F.col("_metadata.file_path").alias("source_file"),
    )


def header_positions(spark: SparkSession, path: str, glob: str = "*.csv.gz") -> list[tuple[int, str]]:
    """The record header as (0-based position, name) pairs, read from the first file's header row."""
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .option("header", "true")
        .csv(path)
    )
    return list(enumerate(raw.columns))
