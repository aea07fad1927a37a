"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfold.session import work_dir

# Words are runs of characters other than the six ASCII white-space characters.
# bytes.split() separates exactly at those, so Python code splits encoded text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def store(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    The lineage is cut, later reads skip unneeded columns, and a lost executor
    costs no more than rereading the file.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def training_rows(doc_id: Column, folds: int, held_out: int) -> tuple[Column, Column]:
    """(held out, training) flags from the checksum of the id written as text.

    A null id belongs to no fold: it is neither held out nor trained on.
    """
    fold = F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)
    held = F.coalesce(fold == held_out, F.lit(False))
    return held, F.coalesce(fold != held_out, F.lit(False))


def packed(columns: list[str]) -> Column:
    """Input columns as the one column ``_in``, so that none clashes with an operator's own.

    Selecting ``_in.*`` brings them back.
    """
    return F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_in")


def unused_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores put before it until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
