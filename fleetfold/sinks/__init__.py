"""Writers for files that other tools read: text files and workbooks under their own names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfold.sinks.named_files import TextFiles, Workbooks


def writer_tasks(df: DataFrame) -> int:
    """Write tasks for many small files: one per shuffle partition, never fewer than the cores.

    An explicit count keeps adaptive execution from coalescing thousands of tiny
    files into a single writing task.
    """
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def _write(rows: DataFrame, source: type, columns: list[str], order: list[str], out_dir: str, **options) -> None:
    rows.sparkSession.dataSource.register(source)
    sorted_rows = rows.repartition(writer_tasks(rows), "path").sortWithinPartitions("path", *order)
    sorted_rows.select(*columns).write.format(source.name()).options(**options).mode("append").save(out_dir)


def write_text_files(texts: DataFrame, out_dir: str, path: Column, text: Column, order: list[str]) -> None:
    """Write the file ``out_dir/path`` for every path, its texts one after the other in ``order``.

    A file is written by one task from its sorted rows, so it can be larger than
    memory and its texts can be whole files, lines or parts of lines. Files of
    the same name are replaced, all others stay.
    """
    rows = texts.withColumns({"path": path, "text": text})
    _write(rows, TextFiles, ["path", "text"], order, out_dir)


def write_workbooks(cells: DataFrame, out_dir: str, sheet: str) -> None:
    """Write ``cells`` (path, row_pos, col_pos, value) as one ``.xlsx`` file per path.

    Every cell is text, in the worksheet ``sheet``. A null value is an absent cell.
    """
    columns = ["path", "row_pos", "col_pos", "value"]
    _write(cells.where("value IS NOT NULL"), Workbooks, columns, columns[1:3], out_dir, sheet=sheet)
