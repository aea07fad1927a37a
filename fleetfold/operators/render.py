"""Variable files and editable matrix exports, rendered as text rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfold.functions import strip_ws


def name_owners(layers: DataFrame, settings: DataFrame) -> DataFrame:
    """Layers in which every row has a named owner, for writing them to files.

    Hosts without a market form one group, which has no file. Its values go to
    each of its hosts instead, unless the host has a value of its own.
    """
    shared = layers.where((F.col("level") == "market") & F.col("owner").isNull()).drop("owner", "host_pos")
    hosts = settings.where(F.col("market").isNull()).select("sheet_id", "host_pos", F.col("host").alias("owner"))
    own = layers.where(F.col("level") == "host").select("sheet_id", "host_pos", "field_pos")
    spread = (
        shared.join(hosts.distinct(), "sheet_id")
        .join(own, ["sheet_id", "host_pos", "field_pos"], "left_anti")
        .withColumn("level", F.lit("host"))
    )
    return layers.where(F.col("owner").isNotNull()).unionByName(spread.select(*layers.columns))


def write_var_files(layers: DataFrame, global_name: str = "fleet") -> DataFrame:
    """One ``field: value`` file per layer owner, lines in sheet order.

    The global file also lists the fields whose global value is null, as blank
    entries after the others. Market files go under ``group_vars/`` and host
    files under ``host_vars/``. Rows without an owner name have no file: pass the
    layers through :func:`name_owners` first.
    """
    rows = layers.where(F.col("owner").isNotNull()).select(
        "sheet_id",
        "level",
        "owner",
        "host_pos",
        F.struct(
            F.col("value").isNull().alias("blank"),
            F.col("field_pos"),
            F.concat(F.col("field"), F.lit(": "), F.coalesce("value", F.lit("")), F.lit("\n")).alias(
                "line"
            ),
        ).alias("entry"),
    ).where((F.col("level") == "global") | ~F.col("entry.blank"))
    files = rows.groupBy("sheet_id", "level", "owner", "host_pos").agg(
        F.array_sort(F.collect_list("entry")).alias("entries")
    )
    return files.select(
        "sheet_id",
        "level",
        "owner",
        "host_pos",
        _var_path(global_name).alias("path"),
        F.array_join(F.transform("entries", lambda e: e["line"]), "").alias("content"),
    )


def _pos_key(c):
    """A non-negative position as text that sorts in number order (null sorts first)."""
    return F.coalesce(F.lpad(c.cast("string"), 10, "0"), F.lit(""))


def var_file_lines(layers: DataFrame, global_name: str = "fleet") -> DataFrame:
    """The variable files of :func:`write_var_files` as ordered lines, one row per line.

    Columns: sheet_id, path, order, line. ``order`` (an array of texts) sorts
    the lines of one path: by host column (two hosts may share a name), blank
    entries last, then sheet order. No row holds a whole file.
    """
    rows = layers.where(F.col("owner").isNotNull()).where(
        (F.col("level") == "global") | F.col("value").isNotNull()
    )
    return rows.select(
        "sheet_id",
        _var_path(global_name).alias("path"),
        F.array(
            _pos_key(F.col("host_pos")),
            F.when(F.col("value").isNull(), F.lit("1")).otherwise(F.lit("0")),
            _pos_key(F.col("field_pos")),
        ).alias("order"),
        F.concat(F.col("field"), F.lit(": "), F.coalesce("value", F.lit(""))).alias("line"),
    )


def _var_path(global_name: str = "fleet"):
    return (
        F.when(F.col("level") == "global", F.lit(f"group_vars/{global_name}.yml"))
        .when(F.col("level") == "market", F.concat(F.lit("group_vars/"), "owner", F.lit(".yml")))
        .otherwise(F.concat(F.lit("host_vars/"), "owner", F.lit(".yml")))
    )


META_COLUMNS = ("server_type", "field", "default_value", "mandatory")


def sheet_table_cells(fields: DataFrame, cells: DataFrame) -> DataFrame:
    """Every cell of each sheet's field-by-host table (sheet_id, row_pos, col_pos, value).

    Row 0 is the header: four metadata names, then the host headers in column
    order. Below it, each field position that the sheet has in either table has a
    row, in order. Text is as stored, and what a table lacks is null. One row per
    cell, so a sheet can have any number of hosts; only the places of rows and
    columns are numbered per sheet.
    """
    sheets = fields.select("sheet_id").union(cells.select("sheet_id")).distinct()
    names = F.array(*[F.lit(c.replace("_", " ")) for c in META_COLUMNS])
    header = sheets.select("sheet_id", F.lit(0).alias("row_pos"), F.posexplode(names).alias("col_pos", "value"))

    def numbered(places: DataFrame, by: str, out: str, first: int) -> DataFrame:
        number = F.row_number().over(Window.partitionBy("sheet_id").orderBy(by))
        return places.withColumn(out, number + (first - 1))

    hosts = cells.groupBy("sheet_id", "host_pos").agg(F.min("host").alias("host"))
    hosts = numbered(hosts, "host_pos", "col_pos", len(META_COLUMNS))
    places = fields.select("sheet_id", "field_pos").union(cells.select("sheet_id", "field_pos")).distinct()
    places = numbered(places, "field_pos", "row_pos", 1)

    known = fields.groupBy("sheet_id", "field_pos").agg(F.max(F.struct(*META_COLUMNS)).alias("meta"))
    meta = places.join(known, ["sheet_id", "field_pos"], "left").select(
        "sheet_id", "row_pos", F.posexplode(F.array(*[F.col(f"meta.{c}") for c in META_COLUMNS])).alias("col_pos", "value")
    )
    values = cells.groupBy("sheet_id", "field_pos", "host_pos").agg(F.max("value").alias("value"))
    grid = places.join(hosts.select("sheet_id", "host_pos", "col_pos"), "sheet_id")
    grid = grid.join(values, ["sheet_id", "field_pos", "host_pos"], "left")
    columns = ["sheet_id", "row_pos", "col_pos", "value"]
    host_header = hosts.select("sheet_id", F.lit(0).alias("row_pos"), "col_pos", F.col("host").alias("value"))
    return header.union(host_header).union(meta).union(grid.select(*columns))


def sheet_table_lines(table: DataFrame) -> DataFrame:
    """The cells of :func:`sheet_table_cells` as one array per line (sheet_id, line_no, cells)."""
    cell = F.struct("col_pos", "value")
    lines = table.groupBy("sheet_id", F.col("row_pos").alias("line_no")).agg(F.array_sort(F.collect_list(cell)).alias("c"))
    return lines.select("sheet_id", "line_no", F.col("c.value").alias("cells"))


def csv_pieces(table: DataFrame) -> DataFrame:
    """``table`` with ``piece``: the cell as it stands in a CSV file, with what comes before and after it.

    A field is quoted if it holds a comma, quote or line break, so the pieces of a
    sheet, in order, make up its file and no line is ever put together.
    """
    value = F.coalesce("value", F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    before = F.when(F.col("col_pos") > 0, ",").when(F.col("row_pos") > 0, "\n").otherwise("")
    return table.withColumn("piece", F.concat(before, F.when(value.rlike('[",\\r\\n]'), quoted).otherwise(value)))


def export_sheet_wide(fields: DataFrame, cells: DataFrame, sheet_id: int) -> DataFrame:
    """One sheet as a wide DataFrame for editing, one column per host in sheet order.

    Columns are named by the hosts' headers; a header that is already taken gets
    the host's position behind it. Only the header row is gathered for this,
    which is as wide as the result.
    """
    one = cells.where(F.col("sheet_id") == sheet_id)
    meta = fields.where(F.col("sheet_id") == sheet_id).select(
        "field_pos", strip_ws("field").alias("field"), "server_type", "default_value", "mandatory"
    ).distinct()
    names, taken = {}, set(meta.columns)
    for pos, host in one.groupBy("host_pos").agg(F.min("host")).orderBy("host_pos").collect():
        name = host or "host"
        while name.lower() in taken:
            name = f"{name} ({pos})"
        taken.add(name.lower())
        names[pos] = name
    if not names:
        return meta.orderBy("field_pos")
    wide = one.groupBy("field_pos").pivot("host_pos", list(names)).agg(F.max("value"))
    return meta.join(wide, "field_pos", "left").orderBy("field_pos").toDF(*meta.columns, *names.values())
