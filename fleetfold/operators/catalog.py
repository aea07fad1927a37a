"""Growing a sheet: new host columns from backups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfold.functions import strip_ws


def attach_host_facts(fields: DataFrame, cells: DataFrame, facts: DataFrame) -> DataFrame:
    """New cell rows for backed-up hosts that the site's sheet does not list yet.

    ``facts`` is (site, host, field, value) with ``site`` the sheet id as text.
    New hosts are appended after the sheet's last host column in name order and
    get one cell per catalog row, filled by a left join on the field name; facts
    for fields outside the catalog are dropped.
    """
    known = cells.select("sheet_id", "host").distinct()
    hosts = (
        facts.select(F.col("site").try_cast("bigint").alias("sheet_id"), "host")
        .where(F.col("sheet_id").isNotNull())
        .distinct()
        .join(known, ["sheet_id", "host"], "left_anti")
    )
    last = cells.groupBy("sheet_id").agg(F.max("host_pos").alias("last_pos"))
    w = Window.partitionBy("sheet_id").orderBy("host")
    new_hosts = hosts.join(last, "sheet_id").select(
        "sheet_id", "host", (F.col("last_pos") + F.row_number().over(w)).cast("int").alias("host_pos")
    )
    catalog = fields.select("sheet_id", "field_pos", strip_ws("field").alias("field"))
    values = facts.select(
        F.col("site").try_cast("bigint").alias("sheet_id"), "host", "field", "value"
    )
    grid = catalog.join(new_hosts, "sheet_id")
    return grid.join(values, ["sheet_id", "host", "field"], "left").select(
        "sheet_id", "field_pos", "host_pos", "host", "value"
    )


def fact_drift(fields: DataFrame, cells: DataFrame, facts: DataFrame) -> DataFrame:
    """Settings where a host's backup disagrees with its sheet.

    For hosts listed in their site's sheet (matched on the column header), each
    backed-up fact whose field is in the catalog is compared with the host's
    normalized cell. ``status`` is ``missing`` when the sheet cell is empty and
    ``differs`` when both hold different text; agreeing settings give no row.
    """
    from fleetfold.functions import normalize_cell

    catalog = fields.select("sheet_id", "field_pos", strip_ws("field").alias("field")).dropDuplicates(
        ["sheet_id", "field_pos"]
    )
    sheet = cells.join(catalog, ["sheet_id", "field_pos"]).select(
        "sheet_id", "host_pos", "host", "field_pos", "field", normalize_cell("value").alias("sheet_value")
    )
    backed = facts.select(
        F.col("site").try_cast("bigint").alias("sheet_id"),
        "host",
        "field",
        normalize_cell("value").alias("backup_value"),
    ).where(F.col("backup_value").isNotNull())
    joined = sheet.join(backed, ["sheet_id", "host", "field"])
    status = (
        F.when(F.col("sheet_value").isNull(), F.lit("missing"))
        .when(F.col("sheet_value") != F.col("backup_value"), F.lit("differs"))
    )
    return joined.select(
        "sheet_id", "host_pos", "host", "field_pos", "field", "sheet_value", "backup_value", status.alias("status")
    ).where(F.col("status").isNotNull())
