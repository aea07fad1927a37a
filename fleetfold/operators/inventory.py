"""Host inventories and rendered configuration files.

Inventory rows are (sheet_id, market, section, member); a null member marks a
section that exists without members. Files are rows (…, path, content): one row
per logical file, rendered with ordered ``array_sort``/``array_join`` so the text
is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfold.functions import is_missing, missing_to_null
from fleetfold.operators.matrix import explode_roles
from fleetfold.operators.templates import scan_inventory_templates, template_file, template_site


def inventory_hosts(cells: DataFrame) -> DataFrame:
    """Per host column: inventory member name, market and submarket."""
    ident = cells.where(F.col("field_pos").isin(0, 3, 4))
    return ident.groupBy("sheet_id", "host_pos").agg(
        F.max("host").alias("host"),
        F.max(F.when((F.col("field_pos") == 0) & ~is_missing("value"), F.col("value"))).alias("name"),
        F.max(F.when(F.col("field_pos") == 3, missing_to_null("value"))).alias("market"),
        F.max(F.when(F.col("field_pos") == 4, missing_to_null("value"))).alias("submarket"),
    ).select(
        "sheet_id",
        "host_pos",
        F.coalesce("name", "host").alias("member"),
        "market",
        "submarket",
    )


def group_hierarchy(cells: DataFrame, hosts: DataFrame | None = None) -> DataFrame:
    """Market sections, or ``<market>:children`` over submarket sections.

    A sheet uses submarket sections as soon as any of its hosts has one; hosts
    without a submarket then sit directly under their market. Submarkets are
    grouped within their own market. ``hosts`` (from :func:`inventory_hosts`)
    may be passed in when the caller already has it.
    """
    if hosts is None:
        hosts = inventory_hosts(cells)
    has_sub = hosts.groupBy("sheet_id").agg(F.bool_or(F.col("submarket").isNotNull()).alias("has_sub"))
    h = hosts.where(F.col("market").isNotNull()).join(has_sub, "sheet_id")
    flat = h.where(~F.col("has_sub") | F.col("submarket").isNull()).select(
        "sheet_id", "market", F.col("market").alias("section"), "member"
    )
    sub = h.where(F.col("has_sub") & F.col("submarket").isNotNull())
    children = sub.select(
        "sheet_id",
        "market",
        F.concat("market", F.lit(":children")).alias("section"),
        F.col("submarket").alias("member"),
    )
    members = sub.select("sheet_id", "market", F.col("submarket").alias("section"), "member")
    return flat.unionByName(children).unionByName(members).distinct()


def inventory_template_sections(template_lines: DataFrame) -> DataFrame:
    """Per sheet, the sections and members of its ``hosts.ini`` template."""
    ini = scan_inventory_templates(
        template_lines.where(template_file() == "hosts.ini")
    ).select(
        template_site().try_cast("bigint").alias("sheet_id"),
        "section",
        F.when(
            F.col("key").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ""),
            F.concat("key", F.lit(" = "), "value"),
        )
        .otherwise(F.col("key"))
        .alias("member"),
    )
    headers = ini.select("sheet_id", "section", F.lit(None).cast("string").alias("member"))
    return ini.unionByName(headers).where(F.col("sheet_id").isNotNull()).distinct()


def build_inventory(cells: DataFrame, template_lines: DataFrame) -> DataFrame:
    """Per sheet and market: template sections, hosts under upper-cased roles, groups."""
    all_hosts = inventory_hosts(cells)
    hosts = all_hosts.where(F.col("market").isNotNull())
    markets = hosts.select("sheet_id", "market").distinct()
    tmpl = inventory_template_sections(template_lines).join(markets, "sheet_id")
    roles = explode_roles(cells).select("sheet_id", "host_pos", "role")
    by_role = roles.join(hosts, ["sheet_id", "host_pos"]).select(
        "sheet_id", "market", F.upper("role").alias("section"), "member"
    )
    groups = group_hierarchy(cells, all_hosts)
    return (
        tmpl.select("sheet_id", "market", "section", "member")
        .unionByName(by_role)
        .unionByName(groups)
        .distinct()
    )


def render_ini(inventory: DataFrame, keys: list[str]) -> DataFrame:
    """One INI text per group of ``keys``: sorted sections, sorted distinct members.

    Members are first gathered per section (map-side ``collect_set``), then the
    sections of one file are ordered and joined.
    """
    per_section = inventory.groupBy(*keys, "section").agg(
        F.array_sort(F.collect_set("member")).alias("members")
    )
    text = F.concat(
        F.lit("["),
        F.col("section"),
        F.lit("]\n"),
        F.array_join(F.transform("members", lambda m: F.concat(m, F.lit("\n"))), ""),
        F.lit("\n"),
    )
    per_section = per_section.select(*keys, F.struct("section", text.alias("text")).alias("s"))
    per_file = per_section.groupBy(*keys).agg(F.array_sort(F.collect_list("s")).alias("sections"))
    return per_file.select(
        *keys, F.array_join(F.transform("sections", lambda s: s["text"]), "").alias("content")
    )


def ini_lines(inventory: DataFrame, keys: list[str]) -> DataFrame:
    """The INI text of :func:`render_ini` as ordered lines, one row per line.

    Columns: ``keys``, section, order, line. Per section: its header, its
    distinct members, then a blank line; ``order`` (section, kind, member)
    sorts them in binary order. A section with a very large member list is
    never gathered into one row.
    """
    members = (
        inventory.where(F.col("member").isNotNull()).select(*keys, "section", "member").distinct()
    )
    sections = inventory.select(*keys, "section").distinct()

    def line(df, kind, text):
        member = F.col("member") if "member" in df.columns else F.lit("")
        return df.select(*keys, "section", F.array("section", F.lit(kind), member).alias("order"), text.alias("line"))

    return (
        line(sections, "0", F.concat(F.lit("["), F.col("section"), F.lit("]")))
        .unionByName(line(members, "1", F.col("member")))
        .unionByName(line(sections, "2", F.lit("")))
    )


def _inventory_path():
    return F.concat(F.lit("production_"), F.lower("market")).alias("path")


def inventory_file_lines(inventory: DataFrame) -> DataFrame:
    """The files of :func:`write_inventory_files` as ordered lines (sheet_id, path, order, line).

    Markets whose lower-cased names meet on one path follow each other whole.
    """
    market = F.array(F.coalesce(F.col("market"), F.lit("")))
    return ini_lines(inventory, ["sheet_id", "market"]).select(
        "sheet_id", _inventory_path(), F.concat(market, "order").alias("order"), "line"
    )


def write_inventory_files(inventory: DataFrame) -> DataFrame:
    """One ``production_<market>`` inventory file per sheet and market."""
    files = render_ini(inventory, ["sheet_id", "market"])
    return files.select("sheet_id", "market", _inventory_path(), "content")
