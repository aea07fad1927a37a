"""Key-value and INI templates, read from numbered text lines.

Lines arrive as (file_path, line_no, line), either from a table or from
:func:`fleetfold.sources.text.read_text_lines`. Parsing is per line with
built-in expressions; the only per-file step (carrying the current INI section
forward) is a blocked scan, so a very long file is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfold.functions import strip_ws
from fleetfold.operators.ordered import carry_forward


def scan_kv_templates(lines: DataFrame) -> DataFrame:
    """``key: value`` entries of every ``.tpt`` file, the last repeated key winning.

    A line counts when it holds a colon and does not begin with ``#``. This is
    not YAML: ``---`` and lines without a colon are skipped.
    """
    kv = lines.where(
        F.col("file_path").endswith(".tpt")
        & F.col("line").contains(":")
        & ~F.col("line").startswith("#")
    ).select(
        "file_path",
        "line_no",
        strip_ws(F.substring_index("line", ":", 1)).alias("key"),
        strip_ws(F.regexp_extract("line", r"(?s)^[^:]*:(.*)$", 1)).alias("value"),
    )
    return kv.groupBy("file_path", "key").agg(
        F.max_by("value", F.col("line_no")).alias("value"), F.max("line_no").alias("line_no")
    )


def scan_inventory_templates(lines: DataFrame) -> DataFrame:
    """Section and entry rows of every ``.ini`` file.

    Valueless keys keep a null value; a section without entries gives one row
    with null key, value and line_no; a repeated key keeps its last line.
    """
    ini = lines.where(F.col("file_path").endswith(".ini")).select(
        "file_path", "line_no", strip_ws("line").alias("text")
    )
    ini = ini.where(
        (F.col("text") != "") & ~F.col("text").startswith("#") & ~F.col("text").startswith(";")
    )
    header = F.regexp_extract("text", r"(?s)^\[(.*)\]\z", 1)
    is_header = F.col("text").rlike(r"(?s)^\[.*\]\z")
    tagged = carry_forward(
        ini.withColumn("is_header", is_header),
        ["file_path"],
        "line_no",
        F.when(F.col("is_header"), header),
        "section",
    ).where(F.col("section").isNotNull())
    body = ~F.col("is_header")
    delim = F.regexp_extract("text", r"^[^=:]*([=:])", 1)
    # Header lines carry a null key, so a section's own row groups apart from its entries.
    rows = tagged.select(
        "file_path",
        "section",
        F.when(body, F.col("line_no")).alias("line_no"),
        F.when(body, strip_ws(F.regexp_extract("text", r"^([^=:]*)", 1))).alias("key"),
        F.when(body & (delim != ""), strip_ws(F.regexp_extract("text", r"(?s)^[^=:]*[=:](.*)$", 1))).alias(
            "value"
        ),
    )
    per_key = rows.groupBy("file_path", "section", "key").agg(
        F.max_by("value", F.col("line_no")).alias("value"), F.max("line_no").alias("line_no")
    )
    n_keys = per_key.groupBy("file_path", "section").agg(F.count("key").alias("n_keys"))
    return (
        per_key.join(n_keys, ["file_path", "section"])
        .where(F.col("key").isNotNull() | (F.col("n_keys") == 0))
        .select("file_path", "section", "key", "value", F.col("line_no").cast("int").alias("line_no"))
    )


def template_site(path_col: str = "file_path"):
    """The site folder of a template path ``templates/<site>/<file>``."""
    return F.regexp_extract(F.col(path_col), r"(?:^|/)templates/([^/]+)/[^/]+$", 1)


def template_file(path_col: str = "file_path"):
    return F.substring_index(F.col(path_col), "/", -1)


def merged_template_entries(lines: DataFrame) -> DataFrame:
    """Per (site, key), ``host.tpt`` over ``group.tpt``; empty values are kept here."""
    kv = scan_kv_templates(lines)
    f = template_file()
    layered = kv.where(f.isin("host.tpt", "group.tpt")).select(
        template_site().alias("site"),
        "key",
        "value",
        F.when(f == "host.tpt", F.lit(0)).otherwise(F.lit(1)).alias("priority"),
    )
    return layered.groupBy("site", "key").agg(F.min_by("value", F.col("priority")).alias("value"))


def merge_template_layers(lines: DataFrame) -> DataFrame:
    """Merged entries per site, the host file winning even with an empty value.

    Entries whose merged value is empty are dropped only after the merge.
    """
    return merged_template_entries(lines).where(F.col("value") != "")


def update_field_catalog(lines: DataFrame, fields: DataFrame) -> DataFrame:
    """Catalog rows to append: merged template keys the sheet does not list yet.

    New keys follow the sheet's last position in ascending key order, with scope
    ``all``; a key is mandatory exactly when it has a default.
    """
    merged = merged_template_entries(lines).select(
        F.col("site").try_cast("bigint").alias("sheet_id"), "key", "value"
    )
    known = fields.select("sheet_id", strip_ws("field").alias("key"))
    last = fields.groupBy("sheet_id").agg(F.max("field_pos").alias("last_pos"))
    new = merged.join(known, ["sheet_id", "key"], "left_anti").join(last, "sheet_id", "inner")
    w = Window.partitionBy("sheet_id").orderBy("key")
    dflt = F.when(F.col("value") != "", F.col("value"))
    return new.select(
        "sheet_id",
        (F.col("last_pos") + F.row_number().over(w)).cast("int").alias("field_pos"),
        F.col("key").alias("field"),
        F.lit("all").alias("scope"),
        dflt.alias("default_value"),
        dflt.isNotNull().alias("mandatory"),
    )
