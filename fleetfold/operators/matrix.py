"""The settings matrix in long form.

A workbook's matrix has one row per field (four metadata columns) and one column
per host. We keep it long: ``sheet_fields`` holds the metadata of every matrix
row and ``sheet_cells`` one row per (sheet, field row, host column). Rows 0-5
identify the host (name, two packages, market, submarket, server type); row 6,
``vdr_tech``, is both an identity row and the first setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfold.functions import is_missing, list_items, missing_to_null, normalize_cell, strip_ws
from fleetfold.session import task_count

# Field positions of the identity rows and the first factored setting.
IDENTITY_ROWS = (
    (0, "inventory_hostname"),
    (1, "app_rpm"),
    (2, "svc_rpm"),
    (3, "market"),
    (4, "submarket"),
    (5, "server_type"),
    (6, "vdr_tech"),
)
MARKET_POS = 3
SUBMARKET_POS = 4
SERVER_TYPE_POS = 5
TECH_POS = 6
FIRST_SETTING_POS = 6


def unpivot_matrix(fields: DataFrame, cells: DataFrame) -> DataFrame:
    """Dense long cells with the field name attached and identity rows marked.

    Every cell row is kept, null values included; repeated field names or host
    headers never merge rows.
    """
    names = fields.select(
        "sheet_id", "field_pos", strip_ws("field").alias("field")
    ).dropDuplicates(["sheet_id", "field_pos"])
    return cells.join(names, ["sheet_id", "field_pos"], "left").select(
        "sheet_id",
        "host_pos",
        "host",
        "field_pos",
        "field",
        "value",
        (F.col("field_pos") <= 5).alias("identity"),
    )


def matrix_fields(fields: DataFrame) -> DataFrame:
    """Typed metadata of every matrix row.

    ``scope`` is the comma-separated role suffix list (``["all"]`` when blank),
    ``default_value`` is null when missing and ``mandatory`` is true only for the
    texts ``true`` and ``1`` in any case.
    """
    st = F.col("server_type")
    return fields.select(
        "sheet_id",
        "field_pos",
        strip_ws("field").alias("field"),
        F.when(st.isNull() | (strip_ws(st) == ""), F.array(F.lit("all")))
        .otherwise(list_items(st))
        .alias("scope"),
        missing_to_null("default_value").alias("default_value"),
        F.coalesce(F.lower(strip_ws("mandatory")).isin("true", "1"), F.lit(False)).alias(
            "mandatory"
        ),
    )


def host_dimension(cells: DataFrame) -> DataFrame:
    """One record per host column, transposed from the identity rows.

    Written as conditional aggregation over all of a host's cells, so every host
    column gets a row and the cells are combined map-side before the single
    shuffle on (sheet_id, host_pos).
    """
    aggs = [F.max("host").alias("host")]
    for pos, name in IDENTITY_ROWS:
        aggs.append(F.max(F.when(F.col("field_pos") == pos, missing_to_null("value"))).alias(name))
    return cells.groupBy("sheet_id", "host_pos").agg(*aggs)


def host_roles_array(server_type: str = "server_type"):
    """Distinct, stripped roles of a comma-separated server type, in order."""
    return F.array_distinct(list_items(server_type))


def role_suffix(role):
    """The text after the last underscore of a role, or the role itself."""
    return F.substring_index(role, "_", -1)


def explode_roles(cells: DataFrame) -> DataFrame:
    """One row per distinct (sheet, host column, role) from the server type cell.

    Each host's server type is a single cell, so this is a narrow transformation:
    no shuffle is needed.
    """
    st = cells.where((F.col("field_pos") == SERVER_TYPE_POS) & ~is_missing("value"))
    return st.select(
        "sheet_id",
        "host_pos",
        "host",
        F.explode(host_roles_array("value")).alias("role"),
    ).select("sheet_id", "host_pos", "host", "role", role_suffix("role").alias("role_suffix"))


def normalize_values(cells: DataFrame) -> DataFrame:
    """Unify missing values and lower-case booleans in every cell (no stripping)."""
    return cells.select(
        "sheet_id", "host_pos", "field_pos", "host", normalize_cell("value").alias("value")
    )


def host_profile(cells: DataFrame) -> DataFrame:
    """Per host: roles array, stripped technology and market, from one aggregation."""
    ident = cells.where(F.col("field_pos").isin(MARKET_POS, SERVER_TYPE_POS, TECH_POS))
    return ident.groupBy("sheet_id", "host_pos").agg(
        F.max(F.when(F.col("field_pos") == SERVER_TYPE_POS, missing_to_null("value"))).alias(
            "server_type"
        ),
        F.max(F.when(F.col("field_pos") == TECH_POS, strip_ws("value"))).alias("tech"),
        F.max(F.when(F.col("field_pos") == MARKET_POS, missing_to_null("value"))).alias("market"),
    ).select(
        "sheet_id",
        "host_pos",
        F.coalesce(host_roles_array("server_type"), F.array().cast("array<string>")).alias(
            "roles"
        ),
        "tech",
        "market",
    )


def sheet_role_suffixes(profile: DataFrame) -> DataFrame:
    """Per sheet, the set of role suffixes held by any of its hosts.

    Taken from the host profile (one row per host), so the cells are not read
    again. The set is bounded by the role vocabulary, not by the host count,
    and ``collect_set`` combines map-side.
    """
    roles = profile.select("sheet_id", F.explode("roles").alias("role"))
    return roles.groupBy("sheet_id").agg(F.collect_set(role_suffix("role")).alias("sheet_suffixes"))


def scope_applies(scope, roles, tech):
    """Some ``s`` in scope has ``<tech>_<s>`` among the host's roles."""
    return F.coalesce(
        F.exists(scope, lambda s: F.array_contains(roles, F.concat(tech, F.lit("_"), s))),
        F.lit(False),
    )


def fill_scoped_defaults(fields: DataFrame, cells: DataFrame, with_market: bool = False) -> DataFrame:
    """Fill empty setting cells (field_pos >= 6) from the field default.

    A null cell takes a non-null default when some scoped role ``<tech>_<s>`` is
    one of the host's roles, or when no scope item is the role suffix of any host
    in the sheet (so ``all``, and scopes naming an absent role, fill everywhere).
    Defaults keep their case; ``filled`` marks the cells that used them. With
    ``with_market`` each row also carries its host's market cell.
    """
    # Both joins, and what is grouped by field after them, run in tasks of bounded size.
    # Both sides are dealt alike, or a join would fall back to the session's number of parts.
    tasks = task_count(cells)
    cells = cells.repartition(tasks, "sheet_id", "host_pos")
    settings = normalize_values(cells.where(F.col("field_pos") >= FIRST_SETTING_POS))
    meta = matrix_fields(fields).select("sheet_id", "field_pos", "scope", "default_value")
    meta = meta.repartition(tasks, "sheet_id", "field_pos").dropDuplicates(["sheet_id", "field_pos"])
    # The sheet's role suffixes ride on the (small) host profile, so the cells
    # are shuffled for two joins only: by host, then by field.
    prof = host_profile(cells)
    prof = prof.join(sheet_role_suffixes(prof), ["sheet_id"], "left").repartition(tasks, "sheet_id", "host_pos")
    joined = settings.join(prof, ["sheet_id", "host_pos"], "left")
    # Only empty cells can take a default, so the others are shuffled without their host's roles.
    empty = F.col("value").isNull()
    joined = joined.withColumns({c: F.when(empty, F.col(c)) for c in ("roles", "tech", "sheet_suffixes")})
    joined = joined.repartition(tasks, "sheet_id", "field_pos").join(meta, ["sheet_id", "field_pos"], "left")
    scope = F.coalesce(F.col("scope"), F.array(F.lit("all")))
    sheet_suffixes = F.coalesce(F.col("sheet_suffixes"), F.array().cast("array<string>"))
    roles = F.coalesce(F.col("roles"), F.array().cast("array<string>"))
    no_host_scoped = ~F.exists(scope, lambda s: F.array_contains(sheet_suffixes, s))
    use_default = (
        F.col("value").isNull()
        & F.col("default_value").isNotNull()
        & (scope_applies(scope, roles, F.col("tech")) | no_host_scoped)
    )
    cols = [
        "sheet_id",
        "host_pos",
        "field_pos",
        "host",
        F.when(use_default, F.col("default_value")).otherwise(F.col("value")).alias("value"),
        use_default.alias("filled"),
    ]
    if with_market:
        cols.append("market")
    return joined.select(*cols)


def field_names(fields: DataFrame) -> DataFrame:
    """(sheet_id, field_pos, field) with the name stripped of white space."""
    return fields.select("sheet_id", "field_pos", strip_ws("field").alias("field")).dropDuplicates(
        ["sheet_id", "field_pos"]
    )
