"""Factoring settings into global, market and host layers.

A shared value should be stated once: for the whole sheet when every host agrees,
for a market when its hosts agree, and per host otherwise. Every rule is judged
from small per-group statistics: the settings are first reduced to one row per
(sheet, market, field) and to one row per (sheet, market, field, value), and the
sheet level is rolled up from those. No window ever spans a whole fleet, and a
hot sheet or market is combined map-side before its shuffle.

Input ``settings`` is the filled settings table with each host's market:
(sheet_id, host_pos, host, field_pos, value, market), as made by
:func:`fleetfold.operators.matrix.fill_scoped_defaults` with ``with_market``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfold.functions import PLACEHOLDER
from fleetfold.session import checkpoint, task_count

GLOBAL, MARKET, HOST = "global", "market", "host"

SHEET_FIELD = ["sheet_id", "field_pos"]
MARKET_FIELD = [*SHEET_FIELD, "market"]


def _templated(value="value", host="host"):
    """The value with every occurrence of the host's name replaced by the placeholder."""
    return F.replace(F.col(value), F.col(host), F.lit(PLACEHOLDER))


def _key_prefix_ok(value="value", host="host"):
    """The text before the first ``-``, stripped of double quotes, is the host's name."""
    v = F.col(value)
    return F.coalesce(F.btrim(F.substring_index(v, "-", 1), F.lit('"')) == F.col(host), F.lit(False))


def _contains_host(value="value", host="host"):
    return F.coalesce(F.contains(F.col(value), F.col(host)), F.lit(False))


def cell_groups(settings: DataFrame, value: str = "value") -> DataFrame:
    """The one pass over the cells: hosts per (sheet, market, field, value, templated value).

    Every buffer is fixed-width (counts, flags, a position), so Spark uses hash
    aggregation with map-side combining; all rules are then judged on these
    groups, which are at most as many as the cells and usually far fewer.
    """
    v = F.col(value)
    tv = F.replace(v, F.col("host"), F.lit(PLACEHOLDER))
    return settings.groupBy(
        "sheet_id", "market", "field_pos", v.alias("value"), tv.alias("tv")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(_contains_host(value)).alias("all_contain"),
        F.bool_and(_key_prefix_ok(value)).alias("all_prefix"),
        F.min("host_pos").alias("first_pos"),
    )


def market_stats(
    settings: DataFrame, value: str = "value", groups: DataFrame | None = None, keys: list[str] = MARKET_FIELD
) -> DataFrame:
    """Per (sheet, market, field) or other ``keys``: the counts and extremes every rule is judged on."""
    g = cell_groups(settings, value) if groups is None else groups
    return g.groupBy(*keys).agg(
        F.sum("n").alias("n_hosts"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(F.lit(0))).alias("n_values"),
        F.min("value").alias("v_min"),
        F.max("value").alias("v_max"),
        F.bool_and("all_contain").alias("t_ok"),
        F.min("tv").alias("t_min"),
        F.max("tv").alias("t_max"),
        F.bool_and("all_prefix").alias("k_ok"),
        F.min("first_pos").alias("first_pos"),
        F.min_by("tv", F.col("first_pos")).alias("k_first"),
    )


def roll_up_stats(stats: DataFrame, keys: list[str] = SHEET_FIELD) -> DataFrame:
    """Combine statistics into those of ``keys``; from :func:`market_votes`, with the most held value."""
    combined = [
        F.sum("n_hosts").alias("n_hosts"),
        F.sum("n_values").alias("n_values"),
        F.min("v_min").alias("v_min"),
        F.max("v_max").alias("v_max"),
        F.bool_and("t_ok").alias("t_ok"),
        F.min("t_min").alias("t_min"),
        F.max("t_max").alias("t_max"),
        F.bool_and("k_ok").alias("k_ok"),
        F.min("first_pos").alias("first_pos"),
        F.min_by("k_first", F.col("first_pos")).alias("k_first"),
    ]
    return top_vote(stats, keys, *combined) if "votes" in stats.columns else stats.groupBy(*keys).agg(*combined)


def market_votes(settings: DataFrame, value: str = "value", groups: DataFrame | None = None) -> DataFrame:
    """Host count and statistics per (sheet, field, value, market); all nulls form one value."""
    keys = [*SHEET_FIELD, "value", "market"]
    return market_stats(settings, value, groups, keys).withColumn("votes", F.col("n_hosts"))


def sheet_votes(votes: DataFrame) -> DataFrame:
    """The rows of :func:`market_votes` combined per (sheet, field, value)."""
    return roll_up_stats(votes, [*SHEET_FIELD, "value"]).withColumn("votes", F.col("n_hosts"))


def top_vote(votes: DataFrame, keys: list[str], *others) -> DataFrame:
    """The most held value per group with its votes and the group's host count, beside ``others``."""
    return votes.groupBy(*keys).agg(
        F.max_by("value", F.col("votes")).alias("maj_value"),
        F.max("votes").alias("maj_votes"),
        F.sum("votes").alias("maj_n"),
        *others,
    )


def _with_majority(votes: DataFrame, keys: list[str]) -> DataFrame:
    """The statistics of each group of ``keys`` and whether most of its hosts hold one value."""
    return roll_up_stats(votes, keys).withColumn(
        "has_majority", F.coalesce(2 * F.col("maj_votes") > F.col("maj_n"), F.lit(False))
    )


def judge(stats: DataFrame) -> DataFrame:
    """Lossless rules, first match wins: template, unanimous, majority, none."""
    template = F.col("t_ok") & (F.col("t_min") == F.col("t_max"))
    unanimous = (F.col("n_values") > 0) & (F.col("v_min") == F.col("v_max"))
    rule = (
        F.when(template, F.lit("template"))
        .when(unanimous, F.lit("unanimous"))
        .when(F.col("has_majority"), F.lit("majority"))
        .otherwise(F.lit("none"))
    )
    value = (
        F.when(template, F.col("t_min"))
        .when(unanimous, F.col("v_min"))
        .when(F.col("has_majority"), F.col("maj_value"))
    )
    return stats.withColumn("rule", rule).withColumn("result", value)


def group_levels(settings: DataFrame, value: str = "value", groups: DataFrame | None = None):
    """(market statistics with majority, sheet statistics with majority)."""
    votes = market_votes(settings, value, groups)
    return _with_majority(votes, MARKET_FIELD), _with_majority(sheet_votes(votes), SHEET_FIELD)


def _named(df: DataFrame, names: DataFrame) -> DataFrame:
    return df.join(names, ["sheet_id", "field_pos"], "left")


def unanimous_values(settings: DataFrame, names: DataFrame) -> DataFrame:
    """Fields with exactly one distinct non-null value per sheet and per market."""
    stats = market_stats(settings)
    g = roll_up_stats(stats).withColumn("market", F.lit(None).cast("string"))
    both = stats.withColumn("level", F.lit(MARKET)).unionByName(
        g.withColumn("level", F.lit(GLOBAL)), allowMissingColumns=True
    )
    out = both.where((F.col("n_values") > 0) & (F.col("v_min") == F.col("v_max")))
    return _named(out, names).select(
        "sheet_id", "level", "market", "field_pos", "field", F.col("v_min").alias("value")
    )


def majority_values(settings: DataFrame) -> DataFrame:
    """The value (possibly null) held by more than half the hosts of a sheet or market."""
    votes = market_votes(settings)
    m = top_vote(votes, ["sheet_id", "market", "field_pos"]).withColumn("level", F.lit(MARKET))
    g_votes = votes.groupBy("sheet_id", "field_pos", "value").agg(F.sum("votes").alias("votes"))
    g = (
        top_vote(g_votes, ["sheet_id", "field_pos"])
        .withColumn("level", F.lit(GLOBAL))
        .withColumn("market", F.lit(None).cast("string"))
    )
    out = m.unionByName(g).where(2 * F.col("maj_votes") > F.col("maj_n"))
    return out.select(
        "sheet_id",
        "level",
        "market",
        "field_pos",
        F.col("maj_value").alias("value"),
        F.col("maj_votes").alias("votes"),
        F.col("maj_n").alias("n_hosts"),
    )


def key_templates(settings: DataFrame) -> DataFrame:
    """Fields whose value on every host starts with that host's own name.

    The value of the group's first host is stated once with the name swapped
    for the placeholder; only the prefix is compared, so suffixes may differ.
    """
    stats = market_stats(settings)
    g = roll_up_stats(stats).withColumn("market", F.lit(None).cast("string"))
    both = stats.withColumn("level", F.lit(MARKET)).unionByName(
        g.withColumn("level", F.lit(GLOBAL)), allowMissingColumns=True
    )
    return both.where(F.col("k_ok")).select(
        "sheet_id", "level", "market", "field_pos", F.col("k_first").alias("value")
    )


def mask_inherited(settings: DataFrame) -> DataFrame:
    """Null the cells equal to their sheet's non-null majority value."""
    votes = settings.groupBy("sheet_id", "field_pos", "value").agg(F.count(F.lit(1)).alias("votes"))
    top = top_vote(votes, ["sheet_id", "field_pos"]).where(
        (2 * F.col("maj_votes") > F.col("maj_n")) & F.col("maj_value").isNotNull()
    )
    joined = settings.join(
        top.select("sheet_id", "field_pos", "maj_value"), ["sheet_id", "field_pos"], "left"
    )
    return joined.select(
        "sheet_id",
        "host_pos",
        "field_pos",
        F.when(F.col("value") == F.col("maj_value"), F.lit(None).cast("string"))
        .otherwise(F.col("value"))
        .alias("value"),
    )


def global_layer(settings: DataFrame, names: DataFrame) -> DataFrame:
    """Per sheet and field, the fleet-wide value and the lossless rule behind it."""
    _, g = group_levels(settings)
    return _named(judge(g), names).select(
        "sheet_id", "field_pos", "field", "rule", F.col("result").alias("value")
    )


_LAYER_COLS = ["sheet_id", "level", "owner", "host_pos", "field_pos", "field", "value", "rule"]


def _differs(a, b):
    return ~a.eqNullSafe(b)


def factor_hierarchy(settings: DataFrame, names: DataFrame) -> DataFrame:
    """Lossless layers: global, then market, then host rows.

    Every group is judged on unmodified cells. ``template`` and ``unanimous``
    close a field below the group. For an open field a market or host row is
    written only when its result is non-null and differs from what it would
    inherit, so resolving host over market over global and expanding the
    placeholder gives back every non-null input cell.
    """
    # Dealt once by sheet and field, the groups are judged on both levels without another shuffle.
    groups = cell_groups(settings).repartition(task_count(settings), *SHEET_FIELD)
    m, g = group_levels(settings, groups=groups)
    judged = checkpoint(
        judge(g)
        .select(F.lit(GLOBAL).alias("level"), *SHEET_FIELD, F.lit(None).cast("string").alias("market"), "rule", "result")
        .unionByName(judge(m).select(F.lit(MARKET).alias("level"), *MARKET_FIELD, "rule", "result"))
    )
    # The rows of markets and hosts take their field's name from its sheet row.
    g = _named(judged.where(F.col("level") == GLOBAL).drop("market"), names)
    m = judged.where(F.col("level") == MARKET)
    g_rows = g.select(
        "sheet_id",
        F.lit(GLOBAL).alias("level"),
        F.lit("all").alias("owner"),
        F.lit(None).cast("int").alias("host_pos"),
        "field_pos",
        "field",
        F.col("result").alias("value"),
        "rule",
    )
    g_open = g.where(F.col("rule").isin("majority", "none")).select(
        "sheet_id", "field_pos", "field", F.col("result").alias("g_value")
    )
    m = m.join(g_open, ["sheet_id", "field_pos"], "inner")
    m = m.withColumn(
        "m_emit", F.col("result").isNotNull() & _differs(F.col("result"), F.col("g_value"))
    ).withColumn("inherit", F.when(F.col("m_emit"), F.col("result")).otherwise(F.col("g_value")))
    m_rows = m.where("m_emit").select(
        "sheet_id",
        F.lit(MARKET).alias("level"),
        F.col("market").alias("owner"),
        F.lit(None).cast("int").alias("host_pos"),
        "field_pos",
        "field",
        F.col("result").alias("value"),
        "rule",
    )
    m_open = m.where(F.col("rule").isin("majority", "none")).select(
        "sheet_id", F.col("market").alias("m_market"), "field_pos", "field", "inherit"
    )
    m_open = m_open.withColumnRenamed("sheet_id", "m_sheet").withColumnRenamed(
        "field_pos", "m_field"
    )
    cond = (
        (F.col("sheet_id") == F.col("m_sheet"))
        & (F.col("field_pos") == F.col("m_field"))
        & F.col("market").eqNullSafe(F.col("m_market"))
    )
    h = settings.join(m_open, cond, "inner").select(
        "sheet_id", "host_pos", "host", "field_pos", "field", "value", "inherit"
    )
    has_name = _contains_host()
    result = F.when(has_name, _templated()).otherwise(F.col("value"))
    h_rows = h.where(F.col("value").isNotNull() & _differs(result, F.col("inherit"))).select(
        "sheet_id",
        F.lit(HOST).alias("level"),
        F.col("host").alias("owner"),
        "host_pos",
        "field_pos",
        "field",
        result.alias("value"),
        F.when(has_name, F.lit("template")).otherwise(F.lit("unanimous")).alias("rule"),
    )
    return g_rows.unionByName(m_rows).unionByName(h_rows).select(*_LAYER_COLS)


def factor_hierarchy_compat(settings: DataFrame, names: DataFrame) -> DataFrame:
    """Layers exactly as the original spreadsheet tool produced them.

    Template means every host's value starts with its own name (prefix only);
    the group's first host value is stated with the placeholder. Before a market
    is judged, cells equal to the sheet majority are nulled; a host is masked by
    the sheet majority when there is one (even null), else by its market's. Hosts
    without a market get no market or host rows. These rules can lose data, which
    :func:`factor_hierarchy` avoids.
    """

    def rules(stats: DataFrame) -> DataFrame:
        unanimous = (F.col("n_values") > 0) & (F.col("v_min") == F.col("v_max"))
        rule = (
            F.when(F.col("k_ok"), F.lit("template"))
            .when(unanimous, F.lit("unanimous"))
            .when(F.col("has_majority"), F.lit("majority"))
        )
        value = (
            F.when(F.col("k_ok"), F.col("k_first"))
            .when(unanimous, F.col("v_min"))
            .when(F.col("has_majority"), F.col("maj_value"))
        )
        majority_kept = ~unanimous & F.col("has_majority")
        return (
            stats.withColumn("rule", rule)
            .withColumn("result", value)
            .withColumn("keeps_majority", majority_kept)
        )

    # Sheet level on the filled cells.
    g = rules(_with_majority(sheet_votes(market_votes(settings)), SHEET_FIELD))
    g_rows = g.where(F.col("rule").isNotNull()).select(
        "sheet_id",
        F.lit(GLOBAL).alias("level"),
        F.lit("all").alias("owner"),
        F.lit(None).cast("int").alias("host_pos"),
        "field_pos",
        F.col("result").alias("value"),
        "rule",
    )
    g_info = g.where(~F.col("rule").isin("template", "unanimous") | F.col("rule").isNull()).select(
        "sheet_id",
        "field_pos",
        F.col("keeps_majority").alias("g_has_maj"),
        F.col("maj_value").alias("g_maj"),
    )
    # Market level on cells masked by the sheet majority; hosts need a market.
    s = settings.where(F.col("market").isNotNull()).join(g_info, ["sheet_id", "field_pos"], "inner")
    s = s.withColumn(
        "masked",
        F.when(F.col("g_has_maj") & (F.col("value") == F.col("g_maj")), F.lit(None).cast("string"))
        .otherwise(F.col("value")),
    )
    m = rules(_with_majority(market_votes(s, "masked"), MARKET_FIELD))
    m_rows = m.where(F.col("result").isNotNull()).select(
        "sheet_id",
        F.lit(MARKET).alias("level"),
        F.col("market").alias("owner"),
        F.lit(None).cast("int").alias("host_pos"),
        "field_pos",
        F.col("result").alias("value"),
        "rule",
    )
    m_open = m.where(~F.col("rule").isin("template", "unanimous") | F.col("rule").isNull()).select(
        "sheet_id",
        "market",
        "field_pos",
        F.col("keeps_majority").alias("m_has_maj"),
        F.col("maj_value").alias("m_maj"),
    )
    # Host level: each host alone, masked by the inherited majority.
    h = s.join(m_open, ["sheet_id", "market", "field_pos"], "inner")
    mask_on = F.col("g_has_maj") | F.col("m_has_maj")
    mask = F.when(F.col("g_has_maj"), F.col("g_maj")).otherwise(F.col("m_maj"))
    h = h.withColumn(
        "hv",
        F.when(mask_on & (F.col("value") == mask), F.lit(None).cast("string")).otherwise(
            F.col("value")
        ),
    )
    prefix_ok = _key_prefix_ok("hv")
    h_rows = h.where(F.col("hv").isNotNull()).select(
        "sheet_id",
        F.lit(HOST).alias("level"),
        F.col("host").alias("owner"),
        "host_pos",
        "field_pos",
        F.when(prefix_ok, F.replace(F.col("hv"), F.col("host"), F.lit(PLACEHOLDER)))
        .otherwise(F.col("hv"))
        .alias("value"),
        F.when(prefix_ok, F.lit("template")).otherwise(F.lit("unanimous")).alias("rule"),
    )
    layers = g_rows.unionByName(m_rows).unionByName(h_rows)
    return _named(layers, names).select(*_LAYER_COLS)


def effective_settings(layers: DataFrame, settings: DataFrame, names: DataFrame) -> DataFrame:
    """What every host finally gets from the layers, beside its own sheet value.

    The host's own row decides, else that of its market (hosts without one form a
    group), else the global one. ``inherited`` marks blank cells that get a value
    after all. Wherever the sheet has a value, the result equals it.
    """
    cells = settings.select("sheet_id", "host_pos", "field_pos", "host", "market", F.col("value").alias("sheet_value"))
    rows = lambda level, *keys: layers.where(F.col("level") == level).select(
        *keys, "field_pos", F.struct("value", "level").alias(f"_{level}")
    )
    of_market = rows(MARKET, F.col("sheet_id").alias("_sheet"), "owner").withColumnRenamed("field_pos", "_field")
    joined = (
        cells.join(rows(HOST, "sheet_id", "host_pos"), ["sheet_id", "host_pos", "field_pos"], "left")
        .join(
            of_market,
            (F.col("sheet_id") == F.col("_sheet"))
            & (F.col("field_pos") == F.col("_field"))
            & F.col("market").eqNullSafe(F.col("owner")),
            "left",
        )
        .join(rows(GLOBAL, "sheet_id"), ["sheet_id", "field_pos"], "left")
        .withColumn("row", F.coalesce("_host", "_market", "_global"))
        .withColumn("result", F.replace("row.value", F.lit(PLACEHOLDER), "host"))
    )
    return _named(joined, names).select(
        "sheet_id",
        "host_pos",
        "field_pos",
        "host",
        "field",
        F.col("result").alias("value"),
        F.when(F.col("result").isNotNull(), F.col("row.level")).alias("level"),
        "sheet_value",
        (F.col("sheet_value").isNull() & F.col("result").isNotNull()).alias("inherited"),
    )
