"""Factoring rules on a hand-worked case, and the lossless law on real sheets."""

import pandas as pd

from fleetfold.functions import PLACEHOLDER
from fleetfold.operators import factor
from fleetfold.plans import settings_jobs

T = PLACEHOLDER
HOSTS = [("e1", "E"), ("e2", "E"), ("e3", "E"), ("w1", "W"), ("w2", "W"), ("w3", "W"), ("w4", "W")]
# field -> values of e1 e2 e3 w1 w2 w3 w4 (None is an empty cell)
GRID = {
    "ntp": ["x"] * 7,
    "port": ["1", None, None, None, None, None, None],
    "tz": ["p", "p", "p", "q", "q", "q", "q"],
    "note": [None] * 7,
    "rack": ["1", "2", None, None, None, None, None],
    "cert": [f"{h}-c" for h, _ in HOSTS],
    "level": ["A", "A", "B", "A", "A", "A", "A"],
    "alias": ["e1-a", "e2-b", "e3-b", "w1-b", "w2-b", "w3-b", "w4-b"],
}


def _inputs(spark):
    rows, names = [], []
    for pos, (field, values) in enumerate(GRID.items(), start=7):
        names.append((1, pos, field))
        for host_pos, ((host, market), value) in enumerate(zip(HOSTS, values)):
            rows.append((1, host_pos, host, pos, value, market))
    settings = spark.createDataFrame(
        rows, "sheet_id long, host_pos int, host string, field_pos int, value string, market string"
    )
    names = spark.createDataFrame(names, "sheet_id long, field_pos int, field string")
    return settings, names


def _layers(df):
    return {(r.level, r.owner, r.field, r.value) for r in df.collect()}


def test_lossless_hand_case(spark):
    settings, names = _inputs(spark)
    got = _layers(factor.factor_hierarchy(settings, names))
    expected = {
        ("global", "all", "ntp", "x"),
        ("global", "all", "port", "1"),
        ("global", "all", "tz", "q"),
        ("global", "all", "note", None),
        ("global", "all", "rack", None),
        ("global", "all", "cert", f"{T}-c"),
        ("global", "all", "level", "A"),
        ("global", "all", "alias", None),
        ("market", "E", "tz", "p"),
        ("market", "W", "alias", f"{T}-b"),
        ("host", "e1", "rack", "1"),
        ("host", "e2", "rack", "2"),
        ("host", "e3", "level", "B"),
        ("host", "e1", "alias", f"{T}-a"),
        ("host", "e2", "alias", f"{T}-b"),
        ("host", "e3", "alias", f"{T}-b"),
    }
    assert got == expected


def test_settings_dealt_by_field_are_judged_without_another_shuffle(spark):
    settings = _inputs(spark)[0].repartition(5, "sheet_id", "field_pos")
    for level in factor.group_levels(settings):
        assert level._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_layers_of_cells_without_place_or_market(spark):
    cells = [
        *[(1, pos, f"h{pos}", 7, value, None) for pos, value in enumerate(["a", "a", "b"])],
        (1, 3, "h3", 7, "c", "E"),
        (1, 3, "h3", 7, "c", "E"),
        (1, 4, "h4", 7, None, "E"),
        (1, 5, "h5", 8, "x", "E"),
        (1, 5, "h5", None, "p", "E"),
        (1, 6, "h6", None, "q", None),
        (None, 7, "h7", 7, "s", "E"),
    ]
    settings = spark.createDataFrame(
        cells, "sheet_id long, host_pos int, host string, field_pos int, value string, market string"
    )
    names = spark.createDataFrame([(1, 7, "f")], "sheet_id long, field_pos int, field string")
    rows = sorted(map(tuple, factor.factor_hierarchy(settings, names).collect()), key=str)
    assert rows == [
        (1, "global", "all", None, 7, "f", None, "none"),
        (1, "global", "all", None, 8, None, "x", "unanimous"),
        (1, "global", "all", None, None, None, None, "none"),
        (1, "host", "h2", 2, 7, "f", "b", "unanimous"),
        (1, "market", "E", None, 7, "f", "c", "unanimous"),
        (1, "market", None, None, 7, "f", "a", "majority"),
        (None, "global", "all", None, 7, None, "s", "unanimous"),
    ]


def test_compat_hand_case_keeps_original_losses(spark):
    settings, names = _inputs(spark)
    got = _layers(factor.factor_hierarchy_compat(settings, names))
    expected = {
        ("global", "all", "ntp", "x"),
        ("global", "all", "port", "1"),
        ("global", "all", "tz", "q"),
        ("global", "all", "note", None),
        ("global", "all", "rack", None),
        ("global", "all", "cert", f"{T}-c"),
        ("global", "all", "level", "A"),
        ("global", "all", "alias", f"{T}-a"),
        ("market", "E", "tz", "p"),
        ("market", "E", "level", "B"),
        ("host", "e1", "rack", "1"),
        ("host", "e2", "rack", "2"),
    }
    assert got == expected


def _resolve(layers: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
    g = layers[layers.level == "global"][["sheet_id", "field_pos", "value"]].rename(columns={"value": "g"})
    m = layers[layers.level == "market"][["sheet_id", "owner", "field_pos", "value"]].rename(
        columns={"owner": "market", "value": "m"}
    )
    h = layers[layers.level == "host"][["sheet_id", "host_pos", "field_pos", "value"]].rename(
        columns={"value": "h"}
    )
    out = cells.merge(g, on=["sheet_id", "field_pos"], how="left")
    out = out.merge(m, on=["sheet_id", "market", "field_pos"], how="left")
    out = out.merge(h, on=["sheet_id", "host_pos", "field_pos"], how="left")
    out["resolved"] = out.h.where(out.h.notna(), out.m.where(out.m.notna(), out.g))
    out["expanded"] = [
        None if r is None or (isinstance(r, float)) else r.replace(T, host)
        for r, host in zip(out.resolved, out.host)
    ]
    return out


def test_lossless_law_on_real_sheets(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        cells = settings_jobs.filled_settings(spark, root).toPandas()
        layers = settings_jobs.factor_hierarchy(spark, root).toPandas()
        out = _resolve(layers, cells.astype({"market": object}))
        have = out[out.value.notna()]
        bad = have[have.expanded != have.value]
        assert bad.empty, bad.head().to_dict("records")


def test_layers_key_is_unique(spark, sf001):
    layers = settings_jobs.factor_hierarchy(spark, sf001).toPandas()
    key = ["sheet_id", "level", "owner", "host_pos", "field_pos"]
    assert not layers.duplicated(key).any()


def _spark_replace(value, host):
    """Every occurrence of the host's name replaced; an empty name changes nothing."""
    return value.replace(host, T) if host else value


def _judge(hosts):
    """(rule, value) of one group of (host, value) pairs, first matching rule."""
    values = [v for _, v in hosts]
    if all(v is not None and h in v for h, v in hosts):
        texts = {_spark_replace(v, h) for h, v in hosts}
        if len(texts) == 1:
            return "template", texts.pop()
    distinct = {v for v in values if v is not None}
    if len(distinct) == 1:
        return "unanimous", distinct.pop()
    counts = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    top = max(counts.items(), key=lambda kv: kv[1])
    if 2 * top[1] > len(values):
        return "majority", top[0]
    return "none", None


def _brute_force_layers(cells, names):
    """Global, market and host rows, judged group by group in plain Python."""
    rows = set()
    by_field = {}
    for r in cells:
        by_field.setdefault((r["sheet_id"], r["field_pos"]), []).append(r)
    for (sheet, pos), group in by_field.items():
        field = names.get((sheet, pos))
        rule, value = _judge([(r["host"], r["value"]) for r in group])
        rows.add((sheet, "global", "all", None, pos, field, value, rule))
        if rule in ("template", "unanimous"):
            continue
        markets = {}
        for r in group:
            markets.setdefault(r["market"], []).append(r)
        for market, members in markets.items():
            m_rule, m_value = _judge([(r["host"], r["value"]) for r in members])
            inherited = value
            if m_value is not None and m_value != value:
                rows.add((sheet, "market", market, None, pos, field, m_value, m_rule))
                inherited = m_value
            if m_rule in ("template", "unanimous"):
                continue
            for r in members:
                h_rule, h_value = _judge([(r["host"], r["value"])])
                if h_value is not None and h_value != inherited:
                    rows.add((sheet, "host", r["host"], r["host_pos"], pos, field, h_value, h_rule))
    return rows


def test_lossless_matches_brute_force(spark, sf001, odd_dir):
    from fleetfold.operators import matrix

    for root in (sf001, odd_dir):
        cells = [r.asDict() for r in settings_jobs.filled_settings(spark, root).collect()]
        fields = settings_jobs._fields(spark, root)
        names = {(r.sheet_id, r.field_pos): r.field for r in matrix.field_names(fields).collect()}
        got = {tuple(r) for r in settings_jobs.factor_hierarchy(spark, root).collect()}
        want = _brute_force_layers(cells, names)
        assert got == want, (sorted(got - want, key=str)[:5], sorted(want - got, key=str)[:5])
