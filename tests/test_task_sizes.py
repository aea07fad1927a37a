"""Tasks stay at a bounded size however many rows a table has."""

import re

import pandas as pd

from fleetfold import session
from fleetfold.operators import matrix, records
from fleetfold.sources import host_csv
from fleetfold.sources.tables import SCHEMAS


def _dealt(df) -> set[int]:
    """Into how many tasks the plan deals rows by a given number."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)}


def test_settings_are_filled_in_more_tasks_for_more_cells(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    fields = spark.createDataFrame([(1, 6, "all", "a", "x", None)], SCHEMAS["sheet_fields"])
    cells = spark.createDataFrame([(1, 6, i, f"h{i}", None) for i in range(500)], SCHEMAS["sheet_cells"])
    filled = matrix.fill_scoped_defaults(fields, cells)
    assert _dealt(filled) == {50}
    assert filled.where("value = 'x' AND filled").count() == 500


def test_only_empty_cells_carry_roles_to_their_field(spark):
    fields = spark.createDataFrame([(1, 6, "all", "a", "x", None)], SCHEMAS["sheet_fields"])
    cells = spark.createDataFrame([(1, 5, 0, "h", "t_web"), (1, 6, 0, "h", "t")], SCHEMAS["sheet_cells"])
    plan = matrix.fill_scoped_defaults(fields, cells)._jdf.queryExecution().optimizedPlan().toString()
    for name in ("roles", "tech", "sheet_suffixes"):
        assert re.search(rf"CASE WHEN isnull\(value#\d+\) THEN {name}#\d+ END AS {name}", plan)


def test_hosts_without_identity_rows_take_defaults(spark):
    fields = [(1, 6, "web", "tech", "t0", None), (1, 7, "web", "a", "x", None), (1, 8, "web", "b", None, None)]
    cells = [
        *[(1, pos, 0, "known", value) for pos, value in ((5, "t_web"), (6, "t"), (7, None), (7, None), (8, None))],
        *[(1, pos, 1, "other", value) for pos, value in ((5, "t_db"), (6, "t"), (7, None), (8, "v"))],
        (1, 7, 2, "bare", "nan"),
        (1, 7, None, "unplaced", ""),
        (None, 7, 3, "no sheet", None),
    ]
    filled = matrix.fill_scoped_defaults(
        spark.createDataFrame(fields, SCHEMAS["sheet_fields"]), spark.createDataFrame(cells, SCHEMAS["sheet_cells"])
    )
    assert sorted(map(tuple, filled.where("field_pos > 6").select("host", "field_pos", "value", "filled").collect()), key=str) == [
        ("bare", 7, "x", True),
        ("known", 7, "x", True),
        ("known", 7, "x", True),
        ("known", 8, None, False),
        ("no sheet", 7, None, False),
        ("other", 7, None, False),
        ("other", 8, "v", False),
        ("unplaced", 7, "x", True),
    ]


def test_host_files_are_handed_on_in_parts(monkeypatch):
    monkeypatch.setattr(host_csv, "PART_CELLS", 10)
    text = "hostname,a\n" + "".join(f"h{i},{i}\n" for i in range(20))
    files = pd.DataFrame({"source": ["x", "y"], "text": [text, text]})
    parts = list(host_csv._parse(iter([files])))
    assert sum(len(p) for p in parts) == 80 and max(len(p) for p in parts) == 10


def _sessions(spark, n: int):
    row = ("r/p/26010100.csv.gz", None, None, "1", "New", "s", "p", "False", "1")
    return spark.createDataFrame([(i % (n // 2), *row) for i in range(n)], SCHEMAS["session_records"])


def test_repeated_sessions_are_dropped_in_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    unique = records.unique_sessions(_sessions(spark, 500))
    assert _dealt(unique) == {50} and unique.count() == 250


def test_open_sessions_are_counted_in_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10)
    assert 50 in _dealt(records.server_peak_sessions(_sessions(spark, 500)))
