"""One sheet as an editable table, and files in a folder that the caller names."""

import csv

from pyspark.sql import functions as F

from fleetfold.operators import render
from fleetfold.operators.stacks import current_stacks
from fleetfold.plans import settings_jobs
from fleetfold.sources.tables import read_table


def test_hosts_with_equal_headers_keep_their_columns(spark):
    fields = spark.createDataFrame(
        [(1, 0, "port ", "all", None, "TRUE"), (1, 1, "path", "all", "/", "FALSE"), (2, 0, "x", "all", None, "FALSE")],
        "sheet_id long, field_pos int, field string, server_type string, default_value string, mandatory string",
    )
    cells = spark.createDataFrame(
        [(1, 0, 0, "a", "80"), (1, 0, 1, "A", "81"), (1, 1, 2, "field", "/c"), (2, 0, 0, "b", "no")],
        "sheet_id long, field_pos int, host_pos int, host string, value string",
    )
    wide = render.export_sheet_wide(fields, cells, 1)
    assert wide.columns[5:] == ["a", "A (1)", "field (2)"]
    assert [tuple(r)[5:] for r in wide.collect()] == [("80", "81", None), (None, None, "/c")]
    assert render.export_sheet_wide(fields, cells, 9).count() == 0


def test_exported_sheets_read_back_as_their_cells(spark, sf001, tmp_path):
    out = str(tmp_path / "sheets")
    settings_jobs.export_matrix(spark, sf001, out)
    cells = read_table(spark, sf001, "sheet_cells")
    sheet = cells.agg(F.min("sheet_id")).first()[0]
    with open(tmp_path / "sheets" / f"{sheet}.csv", newline="") as file:
        header, *rows = csv.reader(file)
    one = settings_jobs.export_sheet(spark, sf001, sheet)
    assert len(header) == len(one.columns) - 1  # the file has no column of positions
    assert [r[4:] for r in rows] == [[v or "" for v in r[5:]] for r in one.collect()]


def test_current_stacks_do_not_read_outputs(spark, sf001):
    plan = current_stacks(read_table(spark, sf001, "stack_events"))._jdf.queryExecution().executedPlan().toString()
    assert "stack_parameters" in plan and "outputs" not in plan
