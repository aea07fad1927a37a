"""Probe record files: a gzip CSV round trip picks the right columns by position."""

import os
from datetime import datetime

from conftest import normalized_rows
from pyspark.sql import functions as F

from fleetfold.operators import records
from fleetfold.sources.records import RUNBOOK_POSITIONS, header_positions, read_record_files
from fleetfold.sources.tables import read_table

WIDTH = 57
# Positions used for the columns the runbooks do not read.
OTHER_POSITIONS = {0: "session_id", 1: "start_time", 2: "end_time", 3: "cell_id"}


def _write_wide_files(table, out):
    """The table as wide gzip CSV files: named columns at their positions, filler elsewhere."""
    at = {**OTHER_POSITIONS, **RUNBOOK_POSITIONS}
    cols = [
        (F.col(at[i]).cast("string") if i in at else F.lit(f"x{i}")).alias(f"col_{i}")
        for i in range(WIDTH)
    ]
    (
        table.select(*cols)
        .write.option("header", "true")
        .option("compression", "gzip")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(out)
    )


def _as_in_file(table):
    """A CSV field has no null apart from empty text, so empty strings read back as null."""
    return table.select(
        *[
            F.when(F.col(c) != "", F.col(c)).alias(c) if t == "string" else F.col(c)
            for c, t in table.dtypes
        ]
    )


def test_round_trip_by_position(spark, sf001, odd_dir, tmp_path):
    for n, root in enumerate((sf001, odd_dir)):
        table = read_table(spark, root, "session_records")
        out = os.path.join(str(tmp_path), f"records_{n}")
        _write_wide_files(table, out)
        positions = {**OTHER_POSITIONS, **RUNBOOK_POSITIONS}
        back = read_record_files(spark, out, positions)
        assert all(p.endswith(".csv.gz") for p in {r.source_file for r in back.select("source_file").collect()})
        cols = [c for c in table.columns if c != "source_file"]
        assert normalized_rows([r.asDict() for r in back.select(*cols).collect()], cols) == normalized_rows(
            [r.asDict() for r in _as_in_file(table).select(*cols).collect()], cols
        )
        # The runbook rollup over the files equals the rollup over the table.
        got = records.session_rollup(read_record_files(spark, out, positions)).collect()
        want = records.session_rollup(table).collect()
        assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_header_lists_positions(spark, sf001, tmp_path):
    out = os.path.join(str(tmp_path), "records")
    _write_wide_files(read_table(spark, sf001, "session_records").limit(10), out)
    pos = header_positions(spark, out)
    assert len(pos) == WIDTH
    assert pos[55] == (55, "col_55")


def _sessions(spark, rows):
    """Made-up sessions that differ in file name and bearer text only."""
    named = spark.createDataFrame(rows, "session_id long, source_file string, bearers string")
    return named.selectExpr(
        "session_id",
        "source_file",
        "TIMESTAMP_NTZ'2026-01-05 22:59:00' AS start_time",
        "TIMESTAMP_NTZ'2026-01-05 23:10:00' AS end_time",
        *[f"'x' AS {c}" for c in ("cell_id", "conn_type", "subscriber", "probe", "flag")],
        "bearers",
    )


def test_hour_and_bearers_of_odd_sessions(spark):
    hour = datetime(2026, 1, 5, 23)
    cases = [
        ("r/26010523.1.csv.gz", "\t 2.5 \n", hour, 2.5, False),
        ("26010523", "1 2", hour, None, True),
        ("r/26010524.csv.gz", "2F", None, None, True),
        ("r/26023001.csv.gz", " \n", None, None, False),
        ("r/2026-01-05", "", None, None, False),
        ("26010523/r", None, None, None, False),
        (None, "1e2", None, 100.0, False),
    ]
    loaded = records.load_session_records(_sessions(spark, [(n, c[0], c[1]) for n, c in enumerate(cases)] * 2))
    rows = loaded.withColumn("bad", records.has_bad_bearers()).orderBy("session_id").collect()
    assert [(r.source_file, r.bearers, r.file_hour, r.bearers_n, r.bad) for r in rows] == cases
    assert [r.late for r in rows] == [None if c[2] is None else True for c in cases]


def test_each_session_searches_its_file_name_once(spark):
    loaded = records.load_session_records(_sessions(spark, [(1, "r/26010523.csv.gz", "1")]))
    plan = loaded._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract(") == 1
