"""No setting is lost between the sheets, the layers and the written files."""

import re

from pyspark.sql import functions as F

from fleetfold.functions import PLACEHOLDER, to_number
from fleetfold.operators import factor, render
from fleetfold.plans import record_jobs, settings_jobs, stream_jobs
from fleetfold.sinks import write_text_files


def _entries(content):
    return dict(re.findall(r"(?m)^([^:\n]+): (.*)$", content))


def test_variable_files_give_every_setting_back(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        files = {}
        for r in settings_jobs.write_var_files(spark, root).collect():
            files[(r.sheet_id, r.level, r.owner, r.host_pos)] = _entries(r.content)
        filled = settings_jobs.filled_settings(spark, root)
        names = settings_jobs.matrix_fields(spark, root).select("sheet_id", "field_pos", "field")
        # A name on two rows of a sheet is one line in a file; only single names are compared.
        once = names.groupBy("sheet_id", "field").agg(F.min("field_pos").alias("field_pos"), F.count("*").alias("n"))
        rows = filled.join(once.where("n = 1"), ["sheet_id", "field_pos"]).where("value IS NOT NULL").collect()
        assert rows
        for r in rows:
            if "\n" in r.value or ":" in r.field:
                continue
            owners = [("host", r.host, r.host_pos), ("market", r.market, None), ("global", "all", None)]
            found = [files.get((r.sheet_id, *o), {}).get(r.field) for o in owners]
            value = next((v for v in found if v is not None), None)
            assert value is not None and value.replace(PLACEHOLDER, r.host) == r.value, r


def test_hosts_without_market_have_a_majority(spark):
    # Made-up sheet: two hosts of a market, three without one.
    rows = [(1, i, 7, f"h{i}", v, m) for i, (v, m) in enumerate([("q", "M"), ("q", "M"), ("p", None), ("p", None), ("z", None)])]
    settings = spark.createDataFrame(rows, "sheet_id long, host_pos int, field_pos int, host string, value string, market string")
    names = spark.createDataFrame([(1, 7, "f")], "sheet_id long, field_pos int, field string")
    layers = factor.factor_hierarchy(settings, names)
    got = {(r.level, r.owner, r.value) for r in layers.collect()}
    assert ("market", None, "p") in got and ("host", "h4", "z") in got and ("host", "h2", "p") not in got
    named = {(r.level, r.owner, r.value) for r in render.name_owners(layers, settings).collect()}
    assert {("host", "h2", "p"), ("host", "h3", "p"), ("host", "h4", "z")} <= named
    assert ("host", "h4", "p") not in named


def test_layers_give_every_setting_back(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        found = settings_jobs.effective_settings(spark, root)
        assert found.where("sheet_value IS NOT NULL AND NOT (value <=> sheet_value)").isEmpty()


def test_only_decimal_text_is_a_number(spark):
    texts = ["1.0", " 2", "-1", "3e2", "nan", "Infinity", "1d", "2F", "NA", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(to_number("t")).collect()] == [1.0, 2.0, -1.0, 300.0] + [None] * 7


def test_written_text_keeps_its_last_empty_line(spark, tmp_path):
    files = spark.createDataFrame([("a", "[x]\nh\n\n")], "name string, content string")
    write_text_files(files, str(tmp_path / "out"), F.col("name"), F.col("content"), [])
    assert (tmp_path / "out" / "a").read_text() == "[x]\nh\n\n"


def test_stream_jobs_read_a_table_of_part_files(spark, sf001, tmp_path):
    root = str(tmp_path)
    for name in ("stack_events", "session_records"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    for stream, batch in (
        (stream_jobs.stream_current_stacks, record_jobs.current_stacks),
        (stream_jobs.stream_session_rollup, record_jobs.session_rollup),
    ):
        expected = rows(batch(spark, sf001))
        assert expected and rows(stream(spark, root)) == expected
        assert rows(stream(spark, sf001)) == expected


def test_busiest_moment_of_each_server(spark, sf001):
    got = {r.server: (r.sessions, r.peak, r.peak_at) for r in record_jobs.server_peak_sessions(spark, sf001).collect()}
    sessions = {}
    for r in spark.read.parquet(f"{sf001}/session_records.parquet").where("end_time > start_time").collect():
        sessions[r.session_id] = (r.source_file.split("/")[1], r.start_time, r.end_time)
    for server in {s for s, _, _ in sessions.values()}:
        changes = sorted([(a, 1) for s, a, _ in sessions.values() if s == server] + [(b, -1) for s, _, b in sessions.values() if s == server])
        now, peak, at = 0, 0, None
        for t, change in changes:  # ends sort before starts of the same instant
            now += change
            if now > peak:
                peak, at = now, t
        assert got[server] == (len(changes) // 2, peak, at)
