"""Workbook files become configuration files as they arrive; sheets are written as workbooks again."""

import os

import pytest
from pyspark.sql import functions as F
from fleetfold.sinks import write_text_files
from fleetfold.sources.tables import read_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _written(folder):
    return {
        os.path.relpath(os.path.join(at, name), folder): open(os.path.join(at, name), newline="").read()
        for at, _, names in os.walk(folder)
        for name in names
    }


def test_files_keep_their_names_and_order(spark, tmp_path):
    rows = [("a/x.yml", 2, "two\n"), ("a/x.yml", 1, "one\n"), ("../up", 1, "é"), ("a/y z", 1, None), ("b", 1, "new")]
    texts = spark.createDataFrame(rows, "name string, n int, line string")
    (tmp_path / "b").write_text("old and longer")
    (tmp_path / "kept").write_text("kept")
    write_text_files(texts, str(tmp_path), F.col("name"), F.col("line"), ["n"])
    assert _written(tmp_path) == {
        "a/x.yml": "one\ntwo\n", "%2E%2E/up": "é", "a/y z": "", "b": "new", "kept": "kept"
    }


def test_a_failed_job_leaves_no_file(spark, tmp_path):
    texts = spark.range(100).select(F.col("id").cast("string").alias("name"), F.lit("x").alias("line"))
    failing = F.when(F.col("name") == "77", F.raise_error(F.lit("made up for the test"))).otherwise(F.col("line"))
    with pytest.raises(Exception, match="made up for the test"):
        write_text_files(texts, str(tmp_path), F.col("name"), failing, [])
    assert _written(tmp_path) == {}


@pytest.fixture(scope="module")
def arriving(spark, data_dir, tmp_path_factory):
    """Names and contents of the table's workbook files, and of one that was cut off for the test."""
    folder = tmp_path_factory.mktemp("workbooks")
    files = read_table(spark, os.path.join(data_dir, "sf0.01"), "workbook_files").collect()
    named = {f"{r.file_id}_{os.path.basename(r.path)}": bytes(r.content) for r in files}
    return folder, named | {"900001_cut.xlsx": max(named.values(), key=len)[:500]}
