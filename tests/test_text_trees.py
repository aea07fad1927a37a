"""A backup tree written to disk reads back to the same lines and the same facts."""

import os
import tempfile

from fleetfold.operators import backups
from fleetfold.sources.text import read_text_lines


def _write_tree(lines, root):
    by_file = {}
    for r in lines.itertuples():
        by_file.setdefault(r.file_path, []).append((r.line_no, r.line))
    for path, rows in by_file.items():
        text = dict(rows)
        # Numbers missing from the table become empty lines, so numbering is kept.
        body = [text.get(n, "") for n in range(1, max(text) + 1)]
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(body) + "\n")


def test_backup_tree_round_trip(spark, sf001):
    table = spark.read.parquet(f"{sf001}/backup_lines.parquet")
    root = tempfile.mkdtemp(prefix="tree-test-")
    _write_tree(table.toPandas(), root)
    read = read_text_lines(spark, root, relative_to=root)
    want = sorted(tuple(r) for r in table.select("file_path", "line_no", "line").collect())
    got = sorted(tuple(r) for r in read.join(table.select("file_path", "line_no"), ["file_path", "line_no"], "left_semi").collect())
    assert got == want
    assert read.join(table, ["file_path", "line_no"], "left_anti").where("line != ''").count() == 0
    facts_from_files = backups.collect_host_facts(backups.scan_backup_tree(read))
    facts_from_table = backups.collect_host_facts(backups.scan_backup_tree(table))
    assert sorted(map(tuple, facts_from_files.collect())) == sorted(map(tuple, facts_from_table.collect()))


def test_large_files_split_over_tasks_keep_their_numbering(spark):
    root = tempfile.mkdtemp(prefix="lines-test-")
    files = {
        "a/big.txt": "".join(f"line {i} {'x' * (i % 41)}\n" for i in range(1, 3001)),
        "a/crlf.txt": "first\r\nsecond\r\n\r\nfourth",
        "b/empty.txt": "",
        "b/one_break.txt": "\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    want = set()
    for name, text in files.items():
        body = text[:-1] if text.endswith("\n") else text
        if text:
            for n, line in enumerate(body.split("\n"), start=1):
                want.add((name, n, line[:-1] if line.endswith("\r") else line))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        read = read_text_lines(spark, root, relative_to=root)
        assert read.rdd.getNumPartitions() > 5
        got = read.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want
