"""The upload job's files, rendered as ordered lines, equal the file renderers and read back whole."""

import os
import re
import tempfile

from pyspark.sql import functions as F
from fleetfold.sources.tables import SHEET_GROUPS, only_sheets, read_table, store_by_sheet


def _assemble(rows):
    """{(object_key, path): text} from line rows, each file's lines in ``order``."""
    files = {}
    for r in rows:
        files.setdefault((r.out_dir, r.path), []).append((list(r.order), r.line))
    return {k: "".join(line + "\n" for _, line in sorted(v)) for k, v in files.items()}


def _read_back(out_root, out_dirs):
    """{(out_dir, path): text} of every file below ``out_root``."""
    texts = {}
    for folder, _, names in os.walk(out_root):
        for name in names:
            path = os.path.relpath(os.path.join(folder, name), out_root)
            out_dir = max((d for d in out_dirs if path.startswith(f"{d}/")), key=len)
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                texts[out_dir, path[len(out_dir) + 1 :]] = fh.read()
    return texts


def test_one_upload_reads_only_the_folder_of_its_sheet(spark, sf001, tmp_path):
    cells = read_table(spark, sf001, "sheet_cells")
    stored = store_by_sheet(cells, str(tmp_path / "cells"))
    some = cells.select("sheet_id").orderBy("sheet_id").limit(1)
    found = only_sheets(stored, some)
    sheet = some.first()[0]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(rf"PartitionFilters: \[[^]]*sheet_group#\d+ = {sheet % SHEET_GROUPS}\)", plan), plan
    assert sorted(map(repr, found.collect())) == sorted(map(repr, cells.where(F.col("sheet_id") == sheet).collect()))
