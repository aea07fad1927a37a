"""The blocked forward fill equals a row-by-row scan, across block edges and gaps."""

import random

from pyspark.sql import functions as F

from fleetfold.operators.ordered import carry_forward
from fleetfold.operators.templates import scan_inventory_templates


def brute_force(rows):
    """Last non-null value at or before each row, per key in order."""
    out = {}
    for key in sorted({k for k, _, _ in rows}):
        last = None
        for _, pos, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if v is not None:
                last = v
            out[(key, pos)] = last
    return out


def test_carry_forward_matches_scan(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", "c"]:
        # Gaps in the order column, long runs of nulls and a key with no value at all.
        positions = sorted(rnd.sample(range(0, 200), 60))
        for p in positions:
            v = None if key == "c" or rnd.random() < 0.8 else f"{key}{p}"
            rows.append((key, p, v))
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    for block in (1, 3, 7, 64, 4096):
        got = {
            (r.k, r.pos): r.filled
            for r in carry_forward(df, ["k"], "pos", F.col("v"), "filled", block=block).collect()
        }
        assert got == brute_force(rows), block


def test_ini_sections_do_not_depend_on_block_size(spark):
    # A made-up inventory template whose sections span several blocks.
    text = ["# comment", "orphan_key=1", "[web]", "w1", "w2 ansible_port=22", "", "[db]", "[cache]",
            "c1=", "c1=x", "[web]", "w3"]
    lines = spark.createDataFrame(
        [("templates/7/hosts.ini", i + 1, t) for i, t in enumerate(text)],
        "file_path string, line_no int, line string",
    )
    got = sorted(
        (r.section, r.key, r.value, r.line_no) for r in scan_inventory_templates(lines).collect()
    )
    assert got == sorted(
        [
            ("web", "w1", None, 4),
            ("web", "w2 ansible_port", "22", 5),
            ("db", None, None, None),
            ("cache", "c1", "x", 10),
            ("web", "w3", None, 12),
        ],
        key=lambda t: tuple(str(x) for x in t),
    )


def test_number_runs_matches_scan(spark):
    from fleetfold.operators.ordered import number_runs

    rnd = random.Random(11)
    rows = []
    for key in ["a", "b", "c"]:
        # Long runs, nulls as a value of their own, and a key with a single row.
        positions = [5] if key == "c" else sorted(rnd.sample(range(0, 300), 80))
        v = None
        for pos in positions:
            if rnd.random() < 0.3:
                v = rnd.choice([None, "x", "y"])
            rows.append((key, pos, v))
    df = spark.createDataFrame(rows, "k string, pos int, v string")
    want = {}
    for key in ["a", "b", "c"]:
        run, prev = 0, object()
        for _, pos, v in sorted((r for r in rows if r[0] == key), key=lambda r: r[1]):
            if run == 0 or v != prev:
                run += 1
            want[(key, pos)] = run
            prev = v
    for block in (1, 5, 50, 1000):
        blocked = df.withColumn("blk", F.floor(F.col("pos") / block))
        got = number_runs(blocked, ["k"], "blk", ["pos"], "v", "run")
        assert {(r.k, r.pos): r.run for r in got.collect()} == want, block
