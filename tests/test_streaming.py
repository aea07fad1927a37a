"""Streams over split, shuffled and repeated files equal the batch result, across restarts."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.operators import records, stacks
from fleetfold.streaming import add_batch, create_table, latest_rows
from fleetfold.streaming import jobs as streams


def _split(df, folder, parts, seed):
    """Write the rows as several files in random order, with repeats."""
    shuffled = df.withColumn("_k", F.rand(seed)).withColumn("_p", (F.col("_k") * parts).cast("int"))
    repeated = shuffled.unionByName(shuffled.where(F.col("_k") < 0.05))
    for p in range(parts):
        repeated.where(F.col("_p") == p).drop("_k", "_p").coalesce(1).write.parquet(f"{folder}/part{p}")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_current_stacks_stream_with_restart(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        events = spark.read.parquet(f"{root}/stack_events.parquet")
        base = tempfile.mkdtemp(prefix="stream-test-")
        src = f"{base}/src"
        _split(events, src, 4, seed=3)
        # Each run stops after the files present; runs after a restart resume.
        for _ in range(2):
            streams.run_current_stacks(
                spark, src, f"{base}/state", f"{base}/ckpt", glob="*.parquet", max_files=1, recursive=True
            )
        got = streams.current_stacks_table(spark, f"{base}/state")
        assert _rows(got) == _rows(stacks.current_stacks(events))


def test_current_stacks_stream_resumes_as_polls_arrive(spark, sf001):
    events = spark.read.parquet(f"{sf001}/stack_events.parquet")
    base = tempfile.mkdtemp(prefix="stream-test-")
    staged, src = f"{base}/staged", f"{base}/src"
    _split(events, staged, 4, seed=9)
    # Polls arrive in two waves, in random order; the stream stops after each wave.
    for wave in ((0, 2), (1, 3)):
        for p in wave:
            spark.read.parquet(f"{staged}/part{p}").coalesce(1).write.parquet(f"{src}/part{p}")
        streams.run_current_stacks(
            spark, src, f"{base}/state", f"{base}/ckpt", glob="*.parquet", max_files=1, recursive=True
        )
    got = streams.current_stacks_table(spark, f"{base}/state")
    assert _rows(got) == _rows(stacks.current_stacks(events))


def test_session_rollup_stream_counts_each_session_once(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        recs = spark.read.parquet(f"{root}/session_records.parquet")
        base = tempfile.mkdtemp(prefix="stream-test-")
        src = f"{base}/src"
        _split(recs, src, 3, seed=5)
        streams.run_session_rollup(
            spark, src, f"{base}/rollup", f"{base}/ckpt", glob="*.parquet", max_files=1, recursive=True
        )
        # A restart with nothing new changes nothing.
        streams.run_session_rollup(
            spark, src, f"{base}/rollup", f"{base}/ckpt", glob="*.parquet", max_files=1, recursive=True
        )
        got = streams.rollup_table(spark, f"{base}/rollup")
        assert _rows(got) == _rows(records.session_rollup(recs))


def test_a_table_holds_the_latest_row_of_each_key(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = str(tmp_path / "table")
    create_table(spark, table, schema)
    assert latest_rows(spark, table, schema, ["k"]).collect() == []
    expected = {}
    for batch_id, rows in enumerate([[("a", 1), ("b", None)], [("a", 2)], [("b", 4), ("c", 4)], [("a", None)]]):
        for _ in range(1 + batch_id % 2):  # a batch repeated after a failure adds its rows again
            add_batch(spark.createDataFrame(rows, schema), table, batch_id)
        expected.update(rows)
        assert dict(map(tuple, latest_rows(spark, table, schema, ["k"]).collect())) == expected


def test_streams_leave_the_session_as_it_was(spark, sf001, tmp_path):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    source = f"{sf001}/stack_events.parque[t]"
    streams.run_current_stacks(spark, source, str(tmp_path / "t"), str(tmp_path / "c"))
    assert spark.conf.get(name, None) == before
