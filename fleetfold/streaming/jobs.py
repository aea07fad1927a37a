"""The streaming jobs: current stacks, session rollup, workbook uploads and workbook files."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetfold.functions import to_number
from fleetfold.operators import stacks
from fleetfold.sources import workbooks
from fleetfold.sources.tables import SCHEMAS
from fleetfold.streaming import add_batch, create_table, latest_rows

STACK_STATE = T.StructType(
    [
        T.StructField("stack_id", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
        T.StructField("stack_status", T.StringType()),
        T.StructField("n_parameters", T.IntegerType()),
    ]
)

ROLLUP = T.StructType(
    [
        T.StructField("subscriber", T.StringType()),
        T.StructField("new_connections", T.LongType()),
        T.StructField("bearers", T.DoubleType()),
    ]
)

UPLOADS = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("sheet_id", T.LongType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("out_dir", T.StringType()),
    ]
)


def _file_stream(
    spark: SparkSession, source: str, schema, glob: str | None, max_files: int | None, recursive: bool = False
):
    reader = spark.readStream.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    """Run a stream over all files present, with its state on disk.

    The state grows with the data, so the in-memory store would not hold at fleet
    scale. A store that the session has chosen itself is kept, and so is its
    setting: a stream reads it when it starts.
    """
    conf = spark.conf
    chosen = conf.get(_STATE_PROVIDER, None)
    in_memory = chosen is None or chosen.endswith("HDFSBackedStateStoreProvider")
    if in_memory:
        conf.set(_STATE_PROVIDER, ROCKSDB)
    try:
        query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if in_memory:
            conf.unset(_STATE_PROVIDER) if chosen is None else conf.set(_STATE_PROVIDER, chosen)
    query.awaitTermination()


def run_current_stacks(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    recursive: bool = False,
) -> None:
    """Keep one deciding poll per stack while status polls arrive.

    The state store keeps, per stack, the poll with the greatest
    (observed_at, seq); a late or repeated poll cannot replace it. Each batch
    adds the changed stacks to the state table, which also keeps deleted stacks so a
    late poll cannot bring one back.
    """
    polls = _file_stream(spark, source, SCHEMAS["stack_events"], glob, max_files, recursive)
    row = F.struct(
        "observed_at",
        "seq",
        "stack_status",
        F.coalesce(F.size("stack_parameters"), F.lit(0)).cast("int").alias("n_parameters"),
    )
    latest = polls.groupBy("stack_id").agg(F.max_by(row, F.struct("observed_at", "seq")).alias("r"))
    changed = latest.select("stack_id", "r.*")

    create_table(spark, table_dir, STACK_STATE)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, table_dir, batch_id)

    _run(spark, changed.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def current_stacks_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The published current-stack table: deleted stacks removed."""
    state = latest_rows(spark, table_dir, STACK_STATE, ["stack_id"])
    return state.where(F.col("stack_status") != stacks.DELETED).select(
        "stack_id",
        stacks.stack_name().alias("stack_name"),
        "stack_status",
        "observed_at",
        (~F.col("stack_status").startswith("DELETE")).alias("deletable"),
        "n_parameters",
    )


def run_session_rollup(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    recursive: bool = False,
) -> None:
    """Maintain the per-subscriber rollup while record files arrive.

    Session ids already counted live in the state store, so a session arriving
    again, in the same or a later batch, is dropped; no watermark is set because
    late rows must still count. Texts are judged before that shuffle, so a session
    moves as its id, its subscriber and two short values. The aggregation is partial
    per batch before its shuffle, which keeps a hot subscriber cheap.
    """
    rec = _file_stream(spark, source, SCHEMAS["session_records"], glob, max_files, recursive)
    kept = rec.where(F.col("flag") == "False").select(
        "session_id",
        "subscriber",
        (F.col("conn_type") == "New Connection").alias("is_new"),
        F.coalesce(to_number("bearers"), F.lit(0.0)).alias("bearers"),
    )
    fresh = kept.dropDuplicates(["session_id"])
    rollup = fresh.groupBy("subscriber").agg(
        F.count_if("is_new").cast("bigint").alias("new_connections"), F.sum("bearers").alias("bearers")
    )

    create_table(spark, table_dir, ROLLUP)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, table_dir, batch_id)

    _run(spark, rollup.writeStream.outputMode("update").foreachBatch(upsert), checkpoint)


def rollup_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_rows(spark, table_dir, ROLLUP, ["subscriber"]).orderBy("subscriber")


WORKBOOK_SUFFIX = r"\.xlsx?$"


def upload_out_dir(object_key="object_key"):
    """``config_output/`` plus the object key without its workbook suffix."""
    return F.concat(F.lit("config_output/"), F.regexp_replace(F.col(object_key), WORKBOOK_SUFFIX, ""))


def run_uploads(
    spark: SparkSession,
    source: str,
    table_dir: str,
    checkpoint: str,
    process_batch=None,
    glob: str | None = None,
    max_files: int | None = None,
    recursive: bool = False,
) -> None:
    """Process each newly uploaded workbook once, keyed by its object name.

    Notifications for keys that do not end in ``.xlsx`` or ``.xls`` are skipped;
    repeated notifications are dropped by the state store. ``process_batch``
    receives the new uploads of a batch (with ``out_dir``) and runs the
    workbook job for all of them at once; then they are added to the upload registry.
    """
    ups = _file_stream(spark, source, SCHEMAS["uploads"], glob, max_files, recursive)
    new = (
        ups.where(F.col("object_key").rlike(WORKBOOK_SUFFIX))
        .dropDuplicates(["object_key"])
        .select("object_key", "sheet_id", "bucket", "event_time", upload_out_dir().alias("out_dir"))
    )

    create_table(spark, table_dir, UPLOADS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is used by every output; without this its state would be computed for each.
        batch = batch.persist()
        try:
            if process_batch is not None and not batch.isEmpty():
                process_batch(batch, batch_id)
            add_batch(batch, table_dir, batch_id)
        finally:
            batch.unpersist()

    _run(spark, new.writeStream.outputMode("append").foreachBatch(handle), checkpoint)


def uploads_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return latest_rows(spark, table_dir, UPLOADS, ["object_key"])


WORKBOOKS = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("delivery", T.StringType()),
    ]
)

CONFIG_FILES = T.StructType(
    [
        T.StructField("sheet_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("delivery", T.StringType()),
    ]
)


def run_workbook_configs(files: DataFrame, configure, table_dir: str, checkpoint: str) -> None:
    """Turn workbook files into configuration files as they arrive.

    ``files`` is a stream of (sheet_id, path, content). ``configure`` takes the
    worksheet cells of one batch's readable workbooks, writes their configuration
    files and returns them as (sheet_id, path, content). Two tables are kept below
    ``table_dir``: ``workbooks`` has one row per delivered workbook, with the error of
    one that could not be read, and ``files`` has what was made from each
    delivery. The first is written last and names the delivery that counts, so
    readers never see half of one, and a workbook delivered again replaces its
    earlier files. Of copies within a batch one counts.
    """
    spark = files.sparkSession
    create_table(spark, f"{table_dir}/workbooks", WORKBOOKS)
    create_table(spark, f"{table_dir}/files", CONFIG_FILES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        delivery = F.lit(uuid4().hex)
        grid = workbooks.scan_workbooks(batch.dropDuplicates(["sheet_id"]))
        made = configure(grid.where("error IS NULL"))
        add_batch(made.select("sheet_id", "path", "content", delivery.alias("delivery")), f"{table_dir}/files", batch_id)
        read = grid.groupBy("sheet_id", "path").agg(F.max("error").alias("error"))
        add_batch(read.withColumn("delivery", delivery), f"{table_dir}/workbooks", batch_id)

    _run(spark, files.writeStream.foreachBatch(handle), checkpoint)


def delivered_workbooks(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every workbook's latest delivery; ``error`` says why one could not be read."""
    return latest_rows(spark, f"{table_dir}/workbooks", WORKBOOKS, ["sheet_id"])


def config_file_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The configuration files (sheet_id, path, content) of every workbook's latest delivery."""
    current = delivered_workbooks(spark, table_dir).select("sheet_id", "delivery")
    made = spark.read.schema(CONFIG_FILES).parquet(f"{table_dir}/files")
    return made.join(current, ["sheet_id", "delivery"], "left_semi").select("sheet_id", "path", "content")
