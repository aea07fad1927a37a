"""Infrastructure stack status logs.

The log holds one row per poll of a stack. The current state of a stack is its
latest row by (observed_at, seq); ``max_by`` over that struct is a partial
aggregate, so a stack polled very often is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetfold.operators.ordered import number_runs

DELETED = "DELETE_COMPLETE"
# Status suffix of a stack operation that has not finished yet.
IN_PROGRESS = "_IN_PROGRESS"


def latest_rows(events: DataFrame, *columns: str | Column) -> DataFrame:
    """Id, status and ``columns`` of each stack's latest poll, deleted stacks dropped.

    Nothing else is read or carried through the aggregation.
    """
    row = F.struct("stack_status", *columns)
    latest = events.groupBy("stack_id").agg(F.max_by(row, F.struct("observed_at", "seq")).alias("r"))
    return latest.select("stack_id", "r.*").where(F.col("stack_status") != DELETED)


def stack_name(stack_id="stack_id"):
    """The text between the first and second ``/`` of a stack id."""
    return F.get(F.split(F.col(stack_id), "/", -1), 1)


def current_stacks(events: DataFrame) -> DataFrame:
    """Latest status per live stack and whether it may be deleted."""
    n_parameters = F.coalesce(F.size("stack_parameters"), F.lit(0)).cast("int").alias("n_parameters")
    return latest_rows(events, "observed_at", n_parameters).select(
        "stack_id",
        stack_name().alias("stack_name"),
        "stack_status",
        "observed_at",
        (~F.col("stack_status").startswith("DELETE")).alias("deletable"),
        "n_parameters",
    )


def stack_outputs(events: DataFrame) -> DataFrame:
    """Key-sorted outputs of each live stack's latest row, the last repeated key winning.

    The output grouping is keyed by stack first, so it reuses the partitioning of
    the latest-row aggregation and adds no shuffle before the final sort.
    """
    latest = latest_rows(events, "outputs")
    exploded = latest.select("stack_id", F.posexplode("outputs").alias("pos", "o"))
    last = exploded.groupBy("stack_id", F.col("o.OutputKey").alias("output_key")).agg(
        F.max_by(F.col("o.OutputValue"), F.col("pos")).alias("output_value")
    )
    return last.select(
        "stack_id", stack_name().alias("stack_name"), "output_key", "output_value"
    ).orderBy("stack_id", "output_key")


def stack_parameters(events: DataFrame) -> DataFrame:
    """Parameters of each live stack's latest row, with their list positions."""
    latest = latest_rows(events, "stack_parameters")
    return latest.select(
        "stack_id", F.posexplode("stack_parameters").alias("pos", "p")
    ).select(
        "stack_id",
        F.col("pos").cast("int").alias("pos"),
        F.col("p.ParameterKey").alias("parameter_key"),
        F.col("p.ParameterValue").alias("parameter_value"),
    )


def stack_launch_parameters(events: DataFrame) -> DataFrame:
    """How many live stacks use each (parameter key, value) pair."""
    params = stack_parameters(events).select("stack_id", "parameter_key", "parameter_value")
    return (
        params.distinct()
        .groupBy("parameter_key", "parameter_value")
        .agg(F.count(F.lit(1)).alias("n_stacks"))
    )


def _epoch_seconds(c: str, zoneless: bool):
    """Seconds since 1970 as a double, never decreasing as the column increases.

    A zone-less timestamp is counted from its own date and clock fields, so no
    session time zone (and no daylight-saving gap) is involved.
    """
    col = F.col(c)
    if zoneless:
        days = F.datediff(col.cast("date"), F.lit("1970-01-01").cast("date"))
        clock = F.hour(col) * 3600 + F.minute(col) * 60
        return days.cast("double") * 86400.0 + clock.cast("double") + F.date_part(F.lit("SECOND"), col).cast("double")
    return F.unix_micros(col) / F.lit(1_000_000.0)


def stack_operations(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every operation phase of every stack: its start, its end, how it ended and how long it took.

    This is what a launcher waits for while it polls: a stack in
    ``CREATE_IN_PROGRESS`` until it reaches ``CREATE_COMPLETE`` or
    ``CREATE_FAILED``. Polls are taken once each (copies share ``seq``) and
    ordered per stack by (observed_at, seq). A run is a stretch of consecutive
    polls with one status; each run whose status ends in ``_IN_PROGRESS`` is a
    phase named by the text before that suffix. It starts at its first poll and
    ends at the first poll of the next run, whose status is its outcome; a phase
    with no later run is still open (null end, outcome and seconds).

    Runs are numbered with a blocked scan over ``bucket_seconds`` buckets of
    each stack's polls, so a stack that is polled very often is spread over
    many tasks rather than sorted in one. Each poll then counts once for its own
    run and once as a candidate end of the run before it, so one aggregation
    (combined map-side) gives every run its start, end and outcome.
    """
    order = ["observed_at", "seq"]
    polls = events.select("stack_id", *order, "stack_status").dropDuplicates(["seq"])
    zoneless = dict(events.dtypes)["observed_at"] == "timestamp_ntz"
    polls = polls.withColumn(
        "_bucket", F.floor(_epoch_seconds("observed_at", zoneless) / F.lit(float(bucket_seconds)))
    )
    polls = number_runs(polls, ["stack_id"], "_bucket", order, "stack_status", "_run")
    roles = F.array(
        F.struct(F.col("_run").alias("run"), F.lit(True).alias("member")),
        F.struct((F.col("_run") - 1).alias("run"), F.lit(False).alias("member")),
    )
    tagged = polls.select("stack_id", *order, "stack_status", F.inline(roles))
    member, successor = F.col("member"), ~F.col("member")
    runs = tagged.groupBy("stack_id", "run").agg(
        F.max(F.when(member, F.col("stack_status"))).alias("stack_status"),
        F.min(F.when(member, F.col("observed_at"))).alias("started_at"),
        F.count_if(member).alias("n_polls"),
        F.min(F.when(successor, F.col("observed_at"))).alias("ended_at"),
        F.min_by(F.when(successor, F.col("stack_status")), F.when(successor, F.struct(*order))).alias("outcome"),
    )
    phases = runs.where(F.col("stack_status").endswith(IN_PROGRESS))
    seconds = _epoch_seconds("ended_at", zoneless) - _epoch_seconds("started_at", zoneless)
    return phases.select(
        "stack_id",
        stack_name().alias("stack_name"),
        F.col("run").cast("long").alias("run"),
        F.regexp_replace("stack_status", IN_PROGRESS + "$", "").alias("operation"),
        "started_at",
        "ended_at",
        "outcome",
        seconds.alias("seconds"),
        "n_polls",
    )
