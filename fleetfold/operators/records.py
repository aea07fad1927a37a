"""Probe session records: typed loading, rollups and per-file checks.

A session may arrive twice when a record file is loaded twice; such copies are
identical, so every job first drops repeated ``session_id`` rows. That shuffle
spreads evenly on the session id; later aggregations on hot keys (one
subscriber can hold a tenth of all rows) are combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetfold.functions import blank, to_number
from fleetfold.session import spread

# Columns of a probe record file in header order; positions are 0-based.
RECORD_COLUMNS = (
    "session_id",
    "source_file",
    "start_time",
    "end_time",
    "cell_id",
    "conn_type",
    "subscriber",
    "probe",
    "flag",
    "bearers",
)


def column_positions(df: DataFrame) -> list[tuple[int, str]]:
    """The header of a record table as (position, name) pairs, from its schema."""
    return list(enumerate(df.columns))


def select_by_position(df: DataFrame, positions: dict[int, str]) -> DataFrame:
    """Pick columns by 0-based header position and name them, as record files are addressed."""
    cols = df.columns
    return df.select(*[F.col(cols[p]).alias(name) for p, name in sorted(positions.items())])


def file_hour(source_file="source_file"):
    """The UTC hour named by the ``yyMMddHH`` token that begins a record file's name.

    The token is used once, as text that is cast: taking year, month, day and hour
    from it one by one would search the name again for each of them.
    """
    token = F.regexp_extract(F.substring_index(F.col(source_file), "/", -1), r"^(\d{8})", 1)
    text = F.regexp_replace(token, r"(\d\d)(\d\d)(\d\d)(\d\d)", "20$1-$2-$3 $4:00:00")
    return text.try_cast("timestamp_ntz")


def unique_sessions(records: DataFrame) -> DataFrame:
    """Drop the repeated rows of a session.

    Repeated rows of a session are identical copies, so a plain ``distinct`` on
    the selected columns removes them: every column is a grouping key, which
    keeps the hash aggregate (and its map-side de-duplication) instead of a
    sort-based ``dropDuplicates`` that carries string columns as buffers. The
    rows are dealt to tasks of bounded size first.
    """
    return spread(records, *records.columns).distinct()


def load_session_records(records: DataFrame) -> DataFrame:
    """One typed row per session, with the bearer count as a number and a late flag."""
    sessions = unique_sessions(records).withColumn("file_hour", file_hour())
    return sessions.select(
        *RECORD_COLUMNS,
        to_number("bearers").alias("bearers_n"),
        "file_hour",
        (F.col("start_time") < F.col("file_hour")).alias("late"),
    )


def has_bad_bearers():
    """True for a loaded session whose bearer text is present but not a number."""
    return F.col("bearers_n").isNull() & ~blank("bearers")


def bad_bearers(loaded: DataFrame) -> DataFrame:
    """Sessions whose bearer text is present but not a number, set aside for review."""
    return loaded.where(has_bad_bearers())


def session_rollup(records: DataFrame) -> DataFrame:
    """Per subscriber: new connections and bearer sum over sessions flagged ``False``."""
    kept = unique_sessions(
        records.where(F.col("flag") == "False").select("session_id", "subscriber", "conn_type", "bearers")
    )
    return (
        kept.groupBy("subscriber")
        .agg(
            F.count_if(F.col("conn_type") == "New Connection").alias("new_connections"),
            F.sum(F.coalesce(to_number("bearers"), F.lit(0.0))).alias("bearers"),
        )
        .orderBy("subscriber")
    )


def probe_value_counts(records: DataFrame) -> DataFrame:
    """Sessions per exact probe text; null and blank texts are their own values."""
    s = unique_sessions(records.select("session_id", "probe"))
    return s.groupBy("probe").agg(F.count(F.lit(1)).alias("n")).select(
        "probe", "n", blank("probe").alias("blank")
    )


def blank_probe_count(records: DataFrame) -> DataFrame:
    """Number of sessions whose probe is null, empty or white space (one row)."""
    s = records.where(blank("probe")).select("session_id").distinct()
    return s.agg(F.count(F.lit(1)).alias("n"))


def late_session_files(records: DataFrame) -> DataFrame:
    """Per record file: rows, sessions, sessions starting before the file's hour."""
    hour = file_hour()
    per_session = records.groupBy("source_file", "session_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    per_session = per_session.withColumn("file_hour", hour)
    return per_session.groupBy("source_file").agg(
        F.first("file_hour").alias("file_hour"),
        F.sum("n_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_sessions"),
        F.count_if(F.col("first_start") < F.col("file_hour")).alias("n_late"),
        F.min("first_start").alias("first_start"),
        F.max("last_start").alias("last_start"),
    )


def server_peak_sessions(records: DataFrame) -> DataFrame:
    """Per probe server: its sessions, the most open at one instant, and when first so many were.

    The server is the second part of the record file's path. A session is open
    from its start, included, to its end, excluded. Starts and ends are summed
    per instant, then counted up within each day; a table with one row per
    server and day carries the open sessions from one day to the next, so a busy
    server is spread over its days.
    """
    sessions = spread(records, "session_id").select(
        "session_id", F.get(F.split("source_file", "/"), 1).alias("server"), "start_time", "end_time"
    )
    sessions = sessions.where("end_time > start_time AND server IS NOT NULL").dropDuplicates(["session_id"])
    changes = sessions.select(
        "server",
        F.inline(
            F.array(
                F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
                F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
            )
        ),
    )
    instants = changes.groupBy("server", F.to_date("at").alias("day"), "at").agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun")
    )
    within = Window.partitionBy("server", "day").orderBy("at")
    counted = instants.withColumn("open", F.sum("change").over(within))
    days = counted.groupBy("server", "day").agg(
        F.sum("begun").alias("begun"),
        F.sum("change").alias("change"),
        F.max(F.struct("open", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("earlier"), "at")).alias("top"),
    )
    before = Window.partitionBy("server").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0))
    days = days.withColumn("peak", carried + F.col("top.open"))
    return days.groupBy("server").agg(
        F.sum("begun").alias("sessions"),
        F.max("peak").alias("peak"),
        F.max_by("top.at", F.struct("peak", "top.earlier")).alias("peak_at"),
    )
