"""Stack operation phases equal a poll-by-poll walk of each stack's log."""

from datetime import datetime, timedelta

from fleetfold.operators import stacks

COLS = ["stack_id", "run", "operation", "started_at", "ended_at", "outcome", "n_polls"]


def brute_force(rows):
    """Phases from (stack_id, observed_at, seq, stack_status) rows, walked in order per stack."""
    polls = {}
    for stack_id, observed_at, seq, status in rows:
        polls[seq] = (stack_id, observed_at, seq, status)
    by_stack = {}
    for p in polls.values():
        by_stack.setdefault(p[0], []).append(p)
    out = set()
    for stack_id, ps in by_stack.items():
        ps.sort(key=lambda p: (p[1], p[2]))
        runs = []
        for _, observed_at, _, status in ps:
            if runs and runs[-1][0] == status:
                runs[-1][2] += 1
            else:
                runs.append([status, observed_at, 1])
        for i, (status, started, n) in enumerate(runs):
            if not status.endswith("_IN_PROGRESS"):
                continue
            nxt = runs[i + 1] if i + 1 < len(runs) else None
            out.add(
                (
                    stack_id,
                    i + 1,
                    status[: -len("_IN_PROGRESS")],
                    started,
                    nxt[1] if nxt else None,
                    nxt[0] if nxt else None,
                    n,
                )
            )
    return out


def _got(df):
    return {tuple(r[c] for c in COLS) for r in df.collect()}


def test_matches_walk_on_real_logs(spark, sf001, odd_dir):
    for root in (sf001, odd_dir):
        events = spark.read.parquet(f"{root}/stack_events.parquet")
        rows = [tuple(r) for r in events.select("stack_id", "observed_at", "seq", "stack_status").collect()]
        want = brute_force(rows)
        for bucket in (1, 600, 3600, 10**7):
            got = stacks.stack_operations(events, bucket_seconds=bucket)
            assert got.count() == len(want)
            assert _got(got) == want, bucket


def test_hand_built_log(spark):
    t0 = datetime(2026, 1, 1, 0, 59, 0)

    def at(minutes):
        return t0 + timedelta(minutes=minutes)

    rows = [
        ("stack/a/1", at(0), 1, "CREATE_IN_PROGRESS"),
        ("stack/a/1", at(1), 2, "CREATE_IN_PROGRESS"),
        ("stack/a/1", at(1), 2, "CREATE_IN_PROGRESS"),  # a copy of the same poll
        ("stack/a/1", at(3), 4, "CREATE_COMPLETE"),
        ("stack/a/1", at(2), 3, "CREATE_IN_PROGRESS"),  # arrives after a later poll
        ("stack/a/1", at(5), 5, "CREATE_COMPLETE"),
        ("stack/a/1", at(7), 6, "UPDATE_IN_PROGRESS"),
        ("stack/a/1", at(7), 7, "UPDATE_ROLLBACK_IN_PROGRESS"),  # same time, later seq
        ("stack/a/1", at(70), 8, "UPDATE_ROLLBACK_COMPLETE"),
        ("stack/b/2", at(0), 9, "DELETE_IN_PROGRESS"),  # still open
    ]
    events = spark.createDataFrame(
        rows, "stack_id string, observed_at timestamp_ntz, seq long, stack_status string"
    )
    got = sorted(
        (r.stack_id, r.run, r.operation, r.outcome, r.seconds, r.n_polls)
        for r in stacks.stack_operations(events, bucket_seconds=60).collect()
    )
    assert got == [
        ("stack/a/1", 1, "CREATE", "CREATE_COMPLETE", 180.0, 3),
        ("stack/a/1", 3, "UPDATE", "UPDATE_ROLLBACK_IN_PROGRESS", 0.0, 1),
        ("stack/a/1", 4, "UPDATE_ROLLBACK", "UPDATE_ROLLBACK_COMPLETE", 3780.0, 1),
        ("stack/b/2", 1, "DELETE", None, None, 1),
    ]
    assert _got(stacks.stack_operations(events, bucket_seconds=60)) == brute_force(rows)


def test_buckets_ignore_the_session_time_zone(spark, sf001):
    events = spark.read.parquet(f"{sf001}/stack_events.parquet")
    rows = [tuple(r) for r in events.select("stack_id", "observed_at", "seq", "stack_status").collect()]
    want = brute_force(rows)
    old = spark.conf.get("spark.sql.session.timeZone")
    # A zone with daylight-saving gaps; zone-less times must not be shifted by it.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _got(stacks.stack_operations(events, bucket_seconds=60))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == want
