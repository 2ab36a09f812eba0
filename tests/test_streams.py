"""Streams equal their batch form, across batch splits, restarts and a replayed batch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from mailfold.operators import signups as batch_signups
from mailfold.plans import streams
from mailfold.sources import attempt_logs, sinks
from mailfold.sources.tables import Tables
from mailfold.streaming import progress, receipts, throughput

from .compare import spark_rows


def _split(df, folder: str, parts: int) -> list[str]:
    """Write ``df`` as ``parts`` files, returning their folders, for feeding a stream file by file."""
    keyed = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        keyed.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths: list[str], source: str) -> None:
    """Move the parquet file of each staged folder into the stream source folder."""
    os.makedirs(source, exist_ok=True)
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.replace(os.path.join(path, name), os.path.join(source, f"{os.path.basename(path)}-{name}"))


def _drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed batch, as if the job stopped after writing it but before committing."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_receipts_stream_replay_does_not_double_count(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="receipts-stream-")
    staged = _split(t.emails, os.path.join(work, "staged"), 3)
    source, target, ck = (os.path.join(work, n) for n in ("source", "target", "checkpoint"))
    _stage(staged, source)
    for _ in range(2):
        receipts.start_receipts_stream(spark, source, t.emails.schema, t.signups, t.legacy_analyses, target, ck, folded=1
                                       ).awaitTermination()
        assert sinks.current_version(spark, f"{target}/folded") == 1  # the last batch may yet be replayed
        _drop_last_commit(ck)
    streamed = receipts.current_receipts(spark, t.signups, target)
    start = receipts.starting_signups(t.signups)
    expected = batch_signups.apply_receipts(
        start, batch_signups.receipt_totals(start, batch_signups.email_brands(t.emails, t.legacy_analyses)))
    cols = ["signup_id", "total_emails_received", "last_email_received", "signup_status"]
    assert spark_rows(streamed.select(*cols)) == spark_rows(expected.select(*cols))


def test_session_stream_equals_batch_with_late_lines(spark, sf001):
    t = Tables(spark, sf001)
    work = tempfile.mkdtemp(prefix="progress-stream-")
    staged = _split(t.attempt_logs, os.path.join(work, "staged"), 3)
    source, target, ck = (os.path.join(work, n) for n in ("source", "target", "checkpoint"))
    _stage(staged[:2], source)
    progress.start_progress_stream(spark, source, target, ck).awaitTermination()
    _stage(staged[2:], source)
    progress.start_progress_stream(spark, source, target, ck).awaitTermination()
    streamed = progress.current_sessions(spark, target)
    expected = progress.sessionize(attempt_logs.parse_attempt_logs(t.attempt_logs))
    assert spark_rows(streamed) == spark_rows(expected)


def _log_rows(spark, entries, name):
    """Bot-log lines (made up for the test) as rows of the stored log table."""
    rows = [(f"logs/{name}/{'successful' if ok else 'failed'}_signups.jsonl", i + 1,
             '{"timestamp": "%s", "domain": "%s", "email": "m@x.io", "success": %s}' % (ts, dom, str(ok).lower()))
            for i, (ts, dom, ok) in enumerate(entries)]
    return spark.createDataFrame(rows, progress.LOG_SCHEMA)


def test_sessions_split_on_gaps_over_five_minutes(spark):
    lines = _log_rows(spark, [
        ("2024-03-01T10:00:00Z", "a.com", True), ("2024-03-01T10:00:00Z", "B.com", False),
        ("2024-03-01T10:05:00Z", "a.com", True),          # exactly five minutes: same session
        ("2024-03-01T10:10:00.000001Z", "c.com", True),   # the timestamp is cut to seconds: 10:10:00
        ("2024-03-01T10:15:01Z", "c.com", False),         # five minutes and one second: a new session
    ], "gaps")
    got = sorted(tuple(r) for r in progress.sessionize(attempt_logs.parse_attempt_logs(lines)).collect())
    t = dt.datetime.fromisoformat
    assert got == [(t("2024-03-01 10:00:00"), t("2024-03-01 10:15:00"), 4, 3, 1, 3),
                   (t("2024-03-01 10:15:01"), t("2024-03-01 10:20:01"), 1, 0, 1, 1)]


def test_late_line_bridges_two_stored_sessions(spark):
    work = tempfile.mkdtemp(prefix="progress-late-")
    source, target, ck = (os.path.join(work, n) for n in ("source", "target", "checkpoint"))
    first = _log_rows(spark, [("2024-03-01T10:00:00Z", "a.com", True), ("2024-03-01T10:10:00Z", "b.com", True),
                              ("2024-03-02T08:00:00Z", "c.com", False)], "first")
    late = _log_rows(spark, [("2024-03-01T10:05:00Z", "d.com", False)], "late")
    first.coalesce(1).write.parquet(os.path.join(work, "staged", "part-0"))
    late.coalesce(1).write.parquet(os.path.join(work, "staged", "part-1"))
    _stage([os.path.join(work, "staged", "part-0")], source)
    progress.start_progress_stream(spark, source, target, ck).awaitTermination()
    assert progress.current_sessions(spark, target).count() == 3
    _stage([os.path.join(work, "staged", "part-1")], source)
    progress.start_progress_stream(spark, source, target, ck).awaitTermination()
    got = sorted((r.attempts, r.successes, r.failures, r.domains) for r in progress.current_sessions(spark, target).collect())
    assert got == [(1, 0, 1, 1), (3, 2, 1, 3)]


def test_hours_count_late_lines_after_restarts_and_replays(spark):
    work = tempfile.mkdtemp(prefix="throughput-stream-")
    source, target, ck = (os.path.join(work, n) for n in ("source", "target", "checkpoint"))
    batches = [[("2024-03-01T10:00:00Z", "a.com", True), ("2024-03-01T10:59:59Z", "b.com", False), ("2024-03-01T14:00:00Z", "c.com", True)],
               [("2024-03-01T10:30:00Z", "d.com", True), ("2024-03-01T13:30:00Z", "d.com", False), ("2024-03-02T14:00:00Z", "c.com", True)],
               [("2024-03-01T10:31:00Z", "e.com", False), ("2024-03-01T14:10:00Z", "f.com", True), ("2024-03-02T14:10:00Z", "c.com", True)]]
    for i, lines in enumerate(batches):
        _log_rows(spark, lines, f"run{i}").coalesce(1).write.parquet(os.path.join(work, "staged", f"part-{i}"))
        _stage([os.path.join(work, "staged", f"part-{i}")], source)
        throughput.start_throughput_stream(spark, source, target, ck, folded=1).awaitTermination()
        _drop_last_commit(ck)
        throughput.start_throughput_stream(spark, source, target, ck, folded=1).awaitTermination()
    found = {r.hour_start.isoformat(" "): (r.attempts, r.successes, r.failures) for r in throughput.hourly_throughput(spark, target).collect()}
    assert found == {"2024-03-01 10:00:00": (4, 2, 2), "2024-03-01 13:00:00": (1, 0, 1), "2024-03-01 14:00:00": (2, 2, 0),
                     "2024-03-02 14:00:00": (2, 2, 0)}
    late = {(r.hour_start.hour, r.source_file.split("/")[1]) for r in throughput.late_lines(spark, target).collect()}
    assert (10, "run1") in late and {(10, "run2"), (14, "run2")} <= late


@pytest.mark.parametrize("job, table", [("stream_ingest_messages", "raw_messages"), ("stream_signup_receipts", "emails"),
                                        ("stream_attempt_progress", "attempt_logs"), ("stream_attempt_throughput", "attempt_logs")])
def test_a_backlog_of_small_files_takes_one_batch(spark, sf001, tmp_path, monkeypatch, job, table):
    base = tmp_path / "tables"
    for name in {table, "emails", "signups", "legacy_analyses"}:
        getattr(Tables(spark, sf001), name).repartition(3 if name == table else 1).write.parquet(f"{base}/{name}.parquet")
    monkeypatch.setattr(streams, "fresh_dir", lambda spark, purpose: str(tmp_path / "run"))
    assert getattr(streams, job)(spark, str(base)).count() > 0
    assert [n for n in os.listdir(tmp_path / "run/checkpoint/commits") if n.isdigit()] == ["0"]
    if job == "stream_ingest_messages":  # and one file for each day
        days = list((tmp_path / "run/emails/emails").glob("received_day=*/batch_id=0"))
        assert days and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_hours_are_counted_without_python_workers(spark):
    lines = attempt_logs.parse_attempt_logs(_log_rows(spark, [("2024-03-01T10:00:00Z", "a.com", True)] * 3, "burst"))
    counted = throughput.count_lines(lines, spark.createDataFrame([], throughput.HOURS))
    assert [(r.attempts, r.successes, r.source_file) for r in counted.collect()] == [(3, 3, None)]
    assert "Pandas" not in counted._jdf.queryExecution().toString()
