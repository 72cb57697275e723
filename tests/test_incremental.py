"""The incremental inbox index and the streaming jobs end where a full rebuild does."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lexdex.operators.changes import corpus_snapshot
from lexdex.plans.build import index_parts
from lexdex.plans import inbox_jobs
from lexdex.plans.inbox_jobs import InboxIndex
from lexdex.sources import batches
from lexdex.streaming import jobs as stream_jobs

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
SCHEMA = "change_id bigint, path string, op string, text string, changed_at timestamp, arrived_at timestamp"


def change(cid, path, op, text, minute, late_days=0):
    at = T0 + dt.timedelta(minutes=minute)
    return (cid, path, op, text, at, at + dt.timedelta(days=late_days, seconds=5))


# Made-up inbox changes: replacements, a delete that arrives before an older
# put, a late old change, a repeated delivery and an empty put.
BATCHES = [
    [change(1, "/in/a.txt", "put", "alpha beta beta\ngamma", 1), change(2, "/in/b.txt", "put", "beta delta", 2)],
    [change(3, "/in/a.txt", "put", "beta beta beta beta\nalpha", 5), change(4, "/in/c.txt", "delete", None, 9)],
    [change(5, "/in/c.txt", "put", "old text", 3, late_days=2), change(2, "/in/b.txt", "put", "beta delta", 2),
     change(6, "/in/d.txt", "put", "", 4), change(7, "/in/b.txt", "delete", None, 8)],
    [change(8, "/in/e.txt", "put", " ".join(f"w{i}" for i in range(120)) + " beta", 10)],
]


def full_rebuild(spark, changes):
    snap = corpus_snapshot(changes).select(F.col("path").alias("doc"), "text")
    return sorted(tuple(r) for r in index_parts(snap, 1).postings.collect())


def test_incremental_index_equals_rebuild(spark, tmp_path):
    index = InboxIndex(spark, str(tmp_path / "state"))
    seen = []
    for batch in BATCHES:
        seen += batch
        df = spark.createDataFrame(batch, SCHEMA)
        index.apply(df)
        got = sorted(tuple(r) for r in index.postings().collect())
        assert got == full_rebuild(spark, spark.createDataFrame(seen, SCHEMA))


def test_reapplying_a_batch_changes_nothing(spark, tmp_path):
    index = InboxIndex(spark, str(tmp_path / "state"))
    first = spark.createDataFrame(BATCHES[0] + BATCHES[1], SCHEMA)
    index.apply(first)
    before = sorted(tuple(r) for r in index.postings().collect())
    index.apply(first)
    assert sorted(tuple(r) for r in index.postings().collect()) == before
    counts = {r.word: r.freq for r in index.vocabulary().word_counts.collect()}
    assert counts["beta"] == 5


def test_empty_and_repeated_batches_lose_no_file(spark, tmp_path):
    index = InboxIndex(spark, str(tmp_path / "state"))
    a, b, c = (change(k, f"/in/{k}.txt", "put", f"file {k}", k) for k in (1, 2, 3))
    seen = []
    for batch in ([a], [a], [b], [], [c], [c]):
        seen += batch
        index.apply(spark.createDataFrame(batch, SCHEMA))
        got = sorted(tuple(r) for r in index.postings().collect())
        assert got == full_rebuild(spark, spark.createDataFrame(seen, SCHEMA))


def test_an_update_that_stopped_half_way_is_completed_by_the_next(spark, tmp_path, monkeypatch):
    index = InboxIndex(spark, str(tmp_path / "state"))
    index.apply(spark.createDataFrame(BATCHES[0], SCHEMA))
    before = sorted(tuple(r) for r in index.postings().collect())
    real = inbox_jobs.add_batch

    def stops_at_versions(rows, path, batch):
        if path.endswith("versions"):
            raise RuntimeError("stopped")
        real(rows, path, batch)

    monkeypatch.setattr(inbox_jobs, "add_batch", stops_at_versions)
    with pytest.raises(RuntimeError, match="stopped"):
        index.apply(spark.createDataFrame(BATCHES[1], SCHEMA))
    assert sorted(tuple(r) for r in index.postings().collect()) == before
    monkeypatch.setattr(inbox_jobs, "add_batch", real)
    index.apply(spark.createDataFrame(BATCHES[1], SCHEMA))
    assert sorted(tuple(r) for r in index.postings().collect()) == full_rebuild(spark, spark.createDataFrame(BATCHES[0] + BATCHES[1], SCHEMA))


def add_file(spark, rows, schema, table_folder, name, scratch):
    """Write rows as one Parquet file named ``name`` inside a table folder."""
    tmp = os.path.join(scratch, name)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
    part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
    os.makedirs(table_folder, exist_ok=True)
    os.link(os.path.join(tmp, part), os.path.join(table_folder, f"{name}.parquet"))


def test_streamed_snapshot_matches_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_jobs, "FILES_PER_TRIGGER", 1)
    table = str(tmp_path / "tables" / "file_changes.parquet")
    for i, batch in enumerate(BATCHES):
        add_file(spark, batch, SCHEMA, table, f"part{i}", str(tmp_path / "scratch"))
    got = stream_jobs.stream_corpus_snapshot(spark, str(tmp_path / "tables"), str(tmp_path / "s"))
    rows = sorted((r.path, r.text) for r in got.collect())
    everything = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    assert rows == sorted((r.path, r.text) for r in corpus_snapshot(everything).collect())


def test_streamed_word_counts_restart_without_double_counting(spark, tmp_path):
    schema = "file_id bigint, path string, file_name string, text string, size_bytes bigint"
    table = str(tmp_path / "t" / "text_files.parquet")
    scratch = str(tmp_path / "scratch")
    add_file(spark, [(1, "/a", "a", "x y y", 5)], schema, table, "p0", scratch)
    state = str(tmp_path / "state")
    first = {r.word: r.freq for r in stream_jobs.stream_word_counts(spark, str(tmp_path / "t"), state).collect()}
    assert first == {"x": 1, "y": 2}
    # A new file, and the first file listed again.
    add_file(spark, [(2, "/b", "b", "y z", 3), (1, "/a", "a", "x y y", 5)], schema, table, "p1", scratch)
    second = {r.word: r.freq for r in stream_jobs.stream_word_counts(spark, str(tmp_path / "t"), state).collect()}
    assert second == {"x": 1, "y": 3, "z": 1}


def test_streamed_search_and_hourly_volume_restart_without_double_counting(spark, tmp_path):
    from datetime import datetime, timezone

    from pyspark.sql import functions as F

    def at(hour, minute):
        return datetime(2026, 3, 1, hour, minute, tzinfo=timezone.utc)

    tables, scratch = str(tmp_path / "t"), str(tmp_path / "scratch")
    add_file(
        spark, [("part-00000", 0, "lantern\tdoc,0,1;doc,2,3;")], "part_file string, line_no bigint, line string",
        os.path.join(tables, "index_lines.parquet"), "i0", scratch,
    )
    log_schema = "request_id bigint, query string, mode string, session_id bigint, issued_at timestamp, received_at timestamp"
    log = os.path.join(tables, "search_log.parquet")
    add_file(spark, [(1, "Lantern", None, 7, at(10, 15), at(10, 15)), (2, "unicorn", None, 7, at(10, 20), at(10, 20))],
             log_schema, log, "l0", scratch)
    volume_state, search_state = str(tmp_path / "volume"), str(tmp_path / "search")

    def volume():
        df = stream_jobs.stream_query_volume_hourly(spark, tables, volume_state)
        return sorted(tuple(r) for r in df.select(F.date_format("hour_start", "HH:mm"), "n_requests", "n_found",
                                                  "n_not_found", "n_sessions").collect())

    def hits():
        df = stream_jobs.stream_search_log_hits(spark, tables, search_state)
        return sorted((r.request_id, r.line_no) for r in df.collect())

    assert volume() == [("10:00", 2, 1, 1, 1)]
    assert hits() == [(1, 0), (1, 2)]
    # A retried request, a late request issued in an earlier hour, and an empty query.
    add_file(spark, [(1, "Lantern", None, 7, at(10, 15), at(11, 0)), (3, "LANTERN", None, 8, at(9, 59), at(11, 5)),
                     (4, "", None, 8, at(10, 40), at(11, 6))], log_schema, log, "l1", scratch)
    assert volume() == [("09:00", 1, 1, 0, 1), ("10:00", 3, 1, 2, 2)]
    assert hits() == [(1, 0), (1, 2), (3, 0), (3, 2)]


def test_streamed_archive_counts_restart_without_double_counting(spark, tmp_path):
    schema, table = "file_path string, byte_offset bigint, line string", str(tmp_path / "t" / "file_lines.parquet")
    scratch, state = str(tmp_path / "scratch"), str(tmp_path / "state")

    def counts():
        return {r.word: (r.freq, r.n_files) for r in stream_jobs.stream_archive_word_counts(spark, str(tmp_path / "t"), state).collect()}

    add_file(spark, [("/a", 0, "x y y"), ("/b", 0, "y"), ("/b", 2, None), (None, 0, "y")], schema, table, "p0", scratch)
    assert counts() == {"x": (1, 1), "y": (4, 3)}
    # More of two files, a line that came before, and a new file.
    add_file(spark, [("/a", 6, "y z"), ("/a", 0, "x y y"), ("/c", 0, "X"), (None, 2, "y")], schema, table, "p1", scratch)
    assert counts() == {"x": (2, 2), "y": (6, 3), "z": (1, 1)}


@pytest.mark.parametrize("most", [50_000, 1])
def test_only_groups_of_several_writes_are_compared(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(batches, "MAX_BROADCAST_GROUPS", most)
    path, schema = str(tmp_path / "results"), "word string, file string, n bigint"
    read = lambda: batches.read_greatest(spark, path, schema, "file", "n")
    assert read().collect() == []
    batches.add_batch(spark.createDataFrame([("x", "a", 1), ("y", "a", 1), ("x", "b", 2), ("x", None, 3)], schema), path, 0)
    assert "hashpartitioning" not in read()._jdf.queryExecution().executedPlan().toString()
    for _ in range(2):  # as after a stop
        batches.add_batch(spark.createDataFrame([("x", "a", 5), ("z", "c", 1), ("x", None, 4)], schema), path, 1)
    assert {tuple(r) for r in read().collect()} == {("x", "a", 5), ("y", "a", 1), ("x", "b", 2), ("x", None, 4), ("z", "c", 1)}
    assert read().count() == 5


def test_batches_stored_twice_count_once(spark, tmp_path, monkeypatch):
    """Every batch is written twice, as after a stop between storing it and noting that in the checkpoint."""
    once = stream_jobs.add_batch

    def twice(rows, path, batch):
        once(rows, path, batch)
        once(rows, path, batch)

    monkeypatch.setattr(stream_jobs, "add_batch", twice)
    monkeypatch.setattr(stream_jobs, "FILES_PER_TRIGGER", 1)
    test_streamed_search_and_hourly_volume_restart_without_double_counting(spark, tmp_path / "search")
    test_streamed_word_counts_restart_without_double_counting(spark, tmp_path / "counts")
    test_streamed_archive_counts_restart_without_double_counting(spark, tmp_path / "archive")


def test_streams_without_input_give_no_rows(spark, tmp_path):
    schema = "file_id bigint, path string, file_name string, text string, size_bytes bigint"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "text_files.parquet"))
    assert stream_jobs.stream_word_counts(spark, str(tmp_path), str(tmp_path / "state")).count() == 0


def test_one_write_of_a_batch_is_read_without_a_shuffle_of_its_rows(spark, tmp_path):
    path = str(tmp_path / "results")
    whole = spark.range(100)
    batches.add_batch(whole.limit(40), path, 0)  # a write that was stopped
    for batch in (0, 0, 1):
        batches.add_batch(whole, path, batch)
    rows = batches.read_batches_once(spark, path, "id bigint")
    assert sorted(r["id"] for r in rows.collect()) == sorted([*range(100)] * 2)
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
