"""Streaming jobs over files that arrive in chunks, stopped and restarted."""

from __future__ import annotations

import datetime as dt
import os

from shoplens.plans import logs
from shoplens.sources.tables import SCHEMAS
from shoplens.streaming import jobs
from shoplens.streaming.runner import table_stream
from tests.tables import log_rows, write_tables

# Made-up visit log: the last chunk re-sends two lines of the first.
VISITS = ["user_id,source", "a,email", "b,ads", "a,push", "c,email", "zz", "b,email", "a,ads"]
PURCHASES = ['{"user_id": "user_id", "category": "category"}', '{"user_id": "a", "category": "X"}',
             '{"user_id": "b", "category": "Y"}', '{"user_id": "b", "category": ""}',
             '{"user_id": "c", "category": "Z"}']


def deliver(spark, folder, table, rows, k):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.parquet(
        os.path.join(folder, f"chunk={k:05d}"))


def test_funnel_stream_survives_restart_and_copies(spark, tmp_path):
    root = str(tmp_path)
    raw_visits = log_rows("v.csv", VISITS)
    purchase_rows = log_rows("p.txt", PURCHASES)
    tables = write_tables(spark, os.path.join(root, "tables"), visit_log=raw_visits,
                          purchase_log=purchase_rows)
    lookup = logs.load_lookup(spark, tables).checkpoint(eager=True)
    src = os.path.join(root, "in")
    chunks = [raw_visits[:3], raw_visits[3:6], raw_visits[6:] + raw_visits[1:3]]
    for k, chunk in enumerate(chunks):
        deliver(spark, src, "visit_log", chunk, k)
        jobs.start_funnel(table_stream(spark, src, "visit_log", 1), lookup,
                          os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = sorted(tuple(r) for r in jobs.read_funnel(spark, os.path.join(root, "out"))
                 .select("line_no", "user_id", "source", "category").collect())
    assert got == [(2, "a", "email", "X"), (4, "a", "push", "X"), (5, "c", "email", "Z"),
                   (8, "a", "ads", "X")]


def test_lookup_stream_uses_position_not_arrival(spark, tmp_path):
    root = str(tmp_path)
    rows = log_rows("p.txt", PURCHASES)
    src = os.path.join(root, "in")
    # the later line (b -> "") arrives first, the earlier one (b -> "Y") after it
    for k, chunk in enumerate([rows[3:], rows[:3], rows[2:4]]):
        deliver(spark, src, "purchase_log", chunk, k)
        jobs.start_purchase_lookup(table_stream(spark, src, "purchase_log", 1),
                                   os.path.join(root, "out"), os.path.join(root, "ckpt"))
    got = {r.user_id: (r.category, r.last_line_no)
           for r in jobs.read_purchase_lookup(spark, os.path.join(root, "out")).collect()}
    assert got == {"a": ("X", 2), "b": ("", 4), "c": ("Z", 5)}


def test_plate_stream_routes_each_read_once(spark, tmp_path):
    root = str(tmp_path)
    t0 = dt.datetime(2024, 1, 1, 10, 0)
    reads = [(1, "C1", t0, "А222ВС96"), (2, "C1", t0 + dt.timedelta(minutes=70), "А222BС96"),
             (3, "C2", t0 - dt.timedelta(hours=30), "А000АА00"), (4, "C2", t0, None)]
    src = os.path.join(root, "in")
    for k, chunk in enumerate([reads[:2], reads[2:]]):
        deliver(spark, src, "plate_reads", chunk, k)
        stream = table_stream(spark, src, "plate_reads", 1)
        jobs.start_plate_validation(stream, f"{root}/valid", f"{root}/invalid", f"{root}/c1")
        jobs.start_camera_hour_counts(table_stream(spark, src, "plate_reads", 1),
                                      f"{root}/hours", f"{root}/c2")
    got = sorted((r.read_id, r.is_valid) for r in
                 jobs.read_plate_validation(spark, f"{root}/valid", f"{root}/invalid").collect())
    assert got == [(1, True), (2, False), (3, True), (4, False)]
    hours = sorted((r.camera_id, r.window_start, r.reads, r.valid_reads) for r in
                   jobs.read_camera_hour_counts(spark, f"{root}/hours").collect())
    assert hours == [("C1", t0, 1, 1), ("C1", t0 + dt.timedelta(hours=1), 1, 0),
                     ("C2", t0 - dt.timedelta(hours=30), 1, 1), ("C2", t0, 1, 0)]


def test_line_count_stream_counts_a_file_once(spark, tmp_path):
    root = str(tmp_path)
    t0 = dt.datetime(2024, 1, 1)
    files = [("a.txt", t0, "x\ny\n"), ("b.txt", t0, "one line"), ("c.txt", t0, "\n\n\r\n")]
    src = os.path.join(root, "in")
    for k, chunk in enumerate([files[:2], files[2:] + files[:1]]):
        deliver(spark, src, "text_files", chunk, k)
        jobs.start_line_count(table_stream(spark, src, "text_files", 1), f"{root}/out",
                              f"{root}/ckpt")
    row = jobs.read_line_count(spark, f"{root}/out").collect()[0]
    assert (row.files, row.lines) == (3, 5)


def test_checked_join_broadcasts_only_small_sides(spark):
    from shoplens.operators.joins import join_checked, measured_bytes
    big = spark.createDataFrame([(i % 5, i) for i in range(100)], "k long, v long")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(5)], "k long, name string")
    assert 5 * (8 + 32) <= measured_bytes(small) <= 5 * (8 + 32 + 6)

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in plan(join_checked(big, small, "k"))
        assert "BroadcastHashJoin" not in plan(join_checked(big, small, "k", max_bytes=10))
        assert join_checked(big, small, "k", max_bytes=10).count() == 100
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_watermarked_hours_drop_lines_after_their_hour_closed(spark, tmp_path):
    import datetime as dt
    root = str(tmp_path)
    t = dt.datetime(2024, 1, 1)

    def at(h, m):
        return t + dt.timedelta(hours=h, minutes=m)
    # made-up visit log: line 5 arrives after the watermark passed 11:00
    first = [("v.csv", 1, at(9, 59), "user_id,source"), ("v.csv", 2, at(10, 5), "u1,a"),
             ("v.csv", 3, at(10, 40), "u2,a"), ("v.csv", 4, at(12, 30), "u3,b")]
    second = [("v.csv", 5, at(10, 50), "u4,a"), ("v.csv", 6, at(14, 0), "u5,b"),
              ("v.csv", 3, at(10, 40), "u2,a")]
    src = os.path.join(root, "in")
    for k, chunk in enumerate([first, second]):
        deliver(spark, src, "visit_log", chunk, k)
        jobs.start_hourly_visits_with_watermark(table_stream(spark, src, "visit_log", 1),
                                                f"{root}/out", f"{root}/ckpt")
    got = sorted((r.window_start, r.source, r.visits)
                 for r in jobs.read_hourly_visits(spark, f"{root}/out").collect())
    assert got == [(at(10, 0), "a", 2), (at(12, 0), "b", 1), (at(14, 0), "b", 1)]


def test_hourly_visits_keep_few_rows_for_many_lines(spark, tmp_path):
    root = str(tmp_path)
    # made-up visit log of 700 lines within an hour; the second delivery re-sends the last 300 of the first
    t = dt.datetime(2024, 1, 1, 10)
    rows = [("v.csv", n, t + dt.timedelta(seconds=n), f"u{n},{'ads' if n % 7 else 'push'}") for n in range(1, 701)]
    for k, chunk in enumerate([rows[:500], rows[200:]]):
        deliver(spark, f"{root}/in", "visit_log", chunk, k)
        query = jobs.start_hourly_visits(table_stream(spark, f"{root}/in", "visit_log", 1), f"{root}/out", f"{root}/ckpt")
    got = {(r.window_start, r.source): r.visits for r in jobs.read_hourly_visits(spark, f"{root}/out").collect()}
    assert got == {(t, "ads"): 599, (t, "push"): 100}
    assert sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"]) == 4
