"""Ingest, upsert and the streaming feed on small made-up landed files."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators.catalog import upsert
from marquee.plans.landing import appended_rows, ingest_lines, upsert_catalog_lines, withdraw_file
from marquee.session import fresh_dir
from marquee.sources import store
from marquee.sources.lines import scan_item_lines
from marquee.sources.tables import LINES_SCHEMA, RATINGS_SCHEMA
from marquee.streaming import feed

T0 = datetime.datetime(2008, 11, 1)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(f, n, text, T0 + datetime.timedelta(days=d)) for f, n, text, d in rows], LINES_SCHEMA)


# Made-up landed rating lines: a resend, a history duplicate, a late line, junk.
LINES = [
    ("a.dat", 1, "user_id::item_id::rating::ts", 0),
    ("a.dat", 2, "1::10::4::1225000000", 0),
    ("a.dat", 3, "2::10::3.5::1225000100", 0),
    ("a.dat", 4, "3::11::6::1225000100", 0),
    ("b.dat", 1, "1::10::4::1225000000", 3),
    ("b.dat", 2, "4::12::2::1195000000\r", 3),
    ("b.dat", 3, "5::10::5::1225000000", 3),
    ("c.dat", 1, "", 6),
    ("c.dat", 2, "5::10::5::1225000000", 6),
    ("c.dat", 3, "6::13::1::1225300000", 6),
]
HISTORY = [(2, 10, 3.5, 1225000100), (9, 9, None, 1)]


def _expected():
    return {(1, 10, 4.0, 1225000000, "a.dat", 2), (4, 12, 2.0, 1195000000, "b.dat", 2),
            (5, 10, 5.0, 1225000000, "b.dat", 3), (6, 13, 1.0, 1225300000, "c.dat", 3)}


def test_ingest_appends_new_distinct_rows_once(spark):
    lines, history = _lines(spark, LINES), spark.createDataFrame(HISTORY, RATINGS_SCHEMA)
    store_dir = fresh_dir(spark, "test-store")
    first = {tuple(r) for r in ingest_lines(spark, lines, history, store_dir).collect()}
    assert first == _expected()
    assert ingest_lines(spark, lines, history, store_dir).isEmpty()
    assert {tuple(r) for r in appended_rows(spark, store_dir).collect()} == _expected()


@pytest.mark.parametrize("stop_after", ["quarantine", "appended"])
def test_ingest_after_a_stop_equals_a_clean_run(spark, monkeypatch, stop_after):
    lines, history = _lines(spark, LINES), spark.createDataFrame(HISTORY, RATINGS_SCHEMA)
    store_dir = fresh_dir(spark, "test-stop")
    write = store.write_batch

    def stop(df, root, batch_id):
        write(df, root, batch_id)
        if root.endswith(stop_after):
            raise KeyboardInterrupt

    monkeypatch.setattr(store, "write_batch", stop)
    with pytest.raises(KeyboardInterrupt):
        ingest_lines(spark, lines, history, store_dir)
    monkeypatch.undo()
    assert appended_rows(spark, store_dir).isEmpty()
    assert {tuple(r) for r in ingest_lines(spark, lines, history, store_dir).collect()} == _expected()
    assert {tuple(r) for r in appended_rows(spark, store_dir).collect()} == _expected()


def test_a_withdrawn_file_leaves_the_history_as_if_never_ingested(spark, monkeypatch):
    lines, history = _lines(spark, LINES), spark.createDataFrame(HISTORY, RATINGS_SCHEMA)
    store_dir, clean_dir = fresh_dir(spark, "test-withdrawal"), fresh_dir(spark, "test-clean")
    ingest_lines(spark, lines.where("file_name <> 'c.dat'"), history, store_dir)
    write = store.write_batch

    def stop(df, root, batch_id):
        write(df, root, batch_id)
        if root.endswith("appended"):
            raise KeyboardInterrupt

    monkeypatch.setattr(store, "write_batch", stop)
    with pytest.raises(KeyboardInterrupt):
        withdraw_file(spark, lines, store_dir, "b.dat")
    monkeypatch.undo()
    assert {r.file_name for r in appended_rows(spark, store_dir).collect()} == {"a.dat", "b.dat"}

    found = {tuple(r) for r in withdraw_file(spark, lines, store_dir, "b.dat").collect()}
    # c.dat has one of the ratings too, but has not been ingested yet.
    assert found == {(4, 12, 2.0, 1195000000, False, None, None), (5, 10, 5.0, 1225000000, False, None, None)}
    ingest_lines(spark, lines, history, store_dir)
    ingest_lines(spark, lines.where("file_name <> 'b.dat'"), history, clean_dir)
    want = {tuple(r) for r in appended_rows(spark, clean_dir).collect()}
    assert {tuple(r) for r in appended_rows(spark, store_dir).collect()} == want
    assert withdraw_file(spark, lines, store_dir, "b.dat").isEmpty()
    assert {tuple(r) for r in appended_rows(spark, store_dir).collect()} == want

    # The rating of a.dat that b.dat had too is lost with it, since b.dat is withdrawn.
    assert {r.kept for r in withdraw_file(spark, lines, store_dir, "a.dat").collect()} == {False}


def test_a_withdrawn_rating_keeps_its_next_source(spark):
    lines, history = _lines(spark, LINES), spark.createDataFrame(HISTORY, RATINGS_SCHEMA)
    store_dir = fresh_dir(spark, "test-next-source")
    ingest_lines(spark, lines, history, store_dir)
    assert {tuple(r) for r in withdraw_file(spark, lines, store_dir, "a.dat").collect()} == {(1, 10, 4.0, 1225000000, True, "b.dat", 1)}
    assert (1, 10, 4.0, 1225000000, "b.dat", 1) in {tuple(r) for r in appended_rows(spark, store_dir).collect()}


def test_catalog_lines_are_merged_once_they_land(spark):
    movies = spark.createDataFrame([(1, "Old (1990)", "A"), (2, "Keep (1991)", "B")], "item_id long, title string, genres string")
    # Made-up catalog lines.
    lines = _lines(spark, [("m1", 1, "1::New (1990)::A|B", 0), ("m2", 1, "3::Added (2000)::", 2), ("m2", 2, "x4::Bad::Z", 2)])
    root = fresh_dir(spark, "test-catalog")
    first = upsert_catalog_lines(spark, movies, lines.where("file_name = 'm1'"), root)
    assert {tuple(r) for r in first.collect()} == {(1, "New (1990)", "A|B"), (2, "Keep (1991)", "B")}
    for _ in range(2):
        merged = upsert_catalog_lines(spark, movies, lines, root)
        assert {tuple(r) for r in merged.collect()} == {(1, "New (1990)", "A|B"), (2, "Keep (1991)", "B"), (3, "Added (2000)", "")}


def test_upsert_latest_valid_line_wins_and_is_idempotent(spark):
    movies = spark.createDataFrame([(1, "Old (1990)", "A"), (1, "Old (1990)", "A"), (2, "Keep (1991)", "B")],
                                   "item_id long, title string, genres string")
    # Made-up catalog lines: a correction, a newer correction, a new item, a bad id.
    lines = _lines(spark, [("m1", 1, "1::New (1990)::A|B", 0), ("m2", 1, "1::Newer (1990)::C::D\r", 2),
                           ("m2", 2, " 3 ::Added (2000)::", 2), ("m2", 3, "x4::Bad::Z", 2)])
    merged = upsert(movies, scan_item_lines(lines))
    got = {tuple(r) for r in merged.collect()}
    assert got == {(1, "Newer (1990)", "C::D"), (2, "Keep (1991)", "B"), (3, "Added (2000)", "")}
    assert {tuple(r) for r in upsert(merged, scan_item_lines(lines)).collect()} == got


def _land(spark, landing, lines_df, names):
    order = sorted({r for r in names}, key=lambda n: n)
    for k, name in enumerate(order):
        path = f"{landing}/.tmp-{name}"
        lines_df.where(F.col("file_name") == name).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        target = f"{landing}/{name}.parquet"
        os.replace(f"{path}/{part}", target)
        stamp = 1_000_000_000 + 100 * (ord(name[0]))
        os.utime(target, (stamp, stamp))


def test_a_feed_batch_that_runs_again_counts_once(spark, monkeypatch):
    lines, history = _lines(spark, LINES), spark.createDataFrame(HISTORY, RATINGS_SCHEMA)
    root = fresh_dir(spark, "test-replay").replace("file:", "")
    os.makedirs(f"{root}/landing")
    _land(spark, f"{root}/landing", lines, ["a.dat", "b.dat", "c.dat"])
    write, stopped = store.write_batch, []

    def stop(df, path, batch):
        write(df, path, batch)
        if path.endswith("appended") and batch == 1 and not stopped:
            stopped.append(batch)
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(store, "write_batch", stop)
    with pytest.raises(Exception, match="stopped by the test"):
        feed.run_feed(spark, f"{root}/landing", history, f"{root}/out", f"{root}/ckpt")
    feed.run_feed(spark, f"{root}/landing", history, f"{root}/out", f"{root}/ckpt")
    assert sorted(map(tuple, feed.appended_ratings(spark, f"{root}/out").collect())) == sorted(_expected())
    assert {r.item_id: r.n for r in feed.item_stats(spark, f"{root}/out", history).collect()} == {10: 3, 12: 1, 13: 1}


def test_feed_restart_matches_batch_ingest(spark):
    lines, history = _lines(spark, LINES), spark.createDataFrame(HISTORY, RATINGS_SCHEMA)
    root = fresh_dir(spark, "test-feed").replace("file:", "")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    os.makedirs(landing)
    _land(spark, landing, lines, ["a.dat", "b.dat"])
    feed.run_feed(spark, landing, history, out, ckpt, max_files_per_trigger=1)
    _land(spark, landing, lines, ["c.dat"])
    feed.run_feed(spark, landing, history, out, ckpt, max_files_per_trigger=2)
    got = {tuple(r) for r in feed.appended_ratings(spark, out).collect()}
    assert got == _expected()
    audit = {r.file_name: (r.lines, r.valid, r.appended) for r in feed.landing_audit(spark, out).collect()}
    assert audit == {"a.dat": (4, 2, 1), "b.dat": (3, 3, 2), "c.dat": (3, 2, 1)}
    stats = {r.item_id: (r.n, r.sum_rating) for r in feed.item_stats(spark, out, history).collect()}
    assert stats == {10: (3, 12.5), 12: (1, 2.0), 13: (1, 1.0)}
    weekly = feed.weekly_rating(spark, out).collect()
    assert sum(r.n + r.n_late for r in weekly) == 5
