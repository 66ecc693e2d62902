"""Streams over whole tables: the batch result, whatever the table's files and the session's time zone."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from conftest import data_dir
from helpers import as_multiset, rows

from reviewlake import jobs
from reviewlake.schemas import FEED, REVIEW
from reviewlake.sources.tables import TableStore
from reviewlake.streaming import jobs as stream_jobs
from reviewlake.streaming.sinks import UpsertTable


@pytest.fixture(scope="module")
def as_folders(spark, tmp_path_factory):
    """The odd tables, each as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("folders"))
    for name in ("business", "review", "dump_lines", "review_feed"):
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet").repartition(4).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("limit", [None, 1])
@pytest.mark.parametrize("name", ["stream_ingest_dump", "stream_dedup_reviews", "stream_outlet_rating_upsert",
                                  "stream_review_month_counts"])
def test_folder_tables_give_what_single_files_give(spark, as_folders, name, limit):
    job = getattr(stream_jobs, name)
    whole, parts = rows(job(spark, data_dir("odd"))), rows(job(spark, as_folders, files_per_batch=limit))
    key = (lambda r: r[0]) if name == "stream_dedup_reviews" else (lambda r: r)
    assert whole and as_multiset(map(key, whole)) == as_multiset(map(key, parts))
    if name == "stream_ingest_dump":
        assert as_multiset(whole) == as_multiset(rows(jobs.ingest_dump(spark, data_dir("odd"))))


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_daily_counts_follow_the_calendar_day(spark, scratch_dir, zone):
    # Made-up reviews, one at an hour that New York's clocks skipped.
    dates = ["2020-03-01 00:30:00", "2020-03-01 23:30:00", "2020-03-08 02:30:00", "2020-03-08", None]
    spark.createDataFrame([(f"r{i}", "u", "b", 4.0, d, "t", 0, 0, 0) for i, d in enumerate(dates)], REVIEW).write.parquet(
        scratch_dir + "/review.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = sorted((str(day), n) for day, n in stream_jobs.stream_daily_reviews_watermark(spark, scratch_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2020-03-01", 2), ("2020-03-08", 1)]


def test_upserted_table_has_one_row_per_key(spark):
    table = UpsertTable(spark, TableStore(spark, "upserts").path("t"), ["business_id"], stream_jobs.OUTLET_RATING)

    def batch(*values):
        return spark.createDataFrame(list(values), stream_jobs.OUTLET_RATING)

    table.upsert(batch(("a", 1, 2.0), ("b", 1, 3.0)), 0)
    table.upsert(batch(("a", 2, 2.5)), 1)
    table.upsert(batch(("c", 1, 1.0), ("b", 4, 3.5)), 2)
    table.upsert(batch(("c", 1, 1.0), ("b", 4, 3.5)), 2)  # a replayed batch
    newest = spark.read.parquet(f"{table.folder}/batch=2")
    assert sorted(rows(newest)) == sorted(rows(table.read())) == [("a", 2, 2.5), ("b", 4, 3.5), ("c", 1, 1.0)]


def plain_split(feed, hours=168):
    """(ids of late rows, reviews per day) of deliveries in text order."""
    def parsed(text):
        try:
            return datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text and len(text) == 19 else None
        except ValueError:
            return None

    newest, late, daily = None, set(), {}
    for delivery in sorted({r["delivery"] for r in feed}):
        own = [(r, parsed(r["date"])) for r in feed if r["delivery"] == delivery]
        for r, time in own:
            if time and newest and time < newest - timedelta(hours=hours):
                late.add((r["review_id"], delivery))
            elif time:
                daily[time.date()] = daily.get(time.date(), 0) + 1
        newest = max([t for _, t in own if t] + [newest] * (newest is not None), default=None)
    return late, daily


@pytest.mark.parametrize("files", [1, 5])
def test_each_dated_review_is_late_or_counted(spark, scratch_dir, files):
    feed = spark.read.parquet(data_dir("sf0.01") + "/review_feed.parquet")
    ordered = sorted(feed.collect(), key=lambda r: r["delivery"])
    size = -(-len(ordered) // files)
    landing = os.path.join(scratch_dir, "feed")
    run = TableStore(spark, "late").run_id
    for k in range(files):  # files cut deliveries apart; a restart lies between any two
        spark.createDataFrame(ordered[k * size : (k + 1) * size], FEED).coalesce(1).write.mode("append").parquet(landing)
        late, daily = stream_jobs.late_and_daily(spark, "", run_id=run, arriving=landing)
    expected_late, expected_daily = plain_split(ordered)
    got = [(r["review_id"], r["delivery"]) for r in late.collect()]
    assert len(got) == len(set(got)) and set(got) == expected_late and expected_late
    assert {r["day"]: r["reviews"] for r in daily.collect()} == expected_daily
