"""Reruns and restarts: full refreshes give identical tables; streams neither lose nor repeat rows."""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import sys

import pytest
from conftest import data_dir
from helpers import as_multiset, rows
from reviewlake import jobs
from reviewlake.plans.ingest import split_dump
from reviewlake.schemas import REVIEW
from reviewlake.sources.tables import TableStore
from reviewlake.streaming import jobs as stream_jobs


def test_ingest_rerun_and_restart_give_identical_tables(spark):
    folder = data_dir("odd")
    first = TableStore(spark, "ingest_dump")
    jobs.ingest_dump(spark, folder, run_id=first.run_id)
    # A stopped run: only two of the five outputs were written before the stop.
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet")
    stopped = TableStore(spark, "ingest_dump")
    parts = split_dump(lines)
    for name in ("business", "users"):
        stopped.write(parts[name], name)
    resumed = rows(jobs.ingest_dump(spark, folder, run_id=stopped.run_id))
    again = rows(jobs.ingest_dump(spark, folder, run_id=first.run_id))
    assert as_multiset(resumed) == as_multiset(again)
    for name in ("business", "users", "tips", "review", "broken_lines"):
        assert as_multiset(rows(first.read(name))) == as_multiset(rows(stopped.read(name)))


def test_warehouse_rebuild_yields_identical_ids(spark):
    folder = data_dir("sf0.001")
    a, b = TableStore(spark, "build_warehouse"), TableStore(spark, "build_warehouse")
    jobs.build_warehouse(spark, folder, run_id=a.run_id)
    jobs.build_warehouse(spark, folder, run_id=b.run_id)
    for name in ("dim_business", "dim_location", "dim_date", "review_fact", "business_review_fact"):
        assert as_multiset(rows(a.read(name))) == as_multiset(rows(b.read(name)))


def _review(i: int) -> tuple:
    return (f"r{i}", f"u{i % 3}", "b1", float(1 + i % 5), "2020-01-01 10:00:00", "ok", 0, 0, 0)


def test_stream_dedup_remembers_ids_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    spark.createDataFrame([_review(i) for i in range(5)], REVIEW).coalesce(1).write.parquet(landing)
    run = TableStore(spark, "stream_dedup_reviews").run_id
    first = stream_jobs.stream_dedup_reviews(spark, landing, run_id=run, arriving=landing)
    assert first.count() == 5
    # A later delivery with two repeats and two new reviews, read by the restarted query.
    spark.createDataFrame([_review(i) for i in (3, 4, 5, 6)], REVIEW).coalesce(1).write.mode("append").parquet(landing)
    second = stream_jobs.stream_dedup_reviews(spark, landing, run_id=run, arriving=landing)
    assert sorted(r[0] for r in second.collect()) == [f"r{i}" for i in range(7)]


def test_stream_running_totals_survive_a_restart(spark, scratch_dir):
    # Made-up outlets and reviews for the test, delivered in two files with a restart between them.
    tables = os.path.join(scratch_dir, "tables")
    outlets = [("b1", "One", "PA"), ("b2", "Two", "az")]
    spark.createDataFrame(outlets, "business_id string, name string, state string").write.parquet(
        os.path.join(tables, "business.parquet"))
    reviews = os.path.join(tables, "reviews")
    first = [(f"r{i}", "u1", "b1" if i % 2 else "b2", 4.0, "2020-01-0%d 10:00:00" % (1 + i % 3), "t", 0, 0, 0)
             for i in range(6)]
    later = [("r0",) + first[0][1:], ("r9", "u2", "b1", 2.0, "2020-02-01 10:00:00", "t", 0, 0, 0)]
    spark.createDataFrame(first, REVIEW).coalesce(1).write.parquet(reviews)
    month_run = TableStore(spark, "stream_review_month_counts").run_id
    rating_run = TableStore(spark, "stream_outlet_rating_upsert").run_id

    def run_both():
        months = stream_jobs.stream_review_month_counts(spark, tables, run_id=month_run, arriving=reviews)
        ratings = stream_jobs.stream_outlet_rating_upsert(spark, tables, run_id=rating_run, arriving=reviews)
        return sorted(rows(months)), sorted(rows(ratings))

    months, ratings = run_both()
    assert months == [("az", 2020, 1, 3), ("pa", 2020, 1, 3)]
    spark.createDataFrame(later, REVIEW).coalesce(1).write.mode("append").parquet(reviews)
    months, ratings = run_both()
    # The repeated review r0 counts again per delivery by month, but once among an outlet's reviews.
    assert months == [("az", 2020, 1, 4), ("pa", 2020, 1, 3), ("pa", 2020, 2, 1)]
    assert ratings == [("b1", 4, 3.5), ("b2", 3, 4.0)]


def test_full_refresh_twice_gives_identical_tables(spark):
    folder = data_dir("sf0.001")
    a, b = TableStore(spark, "full_refresh"), TableStore(spark, "full_refresh")
    first = rows(jobs.full_refresh(spark, folder, run_id=a.run_id))
    second = rows(jobs.full_refresh(spark, folder, run_id=b.run_id))
    assert as_multiset(first) == as_multiset(second)
    for name in ("review", "dim_business", "review_fact", "friend_edges", "review_edges"):
        assert as_multiset(rows(a.read(name))) == as_multiset(rows(b.read(name)))


def test_stream_ingest_neither_loses_nor_repeats_lines(spark, scratch_dir):
    folder = data_dir("odd")
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet").orderBy("file", "line_no")
    total = lines.count()
    landing = os.path.join(scratch_dir, "landing")
    first, second = lines.limit(total // 2), lines.subtract(lines.limit(total // 2))
    first.coalesce(1).write.parquet(landing)
    run = TableStore(spark, "stream_ingest_dump").run_id
    stream_jobs.stream_ingest_dump(spark, landing, run_id=run, arriving=landing)
    # The second half arrives after a stop; the restarted query reads only the new file.
    second.coalesce(1).write.mode("append").parquet(landing)
    resumed = dict(rows(stream_jobs.stream_ingest_dump(spark, landing, run_id=run, arriving=landing)))
    whole = dict(rows(jobs.ingest_dump(spark, folder)))
    assert resumed == whole


def test_watermark_drops_rows_that_arrive_too_late(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "reviews")
    early = [(f"a{i}", "u1", "b1", 4.0, f"2020-03-0{1 + i % 2} 10:00:00", "t", 0, 0, 0) for i in range(4)]
    next_day = [("m1", "u1", "b1", 4.0, "2020-03-03 10:00:00", "t", 0, 0, 0)]
    # The last delivery: one row two months behind the newest time seen (too late), one within 30 days.
    late = [("z1", "u1", "b1", 4.0, "2020-01-01 10:00:00", "t", 0, 0, 0),
            ("z2", "u1", "b1", 4.0, "2020-02-25 10:00:00", "t", 0, 0, 0)]
    for delivery in (early, next_day, late):
        spark.createDataFrame(delivery, REVIEW).coalesce(1).write.mode("append").parquet(landing)
    out = stream_jobs.stream_daily_reviews_watermark(spark, landing, lateness="30 days", arriving=landing,
                                                     files_per_batch=1)
    got = sorted((str(day), n) for day, n in out.collect())
    assert got == [("2020-02-25", 1), ("2020-03-01", 2), ("2020-03-02", 2), ("2020-03-03", 1)]


RESUME = """
import sys
from pyspark.sql import SparkSession
from reviewlake import jobs
from reviewlake.plans.ingest import split_dump
from reviewlake.sources.tables import TableStore
from reviewlake.streaming import jobs as stream_jobs

shared, tables, landing, step = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", shared).getOrCreate())
if step == "stopped":  # a refresh that ended after its first two tables
    store = TableStore(spark, "full_refresh", "run-1")
    parts = split_dump(spark.read.parquet(f"{tables}/dump_lines.parquet"))
    for name in ("business", "users"):
        store.write(parts[name], name)
else:
    print("REFRESH", sorted(map(tuple, jobs.full_refresh(spark, tables, run_id="run-1").collect())))
print("REVIEWS", stream_jobs.stream_dedup_reviews(spark, tables, run_id="run-1", arriving=landing).count())
"""


def test_another_process_resumes_a_run(spark, scratch_dir):
    """One process stops half-way; a second one, with the same shared folder, goes on from there."""
    folder, landing, shared = data_dir("sf0.001"), os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "shared")

    def process(step: str) -> str:
        done = subprocess.run([sys.executable, "-c", RESUME, shared, folder, landing, step], capture_output=True,
                              text=True, timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}, check=False)
        assert done.returncode == 0, done.stderr[-2000:]
        return done.stdout

    spark.createDataFrame([_review(i) for i in range(5)], REVIEW).coalesce(1).write.parquet(landing)
    assert "REVIEWS 5" in process("stopped")
    first = glob.glob(f"{shared}/reviewlake/full_refresh/run-1/business/part-*")
    spark.createDataFrame([_review(i) for i in (3, 4, 5, 6)], REVIEW).coalesce(1).write.mode("append").parquet(landing)
    resumed = process("resumed")
    assert "REVIEWS 7" in resumed
    assert first and first == glob.glob(f"{shared}/reviewlake/full_refresh/run-1/business/part-*")
    assert f"REFRESH {sorted(rows(jobs.full_refresh(spark, folder)))}" in resumed


def test_changed_input_is_noticed(spark, scratch_dir):
    tables = os.path.join(scratch_dir, "tables")
    shutil.copytree(data_dir("sf0.001"), tables)
    os.chmod(tables, 0o755)
    before = jobs.shared_star(spark, tables).review_fact.count()
    assert jobs.shared_star(spark, tables).store.folder == jobs.shared_star(spark, tables).store.folder
    jobs.build_warehouse(spark, tables, run_id="tied")
    spark.read.parquet(data_dir("sf0.001") + "/review.parquet").limit(10).write.parquet(tables + "/new")
    os.replace(glob.glob(tables + "/new/part-*")[0], tables + "/review.parquet")
    assert jobs.shared_star(spark, tables).review_fact.count() <= 10 < before
    with pytest.raises(ValueError, match="other input"):
        jobs.build_warehouse(spark, tables, run_id="tied")
