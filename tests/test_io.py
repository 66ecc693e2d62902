"""Round trips through storage: delivered JSON-lines files and exported document collections."""

from __future__ import annotations

import os

from conftest import data_dir
from helpers import as_multiset, rows
from reviewlake import jobs
from reviewlake.sources.dump import read_json_lines
from reviewlake.sources.tables import TableStore


def test_json_lines_keep_file_and_line_numbers(spark, scratch_dir):
    # Made-up delivery files for the test; the second is large enough to be read in several splits.
    small = ['{"user_id":"u1"}', '{"review_id":"r1","text":"caf\\u00e9"}', '{"broken":']
    big = [f'{{"review_id":"r{i}","text":"{"x" * (i % 50)}"}}' for i in range(20_000)]
    for name, lines in (("a.json", small), ("b.json", big)):
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_json_lines(spark, scratch_dir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file"]), []).append((r["line_no"], r["line"]))
    assert sorted(by_file["a.json"]) == [(i + 1, line) for i, line in enumerate(small)]
    assert sorted(by_file["b.json"]) == [(i + 1, line) for i, line in enumerate(big)]


def test_collections_read_back_equal_the_tables(spark):
    folder = data_dir("odd")
    star = jobs.shared_star(spark, folder)
    store = TableStore(spark, "collections_test")
    folders = jobs.export_star_collections(star, store)
    for collection, table in jobs.COLLECTIONS.items():
        source = star.table(table)
        back = jobs.read_collection(spark, folders[collection], source.schema)
        assert as_multiset(rows(back)) == as_multiset(rows(source))


def test_ingest_files_from_raw_json_lines(spark, scratch_dir):
    # Made-up delivery for the test: one record of each kind, a check-in and a truncated line.
    lines = [
        '{"business_id":"b1","name":"Copper Kettle","state":"PA"}',
        '{"user_id":"u1","name":"Stephanie"}',
        '{"business_id":"b1","user_id":"u1","text":"Go early","date":"2019-03-07 09:00:00"}',
        '{"review_id":"r1","business_id":"b1","user_id":"u2","stars":5.0}',
        '{"business_id":"b1","date":"2019-03-08 12:00:00"}',
        '{"review_id":"r2","stars":',
    ]
    with open(os.path.join(scratch_dir, "records-0000.json"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    counts = dict(rows(jobs.ingest_files(spark, scratch_dir)))
    assert counts == {"business": 1, "users": 1, "tips": 1, "review": 1, "broken_lines": 1}
