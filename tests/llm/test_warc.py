"""Web archives: exact round trips, revisits, and damage that must not pass unseen."""

import base64
import hashlib

import pytest

from reviewlake.llm import warc


def digest(text):
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


def test_archives_round_trip(spark, monkeypatch):
    monkeypatch.setattr(warc, "SAMPLE_BYTES", 20_000)
    monkeypatch.setattr(warc, "FILE_BYTES", 3_000)
    pages = [(i, f"http://x.example/{i}", f"<p>page {i % 40} ü {'words and tags ' * (i % 40 * 10)}</p>", "r") for i in range(120)]
    pages += [(200, None, None, "r"), (201, "http://a b.example/\r\nX: y", "", "r"), (None, "u", "no id", "r"), (300, "u", "long " * 100_000, "r")]
    got = warc.archive_and_read(spark.createDataFrame(pages, "page_id long, url string, html string, first string")).collect()
    assert len(got) == len(pages)
    by_id = {r["record_id"]: r for r in got}
    first = {}
    for i, url, html, _ in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        r = by_id[f"urn:page:{'' if i is None else i}"]
        html = html or ""
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html.encode()), digest(html))
        if html in first:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", f"urn:page:{first[html]}", None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"]).decode()) == ("response", None, html)
            first[html] = i
    assert by_id["urn:page:5"]["target_uri"] == "http://x.example/5"
    assert by_id["urn:page:201"]["target_uri"] == "http://a%20b.example/%0D%0AX:%20y"


def test_no_pages(spark):
    assert warc.archive_and_read(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_damaged_records_are_errors():
    # Deliberately corrupted copies of a sound record.
    sound = warc.record("urn:page:1", "http://x.example", digest("abc"), b"abc", None, "2020-01-01T00:00:00Z")
    assert warc.parse_record(sound)["payload"] == b"abc"
    for damaged in (sound.replace(b"abc", b"abd"), sound[:-5], sound.replace(b"WARC/1.1", b"WARC/9"), sound + b"x",
                    sound.replace(b"WARC-Date", b"WARC-Data")):
        with pytest.raises(ValueError):
            warc.parse_record(damaged)
