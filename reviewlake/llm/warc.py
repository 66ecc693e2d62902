"""Web archives in Zstandard-compressed WARC files (.warc.zst).

Such a file starts with a skippable frame that holds a compression dictionary; then comes one frame
per record, so records can be decoded one by one. A page whose payload was stored before is a revisit
record: it names the record that has the payload and repeats its HTTP header, but not its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import time
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm.shared import ShardWriter, new_folder, written

#: Magic number of the skippable frame with the dictionary, and of a Zstandard frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
FILE_BYTES = 16 << 20
#: A file's dictionary is trained on its first payloads, up to so many bytes.
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
BATCH_BYTES = 4 << 20
_READ = 16 << 10
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, "
            "payload_digest string, payload_bytes long")


def record(record_id: str, target: str | None, digest: str, payload: bytes, first: str | None, date: str) -> bytes:
    """A WARC record: a response, or a revisit of the record ``first``."""
    block = _HTTP.format(len(payload)).encode() + (b"" if first else payload)
    fields = {
        "WARC-Type": "revisit" if first else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": target and re.sub(r"[\0-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", target),
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Refers-To": first and f"<{first}>",
        "WARC-Profile": first and _PROFILE, "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _dictionary(payloads: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [p for p in payloads if p])
    except (zstandard.ZstdError, ValueError):  # too few or too small payloads to learn from
        return None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) below ``folder``.

    Of pages with equal payloads that with the smallest page_id is the response and the others revisit
    it. A null html is an empty payload, a null url leaves the address out, and pages without an id are
    responses whose record id ends after its colon. Returns one row per file: file, records.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, waiting, size, compressor, records = ShardWriter(folder, ".warc.zst", FILE_BYTES), [], 0, None, 0

        def flush() -> None:
            nonlocal compressor, size, records
            if waiting and compressor is None:
                learned = _dictionary([payload for _, payload in waiting])
                compressor = zstandard.ZstdCompressor(level=3, dict_data=learned)
                if learned:
                    data = learned.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(data)) + data)
            for make, payload in waiting:
                out.write(compressor.compress(make(payload)))
            records += len(waiting)
            waiting.clear()
            size = 0

        def report() -> pd.DataFrame:
            nonlocal compressor, records
            row = pd.DataFrame({"file": [out.name], "records": [records]})
            out.close()
            compressor, records = None, 0
            return row

        for batch in batches:
            for page, url, payload, digest, first in batch.astype({"page_id": "Int64", "first": "Int64"}).itertuples(index=False):
                name = "" if page is pd.NA else page
                known = None if first is pd.NA or name == first else f"urn:page:{first}"
                if name == "":
                    known = None
                code = base64.b32encode(bytes.fromhex(digest)).decode()
                waiting.append((lambda p, n=name, u=url, c=code, k=known: record(f"urn:page:{n}", u, c, p, k, date), payload))
                size += len(payload)
                if size >= SAMPLE_BYTES:
                    flush()
                    if out.full:
                        yield report()
        flush()
        if out.open:
            yield report()

    marked = rows.join(firsts, "digest").select("page_id", "url", "payload", "digest", "first")
    return written(marked.mapInPandas(write, "file string, records long"), "archive-files")


def _frames(data: bytes) -> Iterator[bytes]:
    """Decoded frames of an archive, with the dictionary of its leading skippable frame."""
    at, learned = 0, None
    if len(data) >= 8 and struct.unpack_from("<I", data)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", data, 4)[0]
        content = data[8:at]
        if struct.unpack_from("<I", content)[0] == ZSTD_FRAME:
            content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
        learned = zstandard.ZstdCompressionDict(content)
    decompressor, view = zstandard.ZstdDecompressor(dict_data=learned), memoryview(data)
    while at < len(data):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("the archive ends within a frame")
            piece = view[at : at + _READ]
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Fields of a record, after checks of its header, lengths and payload digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if not found or version not in ("WARC/1.0", "WARC/1.1") or missing:
        raise ValueError(f"no WARC header: {version[:40]!r}, without {sorted(missing)}")
    length = int(fields["content-length"])
    if rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: {len(rest) - 4} bytes in the block, {length} announced")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    announced = re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)
    size, kind = int(announced[1]) if announced else len(payload), fields["warc-type"]
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "response":
        if size != len(payload):
            raise ValueError(f"{fields['warc-record-id']}: {len(payload)} bytes of payload, {size} announced")
        if digest and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
            raise ValueError(f"{fields['warc-record-id']}: the payload differs from its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": size, "payload": payload if kind == "response" else None}


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the .warc.zst files below ``folder``, with the file's name.

    ``payload`` is null for revisits. A damaged header, length, digest or frame is an error.
    """
    schema = f"file string, {_RECORDS}" + ", payload binary" * with_payload
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"], strict=True):
                rows, size = [], 0
                for frame in _frames(data):
                    rows.append(parse_record(frame) | {"file": path.rsplit("/", 1)[-1]})
                    size += len(frame) if with_payload else 500
                    if size >= BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder)
    return files.select("path", "content").mapInPandas(read, schema)


def archive_and_read(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read the records back."""
    spark, folder = pages.sparkSession, new_folder(pages.sparkSession, "archives")
    files = write_archives(pages, folder)
    if not files.take(1):
        return spark.createDataFrame([], _RECORDS + ", payload binary" * with_payload)
    # Files of lost task attempts are not among those reported.
    return read_archives(spark, folder, with_payload).join(files.select("file"), "file", "left_semi").drop("file")
