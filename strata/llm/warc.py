"""Web archives (WARC 1.1) compressed record by record with a shared dictionary.

Every archive starts with a Zstandard skippable frame that holds a dictionary
built from the archive's own records. Each record then follows as one frame
compressed with that dictionary, so small pages compress well and a reader can
start at any record. A page whose payload equals that of another page is
written as a ``revisit`` record that refers to it and repeats no content.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.files import create_file, open_stream
from strata.llm.frames import one_file_per_task, whole_text
from strata.session import cut_lineage, scratch_path
from strata.sources.tables import scan_table

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SIZE = 1 << 18

RECORDS_SCHEMA = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
                  "record_type string, refers_to long")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool, date: str) -> bytes:
    """One WARC record. Blanks and control characters in the URL are percent-encoded."""
    name = "" if page_id is None else str(page_id)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{RECORD_ID}{name}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Payload-Length: {len(payload)}"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <{RECORD_ID}{refers_to}>"]
        block = http + b"\r\n"
    else:
        block = http + b"Content-Length: %d\r\n\r\n" % len(payload) + payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple:
    """The row of ``RECORDS_SCHEMA`` that a record holds. The size and digest of
    a response are taken from its payload, those of a revisit from its header."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    url = fields.get("WARC-Target-URI")
    name = fields["WARC-Record-ID"][len(RECORD_ID) + 1:-1]
    page_id = int(name) if name else None
    if fields["WARC-Type"] == "revisit":
        refers_to = int(fields["WARC-Refers-To"][len(RECORD_ID) + 1:-1])
        return (page_id, url, None, int(fields["X-Payload-Length"]),
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", refers_to)
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return page_id, url, payload, len(payload), payload_digest(payload), "response", None


def train_dictionary(sample: list[bytes], dictionary_bytes: int) -> bytes:
    """A dictionary of the sample, or nothing when it is too small to train one."""
    try:
        return zstandard.train_dictionary(dictionary_bytes, sample, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(records: Iterable[bytes], folder: str, sample_bytes: int, dictionary_bytes: int,
                  level: int) -> tuple[str, int]:
    """Write records to one new archive; returns its URI and record count.

    The first ``sample_bytes`` of records are held back to train the
    dictionary; everything after them is compressed as it arrives.
    """
    uri, out = create_file(folder, ".warc.zst")
    held: list[bytes] = []
    size, count, packer = 0, 0, None

    def start() -> zstandard.ZstdCompressor:
        words = train_dictionary(held, dictionary_bytes)
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        made = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        for r in held:
            out.write(made.compress(r))
        held.clear()
        return made

    with out:
        for r in records:
            count += 1
            if packer:
                out.write(packer.compress(r))
                continue
            held.append(r)
            size += len(r)
            if size >= sample_bytes:
                packer = start()
        if not packer:
            start()
    return uri, count


def read_archive(uri: str) -> Iterator[bytes]:
    """The records of one archive, a frame at a time."""
    with open_stream(uri) as source:
        magic, length = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{uri} does not start with a dictionary frame")
        words = source.read(length)
        unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        rest = source.read(READ_SIZE)
        while rest:
            frame, parts = unpacker.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(rest))
                rest = frame.unused_data if frame.eof else source.read(READ_SIZE)
                if not rest and not frame.eof:
                    raise ValueError(f"{uri} ends within a record")
            yield b"".join(parts)
            rest = rest or source.read(READ_SIZE)


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: for a page whose payload of at least
    ``min_revisit_bytes`` occurs under a larger page id too, the largest such
    id; NULL for the page that is archived in full. Rows that repeat the
    largest id are all archived in full, as are pages without an id."""
    keyed = pages.withColumn("_digest", F.sha1("html"))
    latest = cut_lineage(keyed.where(F.octet_length("html") >= min_revisit_bytes)
                         .groupBy("_digest").agg(F.max("page_id").alias("_latest"), F.count("*").alias("_pages"))
                         .where("_pages > 1").drop("_pages"))  # stored, so that the join can split a payload of many pages
    return (keyed.join(latest, "_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") < F.col("_latest"), F.col("_latest")))
            .drop("_digest", "_latest"))


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, sample_bytes: int = 4 << 20,
                  dictionary_bytes: int = 112_640, level: int = 3) -> list[tuple[str, int]]:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in
    ``folder``, one archive per task, and list their URIs and record counts.

    A NULL html is archived as an empty payload and a NULL url as a record
    without a target. Other columns are ignored, and no rows give no archives.
    """
    rows = mark_revisits(pages.select("page_id", "url", whole_text("html").alias("html")), min_revisit_bytes)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches):
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                target = refers_to.as_py()
                yield record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(), target, target is not None, date)

    def write(batches):
        found = records(batches)
        first = next(found, None)
        if first is not None:
            uri, count = write_archive((r for part in ([first], found) for r in part), folder, sample_bytes,
                                       dictionary_bytes, level)
            yield pa.RecordBatch.from_pydict({"uri": [uri], "records": pa.array([count], pa.int64())})

    return [tuple(r) for r in rows.mapInArrow(write, "uri string, records long").collect()]


def read_archives(spark: SparkSession, archives: list[tuple[str, int]], payloads: bool = True) -> DataFrame:
    """The records of the given archives as rows of ``RECORDS_SCHEMA``; without
    ``payloads`` the content is checked and measured but not returned."""
    names = [f.split(" ")[0] for f in RECORDS_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def read(batches):
        for files in batches:
            for uri in files.column("uri").to_pylist():
                rows, size = [], 0
                for record in read_archive(uri):
                    row = parse_record(record)
                    size += len(record) if payloads else 200
                    rows.append(row if payloads else (*row[:2], None, *row[3:]))
                    if size > 16 << 20:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    return one_file_per_task(spark, archives, "uri string, records long").mapInArrow(read, RECORDS_SCHEMA)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list the records read back from the archives."""
    archives = archive_pages(scan_table(spark, tables_dir, "pages"), scratch_path(spark, "warc"))
    return (read_archives(spark, archives, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"))
