"""Web archives of WARC records in Zstandard frames.

Each record is a frame of its own. A skippable frame at the start of an archive carries the
dictionary that all its frames are compressed with. Pages with equal payloads are stored
once; the others become revisit records that refer to the first.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import stored
from tidemark.llm.remote_files import locate, written
from tidemark.session import run_dir

DICTIONARY_FRAME = 0x184D2A5D  # magic number of the skippable frame that holds the dictionary
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 1 << 20  # of the first payloads, to train the dictionary on
MIN_REVISIT_BYTES = 100
READ_BYTES = 1 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC record."""
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers, with names in lower case, and block of a record; malformed ones raise."""
    head, found, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode().split("\r\n")
    if not found or not re.fullmatch(r"WARC/1\.[01]", first):
        raise ValueError("not a WARC record")
    headers = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines)}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if missing:
        raise ValueError(f"a WARC record lacks {', '.join(sorted(missing))}")
    if not headers["content-length"].isdigit() or len(rest) != int(headers["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("a WARC record is not as long as it says")
    return headers, rest[:-4]


def page_record(page: str, url: str | None, html: bytes, refers_to: str | None, date: str) -> bytes:
    """The response record of a page, or the revisit record that names the page it repeats."""
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<urn:page:{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else f"urn:page:{page}",
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(html).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    return record(headers, http if refers_to else http + html)


def _dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on some payloads; empty if they are too few or too alike."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


class ArchiveWriter:
    """Writes records to an open file, whose first frame is the dictionary."""

    def __init__(self, out, samples: list[bytes]):
        words = _dictionary(samples)
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)
        self.out = out
        self.pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words) if words else None)

    def write(self, data: bytes) -> None:
        self.out.write(self.pack.compress(data))


def read_archive(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an open archive, one frame at a time."""
    head = file.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with its dictionary")
    words = file.read(size)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
    waiting = file.read(READ_BYTES)
    while waiting:
        frame, parts = unpack.decompressobj(), []
        while True:
            parts.append(frame.decompress(waiting))
            if frame.eof:
                waiting = frame.unused_data or file.read(READ_BYTES)
                break
            waiting = file.read(READ_BYTES)
            if not waiting:
                raise ValueError("the archive ends inside a frame")
        yield parse(b"".join(parts))


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages() -> Iterator[tuple[str, str | None, bytes, str | None]]:
            for batch in batches:
                for at in range(0, len(batch), 100):
                    for page, url, html, first in zip(*(c.to_pylist() for c in batch.slice(at, 100).columns), strict=True):
                        yield page or "", url, (html or "").encode(), first

        rows, first, held = pages(), [], 0
        for row in rows:
            first.append(row)
            held += len(row[2])
            if held > SAMPLE_BYTES:
                break
        if not first:
            return
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.zst"
        count = 0
        with written(path) as out:
            archive = ArchiveWriter(out, [row[2] for row in first if row[2]])
            for some in (first, rows):
                for row in some:
                    archive.write(page_record(*row, date))
                    count += 1
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    return run


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every page; returns ``path`` and ``records`` of each archive.

    Of pages with equal payloads of ``MIN_REVISIT_BYTES`` or more, the one with the smallest id is
    stored and the others revisit it. Null payloads count as empty, pages without an id are always
    stored, and a null address becomes a name made of the id.
    """
    html = F.coalesce(pages[html_column].cast("string"), F.lit(""))
    keyed = pages.select(F.col(id_column).alias("id"), F.sha2(html, 256).alias("digest")).where((F.octet_length(html) >= MIN_REVISIT_BYTES) & F.col("id").isNotNull())
    keyed = stored(keyed, "page-digests")
    first = keyed.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("last > first")
    again = keyed.join(first, "digest").where("id != first").select("id", "digest", F.col("first").cast("string").alias("refers_to")).distinct()
    rows = pages.join(again, (pages[id_column] == again.id) & (F.sha2(html, 256) == again.digest), "left").select(
        pages[id_column].cast("string").alias("page"), pages[url_column].cast("string").alias("url"), pages[html_column].cast("string").alias("html"), again.refers_to
    )
    return stored(rows.mapInArrow(_write(folder, date), "path string, records long"), "archives")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page", "url", "type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def page(name: str | None) -> str | None:
        return name.removeprefix("<urn:page:").removesuffix(">") or None if name else None

    for batch in batches:
        for path in batch.column("path").to_pylist():
            system, local = locate(path)
            with system.open_input_stream(local, compression=None) as file:
                rows, held = [], 0
                for headers, block in read_archive(file):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
                    digest = headers["warc-payload-digest"].removeprefix("sha256:")
                    stored_here = headers["warc-type"] == "response"
                    if stored_here and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
                        raise ValueError(f"{path}: the payload of {headers['warc-record-id']} is not what its record says")
                    rows.append((page(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"], page(headers.get("warc-refers-to")), size, digest, payload if stored_here else None))
                    held += len(payload)
                    if held > READ_BYTES:
                        yield _batch(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def read_archives(archives: DataFrame) -> DataFrame:
    """The pages of the archives that ``path`` names.

    Columns: ``page`` (id as text), ``url``, ``type`` (response or revisit), ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` of the full payload, and ``payload``, null for
    revisits. Headers, lengths and digests are checked; a broken record fails the read.
    """
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = "page string, url string, type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return archives.select("path").repartition(parts).mapInArrow(_read, columns)


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages and report on what reads back."""
    archives = write_archives(spark.read.parquet(f"{tables}/pages.parquet"), run_dir(spark, "warc"))
    return read_archives(archives).select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to")
    )
