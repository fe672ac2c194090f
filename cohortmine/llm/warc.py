"""Web pages as WARC records in seekable Zstandard archives.

An archive is a run of independent Zstandard frames, each holding some records,
and a footer that lists the size of every frame (the seekable format: a skippable
frame that ordinary decoders pass over).  A record is addressed by archive, frame
and offset inside the decompressed frame, so reading one page costs the footer and
one frame, and any Zstandard tool can still unpack the whole file.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmine.session import cut_lineage, shared_output_path

# Payloads from this size on are stored once.
REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
# An archive ends after so many compressed bytes or records, whichever comes first.
ARCHIVE_BYTES = 256 << 20
ARCHIVE_RECORDS = 50_000
# Payloads that one task reads back, and those that it returns at a time.
READ_BYTES = 64 << 20
PIECE_BYTES = 4 << 20
LEVEL = 3

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1

ADDRESS = ("page_id long, record_type string, refers_to long, archive string, frame long, "
           "offset long, length long")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str,
                refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit names the page that has its payload instead of it."""
    kind = "response" if refers_to is None else "revisit"
    body = payload if refers_to is None else b""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": (url or "about:blank").translate({10: "%0A", 13: "%0D"}),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha256:{digest}",
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                  "identical-payload-digest")
    fields["Content-Type"] = "text/html; charset=utf-8"
    fields["Content-Length"] = str(len(body))
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and body of a WARC record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if version != "WARC/1.1":
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    return fields, rest[:int(fields["Content-Length"])]


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The footer: compressed and decompressed size of each frame."""
    sizes = np.array(frames, "<u4").tobytes()
    footer = np.array([len(frames)], "<u4").tobytes() + b"\0" + np.array(
        [SEEKABLE_MAGIC], "<u4").tobytes()
    return np.array([SKIPPABLE_MAGIC, len(sizes) + 9], "<u4").tobytes() + sizes + footer


def read_seek_table(tail: bytes) -> np.ndarray:
    """Rows of (compressed, decompressed) frame sizes from the end of an archive."""
    count, magic = (int(np.frombuffer(tail[k:k + 4 or None], "<u4")[0]) for k in (-9, -4))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the archive has no seek table")
    return np.frombuffer(tail[-9 - 8 * count:-9], "<u4").reshape(count, 2).astype(np.int64)


class ArchiveWriter:
    """Writes records into one archive; the file appears under its name when it is whole."""

    def __init__(self, folder: str):
        self.store, root = open_folder(folder)
        self.store.create_dir(root, recursive=True)
        self.name = f"pages-{uuid.uuid4().hex}.warc.zst"
        self.path = f"{root}/{self.name}"
        self.file = self.store.open_output_stream(self.path + ".part")
        self.packer = zstandard.ZstdCompressor(level=LEVEL)
        self.held, self.size, self.frames, self.written = [], 0, [], 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record; returns its frame and its offset in that frame."""
        place = len(self.frames), self.size
        self.held.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.close_frame()
        return place

    def close_frame(self) -> None:
        """Compress what is held into a frame of its own."""
        if self.held:
            frame = self.packer.compress(b"".join(self.held))
            self.file.write(frame)
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.held, self.size = [], 0

    def close(self) -> None:
        """Write the seek table and give the file its name."""
        self.close_frame()
        self.file.write(seek_table(self.frames))
        self.file.close()
        self.store.move(self.path + ".part", self.path)


class ArchiveReader:
    """Random access to the records of one archive."""

    def __init__(self, folder: str, name: str):
        store, root = open_folder(folder)
        self.file = store.open_input_file(f"{root}/{name}")
        size = self.file.size()
        tail = self.file.read_at(min(size, 1 << 16), max(0, size - (1 << 16)))
        count = int(np.frombuffer(tail[-9:-5], "<u4")[0])
        if 17 + 8 * count > len(tail):
            tail = self.file.read_at(17 + 8 * count, size - 17 - 8 * count)
        self.sizes = read_seek_table(tail)
        self.starts = np.concatenate([[0], np.cumsum(self.sizes[:, 0])])
        self.unpacked, self.frame = -1, b""

    def read(self, frame: int, offset: int, length: int) -> bytes:
        """The record at an address; the last frame stays unpacked."""
        if frame != self.unpacked:
            packed = self.file.read_at(int(self.sizes[frame, 0]), int(self.starts[frame]))
            self.frame = zstandard.ZstdDecompressor().decompress(packed)
            self.unpacked = frame
        return self.frame[offset:offset + length]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages (page_id, url, html)`` as a record; returns addresses.

    ``folder`` is a URI that all machines can write to (``file:///shared/...``,
    ``hdfs://``, ``s3://``).  Of records with equal payloads of at least 100 bytes
    the one with the smallest page_id is a response and the others revisit it;
    all smaller payloads are responses.  A null html is an empty payload.  Rows
    that repeat a page_id are records of their own; rows without one are left out,
    and other columns are ignored.  The returned table (page_id, record_type,
    refers_to, archive, frame, offset, length) names only files that are whole; a
    task that runs again writes new files, and those of its lost attempt stay unnamed.
    A task holds one frame and the addresses of one archive at a time; a record is never
    cut, so a very long page makes a frame of its own.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.filter("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"),
        F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = (pages.filter(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .filter("copies > 1").select("digest", "first"))
    pages = pages.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") < F.col("page_id"), F.col("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in ADDRESS.split(", ")]
        writer, rows = None, []

        def finish():
            writer.close()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(),
                    pa.int64()))], names)

        for batch in batches:
            for page, url, html, digest, refers_to in zip(
                    *(batch.column(n) for n in ("page_id", "url", "html", "digest", "refers_to"))):
                writer = writer or ArchiveWriter(folder)
                refers_to = refers_to.as_py()
                record = warc_record(page.as_py(), url.as_py(), html.as_buffer().to_pybytes(),
                                     digest.as_py(), refers_to)
                frame, offset = writer.add(record)
                rows.append((page.as_py(), "response" if refers_to is None else "revisit",
                             refers_to, writer.name, frame, offset, len(record)))
                if writer.written >= ARCHIVE_BYTES or len(rows) >= ARCHIVE_RECORDS:
                    yield finish()
                    writer, rows = None, []
        if writer:
            yield finish()

    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(
        write, ADDRESS)


def read_records(addresses: DataFrame, folder: str) -> DataFrame:
    """Fetch records by address: page_id, record_type, refers_to, payload_digest, payload.

    A revisit has an empty payload; its digest is that of the page it refers to.  Each
    frame is fetched and unpacked once.  The work is dealt by the bytes to be read, so
    ``addresses`` is best a written table: it is read twice.  Payloads are returned a few
    megabytes at a time.
    """

    def piece(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*found), (
                pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()))],
            ["page_id", "record_type", "refers_to", "payload_digest", "payload"])

    def read(batches):
        open_archive, reader, found, size = None, None, [], 0
        for batch in batches:
            for archive, frame, offset, length in zip(
                    *(batch.column(n).to_pylist() for n in (
                        "archive", "frame", "offset", "length"))):
                if archive != open_archive:
                    open_archive, reader = archive, ArchiveReader(folder, archive)
                fields, body = parse_record(reader.read(frame, offset, length))
                refers_to = fields.get("WARC-Refers-To")
                found.append((int(fields["WARC-Record-ID"][10:-1]), fields["WARC-Type"],
                              int(refers_to[10:-1]) if refers_to else None,
                              fields["WARC-Payload-Digest"].partition(":")[2], body))
                size += length
                if size >= PIECE_BYTES:
                    yield piece(found)
                    found, size = [], 0
        if found:
            yield piece(found)

    total = addresses.agg(F.sum("length")).first()[0] or 0
    in_order = addresses.repartition(1 + total // READ_BYTES, "archive", "frame")
    return in_order.sortWithinPartitions("archive", "frame", "offset").mapInArrow(
        read, "page_id long, record_type string, refers_to long, payload_digest string, "
              "payload binary")


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, read them all back and describe each page.

    Returns page_id, payload_bytes and payload_digest (both of the full payload, also
    for revisits), record_type and refers_to.  The digest of a response is computed
    anew from what was read.
    """
    addresses = cut_lineage(write_archives(pages, folder), "addresses")
    found = cut_lineage(read_records(addresses, folder).select(
        "page_id", "record_type", "refers_to", F.length("payload").cast("long").alias("size"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256))
        .otherwise(F.col("payload_digest")).alias("payload_digest")), "records")
    responses = (found.filter("record_type = 'response'")
                 .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.max("size").alias("full_size")))
    return (found.join(responses, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("full_size", "size").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page of the table into the session's output folder, and check it."""
    folder = shared_output_path(spark, f"web_archives/{uuid.uuid4().hex}")
    return archive_pages(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
