"""Web archives (WARC) with Zstandard compression: writing and reading.

An archive file starts with a skippable frame that holds the compression
dictionary.  Each record is a frame of its own, so one can be read without those
before it.  Spark's text writer stores the frames, which works on any file
system of the cluster and leaves no half-written files; the separator it puts
after each is itself an empty skippable frame.

A payload that occurs again is stored once: later pages hold a ``revisit`` record
that refers to the first.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_corpus, shared_folder, small_batches

# Frame types of the Zstandard format: any frame from SKIPPABLE to SKIPPABLE + 15
# is skipped by decoders; web archives keep their dictionary in one of them.
SKIPPABLE = 0x184D2A50
DICTIONARY_FRAME = 0x184D2A5D
SEPARATOR = SKIPPABLE.to_bytes(4, "little") + bytes(4)
DICTIONARY_BYTES = 64 * 1024
# The dictionary is trained on so many pages at most, and so much of each.
TRAINING_PAGES, TRAINING_BYTES = 500, 8192
LEAST_REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_ID = "none"


class ArchiveError(ValueError):
    """An archive file that breaks its format."""


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample of ``html``."""
    some = pages.where("html <> ''").select(F.substring("html", 1, TRAINING_BYTES).alias("html")).limit(TRAINING_PAGES)
    samples = [row.html.encode() for row in some.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to learn from
        return b"".join(samples)[:DICTIONARY_BYTES]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record.  A revisit keeps the response's headers and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{NO_ID if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", PROFILE)]
    block = http + payload if refers_to is None else http
    headers.append(("Content-Length", str(len(block))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def page_number(urn: str | None) -> int | None:
    value = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(value) if value and value != NO_ID else None


def head_fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parse_record(data: bytes) -> tuple:
    """(page_id, url, payload, payload_bytes, digest, type, refers_to) of one record.

    Checks the version, both lengths, the end and, where the payload is there,
    its digest."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    fields = head_fields(head)
    block = rest[:-4]
    if not gap or not head.startswith(b"WARC/1.") or rest[-4:] != b"\r\n\r\n" or len(block) != int(fields.get("content-length", -1)):
        raise ArchiveError(f"bad record header or length: {head[:200]!r}")
    http, _, payload = block.partition(b"\r\n\r\n")
    size, digest = int(head_fields(http).get("content-length", -1)), fields["warc-payload-digest"].removeprefix("sha256:")
    kind = fields["warc-type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ArchiveError(f"payload does not match its length or digest: {fields['warc-record-id']}")
    return (
        page_number(fields["warc-record-id"]),
        fields.get("warc-target-uri"),
        payload if kind == "response" else None,
        size,
        digest,
        kind,
        page_number(fields.get("warc-refers-to")),
    )


def read_frames(archive: bytes, piece: int = 1 << 16) -> Iterator[bytes]:
    """The decoded records of one archive file, frame by frame."""
    data, at, decoder = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(data):
        magic = int.from_bytes(data[at : at + 4], "little")
        if SKIPPABLE <= magic < SKIPPABLE + 16:
            size = int.from_bytes(data[at + 4 : at + 8], "little")
            if at + 8 + size > len(data):
                raise ArchiveError("the file ends inside a skippable frame")
            if magic == DICTIONARY_FRAME and not at:
                known = zstandard.ZstdCompressionDict(data[8 : 8 + size].tobytes())
                decoder = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
            continue
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(data):
                raise ArchiveError("the file ends inside a record")
            part = data[at : at + piece]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Null ``html`` counts as empty.  Of pages with equal payloads of at least
    ``LEAST_REVISIT_BYTES`` bytes, that with the smallest id is the response and
    the others refer to it; rows that repeat the id are responses too.
    Pages have no capture time, so all records bear ``date``.
    """
    spark = pages.sparkSession
    small_batches(spark)
    words = train_dictionary(pages)
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    long = hashed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
    repeated = long.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    placed = hashed.join(repeated.select("digest", "first_id"), "digest", "left")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(words) if words else None
        writer = zstandard.ZstdCompressor(level=6, dict_data=known, write_checksum=True)
        frames = [DICTIONARY_FRAME.to_bytes(4, "little") + len(words).to_bytes(4, "little") + words] if words else []
        for batch in batches:
            for row in batch.to_pylist():
                first = row["first_id"] if row["first_id"] != row["page_id"] else None
                frames.append(writer.compress(record(row["page_id"], row["url"], row["html"].encode(), row["digest"], first, date)))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])
            frames = []

    frames = placed.mapInArrow(compress, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR.decode()).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: ``page_id``, ``url``, ``payload``
    (null for revisits), ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``.  A file that breaks the format stops the job."""
    small_batches(spark)
    kinds = {
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    schema = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for data in read_frames(content.as_py()):
                    rows.append(parse_record(data))
                    if len(rows) == 500:
                        yield pack(rows)
                        rows = []
                yield pack(rows)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds.values())]
        return pa.RecordBatch.from_arrays(columns, names=list(kinds))

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(decode, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = shared_folder(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages").select("page_id", "url", "html"), folder)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    return read_archives(spark, folder).select(*columns)
