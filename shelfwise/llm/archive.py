"""Web pages as WARC files compressed with a Zstandard dictionary.

Each archive starts with a skippable frame that holds a dictionary built from
its own records; every record follows as a frame of its own, so one record can be
read without the others. Spark's text writer writes the files: a row is one
frame, and the row separator is itself an empty skippable frame, which
Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import temporary_dir

#: Magic number of the skippable frame that holds the dictionary, and of one that is left empty between records.
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

#: The dictionary is built from the archive's first records, up to so many bytes, and has at most so many bytes.
SAMPLE_BYTES = 4_000_000
DICTIONARY_BYTES = 65_536

#: Payload bytes per archive, about. An archive is read back as one value, so it must fit a task's memory.
ARCHIVE_BYTES = 32_000_000

#: Shorter payloads are always stored: a revisit record would save nothing.
LEAST_REVISIT = 1000


#: Bytes of an archive that are decompressed at a time.
SLICE = 16_384


def record(page: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; a revisit has no payload but names the page that has it."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {digest}' if page is None else str(page))}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}",
        f"WARC-Payload-Digest: sha1:{sha1}",
        f"X-Payload-Length: {size}",
    ]
    if page is not None:
        headers.append(f"X-Page-ID: {page}")
    if refers_to is not None:
        headers += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, str(refers_to))}>",
            f"X-Refers-To-Page: {refers_to}",
        ]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the records themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:], dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def archive(records: Iterable[bytes]) -> Iterator[bytes]:
    """The frames of one archive: first the dictionary, then each record."""
    records, head, size = iter(records), [], 0
    for r in records:
        head.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    if not head:
        return
    dictionary = build_dictionary(head)
    yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=True)
    for group in (head, records):
        for r in group:
            yield compressor.compress(r)


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    view, at = memoryview(data), 8 + size
    while at < len(data):
        magic = struct.unpack_from("<I", data, at)[0]
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            at += 8 + struct.unpack_from("<I", data, at + 4)[0]
            continue
        frame, content = decompressor.decompressobj(), []
        while not frame.eof and at < len(data):
            content.append(frame.decompress(view[at : at + SLICE]))
            at = min(at + SLICE, len(data))
        at -= len(frame.unused_data)
        head, _, rest = b"".join(content).partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        block = rest[: int(headers["Content-Length"])]
        yield headers, block.partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per row of ``pages`` to archives in the new folder ``path``.

    The payload is the page's text in UTF-8 (null: empty). Of equal payloads of at
    least LEAST_REVISIT bytes only the one with the largest integer key is stored as
    a response; the others become revisit records that refer to it. Rows that
    repeat that key are all responses, and so are rows without a key.
    """
    rows = pages.select(F.col(key).cast("long").alias("page"), F.col(url).cast("string").alias("url"), F.coalesce(F.col(html), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload").cast("long")).withColumn("digest", F.sha1("payload"))
    last = rows.where(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last")
    total = pages.agg(F.sum(F.coalesce(F.octet_length(F.col(html)), F.lit(0)))).first()[0] or 0

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*(column[i].as_py() for column in batch.columns)) for batch in batches for i in range(len(batch)))
        for frame in archive(records):
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})

    with temporary_dir(pages.sparkSession, "corpus/repeated-payloads") as folder:
        # Stored, the list of repeated payloads has a known size: Spark sends a short one to the pages, not the pages to it.
        last.write.parquet(folder)
        rows = rows.join(pages.sparkSession.read.schema(last.schema).parquet(folder), "digest", "left")
        rows = rows.withColumn("refers_to", F.when(F.col("page") < F.col("last"), F.col("last")))
        rows = rows.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))
        rows = rows.select("page", "url", "payload", "size", "digest", "refers_to").repartition(max(1, -(-total // ARCHIVE_BYTES)), F.xxhash64("page", "url"))
        rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string").alias("value")).write.option("lineSep", SEPARATOR).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in ``path``.

    Rows ``(page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload)``. Size and digest
    (lower-case hex SHA-1) are those of the full payload; a stored payload is checked against them.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                rows, size = [], 0
                for headers, payload in read_archive(data.as_py()):
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    refers_to = headers.get("X-Refers-To-Page")
                    if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"page {headers.get('X-Page-ID')}: the payload does not match its digest")
                    page = headers.get("X-Page-ID")
                    rows.append((page and int(page), headers["WARC-Target-URI"], headers["WARC-Type"], refers_to and int(refers_to), int(headers["X-Payload-Length"]), digest, payload))
                    size += len(payload)
                    if size > 8_000_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        records, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
