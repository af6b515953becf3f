"""Web archives with a two-level capture index.

Pages are sorted by their reversed-host key and written as WARC files, one
compressed record each.  The index has one line per record in the same order,
in compressed blocks; the directory keeps only the first key and the place of
every block.  A look-up searches the directory for the block, the block for the
line, and then reads just the record's range of bytes.

Payloads that repeat are stored once: later records refer to the first.
Files get new names on every attempt of a task, and only those of a finished
attempt are in the directory, so a lost executor leaves no wrong entry.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from burstwatch.llm.sizing import sent
from burstwatch.workspace import new_folder, save_table

#: Lines in a block of the index.
BLOCK_LINES = 512
#: Blocks of the index that one task reads, with their records, from a large archive.
TASK_BLOCKS = 128
#: Smaller payloads are always stored, since a reference would hardly be shorter.
MIN_SHARED_BYTES = 100
CAPTURE_TIME = "1970-01-01T00:00:00Z"
_PAGE = "urn:page:"


def url_key(url: Column) -> Column:
    """Sort key of a URL: the host's labels from the right, then the path (`com,example)/path`)."""
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([\s\S]*)$"
    url = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(url, parts, 1)), r"\.")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2))


def _header(url: str | None) -> str:
    """A URL as a header value: white space and control characters are escaped."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url or "about:blank")


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, captured: str) -> bytes:
    """One WARC record; one that refers to another keeps the headers but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = head if refers_to is not None else head + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>", f"WARC-Date: {captured}", f"WARC-Target-URI: {_header(url)}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        lines[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{_PAGE}{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = block.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body


def parse_record(data: bytes) -> dict:
    """Page id, URL, type, reference, digest, payload size and payload of a record.

    A stored payload must have the digest that its header states.
    """
    headers, rest = _headers(data)
    inner, payload = _headers(rest[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = headers["WARC-Type"] == "response"
    if stored and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
    page = lambda name: headers.get(name, "<>")[1:-1].removeprefix(_PAGE) or None
    return {
        "page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_digest": digest, "payload_bytes": int(inner["Content-Length"]),
        "payload": payload if stored else None,
    }


_DIRECTORY = StructType([
    StructField("first_key", StringType()), StructField("index_file", StringType()), StructField("archive_file", StringType()),
    StructField("offset", LongType()), StructField("length", LongType()), StructField("records", LongType()),
])


def write_archive(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", captured: str = CAPTURE_TIME) -> DataFrame:
    """Write one record per page to new files in the shared folder and return the directory of index blocks.

    Of equal payloads of at least MIN_SHARED_BYTES bytes the one with the
    smallest page id is stored; rows with that same id are stored too.  A null
    payload is empty, a null URL is `about:blank`, a null id is larger than any
    other.  No pages give an empty directory.
    """
    folder = new_folder(pages.sparkSession, "archive")
    body = F.coalesce(F.col(body_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    large = rows.where(F.octet_length("body") >= MIN_SHARED_BYTES)
    shared = large.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(sent(save_table(shared, "payloads")), "digest", "left").select(
        url_key(F.col("url")).alias("key"), "id", "url", "body", "digest",
        F.when(~F.col("id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = uuid.uuid4().hex
        archive_file, index_file = f"{name}.warc.gz", f"{name}.idx"
        archive = index = None
        lines: list[tuple[str, str]] = []
        blocks, at, index_at = [], 0, 0

        def close_block() -> None:
            nonlocal index_at
            block = zlib.compress("\n".join(line for _, line in lines).encode())
            index.write(block)
            blocks.append((lines[0][0], f"{folder}/{index_file}", f"{folder}/{archive_file}", index_at, len(block), len(lines)))
            index_at += len(block)
            lines.clear()

        for batch in batches:
            for key, page_id, url, text, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if archive is None:
                    archive, index = store.open_output_stream(f"{root}/{archive_file}", compression=None), store.open_output_stream(f"{root}/{index_file}", compression=None)
                packed = gzip.compress(record(page_id, url, text.encode(), digest, refers_to, captured), 4, mtime=0)
                archive.write(packed)
                lines.append((key, json.dumps([key, page_id, at, len(packed)], default=str)))
                at += len(packed)
                if len(lines) == BLOCK_LINES:
                    close_block()
        if lines:
            close_block()
        if archive is not None:
            archive.close()
            index.close()
        yield pa.RecordBatch.from_pylist([dict(zip(_DIRECTORY.names, block, strict=True)) for block in blocks], _ARROW_DIRECTORY)

    ordered = rows.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return save_table(ordered.mapInArrow(write, _DIRECTORY), "archive-directory")


_ARROW_DIRECTORY = pa.schema([
    ("first_key", pa.string()), ("index_file", pa.string()), ("archive_file", pa.string()),
    ("offset", pa.int64()), ("length", pa.int64()), ("records", pa.int64()),
])
RECORD = "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_ARROW_RECORD = pa.schema([
    ("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def _range(path: str, offset: int, length: int) -> bytes:
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file:
        return file.read_at(length, offset)


def _index_lines(block: dict) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(_range(block["index_file"], block["offset"], block["length"])).decode().split("\n")]


def read_archive(directory: DataFrame) -> DataFrame:
    """Every record of an archive, read through its index, with the stored payloads checked."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                store, inner = fs.FileSystem.from_uri(block["archive_file"])
                with store.open_input_file(inner) as file:
                    records = [parse_record(gzip.decompress(file.read_at(length, offset))) for _, _, offset, length in _index_lines(block)]
                yield pa.RecordBatch.from_pylist(records, _ARROW_RECORD)

    # The directory is tiny next to the records, so the number of tasks is stated: Spark would merge them into one.
    tasks = min(blocks := directory.count(), max(4 * directory.sparkSession.sparkContext.defaultParallelism, blocks // TASK_BLOCKS))
    return directory.repartition(max(1, tasks), "index_file", "offset").mapInArrow(read, RECORD)


def find_captures(directory: DataFrame, url: str) -> list[dict]:
    """All records of one URL: search the directory, then the blocks, then read the records' bytes."""
    wanted = directory.sparkSession.range(1).select(url_key(F.lit(url))).first()[0]
    before = directory.where(F.col("first_key") < wanted).orderBy(F.desc("first_key")).limit(1)
    last_before = before.select("first_key").toDF("last")
    blocks = directory.join(F.broadcast(last_before), F.expr("first_key = last"), "left_semi").union(directory.where(F.col("first_key") == wanted))
    found = []
    for row in blocks.toLocalIterator():
        lines = _index_lines(row.asDict())
        at = bisect_left(lines, wanted, key=lambda line: line[0])
        while at < len(lines) and lines[at][0] == wanted:
            found.append(parse_record(gzip.decompress(_range(row.archive_file, lines[at][2], lines[at][3]))))
            at += 1
    return found
