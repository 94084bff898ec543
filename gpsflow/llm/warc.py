"""WARC archives of web pages: a writer with revisit records and a reader that salvages damaged files."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gpsflow.session import fresh_path
from gpsflow.sources.tracks import stored, table_path

#: Records are written in blocks of about this many bytes, and a file takes so many blocks.
BLOCK_BYTES = 8 << 20
BLOCKS_A_FILE = 16
END = b"\r\n\r\n"
GZIP = b"\x1f\x8b\x08"
START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
CHUNK = 1 << 16
READ = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("problem", T.StringType()), T.StructField("record_type", T.StringType()),
    T.StructField("record_id", T.StringType()), T.StructField("refers_to", T.StringType()),
    T.StructField("target_uri", T.StringType()), T.StructField("payload_digest", T.StringType()),
    T.StructField("payload_bytes", T.LongType()), T.StructField("payload", T.BinaryType())])


def digest(data: bytes) -> str:
    """SHA-1 in base32, as WARC digest fields hold it."""
    return b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """A response record without its closing blank lines, or with ``refers_to`` a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": uri and re.sub(r"\s", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items() if v), "\r\n"]).encode() + block


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 0, block_bytes: int = BLOCK_BYTES) -> None:
    """Write one record per row of ``pages`` to WARC files under ``path``.

    Of rows whose payloads are equal and have at least ``min_bytes`` bytes, those
    with the smallest id become responses and all others revisits that refer to
    it.  A NULL payload is an empty one; a row without an id is a response with a
    random record id.  Only digests are shuffled to find equal payloads.  A file ends
    after BLOCKS_A_FILE blocks of ``block_bytes``, each exceeded by one record at most.
    """
    pages = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    sha1 = F.sha1(F.col("html").cast("binary"))
    keys = stored(pages.where(F.octet_length("html") >= min_bytes).select(
        "page_id", F.octet_length("html").alias("bytes"), sha1.alias("digest")), "payloads")
    first = keys.groupBy("digest", "bytes").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = stored(keys.join(first, ["digest", "bytes"]).where("page_id > first").select(
        F.col("page_id").alias("again"), F.col("digest").alias("again_digest"), "first").distinct(), "revisits")
    same = (F.col("page_id") == F.col("again")) & (sha1 == F.col("again_digest"))
    rows = pages.join(again, same, "left").select(F.col("page_id").cast("string"), "url", "html", F.col("first").cast("string"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        block, size = [], 0
        for batch in batches:
            for i, uri, text, first in zip(*(c.to_pylist() for c in batch.columns)):
                record_id = f"urn:page:{i}" if i is not None else f"urn:uuid:{uuid.uuid4()}"
                block.append(warc_record(record_id, uri, date, text.encode(), first and f"urn:page:{first}"))
                size += len(block[-1])
                if size >= block_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([END.join(block).decode()], pa.string())], names=["value"])
                    block, size = [], 0
        if block:
            yield pa.RecordBatch.from_arrays([pa.array([END.join(block).decode()], pa.string())], names=["value"])

    rows.mapInArrow(run, "value string").write.option("lineSep", END.decode()).option("maxRecordsPerFile", BLOCKS_A_FILE).text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, colon, v in (x.partition(":") for x in lines) if colon}


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record whose version line starts at ``at``, and where it ends.  Raises ValueError where a check fails."""
    head_end = data.find(END, at)
    if not re.compile(rb"WARC/1\.[01]\r\n").match(data, at) or head_end < 0:
        raise ValueError("no record header")
    fields = _fields(data[at:head_end])
    size = fields.get("content-length", "")
    start = head_end + len(END)
    if not size.isdecimal() or start + int(size) > len(data):
        raise ValueError("block cut short" if size.isdecimal() else "no block length")
    end = start + int(size)
    if data[end:end + len(END)] != END:
        raise ValueError("block length is wrong")
    block = data[start:end]
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != digest(block):
        raise ValueError("block digest differs")
    payload, length = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(END)
        length = len(payload)
        if fields.get("warc-type") == "revisit":
            declared = _fields(http).get("content-length", "")
            length = int(declared) if declared.isdecimal() else None
    named = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields.get("warc-type") != "revisit":
        if named and len(named) == 32 and named != digest(payload):
            raise ValueError("payload digest differs")
        named = digest(payload)
    return {"record_type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "target_uri": fields.get("warc-target-uri"),
            "payload_digest": named or None, "payload_bytes": length, "payload": payload}, end + len(END)


def parse_member(data: bytes, at: int) -> tuple[dict, int]:
    """The record in the gzip member that starts at ``at``, and where the member ends."""
    unpacker, parts, upto = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof and upto < len(data):
            parts.append(unpacker.decompress(data[upto:upto + CHUNK]))
            upto += CHUNK
    except zlib.error as e:
        raise ValueError("damaged gzip member") from e
    if not unpacker.eof:
        raise ValueError("gzip member cut short")
    body = b"".join(parts)
    record, end = parse_record(body, 0)
    if end != len(body):
        raise ValueError("gzip member holds more than its record")
    return record, min(upto, len(data)) - len(unpacker.unused_data)


def salvage(data: bytes) -> Iterator[dict]:
    """All intact records of one archive in order, and a row with a ``problem`` for each range of bytes given up.

    Where a record fails a check, the search goes on at the next gzip member or
    version line from which a whole record can be read.
    """
    at, gap, problem = 0, 0, None
    while at < len(data):
        try:
            record, end = (parse_member if data.startswith(GZIP, at) else parse_record)(data, at)
        except ValueError as e:
            problem = problem or str(e)
            found = START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap < at:
            yield {"offset": gap, "length": at - gap, "problem": problem}
        yield {"offset": at, "length": end - at, **record}
        at, gap, problem = end, end, None
    if gap < len(data):
        yield {"offset": gap, "length": len(data) - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the WARC files under ``path``, plain or gzipped by record, and every quarantined gap.

    ``problem`` is NULL for records; for gaps it says why the bytes were given up
    and the record columns are NULL.  For a revisit, ``payload_bytes`` and
    ``payload_digest`` are those of the payload that it refers to.  A file is read
    by one task, in memory.
    """
    columns = [f.name for f in READ]
    types = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(c, types.get(c, pa.string())) for c in columns])

    def run(batches):
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in salvage(content.as_py()):
                    rows.append({"file": name.as_py(), **row})
                    size += row["length"]
                    if size >= 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, READ)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store all pages as WARC archives and list what reading them back gives for each page."""
    path = fresh_path(spark, "llm", "archives")
    write_archives(spark.read.parquet(table_path(folder, "pages")), path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).cast("long")
    return read_archives(spark, path).where("problem IS NULL").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("record_type") == "revisit", number("refers_to")).alias("refers_to"), "target_uri")
