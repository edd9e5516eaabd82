"""Web pages as WARC archives, and a reader that recovers what damaged archives still hold.

Every record is a gzip member of its own. A payload that occurs on several pages
is stored once, as a response; the other pages revisit it.

The reader takes compressed and plain archives alike. It checks every record: the
member's checksum, the version line, the length and the block's digest. Where a
check fails, it searches for the next gzip member or version line at which a
whole record begins, reports the bytes in between as a gap, and reads on.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm.storage import stored
from pitchlake.session import fresh_location

LEAST_SHARED = 100
FILE_BYTES = 32 << 20
# A payload is looked up by broadcast when more than one in this many pages has it, so fewer payloads than this are.
HOT_SHARE = 1000
ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SPANS = ("file string, start long, length long, problem string, record_type string, record_id string, refers_to string, "
         "target_uri string, payload_digest string, payload_bytes long, payload binary")
_MEMBER = b"\x1f\x8b\x08"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_BLANK = b"\r\n\r\n"
# The last byte of a gzip member is the highest of its length, zero below 16 MB.
_MEMBER_BYTES = 8 << 20
_YIELDED_BYTES = 16 << 20
_CHUNK = 16 << 10


def revisits(pages: DataFrame, least_shared: int = LEAST_SHARED) -> DataFrame:
    """Pages whose payload a page of smaller page_id has too: id, digest and refers_to, that smallest page_id.

    Takes page_id, digest and length of every payload; shorter ones than
    ``least_shared`` bytes are never shared. A null page_id refers to nothing.
    """
    long = pages.where(F.col("length") >= least_shared)
    groups = stored(long.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1"),
                    "shared-payloads")
    hot = F.broadcast(groups.where(F.col("n") > long.agg(F.count("*") / HOT_SHARE).scalar()).drop("n"))
    found = long.join(hot, "digest").unionByName(long.join(hot, "digest", "left_anti").join(groups.drop("n"), "digest"))
    return found.where("refers_to < page_id").select(F.col("page_id").alias("id"), "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, location: str, least_shared: int = LEAST_SHARED, file_bytes: int = FILE_BYTES) -> None:
    """Write one record per page to compressed archives in the new folder ``location``.

    Takes page_id, url and html; other columns are left out. A null html is an
    empty payload, and a null url is left out of its record. Of equal payloads of
    ``least_shared`` bytes or more, the one of smallest page_id is kept and the
    other pages refer to it; rows that repeat a page_id and payload are written
    alike. Archives hold ``file_bytes`` of payloads on average at most. An empty
    table gives no records.
    """
    payload = F.coalesce("html", F.lit(""))
    digest = F.sha2(payload, 256)
    facts = stored(pages.select("page_id", digest.alias("digest"), F.octet_length(payload).cast("long").alias("length")), "payloads")
    rows, size = facts.agg(F.count("*"), F.sum("length")).first()
    found = revisits(facts, least_shared)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches):
        for batch in batches:
            done, held = [], 0
            for page in batch.to_pylist():
                # The text writer ends every value with a zero byte, the one left out here.
                done.append(_compressed(_record(page, date))[:-1])
                held += len(done[-1])
                if held > _YIELDED_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["member"])
                    done, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(done, pa.binary())], ["member"])

    pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("html"), digest.alias("payload_digest")) \
        .join(found, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_digest") == F.col("digest")), "left") \
        .select("page_id", "url", "html", "payload_digest", "refers_to").mapInArrow(members, "member binary") \
        .select(F.col("member").cast("string")).write.option("lineSep", "\0") \
        .option("maxRecordsPerFile", max(1, rows * file_bytes // max(size or 0, 1))).text(location)


def _record(page: dict, date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the headers of the response alone."""
    payload = page["html"].encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    first = page["refers_to"]
    if first is None:
        block += payload
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{ID}{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", page["url"]),
        "WARC-Refers-To": None if first is None else f"<{ID}{first}>",
        "WARC-Profile": None if first is None else SAME_PAYLOAD,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _BLANK


def _compressed(record: bytes) -> bytes:
    """A record as one gzip member, or as several where it is very long."""
    return b"".join(gzip.compress(record[i:i + _MEMBER_BYTES], 6, mtime=0) for i in range(0, len(record), _MEMBER_BYTES))


class Damaged(ValueError):
    """No whole record begins here."""


def salvage(data: bytes) -> Iterator[dict]:
    """The records of an archive and the gaps between them, in order.

    Every span has ``start`` and ``length`` in bytes of ``data``. A gap has a
    ``problem``, the check that failed at its start; a record has its headers and
    payload instead. A member that holds several records gives each of them the
    member's place, and so it does to gaps between them.
    """
    at = 0
    while at < len(data):
        try:
            spans, end = _read(data, at)
        except Damaged as failed:
            spans, begin, end = _search(data, at + 1)
            yield {"start": at, "length": begin - at, "problem": str(failed)}
            at = begin
        for span in spans:
            yield span | {"start": at, "length": end - at}
        at = end


def _search(data: bytes, at: int) -> tuple[list[dict], int, int]:
    """The next place at or after ``at`` where a record can be read: its spans, start and end."""
    for found in _START.finditer(data, at):
        try:
            spans, end = _read(data, found.start())
            return spans, found.start(), end
        except Damaged:
            continue
    return [], len(data), len(data)


def _read(data: bytes, at: int) -> tuple[list[dict], int]:
    """The spans of the member or plain record that begins at ``at``, and where it ends."""
    if not data.startswith(_MEMBER, at):
        record, end = _plain(data, at)
        return [record], end
    content, end = _inflated(data, at)
    parts, held, needed = [content], len(content), _record_bytes(content)
    while held < needed and data.startswith(_MEMBER, end):
        more, end = _inflated(data, end)
        parts.append(more)
        held += len(more)
    spans = list(salvage(b"".join(parts)))
    if all("problem" in s for s in spans):
        raise Damaged(spans[0]["problem"] if spans else "empty member")
    return spans, end


def _inflated(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    stream, parts = zlib.decompressobj(31), []
    while not stream.eof:
        if at >= len(data):
            raise Damaged("member cut short")
        try:
            parts.append(stream.decompress(data[at:at + _CHUNK]))
        except zlib.error as error:
            raise Damaged("damaged member") from error
        at = min(at + _CHUNK, len(data))
    return b"".join(parts), at - len(stream.unused_data)


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    """The named fields after the first line at ``at``, and where the block begins."""
    end = data.find(_BLANK, at)
    if end < 0:
        raise Damaged("headers cut short")
    lines = data[at:end].decode(errors="replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}, end + len(_BLANK)


def _record_bytes(content: bytes) -> int:
    """How many bytes the record at the start of a member says it has."""
    try:
        headers, begin = _headers(content, 0)
        return begin + int(headers["content-length"]) + len(_BLANK)
    except (Damaged, KeyError, ValueError):
        return 0


def _plain(data: bytes, at: int) -> tuple[dict, int]:
    found = _START.match(data, at)
    if not found or found[0] == _MEMBER:
        raise Damaged("no version line")
    headers, begin = _headers(data, at)
    if not headers.get("content-length", "").isdecimal():
        raise Damaged("no length")
    if not headers.get("warc-type") or not headers.get("warc-record-id", "").strip("<>"):
        raise Damaged("no type or id")
    end = begin + int(headers["content-length"])
    if data[end:end + len(_BLANK)] != _BLANK:
        raise Damaged("wrong length")
    block = data[begin:end]
    if not _matches(headers.get("warc-block-digest", ""), block):
        raise Damaged("wrong digest")
    http, body = ({}, 0)
    if headers.get("content-type", "").startswith("application/http"):
        try:
            http, body = _headers(block, 0)
        except Damaged:
            body = 0
    payload = block[body:]
    kind = headers.get("warc-type")
    whole = http.get("content-length", "") if kind == "revisit" else ""
    return {"record_type": kind, "record_id": headers["warc-record-id"].strip("<>"),
            "refers_to": headers["warc-refers-to"].strip("<>") if "warc-refers-to" in headers else None,
            "target_uri": headers.get("warc-target-uri"), "payload_digest": headers.get("warc-payload-digest"),
            "payload_bytes": int(whole) if whole.isdecimal() else len(payload), "payload": payload}, end + len(_BLANK)


def _matches(digest: str, block: bytes) -> bool:
    """Whether a block has this digest, in hexadecimal or base 32; digests of unknown kinds pass."""
    name, _, value = digest.partition(":")
    if name.lower() not in ("md5", "sha1", "sha256", "sha512"):
        return True
    found = hashlib.new(name.lower(), block).digest()
    return value.lower() in (found.hex(), base64.b32encode(found).decode().lower())


def read_archives(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """Every record and gap of the archives in ``location``, with the columns of :data:`SPANS`.

    Gaps have a ``problem``, records have none. One task reads an archive, which
    must be smaller than 2 GB. Without ``payloads`` that column is null.
    """
    schema = [f.partition(" ")[::2] for f in SPANS.split(", ")]
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow = pa.schema([(name, types[kind]) for name, kind in schema])

    def spans(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                done, held, file = [], 0, path.as_py()
                for span in salvage(content.as_py()):
                    if not payloads:
                        span.pop("payload", None)
                    done.append(span | {"file": file})
                    held += 200 + len(span.get("payload") or b"")
                    if held > _YIELDED_BYTES:
                        yield pa.RecordBatch.from_pylist(done, arrow)
                        done, held = [], 0
                yield pa.RecordBatch.from_pylist(done, arrow)

    return spark.read.format("binaryFile").load(location).select("path", "content").mapInArrow(spans, SPANS)


def corpus_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every row of ``pages`` and describe the records read back; gaps are stored beside them."""
    pages, location = spark.read.parquet(f"{sf_dir}/pages.parquet"), fresh_location(spark, "archives")
    write_archives(pages, location)
    page_id = pages.schema["page_id"].dataType

    def page(column: str) -> Column:
        return F.nullif(F.replace(column, F.lit(ID)), F.lit("")).cast(page_id)

    return stored(read_archives(spark, location, payloads=False), "archive-spans").where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", F.replace("payload_digest", F.lit("sha256:")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
