"""WARC archives: writing pages, and reading archives back even where they are damaged.

Pages with equal payloads are stored once, as a ``response`` record; the others become
``revisit`` records that refer to it.

The reader checks each record's length and digest.  Where a check fails it searches for
the next place that starts a valid gzip member or a version line, goes on from there, and
reports the bytes in between as a quarantined gap.  So one damaged record costs that
record only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstream.runtime import ensure_checkpoint_dir, scratch_path

VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
RECORD_END = "\r\n\r\n"
#: Records per archive file, so that a reader can hold one file at a time.
RECORDS_PER_FILE = 2000
#: Groups of equal pages above this size are few enough to broadcast, and are not shuffled together.
LARGE_GROUP = 10_000
_GZIP_START = b"\x1f\x8b\x08"
#: Spark's text files need a separator between values.  This one holds no data in a gzipped archive.
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
#: Compressed bytes that the reader hands on at a time.
_CHUNK = 1 << 16
_NEXT_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_text(page_id: int, url: str | None, html: str | None, refers_to: int | None) -> str:
    """One record without the empty lines that end it.

    A revisit has the HTTP header of the page but not its payload.
    """
    payload = html or ""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload.encode())}\r\n\r\n")
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload.encode())}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block.encode())}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block.encode()),
    }
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n" + block


def _with_response(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the largest id among equal pages, or null for the page that has it."""
    ensure_checkpoint_dir(pages.sparkSession)
    keyed = pages.withColumn("payload_key", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    copied = (keyed.where(F.coalesce(F.octet_length("html"), F.lit(0)) >= min_revisit_bytes)
              .groupBy("payload_key").agg(F.max("page_id").alias("latest"), F.count("*").alias("copies"))
              .where("copies > 1").checkpoint())
    large = copied.where(F.col("copies") > LARGE_GROUP).select("payload_key", F.col("latest").alias("large_latest"))
    small = copied.where(F.col("copies") <= LARGE_GROUP).select(F.col("payload_key").alias("small_key"), "latest")
    # Pages of large groups have their answer already; their own ids spread them over the second join.
    small_key = F.when(F.col("large_latest").isNull(), F.col("payload_key")).otherwise(F.col("page_id").cast("string"))
    latest = F.coalesce("large_latest", "latest")
    return (keyed.join(F.broadcast(large), "payload_key", "left").withColumn("small_key", small_key)
            .join(small, "small_key", "left")
            .select(*pages.columns, F.when(F.col("page_id") != latest, latest).alias("refers_to")))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0, compression: str = "none") -> None:
    """Write a record for each of ``pages(page_id, url, html)`` into new archives in the folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is the response and the others revisit it.  A null html is an empty payload,
    and a null url is left out.  ``page_id`` must be a whole number, unique and not null.
    With ``compression="gzip"`` each record is a gzip member of its own, so that damage to one
    leaves the others readable.
    """
    if compression not in ("none", "gzip"):
        raise ValueError(f"archives are plain or gzipped, not {compression!r}")
    gzipped = compression == "gzip"
    marked = _with_response(pages.select("page_id", "url", "html"), min_revisit_bytes)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            refers_to = [None if pd.isna(target) else int(target) for target in batch["refers_to"]]
            records = [record_text(*row) for row in zip(batch["page_id"], batch["url"], batch["html"], refers_to)]
            if gzipped:
                records = [gzip.compress((record + RECORD_END).encode(), mtime=0) for record in records]
            yield pd.DataFrame({"value": records}, dtype=object)

    records = (marked.select("page_id", "url", "html", "refers_to")
               .mapInPandas(render, "value binary" if gzipped else "value string").select(F.col("value").cast("string")))
    # In this encoding every character of the separator is written as one byte; values are written as they are.
    (records.write.option("lineSep", _EMPTY_MEMBER.decode("latin-1") if gzipped else RECORD_END)
     .option("encoding", "ISO-8859-1").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _parse_record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes] | None:
    """End, header and block of the record at ``start``, or None if any check fails."""
    version = VERSION_LINE.match(data, start)
    header_end = data.find(b"\r\n\r\n", start)
    if not version or header_end < 0:
        return None
    header = {}
    for line in data[version.end():header_end].decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon:
            return None
        header[name.strip().lower()] = value.strip()
    if not re.fullmatch("[0-9]{1,18}", header.get("content-length", "")):
        return None
    block_start = header_end + 4
    end = block_start + int(header["content-length"])
    block = data[block_start:end]
    algorithm, _, digest = header.get("warc-block-digest", "").partition(":")
    if end > len(data) or (algorithm == "sha1" and digest != sha1_base32(block)):
        return None
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    return end + 4, header, block


def _gzip_member(data: bytes, start: int) -> tuple[int, bytes] | None:
    """End and content of the gzip member at ``start``, or None if it is damaged or cut off."""
    inflater, content, at = zlib.decompressobj(wbits=31), [], start
    try:
        while at < len(data) and not inflater.eof:
            chunk = data[at:at + _CHUNK]
            content.append(inflater.decompress(chunk))
            at += len(chunk)
    except zlib.error:
        return None
    return (at - len(inflater.unused_data), b"".join(content)) if inflater.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """``offset, length, header, block`` of every valid record, and gaps with a null header.

    Records in a gzip member have the member's offset and length.  A gap within a member is
    reported at the member's place.
    """
    at, gap = 0, None
    while at < len(data):
        found, end = [], None
        if data.startswith(_GZIP_START, at):
            if member := _gzip_member(data, at):
                end, content = member
                found = [(at, end - at, header, block) for _, _, header, block in salvage(content)]
        elif record := _parse_record(data, at):
            end, header, block = record
            found = [(at, end - at, header, block)]
        if end is None:
            gap = at if gap is None else gap
            following = _NEXT_START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, None, None
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, at - gap, None, None


def _http_payload(block: bytes) -> tuple[bytes, int]:
    """Payload of an HTTP response and the length that its header states."""
    header, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"(?im)^content-length:\s*([0-9]+)", header)
    return payload, int(stated[1]) if stated else len(payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all archives in ``path``, plain or gzipped, one row each.

    Columns: ``archive, offset, length, damaged, record_type, record_id, target_uri,
    refers_to, payload_digest, payload_bytes, payload``.  Gaps have ``damaged`` true and nulls
    from ``record_type`` on.  Length and digest of a response's payload are taken from the payload
    read.  For a revisit, whose ``payload`` is empty, they are what its header states of the full one.
    """
    names = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
    fields = ["warc-type", "warc-record-id", "warc-target-uri", "warc-refers-to", "warc-payload-digest"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, data in zip(batch["path"], batch["content"]):
                rows = []
                for offset, length, header, block in salvage(data):
                    payload, size = _http_payload(block) if header else (None, None)
                    if header and header.get("warc-type") == "response":
                        header["warc-payload-digest"], size = f"sha1:{sha1_base32(payload)}", len(payload)
                    rows.append((archive, offset, length, header is None, *((header or {}).get(f) for f in fields), size, payload))
                yield pd.DataFrame(rows, columns=["archive", "offset", "length", "damaged", *names, "payload_bytes", "payload"]
                                   ).astype({"payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, "archive string, offset long, length long, damaged boolean, " + ", ".join(
        f"{n} string" for n in names) + ", payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``pages`` table as archives under the checkpoint folder and read it back."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    records = read_archives(spark, path).where("NOT damaged")

    def page(column: str) -> F.Column:
        return F.regexp_extract(column, "^<urn:page:(-?[0-9]+)>$", 1).cast("long")

    return records.select(page("record_id").alias("page_id"), "payload_bytes",
                          F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"), "record_type",
                          page("refers_to").alias("refers_to"))
