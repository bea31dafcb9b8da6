"""Web archives with an index that is written first and read first.

Every page becomes one gzip member of a WARC file; a page whose payload another
page already has becomes a revisit record without a body. The index holds file,
offset, length, URL and digest per record, so selected records are read as a few
sorted byte ranges instead of whole archives.

Files go through pyarrow's filesystems, so the folder may be any URI they know.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.frames import stored, table
from orderflow.session import work_dir

INDEX_SCHEMA = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"
)
MAX_FILE_BYTES = 1 << 30
MAX_GAP = 64 << 10  # unselected bytes worth reading to save a request
MAX_RANGE = 8 << 20
MIN_REVISIT_BYTES = 0


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id, url, payload: bytes, digest: str, first, date: str) -> bytes:
    """One WARC record. ``first``: the page whose payload this one repeats, or None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if first is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{first}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = lambda text: dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def linked_pages(pages: DataFrame, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, url, html, its digest, and the page that it repeats, if any.

    Only payloads that several rows share are looked up. They are stored first, so
    that Spark knows their size: few go to every task and no page is shuffled; many
    are joined by digest, with the copies of a very common page split over tasks.
    """
    page = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    page = page.withColumn("digest", F.unhex(F.sha1("html")))
    groups = page.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    shared = groups.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    again = F.when(F.col("first") != F.coalesce("page_id", F.col("first") + 1), F.col("first"))
    return page.join(stored(shared.drop("n"), "shared-payloads"), "digest", "left").withColumn("first", again)


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str | None = None
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder``; returns their index.

    Of pages with equal payloads that with the smallest page_id is written in
    full and the others refer to it; repeated rows of that page are written in
    full too, and so are pages without an id if no page of the group has one. A
    null html is an empty payload. Archives of tasks that failed may stay in the
    folder, but the index never names them.
    """
    date = date or dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    place, root = fs.FileSystem.from_uri(folder)
    place.create_dir(root, recursive=True)
    linked = linked_pages(pages, min_revisit_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        base = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
        out, name, offset, files = None, "", 0, 0
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None or offset >= MAX_FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, offset, files = f"{base}-{files:03d}.warc.gz", 0, files + 1
                        out = place.open_output_stream(f"{root}/{name}", compression=None)
                    digest = base64.b32encode(row["digest"]).decode()
                    record = _record(row["page_id"], row["url"], row["html"].encode(), digest, row["first"], date)
                    packer = zlib.compressobj(1, wbits=31)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    kind = "response" if row["first"] is None else "revisit"
                    rows.append((row["page_id"], row["url"], digest, kind, name, offset, len(member)))
                    offset += len(member)
                names = [f.split()[0] for f in INDEX_SCHEMA.split(", ")]
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                columns = list(zip(*rows, strict=True)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        finally:
            if out is not None:
                out.close()

    # Stored before use: a second run of a task would write a second archive.
    return stored(linked.select("page_id", "url", "html", "digest", "first").mapInArrow(write, INDEX_SCHEMA), "index")


def byte_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Runs of index rows, sorted by file and offset, that one read can fetch."""
    run: list[dict] = []
    for row in rows:
        if run and (
            row["file"] != run[-1]["file"]
            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > MAX_GAP
            or row["offset"] + row["length"] - run[0]["offset"] > MAX_RANGE
        ):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects, read back as rows of RECORD_SCHEMA.

    payload_bytes and payload_digest describe the full payload, for revisits as
    their headers give it; those of a response are taken from its body, which
    must agree with the header.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, root = fs.FileSystem.from_uri(folder)
        page = lambda uri: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")) else None
        for batch in batches:
            rows = []
            for run in byte_ranges(batch.to_pylist()):
                base = run[0]["offset"]
                with place.open_input_file(f"{root}/{run[0]['file']}") as file:
                    data = file.read_at(run[-1]["offset"] + run[-1]["length"] - base, base)
                for row in run:
                    at = row["offset"] - base
                    warc, http, payload = parse_record(zlib.decompress(data[at : at + row["length"]], wbits=31))
                    digest, size = warc["WARC-Payload-Digest"].removeprefix("sha1:"), int(http["Content-Length"])
                    if warc["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
                        raise ValueError(f"{row['file']} is damaged at byte {row['offset']}")
                    rows.append((page(warc["WARC-Record-ID"]), row["url"], warc["WARC-Type"], page(warc.get("WARC-Refers-To")), size, digest))
            names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    wanted = index.select("url", "file", "offset", "length").repartitionByRange("file", "offset")
    return wanted.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD_SCHEMA)


def run_warc_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every row of ``pages`` in the shared folder and read the archives back."""
    folder = os.path.join(work_dir(spark, "llm"), "warc")
    index = write_archives(table(spark, tables_dir, "pages"), folder)
    records = read_records(index, folder)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
