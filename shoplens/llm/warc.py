"""WARC archives: writing pages into them and reading archives back record by record.

Each record is one gzip member. The reader goes through an archive once: it decompresses in small steps,
takes each record's block by its Content-Length, and recomputes the digests. A page whose content occurs
under a smaller id is written as a revisit of that page's record.

Archives go to shared storage through Arrow's file systems (local or mounted folders, HDFS, S3, GCS). Each
task writes archives of its own under names that no other attempt uses, and only the files of successful
tasks are listed, so lost executors and repeated tasks leave no record twice.

Defined results: a NULL page is an empty payload, a NULL address leaves the header out, a page without an id
gets a random record id; repeated rows are written as often as they occur; an empty table gives no archives.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import shared_folder, stage, table

STEP = 1 << 16
MOST_BYTES = 512 << 20
RECORDS = ("record_id string, record_type string, url string, refers_to string, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(record_id: str, url: str | None, payload: bytes, date: str, refers_to: str | None = None) -> bytes:
    """One gzip member: a response, or with ``refers_to`` a revisit, which keeps the HTTP headers only."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = [("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url)))
    if refers_to:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode("utf-8") + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """For each gzip member of ``stream``, its content in small steps. Each must be used up before the next."""
    left = stream.read(STEP)

    def content() -> Iterator[bytes]:
        nonlocal left
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            data = unpacker.unconsumed_tail or left or stream.read(STEP)
            if not data:
                raise EOFError("the archive ends inside a record")
            left = b""
            if out := unpacker.decompress(data, STEP):
                yield out
        left = unpacker.unused_data or stream.read(STEP)

    while left:
        yield content()


def _fields(text: bytes) -> dict[str, str]:
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bool]]:
    """(header fields, block, whether the framing and the block's digest hold) of each record, in order."""
    for steps in _members(stream):
        data = bytearray()
        cut = -1
        for part in steps:
            data += part
            if cut < 0 and (cut := data.find(b"\r\n\r\n")) >= 0:
                fields = _fields(bytes(data[:cut]))
        if cut < 0:
            raise ValueError("a record has no header")
        n = int(fields["content-length"])
        block = bytes(data[cut + 4:cut + 4 + n])
        stated = fields.get("warc-block-digest", "").removeprefix("sha1:")
        yield fields, block, len(data) == cut + 8 + n and data.endswith(b"\r\n\r\n") and stated in ("", digest(block))


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to``: the smallest id with the same content, if that is another page.

    Contents are compared by length and SHA-256, and only ids and digests are grouped.
    """
    body = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", body.alias("html"), F.sha2(body, 256).alias("_key"), F.octet_length(body).alias("_n"))
    first = keyed.groupBy("_key", "_n").agg(F.min("page_id").alias("_first"))
    again = (F.col("_n") >= least_bytes) & (F.col("_first") != F.col("page_id"))
    return keyed.join(first, ["_key", "_n"]).select("page_id", "url", "html", F.when(again, F.col("_first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, most_bytes: int = MOST_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html, refers_to) below ``folder``; returns (path, records) per archive."""
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        out, path, n = None, "", 0
        for batch in batches:
            for page_id, url, html, other in batch.itertuples(index=False):
                if out is None:
                    path = f"{base}/pages-{uuid.uuid4().hex}.warc.gz"
                    out, n = store.open_output_stream(path, compression=None), 0
                refers_to = other and f"urn:page:{other}"
                record_id = f"urn:page:{page_id}" if page_id else f"urn:uuid:{uuid.uuid4()}"
                out.write(record(record_id, url, html.encode("utf-8"), date, refers_to))
                n += 1
                if out.tell() >= most_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    ids = [F.col(c).cast("string") for c in ("page_id", "refers_to")]  # pandas would make floating-point numbers of them beside a NULL
    return stage(pages.select(ids[0], "url", "html", ids[1]).mapInPandas(run, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of ``archives`` (path), one task per archive at a time; ``folder`` names their storage."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path in batch["path"]:
                rows, held = [], 0
                with store.open_input_stream(path, compression=None) as stream:
                    for fields, block, intact in read_records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                        if fields["warc-type"] == "revisit":
                            n, sha, payload = int(_fields(head)["content-length"]), stated, None
                        else:
                            n, sha = len(payload), digest(payload)
                            intact = intact and stated in ("", sha)
                        other = fields.get("warc-refers-to")
                        rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
                                     other and other.strip("<>"), n, sha, intact, payload if with_payload else None))
                        held += len(payload or b"") if with_payload else 0
                        if len(rows) >= 5000 or held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    files = archives.count()
    return archives.select("path").repartition(max(1, files), "path").mapInPandas(run, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page into WARC archives on shared storage and list the records read back from them."""
    folder = shared_folder(spark, "warc")
    archives = write_archives(mark_revisits(table(spark, sf_dir, "pages")), folder)
    found = read_archives(archives, folder, with_payload=False)
    page = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return found.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"), "intact")
