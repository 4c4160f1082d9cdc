"""Web archives (WARC 1.1) of crawled pages, one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.files import create, stream
from lanewise.llm.scratch import scratch_path, stored

ARCHIVE = "path string, n_records long"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
          "payload_digest string, intact boolean, payload binary")
# How a gzip member starts, and how much of one shows whether it is a record.
GZIP, LEAST_START = b"\x1f\x8b\x08", 512
SOFTWARE = b"format: WARC File Format 1.1\r\nsoftware: lanewise\r\n"


def record(kind: str, identity: str, block: bytes, date: str, **fields: str | None) -> bytes:
    """One compressed record; fields that are None are left out."""
    lines = [("WARC-Type", kind), ("WARC-Record-ID", f"<{identity}>"), ("WARC-Date", date),
             *((name.replace("_", "-"), value) for name, value in fields.items()), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in lines if value is not None) + "\r\n"
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def page_record(page: dict, date: str) -> bytes:
    """A page as a response, or as a revisit that carries the payload's size and digest but not the payload."""
    payload, original = (page["html"] or "").encode(), page["refers_to"]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"])
    revisit = {} if original is None else {
        "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC_Refers_To": f"<urn:page:{original}>"}
    return record("response" if original is None else "revisit", f"urn:page:{page['id']}", answer + (payload if original is None else b""),
                  date, WARC_Target_URI=uri, WARC_Payload_Digest=f"sha1:{digest}", Content_Type="application/http;msgtype=response", **revisit)


def write_archives(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z",
                   least_bytes: int = 1000, most_bytes: int = 1 << 30) -> DataFrame:
    """Write pages (page_id, url, html) to archives and return their table (path, n_records).

    Of pages with equal content of at least ``least_bytes`` bytes, the one with
    the largest page_id is stored and the others refer to it; smaller pages are
    all stored.  Every row gives one record, also where ids or whole rows
    repeat; copies with the largest id, and those without an id, are all
    stored.  A NULL html is an empty payload, a NULL url is left out.  The
    archives go to ``folder``, by default a new one in the shared folder; each
    is closed once it holds ``most_bytes``.
    """
    folder = folder or scratch_path(pages.sparkSession, "warc")
    digest = F.when(F.octet_length("html") >= least_bytes, F.sha1(F.encode("html", "UTF-8")))
    # Pages without a digest never match, so they are dealt out by their id.
    pages = pages.select(F.col("page_id").cast("long").alias("id"), "url", "html", F.coalesce(
        digest, F.concat(F.lit("page "), F.xxhash64("page_id", "url").cast("string"))).alias("digest"))
    content = stored(pages.where(~F.startswith("digest", F.lit("page "))).select("id", "digest"), "page-digests")
    repeated = content.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # What a row's own content says decides, so pages that share an id keep their texts.
    pages = pages.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("id") < F.col("original"), F.col("original")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, path, count = None, "", 0

        def closed():
            file.close()
            return pa.record_batch({"path": [path], "n_records": pa.array([count], pa.int64())})

        for batch in batches:
            for low in range(0, len(batch), 500):
                for page in batch.slice(low, 500).to_pylist():
                    if file is None:
                        path, count = f"{folder}/{uuid4().hex}.warc.gz", 0
                        file = create(path)
                        file.write(record("warcinfo", f"urn:uuid:{uuid4()}", SOFTWARE, date, Content_Type="application/warc-fields"))
                    file.write(page_record(page, date))
                    count += 1
                    if file.tell() >= most_bytes:
                        yield closed()
                        file = None
        if file is not None:
            yield closed()

    return stored(pages.select("id", "url", "html", "refers_to").mapInArrow(run, ARCHIVE), "archives")


class Archive:
    """Reads an archive's records in order, inflating one gzip member at a time in small steps."""

    def __init__(self, file, step: int = 1 << 18):
        self.file, self.step, self.rest, self.damaged = file, step, b"", False

    def member(self) -> Iterator[bytes]:
        """The inflated parts of the next member; ends early if the file does, or where the member is damaged."""
        inflate, taken = zlib.decompressobj(31), []
        while not inflate.eof:
            if not (self.rest or (data := self.file.read(self.step))):
                self.damaged = True
                self.skip(b"".join(taken)[1:])
                return
            data, self.rest = self.rest or data, b""
            taken.append(data)
            try:
                part = inflate.decompress(data)
            except zlib.error:
                # The damage may have hidden the member's end, and more were read as part of it.
                self.damaged = True
                self.skip(b"".join(taken)[1:])
                return
            yield part
        self.rest = inflate.unused_data

    def skip(self, data: bytes) -> None:
        """Go on to the next place where a record starts."""
        while True:
            at = data.find(GZIP)
            while at >= 0:
                if len(data) - at < LEAST_START and (more := self.file.read(self.step)):
                    data += more
                    continue
                with suppress(zlib.error):
                    if zlib.decompressobj(31).decompress(data[at : at + LEAST_START], 5) == b"WARC/":
                        self.rest = data[at:]
                        return
                at = data.find(GZIP, at + 1)
            if not (more := self.file.read(self.step)):
                return
            data = data[1 - len(GZIP) :] + more

    def __iter__(self) -> Iterator[dict]:
        while self.rest or (data := self.file.read(self.step)):
            self.rest, self.damaged = self.rest or data, False
            parts, head = self.member(), b""
            while b"\r\n\r\n" not in head and (part := next(parts, None)) is not None:
                head += part
            head, _, block = head.partition(b"\r\n\r\n")
            fields = dict(re.findall(r"(?m)^([^:\r\n]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace")))
            fields = {name.lower(): value for name, value in fields.items()}
            block = b"".join([block, *parts])
            size = int(fields["content-length"]) if re.fullmatch("[0-9]{1,18}", fields.get("content-length", "")) else -1
            yield described(fields, block[: max(size, 0)], not self.damaged and block[max(size, 0) :] == b"\r\n\r\n" and size >= 0)


def described(fields: dict[str, str], block: bytes, framed: bool) -> dict:
    """A record's row; intact if it has the length it states and its payload has the digest it states."""
    kind, payload = fields.get("warc-type"), block
    head = b""
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    stated = base64.b32decode(stated).hex() if re.fullmatch("[A-Z2-7]{32}", stated) else stated.lower()
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if kind == "revisit":
        size = int((re.search(rb"(?im)^content-length:\s*(\d+)", head) or [0, 0])[1])
        digest, payload = stated, None
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": bare("warc-record-id"), "record_type": kind, "target_uri": fields.get("warc-target-uri"),
            "refers_to": bare("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "intact": framed and stated in ("", digest), "payload": payload}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column ``path``, one row each.

    payload_bytes and payload_digest (SHA-1 in hex) are those of the full
    payload, for revisits as the record states them.  ``intact`` is false for a
    record that is cut off or damaged, or whose payload doesn't have the stated
    digest; reading goes on with the next one.
    ``payloads=False`` leaves the payload column empty.
    """
    schema = pa.schema([(name, {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[kind])
                        for name, kind in (column.split() for column in RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with stream(path) as file:
                rows, size = [], 0
                for row in Archive(file):
                    size += len(row["payload"] or b"")
                    rows.append(row if payloads else row | {"payload": None})
                    if size >= 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    # A number of partitions that is asked for stays, however small the list is: one archive a task.
    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(run, RECORD)
