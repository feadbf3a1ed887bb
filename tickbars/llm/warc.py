"""Write web pages to WARC archives and read archives in parallel.

Every record is a gzip member of its own, so an archive can be read from any
member on. A reading task gets a byte range: it looks for the bytes that start a
member, makes sure by decoding that a record's header follows, and then reads all
records that start in its range, the last one past its end if need be.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.tables import staged
from tickbars.session import new_work_dir

RANGE_BYTES = 32_000_000
PIECE = 1 << 18
MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
PAGE = "urn:page:"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _file(uri: str) -> tuple[fs.FileSystem, str]:
    uri = re.sub("^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One page as a compressed record: a response, or a revisit without its payload."""
    block = HTTP if refers_to is not None else HTTP + payload
    lines = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\r\n]", "", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        lines |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>",
                  "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items()).encode()
    return gzip.compress(VERSION + head + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, html, refers_to`` rows; returns the archives, ``path, size``.

    Each task writes one archive under a name of its own attempt. Only those of
    finished tasks are returned, so a repeated task leaves no records twice.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, path = _file(f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz")
        size, out = 0, None
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    system.create_dir(path.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(path, compression=None)
                size += out.write(record(row[0], row[1], row[2] or b"", row[3]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rpartition('/')[2]}"], "size": [size]})

    rows = pages.select("page_id", "url", F.col("html").cast("binary").alias("html"), "refers_to")
    return staged(rows.mapInArrow(write, "path string, size long"), "archives")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the content block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    return fields, rest[:int(fields["content-length"])]


def records_between(file, start: int, end: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """All records of an archive that start at ``start`` or later and before ``end``."""
    held, base = b"", start  # bytes read but not used yet, and where they start
    while True:
        at = held.find(MAGIC)
        if at < 0:
            keep = held[-2:]
            base += len(held) - len(keep)
            file.seek(base + len(keep))
            more = file.read(PIECE)
            if base + len(keep) >= end + 2 or not more:
                return
            held = keep + more
            continue
        if base + at >= end:
            return
        held, base = held[at:], base + at
        member, data, given = zlib.decompressobj(31), b"", 0
        parts = []
        try:
            while not member.eof:
                if given >= len(held):
                    file.seek(base + len(held))
                    more = file.read(PIECE)
                    if not more:
                        raise zlib.error("cut off")
                    held += more
                parts.append(member.decompress(held[given:]))
                given = len(held)
                data = data or b"".join(parts)[:len(VERSION)]
                if len(data) >= 5 and not data.startswith(b"WARC/"):
                    raise zlib.error("no record")
            whole = b"".join(parts)
            if not whole.startswith(b"WARC/"):
                raise zlib.error("no record")
        except zlib.error:
            held, base = held[1:], base + 1  # those bytes were not the start of a record
            continue
        used = len(held) - len(member.unused_data)
        held, base = held[used:], base + used
        yield parse_record(whole)


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE)
    return int(number) if number else None


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The records of ``path, size`` archives, in parallel by byte range.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; a revisit's payload is null.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(range_bytes).cast("long"))
    ranges = archives.select("path", F.explode(starts).alias("start"))
    ranges = ranges.repartition(archives.sparkSession.sparkContext.defaultParallelism * 4, "path", "start")
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, name = _file(path)
                rows, held = [], 0
                with system.open_input_file(name) as file:
                    for head, block in records_between(file, start, start + range_bytes):
                        full = head["warc-type"] == "response"
                        payload = block.partition(b"\r\n\r\n")[2] if full else None
                        digest = head["warc-payload-digest"].removeprefix("sha1:")
                        if full and payload_digest(payload) != digest:
                            raise ValueError(f"{path}: the payload of {head['warc-record-id']} is damaged")
                        rows.append((_page(head["warc-record-id"]), head["warc-target-uri"], int(head["x-payload-length"]),
                                     digest, head["warc-type"], _page(head.get("warc-refers-to")), payload))
                        held += len(block)
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema)

    return ranges.mapInArrow(read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                   "record_type string, refers_to long, payload binary")


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Adds ``refers_to``: the largest ``page_id`` with the same ``html``, null for that page itself.

    Pages of fewer than ``least_bytes`` refer to none. Rows without an id refer to
    the others. Null counts as empty.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.when(F.octet_length(html) >= least_bytes, F.sha1(html.cast("binary"))).alias("key"))
    copies = keyed.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("page_id").alias("latest"), F.count("*").alias("n"))
    latest = F.when(~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest"))
    return keyed.join(copies.where("n > 1").drop("n"), "key", "left").select("page_id", "url", "html", latest.alias("refers_to"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write all ``page_id, url, html`` rows to archives in the shared folder and list what reading them gives.

    One row per page: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.
    """
    archives = write_archives(mark_revisits(pages), new_work_dir(pages.sparkSession, "warc"))
    return read_archives(archives).drop("url", "payload")
