"""Write web pages as WARC archives and read archives back in splits.

Every record is a gzip member of its own. A reading task gets a byte range of
an archive, looks for the gzip magic, and accepts the first place whose
decoded bytes begin like a record header; the magic can also turn up inside
compressed data, where nothing sensible decodes. From there it follows the
members and owns every record that starts inside its range, so the ranges of
a large archive are read side by side, each record once.

Archives lie in the shared work folder, which has to be on a file system that
``pyarrow`` opens (local or network folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .common import stored, table

#: Payloads from this many bytes on are stored once; equal ones revisit it.
REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20
READ_BYTES = 1 << 20
MAGIC = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, "
                 "refers_to string, payload_digest string, payload_bytes long, "
                 "payload binary")


def with_revisits(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """(page_id, url, payload, digest, refers_to) with one response per payload.

    Of the pages with an equal payload of at least ``least`` bytes, the one
    with the largest page_id keeps it and the others refer to it. Null html is
    an empty payload. Rows that repeat the largest page_id all keep theirs.
    Only payloads that occur more than once take part in the join.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= least
    kept = stored(rows.where(large).groupBy("digest")
                  .agg(F.max("page_id").alias("kept"), F.count("*").alias("n"))
                  .where("n > 1").select(F.col("digest").alias("of"), "kept"), "payloads")
    own = F.col("kept").isNull() | F.col("page_id").eqNullSafe(F.col("kept"))
    return (rows.join(kept, (F.col("digest") == F.col("of")) & large, "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~own, F.col("kept")).alias("refers_to")))


def _record(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record as a gzip member."""
    revisit = refers_to is not None
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Target-URI: {uri}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if revisit:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}",
                 f"WARC-Profile: {REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response",
             f"Content-Length: {len(block)}"]
    raw = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(raw) + packer.flush()


def _record_id(page_id) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def write_archives(rows: DataFrame) -> DataFrame:
    """Write the rows of ``with_revisits`` as archives: (path, bytes) of each.

    Each task writes one new file. A repeated attempt writes another, and only
    the files listed here count.
    """
    root = work_dir(rows.sparkSession, "warc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = fs.FileSystem.from_uri(root)
        store.create_dir(folder, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{folder}/{name}", compression=None) as out:
            for batch in batches:
                for row in zip(*(batch[c] for c in rows_columns)):
                    size += out.write(_record(*(v.as_py() for v in row))) or 0
            size = out.tell()
        yield pa.RecordBatch.from_pydict({"path": [f"{root}/{name}"], "bytes": [size]})

    rows_columns = ["page_id", "url", "payload", "digest", "refers_to"]
    return stored(rows.select(rows_columns).mapInArrow(run, "path string, bytes long"),
                  "warc_files")


def _parse(raw: bytes) -> dict:
    """The columns of ``RECORD_SCHEMA`` from one decoded record."""
    def fields(lines: bytes) -> dict[str, str]:
        pairs = (x.partition(":") for x in lines.decode("utf-8", "replace").split("\r\n")[1:])
        return {k.strip().lower(): v.strip() for k, _, v in pairs}

    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    revisit = warc["warc-type"] == "revisit"
    return {"record_id": warc["warc-record-id"], "record_type": warc["warc-type"],
            "target_uri": warc.get("warc-target-uri"), "refers_to": warc.get("warc-refers-to"),
            "payload_digest": warc["warc-payload-digest"].rpartition(":")[2] if revisit
            else hashlib.sha1(payload).hexdigest(),
            "payload_bytes": int(fields(http).get("content-length", 0)) if revisit
            else len(payload),
            "payload": None if revisit else payload}


class _Window:
    """A file read forward in pieces, addressed by absolute position."""

    def __init__(self, file, at: int):
        self.file, self.base, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        piece = self.file.read(READ_BYTES)
        self.data += piece
        return bool(piece)

    def drop_until(self, at: int) -> None:
        self.data = self.data[at - self.base:]
        self.base = at


def records_in(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded records whose gzip member starts in [start, end)."""
    window = _Window(file, start)
    at, synced = start, False
    while at < end:
        if not synced:
            while (hit := window.data.find(MAGIC, at - window.base)) < 0:
                at = max(at, window.base + len(window.data) - len(MAGIC) + 1)
                window.drop_until(at)
                if at >= end or not window.more():
                    return
            at = window.base + hit
            if at >= end:
                return
        window.drop_until(at)
        record, size = _member(window)
        if record is None:
            if synced and not window.data:
                return
            at, synced = at + 1, False  # not a member: go on looking behind it
            continue
        yield record
        at, synced = at + size, True


def _member(window: _Window) -> tuple[bytes | None, int]:
    """Decode the member at the window's start: (record, packed bytes)."""
    unpack, out, used = zlib.decompressobj(31), [], 0
    begin = b""
    while not unpack.eof:
        if used == len(window.data) and not window.more():
            return None, 0
        piece = window.data[used:used + READ_BYTES]
        try:
            out.append(unpack.decompress(piece))
        except zlib.error:
            return None, 0
        used += len(piece)
        if len(begin) < 5:
            begin = b"".join(out)[:5]
            if not b"WARC/".startswith(begin):
                return None, 0
    return (b"".join(out), used - len(unpack.unused_data)) if begin == b"WARC/" else (None, 0)


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """All records of the archives in ``files`` (path, bytes).

    Archives are cut into ranges of ``split_bytes``, one row and so at most one
    task each. Payloads are whole; a revisit has a null payload and the length
    and digest that its headers tell.
    """
    spark = files.sparkSession
    splits = files.where("bytes > 0").select("path", F.explode(F.expr(
        f"sequence(0L, bytes - 1, {int(split_bytes)}L)")).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch[c].to_pylist() for c in ("path", "start"))):
                store, name = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(name) as file:
                    for raw in records_in(file, start, start + split_bytes):
                        rows.append(_parse(raw))
                        held += len(raw)
                        if held >= 16 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else
                         pa.binary() if c == "payload" else pa.string())
                        for c in re.findall(r"(\w+) \w+", RECORD_SCHEMA)])
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    return splits.repartition(tasks, "path", "start").mapInArrow(run, RECORD_SCHEMA)


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    files = write_archives(with_revisits(table(spark, sf_dir, "pages")))

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return read_archives(files).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", page("refers_to").alias("refers_to"))
