import gzip
import hashlib
import io

from pyspark.sql import functions as F

from kontor.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def test_pages_come_back_from_small_splits(spark):
    long = "<p>é</p>" * 200
    rows = [(i, f"http://a/{i} b\n", f"<h1>{i}</h1>" * i, "x") for i in range(200)]
    rows += [(500, None, long, "x"), (501, "u", long, "x"), (502, "u", long, "x"),
             (503, "u", None, "x"), (504, "u", "", "x"), (505, "u", "a" * 3_000_000, "x"),
             (None, "u", long, "x"), (502, "u", long, "x")]
    files = warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, SCHEMA)))
    for split in (700, 1 << 25):
        found = warc.read_archives(files, split).collect()
        assert len(found) == len(rows)
        by_id = {r.record_id: r for r in found}
        for page_id, _, html, _ in rows:
            r = by_id[f"<urn:page:{'' if page_id is None else page_id}>"]
            data = (html or "").encode()
            assert r.payload_bytes == len(data)
            assert r.payload_digest == hashlib.sha1(data).hexdigest()
            revisit = html == long and page_id != 502
            assert r.record_type == ("revisit" if revisit else "response")
            assert r.refers_to == ("<urn:page:502>" if revisit else None)
            assert r.payload == (None if revisit else data)


def test_archive_of_a_whole_table(spark, odd):
    pages = {r.page_id: (r.html or "").encode()
             for r in spark.read.parquet(f"{odd}/pages.parquet").collect()}
    newest = {}
    for page_id, data in pages.items():
        newest[data] = max(page_id, newest.get(data, page_id))
    rows = warc.page_archive(spark, odd).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        data = pages[r.page_id]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == hashlib.sha1(data).hexdigest()
        revisit = len(data) >= 1000 and newest[data] != r.page_id
        assert r.record_type == ("revisit" if revisit else "response")
        assert r.refers_to == (newest[data] if revisit else None)


def test_magic_inside_a_record_is_no_record():
    # A record that stores the magic and a broken member uncompressed.
    def member(body, level=6):
        head = (b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n" % len(body))
        return gzip.compress(head + body + b"\r\n\r\n", level)

    bodies = [b"one", warc.MAGIC * 50 + gzip.compress(b"not a record"), b"three" * 1000]
    packed = b"".join(member(b, 0) for b in bodies)
    for split in (7, 50, 1000, len(packed)):
        found = [r for at in range(0, len(packed), split)
                 for r in warc.records_in(io.BytesIO(packed), at, at + split)]
        assert [r.partition(b"\r\n\r\n")[2][:-4] for r in found] == bodies


def test_no_pages_give_no_records(spark):
    files = warc.write_archives(warc.with_revisits(spark.createDataFrame([], SCHEMA)))
    assert warc.read_archives(files).where(F.lit(True)).count() == 0
