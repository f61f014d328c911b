"""Archives written and read back, in ranges of any size."""

import gzip
import io
import os
import zlib

from folio.llm.warc import read_archives, records_between, write_archives


def test_round_trip_with_revisits_and_small_ranges(spark, scratch):
    page, noise = "<p>é " * 400, os.urandom(3000).hex()
    rows = [(1, "http://a/é\r\nX: y", page), (2, None, page), (3, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "u", noise), (9, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as digest", "2 as size").repartition(1)
    archives = write_archives(pages, f"{scratch}/warc")
    for split in (100, 1 << 20):
        read = {r.record_id: r for r in read_archives(archives, split).collect()}
        assert len(read) == len(rows)
        for page_id, _, html in rows:
            record, body = read[f"urn:page:{page_id}"], (html or "").encode()
            assert record.payload_bytes == len(body)
            assert (record.record_type, record.refers_to) == (("revisit", "urn:page:9") if page_id in (1, 2) else ("response", None))
            assert bytes(record.payload) == (b"" if page_id in (1, 2) else body)
    assert read_archives(write_archives(pages.limit(0), f"{scratch}/none")).count() == 0


def test_false_magic_and_damaged_members():
    record = lambda body: gzip.compress(b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body))
    # Deliberately damaged: the magic within a stored body, a member that is no record, one cut short.
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    inner = b"WARC/1.1\r\nContent-Length: 13\r\n\r\n" + b"\x1f\x8b\x08" * 4 + b"z" + b"\r\n\r\n"
    stored = packer.compress(inner) + packer.flush()
    data = record(b"one") + stored + gzip.compress(b"not a record") + record(b"two") + record(b"cut")[:-15]
    for size in (1, 7, 64, len(data)):
        found = [r.content for at in range(0, len(data), size) for r in records_between(io.BytesIO(data), at, at + size)]
        assert found == [b"one", b"\x1f\x8b\x08" * 4 + b"z", b"two"]
