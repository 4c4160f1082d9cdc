"""Web archives as an exact round trip, and damaged ones."""

from __future__ import annotations

import gzip
import hashlib
import io

from lanewise.llm.warc import Archive, page_record, read_archives, write_archives

LONG = "<p>é" + "long page " * 120


def test_pages_come_back_and_equal_long_ones_are_stored_once(spark, tmp_path):
    pages = [(1, "http://a.example/", LONG), (2, None, LONG), (3, "http://c.example/a b\r\nX: y", LONG), (4, "u", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", "x\r\n\r\ny\r\n\r\n" + LONG), (9, "u", "WARC/1.1\r\n\r\n" * 300)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    archives = write_archives(frame, str(tmp_path / "archives"), most_bytes=600)
    rows = {int(r.record_id.rpartition(":")[2]): r for r in read_archives(archives).collect() if r.record_type != "warcinfo"}
    assert sum(r.n_records for r in archives.collect()) == len(rows) == len(pages)
    for key, _, html in pages:
        data, row = (html or "").encode(), rows[key]
        assert (row.payload_bytes, row.payload_digest, row.intact) == (len(data), hashlib.sha1(data).hexdigest(), True)
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:3") if key in (1, 2) else ("response", None))
        assert row.payload == (None if key in (1, 2) else data)
    assert rows[3].target_uri == "http://c.example/a%20b%0D%0AX:%20y" and rows[2].target_uri is None
    assert all(gzip.open(r.path).read().startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for r in archives.collect())


def test_small_steps_and_damage():
    page = {"id": 1, "url": "u", "html": "some text", "refers_to": None}
    data = page_record(page, "2024-01-01T00:00:00Z")
    assert [r["intact"] for r in Archive(io.BytesIO(data * 3), step=7)] == [True] * 3
    assert [r["intact"] for r in Archive(io.BytesIO(data + data[:-30]))] == [True, False]
    changed = gzip.compress(gzip.decompress(data).replace(b"some text", b"same text"))
    assert [r["intact"] for r in Archive(io.BytesIO(changed + data))] == [False, True]


def test_a_damaged_byte_costs_one_record():
    pages = [page_record({"id": i, "url": "u", "html": f"text {i}", "refers_to": None}, "2024-01-01T00:00:00Z") for i in range(3)]
    whole = b"".join(pages)
    for at in range(len(pages[0]), len(pages[0]) + len(pages[1])):
        damaged = bytearray(whole)
        damaged[at] ^= 0x55
        for step in (50, 1 << 18):
            intact = [r["record_id"] for r in Archive(io.BytesIO(bytes(damaged)), step) if r["intact"]]
            # A gzip header also has bytes that don't matter.
            assert intact in (["urn:page:0", "urn:page:2"], ["urn:page:0", "urn:page:1", "urn:page:2"]), at


def test_pages_that_share_an_id_keep_their_contents(spark):
    other = LONG.replace("long", "other")
    pages = [(7, "a", LONG), (7, "b", other), (7, "a", LONG), (3, "c", LONG), (None, "d", other), (7, None, None)]
    rows = read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).where("record_type <> 'warcinfo'").collect()
    found = sorted((r.target_uri or "", r.record_type, r.refers_to or "", r.payload_digest) for r in rows)
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    assert found == sorted((url or "", "revisit" if url == "c" else "response", "urn:page:7" if url == "c" else "", digest(html)) for _, url, html in pages)


def test_no_pages(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
