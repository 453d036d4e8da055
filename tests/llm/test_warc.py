from hashlib import sha1

import pytest
import zstandard

from marketlens.llm import warc
from tests.llm.tables import write

LONG = "<p>shared payload é</p>" * 80


@pytest.mark.parametrize("rows", [
    [(1, "http://a/", LONG), (7, None, LONG), (3, "http://b/\r\nx y", LONG), (4, "u", "short"), (5, "u", "short"),
     (6, "u", None), (8, "u", ""), (9, "u", LONG + "x"), (9, "u", LONG + "x"), (10, "u", "\r\n\r\nWARC/1.1\r\n" * 90_000)]
    + [(100 + i, f"http://c/{i}", f"<html><body>page {i} of many {i * i}</body></html>" * 5) for i in range(300)],
    [(1, "u", "only one")], []])
def test_round_trip(spark, tmp_path, rows):
    found = sorted(warc.archived_pages(spark, write(spark, tmp_path, pages=rows)).collect(), key=lambda r: r.page_id)
    largest = {}
    for page, _, html in rows:
        if len((html or "").encode()) >= 1000:
            largest[html] = max(page, largest.get(html, page))
    assert len(found) == len(rows)
    for record, (page, _, html) in zip(found, sorted(rows, key=lambda r: r[0])):
        payload, original = (html or "").encode(), largest.get(html, page)
        assert (record.page_id, record.payload_bytes, record.payload_digest) == (page, len(payload), sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == (("response", None) if page == original else ("revisit", original))


def test_archives_are_plain_zstandard_with_an_embedded_dictionary(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://d/", f"<html>{i}</html>" * 9) for i in range(50)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"))
    archive = next((tmp_path / "archives").glob("part-*")).read_bytes()
    size = int.from_bytes(archive[4:8], "little")
    shared = zstandard.ZstdCompressionDict(archive[8:8 + size])
    first = zstandard.ZstdDecompressor(dict_data=shared).decompressobj().decompress(archive[8 + size:])
    assert first.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and first.endswith(b"</html>\r\n\r\n")
    texts = {r.page_id: bytes(r.payload).decode() for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()}
    assert texts == {i: f"<html>{i}</html>" * 9 for i in range(50)}


def test_archives_are_closed_by_their_size(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://e/", f"<html>{i}</html>") for i in range(25)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), str(tmp_path / "archives"), archive_bytes=400)
    archives = [p.read_bytes() for p in (tmp_path / "archives").glob("part-*") if p.stat().st_size]
    records = [a[8 + int.from_bytes(a[4:8], "little"):] for a in archives]
    assert len(archives) > 2 and all(len(r) < 400 + 250 for r in records)
    assert sum(len(list(warc.records_of(a))) for a in archives) == 25
    assert {r.page_id for r in warc.read_archives(spark, str(tmp_path / "archives")).collect()} == set(range(25))
