"""Round trip of archives, read in ranges of any size."""

import gzip
import hashlib
import io

import pytest

from hedonic.llm.jobs import archived_pages
from hedonic.llm.warc import _record, list_archives, read_archives, records_in, with_revisits, write_archives


class Row:
    record_id, uri, refers_to, payload_digest = "urn:page:1", "http://a.example/\r\nX: y", None, "00"

    def __init__(self, payload):
        self.payload = payload


def test_ranges_own_each_record_once():
    payloads = [b"", b"x" * 200_000, bytes(range(256)) * 40, b"\x1f\x8b\x08" * 50, "é".encode() * 9] * 3
    data = b"".join(_record(Row(p), "2020-01-01T00:00:00Z") for p in payloads) + gzip.compress(b"no record")
    for width in (1, 7, 100, 5_000, len(data)):
        found = [c for start in range(0, len(data), width)
                 for c in records_in(io.BytesIO(data), len(data), start, min(start + width, len(data)))]
        assert [c.partition(b"\r\n\r\n")[2].partition(b"\r\n\r\n")[2][:-4] for c in found] == payloads
    with pytest.raises(ValueError):
        list(records_in(io.BytesIO(data[:120]), 120, 0, 120))


def test_round_trip_with_revisits(spark, tmp_path):
    long = "<p>" + "text é " * 300
    rows = [(1, "http://a", long, "z"), (2, None, long, "z"), (3, "http://b\nc", long, "z"), (4, "http://d", None, "z"),
            (5, "http://e", "", "z"), (6, "http://f", "short", "z"), (7, "http://g", "short", "z"), (None, "http://h", long, "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(2)
    records = with_revisits(pages).selectExpr("concat('urn:page:', page_id) record_id", "url uri", "payload", "payload_digest",
                                              "concat('urn:page:', refers_to) refers_to")
    files = write_archives(records, str(tmp_path / "out"))
    assert files.agg({"bytes": "sum"}).first()[0] > 0
    back = {r.record_id: r for r in read_archives(list_archives(spark, str(tmp_path / "out")), range_bytes=300).collect()}
    assert len(back) == 8
    for page, _, html, _ in rows:
        record = back[f"urn:page:{page}" if page else "None"]
        assert record.refers_to == ("urn:page:3" if page in (1, 2) else None)
        assert record.record_type == ("revisit" if page in (1, 2) else "response")
        assert bytes(record.payload).decode() == ("" if page in (1, 2) else html or "")
    assert with_revisits(pages.limit(0)).count() == 0


def test_archived_pages_of_a_table_with_a_large_group_of_copies(spark, tmp_path):
    # Pages made up for this test; the copies are half of all rows.
    rows = [(i, "http://a", "copy é " * 200) for i in range(60)] + [(100 + i, None, f"page {i} " * (i * 4)) for i in range(60)] + [(900, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r for r in archived_pages(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        record = found[page]
        assert (record.payload_bytes, record.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", 59) if page < 59 else ("response", None))


def test_columns_with_clashing_names_are_kept(spark):
    pages = spark.createDataFrame([(1, "x" * 1000, 7, 8, "a"), (2, "x" * 1000, 7, 8, "b")], "page_id long, html string, _id int, id int, digest string")
    found = {r.page_id: r for r in with_revisits(pages).collect()}
    assert (found[1].refers_to, found[1]._id, found[1].id, found[1].digest) == (2, 7, 8, "a")
    assert found[2].refers_to is None
