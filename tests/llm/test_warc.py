"""Web archives: what is written comes back, in few reads, and each payload is stored once."""

import hashlib
import zlib

import pytest
from compare import data_dir, diff
from pyspark.sql import functions as F

from geoforge.llm import reference_sql
from geoforge.llm.queries import archived_pages
from geoforge.llm.warc import _runs, index_archives, read_records, write_archives

SCHEMA = "page_id bigint, url string, html string, path string, offset int"
LONG, OTHER = "ä" * 600, "x" * 999
# Made-up pages: shared long payloads (one with blank lines in it), short ones, missing values, and odd URLs.
PAGES = [
    (1, "http://a.example/1", LONG), (2, "http://a.example/2", LONG), (3, "http://a.example/3", LONG), (4, "u", OTHER), (5, "u", OTHER), (6, None, None),
    (7, "", ""), (8, "http://b.example/a b\r\nWARC-Type: metadata", "\r\n\r\nWARC/1.1\r\n\r\n" * 90), (9, "http://ü.example/", "\r\n\r\nWARC/1.1\r\n\r\n" * 90),
    (None, "http://a.example/none", LONG), (None, None, "short"), (3, "http://a.example/3", LONG), (10, "big", "0123456789" * 400_000),
]


def pages(spark):
    return spark.createDataFrame([(*p, "x", 1) for p in PAGES], SCHEMA)


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_round_trip(spark, scratch):
    archives = write_archives(pages(spark).repartition(3), f"file:{scratch}", archive_bytes=900)
    assert archives.agg(F.sum("records")).first()[0] == len(PAGES) and archives.count() > 3
    index = index_archives(archives)
    found = read_records(index.where("record_type != 'warcinfo'")).collect()
    html = {str(i): t for i, _, t in PAGES if i is not None}
    assert sorted((r.id or "", r.payload_bytes, r.payload_digest) for r in found) == sorted((str(i or ""), len((t or "").encode()), sha1(t)) for i, _, t in PAGES)
    assert sorted((r.id or "", r.refers_to) for r in found if r.record_type == "revisit") == [("", "3"), ("1", "3"), ("2", "3"), ("8", "9")]
    for r in found:
        assert (r.payload is None) == (r.record_type == "revisit")
        if r.payload is not None and r.id:
            assert bytes(r.payload).decode() == (html[r.id] or "")
    assert {r.id: r.url for r in found if r.id in ("6", "8", "9")} == {"6": None, "8": "http://b.example/a%20b%0D%0AWARC-Type:%20metadata", "9": "http://ü.example/"}


def test_selected_records_are_read_by_their_range(spark, scratch):
    index = index_archives(write_archives(pages(spark).coalesce(1), scratch))
    one = index.where("id = '4'").first()
    with open(one.path, "rb") as f:
        f.seek(one.offset)
        member = zlib.decompress(f.read(one.length), wbits=31)
    assert member.startswith(b"WARC/1.1\r\n") and member.endswith(OTHER.encode() + b"\r\n\r\n")
    assert [bytes(r.payload).decode() for r in read_records(index.where("id = '4'")).collect()] == [OTHER]
    assert one.payload_digest == sha1(OTHER)


def test_near_ranges_are_read_together():
    ranges = [("a", 0, 10), ("a", 10, 5), ("a", 20, 5), ("a", 100, 5), ("b", 105, 5), ("b", 110, 500), ("b", 610, 1)]
    reads = list(_runs(iter(ranges), gap=10, run=100))
    assert reads == [("a", [(0, 10), (10, 5), (20, 5)]), ("a", [(100, 5)]), ("b", [(105, 5)]), ("b", [(110, 500)]), ("b", [(610, 1)])]


def test_cut_off_archive_is_reported(spark, scratch):
    path = write_archives(pages(spark).coalesce(1), scratch).first().path
    whole = open(path, "rb").read()
    with open(f"{scratch}/part.warc.gz", "wb") as f:
        f.write(whole[:-5])
    with pytest.raises(Exception, match="archive ends within the record"):
        index_archives(spark.createDataFrame([(f"{scratch}/part.warc.gz",)], "path string")).count()


def test_no_pages(spark, scratch):
    index = index_archives(write_archives(spark.createDataFrame([], SCHEMA), scratch))
    assert index.count() == 0 and read_records(index).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_whole_table(spark, scale):
    assert diff(archived_pages(spark, data_dir(scale)), reference_sql.ARCHIVED_PAGES, data_dir(scale)) == []
