import base64
import gzip
import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from costlens.llm.scratch import scratch_path
from costlens.llm.warc import _delete_unlisted, find_entries, read_records, url_key, write_index, write_warc

# Made-up pages, two of which hold text that looks like an archive.
PAGES = [
    (1, "http://www.a.example/x?q=1", "<p>one</p>"), (2, "https://a.example/x?q=1", "<p>one</p>"), (9, "http://b.a.example/", "<p>one</p>"),
    (3, None, None), (4, "http://c.example/\r\nX: y", ""), (None, "http://[bad", "é\U0001f600"), (5, "http://d.example/%09\tz", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
    (5, "http://d.example/", "same row twice"), (5, "http://d.example/", "same row twice"), (6, "http://e.example", "\x00\n" * 9),
    (7, "http://big.example/", "0123456789abcdef" * 1_200_000),
]


URLS = "url string"


def archive(spark, rows, **options):
    """The archive's folder and its listing."""
    path = scratch_path(spark, "test-warc")
    return path, write_warc(spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("x")), path, **options)


def look_up(spark, listing, *urls, lines_per_block=2):
    index = scratch_path(spark, "test-index")
    write_index(listing, index, lines_per_block)
    return read_records(find_entries(spark, index, spark.createDataFrame([(u,) for u in urls], URLS)), payloads=True).collect()


def test_all_records_are_found_through_the_index_and_read_back(spark):
    path, listing = archive(spark, PAGES, file_bytes=100)
    got = sorted(((r.page_id or 0, r.payload_bytes, r.payload_digest, r.type, r.refers_to)
                  for r in look_up(spark, listing, *[url for _, url, _ in PAGES * 2])), key=str)
    expected = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        holder = max((p or 0 for p, _, h in PAGES if (h or "") == (html or "")))
        revisit = (page or 0) != holder
        expected.append((page or 0, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if revisit else "response", holder if revisit else None))
    assert got == sorted(expected, key=str)


def test_archives_are_plain_gzip_with_one_member_a_record(spark):
    path, listing = archive(spark, PAGES)
    folder = path.removeprefix("file:")
    plain = b"".join(gzip.open(os.path.join(folder, f)).read() for f in os.listdir(folder))
    assert plain.count(b"WARC-Type: ") == len(PAGES)
    for r in listing.collect():  # a record of 19 MB among them
        with open(r.file.removeprefix("file:"), "rb") as file:
            file.seek(r.offset)
            unpack = zlib.decompressobj(31)
            data = unpack.decompress(file.read(r.length))
        assert unpack.eof and not unpack.unused_data and data.startswith(b"WARC/1.1") and data.endswith(b"\r\n\r\n")


def test_only_the_urls_asked_for_are_read(spark):
    _, listing = archive(spark, PAGES)
    payloads = lambda *urls: sorted(r.payload or b"" for r in look_up(spark, listing, *urls))
    assert payloads("http://a.example/x?q=1") == [b"", b""]  # two revisits
    assert payloads("http://d.example/", "http://nowhere.example/", "http://d.example/") == [b"same row twice"] * 2
    assert [len(p) for p in payloads("http://big.example/")] == [19_200_000]
    assert payloads("http://nowhere.example/", "") == payloads("about:blank")


@pytest.mark.parametrize("lines_per_block", [7, 3000])
def test_a_url_with_most_of_the_captures(spark, lines_per_block):
    rows = [(i, "http://hot.example/" if i % 3 else f"http://p{i}.example/", f"page {i}") for i in range(900)]
    _, listing = archive(spark, rows, file_bytes=5000)
    got = look_up(spark, listing.repartition(5), "http://hot.example/", "http://p30.example/", lines_per_block=lines_per_block)
    assert sorted(r.page_id for r in got) == sorted([30] + [i for i in range(900) if i % 3])


def test_files_of_failed_attempts_are_deleted(spark):
    path, listing = archive(spark, PAGES[:3])
    folder = path.removeprefix("file:")
    open(os.path.join(folder, "left-behind.warc.gz"), "w").close()
    _delete_unlisted(listing.withColumn("file", F.substring_index("file", "/", -1)), path)
    assert sorted(os.listdir(folder)) == sorted({os.path.basename(r.file) for r in listing.collect()})


def test_url_keys_sort_hosts_together():
    assert url_key("https://www.news.example.com/a?b") == "com,example,news)/a?b"


def test_no_pages(spark):
    assert look_up(spark, archive(spark, [])[1], "http://a.example/") == []
