"""WARC archives of pages, with duplicates as revisits and a two-level index.

Archives are ordinary ``.warc.gz`` files: each record is a gzip member of its
own, so it can be read by offset and length.  The index sorts captures by
reversed host, keeps them in compressed blocks, and knows the first and last
key of each block.  A lookup searches these keys, opens the blocks that can
hold a key, searches those, and then reads only the records it found.

Tasks write and read archives themselves, through Arrow's file systems: the
folder has to be a mounted, HDFS, S3, Google or Azure path.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import itertools
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm.scratch import stored
from costlens.session import file_system

FILE_BYTES = 1 << 30       # an archive that has grown this long is followed by a new one
TASK_BYTES = 16 << 20      # compressed records that one task reads
_READ_BYTES = 8 << 20      # neighbouring records are read together up to this size
LISTED = "url string, file string, offset long, length long"
CAPTURE = "url_key string, url string, type string, page_id long, refers_to long, payload_bytes long, payload_digest string"
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


def _arrow_schema(columns: str) -> pa.Schema:
    return pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def store(path: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a Spark path, and the path in it."""
    parts = urlsplit(path)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), parts.path
    return fs.FileSystem.from_uri(parts._replace(scheme={"s3a": "s3", "s3n": "s3"}.get(parts.scheme, parts.scheme)).geturl())


def target_uri(url: str | None) -> str:
    """The URL as a record states it."""
    return "".join(c for c in url or "about:blank" if c not in "\r\n")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(kind: str, page: int | None, refers_to: int | None, url: str | None, html: bytes, digest: str, date: str) -> bytes:
    """One WARC record; a revisit leaves the payload to the record it names."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = head + (html if kind == "response" else b"")
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": name(page), "WARC-Date": date, "WARC-Target-URI": target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if kind == "revisit":
        fields |= {"WARC-Refers-To": name(refers_to),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _digests(html: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in html:
        yield pa.array([sha1_base32((h or "").encode()) for h in batch.to_pylist()], pa.string())


def write_warc(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html",
               min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files in the new folder ``path``.

    Returns where each record lies: ``url``, ``file``, ``offset``, ``length``.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    largest key is the response and the others revisit it; repeated rows of
    that page are responses too.  A null page is an empty payload; without any
    key in a group all its pages are responses.

    Every attempt of a task writes files of its own.  Those of attempts that
    failed are in no listing, and are deleted at the end.
    """
    rows = pages.select(F.col(key).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.arrow_udf(_digests, "string")(F.col(html)).alias("digest"))
    size = F.coalesce(F.octet_length("html"), F.lit(0))
    shared = rows.filter(size >= min_bytes).groupBy(F.col("digest").alias("shared")).agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    rows = rows.join(stored(shared, "shared-payloads"), F.col("digest") == F.col("shared"), "left")

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, folder = store(path)
        where.create_dir(folder, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                listed = []
                for page, target, text, digest, holder in zip(*[c.to_pylist() for c in batch.columns]):
                    if out is None or at >= file_bytes:
                        if out:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = where.open_output_stream(f"{folder}/{name}", compression=None)
                    kind = "response" if holder is None or page == holder else "revisit"
                    data = zlib.compress(record(kind, page, holder, target, (text or "").encode(), digest, date), 6, 31)
                    out.write(data)
                    listed.append({"url": target_uri(target), "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield pa.RecordBatch.from_pylist(listed, _arrow_schema(LISTED))
        finally:
            if out:
                out.close()

    listing = stored(rows.select("page_id", "url", "html", "digest", "holder").mapInArrow(archive, LISTED), "warc-listing")
    _delete_unlisted(listing, path)
    return listing.withColumn("file", F.concat(F.lit(f"{path.rstrip('/')}/"), "file"))


def _delete_unlisted(listing: DataFrame, path: str) -> None:
    files, jpath = file_system(listing.sparkSession, path)
    named = {r.file for r in listing.select("file").distinct().collect()}
    for found in files.listStatus(jpath) if files.exists(jpath) else []:
        if found.getPath().getName().endswith(".warc.gz") and found.getPath().getName() not in named:
            files.delete(found.getPath(), False)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _page(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def read_records(entries: DataFrame, payloads: bool = False) -> DataFrame:
    """The records at ``file``, ``offset`` and ``length``, by range reads in tasks.

    Returns ``url_key`` as given and what each record says; with ``payloads``
    also the ``payload`` (null for a revisit).  Length and digest of a response
    are those of the payload read; a revisit states the ones it was written with.
    """
    schema = CAPTURE + (", payload binary" if payloads else "")

    def capture(url: str, data: bytes) -> dict:
        fields, payload = parse_record(data)
        whole = fields["WARC-Type"] == "response"
        stated = data.partition(b"\r\n\r\n")[2].partition(b"\r\n\r\n")[0].rpartition(b"Content-Length: ")[2]
        return {"url_key": url, "url": fields["WARC-Target-URI"], "type": fields["WARC-Type"], "page_id": _page(fields["WARC-Record-ID"]),
                "refers_to": _page(fields.get("WARC-Refers-To")), "payload_bytes": len(payload) if whole else int(stated),
                "payload_digest": sha1_base32(payload) if whole else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                "payload": payload if payloads and whole else None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*[c.to_pylist() for c in batch.columns]))
            for name, in_file in itertools.groupby(rows, key=lambda r: r[1]):
                where, path = store(name)
                with where.open_input_file(path) as file:
                    for run in _runs(in_file):
                        start = run[0][2]
                        data = file.read_at(run[-1][2] + run[-1][3] - start, start)
                        found = [capture(url, zlib.decompress(data[at - start:at - start + n], 31)) for url, _, at, n in run]
                        yield pa.RecordBatch.from_pylist(found, _arrow_schema(schema))

    # An entry is far smaller than its record, so the records decide on the number of tasks.
    entries = stored(entries.select("url_key", "file", "offset", "length"), "warc-entries")
    tasks = (entries.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    stretch = F.floor(F.col("offset") / TASK_BYTES)
    return entries.repartition(tasks, "file", stretch).sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def _runs(entries: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Entries that follow each other in their file, a few megabytes at a time."""
    run: list[tuple] = []
    for entry in entries:
        if run and (entry[2] != run[-1][2] + run[-1][3] or entry[2] + entry[3] - run[0][2] > _READ_BYTES):
            yield run
            run = []
        run.append(entry)
    if run:
        yield run


def url_key(url: str) -> str:
    """Sort key of a URL: host reversed, then path and query; ``www.`` and the scheme don't count."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


_NO_BREAKS = str.maketrans("", "", "\t\n")


def _keys(urls: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in urls:
        yield pa.array([url_key(target_uri(u)).translate(_NO_BREAKS) for u in batch.to_pylist()], pa.string())


def _blocks(lines_per_block: int):
    """Cut sorted captures into compressed blocks, each a line of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def block(rows: list[tuple]) -> dict:
            text = "\n".join("\t".join(map(str, r)) for r in rows)
            return {"first_key": rows[0][0], "last_key": rows[-1][0], "block": zlib.compress(text.encode())}

        schema = pa.schema([("first_key", pa.string()), ("last_key", pa.string()), ("block", pa.binary())])
        for batch in batches:
            waiting += zip(*[c.to_pylist() for c in batch.columns])
            while len(waiting) >= lines_per_block:
                yield pa.RecordBatch.from_pylist([block(waiting[:lines_per_block])], schema)
                del waiting[:lines_per_block]
        if waiting:
            yield pa.RecordBatch.from_pylist([block(waiting)], schema)
    return run


def url_keys(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with the sort key of a URL as ``url_key``."""
    return urls.withColumn("url_key", F.arrow_udf(_keys, "string")(url))


def write_index(listing: DataFrame, path: str, lines_per_block: int = 3000) -> None:
    """Sort records by URL key into compressed blocks and write them to ``path``.

    A row holds a block, its first and last key, and the ``part`` of the sorted
    keys it belongs to.  A key with very many captures fills many blocks and parts.
    """
    order = ["url_key", "file", "offset"]
    keyed = url_keys(listing).select(*order, "length")
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _blocks(lines_per_block), "first_key string, last_key string, block binary").withColumn(
        "part", F.spark_partition_id()).write.parquet(path)


def _search(part: tuple, asked: pa.Table, blocks: pa.Table) -> pa.Table:
    """Entries of the asked keys in one part: search the blocks' keys, then the blocks."""
    directory = sorted(zip(*[blocks[c].to_pylist() for c in ("first_key", "last_key", "block")]), key=lambda b: b[:2])
    lasts, found, opened = [b[1] for b in directory], [], (-1, [])
    for key in sorted(asked["url_key"].to_pylist()):
        at = bisect.bisect_left(lasts, key)
        while at < len(directory) and directory[at][0] <= key:
            if opened[0] != at:
                opened = at, [line.split("\t") for line in zlib.decompress(directory[at][2]).decode().split("\n")]
            lines = opened[1]
            upto = start = bisect.bisect_left(lines, [key])
            while upto < len(lines) and lines[upto][0] == key:
                upto += 1
            found += [{"url_key": k, "file": f, "offset": int(o), "length": int(n)} for k, f, o, n in lines[start:upto]]
            at += 1
    return pa.Table.from_pylist(found, _arrow_schema("url_key string, file string, offset long, length long"))


def find_entries(spark: SparkSession, index: str, urls: DataFrame, url: str = "url") -> DataFrame:
    """``url_key``, ``file``, ``offset`` and ``length`` of every record of the given URLs.

    Each distinct key goes to the parts of the index that can hold it; only
    one row per part, its first and last key, is known to all tasks.
    """
    blocks = spark.read.parquet(index)
    spans = sorted(tuple(r) for r in blocks.groupBy("part").agg(F.min("first_key").alias("low"), F.max("last_key").alias("high")).select(
        "low", "high", "part").collect())
    highs = [high for _, high, _ in spans]

    def parts(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in keys:
            yield pa.array([[part for low, _, part in itertools.takewhile(lambda s: s[0] <= key, itertools.islice(spans, bisect.bisect_left(highs, key), None))]
                            for key in batch.to_pylist()], pa.list_(pa.int32()))

    asked = url_keys(urls.select(url), url).select("url_key").distinct()
    asked = asked.select("url_key", F.explode(F.arrow_udf(parts, "array<int>")("url_key")).alias("in_part"))
    return asked.groupBy("in_part").cogroup(blocks.groupBy("part")).applyInArrow(_search, "url_key string, file string, offset long, length long")
