"""Web archives: pages written as WARC files, indexed, and read back record by record.

Archives are gzip files with a member per record, as public tools expect, and lie in
a folder that all executors share.  An index is made first: it names each record's
offset, length, URL and payload digest.  Readers select from the index; the byte ranges of the
selected records are sorted, near ones are joined to one read, and nothing else is
read.  A page whose payload is stored already is a short record that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoforge.session import stored

# Smaller payloads are stored each time.
LEAST_SHARED = 1_000
# Compressed bytes after which a new archive begins.
ARCHIVE_BYTES = 1 << 28
# Ranges at most so far apart are read at once, up to so many bytes.
GAP, RUN = 1 << 16, 1 << 20
# Bytes of records that one task reads, about.
TASK_BYTES = 1 << 26
SCAN_CHUNK = 1 << 16
RECORD_ID = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX_SCHEMA = "path string, offset bigint, length bigint, record_type string, id string, url string, payload_digest string, refers_to string"
RECORD_SCHEMA = "id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI such as ``hdfs://...``, ``s3://...``, ``file:/...`` or a plain path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _record(kind: str, record_id: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": now, **fields, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n") + packer.flush()


def _page_record(page: str | None, url: str | None, payload: str, digest: str, refers_to: str | None) -> bytes:
    body = payload.encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    fields = {
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": REVISIT_PROFILE if refers_to is not None else None,
        "WARC-Refers-To": f"<{RECORD_ID}{quote(refers_to, safe='')}>" if refers_to is not None else None,
        "Content-Type": "application/http;msgtype=response",
    }
    name = uuid.uuid4().urn if page is None else RECORD_ID + quote(page, safe="")
    return _record("response" if refers_to is None else "revisit", name, fields, http + body if refers_to is None else http)


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                   least_shared: int = LEAST_SHARED, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per page to new archives in a shared folder; returns their ``path`` and number of ``records``.

    Of pages with equal payloads of ``least_shared`` bytes or more, the one with the largest id holds the
    payload ('response') and the others refer to it ('revisit'); all other pages are responses.
    A null payload is empty.  A null URL is left out.  A page without id gets a random record id; it can refer to
    others.  Repeated rows are records of their own, and responses if their id is the largest.  Other columns are ignored.

    Only archives in the returned table count: a task that was cut off leaves a file that it doesn't name.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = F.octet_length("payload") >= least_shared
    groups = rows.where(shared).groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("pages")).where("pages > 1")
    groups = stored(groups.select(F.col("digest").alias("key"), "refers_to"), "payloads")
    # Payloads that are never shared get keys of their own, so that they don't meet in one task.
    key = F.when(shared, F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "url").cast("string")))
    rows = rows.withColumn("key", key).join(groups, "key", "left")
    refers_to = F.when(~F.col("id").eqNullSafe(F.col("refers_to")), F.col("refers_to").cast("string"))
    rows = rows.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, where = _open_folder(folder)
        store.create_dir(where, recursive=True)
        out, name, records = None, "", 0

        def closed() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for values in zip(*(c for c in batch.columns)):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{where}/{name}", compression=None)
                    out.write(_record("warcinfo", uuid.uuid4().urn, {"WARC-Filename": name, "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                out.write(_page_record(*(v.as_py() for v in values)))
                records += 1
                if out.tell() >= archive_bytes:
                    yield closed()
                    out = None
        if out is not None:
            yield closed()

    return stored(rows.mapInArrow(write, "path string, records bigint"), "archives")


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _page_id(name: str | None) -> str | None:
    name = (name or "").strip("<>")
    return unquote(name[len(RECORD_ID) :]) if name.startswith(RECORD_ID) else None


def _digest(fields: dict[str, str]) -> str | None:
    """The SHA-1 of a record's payload in lower-case hex; archives have it in base 32 or in hex."""
    kind, _, value = fields.get("warc-payload-digest", "").partition(":")
    if kind.lower() != "sha1":
        return None
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def _record_heads(stream) -> Iterator[tuple[int, int, bytes]]:
    """(offset, length, header) of every gzip member; holds no more than a header and a chunk in memory."""
    data, at = b"", 0
    while data := data or stream.read(SCAN_CHUNK):
        member, head, start = zlib.decompressobj(wbits=31), b"", at
        while not member.eof:
            data = data or stream.read(SCAN_CHUNK)
            if not data:
                raise ValueError(f"archive ends within the record at {start}")
            text = member.decompress(data, SCAN_CHUNK)
            rest = member.unused_data if member.eof else member.unconsumed_tail
            at, data = at + len(data) - len(rest), rest
            if b"\r\n\r\n" not in head:
                head += text
        yield start, at - start, head.partition(b"\r\n\r\n")[0]


def index_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives whose ``path`` is given: where it lies, its URL and its payload's digest.

    Every archive is one task's work.  Records that aren't pages have null in ``id``.
    """
    count = max(1, archives.count())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                store, where = _open_folder(path)
                rows: list[tuple] = []
                with store.open_input_stream(where, compression=None) as stream:
                    for offset, length, head in _record_heads(stream):
                        f = _fields(head)
                        rows.append((path, offset, length, f.get("warc-type"), _page_id(f.get("warc-record-id")), f.get("warc-target-uri"), _digest(f), _page_id(f.get("warc-refers-to"))))
                        if len(rows) == 10_000:
                            yield _batch(rows, INDEX_SCHEMA)
                            rows = []
                yield _batch(rows, INDEX_SCHEMA)

    return stored(archives.select("path").repartitionByRange(count, "path").mapInArrow(scan, INDEX_SCHEMA), "index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _read_record(member: bytes) -> tuple:
    """The row of one record; the payload is checked against its digest."""
    head, _, block = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest, size = _digest(fields), int(_fields(http).get("content-length", len(payload)))
    held = fields["warc-type"] == "response"
    if held:
        size, found = len(payload), hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            raise ValueError(f"payload of {fields['warc-record-id']} doesn't match its digest")
        digest = found
    return _page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), fields["warc-type"], _page_id(fields.get("warc-refers-to")), size, digest, payload if held else None


def read_records(selected: DataFrame, gap: int = GAP, run: int = RUN) -> DataFrame:
    """The records that rows of an index name, with their payloads.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also
    for a revisit, whose own ``payload`` is null.  Only responses and revisits can be selected.
    """
    total = selected.agg(F.sum("length")).first()[0] or 0
    placed = selected.select("path", "offset", "length").repartitionByRange(total // TASK_BYTES + 1, "path", "offset").sortWithinPartitions("path", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for path, ranges in _runs(((r["path"], r["offset"], r["length"]) for b in batches for r in b.to_pylist()), gap, run):
            if path != opened:
                if source:
                    source.close()
                store, where = _open_folder(path)
                opened, source = path, store.open_input_file(where)
            first = ranges[0][0]
            data = source.read_at(sum(ranges[-1]) - first, first)
            yield _batch([_read_record(data[at - first : at - first + length]) for at, length in ranges], RECORD_SCHEMA)

    return placed.mapInArrow(read, RECORD_SCHEMA)


def _runs(ranges: Iterator[tuple[str, int, int]], gap: int, run: int) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted (path, offset, length) joined to reads of up to ``run`` bytes, or of one longer record."""
    path, together = "", []
    for where, offset, length in ranges:
        if together and (where != path or offset > sum(together[-1]) + gap or offset + length > together[0][0] + run):
            yield path, together
            together = []
        path = where
        together.append((offset, length))
    if together:
        yield path, together
