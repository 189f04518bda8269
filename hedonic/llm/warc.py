"""Write texts as WARC archives and read such archives in parallel, also within one file.

Every record is a gzip member of its own.  The reader cuts files into byte ranges: a task looks for the gzip magic bytes
from the start of its range, accepts a member if a WARC header decodes from it, and returns the records that start
inside the range, following one member to the next.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
import zlib

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shuffle_partitions
from .graph import saved
from .skew import join_groups

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes after which a task starts another file, and payload bytes that it passes on at once.
FILE_BYTES, HELD_BYTES = 1 << 30, 1 << 24
CHUNK = 1 << 16

RECORDS = "record_id string, record_type string, uri string, refers_to string, payload_digest string, payload binary"


def _record(row, date: str) -> bytes:
    """One gzip member; a revisit has only the HTTP header."""
    revisit = row.refers_to is not None
    payload = b"" if revisit else row.payload or b""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    uri = (row.uri or "").replace("\r", "%0D").replace("\n", "%0A")
    header = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": date,
              "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{row.payload_digest}"}
    if revisit:
        header |= {"WARC-Refers-To": f"<{row.refers_to}>", "WARC-Profile": PROFILE}
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode("utf-8", "replace") + b"\r\n" + http + payload + b"\r\n\r\n", 4, mtime=0)


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``records`` (record_id, uri, refers_to, payload_digest, payload) below ``folder``.

    Rows with ``refers_to`` become revisit records, others responses; a null payload is an empty one.  Returns the files as (path, bytes).  Each attempt
    of a task writes files of its own, so only those returned count; evaluate the result once, for example by storing it.
    ``folder`` must be a URI or path that all executors reach.
    """
    def write(batches):
        files, root = FileSystem.from_uri(folder)
        files.create_dir(root)
        name, out, size = None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(posixpath.join(root, name), compression=None)
                member = _record(row, date)
                out.write(member)
                size += len(member)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [posixpath.join(folder, name)], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [posixpath.join(folder, name)], "bytes": [size]})

    columns = records.select("record_id", "uri", "refers_to", "payload_digest", F.col("payload").cast("binary").alias("payload"))
    return columns.mapInPandas(write, "path string, bytes long")


def _member(source, at: int, size: int) -> tuple[bytes, int] | None:
    """The content of the member that starts at ``at`` and where it ends, or None if no WARC record starts there."""
    unpack, parts, position = zlib.decompressobj(31), [], at
    while not unpack.eof:
        source.seek(position)
        data = source.read(min(CHUNK, size - position))
        position += len(data)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            if parts and parts[0].startswith(VERSION):
                raise ValueError(f"damaged record at byte {at}")
            return None
        if len(parts[0]) >= len(VERSION) and not parts[0].startswith(VERSION):
            return None
        if not data:
            if parts[0].startswith(VERSION):
                raise ValueError(f"record at byte {at} is cut off")
            return None
    content = b"".join(parts)
    return (content, position - len(unpack.unused_data)) if content.startswith(VERSION) else None


def records_in(source, size: int, start: int, end: int):
    """Yield the content of every record whose member starts in bytes ``start`` to ``end`` of a file."""
    at = start
    while at < end:
        if (found := _member(source, at, size)) is not None:
            yield found[0]
            at = found[1]
            continue
        at += 1
        while at < end:  # to the next magic bytes, of which some may lie beyond the end
            source.seek(at)
            data = source.read(min(CHUNK, end - at) + len(MAGIC) - 1)
            place = data.find(MAGIC)
            if place >= 0:
                at += place
                break
            at += min(CHUNK, end - at)


def _parsed(content: bytes) -> tuple:
    head, _, block = content.partition(b"\r\n\r\n")
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    header = {name.strip().lower(): value.strip() for name, _, value in pairs}
    block = block[:int(header.get("content-length", len(block)))]
    if header.get("content-type", "").startswith("application/http"):
        block = block.partition(b"\r\n\r\n")[2]
    refers = header.get("warc-refers-to")
    return (header.get("warc-record-id", "").strip("<>"), header.get("warc-type"), header.get("warc-target-uri"),
            refers and refers.strip("<>"), header.get("warc-payload-digest", "").partition(":")[2] or None, block)


def read_archives(files: DataFrame, range_bytes: int = 1 << 26) -> DataFrame:
    """All records of the archives ``files`` (path, bytes), read in ranges of ``range_bytes``.

    Returns record_id, record_type, uri, refers_to, payload_digest (as in the header, without the algorithm) and payload.
    Records of any type are returned; empty files have none.  A damaged or cut off record raises an error.
    """
    starts = F.expr(f"sequence(0L, bytes - 1, {range_bytes}L)")
    ranges = files.where("bytes > 0").select("path", "bytes", F.explode(starts).alias("start"))

    def read(batches):
        rows, held = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                store, path = FileSystem.from_uri(row.path)
                with store.open_input_file(path) as source:
                    for content in records_in(source, row.bytes, row.start, min(row.start + range_bytes, row.bytes)):
                        rows.append(_parsed(content))
                        held += len(content)
                        if held > HELD_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
        yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in RECORDS.split(", ")]
    return ranges.repartition(shuffle_partitions(files.sparkSession), "path", "start").mapInPandas(read, RECORDS)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The archives below ``folder`` as (path, bytes), for read_archives()."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").option("recursiveFileLookup", "true").load(folder)
    return found.select("path", F.col("length").alias("bytes"))


def with_revisits(pages: DataFrame, id_col: str = "page_id", text_col: str = "html", min_bytes: int = 1000) -> DataFrame:
    """Add payload, payload_digest and refers_to to ``pages``.

    Of pages with equal texts of at least ``min_bytes`` bytes, all but that with the largest id refer to it.  A null text
    is an empty payload; rows without an id refer to nothing.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    long = saved(pages.where(F.octet_length(text) >= min_bytes).select(F.col(id_col).alias("id"), F.sha1(text.cast("binary")).alias("digest")), "page-digests")
    kept = saved(long.groupBy("digest").agg(F.max("id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), "page-copies")
    revisits = saved(join_groups(long, kept, "digest", "copies").where("id <> first_id").select("id", "first_id"), "page-revisits")
    rows = pages.withColumns({"payload": text.cast("binary"), "payload_digest": F.sha1(text.cast("binary"))}).drop("refers_to")
    kept_columns = [rows[c] for c in rows.columns]
    return rows.join(revisits, rows[id_col] == revisits["id"], "left").select(*kept_columns, revisits["first_id"].alias("refers_to"))
