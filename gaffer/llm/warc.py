"""Write web pages to WARC archives with an index, and read selected records back.

Every record is a gzip member of its own. Its archive, offset, length, URL and
digest go to an index table as it is written, so a reader plans from the index
alone: it sorts the wanted records by place, merges neighbours into one
byte-range read, and never scans an archive.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaffer.llm.common import chunks, file_system, map_arrow, texts_of

#: Archives are closed once they reach this size.
ARCHIVE_BYTES = 1 << 30
#: Records at most this far apart are read together, up to ``READ_BYTES`` at once.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Bytes of one archive that one task reads.
SPLIT_BYTES = 64 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
INDEX = "archive string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record; a revisit keeps only the HTTP head, whose Content-Length is the payload's."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_UNSAFE.sub(lambda m: f'%{ord(m[0]):02X}', url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {_IDENTICAL}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _page_number(urn: str) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn)
    return int(found[1]) if found else None


def _parse(data: bytes) -> dict[str, object]:
    """Columns of ``RECORD`` from one uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": _page_number(fields.get("WARC-Record-ID", "")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_number(fields.get("WARC-Refers-To", "")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": None if revisit else payload,
    }


def _first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, sha1, refers_to`` of pages whose payload another page with a larger id holds too."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("size"))
    equal = digests.where((F.col("size") >= min_bytes) & F.col("page_id").isNotNull())
    last = equal.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    shared = last.where("least < refers_to").select("sha1", "refers_to")
    return equal.join(shared, "sha1").where("page_id < refers_to").select("page_id", "sha1", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record for each row of ``pages`` (``page_id, url, html``) and return their index.

    The payload is the html in UTF-8, empty for null. Of the records with
    equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest ``page_id`` is a response and the others revisit it; rows that
    repeat that id are responses too, as are rows with a null id. ``folder``
    must be reachable by every executor. The index is stored beside the
    archives and names only those of tasks that finished, so a task that runs
    twice does no harm.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", "html")
    copies = _first_copies(pages, min_revisit_bytes).select(F.col("page_id").alias("id"), "sha1", "refers_to")
    same = (F.col("page_id") == F.col("id")) & (F.sha1(F.coalesce("html", F.lit("")).cast("binary")) == F.col("sha1"))
    rows = pages.join(copies, same, "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        system.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                for some in chunks(batch, "html"):
                    index = []
                    columns = (some[c].to_pylist() for c in ("page_id", "url", "refers_to"))
                    for page_id, url, refers_to, payload in zip(*columns, texts_of(some["html"])):
                        if out is None or at >= ARCHIVE_BYTES:
                            if out is not None:
                                out.close()
                            name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                            out = system.open_output_stream(f"{root}/{name}", compression=None)
                        digest = payload_digest(payload)
                        packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                        data = packer.compress(_record(page_id, url, payload, digest, refers_to, date)) + packer.flush()
                        out.write(data)
                        kind = "response" if refers_to is None else "revisit"
                        index.append((name, at, len(data), url, digest, page_id, kind))
                        at += len(data)
                    names = [c.split()[0] for c in INDEX.split(", ")]
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in index], _INDEX_TYPES)
        finally:
            if out is not None:
                out.close()

    map_arrow(rows, write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


_INDEX_TYPES = pa.schema(
    [(n, pa.string() if t == "string" else pa.int64()) for n, t in (c.split() for c in INDEX.split(", "))]
)


def _ranges(offsets: np.ndarray, lengths: np.ndarray) -> Iterator[slice]:
    """Runs of records, sorted by offset, that one read covers."""
    first = 0
    for k in range(1, len(offsets) + 1):
        if (
            k == len(offsets)
            or offsets[k] - offsets[k - 1] - lengths[k - 1] > GAP_BYTES
            or offsets[k] + lengths[k] - offsets[first] > READ_BYTES
        ):
            yield slice(first, k)
            first = k


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Records named by rows of ``index``, with the columns of ``RECORD``.

    ``payload`` is null for a revisit, whose digest and size are those of the
    payload it refers to. Filter the index first: only the selected byte
    ranges are read.
    """
    stretch = F.expr(f"offset div {SPLIT_BYTES}")
    # The rows are few and short, so the tasks are counted by the bytes that they stand for.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // SPLIT_BYTES + 1
    wanted = (
        index.select("archive", "offset", "length", stretch.alias("stretch"))
        .repartition(tasks, "archive", "stretch")
        .sortWithinPartitions("archive", "offset")
    )
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (c.split() for c in RECORD.split(", "))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            names = np.array(batch["archive"].to_pylist(), object)
            offsets, lengths = (batch[c].to_numpy() for c in ("offset", "length"))
            edges = np.concatenate(([0], np.flatnonzero(names[1:] != names[:-1]) + 1, [len(names)]))
            for a, b in zip(edges[:-1], edges[1:]):
                if a == b:
                    continue
                with system.open_input_file(f"{root}/{names[a]}") as file:
                    for run in _ranges(offsets[a:b], lengths[a:b]):
                        begin, sizes = offsets[a:b][run], lengths[a:b][run]
                        data = file.read_at(int(begin[-1] + sizes[-1] - begin[0]), int(begin[0]))
                        places = zip((begin - begin[0]).tolist(), sizes.tolist())
                        records = [_parse(zlib.decompress(data[p : p + n], 31)) for p, n in places]
                        yield pa.RecordBatch.from_pylist(records, schema)

    return map_arrow(wanted, read, RECORD)
