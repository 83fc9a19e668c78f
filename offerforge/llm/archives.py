"""Web pages in WARC records, bundled in seekable Zstandard files.

Each file holds independent frames of whole records and ends with the seek table of the
Zstandard seekable format (a skippable frame), so any Zstandard reader can read the file and a
seeking one can start at any frame.  An index in Parquet maps each record to its frame and its
place in it.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerforge.llm.tasks import open_store, slices
from offerforge.session import join_path

#: Bytes of records in a frame, at least (a frame ends with the record that passes this).
FRAME = 256 << 10
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
#: Payloads shorter than this are always stored whole.
SHORTEST_SHARED = 100


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, written: str) -> bytes:
    """One WARC record; a null payload makes a revisit of the page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if payload is None else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
            f"WARC-Date: {written}", "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha256:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c >= " " else f"%{ord(c):02X}" for c in url))
    if payload is None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: {record_id(refers_to)}"]
    block = http + (payload or b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(identifier: str) -> int | None:
    number = identifier.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """The headers and block of the record at ``at``, and where the next one starts."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    size = int(head["Content-Length"])
    return head, data[end + 4:end + 4 + size], end + 8 + size


class Bundle:
    """A seekable Zstandard file being written."""

    def __init__(self, out: pa.NativeFile):
        self.out, self.frames, self.at = out, [], 0
        self.compressor = zstandard.ZstdCompressor(level=3, write_content_size=True)

    def add(self, data: bytes) -> tuple[int, int]:
        """Append a frame; gives its place and size in the file."""
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data)))
        self.at += len(frame)
        return self.at - len(frame), len(frame)

    def close(self) -> None:
        entries = b"".join(struct.pack("<II", *f) for f in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(entries) + 9) + entries + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Compressed and full size of each frame, from the end of a bundle."""
    n, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    return [struct.unpack_from("<II", data, len(data) - 9 - 8 * (n - i)) for i in range(n)]


def write_archives(pages: DataFrame, path: str, written: datetime | None = None) -> None:
    """Write a WARC record for every row of ``pages`` (page_id bigint, url, html) under ``path``.

    The payload is the html in UTF-8 (null: empty).  Of pages with equal payloads of at least
    ``SHORTEST_SHARED`` bytes, the one with the smallest page_id is stored as a response and the
    others as revisits of it; shorter payloads are all stored.  Rows that repeat the smallest
    page_id are all responses, and a null page_id is larger than any other.  Other columns are
    not read.  ``path/index`` (Parquet) has each record's file, frame and place in the frame;
    it names only files of tasks that ended.
    """
    stamp = (written or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    folder = join_path(path, "warc")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).cast("bigint").alias("size"), F.sha2(payload, 256).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisit = (F.col("size") >= SHORTEST_SHARED) & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = rows.join(first, "digest", "left").select(
        "page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "digest", F.when(revisit, F.col("first")).alias("refers_to"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, held, waiting, held_bytes = None, [], [], 0
        name = f"part-{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex}.warc.zst"

        def flush() -> pa.RecordBatch:
            nonlocal held, waiting, held_bytes
            at, size = bundle.add(b"".join(held))
            ids, places, sizes = zip(*waiting, strict=True)
            n = len(ids)
            held, waiting, held_bytes = [], [], 0
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([name] * n), pa.array([at] * n, pa.int64()), pa.array([size] * n, pa.int64()),
                 pa.array(places, pa.int64()), pa.array(sizes, pa.int64())],
                ["page_id", "file", "frame", "frame_bytes", "place", "record_bytes"])

        for batch in slices(batches, "payload"):
            if bundle is None:
                store, inside = open_store(folder)
                store.create_dir(inside, recursive=True)
                bundle = Bundle(store.open_output_stream(f"{inside}/{name}", compression=None))
            for page_id, url, body, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                made = record(page_id, url, body, size, digest, refers_to, stamp)
                held.append(made)
                waiting.append((page_id, held_bytes, len(made)))
                held_bytes += len(made)
                if held_bytes >= FRAME:
                    yield flush()
        if held:
            yield flush()
        if bundle is not None:
            bundle.close()

    (rows.mapInArrow(run, "page_id bigint, file string, frame bigint, frame_bytes bigint, place bigint, record_bytes bigint")
     .write.parquet(join_path(path, "index")))


def archive_index(spark: SparkSession, path: str) -> DataFrame:
    """Each record's page_id, file, frame (place and size in the file), place and size in the frame."""
    return spark.read.parquet(join_path(path, "index"))


def read_archives(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` (all or some rows of :func:`archive_index`) names, from the files.

    Only their frames are read.  Gives page_id, url, record_type (response or revisit),
    payload (null for revisits), payload_bytes and payload_digest (hex SHA-256; both of the full
    payload, also for revisits) and refers_to (the response's page_id for revisits).

    Length and digest of a response are those of the payload as read; a ValueError is raised if
    its record states others.  A revisit has no payload, so its record's statements are given.
    """
    folder = join_path(path, "warc")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = open_store(folder)
        names = ["page_id", "url", "record_type", "payload", "payload_bytes", "payload_digest", "refers_to"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]
        open_name, file = None, None
        for batch in batches:
            for name, frame, size, places in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != open_name:
                    open_name, file = name, store.open_input_file(f"{inside}/{name}")
                file.seek(frame)
                data = zstandard.ZstdDecompressor().decompress(file.read(size))
                rows = []
                for place in places:
                    head, block, _ = parse(data, place)
                    http, _, body = block.partition(b"\r\n\r\n")
                    revisit = head["WARC-Type"] == "revisit"
                    length, digest = int(http.rpartition(b"Content-Length: ")[2]), head["WARC-Payload-Digest"].removeprefix("sha256:")
                    if not revisit:
                        stated, (length, digest) = (length, digest), (len(body), hashlib.sha256(body).hexdigest())
                        if stated != (length, digest):
                            raise ValueError(f"damaged payload of {head['WARC-Record-ID']} in {name}, frame {frame}")
                    rows.append((page_of(head["WARC-Record-ID"]), head.get("WARC-Target-URI"), head["WARC-Type"], None if revisit else body,
                                 length, digest, page_of(head["WARC-Refers-To"]) if revisit else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    frames = index.groupBy("file", "frame", "frame_bytes").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return frames.mapInArrow(run, "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, "
                                  "payload_digest string, refers_to bigint")
