"""Token ids in files of length-delimited, checksummed records, with an index for random reads.

A record is framed as: length (unsigned 64-bit), masked CRC-32C of the length, payload, masked
CRC-32C of the payload; all little-endian.  Readers of the common TFRecord framing can read the
files.  A payload is flags (1: the document has an id, 2: wide token ids), the document's id
(signed 64-bit), the number of token ids and the token ids: 16 bits each, or 32 if one needs
them, filled up to whole 32-bit words.
"""

from __future__ import annotations

import functools
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerforge.llm.tasks import open_store, slices
from offerforge.llm.tokens import read_tokenizer, text_encoder
from offerforge.session import join_path, send_package

HEADER = "<IqI"
HEADER_BYTES = struct.calcsize(HEADER)
#: Words of 32 bits in a checksum block.
BLOCK = 64


@functools.cache
def shift_tables() -> list[np.ndarray]:
    """For k = 0 to 6, four tables that move a CRC-32C state over 2**k zero words of 32 bits."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0x82F63B78), byte >> 1)
    # a state's lowest byte leaves first, so it passes through all four byte steps
    step = lambda x: byte[x & 255] ^ (x >> 8)
    table = np.stack([functools.reduce(lambda x, _: step(x), range(4), np.arange(256, dtype=np.uint32) << (8 * i)) for i in range(4)])
    tables = [table]
    while 1 << (len(tables) - 1) < BLOCK:
        tables.append(shifted(table := tables[-1], table))
    return tables


def shifted(x: np.ndarray, table: np.ndarray) -> np.ndarray:
    return table[0][x & 255] ^ table[1][(x >> 8) & 255] ^ table[2][(x >> 16) & 255] ^ table[3][x >> 24]


def masked_crc32c(payloads: list[bytes]) -> np.ndarray:
    """Masked CRC-32C of each payload; every length is a positive multiple of 4.

    The checksum is linear, so blocks of words are folded pairwise for all payloads at once and
    then joined block by block.
    """
    tables = shift_tables()
    words = np.array([len(p) // 4 for p in payloads])
    blocks = -(-words // BLOCK)
    joined = b"".join(x for p, n in zip(payloads, blocks.tolist(), strict=True) for x in (bytes(4 * BLOCK * n - len(p)), p))
    value = np.frombuffer(joined, "<u4").copy()
    ends = np.cumsum(blocks)
    value[ends * BLOCK - words] ^= np.uint32(0xFFFFFFFF)  # the start value, on each first word
    value = shifted(value, tables[0])
    for table in tables[:-1]:
        value = shifted(value[0::2], table) ^ value[1::2]
    order = np.argsort(-blocks, kind="stable")
    state, first, sizes = np.zeros(len(payloads), np.uint32), (ends - blocks)[order], blocks[order]
    for step in range(int(sizes[0])):
        n = np.searchsorted(-sizes, -step, "left")  # payloads that have this block
        state[:n] = shifted(state[:n], tables[-1]) ^ value[first[:n] + step]
    crc = np.empty_like(state)
    crc[order] = ~state
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def payload(doc_id: int | None, ids: bytes) -> bytes:
    """A record's payload; ``ids`` are little-endian unsigned 32-bit integers."""
    tokens = np.frombuffer(ids, "<u4")
    wide = bool(len(tokens)) and int(tokens.max()) > 0xFFFF
    body = ids if wide else tokens.astype("<u2").tobytes()
    return struct.pack(HEADER, (doc_id is not None) + 2 * wide, doc_id or 0, len(tokens)) + body + bytes(-len(body) % 4)


def parse_payload(data: bytes) -> tuple[int | None, int, bytes]:
    """The document's id, the number of token ids and the ids as :func:`payload` takes them."""
    flags, doc_id, n = struct.unpack_from(HEADER, data)
    ids = np.frombuffer(data, "<u4" if flags & 2 else "<u2", n, HEADER_BYTES)
    return doc_id if flags & 1 else None, n, ids.astype("<u4").tobytes()


def write_records(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                  end_id: int = 2) -> None:
    """Write every document's token ids under ``path``, in ascending order of ``id_col`` (a bigint).

    The ids are those of the whole text (null: none) by the tokenizer file, then ``end_id``.
    Each task writes one file of its own range of ids; ``path/index`` (Parquet) says where each
    record lies.  Rows with a null id come first; rows with equal ids are ordered by text.
    Other columns are not read.  A task that runs again writes a new file and the index names
    only files of tasks that ended, so a lost executor leaves at most files nothing refers to.
    """
    send_package(docs.sparkSession)
    read, folder = read_tokenizer(tokenizer), join_path(path, "records")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = out = None
        encode, end = text_encoder(read), end_id.to_bytes(4, "little")
        part, at, before = TaskContext.get().partitionId(), 0, 0
        name = f"part-{part:07d}-{uuid.uuid4().hex}.rec"
        for batch in slices(batches, "text"):
            if out is None:
                store, inside = open_store(folder)
                store.create_dir(inside, recursive=True)
                out = store.open_output_stream(f"{inside}/{name}", compression=None)
            docs_ids = batch.column("id").to_pylist()
            ids = [encode(t) + end for t in batch.column("text").to_pylist()]
            payloads = [payload(*x) for x in zip(docs_ids, ids, strict=True)]
            lengths = [len(p).to_bytes(8, "little") for p in payloads]
            checks = masked_crc32c(lengths).astype("<u4"), masked_crc32c(payloads).astype("<u4")
            out.write(b"".join(x for i, p in enumerate(payloads)
                               for x in (lengths[i], checks[0][i].tobytes(), p, checks[1][i].tobytes())))
            sizes = np.array([len(p) for p in payloads], np.int64)
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            ends, token_ends = np.cumsum(sizes + 16), np.cumsum(tokens)
            n = len(payloads)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([part] * n, pa.int64()), pa.array([name] * n),
                 pa.array(at + ends - sizes - 16), pa.array(sizes), pa.array(tokens), pa.array(before + token_ends - tokens)],
                ["id", "part", "file", "position", "bytes", "n_tokens", "start_in_file"])
            at, before = at + int(ends[-1]), before + int(token_ends[-1])
        if out is not None:
            out.close()

    (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(run, "id bigint, part bigint, file string, position bigint, bytes bigint, n_tokens bigint, start_in_file bigint")
     .write.parquet(join_path(path, "index")))


def record_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each record lies, with ``start``: the number of ids in all records before it.

    Only one row per file is summed in file order, so no task sees all records.
    """
    index = spark.read.parquet(join_path(path, "index"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    files = files.select("part", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    return index.join(files, "part").withColumn("start", F.col("before") + F.col("start_in_file")).drop("before", "start_in_file")


def read_records(index: DataFrame, path: str) -> DataFrame:
    """The records that ``index`` (all or some rows of :func:`record_index`) names, read from the files.

    Gives ``id``, ``start``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit), in any
    order.  A record whose length or checksum does not match its frame raises an error.
    """
    send_package(index.sparkSession)
    folder = join_path(path, "records")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inside = open_store(folder)
        name, file, held, held_at = None, None, b"", 0
        for batch in slices(batches, "bytes", most_bytes=4_000):
            frames = []
            for wanted, at, size in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "bytes")), strict=True):
                if wanted != name:
                    name, file, held, held_at = wanted, store.open_input_file(f"{inside}/{wanted}"), b"", 0
                if not held_at <= at <= at + size + 16 <= held_at + len(held):
                    file.seek(at)
                    held, held_at = file.read(max(4 << 20, size + 16)), at
                frames.append(held[at - held_at:at - held_at + size + 16])
            payloads = [f[12:-4] for f in frames]
            heads = [f[:8] for f in frames]
            found = (np.frombuffer(b"".join(f[8:12] for f in frames), "<u4"), np.frombuffer(b"".join(f[-4:] for f in frames), "<u4"))
            if (any(int.from_bytes(h, "little") != len(p) for h, p in zip(heads, payloads, strict=True))
                    or (masked_crc32c(heads) != found[0]).any() or (masked_crc32c(payloads) != found[1]).any()):
                raise ValueError(f"damaged record in {name}")
            doc_ids, counts, ids = zip(*map(parse_payload, payloads), strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), batch.column("start"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["id", "start", "n_tokens", "ids"])

    return (index.select("file", "position", "bytes", "start").repartition("file").sortWithinPartitions("file", "position")
            .mapInArrow(run, "id bigint, start bigint, n_tokens bigint, ids binary"))
