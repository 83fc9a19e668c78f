"""Byte-level BPE by a file of merge ranks: encoding and decoding of whole texts."""

from __future__ import annotations

import base64
import functools
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerforge.llm.tasks import slices
from offerforge.llm.tokens import PATTERN, is_plain, plain_splitter
from offerforge.session import send_package

WORD_BITS = 256


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as f:
        return parse_ranks(f.read())


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class RankQueue:
    """Positions by merge rank; the lowest rank is found with two find-first-set steps.

    Each rank has a bucket of positions (a heap, so the leftmost comes first).  One bit per
    non-empty bucket lies in words of ``WORD_BITS`` bits, and one bit per non-zero word in
    ``top``.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.words = [0] * (ranks // WORD_BITS + 1)
        self.top = 0

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            word = rank // WORD_BITS
            self.words[word] |= 1 << rank % WORD_BITS
            self.top |= 1 << word
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """The leftmost position of the lowest rank."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.words[word] = bits & (bits - 1)
            if not self.words[word]:
                self.top ^= 1 << word
        return rank, position


class BatchQueue:
    """Positions of many pieces by merge rank, added and taken in batches.

    The ranks of one word of ``WORD_BITS`` share a bucket; find-first-set on ``words``, one bit
    per non-empty bucket, gives the one with the lowest ranks.
    """

    def __init__(self):
        self.buckets: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        self.words = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        words = (ranks // WORD_BITS).astype(np.uint16)
        order = np.argsort(words, kind="stable")
        words, ranks, positions = words[order], ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(words.astype(np.int32), prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(words)], strict=False):
            word = int(words[start])
            self.buckets.setdefault(word, []).append((ranks[start:end], positions[start:end]))
            self.words |= 1 << word

    def take(self) -> tuple[np.ndarray, np.ndarray]:
        """Close the lowest bucket and return its ranks and positions."""
        word = (self.words & -self.words).bit_length() - 1
        self.words ^= 1 << word
        ranks, positions = zip(*self.buckets.pop(word), strict=True)
        return np.concatenate(ranks), np.concatenate(positions)


class PieceEncoder:
    """Merges the bytes of pieces by rank over a doubly linked list of their parts.

    Short pieces share one list and one queue: a step takes the bucket of the lowest ranks and
    merges, in each piece that has pairs there, the leftmost one of lowest rank.  A piece longer
    than ``LONG`` bytes has a list of its own and merges one pair in a step.
    """

    LONG = 128

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)
        self.border = max(ranks.values()) + 1  # stands between pieces and pairs with nothing
        self.bytes = np.array([ranks.get(bytes([i]), self.border) for i in range(256)])
        pairs = {(ranks[t[:i]] * (self.border + 1) + ranks[t[i:]]): rank
                 for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.pairs = np.array(sorted(pairs) + [np.iinfo(np.int64).max])
        self.merged = np.array([pairs[p] for p in self.pairs[:-1].tolist()] + [-1])

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two neighbouring parts, or -1."""
        wanted = left * (self.border + 1) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.merged[at], -1)

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """Each piece's ids, as native unsigned 32-bit integers."""
        short = [p for p in pieces if p not in self.ranks and len(p) <= self.LONG]
        made = iter(self.encode_short(short) if short else [])
        return [array("I", self(p)).tobytes() if p in self.ranks or len(p) > self.LONG else next(made) for p in pieces]

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        queue = BatchQueue()
        borders = np.cumsum([0, *(len(p) + 1 for p in pieces)])
        part = self.bytes[np.frombuffer(b" " + b" ".join(pieces) + b" ", np.uint8)]
        part[borders] = self.border
        n = len(part)
        piece = np.repeat(np.arange(len(borders)), np.diff(borders, append=n))
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        pair = np.append(self.pair_ranks(part[:-1], part[1:]), -1)  # other queue entries are stale
        found = np.flatnonzero(pair >= 0)
        queue.push(pair[found], found)
        lowest = np.empty(len(borders), np.int64)
        while queue.words:
            rank, i = queue.take()
            live = pair[i] == rank
            entries = np.sort(rank[live] << 32 | i[live])
            rank, i = entries >> 32, entries & 0xFFFFFFFF
            owner, at = piece[i], np.arange(len(i))
            lowest[owner[::-1]] = at[::-1]  # the first entry of each piece is written last
            first = lowest[owner] == at
            later_rank, later, rank, i = rank[~first], i[~first], rank[first], i[first]
            j = after[i]
            right, left = after[j], before[i]
            part[i], part[j], pair[j] = rank, -1, -1
            after[i], before[right] = right, i
            changed = np.concatenate([i, left])
            pair[changed] = new = self.pair_ranks(part[changed], part[np.concatenate([right, i])])
            found = new >= 0
            queue.push(np.concatenate([later_rank, new[found]]), np.concatenate([later, changed[found]]))
        part[borders] = -1
        kept = part >= 0
        ids = part[kept].astype(np.uint32).tobytes()
        ends = (4 * np.cumsum(kept)[borders]).tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def __call__(self, piece: bytes) -> list[int]:
        ranks, queue = self.ranks, self.queue
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pair = [-1] * n  # the rank of each part with the next one; other queue entries are stale
        rank_of, push, pop = ranks.get, queue.push, queue.pop
        for i in range(n - 1):
            rank = rank_of(piece[i:i + 2])
            if rank is not None:
                pair[i] = rank
                push(rank, i)
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:
                continue
            j = after[i]
            parts[i] = merged = parts[i] + parts[j]
            parts[j], pair[j], pair[i] = None, -1, -1
            after[i] = right = after[j]
            if right < n:
                before[right] = i
                rank = rank_of(merged + parts[right])
                if rank is not None:
                    pair[i] = rank
                    push(rank, i)
            left = before[i]
            if left >= 0:
                rank = rank_of(parts[left] + merged)
                if rank is None:
                    pair[left] = -1
                else:
                    pair[left] = rank
                    push(rank, left)
        return [ranks[p] for p in parts if p is not None]


class PieceMemo(dict):
    """Ids of pieces; those of new pieces are made together.  Cleared when it holds ``most`` entries."""

    def __init__(self, ranks: dict[bytes, int], most: int = 300_000):
        self.encoder, self.most = PieceEncoder(ranks), most

    def encode(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its pieces, as native unsigned 32-bit integers."""
        if len(self) >= self.most:
            self.clear()
        new = list(set().union(*texts).difference(self))
        self.update(zip(new, self.encoder.encode_all([p.encode("utf-8") for p in new]), strict=True))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in texts]


@functools.lru_cache(maxsize=1)
def piece_memo(rank_lines: bytes) -> PieceMemo:
    """The memo that all tasks of a Python worker share."""
    return PieceMemo(parse_ranks(rank_lines))


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """Each row's ``id_col`` and ``ids`` (array of int): the BPE ids of its whole text.

    Pieces that ``pattern`` matches are encoded separately; special tokens' strings are
    ordinary text.  A null or empty text has no ids (an empty array).  Repeated rows and null
    ids stay; other columns are not read.  The rank file is read once, here (under 1 MB).
    """
    send_package(docs.sparkSession)
    with open(ranks_path, "rb") as f:
        rank_lines = f.read()
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = piece_memo(rank_lines)
        split, split_plain = regex.compile(pattern).findall, plain_splitter(pattern)
        for batch in slices(batches, "text", most_bytes=3 << 20):
            made = memo.encode([(split_plain if is_plain(t) else split)(t) if t else [] for t in batch.column("text").to_pylist()])
            offsets = np.cumsum([0, *map(len, made)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(made), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "ids"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that the ids stand for (null ids: null).

    An id that the rank file lacks raises an error.  An existing column ``decoded`` is replaced.
    """
    encoded = encoded.drop("decoded")
    tokens = {rank: part for part, rank in read_ranks(ranks_path).items()}
    schema = f"{', '.join(f'`{n}` {t}' for n, t in encoded.dtypes)}, decoded binary"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.__getitem__
        for batch in slices(batches, ids_col, most_bytes=2 << 20):
            made = [None if ids is None else b"".join(map(token, ids)) for ids in batch.column(ids_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, schema)
