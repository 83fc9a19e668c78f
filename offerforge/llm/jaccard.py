"""Similarity join of documents on word n-grams (shingles) by PartEnum signatures."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerforge.llm.components import components, local_roots
from offerforge.llm.tasks import groups, slices, stored
from offerforge.operators.joins import small_side
from offerforge.session import send_package

WORDS = 5
#: Links need at least this share, in hundredths, of the shingles of both documents in common.
PERCENT = 75
#: Groups of three parts of which a set has signatures; sets smaller than SMALL have one for each shingle.
TRIPLES, SMALL = 20, 32
#: Documents and shingles of one candidate group that are compared in one step; larger groups are split into tiles.
TILE, TILE_SHINGLES = 1024, 500_000
#: Documents of a large group that all of its tiles meet.
SHARED = 32
#: Candidates (of about 40 bytes) that are sent to every task, at most.
MOST_SENT = 500_000

#: Sets that share a shingle, from which on it is counted by matrix products.
MANY = 32
#: Bytes of text that are hashed at once, or one text.  Each takes several 64-bit numbers meanwhile.
PART = 1 << 18

#: Lower-cases A to Z and turns white space into spaces.
PLAIN = bytes(32 if 9 <= c <= 13 else c + 32 if 65 <= c <= 90 else c for c in range(256))


@functools.cache
def factors(count: int) -> np.ndarray:
    """Random odd 64-bit factors."""
    return np.random.default_rng(11).integers(0, 1 << 63, count, np.uint64) * np.uint64(2) + np.uint64(1)


@functools.lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers, up to 2**bits, of an odd number and of its inverse modulo 2**64."""
    base = int(factors(300)[-1])
    steps = np.empty((2, 1 << bits), np.uint64)
    steps[:, 0] = 1
    steps[:, 1:] = [[base], [pow(base, -1, 1 << 64)]]
    return tuple(np.multiply.accumulate(steps, axis=1))


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * factors(300)[298]
    x = (x ^ (x >> np.uint64(29))) * factors(300)[297]
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct shingles of each text, as sorted 64-bit hashes.

    A text of fewer than ``WORDS`` words is one shingle; one without words has none.
    """
    out, held, total = [], [], 0
    for text in texts:
        held.append(text or b"")
        total += len(held[-1]) + 1
        if total >= PART:
            out += hashed_sets(held)
            held, total = [], 0
    return out + hashed_sets(held)


def hashed_sets(texts: list[bytes]) -> list[np.ndarray]:
    data = np.frombuffer((b" " + b" ".join(texts) + b" ").translate(PLAIN), np.uint8)
    word = data != 32
    starts = np.flatnonzero(word[1:] & ~word[:-1]) + 1
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    power, inverse = powers(max(PART.bit_length(), len(data).bit_length()))
    sums = np.cumsum(factors(300)[data] * power[:len(data)], dtype=np.uint64)
    words = mixed((sums[ends - 1] - sums[starts - 1]) * inverse[starts])
    first = np.searchsorted(starts, np.cumsum([1, *(len(t) + 1 for t in texts)]))  # of each text's words
    out = []
    windows = sum((words[i:len(words) - WORDS + 1 + i] * factors(300)[256 + i] for i in range(WORDS)), np.uint64(0)) if len(words) >= WORDS else words[:0]
    windows = mixed(windows)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= WORDS:
            out.append(np.unique(windows[a:b - WORDS + 1]))
        elif b > a:
            out.append(mixed((words[a:b] * factors(300)[256:256 + b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(words[:0])
    return out


def signatures(shingles: np.ndarray) -> np.ndarray:
    """PartEnum signatures of a set: similar sets have some in common.

    Sizes fall into bands from each power of two to the next.  For a band, all possible shingles
    are split into parts by hash, two for each shingle of its smallest sets, and a signature is
    the content of two of three neighbouring parts: each pair of the three is enumerated, so one
    part may differ.  Sets in reach of the next band get its signatures too.  For sets under
    ``SMALL``, each shingle is a signature.

    ``TRIPLES`` threes of parts are looked at.  In each, similar sets have a signature in common
    with a chance of 0.8 or, at the very threshold, a little less, so that two such sets have fewer than two
    in common with a chance of 10**-8 at most.
    """
    size = len(shingles)
    if not size:
        return shingles
    band = max(SMALL // 2, 1 << (size.bit_length() - 1))
    made = []
    for low in (band, 2 * band):
        if low > band and 100 * size < PERCENT * low:
            break
        if low < SMALL:
            made.append(mixed(shingles + np.uint64(low)))
            continue
        part = ((shingles >> np.uint64(32)) * np.uint64(2 * low)) >> np.uint64(32)
        n = np.searchsorted(part, 3 * TRIPLES)  # sorted, as the shingles are
        part = part[:n].astype(np.int64)
        content = np.zeros(3 * TRIPLES, np.uint64)
        if n:
            at = np.flatnonzero(np.diff(part, prepend=-1))
            content[part[at]] = np.add.reduceat(mixed(shingles[:n]), at)
        threes = content.reshape(-1, 3)
        first, second = threes[:, [0, 0, 1]], threes[:, [1, 2, 2]]
        place = np.arange(3 * TRIPLES, dtype=np.uint64).reshape(-1, 3) * np.uint64(1 << 40)
        made.append(mixed(first + second * np.uint64(3) + place + np.uint64(low))[(first | second) != 0])
    return np.concatenate(made) if made else shingles[:0]


def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) that join all linked documents of each step, found by comparing all of them."""
    for group in groups(batches, ["part", "low", "high"]):
        if group.num_rows < 2:
            continue
        ids = group["id"].to_numpy()
        sets = shingle_sets([t.encode() if t is not None else None for t in group["text"].to_pylist()])
        sizes = np.array([len(s) for s in sets])
        common = intersections(sets, sizes)
        linked = 100 * common >= PERCENT * (sizes[:, None] + sizes[None, :] - common)
        linked &= common > 0
        roots = ids[local_roots(linked)]
        some = roots != ids
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(roots[some])], ["a", "b"])


def intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Number of shingles that each two sets have in common.

    Shingles of many sets are counted by matrix products, the others pair by pair.
    """
    n = len(sets)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, row = values[order], np.repeat(np.arange(n), sizes)[order]
    first = np.flatnonzero(np.diff(values, prepend=~values[:1]))
    count = np.diff(first, append=len(values))
    column = np.repeat(np.arange(len(first)), count)
    few = (count <= MANY)[column]

    r, c = row[few], column[few]
    total = np.zeros(n * n, np.int32)
    codes, held = [], 0
    for step in range(1, MANY):
        same = np.flatnonzero(c[step:] == c[:-step]) if len(c) > step else c[:0]
        codes.append(r[same] * n + r[same + step])  # rows ascend within a shingle
        held += len(same)
        if held > n * n or not len(same) or step == MANY - 1:
            total += np.bincount(np.concatenate(codes), minlength=n * n).astype(np.int32)
            codes, held = [], 0
        if not len(same):
            break
    total = total.reshape(n, n)
    total = total + total.T

    many = np.flatnonzero(count > MANY)
    for start in range(0, len(many), 1024):
        held = np.zeros((n, 1024), np.float32)
        for i, at in enumerate(many[start:start + 1024].tolist()):
            held[row[first[at]:first[at] + count[at]], i] = 1
        total += (held @ held.T).astype(np.int32)
    return total


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least 0.75 on five-word shingles.

    Words are runs of characters other than white space, with A to Z lower-cased.  One row per
    document: its id, ``n_shingles`` and ``component_id`` (the smallest id reachable by links).

    Equal sets count as one.  Sets that share signatures with others (see :func:`signatures`) are
    candidates.  They form groups by their rarest shingles (see :func:`rare_links`), so a
    passage that many documents share makes no group.  The texts of each group are then compared
    exactly, so no link rests on signatures alone.

    A null text or one without words is linked with nothing.  Rows that repeat an id count as
    one document; a null id has a null component.  Ids are bigint; other columns are not read.
    """
    send_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most_bytes=4 << 20):
            sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
            sums = [np.array([mixed(s + np.uint64(i)).sum() for s in sets], np.uint64).view(np.int64) for i in range(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums),
                 pa.array([signatures(s).view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "size", "hash1", "hash2", "keys"])

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", most_bytes=4 << 20):
            sets = shingle_sets(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["id", "shingles"])

    same = ["size", "hash1", "hash2"]
    sketched = stored(rows.mapInArrow(sketch, "id bigint, size bigint, hash1 bigint, hash2 bigint, keys array<bigint>"), "shingles")
    firsts = sketched.where("size > 0").groupBy(*same).agg(F.min("id").alias("first"))
    distinct = sketched.join(firsts, same).where("id = first").select("id", "size", "keys").dropDuplicates(["id"])
    candidates = stored(with_shared_signatures(distinct), "candidates")
    sets = stored(rows.join(small_side(candidates, MOST_SENT), "id").mapInArrow(whole_sets, "id bigint, shingles array<bigint>"), "shingle-sets")
    grouped = components(rare_links(sets)).select(F.col("node").alias("id"), F.col("component").alias("part"))
    parts = components(compared(rows, grouped.join(sets.select("id", F.size("shingles").alias("size")).dropDuplicates(["id"]), "id")))

    classes = firsts.join(parts.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("component", "first").alias("component_id"))
    linked = sketched.where("size > 0").join(classes, same)
    alone = sketched.where("size = 0").withColumn("component_id", F.col("id"))
    return linked.select("id", "size", "component_id").unionByName(alone.select("id", "size", "component_id")).select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def with_shared_signatures(sets: DataFrame) -> DataFrame:
    """Ids of the sets (id, size, keys) that share two signatures or more with others; for small sets one is enough."""
    entries = sets.select("id", (F.col("size") < SMALL).alias("small"), F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("key")
    return entries.join(shared, "key").groupBy("id", "small").agg(F.count(F.lit(1)).alias("shared")).where("small OR shared > 1").select("id")


def rare_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that join all sets (id, shingles) which are similar, and few others.

    Of n shingles, a set has at least 0.75 n in common with a similar one.  So in any order of all
    shingles, the two share one of the first n - 0.75 n + 1 of each.  Rare shingles come first
    here, and those of a common passage last.
    """
    entries = sets.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    common = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    own = entries.join(common, "shingle").groupBy("id", "size").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("shared"))
    # those without another set are the rarest, and need no entry
    own = own.withColumn("first", F.expr(f"size(shared) + 1 - ({PERCENT} * size + 99) div 100").cast("int")).where("first > 0")
    rare = stored(own.select("id", F.explode(F.expr("slice(shared, 1, first)")).alias("rare")).select("id", "rare.shingle"), "rare-shingles")
    return rare.join(rare.groupBy("shingle").agg(F.min("id").alias("low")), "shingle").where("id != low").select(F.col("low").alias("a"), F.col("id").alias("b"))


def compared(rows: DataFrame, grouped: DataFrame) -> DataFrame:
    """Links (a, b) that join all linked documents of each group (id, part, size).

    A group is split into tiles.  Each tile is compared within itself and with a few documents
    that all tiles of its group meet, which joins most copies of a text.  Only documents that
    are then outside the largest component of their group still meet all other tiles.
    """
    def tiles(count: Column, size: Column) -> Column:
        return F.greatest(F.ceil(count / TILE), F.ceil(size / TILE_SHINGLES)).cast("int")

    def links(steps: DataFrame) -> DataFrame:
        texts = rows.join(small_side(steps, MOST_SENT), "id")  # few go to the texts; many meet them in a shuffle
        return texts.repartition("part", "low", "high").sortWithinPartitions("part", "low", "high").mapInArrow(compare, "a bigint, b bigint")

    def place(n: Column | str) -> Column:
        return F.pmod(F.xxhash64("id"), n).cast("int")

    sizes = grouped.groupBy("part").agg(F.count(F.lit(1)).alias("count"), F.sum("size").alias("total"))
    placed = grouped.join(sizes, "part").withColumn("tiles", tiles(F.col("count"), F.col("total")))
    placed = stored(placed.withColumn("tile", place(F.col("tiles"))).withColumn("met", F.pmod(F.xxhash64("id", "part"), "count") < SHARED), "tiles")
    every = F.sequence(F.lit(0), F.col("tiles") - 1)
    first = stored(links(placed.select("id", "part", F.explode(F.when(F.col("met"), every).otherwise(F.array("tile"))).alias("low"), F.lit(-1).alias("high"))), "links")

    large = placed.where("tiles > 1")
    if large.isEmpty():
        return first
    known = large.join(components(first).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    largest = known.groupBy("part", "component").count().groupBy("part").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    rest = known.join(largest, "part").where("component != largest").select("id", "part", "size", "tiles", "tile")
    rests = rest.groupBy("part").agg(tiles(F.count(F.lit(1)), F.sum("size")).alias("rests"))
    rest = rest.join(rests, "part").select("id", "part", F.explode(every).alias("low"), place(F.col("rests")).alias("high"))
    others = large.join(rests, "part").select("id", "part", F.col("tile").alias("low"), F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("high"))
    return first.unionByName(links(stored(rest.unionByName(others).distinct(), "further-tiles")))
