import struct
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerforge.llm.complement_packing import pack, plan
from offerforge.llm.tokens import tokenizer_path


def sequences(lengths, most):
    """The (offset, length) parts of each sequence of a plan for these lengths."""
    lengths = np.sort(np.array(lengths, np.int64))
    numbers = np.arange(len(lengths)) - np.searchsorted(lengths, lengths)
    sequence, offset = plan(np.bincount(lengths, minlength=most)).places(lengths, numbers)
    out = defaultdict(list)
    for s, o, n in zip(sequence.tolist(), offset.tolist(), lengths.tolist(), strict=True):
        out[s].append((o, n))
    return out


def first_fit_decreasing(lengths, most):
    room = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, r in enumerate(room) if r >= n), None)
        if at is None:
            room.append(most - n)
        else:
            room[at] -= n
    return len(room)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 63), min_size=1, max_size=200))
def test_plans_place_every_piece_once_and_waste_little(lengths):
    found = sequences(lengths, 64)
    for parts in found.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(found) <= first_fit_decreasing(lengths, 64)


def test_exact_triples_are_found():
    assert len(sequences([40, 15, 8, 1] * 50 + [30, 20, 10, 4] * 50, 64)) == 100


def test_documents_are_whole_unless_longer_than_a_sequence(spark):
    texts = ["word " * (i * 37 % 260) for i in range(400)] + [None, "", "long text " * 700, "Ünï <|endoftext|>"]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string, length int").repartition(5)
    pieces = pack(docs, tokenizer_path("byte_bpe_50k.json"), length=256).collect()
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    found, placed = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
        placed[p.sequence_id].append((p.offset, p.length))
    for i, text, *_ in rows:
        own = sorted(found[i], key=lambda p: p.piece)
        ids = b"".join(p.ids for p in own)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.piece for p in own] == list(range(len(own))) and all(p.length == 256 for p in own[1:])
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    for parts in placed.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(placed) <= first_fit_decreasing([p.length for p in pieces], 256)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "same")] * 3, "doc_id bigint, text string")
    pieces = pack(docs, tokenizer_path("byte_bpe_50k.json")).collect()
    assert len({(p.sequence_id, p.offset) for p in pieces}) == 3
    assert pack(docs.where("false"), tokenizer_path("byte_bpe_50k.json")).count() == 0
