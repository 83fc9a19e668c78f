import random

import tiktoken

from offerforge.llm.bpe import PieceEncoder, decode, encode, read_ranks
from offerforge.llm.tokens import PATTERN, tokenizer_path
from tests.llm.test_packing import ODD_TEXTS

RANKS = "byte_bpe_multi_50k.tiktoken"


def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=read_ranks(tokenizer_path(RANKS)), special_tokens={})


def test_ids_equal_those_of_the_library(spark):
    known = library()
    letters = random.Random(3)
    texts = [*ODD_TEXTS, " ".join(ODD_TEXTS), None] + ["".join(letters.choices("abehilnrst é,'\n", k=200)) for _ in range(50)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    for r in decode(encode(docs, tokenizer_path(RANKS)), tokenizer_path(RANKS)).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text), text
        assert bytes(r.decoded) == text.encode()


def test_a_very_long_piece():
    piece = "".join(random.Random(4).choices("abcdeinorst", k=60_000))
    assert PieceEncoder(read_ranks(tokenizer_path(RANKS)))(piece.encode()) == library().encode_ordinary(piece)


def test_short_pieces_encoded_together():
    choice = random.Random(5)
    pieces = ["".join(choice.choices("aaaabcdeinorst\u00e9", k=choice.randrange(1, 150))) for _ in range(3_000)]
    known = library()
    made = PieceEncoder(read_ranks(tokenizer_path(RANKS))).encode_all([p.encode() for p in pieces])
    assert [list(memoryview(ids).cast("I")) for ids in made] == [known.encode_ordinary(p) for p in pieces]
