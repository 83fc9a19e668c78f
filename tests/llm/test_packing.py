import struct
from collections import defaultdict

from tokenizers import Tokenizer

from offerforge.llm.packing import pack
from offerforge.llm.tokens import TextEncoder, read_tokenizer, tokenizer_path

# texts made up for the tests: odd white space, control characters, accents, special tokens' strings
ODD_TEXTS = ["", " ", "\n\n", "a", " two  spaces ", "tab\tand\r\nlines\n", "it's we'll 'S", "Ünï cödé É é", "x\x1cy \x1f z", "a\x85b c　d",
             "<|endoftext|> text", "12 345,6!!", "word" * 400, "İΣΑΣ ς", "日本語 テキスト", "😀 a😀b", "a b", "end \n"]


def test_word_by_word_ids_equal_those_of_the_library():
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encode = TextEncoder(read_tokenizer(tokenizer_path(name)))
        library = Tokenizer.from_file(tokenizer_path(name))
        library.encode_special_tokens = True
        for text in [*ODD_TEXTS, " ".join(ODD_TEXTS)]:
            ids = library.encode(text, add_special_tokens=False).ids
            assert list(struct.unpack(f"<{len(ids)}I", encode(text))) == ids, text


def test_pieces_rebuild_every_document(spark):
    rows = [(i, " ".join(["alpha", "beta", "gamma"] * (i * 7 % 90)), "kept out") for i in range(300)]
    rows += [(300, None, "x"), (None, "no id", "x"), (5, rows[5][1], "x"), (301, "long " * 1000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(5)
    pieces = pack(docs, tokenizer_path("word_bpe_49k.json"), length=256, open_windows=16).collect()
    encode = TextEncoder(read_tokenizer(tokenizer_path("word_bpe_49k.json")))
    expected, found, sequences = defaultdict(list), defaultdict(dict), defaultdict(list)
    for i, text, _ in rows:
        expected[i].append(encode(text) + b"\2\0\0\0")
    for p in pieces:
        assert p.length == len(p.ids) // 4 <= 256
        found[p.doc_id].setdefault(p.start, []).append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, texts in expected.items():
        total = sum(len(q.ids) for ps in found[i].values() for q in ps)
        assert total == sum(map(len, texts))
        if len(texts) == 1:
            assert b"".join(found[i][s][0].ids for s in sorted(found[i])) == texts[0]
            assert all(q.doc_tokens == len(texts[0]) // 4 for ps in found[i].values() for q in ps)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    tokens = sum(p.length for p in pieces)
    assert tokens / (256 * len(sequences)) > 0.95


def test_empty_table_packs_to_nothing(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack(docs, tokenizer_path("word_bpe_49k.json")).count() == 0
