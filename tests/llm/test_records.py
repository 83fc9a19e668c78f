import struct

import numpy as np

from offerforge.llm.records import masked_crc32c, parse_payload, payload, read_records, record_index, write_records
from offerforge.llm.tokens import TextEncoder, read_tokenizer, tokenizer_path
from offerforge.session import new_work_dir


def test_checksums_match_published_values():
    mask = lambda c: ((c >> 15 | c << 17) + 0xA282EAD8) & 0xFFFFFFFF
    texts = [bytes(32), b"\xff" * 32, bytes(range(32)), bytes(range(31, -1, -1))]
    assert masked_crc32c(texts).tolist() == [mask(c) for c in (0x8A9136AA, 0x62A8AB43, 0x46DD794E, 0x113FDB5C)]
    long = np.random.default_rng(0).bytes(4 * 1000)
    assert masked_crc32c([long, long[:4], long])[0] == masked_crc32c([long])[0]


def test_narrow_and_wide_ids():
    for ids in ([1], [1, 65_535, 3], [1, 65_536], []):
        data = struct.pack(f"<{len(ids)}I", *ids)
        assert len(payload(7, data)) % 4 == 0
        assert parse_payload(payload(7, data)) == (7, len(ids), data)
        assert parse_payload(payload(None, data)) == (None, len(ids), data)


def test_round_trip_in_order_of_ids(spark):
    texts = {i: f"text {i} " * (i % 50) for i in range(500)} | {500: None, 501: "", 502: "word " * 20_000}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, start string").repartition(7)
    path = new_work_dir(spark, "test-records")
    write_records(docs, path, tokenizer_path("byte_bpe_50k.json"))
    index = record_index(spark, path)
    found = {r.id: r for r in read_records(index, path).collect()}
    encode, start = TextEncoder(read_tokenizer(tokenizer_path("byte_bpe_50k.json"))), 0
    for i in sorted(texts):
        assert found[i].ids == encode(texts[i]) + struct.pack("<I", 2)
        assert (found[i].start, found[i].n_tokens) == (start, len(found[i].ids) // 4)
        start += found[i].n_tokens
    some = read_records(index.where("id % 100 = 7"), path).collect()
    assert {r.id: r.ids for r in some} == {i: found[i].ids for i in range(7, 500, 100)}


def test_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "b"), (3, "b"), (-1, None)], "doc_id bigint, text string")
    path = new_work_dir(spark, "test-records")
    write_records(docs, path, tokenizer_path("byte_bpe_50k.json"))
    found = read_records(record_index(spark, path), path).collect()
    assert sorted((r.start, r.id, r.n_tokens) for r in found if r.id is not None) == [(2, -1, 1), (3, 3, 2), (5, 3, 2)]
    assert [(r.start, r.id) for r in found if r.id is None] == [(0, None)]
