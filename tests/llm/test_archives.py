import hashlib
import io

import pyarrow.fs
import pytest
import zstandard

from offerforge.llm import archives
from offerforge.llm.archives import archive_index, parse, read_archives, seek_table, write_archives
from offerforge.llm.tasks import open_store
from offerforge.session import new_work_dir


def test_round_trip_with_revisits(spark):
    page = "<html>" + "é" * 100 + "</html>"
    html = {1: "short", 2: "short", 9: page, 4: page, 7: page, 5: None, 6: "", 8: "<p>\r\n\r\nWARC/1.1\r\n\r\n" * 20_000, 3: page + " "}
    pages = spark.createDataFrame([(i, None if i == 1 else f"https://a.example/{i}?q=a b", h, "x") for i, h in html.items()],
                                  "page_id bigint, url string, html string, digest string").repartition(3)
    path = new_work_dir(spark, "test-archives")
    write_archives(pages, path)
    index = archive_index(spark, path)
    found = {r.page_id: r for r in read_archives(index, path).collect()}
    assert set(found) == set(html)
    for i, h in html.items():
        data = (h or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        revisit = i in (7, 9)
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 4) if revisit else ("response", None))
        assert found[i].payload == (None if revisit else data)
        assert found[i].url == (None if i == 1 else f"https://a.example/{i}?q=a b")
    assert [r.page_id for r in read_archives(index.where("page_id = 8"), path).where("page_id = 8").collect()] == [8]

    # any Zstandard reader can read a whole file, and its seek table leads to each frame
    store, folder = open_store(path + "/warc")
    names = [f.path for f in store.get_file_info(pyarrow.fs.FileSelector(folder))]
    whole = 0
    for name in names:
        data = store.open_input_file(name).readall()
        text = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read()
        at = 0
        while at < len(text):
            head, _, at = parse(text, at)
            whole += 1
        start = place = 0
        for size, full in seek_table(data):
            assert zstandard.ZstdDecompressor().decompress(data[start:start + size]) == text[place:place + full]
            start, place = start + size, place + full
    assert whole == len(html)


@pytest.mark.parametrize("damaged", ["<p>other</p>", "<p>longer page</p>"])
def test_damaged_payloads_are_errors(spark, monkeypatch, damaged):
    # the damage is made up for this test: each record is written with a payload that its headers don't describe
    path = new_work_dir(spark, "test-archives")
    whole = archives.record

    def record(page_id, url, payload, *stated):
        return whole(page_id, url, damaged.encode(), *stated)

    with monkeypatch.context() as changed:
        changed.setattr(archives, "record", record)
        write_archives(spark.createDataFrame([(1, "https://a.example/", "<p>whole</p>")], "page_id bigint, url string, html string"), path)
    with pytest.raises(Exception, match="damaged payload of <urn:page:1>"):
        read_archives(archive_index(spark, path), path).collect()


def test_no_pages(spark):
    path = new_work_dir(spark, "test-archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert read_archives(archive_index(spark, path), path).count() == 0
