"""Archives written, normalised and read back. The pages are made up for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from pathlib import Path

import pytest

from skytally.llm import warc

LONG = "x\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 90_000
PAGES = [
    (1, "https://a.invalid/", "<p>same</p>"), (2, "https://a.invalid/2", "<p>same</p>"), (3, "https://a.invalid/\r\nWARC-Type: revisit", "Straße 早 \r\n\r\n"),
    (4, None, None), (5, "u", ""), (7, "u", LONG), (8, "u", LONG), (None, "u", "<p>same</p>"), (9, "u", "<p>once</p>"),
]


def _digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 5])
def test_pages_come_back_as_responses_and_revisits(spark, tmp_path, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, kept string").repartition(3)
    raw, folder = f"file:{tmp_path}/raw", f"file:{tmp_path}/out"
    warc.write_archives(pages, raw, least_bytes=least)
    index = warc.normalise(spark, raw, folder)
    got = {(None if r["record_id"] == "urn:page:" else int(r["record_id"][9:])): r for r in warc.read_records(index, folder).collect()}
    assert set(got) == {p[0] for p in PAGES}
    for own, url, html in PAGES:
        text = html or ""
        alike = [i for i, _, h in PAGES if (h or "") == text and i is not None]
        revisit = own != max(alike) and len(text.encode()) >= least
        row = got[own]
        assert row["type"] == ("revisit" if revisit else "response") and row["payload_digest"] == "sha1:" + _digest(text)
        assert row["payload"] == (None if revisit else text.encode()) and row["refers_to"] == (f"urn:page:{max(alike)}" if revisit else None)
    for file in Path(tmp_path, "raw").glob("*.gz"):
        again = Path(tmp_path, "out", file.name.replace(".txt.gz", ".warc.gz"))
        assert gzip.decompress(file.read_bytes()) == gzip.decompress(again.read_bytes())


def test_no_pages_give_an_empty_index(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/raw")
    assert warc.normalise(spark, f"{tmp_path}/raw", f"{tmp_path}/out").count() == 0


def _archive(*bodies):
    return [b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(b), b) for b in bodies]


@pytest.mark.parametrize("chunk", [7, 1 << 20])
def test_streams_of_one_or_many_members_become_equal(monkeypatch, chunk):
    monkeypatch.setattr(warc, "CHUNK", chunk)
    records = _archive(b"one", b"", b"three \r\n\r\n" * 50)
    whole, apart = gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))
    out = []
    for data in (whole, apart):
        target = io.BytesIO()
        index = list(warc.members(io.BytesIO(data), target, "a", 6))
        out.append(target.getvalue())
        assert [gzip.decompress(out[-1][e["offset"] :][: e["length"]]) for e in index] == records
    assert out[0] == out[1]


@pytest.mark.parametrize("cut", [-1, -12, 40])
def test_archives_that_are_cut_off_are_refused(cut):
    data = gzip.compress(b"".join(_archive(bytes(range(256)) * 3)))[:cut]
    with pytest.raises(ValueError, match="ends within"):
        list(warc.members(io.BytesIO(data), io.BytesIO(), "a", 6))
    with pytest.raises(ValueError, match="something else"):
        list(warc.members(io.BytesIO(gzip.compress(b"plain text\r\n\r\n")), io.BytesIO(), "a", 6))
