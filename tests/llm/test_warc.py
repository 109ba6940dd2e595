"""Web archives: exact round trips, revisits and single reads."""

from __future__ import annotations

import base64
import hashlib
import io

import pytest
import zstandard
from pyarrow import fs
from pyspark.sql import functions as F

from conformer.llm import warc
from conformer.session import new_work_dir

DATE = "2024-01-02T03:04:05Z"
# Made-up pages: copies, empty ones, line ends that look like record ends, and a long one.
HTML = ["<p>a</p>", None, "", "<p>a</p>", "x\r\n\r\nWARC/1.1\r\n\r\n", "é日本\n", "<p>a</p>", *["<b>many</b>"] * 60, "long " * 500_000]
PAGES = [(k + 5, None if k == 2 else f"http://made.up/{k}\r\nX: é", h, "n") for k, h in enumerate(HTML)]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, sha1 string").repartition(3)


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize("least", [0, 9])
def test_archives_return_what_was_written(spark, pages, least, monkeypatch):
    monkeypatch.setattr(warc, "FREQUENT_SHARE", 5)
    folder = new_work_dir(spark, "archive")
    index = warc.write_archive(pages, folder, DATE, least)
    rows = {int(r.page_id): r for r in warc.read_archive(spark, folder).collect()}
    assert len(rows) == len(PAGES) == index.count()
    first = {}
    for page, url, html, _ in PAGES:
        payload, row = (html or "").encode(), rows[page]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), _digest(html))
        original = first.setdefault(payload, page) if len(payload) >= least else page
        if original == page:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", str(original), None)
        assert row.url == (url or "about:blank").replace("\r\n", "%0D%0A")


def test_single_records_and_plain_decompression(spark, pages):
    folder = new_work_dir(spark, "archive")
    index = warc.write_archive(pages, folder, DATE)
    some = {int(r.page_id): r for r in warc.fetch_records(index.where(F.col("page_id").isin("5", "9", "10", "30")), folder).collect()}
    assert sorted(some) == [5, 9, 10, 30] and bytes(some[10].payload).decode() == HTML[5] and some[30].record_type == "revisit"
    files, path = fs.FileSystem.from_uri(f"{folder}/bundles")
    found = 0
    for name in {r.bundle for r in index.select("bundle").collect()}:
        with files.open_input_file(f"{path}/{name}") as file:
            whole = file.read()
        found += len(list(warc.parse_records(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(whole), read_across_frames=True).read())))
    assert found == len(PAGES)


def test_no_pages_give_an_empty_archive(spark, pages):
    folder = new_work_dir(spark, "archive")
    assert warc.write_archive(pages.limit(0), folder, DATE).count() == warc.read_archive(spark, folder).count() == 0
