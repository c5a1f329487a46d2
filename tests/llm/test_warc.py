"""Test writing, normalising and reading WARC archives. All pages and records are synthetic."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airtime.llm.queries import archived_pages
from airtime.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.build import make_arrow_table, make_df
from tests.compare import records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, table

PAGES_SCHEMA = "page_id long, url string, html string, payload string, first_id long"
FAKE_WARC_RECORD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"


def record(block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type:  x\r\nNote: a\r\n b\r\nCONTENT-LENGTH: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


def expected_rows(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        rows.append((page_id, len(payload), digest, *type_and_ref))
    return rows


def test_writes_each_record_as_an_indexed_gzip_member(spark, tmp_path):
    blocks = [
        b"",
        FAKE_WARC_RECORD.encode(),
        random.Random(1).randbytes(5_000_000),
        b"last",
    ]
    source = tmp_path / "in put"
    target = tmp_path / "out put"
    source.mkdir()
    uncompressed = b"".join(map(record, blocks))
    (source / "crawl.warc.gz").write_bytes(gzip.compress(uncompressed, 1))
    for _ in range(2):
        (report,) = records(normalise_archives(spark, str(source), str(target)))
    archive = (target / report["archive"]).read_bytes()
    assert (report["records"], report["bytes"], report["error"]) == (
        4,
        len(archive),
        None,
    )
    assert gzip.decompress(archive) == uncompressed and len(list(target.iterdir())) == 2

    index_df = read_index(spark, str(target))
    members = [
        archive[offset : offset + length]
        for offset, length in values(index_df, "offset", "length")
    ]
    assert list(map(gzip.decompress, members)) == list(map(record, blocks))
    fetched = records(
        read_records(index_df.filter("offset > 0"), str(target)).orderBy("offset")
    )
    assert [row["payload"] for row in fetched] == blocks[1:]
    assert dict(fetched[0]["headers"])["note"] == "a b"


def test_reports_corrupt_files_and_keeps_their_valid_records(spark, tmp_path, target):
    valid_record = record(b"good")
    random_bytes = random.Random(1).randbytes(100_000)
    files = {
        "cut": gzip.compress(valid_record + record(random_bytes))[:50_000],
        "short": gzip.compress(valid_record + record(b"abcdef")[:-7]),
        "headless": gzip.compress(valid_record + b"WARC/1.0\r\nWARC-Type: x"),
        "boastful": gzip.compress(
            valid_record + b"WARC/1.0\r\nContent-Length: 99999999999999\r\n\r\nx"
        ),
        "text": gzip.compress(valid_record + b"hello"),
        "plain": valid_record,
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content)
    reports = records(normalise_archives(spark, str(tmp_path / "in"), target))
    recovered_counts = {
        Path(row["source"]).name: row["records"] for row in reports if row["error"]
    }
    assert recovered_counts == dict.fromkeys(files, 1) | {"plain": 0}
    assert (
        values(read_records(read_index(spark, target), target), "payload")
        == [b"good"] * 5
    )


@pytest.mark.parametrize("broadcast_limit", [0, 10])
def test_only_duplicates_meeting_min_size_become_revisit_records(
    spark, tmp_path, target, broadcast_limit
):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (4, "u", "abc"),
        (3, "u", "abc"),
        (None, "u", "abc"),
    ]
    streams_dir = str(tmp_path / "streams")
    write_archives(
        make_df(PAGES_SCHEMA, *pages),
        streams_dir,
        revisit_from=3,
        broadcast_limit=broadcast_limit,
    )
    normalise_archives(spark, streams_dir, target)
    rows = records(read_records(read_index(spark, target), target))
    rows_by_page_id = {
        dict(row["headers"]).get("page-id"): dict(row["headers"]) | row for row in rows
    }
    payloads = {page_id: row["payload"] for page_id, row in rows_by_page_id.items()}
    assert payloads == {"1": b"ab", "2": b"ab", "3": b"abc", "4": b"", None: b"abc"}
    assert (
        rows_by_page_id["4"]["warc-refers-to"] == rows_by_page_id["3"]["warc-record-id"]
    )


@pytest.mark.parametrize("count", [0, 26])
def test_edge_case_pages_round_trip(spark, tmp_path, count):
    urls = [None, "", "http://a.example/é b\r\nContent-Length: 0\r\n\r\n"]
    texts = [*EDGE_CASE_TEXTS, FAKE_WARC_RECORD, "<p>é</p>" * 1_000_000] * 2
    pages = [(50 - n, urls[n % 3], text) for n, text in enumerate(texts)]
    pages = (pages + [pages[0], pages[-1]])[:count]
    pq.write_table(make_arrow_table(PAGES_SCHEMA, pages), tmp_path / "pages.parquet")
    assert values(archived_pages(spark, str(tmp_path))) == expected_rows(pages)


def test_sample_pages_round_trip(spark, sample):
    pages = [tuple(row.values()) for row in table(sample, "pages")]
    assert values(archived_pages(spark, sample)) == expected_rows(pages)
