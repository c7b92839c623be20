"""Tests for lossless WARC round trips and consistent reads across split sizes. All pages are synthetic."""

import gzip
import random
from pathlib import Path

import pyarrow as pa
import pytest

from flowcast.llm import jobs, warc
from tests.comparison import records, to_sorted_tuples
from tests.llm import corpus

pytestmark = pytest.mark.side_by_side


def _make_warc_record(uri, payload):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {uri}\r\nContent-Length:\r\n {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def _read(data, range_bytes):
    reader = warc.ArchiveReader(pa.BufferReader(data))
    splits = (
        reader.records(start, start + range_bytes)
        for start in range(0, len(data), range_bytes)
    )
    return [
        (record["record_type"], record.get("url"), record.get("payload"))
        for split in splits
        for record in split
    ]


@pytest.mark.parametrize("range_bytes", [1, 97, 8192, 70_000, 10**7])
def test_nested_archives_are_not_parsed_as_records(range_bytes):
    rng = random.Random(1)
    nested_archive = b"".join(
        gzip.compress(_make_warc_record(f"inner{n}", rng.randbytes(3000)))
        for n in range(50)
    )
    payloads = [
        b"",
        b"\x1f\x8b\x08" * 50,
        nested_archive,
        gzip.compress(b"no record"),
        rng.randbytes(70_000),
        nested_archive[:7000],
    ]
    data = b"".join(
        gzip.compress(_make_warc_record(n, payload), compresslevel=0)
        for n, payload in enumerate(payloads)
    )
    assert _read(data, range_bytes) == [
        ("resource", str(n), payload) for n, payload in enumerate(payloads)
    ]


@pytest.mark.parametrize("range_bytes", [500, 9000, 100_000, 10**7])
def test_corrupt_members_are_reported_once_without_losing_other_records(range_bytes):
    rng = random.Random(2)
    members = [
        gzip.compress(_make_warc_record(n, rng.randbytes(5000))) for n in range(60)
    ]
    members[25] = members[25][:2000] + b"garbage" + members[25][2007:]
    members[59] = members[59][:-100]
    actual = [
        url or record_type
        for record_type, url, _ in _read(b"".join(members), range_bytes)
    ]
    assert actual == [warc.DAMAGED if n in (25, 59) else str(n) for n in range(60)]


def test_reads_multiple_records_from_one_gzip_member():
    assert _read(
        gzip.compress(_make_warc_record("a", b"1") + _make_warc_record("b", b"2")), 10
    ) == [
        ("resource", "a", b"1"),
        ("resource", "b", b"2"),
    ]


def test_edge_case_pages_round_trip(shuffling_spark, output_dir):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.very_long_text(),
        _make_warc_record("forged", b"x").decode(),
    ]
    pages = [(n, f"http://a.example/{n}", text) for n, text in enumerate(texts)]
    pages += [
        (None, None, "no id"),
        (50, "http://a.example/\r\nWARC-Type: x", "y" * 100),
        *[(51, "u", "z" * 100)] * 2,
    ]
    archive_dir = f"{output_dir}/with blank"
    manifest = records(
        warc.write_archives(corpus.table(shuffling_spark, "pages", pages), archive_dir)
    )
    assert sum(archive["records"] for archive in manifest) == len(pages)
    assert sum(archive["bytes"] for archive in manifest) == sum(
        file.stat().st_size for file in Path(archive_dir).iterdir()
    )

    result_df = warc.read_archives(
        shuffling_spark, archive_dir, range_bytes=5000
    ).select("record_type", "url", "payload")
    urls = [(url or "about:blank").replace("\r\n", "%0D%0A") for _, url, _ in pages]
    assert to_sorted_tuples(result_df) == sorted(
        ("response", url, (page[2] or "").encode()) for url, page in zip(urls, pages)
    )


def test_revisits_reference_first_page_when_payload_meets_min_size(
    shuffling_spark, tmp_path
):
    texts = ["é" * 50, "x" * 99, None, "", "hot " * 100, "hot " * 100, "hot " * 100]
    pages = [
        (500 - n, f"http://a.example/{n}", texts[n % len(texts)]) for n in range(900)
    ]
    data_dir = corpus.write_data_dir(shuffling_spark, tmp_path, pages=pages)
    corpus.assert_matches_sql(
        jobs.archive_pages(shuffling_spark, data_dir, tmp_path),
        "archive_pages",
        data_dir,
    )

    headers = [
        dict(row["warc_headers"])
        for row in records(warc.read_archives(shuffling_spark, f"{tmp_path}/archives"))
    ]
    response_page_ids = {
        row["warc-record-id"]: row["page-id"]
        for row in headers
        if row["warc-type"] == "response"
    }
    revisits = [row for row in headers if row["warc-type"] == "revisit"]
    assert revisits and all(
        response_page_ids[row["warc-refers-to"]] == row["refers-to-page-id"]
        for row in revisits
    )


def test_sample_archive_matches_reference_sql_and_rejects_overwrite(
    spark, sample_dir, output_dir
):
    corpus.assert_matches_sql(
        jobs.archive_pages(spark, sample_dir, output_dir), "archive_pages", sample_dir
    )
    with pytest.raises(FileExistsError):
        jobs.archive_pages(spark, sample_dir, output_dir)
