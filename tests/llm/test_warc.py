"""Tests for lossless WARC round trips and for capture index lookups against a full scan."""

import gzip
import io
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lendwright.llm import plans, statements
from lendwright.llm.capture_index import CaptureIndex
from lendwright.llm.warc import read_records, scan_archives, write_archives
from lendwright.llm.warc_records import (
    Record,
    build_compressed_record,
    iter_gzip_members,
    url_key,
)
from lendwright.sources.schemas import small_frame
from tests.llm.texts import fail_first_attempt, with_clashing_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}
HOSTS = ("a.org", "blog.a.org", "ab.org", "a.org:8080", "a.com")
# A third of these pages have the same URL and content.
CRAWL = [
    (
        (n, f"http://{HOSTS[n % 5]}/{n}", f"<p>{n}</p>")
        if n % 3
        else (n, "http://a.org/", "")
    )
    for n in range(600)
]


@pytest.fixture
def index(spark, tmp_path, settings) -> CaptureIndex:
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    captures = write_archives(
        small_frame(spark, CRAWL, PAGES_SCHEMA),
        f"{tmp_path}/the archive",
        file_bytes=20_000,
    )
    return CaptureIndex.build(captures, f"{tmp_path}/index", lines_per_block=7)


def read_page_ids(captures, index: CaptureIndex) -> list[int]:
    return sorted(row.page_id for row in read_records(captures, index).collect())


def test_plan_matches_reference_sql(spark, corpus_dir, corpus_sql):
    assert_same_rows(
        plans.archived_pages(spark, corpus_dir),
        corpus_sql(statements.ARCHIVED_PAGES_SQL),
    )


@pytest.mark.parametrize("min_revisit_bytes", [0, 1])
def test_edge_case_pages_round_trip(
    spark, tmp_path, without_broadcasts, min_revisit_bytes
):
    # The header lines embedded in a URL and a payload are synthetic test data.
    header_payload = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_url = "http://b.org/" + "x" * 5000
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.org/a b\r\nWARC-Type: x", header_payload),
        (4, long_url, "x" * 10**6),
    ]
    rows += [
        (5, long_url + "y", header_payload),
        (None, "no url", header_payload),
        (6, "http://c.org", "c"),
        (6, "http://c.org", "c"),
    ]
    pages = with_clashing_columns(small_frame(spark, rows, PAGES_SCHEMA))
    index = CaptureIndex.build(
        write_archives(pages, f"{tmp_path}/warc", min_revisit_bytes),
        f"{tmp_path}/index",
    )
    records = read_records(index.captures_of(pages), index).collect()

    original_ids = {5: 3, None: 3} | ({} if min_revisit_bytes else {2: 1})
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, _, html in rows
    ]
    actual = [
        (row.page_id, bytes(row.payload), row.record_type, row.refers_to)
        for row in records
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_finds_urls_and_domains_across_blocks_and_shards(spark, index):
    query_urls = [
        "https://WWW.a.org",
        "http://a.org/#top",
        "http://ab.org/2",
        "http://ab.org/",
        "http://zz.zz/",
    ]
    urls = small_frame(spark, zip(query_urls), {"url": "string"})
    assert read_page_ids(index.captures_of(urls), index) == sorted(
        [2, *range(0, 600, 3)]
    )
    domains = small_frame(spark, zip(["a.org", "blog.a.org"]), {"domain": "string"})
    assert read_page_ids(index.captures_under(domains), index) == [
        page_id for page_id, url, _ in CRAWL if "a.org" in url
    ]
    shards = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in Path(index.folder[5:]).glob("*.cdx.gz")
    ]
    assert max(map(len, shards)) < 150 and all(
        lines == sorted(lines) for lines in shards
    )


def test_lookup_reads_only_required_blocks(spark, index):
    for idx_path in Path(index.folder[5:]).glob("*.idx"):
        with idx_path.with_suffix(".cdx.gz").open("r+b") as cdx_file:
            for offset, _, first_line in (
                entry.split(" ", 2) for entry in idx_path.read_text().splitlines()
            ):
                if not first_line.startswith("org,ab)"):
                    cdx_file.seek(int(offset))
                    cdx_file.write(b"damaged")
    assert (
        index.captures_of(
            small_frame(spark, [("http://ab.org/47",)], {"url": "string"})
        ).count()
        == 1
    )


def test_archive_excludes_files_from_failed_task_attempts(spark, tmp_path):
    captures = write_archives(
        fail_first_attempt(small_frame(spark, CRAWL, PAGES_SCHEMA)),
        f"{tmp_path}/warc",
        file_bytes=20_000,
    )
    assert captures.count() == len(CRAWL)
    assert_same_rows(scan_archives(captures), captures)


def test_revisit_without_original_response_has_null_payload(spark, tmp_path):
    captures = write_archives(
        small_frame(spark, CRAWL[:4], PAGES_SCHEMA), f"{tmp_path}/warc"
    ).filter("record_type = 'revisit'")
    [row] = read_records(
        captures, CaptureIndex.build(captures, f"{tmp_path}/index")
    ).collect()
    assert row == (3, "http://a.org/", "revisit", 0, None, None)


def test_handles_empty_table(spark, tmp_path):
    small_frame(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert plans.archived_pages(spark, str(tmp_path)).collect() == []


@given(st.lists(st.binary(), min_size=1))
def test_record_blocks_round_trip_and_truncated_file_raises(blocks):
    data = b"".join(
        build_compressed_record({"WARC-Type": "resource"}, block) for block in blocks
    )
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: resource\r\n")
    assert [
        Record.parse(content).block
        for _, _, content in iter_gzip_members(io.BytesIO(data))
    ] == blocks
    with pytest.raises(ValueError, match="ends inside"):
        list(iter_gzip_members(io.BytesIO(data[:-1])))


@given(st.text())
def test_url_key_is_printable_ascii_without_spaces(url):
    assert all("!" <= character <= "~" for character in url_key(url))


def test_url_key_reverses_host_and_sorts_query_parameters():
    assert (
        url_key("https://me@WWW.Example.org:443/A?y=1&x=2#top")
        == "org,example)/a?x=2&y=1"
    )
