"""Write web pages to WARC archives and read records back by byte range using a capture index."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwright.llm import warc_records as records
from lendwright.llm.batches import create_file, map_rows, open_file, qualify_path
from lendwright.llm.capture_index import CAPTURE_SCHEMA, CaptureIndex
from lendwright.llm.frames import lookup_join, shuffled_join
from lendwright.llm.warc_records import (
    Record,
    payload_digest,
    encode_target_uri,
    url_key,
)
from lendwright.operators.lineage import materialize_as_parquet

FILE_BYTES = 2**30

_PAGE_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory and return the captures.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    id (nulls last) is stored as a response and the rest as revisit records. Rows that tie for the
    smallest id are all stored as responses. Null HTML becomes an empty payload, and a null or empty
    URL becomes 'about:blank'.

    Task retries and speculative execution are safe: each attempt writes its own files, and only
    files listed in the committed ``captures`` table belong to the archive.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payloads = pages.selectExpr(
        "struct(page_id is null as unnumbered, bigint(page_id) as id, make_valid_utf8(url) as url) as page",
        "binary(coalesce(html, '')) as payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    by_content = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.min("page").alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    records_df = lookup_join(payloads, originals, ["content"], "left").selectExpr(
        "page.id",
        "page.url",
        "payload",
        "if(page.id <=> first.id, null, first) as original",
    )

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        while first_row := next(rows, None):
            filename = f"{uuid.uuid4().hex}.warc.gz"
            with create_file(f"{output_dir}/{filename}") as file:
                file.write(_build_warcinfo_record(filename, warc_date))
                for row in chain([first_row], rows):
                    member, *metadata = _build_page_record(*row, warc_date)
                    yield *metadata, file.tell(), file.write(
                        member
                    ), f"{output_dir}/{filename}"
                    if file.tell() >= file_bytes:
                        break

    map_rows(records_df, write_partition, CAPTURE_SCHEMA).write.parquet(
        f"{output_dir}/captures"
    )
    return spark.read.schema(CAPTURE_SCHEMA).parquet(f"{output_dir}/captures")


def scan_archives(files: DataFrame) -> DataFrame:
    """List the captures in existing archives for indexing. The ``file`` column holds fully qualified paths."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in rows:
            with open_file(path) as file:
                for offset, length, data in records.iter_gzip_members(file):
                    record = Record.parse(data)
                    if (
                        record_type := record.fields["warc-type"]
                    ) in records.CAPTURE_TYPES:
                        yield url_key(
                            _get_url(record)
                        ), record.digest, record_type, offset, length, path

    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return map_rows(
        files.select("file").dropna().distinct().repartition(num_partitions, "file"),
        scan_partition,
        CAPTURE_SCHEMA,
    )


def read_records(captures: DataFrame, index: CaptureIndex) -> DataFrame:
    """Read each capture's byte range and return its page with the full ``payload``.

    The other columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and
    ``payload_digest``, which is computed from the bytes read. A revisit record resolves to the payload
    of the matching response in the index, or to a null payload and digest if there is no match.
    """
    captures = materialize_as_parquet(
        captures.select("file", "offset", "length", "record_type"), "captures"
    )

    def build_lookup_prefixes(rows: Iterator[tuple]) -> Iterator[tuple]:
        read_record = _make_range_reader()
        for location in rows:
            revisit = read_record(*location)
            url = revisit.fields.get("warc-refers-to-target-uri", _get_url(revisit))
            yield location, f"{url_key(url)} {revisit.digest} response "

    def read_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        read_record = _make_range_reader()
        for record_location, source_location in rows:
            record = read_record(**record_location)
            payload = source_location and read_record(**source_location).payload
            digest = None if payload is None else payload_digest(payload)
            page_id = record.number("warc-page-id")
            refers_to = record.number("warc-refers-to-page-id")
            yield page_id, _get_url(record), record.fields[
                "warc-type"
            ], refers_to, digest, payload

    location = F.struct("file", "offset", "length")
    revisits = (
        captures.filter("record_type = 'revisit'")
        .drop("record_type")
        .sortWithinPartitions("file", "offset")
    )
    revisits = map_rows(
        revisits,
        build_lookup_prefixes,
        "own struct<file: string, offset: long, length: long>, prefix string",
    )
    revisits = materialize_as_parquet(revisits, "revisits")
    sources = (
        index.search(revisits).groupBy("prefix").agg(F.min(location).alias("source"))
    )
    resolved = shuffled_join(revisits, sources, ["prefix"], "left").select(
        "own", "source"
    )
    responses = captures.filter("record_type = 'response'").select(
        location.alias("own"), location.alias("source")
    )

    # Set the partition count explicitly to prevent size-based coalescing: rows are tiny, but each triggers a read.
    num_partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reads = (
        responses.unionByName(resolved)
        .repartitionByRange(num_partitions, "own")
        .sortWithinPartitions("own")
    )
    return map_rows(reads, read_pages, _PAGE_SCHEMA)


def _make_range_reader():
    """Return a function that reads a record by byte range. File handles are cached and closed on eviction."""
    open_cached = lru_cache(maxsize=16)(open_file)

    @lru_cache(maxsize=4)
    def read_record(file: str, offset: int, length: int) -> Record:
        return Record.parse(
            records.decompress(open_cached(file).read_at(length, offset))
        )

    return read_record


def _get_url(record: Record) -> str:
    return record.fields["warc-target-uri"].strip("<>")


def _required_fields(record_type: str, warc_date: str) -> dict[str, object]:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": warc_date,
    }


def _build_warcinfo_record(filename: str, warc_date: str) -> bytes:
    fields = _required_fields("warcinfo", warc_date) | {
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return records.build_compressed_record(
        fields, b"software: lendwright\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    warc_date: str,
) -> tuple:
    """Return a page's compressed record, URL key, payload digest and record type."""
    record_type = "revisit" if original else "response"
    digest = payload_digest(payload)
    fields = _required_fields(record_type, warc_date) | {
        "WARC-Target-URI": encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": records.REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["id"],
        }
    block = records.build_http_header(len(payload)) + (b"" if original else payload)
    return (
        records.build_compressed_record(fields, block),
        url_key(url),
        digest,
        record_type,
    )
