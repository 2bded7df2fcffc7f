"""Round-trip tests for reading and writing WARC archives. All pages and archives are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from itertools import accumulate, groupby

import pytest
from pyspark.errors import PythonException

from scorewright.llm import queries
from scorewright.llm.warc import (
    CrawlConfig,
    extract_page_id,
    read_warc_chunks,
    summarise_records,
    write_warc,
    write_warc_chunks,
)
from scorewright.runtime import create_small_df
from tests.llm.corpus import (
    LONG_TEXT,
    get_min_text_per_id,
    run_reference_query,
    with_clashing_columns,
)
from tests.support import assert_rows, collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
DATE = "2020-01-01T00:00:00Z"
PAGES = [
    (1, "http://example.org/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.org/ü \r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (5, "http://example.org/long", LONG_TEXT),
    (6, "http://example.org/long?again", LONG_TEXT),
    (7, "http://example.org/whole-chunks", "é" * 1000),
    (8, "http://example.org/b", "second"),
    (8, "http://example.org/a", "first"),
    (None, "http://example.org/nameless", "left out"),
    *[
        (page_id, "http://example.org/", "<p>same</p>")
        for page_id in (-9, 1, *range(100, 140))
    ],
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_payloads_round_trip_in_chunks_with_running_digests(
    spark, tmp_path, as_on_a_cluster
):
    archive_dir = str(tmp_path / "with space")
    config = CrawlConfig(
        "test crawl", DATE, revisit_from_bytes=1, chunk_bytes=1000, file_bytes=50
    )
    files = write_warc(
        with_clashing_columns(create_small_df(spark, PAGES, SCHEMA)),
        archive_dir,
        config,
    ).collect()
    payloads = {
        key: html.encode()
        for key, html in get_min_text_per_id(
            (key, html) for key, _, html in PAGES
        ).items()
    }
    assert sum(file.n_records for file in files) == len(payloads) and len(files) > 8

    canonical_ids = {
        key: min(k for k in payloads if payloads[k] == payload) if payload else key
        for key, payload in payloads.items()
    }
    chunks_df = read_warc_chunks(spark, archive_dir, chunk_bytes=500)
    columns = [
        extract_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to"),
    ]
    type_and_ref_by_id = {
        key: ("response", None) if key == canonical_id else ("revisit", canonical_id)
        for key, canonical_id in canonical_ids.items()
    }
    expected = [
        (key, len(payload), digest(payload), *type_and_ref_by_id[key])
        for key, payload in payloads.items()
    ]
    assert_rows(summarise_records(chunks_df).select(columns), expected)

    responses_df = chunks_df.where("record_type = 'response'").withColumn(
        "page_id", extract_page_id("record_id")
    )
    for page_id, rows in groupby(
        responses_df.orderBy("page_id", "chunk_no").collect(), lambda row: row.page_id
    ):
        data, digests = zip(
            *((row.data, row.digest_so_far) for row in rows), strict=True
        )
        assert b"".join(data) == payloads[page_id] and max(map(len, data)) <= 500
        assert list(digests) == [digest(prefix) for prefix in accumulate(data)]


def test_copies_oversized_record_between_archives_in_chunks(spark, tmp_path):
    pages_df = create_small_df(
        spark, [page for page in PAGES if page[0] in (2, 3, 5, 6)], SCHEMA
    )
    source_dir = str(tmp_path / "first")
    target_dir = str(tmp_path / "second")
    config = CrawlConfig("c", DATE, chunk_bytes=1000)
    write_warc(pages_df, source_dir, config)
    chunks_df = read_warc_chunks(spark, source_dir, chunk_bytes=1000).repartition(
        5, "digest_so_far"
    )
    assert chunks_df.where("length(data) > 1000").isEmpty()
    write_warc_chunks(chunks_df, target_dir, config)

    copied_df = read_warc_chunks(spark, target_dir)
    long_payload = LONG_TEXT.encode()
    columns = [
        extract_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to"),
    ]
    expected = [(2, b"", "response", None), (3, b"", "revisit", 2)]
    expected += [(5, long_payload, "response", None), (6, long_payload, "revisit", 5)]
    summaries = [
        (key, len(payload), digest(payload), *type_and_ref)
        for key, payload, *type_and_ref in expected
    ]
    assert_rows(summarise_records(copied_df).select(columns), summaries)
    assert (
        b"".join(
            data
            for _, data in collect_sorted_rows(copied_df.select("chunk_no", "data"))
        )
        == long_payload
    )
    with pytest.raises(PythonException, match="do not add up"):
        write_warc_chunks(
            chunks_df.where("chunk_no <> 7"), str(tmp_path / "third"), config
        )


def test_writes_each_record_as_one_gzip_member_in_standard_format(spark, tmp_path):
    pages_df = create_small_df(
        spark, [(1, "http://example.org/a b", "hi"), (2, None, "hi")], SCHEMA
    )
    (file,) = write_warc(pages_df, str(tmp_path), CrawlConfig("c", DATE)).collect()
    decompressor = zlib.decompressobj(wbits=31)
    assert decompressor.decompress((tmp_path / file.file).read_bytes()).decode().split(
        "\r\n"
    ) == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:crawl:c:page:1>",
        f"WARC-Date: {DATE}",
        "WARC-Target-URI: http://example.org/a%20b",
        f"WARC-Payload-Digest: sha1:{digest(b'hi')}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        *["", "hi", "", ""],
    ]
    assert b"\r\nWARC-Refers-To: <urn:crawl:c:page:1>\r\n" in gzip.decompress(
        decompressor.unused_data
    )


def test_reads_third_party_archives_and_detects_corruption(spark, tmp_path):
    archive = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 3\r\n\r\na:b\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nWARC-Payload-Digest: sha1:WRONG\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(archive)
    summaries_df = summarise_records(read_warc_chunks(spark, str(tmp_path)))
    actual_df = summaries_df.select("record_type", "payload_digest", "digest_ok")
    assert_rows(
        actual_df,
        [("warcinfo", digest(b"a:b"), None), ("resource", digest(b"hello"), False)],
    )
    (tmp_path / "plain.warc").write_bytes(archive[:-6])
    with pytest.raises(PythonException, match="cut short"):
        summaries_df.collect()


def test_sample_data_round_trip_matches_reference_sql(spark, sample_dir):
    assert_rows(
        queries.warc_roundtrip(spark, sample_dir),
        run_reference_query("warc_roundtrip", "pages", sample_dir),
    )


def test_empty_input_writes_no_archive(spark, tmp_path):
    assert write_warc(
        create_small_df(spark, [], SCHEMA), str(tmp_path), CrawlConfig("c", DATE)
    ).isEmpty()
    assert read_warc_chunks(spark, str(tmp_path)).collect() == []
