"""Read and write WARC 1.1 archives through a table of payload chunks.

Payloads are shuffled, and streamed between Spark and the files, only as numbered chunks of bounded size with a running
digest. Converting between an archive and the chunk table never loads a whole record into memory. A page table stores
each payload in a single cell, which is chunked in the scan stage. Each record is a separate gzip member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    floor,
    length,
    lit,
    regexp_extract,
    sequence,
    sha1,
    sha2,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorewright.llm.arrays import (
    SLICE_BYTES,
    Batches,
    slice_by_bytes,
    use_small_batches,
)
from scorewright.llm.files import (
    list_files,
    create_empty_folder,
    open_file,
    publishing,
    split_into_files,
)
from scorewright.llm.identity import deduplicate_by_key
from scorewright.operators.joins import anti_join, lookup_join
from scorewright.runtime import stash

CHUNK_BYTES = 1 << 16
CHUNK_SCHEMA = """
    path string, record_no bigint, record_id string, record_type string, target_uri string, warc_date string,
    refers_to string, declared_bytes bigint, declared_digest string,
    chunk_no bigint, is_last boolean, bytes_so_far bigint, digest_so_far string, data binary"""

Record = dict[str, Any]

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 20
_BATCH_ROWS = 4096


@dataclass(frozen=True)
class CrawlConfig:
    """Settings for archiving a set of pages.

    ``name`` makes the record ids unique and ``date`` is the WARC-Date of every record. Payloads of at least
    ``revisit_from_bytes`` are deduplicated: one copy is stored and the duplicates become revisit records. Output
    rolls over to a new file after about ``file_bytes`` of payload.
    """

    name: str
    date: str
    revisit_from_bytes: int = 0
    chunk_bytes: int = CHUNK_BYTES
    file_bytes: int = 1 << 30
    gzip_level: int = 3

    def record_id(self, page_id: Column | str) -> Column:
        """Return the WARC-Record-ID of a page, or null if ``page_id`` is null."""
        return concat(
            lit(f"<urn:crawl:{quote(self.name, safe='')}:page:"), page_id, lit(">")
        )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record id generated by :class:`CrawlConfig`; return null for other ids."""
    return regexp_extract(record_id, r":page:(-?\d+)>$", 1).try_cast("bigint")


def write_warc(pages: DataFrame, folder: str, crawl: CrawlConfig) -> DataFrame:
    """Archive ``(page_id, url, html)`` rows in a new ``folder`` and return each ``file`` with its ``n_records``.

    Among pages with identical payloads, the one with the smallest id becomes the response record. Null html is written
    as an empty payload, a missing url becomes ``about:blank``, and characters not allowed in a header are
    percent-encoded. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the minimum html.
    Other columns are dropped, and empty input produces no files.
    """
    folder = create_empty_folder(pages.sparkSession, folder)
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    )
    payloads = pages.select(
        "page_id",
        "url",
        coalesce(col("html").cast("binary"), lit(b"")).alias("payload"),
    )
    metadata = payloads.select(
        "page_id",
        col("url").alias("target_uri"),
        length("payload").cast("bigint").alias("payload_bytes"),
        unhex(sha1("payload")).alias("sha1"),
        unhex(sha2("payload", 256)).alias("sha256"),
    )
    metadata = stash(metadata)
    revisits = _find_revisits(metadata, crawl)
    headers = metadata.join(revisits, "page_id", "left").select(
        col("page_id").alias("record"),
        crawl.record_id("page_id").alias("record_id"),
        when(col("original").isNull(), "response")
        .otherwise("revisit")
        .alias("record_type"),
        "target_uri",
        crawl.record_id("original").alias("refers_to"),
        "payload_bytes",
        _base32_column("sha1").alias("payload_digest"),
    )
    chunk_numbers = sequence(
        lit(0), floor((length("payload") - 1) / crawl.chunk_bytes).cast("int")
    )
    exploded = payloads.where("length(payload) > 0").withColumn(
        "chunk_no", explode(chunk_numbers)
    )
    data = substring(
        "payload", col("chunk_no") * crawl.chunk_bytes + 1, crawl.chunk_bytes
    ).alias("data")
    response_chunks = anti_join(
        exploded.select("page_id", "chunk_no", data), revisits, ["page_id"], "chunk_no"
    )
    return _write_records(
        headers, response_chunks.withColumnRenamed("page_id", "record"), folder, crawl
    )


def write_warc_chunks(chunks: DataFrame, folder: str, crawl: CrawlConfig) -> DataFrame:
    """Write the responses and revisits of a :func:`read_warc_chunks` table to a new archive, like :func:`write_warc`.

    Use this to filter, merge or split archives. Rows may be in any order. Each record keeps its id, target URI,
    reference and payload, and gets the crawl's date and HTTP headers. A missing non-final chunk raises an error.
    """
    record_key = struct("path", "record_no").alias("record")
    header_cols = [
        "record_id",
        "record_type",
        "target_uri",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ]
    headers = (
        summarise_records(chunks)
        .where("record_type IN ('response', 'revisit')")
        .select(record_key, *header_cols)
    )
    response_chunks = chunks.where("record_type = 'response'").select(
        record_key, "chunk_no", "data"
    )
    return _write_records(
        headers,
        response_chunks,
        create_empty_folder(chunks.sparkSession, folder),
        crawl,
    )


def read_warc_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in ``folder`` into a chunk table, including those from other tools.

    Every record has at least one row. ``data`` holds up to ``chunk_bytes`` of the payload (the record block after any
    HTTP headers). ``bytes_so_far`` and ``digest_so_far`` (base32 SHA-1) are cumulative through the end of the chunk,
    so the ``is_last`` row describes the whole payload. A corrupt or truncated file raises an error.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    read_partition = partial(_read_task, chunk_bytes, to_arrow_schema(schema))
    return list_files(spark, folder, "*.{warc,warc.gz}").mapInArrow(
        read_partition, schema
    )


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record of a chunk table, without a shuffle.

    ``payload_bytes`` and ``payload_digest`` are computed from the payload; for a revisit they are the values it
    declares for the original payload. ``digest_ok`` compares the computed and declared digests when both exist.
    """
    is_revisit = col("record_type") == "revisit"
    return chunks.where("is_last").select(
        "path",
        "record_no",
        "record_id",
        "record_type",
        "target_uri",
        "warc_date",
        "refers_to",
        when(is_revisit, col("declared_bytes"))
        .otherwise(col("bytes_so_far"))
        .alias("payload_bytes"),
        when(is_revisit, col("declared_digest"))
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        when(~is_revisit, col("digest_so_far") == col("declared_digest")).alias(
            "digest_ok"
        ),
        (col("chunk_no") + 1).alias("n_chunks"),
    )


def _find_revisits(metadata: DataFrame, crawl: CrawlConfig) -> DataFrame:
    """Map each duplicate page to its ``original``. Payloads are compared by SHA-256 because SHA-1 can collide."""
    digests = metadata.where(col("payload_bytes") >= crawl.revisit_from_bytes).select(
        "page_id", "sha256"
    )
    digest_groups = digests.groupBy("sha256").agg(
        F.min("page_id").alias("original"), F.count("*").alias("pages")
    )
    duplicates = lookup_join(
        digests, digest_groups.where("pages > 1"), ["sha256"], "page_id", "inner"
    )
    return stash(duplicates.where("page_id <> original").select("page_id", "original"))


def _base32_column(digest: str) -> Column:
    @arrow_udf("string")
    def encode(digests: pa.Array) -> pa.Array:
        return pa.array(map(_encode_base32, digests.to_pylist()), pa.string())

    return encode(digest)


def _write_records(
    headers: DataFrame, chunks: DataFrame, folder: str, crawl: CrawlConfig
) -> DataFrame:
    """Co-locate each record's header and chunks in one shuffle and write them. Headers sort first (null chunk_no)."""
    use_small_batches(headers.sparkSession)
    rows = headers.unionByName(chunks, allowMissingColumns=True)
    sorted_rows = rows.repartition("record").sortWithinPartitions("record", "chunk_no")
    return stash(
        sorted_rows.mapInArrow(
            partial(_write_task, folder, crawl), "file string, n_records bigint"
        )
    )


def _write_task(folder: str, crawl: CrawlConfig, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row_slice in slice_by_bytes(batch["data"])
        for row in batch[row_slice].to_pylist()
    )
    sized_rows = (
        ((row["payload_bytes"] or 0) + (row["chunk_no"] is None), row) for row in rows
    )
    for name, file_rows in split_into_files(sized_rows, crawl.file_bytes):
        n_records = 0
        with publishing(f"{folder}/{name}.warc.gz") as stream:
            for _, record_rows in groupby(file_rows, itemgetter("record")):
                _write_record(stream, crawl, record_rows)
                n_records += 1
        yield pa.record_batch({"file": [f"{name}.warc.gz"], "n_records": [n_records]})


def _write_record(
    stream: pa.NativeFile, crawl: CrawlConfig, rows: Iterator[Record]
) -> None:
    header = next(rows)
    compressor = zlib.compressobj(crawl.gzip_level, wbits=_GZIP_WBITS)
    digest = hashlib.sha1()
    stream.write(compressor.compress(_build_record_header(crawl, header)))
    for data in map(itemgetter("data"), rows):
        digest.update(data)
        stream.write(compressor.compress(data))
    if (
        header["record_type"] != "revisit"
        and _encode_base32(digest.digest()) != header["payload_digest"]
    ):
        raise ValueError(
            f"the chunks of record {header['record']} do not add up to its digest"
        )
    stream.write(compressor.compress(b"\r\n\r\n") + compressor.flush())


def _build_record_header(crawl: CrawlConfig, header: Record) -> bytes:
    is_revisit = header["record_type"] == "revisit"
    payload_bytes = header["payload_bytes"]
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )
    fields = {
        "WARC-Type": header["record_type"],
        "WARC-Record-ID": header["record_id"],
        "WARC-Date": crawl.date,
        "WARC-Target-URI": quote(
            header["target_uri"] or "about:blank", _URI_PUNCTUATION
        ),
        "WARC-Payload-Digest": header["payload_digest"]
        and f"sha1:{header['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header)
        + (payload_bytes if header["record_type"] == "response" else 0),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": header["refers_to"],
        }
    return _format_header("WARC/1.1", fields) + http_header


def _format_header(first_line: str, fields: dict[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_task(chunk_bytes: int, schema: pa.Schema, batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file:
            stream = io.BufferedReader(file)
            if stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
                stream = gzip.GzipFile(fileobj=stream)
            yield from _batch_chunks(
                _iter_file_chunks(stream, path, chunk_bytes), schema
            )


def _batch_chunks(chunks: Iterable[Record], schema: pa.Schema) -> Batches:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk["data"])
        if buffered_bytes >= SLICE_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _iter_file_chunks(
    stream: BinaryIO, path: str, chunk_bytes: int
) -> Iterator[Record]:
    version_lines = (
        line
        for line in iter(partial(stream.readline, _MAX_HEADER_BYTES), b"")
        if line.strip()
    )
    for record_no, version_line in enumerate(version_lines):
        warc_fields, _ = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if (
            not version_line.startswith(b"WARC/")
            or not warc_fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"record {record_no} of {path} has no valid header")
        payload_bytes = int(warc_fields["content-length"])
        http_fields = {}
        if warc_fields.get("content-type", "").lower().startswith("application/http"):
            http_fields, header_bytes = _read_header_fields(
                stream, min(payload_bytes, _MAX_HEADER_BYTES)
            )
            payload_bytes -= header_bytes
        record = {
            "path": path,
            "record_no": record_no,
            **_extract_record_metadata(warc_fields, http_fields),
        }
        digest, bytes_read = hashlib.sha1(), 0
        for chunk_no in count():
            read_size = min(chunk_bytes, payload_bytes - bytes_read)
            if len(data := stream.read(read_size)) < read_size:
                raise ValueError(f"record {record_no} of {path} is cut short")
            digest.update(data)
            bytes_read += read_size
            progress = {
                "is_last": bytes_read == payload_bytes,
                "bytes_so_far": bytes_read,
                "digest_so_far": _encode_base32(digest.digest()),
            }
            yield {**record, "chunk_no": chunk_no, **progress, "data": data}
            if bytes_read == payload_bytes:
                break


def _read_header_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read header fields up to a blank line; return them keyed by lowercase name, with the number of bytes read."""
    fields, name, bytes_read = {}, "", 0
    while True:
        line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(line)
        if not line.strip(b"\r\n"):
            return fields, bytes_read
        text = line.decode(errors="replace")
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name = text.partition(":")[0].lower()
            fields[name] = text.partition(":")[2].strip()


def _extract_record_metadata(
    warc_fields: dict[str, str], http_fields: dict[str, str]
) -> Record:
    algorithm, _, digest = warc_fields.get("warc-payload-digest", "").partition(":")
    content_length = http_fields.get("content-length", "")
    return {
        "record_id": warc_fields.get("warc-record-id"),
        "record_type": warc_fields.get("warc-type"),
        "target_uri": warc_fields.get("warc-target-uri"),
        "warc_date": warc_fields.get("warc-date"),
        "refers_to": warc_fields.get("warc-refers-to"),
        "declared_bytes": (
            int(content_length)
            if content_length.isdecimal() and len(content_length) < 19
            else None
        ),
        "declared_digest": digest.upper() if algorithm.lower() == "sha1" else None,
    }
