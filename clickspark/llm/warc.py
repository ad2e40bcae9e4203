"""Write web pages to WARC archives and read archives with digest verification."""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, length, sha2, struct, when

from clickspark.llm.documents import to_utf8
from clickspark.llm.files import (
    create_output_folder,
    list_files,
    open_stream,
    partition_file,
)
from clickspark.llm.tasks import RecordBatches, ColumnBatches, chunks, map_batches
from clickspark.llm.warc_records import Record, RecordReader, WarcError, encode_record
from clickspark.operators.joins import lookup_join, skew_aware_lookup_join
from clickspark.workspace import materialize

PAGE_ID_FIELD = "warc-page-id"

# Standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_UNKNOWN_URI = "about:blank"
_BATCH_BYTES = 1 << 22
_RECORD_SCHEMA = (
    "path string, offset long, error string, record_type string, record_id string, "
    "target_uri string, headers map<string,string>, payload_bytes long, payload_digest string, "
    "payload binary"
)


def write_archives(
    pages_df: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 100,
    capture_time: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per row to a new folder and return each ``file`` with its ``records`` count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is
    written as a response and its duplicates as revisits. Each partition becomes one archive.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs
    is percent-encoded. Revisits never reference a page with a null ID. Duplicate rows produce
    duplicate records, extra columns are ignored, and an empty DataFrame produces an empty folder.
    """
    folder = create_output_folder(pages_df.sparkSession, folder)
    payload = to_utf8(html_col)
    df = pages_df.select(
        col(id_col).cast("long").alias("id"),
        col(url_col).cast("binary").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    by_digest = df.filter(length("payload") >= min_revisit_bytes).groupBy("digest")
    by_digest = by_digest.agg(F.min("id").alias("original"), count("*").alias("copies"))
    df = lookup_join(df, by_digest.filter(col("copies") > 1).drop("copies"), "digest")
    date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return materialize(
        map_batches(
            df,
            partial(_write_partition, folder, date, level),
            "file string, records long",
        )
    )


def read_archives(
    spark: SparkSession, folder: str, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a folder into a DataFrame with one row per record.

    Files are streamed in parallel. ``headers`` has lowercase keys, and ``payload_bytes`` and
    ``payload_digest`` (SHA-256) are computed from the bytes read. If ``payloads`` is false, the
    ``payload`` column is null.

    Corrupt data raises an error unless ``strict`` is false. In that case a digest mismatch is
    reported in the record's ``error`` column, and a framing error emits an error row and skips the
    rest of the file.
    """
    files = list_files(spark, folder, "*.warc.gz")
    return map_batches(
        files, partial(_read_partition, payloads, strict), _RECORD_SCHEMA
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` and ``payload_digest`` from its original record.

    The result also has ``page_id``, ``record_type``, ``target_uri`` and ``refers_to`` (the page ID
    of the original). The resolved columns are null if the original is missing or declares a
    different digest than the revisit.
    """
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    source_id = when(is_revisit, headers["warc-refers-to"]).otherwise(col("record_id"))
    metadata_df = records_df.select(
        headers[PAGE_ID_FIELD].try_cast("long").alias("page_id"),
        when(~is_revisit, col("payload_bytes")).alias("payload_bytes"),
        when(~is_revisit, col("payload_digest")).alias("payload_digest"),
        "record_type",
        "target_uri",
        concat_ws(" ", source_id, headers["warc-payload-digest"]).alias("source"),
    )
    metadata_df = materialize(metadata_df)
    content = struct(
        col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    originals_df = (
        metadata_df.filter(~is_revisit)
        .groupBy("source")
        .agg(F.min(content).alias("content"))
    )
    resolved_df = skew_aware_lookup_join(
        metadata_df.filter(is_revisit), materialize(originals_df), "source"
    )
    revisits_df = resolved_df.select(
        "page_id", "record_type", "target_uri", "content.*"
    )
    non_revisits_df = metadata_df.filter(~is_revisit).drop("source")
    return non_revisits_df.unionByName(revisits_df, allowMissingColumns=True)


def _write_partition(
    folder: str, date: str, level: int, batches: RecordBatches
) -> ColumnBatches:
    pages = (page for chunk in chunks(batches, "payload") for page in chunk.to_pylist())
    if first_page := next(pages, None):
        with partition_file(folder, ".warc.gz") as (file_name, stream):
            for record_count, page in enumerate(chain([first_page], pages), 1):
                stream.write(encode_record(*_build_record(page, date), level))
        yield [file_name], [record_count]


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    is_revisit = page["original"] not in (None, page["id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _UNKNOWN_URI, safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["id"] is not None:
        fields[PAGE_ID_FIELD] = str(page["id"])
    http_header = _HTTP_HEADER % len(page["payload"]) + b"\r\n\r\n"
    if not is_revisit:
        return fields, http_header + page["payload"]
    original_id = _record_id(page["original"], page["digest"])
    return (
        fields | {"WARC-Profile": _REVISIT_PROFILE, "WARC-Refers-To": original_id},
        http_header,
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record ID, so a revisit can be written before its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _read_partition(
    payloads: bool, strict: bool, files: RecordBatches
) -> ColumnBatches:
    rows, buffered_bytes = [], 0
    for path in (path for batch in files for path in batch["path"].to_pylist()):
        for record, error in _iter_validated_records(path):
            if error and strict:
                raise WarcError(f"{path}, byte {record.offset}: {error}")
            payload = record.payload
            header_values = map(
                record.fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
            )
            digest = hashlib.sha256(payload).hexdigest()
            payload_values = len(payload), digest, payload if payloads else None
            rows.append(
                (
                    path,
                    record.offset,
                    error,
                    *header_values,
                    list(record.fields.items()),
                    *payload_values,
                )
            )
            buffered_bytes += len(record.block) + sum(map(len, record.fields.values()))
            if buffered_bytes > _BATCH_BYTES:
                yield list(zip(*rows))
                rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _iter_validated_records(path: str) -> Iterator[tuple[Record, str | None]]:
    with open_stream(path) as stream:
        reader = RecordReader(stream)
        try:
            for record in reader:
                yield record, record.fault()
        except WarcError as error:
            yield Record(reader.offset, {}, b""), str(error)
