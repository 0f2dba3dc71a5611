"""Write pages to compressed WARC archives and read archives of any size in parallel.

Tasks access files through PyArrow filesystems (local, HDFS, S3, GCS and Azure).
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, sha2, struct, when

from tabscore.llm.batches import slice_batches
from tabscore.llm.warc_format import WarcReader, WarcRecord, encode_record
from tabscore.operators.joins import join_lookup
from tabscore.session import get_shuffle_partitions
from tabscore.sources.files import glob_paths, qualify_path
from tabscore.sources.workspace import stage

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20

_BATCH_BYTES = 1 << 22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORDS_SCHEMA = (
    "path string, offset bigint, headers map<string, string>, "
    "http_headers map<string, string>, payload binary"
)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload, digest and, for revisits, the ``original`` page."""
    payloads_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn(
        "key", when(F.length("payload") >= min_revisit_bytes, sha2("payload", 256))
    )
    originals_df = stage(
        payloads_df.groupBy("key")
        .agg(F.max(struct("page_id", "url")).alias("original"), count("key").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    original_expr = "if(original.page_id <=> page_id, NULL, original) AS original"
    return join_lookup(payloads_df, originals_df, ["key"]).selectExpr(
        "page_id", "url", "payload", "sha1(payload) AS digest", original_expr
    )


def _record_id(page: dict, digest: str) -> str:
    name = repr((page["page_id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    original = page["original"]
    http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return encode_record(headers, http_header + page["payload"])
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, page["digest"]),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return encode_record(headers | revisit_headers, http_header)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Write one record per row and one archive per task; return each ``path`` and ``length``.

    The payload is ``html`` encoded as UTF-8, with null treated as empty. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: every row with the largest ``page_id`` is written
    as a response, and the others as revisit records that refer to it. A null ``page_id`` sorts
    lowest. The header for a null ``page_id`` or ``url`` is omitted. Other columns are ignored, and
    empty input writes no files.

    Raises ``FileExistsError`` if ``output_dir`` already contains archives. Each file is written to
    a temporary path and renamed once complete, so failed or retried tasks leave no partial or
    duplicate archives.
    """
    spark = pages.sparkSession
    output_dir = qualify_path(spark, output_dir)
    if glob_paths(spark, f"{output_dir}/*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            page
            for batch in slice_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        task_context, (filesystem, dir_path) = TaskContext.get(), _resolve_filesystem(
            output_dir
        )
        filename = f"part-{task_context.partitionId():05d}.warc.gz"
        temp_path = f"{dir_path}/.{filename}.{task_context.taskAttemptId()}"
        filesystem.create_dir(dir_path)
        with filesystem.open_output_stream(temp_path, None, _BATCH_BYTES) as file:
            length = sum(
                file.write(_encode_page(page, date))
                for page in chain([first_row], rows)
            )
        filesystem.move(temp_path, f"{dir_path}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{filename}"], "length": [length]}
        )

    records_df = _with_revisit_originals(pages, min_revisit_bytes)
    return stage(records_df.mapInArrow(write_archive, "path string, length bigint"))


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each ``*.warc.gz`` file in a directory or glob."""
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    return files_df.select("path", "length")


def _records_to_batch(path: str, records: list[WarcRecord]) -> pa.RecordBatch:
    offsets, _, headers, http_headers, payloads = zip(*records)
    headers_type = pa.map_(pa.string(), pa.string())
    return pa.record_batch(
        {
            "path": [path] * len(records),
            "offset": pa.array(offsets, pa.int64()),
            "headers": pa.array(headers, headers_type),
            "http_headers": pa.array(http_headers, headers_type),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        filesystem, file_path = _resolve_filesystem(split["path"])
        buffer, n_bytes = [], 0
        with filesystem.open_input_file(file_path) as file:
            for record in WarcReader(file, split["path"]).records(
                split["start"], split["stop"]
            ):
                buffer.append(record)
                n_bytes += len(record.payload) + record.end - record.offset
                if n_bytes >= _BATCH_BYTES:
                    yield _records_to_batch(split["path"], buffer)
                    buffer, n_bytes = [], 0
        if buffer:
            yield _records_to_batch(split["path"], buffer)


def read_warc(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read all records as ``path``, ``offset``, ``headers``, ``http_headers`` and ``payload``.

    Files are divided into splits of ``split_bytes``. Each task scans its split for the gzip magic
    bytes, validates the candidate by decoding it, and reads the records that start within the
    split, so no index is needed. Empty files produce no rows, and corrupt files raise an error.
    """
    stop_expr = f"nullif(least(start + {split_bytes}, length), length) AS stop"
    splits_df = (
        archives.where("length > 0")
        .selectExpr(
            "path",
            "length",
            f"explode(sequence(0, length - 1, {split_bytes})) AS start",
        )
        .selectExpr("path", "start", stop_expr)
    )
    size_aggs = F.sum("length"), F.sum(ceil(col("length") / split_bytes))
    n_bytes, n_splits = (total or 0 for total in archives.agg(*size_aggs).first())
    n_tasks = min(
        n_splits,
        max(n_bytes // split_bytes, get_shuffle_partitions(splits_df.sparkSession)),
    )
    return splits_df.repartition(max(1, n_tasks)).mapInArrow(
        _read_splits, _RECORDS_SCHEMA
    )


def records_to_pages(records: DataFrame) -> DataFrame:
    """Convert response and revisit records to page rows.

    ``payload_bytes`` and ``payload_digest`` describe the full payload: they are computed from the
    payload for responses and taken from the headers for revisits. Revisits have a null ``html``,
    and ``refers_to`` is the ``page_id`` of the original response.
    """
    is_response = "headers['warc-type'] = 'response'"
    declared_bytes = "try_cast(http_headers['content-length'] AS bigint)"
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return records.where("headers['warc-type'] IN ('response', 'revisit')").selectExpr(
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        f"if({is_response}, length(payload), {declared_bytes}) AS payload_bytes",
        f"if({is_response}, sha1(payload), {declared_digest}) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "try_cast(headers['refers-to-page-id'] AS bigint) AS refers_to",
        "headers['warc-target-uri'] AS url",
        f"if({is_response}, make_valid_utf8(string(payload)), NULL) AS html",
    )
