"""Read and write WARC archives.

Tasks stream files directly through Arrow file systems (local or mounted, HDFS, S3, GCS and Azure),
so memory use depends on record size rather than archive size. Files are read in parallel, and the
records within a file are read sequentially.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from factorloom.llm.columns import sanitize_text
from factorloom.llm.warc_format import (
    Record,
    WarcError,
    compute_digest,
    encode_record,
    read_records,
)
from factorloom.llm.words import SLICE_BYTES, slice_batches
from factorloom.llm.workspace import Workspace
from factorloom.sources import storage

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime | None = None
) -> None:
    """Write one record per ``page_id, url, html`` row to a new folder, one file per partition.

    Payloads are deduplicated: the page with the smallest ID (nulls last) gets a response record,
    and its duplicates get revisit records. Rows with the same ID and payload are all written, with
    the same record type and record ID. A null html is written as empty, a null url is omitted, and
    whitespace and control characters in a url are percent-encoded. Empty input produces a folder
    with no archives. Other columns are ignored.

    Each file is renamed to its final path only once complete, and ``_SUCCESS`` is written last.
    """
    spark = pages.sparkSession
    if storage.exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    storage.make_dir(spark, folder)
    output_uri = storage.qualified(spark, folder)
    captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (fs, path) = TaskContext.get(), storage.resolve_arrow_path(output_uri)
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        if (first_row := next(rows, None)) is None:
            return
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(_encode_page_record(date, **first_row))
            for row in rows:
                stream.write(_encode_page_record(date, **row))
        file_name = f"part-{task.partitionId():05d}.warc.gz"
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch({"file": [file_name]})

    with Workspace(spark) as workspace:
        _with_original_ids(pages, workspace).mapInArrow(
            write_partition, "file string"
        ).count()
    storage.write_small_file(spark, f"{folder}/_SUCCESS", "")


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path`` into one row per record, verifying digests.

    ``payload`` is the block without its HTTP headers, or null for a revisit. ``payload_digest`` is
    its base32 SHA-1. A corrupt record fails the job if ``strict`` is true, and is otherwise
    returned with the error message in ``problem``.
    """

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            fs, fs_path = storage.resolve_arrow_path(file)
            with fs.open_input_stream(
                fs_path, compression=None, buffer_size=2**20
            ) as stream:
                for record in read_records(stream):
                    if strict and record.problem:
                        raise WarcError(
                            f"{file} at byte {record.offset}: {record.problem}"
                        )
                    rows.append(_record_to_row(file, record))
                    buffered_bytes += len(record.payload or b"") + 1024
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    listing = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    files = listing.select(col("_metadata.file_path").alias("file"))
    return files.mapInArrow(read_files, from_arrow_schema(_RECORD_SCHEMA))


def index_pages(records: DataFrame) -> DataFrame:
    """Index responses and revisits with their page ID, payload size and digest, file and offset.

    A revisit takes its size and digest from the response it references, whose page ID is given in
    ``refers_to``. All three are null if that response is missing from the archives.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    entries = records.where(col("record_type").isin("response", "revisit")).select(
        col("headers")["page-id"].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        col("headers")["warc-refers-to"].alias("original"),
        *("payload_digest", "record_type", "record_id", "url", "file", "offset"),
    )
    with Workspace(records.sparkSession) as workspace:
        entries = workspace.result(entries)
        responses = entries.where("record_type = 'response'")
        originals = responses.selectExpr(
            "record_id AS original", "page_id AS refers_to", *payload_cols
        )
        originals = workspace.result(originals.dropDuplicates(["original"]))
    revisits = entries.where("record_type = 'revisit'").drop(*payload_cols)
    combined = responses.unionByName(revisits.join(originals, "original", "left"), True)
    return combined.select(
        "page_id", *payload_cols, "record_type", "refers_to", "url", "file", "offset"
    )


def _with_original_ids(pages: DataFrame, workspace: Workspace) -> DataFrame:
    """Add an ``original`` column with the ID of the page that each duplicate revisits.

    Only IDs are grouped by payload digest. The join key for full pages includes their own ID, so
    heavily duplicated payloads do not cause skew.
    """
    pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("key", struct("page_id", unhex(sha2("payload", 256)).alias("digest")))
    keys = workspace.save(pages.select("key.*").distinct())
    originals = keys.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    duplicates = keys.join(workspace.save(originals.where("n > 1")), "digest")
    revisits = duplicates.where("page_id IS DISTINCT FROM original")
    revisits = revisits.select(struct("page_id", "digest").alias("key"), "original")
    return pages.join(workspace.save(revisits), "key", "left").drop("key")


def _encode_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = compute_digest(payload)

    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{digest}').urn}>"

    is_response = original is None
    headers = {
        "WARC-Type": "response" if is_response else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if is_response else _REVISIT_PROFILE,
        "WARC-Refers-To": None if is_response else make_record_id(original),
        "Page-ID": None if page_id is None else str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(payload) + (payload if is_response else b""),
    )


def _record_to_row(file: str, record: Record) -> dict:
    return {
        "file": file,
        "offset": record.offset,
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": record.payload,
        "payload_digest": (
            None if record.payload is None else compute_digest(record.payload)
        ),
        "problem": record.problem,
    }
