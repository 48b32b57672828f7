"""Write pages to WARC (web archive) files and read WARC files into a DataFrame.

Tasks stream one record at a time through PyArrow file systems, so a folder must be a `file`,
`hdfs`, `s3` or `gs` URI accessible to all executors. Each file is read by a single task.
"""

import io
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.warc_records import encode_record, read_records
from shelfcast.operators.lookups import materialize_lookup
from shelfcast.sources.folders import Folder

MIN_REVISIT_BYTES = 100

# Maps output columns to the record headers they are read from.
_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "page_id": "page-id",
}
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BUFFER_BYTES = 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_BYTES_PER_ROW = 1024


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 4,
) -> int:
    """Write one record per row of `page_id`, `url` and `html`, and return the record count.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    id is written as a response and the others as revisits of it. Each task writes a hidden
    temporary file and then renames it, so task retries do not duplicate records. The folder must be
    new or empty, and is marked complete at the end.

    Null HTML is written as an empty payload and a null URL as "about:blank". Rows with a null id,
    or the same id as a response, are also responses. Extra columns are ignored, and empty input
    writes no archive files.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"will not write archives to {folder}: it is not empty")
    target.create()
    folder_uri = target.address()
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        members = (
            encode_record(*_build_record(row, date), compression_level) for row in rows
        )
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        yield pa.record_batch(
            {"n_records": [_write_file(folder_uri, file_name, members)]}
        )

    counts = _with_original(pages, min_revisit_bytes).mapInArrow(
        write_partition, "n_records long"
    )
    n_records = counts.agg(F.sum("n_records")).first()[0] or 0
    target.mark_complete()
    return n_records


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the `.warc.gz` files matching a path or glob pattern, one row per record.

    Each row has `file`, `offset`, the main headers, `payload_bytes` and, if `with_payload` is set,
    `payload`. `problem` is set if the record is corrupt or fails a digest check; see
    `warc_records`.
    """
    spark_schema = StructType.fromDDL(
        "file string, offset bigint, problem string, payload_bytes bigint, payload binary, "
        + ", ".join(f"{name} string" for name in _HEADER_COLUMNS)
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def read_file(uri: str) -> Iterator[pa.RecordBatch]:
        filesystem, file_path = _resolve_filesystem(uri)
        rows, n_bytes = [], 0
        with io.BufferedReader(
            filesystem.open_input_file(file_path), _BUFFER_BYTES
        ) as stream:
            for record in read_records(stream):
                row = {
                    name: record.headers.get(key)
                    for name, key in _HEADER_COLUMNS.items()
                }
                row.update(file=uri, offset=record.offset, problem=record.problem)
                if record.payload is not None:
                    row["payload_bytes"] = len(record.payload)
                    row["payload"] = record.payload if with_payload else None
                rows.append(row)
                n_bytes += _BYTES_PER_ROW + len(row.get("payload") or b"")
                if n_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["path"].to_pylist():
                yield from read_file(uri)

    # Spark lists the files and assigns them to tasks by size. Only their paths are selected.
    paths = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter="*.warc.gz")
        .select("path")
    )
    records = paths.mapInArrow(read_files, spark_schema)
    records = records.withColumn("page_id", col("page_id").try_cast("bigint"))
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and `original_id` from the response it refers to.

    All three are null for a revisit with no valid response. `records` is scanned several times,
    so it should be materialized first.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = (
        records.where((col("record_type") == "response") & col("problem").isNull())
        .dropDuplicates(["record_id"])
        .select("record_id", "page_id", *payload_cols)
        .toDF("refers_to", "original_id", *payload_cols)
    )
    revisits = records.where(is_revisit).drop(*payload_cols)
    lookup = materialize_lookup(
        originals.join(revisits.select("refers_to").distinct(), "refers_to")
    )
    resolved = revisits.join(lookup, "refers_to", "left")
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _with_original(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Set each revisit's `original_id` to the smallest page id with the same payload.

    The lookup shuffles only digests, not payloads.
    """
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    hashed = pages.select("page_id", "url", payload).withColumn(
        "digest", sha2("payload", 256)
    )
    originals = (
        hashed.where(
            (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), F.max("page_id").alias("last_id"))
        .where(col("original_id") < col("last_id"))
    )
    is_revisit = col("original_id") < col("page_id")
    return hashed.join(materialize_lookup(originals), "digest", "left").select(
        "page_id",
        "url",
        "digest",
        length("payload").alias("n_bytes"),
        when(is_revisit, col("original_id")).alias("original_id"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _build_record(page: dict, date: str) -> tuple[dict[str, str], bytes]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['digest'] + str(page_id)).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = str(page["page_id"])
    if page["original_id"] is not None:
        headers["WARC-Type"] = "revisit"
        headers["WARC-Profile"] = _SAME_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = make_record_id(page["original_id"])
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['n_bytes']}\r\n\r\n"
    )
    return headers, http_headers.encode() + page["payload"]


def _write_file(folder_uri: str, file_name: str, members: Iterator[bytes]) -> int:
    if (first_member := next(members, None)) is None:
        return 0
    filesystem, folder_path = _resolve_filesystem(folder_uri)
    temp_path = posixpath.join(folder_path, f".{uuid.uuid4().hex}.unfinished")
    n_members = 1
    with filesystem.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as stream:
        stream.write(first_member)
        for member in members:
            stream.write(member)
            n_members += 1
    filesystem.move(temp_path, posixpath.join(folder_path, file_name))
    return n_members


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}:{quote(rest, '/:@')}")
