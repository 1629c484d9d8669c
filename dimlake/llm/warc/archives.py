"""Write a DataFrame of pages to compressed WARC files and read them back as a DataFrame."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    struct,
    unhex,
    unix_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dimlake.llm.support.documents import sanitize_text, text_slices
from dimlake.llm.support.storage import list_files, open_stream, write_files
from dimlake.llm.warc.records import Visit, read_captures, serialize_record
from dimlake.workspace import staged

SUFFIX = ".warc.gz"

_CAPTURE_SCHEMA = (
    "archive string, offset long, length long, record_type string, url string, "
    "captured_at timestamp, page_id long, refers_to long, payload_bytes long, payload_digest string"
)
_BATCH_BYTES = 8 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    timestamp_column: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new or empty folder.

    The payload is the UTF-8 encoded HTML. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id is stored as a response record, and the others as
    revisit records that refer to it. ``timestamp_column`` names the capture time column. Returns a
    manifest with each page's file and position.

    Null HTML is written as an empty payload, a missing timestamp defaults to the Unix epoch, and a
    null or empty URL is read back as null. Spaces, control characters and angle brackets in a URL
    are percent-encoded. Null page ids sort last. Rows tied for the smallest id are all written as
    responses, and duplicate rows produce duplicate records. Other columns are ignored, and empty
    input produces no files.
    """
    micros = (
        unix_micros(col(timestamp_column).cast("timestamp"))
        if timestamp_column
        else lit(None)
    )
    visit = struct(
        col("page_id").cast("long").alias("page_id"),
        coalesce(micros, lit(0)).cast("long").alias("micros"),
        sanitize_text("url").alias("url"),
    )
    visits = pages.select(
        visit.alias("visit"), sanitize_text("html").cast("binary").alias("payload")
    )
    # Deduplicate on SHA-256 rather than the payload digest, since SHA-1 collisions can be crafted.
    visits = visits.withColumn("content", unhex(sha2("payload", 256)))
    canonical_visit = F.min(struct(isnull("visit.page_id"), "visit"))["visit"]
    originals = (
        visits.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(canonical_visit.alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    with staged(originals, "originals") as originals:
        records = visits.join(originals, "content", "left").selectExpr(
            "visit.page_id",
            "visit",
            "payload",
            "if(visit.page_id <=> original.page_id, NULL, original) AS original",
        )
        return write_files(records, folder, SUFFIX, _serialize_records, "page_id")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit from a folder's ``.warc.gz`` files, one task per file.

    ``archive``, ``offset`` and ``length`` locate the record. ``payload_bytes`` and the base32 SHA-1
    ``payload_digest`` describe the full payload, even for a revisit, whose own ``payload`` is null.
    Other record types are skipped. Files are streamed, and a truncated record or a digest mismatch
    fails the job.
    """
    schema = StructType.fromDDL(
        f"{_CAPTURE_SCHEMA}, payload binary" if payloads else _CAPTURE_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                for captures in _read_capture_batches(path):
                    yield pa.RecordBatch.from_pylist(captures, arrow_schema)

    files = list_files(spark, folder, SUFFIX).select("path")
    return files.repartitionByRange(max(files.count(), 1), "path").mapInArrow(
        read_partition, schema
    )


def _serialize_records(records: pa.RecordBatch) -> Iterator[bytes]:
    for row_slice in text_slices(records["payload"]):
        for row in records[row_slice].to_pylist():
            original = row["original"] and Visit(**row["original"])
            yield serialize_record(Visit(**row["visit"]), row["payload"], original)


def _read_capture_batches(path: str) -> Iterator[list[dict]]:
    captures, batch_bytes = [], 0
    with open_stream(path) as stream:
        try:
            for capture in read_captures(stream):
                captures.append(capture | {"archive": path})
                batch_bytes += capture["length"] + len(capture["payload"] or b"")
                if batch_bytes >= _BATCH_BYTES:
                    yield captures
                    captures, batch_bytes = [], 0
        except ValueError as error:
            raise ValueError(f"{path}: {error}") from error
    yield captures
