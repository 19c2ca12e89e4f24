"""WARC I/O: a writer that deduplicates payloads and a reader that splits files by byte range."""

import base64
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha1,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayshelf.llm import task_files
from dayshelf.llm.batches import SLICE_BYTES, split_batches
from dayshelf.llm.warc_format import WarcReader, InvalidRecordError, pack_record
from dayshelf.llm.work_tables import materialise_table
from dayshelf.storage import files

_MANIFEST_SCHEMA = "file string, n_records long, n_bytes long"
_RECORDS_SCHEMA = (
    "path string, offset long, headers map<string, string>, payload binary"
)
_REVISIT_PROFILE_URI = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    compression_level: int = 3,
    capture_time: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to archives in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    ``response`` and the others as ``revisit`` records that refer to it. Rows tied for that id are all responses, and
    null ids sort lowest. Duplicate rows each get a record. Null html becomes an empty payload, long html is never
    truncated, a null url becomes ``about:blank``, and other columns are ignored. ``capture_time`` defaults to now.
    ``manifest/`` is committed last and lists the files from successful task attempts. Empty input produces no archives.
    """
    folder = task_files.create_output_folder(pages.sparkSession, folder)
    warc_date = (
        (capture_time or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in split_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        manifest_row = {
            "file": task_files.attempt_file_name(".warc.gz"),
            "n_records": 0,
            "n_bytes": 0,
        }
        previous_key, duplicate_index = None, 0
        with task_files.open_for_writing(f"{folder}/{manifest_row['file']}") as archive:
            for page in chain([first_row], rows):
                key = page["page_id"], page["digest"]
                previous_key, duplicate_index = key, (
                    duplicate_index + 1 if key == previous_key else 0
                )
                manifest_row["n_bytes"] += archive.write(
                    pack_record(
                        *_build_page_record(page, duplicate_index, warc_date),
                        compression_level,
                    )
                )
                manifest_row["n_records"] += 1
        yield pa.RecordBatch.from_pylist([manifest_row])

    marked_pages = _mark_revisits(pages, min_revisit_bytes).sortWithinPartitions(
        "identity"
    )
    marked_pages.select("identity.*", "url", "payload", "refers_to").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{folder}/manifest")


def list_committed_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` and ``length`` of each file that :func:`write_archives` committed to a folder."""
    folder = files.qualify_path(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.select(
        concat(lit(f"{folder}/"), "file").alias("path"), col("n_bytes").alias("length")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of all ``*.warc.gz`` files in a folder, such as crawler output."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(str(folder)).select("path", "length")


def read_archives(archives: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """Read all records in the listed files as ``path``, ``offset``, ``headers`` (lowercase names) and ``payload``.

    Files need no index, only one gzip member per record. They are divided into splits of ``split_bytes``. Each task
    scans its split for the gzip magic bytes, accepts a candidate if it decodes to a WARC record, and reads the records
    that start within the split. Each record is therefore read exactly once, however long. Corrupt data fails the job.
    """
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archives.where(col("length") > 0).select(
        "path", explode(starts).alias("start")
    )
    total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    n_partitions = max(
        archives.sparkSession.sparkContext.defaultParallelism,
        total_bytes // max(split_bytes, SLICE_BYTES),
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_split(
                split["path"], split["start"], split["start"] + split_bytes
            ):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + sum(
                    map(len, row["headers"].values())
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(n_partitions).mapInArrow(read_partition, _RECORDS_SCHEMA)


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and
    SHA-1 are computed from the payloads. A revisit takes both, along with ``refers_to``, from the response it
    references; they are null if that response is missing from ``records``.
    """
    headers = col("headers")
    entries = materialise_table(
        records.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            headers["warc-type"].alias("record_type"),
            coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    responses = entries.where(col("record_type") == "response")
    response_lookup = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["response_id"])
    )
    revisits = entries.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "response_id"
    )
    resolved_revisits = revisits.join(response_lookup, "response_id", "left")
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).drop(
        "response_id"
    )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``. Only ids are shuffled by digest; payloads are shuffled by page to avoid skew from duplicates."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    join_key = struct(
        col("page_id").cast("long").alias("page_id"), sha1(payload).alias("digest")
    )
    keyed_pages = pages.select(
        join_key.alias("identity"), "url", payload.alias("payload")
    )
    candidates = materialise_table(
        keyed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .select("identity.*")
        .distinct()
    )
    digest_groups = candidates.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), count("*").alias("pages")
    )
    duplicates = candidates.join(
        materialise_table(digest_groups.where(col("pages") > 1)), "digest"
    )
    revisits = duplicates.where(~col("page_id").eqNullSafe(col("refers_to")))
    return keyed_pages.join(
        revisits.select(struct("page_id", "digest").alias("identity"), "refers_to"),
        "identity",
        "left",
    )


def _build_page_record(
    page: dict, duplicate_index: int, warc_date: str
) -> tuple[dict, bytes]:
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["digest"], duplicate_index
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            page["url"] or "about:blank",
        ),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
        "WARC-Profile": _REVISIT_PROFILE_URI if is_revisit else None,
        "WARC-Refers-To": (
            _make_record_id(page["refers_to"], page["digest"], 0)
            if is_revisit
            else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    payload = page["payload"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return headers, http_headers if is_revisit else http_headers + payload


def _make_record_id(page_id: int | None, digest: str, duplicate_index: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}/{duplicate_index}').urn}>"


def _read_split(path: str, start: int, stop: int) -> Iterator[dict]:
    with task_files.open_for_reading(path) as file:
        try:
            for record in WarcReader(file).records(start, stop):
                yield {
                    "path": path,
                    "offset": record.offset,
                    "headers": record.headers,
                    "payload": record.payload,
                }
        except InvalidRecordError as error:
            raise ValueError(f"{path} is damaged: {error}") from error
