"""Write web pages as WARC archives with revisit records, and read archives of any size in parallel.

Tasks open archives through pyarrow, so they can be stored on a shared mount, HDFS or an object store.
"""

import base64
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.corpus import working_tables
from tallyhouse.llm.warc_records import WarcArchive, ArchiveMember, encode_record
from tallyhouse.operators.skew import (
    broadcast_if_small,
    salted_lookup,
    repartition_for_compute,
)
from tallyhouse.sinks.folders import SUCCESS_MARKER
from tallyhouse.storage import glob_paths, qualify_path, stored, write_text
from tallyhouse.task_files import resolve_filesystem, write_file

PAGE_ID_HEADER = "WARC-Page-ID"
DAMAGED = "damaged"

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def payload_digest(payload: bytes) -> str:
    """Return the base32-encoded SHA-1 digest used in WARC headers."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    level: int = 6,
) -> None:
    """Write one record per row (``page_id``, ``url``, ``html``) to an empty ``folder``, one archive per task.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the largest id gets a response record and the rest get revisit records. A null URL becomes ``about:blank``, and
    invalid URI characters are percent-encoded. Duplicate rows produce duplicate records, and rows with a null id
    are dropped. Each file gets its final name only once complete, so task retries leave no duplicate files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty.")
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page_record(page, folder, date, level)
            for batch in batches
            for page in batch.to_pylist()
        )
        if first_record := next(records, None):
            file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            write_file(folder, file_name, chain([first_record], records))
            yield pa.record_batch({"name": [file_name]})

    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    hashed = hashed.where(F.isnotnull("page_id"))
    with working_tables(spark, "warc") as store:
        eligible = store(
            hashed.where(F.length("payload") >= min_revisit_bytes).select(
                "page_id", "content"
            )
        )
        groups = eligible.groupBy("content").agg(
            F.max("page_id").alias("original_id"), F.count("*").alias("pages")
        )
        duplicates = salted_lookup(
            eligible,
            store(groups.where("pages > 1")),
            "content",
            "pages",
            spread_by="page_id",
        )
        revisits = store(
            duplicates.where("page_id != original_id").drop("pages").distinct()
        )
        output_df = hashed.join(
            broadcast_if_small(revisits), ["page_id", "content"], "left"
        ).drop("content")
        output_df.mapInArrow(write_archive, "name string").write.format("noop").mode(
            "append"
        ).save()
    write_text(spark, f"{folder}/{SUCCESS_MARKER}", "")


def read_warc(
    spark: SparkSession, location: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``location`` in splits of ``split_bytes``, returning one row per record.

    Each task scans its split for the gzip magic number, validates candidates by decoding them, and reads the records
    that start in the split, so the result does not depend on the split size. ``headers`` have lower-case names.
    ``payload_digest`` is computed from the ``payload`` as read, which is empty for a revisit. Bytes that are not a
    gzip member with exactly one record produce a row of type ``damaged`` with their ``offset`` and ``length``.
    """
    if split_bytes < 1:
        raise ValueError("A split holds at least one byte.")

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            file_system, path = resolve_filesystem(split["path"])
            with io.BufferedReader(
                file_system.open_input_file(path), _BUFFER_BYTES
            ) as file:
                end = min(split["start"] + split_bytes, split["length"])
                for member in WarcArchive(file, split["length"]).members(
                    split["start"], end
                ):
                    rows.append(_member_to_row(split["path"], member))
                    buffered_bytes += (
                        member.end - member.offset + len(member.block or b"")
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = (
        reader.load(location)
        .where("length > 0")
        .select("path", "length", F.explode(offsets).alias("start"))
    )
    return repartition_for_compute(splits, "path", "start").mapInArrow(
        read_splits, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each response or revisit's ``page_id`` with the size, digest and location of its full payload.

    For a revisit, ``refers_to`` is the page whose response holds the payload. If that response is missing from
    ``records``, the columns derived from it are null. Payloads are read once and never shuffled, and the revisit
    join is salted to avoid skew from heavily duplicated pages.
    """
    metadata = records.where(F.col("record_type").isin("response", "revisit")).select(
        F.col("headers")[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        *(
            "payload_digest",
            "record_type",
            "record_id",
            "refers_to",
            "url",
            "path",
            "offset",
        ),
    )
    metadata = stored(metadata)
    is_response = F.col("record_type") == "response"
    response_id = F.when(is_response, F.col("record_id")).otherwise(F.col("refers_to"))
    payload_info = F.struct(
        "payload_bytes",
        "payload_digest",
        "path",
        "offset",
        F.col("page_id").alias("original_id"),
    )
    originals = metadata.groupBy(response_id.alias("refers_to")).agg(
        F.min(F.when(is_response & F.isnotnull("record_id"), payload_info)).alias(
            "original"
        ),
        F.count_if(~is_response).alias("revisits"),
    )
    revisited = stored(originals.where("revisits > 0"))
    revisits = salted_lookup(
        metadata.where(~is_response),
        revisited,
        "refers_to",
        "revisits",
        spread_by="offset",
    )
    resolved = revisits.select("page_id", "record_type", "url", "original.*")
    index = (
        metadata.where(is_response)
        .drop("record_id", "refers_to")
        .unionByName(resolved, allowMissingColumns=True)
    )
    return index.withColumnRenamed("original_id", "refers_to")


def _encode_page_record(page: dict, folder: str, date: str, level: int) -> bytes:
    payload = page["payload"]
    digest = payload_digest(page["payload"])
    is_revisit = page["original_id"] is not None

    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{page_id}-{digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        PAGE_ID_HEADER: page["page_id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        headers["WARC-Refers-To"] = make_record_id(page["original_id"])
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        headers, http_header.encode() + (b"" if is_revisit else payload), level
    )


def _member_to_row(path: str, member: ArchiveMember) -> dict:
    location = {
        "path": path,
        "offset": member.offset,
        "length": member.end - member.offset,
    }
    if member.headers is None:
        return {**location, "record_type": DAMAGED}
    payload = member.payload
    return {
        **location,
        "record_type": member.headers.get("warc-type"),
        "record_id": member.headers.get("warc-record-id"),
        "refers_to": member.headers.get("warc-refers-to"),
        "url": member.headers.get("warc-target-uri"),
        "headers": member.headers,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }
