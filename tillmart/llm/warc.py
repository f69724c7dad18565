"""Write WARC archives with payload deduplication, and read them with corruption recovery."""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct
from pyspark.sql.pandas.types import from_arrow_schema

from tillmart.llm import stores
from tillmart.llm.tasks import SLICE_BYTES, Batches, map_batches, split_batches
from tillmart.llm.warc_format import (
    Gap,
    Record,
    encode_record,
    recover_records,
    sha1_base32,
)
from tillmart.sources import files
from tillmart.sources.scratch import stash

GAP_RECORD_TYPE = "gap"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_BYTES = 256
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to_record": pa.string(),
        "refers_to": pa.int64(),
        "gap_bytes": pa.int64(),
        "gap_reason": pa.string(),
    }
)


@dataclass(frozen=True)
class ArchiveConfig:
    """Settings for writing WARC archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated, and every record is
    timestamped with ``date``. The writer rolls over to a new file on reaching ``archive_bytes``.
    A ``gzip_level`` of None writes uncompressed archives.
    """

    min_revisit_bytes: int = 0
    archive_bytes: int = 1024**3
    gzip_level: int | None = 3
    date: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_archives(
    pages: DataFrame, folder: str, rules: ArchiveConfig | None = None
) -> DataFrame:
    """Write one record per page to a new ``folder``; return each file's path, n_records and bytes.

    Among pages with identical html, the one with the largest page_id is written as a response and
    the others as revisit records. Null ids sort lowest, and rows tied for the largest id are all
    responses. Null html becomes an empty payload, a null url becomes "about:blank", and whitespace
    in a url is percent-encoded. Pages and urls are never truncated, other columns are ignored, and
    empty input produces no files.
    """
    rules = rules or ArchiveConfig()
    folder = stores.resolve_empty_output_dir(pages.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(col("page_id").cast("long").alias("page_id"), "url").alias("page")
    captures = pages.select(
        page, payload.alias("payload"), sha2(payload, 256).alias("content")
    )

    # Join only against duplicated payloads, which avoids shuffling the pages when there are few.
    eligible = captures.where(length("payload") >= rules.min_revisit_bytes).groupBy(
        "content"
    )
    originals = eligible.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    )
    originals = stash(originals.where("copies > 1").drop("copies"))
    records = captures.join(originals, "content", "left")
    schema = "path string, n_records long, bytes long"
    return stash(map_batches(records, partial(_write, folder, rules), schema))


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in ``folder``."""
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.format("binaryFile").load(str(folder)).select("path")


def read_archives(
    archives: DataFrame, max_record_bytes: int = 512 * 1024**2
) -> DataFrame:
    """Read the files in ``archives.path`` into one row per valid record or corrupt byte range.

    A corrupt range has record_type "gap" with offset, gap_bytes and gap_reason set. A revisit
    record has no payload, but carries the size and digest of the payload it refers to. Each file
    is streamed by a single task; empty files produce no rows.
    """
    paths = archives.select("path")
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    schema = from_arrow_schema(_ENTRY_SCHEMA).simpleString()
    return map_batches(partitioned_paths, partial(_read, max_record_bytes), schema)


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges (gaps) in the output of ``read_archives``."""
    gaps = entries.where(col("record_type") == GAP_RECORD_TYPE)
    return gaps.select("archive", "offset", "gap_bytes", "gap_reason")


def _write(folder: str, rules: ArchiveConfig, batches: Batches) -> Batches:
    date = rules.date.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = (
        row for batch in split_batches(batches, "payload") for row in batch.to_pylist()
    )
    records = (
        encode_record(*_build_record(date, **row), rules.gzip_level) for row in rows
    )
    suffix = "warc" if rules.gzip_level is None else "warc.gz"
    partition_id = TaskContext.get().partitionId()
    for file_index, first_record in enumerate(records):
        path = files.join(folder, f"pages-{partition_id:06d}-{file_index:04d}.{suffix}")
        n_records = n_bytes = 0
        with stores.complete_output(path) as stream:
            for record in chain([first_record], records):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(record)
                if n_bytes >= rules.archive_bytes:
                    break
        yield pa.record_batch(
            {"path": [path], "n_records": [n_records], "bytes": [n_bytes]}
        )


def _build_record(
    date: str, content: str, page: dict, payload: bytes, original: dict | None
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(content, **page),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None or original["page_id"] == page["page_id"]:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(content, **original),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return fields | revisit_fields, http_header


def _make_record_id(content_hash: str, page_id: int | None, url: str | None) -> str:
    """Build a deterministic id, so it is stable on retry and a revisit can derive its target's."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {content_hash} {url}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7F]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read(max_record_bytes: int, batches: Batches) -> Batches:
    rows, batch_bytes = [], 0
    for row in _read_entries(max_record_bytes, batches):
        rows.append(row)
        batch_bytes += _ENTRY_BYTES + len(row.get("payload") or b"")
        if batch_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_entries(max_record_bytes: int, batches: Batches) -> Iterator[dict]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with stores.open_input(path) as archive:
            for entry in recover_records(archive, max_record_bytes):
                yield {"archive": path, "offset": entry.offset, **_entry_to_row(entry)}


def _entry_to_row(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        size = entry.end - entry.offset
        return {
            "record_type": GAP_RECORD_TYPE,
            "gap_bytes": size,
            "gap_reason": entry.reason,
        }
    fields = entry.fields
    base_row = {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "page_id": _parse_long(fields.get("page-id")),
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
    }
    if fields["warc-type"] == "revisit":
        return base_row | {
            "payload_bytes": _parse_long(fields.get("payload-length")),
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix(
                "sha1:"
            )
            or None,
            "refers_to_record": fields.get("warc-refers-to"),
            "refers_to": _parse_long(fields.get("refers-to-page-id")),
        }
    size = len(entry.payload)
    digest = sha1_base32(entry.payload)
    return base_row | {
        "payload": entry.payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _parse_long(text: str | None) -> int | None:
    is_long = (
        re.fullmatch("-?[0-9]{1,19}", text or "") and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None
