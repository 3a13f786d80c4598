"""Derive metadata and plain-text conversion records from WARC responses, each linked to its source record."""

import base64
import hashlib
import json
import re
import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfmetrics.llm.arrays import rows_to_batches, each_row
from shelfmetrics.llm.warc import (
    PART_BYTES,
    Fields,
    list_archive_files,
    continued,
    header,
    iter_records,
    group_record_parts,
    write_warc_with_producer,
)
from shelfmetrics.llm.web_pages import Page, ByteChunks, Response
from shelfmetrics.sources.files import Location

_DERIVED_SCHEMA = pa.schema(
    {"headers": pa.string(), "block": pa.binary(), "continued": pa.bool_()}
)
_RESPONSE_TYPE_PATTERN = re.compile(r"^(?i:WARC-Type):[ \t]*response\r", re.MULTILINE)
_HASH_ALGORITHMS = {
    "md5": hashlib.md5,
    "sha1": hashlib.sha1,
    "sha256": hashlib.sha256,
    "sha512": hashlib.sha512,
}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


class _StreamingDigest:
    """Track the digest and length of a byte stream, using the declared digest's algorithm or falling back to SHA-1."""

    def __init__(self, declared_digest: str | None = None):
        algorithm, _, value = (declared_digest or "").lower().partition(":")
        self._algorithm, self._declared = (
            (algorithm, value.rstrip("="))
            if algorithm in _HASH_ALGORITHMS
            else ("sha1", None)
        )
        self._hash = _HASH_ALGORITHMS[self._algorithm]()
        self.length = 0

    def add(self, part: bytes) -> bytes:
        self._hash.update(part)
        self.length += len(part)
        return part

    def __str__(self) -> str:
        return f"{self._algorithm}:{base64.b32encode(self._hash.digest()).decode()}"

    def checked(self) -> dict:
        """Return the Base32 digest and whether it matches the declared one (Base32 or hex; ``None`` if unknown)."""
        computed = str(self)
        if self._declared is None:
            return {"Computed": computed, "Matches": None}
        encoded_digests = (
            computed.partition(":")[2].lower().rstrip("="),
            self._hash.hexdigest(),
        )
        return {"Computed": computed, "Matches": self._declared in encoded_digests}


def _exhaust_iterators(*iterators: ByteChunks) -> None:
    deque(chain(*iterators), maxlen=0)


def _derive_from_response(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Convert one response's rows into derived record parts, in the format ``write_warc_with_producer`` expects."""
    file_path, headers, first_part, error, _ = next(rows)

    def iter_parts() -> ByteChunks:
        nonlocal error
        yield first_part or b""
        for _, _, part, error, _ in rows:
            yield part or b""

    fields = Fields.parse(headers or "")
    source_headers = fields.by_name()
    block_hasher, payload_hasher = _StreamingDigest(
        source_headers.get("warc-block-digest")
    ), _StreamingDigest(source_headers.get("warc-payload-digest"))
    block = map(block_hasher.add, iter_parts())
    raw_response = Response.parse(block)
    response = Response(
        raw_response.status,
        raw_response.fields,
        map(payload_hasher.add, raw_response.payload),
    )
    try:
        page, conversion_error = response.page(), None
    except ValueError as exc:
        page, conversion_error = None, str(exc)
    _exhaust_iterators(response.payload, block)
    block_digest, payload_digest = block_hasher.checked(), payload_hasher.checked()
    envelope = {
        "Container": file_path and file_path.rpartition("/")[2],
        "WARC-Headers": fields.pairs,
        "Block-Digest": block_digest,
        "Payload-Digest": payload_digest,
        "Damage": error,
        "HTTP": {
            "Status": response.status,
            "Headers": response.fields.pairs,
            "Payload-Length": payload_hasher.length,
        },
        "Page": page
        and {"Title": page.title, "Links": page.links, "Text-Length": page.length},
        "Not-Converted": conversion_error,
    }
    envelope_json = json.dumps(envelope, ensure_ascii=False)
    metadata = Page(
        envelope_json[start : start + PART_BYTES]
        for start in range(0, len(envelope_json), PART_BYTES)
    )
    contents = {"metadata": ("application/json", metadata)}
    if page:
        contents["conversion"] = "text/plain; charset=utf-8", page
    record_ids = {
        record_type: _record_id(
            f"{record_type}\n{headers or ''}{block_digest['Computed']}"
        )
        for record_type in contents
    }
    for record_type, (media_type, content) in contents.items():
        content_hasher = _StreamingDigest()
        _exhaust_iterators(map(content_hasher.add, content.encoded()))
        derived_fields = [
            ("WARC-Type", record_type),
            ("WARC-Record-ID", record_ids[record_type]),
            ("WARC-Date", source_headers.get("warc-date", _UNKNOWN_DATE)),
            ("WARC-Target-URI", source_headers.get("warc-target-uri")),
            ("WARC-Refers-To", source_headers.get("warc-record-id")),
            (
                "WARC-Concurrent-To",
                record_ids.get("conversion") if record_type == "metadata" else None,
            ),
            (
                "WARC-Truncated",
                (
                    source_headers.get("warc-truncated")
                    if record_type == "conversion"
                    else None
                ),
            ),
            (
                "WARC-Source-Block-Digest",
                source_headers.get("warc-block-digest", block_digest["Computed"]),
            ),
            (
                "WARC-Source-Payload-Digest",
                source_headers.get("warc-payload-digest", payload_digest["Computed"]),
            ),
            ("WARC-Block-Digest", str(content_hasher)),
            ("Content-Type", media_type),
        ]
        derived_headers, remaining_bytes = (
            str(Fields(derived_fields)),
            content_hasher.length,
        )
        for part in content.encoded():
            remaining_bytes -= len(part)
            yield part, record_type, derived_headers, content_hasher.length, remaining_bytes > 0
            if not remaining_bytes:
                break


def _derive_from_rows(rows: Iterable[tuple]) -> Iterator[tuple]:
    return chain.from_iterable(map(_derive_from_response, group_record_parts(rows)))


def _derive_from_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = _derive_from_rows(each_row(batches))
    rows = (
        (f"{headers}Content-Length: {length}\r\n", block, is_continued)
        for block, _, headers, length, is_continued in parts
    )
    return rows_to_batches(rows, _DERIVED_SCHEMA)


def _derive_from_files(files: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    def is_response_or_error(row: tuple) -> bool:
        _, headers, _, error, _ = row
        return bool(error or _RESPONSE_TYPE_PATTERN.search(headers))

    return _derive_from_rows(filter(is_response_or_error, iter_records(files)))


def derive_records(records_df: DataFrame) -> DataFrame:
    """Return the ``headers`` and ``block`` of a metadata and a conversion record for each response from ``read_warc``.

    Both records reference the response in ``WARC-Refers-To`` and copy its URI, date and digests. The metadata record
    references the conversion in ``WARC-Concurrent-To`` and stores, as JSON, all source WARC and HTTP headers, the
    digest verification results, and the page's title and links. The conversion record contains the full text.

    Body size is unlimited, compressed or not. Large bodies are streamed in parts, and their records span multiple
    rows flagged with ``continued``. A task keeps only the page's links and compressed text in memory.

    Failed, empty, null or non-text responses produce only a metadata record stating the reason; an empty page
    produces an empty conversion. Archive corruption is also reported in a metadata record. Fields missing from the
    source are omitted. Record ids are deterministic, so reruns match and duplicate rows produce duplicate records.
    Other record types and columns are ignored, and empty input returns no rows.
    """
    responses_df = records_df.where(
        (header("WARC-Type") == "response") | records_df["error"].isNotNull()
    )
    parts_df = responses_df.select(
        "file", "headers", "block", "error", continued(records_df).alias("continued")
    )
    return parts_df.mapInArrow(_derive_from_batches, from_arrow_schema(_DERIVED_SCHEMA))


def build_derivatives(
    spark: SparkSession, crawl_location: Location, folder: Location
) -> DataFrame:
    """Write the ``derive_records`` output for a folder of archives as metadata and text files, and return the file list.

    Each task reads, converts and writes in a single pass, so records are never shuffled or materialised as Spark rows.
    """
    return write_warc_with_producer(
        list_archive_files(spark, crawl_location), _derive_from_files, folder
    )
