"""Copy and checksum folders on the executors, so that the I/O is distributed across the cluster."""

import hashlib
import sys
import uuid
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from shelfmetrics.sources.files import Folder

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 8 << 20


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Only the S3 scheme differs (``s3a`` vs. ``s3``)."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _list_files(folder: Folder) -> DataFrame:
    files_df = (
        folder.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    return files_df.select(col("_metadata.file_path").alias("file"))


def _iter_file_contents(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield each listed file's path relative to ``folder`` and an iterator over its byte chunks."""
    filesystem, root = resolve_filesystem(folder)
    for batch in batches:
        for file_uri in batch["file"].to_pylist():
            relative_path = (
                unquote(urlsplit(file_uri).path)
                .removeprefix(unquote(urlsplit(folder).path))
                .lstrip("/")
            )
            with filesystem.open_input_stream(
                f"{root}/{relative_path}", compression=None
            ) as reader:
                yield relative_path, iter(partial(reader.read, _BUFFER_BYTES), b"")


def _copy_files(
    source: str, target: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(target)
    for relative_path, chunks in _iter_file_contents(source, batches):
        parent_dir = f"{root}/{relative_path}".rpartition("/")[0]
        filesystem.create_dir(parent_dir)
        # Each task attempt writes to its own temporary file, so a retry cannot corrupt a completed file.
        temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path, compression=None) as writer:
            size = sum(map(writer.write, chunks))
        filesystem.move(temp_path, f"{root}/{relative_path}")
        yield pa.record_batch({"bytes": [size]})


def copy_folder(source: Folder, target: Folder) -> int:
    """Recursively copy a folder's non-hidden files byte for byte and return the total bytes copied."""
    sizes_df = _list_files(source).mapInArrow(
        partial(_copy_files, source.uri(), target.uri()), "bytes bigint"
    )
    return sizes_df.agg(zeroifnull(F.sum("bytes"))).first()[0]


def _hash_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for relative_path, chunks in _iter_file_contents(folder, batches):
        digest, size = hashlib.sha256(), 0
        for chunk in chunks:
            digest.update(chunk)
            size += len(chunk)
        yield pa.record_batch(
            {"path": [relative_path], "bytes": [size], "sha256": [digest.hexdigest()]}
        )


def compute_checksums(folder: Folder) -> DataFrame:
    """Return the relative ``path``, size in ``bytes`` and ``sha256`` of every non-hidden, non-empty file."""
    return _list_files(folder).mapInArrow(
        partial(_hash_files, folder.uri()), "path string, bytes bigint, sha256 string"
    )
