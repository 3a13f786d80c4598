"""Streaming binary file I/O from within a Spark task, for local, HDFS, S3 and GCS URIs."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from shelfmetrics.sources.files import Folder, Location


def create_output_folder(spark: SparkSession, path: Location) -> str:
    """Create a folder for task output and return its URI. Raises ``FileExistsError`` if the path already exists."""
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(str(folder))
    folder.create()
    return folder.uri()


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", address))


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites its own earlier output."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)
