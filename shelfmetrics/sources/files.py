"""Directory and metadata file operations on any file system Spark supports. Not used for table data."""

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from py4j.java_gateway import JavaClass, JVMView
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@cache
def _get_hadoop_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, f"org.apache.hadoop.fs.{name}")


def _move_local_folder(source: str, target: str) -> None:
    """Move a folder with ``os.rename``, because racing Hadoop renames can nest one folder inside the other."""
    if not os.path.exists(target):
        try:
            os.rename(source, target)
            return
        except OSError:
            if not os.path.exists(target):
                raise
    raise FileExistsError(target)


class Folder:
    """A folder that may not exist yet. ``str(folder)`` returns its path and ``folder / name`` returns a child."""

    def __init__(self, spark: SparkSession, path: "Location"):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._text.rpartition("/")[2]

    @contextmanager
    def _opened(self) -> Iterator[tuple]:
        """Yield the Hadoop file system and path, re-raising Java exceptions as ``OSError``."""
        try:
            path = _get_hadoop_class(self.spark._jvm, "Path")(self._text)
            yield path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
        except Py4JJavaError as error:
            cause = error.java_exception.toString()
            raise (FileExistsError if "AlreadyExists" in cause else OSError)(
                f"{self}: {cause}"
            ) from None

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including the scheme."""
        with self._opened() as (fs, path):
            return fs.makeQualified(path).toUri().toASCIIString()

    def absolute(self) -> "Folder":
        """Return this folder with a fully qualified path, independent of the working directory."""
        with self._opened() as (fs, path):
            return Folder(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        with self._opened() as (fs, path):
            return fs.exists(path)

    def names(self) -> list[str]:
        """List the entry names in sorted order, excluding those Spark treats as hidden."""
        with self._opened() as (fs, path):
            entries = fs.listStatus(path) if fs.exists(path) else []
            names = [entry.getPath().getName() for entry in entries]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        with self._opened() as (fs, path):
            if not fs.mkdirs(path):
                raise OSError(f"cannot create {self}")

    def move_to(self, target: "Folder", overwrite: bool = False) -> None:
        """Rename atomically. Fail if the target exists, unless ``overwrite`` is set to replace it."""
        jvm = self.spark._jvm
        gateway = self.spark.sparkContext._gateway
        with self._opened() as (fs, source):
            destination = _get_hadoop_class(jvm, "Path")(str(target))
            fs.mkdirs(destination.getParent())
            if fs.getUri().getScheme() == "file" and fs.isDirectory(source):
                _move_local_folder(
                    *(fs.pathToFile(path).getPath() for path in (source, destination))
                )
                return
            context = _get_hadoop_class(jvm, "FileContext").getFileContext(
                fs.getUri(), fs.getConf()
            )
            options = gateway.new_array(_get_hadoop_class(jvm, "Options$Rename"), 1)
            options[0] = _get_hadoop_class(jvm, "Options$Rename").valueOf(
                "OVERWRITE" if overwrite else "NONE"
            )
            context.rename(source, destination, options)

    def write_text(self, name: str, text: str, overwrite: bool = False) -> None:
        """Atomically write a small UTF-8 file, replacing an existing one only if ``overwrite`` is set."""
        temp_file = self / f"_{name}.{uuid.uuid4().hex}"
        with temp_file._opened() as (fs, path):
            stream = fs.create(path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
        temp_file.move_to(self / name, overwrite)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with (self / name)._opened() as (fs, path):
            stream = fs.open(path)
            try:
                return bytes(stream.readAllBytes()).decode()
            finally:
                stream.close()

    def first_bytes(self, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of the file at this path."""
        with self._opened() as (fs, path):
            stream = fs.open(path)
            try:
                return bytes(stream.readNBytes(size))
            finally:
                stream.close()

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a new hidden subfolder for uncommitted output, and delete it recursively on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        staging_dir.create()
        try:
            yield staging_dir
        finally:
            with staging_dir._opened() as (fs, path):
                fs.delete(path, True)


# Any value that ``str`` converts to a path.
Location = str | os.PathLike | Folder
