"""Write text part files from Spark tasks, computing record counts and checksums in the same pass.

Each task attempt writes uniquely named temporary files and returns a commit message for each. Spark keeps
the result of only one attempt, and only the files it lists are moved into place. The statistics therefore
always match the committed bytes, and no file has to be read back.
"""

import hashlib
import posixpath
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from shelfmetrics.sources.file_copy import resolve_filesystem
from shelfmetrics.sources.files import Folder

# Pickle this module by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WRITE_RESULT_SCHEMA = (
    "file bigint, draft string, records bigint, bytes bigint, sha256 string"
)

# A buffer of complete lines and its record count.
_Chunk = tuple[bytes | pa.Buffer, int]


def _write_temp_file(
    folder: str, header: str, compress: bool, chunks: Iterable[_Chunk]
) -> dict:
    fs, root = resolve_filesystem(folder)
    temp_name = uuid.uuid4().hex
    digest = hashlib.sha256()
    record_count = 0
    compressor = zlib.compressobj(wbits=16 + zlib.MAX_WBITS)
    with fs.open_output_stream(f"{root}/{temp_name}", compression=None) as stream:

        def write_and_hash(content: bytes | pa.Buffer) -> None:
            digest.update(content)
            stream.write(content)

        for data, count in chain([(f"{header}\n".encode(), 0)], chunks):
            write_and_hash(compressor.compress(data) if compress else data)
            record_count += count
        if compress:
            write_and_hash(compressor.flush())
        return {
            "draft": temp_name,
            "records": record_count,
            "bytes": stream.tell(),
            "sha256": digest.hexdigest(),
        }


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, _Chunk]]:
    """Yield ``(file_id, chunk)`` for each run of lines in the same file, as a zero-copy slice of the batch buffer."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file"])
        lines = batch["line"].cast(pa.large_binary())
        _, offsets, data = lines.buffers()
        offsets = np.frombuffer(offsets, np.int64)[lines.offset :]
        start = 0
        for file_id, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            yield file_id, (data[int(offsets[start]) : int(offsets[end])], end - start)
            start = end


def _write_temp_files(
    write: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file_id, chunks in groupby(_iter_chunks(batches), itemgetter(0)):
        yield pa.RecordBatch.from_pylist(
            [{"file": file_id, **write(map(itemgetter(1), chunks))}]
        )


@dataclass(frozen=True)
class PartWriter:
    """Write text files with a ``header`` line to a folder, gzipped if ``compress`` is set.

    The write methods return each new file's ``records``, ``bytes`` and ``sha256``, keyed by relative path.
    Output is deterministic: the same lines always produce the same bytes.
    """

    folder: Folder
    header: str
    compress: bool = False

    def _commit(
        self, staging_dir: Folder, messages: dict[str, dict]
    ) -> dict[str, dict]:
        fs, root = resolve_filesystem(self.folder.uri())
        for path, message in messages.items():
            fs.create_dir(posixpath.dirname(f"{root}/{path}"))
            fs.move(
                f"{root}/{staging_dir.name}/{message.pop('draft')}", f"{root}/{path}"
            )
        return messages

    def write(
        self, lines_df: DataFrame, get_path: Callable[[int], str]
    ) -> dict[str, dict]:
        """Write each ``line`` to the file numbered ``file``. A file's lines must be contiguous in one partition."""
        terminated_df = lines_df.select(
            col("file").cast("long"), concat("line", lit("\n")).alias("line")
        )
        with self.folder.staging() as staging_dir:
            write = partial(
                _write_temp_file, staging_dir.uri(), self.header, self.compress
            )
            messages = [
                row.asDict()
                for row in terminated_df.mapInArrow(
                    partial(_write_temp_files, write), _WRITE_RESULT_SCHEMA
                ).collect()
            ]
            return self._commit(
                staging_dir,
                {get_path(message.pop("file")): message for message in messages},
            )

    def write_empty(self, paths: Iterable[str]) -> dict[str, dict]:
        """Write header-only files."""
        with self.folder.staging() as staging_dir:
            write = partial(
                _write_temp_file, staging_dir.uri(), self.header, self.compress
            )
            return self._commit(staging_dir, {path: write([]) for path in paths})
