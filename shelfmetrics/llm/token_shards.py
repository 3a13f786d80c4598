"""Store token ids in entropy-coded binary shards that support parallel decoding and random access.

A folder contains ``.rans`` shards and a ``manifest`` table. Sorted by file name, the shards hold the documents in
ascending id order. The manifest is committed last and lists the valid shards. The shard layout is little-endian:

    header       magic bytes, frequency table precision, and the lengths of the next three sections
    symbols      the frequency table shared by all blocks in the shard
    documents    the id and token count of each document
    checkpoints  each block's token and byte ranges, and CRC-32s of its decoded and encoded data
    checksum     the CRC-32 of all the above
    blocks       independent interleaved rANS streams
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from shelfmetrics.llm.arrays import to_binary_array, each_row, lengths_to_offsets
from shelfmetrics.llm.frames import select_id_and_text, get_shuffle_partitions, stored
from shelfmetrics.llm.rans import LANES, FrequencyTable
from shelfmetrics.llm.task_files import create_file, create_output_folder, open_file
from shelfmetrics.llm.tokens import Vocabulary
from shelfmetrics.sources.files import Folder, Location

_MAGIC = b"RANSTOK1"
_HEADER_FORMAT = "<8s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_SYMBOL_DTYPE = np.dtype([("id", "<u4"), ("slots", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")])
_CHECKPOINT_DTYPE = np.dtype(
    [
        ("first_token", "<i8"),
        ("n_tokens", "<u4"),
        ("first_byte", "<i8"),
        ("n_bytes", "<u4"),
        ("ids_crc32", "<u4"),
        ("bytes_crc32", "<u4"),
    ]
)
_MANIFEST_SCHEMA = "file string, id_range int, start_in_range long, n_documents long, n_tokens long, n_bytes long"


def _checksum(parts: Iterable[bytes]) -> bytes:
    return zlib.crc32(b"".join(parts)).to_bytes(_CHECKSUM_BYTES, "little")


def _write_shard(
    file: BinaryIO,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    block_tokens: int,
) -> None:
    table = FrequencyTable.of(token_ids)
    blocks = table.encode(token_ids, block_tokens)
    checkpoints, first_byte = [], 0
    for first_token, block in zip(
        range(0, len(token_ids), block_tokens), blocks, strict=True
    ):
        raw_ids = token_ids[first_token : first_token + block_tokens].astype("<u4")
        checkpoints.append(
            (
                first_token,
                len(raw_ids),
                first_byte,
                len(block),
                zlib.crc32(raw_ids),
                zlib.crc32(block),
            )
        )
        first_byte += len(block)
    used_ids = np.flatnonzero(table.slots)
    sections = [
        np.rec.fromarrays([used_ids, table.slots[used_ids]], _SYMBOL_DTYPE),
        np.rec.fromarrays(
            [doc_ids.fill_null(0), doc_ids.is_null(), lengths], _DOCUMENT_DTYPE
        ),
        np.array(checkpoints, _CHECKPOINT_DTYPE),
    ]
    index = [
        struct.pack(_HEADER_FORMAT, _MAGIC, table.precision, *map(len, sections)),
        *(section.tobytes() for section in sections),
    ]
    file.writelines([*index, _checksum(index), *blocks])


class ShardReader:
    """Reader for one shard file, usable from a training data loader without Spark. Corruption raises ``ValueError``."""

    def __init__(self, file: BinaryIO, name: str = "the shard"):
        self._file, self._name = file, name
        file_size = file.seek(0, 2)
        file.seek(0)
        header = file.read(_HEADER_BYTES)
        self._expect(
            len(header) == _HEADER_BYTES and header.startswith(_MAGIC), "header"
        )
        _, precision, *counts = struct.unpack(_HEADER_FORMAT, header)
        dtypes = (_SYMBOL_DTYPE, _DOCUMENT_DTYPE, _CHECKPOINT_DTYPE)
        section_sizes = [
            count * dtype.itemsize for count, dtype in zip(counts, dtypes, strict=True)
        ]
        self._first_byte = _HEADER_BYTES + sum(section_sizes) + _CHECKSUM_BYTES
        self._expect(self._first_byte <= file_size, "header")
        sections = [file.read(size) for size in section_sizes]
        self._expect(
            file.read(_CHECKSUM_BYTES) == _checksum([header, *sections]), "index"
        )
        symbols, self.documents, self.checkpoints = map(np.frombuffer, sections, dtypes)
        slots = np.zeros(symbols["id"][-1] + 1, np.uint64)
        slots[symbols["id"]] = symbols["slots"]
        self._table = FrequencyTable(slots, precision)

    def _expect(self, is_valid: bool, section: str) -> None:
        if not is_valid:
            raise ValueError(f"{self._name} has a damaged {section}")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the non-empty range ``[start, stop)``, reading only the blocks that overlap it."""
        first, last = np.searchsorted(
            self.checkpoints["first_token"], [start, stop - 1], "right"
        )
        checkpoints = self.checkpoints[first - 1 : last]
        self._file.seek(self._first_byte + int(checkpoints["first_byte"][0]))
        blocks = [self._file.read(size) for size in checkpoints["n_bytes"].tolist()]
        self._expect(
            list(map(zlib.crc32, blocks)) == checkpoints["bytes_crc32"].tolist(),
            "block",
        )
        decoded = self._table.decode(blocks, checkpoints["n_tokens"].tolist())
        self._expect(
            list(map(zlib.crc32, decoded)) == checkpoints["ids_crc32"].tolist(), "block"
        )
        return np.concatenate(decoded)[start - checkpoints["first_token"][0] :][
            : stop - start
        ]


def _group_into_shards(
    encoded_batches: Iterable[tuple], shard_tokens: int
) -> Iterator[list[tuple]]:
    buffer, buffered_tokens = [], 0
    for batch, token_ids, lengths in encoded_batches:
        buffer.append((pa.concat_arrays([batch["doc_id"]]), token_ids, lengths))
        buffered_tokens += len(token_ids)
        if buffered_tokens >= shard_tokens:
            yield buffer
            buffer, buffered_tokens = [], 0
    if buffer:
        yield buffer


def _write_range(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    shard_tokens: int,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for shard_index, shard_batches in enumerate(
        _group_into_shards(vocabulary.encode(batches), shard_tokens)
    ):
        doc_ids, token_ids, lengths = zip(*shard_batches, strict=True)
        doc_ids = pa.concat_arrays(doc_ids)
        token_ids = np.concatenate(token_ids)
        name = f"tokens-{partition_id:07d}-{shard_index:05d}.rans"
        with create_file(f"{folder}/{name}") as file:
            _write_shard(
                file, doc_ids, token_ids, np.concatenate(lengths), block_tokens
            )
            file_size = file.tell()
        yield pa.record_batch(
            {
                "file": [name],
                "id_range": pa.array([partition_id], pa.int32()),
                "start_in_range": [token_offset],
                "n_documents": [len(doc_ids)],
                "n_tokens": [len(token_ids)],
                "n_bytes": [file_size],
            }
        )
        token_offset += len(token_ids)


def write_token_shards(
    documents: DataFrame,
    folder: Location,
    vocabulary: Vocabulary,
    shard_tokens: int = 2**22,
    block_tokens: int = 2**15,
) -> DataFrame:
    """Tokenise each ``text`` in full, write the ids to a new folder in ``doc_id`` order, and return the manifest.

    A shard is closed soon after reaching ``shard_tokens``, but documents are never split across shards. A null
    or empty text encodes to just the end id. Null ids sort first. Rows with duplicate ids are all written,
    ordered by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    if block_tokens <= 0 or block_tokens % LANES:
        raise ValueError(f"block_tokens must be a positive multiple of {LANES}")
    spark = documents.sparkSession
    write_partition = partial(
        _write_range,
        folder=create_output_folder(spark, folder),
        vocabulary=vocabulary,
        shard_tokens=shard_tokens,
        block_tokens=block_tokens,
    )
    sorted_documents = (
        select_id_and_text(documents)
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    return stored(
        sorted_documents.mapInArrow(write_partition, _MANIFEST_SCHEMA),
        Folder(spark, folder) / "manifest",
    )


def _read_token_ranges(
    batches: Iterator[pa.RecordBatch], folder: str, stretch_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Decode the documents that start within each input split (a token range of one shard)."""
    for name, shard_start, split_start in each_row(batches):
        with open_file(f"{folder}/{name}") as file:
            reader = ShardReader(file, name)
            offsets = lengths_to_offsets(reader.documents["n_tokens"])
            first, last = np.searchsorted(
                offsets[:-1], [split_start, split_start + stretch_tokens]
            )
            if first < last:
                documents, offsets = (
                    reader.documents[first:last],
                    offsets[first : last + 1],
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(),
                            mask=documents["lacks_id"].copy(),
                        ),
                        "start": shard_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(
                            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )


def read_token_shards(
    spark: SparkSession, folder: Location, stretch_tokens: int = 2**21
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, verifying checksums.

    ``ids`` holds little-endian unsigned 32-bit integers. Shards are distributed across tasks in splits
    of ``stretch_tokens`` tokens, each decoded from the nearest checkpoint.
    """
    folder = Folder(spark, folder)
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(str(folder / "manifest"))
    # One row per writer task.
    range_sizes = manifest.groupBy("id_range").agg(F.sum("n_tokens").alias("size"))
    range_offsets = range_sizes.select(
        "id_range",
        (F.sum("size").over(Window.orderBy("id_range")) - col("size")).alias("before"),
    )
    splits = manifest.join(range_offsets, "id_range").select(
        "file",
        (col("before") + col("start_in_range")).alias("start"),
        explode(sequence(lit(0), col("n_tokens") - 1, lit(stretch_tokens))).alias(
            "stretch"
        ),
    )
    read_partition = partial(
        _read_token_ranges, folder=folder.uri(), stretch_tokens=stretch_tokens
    )
    partitioned_splits = splits.repartition(
        get_shuffle_partitions(spark), "file", "stretch"
    )
    return partitioned_splits.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
