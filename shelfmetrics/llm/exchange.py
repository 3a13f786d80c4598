"""Compute corpus-wide statistics for the keys in blocks of documents without shuffling one row per key.

The 64-bit keys are range-partitioned across owners. Each block sends an owner one request containing its
distinct keys in that range. The owner aggregates each key across all blocks and replies with one response
per request entry. An owner receives a key at most once per block, however frequent the key is.
"""

import io
from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfmetrics.llm.arrays import lengths_to_offsets, run_offsets
from shelfmetrics.operators.joins import union_all

MESSAGE_SCHEMA = "owner long, block long, body binary"

# Sentinel owner for a block's context message, which is returned unchanged alongside the replies.
_NO_OWNER = -1

_TRANSPOSE_CHUNK_ROWS = 4096

Arrays = dict[str, np.ndarray]
RequestHandler = Callable[[np.ndarray], tuple[np.ndarray, Sequence[int]]]


def new_block_id(block_index: int) -> int:
    """Return an id below 2 ** 47 for the block at this index in the current task."""
    return TaskContext.get().partitionId() << 22 | block_index


def _shuffle_bytes(values: np.ndarray) -> np.ndarray:
    """Transpose values into byte planes so that sorted keys and small counts compress well."""
    rows = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    planes = np.empty(rows.shape[::-1], np.uint8)
    for start in range(0, len(rows), _TRANSPOSE_CHUNK_ROWS):
        planes[:, start : start + _TRANSPOSE_CHUNK_ROWS] = rows[
            start : start + _TRANSPOSE_CHUNK_ROWS
        ].T
    return planes


def _unshuffle_bytes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    rows = np.zeros(planes.shape[::-1], np.uint8)
    for byte_index in np.flatnonzero(planes.max(axis=1, initial=0)):
        rows[:, byte_index] = planes[byte_index]
    return rows.reshape(-1).view(dtype)


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named one-dimensional numeric arrays into a single compressed payload."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **{
            f"{name} {values.dtype.name}": _shuffle_bytes(values)
            for name, values in arrays.items()
        },
    )
    return zstandard.compress(buffer.getbuffer(), 1)


def deserialize_arrays(payload: bytes) -> Arrays:
    """Deserialize a payload produced by ``serialize_arrays``."""
    with np.load(io.BytesIO(zstandard.decompress(payload))) as planes:
        return {
            label.split()[0]: _unshuffle_bytes(
                planes[label], np.dtype(label.split()[1])
            )
            for label in planes
        }


def _bodies(entries: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    planes = _shuffle_bytes(entries)
    compress = zstandard.ZstdCompressor(1).compress
    return [
        compress(planes[:, start:end].ravel())
        for start, end in pairwise(offsets.tolist())
    ]


def _decode_messages(
    bodies: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode message bodies into their concatenated entries and per-message offsets."""
    decompressed = map(zstandard.ZstdDecompressor().decompress, bodies.to_numpy())
    planes = [
        np.frombuffer(body, np.uint8).reshape(dtype.itemsize, -1)
        for body in [b"", *decompressed]
    ]
    return _unshuffle_bytes(np.hstack(planes), dtype), np.cumsum(
        [chunk.shape[1] for chunk in planes]
    )


def build_requests(
    block_id: int, entries: np.ndarray, owners: int, **context: np.ndarray
) -> pa.Table:
    """Build a block's request messages, plus a ``context`` message that is returned unchanged.

    ``entries`` must be unique and sorted in ascending order by ``key``.
    """
    owner_ids = ((entries["key"] >> 32) * owners >> 32).astype(np.int64)
    offsets = run_offsets(owner_ids)
    return pa.table(
        {
            "owner": np.append(owner_ids[offsets[:-1]], _NO_OWNER),
            "block": np.full(len(offsets), block_id),
            "body": pa.array(
                [*_bodies(entries, offsets), serialize_arrays(**context)], pa.binary()
            ),
        }
    )


def _build_replies(
    requests: pa.Table, dtype: np.dtype, handler: RequestHandler, needed: str | None
) -> pa.Table:
    bodies = requests["body"]
    stats = [None] * len(requests)
    if requests["owner"][0].as_py() != _NO_OWNER:
        entries, offsets = _decode_messages(bodies, dtype)
        responses, stats[0] = handler(entries)
        if needed:
            responses, offsets = (
                responses[responses[needed] != 0],
                lengths_to_offsets(responses[needed] != 0)[offsets],
            )
        bodies = pa.array(_bodies(responses, offsets), pa.binary())
    stats = pa.array(stats, pa.list_(pa.int64()))
    return pa.table(
        {
            "owner": requests["owner"],
            "block": requests["block"],
            "body": bodies,
            "figures": stats,
        }
    )


def process_requests(
    requests_df: DataFrame,
    dtype: np.dtype,
    handler: RequestHandler,
    needed: str | None = None,
) -> DataFrame:
    """Group request messages by owner and return the replies.

    ``handler`` receives all entries sent to one owner. It returns one response per entry and a few integer
    statistics, which go in the ``figures`` column of one reply. Responses with a zero in the field named
    by ``needed`` are dropped.
    """
    group_key = when(col("owner") == _NO_OWNER, -1 - col("block")).otherwise(
        col("owner")
    )
    grouped = requests_df.withColumn("desk", group_key).groupBy("desk")
    return grouped.applyInArrow(
        lambda table: _build_replies(table, dtype, handler, needed),
        f"{MESSAGE_SCHEMA}, figures array<long>",
    )


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, min_groups: int = 0
) -> np.ndarray:
    """Sum integer values by group id."""
    return np.bincount(group_ids, values, min_groups).astype(np.int64)


class Replies:
    """The reply messages that one block receives from one exchange."""

    def __init__(self, messages: pa.Table):
        self._bodies = messages.sort_by("owner")["body"]

    def note(self) -> Arrays:
        """Return the context arrays that the block passed to ``build_requests``."""
        return deserialize_arrays(self._bodies[0].as_py())

    def answers(self, dtype: np.dtype) -> np.ndarray:
        """Return the responses in request order."""
        return _decode_messages(self._bodies[1:], dtype)[0]


def map_blocks_with_replies(
    blocks_df: DataFrame,
    exchanges: Sequence[DataFrame],
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each ``block`` id, its deserialized ``body`` and its ``Replies`` from each exchange."""
    num_exchanges = len(exchanges)
    replies_df = union_all(
        [
            df.drop("figures").withColumn("exchange", lit(i))
            for i, df in enumerate(exchanges)
        ]
    )

    def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        replies = [
            Replies(messages.filter(pc.equal(messages["exchange"], i)))
            for i in range(num_exchanges)
        ]
        return func(
            block["block"][0].as_py(),
            deserialize_arrays(block["body"][0].as_py()),
            *replies,
        )

    return (
        blocks_df.groupBy("block")
        .cogroup(replies_df.groupBy("block"))
        .applyInArrow(process_block, schema)
    )
